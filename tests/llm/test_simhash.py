import random

import pytest
import xxhash
from rows import no_documents, odd_documents

from fraudmart.llm import simhash
from fraudmart.llm.components import connected_components


def plain_fingerprint(text, size=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits=2):
    """Smallest reachable id by comparing all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_documents_match_comparing_all_pairs(spark):
    base = [f"w{i}" for i in range(400)]
    texts = [" ".join(base), " ".join(base[:399]), " ".join(["ÄB", *base[1:]]), "ÄB c", "äb c", "a b c d e"]
    docs = odd_documents(spark, texts)
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r.print % 2**64 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == plain_components(prints)


@pytest.mark.parametrize("leaf_rows", [1, 4, 64])
def test_links_are_exact_in_small_and_large_leaves(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(simhash, "LEAF_ROWS", leaf_rows)
    rng = random.Random(3)
    prints = {0, 2**64 - 1}
    for _ in range(12):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for _ in range(12)}
    nodes = dict(enumerate(sorted(prints)))
    table = spark.createDataFrame([(p - (p >> 63 << 64), i) for i, p in nodes.items()], "print long, node long")
    found = {r.node: r.component for r in connected_components(simhash.linked_prints(table)).collect()}
    assert {i: found.get(i, i) for i in nodes} == plain_components(nodes)


def test_long_chain_and_hub_become_one_component_each(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(100, 100), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_no_rows(spark):
    assert simhash.near_duplicates(no_documents(spark)).count() == 0
