import os
from bisect import bisect_left
from collections import Counter, defaultdict
from functools import reduce

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from rows import no_documents, odd_documents
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fraudmart.llm import alignment as A
from fraudmart.llm.common import stored

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = ["naïve café", "a<|endoftext|>b <s> x", "tab\there  and \n there ", "日本語 12345", "a▁b", "x　 y", " \U0001f600\U0001f600 ok\xa0 there\x00", "   "]


@pytest.fixture(scope="module")
def whole_text():
    """Groups of a text by its definition: all tokens of the whole text, cut at equal ends."""
    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True

    def groups(text):
        if not text:
            return []
        encoded = a.encode(" " + text, add_special_tokens=False)
        tool = A.aligner(*PATHS)
        sides = []
        for ids, table in ((encoded.ids, tool.a_bytes), (b.encode(text), tool.b_bytes)):
            if b"".join(table[i] for i in ids) != (" " + text).encode():
                return []
            ends, at = {}, 0
            for i in ids:
                at += len(table[i])
                ends[at] = i
            sides.append(ends)
        cuts = sorted(sides[0].keys() & sides[1].keys())
        found = [([], []) for _ in cuts]
        for n, side in enumerate(sides):
            for end, i in side.items():
                found[bisect_left(cuts, end)][n].append(i)
        return found

    return groups


@settings(max_examples=400, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from("  \n\tthein'sré!<|>7᠎\x1c\xa0"), st.characters(exclude_categories=["Cs"])), max_size=30))
def test_words_give_the_groups_of_the_whole_text(text, whole_text):
    words = A.aligner(*PATHS).words(" " + text) if text else []
    found = "" if None in words else ";".join(w.groups for w in words)
    assert found == A.written(whole_text(text))


def test_fragments_join_in_any_order(whole_text):
    groups = whole_text("Der naïve Löwe café 日本語 strange wörds")
    written = A.written(groups)
    # A range per token of the first tokenizer, with the second's tokens at the group's end.
    parts = []
    for a_ids, b_ids in groups:
        parts += [(f"{i}|", None, "") for i in a_ids[:-1]] + [(f"{a_ids[-1]}|{','.join(map(str, b_ids))}", "", "")]
    assert A.whole(reduce(A.combined, parts)) == written
    for cut in range(1, len(parts)):
        assert A.whole(A.combined(reduce(A.combined, parts[:cut]), reduce(A.combined, parts[cut:]))) == written
    assert A.combined(("1|", None, ""), ("|2", None, "")) == ("1|2", None, "")
    assert A.combined(("1|2", "3|4", "5|"), ("|6", "7|8", "")) == ("1|2", "3|4;5|6;7|8", "")


def test_every_document_with_its_link_counts(spark, whole_text):
    docs = odd_documents(spark, TEXTS + ["long  café " * 40_000, "日本語" * 50_000])
    expected, held = {}, Counter()
    for row in docs.collect():
        groups = whole_text(row.text)
        links = Counter((a, b) for a_ids, b_ids in groups for a in a_ids for b in b_ids)
        expected[row.doc_id] = groups, links
        held.update(set(links))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)

    aligned = stored(A.align(docs, *PATHS))
    found = {r.doc_id: r for r in A.with_link_counts(aligned, ["doc_id", "n_a", "n_b", "n_groups", "groups"]).collect()}
    assert len(found) == len(expected)
    for doc_id, (groups, links) in expected.items():
        row = found[doc_id]
        assert row.groups == A.written(groups) and row.n_groups == len(groups)
        assert (row.n_a, row.n_b) == tuple(sum(len(g[i]) for g in groups) for i in (0, 1))
        assert row.n_links == links.total()
        assert row.n_best == sum(n for (a, b), n in links.items() if held[a, b] == best[a])
        assert row.count_sum == sum(n * held[pair] for pair, n in links.items())


def test_no_documents(spark):
    aligned = stored(A.align(no_documents(spark), *PATHS))
    assert A.with_link_counts(aligned, ["doc_id"]).count() == 0


def test_few_aligned_texts_are_held_at_once(spark, monkeypatch):
    monkeypatch.setattr(A, "HELD", 3)
    monkeypatch.setattr(A, "BLOCK", 10)
    monkeypatch.setattr(A.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 0})())
    docs = type("Docs", (), {"mapInPandas": lambda self, align, schema: align})()
    rows = pd.DataFrame({"doc_id": range(20), "text": ["one two three four"] * 20})
    frames = list(A._align_short(docs, *PATHS)([rows]))
    assert max(map(len, frames)) == 1 and [i for f in frames for i in f["doc_id"]] == list(range(20))
    assert pd.concat(frames).groupby("block").size().max() == 3
