"""Near duplicates by SimHash: fingerprints that differ in few bits are linked.

A fingerprint is cut into one block more than the bits that may differ, so linked
fingerprints agree in at least one whole block. Each block has a vantage-point tree:
every level splits its points by their Hamming distance to that level's vantage
point. By the triangle inequality two points differ in their distance to a vantage
point by no more than their own distance, which is zero in the block that agrees, so
a linked pair always shares a leaf of one of the trees and no other leaf is searched.

Leaves with more than :data:`LEAF_ROWS` fingerprints, as a large family of near
copies makes them, cannot be split by distance. Their members meet through the
fingerprints one bit away from them instead: two fingerprints are within two bits
exactly if they share such a neighbour, and no neighbour has more than 65 of them.
Both ways are exact, and neither compares all pairs of a large group."""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudmart.llm.common import checkpointed, text_or_empty
from fraudmart.llm.components import connected_components

BITS = 64
SEED = 42
LEAF_ROWS = 64
#: Levels of each tree: five bits of distance each fit into one 64-bit leaf name.
LEVELS = 12
_SLICE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of the word shingles, as a signed 64-bit number; 0 without words.

    A bit is set if more than half of the shingles' XXH64 values have it. A text
    shorter than a shingle counts as one shingle."""
    words = text.lower().split()
    if not words:
        return 0
    columns = [words[i:] for i in range(min(shingle_words, len(words)))]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in map(b" ".join, zip(*columns))], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), _SLICE):
        part = hashes[i : i + _SLICE].view(np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, print`` of every document."""

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame(
                {"doc_id": rows["doc_id"], "print": [fingerprint(t, shingle_words) for t in rows["text"]]}
            )

    return docs.select("doc_id", text_or_empty().cast("binary").alias("text")).mapInPandas(
        prints, "doc_id long, print long"
    )


def _leaf(print_: Column, start: int, width: int) -> Column:
    """Distances of one block to the vantage points of its tree, five bits each."""
    rng = random.Random(start)
    block = F.shiftrightunsigned(print_, start).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
    leaf = F.lit(0).cast("long")
    for _ in range(LEVELS):
        vantage = F.lit(rng.getrandbits(width)).cast("long")
        leaf = F.shiftleft(leaf, 5).bitwiseOR(F.bit_count(block.bitwiseXOR(vantage)).cast("long"))
    return leaf


def linked_prints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` between nodes whose fingerprints differ in up to ``max_bits`` bits.

    ``prints`` has one row per distinct fingerprint: ``print, node``. In large leaves
    the links run to the smallest node of each shared neighbour, which connects the
    same nodes with fewer links."""
    if max_bits != 2:
        raise ValueError("large leaves are linked through one-bit neighbours, which is exact for 2 bits only")
    blocks = max_bits + 1
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    leaves = F.array(
        *[
            F.struct(F.lit(i).alias("tree"), _leaf(F.col("print"), lo, hi - lo).alias("leaf"))
            for i, (lo, hi) in enumerate(zip(edges, edges[1:]))
        ]
    )
    placed = prints.select("print", "node", F.inline(leaves))
    sizes = placed.groupBy("tree", "leaf").agg(F.count("*").alias("size")).where("size > 1")
    shared = checkpointed(placed.join(sizes, ["tree", "leaf"]))

    small = shared.where(F.col("size") <= LEAF_ROWS)
    other = small.select("tree", "leaf", F.col("print").alias("print_b"), F.col("node").alias("b"))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("print_b"))) <= max_bits
    pairs = small.join(other, ["tree", "leaf"]).where((F.col("node") < F.col("b")) & near)

    flips = F.array(*[F.lit(0).cast("long")], *[F.expr(f"shiftleft(1L, {i})") for i in range(BITS)])
    around = (
        shared.where(F.col("size") > LEAF_ROWS)
        .select("print", "node")
        .distinct()
        .select("node", F.explode(F.transform(flips, lambda bit: bit.bitwiseXOR(F.col("print")))).alias("neighbour"))
        .groupBy("neighbour")
        .agg(F.collect_list("node").alias("nodes"))
        .where(F.size("nodes") > 1)
        .select(F.explode("nodes").alias("b"), F.array_min("nodes").alias("a"))
        .where("a <> b")
    )
    return pairs.select(F.col("node").alias("a"), "b").union(around.select("a", "b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``doc_id, print, component_id``.

    Documents are in one component if a chain of links joins them; it is named by
    its smallest id. A null text counts as empty; texts without words have the
    fingerprint zero and are linked like any other. Rows that repeat an id are
    returned as often as they occur. Other columns of ``docs`` are ignored, and an
    empty table gives an empty result."""
    rows = checkpointed(fingerprints(docs, shingle_words))
    distinct = rows.groupBy("print").agg(F.min("doc_id").alias("node"))
    components = connected_components(linked_prints(distinct, max_bits))
    named = distinct.join(components, "node", "left").select(
        "print", F.coalesce("component", "node").alias("component_id")
    )
    return rows.join(named, "print").select("doc_id", "print", "component_id")
