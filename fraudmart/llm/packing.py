"""Packing documents into training sequences of a fixed number of tokens.

Only the number of pieces of each length matters for the plan, and there are no more
lengths than tokens in a sequence. The plan is therefore made from that histogram:
patterns of up to three lengths that fill a sequence are fitted to it by non-negative
least squares, the repeat counts are rounded down, and what is left is packed best
fit, largest first. Every piece then takes the slot of its rank among the pieces of
its length."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudmart.llm.common import checkpointed, text_or_empty
from fraudmart.llm.tokens import id_memory

#: Third lengths tried for each pair of a pattern.
PARTNERS = 24
STEPS = 400
#: Pieces of one length that are numbered together.
RANKED_ROWS = 100_000

Plan = list[tuple[tuple[int, ...], int]]


def cut_pieces(docs: DataFrame, tokenizer_path: str, size: int, separator: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's token ids and the
    separator, cut every ``size`` tokens."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory, end, width = id_memory(tokenizer_path), np.array([separator], "<u4").tobytes(), 4 * size
        for rows in batches:
            out = []
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                ids = memoryview(memory.joined(text) + end)
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", text_or_empty().cast("binary").alias("text")).mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def patterns(size: int, lengths: np.ndarray) -> np.ndarray:
    """Rows of up to three lengths, largest first and 0 for none, that fill ``size``."""
    present = np.zeros(size + 1, bool)
    present[lengths] = True
    pairs = np.array([(a, size - a, 0) for a in range(size, (size - 1) // 2, -1)])
    thirds = np.unique(lengths[np.linspace(0, len(lengths) - 1, PARTNERS).astype(int)])
    a, b = (x.ravel() for x in np.meshgrid(lengths, thirds))
    triples = np.stack([a, b, size - a - b], 1)[a + b < size]
    found = np.unique(-np.sort(-np.concatenate([pairs, triples]), axis=1), axis=0)
    return found[(present[found] | (found == 0)).all(axis=1)]


def fit_repeats(filled: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose pieces come closest to the histogram, by
    accelerated projected gradient steps."""
    wanted = histogram.astype(float)
    wanted[0] = 0
    used = (filled > 0).astype(float)
    degree = np.bincount(filled.ravel(), used.ravel(), len(wanted))
    rate = 1 / max(used.sum(axis=1).max() * degree.max(), 1)
    x = y = np.zeros(len(filled))
    for step in range(STEPS):
        made = np.bincount(filled.ravel(), (used * y[:, None]).ravel(), len(wanted))
        made[0] = 0
        new = np.maximum(y - rate * ((made - wanted)[filled] * used).sum(axis=1), 0)
        y = new + step / (step + 3) * (new - x)
        x = new
    return x


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Which lengths share a sequence, and how many such sequences there are.

    ``histogram[n]`` is the number of pieces of n tokens; its last index is the size
    of a sequence. All pieces are placed, and no sequence is overfull."""
    left, size = histogram.astype(np.int64).copy(), len(histogram) - 1
    left[0] = 0
    lengths = np.flatnonzero(left)
    plan: Plan = []

    def take(pattern: tuple[int, ...], wish: int) -> None:
        need = np.bincount(pattern, minlength=size + 1)
        at = np.flatnonzero(need)
        repeats = min(wish, int((left[at] // need[at]).min()))
        if repeats > 0:
            left[at] -= need[at] * repeats
            plan.append((pattern, repeats))

    if len(lengths):
        found = patterns(size, lengths)
        repeats = fit_repeats(found, left) if len(found) else np.zeros(0)
        for i in np.argsort(-repeats, kind="stable"):
            if repeats[i] < 1:
                break
            take(tuple(int(n) for n in found[i] if n), int(repeats[i]))
    while len(lengths := np.flatnonzero(left)):
        pattern, room, spare = [], size, left.copy()
        while (at := np.searchsorted(lengths, room, "right") - 1) >= 0:
            while at >= 0 and not spare[lengths[at]]:
                at -= 1
            if at < 0:
                break
            pattern.append(int(lengths[at]))
            spare[lengths[at]] -= 1
            room -= pattern[-1]
        take(tuple(pattern), int(left.max()))
    return plan


def _slots(plan: Plan, size: int) -> dict[int, np.ndarray]:
    """By length: first rank, first sequence and offset of each run of equal slots."""
    slots, ranks, sequence = defaultdict(list), np.zeros(size + 1, np.int64), 0
    for pattern, repeats in plan:
        offset = 0
        for length in pattern:
            slots[length].append((ranks[length], sequence, offset))
            ranks[length] += repeats
            offset += length
        sequence += repeats
    return {length: np.array(rows, np.int64) for length, rows in slots.items()}


def pack(docs: DataFrame, tokenizer_path: str, size: int = 2048, separator: int = 0) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its token ids and the separator; only documents longer than ``size``
    are cut. Sequences are filled without gaps. A null text counts as empty and takes
    one token. Repeated rows are packed as often as they occur. Other columns of
    ``docs`` are ignored, and an empty table gives an empty result.

    The driver sees the histogram of lengths and the plan, both bounded by ``size``."""
    pieces = checkpointed(cut_pieces(docs, tokenizer_path, size, separator))
    histogram = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        histogram[row["length"]] = row["count"]
    slots = _slots(plan_sequences(histogram), size)

    # Pieces of one length are numbered in groups, which the hash spreads evenly.
    groups = int(histogram.max()) // RANKED_ROWS + 16
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    dealt = pieces.withColumn("group", group)
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        dealt.groupBy("length", "group")
        .count()
        .select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    )
    inside = Window.partitionBy("length", "group").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("rank", F.row_number().over(inside) - 1).join(firsts, ["length", "group"])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rank, length = rows.pop("rank").to_numpy(), rows["length"].to_numpy()
            sequence, offset = np.zeros((2, len(rows)), np.int64)
            for n in np.unique(length):
                at = np.flatnonzero(length == n)
                slot = slots[n][np.searchsorted(slots[n][:, 0], rank[at], "right") - 1]
                sequence[at], offset[at] = slot[:, 1] + rank[at] - slot[:, 0], slot[:, 2]
            yield rows.assign(sequence_id=sequence, offset=offset)

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return ranked.select(*columns, (F.col("first") + F.col("rank")).alias("rank")).mapInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
