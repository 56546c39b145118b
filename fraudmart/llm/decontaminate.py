"""Finding benchmark items inside documents.

An item is held to be inside a document if the document has at least 80 % of the
item's five-word shingles. Items are partitioned by their number of shingles. Each
size class has its own length of MinHash signature: the shingles that come first
under several hash functions. A document that holds most of an item holds most of the
signature too, however long the document is, so the documents need no signature of
their own. Items whose signature is hit are then compared shingle by shingle.

Items are read in blocks of bounded size and sent to the tasks; documents are only
read, never shuffled."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudmart.llm.common import rolling_hashes, word_hashes

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Characters of benchmark text that tasks hold at a time.
BLOCK_CHARS = 8_000_000
FOUND = "array<struct<item_id: long, containment: double>>"
_WORDS = re.compile(r"\w+")
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def words_of(text: str | None) -> list[str]:
    """Words in lower case, without punctuation."""
    return _WORDS.findall((text or "").lower())


def shingle_hashes(words: list[str], size: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit hash of every run of ``size`` words; of the whole text if it is shorter."""
    return rolling_hashes(word_hashes(words), min(size, len(words))) if words else np.zeros(0, np.uint64)


def shingles(words: list[str], size: int = SHINGLE_WORDS) -> set[tuple[str, ...]]:
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if size else set()


def signature_size(n: int) -> int:
    """MinHash functions for an item of ``n`` shingles: all shingles of small items,
    else enough that an item at the bound is missed once in 10^8 times or less."""
    return n if n <= 8 else 12 if n <= 64 else 16


class ItemIndex:
    """Signatures of a block of items, by size class."""

    def __init__(self, items: list[tuple[int, str]]):
        self.names = [item for item, _ in items]
        self.words = {i: words for i, (_, text) in enumerate(items) if (words := words_of(text))}
        rows = [(h, item) for item, words in self.words.items() for h in self.signature(words)]
        self.lengths = sorted({self.size(item) for item in self.words})
        self.at: dict[int, list[int]] = defaultdict(list)
        for h, item in rows:
            self.at[h].append(item)
        self.hashes = np.array(sorted(self.at), np.uint64)

    def size(self, item: int) -> int:
        """Words in a shingle of the item."""
        return min(len(self.words[item]), SHINGLE_WORDS)

    @staticmethod
    def signature(words: list[str]) -> set[int]:
        hashes = np.unique(shingle_hashes(words))
        if (k := signature_size(len(hashes))) >= len(hashes):
            return set(hashes.tolist())
        mixed = [(hashes ^ (_MIX[i % 4] * np.uint64(i + 1))) * _MIX[(i + 1) % 4] for i in range(k)]
        return {int(hashes[(m ^ m >> np.uint64(31)).argmin()]) for m in mixed}

    def inside(self, text: str | None, containment: float) -> list[tuple[int, float]]:
        """Items that a document contains, with the share of their shingles in it."""
        words = words_of(text)
        hit: set[int] = set()
        for size in self.lengths:
            if len(words) < size:
                continue
            own = shingle_hashes(words, size)
            at = np.minimum(np.searchsorted(self.hashes, own), len(self.hashes) - 1)
            for h in set(own[self.hashes[at] == own].tolist()):
                hit.update(i for i in self.at[h] if self.size(i) == size)
        found = []
        own_sets = {size: shingles(words, size) for size in {self.size(i) for i in hit}}
        for item in sorted(hit):
            wanted = shingles(self.words[item])
            share = len(wanted & own_sets[self.size(item)]) / len(wanted)
            if share >= containment:
                found.append((self.names[item], share))
        return found


def _blocks(items: DataFrame, chars: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        block.append((row["item_id"], row["text"] or ""))
        size += len(block[-1][1])
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search(sent: Broadcast, containment: float) -> Callable[[Column], Column]:
    """Looks for one block of items in a text column."""

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = ItemIndex(sent.value)
        for texts in batches:
            found = [index.inside(t, containment) if index.words else [] for t in texts]
            yield pd.Series([[{"item_id": i, "containment": c} for i, c in f] for f in found])

    return F.pandas_udf(search, FOUND)


def items_inside(
    text: Column, items: DataFrame, containment: float = CONTAINMENT, block_chars: int = BLOCK_CHARS
) -> Column:
    """``array<struct<item_id, containment>>`` of the benchmark items inside a text column.

    ``items`` has ``item_id`` and ``text``; repeated rows count once, an
    id with several texts is looked for with each, and items without words are never
    found. Items shorter than a shingle must occur as a
    whole. A null text contains nothing. Case and punctuation do not matter."""
    context = items.sparkSession.sparkContext
    found = [_search(context.broadcast(block), containment)(text) for block in _blocks(items, block_chars)]
    return F.concat(F.array().cast(FOUND), *found)


def contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``doc_id, item_id, containment``: one row per benchmark item inside a document.
    ``options`` are those of :func:`items_inside`."""
    return docs.select("doc_id", F.inline(items_inside(F.col("text"), items, **options)))
