"""Passages of documents that an earlier document already has.

Every document is compared with all documents with smaller ids through an index of
phrases that its content cuts (winnowing). A window of a document is a run of :data:`WINDOW_WORDS` words. Each
window has an anchor, the run of :data:`GRAM_WORDS` words in it that hashes lowest, and
windows in a row with the same anchor form a phrase. As anchors depend on the words
alone, equal passages are cut into equal phrases in every document, so an index of
phrases finds them all:

* a phrase that an earlier document has is copied whole; phrases in a row make up a
  long factor;
* at the ends of factors a phrase differs from the reference though its anchor occurs
  there. Only for those the single windows are compared.

The index has one row per phrase, about one per twenty words. Anchors of one document
only, which are most of them, drop out first. Both searches reduce the index by partial
aggregation, so a passage that fills a third of all documents stays a few rows a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.llm.common import rolling_hashes, stored, text_or_empty, word_hashes

WINDOW_WORDS = 50
GRAM_WORDS = 8
PHRASE = "doc_id long, start int, windows int, anchor long, content long"


def phrases(hashes: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows and anchor hash of each phrase of a document."""
    grams = rolling_hashes(hashes, gram)
    width = window - gram + 1
    if len(grams) < width:
        return (np.zeros(0, np.int64),) * 3
    parts = []
    for at in range(0, len(grams) - width + 1, 1 << 16):
        view = np.lib.stride_tricks.sliding_window_view(grams[at : at + (1 << 16) + width - 1], width)
        parts.append(view.argmin(axis=1) + np.arange(at, at + len(view)))
    anchors = np.concatenate(parts)
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    return starts, np.diff(starts, append=len(anchors)), grams[anchors[starts]].view(np.int64)


def phrase_index(docs: DataFrame, window: int, gram: int) -> DataFrame:
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = xxhash.xxh3_64_intdigest
        for rows in batches:
            for at in range(0, len(rows), 500):
                found = []
                for doc_id, text in zip(rows["doc_id"][at : at + 500], rows["text"][at : at + 500]):
                    hashes = word_hashes(text.split())
                    starts, windows, anchors = phrases(hashes, window, gram)
                    ends = starts + windows + (window - 1)
                    content = np.array([digest(hashes[a:b].data) for a, b in zip(starts, ends)], np.uint64)
                    found.append((np.full(len(starts), doc_id), starts, windows, anchors, content.view(np.int64)))
                columns = [np.concatenate(c) for c in zip(*found)]
                yield pd.DataFrame(dict(zip(["doc_id", "start", "windows", "anchor", "content"], columns)))

    return docs.where("doc_id is not null").mapInPandas(parse, PHRASE)


def _single_windows(marked: DataFrame, window: int) -> DataFrame:
    """``doc_id, start, anchor, content`` of every window of the listed phrases."""

    def hash_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for doc_id, text, listed in zip(rows["doc_id"], rows["text"], rows["phrases"]):
                hashes = word_hashes(text.split())
                starts = np.concatenate([np.arange(p["start"], p["start"] + p["windows"]) for p in listed])
                anchors = np.repeat([p["anchor"] for p in listed], [p["windows"] for p in listed])
                content = [xxhash.xxh3_64_intdigest(hashes[s : s + window].data) for s in starts]
                yield pd.DataFrame(
                    {"doc_id": doc_id, "start": starts, "anchor": anchors, "content": np.array(content, np.uint64).view(np.int64)}
                )

    return marked.mapInPandas(hash_windows, "doc_id long, start int, anchor long, content long")


def repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """``doc_id, start, end``: word positions, end exclusive, of each stretch whose every
    window also starts in a document with a smaller id. Stretches may overlap."""
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    index = stored(phrase_index(texts, window, gram))
    shared = (
        index.groupBy("anchor")
        .agg(
            F.min("doc_id").alias("low"),
            F.max("doc_id").alias("high"),
            F.min("content").alias("least"),
            F.max("content").alias("most"),
        )
        .where("low < high")
        .select("anchor", (F.col("least") < F.col("most")).alias("differs"))
    )
    candidates = stored(index.join(shared, "anchor"))
    firsts = candidates.groupBy("anchor", "content").agg(F.min("doc_id").alias("first"))
    found = candidates.join(firsts, ["anchor", "content"])

    whole = found.where("first < doc_id").select("doc_id", "start", (F.col("start") + F.col("windows") + (window - 1)).alias("end"))
    unsure = (
        found.where("first = doc_id and differs")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("phrases"))
    )
    single = stored(_single_windows(texts.join(unsure, "doc_id"), window))
    firsts = single.groupBy("anchor", "content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    partly = single.join(firsts, ["anchor", "content"]).where("first < doc_id")
    return whole.union(partly.select("doc_id", "start", (F.col("start") + window).alias("end")))


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each text without the words of repeated
    passages, the others joined by one space, in UTF-8.

    Words are separated by ASCII white space and compared as they are. A null text
    has no words. Rows with equal ids do not count as repeats of each other, and a row
    without an id stays as it is and is no reference. Other columns are ignored."""

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for text, spans in zip(rows["text"], rows["spans"]):
                words = text.split()
                keep = np.ones(len(words), bool)
                for span in () if spans is None else spans:
                    keep[span["start"] : span["end"]] = False
                out.append((len(words), len(words) - int(keep.sum()), b" ".join(compress(words, keep))))
            table = pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])
            yield table.assign(doc_id=rows["doc_id"].astype("Int64").to_numpy())[["doc_id", "n_words", "n_removed", "kept"]]

    spans = repeated_passages(docs, window, gram).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    return texts.join(spans, "doc_id", "left").mapInPandas(remove, "doc_id long, n_words long, n_removed long, kept binary")
