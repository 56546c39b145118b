"""Toxic text, found by a small convolutional network over words.

Words are hashed, so no vocabulary is kept: a word's vector is the sum of one row from
each of :data:`TABLES` tables, and two words are alike only if they meet in all of them.
Filters read one, two or three neighbouring words; each gives its highest answer anywhere
in the text, so one insult counts the same in a short text and in a long one.

How high a text has to score depends on how its language is written. Languages are told
apart by the text alone, by its most frequent letter outside a-z (see :func:`spelling`);
each kind of spelling with enough labelled texts has its own threshold."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.llm.common import stored, text_or_empty, word_hashes

TABLES, ROWS, SIZE = 2, 1 << 17, 8
WIDTHS, FILTERS = (1, 2, 3), 4
#: Labelled texts that one task learns from, about, and how often it reads them.
TASK_TEXTS, EPOCHS = 5000, 4
#: Labelled texts, toxic and clean each, that a spelling needs for a threshold of its own.
CALIBRATED_FROM = 10
#: Characters of a text that are looked at together.
SLICE = 1 << 18
WORD, GAP = re.compile(r"[^\W_]+"), re.compile(r"[\W_]")
FOREIGN = re.compile(r"[^\W\d_a-z]+")


@dataclass
class Network:
    """``words``: the tables, one after another. ``filters``: by width, one matrix for
    each place. ``thresholds`` by spelling; '' holds for all others."""

    words: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    thresholds: dict[str, float]


def rows_of(words: list[str]) -> np.ndarray:
    """The table rows of each word."""
    hashes = word_hashes(words)
    return np.stack([(hashes >> np.uint64(17 * i)).astype(np.int64) % ROWS + i * ROWS for i in range(TABLES)], 1)


def slices(text: str) -> Iterator[np.ndarray]:
    """Table rows of the words of a text, slice by slice; each slice begins with the last
    two words of the one before, so that filters see every neighbourhood."""
    at, before = 0, np.zeros((0, TABLES), np.int64)
    while at < len(text):
        gap = GAP.search(text, at + SLICE)
        end = gap.start() if gap else len(text)
        found = np.concatenate([before, rows_of(WORD.findall(text[at:end].lower()))])
        yield found
        at, before = end, found[1 - max(WIDTHS) :]


def spelling(text: str) -> str:
    """The most frequent letter of a text outside a-z, the first in the alphabet of equally
    frequent ones; '' if such letters are rarer than one in a hundred characters."""
    if text.isascii():
        return ""
    letters = Counter("".join(FOREIGN.findall(text.lower())))
    if letters.total() * 100 < len(text) or not letters:
        return ""
    return min(letters, key=lambda c: (-letters[c], c))


def answers(net: Network, rows: np.ndarray) -> list[np.ndarray]:
    """By width, what each filter answers at each place; texts shorter than a filter are
    filled up with nothing."""
    vectors = net.words[rows].sum(axis=1)
    if len(vectors) < max(WIDTHS):
        vectors = np.concatenate([vectors, np.zeros((max(WIDTHS) - len(vectors), SIZE), np.float32)])
    found = []
    for width, matrix in zip(WIDTHS, net.filters):
        n = len(vectors) - width + 1
        total = vectors[:n] @ matrix[0]
        for i in range(1, width):
            total += vectors[i : i + n] @ matrix[i]
        found.append(total)
    return found


def highest(net: Network, text: str) -> np.ndarray:
    """The highest answer of every filter in a text, 0 at least."""
    best = np.zeros(len(WIDTHS) * FILTERS, np.float32)
    for rows in slices(text):
        best = np.maximum(best, np.concatenate([a.max(axis=0) for a in answers(net, rows)]) + net.bias)
    return best


def raw_score(net: Network, text: str) -> float:
    return float(highest(net, text) @ net.out[:-1] + net.out[-1])


def score(net: Network, text: str) -> float:
    """0 to 1; 0.5 and more is toxic."""
    threshold = net.thresholds.get(spelling(text), net.thresholds[""])
    return float(1 / (1 + np.exp(np.clip(threshold - raw_score(net, text), -30, 30))))


def new_network(seen: np.ndarray, texts: np.ndarray) -> Network:
    """A network whose first filter already answers to words that are commoner in toxic
    texts; the rest is random and small. ``seen`` says how many clean and how many toxic
    texts have each table row, ``texts`` how many there are."""
    rng = np.random.default_rng(0)
    seen = seen + 1.0
    odds = np.log(seen[1] / texts[1]) - np.log(seen[0] / texts[0])
    words = rng.normal(0, 0.01, (TABLES * ROWS, SIZE)).astype(np.float32)
    doubt = 2 * np.sqrt((1 / seen).sum(axis=0))  # two standard errors: rare words count little
    words[:, 0] = np.sign(odds) * np.maximum(abs(odds) - doubt, 0) / TABLES
    filters = [rng.normal(0, 0.1, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
    filters[0][0, 0, 0] = 1
    out = np.full(len(WIDTHS) * FILTERS + 1, 0.1, np.float32)
    out[0], out[-1] = 1, -2
    return Network(words, filters, np.zeros(len(WIDTHS) * FILTERS, np.float32), out, {"": 0.0})


def packed(net: Network) -> np.ndarray:
    """All weights as rows of :data:`SIZE` numbers, those of the words first."""
    rest = np.concatenate([*[f.ravel() for f in net.filters], net.bias, net.out])
    return np.concatenate([net.words, np.pad(rest, (0, -len(rest) % SIZE)).reshape(-1, SIZE)])


def unpacked(rows: np.ndarray) -> Network:
    """The network that :func:`packed` wrote, without thresholds."""
    sizes = [width * SIZE * FILTERS for width in WIDTHS] + [len(WIDTHS) * FILTERS, len(WIDTHS) * FILTERS + 1]
    *filters, bias, out = [x.copy() for x in np.split(rows[TABLES * ROWS :].ravel(), np.cumsum(sizes))[:-1]]
    return Network(rows[: TABLES * ROWS].copy(), [f.reshape(-1, SIZE, FILTERS) for f in filters], bias, out, {"": 0.0})


def train(net: Network, texts: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray, epochs: int = EPOCHS, rate: float = 0.05) -> None:
    """Fit a network to the words of labelled texts by gradient steps; ``weight`` is that of
    a clean and of a toxic text. Only the places with the highest answers learn, as only
    they decide."""
    rng = np.random.default_rng(1)
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for i in rng.permutation(len(texts)):
            found = answers(net, texts[i])
            at = [a.argmax(axis=0) for a in found]
            best = np.concatenate([a.max(axis=0) for a in found]) + net.bias
            kept = np.maximum(best, 0)
            error = 1 / (1 + np.exp(-np.clip(kept @ net.out[:-1] + net.out[-1], -30, 30))) - toxic[i]
            back = np.float32(step * error * weight[toxic[i]]) * net.out[:-1] * (best > 0)
            net.out -= np.float32(step * error * weight[toxic[i]]) * np.append(kept, 1)
            net.bias -= back
            for w, width in enumerate(WIDTHS):
                part = back[w * FILTERS : (w + 1) * FILTERS]
                for k in range(width):
                    for f in np.flatnonzero(part):
                        if at[w][f] + k < len(texts[i]):
                            rows = texts[i][at[w][f] + k]
                            vector = net.words[rows].sum(axis=0)
                            net.words[rows] -= part[f] * net.filters[w][k, :, f]
                            net.filters[w][k, :, f] -= part[f] * vector


def best_threshold(scores: np.ndarray, toxic: np.ndarray, texts: np.ndarray | int = 1) -> float:
    """The bound with the fewest errors, both kinds of text weighing the same; midway
    between the scores that it separates. ``texts`` says how many have each score."""
    values, at = np.unique(scores, return_inverse=True)
    clean, bad = (np.bincount(at, (toxic == kind) * texts, len(values)).cumsum() for kind in (0, 1))
    errors = np.append(0, bad / bad[-1]) + 1 - np.append(0, clean / clean[-1])
    best = int(errors.argmin())
    ends = np.concatenate([values[:1] - 1, values, values[-1:] + 1])
    return float((ends[best] + ends[best + 1]) / 2)


def _count_words(texts: DataFrame) -> np.ndarray:
    """How many clean and how many toxic texts have each table row."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, TABLES * ROWS), np.int64)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic, np.unique(rows_of(WORD.findall(text.lower())))] += 1
        at = np.flatnonzero(seen.any(axis=0))
        yield pd.DataFrame({"at": at, "clean": seen[0, at], "toxic": seen[1, at]})

    found = texts.mapInPandas(count, "at long, clean long, toxic long").groupBy("at").agg(F.sum("clean"), F.sum("toxic")).toArrow()
    seen = np.zeros((2, TABLES * ROWS))
    seen[:, found.column(0).to_numpy()] = [found.column(i).to_numpy() for i in (1, 2)]
    return seen


def _train_everywhere(net: Network, texts: DataFrame, sizes: np.ndarray) -> Network:
    """``net`` fitted to all ``texts``. Every task fits a copy to its own share; each weight
    then moves by the mean of its moves in the tasks that changed it."""
    weight, names = sizes.sum() / (2 * sizes), [f"w{i}" for i in range(SIZE)]

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, toxic = [], []
        for batch in batches:
            found += [rows_of(WORD.findall(text.lower())).astype(np.int32) for text in batch["text"]]
            toxic += batch["toxic"].tolist()
        if found:
            before = packed(net)
            own = unpacked(before)
            train(own, found, np.array(toxic), weight)
            moves = packed(own) - before
            at = np.flatnonzero(moves.any(axis=1))
            yield pd.DataFrame(moves[at].astype(float), columns=names).assign(at=at)

    shares = texts.repartition(int(sizes.sum()) // TASK_TEXTS + 1, "doc_id").sortWithinPartitions("doc_id", "text", "toxic")
    moves = shares.mapInPandas(fit, ", ".join(f"{n} double" for n in names) + ", at long")
    found = moves.groupBy("at").agg(*[F.avg(n) for n in names]).toArrow()
    rows = packed(net)
    rows[found.column(0).to_numpy()] += np.stack([found.column(i + 1).to_numpy() for i in range(SIZE)], 1).astype(np.float32)
    return unpacked(rows)


def _thresholds(net: Network, texts: DataFrame) -> dict[str, float]:
    """The best threshold of all texts, and of each spelling with enough of both kinds."""

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [round(raw_score(net, text), 2) for text in batch["text"]]
            yield pd.DataFrame({"spelling": [spelling(text) for text in batch["text"]], "toxic": batch["toxic"], "score": scores})

    rated = texts.mapInPandas(rate, "spelling string, toxic int, score double")
    found = rated.groupBy("spelling", "toxic", "score").count().toArrow().to_pandas()
    thresholds = {"": best_threshold(found["score"], found["toxic"], found["count"])}
    for name, own in found.groupby("spelling"):
        if min(own["count"][own["toxic"] == kind].sum() for kind in (0, 1)) >= CALIBRATED_FROM:
            thresholds[name] = best_threshold(own["score"], own["toxic"], own["count"])
    return thresholds


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text, toxic`` of the documents with a text and a label.

    Labels grow with the documents, so they are never sent whole to every executor."""
    usable = docs.where(F.length("text") > 0).select("doc_id", "text")
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    return usable.join(known.hint("merge"), "doc_id")


def learn(docs: DataFrame, labels: DataFrame) -> Network | None:
    """A network trained on ``docs`` (``doc_id, text``) with ``labels`` (``doc_id, toxic``,
    0 or 1); None if there are no texts of one kind.

    All labelled texts are used, whatever their length: about a fourth, chosen by a hash of
    the text, sets the thresholds, the others train the network. Rows without a label or
    text teach nothing. The driver receives sums and the network, never texts."""
    texts = stored(labelled_texts(docs, labels).withColumn("held_out", F.pmod(F.xxhash64("text"), F.lit(4)) == 0))
    sizes = np.zeros((2, 2), np.int64)
    for held_out, toxic, n in texts.groupBy("held_out", "toxic").count().collect():
        sizes[int(held_out), toxic] = n
    if not sizes.sum(axis=0).all():
        return None
    training = held_out = texts
    if sizes.all():
        training, held_out, sizes = texts.where(~F.col("held_out")), texts.where("held_out"), sizes[:1]
    sizes = sizes.sum(axis=0)
    net = _train_everywhere(new_network(_count_words(training), sizes), training, sizes)
    net.thresholds = _thresholds(net, held_out)
    return net


def score_texts(docs: DataFrame, net: Network | None) -> DataFrame:
    """``doc_id, score`` of every document: how likely its whole text is toxic, 0 to 1.

    The score depends on the text alone. A null text counts as empty; without a network
    every score is 0. Repeated rows give repeated rows; other columns are ignored."""

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [score(net, text) if net else 0.0 for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": found})

    return docs.select("doc_id", text_or_empty().alias("text")).mapInPandas(scores, "doc_id long, score double")
