"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vector of a letter triple is the
product of its letters' vectors, each rotated by its place in the triple; a text's
vector is the sum over its triples, and a language's prototype the sum over its
texts. A text gets the language whose prototype has the highest cosine with it."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 512
UNKNOWN = "und"
#: Number signs such as fractions, which Python takes for parts of words.
_NUMBER_SIGNS = {ord(c): " " for c in map(chr, range(sys.maxunicode)) if unicodedata.category(c) in ("Nl", "No")}
_SIGNS = frozenset(map(chr, _NUMBER_SIGNS))
_LETTERS = re.compile(r"[^\W\d_]+")
#: The same letters, for Spark.
_LETTER = r"\p{L}"
_BITS = 21  # a code point


@cache
def _letter(code: int) -> np.ndarray:
    """The vector of a code point, rotated for each place in a triple."""
    signs = np.random.default_rng(code).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1
    return np.stack([np.roll(signs, place) for place in range(3)]).astype(np.int8)


def text_vector(text: str | None) -> np.ndarray | None:
    """Sum of the triple vectors of a text; None without letters."""
    text = text or ""
    # Few texts have number signs, and to look for them is much faster than to replace them.
    words = " ".join(_LETTERS.findall(text if _SIGNS.isdisjoint(text) else text.translate(_NUMBER_SIGNS))).lower()
    if not words:
        return None
    codes = np.frombuffer(f" {words} ".encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    triples, counts = np.unique(codes[:-2] << 2 * _BITS | codes[1:-1] << _BITS | codes[2:], return_counts=True)
    letters = np.unique(codes)
    vectors = np.stack([_letter(int(c)) for c in letters])
    at = [np.searchsorted(letters, triples >> shift & (1 << _BITS) - 1) for shift in (2 * _BITS, _BITS, 0)]
    total = np.zeros(DIMENSIONS, np.float32)
    for i in range(0, len(triples), 4096):
        a, b, c = (vectors[x[i : i + 4096], k] for k, x in enumerate(at))
        total += counts[i : i + 4096].astype(np.float32) @ (a * b * c).astype(np.float32)
    return total


def has_letter(text: Column) -> Column:
    """Whether a text has a letter, so that it can be in a language; false for null."""
    return F.coalesce(text.rlike(_LETTER), F.lit(False))


def learn_languages(labelled: DataFrame, rows: int | None = None) -> dict[str, np.ndarray]:
    """Unit prototype vector by language from ``text`` and ``lang``; rows whose ``lang``
    is null or :data:`UNKNOWN` teach nothing.

    All texts are learned from. With ``rows``, about so many of each language are, chosen
    by a hash of their text: all of a language with fewer, and at least one text of any.
    Each task sums its own texts, and the driver receives one vector per language."""
    chosen = labelled.where((F.col("lang") != UNKNOWN) & has_letter(F.col("text"))).select("text", "lang")
    if rows is not None:
        placed = chosen.withColumn("place", F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53))
        shares = placed.groupBy("lang").agg((F.lit(rows) / F.count("*")).alias("share"), F.min("place").alias("least"))
        chosen = placed.join(F.broadcast(shares), "lang").where(F.col("place") <= F.greatest("share", "least"))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for rows in batches:
            for text, lang in zip(rows["text"], rows["lang"]):
                if (vector := text_vector(text)) is not None:
                    sums[lang] = sums.get(lang, 0.0) + vector.astype(float) / np.linalg.norm(vector)
        for lang, vector in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(DIMENSIONS), "value": vector})

    sums = chosen.select("text", "lang").mapInPandas(add, "lang string, place int, value double")
    prototypes: dict[str, np.ndarray] = {}
    for row in sums.groupBy("lang", "place").agg(F.sum("value").alias("value")).collect():
        prototypes.setdefault(row["lang"], np.zeros(DIMENSIONS, np.float32))[row["place"]] = row["value"]
    return {lang: v / (np.linalg.norm(v) or 1) for lang, v in sorted(prototypes.items())}


def language_of(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """``struct<lang, score>`` of a text column: the closest language and its cosine,
    0 to 1. A null text, one without a letter, and every text if nothing was learned
    are :data:`UNKNOWN` with score 0. Of equally close languages the first in the
    alphabet is taken."""
    names = list(prototypes)
    matrix = np.stack(list(prototypes.values())) if names else None

    @F.pandas_udf("lang string, score double")
    def closest(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            vector = text_vector(text) if names else None
            if vector is None:
                found.append((UNKNOWN, 0.0))
                continue
            cosines = matrix @ vector / (np.linalg.norm(vector) or 1)
            best = int(cosines.argmax())
            found.append((names[best], float(np.clip(cosines[best], 0, 1))))
        return pd.DataFrame(found, columns=["lang", "score"])

    return closest(text)
