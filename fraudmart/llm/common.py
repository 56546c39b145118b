"""Helpers shared by the text operators."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, named by ``spark.checkpoint.dir``.

    Only a single-machine session without one gets a temporary folder; a cluster has to
    name a shared folder, because its executors cannot read each other's disks."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Store ``df`` in the checkpoint folder and cut its lineage."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet in the checkpoint folder and read again.

    Cuts the lineage as a checkpoint does, in a fraction of the space for long tables of
    numbers, and later reads fetch only the columns they need."""
    path = f"{checkpoint_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(name: str = "text"):
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


_known_words: dict[str | bytes, int] = {}
_FACTOR, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)


def word_hashes(words: list[str] | list[bytes]) -> np.ndarray:
    """64-bit hash of each word; a worker remembers up to about half a million words."""
    if len(_known_words) > 500_000:
        _known_words.clear()
    for word in set(words).difference(_known_words):
        _known_words[word] = xxhash.xxh64_intdigest(word)
    return np.fromiter(map(_known_words.__getitem__, words), np.uint64, len(words))


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of every run of ``size`` hashed words."""
    total = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for i in range(size):
        total = total * _FACTOR + hashes[i : i + len(total)]
        total ^= total >> _SHIFT
    return total
