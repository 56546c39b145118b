"""Exact duplicates: texts that are equal once ASCII white space is deleted.

Copies are combined in three steps that all compare the whole content, never the
digest alone: inside each input partition (Spark's partial aggregation), then per
digest and salt, then over the salts. A text that fills a third of the table thus
reaches any later task as one row per input partition at most."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudmart.llm.common import text_or_empty

SPACE = r"[\x20\x09-\x0D]+"
#: Copies of one text are first merged in this many separate groups.
SALTS = 16
#: Longest text first, then smallest id, as one number: length * 2^64 + (2^63 - 1 - id).
_STEP = "18446744073709551616BD"
_TOP = "9223372036854775807BD"


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def exact_duplicates(
    docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = SALTS
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, digest``.

    Of equal texts the one with the most code points stays, then the smallest id.
    A null text counts as empty, and all empty texts are copies of each other.
    Rows that repeat an id are counted and returned as often as they occur. A null
    id comes last in ties. Other columns of ``docs`` are ignored; an empty table
    gives an empty result."""
    rows = docs.select("doc_id", text_or_empty().alias("text")).select(
        "doc_id", F.length("text").alias("size"), F.regexp_replace("text", SPACE, "").alias("content")
    )
    address = [
        digest(F.col("content")).alias("digest"),
        F.xxhash64("content").alias("second_digest"),
        F.length("content").alias("content_size"),
    ]
    place = F.expr(
        f"cast(size as decimal(10, 0)) * {_STEP} + ({_TOP} - cast(coalesce(doc_id, {_TOP}) as decimal(19, 0)))"
    )
    salted = (
        rows.select(
            *address, "content", place.alias("place"), (F.spark_partition_id() % salts).alias("salt")
        )
        .groupBy("digest", "second_digest", "content_size", "salt", "content")
        .agg(F.max("place").alias("place"), F.count("*").alias("n"))
    )
    groups = (
        salted.groupBy("digest", "second_digest", "content_size", "content")
        .agg(F.max("place").alias("place"), F.sum("n").alias("group_size"))
        .select(
            "digest",
            "second_digest",
            "content_size",
            "group_size",
            F.expr(f"nullif(cast({_TOP} - place % {_STEP} as bigint), {_TOP})").alias("keep_id"),
        )
    )
    members = rows.select("doc_id", *address)
    return members.join(groups, ["digest", "second_digest", "content_size"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest",
    )
