"""Turning accepted snapshot files into dated, one-row-per-key snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.operators.common import first_per_key


def snapshot_files(accepted: DataFrame, category: str) -> DataFrame:
    """Accepted files of one snapshot category, one per business date:
    ``file_path, snapshot_date, modified_at``. Should a date be delivered twice,
    the later arrival is that date's snapshot."""
    files = accepted.filter(F.col("category") == category).select(
        "file_path", F.col("file_date").alias("snapshot_date"), "modified_at"
    )
    return first_per_key(files, ["snapshot_date"], [F.col("modified_at").desc(), F.col("file_path").desc()])


def dated_rows(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of the given snapshot files with their ``snapshot_date``. The file
    list has one row per snapshot date, so it is broadcast."""
    return rows.join(F.broadcast(files.select("file_path", "snapshot_date")), "file_path")


def first_rows(rows: DataFrame, key: str) -> DataFrame:
    """Resolve repeated keys inside each snapshot: the lowest ``row_no`` wins."""
    return first_per_key(rows, ["snapshot_date", key], ["row_no"])
