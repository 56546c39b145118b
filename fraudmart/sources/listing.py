"""Checks on the landing-folder listing, made before any feed data is loaded.

The listing has one row per object in the landing folders (``file_path``,
``file_name``, ``size_bytes``, ``modified_at`` and the decoded ``header``). It
grows with the number of files, not with the data, but every step is still a
DataFrame operation so the same plan runs for a day or for a year of files.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudmart.functions.columns import (
    FILE_NAME_SHAPE,
    parse_file_date,
)
from fraudmart.operators.constraints import rejected
from fraudmart.schemas import FEED_COLUMNS, LOADABLE_EXTENSIONS

FEED_CATEGORIES = tuple(FEED_COLUMNS)


def discover_files(landing: DataFrame, extensions: tuple[str, ...] = LOADABLE_EXTENSIONS) -> DataFrame:
    """Objects a feed load may consume: names ending exactly (case counts) in one
    of ``extensions``. Partial uploads (``.txt.part``) and office documents stay out."""
    cond = F.lit(False)
    for ext in extensions:
        cond = cond | F.col("file_name").endswith(F.lit(ext))
    return landing.filter(cond).select("file_path", "file_name", "size_bytes", "modified_at")


def _name_parts(file_name: Column) -> tuple[Column, Column]:
    """``(category, digits)`` of ``<text><8 digits>.<txt|xlsx>``, NULLs otherwise."""
    matches = file_name.rlike(FILE_NAME_SHAPE)
    text = F.regexp_extract(file_name, FILE_NAME_SHAPE, 1)
    digits = F.regexp_extract(file_name, FILE_NAME_SHAPE, 2)
    category = F.when(text.endswith("_"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)
    return F.when(matches, category), F.when(matches, digits)


def with_name_parts(files: DataFrame) -> DataFrame:
    """Add ``category`` and ``file_date`` parsed from ``file_name``.

    The eight digits before the extension are read as ``DDMMYYYY``; the text
    before them, less one trailing underscore, is the category (case kept, not
    checked). A name without that shape gives NULL for both; digits that are no
    real date (``30022024``) give a NULL date but keep the category."""
    category, digits = _name_parts(F.col("file_name"))
    return files.withColumns({"category": category, "file_date": parse_file_date(digits)})


def parse_file_name(landing: DataFrame) -> DataFrame:
    """Feed category and business date of every discovered file."""
    return with_name_parts(discover_files(landing)).select("file_path", "file_name", "category", "file_date")


def _expected_header(category: Column) -> Column:
    out = F.lit(None).cast("array<string>")
    for cat, cols in FEED_COLUMNS.items():
        out = F.when(category == F.lit(cat), F.array(*[F.lit(c) for c in cols])).otherwise(out)
    return out


def with_header_check(files: DataFrame) -> DataFrame:
    """Add ``missing``, ``unexpected`` and ``is_valid`` from ``header`` and
    ``category``: names compare exactly, order is free, lists are sorted and
    without repeats, and a NULL header misses every expected name."""
    expected = _expected_header(F.col("category"))
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    missing = F.array_sort(F.array_except(expected, header))
    unexpected = F.array_sort(F.array_except(header, expected))
    return files.withColumns(
        {
            "missing": missing,
            "unexpected": unexpected,
            "is_valid": (F.size(missing) == 0) & (F.size(unexpected) == 0),
        }
    )


def validate_headers(landing: DataFrame) -> DataFrame:
    """Header check of every discovered file of a known feed category."""
    files = with_name_parts(discover_files(landing)).join(
        landing.select("file_path", "header"), "file_path"
    )
    return (
        with_header_check(files.filter(F.col("category").isin(*FEED_CATEGORIES)))
        .select("file_path", "category", "missing", "unexpected", "is_valid")
    )


def files_with_bad_rows(terminal_rows: DataFrame, blacklist_rows: DataFrame) -> DataFrame:
    """``(file_path, category)`` of snapshot files holding a row that would be lost:
    a blank terminal id, or a blank passport or an unreadable entry date.

    In a full or cumulative snapshot a dropped row would look like a deletion,
    so such a file is rejected whole. Each side is reduced map-side to distinct
    paths before any shuffle."""
    bad_terminals = (
        terminal_rows.filter(rejected("terminals", "terminal_id"))
        .select("file_path")
        .distinct()
        .withColumn("category", F.lit("terminals"))
    )
    bad_blacklist = (
        blacklist_rows.filter(rejected("passport_blacklist", "passport") | rejected("passport_blacklist", "entry_date"))
        .select("file_path")
        .distinct()
        .withColumn("category", F.lit("passport_blacklist"))
    )
    return bad_terminals.unionByName(bad_blacklist)


def checked_files(landing: DataFrame, terminal_rows: DataFrame, blacklist_rows: DataFrame) -> DataFrame:
    """Every discovered file with its parsed name, header check and ``reason``
    (NULL when accepted). The first reason that applies wins:
    bad_name, bad_date, unknown_category, empty, bad_header, bad_rows."""
    files = with_name_parts(
        landing.filter(F.col("file_path").isNotNull()).select(
            "file_path", "file_name", "size_bytes", "modified_at", "header"
        )
    )
    discovered = discover_files(landing).select("file_path")
    files = files.join(discovered, "file_path", "left_semi")
    files = with_header_check(files)
    bad = files_with_bad_rows(terminal_rows, blacklist_rows).withColumn("has_bad_rows", F.lit(True))
    files = files.join(bad, ["file_path", "category"], "left")
    reason = (
        F.when(F.col("category").isNull(), F.lit("bad_name"))
        .when(F.col("file_date").isNull(), F.lit("bad_date"))
        .when(~F.col("category").isin(*FEED_CATEGORIES), F.lit("unknown_category"))
        .when(
            F.coalesce(F.col("size_bytes"), F.lit(0)) == 0,
            F.lit("empty"),
        )
        .when(F.col("header").isNull(), F.lit("empty"))
        .when(~F.col("is_valid"), F.lit("bad_header"))
        .when(F.coalesce(F.col("has_bad_rows"), F.lit(False)), F.lit("bad_rows"))
    )
    return files.withColumn("reason", reason).drop("has_bad_rows")


def quarantine_files(landing: DataFrame, terminal_rows: DataFrame, blacklist_rows: DataFrame) -> DataFrame:
    """Rejected files with the reason they are kept out of the load."""
    return (
        checked_files(landing, terminal_rows, blacklist_rows)
        .filter(F.col("reason").isNotNull())
        .select("file_path", "file_name", "reason")
    )


def accepted_files(landing: DataFrame, terminal_rows: DataFrame, blacklist_rows: DataFrame) -> DataFrame:
    """Files that pass every check: ``file_path, file_name, category, file_date,
    modified_at, size_bytes``. Only these are ever loaded."""
    return (
        checked_files(landing, terminal_rows, blacklist_rows)
        .filter(F.col("reason").isNull())
        .select("file_path", "file_name", "category", "file_date", "modified_at", "size_bytes")
    )


def unprocessed_files(landing: DataFrame, ledger: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Discovered files whose name is not the name of a ledger file.

    A re-sent file carrying a ledger name is not listed again. When the files
    already rejected by earlier runs are given, their paths are left out too, so
    a rerun does not quarantine the same object twice (a corrected re-send
    arrives under a new path and is still picked up)."""
    files = discover_files(landing).join(
        ledger.select("file_name").distinct(), "file_name", "left_anti"
    )
    if rejected is not None:
        files = files.join(rejected.select("file_path").distinct(), "file_path", "left_anti")
    return files.select("file_path", "file_name")


def files_to_load(landing: DataFrame, ledger: DataFrame, rejected: DataFrame) -> DataFrame:
    """Paths of the discovered files that no run has applied or rejected yet.

    A file sent again under its old name has a new path and is loaded: it may hold
    new rows, and rows that are already stored are skipped by their id."""
    seen = ledger.select("file_path").union(rejected.select("file_path"))
    return discover_files(landing).select("file_path").join(seen, "file_path", "left_anti")


def load_id(file_path: Column) -> Column:
    """Ledger row id: a hash of the object path, equal across reruns."""
    return F.sha2(file_path, 256)


def ledger_rows(accepted: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Ledger rows for loaded files: date, name, category and load time."""
    return accepted.select(
        "file_path",
        "file_name",
        "category",
        "file_date",
        F.lit(run_ts).cast("timestamp_ntz").alias("process_dt"),
        load_id(F.col("file_path")).alias("load_id"),
    )


def rejected_file_rows(rejected: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Rows of the ``rejected_files`` table: file, reason and the run time."""
    return rejected.select(
        "file_path", "file_name", "reason", F.lit(run_ts).cast("timestamp_ntz").alias("process_dt")
    )


def ready_days(accepted: DataFrame, required: int = len(FEED_CATEGORIES)) -> DataFrame:
    """Business days with an accepted file of every feed: ``file_date``,
    ``categories`` (distinct categories with an accepted file that day) and
    ``ready``. Several files of one category count once."""
    return (
        accepted.groupBy("file_date")
        .agg(F.count_distinct("category").alias("categories"))
        .withColumn("ready", F.col("categories") == F.lit(required))
    )
