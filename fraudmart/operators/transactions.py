"""Transaction feed: typing, row checks, first-copy de-duplication and summaries.

A transaction id may arrive several times: repeated lines, a re-sent file, a
late copy in the next day's file. The stored table keeps exactly one row per
id, the one from the earliest-arrived file and then the lowest line number, so
loading the files one by one in arrival order gives the same table as loading
them all at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudmart.functions.columns import parse_amount, parse_timestamp
from fraudmart.operators.common import first_per_key, spread
from fraudmart.operators.constraints import rejected
from fraudmart.schemas import TRANSACTION_COLUMNS

RAW_ATTRS = ("transaction_date", "amount", "card_num", "oper_type", "oper_result", "terminal")


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Type and rename every feed row; nothing is dropped or de-duplicated."""
    return raw.select(
        "file_path",
        "row_no",
        F.col("transaction_id").alias("trans_id"),
        parse_timestamp("transaction_date").alias("trans_date"),
        parse_amount("amount").alias("amt"),
        "card_num",
        "oper_type",
        "oper_result",
        "terminal",
    )


def violations() -> Column:
    """Row violations in a fixed order: ``trans_id_missing``, ``trans_date_invalid``.

    A NULL amount or an unknown card, terminal or result is not a violation."""
    return F.array_compact(
        F.array(
            F.when(rejected("transactions", "transaction_id"), F.lit("trans_id_missing")),
            F.when(rejected("transactions", "transaction_date"), F.lit("trans_date_invalid")),
        )
    )


def is_valid() -> Column:
    """Whether a row has no :func:`violations`; far cheaper than listing them."""
    return ~(rejected("transactions", "transaction_id") | rejected("transactions", "transaction_date"))


def accepted_transaction_rows(feed: DataFrame, accepted: DataFrame) -> DataFrame:
    """Feed rows of accepted transactions files, with the file's ``modified_at``
    and ``file_date``. ``accepted`` is small (one row per file)."""
    files = accepted.filter(F.col("category") == "transactions").select(
        "file_path", "modified_at", "file_date"
    )
    return feed.join(files, "file_path")


def check_transaction_rows(feed: DataFrame, accepted: DataFrame) -> DataFrame:
    """Rejected rows of accepted transactions files with their violations."""
    rows = accepted_transaction_rows(feed, accepted)
    return (
        rows.filter(~is_valid())
        .select(
            "file_path",
            "row_no",
            "transaction_id",
            violations().alias("violations"),
        )
    )


def valid_transaction_rows(rows: DataFrame) -> DataFrame:
    """Rows without violations, typed: raw columns plus ``trans_id``,
    ``trans_date``, ``trans_day`` and ``amt``."""
    trans_date = parse_timestamp("transaction_date")
    return (
        rows.filter(is_valid())
        .withColumns(
            {
                "trans_id": F.col("transaction_id"),
                "trans_date": trans_date,
                "amt": parse_amount("amount"),
            }
        )
        .withColumn("trans_day", F.to_date("trans_date"))
    )


def kept_transaction_rows(rows: DataFrame) -> DataFrame:
    """The one row kept per ``trans_id`` among valid ``rows`` (which carry
    ``modified_at``): earliest file, then lowest line. Keeps the source columns
    ``file_path``, ``row_no``, ``modified_at`` and ``file_date`` for summaries."""
    # Shuffled before the ranking: copies of an id are few, so to rank the rows of each file
    # split first would sort every row twice, in tasks as large as the splits.
    valid = spread(valid_transaction_rows(rows).repartition("trans_id"), "trans_id", rows=rows.count())
    return first_per_key(valid, ["trans_id"], ["modified_at", "file_path", "row_no"])


def load_transactions(feed: DataFrame, accepted: DataFrame) -> DataFrame:
    """The transactions table: one typed row per id from accepted files."""
    kept = kept_transaction_rows(accepted_transaction_rows(feed, accepted))
    return kept.select(*TRANSACTION_COLUMNS)


def append_new_transactions(stored: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Idempotent append: kept rows of a new batch whose ids are not stored yet.

    ``batch_rows`` are feed rows of the batch's accepted files (with
    ``modified_at``). Only the stored id column is read."""
    kept = kept_transaction_rows(batch_rows).select(*TRANSACTION_COLUMNS)
    return kept.join(stored.select("trans_id"), "trans_id", "left_anti")


def daily_load_summary(feed: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per accepted transactions file: rows read, rejected, kept and repeated."""
    rows = accepted_transaction_rows(feed, accepted)
    bad = ~is_valid()
    counts = rows.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(bad, F.lit(1))).alias("rows_rejected"),
    )
    loaded = kept_transaction_rows(rows).groupBy("file_path").agg(F.count(F.lit(1)).alias("rows_loaded"))
    files = accepted.filter(F.col("category") == "transactions").select("file_path")
    out = files.join(counts, "file_path", "left").join(loaded, "file_path", "left")
    out = out.fillna(0, subset=["rows_read", "rows_rejected", "rows_loaded"])
    return out.select(
        "file_path",
        "rows_read",
        "rows_rejected",
        "rows_loaded",
        (F.col("rows_read") - F.col("rows_rejected") - F.col("rows_loaded")).alias("rows_repeated"),
    )


def duplicate_transactions(feed: DataFrame, accepted: DataFrame) -> DataFrame:
    """Ids delivered more than once among valid rows of accepted files: how many
    copies, in how many files, and whether the copies disagree (NULLs equal)."""
    rows = accepted_transaction_rows(feed, accepted)
    rows = spread(rows.filter(is_valid()), "transaction_id", rows=rows.count())
    payload = F.struct(*[F.col(c) for c in RAW_ATTRS])
    return (
        rows.groupBy(F.col("transaction_id").alias("trans_id"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file_path").alias("files"),
            F.min(payload).alias("_lo"),
            F.max(payload).alias("_hi"),
        )
        .filter(F.col("copies") >= 2)
        .select("trans_id", "copies", "files", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"))
    )


def transactions_for_days(tx: DataFrame, days: list) -> DataFrame:
    """Transactions made on the given calendar days, whatever file carried them.
    On the day-partitioned table this prunes to the listed partitions."""
    return tx.filter(F.col("trans_day").isin(*days))
