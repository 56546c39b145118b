"""Feed files that lie in a table as bytes, one row per file.

``objects`` has ``file_path, file_name, modified_at`` and ``content``. Text files are
decoded by Spark's own functions; workbooks, for which Spark has none, in Python on the
executors. Both become rows of cells, the first row with the column names, and from there
on columns are found by name. A file that cannot be used is given a reason and does not
stop the others."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudmart.functions.columns import parse_file_date
from fraudmart.operators import blacklist as BL
from fraudmart.operators import transactions as TX
from fraudmart.operators.common import first_per_key, materialize
from fraudmart.schemas import FEED_COLUMNS, TERMINAL_ATTRS, TRANSACTION_COLUMNS
from fraudmart.sources.listing import files_with_bad_rows, with_header_check
from fraudmart.sources.readers import ship_decoder
from fraudmart.sources.xlsx import read_first_sheet

#: Eight digits before the extension, and the category before them.
NAME = r"(?s)^(.*?)_?([0-9]{8})\.[^.]*$"
#: A field after its semicolon: quoted, with doubled quotes inside, or plain.
FIELD = r';("[^"]*(?:""[^"]*)*"|[^;]*)'


def text_rows(content: Column) -> Column:
    """Rows of fields of a text file: UTF-8, maybe with a byte order mark, lines ending in
    LF or CRLF, fields separated by semicolons. Empty fields are NULL."""
    text = F.regexp_replace(content.cast("string"), "^\ufeff", "")
    lines = F.filter(F.split(text, "\r?\n"), lambda line: line != "")

    def value(field: Column) -> Column:
        inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(field.startswith('"') & field.endswith('"') & (F.length(field) > 1), inner).otherwise(field), F.lit(""))

    return F.transform(lines, lambda line: F.transform(F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(FIELD), F.lit(1)), value))


def _sheets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        sheets = []
        for content in files["content"]:
            try:
                sheets.append([cells for _, cells in read_first_sheet(content)])
            except Exception:  # whatever is wrong with a workbook, the others are read
                sheets.append(None)
        yield files.drop(columns="content").assign(cells=sheets)


def decoded_files(objects: DataFrame) -> DataFrame:
    """``file_path, file_name, modified_at, category, file_date, reason, cells`` of every
    file. ``reason`` is the first that applies of bad_name, bad_date, unknown_category,
    empty, unreadable, bad_header and bad_rows; NULL for an accepted file."""
    name = F.col("file_name")
    category = F.nullif(F.regexp_extract(name, NAME, 1), F.lit(""))
    of_feed = (category.isin("terminals", "passport_blacklist") & name.endswith(".xlsx")) | (
        (category == "transactions") & name.endswith(".txt")
    )
    date = parse_file_date(F.nullif(F.regexp_extract(name, NAME, 2), F.lit("")))
    reason = (
        F.when(~name.rlike(NAME), "bad_name")
        .when(date.isNull(), "bad_date")
        .when(~F.coalesce(of_feed, F.lit(False)), "unknown_category")
        .when(F.coalesce(F.length("content"), F.lit(0)) == 0, "empty")
    )
    named = objects.select("file_path", "file_name", "modified_at", category.alias("category"), date.alias("file_date"), reason.alias("reason"), "content")
    usable, is_text = F.col("reason").isNull(), name.endswith(".txt")
    texts = named.where(usable & is_text).withColumn("cells", text_rows(F.col("content"))).drop("content")
    ship_decoder()
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema)
    sheets = named.where(usable & ~is_text).mapInPandas(_sheets, schema)
    unusable = named.where(~usable).withColumn("cells", F.lit(None).cast("array<array<string>>")).drop("content")
    files = with_header_check(texts.unionByName(sheets).withColumn("header", F.get("cells", F.lit(0))))
    reason = F.when(F.col("cells").isNull(), "unreadable").when(F.col("header").isNull(), "empty").when(~F.col("is_valid"), "bad_header")
    checked = files.withColumn("reason", reason).select(unusable.columns).unionByName(unusable)
    wrong = files_with_bad_rows(feed_rows(checked, "terminals"), feed_rows(checked, "passport_blacklist").withColumnRenamed("date", "entry_date"))
    checked = checked.join(wrong.withColumn("wrong", F.lit(True)), ["file_path", "category"], "left")
    return checked.select(
        "file_path", "file_name", "modified_at", "category", "file_date",
        F.coalesce("reason", F.when(F.col("wrong"), "bad_rows")).alias("reason"), "cells",
    )


def feed_rows(files: DataFrame, category: str) -> DataFrame:
    """The rows of all accepted files of a feed, its columns found by name."""
    accepted = files.where(F.col("reason").isNull() & (F.col("category") == category))
    header = F.get("cells", F.lit(0))
    rows = accepted.select(
        "file_path", "file_date", "modified_at", header.alias("header"), F.posexplode("cells").alias("row_no", "row")
    ).where("row_no > 0")
    values = [F.get("row", (F.array_position("header", F.lit(c)) - 1).cast("int")).alias(c) for c in FEED_COLUMNS[category]]
    return rows.select("file_path", "file_date", "modified_at", F.col("row_no").cast("long").alias("row_no"), *values)


def stored_files(objects: DataFrame, folder: str) -> DataFrame:
    """:func:`decoded_files` written once under ``folder``, so that workbooks are decoded once."""
    return materialize(decoded_files(objects), folder)


def kept_transactions(files: DataFrame) -> DataFrame:
    """The row that is kept of each transaction, with the file it came from."""
    return TX.kept_transaction_rows(feed_rows(files, "transactions")).select("file_path", *TRANSACTION_COLUMNS)


def terminals(files: DataFrame) -> DataFrame:
    """One row per accepted file and terminal: the first of the sheet."""
    first = first_per_key(feed_rows(files, "terminals"), ["file_path", "terminal_id"], ["row_no"])
    return first.select("file_path", "file_date", "terminal_id", *TERMINAL_ATTRS)


def blacklist(files: DataFrame) -> DataFrame:
    """One row per accepted file and passport: the first of the sheet."""
    rows = feed_rows(files, "passport_blacklist").withColumnRenamed("date", "entry_date")
    cleaned = BL.clean_blacklist(rows).join(files.select("file_path", "file_date"), "file_path")
    return first_per_key(cleaned, ["file_path", BL.KEY], ["row_no"]).select("file_path", "file_date", BL.KEY, *BL.ATTRS)
