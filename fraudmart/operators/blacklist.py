"""Passport blacklist feed: a month-to-date cumulative snapshot.

Each file lists the passports blocked since the 1st of its month. A new month's
first file starts over, so entries of an earlier month end there (monthly
expiry); inside a file, rows dated before the month of its newest entry are
lingering leftovers and are ignored.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.functions.columns import parse_entry_date, remove_spaces
from fraudmart.operators import history as H
from fraudmart.operators.snapshots import dated_rows, first_rows, snapshot_files

KEY = "passport_num"
ATTRS = ("received_dt",)


def clean_blacklist(blacklist_rows: DataFrame) -> DataFrame:
    """Entry date parsed as ``d.M.yyyy`` and passport without spaces."""
    return blacklist_rows.select(
        "file_path",
        "row_no",
        parse_entry_date("entry_date").alias("received_dt"),
        remove_spaces("passport").alias(KEY),
    )


def blacklist_files(accepted: DataFrame) -> DataFrame:
    """Accepted blacklist files, one per snapshot date."""
    return snapshot_files(accepted, "passport_blacklist")


def latest_entry_month(blacklist_rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per accepted blacklist file: ``file_path, snapshot_date, cutoff``, the first
    day of the month of its newest entry (NULL for a file without rows), also where two
    files share a date. The maximum is reduced map-side, so a huge file costs one partial
    aggregate."""
    files = accepted.filter(F.col("category") == "passport_blacklist").select(
        "file_path", F.col("file_date").alias("snapshot_date")
    )
    newest = (
        clean_blacklist(blacklist_rows.join(files.select("file_path"), "file_path", "left_semi"))
        .groupBy("file_path")
        .agg(F.max("received_dt").alias("_newest"))
    )
    return files.join(newest, "file_path", "left").select(
        "file_path", "snapshot_date", F.trunc("_newest", "month").alias("cutoff")
    )


def blacklist_first_rows(blacklist_rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per (snapshot_date, passport_num) after the monthly cut: rows
    dated before the file's newest month are dropped, then the first row wins."""
    files = blacklist_files(accepted)
    cutoffs = latest_entry_month(blacklist_rows, accepted).select("file_path", "cutoff")
    rows = dated_rows(clean_blacklist(blacklist_rows), files)
    rows = rows.join(F.broadcast(cutoffs), "file_path").filter(F.col("received_dt") >= F.col("cutoff"))
    return first_rows(rows, KEY).select("snapshot_date", KEY, *ATTRS, "row_no")


def blacklist_diff(blacklist_rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """Each passport of each snapshot against the previous one."""
    return H.snapshot_diff(
        blacklist_first_rows(blacklist_rows, accepted), blacklist_files(accepted), KEY, ATTRS
    )


def blacklist_history(blacklist_rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """Versioned blacklist rebuilt from all accepted snapshots."""
    return H.versions(blacklist_first_rows(blacklist_rows, accepted), blacklist_files(accepted), KEY, ATTRS)


def blacklist_change_log(blacklist_rows: DataFrame, accepted: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Listing, date correction and withdrawal or expiry of each passport."""
    return H.change_log(blacklist_diff(blacklist_rows, accepted), KEY, ATTRS, run_ts)


def expire_blacklist(blacklist_rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """Entries of an earlier month ended by a new month's snapshot.

    For each file F: passports open just before F whose ``received_dt`` lies
    before F's cutoff end at F's date - whether or not F lists the passport
    again with a date of the new month - once, since a closed version never
    reopens from rows F ignores."""
    files = blacklist_files(accepted)
    dates_ix = H.index_dates(files)
    cutoffs = (
        latest_entry_month(blacklist_rows, accepted)
        .join(files.select("file_path"), "file_path", "left_semi")
        .select("snapshot_date", "cutoff")
    )
    ends = dates_ix.select(
        F.col("snapshot_index").alias("_last_index"), F.col("next_date").alias("snapshot_date")
    ).join(cutoffs, "snapshot_date")
    hist = H.versions_with_bounds(blacklist_first_rows(blacklist_rows, accepted), files, KEY, ATTRS)
    return (
        hist.join(F.broadcast(ends), "_last_index")
        .filter(F.col("received_dt") < F.col("cutoff"))
        .select(KEY, "received_dt", "snapshot_date", "cutoff")
    )


def blocked_on(history: DataFrame, day: _dt.date) -> DataFrame:
    """Passports blocked on ``day``: versions valid at its midnight whose entry
    date lies from the 1st of the day's month to the day itself."""
    first = day.replace(day=1)
    valid = H.state_as_of(history, _dt.datetime(day.year, day.month, day.day))
    return valid.filter(F.col("received_dt").between(F.lit(first), F.lit(day))).select(KEY, "received_dt")
