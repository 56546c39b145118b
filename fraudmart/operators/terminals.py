"""Terminal snapshot feed: a full list of terminals in service, every day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.operators import history as H
from fraudmart.operators.common import first_per_key
from fraudmart.operators.snapshots import dated_rows, first_rows, snapshot_files
from fraudmart.schemas import TERMINAL_ATTRS

KEY = "terminal_id"


def terminal_files(accepted: DataFrame) -> DataFrame:
    """Accepted terminals files, one per snapshot date."""
    return snapshot_files(accepted, "terminals")


def file_first_rows(terminal_rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per (file_path, terminal_id) of every accepted terminals file, also where
    two files share a date: the first row of the file."""
    files = accepted.filter(F.col("category") == "terminals").select("file_path", F.col("file_date").alias("snapshot_date"))
    first = first_per_key(terminal_rows.join(files, "file_path"), ["file_path", KEY], ["row_no"])
    return first.select("file_path", "snapshot_date", KEY, *TERMINAL_ATTRS, "row_no")


def terminal_first_rows(terminal_rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per (snapshot_date, terminal_id): the first row of the file."""
    rows = dated_rows(terminal_rows, terminal_files(accepted))
    return first_rows(rows, KEY).select("snapshot_date", KEY, *TERMINAL_ATTRS, "row_no")


def terminal_diff(terminal_rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """Each terminal of each snapshot against the previous one, with the values
    the change concerns."""
    return H.snapshot_diff(
        terminal_first_rows(terminal_rows, accepted), terminal_files(accepted), KEY, TERMINAL_ATTRS
    )


def terminal_history(terminal_rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """Versioned terminal table rebuilt from all accepted snapshots."""
    return H.versions(
        terminal_first_rows(terminal_rows, accepted), terminal_files(accepted), KEY, TERMINAL_ATTRS
    )


def current_terminals(terminal_rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """Current-state terminal table after the latest snapshot."""
    rows = terminal_first_rows(terminal_rows, accepted)
    files = terminal_files(accepted)
    diff = H.snapshot_diff(rows, files, KEY, TERMINAL_ATTRS)
    return H.current_state(rows, files, diff, KEY, TERMINAL_ATTRS)


def terminal_change_log(terminal_rows: DataFrame, accepted: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Audit log of terminal inserts, updates and deletions."""
    return H.change_log(terminal_diff(terminal_rows, accepted), KEY, TERMINAL_ATTRS, run_ts)


def terminal_city_moves(history: DataFrame) -> DataFrame:
    """Terminals whose city changed between consecutive versions."""
    return H.version_moves(history, KEY, "terminal_city", "old_city", "new_city")


def with_history_id(history: DataFrame) -> DataFrame:
    """Terminal history rows with a stable ``history_id``."""
    return history.withColumn("history_id", H.history_id(KEY, "effective_from"))
