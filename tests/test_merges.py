"""Merging snapshots one by one gives the tables of a rebuild."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fraudmart.operators import history as H
from fraudmart.plans import catalog as C
from fraudmart.plans import daily as D
from fraudmart.plans.sources import Sources

RUN = dt.datetime(2024, 4, 11, 7, 0, 0)
FEEDS = [(D.TERMINALS, C.rebuild_terminal_history, "terminal_rows"), (D.BLACKLIST, C.rebuild_blacklist_history, "blacklist_rows")]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("feed,rebuilt,rows", FEEDS, ids=["terminals", "blacklist"])
def test_daily_merges_equal_the_rebuild(spark, small_dir, feed, rebuilt, rows):
    s = Sources(spark, small_dir)
    wh = C.fresh_warehouse(spark, "test_merge")
    late, cut = dt.date(2024, 3, 27), dt.date(2024, 3, 30)
    load = lambda files: D.load_snapshots(wh, feed, getattr(s, rows), RUN, files)
    load(s.accepted.filter((F.col("file_date") < F.lit(cut)) & (F.col("file_date") != F.lit(late))))
    # Across the end of a month, one merge for each date.
    load(s.accepted.filter(F.col("file_date").between(F.lit(cut), F.lit(dt.date(2024, 4, 3)))))
    load(s.accepted.filter(F.col("file_date") == F.lit(late)))
    load(s.accepted.filter(F.col("file_date") > F.lit(dt.date(2024, 4, 3))))
    expected = rebuilt(spark, small_dir)
    assert _rows(D.history(wh, feed).select(expected.columns)) == _rows(expected)
    log = wh.read_latest(f"{feed.name}_changes", feed.changes)
    assert log.count() == log.dropDuplicates([feed.key, "snapshot_date"]).count() > 0


def test_merge_writes_only_what_changed(spark):
    """Made-up terminals: one stays, one moves, one goes, one is new."""
    wh = C.fresh_warehouse(spark, "test_small_merge")
    columns = "terminal_id string, terminal_type string, terminal_city string, terminal_address string"
    snap = lambda *rows: spark.createDataFrame(rows, columns)
    first, second = dt.date(2024, 3, 1), dt.date(2024, 3, 3)
    D.merge_snapshot(wh, D.TERMINALS, snap(("a", "POS", "X", None), ("b", "POS", "X", None), ("c", "ATM", None, "y")), first, RUN)
    new = snap(("a", "POS", "X", None), ("b", "POS", "Y", None), ("d", "ATM", None, "y"))
    written = _rows(D.merge_snapshot(wh, D.TERMINALS, new, second, RUN))
    at, then, end = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 3), dt.datetime(9999, 12, 31, 23, 59, 59)
    assert written == sorted([
        ("b", "POS", "X", None, at, then, False), ("b", "POS", "Y", None, then, end, False),
        ("c", "ATM", None, "y", at, then, True), ("d", "ATM", None, "y", then, end, False),
    ], key=str)
    before = _rows(D.history(wh, D.TERMINALS))
    assert _rows(D.merge_snapshot(wh, D.TERMINALS, new, second, RUN)) == []
    assert _rows(D.history(wh, D.TERMINALS)) == before and len(before) == 5
    log = wh.read_latest("terminals_changes", D.TERMINAL_CHANGES)
    assert sorted(r.operation_type for r in log.collect()) == ["DEL", "INS", "INS", "INS", "INS", "UP"]
    assert H.state_as_of(D.history(wh, D.TERMINALS), then).count() == 3
