"""Loading in steps, or again after a stop, gives what one load gives."""

import datetime as dt
import os

import pytest
from data_folders import data_dir
from pyspark.sql import functions as F

from fraudmart.plans import catalog as C
from fraudmart.plans import daily as D
from fraudmart.plans.sources import Sources

RUN = dt.datetime(2024, 4, 11, 7, 0, 0)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def folder():
    """Tables with nulls and repeated keys, where they are at hand."""
    return data_dir("odd") if os.path.isdir(data_dir("odd")) else data_dir("sf0.001")


def test_file_sent_again_between_loads_and_change_logs(spark, folder):
    s = Sources(spark, folder)
    wh = C.fresh_warehouse(spark, "test_steps")
    for until in (dt.date(2024, 3, 28), dt.date(2024, 4, 4), dt.date(2024, 5, 1)):
        arrived = s.landing.filter(F.to_date("modified_at") < F.lit(until))
        feeds = D.Feeds(arrived, s.feed, s.terminal_rows, s.blacklist_rows)
        for load in (D.load_transactions, D.load_terminals, D.load_blacklist):
            load(wh, feeds, RUN)
    assert _rows(D.stored_transactions(wh)) == _rows(C.transactions(spark, folder))
    for name, schema, query in (
        ("terminals_changes", D.TERMINAL_CHANGES, C.terminal_change_log),
        ("blacklist_changes", D.BLACKLIST_CHANGES, C.blacklist_change_log),
    ):
        expected = query(spark, folder).drop("changed_at")
        assert _rows(wh.read_latest(name, schema).select(expected.columns)) == _rows(expected)


def test_days_stay_marked_when_a_load_stops_before_it_stores_rows(spark, small_dir, monkeypatch):
    s = Sources(spark, small_dir)
    wh = C.fresh_warehouse(spark, "test_stop")
    append = type(wh).append

    def stop(self, name, *rest, **options):
        append(self, name, *rest, **options)
        if name == "transactions":
            raise InterruptedError

    monkeypatch.setattr(type(wh), "append", stop)
    with pytest.raises(InterruptedError):
        D.load_transactions(wh, C.feeds_of(s), RUN)
    monkeypatch.undo()
    D.load_transactions(wh, C.feeds_of(s), RUN)
    marked = {r.from_day for r in wh.read("changes", D.CHANGES).collect()}
    assert marked == {r.trans_day for r in D.stored_transactions(wh).select("trans_day").distinct().collect()}
