"""With larger tables come more tasks, not larger ones."""

import datetime as dt

import pytest

from fraudmart.operators import common
from fraudmart.operators import transactions as TX
from fraudmart.plans import catalog as C
from fraudmart.plans import daily as D
from fraudmart.plans.sources import Sources


@pytest.mark.parametrize("name, key", [("transactions", "trans_id"), ("duplicate_transactions", "transaction_id"), ("previous_attempts", "card_num")])
def test_tasks_grow_in_number(spark, small_dir, monkeypatch, name, key):
    plain = getattr(C, name)(spark, small_dir)
    monkeypatch.setattr(common, "TASK_ROWS", 100)
    many = getattr(C, name)(spark, small_dir)
    lines = [x for x in many._jdf.queryExecution().executedPlan().toString().splitlines() if f"Exchange hashpartitioning({key}" in x]
    tasks = [int(x.split("REPARTITION_BY_NUM")[0].rsplit("), ", 1)[0].rsplit(", ", 1)[1]) for x in lines if "REPARTITION_BY_NUM" in x]
    assert tasks and min(tasks) > 20
    assert plain.count() == many.count() > 0
    assert plain.exceptAll(many).isEmpty()


def test_a_load_parses_new_files_only(spark, small_dir, monkeypatch):
    s, read = Sources(spark, small_dir), []
    accepted_rows = TX.accepted_transaction_rows
    monkeypatch.setattr(TX, "accepted_transaction_rows", lambda feed, files: read.append(feed) or accepted_rows(feed, files))
    first = s.landing.filter("modified_at < timestamp_ntz'2024-03-25 00:00:00'")
    wh = C.fresh_warehouse(spark, "test_new_files")
    D.load_transactions(wh, D.Feeds(first, s.feed, s.terminal_rows, s.blacklist_rows), dt.datetime(2024, 4, 11, 6, 30))
    new = {r[0] for r in first.select("file_path").collect()}
    for feed in read:
        assert {r[0] for r in feed.select("file_path").distinct().collect()} <= new
    assert read


def test_many_rows_are_not_merged_into_few_tasks(spark, monkeypatch):
    monkeypatch.setattr(common, "TASK_ROWS", 100)
    rows = spark.range(300)
    assert common.spread(rows, "id", rows=300).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert common.spread(rows, "id", rows=99) is rows


def test_a_large_load_writes_each_bucket_in_parts(spark, small_dir, monkeypatch):
    s, counts = Sources(spark, small_dir), []
    for task_rows in (common.TASK_ROWS, 50):
        monkeypatch.setattr(common, "TASK_ROWS", task_rows)
        wh = C.fresh_warehouse(spark, "test_bucket_parts")
        D.load_transactions(wh, C.feeds_of(s), dt.datetime(2024, 4, 11, 6, 30))
        files = D.stored_transactions(wh).select("_metadata.file_name", "trans_id").distinct()
        counts.append((files.select("file_name").distinct().count(), files.count()))
        # Every id is found again in its bucket.
        assert TX.append_new_transactions(wh.bucketed("transactions", D.TRANSACTIONS, "trans_id", "trans_day"), s.transaction_rows).isEmpty()
    (few, rows), (many, same) = counts
    assert many > few and rows == same > 0


def test_repeated_ids_are_found_in_as_many_tasks_as_the_session_has(spark, small_dir, monkeypatch):
    s = Sources(spark, small_dir)
    monkeypatch.setattr(common, "TASK_ROWS", s.feed.count() // 3)
    plan = TX.duplicate_transactions(s.feed, s.accepted)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
