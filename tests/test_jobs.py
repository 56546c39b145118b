"""The daily jobs: replay safety, incremental runs and streaming equal the
one-pass batch queries."""

import datetime as dt

from pyspark.sql import functions as F

from fraudmart.plans import catalog as C
from fraudmart.plans import daily as D
from fraudmart.plans.sources import Sources
from fraudmart.streaming.alerts import current_alerts
from fraudmart.streaming.ingest import process_arrivals

RUN = dt.datetime(2024, 4, 11, 7, 0, 0)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is not None, str(v)) for v in t))


def test_daily_run_equals_report_and_rerun_changes_nothing(spark, small_dir):
    s = Sources(spark, small_dir)
    wh = C.fresh_warehouse(spark, "test_daily")
    first = _rows(D.daily_run(wh, C.feeds_of(s), C.dimensions_of(s), RUN))
    assert first == _rows(C.fraud_report(spark, small_dir))
    tx = _rows(D.stored_transactions(wh))
    ledger = D.ledger(wh).count()
    again = _rows(D.daily_run(wh, C.feeds_of(s), C.dimensions_of(s), RUN))
    assert again == first
    assert _rows(D.stored_transactions(wh)) == tx
    assert D.ledger(wh).count() == ledger


def test_arrival_order_runs_equal_one_run(spark, small_dir):
    s = Sources(spark, small_dir)
    wh = C.fresh_warehouse(spark, "test_split")
    D.load_dimensions(wh, C.dimensions_of(s), RUN)
    days = sorted({r["d"] for r in s.landing.select(F.to_date("modified_at").alias("d")).collect()})
    cuts = [days[len(days) // 3], days[2 * len(days) // 3], days[-1] + dt.timedelta(days=1)]
    for cut in cuts:
        batch = s.landing.filter(F.to_date("modified_at") < F.lit(cut))
        process_arrivals(wh, D.Feeds(batch, s.feed, s.terminal_rows, s.blacklist_rows), RUN, report=True, alert_rules=("city_hop", "amount_probing"))
    assert _rows(D.current_report(wh)) == _rows(C.fraud_report(spark, small_dir))
    assert _rows(D.stored_transactions(wh)) == _rows(C.transactions(spark, small_dir))
    assert _rows(D.terminal_history(wh).drop("history_id")) == _rows(C.rebuild_terminal_history(spark, small_dir))
    assert _rows(D.blacklist_history(wh)) == _rows(C.rebuild_blacklist_history(spark, small_dir))
    assert _rows(current_alerts(wh, "city_hop")) == _rows(C.fraud_city_hop_cross_day(spark, small_dir))
    assert _rows(current_alerts(wh, "amount_probing")) == _rows(C.fraud_amount_probing_cross_day(spark, small_dir))
    finished = D.report_runs(wh).select("report_period").distinct().count()
    ready = C.ready_days(spark, small_dir).filter("ready").count()
    assert finished == ready


def test_stop_before_ledger_then_rerun_adds_nothing_twice(spark, small_dir):
    assert _rows(C.resume_after_stop(spark, small_dir)) == _rows(C.transactions(spark, small_dir))


def test_rejected_files_and_rows_are_recorded_once(spark, small_dir):
    s = Sources(spark, small_dir)
    wh = C.fresh_warehouse(spark, "test_rejects")
    for _ in range(2):
        D.load_transactions(wh, C.feeds_of(s), RUN)
    rejected = wh.read("rejected_files", D.REJECTED_FILES)
    assert rejected.count() == rejected.select("file_path").distinct().count()
    assert _rows(rejected.select("file_path", "file_name", "reason")) == _rows(C.quarantine_files(spark, small_dir))
    rows = wh.read("rejected_rows", D.REJECTED_ROWS).select("file_path", "row_no", "transaction_id", "violations")
    assert _rows(rows) == _rows(C.check_transaction_rows(spark, small_dir))


def test_incremental_report_reruns_no_finished_day(spark, small_dir):
    added = C.incremental_report_job(spark, small_dir)
    assert _rows(added) == _rows(C.incremental_report(spark, small_dir))
