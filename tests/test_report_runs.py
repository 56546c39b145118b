"""Report days that are reopened, rewritten or corrected, against reports computed from
just the files that each run knew."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fraudmart.plans import catalog as C
from fraudmart.plans.sources import Sources

DAY, FIRST, LAST = dt.date(2024, 3, 27), C.FIRST_RUN_TS, C.REPORT_RUN_TS


def _known(spark, folder, before):
    s = Sources(spark, folder)
    s._tables["landing_files"] = spark.read.parquet(f"{folder}/landing_files.parquet").filter(F.col("modified_at") < F.lit(before))
    return s


def _report(s, run_ts):
    return C._report(s, s.ready(), run_ts)


@pytest.fixture(scope="module")
def early(spark, small_dir):
    s = _known(spark, small_dir, FIRST)
    return s, [tuple(r) for r in _report(s, FIRST).collect()]


def test_only_the_chosen_day_is_rewritten(spark, small_dir, early):
    day = [tuple(r) for r in C.fraud_report_for_day(spark, small_dir, DAY, LAST).collect()]
    expected = [r for r in early[1] if r[-1] != DAY] + day
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in C.rewrite_report_day(spark, small_dir).collect())


def test_days_reopen_if_and_only_if_their_inputs_changed(spark, small_dir, early):
    known, rows = early
    s = Sources(spark, small_dir)
    first = {r.file_date for r in known.ready().collect()}
    ready = {r.file_date for r in s.ready().collect()}
    new = s.transactions.join(known.transactions.select("trans_id"), "trans_id", "left_anti").select("trans_day").distinct()
    changed = {r.trans_day for r in new.collect()}
    files = s.accepted.filter((F.col("modified_at") >= F.lit(FIRST)) & (F.col("category") != "transactions"))
    changed |= {r.file_date for r in files.collect()}
    final = [r.report_period for r in C.fraud_report(spark, small_dir).collect()]
    expected = {(d, FIRST, sum(r[-1] == d for r in rows), False) for d in first}
    expected |= {(d, LAST, final.count(d), d in first) for d in (ready - first) | (ready & changed)}
    assert {tuple(r) for r in C.report_reopen_after_late_file(spark, small_dir).collect()} == expected


def test_corrections_are_the_difference_to_the_published_day(spark, small_dir):
    found = [tuple(r) for r in C.report_corrections(spark, small_dir).collect()]
    final = {(r.report_period, r.passport, r.event_dt, r.event_type) for r in C.fraud_report(spark, small_dir).collect()}
    runs = sorted({r[1] for r in found})
    assert runs
    for run in {runs[0], runs[-1]}:
        ready = {r.file_date for r in _known(spark, small_dir, run).ready().collect()}
        before = {r.file_date for r in _known(spark, small_dir, run - dt.timedelta(days=1)).ready().collect()}
        known = _known(spark, small_dir, run)
        published = {(r.report_period, r.passport, r.event_dt, r.event_type) for r in _report(known, run).collect()}
        days = ready - before
        expected = {(d, run, p, t, e, "withdrawn") for d, p, t, e in published - final if d in days}
        expected |= {(d, run, p, t, e, "added") for d, p, t, e in final - published if d in days}
        assert {r for r in found if r[1] == run} == expected
