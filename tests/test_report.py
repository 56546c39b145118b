import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fraudmart.operators import report as RP
from fraudmart.plans import catalog as C
from fraudmart.schemas import OPEN_END, TRANSACTIONS

RUN = dt.datetime(2024, 4, 11, 7, 0, 0)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is not None, str(v)) for v in t))


def test_report_over_days_equals_union_of_one_day_reports(spark, small_dir):
    whole = _rows(C.fraud_report(spark, small_dir))
    days = [r["file_date"] for r in C.ready_days(spark, small_dir).filter("ready").collect()]
    parts = []
    for day in days:
        parts += _rows(C.fraud_report_for_day(spark, small_dir, day=day))
    assert sorted(parts, key=lambda t: tuple((v is not None, str(v)) for v in t)) == whole


def test_one_success_with_every_problem_gives_one_row_per_label(spark):
    day = dt.date(2024, 3, 2)
    ts = dt.datetime(2024, 3, 2, 12, 0, 0)
    tx = spark.createDataFrame(
        [("1", ts, day, "C1", "PAYMENT", "SUCCESS", "T1", Decimal("10.00")),
         ("2", ts, day, "C9", "PAYMENT", "SUCCESS", "T1", Decimal("10.00"))],
        TRANSACTIONS,
    )
    # made-up holder with an expired passport that is also blacklisted, on an ended contract
    owners = spark.createDataFrame(
        [("C1", "A1", dt.date(2024, 3, 1), "H1", "1000 000001", "1000000001", dt.date(2024, 3, 1), "Ф И ", "+7")],
        "card_num string, account string, account_valid_to date, client_id string, passport_num string, "
        "passport_key string, passport_valid_to date, fio string, phone string",
    )
    terminals = spark.createDataFrame(
        [("T1", "POS", "A", "a", dt.datetime(2024, 3, 1), OPEN_END, False)],
        "terminal_id string, terminal_type string, terminal_city string, terminal_address string, "
        "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg boolean",
    )
    blacklist = spark.createDataFrame(
        [("1000000001", dt.date(2024, 3, 2), dt.datetime(2024, 3, 2), OPEN_END, False)],
        "passport_num string, received_dt date, effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg boolean",
    )
    days = spark.createDataFrame([(day,)], "file_date date")
    report = RP.fraud_report(tx, owners, terminals, blacklist, days, RUN)
    got = sorted((r["passport"], r["event_type"], r["fio"]) for r in report.collect())
    assert got == [("1000 000001", "contract_invalid", "Ф И "), ("1000 000001", "passport_invalid", "Ф И ")]


def test_a_day_completed_after_a_later_day_is_still_reported(spark, small_dir):
    from fraudmart.plans import daily as D
    from fraudmart.plans.sources import Sources

    s = Sources(spark, small_dir)
    wh = C.fresh_warehouse(spark, "test_late_day")
    D.load_dimensions(wh, C.dimensions_of(s), RUN)
    ready = sorted(r["file_date"] for r in C.ready_days(spark, small_dir).filter("ready").collect())
    held_back = ready[2]
    # every file except the held-back day's blacklist file
    first = s.landing.filter(~(F.col("file_name") == f"passport_blacklist_{held_back:%d%m%Y}.xlsx"))
    D.load_feeds(wh, D.Feeds(first, s.feed, s.terminal_rows, s.blacklist_rows), RUN)
    D.incremental_report(wh, RUN)
    finished = {r["report_period"] for r in D.report_runs(wh).collect()}
    assert held_back not in finished and ready[3] in finished
    D.load_feeds(wh, C.feeds_of(s), RUN)
    D.incremental_report(wh, RUN)
    assert _rows(D.current_report(wh)) == _rows(C.fraud_report(spark, small_dir))
