import datetime as dt

from fraudmart.schemas import FEED_COLUMNS, LANDING_FILES
from fraudmart.sources import listing as L

T0 = dt.datetime(2024, 3, 2, 6, 0, 0)
TX = list(FEED_COLUMNS["transactions"])
TM = list(FEED_COLUMNS["terminals"])
BLK = ["date", "passport"]


def _landing(spark, rows):
    return spark.createDataFrame(
        [(f"landing/{i:02d}/{n}", n, size, T0 + dt.timedelta(minutes=i), h) for i, (n, size, h) in enumerate(rows)],
        LANDING_FILES,
    )


def _empty_rows(spark):
    t = spark.createDataFrame([], "terminal_id string, terminal_type string, terminal_city string, terminal_address string, file_path string, row_no long")
    b = spark.createDataFrame([], "entry_date string, passport string, file_path string, row_no long")
    return t, b


def test_discover_keeps_only_txt_and_xlsx(spark):
    landing = _landing(spark, [("transactions_01032024.txt", 10, TX), ("transactions_01032024.txt.part", 5, None), ("Справка.docx", 9, None), ("X.TXT", 3, None)])
    assert [r["file_name"] for r in L.discover_files(landing).collect()] == ["transactions_01032024.txt"]


def test_reordered_header_is_valid_extra_column_is_not(spark):
    landing = _landing(spark, [("terminals_01032024.xlsx", 10, list(reversed(TM))), ("passport_blacklist_01032024.xlsx", 10, BLK + ["comment"]), ("transactions_01032024.txt", 10, TX[:-1] + ["terminal_id"])])
    got = {r["file_path"].split("/")[-1]: r for r in L.validate_headers(landing).collect()}
    assert got["terminals_01032024.xlsx"]["is_valid"]
    assert got["passport_blacklist_01032024.xlsx"]["unexpected"] == ["comment"]
    assert got["transactions_01032024.txt"]["missing"] == ["terminal"]
    assert got["transactions_01032024.txt"]["unexpected"] == ["terminal_id"]


def test_quarantine_reasons_in_order(spark):
    terminals, blacklist = _empty_rows(spark)
    landing = _landing(
        spark,
        [
            ("terminals.xlsx", 10, TM),
            ("terminals_31022024.xlsx", 10, TM),
            ("chargebacks_01032024.txt", 10, ["a"]),
            ("transactions_02032024.txt", 0, None),
            ("transactions_03032024.txt", 10, None),
            ("passport_blacklist_01032024.xlsx", 10, BLK + ["comment"]),
            ("passport_blacklist_02032024.xlsx", 10, BLK),
            ("terminals_01032024.xlsx", 10, TM),
            ("transactions_01032024.txt", 10, TX),
        ],
    )
    # one blacklist row with an impossible date, made up for the test
    blacklist = spark.createDataFrame(
        [("31.04.2024", "1000 000001", "landing/06/passport_blacklist_02032024.xlsx", 1)],
        "entry_date string, passport string, file_path string, row_no long",
    )
    got = {r["file_name"]: r["reason"] for r in L.quarantine_files(landing, terminals, blacklist).collect()}
    assert got == {
        "terminals.xlsx": "bad_name",
        "terminals_31022024.xlsx": "bad_date",
        "chargebacks_01032024.txt": "unknown_category",
        "transactions_02032024.txt": "empty",
        "transactions_03032024.txt": "empty",
        "passport_blacklist_01032024.xlsx": "bad_header",
        "passport_blacklist_02032024.xlsx": "bad_rows",
    }
    accepted = {r["file_name"] for r in L.accepted_files(landing, terminals, blacklist).collect()}
    assert accepted == {"terminals_01032024.xlsx", "transactions_01032024.txt"}


def test_three_transaction_files_are_not_a_ready_day(spark):
    terminals, blacklist = _empty_rows(spark)
    landing = _landing(spark, [(f"transactions_01032024.txt", 10, TX)] * 3 + [("terminals_02032024.xlsx", 1, TM), ("transactions_02032024.txt", 1, TX), ("passport_blacklist_02032024.xlsx", 1, BLK)])
    ready = {r["file_date"]: (r["categories"], r["ready"]) for r in L.ready_days(L.accepted_files(landing, terminals, blacklist)).collect()}
    assert ready == {dt.date(2024, 3, 1): (1, False), dt.date(2024, 3, 2): (3, True)}


def test_unprocessed_skips_ledger_names(spark):
    landing = _landing(spark, [("transactions_01032024.txt", 10, TX), ("transactions_01032024.txt", 10, TX), ("transactions_02032024.txt", 10, TX)])
    ledger = landing.limit(1)
    got = sorted(r["file_name"] for r in L.unprocessed_files(landing, ledger).collect())
    assert got == ["transactions_02032024.txt"]
