import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fraudmart.functions import columns as C
from fraudmart.sources import listing as L


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_amount_decimal_comma_and_junk(spark):
    got = _one(spark, C.parse_amount, ["1046,40", "100", "12.50", "abc", "1 250,00", "12,3,4", "-", "н/д", "", " 5,5 ", None])
    assert got == [Decimal("1046.40"), Decimal("100.00"), Decimal("12.50"), None, None, None, None, None, None, Decimal("5.50"), None]


def test_parse_timestamp_is_strict(spark):
    got = _one(spark, C.parse_timestamp, ["2024-03-05 10:00:00", "2024-03-32 10:00:00", "2024-3-5 10:00:00", "30.03.2024 12:00", "", None, "2024-04-31 25:61:00"])
    assert got == [dt.datetime(2024, 3, 5, 10, 0, 0), None, None, None, None, None, None]


def test_parse_entry_date_accepts_one_or_two_digits(spark):
    got = _one(spark, C.parse_entry_date, ["15.3.2024", "15.03.2024", "1.4.2024", "31.04.2024", "015.3.2024", "2024-03-15", None])
    assert got == [dt.date(2024, 3, 15), dt.date(2024, 3, 15), dt.date(2024, 4, 1), None, None, None, None]


def test_remove_spaces_only_removes_u0020(spark):
    got = _one(spark, C.remove_spaces, ["1000 000001", "1000000001", "10\t00", None])
    assert got == ["1000000001", "1000000001", "10\t00", None]


def test_full_name_keeps_trailing_space_for_missing_patronymic(spark):
    df = spark.createDataFrame([("Иванов", "Иван", None), ("Петров", "Пётр", "Петрович")], "l string, f string, m string")
    assert [r[0] for r in df.select(C.full_name("l", "f", "m")).collect()] == ["Иванов Иван ", "Петров Пётр Петрович"]


def test_file_names(spark):
    names = ["transactions_01032024.txt", "terminals_31022024.xlsx", "terminals.xlsx", "passport_blacklist_15032024.xlsx", "Report_01012024.txt", "chargebacks_01042024.txt"]
    df = spark.createDataFrame([(f"landing/{n}", n) for n in names], "file_path string, file_name string")
    got = {r["file_name"]: (r["category"], r["file_date"]) for r in L.with_name_parts(df).collect()}
    assert got["transactions_01032024.txt"] == ("transactions", dt.date(2024, 3, 1))
    assert got["terminals_31022024.xlsx"] == ("terminals", None)
    assert got["terminals.xlsx"] == (None, None)
    assert got["passport_blacklist_15032024.xlsx"] == ("passport_blacklist", dt.date(2024, 3, 15))
    assert got["Report_01012024.txt"] == ("Report", dt.date(2024, 1, 1))
