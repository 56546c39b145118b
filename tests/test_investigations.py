"""Flagged transactions counted by hand. All transactions here are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from fraudmart.operators import constraints as CO
from fraudmart.operators import investigations as I

T0 = dt.datetime(2024, 3, 31, 12)
COLUMNS = "trans_id string, trans_date timestamp_ntz, card_num string, client_id string, terminal string, oper_result string, amt decimal(18,2)"


def _tx(spark, *rows):
    return spark.createDataFrame([(i, T0 + dt.timedelta(seconds=s), card, card and card[0], place, result, amt and Decimal(amt)) for i, s, card, place, result, amt in rows], COLUMNS)


def _hits(spark, *rows):
    return spark.createDataFrame(rows, "trans_id string, event_type string")


def test_cases_last_while_hits_follow_within_a_day(spark):
    tx = _tx(
        spark,
        ("1", 0, "a1", "T", "SUCCESS", "5"), ("2", 86_400, "a2", "T", "REJECT", "7"), ("3", 172_801, "a1", "U", "SUCCESS", None),
        ("4", 10, "b1", "T", "SUCCESS", "9"), ("5", 86_399, "a1", "T", "SUCCESS", "100"),
    )
    hits = _hits(spark, ("1", "city_hop"), ("1", "amount_probing"), ("2", "city_hop"), ("3", "city_hop"))
    found = sorted(tuple(r) for r in I.fraud_cases(tx, hits).collect())
    at = lambda s: T0 + dt.timedelta(seconds=s)
    assert found == [
        ("a", at(0), at(86_400), 2, 2, ["amount_probing", "city_hop"], Decimal("5.00")),
        ("a", at(172_801), at(172_801), 1, 1, ["city_hop"], Decimal("0.00")),
    ]


def test_purchase_points_count_cards_misused_later_elsewhere(spark):
    tx = _tx(
        spark,
        ("1", 0, "a", "T", "SUCCESS", "1"), ("2", 5, "a", "U", "SUCCESS", "1"), ("3", 5, "a", "T", "SUCCESS", "1"),
        ("4", 0, "b", "T", "SUCCESS", "1"), ("5", 9, "b", "T", "SUCCESS", "1"), ("6", 7, "c", "T", "SUCCESS", "1"),
        ("7", 8, "c", None, "SUCCESS", "1"), ("8", 7, "d", "V", "SUCCESS", "1"), ("9", 7, "d", "W", "SUCCESS", "1"),
    )
    hits = _hits(spark, ("2", "city_hop"), ("5", "city_hop"), ("7", "amount_probing"), ("9", "city_hop"), ("1", "passport_invalid"))
    found = {r.terminal: tuple(r)[1:3] for r in I.common_purchase_points(tx, hits).collect()}
    assert found == {"T": (3, 2), "U": (1, 0), "V": (1, 0), "W": (1, 0)}


def test_rates_count_each_transaction_once(spark):
    tx = _tx(spark, ("1", 0, "a", "T", "SUCCESS", "1.5"), ("2", 0, "a", "T", "SUCCESS", None), ("3", 0, None, None, None, "4"))
    hits = _hits(spark, ("1", "city_hop"), ("1", "contract_invalid"), ("2", "city_hop"))
    found = {tuple(r) for r in I.terminal_fraud_rates(tx, hits).collect()}
    assert found == {("T", 2, 2, Decimal("1.50"), 1.0), (None, 1, 0, Decimal("0.00"), 0.0)}


def test_flagged_transactions_bring_their_rules_along(spark):
    tx = _tx(spark, ("1", 0, "a", "T", "SUCCESS", "1.5"), ("2", 5, "a", "U", "SUCCESS", None), ("3", 0, None, None, None, "4"))
    hits = _hits(spark, ("2", "city_hop"), ("2", "contract_invalid"))
    flagged = tx.join(I.rules_by_transaction(hits), "trans_id", "left")
    for query in (I.terminal_fraud_rates, I.fraud_cases, I.common_purchase_points):
        assert sorted(map(str, query(flagged).collect())) == sorted(map(str, query(tx, hits).collect())) != []
        assert "Join" not in query(flagged.localCheckpoint())._jdf.queryExecution().optimizedPlan().toString()


def test_each_cell_breaks_one_rule(spark):
    rows = spark.createDataFrame(
        [("f", 1, " ", "1" * 250 + " " * 9), ("f", 2, "31.04.2024", "1" * 257), ("f", 3, "1.4.2024", None), ("f", 3, "1.4.2024", None)],
        "file_path string, row_no long, entry_date string, passport string",
    )
    found = sorted(tuple(r)[1:] for r in CO.violations(rows, "passport_blacklist").collect())
    assert found == [
        (1, "entry_date", "missing"), (2, "entry_date", "invalid"), (2, "passport", "too_long"),
        (3, "passport", "missing"), (3, "passport", "missing"),
    ]


def test_closed_lists_stop_the_job(spark):
    rows = spark.createDataFrame([("INS",), ("SAME",)], "op string")
    assert rows.filter("op = 'INS'").select(CO.only("op", ("INS", "UP"))).count() == 1
    with pytest.raises(Exception, match="op may not be SAME"):
        rows.select(CO.only("op", ("INS", "UP"))).collect()
