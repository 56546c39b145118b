import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fraudmart.operators import rules as R
from fraudmart.schemas import OPEN_END, TRANSACTIONS

DAY = dt.date(2024, 3, 2)


def _tx(spark, rows):
    """rows: (id, 'HH:MM:SS' or datetime, card, result, amount, terminal)."""
    out = []
    for tid, when, card, result, amt, term in rows:
        ts = when if isinstance(when, dt.datetime) else dt.datetime.combine(DAY, dt.time.fromisoformat(when))
        out.append((tid, ts, ts.date(), card, "PAYMENT", result, term, None if amt is None else Decimal(amt)))
    return spark.createDataFrame(out, TRANSACTIONS)


def _owners(spark, cards=("c1", "c2")):
    return spark.createDataFrame(
        [(c, f"acc-{c}", None, "h1", "1000 000001", "1000000001", None, "Name", "+7") for c in cards],
        "card_num string, account string, account_valid_to date, client_id string, passport_num string, "
        "passport_key string, passport_valid_to date, fio string, phone string",
    )


def _terminals(spark, cities):
    start = dt.datetime(2024, 3, 1)
    return spark.createDataFrame(
        [(t, "POS", c, "addr", start, OPEN_END, False) for t, c in cities.items()],
        "terminal_id string, terminal_type string, terminal_city string, terminal_address string, "
        "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg boolean",
    )


def _ids(df):
    return sorted(r["trans_id"] for r in df.collect())


def test_city_hop_one_hour_inclusive(spark):
    term = _terminals(spark, {"A": "CityA", "B": "CityB"})
    tx = _tx(spark, [("1", "10:00:00", "c1", "REJECT", "1", "A"), ("2", "11:00:00", "c1", "REJECT", "1", "B"),
                     ("3", "10:00:00", "c2", "SUCCESS", "1", "A"), ("4", "11:00:01", "c2", "SUCCESS", "1", "B")])
    assert _ids(R.city_hop(tx, term, _owners(spark))) == ["2"]


def test_city_hop_a_b_b_flags_only_first_b_and_skips_unknown_terminals(spark):
    term = _terminals(spark, {"A": "CityA", "B": "CityB"})
    tx = _tx(spark, [("1", "10:00:00", "c1", "REJECT", "1", "A"), ("2", "10:10:00", "c1", "REJECT", "1", "B"),
                     ("3", "10:20:00", "c1", "REJECT", "1", "B"),
                     ("4", "12:00:00", "c2", "SUCCESS", "1", "A"), ("5", "12:10:00", "c2", "SUCCESS", "1", "Z"),
                     ("6", "12:20:00", "c2", "SUCCESS", "1", "B")])
    assert _ids(R.city_hop(tx, term, _owners(spark))) == ["2", "6"]


def test_city_hop_across_midnight_only_with_cross_day(spark):
    term = _terminals(spark, {"A": "CityA", "B": "CityB"})
    tx = _tx(spark, [("1", dt.datetime(2024, 3, 2, 23, 50), "c1", "SUCCESS", "1", "A"),
                     ("2", dt.datetime(2024, 3, 3, 0, 10), "c1", "SUCCESS", "1", "B")])
    assert _ids(R.city_hop(tx, term, _owners(spark))) == []
    assert _ids(R.city_hop(tx, term, _owners(spark), cross_day=True)) == ["2"]


def test_amount_probing_twenty_minutes_inclusive(spark):
    tx = _tx(spark, [("1", "10:00:00", "c1", "REJECT", "300", "A"), ("2", "10:10:00", "c1", "REJECT", "200", "A"),
                     ("3", "10:20:00", "c1", "SUCCESS", "100", "A"),
                     ("4", "11:00:00", "c2", "REJECT", "300", "A"), ("5", "11:10:00", "c2", "REJECT", "200", "A"),
                     ("6", "11:20:01", "c2", "SUCCESS", "100", "A")])
    owners = _owners(spark)
    assert _ids(R.amount_probing(tx, owners)) == ["3"]
    assert _ids(R.amount_probing(tx, owners, length=4)) == []


def test_amount_probing_needs_strictly_falling_known_amounts(spark):
    tx = _tx(spark, [("1", "10:00:00", "c1", "REJECT", "300", "A"), ("2", "10:01:00", "c1", "REJECT", "300", "A"),
                     ("3", "10:02:00", "c1", "SUCCESS", "100", "A"),
                     ("4", "11:00:00", "c2", "REJECT", "300", "A"), ("5", "11:01:00", "c2", "REJECT", None, "A"),
                     ("6", "11:02:00", "c2", "SUCCESS", "100", "A")])
    assert _ids(R.amount_probing(tx, _owners(spark))) == []


def test_amount_probing_ignores_pending_between_attempts(spark):
    tx = _tx(spark, [("1", "10:00:00", "c1", "REJECT", "300", "A"), ("2", "10:01:00", "c1", "PENDING", "999", "A"),
                     ("3", "10:02:00", "c1", "REJECT", "200", "A"), ("4", "10:03:00", "c1", "SUCCESS", "100", "A")])
    assert _ids(R.amount_probing(tx, _owners(spark))) == ["4"]


def test_expiry_day_counts_from_one_second_past_midnight(spark):
    owners = _owners(spark).withColumn("passport_valid_to", F.lit(DAY))
    tx = _tx(spark, [("1", "00:00:00", "c1", "SUCCESS", "1", "A"), ("2", "00:00:01", "c1", "SUCCESS", "1", "A"),
                     ("3", "12:00:00", "c1", "REJECT", "1", "A")])
    owned = tx.join(owners, "card_num")
    assert _ids(R.expired_passport(owned)) == ["2"]
    assert _ids(R.expired_passport(owned, valid_through_day=True)) == []


def test_blacklist_blocks_only_this_months_entry_while_listed(spark):
    owners = _owners(spark)
    bl = spark.createDataFrame(
        [("1000000001", dt.date(2024, 3, 2), dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 3), True),
         ("1000000001", dt.date(2024, 3, 31), dt.datetime(2024, 3, 31), OPEN_END, False)],
        "passport_num string, received_dt date, effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg boolean",
    )
    tx = _tx(spark, [("1", dt.datetime(2024, 3, 1, 12), "c1", "SUCCESS", "1", "A"),
                     ("2", dt.datetime(2024, 3, 2, 12), "c1", "SUCCESS", "1", "A"),
                     ("3", dt.datetime(2024, 3, 3, 12), "c1", "SUCCESS", "1", "A"),
                     ("4", dt.datetime(2024, 4, 1, 12), "c1", "SUCCESS", "1", "A")])
    assert _ids(R.blacklisted_passport(tx.join(owners, "card_num"), bl)) == ["2"]
