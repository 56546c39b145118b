"""Lags over ranges that cut through large groups equal those over whole groups."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fraudmart.operators import sequences
from fraudmart.operators.sequences import previous_rows
from fraudmart.plans.sources import Sources
from fraudmart.schemas import TRANSACTIONS


@pytest.fixture(autouse=True)
def many_ranges(spark, monkeypatch):
    """Small inputs are cut into ranges, and keep all of them instead of being put together in one."""
    monkeypatch.setattr(sequences, "LARGE_GROUP", 0)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


def _brute_force(rows, keys, n):
    """Python reference: lags within each key group in (trans_date, trans_id) order."""
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(tuple(r[k] for k in keys), []).append(r)
    for group in groups.values():
        group.sort(key=lambda r: (r["trans_date"], r["trans_id"]))
        for i, r in enumerate(group):
            out[r["trans_id"]] = tuple(group[i - j]["amt"] if i - j >= 0 else None for j in range(1, n + 1))
    return out


def test_lags_equal_brute_force_on_built_rows(spark, monkeypatch):
    base = dt.datetime(2024, 3, 2, 0, 0, 0)
    rows = []
    # one hot card with a burst within one second and a midnight crossing; a quiet card; rows without a card
    for i in range(60):
        rows.append((f"h{i:03d}", base + dt.timedelta(seconds=37 * i), "HOT", Decimal(i)))
    rows += [(f"b{i:03d}", base + dt.timedelta(hours=5), "HOT", Decimal(i)) for i in range(80)]
    rows += [(f"m{i:03d}", base + dt.timedelta(seconds=i), None, Decimal(i)) for i in range(60)]
    rows.append(("h900", base + dt.timedelta(seconds=37 * 5), "HOT", Decimal(900)))
    rows.append(("h901", base + dt.timedelta(hours=23, minutes=59), "HOT", Decimal(901)))
    rows.append(("h902", base + dt.timedelta(days=1, minutes=1), "HOT", Decimal(902)))
    rows += [("q1", base, "QUIET", Decimal(1)), ("q2", base + dt.timedelta(hours=2), "QUIET", Decimal(2))]
    rows += [("n1", base, None, Decimal(5)), ("n2", base + dt.timedelta(seconds=1), None, Decimal(6))]
    data = [(tid, ts, ts.date(), card, "PAYMENT", "SUCCESS", "T", amt) for tid, ts, card, amt in rows]
    df = spark.createDataFrame(data, TRANSACTIONS)
    for keys, large in ((["card_num", "trans_day"], 0), (["card_num"], 0), (["card_num"], 50), (["card_num"], 100)):
        monkeypatch.setattr(sequences, "LARGE_GROUP", large)
        for n in (1, 3):
            got = previous_rows(df, keys, {"amt": "a"}, n)
            got = {r["trans_id"]: tuple(r[f"a{i}"] for i in range(1, n + 1)) for r in got.collect()}
            want = _brute_force([r.asDict() for r in df.collect()], keys, n)
            assert got == want


@pytest.mark.parametrize("keys", [("card_num", "trans_day"), ("card_num",)])
def test_lags_equal_plain_window_on_data(spark, small_dir, keys):
    tx = Sources(spark, small_dir).transactions
    cols = {"amt": "a", "oper_result": "r", "trans_date": "d"}
    group = Window.partitionBy(*keys).orderBy("trans_date", "trans_id")
    plain = tx.withColumns({f"{to}{i}": F.lag(c, i).over(group) for i in (1, 2) for c, to in cols.items()})
    split = previous_rows(tx, keys, cols, 2)
    assert plain.columns == split.columns
    assert plain.exceptAll(split).count() == 0
    assert split.exceptAll(plain).count() == 0


def test_ordinary_groups_are_shuffled_once(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(sequences, "LARGE_GROUP", 10)
    when = dt.datetime(2024, 3, 2)
    rows = [(f"t{i}", when, when.date(), f"c{i % 5}", "PAYMENT", "SUCCESS", "T", Decimal(i)) for i in range(20)]
    spark.createDataFrame(rows, TRANSACTIONS).write.parquet(f"{tmp_path}/tx")
    out = previous_rows(spark.read.parquet(f"{tmp_path}/tx"), ["card_num"], {"amt": "a"}, 2, stored=True)
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
