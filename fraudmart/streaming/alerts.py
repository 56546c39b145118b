"""Live fraud alerts kept exact under late data.

A transaction that arrives late can create an alert, and it can also take one
away (it becomes the "previous" operation of a later one). So alerts are not
appended blindly: after each load, every day whose inputs changed (known from
the ``changes`` marks the loads write) is recomputed whole and committed as a
new run of that day; the current alerts are the latest run of each day.

The rules compare across midnight, so a changed day also dirties the next
day, and each recomputation reads the day before as context. That is exact as
long as the rule's time window is shorter than a day.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudmart.operators import rules as R
from fraudmart.operators.common import first_per_key
from fraudmart.operators.owners import owner_lookup
from fraudmart.plans import daily as D
from fraudmart.plans.warehouse import Warehouse

ALERTS = T.StructType(
    [
        T.StructField("trans_id", T.StringType()),
        T.StructField("event_dt", T.TimestampNTZType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("passport", T.StringType()),
        T.StructField("trans_day", T.DateType()),
        T.StructField("rule", T.StringType()),
        T.StructField("run_id", T.StringType()),
    ]
)
ALERT_RUNS = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("trans_day", T.DateType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("changes_seq", T.LongType()),
    ]
)


def _city_hop(tx: DataFrame, wh: Warehouse, owners: DataFrame) -> DataFrame:
    return R.city_hop(tx, D.terminal_history(wh), owners, cross_day=True)


def _amount_probing(tx: DataFrame, wh: Warehouse, owners: DataFrame) -> DataFrame:
    return R.amount_probing(tx, owners, cross_day=True)


# Live rules and the largest time window each looks back over.
RULES = {
    "city_hop": (_city_hop, R.CITY_HOP_WITHIN_S),
    "amount_probing": (_amount_probing, R.PROBING_WITHIN_S),
}


def dirty_days(wh: Warehouse, since_seq: int) -> tuple[list[_dt.date], int]:
    """Days changed by loads after ``since_seq`` (plus the day after each), and
    the latest change number seen."""
    changes = wh.read("changes", D.CHANGES).filter(F.col("seq") > F.lit(since_seq))
    marks = changes.collect()
    if not marks:
        return [], since_seq
    last_day = D.stored_transactions(wh).agg(F.max("trans_day").alias("d")).collect()[0]["d"]
    days: set[_dt.date] = set()
    for m in marks:
        # Days without a snapshot of their own see the terminals of an earlier one.
        end = m["to_day"] if m["category"] == "transactions" else last_day
        if m["from_day"] is None or end is None:
            continue
        d = m["from_day"]
        while d <= end:
            days.add(d)
            days.add(d + _dt.timedelta(days=1))
            d += _dt.timedelta(days=1)
    if last_day is not None:
        days = {d for d in days if d <= last_day}
    return sorted(days), max(m["seq"] for m in marks)


def _alert_runs(wh: Warehouse, rule: str) -> DataFrame:
    return wh.read("alert_runs", ALERT_RUNS).filter(F.col("rule") == rule)


def refresh_alerts(wh: Warehouse, rule: str) -> int:
    """Recompute ``rule`` for every day changed since its last refresh and commit
    the new runs. Returns the number of days recomputed."""
    fn, within_s = RULES[rule]
    if within_s >= 86_400:
        raise ValueError("live rules look back at most one day")
    seen = _alert_runs(wh, rule).agg(F.max("changes_seq").alias("s")).collect()[0]["s"] or 0
    days, seq = dirty_days(wh, seen)
    if not days:
        return 0
    context = sorted(set(days) | {d - _dt.timedelta(days=1) for d in days})
    tx = D.stored_transactions(wh).filter(F.col("trans_day").isin(*context))
    dims = D.dimensions(wh)
    owners = owner_lookup(dims.cards, dims.accounts, dims.holders)
    hits = fn(tx, wh, owners).filter(F.col("trans_day").isin(*days))
    run_id = uuid.uuid4().hex
    wh.append(
        "alerts",
        R.as_rule_hits(hits, "trans_day").withColumns({"rule": F.lit(rule), "run_id": F.lit(run_id)}).select(*ALERTS.fieldNames()),
        partition_by=("rule", "trans_day", "run_id"),
    )
    runs = wh.spark.createDataFrame([(rule, d, run_id, seq) for d in days], ALERT_RUNS)
    wh.append("alert_runs", runs)
    return len(days)


def current_alerts(wh: Warehouse, rule: str) -> DataFrame:
    """Alerts of the latest run of every recomputed day."""
    latest = first_per_key(_alert_runs(wh, rule), ["trans_day"], [F.col("changes_seq").desc(), F.col("run_id").desc()])
    rows = wh.read("alerts", ALERTS).filter(F.col("rule") == rule)
    return rows.join(F.broadcast(latest.select("trans_day", "run_id")), ["trans_day", "run_id"]).select(
        "trans_id", "event_dt", "client_id", "passport"
    )
