"""The fraud report: labelled rule hits, one row per (passport, time, rule).

The report covers whole business days. Restricting transactions to the days
first is exact because every window groups by day (the cross-day rule variants
are separate queries), and on the day-partitioned table it prunes partitions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.operators import rules as R
from fraudmart.operators.common import checkpoint_folder, materialize, spread
from fraudmart.operators.lookups import join_valid_at
from fraudmart.operators.sequences import in_large_group, previous_attempts, previous_location, with_previous
from fraudmart.schemas import (
    EVENT_AMOUNT_PROBING,
    EVENT_CITY_HOP,
    EVENT_CONTRACT_INVALID,
    EVENT_LABELS_RU,
    EVENT_PASSPORT_INVALID,
    REPORT_COLUMNS,
)

HIT_COLUMNS = ("trans_id", "trans_day", "trans_date", "client_id", "passport_num", "fio", "phone")


def enriched_transactions(
    tx: DataFrame, owners: DataFrame, terminal_history: DataFrame, blacklist_history: DataFrame
) -> DataFrame:
    """Every transaction with its owner (NULL when the chain is broken), its
    terminal as of its day (NULL when unknown) and its blacklist status - one
    owner join and one terminal lookup shared by all four rules."""
    return _owned(_located(tx, terminal_history), owners, blacklist_history)


def _located(tx: DataFrame, terminal_history: DataFrame) -> DataFrame:
    hist = terminal_history.select(
        F.col("terminal_id").alias("_terminal_id"), "terminal_type", "terminal_city", "effective_from", "effective_to"
    )
    day_start = tx["trans_day"].cast("timestamp_ntz")
    located = join_valid_at(tx, hist, ("terminal", "_terminal_id"), day_start, how="left")
    return located.withColumn("_known_terminal", F.col("_terminal_id").isNotNull()).drop(
        "_terminal_id", "effective_from", "effective_to"
    )


def _owned(located: DataFrame, owners: DataFrame, blacklist_history: DataFrame) -> DataFrame:
    return R.with_blacklist_status(located.join(owners, "card_num", "left"), blacklist_history)


def rule_hits(
    tx: DataFrame,
    owners: DataFrame,
    terminal_history: DataFrame,
    blacklist_history: DataFrame,
    valid_through_day: bool = False,
    scratch: str | None = None,
) -> DataFrame:
    """All rule hits with their label, ``event_type`` (see :func:`flagged`)."""
    rows = flagged(tx, owners, terminal_history, blacklist_history, valid_through_day, scratch)
    return rows.select(*HIT_COLUMNS, F.explode("rules").alias("event_type"))


def flagged(
    tx: DataFrame,
    owners: DataFrame,
    terminal_history: DataFrame,
    blacklist_history: DataFrame,
    valid_through_day: bool = False,
    scratch: str | None = None,
) -> DataFrame:
    """:func:`enriched_transactions` with ``rules``, the labels that flag each of them.

    The owner rules flag a successful operation ``passport_invalid`` when the passport had
    expired or was blocked and ``contract_invalid`` when the contract had ended. The window
    rules compare all transactions of a card and day, owned or not, and flag owned ones.
    They sort a card's rows before these get their owner, as rows are narrow then, and leave
    them where the owner join needs them, so that they are shuffled once. Cards with too many
    rows for one task are compared in ranges.

    ``tx`` is read twice and is written to the shared folder ``scratch`` first, if given."""
    tx = materialize(tx, scratch) if scratch else tx
    window_rules = {EVENT_CITY_HOP: R.is_city_hop(), EVENT_AMOUNT_PROBING: R.is_amount_probing()}
    is_large = in_large_group(tx, "card_num")
    ordinary = _located(tx if is_large is None else tx.filter(~is_large), terminal_history)
    ordinary = spread(ordinary.repartition("card_num"), "card_num", rows=tx.count())
    rows = with_previous(ordinary, F.col("_known_terminal"))
    rows = rows.withColumns({name: F.col("_known_terminal") & hit if name == EVENT_CITY_HOP else hit for name, hit in window_rules.items()})
    rows = rows.drop("prev_city", "prev_date", *[f"{c}{i}" for c in ("amt", "result", "date") for i in (1, 2)])
    rows = _owned(rows, owners, blacklist_history)
    if is_large is not None:
        # Such cards are few; to shuffle their rows by card would put each in one task.
        large = enriched_transactions(tx.filter(is_large), F.broadcast(owners.filter(is_large)), terminal_history, blacklist_history)
        large = materialize(large, scratch or checkpoint_folder(tx.sparkSession))
        order = ("trans_id", "card_num", "trans_day", "trans_date")
        places = previous_location(large.filter("_known_terminal").select(*order, "terminal_city"), stored=True)
        attempts = previous_attempts(large.select(*order, "oper_result", "amt"), stored=True)
        for name, hits in ((EVENT_CITY_HOP, R.city_hop_hits(places)), (EVENT_AMOUNT_PROBING, R.amount_probing_hits(attempts))):
            large = large.join(hits.select("trans_id", F.lit(True).alias(name)), "trans_id", "left")
        rows = rows.unionByName(large)
    success = F.col("oper_result") == F.lit("SUCCESS")
    passport_bad = R._ended_before("passport_valid_to", valid_through_day) | F.col("blocked")
    rules = {
        EVENT_PASSPORT_INVALID: success & passport_bad,
        EVENT_CONTRACT_INVALID: success & R._ended_before("account_valid_to", valid_through_day),
        EVENT_CITY_HOP: F.col(EVENT_CITY_HOP),
        EVENT_AMOUNT_PROBING: F.col(EVENT_AMOUNT_PROBING),
    }
    has_owner = F.col("client_id").isNotNull()
    labels = F.array_compact(F.array(*[F.when(has_owner & hit, F.lit(name)) for name, hit in rules.items()]))
    return rows.withColumn("rules", labels).drop(EVENT_CITY_HOP, EVENT_AMOUNT_PROBING)


def report_rows(hits: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """One report row per distinct (passport, event_dt, event_type). Should holders share
    a passport, the one of the smallest ``trans_id`` is named."""
    rows = hits.select(
        F.col("trans_date").alias("event_dt"),
        F.col("passport_num").alias("passport"),
        "event_type",
        F.struct("trans_id", "fio", "phone").alias("_named"),
    )
    rows = rows.groupBy("passport", "event_dt", "event_type").agg(F.min("_named").alias("_named"))
    rows = rows.select("passport", "event_dt", "event_type", "_named.fio", "_named.phone")
    return rows.withColumns(
        {
            "report_dt": F.lit(run_ts).cast("timestamp_ntz"),
            "report_period": F.to_date("event_dt"),
        }
    ).select(*REPORT_COLUMNS)


def for_days(tx: DataFrame, days: DataFrame) -> DataFrame:
    """Transactions of the given business days (``days`` has ``file_date``, one
    row per day, so it is broadcast)."""
    d = days.select(F.col("file_date").alias("trans_day")).distinct()
    return tx.join(F.broadcast(d), "trans_day", "left_semi")


def fraud_report(
    tx: DataFrame,
    owners: DataFrame,
    terminal_history: DataFrame,
    blacklist_history: DataFrame,
    days: DataFrame,
    run_ts: _dt.datetime,
    valid_through_day: bool = False,
    scratch: str | None = None,
) -> DataFrame:
    """Report rows of the given business days."""
    hits = rule_hits(for_days(tx, days), owners, terminal_history, blacklist_history, valid_through_day, scratch)
    return report_rows(hits, run_ts)


def hits_by_day_rule(report: DataFrame) -> DataFrame:
    """Per (report_period, event_type): rows and distinct passports."""
    return report.groupBy("report_period", "event_type").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("passport").alias("holders")
    )


def repeat_offenders(report: DataFrame, min_days: int = 2) -> DataFrame:
    """Passports flagged on at least ``min_days`` different days."""
    return (
        report.groupBy("passport")
        .agg(
            F.min("fio").alias("fio"),
            F.count_distinct("report_period").alias("days"),
            F.count(F.lit(1)).alias("hits"),
            F.array_sort(F.collect_set("event_type")).alias("rules"),
            F.min("event_dt").alias("first_event"),
            F.max("event_dt").alias("last_event"),
        )
        .filter(F.col("days") >= min_days)
        .select("passport", "fio", "days", "hits", "rules", "first_event", "last_event")
    )


def high_water_mark(report: DataFrame) -> DataFrame:
    """Latest report_period holding rows; NULL for an empty report."""
    return report.agg(F.max("report_period").alias("last_period"))


def with_original_labels(report: DataFrame) -> DataFrame:
    """The report with ``event_type`` in the original Russian report wording."""
    label = F.col("event_type")
    for code, text in EVENT_LABELS_RU.items():
        label = F.when(F.col("event_type") == F.lit(code), F.lit(text)).otherwise(label)
    return report.withColumn("event_type", label)
