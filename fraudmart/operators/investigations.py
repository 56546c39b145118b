"""What analysts and investigators ask of flagged transactions.

``flagged`` is a table of :func:`fraudmart.operators.report.flagged`; ``hits`` has one row per
transaction and rule that flags it, with ``trans_id`` and ``event_type``. Without ``hits``, the
transactions are such a table themselves, and no join has to bring their rules to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudmart.schemas import EVENT_AMOUNT_PROBING, EVENT_CITY_HOP, RESULT_SUCCESS, TRANSACTION_COLUMNS

MONEY = "decimal(28,2)"


def _total(amount, name: str):
    """Sum of amounts; NULL amounts and no rows at all count as 0."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY).alias(name)


def rules_by_transaction(hits: DataFrame) -> DataFrame:
    """``trans_id, rules``: the labels that flag a transaction, sorted, each once."""
    return hits.groupBy("trans_id").agg(F.array_sort(F.collect_set("event_type")).alias("rules"))


def _with_rules(tx: DataFrame, hits: DataFrame | None) -> DataFrame:
    return tx if hits is None else tx.join(rules_by_transaction(hits), "trans_id", "left")


def _has_rule(*labels: str) -> Column:
    """Whether one of the labels, or any at all, flags a transaction."""
    found = F.arrays_overlap("rules", F.array(*map(F.lit, labels))) if labels else F.size("rules") > 0
    return F.col("rules").isNotNull() & found


def terminal_fraud_rates(tx: DataFrame, hits: DataFrame | None = None) -> DataFrame:
    """How much of each terminal's traffic is flagged. Transactions without a terminal form
    one row; several rules count once."""
    rates = (
        _with_rules(tx, hits)
        .groupBy("terminal")
        .agg(F.count(F.lit(1)).alias("transactions"), F.count_if(_has_rule()).alias("flagged"), _total(F.when(_has_rule(), F.col("amt")), "flagged_amt"))
    )
    return rates.withColumn("flagged_share", F.col("flagged") / F.col("transactions"))


def transaction_mart(flagged: DataFrame) -> DataFrame:
    """Every transaction with its account, holder, terminal as of its day and the rules
    that flag it, sorted; what cannot be matched is NULL, and no rule an empty list."""
    return flagged.select(
        *TRANSACTION_COLUMNS, "account", "client_id", "terminal_type", "terminal_city", F.array_sort("rules").alias("rules")
    )


def fraud_cases(enriched: DataFrame, hits: DataFrame | None = None, gap_s: int = 86_400) -> DataFrame:
    """Each holder's flagged transactions in cases: a hit belongs to the case of the hit
    before it if it comes at most ``gap_s`` seconds later."""
    flagged = _with_rules(enriched, hits).filter(_has_rule())
    lost = F.when(F.col("oper_result") == RESULT_SUCCESS, F.col("amt"))
    # Times are whole seconds, so the half tells the last second that counts from the next.
    return (
        flagged.groupBy("client_id", F.session_window("trans_date", f"{gap_s * 1000 + 500} milliseconds").alias("session"))
        .agg(
            F.min("trans_date").alias("case_start"),
            F.max("trans_date").alias("case_end"),
            F.count(F.lit(1)).alias("hits"),
            F.size(F.collect_set("card_num")).cast("long").alias("cards"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("rules")))).alias("rules"),
            _total(lost, "lost_amt"),
        )
        .drop("session")
    )


def common_purchase_points(tx: DataFrame, hits: DataFrame | None = None) -> DataFrame:
    """For each terminal, how many cards were used there and how many of these showed
    stolen-card behaviour later at another terminal.

    Of a card's alerts only two matter for any terminal: the latest one, and the latest at
    a different terminal than that. So transactions are first reduced to one row for each
    card and terminal."""
    behaviour = _has_rule(EVENT_CITY_HOP, EVENT_AMOUNT_PROBING)
    places = (
        _with_rules(tx, hits)
        .filter(F.col("card_num").isNotNull())
        .groupBy("card_num", "terminal")
        .agg(F.min("trans_date").alias("first_use"), F.max(F.when(behaviour, F.col("trans_date"))).alias("at"))
    )
    card = Window.partitionBy("card_num")
    alert = F.when(F.col("at").isNotNull(), F.struct("at", "terminal"))
    is_last = F.col("terminal").eqNullSafe(F.col("last.terminal"))
    places = places.withColumn("last", F.max(alert).over(card)).withColumn("other", F.max(F.when(~is_last, F.col("at"))).over(card))
    later = F.when(is_last, F.col("other")).otherwise(F.col("last.at"))
    found = places.filter(F.col("terminal").isNotNull()).groupBy("terminal").agg(
        F.count(F.lit(1)).alias("cards"), F.count_if(later > F.col("first_use")).alias("later_flagged")
    )
    return found.withColumn("later_share", F.col("later_flagged") / F.col("cards"))
