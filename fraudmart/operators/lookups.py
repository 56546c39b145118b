"""As-of lookups of transactions against versioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_valid_at(facts: DataFrame, history: DataFrame, on: tuple[str, str], at, how: str = "inner") -> DataFrame:
    """Join each fact to the history version valid at ``at``: an equi-join on
    ``on = (fact column, history column)`` with the residual range
    ``effective_from <= at < effective_to``. Versions of one key never overlap,
    so a fact matches at most one version."""
    fact_key, hist_key = on
    h = history.alias("_h")
    cond = (
        (facts[fact_key] == F.col(f"_h.{hist_key}"))
        & (F.col("_h.effective_from") <= at)
        & (at < F.col("_h.effective_to"))
    )
    return facts.join(h, cond, how)


def with_terminal(tx: DataFrame, terminal_history: DataFrame) -> DataFrame:
    """Each transaction with its terminal as it stood on the transaction's day;
    transactions at terminals unknown that day drop out."""
    hist = terminal_history.select(
        "terminal_id", "terminal_type", "terminal_city", "effective_from", "effective_to"
    )
    day_start = tx["trans_day"].cast("timestamp_ntz")
    joined = join_valid_at(tx, hist, ("terminal", "terminal_id"), day_start)
    return joined.drop("terminal_id", "effective_from", "effective_to")


def unknown_terminals(tx: DataFrame, terminal_history: DataFrame) -> DataFrame:
    """Per (terminal, trans_day): transactions whose terminal was not in service
    that day. A NULL terminal forms its own group."""
    known = with_terminal(tx.select("trans_id", "terminal", "trans_day"), terminal_history).select("trans_id")
    return (
        tx.join(known, "trans_id", "left_anti")
        .groupBy("terminal", "trans_day")
        .agg(F.count(F.lit(1)).alias("transactions"))
    )
