"""The four fraud rules.

Every rule returns the offending transactions joined to their owner (columns of
:func:`fraudmart.operators.owners.owner_lookup` plus the transaction's). The
window rules compare a transaction with the previous ones of its group; the
filters that decide which rows take part (known terminal, decided outcome) run
before the window, so they change who counts as "previous", and the owner is
attached afterwards unless the group itself is the holder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudmart.functions.columns import as_midnight
from fraudmart.operators.lookups import join_valid_at, with_terminal
from fraudmart.operators.owners import with_card_owner
from fraudmart.operators.sequences import previous_attempts, previous_location
from fraudmart.schemas import RESULT_REJECT, RESULT_SUCCESS

CITY_HOP_WITHIN_S = 3600
PROBING_WITHIN_S = 1200


def _success() -> Column:
    return F.col("oper_result") == F.lit(RESULT_SUCCESS)


def _ended_before(end_date: str, valid_through_day: bool) -> Column:
    """A contract or passport that had ended at the transaction time. By default
    the end date means its midnight, so the end day itself counts from 00:00:01;
    with ``valid_through_day`` the whole end day is still valid."""
    if valid_through_day:
        return F.col(end_date) < F.col("trans_day")
    return as_midnight(F.col(end_date)) < F.col("trans_date")


def expired_passport(owned: DataFrame, valid_through_day: bool = False) -> DataFrame:
    """Successful operations after the holder's passport expired (NULL expiry
    never expires)."""
    return owned.filter(_success() & _ended_before("passport_valid_to", valid_through_day))


def invalid_contract(owned: DataFrame, valid_through_day: bool = False) -> DataFrame:
    """Successful operations on an account whose contract had ended."""
    return owned.filter(_success() & _ended_before("account_valid_to", valid_through_day))


def with_blacklist_status(owned: DataFrame, blacklist_history: DataFrame) -> DataFrame:
    """Add ``blocked``: a blacklist version of the holder's passport (spaces
    removed on both sides) is valid at ``trans_date`` and its entry date lies
    from the 1st of the transaction's month to its day. A later withdrawal does
    not clear an earlier block, because versions are read as of the transaction."""
    bl = blacklist_history.select(
        F.col("passport_num").alias("_bl_key"), "received_dt", "effective_from", "effective_to"
    )
    joined = join_valid_at(owned, bl, ("passport_key", "_bl_key"), owned["trans_date"], how="left")
    in_month = F.col("received_dt").between(F.trunc(owned["trans_date"], "month"), owned["trans_day"])
    blocked = F.col("_bl_key").isNotNull() & F.coalesce(in_month, F.lit(False))
    return joined.withColumn("blocked", blocked).drop("_bl_key", "received_dt", "effective_from", "effective_to")


def blacklisted_passport(owned: DataFrame, blacklist_history: DataFrame) -> DataFrame:
    """Successful operations while the holder's passport was on this month's
    blacklist."""
    return with_blacklist_status(owned, blacklist_history).filter(_success() & F.col("blocked"))


def is_city_hop(within_s: int = CITY_HOP_WITHIN_S) -> Column:
    """In another, known city (``prev_city``) within ``within_s`` seconds of the previous row
    (inclusive)."""
    return (
        F.col("prev_city").isNotNull()
        & F.col("terminal_city").isNotNull()
        & (F.col("prev_city") != F.col("terminal_city"))
        & (F.col("trans_date") <= F.col("prev_date") + F.expr(f"INTERVAL {int(within_s)} SECONDS"))
    )


def city_hop_hits(seq: DataFrame, within_s: int = CITY_HOP_WITHIN_S) -> DataFrame:
    """Rows of a :func:`previous_location` sequence that are city hops."""
    return seq.filter(is_city_hop(within_s)).drop("prev_city", "prev_date")


def is_amount_probing(length: int = 3, within_s: int = PROBING_WITHIN_S) -> Column:
    """A success that ends a probing chain with its ``length - 1`` previous attempts."""
    n = length - 1
    cond = _success()
    newer = F.col("amt")
    for i in range(1, n + 1):
        cond = cond & (F.col(f"result{i}") == F.lit(RESULT_REJECT)) & (F.col(f"amt{i}") > newer)
        newer = F.col(f"amt{i}")
    return cond & (F.col("trans_date") <= F.col(f"date{n}") + F.expr(f"INTERVAL {int(within_s)} SECONDS"))


def amount_probing_hits(seq: DataFrame, length: int = 3, within_s: int = PROBING_WITHIN_S) -> DataFrame:
    """Rows of a :func:`previous_attempts` sequence (with ``length - 1`` previous attempts)
    that end a probing chain."""
    return seq.filter(is_amount_probing(length, within_s)).drop(
        *[f"{p}{i}" for i in range(1, length) for p in ("amt", "result", "date")]
    )


def city_hop(
    tx: DataFrame,
    terminal_history: DataFrame,
    owners: DataFrame,
    within_s: int = CITY_HOP_WITHIN_S,
    key: str = "card_num",
    cross_day: bool = False,
) -> DataFrame:
    """Operations in another city within ``within_s`` seconds (inclusive) of the
    group's previous operation at a known terminal; the later one is flagged,
    whatever its result.

    The group is ``key`` and the day, or ``key`` alone with ``cross_day``. With
    ``key="client_id"`` owners are attached first and the group spans all of the
    holder's cards."""
    keys = [key] if cross_day else [key, "trans_day"]
    if key == "card_num":
        located = with_terminal(tx, terminal_history)
    else:
        located = with_terminal(with_card_owner(tx, owners), terminal_history)
    hops = city_hop_hits(previous_location(located, keys), within_s)
    if key == "card_num":
        return with_card_owner(hops.drop("terminal_type", "terminal_city"), owners)
    return hops


def amount_probing(
    tx: DataFrame,
    owners: DataFrame,
    length: int = 3,
    within_s: int = PROBING_WITHIN_S,
    key: str = "card_num",
    cross_day: bool = False,
) -> DataFrame:
    """A success right after ``length - 1`` declines with strictly falling
    amounts, the success at most ``within_s`` seconds (inclusive) after the first
    decline. Only decided operations take part; ``oper_type`` is ignored and a
    NULL amount never fits. The success is flagged."""
    n = length - 1
    keys = [key] if cross_day else [key, "trans_day"]
    source = tx if key == "card_num" else with_card_owner(tx, owners)
    hits = amount_probing_hits(previous_attempts(source, n, keys), length, within_s)
    if key == "card_num":
        return with_card_owner(hits, owners)
    return hits


def as_rule_hits(hits: DataFrame, *more: str) -> DataFrame:
    """The rule output shape: ``trans_id, event_dt, client_id, passport`` and the columns
    named in ``more``."""
    return hits.select(
        "trans_id", F.col("trans_date").alias("event_dt"), "client_id", F.col("passport_num").alias("passport"), *more
    )
