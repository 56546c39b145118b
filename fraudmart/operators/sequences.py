"""Per-card time series: the previous operations of each transaction.

Transactions of one group (a card and day, a card, or a holder and day) are
ordered by ``trans_date`` with ties broken by ``trans_id`` (text order), and each
row gets the values of the rows before it with ``lag``.

A window sends a whole group to one task. That is the cheapest way for most groups: their
rows are shuffled once. But a single card, or the rows without a card, may be a large share
of all rows. Groups of more than :data:`LARGE_GROUP` rows are therefore sorted by group and
time into ranges of about equal row counts, which cut through them, bursts included. A range
needs only the last ``n`` rows before it as context to give the same lags as a window over
the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudmart.operators.common import checkpoint_folder, checkpointed, materialize, spread

#: Rows with one value of the first key that a single task may sort.
LARGE_GROUP = 1_000_000
ORDER = ("trans_date", "trans_id")


def previous_rows(
    df: DataFrame, keys: Sequence[str], cols: dict[str, str], n: int = 1, order: Sequence[str] = ORDER, stored: bool = False
) -> DataFrame:
    """Add, for ``i`` in ``1..n``, the value of column ``c`` in the ``i``-th
    preceding row of the group as ``<prefix><i>`` for each ``c -> prefix`` of
    ``cols``. NULL where there is no such row. Rows with a NULL key form a group
    of their own.

    The rows are read twice, once to find the large groups, and so are written to a file
    first unless they are ``stored`` already."""
    rows = df if stored else materialize(df, checkpoint_folder(df.sparkSession))
    is_large, size = in_large_group(rows, keys[0]), rows.count()
    if is_large is None:
        return _lags(spread(rows, *keys, rows=size), keys, cols, n, order)
    return _lags(spread(rows.filter(~is_large), *keys, rows=size), keys, cols, n, order).unionByName(
        _lags_by_range(rows.filter(is_large), keys, cols, n, order)
    )


def in_large_group(rows: DataFrame, key: str) -> Column | None:
    """Whether a row shares its ``key`` with more than :data:`LARGE_GROUP` others; None if
    there is no such group. Their keys are few, however many rows there are."""
    large = [r[0] for r in rows.groupBy(key).count().filter(F.col("count") > LARGE_GROUP).select(key).collect()]
    if not large:
        return None
    return F.when(F.col(key).isNull(), F.lit(None in large)).otherwise(F.col(key).isin([v for v in large if v is not None]))


def _lags(rows: DataFrame, keys: Sequence[str], cols: dict[str, str], n: int, order: Sequence[str]) -> DataFrame:
    group = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns({f"{prefix}{i}": F.lag(c, i).over(group) for i in range(1, n + 1) for c, prefix in cols.items()})


def _lags_by_range(df: DataFrame, keys: Sequence[str], cols: dict[str, str], n: int, order: Sequence[str]) -> DataFrame:
    """The same for groups that are too large for one task."""
    by = [*keys, *order]
    # Stored, so that every later step sees the same ranges.
    rows = checkpointed(df.repartitionByRange(*by).withColumn("_range", F.spark_partition_id()))
    from_end = Window.partitionBy("_range").orderBy(*[F.col(c).desc() for c in by])
    ends = (
        rows.withColumn("_place", F.row_number().over(from_end))
        .filter(F.col("_place") <= n)
        .groupBy("_range")
        .agg(F.collect_list(F.struct(*df.columns)).alias("_end"))
    )
    # One row per range, so a single task can put them in order.
    before = Window.orderBy("_range").rowsBetween(-n, -1)
    context = ends.select("_range", F.flatten(F.collect_list("_end").over(before)).alias("_end")).select(
        F.inline("_end"), "_range", F.lit(True).alias("_context")
    )
    out = _lags(rows.withColumn("_context", F.lit(False)).unionByName(context), [*keys, "_range"], cols, n, order)
    return out.filter(~F.col("_context")).drop("_context", "_range")


def previous_location(located: DataFrame, keys: Sequence[str] = ("card_num", "trans_day"), stored: bool = False) -> DataFrame:
    """Each transaction at a known terminal with the city and time of the
    group's previous such transaction: ``prev_city``, ``prev_date``."""
    out = previous_rows(located, keys, {"terminal_city": "_city", "trans_date": "_date"}, 1, stored=stored)
    return out.withColumnsRenamed({"_city1": "prev_city", "_date1": "prev_date"})


def is_decided() -> Column:
    """An operation with a decided outcome (``SUCCESS`` or ``REJECT``); pending and unknown
    results are left out before any comparison."""
    return F.col("oper_result").isin("SUCCESS", "REJECT")


def decided_attempts(tx: DataFrame) -> DataFrame:
    return tx.filter(is_decided())


def previous_attempts(
    tx: DataFrame, n: int = 2, keys: Sequence[str] = ("card_num", "trans_day"), stored: bool = False
) -> DataFrame:
    """Each decided operation with amount, result and time of the group's ``n``
    previous decided operations: ``amt<i>``, ``result<i>``, ``date<i>``."""
    lags = {"amt": "amt", "oper_result": "result", "trans_date": "date"}
    return previous_rows(decided_attempts(tx), keys, lags, n, stored=stored)


def with_previous(rows: DataFrame, known: Column, keys: Sequence[str] = ("card_num", "trans_day")) -> DataFrame:
    """Every row with the columns of :func:`previous_location` (among rows ``known`` to have
    a place) and of :func:`previous_attempts`, found in one pass over each group. No group
    may be a large one."""
    earlier = Window.partitionBy(*keys).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    latest = lambda taken, value: F.last(F.when(taken, value), ignorenulls=True).over(earlier)
    place = F.struct("terminal_city", "trans_date")
    attempt = F.struct("amt", "oper_result", "trans_date")
    # The attempt before the previous one is what that one had before it.
    out = rows.withColumns({"_place": latest(known, place), "_one": latest(is_decided(), attempt)})
    out = out.withColumn("_two", latest(is_decided(), F.col("_one")))
    found = {"prev_city": "_place.terminal_city", "prev_date": "_place.trans_date"}
    for i, column in ((1, "_one"), (2, "_two")):
        found |= {f"amt{i}": f"{column}.amt", f"result{i}": f"{column}.oper_result", f"date{i}": f"{column}.trans_date"}
    return out.withColumns({name: F.col(path) for name, path in found.items()}).drop("_place", "_one", "_two")
