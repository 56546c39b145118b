"""Snapshot history: diffs, versioned (SCD2) and current-state (SCD1) tables.

A snapshot feed delivers the whole set of keys each time; a key missing from a
snapshot was deleted. Given the dated snapshots, everything is derived in one
pass per key rather than by replaying files one after another:

* the accepted snapshot dates are numbered ``0..n-1`` (``snapshot_index``), so a
  date without a file changes nothing;
* a window per key over its present indices marks where a version starts (a
  gap or an attribute change), a running sum numbers the versions and one
  aggregate gives their bounds;
* the same window yields the per-snapshot diff (``INS``/``UP``/``DEL``/``SAME``).

Per-key windows hold one row per snapshot the key appears in, so their size is
bounded by the number of snapshot dates however skewed the data is. The date
list itself is one row per accepted file; it is numbered with an unpartitioned
window, which is fine because it grows with days, not with data.

Intervals are half-open ``[effective_from, effective_to)`` on snapshot dates at
midnight; the open end is ``9999-12-31 23:59:59``. Folding the snapshots one at a
time with :func:`compare_with_current` gives the same versions as :func:`versions`.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudmart.operators.common import with_defaults
from fraudmart.operators.constraints import only
from fraudmart.schemas import OP_DELETE, OP_INSERT, OP_SAME, OP_UPDATE, OPEN_END


def _open_end() -> Column:
    return F.lit(OPEN_END).cast("timestamp_ntz")


def _differs(cols: Sequence[str], prev_prefix: str) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | ~F.col(c).eqNullSafe(F.col(f"{prev_prefix}{c}"))
    return out


def index_dates(dates: DataFrame) -> DataFrame:
    """Number the distinct snapshot dates: ``snapshot_date, snapshot_index,
    next_date`` (the following snapshot date, NULL for the last) and
    ``last_index`` (the index of the latest snapshot)."""
    w = Window.orderBy("snapshot_date")
    return (
        dates.select("snapshot_date")
        .filter(F.col("snapshot_date").isNotNull())
        .distinct()
        .withColumn("snapshot_index", F.row_number().over(w) - 1)
        .withColumn("next_date", F.lead("snapshot_date").over(w))
        .withColumn("last_index", F.count(F.lit(1)).over(Window.partitionBy()) - 1)
    )


def _indexed_rows(rows: DataFrame, dates_ix: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    return rows.select("snapshot_date", key, *attrs).join(
        F.broadcast(dates_ix.select("snapshot_date", "snapshot_index", "last_index")), "snapshot_date"
    )


def snapshot_diff(
    rows: DataFrame, dates: DataFrame, key: str, attrs: Sequence[str]
) -> DataFrame:
    """Classify each key of each snapshot against the previous accepted snapshot.

    ``rows`` hold one row per ``(snapshot_date, key)`` with ``attrs``; ``dates``
    lists every accepted snapshot date, including snapshots with no rows. The
    result has ``snapshot_date, key, op`` and the attribute values the change
    concerns: the new ones for ``INS``/``UP``/``SAME``, the last ones for ``DEL``."""
    dates_ix = index_dates(dates)
    rows_ix = _indexed_rows(rows, dates_ix, key, attrs)
    w = Window.partitionBy(key).orderBy("snapshot_index")
    rows_ix = rows_ix.withColumns(
        {"_prev_index": F.lag("snapshot_index").over(w), "_next_index": F.lead("snapshot_index").over(w)}
    ).withColumns({f"_prev_{c}": F.lag(c).over(w) for c in attrs})
    continued = F.col("_prev_index") == F.col("snapshot_index") - 1
    op = (
        F.when(~F.coalesce(continued, F.lit(False)), F.lit(OP_INSERT))
        .when(_differs(attrs, "_prev_"), F.lit(OP_UPDATE))
        .otherwise(F.lit(OP_SAME))
    )
    vanishes = (F.col("snapshot_index") < F.col("last_index")) & (
        F.col("_next_index").isNull() | (F.col("_next_index") != F.col("snapshot_index") + 1)
    )
    present = F.struct(F.col("snapshot_index").alias("_i"), op.alias("op"), *[F.col(c) for c in attrs])
    deleted = F.when(
        vanishes,
        F.struct((F.col("snapshot_index") + 1).alias("_i"), F.lit(OP_DELETE).alias("op"), *[F.col(c) for c in attrs]),
    )
    events = rows_ix.select(key, F.inline(F.array_compact(F.array(present, deleted))))
    return events.join(
        F.broadcast(dates_ix.select(F.col("snapshot_index").alias("_i"), "snapshot_date")), "_i"
    ).select("snapshot_date", key, "op", *attrs)


def versions_with_bounds(
    rows: DataFrame, dates: DataFrame, key: str, attrs: Sequence[str]
) -> DataFrame:
    dates_ix = index_dates(dates)
    rows_ix = _indexed_rows(rows, dates_ix, key, attrs)
    w = Window.partitionBy(key).orderBy("snapshot_index")
    rows_ix = rows_ix.withColumn("_prev_index", F.lag("snapshot_index").over(w)).withColumns(
        {f"_prev_{c}": F.lag(c).over(w) for c in attrs}
    )
    continued = F.coalesce(F.col("_prev_index") == F.col("snapshot_index") - 1, F.lit(False))
    starts = ~continued | _differs(attrs, "_prev_")
    rows_ix = rows_ix.withColumn(
        "_version",
        F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    versions = rows_ix.groupBy(key, "_version").agg(
        F.min("snapshot_index").alias("_first_index"),
        F.max("snapshot_index").alias("_last_index"),
        *[F.any_value(c, ignoreNulls=True).alias(c) for c in attrs],
    )
    wv = Window.partitionBy(key).orderBy("_first_index")
    versions = versions.withColumn("_next_start", F.lead("_first_index").over(wv))
    starts_ix = dates_ix.select(F.col("snapshot_index").alias("_first_index"), F.col("snapshot_date").alias("_from"))
    ends_ix = dates_ix.select(F.col("snapshot_index").alias("_last_index"), F.col("next_date").alias("_to"))
    versions = versions.join(F.broadcast(starts_ix), "_first_index").join(F.broadcast(ends_ix), "_last_index")
    ended = F.col("_to").isNotNull()
    return versions.select(
        key,
        *attrs,
        F.col("_from").cast("timestamp_ntz").alias("effective_from"),
        F.when(ended, F.col("_to").cast("timestamp_ntz")).otherwise(_open_end()).alias("effective_to"),
        (ended & (F.col("_next_start").isNull() | (F.col("_next_start") != F.col("_last_index") + 1))).alias(
            "deleted_flg"
        ),
        "_first_index",
        "_last_index",
    )


def versions(rows: DataFrame, dates: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """SCD2 history rebuilt from all snapshots in one pass.

    One row per version (a run of consecutive accepted snapshots in which the key
    is present with equal attributes, NULLs equal): ``key, attrs, effective_from,
    effective_to, deleted_flg``. ``deleted_flg`` is true when the version ended
    because the key was absent from the next snapshot."""
    return versions_with_bounds(rows, dates, key, attrs).drop("_first_index", "_last_index")


def change_log(diff: DataFrame, key: str, attrs: Sequence[str], run_ts: _dt.datetime) -> DataFrame:
    """Audit rows for every insert, update and deletion of a snapshot diff."""
    return diff.filter(F.col("op") != OP_SAME).select(
        key,
        *attrs,
        only("op", (OP_INSERT, OP_UPDATE, OP_DELETE)).alias("operation_type"),
        "snapshot_date",
        F.lit(run_ts).cast("timestamp_ntz").alias("changed_at"),
    )


def current_state(
    rows: DataFrame, dates: DataFrame, diff: DataFrame, key: str, attrs: Sequence[str]
) -> DataFrame:
    """SCD1 table after the latest snapshot: keys of the latest snapshot with their
    attributes, ``create_dt`` (start of the current unbroken presence, the
    latest ``INS``) and ``update_dt`` (the latest ``INS`` or ``UP``)."""
    latest = dates.agg(F.max("snapshot_date").alias("snapshot_date"))
    present = rows.join(F.broadcast(latest), "snapshot_date").select(key, *attrs)
    audit = diff.groupBy(key).agg(
        F.max(F.when(F.col("op") == OP_INSERT, F.col("snapshot_date"))).alias("create_dt"),
        F.max(F.when(F.col("op").isin(OP_INSERT, OP_UPDATE), F.col("snapshot_date"))).alias("update_dt"),
    )
    return present.join(audit, key, "left").select(key, *attrs, "create_dt", "update_dt")


def state_as_of(history: DataFrame, at: Column | _dt.datetime | _dt.date) -> DataFrame:
    """History rows valid at ``at``: ``effective_from <= at < effective_to``."""
    at_col = at if isinstance(at, Column) else F.lit(at).cast("timestamp_ntz")
    return history.filter((F.col("effective_from") <= at_col) & (at_col < F.col("effective_to")))


def compare_with_current(current: DataFrame, snapshot: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Each key of the current state or of a new snapshot: ``key, op, old, new``.

    ``current`` has one row per key in service with ``attrs, create_dt, update_dt`` (see
    :func:`current_state`), ``snapshot`` one row per key with ``attrs``. Nothing else is
    read, so a daily merge costs as much as the state, however long the history is."""
    old = current.select(key, F.struct(*attrs, "create_dt", "update_dt").alias("old"))
    both = old.join(snapshot.select(key, F.struct(*attrs).alias("new")), key, "full_outer")
    changed = F.lit(False)
    for c in attrs:
        changed = changed | ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    op = (
        F.when(F.col("old").isNull(), OP_INSERT)
        .when(F.col("new").isNull(), OP_DELETE)
        .when(changed, OP_UPDATE)
        .otherwise(OP_SAME)
    )
    return both.select(key, op.alias("op"), "old", "new")


def closed_versions(compared: DataFrame, day: _dt.date, key: str, attrs: Sequence[str]) -> DataFrame:
    """History rows that end on ``day``: their key is gone or has other values."""
    return compared.filter(F.col("op").isin(OP_DELETE, OP_UPDATE)).select(
        key,
        *[f"old.{c}" for c in attrs],
        F.col("old.update_dt").cast("timestamp_ntz").alias("effective_from"),
        F.lit(day).cast("timestamp_ntz").alias("effective_to"),
        (F.col("op") == OP_DELETE).alias("deleted_flg"),
    )


def open_versions(current: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """The current state as history rows; what it does not say takes the defaults."""
    rows = current.select(key, *attrs, F.col("update_dt").cast("timestamp_ntz").alias("effective_from"))
    return with_defaults(rows, {"effective_to": _open_end(), "deleted_flg": F.lit(False)})


def state_after(compared: DataFrame, day: _dt.date, key: str, attrs: Sequence[str]) -> DataFrame:
    """The current state after the snapshot of ``day``."""
    same, new = F.col("op") == OP_SAME, F.col("op") == OP_INSERT
    return compared.filter(F.col("op") != OP_DELETE).select(
        key,
        *[f"new.{c}" for c in attrs],
        F.when(new, F.lit(day)).otherwise(F.col("old.create_dt")).alias("create_dt"),
        F.when(same, F.col("old.update_dt")).otherwise(F.lit(day)).alias("update_dt"),
    )


def changes_on(compared: DataFrame, day: _dt.date, key: str, attrs: Sequence[str], run_ts: _dt.datetime) -> DataFrame:
    """The change log of one merge, as :func:`change_log` writes it."""
    values = [F.when(F.col("op") == OP_DELETE, F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c) for c in attrs]
    return change_log(compared.select(key, *values, "op", F.lit(day).alias("snapshot_date")), key, attrs, run_ts)


def version_moves(history: DataFrame, key: str, attr: str, old: str = "old_value", new: str = "new_value") -> DataFrame:
    """Consecutive versions of a key (the earlier ends exactly when the later
    starts and was not a deletion) whose ``attr`` differs, NULL counting as a
    value: ``key, moved_on, <old>, <new>``."""
    w = Window.partitionBy(key).orderBy("effective_from")
    h = history.withColumns(
        {
            "_prev_to": F.lag("effective_to").over(w),
            "_prev_deleted": F.lag("deleted_flg").over(w),
            "_prev_attr": F.lag(attr).over(w),
        }
    )
    return h.filter(
        (F.col("_prev_to") == F.col("effective_from"))
        & ~F.col("_prev_deleted")
        & ~F.col("_prev_attr").eqNullSafe(F.col(attr))
    ).select(key, F.to_date("effective_from").alias("moved_on"), F.col("_prev_attr").alias(old), F.col(attr).alias(new))


def history_id(*cols: str) -> Column:
    """Surrogate id of a history row: a hash of the given columns only, so reruns
    and rebuilds give the same id."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)
