"""The replay-safe daily jobs.

A run loads the three feeds and then reports every business day that has
become ready. Each load follows the same protocol:

1. *screen*: list landing files not yet in the ledger (by path) nor already
   rejected (by path); check names, dates, headers and snapshot rows; append
   the rejected ones to ``rejected_files`` with their reason - before any data
   is read;
2. *write data*: append the accepted files' rows (idempotently); merge newer
   snapshots into the current state, or rebuild a feed's tables after a late one;
3. *mark*: record which business days the load may have changed, so finished
   report days are reopened;
4. *ledger*: append one ledger row per applied file - last.

A run that stops anywhere before step 4 is simply run again: steps 1-3 add
nothing twice, and the files are still missing from the ledger. Only the file
listing and the short lists of dates reach the Spark driver.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudmart.operators import blacklist as BL
from fraudmart.operators import history as H
from fraudmart.operators import report as RP
from fraudmart.operators import terminals as TM
from fraudmart.operators import transactions as TX
from fraudmart.operators.common import materialize
from fraudmart.operators.constraints import only
from fraudmart.operators.owners import distinct_cards, owner_lookup
from fraudmart.plans.warehouse import Warehouse
from fraudmart.schemas import OP_SAME, OPEN_END, REPORT, REPORT_COLUMNS, TERMINAL_ATTRS, TRANSACTION_COLUMNS, TRANSACTIONS
from fraudmart.sources import listing as L

LEDGER = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("file_date", T.DateType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("process_dt", T.TimestampNTZType()),
        T.StructField("load_id", T.StringType()),
    ]
)
REJECTED_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("process_dt", T.TimestampNTZType()),
    ]
)
REJECTED_ROWS = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("violations", T.ArrayType(T.StringType())),
        T.StructField("process_dt", T.TimestampNTZType()),
    ]
)
TERMINAL_STORE = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("terminal_id", T.StringType()),
        T.StructField("terminal_type", T.StringType()),
        T.StructField("terminal_city", T.StringType()),
        T.StructField("terminal_address", T.StringType()),
    ]
)
BLACKLIST_STORE = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("entry_date", T.StringType()),
        T.StructField("passport", T.StringType()),
    ]
)


def _snapshot_tables(key: str, attrs: dict[str, T.DataType]) -> tuple[T.StructType, T.StructType, T.StructType]:
    """Schemas of the ended versions, the current state and the change log of a feed."""
    values = [T.StructField(key, T.StringType()), *[T.StructField(c, t) for c, t in attrs.items()]]
    time, date = T.TimestampNTZType(), T.DateType()
    hist = [("effective_from", time), ("effective_to", time), ("deleted_flg", T.BooleanType())]
    current = [("create_dt", date), ("update_dt", date)]
    changes = [("operation_type", T.StringType()), ("snapshot_date", date), ("changed_at", time)]
    return tuple(T.StructType(values + [T.StructField(*f) for f in rest]) for rest in (hist, current, changes))


TERMINAL_HIST, TERMINAL_CURRENT, TERMINAL_CHANGES = _snapshot_tables(TM.KEY, dict.fromkeys(TERMINAL_ATTRS, T.StringType()))
BLACKLIST_HIST, BLACKLIST_CURRENT, BLACKLIST_CHANGES = _snapshot_tables(BL.KEY, {"received_dt": T.DateType()})
CHANGES = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("from_day", T.DateType()),
        T.StructField("to_day", T.DateType()),
        T.StructField("seq", T.LongType()),
    ]
)
REPORT_STORE = T.StructType(list(REPORT.fields) + [T.StructField("run_id", T.StringType())])
REPORT_RUNS = T.StructType(
    [
        T.StructField("report_period", T.DateType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("report_dt", T.TimestampNTZType()),
        T.StructField("hits", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]
)
CARDS = T.StructType(
    [
        T.StructField("card_num", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("create_dt", T.DateType()),
        T.StructField("update_dt", T.DateType()),
    ]
)
ACCOUNTS = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("client", T.StringType()),
        T.StructField("create_dt", T.DateType()),
        T.StructField("update_dt", T.DateType()),
    ]
)
HOLDERS = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("patronymic", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("passport_num", T.StringType()),
        T.StructField("passport_valid_to", T.DateType()),
        T.StructField("phone", T.StringType()),
        T.StructField("create_dt", T.DateType()),
        T.StructField("update_dt", T.DateType()),
    ]
)


@dataclass
class Feeds:
    """Decoded landing files: the listing and the rows of each feed, every row
    carrying its ``file_path`` and ``row_no``."""

    landing: DataFrame
    txn_rows: DataFrame
    terminal_rows: DataFrame
    blacklist_rows: DataFrame


@dataclass
class Dimensions:
    cards: DataFrame
    accounts: DataFrame
    holders: DataFrame


# ---------------------------------------------------------------- screening


def ledger(wh: Warehouse) -> DataFrame:
    return wh.read("load_ledger", LEDGER)


def screen(wh: Warehouse, feeds: Feeds, run_ts: _dt.datetime) -> DataFrame:
    """Check the landing files not seen before and quarantine the rejected ones.

    Returns the new accepted files (all categories), stored as a small table."""
    rejected_before = wh.read("rejected_files", REJECTED_FILES)
    fresh = L.files_to_load(feeds.landing, ledger(wh), rejected_before)
    fresh = materialize(fresh, wh.scratch)
    listing = feeds.landing.join(fresh, "file_path", "left_semi")
    terminal_rows = feeds.terminal_rows.join(fresh, "file_path", "left_semi")
    blacklist_rows = feeds.blacklist_rows.join(fresh, "file_path", "left_semi")
    checked = materialize(L.checked_files(listing, terminal_rows, blacklist_rows), wh.scratch)
    rejected = checked.filter(F.col("reason").isNotNull()).join(
        rejected_before.select("file_path"), "file_path", "left_anti"
    )
    wh.append("rejected_files", L.rejected_file_rows(rejected, run_ts))
    return checked.filter(F.col("reason").isNull()).select(
        "file_path", "file_name", "category", "file_date", "modified_at", "size_bytes"
    )


def _record(wh: Warehouse, files: DataFrame, run_ts: _dt.datetime) -> None:
    rows = files.select(
        "file_path",
        "file_name",
        only("category", L.FEED_CATEGORIES),
        "file_date",
        "modified_at",
        F.lit(run_ts).cast("timestamp_ntz").alias("process_dt"),
        L.load_id(F.col("file_path")).alias("load_id"),
    )
    wh.append("load_ledger", rows.join(ledger(wh).select("file_path"), "file_path", "left_anti"))


def _mark_changed(wh: Warehouse, category: str, days: DataFrame) -> None:
    """Record the business days a load has changed (``from_day`` and ``to_day`` are the
    day). A snapshot changes the report of its own date only, as every reported day has
    snapshots of its own."""
    seq = wh.next_seq()
    wh.append("changes", days.select(F.lit(category).alias("category"), "from_day", "to_day", F.lit(seq).cast("long").alias("seq")))
    wh.append(
        "_generations",
        wh.spark.createDataFrame([("changes", category, seq, None)], "table_name string, gen string, seq long, run_ts timestamp_ntz"),
    )


# ---------------------------------------------------------------- transactions


def stored_transactions(wh: Warehouse) -> DataFrame:
    return wh.read("transactions", TRANSACTIONS).select(*TRANSACTION_COLUMNS)


def new_transactions(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Kept rows of accepted files whose ids are not stored yet. The table is bucketed by
    id, so only ``rows`` are shuffled, however much is stored."""
    return TX.append_new_transactions(wh.bucketed("transactions", TRANSACTIONS, "trans_id", "trans_day"), rows)


def load_transactions(
    wh: Warehouse, feeds: Feeds, run_ts: _dt.datetime, write_ledger: bool = True, screened: DataFrame | None = None
) -> None:
    """Append the new ids of newly accepted transactions files to the
    day-partitioned ``transactions`` table; rejected rows go to
    ``rejected_rows`` with their violations."""
    screened = screen(wh, feeds, run_ts) if screened is None else screened
    accepted = screened.filter(F.col("category") == "transactions")
    paths = [r["file_path"] for r in accepted.select("file_path").collect()]
    if not paths:
        return
    # Named, so that the rows of all other files are dropped before anything is parsed.
    feed = feeds.txn_rows.filter(F.col("file_path").isin(paths))
    rows = TX.accepted_transaction_rows(feed, accepted)
    bad = TX.check_transaction_rows(feed, accepted)
    bad = bad.join(wh.read("rejected_rows", REJECTED_ROWS).select("file_path", "row_no"), ["file_path", "row_no"], "left_anti")
    wh.append("rejected_rows", bad.withColumn("process_dt", F.lit(run_ts).cast("timestamp_ntz")))
    new = materialize(new_transactions(wh, rows), wh.scratch)
    # Marked first: a stop before the append marks the days again on the next run, while
    # a stop after it would leave rows that no later run sees as new.
    touched = new.select(F.col("trans_day").alias("from_day")).distinct().withColumn("to_day", F.col("from_day"))
    _mark_changed(wh, "transactions", touched)
    wh.append("transactions", new, bucketed_by="trans_id")
    if write_ledger:
        _record(wh, accepted, run_ts)


# ---------------------------------------------------------------- snapshots


@dataclass(frozen=True)
class SnapshotFeed:
    """A feed that lists every key each day, and its tables: the raw rows of all files
    (``<name>_store``), ended versions (``<name>_hist``), the current state
    (``<name>_current``) and the change log (``<name>_changes``)."""

    name: str
    category: str
    key: str
    attrs: tuple[str, ...]
    store: T.StructType
    hist: T.StructType
    current: T.StructType
    changes: T.StructType
    first_rows: Callable[[DataFrame, DataFrame], DataFrame]
    files: Callable[[DataFrame], DataFrame]


TERMINALS = SnapshotFeed(
    "terminals", "terminals", TM.KEY, TERMINAL_ATTRS, TERMINAL_STORE, TERMINAL_HIST, TERMINAL_CURRENT, TERMINAL_CHANGES,
    TM.terminal_first_rows, TM.terminal_files,
)
BLACKLIST = SnapshotFeed(
    "blacklist", "passport_blacklist", BL.KEY, BL.ATTRS, BLACKLIST_STORE, BLACKLIST_HIST, BLACKLIST_CURRENT, BLACKLIST_CHANGES,
    BL.blacklist_first_rows, BL.blacklist_files,
)


def _applied_files(wh: Warehouse, category: str, new: DataFrame) -> DataFrame:
    before = ledger(wh).filter(F.col("category") == category)
    cols = ["file_path", "file_name", "category", "file_date", "modified_at"]
    files = before.select(*cols).unionByName(new.select(*cols)).dropDuplicates(["file_path"])
    return materialize(files, wh.scratch)


def history(wh: Warehouse, feed: SnapshotFeed) -> DataFrame:
    """All versions of a feed: the ended ones and the current state."""
    ended = wh.read_latest(f"{feed.name}_hist", feed.hist)
    current = wh.read_latest(f"{feed.name}_current", feed.current)
    return ended.unionByName(H.open_versions(current, feed.key, feed.attrs))


def _last_day(wh: Warehouse, feed: SnapshotFeed) -> _dt.date | None:
    """Date of the newest snapshot that the current state includes."""
    days = wh.committed(f"{feed.name}_day")
    return _dt.date.fromisoformat(days[-1]) if days else None


def rebuild_history(wh: Warehouse, feed: SnapshotFeed, files: DataFrame, run_ts: _dt.datetime) -> None:
    """Derive all tables of a feed from the stored rows of ``files``. Changes logged before
    keep their time; those that a late snapshot has made untrue go."""
    stored = wh.read(f"{feed.name}_store", feed.store)
    first, dates = materialize(feed.first_rows(stored, files), wh.scratch), feed.files(files)
    versions = H.versions(first, dates, feed.key, feed.attrs)
    diff = materialize(H.snapshot_diff(first, dates, feed.key, feed.attrs), wh.scratch)
    columns = [c for c in feed.changes.fieldNames() if c != "changed_at"]
    logged = wh.read_latest(f"{feed.name}_changes", feed.changes).select(*columns, "changed_at", F.lit(False).alias("holds"))
    log = (
        logged.union(H.change_log(diff, feed.key, feed.attrs, run_ts).select(*columns, "changed_at", F.lit(True)))
        .groupBy(*columns)
        .agg(F.min("changed_at").alias("changed_at"), F.max("holds").alias("holds"))
        .where("holds")
    )
    tables = {
        f"{feed.name}_hist": versions.filter(F.col("effective_to") < F.lit(OPEN_END)).select(*feed.hist.fieldNames()),
        f"{feed.name}_current": H.current_state(first, dates, diff, feed.key, feed.attrs),
        f"{feed.name}_changes": log.select(*feed.changes.fieldNames()),
    }
    newest = dates.agg(F.max("snapshot_date")).first()[0]
    parts = {name: wh.write_part(name, df, run_ts) for name, df in tables.items()}
    wh.commit({**parts, f"{feed.name}_day": newest.isoformat()}, run_ts)


def merge_snapshot(wh: Warehouse, feed: SnapshotFeed, snapshot: DataFrame, day: _dt.date, run_ts: _dt.datetime) -> DataFrame:
    """Apply the snapshot of ``day``, newer than all before, to the current state and return
    the history rows that this writes: versions that end and versions that begin.

    Only the state and the snapshot are read. For the blacklist this includes the monthly
    expiry: a new month's list no longer names last month's passports. Ended versions and
    changes are added, the state is replaced, and all three count from one commit on, so a
    merge that stops is simply run again. Merging the same snapshot again writes nothing."""
    state = wh.read_latest(f"{feed.name}_current", feed.current)
    compared = materialize(H.compare_with_current(state, snapshot, feed.key, feed.attrs), wh.scratch)
    ended = H.closed_versions(compared, day, feed.key, feed.attrs)
    after = H.state_after(compared, day, feed.key, feed.attrs)
    parts = {f"{feed.name}_day": day.isoformat()}
    if not compared.filter(F.col("op") != OP_SAME).isEmpty():
        tables = {
            f"{feed.name}_hist+": ended,
            f"{feed.name}_current": after,
            f"{feed.name}_changes+": H.changes_on(compared, day, feed.key, feed.attrs, run_ts),
        }
        parts |= {name: wh.write_part(name.rstrip("+"), df, run_ts) for name, df in tables.items()}
    wh.commit(parts, run_ts)
    begun = H.open_versions(after.filter(F.col("update_dt") == F.lit(day)), feed.key, feed.attrs)
    return ended.unionByName(begun.join(compared.filter(F.col("op") != OP_SAME), feed.key, "left_semi"))


def load_snapshots(
    wh: Warehouse, feed: SnapshotFeed, rows: DataFrame, run_ts: _dt.datetime, screened: DataFrame, write_ledger: bool = True
) -> None:
    """Store the newly accepted files of a feed and bring its tables up to date.

    Files newer than everything applied so far are merged one after another. The first
    load, a late file and a second file for a date rebuild the tables from the stored rows,
    which gives the same tables."""
    accepted = screened.filter(F.col("category") == feed.category)
    days = [r["file_date"] for r in accepted.select("file_date").collect()]
    if not days:
        return
    new = rows.join(accepted.select("file_path"), "file_path", "left_semi").select(*feed.store.fieldNames())
    known = wh.read(f"{feed.name}_store", feed.store).join(accepted.select("file_path"), "file_path", "left_semi")
    # Row by row, as a load may have stopped while it stored a file.
    wh.append(f"{feed.name}_store", new.join(known.select("file_path", "row_no"), ["file_path", "row_no"], "left_anti"))
    last = _last_day(wh, feed)
    if last is None or min(days) <= last or len(set(days)) < len(days):
        rebuild_history(wh, feed, _applied_files(wh, feed.category, accepted), run_ts)
    else:
        first = materialize(feed.first_rows(new, accepted), wh.scratch)
        for day in sorted(days):
            merge_snapshot(wh, feed, first.filter(F.col("snapshot_date") == F.lit(day)), day, run_ts)
    changed = accepted.select(F.col("file_date").alias("from_day"), F.col("file_date").alias("to_day")).distinct()
    _mark_changed(wh, feed.category, changed)
    if write_ledger:
        _record(wh, accepted, run_ts)


def terminal_history(wh: Warehouse) -> DataFrame:
    return TM.with_history_id(history(wh, TERMINALS))


def load_terminals(
    wh: Warehouse, feeds: Feeds, run_ts: _dt.datetime, write_ledger: bool = True, screened: DataFrame | None = None
) -> None:
    """Load the newly accepted terminal snapshots (see :func:`load_snapshots`)."""
    screened = screen(wh, feeds, run_ts) if screened is None else screened
    load_snapshots(wh, TERMINALS, feeds.terminal_rows, run_ts, screened, write_ledger)


def blacklist_history(wh: Warehouse) -> DataFrame:
    return history(wh, BLACKLIST)


def load_blacklist(
    wh: Warehouse, feeds: Feeds, run_ts: _dt.datetime, write_ledger: bool = True, screened: DataFrame | None = None
) -> None:
    """Load the newly accepted blacklist snapshots (see :func:`load_snapshots`)."""
    screened = screen(wh, feeds, run_ts) if screened is None else screened
    load_snapshots(wh, BLACKLIST, feeds.blacklist_rows, run_ts, screened, write_ledger)


# ---------------------------------------------------------------- dimensions


def load_dimensions(wh: Warehouse, dims: Dimensions, run_ts: _dt.datetime) -> None:
    """Write typed cards, accounts and holders; exact repeated rows count once.
    A refresh is a new generation that replaces the previous contents."""
    wh.write_generation("cards", distinct_cards(dims.cards).select(*CARDS.fieldNames()).to(CARDS), run_ts)
    wh.write_generation("accounts", dims.accounts.select(*ACCOUNTS.fieldNames()).to(ACCOUNTS), run_ts)
    wh.write_generation("holders", dims.holders.select(*HOLDERS.fieldNames()).to(HOLDERS), run_ts)


def dimensions(wh: Warehouse) -> Dimensions:
    return Dimensions(
        wh.read_latest("cards", CARDS), wh.read_latest("accounts", ACCOUNTS), wh.read_latest("holders", HOLDERS)
    )


# ---------------------------------------------------------------- report


def report_runs(wh: Warehouse) -> DataFrame:
    return wh.read("report_runs", REPORT_RUNS)


def _finished_days(wh: Warehouse) -> DataFrame:
    """Latest report run per business day."""
    from fraudmart.operators.common import first_per_key

    return first_per_key(report_runs(wh), ["report_period"], [F.col("seq").desc()])


def current_report(wh: Warehouse) -> DataFrame:
    """Report rows of the latest run of every finished day."""
    latest = _finished_days(wh).select("report_period", "run_id")
    rows = wh.read("fraud_report", REPORT_STORE)
    return rows.join(F.broadcast(latest), ["report_period", "run_id"]).select(*REPORT_COLUMNS)


def days_to_report(wh: Warehouse, through: _dt.date | None = None) -> list[_dt.date]:
    """Ready days never reported, plus finished days a later load changed."""
    ready = L.ready_days(ledger(wh)).filter(F.col("ready")).select(F.col("file_date").alias("report_period"))
    if through is not None:
        ready = ready.filter(F.col("report_period") <= F.lit(through))
    finished = _finished_days(wh).select("report_period", F.col("seq").alias("done_seq"))
    changed = wh.read("changes", CHANGES).groupBy(F.col("from_day").alias("report_period")).agg(F.max("seq").alias("changed_seq"))
    todo = (
        ready.join(finished, "report_period", "left")
        .join(changed, "report_period", "left")
        .filter(F.col("done_seq").isNull() | (F.col("changed_seq") > F.col("done_seq")))
    )
    return sorted(r["report_period"] for r in todo.select("report_period").distinct().collect())


def incremental_report(wh: Warehouse, run_ts: _dt.datetime, through: _dt.date | None = None) -> DataFrame:
    """Report every ready day not yet reported, and again each one whose inputs changed
    since. Returns the rows added by this run."""
    return report_days(wh, days_to_report(wh, through), run_ts)


def rewrite_report_day(wh: Warehouse, day: _dt.date, run_ts: _dt.datetime) -> DataFrame:
    """Compute one day of the stored report anew from all that is loaded. Other days keep
    their rows and report time, also where newer inputs would change them."""
    return report_days(wh, [day], run_ts)


def report_days(wh: Warehouse, days: list[_dt.date], run_ts: _dt.datetime) -> DataFrame:
    """Write the report of the given days and record each as finished with its hit count;
    a day without hits ends up empty. Returns the rows written."""
    run_id = f"{run_ts:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:12]}"
    if not days:
        return wh.spark.createDataFrame([], REPORT)
    tx = TX.transactions_for_days(stored_transactions(wh), days)
    dims = dimensions(wh)
    owners = owner_lookup(dims.cards, dims.accounts, dims.holders)
    day_df = wh.spark.createDataFrame([(d,) for d in days], "file_date date")
    report = RP.fraud_report(
        tx, owners, terminal_history(wh), blacklist_history(wh), day_df, run_ts, scratch=wh.scratch
    )
    ordered = report.withColumn("run_id", F.lit(run_id)).sortWithinPartitions(
        "report_period", "passport", "event_dt", "event_type"
    )
    wh.append("fraud_report", ordered, partition_by=("report_period", "run_id"))
    written = wh.read("fraud_report", REPORT_STORE).filter(F.col("run_id") == run_id)
    counts = written.groupBy("report_period").agg(F.count(F.lit(1)).alias("hits"))
    seq = wh.next_seq()
    runs = day_df.select(F.col("file_date").alias("report_period")).join(counts, "report_period", "left").select(
        "report_period",
        F.lit(run_id).alias("run_id"),
        F.lit(run_ts).cast("timestamp_ntz").alias("report_dt"),
        F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
        F.lit(seq).cast("long").alias("seq"),
    )
    wh.append("report_runs", runs)
    wh.append(
        "_generations",
        wh.spark.createDataFrame([("report_runs", run_id, seq, run_ts)], "table_name string, gen string, seq long, run_ts timestamp_ntz"),
    )
    return written.select(*REPORT_COLUMNS)


def report_run_log(wh: Warehouse) -> DataFrame:
    """Every report of every day: ``report_period, run_ts, hits`` and whether an earlier
    run had finished the day."""
    earlier = Window.partitionBy("report_period").orderBy("seq")
    return report_runs(wh).select(
        "report_period", F.col("report_dt").alias("run_ts"), "hits", (F.row_number().over(earlier) > 1).alias("reopened")
    )


def daily_run(wh: Warehouse, feeds: Feeds, dims: Dimensions, run_ts: _dt.datetime) -> DataFrame:
    """Load dimensions and the three feeds, then report every ready day.
    Returns the whole current report."""
    with wh.own_scratch():
        load_dimensions(wh, dims, run_ts)
        load_feeds(wh, feeds, run_ts)
        incremental_report(wh, run_ts)
    return current_report(wh)


def load_feeds(wh: Warehouse, feeds: Feeds, run_ts: _dt.datetime) -> None:
    """Screen the new landing files once, then load the three feeds."""
    screened = screen(wh, feeds, run_ts)
    load_transactions(wh, feeds, run_ts, screened=screened)
    load_terminals(wh, feeds, run_ts, screened=screened)
    load_blacklist(wh, feeds, run_ts, screened=screened)


# ---------------------------------------------------------------- from files


def read_feeds(spark, folder: str, listing: DataFrame) -> Feeds:
    """Decode the listed files of a landing ``folder``: transactions text files
    with :func:`~fraudmart.sources.readers.read_delimited`, terminal and
    blacklist workbooks with :func:`~fraudmart.sources.readers.read_xlsx`. Only
    the listing (paths, names, headers) is collected."""
    from fraudmart.schemas import FEED_COLUMNS
    from fraudmart.sources.readers import read_delimited, read_xlsx

    files = L.with_name_parts(listing.filter(F.col("header").isNotNull() & (F.col("size_bytes") > 0)))
    rows = files.select("file_path", "file_name", "category", "header").collect()
    texts = [(r["file_path"], list(r["header"])) for r in rows if r["file_name"].endswith(".txt")]
    books = {c: [r["file_path"] for r in rows if r["file_name"].endswith(".xlsx") and r["category"] == c]
             for c in ("terminals", "passport_blacklist")}
    txn = read_delimited(spark, texts, FEED_COLUMNS["transactions"], root=folder)
    terminals = read_xlsx(spark, books["terminals"], FEED_COLUMNS["terminals"], root=folder)
    blacklist = read_xlsx(spark, books["passport_blacklist"], ["date", "passport"], root=folder)
    blacklist = blacklist.withColumnRenamed("date", "entry_date")
    return Feeds(listing, txn, terminals, blacklist)


def daily_run_from_folder(wh: Warehouse, folder: str, dims: Dimensions, run_ts: _dt.datetime) -> DataFrame:
    """The daily run over a landing folder: list it, decode only the files not
    seen before, load them and report every ready day."""
    from fraudmart.sources.landing import landing_listing

    listing = materialize(landing_listing(wh.spark, folder), wh.scratch)
    fresh = L.files_to_load(listing, ledger(wh), wh.read("rejected_files", REJECTED_FILES))
    new = listing.join(fresh, "file_path", "left_semi")
    return daily_run(wh, read_feeds(wh.spark, folder, new), dims, run_ts)
