"""Named queries over a folder of raw tables.

Each function takes ``(spark, source_dir)``, reads the raw Parquet tables of the
folder (see :data:`fraudmart.plans.sources.RAW_TABLES`) and returns a lazy
DataFrame. Parameters that a query needs (a day, a run time, a cutoff) are
keyword arguments with the values the daily schedule uses by default.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.functions.columns import parse_amount as _parse_amount
from fraudmart.operators.common import materialize
from fraudmart.operators import blacklist as BL
from fraudmart.operators import constraints as CO
from fraudmart.operators import history as H
from fraudmart.operators import investigations as I
from fraudmart.operators import report as RP
from fraudmart.operators import rules as R
from fraudmart.operators import terminals as TM
from fraudmart.operators import transactions as TX
from fraudmart.operators.lookups import unknown_terminals as _unknown_terminals
from fraudmart.operators.lookups import with_terminal as _with_terminal
from fraudmart.operators.owners import holder_identity, with_card_owner as _with_card_owner
from fraudmart.operators.owners import normalize_passport as _normalize_passport
from fraudmart.operators.owners import orphan_transactions as _orphans
from fraudmart.operators.sequences import previous_attempts as _previous_attempts
from fraudmart.operators.sequences import previous_location as _previous_location
from fraudmart.plans.sources import Sources
from fraudmart.schemas import TERMINAL_ATTRS, TRANSACTION_COLUMNS
from fraudmart.sources import files as FO
from fraudmart.sources import listing as L

LOAD_RUN_TS = _dt.datetime(2024, 4, 11, 6, 30, 0)
REPORT_RUN_TS = _dt.datetime(2024, 4, 11, 7, 0, 0)
LEDGER_CUTOFF = _dt.datetime(2024, 4, 1, 0, 0, 0)

HIT_COLUMNS = ("trans_id", "event_dt", "client_id", "passport")


# ---------------------------------------------------------------- landing files


def discover_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing objects a feed load may consume (``.txt`` and ``.xlsx``)."""
    return L.discover_files(Sources(spark, source_dir).landing)


def parse_file_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed category and business date of each discovered file."""
    return L.parse_file_name(Sources(spark, source_dir).landing)


def validate_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header of each feed file against its category's expected columns."""
    return L.validate_headers(Sources(spark, source_dir).landing)


def quarantine_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected files with the first reason that applies."""
    s = Sources(spark, source_dir)
    return s.checked.filter(F.col("reason").isNotNull()).select("file_path", "file_name", "reason")


def unprocessed_files(spark: SparkSession, source_dir: str, cutoff: _dt.datetime = LEDGER_CUTOFF) -> DataFrame:
    """Files not yet consumed, with a ledger of the files accepted before ``cutoff``."""
    s = Sources(spark, source_dir)
    ledger = s.accepted.filter(F.col("modified_at") < F.lit(cutoff))
    return L.unprocessed_files(s.landing, ledger)


def record_load(spark: SparkSession, source_dir: str, run_ts: _dt.datetime = LOAD_RUN_TS) -> DataFrame:
    """Ledger rows of the accepted files."""
    return L.ledger_rows(Sources(spark, source_dir).accepted, run_ts)


def ready_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business days and whether all three feeds were accepted."""
    return L.ready_days(Sources(spark, source_dir).accepted)


# ---------------------------------------------------------------- transactions


def parse_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed amounts with a decimal comma as ``decimal(18,2)``."""
    feed = Sources(spark, source_dir).feed
    return feed.select("file_path", "row_no", "amount", _parse_amount("amount").alias("amt"))


def clean_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feed row typed and renamed."""
    return TX.clean_transactions(Sources(spark, source_dir).feed)


def check_transaction_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected rows of accepted transactions files with their violations."""
    s = Sources(spark, source_dir)
    return TX.check_transaction_rows(s.feed, s.accepted)


def transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transactions table computed from all accepted files."""
    return Sources(spark, source_dir).transactions


def append_new_transactions(spark: SparkSession, source_dir: str, cutoff: _dt.datetime = LEDGER_CUTOFF) -> DataFrame:
    """New ids of the files that arrived at or after ``cutoff``."""
    s = Sources(spark, source_dir)
    before = F.col("modified_at") < F.lit(cutoff)
    stored = TX.load_transactions(s.feed, s.accepted.filter(before))
    batch = TX.accepted_transaction_rows(s.feed, s.accepted.filter(~before))
    return TX.append_new_transactions(stored, batch).select(*TRANSACTION_COLUMNS)


def daily_load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per accepted transactions file: rows read, rejected, kept, repeated."""
    s = Sources(spark, source_dir)
    return TX.daily_load_summary(s.feed, s.accepted)


def late_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions whose kept copy came in a file dated after their day."""
    kept = Sources(spark, source_dir).kept
    return kept.filter(F.col("file_date") > F.col("trans_day")).select(
        "trans_id", "trans_day", "file_path", "file_date", F.datediff("file_date", "trans_day").alias("days_late")
    )


def duplicate_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids delivered more than once among valid rows of accepted files."""
    s = Sources(spark, source_dir)
    return TX.duplicate_transactions(s.feed, s.accepted)


def transactions_for_day(spark: SparkSession, source_dir: str, day: _dt.date = _dt.date(2024, 3, 28)) -> DataFrame:
    """Loaded transactions made on ``day``, whichever file carried them."""
    return TX.transactions_for_days(Sources(spark, source_dir).transactions, [day])


# ---------------------------------------------------------------- terminals


def snapshot_first_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """First row per terminal of each accepted terminals file."""
    s = Sources(spark, source_dir)
    return TM.file_first_rows(s.terminal_rows, s.accepted)


def snapshot_diff_terminals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each terminal of each snapshot classified INS, UP, DEL or SAME."""
    s = Sources(spark, source_dir)
    return TM.terminal_diff(s.terminal_rows, s.accepted).select("snapshot_date", "terminal_id", "op")


def current_terminals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-state terminal table."""
    s = Sources(spark, source_dir)
    return TM.current_terminals(s.terminal_rows, s.accepted)


def terminal_change_log(spark: SparkSession, source_dir: str, run_ts: _dt.datetime = LOAD_RUN_TS) -> DataFrame:
    """Audit log of terminal changes."""
    s = Sources(spark, source_dir)
    return TM.terminal_change_log(s.terminal_rows, s.accepted, run_ts)


def rebuild_terminal_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Terminal versions rebuilt from all accepted snapshots in one pass."""
    return Sources(spark, source_dir).terminal_history


def terminal_state_as_of(spark: SparkSession, source_dir: str, day: _dt.date = _dt.date(2024, 4, 3)) -> DataFrame:
    """Terminals in service on ``day`` with their attributes that day."""
    hist = Sources(spark, source_dir).terminal_history
    return H.state_as_of(hist, _dt.datetime(day.year, day.month, day.day)).select("terminal_id", *TERMINAL_ATTRS)


def terminal_city_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Terminals that moved city between consecutive versions."""
    return TM.terminal_city_moves(Sources(spark, source_dir).terminal_history)


def history_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stable surrogate ids of terminal history rows."""
    hist = TM.with_history_id(Sources(spark, source_dir).terminal_history)
    return hist.select("terminal_id", "effective_from", "history_id")


def load_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per accepted snapshot file: rows read and key counts per operation."""
    s = Sources(spark, source_dir)
    diffs = (
        TM.terminal_diff(s.terminal_rows, s.accepted)
        .select("snapshot_date", "op")
        .withColumn("category", F.lit("terminals"))
        .unionByName(
            BL.blacklist_diff(s.blacklist_rows, s.accepted)
            .select("snapshot_date", "op")
            .withColumn("category", F.lit("passport_blacklist"))
        )
    )
    ops = diffs.groupBy("category", "snapshot_date").agg(
        *[F.count(F.when(F.col("op") == op, 1)).alias(op.lower()) for op in ("INS", "UP", "DEL", "SAME")]
    )
    raw = (
        s.terminal_rows.select("file_path")
        .unionByName(s.blacklist_rows.select("file_path"))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("rows_read"))
    )
    files = s.accepted.filter(F.col("category").isin("terminals", "passport_blacklist")).select(
        "file_path", "category", F.col("file_date").alias("snapshot_date")
    )
    out = files.join(raw, "file_path", "left").join(ops, ["category", "snapshot_date"], "left")
    out = out.fillna(0, subset=["rows_read", "ins", "up", "del", "same"])
    return out.select("file_path", "category", "snapshot_date", "rows_read", "ins", "up", "del", "same")


# ---------------------------------------------------------------- blacklist


def clean_blacklist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blacklist rows with parsed entry dates and space-free passports."""
    return BL.clean_blacklist(Sources(spark, source_dir).blacklist_rows)


def normalize_passport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holders' passports with spaces removed, for blacklist matching."""
    return _normalize_passport(Sources(spark, source_dir).table("holders"))


def snapshot_diff_blacklist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each passport of each blacklist snapshot classified INS, UP, DEL or SAME."""
    s = Sources(spark, source_dir)
    return BL.blacklist_diff(s.blacklist_rows, s.accepted).select("snapshot_date", "passport_num", "op")


def blacklist_change_log(spark: SparkSession, source_dir: str, run_ts: _dt.datetime = LOAD_RUN_TS) -> DataFrame:
    """Audit log of blacklist changes."""
    s = Sources(spark, source_dir)
    return BL.blacklist_change_log(s.blacklist_rows, s.accepted, run_ts)


def latest_entry_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per accepted blacklist file, the month of its newest entry."""
    s = Sources(spark, source_dir)
    return BL.latest_entry_month(s.blacklist_rows, s.accepted)


def expire_blacklist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries of an earlier month ended by a new month's snapshot."""
    s = Sources(spark, source_dir)
    return BL.expire_blacklist(s.blacklist_rows, s.accepted)


def rebuild_blacklist_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blacklist versions rebuilt from all accepted snapshots in one pass."""
    return Sources(spark, source_dir).blacklist_history


def blacklist_state_as_of(spark: SparkSession, source_dir: str, day: _dt.date = _dt.date(2024, 4, 7)) -> DataFrame:
    """Passports blocked on ``day``."""
    return BL.blocked_on(Sources(spark, source_dir).blacklist_history, day)


# ---------------------------------------------------------------- owners and lookups


def holder_report_identity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passport, full name and phone of each holder as the report shows them."""
    return holder_identity(Sources(spark, source_dir).table("holders"))


def with_card_owner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions with card, account and holder."""
    s = Sources(spark, source_dir)
    return _with_card_owner(s.transactions, s.owners).select(
        "trans_id", "trans_date", "card_num", "account", "account_valid_to", "client_id", "passport_num", "passport_valid_to"
    )


def orphan_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions without a complete owner chain and the first broken link."""
    s = Sources(spark, source_dir)
    return _orphans(s.transactions, s.table("cards"), s.table("accounts"), s.table("holders"))


def with_terminal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions with their terminal as of the transaction's day."""
    s = Sources(spark, source_dir)
    return _with_terminal(s.transactions, s.terminal_history).select(
        "trans_id", "trans_date", "card_num", "terminal", "terminal_type", "terminal_city"
    )


def unknown_terminals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Terminal ids used but not in service on the transaction's day."""
    s = Sources(spark, source_dir)
    return _unknown_terminals(s.transactions, s.terminal_history)


def transaction_blacklist_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each owned transaction's passport was blocked at its time."""
    s = Sources(spark, source_dir)
    owned = _with_card_owner(s.transactions, s.owners)
    return R.with_blacklist_status(owned, s.blacklist_history).select("trans_id", "passport_num", "blocked")


def previous_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """City and time of each card's previous transaction that day."""
    s = Sources(spark, source_dir)
    located = _with_terminal(s.transactions, s.terminal_history)
    return _previous_location(located).select(
        "trans_id", "card_num", "trans_date", "terminal_city", "prev_city", "prev_date"
    )


def previous_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The card's two previous decided operations that day."""
    out = _previous_attempts(Sources(spark, source_dir).transactions, 2)
    return out.select(
        "trans_id", "card_num", "trans_date", "amt", "oper_result",
        "amt1", "result1", "date1", "amt2", "result2", "date2",
    )


# ---------------------------------------------------------------- rules


def _owned(s: Sources) -> DataFrame:
    return _with_card_owner(s.transactions, s.owners)


def fraud_expired_passport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful operations after the passport expired."""
    return R.as_rule_hits(R.expired_passport(_owned(Sources(spark, source_dir))))


def fraud_blacklisted_passport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful operations while the passport was on this month's blacklist."""
    s = Sources(spark, source_dir)
    return R.as_rule_hits(R.blacklisted_passport(_owned(s), s.blacklist_history))


def fraud_invalid_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful operations on an ended contract."""
    return R.as_rule_hits(R.invalid_contract(_owned(Sources(spark, source_dir))))


def fraud_city_hop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Another city within an hour of the card's previous operation that day."""
    s = Sources(spark, source_dir)
    return R.as_rule_hits(R.city_hop(s.transactions, s.terminal_history, s.owners))


def fraud_city_hop_cross_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """City hop with the card's operations compared across midnight."""
    s = Sources(spark, source_dir)
    return R.as_rule_hits(R.city_hop(s.transactions, s.terminal_history, s.owners, cross_day=True))


def fraud_city_hop_by_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """City hop over all cards of one holder."""
    s = Sources(spark, source_dir)
    return R.as_rule_hits(R.city_hop(s.transactions, s.terminal_history, s.owners, key="client_id"))


def fraud_amount_probing(spark: SparkSession, source_dir: str) -> DataFrame:
    """A success after two falling declines within twenty minutes."""
    s = Sources(spark, source_dir)
    return R.as_rule_hits(R.amount_probing(s.transactions, s.owners))


def fraud_amount_probing_cross_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount probing with chains crossing midnight."""
    s = Sources(spark, source_dir)
    return R.as_rule_hits(R.amount_probing(s.transactions, s.owners, cross_day=True))


def fraud_amount_probing_length4(spark: SparkSession, source_dir: str) -> DataFrame:
    """A success after three falling declines within twenty minutes."""
    s = Sources(spark, source_dir)
    return R.as_rule_hits(R.amount_probing(s.transactions, s.owners, length=4))


# ---------------------------------------------------------------- report


def _report(s: Sources, days: DataFrame, run_ts: _dt.datetime, valid_through_day: bool = False) -> DataFrame:
    return RP.fraud_report(
        s.transactions, s.owners, s.terminal_history, s.blacklist_history, days, run_ts, valid_through_day, s.scratch
    )


def fraud_report(spark: SparkSession, source_dir: str, run_ts: _dt.datetime = REPORT_RUN_TS) -> DataFrame:
    """Fraud report over every ready day."""
    s = Sources(spark, source_dir)
    return _report(s, s.ready(), run_ts)


def fraud_report_for_day(
    spark: SparkSession, source_dir: str, day: _dt.date = _dt.date(2024, 4, 2), run_ts: _dt.datetime = REPORT_RUN_TS
) -> DataFrame:
    """Fraud report rows of one business day, ready or not."""
    s = Sources(spark, source_dir)
    days = spark.createDataFrame([(day,)], "file_date date")
    return _report(s, days, run_ts)


def fraud_report_valid_through_day(spark: SparkSession, source_dir: str, run_ts: _dt.datetime = REPORT_RUN_TS) -> DataFrame:
    """Fraud report with passports and contracts valid through their end date."""
    s = Sources(spark, source_dir)
    return _report(s, s.ready(), run_ts, valid_through_day=True)


def fraud_hits_by_day_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily report rows and holders per rule."""
    return RP.hits_by_day_rule(fraud_report(spark, source_dir))


def repeat_offenders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holders flagged on at least two different days."""
    return RP.repeat_offenders(fraud_report(spark, source_dir))


def report_high_water_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest report_period holding rows."""
    return RP.high_water_mark(fraud_report(spark, source_dir))


def incremental_report(
    spark: SparkSession,
    source_dir: str,
    reported_through: _dt.date = _dt.date(2024, 3, 31),
    run_ts: _dt.datetime = REPORT_RUN_TS,
) -> DataFrame:
    """Report rows of the ready days not yet reported (those after
    ``reported_through``, or any ready day missing from the finished list)."""
    s = Sources(spark, source_dir)
    ready = s.ready()
    reported = ready.filter(F.col("file_date") <= F.lit(reported_through)).select("file_date")
    todo = ready.join(reported, "file_date", "left_anti")
    return _report(s, todo, run_ts)


# ---------------------------------------------------------------- jobs
#
# The queries below run a job into a new warehouse folder under the session's
# shared root (see :func:`fraudmart.plans.warehouse.default_root`) and return
# the written table read back.


def fresh_warehouse(spark: SparkSession, name: str, root: str | None = None):
    """A new, empty warehouse folder for one run of ``name``."""
    import uuid

    from fraudmart.plans.warehouse import Warehouse, default_root

    base = (root or default_root(spark)).rstrip("/")
    return Warehouse(spark, f"{base}/runs/{name}-{uuid.uuid4().hex[:12]}")


def feeds_of(s: Sources):
    from fraudmart.plans.daily import Feeds

    return Feeds(s.landing, s.feed, s.terminal_rows, s.blacklist_rows)


def dimensions_of(s: Sources):
    from fraudmart.plans.daily import Dimensions

    return Dimensions(s.table("cards"), s.table("accounts"), s.table("holders"))


def load_transactions(spark: SparkSession, source_dir: str, run_ts: _dt.datetime = LOAD_RUN_TS) -> DataFrame:
    """Run the transaction load and return the stored transactions table."""
    from fraudmart.plans import daily as D

    wh = fresh_warehouse(spark, "load_transactions")
    D.load_transactions(wh, feeds_of(Sources(spark, source_dir)), run_ts)
    return D.stored_transactions(wh)


def load_terminals(spark: SparkSession, source_dir: str, run_ts: _dt.datetime = LOAD_RUN_TS) -> DataFrame:
    """Run the terminal snapshot load and return the versioned history."""
    from fraudmart.plans import daily as D

    wh = fresh_warehouse(spark, "load_terminals")
    D.load_terminals(wh, feeds_of(Sources(spark, source_dir)), run_ts)
    return D.terminal_history(wh).drop("history_id")


def load_blacklist(spark: SparkSession, source_dir: str, run_ts: _dt.datetime = LOAD_RUN_TS) -> DataFrame:
    """Run the blacklist load and return the versioned blacklist."""
    from fraudmart.plans import daily as D

    wh = fresh_warehouse(spark, "load_blacklist")
    D.load_blacklist(wh, feeds_of(Sources(spark, source_dir)), run_ts)
    return D.blacklist_history(wh)


def load_dimensions(spark: SparkSession, source_dir: str, run_ts: _dt.datetime = LOAD_RUN_TS) -> DataFrame:
    """Load the three customer dimensions and return the cards table."""
    from fraudmart.plans import daily as D

    wh = fresh_warehouse(spark, "load_dimensions")
    D.load_dimensions(wh, dimensions_of(Sources(spark, source_dir)), run_ts)
    return D.dimensions(wh).cards


def daily_run(spark: SparkSession, source_dir: str, run_ts: _dt.datetime = REPORT_RUN_TS) -> DataFrame:
    """Load everything in the landing listing and report every ready day."""
    from fraudmart.plans import daily as D

    s = Sources(spark, source_dir)
    wh = fresh_warehouse(spark, "daily_run")
    return D.daily_run(wh, feeds_of(s), dimensions_of(s), run_ts)


def incremental_report_job(
    spark: SparkSession,
    source_dir: str,
    reported_through: _dt.date = _dt.date(2024, 3, 31),
    run_ts: _dt.datetime = REPORT_RUN_TS,
) -> DataFrame:
    """Load everything, finish the ready days up to ``reported_through`` in a
    first report run, then return the rows the next incremental run adds."""
    from fraudmart.plans import daily as D

    s = Sources(spark, source_dir)
    wh = fresh_warehouse(spark, "incremental_report")
    D.load_dimensions(wh, dimensions_of(s), LOAD_RUN_TS)
    D.load_feeds(wh, feeds_of(s), LOAD_RUN_TS)
    D.incremental_report(wh, run_ts, through=reported_through)
    return D.incremental_report(wh, run_ts)


def resume_after_stop(spark: SparkSession, source_dir: str, run_ts: _dt.datetime = LOAD_RUN_TS) -> DataFrame:
    """Stop every load after its data is written but before its ledger rows,
    run the loads again, and return the transactions table - which equals a
    single clean load."""
    from fraudmart.plans import daily as D

    s = Sources(spark, source_dir)
    wh = fresh_warehouse(spark, "resume_after_stop")
    feeds = feeds_of(s)
    for load in (D.load_transactions, D.load_terminals, D.load_blacklist):
        load(wh, feeds, run_ts, write_ledger=False)
    for load in (D.load_transactions, D.load_terminals, D.load_blacklist):
        load(wh, feeds, run_ts)
    return D.stored_transactions(wh)


def ledger_after_load(spark: SparkSession, source_dir: str, run_ts: _dt.datetime = LOAD_RUN_TS) -> DataFrame:
    """Run the three feed loads and return the ledger they wrote, one row per
    applied file (each written after that file's data)."""
    from fraudmart.plans import daily as D

    s = Sources(spark, source_dir)
    wh = fresh_warehouse(spark, "record_load")
    D.load_feeds(wh, feeds_of(s), run_ts)
    return D.ledger(wh).select("file_path", "file_name", "category", "file_date", "process_dt", "load_id")


def appended_after_cutoff(
    spark: SparkSession, source_dir: str, cutoff: _dt.datetime = LEDGER_CUTOFF, run_ts: _dt.datetime = LOAD_RUN_TS
) -> DataFrame:
    """Load the files that arrived before ``cutoff``, then run the load again
    over the full listing and return the rows the second run appended."""
    from fraudmart.plans import daily as D

    s = Sources(spark, source_dir)
    wh = fresh_warehouse(spark, "append_new_transactions")
    early = D.Feeds(s.landing.filter(F.col("modified_at") < F.lit(cutoff)), s.feed, s.terminal_rows, s.blacklist_rows)
    D.load_transactions(wh, early, run_ts)
    before = materialize(D.stored_transactions(wh).select("trans_id"), wh.scratch)
    D.load_transactions(wh, feeds_of(s), run_ts)
    return D.stored_transactions(wh).join(before, "trans_id", "left_anti")


# ---------------------------------------------------------------- more reports


def fraud_report_original_labels(spark: SparkSession, source_dir: str, run_ts: _dt.datetime = REPORT_RUN_TS) -> DataFrame:
    """The fraud report with each rule shown in the original Russian wording."""
    return RP.with_original_labels(fraud_report(spark, source_dir, run_ts))


def fraud_city_hop_by_client_cross_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """City hop over all cards of one holder, compared across midnight."""
    s = Sources(spark, source_dir)
    return R.as_rule_hits(R.city_hop(s.transactions, s.terminal_history, s.owners, key="client_id", cross_day=True))


def rejected_rows_log(spark: SparkSession, source_dir: str, run_ts: _dt.datetime = LOAD_RUN_TS) -> DataFrame:
    """Run the transaction load and return the rejected rows it recorded, with
    their violations and the run time."""
    from fraudmart.plans import daily as D

    wh = fresh_warehouse(spark, "rejected_rows_log")
    D.load_transactions(wh, feeds_of(Sources(spark, source_dir)), run_ts)
    return wh.read("rejected_rows", D.REJECTED_ROWS)


def report_runs_log(spark: SparkSession, source_dir: str, run_ts: _dt.datetime = REPORT_RUN_TS) -> DataFrame:
    """Run the daily job and return its finished-day records: day, run, report
    time and hit count (zero-hit days included)."""
    from fraudmart.plans import daily as D

    s = Sources(spark, source_dir)
    wh = fresh_warehouse(spark, "report_runs_log")
    D.daily_run(wh, feeds_of(s), dimensions_of(s), run_ts)
    return D.report_runs(wh).select("report_period", "report_dt", "hits")


# ---------------------------------------------------------------- merges and rewritten days


def _merged(spark: SparkSession, source_dir: str, feed_name: str, day: _dt.date, run_ts: _dt.datetime) -> DataFrame:
    """Load the snapshots of a feed dated before ``day``, merge the one of ``day`` and
    return the history rows which that writes."""
    from fraudmart.plans import daily as D

    s = Sources(spark, source_dir)
    feed, rows = {"terminals": (D.TERMINALS, s.terminal_rows), "blacklist": (D.BLACKLIST, s.blacklist_rows)}[feed_name]
    wh = fresh_warehouse(spark, f"merge_{feed_name}")
    D.load_snapshots(wh, feed, rows, run_ts, s.accepted.filter(F.col("file_date") < F.lit(day)))
    of_day = s.accepted.filter(F.col("file_date") == F.lit(day))
    snapshot = materialize(feed.first_rows(rows, of_day), wh.scratch)
    if feed.files(of_day).isEmpty():
        return spark.createDataFrame([], feed.hist)
    return D.merge_snapshot(wh, feed, snapshot, day, run_ts)


def merge_terminal_snapshot(
    spark: SparkSession, source_dir: str, day: _dt.date = _dt.date(2024, 3, 30), run_ts: _dt.datetime = LOAD_RUN_TS
) -> DataFrame:
    """Terminal history rows that the merge of one day's snapshot writes."""
    return _merged(spark, source_dir, "terminals", day, run_ts)


def merge_blacklist_snapshot(
    spark: SparkSession, source_dir: str, day: _dt.date = _dt.date(2024, 4, 1), run_ts: _dt.datetime = LOAD_RUN_TS
) -> DataFrame:
    """Blacklist history rows that the merge of a new month's first file writes."""
    return _merged(spark, source_dir, "blacklist", day, run_ts)


# ---------------------------------------------------------------- feed files as bytes


def _office_files(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return FO.stored_files(s.table("feed_objects"), s.scratch)


def import_transaction_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """One clean row per transaction from the text files of all offices."""
    return FO.kept_transactions(_office_files(spark, source_dir)).drop("file_path")


def import_terminal_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Terminals of each accepted workbook."""
    return FO.terminals(_office_files(spark, source_dir))


def import_blacklist_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blocked passports of each accepted workbook, whichever way its dates are stored."""
    return FO.blacklist(_office_files(spark, source_dir))


# ---------------------------------------------------------------- reports over time

FIRST_RUN_TS = _dt.datetime(2024, 3, 30, 7, 0, 0)


def _two_runs(spark: SparkSession, source_dir: str, name: str, first_run: _dt.datetime, load_ts: _dt.datetime):
    """A warehouse that reported what had arrived before ``first_run`` and has then loaded
    the remaining files."""
    from fraudmart.plans import daily as D

    s = Sources(spark, source_dir)
    wh = fresh_warehouse(spark, name)
    D.load_dimensions(wh, dimensions_of(s), first_run)
    early = s.landing.filter(F.col("modified_at") < F.lit(first_run))
    D.load_feeds(wh, D.Feeds(early, s.feed, s.terminal_rows, s.blacklist_rows), first_run)
    D.incremental_report(wh, first_run)
    D.load_feeds(wh, feeds_of(s), load_ts)
    return wh


def rewrite_report_day(
    spark: SparkSession, source_dir: str, day: _dt.date = _dt.date(2024, 3, 27),
    first_run: _dt.datetime = FIRST_RUN_TS, run_ts: _dt.datetime = REPORT_RUN_TS,
) -> DataFrame:
    """The stored report after one of its days was computed again from newer files."""
    from fraudmart.plans import daily as D

    wh = _two_runs(spark, source_dir, "rewrite_report_day", first_run, run_ts)
    D.rewrite_report_day(wh, day, run_ts)
    return D.current_report(wh)


def report_reopen_after_late_file(
    spark: SparkSession, source_dir: str, first_run: _dt.datetime = FIRST_RUN_TS, run_ts: _dt.datetime = REPORT_RUN_TS
) -> DataFrame:
    """Which days two report runs wrote, and which of them the second one reopened."""
    from fraudmart.plans import daily as D

    wh = _two_runs(spark, source_dir, "report_reopen", first_run, run_ts)
    D.incremental_report(wh, run_ts)
    return D.report_run_log(wh)


def report_corrections(spark: SparkSession, source_dir: str, hour: int = 7) -> DataFrame:
    """Rows that files arriving later added to a published report day or withdrew from it.

    A day is published by the first run, daily at ``hour``, that knows a file of each of
    its feeds. Every day's report sees its transactions known by then and the snapshots of
    its own date, which is all that it depends on. So only days for which something arrived
    after they were published can differ, and only these are reported twice."""
    s = Sources(spark, source_dir)
    first = s.accepted.groupBy("file_date", "category").agg(F.min("modified_at").alias("known"))
    complete = first.groupBy("file_date").agg(F.max("known").alias("known"), F.count(F.lit(1)).alias("feeds"))
    shifted = F.date_trunc("day", F.col("known") - F.expr(f"INTERVAL {hour} HOURS")).cast("timestamp_ntz")
    published_at = shifted + F.expr(f"INTERVAL {24 + hour} HOURS")
    days = materialize(
        complete.filter(F.col("feeds") == len(L.FEED_CATEGORIES)).select("file_date", published_at.alias("published_at")), s.scratch
    )
    kept = materialize(s.kept.select("modified_at", *TRANSACTION_COLUMNS), s.scratch)
    late = F.col("modified_at") >= F.col("published_at")
    late_rows = kept.select("modified_at", F.col("trans_day").alias("file_date")).distinct()
    inputs = s.accepted.select("modified_at", "file_date").unionByName(late_rows)
    days = materialize(days.join(inputs.join(days, "file_date").filter(late), "file_date", "left_semi"), s.scratch)
    files = s.accepted.join(days, "file_date").filter(~late)

    def of_its_day(rows: DataFrame) -> DataFrame:
        start = F.col("snapshot_date").cast("timestamp_ntz")
        return rows.withColumns({"effective_from": start, "effective_to": start + F.expr("INTERVAL 1 DAY")})

    known = kept.join(days, F.col("trans_day") == F.col("file_date")).filter(~late)
    published = RP.fraud_report(
        known.select(*TRANSACTION_COLUMNS), s.owners, of_its_day(TM.terminal_first_rows(s.terminal_rows, files)),
        of_its_day(BL.blacklist_first_rows(s.blacklist_rows, files)), days, REPORT_RUN_TS, scratch=s.scratch,
    )
    final = RP.fraud_report(
        kept.select(*TRANSACTION_COLUMNS), s.owners, s.terminal_history, s.blacklist_history, days, REPORT_RUN_TS, scratch=s.scratch
    )
    keys = ["report_period", "passport", "event_dt", "event_type"]
    both = published.select(*keys, F.lit("withdrawn").alias("change")).unionByName(final.select(*keys, F.lit("added").alias("change")))
    # Grouping takes NULL passports as equal, which a join would not.
    differing = both.groupBy(*keys).agg(F.count(F.lit(1)).alias("sides"), F.min("change").alias("change")).filter("sides = 1")
    return differing.join(days.withColumnRenamed("file_date", "report_period"), "report_period").select(
        "report_period", "published_at", "passport", "event_dt", "event_type", "change"
    )


# ---------------------------------------------------------------- investigations


def _flagged(s: Sources) -> DataFrame:
    """All transactions with owner, terminal and the rules that flag them."""
    return RP.flagged(s.transactions, s.owners, s.terminal_history, s.blacklist_history, scratch=s.scratch)


def transaction_mart(spark: SparkSession, source_dir: str, run_ts: _dt.datetime = LOAD_RUN_TS) -> DataFrame:
    """Write the analysts' table of transactions and return it. Each run replaces it whole,
    so none leaves repeated rows."""
    wh = fresh_warehouse(spark, "transaction_mart")
    mart = I.transaction_mart(_flagged(Sources(spark, source_dir)))
    wh.write_generation("transaction_mart", mart, run_ts)
    return wh.read_latest("transaction_mart", mart.schema)


def terminal_fraud_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each terminal's transactions on ready days that the rules flag."""
    s = Sources(spark, source_dir)
    return I.terminal_fraud_rates(RP.for_days(_flagged(s), s.ready()))


def fraud_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagged transactions of ready days, grouped into cases by holder and time."""
    s = Sources(spark, source_dir)
    return I.fraud_cases(RP.for_days(_flagged(s), s.ready()))


def common_purchase_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Terminals whose cards were later misused elsewhere."""
    return I.common_purchase_points(_flagged(Sources(spark, source_dir)))


def feed_constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells of all three feeds that break a rule of the warehouse tables, also in files
    that were rejected for them."""
    s = Sources(spark, source_dir)
    read = s.checked.filter(F.col("reason").isNull() | (F.col("reason") == "bad_rows"))
    feeds = {"transactions": s.feed, "terminals": s.terminal_rows, "passport_blacklist": s.blacklist_rows}
    parts = [
        CO.violations(rows.join(read.filter(F.col("category") == name).select("file_path"), "file_path"), name)
        for name, rows in feeds.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
