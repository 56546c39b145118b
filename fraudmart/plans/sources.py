"""Raw input tables of one warehouse folder and the derived inputs every job shares."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.operators import blacklist as BL
from fraudmart.operators import terminals as TM
from fraudmart.operators.common import materialize
from fraudmart.operators.owners import owner_lookup
from fraudmart.operators.transactions import accepted_transaction_rows, kept_transaction_rows
from fraudmart.schemas import TRANSACTION_COLUMNS
from fraudmart.sources.listing import accepted_files, checked_files

RAW_TABLES = (
    "landing_files",
    "txn_feed",
    "terminal_snapshots",
    "blacklist_snapshots",
    "holders",
    "accounts",
    "cards",
)


class Sources:
    """Lazily built inputs over a folder of raw Parquet tables
    (``<name>.parquet`` for each of :data:`RAW_TABLES`).

    The accepted-file list, one row per landing file, and the histories are computed once
    per instance and stored in ``scratch``: Spark then knows that they are small and looks
    transactions up in them without shuffling these. Everything else stays a lazy
    DataFrame."""

    def __init__(self, spark: SparkSession, source_dir: str, scratch: str | None = None):
        from fraudmart.plans.warehouse import default_root

        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.scratch = scratch or f"{default_root(spark)}/_materialized"
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(f"{self.source_dir}/{name}.parquet")
        return self._tables[name]

    @property
    def landing(self) -> DataFrame:
        return self.table("landing_files")

    @property
    def feed(self) -> DataFrame:
        return self.table("txn_feed")

    @property
    def terminal_rows(self) -> DataFrame:
        return self.table("terminal_snapshots")

    @property
    def blacklist_rows(self) -> DataFrame:
        return self.table("blacklist_snapshots")

    @cached_property
    def checked(self) -> DataFrame:
        return materialize(checked_files(self.landing, self.terminal_rows, self.blacklist_rows), self.scratch)

    @cached_property
    def accepted(self) -> DataFrame:
        return materialize(accepted_files(self.landing, self.terminal_rows, self.blacklist_rows), self.scratch)

    @cached_property
    def transaction_rows(self) -> DataFrame:
        return accepted_transaction_rows(self.feed, self.accepted)

    @cached_property
    def kept(self) -> DataFrame:
        """Kept row per transaction id (lazy; the report writes its enriched
        input once to ``scratch``, which is where sharing pays)."""
        return kept_transaction_rows(self.transaction_rows)

    @cached_property
    def transactions(self) -> DataFrame:
        return self.kept.select(*TRANSACTION_COLUMNS)

    @cached_property
    def owners(self) -> DataFrame:
        return owner_lookup(self.table("cards"), self.table("accounts"), self.table("holders"))

    @cached_property
    def terminal_history(self) -> DataFrame:
        return materialize(TM.terminal_history(self.terminal_rows, self.accepted), self.scratch)

    @cached_property
    def blacklist_history(self) -> DataFrame:
        return materialize(BL.blacklist_history(self.blacklist_rows, self.accepted), self.scratch)

    def ready(self) -> DataFrame:
        from fraudmart.sources.listing import ready_days

        return ready_days(self.accepted).filter(F.col("ready"))
