"""Warehouse storage: Parquet tables under one root folder.

No table is updated in place or deleted; only scratch tables go with the run that made them:

* fact and log tables are appended; each append is made idempotent by the
  caller (an anti-join on the table's key), so a rerun adds nothing;
* derived tables (histories, current state) are written whole into a new
  generation folder ``<table>/gen=<id>`` and then *committed* by appending a
  row to ``_generations``; readers take the latest committed generation, so a
  job that stops half-way leaves the previous generation in force;
* the load ledger is written last by every load, which makes the whole run
  replay-safe: a rerun finds the files not yet in the ledger and redoes them.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudmart.operators import common

GENERATIONS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("gen", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("run_ts", T.TimestampNTZType()),
    ]
)

WAREHOUSE_CONF = "fraudmart.warehouse.dir"
#: Buckets of a new bucketed table. Set it to about the cores of the cluster before the
#: first load; a table keeps the number it was made with.
BUCKETS_CONF = "fraudmart.warehouse.buckets"
BUCKETS = 16


def default_root(spark: SparkSession) -> str:
    """Shared folder for warehouse tables: ``fraudmart.warehouse.dir`` if set,
    else a ``fraudmart`` folder in the cluster's checkpoint folder
    (``spark.checkpoint.dir``), else in the SQL warehouse folder."""
    conf = spark.conf
    explicit = conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/") + "/fraudmart"
    return conf.get("spark.sql.warehouse.dir").rstrip("/") + "/fraudmart"


def ensure_checkpoint_dir(spark: SparkSession, root: str) -> None:
    """Use the cluster's checkpoint folder; only when none is configured, point
    checkpoints at a folder inside the warehouse root."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or f"{root}/_checkpoints")


class Warehouse:
    """Tables of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.scratch = self.path("_materialized")
        ensure_checkpoint_dir(spark, self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """The table, or an empty frame of ``schema`` before its first write."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return self.spark.createDataFrame([], schema)
            raise

    def append(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = (), bucketed_by: str | None = None) -> None:
        """Add rows to a table. One that :meth:`bucketed` has registered names its key in
        ``bucketed_by``; each task then writes one bucket, or a part of one if there are many
        rows, as it sorts what it writes. These rows are counted first, so they should be
        stored already."""
        if bucketed_by:
            table, buckets = self._bucketed_name(name), int(self.committed(f"{name}_buckets")[-1])
            tasks = buckets * (df.count() // (buckets * common.TASK_ROWS) + 1)
            df.select(self.spark.table(table).columns).repartition(tasks, bucketed_by).write.insertInto(table)
            return
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def _files(self, path: str) -> tuple:
        """The file system of a path, and the path as it wants it."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()), folder

    @contextmanager
    def own_scratch(self) -> Iterator[None]:
        """Intermediate tables written inside the block lie in a folder of their own, which
        goes at its end. Nothing that is still to be read may depend on them."""
        before = self.scratch
        self.scratch = f"{before}/run-{uuid.uuid4().hex}"
        try:
            yield
        finally:
            files, folder = self._files(self.scratch)
            files.delete(folder, True)
            self.scratch = before

    # -- tables bucketed by a key, for joins that leave the stored side where it is

    def _bucketed_name(self, name: str) -> str:
        """Name of the table in the session's catalogue, one per warehouse root."""
        return f"{name}_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"

    def bucketed(self, name: str, schema: T.StructType, key: str, partition_by: str) -> DataFrame:
        """The table ``name`` with Spark knowing its buckets; :meth:`read` reads the same
        files. Registers it, as the catalogue may be new or another session may have
        added partitions."""
        known = self.committed(f"{name}_buckets")
        if not known:
            known = [self.spark.conf.get(BUCKETS_CONF, str(BUCKETS))]
            self.commit({f"{name}_buckets": known[0]})
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        location, table = self.path(name).replace("'", "\\'"), self._bucketed_name(name)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY (`{partition_by}`) "
            f"CLUSTERED BY (`{key}`) INTO {int(known[-1])} BUCKETS LOCATION '{location}'"
        )
        files, folder = self._files(self.path(name))
        files.mkdirs(folder)
        self.spark.catalog.recoverPartitions(table)
        return self.spark.table(table)

    # -- generations of derived tables

    def _generations(self) -> DataFrame:
        return self.read("_generations", GENERATIONS)

    def next_seq(self) -> int:
        """Next commit number (single writer)."""
        row = self._generations().agg(F.max("seq").alias("m")).collect()[0]
        return (row["m"] or 0) + 1

    def write_part(self, name: str, df: DataFrame, run_ts: _dt.datetime) -> str:
        """Write ``df`` as a folder of ``name`` that counts only once it is committed."""
        gen = f"{run_ts:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:12]}"
        df.write.mode("append").parquet(f"{self.path(name)}/gen={gen}")
        return gen

    def commit(self, parts: dict[str, str], run_ts: _dt.datetime | None = None) -> None:
        """Commit folders of several tables in one step. A part of ``<name>+`` adds to the
        table, one of ``<name>`` replaces it."""
        seq = self.next_seq()
        rows = [(name, gen, seq, run_ts) for name, gen in parts.items()]
        self.append("_generations", self.spark.createDataFrame(rows, GENERATIONS).coalesce(1))

    def write_generation(self, name: str, df: DataFrame, run_ts: _dt.datetime) -> str:
        """Write ``df`` as a new generation of ``name`` and commit it."""
        gen = self.write_part(name, df, run_ts)
        self.commit({name: gen}, run_ts)
        return gen

    def committed(self, name: str) -> list[str]:
        """The latest generation of a table and the parts added to it since."""
        parts = self._generations().filter(F.col("table_name").isin(name, f"{name}+")).orderBy("seq", "table_name").collect()
        whole = [i for i, part in enumerate(parts) if part["table_name"] == name]
        return [part["gen"] for part in parts[whole[-1] if whole else 0 :]]

    def read_latest(self, name: str, schema: T.StructType) -> DataFrame:
        """The latest committed generation of a derived table, with the parts added since."""
        gens = self.committed(name)
        if not gens:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path(name)}/gen={gen}" for gen in gens])
