"""Small helpers shared by the operators."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Only a single-machine session without such a folder gets a temporary one; a
    cluster has to name a shared one in ``spark.checkpoint.dir``, because its
    executors cannot read each other's disks."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Store ``df`` in the session's checkpoint folder and cut its lineage."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def first_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The first row of each key group under ``order`` (ties must be broken by
    the caller). Spark plans this as a window group limit, so each map task keeps
    only its local first row per key before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


#: Rows that one task may sort after a shuffle.
TASK_ROWS = 1_500_000


def spread(df: DataFrame, *keys: str, rows: int) -> DataFrame:
    """``df``, of ``rows`` rows about, shuffled by ``keys`` into as many tasks as that takes.

    A session has a fixed number of shuffle partitions, and adaptive execution merges them by
    their compressed size. So with the table grows what each task has to sort, and in the end
    to spill. If one task is enough, ``df`` is left as it is."""
    tasks = rows // TASK_ROWS + 1
    few = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df if tasks == 1 else df.repartition(max(tasks, few), *keys)


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``folder`` (a new sub-folder per call)
    and read it back: later consumers scan the files instead of re-running the
    plan, and the lineage is cut. Spark knows the size of the files, so it picks the
    right join for them. ``folder`` must be shared by the cluster."""
    import uuid

    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Add each column of ``defaults`` that ``df`` lacks: the open interval end, a run
    time, ``deleted_flg = false`` and the like. Values may be columns."""
    missing = {name: F.lit(value) for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df
