"""Spark session settings the warehouse expects."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: zone-free timestamps compare as written, ANSI
# casting stays on (parsers use try_cast), adaptive execution re-plans joins,
# coalesces small shuffle partitions and splits skewed join partitions.
SESSION_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str = "local[*]", app_name: str = "fraudmart", **conf: str) -> SparkSession:
    """A session with :data:`SESSION_CONF` plus ``conf`` (keys with dots passed
    as a dict via ``**{"spark.x": "y"}``)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**SESSION_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
