"""Streaming load: feed files are loaded as they land.

The landing listing is read as a file stream (each new listing file is one
arrival); ``foreachBatch`` hands every micro-batch of new objects to the same
idempotent loaders the daily job uses, so the stream's checkpoint plus the
ledger make a restart resume without losing or repeating rows. After each
batch the report (and any live alert rule) is brought up to date.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fraudmart.plans import daily as D
from fraudmart.plans.warehouse import Warehouse
from fraudmart.schemas import LANDING_FILES
from fraudmart.streaming.alerts import refresh_alerts


def process_arrivals(
    wh: Warehouse,
    feeds: D.Feeds,
    run_ts: _dt.datetime,
    report: bool = False,
    alert_rules: Sequence[str] = (),
) -> None:
    """Load one batch of newly landed files, then refresh report and alerts."""
    D.load_feeds(wh, feeds, run_ts)
    if report:
        D.incremental_report(wh, run_ts)
    for rule in alert_rules:
        refresh_alerts(wh, rule)


def start_ingest(
    spark: SparkSession,
    listing_dir: str,
    decode: Callable[[DataFrame], D.Feeds],
    wh: Warehouse,
    checkpoint_location: str,
    run_ts: _dt.datetime,
    report: bool = False,
    alert_rules: Sequence[str] = (),
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over ``listing_dir`` (Parquet files of listing rows,
    picked up oldest first). ``decode`` turns a batch of listing rows into the
    decoded feed rows of those files."""
    stream = (
        spark.readStream.schema(LANDING_FILES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(listing_dir)
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        process_arrivals(wh, decode(batch), run_ts, report=report, alert_rules=alert_rules)

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
