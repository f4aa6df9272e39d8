"""Structured Streaming publishers over landed snapshots and fetch rounds.

The landing jobs (``sources.landing``) write each complete version's rows
and then a marker row.  These streams watch the markers, so a micro-batch
only ever names versions whose rows have all landed.  For each micro-batch:

1. the landed versions are projected and gated like in the batch refresh job;
2. those that are new or corrected are written; replayed ones are known by
   their digests;
3. all known versions are compared in order, late ones in their place, and what
   that changes is recorded in the manifest.

Progress lives in the stream checkpoint and in the manifest.  A batch that
fails after writing data but before its manifest entry is run again on
restart and writes a new batch folder; readers only see what the manifest
lists, so nothing is published twice and nothing is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightdesk.operators.versions import publish_new
from nightdesk.plans import refresh
from nightdesk.sources import landing


def wire_batch_handler(spark: SparkSession, landing_root: str, publish_root: str) -> Callable:
    """``foreachBatch`` handler publishing the national wire feed for newly landed snapshots."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        new = landing.newest_batches(batch, "snapshot_at", "snapshot_id")
        if new.isEmpty():
            return
        data = spark.read.option("basePath", f"{landing_root}/data").parquet(f"{landing_root}/data")
        rows = data.join(F.broadcast(new.select("snapshot_id", "batch")), ["snapshot_id", "batch"], "left_semi").drop(
            "snapshot_id", "batch")
        publish_new(refresh.national_projection(rows), refresh.NATIONAL_COLUMNS, publish_root, refresh.with_national_rows,
                    distinct=True)

    return handle


def state_feed_batch_handler(spark: SparkSession, landing_root: str, publish_root: str, cities: DataFrame,
                             schools: DataFrame) -> Callable:
    """``foreachBatch`` handler publishing the combined local summary for newly landed rounds."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        new = landing.newest_batches(batch, "fetched_at", "round_id")
        if new.isEmpty():
            return
        data = spark.read.option("basePath", f"{landing_root}/data").parquet(f"{landing_root}/data")
        lines = data.join(F.broadcast(new.select("round_id", "batch")), ["round_id", "batch"], "left_semi").drop(
            "round_id", "batch")
        compare = [*refresh.LOCAL_KEY, *refresh.COUNT_MEASURES]
        publish_new(refresh.local_summary_rows(lines, cities, schools), compare, publish_root, refresh.with_court_rows)

    return handle


def _start(markers: DataFrame, handler: Callable, checkpoint: str, available_now: bool,
           interval: str) -> StreamingQuery:
    writer = markers.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_wire_stream(spark: SparkSession, landing_root: str, publish_root: str, checkpoint: str,
                      available_now: bool = True, interval: str = "20 seconds") -> StreamingQuery:
    """Stream landed wire snapshots and publish each changed national version once."""
    markers = (
        spark.readStream.schema(landing.WIRE_MARKER_SCHEMA)
        .option("timestampFormat", landing.JSON_TIMESTAMP_FORMAT)
        .json(f"{landing_root}/_landed")
    )
    return _start(markers, wire_batch_handler(spark, landing_root, publish_root), checkpoint, available_now,
                  interval)


def start_state_feed_stream(spark: SparkSession, landing_root: str, publish_root: str, checkpoint: str,
                            cities: DataFrame, schools: DataFrame, available_now: bool = True,
                            interval: str = "20 seconds") -> StreamingQuery:
    """Stream landed state-feed rounds and publish each changed local summary once."""
    markers = (
        spark.readStream.schema(landing.ROUND_MARKER_SCHEMA)
        .option("timestampFormat", landing.JSON_TIMESTAMP_FORMAT)
        .json(f"{landing_root}/_landed")
    )
    handler = state_feed_batch_handler(spark, landing_root, publish_root, cities, schools)
    return _start(markers, handler, checkpoint, available_now, interval)
