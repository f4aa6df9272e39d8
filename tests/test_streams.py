"""Streams over landed data equal the batch jobs, across a stop, a replay and a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from nightdesk.operators.versions import read_manifest, read_published
from nightdesk.plans import refresh
from nightdesk.session import shared_dir
from nightdesk.sources import landing
from nightdesk.sources.tables import read_table, sos_lines, wire_results
from nightdesk.streaming import publishers
from nightdesk.streaming.publishers import start_state_feed_stream, start_wire_stream
from tests.conftest import normalized, spark_rows


def _halves(df, col):
    times = sorted(r[0] for r in df.select(col).distinct().collect())
    cut = times[len(times) // 2]
    return df.where(F.col(col) < F.lit(cut)), df.where(F.col(col) >= F.lit(cut))


def test_wire_stream_equals_batch_after_restart_and_replay(spark, small):
    wire = wire_results(spark, small)
    base = shared_dir(spark, "test_wire_stream")
    land, pub, ckpt = f"{base}/landing", f"{base}/published", f"{base}/checkpoint"
    first, rest = _halves(wire, "snapshot_at")
    landing.land_wire(first, land)
    start_wire_stream(spark, land, pub, ckpt).awaitTermination()
    published_once = read_manifest(spark, pub).count()
    landing.land_wire(rest, land)
    landing.land_wire(first, land)
    start_wire_stream(spark, land, pub, ckpt).awaitTermination()
    start_wire_stream(spark, land, pub, ckpt).awaitTermination()  # nothing new: publishes nothing
    streamed = read_published(spark, pub)
    batch = refresh.national_results_refresh(spark, small, root=shared_dir(spark, "test_wire_batch"))
    assert published_once > 0
    assert read_manifest(spark, pub).count() == batch.select("version").distinct().count()
    assert normalized(spark_rows(streamed.select(*batch.columns))) == normalized(spark_rows(batch))


def test_state_feed_stream_equals_batch(spark, small):
    lines = sos_lines(spark, small)
    cities, schools = read_table(spark, small, "cities"), read_table(spark, small, "schools")
    base = shared_dir(spark, "test_feed_stream")
    land, pub, ckpt = f"{base}/landing", f"{base}/published", f"{base}/checkpoint"
    first, rest = _halves(lines, "fetched_at")
    landing.land_state_feed(first, land)
    start_state_feed_stream(spark, land, pub, ckpt, cities, schools).awaitTermination()
    landing.land_state_feed(rest, land)
    start_state_feed_stream(spark, land, pub, ckpt, cities, schools).awaitTermination()
    streamed = read_published(spark, pub)
    batch = refresh.local_summary_refresh(spark, small, root=shared_dir(spark, "test_feed_batch"))
    assert normalized(spark_rows(streamed.select(*batch.columns))) == normalized(spark_rows(batch))


def test_wire_rows_are_made_distinct_once(spark, tmp_path, monkeypatch):
    """Digests take the projected rows as they are, so their hashes are not shuffled to find repeats again."""
    taken = []

    def record(rows, compare, root, gate=None, distinct=False):
        taken.append((distinct, rows.count(), rows.select("version", *compare).distinct().count()))

    monkeypatch.setattr(publishers, "publish_new", record)
    # Made up for the test: every result has two ids, which the national feed leaves out.
    result = {"officename": "Governor", "level": "state", "electwon": 0}
    columns = [c for c in refresh.NATIONAL_COLUMNS if c not in (*result, "electvotes", "votecount")]
    wire = spark.range(20).select(
        F.timestamp_seconds(F.lit(1793750400)).alias("snapshot_at"), F.col("id").cast("string").alias("id"),
        F.expr("id div 2").alias("votecount"), *[F.lit(v).alias(c) for c, v in result.items()],
        *[F.lit("x").alias(c) for c in columns])
    landing.land_wire(wire, str(tmp_path))
    markers = spark.read.schema(landing.WIRE_MARKER_SCHEMA).json(f"{tmp_path}/_landed")
    publishers.wire_batch_handler(spark, str(tmp_path), str(tmp_path / "published"))(markers, 0)
    assert taken == [(True, 10, 10)]
