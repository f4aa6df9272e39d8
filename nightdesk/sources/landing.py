"""Landing zones: where arriving wire snapshots and state-feed rounds are stored.

Data is written first, partitioned by version into a fresh batch folder, and
a small marker row per complete version (naming its batch) is appended
afterwards.  Nothing is overwritten or deleted; readers take each version
from its newest marked batch, so a corrected landing replaces the one before and an abandoned one is
harmless.  Streams watch the markers, so they only ever see versions whose rows have all landed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightdesk.operators.versions import new_batch

WIRE_MARKER_SCHEMA = T.StructType(
    [T.StructField("snapshot_at", T.TimestampType()), T.StructField("snapshot_id", T.StringType()),
     T.StructField("batch", T.StringType()), T.StructField("rows", T.LongType())]
)
ROUND_MARKER_SCHEMA = T.StructType(
    [T.StructField("fetched_at", T.TimestampType()), T.StructField("round_id", T.StringType()),
     T.StructField("batch", T.StringType()), T.StructField("rows", T.LongType())]
)

# Marker times keep microseconds, so they match the landed rows exactly.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

#: Hashes of repeated rows that every task may hold; with more of them, all rows are shuffled to keep each once.
HELD_HASHES = 4_000_000
#: Versions whose files a task writes side by side; it sorts the rows of further ones.
OPEN_FILES = 32


def _id(col: str):
    return F.format_string("v%020d", F.unix_micros(col))


def _once(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    """Every distinct row once; only rows whose ``_hash`` is among the repeated ``hashes`` are shuffled.

    Equal rows have equal hashes, so a row with a hash of its own has no copy.
    """
    if hashes.count() > HELD_HASHES:
        return rows.distinct().drop("_hash")
    single = rows.join(F.broadcast(hashes), "_hash", "left_anti")
    copied = rows.join(F.broadcast(hashes), "_hash", "left_semi").distinct()
    return single.unionByName(copied).drop("_hash")


@contextmanager
def _open_files(spark: SparkSession) -> Iterator[None]:
    """Lets tasks write several versions side by side, so that whole rows need not be sorted by version first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _land(rows: DataFrame, root: str, key: str, time_col: str, row_key: list[str]) -> None:
    """Write rows into ``data/<key>=.../batch=<new batch>``, repeats once, then append this batch's markers.

    Tasks write the rows they read, so a large delivery is not moved between
    them; repeats are found by a hash of ``row_key``, columns in which equal
    rows agree.  Marker counts are read back from the written partitions
    (partition columns only, so from file metadata).
    """
    spark = rows.sparkSession
    batch = new_batch()
    hashed = rows.withColumn("_hash", F.xxhash64(*row_key))
    repeated = hashed.groupBy("_hash").count().where("count > 1").select("_hash").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        landing = _once(hashed, repeated).withColumns({key: _id(time_col), "batch": F.lit(batch)})
        with _open_files(spark):
            landing.write.mode("append").partitionBy(key, "batch").parquet(f"{root}/data")
    finally:
        repeated.unpersist()
    written = spark.read.option("basePath", f"{root}/data").parquet(f"{root}/data").select(key, "batch")
    written = written.where(F.col("batch") == batch)
    ids = rows.select(time_col).distinct().select(_id(time_col).alias(key), time_col)
    markers = written.join(F.broadcast(ids), key).groupBy(time_col, key, "batch").agg(
        F.count(F.lit(1)).alias("rows"))
    markers.coalesce(1).write.mode("append").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(
        f"{root}/_landed")


def land_wire(wire: DataFrame, root: str) -> None:
    """Land wire snapshots (repeats once) in a new batch, then one marker per snapshot."""
    _land(wire, root, "snapshot_id", "snapshot_at", ["snapshot_at", "id"])


def land_state_feed(lines: DataFrame, root: str) -> None:
    """Land fetch rounds of raw state-feed lines in a new batch, then one marker per round.

    A round is landed whole, after all of its files were fetched.
    """
    rows = lines.select("fetched_at", "feed", "line_no", "line")
    _land(rows, root, "round_id", "fetched_at", ["fetched_at", "feed", "line_no"])


def newest_batches(markers: DataFrame, *key: str) -> DataFrame:
    """One batch per landed version: the newest, if a version was landed more than once."""
    return markers.groupBy(*key).agg(F.max("batch").alias("batch"))


def _read_landed(spark: SparkSession, root: str, key: str, schema: T.StructType) -> DataFrame:
    data = spark.read.option("basePath", f"{root}/data").parquet(f"{root}/data")
    marks = spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(f"{root}/_landed")
    return data.join(F.broadcast(newest_batches(marks, key)), [key, "batch"], "left_semi").drop(key, "batch")


def landed_wire(spark: SparkSession, root: str) -> DataFrame:
    """Every landed snapshot that has a marker, each from one batch."""
    return _read_landed(spark, root, "snapshot_id", WIRE_MARKER_SCHEMA)


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed fetch round that has a marker, each from one batch."""
    return _read_landed(spark, root, "round_id", ROUND_MARKER_SCHEMA)
