"""State-feed files taken one by one as they arrive, and the closing of each fetch round.

A stream stores every arriving file once, with its arrival time.  When a round
closed, and with what, follows from the stored arrival times alone: the order in
which files are read, a restart or a replay changes nothing, and a file that
arrives after a round closed can't change what the round holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightdesk.sources.state_feed import LOCAL_FEEDS, MIN_FEED_CHARS

#: Lines of arriving files; all lines of a file share ``arrived_at``.
ARRIVED_LINES = "fetched_at timestamp, feed string, line_no long, line binary, arrived_at timestamp"
#: Seconds after ``fetched_at`` at which a round closes without its missing files.
PATIENCE = 540


def start_file_stream(spark: SparkSession, landing: str, store: str, checkpoint: str, available_now: bool = True,
                      interval: str = "20 seconds") -> StreamingQuery:
    """Store the lines of files that arrive under ``landing``, each once, also across restarts."""
    lines = spark.readStream.schema(ARRIVED_LINES).option("recursiveFileLookup", "true").parquet(landing)
    writer = lines.writeStream.format("parquet").option("path", store).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def arrived_files(lines: DataFrame) -> DataFrame:
    """One row per file: its first arrival, length in characters and distinct lines; a file sent twice counts once."""
    return lines.groupBy("fetched_at", "feed", "line_no", "line").agg(F.min("arrived_at").alias("arrived_at")).groupBy(
        "fetched_at", "feed").agg(F.min("arrived_at").alias("arrived_at"), F.sum(F.octet_length("line") + 1).alias("chars"),
                                  F.count_distinct("line_no").alias("lines"))


def deadline(patience: int) -> Column:
    return F.timestamp_micros(F.unix_micros("fetched_at") + patience * 1_000_000)


def late_files(files: DataFrame, expected: list[str] | None = None, patience: int = PATIENCE) -> DataFrame:
    """Expected files that arrived after their round had closed, with their arrival time."""
    return files.where(F.col("feed").isin(expected or LOCAL_FEEDS) & (F.col("chars") > MIN_FEED_CHARS)
                       & (F.col("arrived_at") > deadline(patience)))


def closed_rounds(files: DataFrame, expected: list[str] | None = None, patience: int = PATIENCE, now: Column | None = None) -> DataFrame:
    """When each round closed: with its last expected file, or when its time was up.

    Files too short to hold results never count.  With ``now``, only rounds that are closed by then are given.
    """
    expected = sorted(expected or LOCAL_FEEDS)
    counts = F.col("feed").isin(expected) & (F.col("chars") > MIN_FEED_CHARS)
    in_time = counts & (F.col("arrived_at") <= deadline(patience))
    rounds = files.groupBy("fetched_at").agg(
        F.array_sort(F.collect_set(F.when(in_time, F.col("feed")))).alias("punctual"),
        F.array_sort(F.collect_set(F.when(counts & ~in_time, F.col("feed")))).alias("late_feeds"),
        F.max(F.when(in_time, F.col("arrived_at"))).alias("last"),
        F.coalesce(F.sum(F.when(in_time, F.col("lines"))), F.lit(0)).alias("lines"))
    complete = F.size("punctual") == len(expected)
    missing = F.array_except(F.array(*[F.lit(f) for f in expected]), F.concat("punctual", "late_feeds"))
    closed = rounds.select("fetched_at", F.when(complete, F.col("last")).otherwise(deadline(patience)).alias("closed_at"),
                           complete.alias("complete"), "late_feeds", missing.alias("missing_feeds"), "lines")
    return closed if now is None else closed.where(F.col("closed_at") <= now)
