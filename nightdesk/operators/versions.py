"""Change-gated publishing of versions, with corrections and late arrivals.

A live job takes deliveries of versions (wire snapshots or state-feed rounds)
and publishes each version that differs from the valid one before it.  Two
logs lie beside the data:

* ``known`` has an entry for every delivered version: the batch that holds its
  rows, a digest of them, and whether they passed the gate;
* ``manifest`` tells which versions are in force and since which decision.

A delivery is compared with the known digests, so versions that were seen
before are neither compared row by row nor written again.  What is in force
follows from the digests alone, one entry for each version: a corrected or
late version is decided anew, and so is its successor.  Earlier decisions stay
readable: every reader can ask for the state as of one of them.

Data is written into a fresh batch folder before the log entries that name it.
Nothing is ever overwritten or deleted: readers trust only batches in the
logs, so a retried or abandoned write leaves at most an unlisted folder.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

log = logging.getLogger(__name__)


def _row_digest(rows: DataFrame, version: str, compare: list[str], distinct: bool = False) -> DataFrame:
    """Per version: row count and two independent hash sums over its distinct rows.

    Rows are reduced to two hashes before repeats are removed, so only those
    are shuffled.  Null flags are hashed with the values, so ``(1, null)`` and
    ``(null, 1)`` differ; sums are decimals, so they cannot overflow.  Equal
    sets always give equal digests; different ones share 128 bits by accident
    only.
    """
    cols = [F.col(c) for c in compare] + [F.col(c).isNull() for c in compare]
    hashes = rows.select(version, F.xxhash64(*cols).alias("_a"), F.xxhash64(F.lit("second"), *cols).alias("_b"))
    return (hashes if distinct else hashes.distinct()).groupBy(version).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(F.col(h).cast("decimal(20,0)")).alias(f"_h{h}") for h in ("_a", "_b")])


def publish_decisions(df: DataFrame, version: str, compare: list[str],
                      valid: DataFrame | None = None, distinct: bool = False) -> DataFrame:
    """One row per valid version: ``version, first, changed, publish``.

    ``compare`` are the columns whose set of distinct values is compared
    between consecutive valid versions (nulls equal to nulls).  ``valid`` is a
    small frame of the versions that passed their gate; by default every
    version present in ``df`` is valid.  ``distinct`` says the rows of ``df``
    over ``compare`` are already distinct per version, which saves removing
    repeats before digesting.

    Versions are compared by their digests of 128 bits and a count, so rows
    are read once and only one row for each version is put in order.
    """
    digests = _row_digest(df, version, compare, distinct).select(version, F.struct("_n", "_h_a", "_h_b").alias("_digest"))
    if valid is not None:
        digests = valid.select(version).distinct().join(digests, version, "left")
    w = Window.orderBy(version)
    first = F.row_number().over(w) == 1
    changed = ~first & ~F.col("_digest").eqNullSafe(F.lag("_digest").over(w))
    return digests.select(version, first.alias("first"), changed.alias("changed"), (first | changed).alias("publish"))


def with_version_id(df: DataFrame, version: str = "version") -> DataFrame:
    """Add the text partition key of a version's folder: ``v`` and its epoch microseconds, zero-padded.

    The key does not depend on the session time zone, so restarted jobs find
    the same folders, and its letter keeps readers from typing it as a number.
    """
    return df.withColumn("version_id", F.format_string("v%020d", F.unix_micros(version)))


def new_batch() -> str:
    """A fresh batch key; every write goes to its own batch folders, so nothing is ever overwritten.

    Keys sort by the time of writing: of several complete batches of a version, readers take the newest.
    """
    return f"b{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def write_versions(df: DataFrame, root: str, batch: str, version: str = "version", fmt: str = "parquet",
                   **options: str) -> None:
    """Write each version into ``data/version_id=.../batch=<batch>``; existing files are never touched.

    Rows are rebalanced by version: a small version becomes one file, and a
    large one is split over several tasks and files.
    """
    rows = with_version_id(df, version).withColumn("batch", F.lit(batch)).hint("rebalance", "version_id")
    (
        rows.write.mode("append")
        .options(**options)
        .partitionBy("version_id", "batch")
        .format(fmt)
        .save(f"{root}/data")
    )


# Manifest times keep microseconds, so versions match their data exactly.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_ENTRY = {"version": T.TimestampType(), "version_id": T.StringType(), "batch": T.StringType(), "rows": T.LongType()}


def _schema(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in (_ENTRY | fields).items()])


#: What is in force: ``decided`` is the key of the decision, ``change`` what it did to the version.
MANIFEST_SCHEMA = _schema(decided=T.StringType(), change=T.StringType())
#: What was delivered: ``digest`` tells the compared rows of two versions apart.
KNOWN_SCHEMA = _schema(digest=T.StringType(), valid=T.BooleanType())


def _append_log(entries: DataFrame, path: str) -> None:
    entries.coalesce(1).write.mode("append").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


def _newest_entries(spark: SparkSession, path: str, schema: T.StructType, order: str, until: str | None = None) -> DataFrame:
    """The newest entry of each version in a log, none before the first; ``until`` is the last key to look at."""
    try:
        entries = spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    if until is not None:
        entries = entries.where(F.col(order) <= until)
    newest = entries.groupBy("version_id").agg(F.max_by(F.struct(*schema.fieldNames()), order).alias("e"))
    return newest.select("e.*")


def append_manifest(df: DataFrame, root: str, batch: str, version: str = "version") -> DataFrame:
    """Put each written version in force, after its data."""
    entries = with_version_id(df, version).groupBy(F.col(version).alias("version"), "version_id").agg(
        F.count(F.lit(1)).alias("rows")
    ).select("version", "version_id", F.lit(batch).alias("batch"), "rows", F.lit(batch).alias("decided"),
             F.lit("published").alias("change"))
    _append_log(entries, f"{root}/manifest")
    return read_manifest(df.sparkSession, root)


def read_manifest(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Every version in force with its row count (none before the first publication).

    ``as_of`` is the key of an earlier decision, whose state is read instead.
    """
    newest = _newest_entries(spark, f"{root}/manifest", MANIFEST_SCHEMA, "decided", as_of)
    return newest.where("change <> 'withdrawn'").select("version", "version_id", "batch", "rows")


def read_decisions(spark: SparkSession, root: str) -> DataFrame:
    """What every decision did: ``decided, version, change``; keys sort by the time of the decision."""
    log = spark.read.schema(MANIFEST_SCHEMA).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(f"{root}/manifest")
    return log.select("decided", "version", "change")


def last_published(spark: SparkSession, root: str):
    """The newest published version time, or None (a single value read on the driver)."""
    row = read_manifest(spark, root).agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def latest_published(spark: SparkSession, root: str, schema: T.StructType | None = None, fmt: str = "parquet",
                     **options: str) -> DataFrame:
    """The rows of the newest published version alone."""
    last = last_published(spark, root)
    return read_published(spark, root, schema, fmt, **options).where(F.col("version") == F.lit(last))


def read_published(spark: SparkSession, root: str, schema: T.StructType | None = None,
                   fmt: str = "parquet", as_of: str | None = None, **options: str) -> DataFrame:
    """Published rows of the versions in force, now or ``as_of`` a decision (unlisted writes are ignored).

    With a ``schema``, a root where nothing was published yet reads as an
    empty frame of that schema.
    """
    reader = spark.read.format(fmt).options(**options).option("basePath", f"{root}/data")
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField("version_id", T.StringType()),
                                             T.StructField("batch", T.StringType())]))
    try:
        data = reader.load(f"{root}/data")
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    listed = read_manifest(spark, root, as_of).select("version_id", "batch")
    return data.join(F.broadcast(listed), ["version_id", "batch"], "left_semi").drop("version_id", "batch")


def publish(df: DataFrame, root: str, version: str = "version", fmt: str = "parquet",
            **options: str) -> DataFrame:
    """Write the versions in ``df`` to a fresh batch and then record them in the manifest."""
    batch = new_batch()
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_versions(df, root, batch, version, fmt, **options)
        return append_manifest(df.select(version), root, batch, version)
    finally:
        df.unpersist()


def publish_if_changed(current: DataFrame, root: str, distinct: bool = False) -> bool:
    """Publish a table when it is not empty and differs from the last published one, as a set of rows.

    Only its digest is compared, so the last table is not read again.
    ``distinct`` says that no row repeats.
    """
    spark = current.sparkSession
    current = (current if distinct else current.distinct()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        version = F.lit(spark.range(1).select(F.current_timestamp()).first()[0])
        found = _row_digest(current.withColumn("version", version), "version", current.columns, distinct=True).first()
        if found is None:
            return False
        digest = "/".join(map(str, found[1:]))
        known = _newest_entries(spark, f"{root}/known", KNOWN_SCHEMA, "batch")
        last = known.agg(F.max_by("digest", "version")).first()[0]
        if digest == last:
            return False
        publish(current.withColumn("version", version), root)
        entry = [(found[0], None, new_batch(), found[1], digest, True)]
        _append_log(with_version_id(spark.createDataFrame(entry, KNOWN_SCHEMA)), f"{root}/known")
        return True
    finally:
        current.unpersist()


def publish_new(projection: DataFrame, compare: list[str], root: str, gate: Callable[[DataFrame], DataFrame] | None = None,
                fmt: str = "parquet", distinct: bool = False, **options: str) -> str | None:
    """Take a delivery of versions and publish what it changes; returns the decision's key, or None without a change.

    ``gate`` tells the valid versions of the delivered rows (by default every
    one); the others are logged and never in force.  A version is in force if
    the distinct values of its ``compare`` columns differ from those of the
    valid version before it.  A version delivered again replaces its earlier
    self if those values or its validity changed.  So a delivery may publish
    versions, correct them, or withdraw one that now equals its predecessor.

    Only digests, one row for each version, come to the driver; rows are read
    once, and written only for versions that are new or corrected.
    """
    spark, columns = projection.sparkSession, projection.columns
    projection = projection.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = (projection if gate is None else gate(projection)).select("version").distinct().withColumn("valid", F.lit(True))
        digests = _row_digest(projection, "version", compare, distinct).select(
            "version", F.concat_ws("/", "_n", "_h_a", "_h_b").alias("digest"))
        delivered = digests.join(valid, "version", "left").withColumn("valid", F.coalesce("valid", F.lit(False)))
        known = {e["version_id"]: e for e in _newest_entries(spark, f"{root}/known", KNOWN_SCHEMA, "batch").collect()}
        new = [(e["version"], e["digest"], e["valid"]) for e in with_version_id(delivered).collect()
               if e["version_id"] not in known or (e["digest"], e["valid"]) != known[e["version_id"]][4:]]
        batch = new_batch()
        if new:
            entries = spark.createDataFrame(new, "version timestamp, digest string, valid boolean")
            rows = projection.join(F.broadcast(entries.select("version")), "version", "left_semi")
            write_versions(rows.select(*columns), root, batch, "version", fmt, **options)
            counted = with_version_id(rows.groupBy("version").agg(F.count("*").alias("rows"))).withColumn("batch", F.lit(batch))
            _append_log(counted.join(F.broadcast(entries), "version").select(*KNOWN_SCHEMA.fieldNames()), f"{root}/known")
            known = {e["version_id"]: e for e in _newest_entries(spark, f"{root}/known", KNOWN_SCHEMA, "batch").collect()}
        return _decide(spark, root, batch, known)
    finally:
        projection.unpersist()


def _decide(spark: SparkSession, root: str, decided: str, known: dict) -> str | None:
    """Put in force what follows from the known versions, and log the differences to what was."""
    wanted, digest = {}, None
    for key, entry in sorted(known.items()):
        if not entry["valid"]:
            log.warning("%s: version %s failed its gate and is not published", root, entry["version"])
        elif entry["digest"] != digest:
            wanted[key], digest = entry, entry["digest"]
    before = {e["version_id"]: e for e in read_manifest(spark, root).collect()}
    changes = [(*e[:4], decided, "corrected" if key in before else "published") for key, e in wanted.items()
               if key not in before or before[key]["batch"] != e["batch"]]
    changes += [(*e[:4], decided, "withdrawn") for key, e in before.items() if key not in wanted]
    if not changes:
        return None
    _append_log(spark.createDataFrame(changes, MANIFEST_SCHEMA), f"{root}/manifest")
    return decided
