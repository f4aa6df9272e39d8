"""Export jobs: landing the wire, pinning the newest snapshot, lists, the print bundle, verification."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightdesk.functions import formats as fm
from nightdesk.operators.snapshots import latest_rows
from nightdesk.operators.versions import publish_if_changed, read_manifest, read_published
from nightdesk.plans import maps, print_tables, refresh, wire
from nightdesk.plans.common import in_state
from nightdesk.session import shared_dir
from nightdesk.sources import landing
from nightdesk.sources.sinks import materialize, write_csv, write_print_table, write_text_report
from nightdesk.sources.tables import WIRE_COLUMNS, read_table, wire_results

log = logging.getLogger(__name__)


def wire_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land every wire snapshot as one typed table partitioned by snapshot, and read it back."""
    root = root or shared_dir(spark, "landing", "wire")
    landing.land_wire(wire_results(spark, data_dir), root)
    return landing.landed_wire(spark, root).select(*WIRE_COLUMNS)


def pin_latest(wire: DataFrame, path: str) -> DataFrame:
    """Write the newest snapshot (one row per id) once, so every print job reads the same rows."""
    latest_rows(wire).select(*WIRE_COLUMNS).write.mode("errorifexists").parquet(path)
    return wire.sparkSession.read.parquet(path)


def latest_wire_snapshot(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Pin the newest wire snapshot as one de-duplicated table for the print products."""
    return pin_latest(wire_results(spark, data_dir), path or shared_dir(spark, "pinned", "wire"))


def incumbents_export(spark: SparkSession, data_dir: str, statename: str | None = None,
                      root: str | None = None) -> DataFrame:
    """One state's incumbents; the list is published when it is non-empty and changed."""
    current = materialize(wire.incumbents_list(spark, data_dir, statename), shared_dir(spark, "lists", "incumbents"))
    publish_if_changed(current, root or shared_dir(spark, "published", "incumbents"))
    return current


def uncontested_export(spark: SparkSession, data_dir: str, statename: str | None = None,
                       root: str | None = None) -> DataFrame:
    """One state's uncontested candidates; the list is published when it is non-empty and changed."""
    current = materialize(wire.uncontested_list(spark, data_dir, statename), shared_dir(spark, "lists", "uncontested"))
    publish_if_changed(current, root or shared_dir(spark, "published", "uncontested"))
    return current


def print_bundle(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Write the six print products from one pinned snapshot under one time stamp.

    Returns one row per product: its name, folder and row count.
    """
    pinned = pin_latest(wire_results(spark, data_dir), f"{root}/pinned")
    pinned.persist()
    stamp = pinned.agg(F.max("snapshot_at").alias("t")).select(fm.version_stamp("t", "bundle").alias("s")).first()
    base = f"{root}/{stamp['s'] if stamp and stamp['s'] else 'empty'}"
    counties = read_table(spark, data_dir, "counties")
    in_feed_state = in_state(pinned, counties)
    holdovers = read_table(spark, data_dir, "holdovers")
    states = read_table(spark, data_dir, "states")

    products = {}
    topline = print_tables.topline_lines(pinned, holdovers)
    products["topline"] = topline
    electoral = print_tables.format_electoral_table(print_tables.electoral_table_rows(pinned, states))
    products["electoral_table"] = electoral
    for office, name in (("President", "county_table_president"), ("U.S. Senate", "county_table_senate")):
        table = print_tables.format_county_table(print_tables.county_table_rows(in_feed_state, office))
        products[name] = table
    products["electoral_map"] = maps.state_outcomes(pinned, states, maps.boundaries(spark, data_dir, "states"))
    products["county_map"] = maps.county_leaders(in_feed_state, maps.boundaries(spark, data_dir, "state_counties"))
    rows = []
    for name, product in products.items():
        # One page or map each: kept while it is written and counted.
        product = product.persist()
        if name == "topline":
            write_text_report(product, f"{base}/{name}", print_tables.SECTION_ORDER)
        elif name.endswith("_map"):
            write_csv(product, f"{base}/{name}")
        else:
            write_print_table(product, f"{base}/{name}")
        rows.append((name, f"{base}/{name}", product.count()))
        product.unpersist()
    pinned.unpersist()
    return spark.createDataFrame(rows, "product string, path string, rows long")


def print_bundle_export(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write topline, electoral table and map, county map and two county tables from one snapshot."""
    return print_bundle(spark, data_dir, root or shared_dir(spark, "print_bundle"))


def verify_published(spark: SparkSession, root: str, check_column: str, expected: str, feed: str) -> DataFrame:
    """Read a published feed back: per version, rows against the manifest and the first-row check.

    Each version must hold a row with the expected value in
    ``check_column`` (the gate it was published under) and as many rows as
    its manifest entry; a failure is logged as a warning.  Returns one row
    per published version.
    """
    data = read_published(spark, root)
    manifest = read_manifest(spark, root)
    per_version = data.groupBy("version").agg(
        F.count(F.lit(1)).alias("read_rows"),
        F.bool_or(F.col(check_column) == expected).alias("has_expected"),
    )
    out = manifest.join(per_version, "version", "left").select(
        F.lit(feed).alias("feed"), "version", F.col("rows").alias("manifest_rows"),
        F.coalesce("read_rows", F.lit(0)).alias("read_rows"),
        F.coalesce("has_expected", F.lit(False)).alias("shape_ok"),
    ).withColumn("ok", (F.col("manifest_rows") == F.col("read_rows")) & F.col("shape_ok"))
    for row in out.where(~F.col("ok")).collect():
        log.warning("%s version %s failed verification: %s", feed, row["version"], row.asDict())
    return out


def publish_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the national wire feed and the local state-feed summary, then verify what was written."""
    nat_root = shared_dir(spark, "published", "national")
    loc_root = shared_dir(spark, "published", "local_summary")
    refresh.national_results_refresh(spark, data_dir, root=nat_root)
    refresh.local_summary_refresh(spark, data_dir, root=loc_root)
    return verify_published(spark, nat_root, "level", "national", "wire_national").unionByName(
        verify_published(spark, loc_root, "officename", "Supreme and Appeals Court", "state_feed_local"))
