"""Readers for the landed tables of an election night."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of a wire-service result row, in feed order.
WIRE_COLUMNS = [
    "snapshot_at", "id", "raceid", "officename", "seatname", "statepostal", "statename", "level",
    "fipscode", "reportingunitid", "reportingunitname", "first", "last", "party", "polid",
    "incumbent", "uncontested", "votecount", "votepct", "winner", "electwon",
    "precinctsreporting", "precinctstotal", "precinctsreportingpct", "lastupdated",
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def wire_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed wire snapshot: one row per snapshot, race, unit and candidate."""
    return read_table(spark, data_dir, "wire_results")


def sos_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw state-feed lines: ``fetched_at, feed, line_no, line`` (Latin-1 bytes)."""
    return read_table(spark, data_dir, "sos_lines")
