"""Defaults shared by the jobs: the state-feed state, regional counties, fixed times."""

from __future__ import annotations

import calendar
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightdesk.operators.snapshots import latest_snapshot


def feed_state(counties: DataFrame) -> DataFrame:
    """Postal code(s) of the state whose counties carry state-feed county ids (one state)."""
    return counties.where(F.col("county_id_sos").isNotNull()).select("statepostal").distinct()


def in_state(wire: DataFrame, counties: DataFrame, statename: str | None = None) -> DataFrame:
    """Wire rows of one state: ``statename`` if given, else the state-feed state.

    The default is a semi-join against the crosswalk's one state, broadcast
    because it is a single row.
    """
    if statename is not None:
        return wire.where(F.col("statename") == statename)
    return wire.join(F.broadcast(feed_state(counties)), "statepostal", "left_semi")


def regional_counties(counties: DataFrame, n: int = 7) -> DataFrame:
    """The ``n`` smallest state-feed county ids: the default region of the local listings.

    A top-n of a handful of ids, so it is broadcast wherever it is used.
    """
    return (
        counties.where(F.col("county_id_sos").isNotNull())
        .select("county_id_sos")
        .distinct()
        .orderBy("county_id_sos")
        .limit(n)
    )


def regional(counties: DataFrame, region: list[str] | None) -> DataFrame:
    if region is not None:
        return counties.sparkSession.createDataFrame([(c,) for c in region], "county_id_sos string")
    return regional_counties(counties)


def instant(text: str) -> Column:
    """A UTC instant as a timestamp literal, independent of the session time zone."""
    dt = datetime.fromisoformat(text)
    micros = calendar.timegm(dt.timetuple()) * 1_000_000 + dt.microsecond
    return F.timestamp_micros(F.lit(micros))


def latest_dem_last(wire: DataFrame, office: str = "President", party: str = "Dem") -> Column:
    """Scalar subquery: last name of a race's candidate of ``party`` in the newest snapshot."""
    latest = latest_snapshot(wire)
    return latest.where((F.col("officename") == office) & (F.col("party") == party)).select(F.min("last")).scalar()
