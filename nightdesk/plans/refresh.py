"""Live refresh jobs: project each version, gate it, compare it and publish what changed.

A version is a wire snapshot (``snapshot_at``) or a state-feed fetch round
(``fetched_at``).  Each job compares the versions it is given with those it
knows, writes the new and corrected ones, decides which versions are in force
(see ``operators.versions``), and returns their rows, read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightdesk.functions import formats as fm
from nightdesk.functions import headings as hd
from nightdesk.operators.enrich import choose_place, keyed_cities, keyed_schools, place_choices, school_row_key
from nightdesk.operators.versions import publish_new, read_published
from nightdesk.plans.common import in_state
from nightdesk.session import shared_dir
from nightdesk.sources import state_feed as sf
from nightdesk.sources.sinks import PLAIN_CSV
from nightdesk.sources.tables import read_table, sos_lines, wire_results

# CSV feeds keep microseconds and the zone offset, so they read back exactly.
# Texts keep their outer blanks, and quotes are doubled as other readers expect.
CSV_OPTIONS = {**PLAIN_CSV, "header": "true", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# ---------------------------------------------------------------- wire projections

NATIONAL_COLUMNS = ["officename", "statepostal", "first", "last", "party", "uncontested", "votecount", "votepct",
                    "electvotes", "winner", "level", "precinctsreporting", "precinctstotal", "precinctsreportingpct",
                    "seatname", "fipscode", "lastupdated"]
STATEWIDE_COLUMNS = [*NATIONAL_COLUMNS[:-1], "incumbent", "reportingunitid", "reportingunitname", "lastupdated"]
COUNTY_COLUMNS = ["officename", "statepostal", "first", "last", "party", "uncontested", "votecount", "votepct",
                  "winner", "level", "precinctsreporting", "precinctstotal", "precinctsreportingpct", "seatname",
                  "fipscode", "incumbent", "reportingunitid", "reportingunitname", "lastupdated"]


def _wire_projection(wire: DataFrame, keep: Column, columns: list[str]) -> DataFrame:
    projected = wire.where(keep).withColumn("electvotes", F.col("electwon"))
    return projected.select(F.col("snapshot_at").alias("version"), *columns).distinct()


def national_projection(wire: DataFrame) -> DataFrame:
    """State and national results, courts excluded."""
    keep = F.col("level").isin("state", "national") & ~F.col("officename").contains("Court")
    return _wire_projection(wire, keep, NATIONAL_COLUMNS)


def statewide_projection(wire: DataFrame) -> DataFrame:
    """Statewide down-ballot races: state level, not U.S. House, U.S. Senate or President."""
    keep = (
        (F.col("level") == "state")
        & ~F.col("officename").contains("U.S. House")
        & ~F.col("officename").isin("U.S. Senate", "President")
    )
    return _wire_projection(wire, keep, STATEWIDE_COLUMNS)


def county_projection(wire: DataFrame) -> DataFrame:
    """President and U.S. Senate results at state and county level (the caller picks the state)."""
    keep = F.col("level").isin("state", "county") & F.col("officename").isin("President", "U.S. Senate")
    return _wire_projection(wire, keep, COUNTY_COLUMNS)


def gated_publish(projection: DataFrame, compare: list[str], root: str,
                  gate: Callable[[DataFrame], DataFrame] | None = None, fmt: str = "parquet",
                  distinct: bool = False, **options: str) -> DataFrame:
    """Publish what is new and changed in a projection, and return all published rows read back from ``root``."""
    publish_new(projection, compare, root, gate, fmt, distinct, **options)
    schema = T.StructType([projection.schema[c] for c in projection.columns])
    return read_published(projection.sparkSession, root, schema, fmt, **options).select(*projection.columns)


def with_national_rows(rows: DataFrame) -> DataFrame:
    """Versions that hold a national row."""
    return rows.groupBy("version").agg(F.bool_or(F.col("level") == "national").alias("ok")).where("ok").select("version")


def national_results_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish national and state results per snapshot when they change; a snapshot needs a national row."""
    return gated_publish(national_projection(wire_results(spark, data_dir)), NATIONAL_COLUMNS,
                         root or shared_dir(spark, "published", "national"), with_national_rows, distinct=True)


def statewide_results_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish statewide down-ballot results per snapshot when they change."""
    proj = statewide_projection(wire_results(spark, data_dir))
    return gated_publish(proj, STATEWIDE_COLUMNS, root or shared_dir(spark, "published", "statewide"),
                         distinct=True)


def county_results_refresh(spark: SparkSession, data_dir: str, statename: str | None = None,
                           root: str | None = None) -> DataFrame:
    """Publish one state's President and U.S. Senate results by county when they change."""
    wire = in_state(wire_results(spark, data_dir), read_table(spark, data_dir, "counties"), statename)
    proj = county_projection(wire)
    return gated_publish(proj, COUNTY_COLUMNS, root or shared_dir(spark, "published", "county"),
                         distinct=True)


# ---------------------------------------------------------------- state-feed projections

# Office group of each local state-feed file.
FEED_OFFICES = {
    "judicial": "Supreme and Appeals Court",
    "judicial_district": "District Court",
    "county": "County",
    "municipal": "Local",
    "municipal_question": "Local",
    "school": "School",
    "school_question": "School",
}


def feed_office() -> Column:
    expr = None
    for feed, office in FEED_OFFICES.items():
        cond = F.col("feed") == feed
        expr = F.when(cond, F.lit(office)) if expr is None else expr.when(cond, F.lit(office))
    return expr


def local_rows(rows: DataFrame) -> DataFrame:
    """Rows of the local feeds with their office group and derived columns."""
    return rows.where(F.col("feed").isin(list(FEED_OFFICES))).withColumns(
        {
            "officename": feed_office(),
            "precinctsreportingpct": fm.reporting_fraction("precinctsreporting", "precinctstotal"),
            "lastupdated": F.col("fetched_at"),
            "version": F.col("fetched_at"),
        }
    )


def enrich_local(rows: DataFrame, cities: DataFrame, schools: DataFrame) -> DataFrame:
    """Place names for municipal rows (by city FIPS) and school rows (special-district rule).

    Each row gets at most one place: its own county's, else the smallest
    county id's.  Other feeds get a null place.
    """
    city_choice = place_choices(keyed_cities(cities), "_city_key")
    school_choice = place_choices(keyed_schools(schools), "_school_key")
    local = rows.where(F.col("officename") == "Local")
    school = rows.where(F.col("officename") == "School")
    other = rows.where(~F.col("officename").isin("Local", "School")).withColumn(
        "location_name", F.lit(None).cast("string"))
    local = choose_place(local, city_choice, F.col("district"), "_city_key")
    school = choose_place(school, school_choice, school_row_key(), "_school_key")
    return other.unionByName(local).unionByName(school)


LOCAL_SUMMARY_COLUMNS = ["version", "officename", "county_id_sos", "office_id", "seatname", "district", "full_name",
                         "suffix", "incumbent", "party", "precinctsreporting", "precinctstotal", "votecount",
                         "votepct", "votes_office", "location_name", "precinctsreportingpct", "lastupdated"]
LOCAL_KEY = ["officename", "office_id", "county_id_sos", "district", "full_name"]
COUNT_MEASURES = ["votecount", "precinctsreporting"]


def local_summary_rows(lines: DataFrame, cities: DataFrame, schools: DataFrame) -> DataFrame:
    """The combined local summary of every complete round."""
    rows = sf.decode_state_feed(lines).rows
    complete = sf.feed_completeness(lines).where("complete").select("fetched_at")
    rows = rows.join(F.broadcast(complete), "fetched_at", "left_semi")
    rows = local_rows(rows).where(~F.col("full_name").eqNullSafe(F.lit("WRITE-IN")))
    return enrich_local(rows, cities, schools).select(*LOCAL_SUMMARY_COLUMNS)


def with_court_rows(summary: DataFrame) -> DataFrame:
    """Versions of the local summary that hold a race for the highest courts."""
    return summary.where(F.col("officename") == "Supreme and Appeals Court").select("version").distinct()


def local_summary_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Combine the local feed groups of each complete round and publish changed versions."""
    summary = local_summary_rows(
        sos_lines(spark, data_dir), read_table(spark, data_dir, "cities"), read_table(spark, data_dir, "schools"))
    return gated_publish(summary, [*LOCAL_KEY, *COUNT_MEASURES],
                         root or shared_dir(spark, "published", "local_summary"), with_court_rows)


STATE_SUMMARY_COLUMNS = ["version", "officename", "statepostal", "full_name", "party", "votecount", "votepct",
                         "winner", "level", "precinctsreporting", "precinctstotal", "precinctsreportingpct",
                         "seatname", "fipscode", "county_id_sos", "lastupdated"]


def wire_shape(rows: DataFrame, level: str) -> DataFrame:
    """State-feed rows renamed to the wire shape (canonical 0-1 share, no calls)."""
    return rows.withColumns(
        {
            "statepostal": F.col("state"),
            "winner": F.lit(False),
            "level": F.lit(level),
            "fipscode": F.lit(None).cast("string"),
        }
    )


def state_summary_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Normalise the judicial, county, local and school feeds to the wire shape and publish changes."""
    rows = wire_shape(local_rows(sf.decode_state_feed(sos_lines(spark, data_dir)).rows), "statewide")
    summary = rows.select(*STATE_SUMMARY_COLUMNS)
    key = ["officename", "county_id_sos", "seatname", "full_name"]
    return gated_publish(summary, [*key, *COUNT_MEASURES],
                         root or shared_dir(spark, "published", "state_summary"))


def default_place(cities: DataFrame) -> Column:
    """Scalar: the place of the first city row by FIPS code, without ``City of `` or `` Twp``."""
    first = cities.select(F.min_by("location_name", F.struct("fips_code", "location_name")).alias("p"))
    name = F.regexp_replace(F.regexp_replace(F.col("p"), r"^City of ", ""), r" Twp$", "")
    return first.select(name).scalar()


PLACE_COLUMNS = [*STATE_SUMMARY_COLUMNS, "party_orig"]


def place_results_refresh(spark: SparkSession, data_dir: str, place: str | None = None,
                          parties: dict[str, str] | None = None, root: str | None = None) -> DataFrame:
    """Publish one place's local races in the wire shape, parties from a caller list, when counts change."""
    rows = local_rows(sf.decode_state_feed(sos_lines(spark, data_dir)).rows).where(
        F.col("feed").isin("municipal", "municipal_question"))
    p = F.lit(place) if place is not None else default_place(read_table(spark, data_dir, "cities"))
    rows = rows.where(F.col("seatname").contains(F.concat(F.lit("("), p, F.lit(")"))))
    rows = wire_shape(rows, "local").withColumns({"officename": F.lit("Local"), "party_orig": F.col("party")})
    if parties:
        listed = spark.createDataFrame(list(parties.items()), "full_name string, _listed string")
        rows = rows.join(F.broadcast(listed), "full_name", "left").withColumn(
            "party", F.coalesce(F.col("_listed"), F.lit("")))
    else:
        rows = rows.withColumn("party", F.lit(""))
    out = rows.select(*PLACE_COLUMNS)
    return gated_publish(out, ["seatname", "full_name", *COUNT_MEASURES],
                         root or shared_dir(spark, "published", "place"))


PRECINCT_COLUMNS = ["version", "officename", "seatname", "office_id", "precinct_id", "full_name", "party",
                    "votecount", "votepct", "winner", "level", "fipscode", "county_id_sos", "lastupdated"]


def president_precinct_refresh(spark: SparkSession, data_dir: str, parties: tuple[str, ...] = ("DFL", "R"),
                               root: str | None = None) -> DataFrame:
    """Publish major-party presidential results by precinct when counts change (CSV with a header)."""
    rows = sf.decode_state_feed(sos_lines(spark, data_dir)).rows.where(
        (F.col("feed") == "precinct_president") & F.col("party").isin(list(parties)))
    rows = wire_shape(rows, "precinct").withColumns(
        {"officename": hd.office_class("seatname"), "lastupdated": F.col("fetched_at"),
         "version": F.col("fetched_at")})
    out = rows.select(*PRECINCT_COLUMNS)
    key = ["county_id_sos", "precinct_id", "office_id", "full_name"]
    return gated_publish(out, [*key, "votecount"], root or shared_dir(spark, "published", "president_precinct"),
                         fmt="csv", **CSV_OPTIONS)


MAP_FEED_COLUMNS = ["version", "officename", "precinct_id", "full_name", "party", "votecount", "votepct", "level",
                    "county_fips", "lastupdated"]


def precinct_map_rows(lines: DataFrame, counties: DataFrame) -> DataFrame:
    """The flat presidential precinct feed of every round whose file has real content.

    The precinct lookup contributes no column to this feed, so it is not
    joined at all; county FIPS comes from the crosswalk.
    """
    feed_lines = lines.where(F.col("feed") == "precinct_president")
    long_rounds = sf.feed_lengths(feed_lines).where(F.col("chars") > sf.MIN_FEED_CHARS).select("fetched_at")
    rows = sf.decode_state_feed(feed_lines).rows.join(F.broadcast(long_rounds), "fetched_at", "left_semi")
    fips = counties.where(F.col("county_id_sos").isNotNull()).groupBy("county_id_sos").agg(
        F.min("fips").alias("_fips"))
    rows = rows.join(fips, "county_id_sos", "left").select(
        F.col("fetched_at").alias("version"),
        F.lit("pres").alias("officename"),
        "precinct_id", "full_name", "party", "votecount", "votepct",
        F.lit("p").alias("level"),
        F.substring(F.col("_fips"), -3, 3).alias("county_fips"),
        F.col("fetched_at").alias("lastupdated"),
    )
    return rows


def precinct_map_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the presidential precinct map feed (gzipped CSV) when its counts change."""
    rows = precinct_map_rows(sos_lines(spark, data_dir), read_table(spark, data_dir, "counties"))
    return gated_publish(rows, ["county_fips", "precinct_id", "full_name", "votecount"],
                         root or shared_dir(spark, "published", "precinct_map"), fmt="csv", compression="gzip", **CSV_OPTIONS)
