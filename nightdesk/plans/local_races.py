"""Local races of the state feed: contests, race headers, regional listings, questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightdesk.functions import formats as fm
from nightdesk.functions import headings as hd
from nightdesk.operators.enrich import (
    keyed_cities,
    keyed_schools,
    regional_city_matches,
    regional_school_matches,
    school_row_key,
)
from nightdesk.plans.common import regional
from nightdesk.sources import state_feed as sf
from nightdesk.session import shared_dir
from nightdesk.sources.sinks import materialize
from nightdesk.sources.tables import read_table, sos_lines

RACE = ["feed", "county_id_sos", "office_id", "district"]


def _of_one_round(lines: DataFrame, round_: DataFrame) -> DataFrame:
    """The lines of the one round in ``round_``, filtered in the scan, before repeated lines are removed."""
    return lines.where(F.col("fetched_at") == round_.select("fetched_at").scalar())


def latest_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows of the newest round in which every expected local feed arrived."""
    lines = sos_lines(spark, data_dir)
    return sf.decode_state_feed(_of_one_round(lines, sf.latest_complete_round(lines))).rows


def newest_rows_of_each_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows of every feed, each from its own newest round with real content."""
    lines = sos_lines(spark, data_dir)
    newest = sf.feed_lengths(lines).where(F.col("chars") > sf.MIN_FEED_CHARS).groupBy("feed").agg(
        F.max("fetched_at").alias("fetched_at"))
    return sf.decode_state_feed(lines.join(F.broadcast(newest), ["feed", "fetched_at"], "left_semi")).rows


def latest_feed_rows(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Parsed rows of one feed from its newest round with real content (over 100 characters)."""
    lines = sos_lines(spark, data_dir).where(F.col("feed") == feed)
    return sf.decode_state_feed(_of_one_round(lines, sf.latest_long_round(lines, feed))).rows


def contested(rows: DataFrame, race: list[str] | None = None) -> DataFrame:
    """Races with a real contest: a write-in survives only in first place; one-row races go.

    Ranks are votes descending (null last), then ballot order, then name;
    both windows share one partitioning by race (``RACE`` unless given).
    """
    race = race or RACE
    order = [F.col("votecount").desc_nulls_last(), F.col("cand_order"), F.col("full_name")]
    w = Window.partitionBy(*race).orderBy(*order)
    ranked = rows.withColumn("_rank", F.row_number().over(w))
    kept = ranked.where(~(F.col("full_name").eqNullSafe("WRITE-IN") & (F.col("_rank") > 1)))
    kept = kept.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*race)))
    kept = kept.where(F.col("_n") > 1).withColumn("rank", F.row_number().over(w))
    return kept.drop("_rank", "_n")


def contested_races(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = latest_complete_rows(spark, data_dir).where(F.col("feed") != "precinct_president")
    return contested(rows)


def contested_local_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contested races of the newest complete round, trailing write-ins removed."""
    return contested_races(spark, data_dir).select(*RACE, "rank", "full_name", "cand_order", "votecount")


def race_header_rows(kept: DataFrame) -> DataFrame:
    """One row per race from its leading row: seat name, precinct counts and printed precinct line."""
    return kept.where(F.col("rank") == 1).select(
        *RACE,
        "seatname",
        "precinctsreporting",
        "precinctstotal",
        fm.precinct_line("precinctsreporting", "precinctstotal").alias("precinct_line"),
    )


def race_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precinct counts and precinct line of every contested race."""
    return race_header_rows(contested_races(spark, data_dir))


def numbered(df: DataFrame, order: list) -> DataFrame:
    """A listing's rows numbered from 1 in print order, whose first column is their place.

    Rows are numbered within each place and moved up by the rows of the places
    before it, so only one row for each place is ordered in a single window.
    """
    place, *within = order
    ahead = Window.orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    places = df.groupBy(F.col(place).alias("_place")).agg(F.count(F.lit(1)).alias("_rows")).select(
        "_place", F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_before"))
    own = df.withColumn("_own", F.row_number().over(Window.partitionBy(place).orderBy(*within)))
    return own.join(places, F.col(place).eqNullSafe(F.col("_place"))).withColumn(
        "row_no", (F.col("_before") + F.col("_own")).cast("int")).drop("_place", "_before", "_own")


def listing_heading_rows(races: DataFrame, order: list[str]) -> DataFrame:
    """Number the races of one listing and suppress a heading equal to the previous race's.

    The first race of a place follows the last one of the place before, which
    is looked up by its number; all others follow a race of their own place.
    """
    place = order[0]
    rows = numbered(races, order)
    own = Window.partitionBy(place).orderBy("row_no")
    lasts = rows.groupBy(place).agg(F.max_by("heading", "row_no").alias("_last"), F.max("row_no").alias("_end")).select(
        "_last", (F.col("_end") + 1).alias("row_no"))
    linked = rows.withColumn("_lag", F.lag("heading").over(own)).join(lasts, "row_no", "left")
    prev = F.coalesce("_lag", "_last")
    return linked.withColumn("show_heading", prev.isNull() | ~prev.eqNullSafe(F.col("heading"))).drop("_lag", "_last")


def listing_headings(spark: SparkSession, data_dir: str, region: list[str] | None = None) -> DataFrame:
    """Headings of the regional county listing, each printed or suppressed as a repeat."""
    counties = read_table(spark, data_dir, "counties")
    kept = contested_races(spark, data_dir).where(F.col("feed") == "county")
    kept = kept.join(F.broadcast(regional(counties, region)), "county_id_sos", "left_semi")
    names = counties.where(F.col("county_id_sos").isNotNull()).groupBy("county_id_sos").agg(
        F.min("county_name").alias("county_name")
    )
    races = kept.where(F.col("rank") == 1).join(names, "county_id_sos", "left").select(
        "county_id_sos", "office_id", "district", "county_name",
        hd.county_heading("county_name").alias("heading"),
        hd.county_subhead("seatname").alias("subhead"),
    )
    out = listing_heading_rows(races, ["county_name", "office_id", "district", "county_id_sos"])
    return out.select("row_no", "county_id_sos", "office_id", "district", "heading", "subhead", "show_heading")


RACE_COLUMNS = ["office_id", "seatname", "district", "cand_order", "full_name", "suffix", "incumbent", "party",
                "precinctsreporting", "precinctstotal", "votecount", "votepct_100", "votes_office", "location_name"]


def race_order() -> list:
    """Print order of regional race listings: place, office, district, votes descending, ballot order, name."""
    return ["location_name", "office_id", "district", F.col("votecount").desc_nulls_last(), "cand_order",
            "full_name"]


def regional_city_races(spark: SparkSession, data_dir: str, region: list[str] | None = None) -> DataFrame:
    """Municipal races in the regional counties, placed by the city lookup, in listing order."""
    rows = latest_feed_rows(spark, data_dir, "municipal").where(~F.coalesce(F.col("seatname").contains("QUESTION"), F.lit(False)))
    counties = read_table(spark, data_dir, "counties")
    placed = regional_city_matches(rows, read_table(spark, data_dir, "cities"), regional(counties, region))
    out = placed.select(*RACE_COLUMNS).distinct()
    return numbered(out, race_order()).select("row_no", *RACE_COLUMNS)


def regional_school_races(spark: SparkSession, data_dir: str, region: list[str] | None = None) -> DataFrame:
    """School board races in the regional counties, placed by the special-district rule."""
    rows = latest_feed_rows(spark, data_dir, "school").where(~F.coalesce(F.col("seatname").contains("QUESTION"), F.lit(False)))
    counties = read_table(spark, data_dir, "counties")
    placed = regional_school_matches(rows, read_table(spark, data_dir, "schools"), regional(counties, region))
    out = placed.select(*RACE_COLUMNS).distinct()
    return numbered(out, race_order()).select("row_no", *RACE_COLUMNS)


QUESTION_COLUMNS = ["office_id", "seatname", "district", "full_name", "votecount", "votepct_100",
                    "precinctsreporting", "precinctstotal", "location_name", "question_num", "question_title",
                    "question_body"]


def question_order() -> list:
    """Print order of question listings: place, office, district, then Yes before No."""
    return ["location_name", "office_id", "district", F.col("full_name").desc_nulls_last()]


def _question_text(questions: DataFrame) -> DataFrame:
    return questions.select(
        "county_id_sos", "office_id", "mcd_fips", "school_dist_num", "question_num", "question_title",
        "question_body",
    ).distinct()


def city_questions(spark: SparkSession, data_dir: str, region: list[str] | None = None) -> DataFrame:
    """City ballot questions in the regional counties with their text, Yes before No."""
    rows = latest_feed_rows(spark, data_dir, "municipal_question").where(F.col("seatname").contains("QUESTION"))
    counties = read_table(spark, data_dir, "counties")
    cities = read_table(spark, data_dir, "cities")
    matches = keyed_cities(cities).join(F.broadcast(regional(counties, region)), "county_id_sos", "left_semi")
    placed = rows.drop("county_id_sos").join(matches, rows["district"] == matches["_city_key"], "inner")
    placed = placed.withColumn("location_name", hd.place_name("location_name"))
    q = _question_text(read_table(spark, data_dir, "questions")).drop("school_dist_num")
    joined = placed.join(
        q,
        (placed["county_id_sos"] == q["county_id_sos"])
        & (placed["_city_key"] == q["mcd_fips"])
        & (placed["office_id"] == q["office_id"]),
        "left",
    ).select(placed["*"], q["question_num"], q["question_title"], q["question_body"])
    out = joined.select(*QUESTION_COLUMNS).distinct()
    return numbered(out, question_order()).select("row_no", *QUESTION_COLUMNS)


def school_questions(spark: SparkSession, data_dir: str, region: list[str] | None = None) -> DataFrame:
    """School-district ballot questions in the regional counties with their text, Yes before No."""
    rows = latest_feed_rows(spark, data_dir, "school_question").where(F.col("seatname").contains("QUESTION"))
    counties = read_table(spark, data_dir, "counties")
    q = _question_text(read_table(spark, data_dir, "questions")).drop("county_id_sos", "mcd_fips")
    with_text = rows.join(
        q, (rows["district"] == q["school_dist_num"]) & (rows["office_id"] == q["office_id"]), "left"
    ).select(rows["*"], q["question_num"], q["question_title"], q["question_body"])
    placed = regional_school_matches(with_text, read_table(spark, data_dir, "schools"), regional(counties, region))
    out = placed.select(*QUESTION_COLUMNS).distinct()
    return numbered(out, question_order()).select("row_no", *QUESTION_COLUMNS)


def unmatched_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """State-feed rows of the newest complete round whose lookup enrichment finds no match.

    The round is decoded once and stored in the shared folder; the five
    checks read the stored rows.
    """
    rows = materialize(latest_complete_rows(spark, data_dir), shared_dir(spark, "rounds", "unmatched_lookups"))
    cities = read_table(spark, data_dir, "cities")
    schools = read_table(spark, data_dir, "schools")
    questions = read_table(spark, data_dir, "questions")
    precincts = read_table(spark, data_dir, "precincts")

    def report(df, lookup, key_cols):
        key = F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in key_cols])
        return df.groupBy("feed", F.lit(lookup).alias("lookup"), key.alias("lookup_key")).agg(
            F.count(F.lit(1)).alias("rows")
        )

    city_rows = rows.where(F.col("feed").isin("municipal", "municipal_question"))
    city_keys = keyed_cities(cities).select("_city_key").distinct()
    no_city = city_rows.join(city_keys, city_rows["district"] == city_keys["_city_key"], "left_anti")

    school_rows = rows.where(F.col("feed").isin("school", "school_question")).withColumn("_school_key", school_row_key())
    school_keys = keyed_schools(schools).select("_school_key").distinct()
    no_school = school_rows.join(school_keys, "_school_key", "left_anti")

    cq = rows.where(F.col("feed") == "municipal_question")
    qkeys = questions.select("county_id_sos", "mcd_fips", "office_id").distinct()
    no_cq = cq.join(
        qkeys,
        (cq["county_id_sos"] == qkeys["county_id_sos"]) & (cq["district"] == qkeys["mcd_fips"])
        & (cq["office_id"] == qkeys["office_id"]),
        "left_anti",
    )
    sq = rows.where(F.col("feed") == "school_question")
    skeys = questions.select("school_dist_num", "office_id").distinct()
    no_sq = sq.join(
        skeys, (sq["district"] == skeys["school_dist_num"]) & (sq["office_id"] == skeys["office_id"]), "left_anti"
    )
    pr = rows.where(F.col("feed") == "precinct_president")
    pkeys = precincts.select("county_id_sos", "precinct_id").distinct()
    no_pr = pr.join(pkeys, ["county_id_sos", "precinct_id"], "left_anti")

    parts = [
        report(no_city, "cities", ["district"]),
        report(no_school, "schools", ["district"]),
        report(no_cq, "questions", ["county_id_sos", "office_id", "district"]),
        report(no_sq, "questions", ["office_id", "district"]),
        report(no_pr, "precincts", ["county_id_sos", "precinct_id"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("feed", "lookup", "lookup_key").agg(F.sum("rows").alias("rows"))


CANONICAL_COLUMNS = ["source", "version", "race_key", "officename", "seatname", "statepostal", "level", "unit_id",
                     "candidate", "party", "votecount", "votepct", "winner", "precinctsreporting", "precinctstotal",
                     "lastupdated"]


def canonical_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """One results table from both sources: the newest wire snapshot and newest complete state-feed round."""
    from nightdesk.operators.snapshots import latest_rows
    from nightdesk.sources.tables import wire_results

    wire = latest_rows(wire_results(spark, data_dir)).select(
        F.lit("wire").alias("source"),
        F.col("snapshot_at").alias("version"),
        F.col("raceid").alias("race_key"),
        "officename", "seatname", "statepostal", "level",
        F.col("reportingunitid").alias("unit_id"),
        F.trim(F.concat_ws(" ", "first", "last")).alias("candidate"),
        "party", "votecount", "votepct", "winner", "precinctsreporting", "precinctstotal", "lastupdated",
    )
    rows = latest_complete_rows(spark, data_dir)
    level = (
        F.when(F.col("precinct_id").isNotNull(), F.lit("precinct"))
        .when(F.col("county_id_sos").isNotNull(), F.lit("county"))
        .otherwise(F.lit("state"))
    )
    feed = rows.select(
        F.lit("state_feed").alias("source"),
        F.col("fetched_at").alias("version"),
        F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in RACE]).alias("race_key"),
        hd.office_class("seatname").alias("officename"),
        "seatname",
        F.col("state").alias("statepostal"),
        level.alias("level"),
        F.coalesce("precinct_id", "county_id_sos", "state").alias("unit_id"),
        F.col("full_name").alias("candidate"),
        "party", "votecount", "votepct",
        F.lit(False).alias("winner"),
        "precinctsreporting", "precinctstotal",
        F.col("fetched_at").alias("lastupdated"),
    )
    return wire.unionByName(feed).distinct().select(*CANONICAL_COLUMNS)
