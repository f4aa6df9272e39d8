"""Jobs by precinct: what is on each ballot, and the presidential vote of every kind of district."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightdesk.plans.local_races import latest_complete_rows, latest_feed_rows
from nightdesk.sources.tables import read_table

SEAT = ["feed", "county_id_sos", "office_id", "district", "seatname"]


def number(text) -> Column:
    """A district or county number as text without leading zeros; null if blank."""
    n = F.regexp_replace(F.trim(text), "^0+(?=.)", "")
    return F.when(n != "", F.upper(n))


def without_letter(leg_dist) -> Column:
    """The senate district of a house district: ``12A`` and ``12B`` lie in ``12``."""
    return F.regexp_replace(leg_dist, "[A-Za-z]+$", "")


def area(kind: str, *numbers: Column) -> Column:
    """Key of an area that votes together, such as ``county:7`` or ``commissioner:7:2``; null if a number is missing."""
    return F.concat(F.lit(kind), *[F.concat(F.lit(":"), n) for n in numbers])


def precinct_areas() -> Column:
    """Every area that a precinct lies in."""
    county = number("county_id_sos")
    return F.array_compact(F.array(
        area("state"), area("congress", number("cong_dist")), area("house", number("leg_dist")),
        area("senate", number(without_letter("leg_dist"))), area("court", number("jud_dist")), area("county", county),
        area("commissioner", county, number("cty_com_dist")), area("soil", county, number("soil_dist")),
        area("place", number("mcd_fips")), area("school", number("school_dist_num"))))


def seat_area() -> Column:
    """The area that votes on a state-feed seat, from its feed and name; null if that tells none."""
    def named(pattern: str) -> Column:
        return number(F.regexp_extract("seatname", pattern, 1))

    feed, seat, county = F.col("feed"), F.coalesce("seatname", F.lit("")), number("county_id_sos")
    district = named(r"District (\d+[A-Za-z]*)")
    return (
        F.when(feed.isin("statewide", "judicial"), area("state"))
        .when(feed == "ushouse", area("congress", district))
        .when((feed == "legislative") & seat.contains("State Senator"), area("senate", district))
        .when(feed == "legislative", area("house", district))
        .when(feed == "judicial_district", area("court", named(r"(\d+)(?:st|nd|rd|th) District")))
        .when((feed == "county") & seat.contains("Commissioner") & district.isNotNull(), area("commissioner", county, district))
        .when((feed == "county") & seat.contains("Soil and Water") & district.isNotNull(), area("soil", county, district))
        .when(feed == "county", area("county", county))
        .when(feed.isin("municipal", "municipal_question"), area("place", number("district")))
        .when(feed.isin("school", "school_question"), area("school", number("district")))
    )


def seat_leaders(rows: DataFrame) -> DataFrame:
    """One row for each seat: its candidates, and the leader once anybody has votes."""
    order = F.struct(F.col("votecount").isNull(), -F.col("votecount"), "cand_order", "full_name")
    seats = rows.groupBy(*SEAT).agg(
        F.count("*").alias("candidates"), F.min_by(F.struct("full_name", "votecount"), order).alias("first"))
    voted = F.col("first.votecount") > 0
    return seats.select(*SEAT, "candidates", F.when(voted, F.col("first.full_name")).alias("leader"),
                        F.when(voted, F.col("first.votecount")).alias("leader_votes"))


def precinct_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every precinct, all contests on its ballot with the current leader, from the newest complete round.

    Precincts are listed under each area they lie in and contests under the one that votes on them, so a single
    equi-join finds all ballots.
    """
    rows = latest_complete_rows(spark, data_dir).where(F.col("feed") != "precinct_president").drop("line_no").distinct()
    seats = seat_leaders(rows).withColumn("area", seat_area()).where(F.col("area").isNotNull())
    precincts = read_table(spark, data_dir, "precincts").select(
        F.col("county_id_sos").alias("precinct_county"), "precinct_id", "precinct_name", F.explode(precinct_areas()).alias("area"))
    return precincts.join(seats, "area").select(
        "precinct_county", "precinct_id", "precinct_name", *SEAT, "candidates", "leader", "leader_votes")


def district_choices() -> Column:
    """A precinct's district of each type; null where it has none."""
    columns = {"congressional": F.col("cong_dist"), "state_house": F.col("leg_dist"), "state_senate": without_letter("leg_dist"),
               "municipality": F.col("mcd_fips"), "school": F.col("school_dist_num")}
    return F.array(*[F.struct(F.lit(kind).alias("district_type"), F.when(F.trim(value) != "", value).alias("district"))
                     for kind, value in columns.items()])


def president_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """The presidential vote of precincts added up to five types of district that overlap.

    Votes of precincts without a known district of a type are kept under a null one, so that each type adds up to the
    feed's total.  Precincts are summed first; each then counts once in every type.
    """
    rows = latest_feed_rows(spark, data_dir, "precinct_president").drop("line_no").distinct()
    place, candidate = ["county_id_sos", "precinct_id"], ["full_name", "party"]
    votes = rows.groupBy(*place, *candidate).agg(
        F.sum(F.coalesce("votecount", F.lit(0))).alias("votes"), F.max("precinctsreporting").alias("reported"))
    precincts = read_table(spark, data_dir, "precincts").dropDuplicates(place)
    each = votes.join(precincts, place, "left").select(*candidate, "votes", "reported", F.inline(district_choices()))
    sums = each.groupBy("district_type", "district", *candidate).agg(
        F.sum("votes").alias("votecount"), F.count("*").alias("precincts"), F.count_if(F.col("reported") > 0).alias("reporting"))
    total = F.sum("votecount").over(Window.partitionBy("district_type", "district"))
    share = F.when(total != 0, F.col("votecount") / total)
    return sums.select("district_type", "district", *candidate, "votecount", share.alias("share"), "precincts", "reporting")
