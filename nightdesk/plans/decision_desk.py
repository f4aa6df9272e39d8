"""Jobs for those who call races and explain results: open contests, seats won and lost, swings, split tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightdesk.operators.snapshots import distinct_rows, latest_rows, latest_snapshot, running_totals
from nightdesk.plans.common import in_state
from nightdesk.plans.local_races import newest_rows_of_each_feed
from nightdesk.plans.timeline import CHAMBERS
from nightdesk.sources.tables import read_table, wire_results

CONTEST = ["snapshot_at", "raceid", "statepostal"]


def _ratio(a, b) -> Column:
    """``a / b`` as a double; null if ``b`` is 0."""
    return F.try_divide(a.cast("double"), F.when(b != 0, b))


def outstanding_votes(units: DataFrame, contest: list[str]) -> DataFrame:
    """Votes that each contest still expects, from its units' ``votes``, ``reporting`` and ``precincts``.

    Missing precincts are taken to vote like the unit's reporting ones; units without any go by the whole contest's
    rate.  Null if no unit reports.
    """
    missing = F.greatest(F.col("precincts") - F.col("reporting"), F.lit(0))
    reports = F.col("reporting") > 0
    sums = units.groupBy(*contest).agg(
        F.sum(F.when(reports, missing * _ratio(F.col("votes"), F.col("reporting")))).alias("known"),
        F.sum(F.when(~reports, missing)).alias("silent"),
        F.sum("votes").alias("votes"), F.sum("reporting").alias("reporting"))
    by_rate = F.coalesce("silent", F.lit(0)) * _ratio(F.col("votes"), F.col("reporting"))
    return sums.select(*contest, (F.coalesce("known", F.lit(0.0)) + by_rate).alias("outstanding"))


def uncalled_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contests without a call at every snapshot, and whether the runner-up can still catch up.

    Candidates are first added up by reporting unit, so one large contest is spread over its units.
    """
    rows = distinct_rows(wire_results(spark, data_dir).where(F.col("level").isin("state", "county")), [
        "raceid", "statepostal", "officename", "seatname", "level", "reportingunitid", "polid", "votecount", "winner",
        "precinctsreporting", "precinctstotal"])
    units = rows.groupBy(*CONTEST, "level", "reportingunitid").agg(
        F.sum("votecount").alias("votes"), F.max("precinctsreporting").alias("reporting"), F.max("precinctstotal").alias("precincts"))
    has_counties = F.max(F.col("level") == "county").over(Window.partitionBy(*CONTEST))
    counted = units.withColumn("has_counties", has_counties).where((F.col("level") == "county") == F.col("has_counties"))
    standings = rows.where("level = 'state'").groupBy(*CONTEST).agg(
        F.min("officename").alias("officename"), F.min("seatname").alias("seatname"), F.bool_or("winner").alias("called"),
        F.array_sort(F.collect_list(F.struct((-F.col("votecount")).alias("behind"), "polid"))).alias("ranked"),
    ).where(~F.coalesce("called", F.lit(False)) & (F.size("ranked") > 1))
    first, second = F.col("ranked")[0], F.col("ranked")[1]
    margin, left = F.col("margin"), F.col("outstanding")
    return standings.join(outstanding_votes(counted, CONTEST), CONTEST).withColumn(
        "margin", second["behind"] - first["behind"]).select(
        *CONTEST, "officename", "seatname", first["polid"].alias("leader"), second["polid"].alias("runner_up"), "margin",
        "outstanding", ((1 + _ratio(margin, left)) / 2).alias("needed_share"), (left.isNull() | (left >= margin)).alias("open"))


def seat_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats that each party gained or lost at every snapshot, with its new number of called seats and its total.

    Only seats that change hands are followed: a call adds one, a retracted or missing one takes it back, and the
    standing is the running sum of both.
    """
    wire = wire_results(spark, data_dir)
    whole = Window.orderBy("snapshot_at")  # one row for each snapshot
    snapshots = wire.select("snapshot_at").distinct().select(
        "snapshot_at", F.row_number().over(whole).alias("n"), F.lead("snapshot_at").over(whole).alias("next_at"))
    held = wire.where(F.col("officename").isin(CHAMBERS) & (F.col("level") == "state") & F.col("winner")).select(
        "snapshot_at", F.col("officename").alias("chamber"), "party", "raceid").distinct().join(F.broadcast(snapshots), "snapshot_at")
    seat = Window.partitionBy("chamber", "party", "raceid").orderBy("n")
    kept_from, kept_until = F.lag("n").over(seat).eqNullSafe(F.col("n") - 1), F.lead("n").over(seat).eqNullSafe(F.col("n") + 1)
    moves = held.select("chamber", "party", F.array_compact(F.array(
        F.when(~kept_from, F.struct("snapshot_at", F.lit(1).alias("by"))),
        F.when(~kept_until & F.col("next_at").isNotNull(), F.struct(F.col("next_at").alias("snapshot_at"), F.lit(-1).alias("by"))),
    )).alias("moves")).select("chamber", "party", F.inline("moves"))
    ticks = moves.groupBy("snapshot_at", "chamber", "party").agg(
        F.count_if(F.col("by") > 0).alias("gained"), F.count_if(F.col("by") < 0).alias("lost"))
    called = F.sum(F.col("gained") - F.col("lost")).over(Window.partitionBy("chamber", "party").orderBy("snapshot_at"))
    idle = read_table(spark, data_dir, "holdovers").groupBy("chamber", "party").agg(F.max("idle_seats").alias("idle"))
    return ticks.withColumn("called", called).join(F.broadcast(idle), ["chamber", "party"], "left").select(
        "snapshot_at", "chamber", "party", "gained", "lost", "called",
        (F.col("called") + F.coalesce("idle", F.lit(0))).alias("total"))


def topline_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each presidential candidate gained or lost at every snapshot in votes, electoral votes and states, and the new totals.

    Follows the state rows that changed, so a corrected count or a retracted call is taken back from the totals.
    """
    wire = wire_results(spark, data_dir)
    rows = wire.where("officename = 'President' and level = 'state'").select(
        "snapshot_at", "id", "polid", F.col("votecount").cast("long").alias("votes"), F.col("electwon").cast("long").alias("electoral_votes"),
        F.col("winner").cast("int").cast("long").alias("states")).repartition("id").distinct()
    return running_totals(rows, "snapshot_at", ["id"], ["polid"], ["votes", "electoral_votes", "states"], wire.select("snapshot_at"))


def state_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each state's presidential margin moved since 2016, and whether the state changed hands."""
    rows = latest_rows(wire_results(spark, data_dir), ["officename", "level", "statepostal", "party", "votecount", "winner"]).where(
        "officename = 'President' and level = 'state'")
    dem, gop = F.col("party") == "Dem", F.col("party") == "GOP"
    won = F.coalesce("winner", F.lit(False))
    now = rows.groupBy("statepostal").agg(
        _ratio(F.sum(F.when(dem, F.col("votecount")).when(gop, -F.col("votecount")).otherwise(0)), F.sum("votecount")).alias("margin_now"),
        F.when(F.count_if(won) == 1, F.max(F.when(won, F.col("party")))).alias("called_for"))
    states = read_table(spark, data_dir, "states")
    before = _ratio(F.col("popular_vote_2016_dem") - F.col("popular_vote_2016_gop"), F.col("popular_vote_2016_total"))
    lead = F.col("electoral_vote_2016_dem") - F.col("electoral_vote_2016_gop")
    return states.join(now, states["abbreviation"] == now["statepostal"], "left").select(
        F.col("abbreviation").alias("statepostal"), "name", "electvotes", before.alias("margin_2016"), "margin_now",
        F.when(lead > 0, "Dem").when(lead < 0, "GOP").alias("held_by"), "called_for",
    ).select("statepostal", "name", "electvotes", "margin_2016", "margin_now", (F.col("margin_now") - F.col("margin_2016")).alias("swing"),
             "held_by", "called_for", (F.col("held_by") != F.col("called_for")).alias("flipped"))


def split_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties that vote for one party for President and another for U.S. Senate, and how far the results lie apart."""
    rows = latest_rows(wire_results(spark, data_dir), [
        "level", "officename", "raceid", "reportingunitid", "reportingunitname", "statepostal", "party", "votecount"]).where(
        (F.col("level") == "county") & F.col("officename").isin("President", "U.S. Senate"))

    def outcome(office: str, name: str, *race: str) -> DataFrame:
        units = rows.where(F.col("officename") == office).groupBy("reportingunitid", *race).agg(
            F.min("statepostal").alias("statepostal"), F.min("reportingunitname").alias("county"), F.sum("votecount").alias("votes"),
            F.sum(F.when(F.col("party") == "Dem", F.col("votecount")).otherwise(0)).alias("dem"),
            F.sort_array(F.collect_list(F.struct("votecount", "party")), asc=False).alias("ranked"))
        top, next_ = F.get("ranked", F.lit(0)), F.get("ranked", F.lit(1))
        clear = (top["votecount"] > 0) & (top["votecount"] > F.coalesce(next_["votecount"], F.lit(-1)))
        return units.select("reportingunitid", *race, *(["statepostal", "county"] if race else []), F.col("votes").alias(f"{name}_votes"),
                            F.when(clear, top["party"]).alias(f"{name}_party"), _ratio(F.col("dem"), F.col("votes")).alias(f"{name}_dem"))

    both = outcome("U.S. Senate", "senate", "raceid").join(outcome("President", "president"), "reportingunitid")
    return both.select("raceid", "reportingunitid", "statepostal", "county", "president_votes", "senate_votes", "president_party",
                       "senate_party", (F.col("president_party") != F.col("senate_party")).alias("split"),
                       (F.col("senate_dem") - F.col("president_dem")).alias("dem_gap"))


COMPARED_OFFICES = ["U.S. Senate", "U.S. House", "State Senate", "State House"]


def source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes of the wire beside those of the state feed, by office, district and party, and which source is ahead.

    Both sources are brought to the same keys and added up together, so neither loses a row.
    """
    latest = latest_snapshot(wire_results(spark, data_dir)).where(
        (F.col("level") == "state") & F.col("officename").isin(COMPARED_OFFICES))
    wire = in_state(latest, read_table(spark, data_dir, "counties")).select(
        "id", "officename", "seatname", "party", "votecount").distinct()
    seat = F.col("seatname")
    office = (
        F.when(seat == "U.S. Senator", "U.S. Senate").when(F.col("feed") == "ushouse", "U.S. House")
        .when((F.col("feed") == "legislative") & seat.startswith("State Senator"), "State Senate")
        .when((F.col("feed") == "legislative") & seat.startswith("State Representative"), "State House"))
    feed = newest_rows_of_each_feed(spark, data_dir).drop("line_no").distinct().withColumn("officename", office).where(
        F.col("officename").isNotNull())
    number = F.regexp_extract(F.coalesce("seatname", F.lit("")), r"District 0*(\d+[A-Za-z]*)", 1)
    party = F.when(F.col("party").isin("Dem", "DFL"), "Dem").when(F.col("party").isin("GOP", "R"), "GOP").otherwise("Other")

    def votes(rows: DataFrame, source: str) -> DataFrame:
        return rows.select("officename", number.alias("district"), party.alias("party"), F.lit(source).alias("source"),
                           F.coalesce("votecount", F.lit(0)).alias("votecount"))

    sums = votes(wire, "wire").unionByName(votes(feed, "feed")).groupBy("officename", "district", "party").agg(
        *[F.sum(F.when(F.col("source") == s, F.col("votecount"))).alias(f"{s}_votes") for s in ("wire", "feed")])
    a, b = F.col("wire_votes"), F.col("feed_votes")
    return sums.select("*", F.when(a > b, "wire").when(b > a, "feed").when(a == b, "equal").alias("ahead"))
