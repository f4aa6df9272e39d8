"""Print products from the newest wire snapshot: county and electoral tables, seat balance, topline.

Tables stay numeric until the last projection; a total row is appended by
union and rows are numbered in print order.  Each table is one printed page
(a state's counties, the states), so the final numbering runs in a single
ordered window.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightdesk.functions import formats as fm
from nightdesk.operators.snapshots import latest_rows
from nightdesk.plans.common import in_state
from nightdesk.session import shared_dir
from nightdesk.sources.sinks import materialize, write_print_table, write_text_report
from nightdesk.sources.tables import read_table, wire_results

CHAMBERS = ["U.S. Senate", "U.S. House", "State Senate", "State House"]
# Columns the print products read from the pinned snapshot.
PRINT_COLUMNS = ["officename", "level", "statepostal", "statename", "fipscode", "reportingunitname", "party", "last",
                 "polid", "votecount", "votepct", "electwon", "winner", "precinctsreportingpct", "lastupdated"]
PARTY_A, PARTY_B = "Dem", "GOP"


def _pick(party: str, col: str):
    return F.max(F.when(F.col("party") == party, F.col(col)))


def county_table_rows(latest: DataFrame, office: str = "President") -> DataFrame:
    """Numeric county table of one office: one row per county unit plus a ``Total`` row."""
    rows = latest.where((F.col("officename") == office) & F.col("fipscode").isNotNull())
    units = rows.groupBy("fipscode", "reportingunitname", "precinctsreportingpct").agg(
        _pick(PARTY_A, "votecount").alias("a_votes"),
        _pick(PARTY_A, "votepct").alias("a_share"),
        _pick(PARTY_B, "votecount").alias("b_votes"),
        _pick(PARTY_B, "votepct").alias("b_share"),
    ).withColumn("is_total", F.lit(False))
    total = units.agg(F.sum("a_votes").alias("a_votes"), F.sum("b_votes").alias("b_votes")).select(
        F.lit(None).cast("string").alias("fipscode"),
        F.lit("Total").alias("reportingunitname"),
        F.lit(None).cast("double").alias("precinctsreportingpct"),
        "a_votes",
        F.lit(None).cast("double").alias("a_share"),
        "b_votes",
        F.lit(None).cast("double").alias("b_share"),
        F.lit(True).alias("is_total"),
    )
    w = Window.orderBy("is_total", "reportingunitname", "fipscode", "precinctsreportingpct")
    return units.unionByName(total).withColumn("row_no", F.row_number().over(w))


def format_county_table(table: DataFrame) -> DataFrame:
    return table.select(
        "row_no",
        F.col("reportingunitname").alias("county"),
        fm.pct_whole("precinctsreportingpct").alias("precinct_pct"),
        fm.count_text("a_votes").alias("a_votes"),
        fm.pct_whole("a_share").alias("a_pct"),
        fm.count_text("b_votes").alias("b_votes"),
        fm.pct_whole("b_share").alias("b_pct"),
    )


def county_table(spark: SparkSession, data_dir: str, office: str = "President", statename: str | None = None,
                 out: str | None = None) -> DataFrame:
    """One state's county results for one office, with a total row; written as a ``;`` table."""
    latest = in_state(latest_rows(wire_results(spark, data_dir), PRINT_COLUMNS), read_table(spark, data_dir, "counties"),
                      statename)
    table = materialize(format_county_table(county_table_rows(latest, office)), shared_dir(spark, "print", "county_rows"))
    write_print_table(table, out or shared_dir(spark, "print", "county_table"))
    return table


def electoral_table_rows(latest: DataFrame, states: DataFrame) -> DataFrame:
    """Numeric presidential table by state with electoral votes, plus a ``Total`` row.

    ``states`` is the fixed 51-row state reference, broadcast.
    """
    rows = latest.where((F.col("officename") == "President") & (F.col("level") == "state"))
    per_state = rows.groupBy("statepostal").agg(
        F.max("statename").alias("statename"),
        F.max("precinctsreportingpct").alias("precinctsreportingpct"),
        _pick(PARTY_A, "electwon").alias("a_elect"),
        _pick(PARTY_B, "electwon").alias("b_elect"),
        _pick(PARTY_A, "votecount").alias("a_votes"),
        _pick(PARTY_A, "votepct").alias("a_share"),
        _pick(PARTY_B, "votecount").alias("b_votes"),
        _pick(PARTY_B, "votepct").alias("b_share"),
    )
    names = F.broadcast(states.select(F.col("abbreviation").alias("statepostal"), F.col("name")))
    per_state = per_state.join(names, "statepostal", "left").select(
        F.coalesce("name", "statename").alias("state"),
        "statepostal", "precinctsreportingpct", "a_elect", "b_elect", "a_votes", "a_share", "b_votes", "b_share",
        F.lit(False).alias("is_total"),
    )
    total = per_state.agg(
        F.coalesce(F.sum("a_elect"), F.lit(0)).alias("a_elect"),
        F.coalesce(F.sum("b_elect"), F.lit(0)).alias("b_elect"),
        F.sum("a_votes").alias("a_votes"),
        F.sum("b_votes").alias("b_votes"),
    ).select(
        F.lit("Total").alias("state"),
        F.lit(None).cast("string").alias("statepostal"),
        F.lit(None).cast("double").alias("precinctsreportingpct"),
        "a_elect", "b_elect", "a_votes",
        F.lit(None).cast("double").alias("a_share"),
        "b_votes",
        F.lit(None).cast("double").alias("b_share"),
        F.lit(True).alias("is_total"),
    )
    w = Window.orderBy("is_total", "state", "statepostal")
    return per_state.unionByName(total).withColumn("row_no", F.row_number().over(w))


def format_electoral_table(table: DataFrame) -> DataFrame:
    def elect(c):
        return F.when(F.col("is_total"), F.col(c).cast("string")).otherwise(fm.electoral_text(c))

    return table.select(
        "row_no",
        "state",
        fm.pct_whole("precinctsreportingpct").alias("precinct_pct"),
        elect("a_elect").alias("a_electoral"),
        elect("b_elect").alias("b_electoral"),
        fm.count_text("a_votes").alias("a_votes"),
        fm.pct_whole("a_share").alias("a_pct"),
        fm.count_text("b_votes").alias("b_votes"),
        fm.pct_whole("b_share").alias("b_pct"),
    )


def electoral_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Presidential results by state with electoral votes and a total row; written as a ``;`` table."""
    latest = latest_rows(wire_results(spark, data_dir), PRINT_COLUMNS)
    rows = electoral_table_rows(latest, read_table(spark, data_dir, "states"))
    table = materialize(format_electoral_table(rows), shared_dir(spark, "print", "electoral_rows"))
    write_print_table(table, out or shared_dir(spark, "print", "electoral_table"))
    return table


# ---------------------------------------------------------------- seats


def chamber_balance_rows(latest: DataFrame, holdovers: DataFrame) -> DataFrame:
    """Called seats per party and chamber plus seats not up for election.

    A chamber with holdovers lists exactly its holdover parties; other
    chambers list the parties with called seats.  ``holdovers`` is a fixed
    table of a few rows, broadcast.
    """
    state_rows = latest.where(F.col("officename").isin(CHAMBERS) & (F.col("level") == "state"))
    # One pass over the snapshot: called seats and latest update per (chamber, party); both small.
    per_party = state_rows.groupBy(F.col("officename").alias("chamber"), "party").agg(
        F.count_distinct(F.when(F.col("winner"), F.col("id"))).alias("winners"),
        F.max("lastupdated").alias("last_updated"),
    )
    winners = per_party.where(F.col("winners") > 0).select("chamber", "party", "winners")
    times = per_party.groupBy("chamber").agg(F.max("last_updated").alias("last_updated"))
    held = F.broadcast(holdovers.select("chamber", "party", "idle_seats").dropDuplicates(["chamber", "party"]))
    with_holdovers = held.join(winners, ["chamber", "party"], "left").select(
        "chamber", "party", F.coalesce("winners", F.lit(0)).alias("winners"), "idle_seats"
    )
    without = winners.join(held.select("chamber").distinct(), "chamber", "left_anti").select(
        "chamber", "party", "winners", F.lit(0).cast("bigint").alias("idle_seats")
    )
    both = with_holdovers.unionByName(without)
    return both.join(times, "chamber", "left").select(
        "chamber", "party",
        F.col("winners").cast("bigint").alias("winners"),
        F.col("idle_seats").cast("bigint").alias("idle_seats"),
        (F.col("winners") + F.col("idle_seats")).cast("bigint").alias("total"),
        "last_updated",
    )


def chamber_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats per party per chamber: called winners of the newest snapshot plus holdover seats."""
    latest = latest_rows(wire_results(spark, data_dir), PRINT_COLUMNS)
    return chamber_balance_rows(latest, read_table(spark, data_dir, "holdovers"))


# ---------------------------------------------------------------- topline


def topline_lines(latest: DataFrame, holdovers: DataFrame) -> DataFrame:
    """The topline text as ``(section, line_no, line)`` rows (blank lines are not rows)."""
    spark = latest.sparkSession
    label = fm.local_time_label
    nat = latest.where((F.col("officename") == "President") & (F.col("level") == "national"))
    pres_time = nat.agg(F.max("lastupdated").alias("t")).where(F.col("t").isNotNull()).select(
        F.lit("PRESIDENT").alias("section"), F.lit(1).alias("line_no"),
        F.concat(F.lit("Last updated by AP: "), label("t")).alias("line"),
    )
    cands = nat.where(F.col("party").isin(PARTY_A, PARTY_B)).select(
        F.when(F.col("party") == PARTY_A, 0).otherwise(1).alias("_slot"),
        F.array(
            F.concat(F.col("last"), F.lit(":")),
            F.concat(F.lit("Electoral votes: "), F.col("electwon").cast("string")),
            F.concat(F.lit("Popular votes: "), fm.count_text("votecount")),
            F.concat(F.lit("Popular pct: "), fm.pct_topline("votepct")),
        ).alias("_lines"),
        "polid",
    )
    w = Window.orderBy("_slot", "polid")
    cand_lines = cands.withColumn("_idx", F.row_number().over(w) - 1).select(
        F.lit("PRESIDENT").alias("section"), "_idx", F.posexplode("_lines").alias("_pos", "line")
    ).select("section", (2 + F.col("_idx") * 4 + F.col("_pos")).cast("int").alias("line_no"), "line")

    balance = chamber_balance_rows(latest, holdovers)
    sections = spark.createDataFrame([(c, c.upper()) for c in CHAMBERS], "chamber string, section string")
    state_rows = latest.where(F.col("officename").isin(CHAMBERS) & (F.col("level") == "state"))
    times = state_rows.groupBy(F.col("officename").alias("chamber")).agg(F.max("lastupdated").alias("t"))
    time_lines = F.broadcast(sections).join(times, "chamber").select(
        "section", F.lit(1).alias("line_no"), F.concat(F.lit("Last updated by AP: "), label("t")).alias("line")
    )
    pw = Window.partitionBy("chamber").orderBy("party")
    party_lines = balance.join(F.broadcast(sections), "chamber").select(
        "section",
        (1 + F.row_number().over(pw)).cast("int").alias("line_no"),
        F.concat(F.col("party"), F.lit(": "), F.col("total").cast("string")).alias("line"),
    )
    empty = F.broadcast(sections).join(balance.select("chamber").distinct(), "chamber", "left_anti").select(
        "section", F.lit(2).alias("line_no"), F.lit("No winners called yet").alias("line")
    )
    return pres_time.unionByName(cand_lines).unionByName(time_lines).unionByName(party_lines).unionByName(empty)


SECTION_ORDER = ["PRESIDENT", *[c.upper() for c in CHAMBERS]]


def topline_summary(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Presidential totals and four chamber tallies with update times; written as one text file."""
    # The pinned snapshot feeds six sections: compute it once.
    latest = latest_rows(wire_results(spark, data_dir), PRINT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    target = out or shared_dir(spark, "print", "topline")
    lines = materialize(topline_lines(latest, read_table(spark, data_dir, "holdovers")), f"{target}/_lines")
    latest.unpersist()
    write_text_report(lines, f"{target}/text", SECTION_ORDER)
    return lines
