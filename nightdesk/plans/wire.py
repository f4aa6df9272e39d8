"""Jobs over the newest wire snapshot: ranks, leaders, margins, calls, labels, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightdesk.functions import formats as fm
from nightdesk.functions import headings as hd
from nightdesk.operators.snapshots import UNIT, distinct_rows, latest_rows, latest_unit_rows
from nightdesk.plans.common import in_state, instant, latest_dem_last
from nightdesk.sources.tables import WIRE_COLUMNS, read_table, sos_lines, wire_results

LEVEL_ORDER = {"national": 0, "state": 1, "county": 2}


def _level_rank(level: str = "level"):
    expr = None
    for name, rank in LEVEL_ORDER.items():
        cond = F.col(level) == name
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.otherwise(F.lit(len(LEVEL_ORDER)))


# ---------------------------------------------------------------- rankings


def rank_candidates(latest: DataFrame) -> DataFrame:
    """Rank within each race and unit: votes descending, a called winner first among equals, then polid."""
    w = Window.partitionBy(*UNIT).orderBy(
        F.col("votecount").desc(), F.col("winner").desc_nulls_last(), F.col("polid")
    )
    return latest.withColumn("rank", F.row_number().over(w))


def candidate_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidates within every race and reporting unit of the newest snapshot."""
    ranked = rank_candidates(latest_unit_rows(wire_results(spark, data_dir), columns=["polid", "votecount", "winner"]))
    return ranked.select("id", "raceid", "level", "reportingunitid", "polid", "votecount", "winner", "rank")


TALLY_COLUMNS = ["polid", "votecount", "votepct", "winner"]


def _top_two(latest: DataFrame) -> DataFrame:
    """Per unit: the two leading candidates by votes (then polid) and the unit's total."""
    w = Window.partitionBy(*UNIT).orderBy(F.col("votecount").desc(), F.col("polid"))
    ranked = latest.withColumn("_rn", F.row_number().over(w))

    def nth(n, c):
        return F.max(F.when(F.col("_rn") == n, F.col(c)))

    return ranked.groupBy(*UNIT).agg(
        nth(1, "polid").alias("leader"),
        nth(2, "polid").alias("runner_up"),
        nth(1, "votecount").alias("leader_votes"),
        nth(2, "votecount").alias("runner_votes"),
        nth(1, "votepct").alias("leader_pct"),
        nth(2, "votepct").alias("runner_pct"),
        F.max(F.when(F.col("_rn") == 1, F.col("winner").cast("int"))).alias("leader_called"),
        F.max(F.when(F.col("_rn") == 2, F.lit(1))).alias("has_runner"),
        F.sum("votecount").alias("total_votes"),
        F.max("votecount").alias("max_votes"),
    )


def unit_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leader, runner-up, margins and status for every race and unit of the newest snapshot."""
    top = _top_two(latest_unit_rows(wire_results(spark, data_dir), columns=TALLY_COLUMNS))
    status = (
        F.when(F.col("max_votes") == 0, F.lit("no-votes"))
        .when(F.col("has_runner").isNotNull() & (F.col("leader_votes") == F.col("runner_votes")), F.lit("even"))
        .when(F.col("leader_called") == 1, F.lit("called"))
        .otherwise(F.lit("leading"))
    )
    return top.select(
        *UNIT,
        "leader",
        "runner_up",
        "leader_votes",
        (F.col("leader_votes") - F.coalesce("runner_votes", F.lit(0))).alias("margin_votes"),
        (F.col("leader_pct") - F.col("runner_pct")).alias("margin_pct"),
        status.alias("status"),
    )


MARGIN_CUTS = (0.10, 0.25)


def margin_band(margin, cuts=MARGIN_CUTS, no_votes=None):
    """``even`` at or below 0, then ``narrow`` / ``mid`` / ``wide`` by the cut points."""
    m = F.col(margin) if isinstance(margin, str) else margin
    expr = F.when(no_votes, F.lit("no-votes")) if no_votes is not None else None
    chain = [(m <= 0, "even"), (m < cuts[0], "narrow"), (m < cuts[1], "mid")]
    for cond, label in chain:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("wide"))


def margin_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin band of the leader in every race and unit of the newest snapshot (shares of the unit total)."""
    top = _top_two(latest_unit_rows(wire_results(spark, data_dir), columns=TALLY_COLUMNS))
    total = F.col("total_votes")
    share1 = F.try_divide(F.col("leader_votes").cast("double"), total)
    share2 = F.try_divide(F.coalesce(F.col("runner_votes"), F.lit(0)).cast("double"), total)
    margin = F.when(total != 0, share1 - share2)
    return top.select(
        *UNIT,
        F.col("leader").alias("leader_polid"),
        margin.alias("margin"),
        margin_band(margin, no_votes=(total == 0)).alias("band"),
    )


# ---------------------------------------------------------------- calls


def race_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The called winner of every race: from national rows where the race has them, else state rows."""
    rows = latest_rows(wire_results(spark, data_dir),
                       ["raceid", "level", "polid", "winner", "statepostal", "officename", "seatname"]).where(
        F.col("level").isin("state", "national"))
    nat = F.col("level") == "national"
    called = F.coalesce(F.col("winner"), F.lit(False))
    agg = rows.groupBy("raceid").agg(
        F.max(nat.cast("int")).alias("_has_nat"),
        F.count_distinct(F.when(nat & called, F.col("polid"))).alias("_n_nat"),
        F.count_distinct(F.when(~nat & called, F.col("polid"))).alias("_n_state"),
        F.max(F.when(nat & called, F.col("polid"))).alias("_w_nat"),
        F.max(F.when(~nat & called, F.col("polid"))).alias("_w_state"),
        F.min(F.when(nat, F.col("statepostal"))).alias("_sp_nat"),
        F.min(F.when(~nat, F.col("statepostal"))).alias("_sp_state"),
        F.min(F.when(nat, F.col("officename"))).alias("_of_nat"),
        F.min(F.when(~nat, F.col("officename"))).alias("_of_state"),
        F.min(F.when(nat, F.col("seatname"))).alias("_se_nat"),
        F.min(F.when(~nat, F.col("seatname"))).alias("_se_state"),
    )
    use_nat = F.col("_has_nat") == 1

    def pick(a, b):
        return F.when(use_nat, F.col(a)).otherwise(F.col(b))

    n_called = pick("_n_nat", "_n_state").cast("int")
    return agg.select(
        "raceid",
        pick("_sp_nat", "_sp_state").alias("statepostal"),
        pick("_of_nat", "_of_state").alias("officename"),
        pick("_se_nat", "_se_state").alias("seatname"),
        F.when(n_called == 1, pick("_w_nat", "_w_state")).alias("winner_polid"),
        n_called.alias("n_called"),
    )


def call_overrides(spark: SparkSession, data_dir: str, clear: bool = True,
                   manual_winners: list[str] | None = None) -> DataFrame:
    """Clear the wire's calls and/or mark manual winners by exact last name."""
    latest = latest_rows(wire_results(spark, data_dir), ["last", "winner", "electwon"])
    return override_calls(latest, clear, manual_winners).select("id", "last", "winner", "manual_winner", "electwon")


def override_calls(df: DataFrame, clear: bool = True, manual_winners: list[str] | None = None) -> DataFrame:
    """Apply call overrides to result rows; ``electwon`` is zeroed where a call is cleared."""
    new_winner = F.lit(False) if clear else F.col("winner")
    names = manual_winners or []
    manual = F.col("last").isin(names) if names else F.lit(False)
    lost = F.coalesce(F.col("winner"), F.lit(False)) & ~F.coalesce(new_winner, F.lit(False))
    return df.withColumns(
        {
            "electwon": F.when(lost, F.lit(0).cast("bigint")).otherwise(F.col("electwon")),
            "winner": new_winner,
            "manual_winner": F.coalesce(manual, F.lit(False)),
        }
    )


PRE_ELECTION_TIME = "2026-10-30 12:00:00"


def zero_counts(df: DataFrame, as_of: str = PRE_ELECTION_TIME) -> DataFrame:
    """A pre-election table: counts, shares and calls zeroed, a fixed update time."""
    return df.withColumns(
        {
            "votecount": F.lit(0).cast("bigint"),
            "votepct": F.lit(0.0),
            "electwon": F.lit(0).cast("bigint"),
            "precinctsreporting": F.lit(0).cast("bigint"),
            "precinctsreportingpct": F.lit(0.0),
            "winner": F.lit(False),
            "lastupdated": instant(as_of),
        }
    )


def zero_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest snapshot's races and candidates with every count, share and call zeroed."""
    return zero_counts(latest_rows(wire_results(spark, data_dir))).select(*WIRE_COLUMNS)


def spot_check(spark: SparkSession, data_dir: str, last: str | None = None) -> DataFrame:
    """One named candidate's top-level row of the newest snapshot (default: the presidential Dem)."""
    wire = wire_results(spark, data_dir)
    name = F.lit(last) if last is not None else latest_dem_last(wire)
    rows = latest_rows(wire, ["last", "officename", "level", "raceid", "reportingunitid", "votecount",
                              "votepct"]).where(F.col("last") == name)
    return (
        rows.orderBy(_level_rank(), "raceid", "reportingunitid")
        .limit(1)
        .select("id", "officename", "level", "reportingunitid", "votecount", "votepct")
    )


# ---------------------------------------------------------------- labels


def percent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print formats of share, votes and electoral votes for every row of the newest snapshot."""
    latest = latest_rows(wire_results(spark, data_dir), ["votepct", "votecount", "electwon"])
    return latest.select(
        "id",
        fm.pct_whole("votepct").alias("pct_whole"),
        fm.pct_topline("votepct").alias("pct_topline"),
        fm.count_text("votecount").alias("votes_text"),
        fm.electoral_text("electwon").alias("electoral_text"),
    )


def local_time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """US Central print label of every distinct update time."""
    times = wire_results(spark, data_dir).select("lastupdated").distinct()
    return times.select("lastupdated", fm.local_time_label("lastupdated").alias("label"))


def version_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text stamps of every snapshot and fetch-round time, in UTC."""
    wire = wire_results(spark, data_dir).select(F.lit("wire").alias("source"), F.col("snapshot_at").alias("ts"))
    feed = sos_lines(spark, data_dir).select(F.lit("state_feed").alias("source"), F.col("fetched_at").alias("ts"))
    times = wire.unionByName(feed).distinct()
    return times.select("source", "ts", *[fm.version_stamp("ts", s).alias(s) for s in fm.STAMP_FORMATS])


def district_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """District label, number and letter suffix of every distinct wire seat name."""
    seats = wire_results(spark, data_dir).where(F.col("seatname").isNotNull()).select("seatname").distinct()
    parts = hd.district_parts("seatname")
    return seats.select(
        "seatname",
        parts["label"].alias("district_label"),
        parts["num"].alias("district_num"),
        parts["suffix"].alias("district_suffix"),
    )


DISTRICT_OFFICES = ["U.S. House", "State Senate", "State House"]
DISTRICT_NUMBER = r"District (\d+)([A-Za-z]*)"


def district_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order district races numerically (2 before 10), then by suffix, within state and office."""
    rows = latest_rows(wire_results(spark, data_dir), ["raceid", "level", "statepostal", "officename", "seatname"]).where(
        (F.col("level") == "state") & F.col("officename").isin(DISTRICT_OFFICES)
    )
    races = rows.groupBy("raceid").agg(
        F.min("statepostal").alias("statepostal"),
        F.min("officename").alias("officename"),
        F.min("seatname").alias("seatname"),
    )
    hit = F.coalesce(F.col("seatname").rlike(DISTRICT_NUMBER), F.lit(False))
    races = races.withColumns(
        {
            "district_num": F.when(hit, F.regexp_extract("seatname", DISTRICT_NUMBER, 1).try_cast("int")),
            "district_suffix": F.when(hit, F.regexp_extract("seatname", DISTRICT_NUMBER, 2)),
        }
    )
    w = Window.partitionBy("statepostal", "officename").orderBy(
        F.col("district_num").asc_nulls_last(), F.col("district_suffix").asc_nulls_first(), "raceid"
    )
    return races.select(
        "raceid", "statepostal", "officename", "seatname", "district_num", "district_suffix",
        F.row_number().over(w).alias("row_no"),
    )


# ---------------------------------------------------------------- reconciliation and exports


def level_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate's state-level count against the sum of its county rows (levels never mixed)."""
    latest = latest_rows(wire_results(spark, data_dir), ["raceid", "polid", "statepostal", "level", "votecount"])
    state = F.col("level") == "state"
    county = F.col("level") == "county"
    agg = latest.where(state | county).groupBy("raceid", "polid", "statepostal").agg(
        F.max(F.when(state, F.col("votecount"))).alias("state_votes"),
        F.max(state.cast("int")).alias("_has_state"),
        F.sum(F.when(county, F.col("votecount"))).alias("county_votes"),
        F.count(F.when(county, F.lit(1))).alias("n_counties"),
    )
    return agg.where((F.col("_has_state") == 1) & (F.col("n_counties") > 0)).select(
        "raceid", "polid", "statepostal", "state_votes", "county_votes", "n_counties",
        (F.col("state_votes") - F.col("county_votes")).alias("diff"),
    )


INCUMBENT_COLUMNS = ["officename", "first", "last", "party", "level", "seatname", "reportingunitid",
                     "reportingunitname", "lastupdated"]


def _state_export(spark: SparkSession, data_dir: str, flag: str, columns: list[str],
                  statename: str | None) -> DataFrame:
    wire = wire_results(spark, data_dir)
    counties = read_table(spark, data_dir, "counties")
    latest = in_state(latest_rows(wire), counties, statename)
    return (
        latest.where(F.col("level").isin("state", "county") & F.coalesce(F.col(flag), F.lit(False)))
        .select(*columns)
        .distinct()
    )


def incumbents_list(spark: SparkSession, data_dir: str, statename: str | None = None) -> DataFrame:
    """One state's incumbent candidates at state and county level, newest snapshot."""
    return _state_export(spark, data_dir, "incumbent", INCUMBENT_COLUMNS, statename)


def uncontested_list(spark: SparkSession, data_dir: str, statename: str | None = None) -> DataFrame:
    """One state's uncontested candidates at state and county level, newest snapshot."""
    return _state_export(spark, data_dir, "uncontested", [*INCUMBENT_COLUMNS, "incumbent"], statename)


def wire_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot with repeated rows once, columns and types unchanged."""
    return distinct_rows(wire_results(spark, data_dir)).select(*WIRE_COLUMNS)
