"""One election-night refresh cycle.

Each cycle runs the three wire refresh jobs; every fifth cycle also runs the
local summary and the precinct map feed, which respects the state feed's request limit.  The
repetition itself belongs to the trigger that calls this (a stream trigger
or a job scheduler); each job publishes only what is newer than its last
version and differs from it, so a repeated cycle publishes nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightdesk.plans import refresh
from nightdesk.session import shared_dir

WIRE_JOBS = {
    "national": refresh.national_results_refresh,
    "statewide": refresh.statewide_results_refresh,
    "county": refresh.county_results_refresh,
}
STATE_FEED_JOBS = {
    "local_summary": refresh.local_summary_refresh,
    "precinct_map": refresh.precinct_map_feed,
}
STATE_FEED_EVERY = 5


def run_cycle(spark: SparkSession, data_dir: str, cycle_no: int, roots: dict[str, str]) -> DataFrame:
    """Run one cycle; returns one row per job with its published versions and rows."""
    jobs = dict(WIRE_JOBS)
    if cycle_no % STATE_FEED_EVERY == 0:
        jobs.update(STATE_FEED_JOBS)
    summaries = []
    for name, job in jobs.items():
        published = job(spark, data_dir, root=roots[name])
        summaries.append(
            published.agg(
                F.count_distinct("version").alias("versions"), F.count(F.lit(1)).alias("rows"),
                F.max("version").alias("latest"),
            ).select(F.lit(cycle_no).alias("cycle"), F.lit(name).alias("job"), "versions", "rows", "latest")
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def live_refresh_cycle(spark: SparkSession, data_dir: str, cycle_no: int = STATE_FEED_EVERY,
                       root: str | None = None) -> DataFrame:
    """Run one refresh cycle (by default a fifth one, so all five jobs run)."""
    base = root or shared_dir(spark, "published", "cycle")
    roots = {name: f"{base}/{name}" for name in [*WIRE_JOBS, *STATE_FEED_JOBS]}
    return run_cycle(spark, data_dir, cycle_no, roots)
