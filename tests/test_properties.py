"""Properties: partitioning does not change results, totals reconcile, enrichment keeps votes, plans stay in the JVM."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nightdesk.operators.snapshots import latest_rows
from nightdesk.plans import print_tables, refresh, wire
from nightdesk.plans.common import in_state
from nightdesk.sources import state_feed as feed_src
from nightdesk.sources.tables import read_table, sos_lines, wire_results
from tests.conftest import normalized, spark_rows


def test_unit_leaders_do_not_depend_on_input_partitioning(spark, sf):
    wire_df = wire_results(spark, sf)
    base = wire._top_two(wire.latest_unit_rows(wire_df, columns=wire.TALLY_COLUMNS))
    for n in (1, 13):
        shuffled = wire_df.repartition(n, F.rand(seed=n))
        other = wire._top_two(wire.latest_unit_rows(shuffled, columns=wire.TALLY_COLUMNS))
        assert normalized(spark_rows(other)) == normalized(spark_rows(base))


def test_county_table_total_equals_the_sum_of_its_rows(spark, sf):
    latest = in_state(latest_rows(wire_results(spark, sf), print_tables.PRINT_COLUMNS), read_table(spark, sf, "counties"))
    table = print_tables.county_table_rows(latest, "President")
    units = table.where(~F.col("is_total")).agg(F.sum("a_votes"), F.sum("b_votes")).first()
    total = table.where(F.col("is_total")).select("a_votes", "b_votes").first()
    assert tuple(units) == tuple(total)
    assert table.where(F.col("is_total")).select("row_no").first()[0] == table.count()


def test_enrichment_keeps_every_vote(spark, sf):
    lines = sos_lines(spark, sf)
    summary = refresh.local_summary_rows(lines, read_table(spark, sf, "cities"), read_table(spark, sf, "schools"))
    rows = feed_src.decode_state_feed(lines).rows
    complete = feed_src.feed_completeness(lines).where("complete").select("fetched_at")
    direct = refresh.local_rows(rows.join(complete, "fetched_at", "left_semi")).where(
        ~F.col("full_name").eqNullSafe(F.lit("WRITE-IN")))
    got = summary.groupBy("version").agg(F.sum("votecount").alias("v"), F.count(F.lit(1)).alias("n"))
    want = direct.groupBy("version").agg(F.sum("votecount").alias("v"), F.count(F.lit(1)).alias("n"))
    assert normalized(spark_rows(got)) == normalized(spark_rows(want))


@pytest.mark.parametrize("job", [wire.unit_leaders, wire.candidate_ranks,
                                  print_tables.county_table,
                                 refresh.national_projection])
def test_plans_have_no_python_evaluation(spark, small, job):
    df = job(wire_results(spark, small)) if job is refresh.national_projection else job(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"))


def test_compact_stamps_sort_like_the_times(spark, sf):
    rows = wire.version_stamps(spark, sf).select("ts", "compact").collect()
    by_time = [r["compact"] for r in sorted(rows, key=lambda r: r["ts"])]
    assert by_time == sorted(by_time)
