"""Incremental publishing, corrected landings and listings on rows made up here."""

from __future__ import annotations

import glob
import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from nightdesk.operators.versions import (
    latest_published,
    publish,
    publish_if_changed,
    publish_new,
    read_decisions,
    read_manifest,
    read_published,
)
from nightdesk.plans import exports, local_races, refresh, state_feed
from nightdesk.sources import landing
from nightdesk.sources.sinks import PLAIN_CSV
from nightdesk.sources.tables import read_table, wire_results
from nightdesk.streaming.cycle import run_cycle

T = datetime(2026, 11, 4, 1, tzinfo=timezone.utc)
ROWS = "version timestamp, name string, votes int"


def entries(root: str) -> int:
    return sum(len(open(f).readlines()) for f in glob.glob(f"{root}/manifest/*.json"))


def test_only_new_and_changed_versions_are_published(spark, tmp_path):
    root = str(tmp_path / "feed")
    rows = [(T, 'Abel "Abe"  ', 1), (T + timedelta(hours=1), 'Abel "Abe"  ', 2), (T + timedelta(hours=2), 'Abel "Abe"  ', 2)]

    def run(rows):
        return refresh.gated_publish(spark.createDataFrame(rows, ROWS), ["name", "votes"], root, fmt="csv", **refresh.CSV_OPTIONS)

    assert [r.name for r in run(rows).collect()] == ['Abel "Abe"  '] * 2
    assert entries(root) == 2
    run(rows)
    assert entries(root) == 2
    assert run([*rows, (T + timedelta(hours=3), 'Abel "Abe"  ', 3)]).count() == 3 and entries(root) == 3
    schema = spark.createDataFrame([], ROWS).schema
    assert [r.votes for r in latest_published(spark, root, schema, "csv", **refresh.CSV_OPTIONS).collect()] == [3]


def test_the_newest_batch_of_a_version_wins(spark, tmp_path):
    root = str(tmp_path / "feed")
    for votes in range(5):
        publish(spark.createDataFrame([(T, "a", votes)], ROWS), root)
        assert [r.votes for r in read_published(spark, root).collect()] == [votes]
    assert read_manifest(spark, root).count() == 1


def test_a_corrected_snapshot_replaces_the_landed_one(spark, small, tmp_path):
    root = str(tmp_path / "wire")
    wire = wire_results(spark, small)
    one = wire.where(F.col("snapshot_at") == wire.agg(F.max("snapshot_at")).scalar())
    for votes in (1, 2, 3):
        landing.land_wire(one.withColumn("votecount", F.lit(votes).cast("long")), root)
        assert [r.votecount for r in landing.landed_wire(spark, root).select("votecount").distinct().collect()] == [votes]


def test_rounds_are_chosen_before_repeats_are_removed(spark, small):
    rows = local_races.latest_complete_rows(spark, small)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("fetched_at#", plan.index("Filter"))
    assert rows.select("fetched_at").distinct().count() == 1


def test_cycles_run_their_jobs_and_repeat_without_publishing(spark, small, tmp_path):
    roots = {k: str(tmp_path / k) for k in ("national", "statewide", "county", "local_summary", "precinct_map")}
    assert {r.job for r in run_cycle(spark, small, 1, roots).collect()} == {"national", "statewide", "county"}
    assert {r.job for r in run_cycle(spark, small, 5, roots).collect()} == set(roots)
    before = {k: entries(r) for k, r in roots.items()}
    run_cycle(spark, small, 10, roots)
    assert {k: entries(r) for k, r in roots.items()} == before and before["national"] and before["local_summary"]


def test_bundle_holds_six_products_with_shapes(spark, small, tmp_path):
    rows = {r.product: r for r in exports.print_bundle_export(spark, small, str(tmp_path)).collect()}
    assert len(rows) == 6 and all(r.rows for r in rows.values())
    for name in ("electoral_map", "county_map"):
        table = spark.read.options(header="true", **PLAIN_CSV).csv(rows[name].path)
        assert {"name", "arcs", "winner_margin", "fill"} <= set(table.columns) and table.count() == rows[name].rows
        assert json.loads(table.where("arcs is not null").first().arcs)


def test_verification_finds_a_damaged_version(spark, tmp_path):
    root = str(tmp_path / "feed")
    for hour, name in enumerate(("good", "bad")):
        publish(spark.createDataFrame([(T + timedelta(hours=hour), name, 1)], ROWS), root)
    found = exports.verify_published(spark, root, "name", "good", "feed").orderBy("version").collect()
    assert [r.ok for r in found] == [True, False]


def test_exported_lookups_hold_their_keys(spark, sf, tmp_path):
    records = state_feed.supporting_tables_export(spark, sf, str(tmp_path / "out"))
    lines = [json.loads(line) for f in glob.glob(f"{tmp_path}/out/table=cities/*.txt") for line in open(f)]
    assert {x["lookup"] for x in lines} == {r.lookup for r in records.where("table = 'cities'").collect()}
    assert {tuple(x["record"]) for x in lines} == {tuple(read_table(spark, sf, "cities").columns)}


def test_listings_come_from_each_feeds_own_newest_round(spark, small, tmp_path):
    lines = read_table(spark, small, "sos_lines")
    last = lines.agg(F.max("fetched_at")).scalar()
    lines.where(~((F.col("fetched_at") == last) & (F.col("feed") == "ushouse"))).write.parquet(f"{tmp_path}/sos_lines.parquet")
    rows = local_races.newest_rows_of_each_feed(spark, str(tmp_path))
    assert {r.feed for r in rows.select("feed").distinct().collect()} == {r.feed for r in lines.select("feed").distinct().collect()}
    assert rows.groupBy("feed").agg(F.count_distinct("fetched_at").alias("n")).where("n > 1").count() == 0


def test_corrected_late_and_retracted_versions(spark, tmp_path):
    root = str(tmp_path / "feed")

    def deliver(*versions):
        rows = [(T + timedelta(hours=h), "a", votes) for h, votes in versions]
        key = publish_new(spark.createDataFrame(rows, ROWS), ["name", "votes"], root)
        return key, {(r.version - T.replace(tzinfo=None)).seconds // 3600: r.votes for r in read_published(spark, root).collect()}

    first, state = deliver((0, 1), (1, 2), (3, 2), (4, 5))
    assert state == {0: 1, 1: 2, 4: 5}
    assert deliver((0, 1), (4, 5)) == (None, state) and entries(root) == 3
    second, later = deliver((2, 7))  # late: version 3 differs from it and comes into force
    assert later == {0: 1, 1: 2, 2: 7, 3: 2, 4: 5}
    third, corrected = deliver((1, 1), (4, 6))  # version 1 now equals the one before
    assert corrected == {0: 1, 2: 7, 3: 2, 4: 6}
    changes = {(r.decided, r.version.hour, r.change) for r in read_decisions(spark, root).collect()}
    assert changes == {(first, 1, "published"), (first, 2, "published"), (first, 5, "published"), (second, 3, "published"),
                       (second, 4, "published"), (third, 2, "withdrawn"), (third, 5, "corrected")}
    for key, votes in ((first, [1, 2, 5]), (second, [1, 2, 2, 5, 7]), (third, [1, 2, 6, 7])):
        assert sorted(r.votes for r in read_published(spark, root, as_of=key).collect()) == votes


def test_an_unchanged_table_is_not_published_again(spark, tmp_path):
    root = str(tmp_path / "table")

    def run(*rows):
        return publish_if_changed(spark.createDataFrame(rows, "name string, votes int"), root)

    assert not run()
    assert run(("a", 1), ("b", None)) and not run(("b", None), ("a", 1), ("a", 1))
    assert run(("a", None), ("b", 1)) and run(("a", 1), ("b", None)) and entries(root) == 3
    assert sorted((r.name, r.votes) for r in latest_published(spark, root).collect()) == [("a", 1), ("b", None)]
