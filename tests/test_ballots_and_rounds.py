"""Ballots, district sums, open races, map layers and closing rounds on small tables made up here."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from nightdesk.plans import ballots, decision_desk
from nightdesk.plans.local_races import latest_feed_rows
from nightdesk.sources.layers import read_layers
from nightdesk.streaming import rounds

T = datetime(2026, 11, 4, 3, tzinfo=timezone.utc)
PRECINCT = """county_id_sos string, precinct_id string, cong_dist string, leg_dist string, cty_com_dist string, jud_dist string,
    soil_dist string, mcd_fips string, school_dist_num string"""


@pytest.mark.parametrize("feed,county,seat,district,precincts", [
    ("statewide", None, "U.S. Senator", None, "abc"),
    ("judicial", None, "Judge - Court of Appeals 7", None, "abc"),
    ("ushouse", None, "U.S. Representative District 2", None, "a"),
    ("legislative", None, "State Senator District 7", None, "ab"),
    ("legislative", None, "State Representative District 7B", None, "b"),
    ("legislative", None, "State Representative District 7", None, ""),
    ("judicial_district", None, "Judge - 3rd District Court 12", None, "b"),
    ("county", "02", "County Sheriff", None, "ab"),
    ("county", "02", "County Commissioner District 1", None, "a"),
    ("county", "02", "County Commissioner At Large", None, "ab"),
    ("county", "03", "County Commissioner District 1", None, "c"),
    ("county", "02", "Soil and Water Supervisor District 4", None, "b"),
    ("municipal", "02", "Mayor (Lakeview)", "00001", "a"),
    ("school_question", None, "SCHOOL DISTRICT QUESTION 1 (ISD #9)", "0009", "ac"),
    ("legislative", None, None, None, ""),
])
def test_who_votes_on_a_seat(spark, feed, county, seat, district, precincts):
    areas = spark.createDataFrame([
        ("02", "a", "02", "07A", "1", "1", "", "1", "9"), ("2", "b", "1", "7B", "02", "3", "4", None, None),
        ("03", "c", None, "8A", "1", "", None, "00002", "0009")], PRECINCT)
    seats = spark.createDataFrame([(feed, county, seat, district)], "feed string, county_id_sos string, seatname string, district string")
    found = areas.select("precinct_id", F.explode(ballots.precinct_areas()).alias("area")).join(
        seats.select(ballots.seat_area().alias("area")), "area")
    assert "".join(sorted(r.precinct_id for r in found.collect())) == precincts


def test_each_type_of_district_holds_all_votes(spark, sf, tmp_path):
    table = spark.read.parquet(f"{sf}/precincts.parquet")
    # A third of the precincts is unknown, and some lie in no municipality.
    known = table.where("crc32(precinct_id) % 3 > 0").withColumn("mcd_fips", F.when(F.col("leg_dist") > "3", F.col("mcd_fips")))
    known.write.parquet(f"{tmp_path}/precincts.parquet")
    spark.read.parquet(f"{sf}/sos_lines.parquet").write.parquet(f"{tmp_path}/sos_lines.parquet")
    sums = ballots.president_by_district(spark, str(tmp_path)).groupBy("district_type").agg(
        F.sum("votecount").alias("votes"), F.count_if(F.col("district").isNull()).alias("homeless")).collect()
    total = latest_feed_rows(spark, sf, "precinct_president").drop("line_no").distinct().agg(F.sum("votecount")).first()[0]
    assert len(sums) == 5 and {r.votes for r in sums} == {total} and all(r.homeless for r in sums)


def test_outstanding_votes(spark):
    units = [("half", 100, 2, 4), ("half", 30, 1, 1), ("silent", 90, 3, 3), ("silent", 0, 0, 5), ("none", 0, 0, 7), ("over", 10, 4, 2)]
    got = decision_desk.outstanding_votes(spark.createDataFrame(units, "race string, votes long, reporting long, precincts long"), ["race"])
    assert {r.race: r.outstanding for r in got.collect()} == {"half": 100.0, "silent": 150.0, "none": None, "over": 0.0}


def test_layer_files_keep_their_geometry(spark, tmp_path):
    shapes = [{"type": "Polygon", "id": "01", "arcs": [[1, -2], [30]], "properties": {"name": "Élan"}},
              {"type": "MultiPolygon", "id": "02", "arcs": [[[4]], [[5, 6], [-7]]], "properties": {"name": "B"}}]
    (tmp_path / "a.json").write_text(json.dumps({"type": "Topology", "arcs": [[[0, 0]]], "objects": {"land": {"geometries": shapes}}}, indent=2))
    (tmp_path / "b.json").write_text(json.dumps({"objects": {"sea": {"geometries": []}}}))
    assert sorted(tuple(r) for r in read_layers(spark, str(tmp_path)).collect()) == [
        ("land", "01", "Polygon", "Élan", "[[1,-2],[30]]", 1, 2, 3), ("land", "02", "MultiPolygon", "B", "[[[4]],[[5,6],[-7]]]", 2, 3, 4)]


def test_rounds_close_when_complete_or_out_of_time(spark, tmp_path):
    def lines(feed, seconds, hour=0, text=b"x" * 120):
        start = T + timedelta(hours=hour)
        return [(start, feed, n, text, start + timedelta(seconds=seconds)) for n in (1, 2)]

    landing, store, checkpoint = (str(tmp_path / name) for name in ("landing", "store", "checkpoint"))
    arriving = [
        lines("county", 5) + lines("school", 200),                                   # complete before its time is up
        lines("county", 540, 1) + lines("school", 541, 1) + lines("other", 1, 1),    # one in time to the second, one late
        lines("county", 9, 2) + lines("school", 3, 2, b"stub"),                      # one only a stub
        lines("county", 300) + lines("county", 5)]                                   # sent again
    for n, rows in enumerate(reversed(arriving)):
        spark.createDataFrame(rows, rounds.ARRIVED_LINES).write.parquet(f"{landing}/{n}")
        rounds.start_file_stream(spark, landing, store, checkpoint).awaitTermination()  # stopped and started each time
    files = rounds.arrived_files(spark.read.parquet(store))
    closed = rounds.closed_rounds(files, ["school", "county"])
    got = [(r.closed_at.replace(tzinfo=timezone.utc) - T, *r[2:]) for r in closed.orderBy("fetched_at").collect()]
    hour, patience = timedelta(hours=1), timedelta(seconds=540)
    assert got == [(timedelta(seconds=200), True, [], [], 4), (hour + patience, False, ["school"], [], 2),
                   (2 * hour + patience, False, [], ["school"], 2)]
    assert [r.feed for r in rounds.late_files(files, ["school", "county"]).collect()] == ["school"]
    assert rounds.closed_rounds(files, ["school", "county"], now=F.lit(T + hour)).count() == 1
