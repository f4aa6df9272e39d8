"""Readers and sinks: write to a fresh folder, read back, compare."""

from __future__ import annotations

import json

from nightdesk.sources import readers
from nightdesk.sources.sinks import write_json
from nightdesk.sources.tables import read_table


def test_wire_json_round_trip(spark, small, tmp_path):
    wire = read_table(spark, small, "wire_results").limit(50)
    rows = [r.asDict() for r in wire.collect()]
    payload = [{k: (v.strftime("%Y-%m-%dT%H:%M:%S.%fZ") if hasattr(v, "strftime") else v) for k, v in r.items()}
               for r in rows]
    (tmp_path / "feed.json").write_text(json.dumps(payload))
    back = readers.read_wire_json(spark, str(tmp_path / "feed.json"))
    assert back.count() == 50
    got = {r["id"]: r for r in back.collect()}
    for r in rows:
        b = got[r["id"]]
        assert b["fipscode"] == r["fipscode"] and b["votecount"] == r["votecount"] and b["votepct"] == r["votepct"]


def test_lookup_file_keeps_text_exactly(spark, tmp_path):
    # A made-up lookup file in Latin-1 with leading zeros, an accent and a quote.
    text = '02;Anoka;00012;City of Andover "North"\n27;Hénnepin;00034;Zoë Twp\n'
    (tmp_path / "mcd.txt").write_bytes(text.encode("latin-1"))
    got = [tuple(r) for r in readers.read_lookup_file(spark, str(tmp_path / "mcd.txt"), "cities").collect()]
    assert got == [("02", "Anoka", "00012", 'City of Andover "North"'), ("27", "Hénnepin", "00034", "Zoë Twp")]


def test_ndjson_sink_keeps_nulls_and_reads_back(spark, small, tmp_path):
    cities = read_table(spark, small, "cities")
    write_json(cities, str(tmp_path / "cities"))
    line = (next((tmp_path / "cities").glob("part-*")).read_text().splitlines() or ["{}"])[0]
    assert set(json.loads(line)) == set(cities.columns)
    back = readers.read_ndjson(spark, str(tmp_path / "cities"), cities.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, cities.collect()))


def test_state_reference_names(spark, small):
    ref = readers.state_reference(read_table(spark, small, "states"))
    assert {"statepostal", "state", "electvotes"} <= set(ref.columns)
