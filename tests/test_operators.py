"""Operators on small hand-built tables: decoding, gates, comparisons, publication, ranking."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from nightdesk.operators.snapshots import keyed_changes
from nightdesk.operators.versions import publish, publish_decisions, read_manifest, read_published
from nightdesk.plans.local_races import contested
from nightdesk.session import shared_dir
from nightdesk.sources import state_feed as sf
from nightdesk.sources.tables import WIRE_COLUMNS

T0 = datetime(2026, 11, 3, 23, 0, tzinfo=timezone.utc)


def t(minutes: int) -> datetime:
    return T0 + timedelta(minutes=minutes)


def lines_df(spark, rows):
    data = [(ts, feed, n, text.encode("latin-1")) for ts, feed, n, text in rows]
    return spark.createDataFrame(data, "fetched_at timestamp, feed string, line_no long, line binary")


def test_decode_keeps_accents_quotes_and_quarantines_bad_lines(spark):
    # Made-up feed lines for the test, including a cut-short line and a blank count.
    good = 'MN;02;;2001;Council Member (Lakeview) (Elect 2);01234;9001;Renée "Ren" Adler;;;NP;3;4;600;60.00;1000'
    blank = "MN;;;2001;Mayor (Lakeview);01234;9002;Sam Brook;;True;NP;3;4;;39.00;1000"
    short = "MN;;;2001;Mayor (Lakeview);01234"
    lines = lines_df(spark, [(t(0), "municipal", 1, good), (t(0), "municipal", 2, blank),
                             (t(0), "municipal", 3, short), (t(0), "municipal", 1, good)])
    decoded = sf.decode_state_feed(lines)
    rows = {r["line_no"]: r for r in decoded.rows.collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["full_name"] == 'Renée "Ren" Adler' and rows[1]["county_id_sos"] == "02"
    assert rows[1]["votepct"] == 0.6 and rows[1]["votepct_100"] == 60.0 and rows[1]["suffix"] is None
    assert rows[2]["votecount"] is None and rows[2]["incumbent"] == "True"
    bad = decoded.quarantine.collect()
    assert [(r["line_no"], r["raw_text"]) for r in bad] == [(3, short)]


def test_read_feed_files_round_trip(spark, tmp_path):
    # A made-up Latin-1 feed file with an accent and a quote.
    path = tmp_path / "feed.txt"
    text = 'MN;02;;2001;Mayor (Lakeview);01234;9001;Renée "Ren" Adler;;;NP;3;4;600;60.00;1000\n'
    path.write_bytes(text.encode("latin-1"))
    row = sf.read_state_feed_files(spark, str(path)).first()
    assert row["full_name"] == 'Renée "Ren" Adler' and row["county_id_sos"] == "02" and row["votecount"] == 600


def test_one_short_feed_blocks_the_round(spark):
    # Made-up rounds: one complete, one with a stub file, one with a missing file.
    long_line = "MN;;;1;" + "x" * 120
    rows = [(t(0), f, 1, long_line) for f in sf.LOCAL_FEEDS]
    rows += [(t(10), f, 1, long_line) for f in sf.LOCAL_FEEDS if f != "school"] + [(t(10), "school", 1, "stub")]
    rows += [(t(20), f, 1, long_line) for f in sf.LOCAL_FEEDS if f != "county"]
    got = {r["fetched_at"]: (r["complete"], r["short_feeds"])
           for r in sf.feed_completeness(lines_df(spark, rows)).collect()}
    assert [got[k] for k in sorted(got)] == [(True, []), (False, ["school"]), (False, ["county"])]


def _versions(spark, snaps):
    rows = [(t(i), k, v) for i, snap in enumerate(snaps) for k, v in snap]
    return spark.createDataFrame(rows, "version timestamp, k string, v long")


def test_publish_decisions_compare_sets_in_version_order(spark):
    a = [("x", 1), ("y", 2)]
    a_reordered = [("y", 2), ("x", 1)]
    b = [("x", 1), ("y", 3)]
    df = _versions(spark, [a, a_reordered, b, a])
    got = {r["version"]: r["publish"] for r in publish_decisions(df, "version", ["k", "v"]).collect()}
    assert [got[k] for k in sorted(got)] == [True, False, True, True]


def test_invalid_versions_are_skipped_not_compared(spark):
    a, b = [("x", 1)], [("x", 2)]
    df = _versions(spark, [a, b, a])
    valid = spark.createDataFrame([(t(0),), (t(2),)], "version timestamp")
    got = {r["version"]: r["publish"] for r in publish_decisions(df, "version", ["k", "v"], valid).collect()}
    assert got == {t(0).replace(tzinfo=None): True, t(2).replace(tzinfo=None): False}


def test_publish_is_idempotent_and_manifest_follows_data(spark):
    root = shared_dir(spark, "test_publish")
    df = _versions(spark, [[("x", 1)], [("x", 2), ("y", 1)]])
    publish(df, root)
    publish(df, root)  # a retried batch rewrites the same partitions
    back = read_published(spark, root)
    assert back.count() == 3
    assert sorted(r["rows"] for r in read_manifest(spark, root).collect()) == [1, 2]


def test_keyed_changes(spark):
    df = _versions(spark, [[("x", 1), ("y", 1)], [("x", 1), ("y", 2), ("z", None)], [("x", 1), ("z", None)]])
    got = sorted((r["version"].minute, r["k"], r["change"]) for r in keyed_changes(df, "version", ["k"], ["v"]).collect())
    assert got == [(1, "y", "changed"), (1, "z", "added"), (2, "y", "removed")]


def _wire_row(snap, id_, last_updated, votes):
    row = {c: None for c in WIRE_COLUMNS}
    row.update(snapshot_at=snap, id=id_, lastupdated=last_updated, votecount=votes, raceid="1", level="state")
    return tuple(row[c] for c in WIRE_COLUMNS)


def test_contest_rules(spark):
    rows = [
        # write-in leads: kept
        ("county", "01", "1", None, "WRITE-IN", "9901", 50), ("county", "01", "1", None, "Ann", "1", 40),
        # one candidate plus a trailing write-in: race omitted
        ("county", "01", "2", None, "Bo", "1", 30), ("county", "01", "2", None, "WRITE-IN", "9901", 2),
        # ordinary race with a trailing write-in removed
        ("county", "01", "3", None, "Cy", "1", 5), ("county", "01", "3", None, "Di", "2", 7),
        ("county", "01", "3", None, "WRITE-IN", "9901", 1),
    ]
    df = spark.createDataFrame(rows, "feed string, county_id_sos string, office_id string, district string, "
                                     "full_name string, cand_order string, votecount long")
    got = sorted((r["office_id"], r["rank"], r["full_name"]) for r in contested(df).collect())
    assert got == [("1", 1, "WRITE-IN"), ("1", 2, "Ann"), ("3", 1, "Di"), ("3", 2, "Cy")]


def test_contest_rules_keep_rows_with_missing_names(spark):
    rows = [("county", "01", "4", None, None, "1", 9), ("county", "01", "4", None, "Ed", "2", 3)]
    df = spark.createDataFrame(rows, "feed string, county_id_sos string, office_id string, district string, "
                                     "full_name string, cand_order string, votecount long")
    assert sorted((r["rank"], r["full_name"]) for r in contested(df).collect()) == [(1, None), (2, "Ed")]


def test_keyed_changes_match_a_brute_force_diff(spark):
    import random

    rng = random.Random(11)
    history = []
    for v in range(6):
        for k in "abcdefg":
            if rng.random() < 0.7:
                history.append((t(v), k, rng.choice([None, 1, 2, 3])))
    df = spark.createDataFrame(history, "version timestamp, k string, v long")
    got = sorted((r["version"], r["k"], r["change"], r["old_v"], r["new_v"])
                 for r in keyed_changes(df, "version", ["k"], ["v"]).collect())
    snaps = {}
    for ts, k, v in history:
        snaps.setdefault(ts.replace(tzinfo=None), {})[k] = v
    times = sorted(snaps)
    want = []
    for prev, cur in zip(times, times[1:]):
        a, b = snaps[prev], snaps[cur]
        for k in sorted(set(a) | set(b)):
            if k not in a:
                want.append((cur, k, "added", None, b[k]))
            elif k not in b:
                want.append((cur, k, "removed", a[k], None))
            elif a[k] != b[k]:
                want.append((cur, k, "changed", a[k], b[k]))
    assert got == sorted(want)


def test_publish_decisions_match_a_sequential_model(spark):
    import random

    rng = random.Random(5)
    sets = [frozenset({("x", 1), ("y", 2)}), frozenset({("x", 1), ("y", 3)}), frozenset({("x", None)}),
            frozenset({("x", 1)})]
    chosen = [rng.choice(sets) for _ in range(12)]
    rows = [(t(i), k, v) for i, s in enumerate(chosen) for k, v in sorted(s, key=str)]
    rows += [(t(3), "x", 1)]  # a repeated row inside one version
    invalid = {t(4).replace(tzinfo=None), t(9).replace(tzinfo=None)}
    df = spark.createDataFrame(rows, "version timestamp, k string, v long")
    valid = spark.createDataFrame([(t(i),) for i in range(12) if t(i).replace(tzinfo=None) not in invalid],
                                  "version timestamp")
    got = {r["version"]: r["publish"] for r in publish_decisions(df, "version", ["k", "v"], valid).collect()}
    want, last = {}, None
    for i, s in enumerate(chosen):
        ts = t(i).replace(tzinfo=None)
        if ts in invalid:
            continue
        want[ts] = last is None or s != last
        if want[ts]:
            last = s
    assert got == want
