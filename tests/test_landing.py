"""Landing keeps each distinct row once, and leaves rows without a copy where they were read."""

from __future__ import annotations

from datetime import datetime, timezone
from pathlib import Path

import pytest

from nightdesk.sources import landing

T = datetime(2026, 11, 3, 23, 0, tzinfo=timezone.utc)
ROWS = "snapshot_at timestamp, id string, votecount long"


def made_up_rows() -> list[tuple]:
    single = [(T.replace(minute=m), f"r{i}", i) for m in range(3) for i in range(40)]
    return single + single[:25] + [(T, "r1", None), (T, "r1", None), (T, None, 5), (T, None, 5), (None, "r2", 1)]


@pytest.mark.parametrize("held", [landing.HELD_HASHES, 3])
def test_repeats_are_landed_once(spark, tmp_path, monkeypatch, held):
    monkeypatch.setattr(landing, "HELD_HASHES", held)
    rows = made_up_rows()[:-1]
    landing.land_wire(spark.createDataFrame(rows, ROWS).repartition(5), str(tmp_path))
    got = landing.landed_wire(spark, str(tmp_path)).selectExpr("unix_seconds(snapshot_at)", "id", "votecount").collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got), key=key) == sorted({(int(at.timestamp()), *rest) for at, *rest in rows}, key=key)


def test_rows_without_a_copy_are_written_by_the_tasks_that_read_them(spark, tmp_path):
    rows = spark.createDataFrame([(T, f"r{i}", i) for i in range(60)], ROWS).repartition(3)
    landing.land_wire(rows, str(tmp_path))
    assert len(list(Path(tmp_path, "data").rglob("*.parquet"))) == 3


def test_the_session_keeps_its_setting(spark, tmp_path):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    landing.land_wire(spark.createDataFrame(made_up_rows(), ROWS), str(tmp_path))
    assert spark.conf.get(setting) == before
