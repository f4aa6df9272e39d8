"""Totals kept up by changes alone, on a small table made up here."""

from __future__ import annotations

from nightdesk.operators.snapshots import running_totals


def test_old_rows_are_taken_back(spark):
    rows = spark.createDataFrame([
        (1, "mn", "A", 10), (1, "wi", "B", 5),
        (2, "mn", "A", 10), (2, "wi", "B", 7),  # one count goes up
        (3, "mn", "B", 10), (3, "wi", "B", 7),  # a call is taken back and given to the other side
        # version 4 has no rows at all
        (5, "mn", "A", None), (5, "wi", "B", 1),
    ], "v int, state string, party string, n long")
    versions = spark.createDataFrame([(v,) for v in range(1, 6)], "v int")
    found = running_totals(rows, "v", ["state"], ["party"], ["n"], versions)
    assert found.columns == ["v", "party", "n_change", "n"]
    assert sorted(map(tuple, found.collect())) == [
        (1, "A", 10, 10), (1, "B", 5, 5), (2, "B", 2, 7), (3, "A", -10, 0), (3, "B", 10, 17), (4, "B", -17, 0), (5, "B", 1, 1)]


def test_nothing_changes_in_an_empty_table(spark):
    rows = spark.createDataFrame([], "v int, state string, party string, n long")
    assert running_totals(rows, "v", ["state"], ["party"], ["n"], rows.select("v")).count() == 0
