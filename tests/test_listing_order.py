"""Numbering of listings over several places, on made-up races."""

from __future__ import annotations

import random

import pytest
from nightdesk.plans.local_races import listing_heading_rows, numbered


def test_numbers_and_headings_run_on_from_place_to_place(spark):
    # Made-up places; two of them share a heading, and one race has no place.
    races = [("Birch", "2", "BIRCH"), ("Alder", "1", "ALDER"), ("Birch", "1", "BIRCH"), (None, "7", None), ("Birch II", "1", "BIRCH"),
             ("Cedar", "1", "CEDAR"), ("Alder", "2", "ALDER")]
    table = spark.createDataFrame(races, "place string, office string, heading string").repartition(4)
    rows = listing_heading_rows(table, ["place", "office"]).orderBy("row_no").collect()
    assert [(r.row_no, r.place, r.office, r.show_heading) for r in rows] == [
        (1, None, "7", True), (2, "Alder", "1", True), (3, "Alder", "2", False), (4, "Birch", "1", True), (5, "Birch", "2", False),
        (6, "Birch II", "1", False), (7, "Cedar", "1", True)]
    assert numbered(table.limit(0), ["place", "office"]).count() == 0
