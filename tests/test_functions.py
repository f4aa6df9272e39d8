"""Column functions on hand-written rows with hand-computed answers."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from nightdesk.functions import formats as fm
from nightdesk.functions import headings as hd


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_whole_percent_rounds_ties_to_even(spark):
    got = one(spark, fm.pct_whole("f"), [(0.125,), (0.375,), (0.6,), (None,)], "f double")
    assert got == ["12%", "38%", "60%", None]


def test_topline_percent(spark):
    got = one(spark, fm.pct_topline("f"), [(0.009,), (0.51,), (1.0,), (0.123,)], "f double")
    assert got == ["0%", "51.0%", "100%", "12.3%"]


def test_reporting_fraction_is_decimal_half_up_and_null_on_zero(spark):
    got = one(spark, fm.reporting_fraction("r", "t"), [(3, 40), (0, 0), (1, 3), (None, 4)], "r long, t long")
    assert got == [0.08, None, 0.33, None]


def test_precinct_line(spark):
    got = one(spark, fm.precinct_line("r", "t"), [(1234, 4110), (3, 4), (1, 0)], "r long, t long")
    assert got == ["1,234 of 4,110 precincts (30%)", "3 of 4 precincts (75%)", None]


def test_counts_and_electoral_votes(spark):
    assert one(spark, fm.count_text("n"), [(1234567,), (0,)], "n long") == ["1,234,567", "0"]
    assert one(spark, fm.electoral_text("n"), [(0,), (38,), (None,)], "n long") == ["-", "38", "-"]


def test_local_time_label_pads_the_day_and_drops_seconds(spark):
    ts = datetime(2026, 11, 4, 3, 5, 59, 999000, tzinfo=timezone.utc)
    got = one(spark, fm.local_time_label("t"), [(ts,)], "t timestamp")
    assert got == ["Nov  3, 09:05 PM"]


def test_version_stamps(spark):
    ts = datetime(2026, 11, 4, 3, 5, 9, tzinfo=timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    row = df.select(*[fm.version_stamp("t", s).alias(s) for s in fm.STAMP_FORMATS]).first()
    assert row.asDict() == {"compact": "20261104030509", "iso": "2026-11-04T03:05:09", "bundle": "20261104-03-05",
                            "listing": "110426_0305"}


def test_office_classes_first_rule_wins(spark):
    seats = ["U.S. Senator", "U.S. Representative District 3", "State Representative District 12A",
             "State Senator District 1", "CITY QUESTION 1 (Lakeview)", "President and Vice President",
             "U.S. Senator Special"]
    got = one(spark, hd.office_class("s"), [(s,) for s in seats], "s string")
    assert got == ["U.S. Senate", "U.S. House", "State House", "State Senate", "Question", "Local", "Local"]


def test_candidate_labels(spark):
    rows = [("YES", None, None), ("NO", "True", "NP"), ('Renée "Ren" Adler', "True", "DFL"),
            ("Sam Brook", "False", "GOP"), ("ABEL JANSSEN  ", None, "LIB"), ("Al", "true", "WI")]
    got = one(spark, hd.candidate_label("n", "i", "p"), rows, "n string, i string, p string")
    assert got == ["Yes", "No (i)", 'Renée "Ren" Adler (i) - D', "Sam Brook - R", "ABEL JANSSEN   - LIB", "Al"]


def test_city_heading_parts(spark):
    seats = ["Council Member At-Large (Lakeview) (Elect 2)", "Special Election for Mayor (Lakeview)",
             "Council Member Ward 4 (Ravtor Prairie)", "Mayor"]
    df = spark.createDataFrame([(s,) for s in seats], "s string")
    rows = df.select(hd.city_subhead("s"), hd.open_seats("s")).collect()
    assert [tuple(r) for r in rows] == [("CITY COUNCIL AT-LARGE", "Open seats: 2"), ("SPECIAL: MAYOR", ""),
                                        ("CITY COUNCIL WARD 4", ""), ("MAYOR", "")]


def test_school_subheads(spark):
    seats = ["School Board Member (ISD #1) (Elect 3)", "School Board Member at Large (ISD #2)",
             "Special Election for School Board Member (SSD #1)", "School Board Member Position 2 (ISD #4)",
             "Special Election for School Board Member Position 3 (ISD #5)"]
    got = one(spark, hd.school_subhead("s"), [(s,) for s in seats], "s string")
    assert got == ["", "AT LARGE", "SPECIAL", "POSITION 2", "SPECIAL: POSITION 3"]


def test_court_parts(spark):
    seats = ["Judge - Court of Appeals 07", "Associate Justice - Supreme Court 2", "Chief Justice"]
    df = spark.createDataFrame([(s,) for s in seats], "s string")
    rows = [tuple(r[0]) for r in df.select(hd.court_parts("s")).collect()]
    assert rows == [("COURT OF APPEALS", "JUDGE - SEAT 7", 7), ("SUPREME COURT", "ASSOCIATE JUSTICE - SEAT 2", 2),
                    ("CHIEF JUSTICE", None, None)]


def test_question_text_restores_escapes_in_order(spark):
    rows = [("QUESTION 3", "a^b &bull^ c &bull; d"), ("BALLOT", "x")]
    got = one(spark, hd.question_text("n", "b"), rows, "n string, b string")
    assert got == ["Question 3: a;b • c • d", None]


def test_county_subhead(spark):
    seats = ["County Commissioner District 1", "Soil and Water Supervisor District 3"]
    got = one(spark, hd.county_subhead("s"), [(s,) for s in seats], "s string")
    assert got == ["COMMISSIONER DISTRICT 1", "SOIL AND WATER SUPERVISOR 3"]


def test_district_parts(spark):
    seats = ["State Representative District 12A", "District 7", "At Large", "District 3 North"]
    df = spark.createDataFrame([(s,) for s in seats], "s string")
    rows = [tuple(r[0]) for r in df.select(hd.district_parts("s")).collect()]
    assert rows == [("District 12A", 12, "A"), ("District 7", 7, ""), ("At Large", None, None),
                    ("District 3", 3, "")]


def test_legislative_heading(spark):
    df = spark.createDataFrame([("U.S. Senator", True), ("State Senator District 1", False), ("Odd", False)],
                               "s string, w boolean")
    got = [r[0] for r in df.select(hd.legislative_heading("s", F.col("w"))).collect()]
    assert got == ["U.S. Senator", "District 1", "Odd"]


def test_precinct_share_is_computed_left_to_right(spark):
    got = one(spark, fm.precinct_line("r", "t"), [(3, 40), (1, 8)], "r long, t long")
    assert got == ["3 of 40 precincts (8%)", "1 of 8 precincts (12%)"]


def test_formatters_agree_with_exact_arithmetic(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal
    from fractions import Fraction

    rng = random.Random(7)
    pairs = [(rng.randint(0, 5000), rng.randint(1, 5000)) for _ in range(400)] + [(3, 40), (1, 8), (1, 200), (0, 7)]
    df = spark.createDataFrame(pairs, "r long, t long")
    got = df.select("r", "t", fm.reporting_fraction("r", "t").alias("f"),
                    fm.pct_whole(F.col("r") / F.col("t")).alias("p")).collect()
    for row in got:
        exact = Fraction(row["r"], row["t"])
        half_up = Decimal(exact.numerator) / Decimal(exact.denominator)
        assert row["f"] == float(half_up.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert row["p"] == f"{round(100 * (row['r'] / row['t']))}%"
