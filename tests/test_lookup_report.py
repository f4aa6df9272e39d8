"""The unmatched-lookup report on a small made-up night where every kind of miss occurs."""

from __future__ import annotations

from datetime import datetime, timezone

from nightdesk.plans.local_races import unmatched_lookups

T = datetime(2026, 11, 4, 3, 0, tzinfo=timezone.utc)
PAD = " " + "x" * 90  # keeps every file of the round above the stub size


def line(county, precinct, office, seat, district, name):
    return f"MN;{county};{precinct};{office};{seat}{PAD};{district};1;{name};;;DFL;1;2;3;50.00;6".encode("latin-1")


def test_every_kind_of_miss_is_reported(spark, tmp_path):
    # Made-up feed files and lookups for the test.
    lines = [
        ("municipal", line("", "", "2001", "Mayor (Nowhere)", "00099", "Ann")),
        ("municipal_question", line("02", "", "3001", "CITY QUESTION 1 (Lakeview)", "00001", "YES")),
        ("municipal_question", line("02", "", "9999", "CITY QUESTION 2 (Lakeview)", "00001", "YES")),
        ("school", line("", "", "5001", "School Board Member (SSD #1)", "0001", "Bo")),
        ("school_question", line("", "", "4001", "SCHOOL DISTRICT QUESTION 1 (ISD #7)", "0007", "NO")),
        ("precinct_president", line("02", "000123", "0101", "President", "", "Cy")),
        ("judicial", line("", "", "210", "Judge - Court of Appeals 1", "", "Di")),
        ("judicial_district", line("", "", "211", "Judge - District Court 2", "", "Ed")),
        ("county", line("02", "", "216", "County Sheriff", "", "Flo")),
    ]
    spark.createDataFrame([(T, feed, n, text) for n, (feed, text) in enumerate(lines)],
                          "fetched_at timestamp, feed string, line_no long, line binary") \
        .write.parquet(str(tmp_path / "sos_lines.parquet"))
    # The city lies in two counties; the question is listed under the one that the row names.
    spark.createDataFrame([("02", "Alder", "00001", "City of Lakeview"), ("03", "Birch", "00001", "City of Lakeview")],
                          "county_id_sos string, county_name string, fips_code string, location_name string") \
        .write.parquet(str(tmp_path / "cities.parquet"))
    spark.createDataFrame([("0007", "LAKEVIEW ISD", "02", "Alder")],
                          "school_dist_num string, location_name string, county_id_sos string, county_name string") \
        .write.parquet(str(tmp_path / "schools.parquet"))
    spark.createDataFrame([("02", "9999", "00001", "", "QUESTION 1", "Other", "Body")],
                          "county_id_sos string, office_id string, mcd_fips string, school_dist_num string, "
                          "question_num string, question_title string, question_body string") \
        .write.parquet(str(tmp_path / "questions.parquet"))
    spark.createDataFrame([("02", "000001", "Alder P-1", "1", "1A", "1", "1", "", "00001", "0007")],
                          "county_id_sos string, precinct_id string, precinct_name string, cong_dist string, "
                          "leg_dist string, cty_com_dist string, jud_dist string, soil_dist string, mcd_fips string, "
                          "school_dist_num string") \
        .write.parquet(str(tmp_path / "precincts.parquet"))
    got = sorted(tuple(r) for r in unmatched_lookups(spark, str(tmp_path)).collect())
    assert got == [
        ("municipal", "cities", "00099", 1),
        ("municipal_question", "questions", "02|3001|00001", 1),
        ("precinct_president", "precincts", "02|000123", 1),
        ("school", "schools", "0001", 1),
        ("school_question", "questions", "4001|0007", 1),
    ]
