"""Lookup enrichment of state-feed rows: places, school districts, questions, precincts.

Lookups grow with the data (one row per place, district, question or
precinct), so joins against them are left to the planner, which broadcasts
them only when their measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightdesk.functions.headings import place_name

# The special school district whose seats are marked ``(SSD #1)``.  Its number
# is shared with an ordinary district, so it is matched by name instead.
SPECIAL_DISTRICT_MARK = "(SSD #1)"
SPECIAL_DISTRICT_NAME = "NORTHBANK"


def school_row_key(seatname: str = "seatname", district: str = "district",
                   mark: str = SPECIAL_DISTRICT_MARK) -> Column:
    """Join key of a result row: the special district for marked seats, else the district number."""
    return F.when(F.col(seatname).contains(mark), F.lit("special")).otherwise(
        F.concat(F.lit("num:"), F.col(district))
    )


def school_lookup_key(name: str = SPECIAL_DISTRICT_NAME) -> Column:
    """Join key of a school lookup row, matching :func:`school_row_key`."""
    return F.when(F.col("location_name") == name, F.lit("special")).otherwise(
        F.concat(F.lit("num:"), F.col("school_dist_num"))
    )


def keyed_schools(schools: DataFrame) -> DataFrame:
    return schools.select(
        school_lookup_key().alias("_school_key"), "location_name", "county_id_sos", "county_name"
    ).distinct()


def keyed_cities(cities: DataFrame) -> DataFrame:
    return cities.select(
        F.col("fips_code").alias("_city_key"), "location_name", "county_id_sos", "county_name"
    ).distinct()


def place_choices(lookup: DataFrame, key: str) -> DataFrame:
    """Per key, the ``(county_id_sos, location_name)`` pairs sorted by county.

    A place is listed under a few counties at most, so each array is small;
    joining it makes enrichment one row in, one row out.
    """
    return lookup.groupBy(key).agg(
        F.array_sort(F.collect_set(F.struct("county_id_sos", "location_name"))).alias("_places")
    )


def choose_place(rows: DataFrame, choices: DataFrame, row_key: Column, key: str) -> DataFrame:
    """Attach ``location_name`` and ``county_id_sos`` from the best lookup match.

    The row's own county wins, else the smallest county id; unmatched rows
    keep their county and get a null place.
    """
    joined = rows.withColumn(key, row_key).join(choices, key, "left")
    own = F.filter(F.col("_places"), lambda p: p["county_id_sos"].eqNullSafe(F.col("county_id_sos")))
    pick = F.coalesce(F.get(own, 0), F.get(F.col("_places"), 0))
    return joined.withColumns(
        {
            "location_name": pick["location_name"],
            "county_id_sos": F.coalesce(pick["county_id_sos"], F.col("county_id_sos")),
        }
    ).drop(key, "_places")


def regional_city_matches(rows: DataFrame, cities: DataFrame, region: DataFrame) -> DataFrame:
    """Every city lookup match (``fips_code = district``) inside the region, names without ``City of ``."""
    matches = keyed_cities(cities).join(F.broadcast(region), "county_id_sos", "left_semi")
    return rows.drop("county_id_sos").join(
        matches, rows["district"] == matches["_city_key"], "inner"
    ).drop("_city_key").withColumn("location_name", place_name("location_name"))


def regional_school_matches(rows: DataFrame, schools: DataFrame, region: DataFrame) -> DataFrame:
    """Every school lookup match by the special-district rule, inside the region."""
    matches = keyed_schools(schools).join(F.broadcast(region), "county_id_sos", "left_semi")
    keyed = rows.drop("county_id_sos").withColumn("_school_key", school_row_key())
    return keyed.join(matches, "_school_key", "inner").drop("_school_key")
