"""Readers for downloaded files: wire JSON arrays, NDJSON, and headerless lookup files.

Every reader declares its schema; nothing is inferred, so identifiers keep
their leading zeros and a malformed file cannot change column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WIRE_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_at", T.TimestampType()),
        *[T.StructField(c, T.StringType()) for c in (
            "id", "raceid", "officename", "seatname", "statepostal", "statename", "level", "fipscode",
            "reportingunitid", "reportingunitname", "first", "last", "party", "polid")],
        T.StructField("incumbent", T.BooleanType()),
        T.StructField("uncontested", T.BooleanType()),
        T.StructField("votecount", T.LongType()),
        T.StructField("votepct", T.DoubleType()),
        T.StructField("winner", T.BooleanType()),
        T.StructField("electwon", T.LongType()),
        T.StructField("precinctsreporting", T.LongType()),
        T.StructField("precinctstotal", T.LongType()),
        T.StructField("precinctsreportingpct", T.DoubleType()),
        T.StructField("lastupdated", T.TimestampType()),
    ]
)

# Column layouts of the headerless, ';'-separated, Latin-1 lookup files.
LOOKUP_LAYOUTS = {
    "cities": ["county_id_sos", "county_name", "fips_code", "location_name"],
    "schools": ["school_dist_num", "location_name", "county_id_sos", "county_name"],
    "questions": ["county_id_sos", "office_id", "mcd_fips", "school_dist_num", "question_num", "question_title",
                  "question_body"],
    "precincts": ["county_id_sos", "precinct_id", "precinct_name", "cong_dist", "leg_dist", "cty_com_dist",
                  "jud_dist", "soil_dist", "mcd_fips", "school_dist_num"],
}


def read_wire_json(spark: SparkSession, path: str, schema: T.StructType = WIRE_SCHEMA) -> DataFrame:
    """Wire results delivered as JSON arrays of flat objects (one array per file, files read in parallel)."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def read_ndjson(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One JSON object per line, with a declared schema."""
    return spark.read.schema(schema).json(path)


def read_lookup_file(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A headerless ``;``-separated Latin-1 lookup file as all-text columns (``"`` is ordinary text)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in LOOKUP_LAYOUTS[table]])
    return (
        spark.read.schema(schema)
        .option("sep", ";")
        .option("encoding", "ISO-8859-1")
        .option("quote", "")
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def state_reference(states: DataFrame) -> DataFrame:
    """The state reference with the wire's names: ``abbreviation`` as ``statepostal``, ``name`` as ``state``."""
    return states.withColumnsRenamed({"abbreviation": "statepostal", "name": "state"})
