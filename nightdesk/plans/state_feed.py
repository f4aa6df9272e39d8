"""Jobs over the state feed: decoding, gates, headings, labels and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightdesk.functions import headings as hd
from nightdesk.operators.enrich import keyed_schools, school_row_key
from nightdesk.operators.snapshots import keyed_changes
from nightdesk.session import shared_dir
from nightdesk.sources import state_feed as sf
from nightdesk.sources.sinks import materialize
from nightdesk.sources.tables import read_table, sos_lines

PARSED_COLUMNS = [f.name for f in sf.PARSED_SCHEMA.fields]


def parsed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every well-formed state-feed line of every round."""
    return sf.decode_state_feed(sos_lines(spark, data_dir)).rows


def read_state_feed(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Decode raw lines into the 16-field schema; malformed lines go to a quarantine table."""
    decoded = sf.decode_state_feed(sos_lines(spark, data_dir))
    target = quarantine_path or shared_dir(spark, "quarantine", "state_feed")
    decoded.quarantine.write.mode("errorifexists").parquet(target)
    return decoded.rows.select(*PARSED_COLUMNS)


def feed_completeness(spark: SparkSession, data_dir: str, expected: list[str] | None = None) -> DataFrame:
    """Per fetch round: short or missing expected feeds, and whether the round is complete."""
    return sf.feed_completeness(sos_lines(spark, data_dir), expected)


def office_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Office group of every distinct seat name of the state feed."""
    seats = parsed_rows(spark, data_dir).where(F.col("seatname").isNotNull()).select("seatname").distinct()
    return seats.select("seatname", hd.office_class("seatname").alias("officeclass"))


def legislative_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headings of statewide, congressional and legislative races."""
    rows = parsed_rows(spark, data_dir).where(
        F.col("feed").isin("statewide", "ushouse", "legislative") & F.col("seatname").isNotNull()
    )
    seats = rows.select("feed", "seatname").distinct()
    return seats.select(
        "feed", "seatname", hd.legislative_heading("seatname", F.col("feed") == "statewide").alias("heading")
    )


def _county_names(counties: DataFrame) -> DataFrame:
    return counties.where(F.col("county_id_sos").isNotNull()).groupBy("county_id_sos").agg(
        F.min("county_name").alias("county_name")
    )


def county_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heading (``<NAME> COUNTY``) and subhead of every county race."""
    pairs = parsed_rows(spark, data_dir).where(F.col("feed") == "county").select("county_id_sos", "seatname").distinct()
    names = _county_names(read_table(spark, data_dir, "counties"))
    return pairs.join(names, "county_id_sos", "left").select(
        "county_id_sos",
        "seatname",
        hd.county_heading("county_name").alias("heading"),
        hd.county_subhead("seatname").alias("subhead"),
    )


def city_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heading, subhead and open-seat line of every municipal race."""
    pairs = parsed_rows(spark, data_dir).where(F.col("feed") == "municipal").select("district", "seatname").distinct()
    cities = read_table(spark, data_dir, "cities")
    places = cities.groupBy(F.col("fips_code").alias("district")).agg(
        F.min_by("location_name", F.struct("county_id_sos", "location_name")).alias("location_name")
    )
    return pairs.join(places, "district", "left").select(
        "district",
        "seatname",
        F.upper(hd.place_name("location_name")).alias("heading"),
        hd.city_subhead("seatname").alias("subhead"),
        hd.open_seats("seatname").alias("open_seats"),
    )


def school_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heading, subhead and open-seat line of every school board race."""
    pairs = parsed_rows(spark, data_dir).where(F.col("feed") == "school").select("district", "seatname").distinct()
    names = keyed_schools(read_table(spark, data_dir, "schools")).groupBy("_school_key").agg(
        F.min("location_name").alias("location_name")
    )
    return pairs.withColumn("_school_key", school_row_key()).join(names, "_school_key", "left").select(
        "district",
        "seatname",
        F.upper("location_name").alias("heading"),
        hd.school_subhead("seatname").alias("subhead"),
        hd.open_seats("seatname").alias("open_seats"),
    )


def court_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Court heading and seat subhead of every judicial race."""
    seats = parsed_rows(spark, data_dir).where(
        F.col("feed").isin("judicial", "judicial_district") & F.col("seatname").isNotNull()
    ).select("seatname").distinct()
    parts = hd.court_parts("seatname")
    return seats.select(
        "seatname", parts["heading"].alias("heading"), parts["subhead"].alias("subhead"),
        parts["seat_num"].alias("seat_num"),
    )


QUESTION_KEY = ["county_id_sos", "office_id", "mcd_fips", "school_dist_num"]


def question_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed text of every ballot question, escapes restored."""
    questions = read_table(spark, data_dir, "questions").dropDuplicates(QUESTION_KEY)
    return questions.select(
        *QUESTION_KEY, hd.question_text("question_num", "question_body").alias("question_text")
    )


def candidate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed label of every distinct (name, incumbent, party) of the state feed."""
    triples = parsed_rows(spark, data_dir).where(F.col("full_name").isNotNull()).select(
        "full_name", "incumbent", "party"
    ).distinct()
    return triples.withColumn("label", hd.candidate_label("full_name", "incumbent", "party"))


MEASURE_KEY = ["feed", "office_id", "county_id_sos", "precinct_id", "district", "cand_order"]


def measure_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result keys whose counts changed between consecutive fetch rounds (or that came or went).

    Rows are hash-partitioned by key once; the per-round maximum and the
    per-key history window both reuse that partitioning.  Rounds are the
    distinct ``fetched_at`` values of the table.
    """
    lines = sos_lines(spark, data_dir)
    # A re-delivered line repeats its values, so the per-round maximum needs no de-duplication first.
    rows = sf.decode_state_feed(lines, dedupe=False).rows.repartition(*MEASURE_KEY)
    per_round = rows.groupBy("fetched_at", *MEASURE_KEY).agg(
        F.max("votecount").alias("votecount"), F.max("precinctsreporting").alias("precinctsreporting")
    )
    changes = keyed_changes(per_round, "fetched_at", MEASURE_KEY, ["votecount", "precinctsreporting"],
                            versions=lines.select("fetched_at"))
    return changes.select(
        "fetched_at", *MEASURE_KEY, "change",
        "old_votecount", "new_votecount", "old_precinctsreporting", "new_precinctsreporting",
    )


LOOKUP_KEYS = {
    "cities": ["county_id_sos", "fips_code"],
    "schools": ["school_dist_num"],
    "questions": ["county_id_sos", "office_id", "school_dist_num"],
    "precincts": ["county_id_sos", "precinct_id"],
}


def lookup_records(lookup: DataFrame, table: str, min_chars: int = sf.MIN_FEED_CHARS) -> DataFrame:
    """A lookup as keyed JSON records; a lookup whose text is ``min_chars`` or shorter yields nothing.

    The size gate is computed as an aggregate and joined back, so nothing
    is collected to decide it.
    """
    rows = lookup.distinct()
    record = F.to_json(F.struct(*[F.col(c) for c in lookup.columns]), {"ignoreNullFields": "false"})
    out = rows.select(
        F.lit(table).alias("table"),
        hd.composite_key(*LOOKUP_KEYS[table]).alias("lookup"),
        record.alias("record"),
        (F.length(F.concat_ws(";", *[F.coalesce(F.col(c), F.lit("")) for c in lookup.columns])) + 1).alias("_chars"),
    )
    size = out.groupBy("table").agg(F.sum("_chars").alias("_size")).where(F.col("_size") > min_chars)
    return out.join(F.broadcast(size.select("table")), "table", "left_semi").drop("_chars")


def supporting_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four state-feed lookups as keyed JSON records, in one frame."""
    frames = [lookup_records(read_table(spark, data_dir, t), t) for t in LOOKUP_KEYS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_supporting_tables(records: DataFrame, path: str) -> None:
    """One NDJSON file per lookup, under ``<path>/table=<name>``: objects of ``lookup``, the key, and ``record``."""
    key = F.to_json(F.struct("lookup"))
    line = F.concat(F.left(key, F.length(key) - 1), F.lit(',"record":'), "record", F.lit("}"))
    records.select("table", line.alias("line")).repartition("table").write.mode("errorifexists").partitionBy("table").text(path)


def supporting_tables_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Export the lookups for the live jobs and return the exported records."""
    records = materialize(supporting_tables(spark, data_dir), shared_dir(spark, "lookup_records"))
    write_supporting_tables(records, out or shared_dir(spark, "supporting_tables"))
    return records
