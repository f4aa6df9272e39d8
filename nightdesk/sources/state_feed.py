"""Decoding of the state feed: headerless ``;``-separated Latin-1 lines.

Each downloaded file is landed as rows ``(fetched_at, feed, line_no, line)``.
Decoding keeps one row per ``(fetched_at, feed, line_no)`` (a file delivered
twice counts once), splits the text into the 16 positional fields and types
the counts.  A line with another number of fields is quarantined instead of
guessed at.  ``"`` is an ordinary character, so no quoting rules apply.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Positional fields of a state-feed line, in file order.
STATE_FEED_FIELDS = [
    "state", "county_id_sos", "precinct_id", "office_id", "seatname", "district", "cand_order",
    "full_name", "suffix", "incumbent", "party", "precinctsreporting", "precinctstotal",
    "votecount", "votepct", "votes_office",
]
COUNT_FIELDS = {"precinctsreporting", "precinctstotal", "votecount", "votes_office"}

# Feeds a complete local round needs (the default gate of the combined summary).
LOCAL_FEEDS = [
    "judicial", "judicial_district", "county", "municipal", "municipal_question", "school",
    "school_question",
]

# A downloaded feed of this many characters or fewer is an error stub, not data.
MIN_FEED_CHARS = 100

def _parsed_fields() -> list[T.StructField]:
    fields = []
    for name in STATE_FEED_FIELDS:
        if name == "votepct":
            fields += [T.StructField("votepct", T.DoubleType()), T.StructField("votepct_100", T.DoubleType())]
        else:
            fields.append(T.StructField(name, T.LongType() if name in COUNT_FIELDS else T.StringType()))
    return fields


# Parsed rows: the line's identity, then the fields in file order; the share appears as 0-1 and as written.
PARSED_SCHEMA = T.StructType(
    [
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("feed", T.StringType()),
        T.StructField("line_no", T.LongType()),
        *_parsed_fields(),
    ]
)


class DecodedFeed(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(fetched_at, feed, line_no)``; a re-delivered file counts once.

    Re-delivered lines are exact copies, so identical rows are removed (a
    hash aggregate over the four columns).
    """
    return lines.select("fetched_at", "feed", "line_no", "line").distinct()


def _text_field(parts: Column, i: int) -> Column:
    value = parts.getItem(i)
    return F.when(value != "", value)


def _count_field(parts: Column, i: int) -> Column:
    value = F.trim(parts.getItem(i))
    return F.when(value.rlike(r"^[+-]?[0-9]+$"), value.try_cast("bigint"))


def decode_state_feed(lines: DataFrame, dedupe: bool = True) -> DecodedFeed:
    """Split raw lines into typed result rows and quarantined malformed lines.

    ``dedupe=False`` skips removing re-delivered lines, for callers whose
    aggregates are unchanged by exact repeats.
    """
    source = distinct_lines(lines) if dedupe else lines
    decoded = source.select(
        "fetched_at",
        "feed",
        "line_no",
        F.decode("line", "ISO-8859-1").alias("text"),
    ).withColumn("parts", F.split("text", ";", -1))
    good = decoded.where(F.size("parts") == len(STATE_FEED_FIELDS))
    parts = F.col("parts")
    fields = []
    for i, name in enumerate(STATE_FEED_FIELDS):
        if name == "votepct":
            pct = F.trim(parts.getItem(i)).try_cast("double")
            fields.append((pct / 100.0).alias("votepct"))
            fields.append(pct.alias("votepct_100"))
        elif name in COUNT_FIELDS:
            fields.append(_count_field(parts, i).alias(name))
        else:
            fields.append(_text_field(parts, i).alias(name))
    rows = good.select("fetched_at", "feed", "line_no", *fields)
    quarantine = decoded.where(F.size("parts") != len(STATE_FEED_FIELDS)).select(
        "fetched_at", "feed", "line_no", F.col("text").alias("raw_text"),
        F.size("parts").alias("n_fields"),
    )
    return DecodedFeed(rows, quarantine)


def read_state_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read downloaded feed files directly: Latin-1, ``;``, no header, no quoting.

    Lines with a wrong field count land in ``_corrupt_record``.
    """
    schema = T.StructType(
        [
            T.StructField(n, T.LongType() if n in COUNT_FIELDS else (T.DoubleType() if n == "votepct" else T.StringType()))
            for n in STATE_FEED_FIELDS
        ]
        + [T.StructField("_corrupt_record", T.StringType())]
    )
    return (
        spark.read.schema(schema)
        .option("sep", ";")
        .option("encoding", "ISO-8859-1")
        .option("quote", "")
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def feed_lengths(lines: DataFrame) -> DataFrame:
    """Characters per ``(fetched_at, feed)``: decoded line lengths plus one line break each.

    Latin-1 is one byte per character, so the byte length is the character count.
    """
    return (
        distinct_lines(lines)
        .groupBy("fetched_at", "feed")
        .agg(F.sum(F.octet_length("line") + 1).alias("chars"))
    )


def feed_completeness(lines: DataFrame, expected: list[str] | None = None,
                      min_chars: int = MIN_FEED_CHARS) -> DataFrame:
    """Per fetch round: the expected feeds that are missing or short, and whether none is.

    One short feed blocks the whole round.  The expected list is a small
    parameter, so it is applied as an array expression per round instead of
    being joined against every round.
    """
    expected = sorted(expected or LOCAL_FEEDS)
    long_feeds = feed_lengths(lines).groupBy("fetched_at").agg(
        F.collect_set(F.when(F.col("chars") > min_chars, F.col("feed"))).alias("long_feeds")
    )
    wanted = F.array(*[F.lit(f) for f in expected])
    short = F.array_sort(F.filter(wanted, lambda f: ~F.array_contains(F.col("long_feeds"), f)))
    return long_feeds.select(
        "fetched_at",
        (F.size(short) == 0).alias("complete"),
        short.alias("short_feeds"),
    )


def latest_complete_round(lines: DataFrame, expected: list[str] | None = None) -> DataFrame:
    """A one-row frame holding the newest ``fetched_at`` whose expected feeds all arrived."""
    return (
        feed_completeness(lines, expected)
        .where("complete")
        .agg(F.max("fetched_at").alias("fetched_at"))
        .where(F.col("fetched_at").isNotNull())
    )


def latest_long_round(lines: DataFrame, feed: str, min_chars: int = MIN_FEED_CHARS) -> DataFrame:
    """A one-row frame: the newest round in which ``feed`` is longer than ``min_chars``."""
    return (
        feed_lengths(lines.where(F.col("feed") == feed))
        .where(F.col("chars") > min_chars)
        .agg(F.max("fetched_at").alias("fetched_at"))
        .where(F.col("fetched_at").isNotNull())
    )


def rows_of_round(rows: DataFrame, round_: DataFrame) -> DataFrame:
    """Restrict parsed rows to the round(s) in a small frame of ``fetched_at`` values."""
    return rows.join(F.broadcast(round_.select("fetched_at")), "fetched_at", "left_semi")
