"""Sinks: print tables, text reports, JSON feeds and CSV feeds.

Print products and listings are single ordered files by nature (a page of
one state's counties, one report), so they are written from one partition,
sorted within it.  Larger outputs are written per report or per version in
parallel.  Every sink writes to a new folder and refuses an existing one, so
nothing a caller points at is ever replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Text kept exactly: outer blanks stay, and a quote within quotes is doubled.
PLAIN_CSV = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a table under ``path`` and return it read back.

    This cuts the lineage: later writers and readers start from the stored
    rows instead of recomputing them.  ``path`` should be in the cluster's
    shared folder.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_print_table(table: DataFrame, path: str, sep: str = ";") -> None:
    """A numbered table as ``sep``-separated text with a header, in ``row_no`` order."""
    cols = [c for c in table.columns if c != "row_no"]
    (
        table.repartition(1)
        .sortWithinPartitions("row_no")
        .select(*cols)
        .write.mode("errorifexists")
        .option("header", "true")
        .options(sep=sep, emptyValue="", **PLAIN_CSV)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, sep: str = ",", gzip: bool = False) -> None:
    """A web feed as CSV with a header, optionally gzipped."""
    writer = df.write.mode("errorifexists").options(header="true", sep=sep, **PLAIN_CSV)
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.csv(path)


def write_json(df: DataFrame, path: str, gzip: bool = False) -> None:
    """NDJSON with null fields written out."""
    writer = df.write.mode("errorifexists").option("ignoreNullFields", "false")
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.json(path)


def write_text_report(lines: DataFrame, path: str, sections: list[str] | None = None) -> None:
    """One text file of ``(section, line_no, line)`` rows: each section's title, then its lines.

    ``sections`` fixes the order of sections; unknown ones follow alphabetically.
    """
    order = F.lit(len(sections or []))
    for i, s in enumerate(sections or []):
        order = F.when(F.col("section") == s, F.lit(i)).otherwise(order)
    titles = lines.select("section").distinct().select(
        "section", F.lit(0).alias("line_no"), F.col("section").alias("line")
    )
    (
        lines.select("section", "line_no", "line")
        .unionByName(titles)
        .withColumn("_order", order)
        .repartition(1)
        .sortWithinPartitions("_order", "section", "line_no")
        .select("line")
        .write.mode("errorifexists")
        .text(path)
    )


def write_reports(lines: DataFrame, path: str) -> None:
    """Many listings at once: one text file per ``report``, lines in ``line_no`` order.

    Reports are written in parallel; each one stays whole in one task.
    """
    (
        lines.select("report", "line_no", "line")
        .repartition("report")
        .sortWithinPartitions("report", "line_no")
        .select("report", "line")
        .write.mode("errorifexists")
        .partitionBy("report")
        .text(path)
    )
