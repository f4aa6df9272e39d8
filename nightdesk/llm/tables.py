"""What the corpus operators share: reading documents, storing intermediates, keys of whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightdesk.session import shared_dir
from nightdesk.sources.sinks import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back, which cuts its lineage."""
    return materialize(df, shared_dir(df.sparkSession, name))


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 128-bit digest of a document's id and text.

    Decisions about a document depend on nothing else, so rows with equal keys share them; the key is
    never null, which lets joins carry decisions to rows whose id or text is null.
    """
    return F.md5(F.to_json(F.struct(F.col(doc_id).alias("i"), F.md5(F.col(text)).alias("t"))))
