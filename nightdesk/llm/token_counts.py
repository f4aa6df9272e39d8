"""Token counts through a cache keyed by the digests of content and tokenizer.

Counts are looked up by digest; only texts that the cache lacks are encoded, each different one once, and
appended to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightdesk.llm.packing import default_tokenizer
from nightdesk.llm.tables import read_table
from nightdesk.llm.token_ids import token_ids
from nightdesk.session import shared_dir

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens bigint"


def tokenizer_version(path: str) -> str:
    """The digest of a tokenizer file, which changes with any change of its vocabulary or rules."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def _content(text: str) -> Column:
    """A text as it is counted, null as empty."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def read_cache(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """``(content, n_tokens)`` stored for a tokenizer version; none if the cache doesn't exist yet.

    A content that two concurrent runs have both stored comes once.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(cache)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], CACHE_SCHEMA).select("content", "n_tokens")
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    return known.groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))


def add_missing(docs: DataFrame, cache: str, tokenizer: str, text_col: str = "text") -> None:
    """Encode the texts of ``docs`` that ``cache`` lacks, each different one once, and append their counts."""
    spark, version = docs.sparkSession, tokenizer_version(tokenizer)
    texts = docs.select(_content(text_col).alias("_text")).select(_digest(F.col("_text")).alias("content"), "_text")
    # Different texts first: copies are dropped before the shuffle, and the look-up reuses its partitioning.
    missing = texts.groupBy("content").agg(F.first("_text").alias("_text")).join(
        read_cache(spark, cache, version).select("content"), "content", "left_anti")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(tokenizer)
        for batch in batches:
            n = [len(ids) // 4 for ids in encode(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([version] * len(n)), pa.array(n, pa.int64())],
                ["content", "tokenizer", "n_tokens"])

    missing.mapInArrow(count, CACHE_SCHEMA).write.mode("append").parquet(cache)


def count_tokens(docs: DataFrame, cache: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_bytes, n_tokens)`` for every row of ``docs``; ``cache`` is a folder that all machines share.

    A null text counts as empty.  Repeated rows each get their count, an empty table gives none, and further
    columns are ignored.
    """
    add_missing(docs, cache, tokenizer, text_col)
    known = read_cache(docs.sparkSession, cache, tokenizer_version(tokenizer))
    rows = docs.select(F.col(id_col), _content(text_col).alias("_text")).select(
        id_col, F.octet_length("_text").cast("long").alias("n_bytes"), _digest(F.col("_text")).alias("content"))
    return rows.join(known, "content").select(id_col, "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, data_dir: str, cache: str | None = None, tokenizer: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    counted = count_tokens(read_table(spark, data_dir, "documents"), cache or shared_dir(spark, "token-counts"),
                           tokenizer or default_tokenizer())
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
