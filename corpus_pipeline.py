"""Prepare a training corpus: known language, no repeated lines, no near-duplicates, no benchmark text, packed.

Each stage takes the documents that the one before kept and returns those it keeps; the last returns the pieces
of packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightdesk.llm import compression_language, fuzzy_lines, packing, phrase_index, simhash_groups
from nightdesk.llm.tables import read_table, stored


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return compression_language.with_known_language(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with one of all similar lines."""
    return fuzzy_lines.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash_groups.one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return phrase_index.without_passages_of(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of ``documents`` after all stages, each of which is stored and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
