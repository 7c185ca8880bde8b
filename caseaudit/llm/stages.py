"""Steps that turn raw documents into training sequences.

Each takes (spark, docs, tables_dir) and acts on every row of ``docs``; all
but the packing return its columns.  NULL and empty texts are documents
without words: they are kept and packed like others.  Repeated rows are kept
or dropped alike, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseaudit.llm import decontaminate, line_dedup, packing, simhash, toxicity
from caseaudit.llm.queries import TOXIC, toxicity_model


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` whose ``doc_id`` is not among ``ids``; rows without a ``doc_id`` stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents scored as toxic go."""
    model = toxicity_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return _without(docs, toxicity.score(docs, model).where(F.col("score") >= TOXIC))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines that resemble an earlier line go; ``n_chars`` follows the text."""
    kept = line_dedup.without_repeated_lines(docs, count=None)
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies the document with the least ``doc_id`` stays.

    Rows without a ``doc_id`` stay too, as do all rows that share the least one.
    """
    groups = simhash.near_duplicates(docs)
    return _without(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item go."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, decontaminate.contained_items(docs, benchmark))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces with their places in training sequences."""
    return packing.pack_documents(docs)
