"""The text operators applied to the tables of a folder, each taking (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseaudit.llm import (
    decontaminate, hard_negatives, host_trust, line_dedup, line_quality, packing, quality_rules, secret_scan,
    simhash, token_shards, toxicity, web_archive, whitening)
from caseaudit.session import scratch_path

# Documents scored at or above this are called toxic.
TOXIC = 0.3
# Documents scored at or above this are called good.
GOOD = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def best_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their places in as few training sequences as possible."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def token_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed matrices of token ids, ready for training."""
    return token_shards.packed_sequences(_table(spark, tables_dir, "documents"))


def held_out(parts: int = 4, part: int = 2) -> Column:
    """One of ``parts`` parts of the documents: its labels judge a classifier and never fit it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.Model:
    """The classifier fitted without the held-out documents."""
    return toxicity.train(documents.where(~held_out()), labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, with whether its label was held out."""
    documents, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    scored = toxicity.score(documents, toxicity_model(documents, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found inside documents, with the share of each that is there."""
    return decontaminate.contained_items(*(_table(spark, tables_dir, t) for t in ("documents", "benchmark")))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    judged = quality_rules.judge(*(_table(spark, tables_dir, t) for t in ("documents", "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of the three general kinds."""
    general = ("assign", "access", "hex")
    found = secret_scan.scan(_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda m: m["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = secret_scan.spans(F.filter("found", lambda m: m["kind"].isin(*general)))
    return found.select("doc_id", *map(count, general), F.sha2(base, 256).alias("base_sha256"),
                        secret_scan.spans(F.col("found")).alias("spans"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host and path, the rule that decides it, and whether it is allowed."""
    return host_trust.judge(_table(spark, tables_dir, "pages"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as web archives and read back through their index."""
    index = web_archive.write_archives(_table(spark, tables_dir, "pages"), scratch_path(spark, "web-archive"))
    return web_archive.read_records(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that an earlier line resembles."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(documents)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score from its lines, with whether its label was held out."""
    documents, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    judged = held_out(5, 0)
    model = line_quality.train(documents.where(~judged), labels.where(~judged))
    return line_quality.score(documents, model).select(
        "doc_id", judged.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def _whole_numbers(scale: int, shift: int = 0) -> Column:
    return F.transform("embedding", lambda c: F.floor(scale * c.cast("double")) + shift)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the first uncorrelated components, each of variance 1."""
    usable = whitening.usable_vectors(_table(spark, tables_dir, "embeddings"))
    return whitening.whiten(usable.select("vec_id", _whole_numbers(64, 1_000_000).alias("embedding")))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; some labels are shifted, so that labels have noise."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    usable = whitening.usable_vectors(_table(spark, tables_dir, "embeddings"))
    return hard_negatives.mine(usable.select(F.col("vec_id").alias("id"), label.alias("label"),
                                             _whole_numbers(256).alias("x")), F.col("id") % 100 == 0)
