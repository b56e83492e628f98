"""Jobs over the tables of a folder, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalscope.llm import (
    contamination, divergence, grades, importance, language_model, mixing, near_duplicates, neighbours, quality_rules,
    repeated_passages, secrets, token_counts)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality_rules.judge(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lines", "n_stop_words")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document loses because they repeat elsewhere, and a digest of the rest."""
    kept = repeated_passages.without_repeats(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mixing.mixed_sizes(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document.

    A source is an owner and each language of it a repository.
    """
    found = secrets.secret_report(_table(spark, tables_dir, "documents"), F.col("source"), F.concat_ws("/", "source", "lang"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random", "n_copied")


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a language model of the corpus."""
    return language_model.scored(_table(spark, tables_dir, "documents"))


def find_contaminated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, with the item."""
    return contamination.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def count_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document; the tokenizer's folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts.token_counts(_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))


def grade_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.expr(
        "case when toxic = 1 then 0 when quality = 0 then 1 when quality = 1 then 2 end").alias("grade"))
    return grades.graded(docs, grades.fit(docs, labels))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document and whether it is the one to keep."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def find_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows for every twentieth vector."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark, and the drawn quarter."""
    return importance.resampled(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence between the sources of each language, and the words that set them apart."""
    return divergence.divergences(_table(spark, tables_dir, "documents"))
