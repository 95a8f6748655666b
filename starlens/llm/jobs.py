"""One function for each named corpus job: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starlens.llm import (decontamination, embeddings, extraction, lexical_search, licenses, mixing, packing, quality,
                          secret_scan, simhash, toxicity)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest and all spans."""
    return secret_scan.secret_report(_table(spark, tables_dir, "documents"))


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.simhash_components(_table(spark, tables_dir, "documents"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the target mix takes of every document."""
    return mixing.mix_report(_table(spark, tables_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark contamination of every document."""
    return decontamination.contamination_report(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    return embeddings.embedding_components(_table(spark, tables_dir, "embeddings"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality.quality_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each toxicity category for every document."""
    return toxicity.toxicity_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"))


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extraction.extract_main_text(_table(spark, tables_dir, "pages"))


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best documents for the words of each benchmark item."""
    return lexical_search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's place in training sequences; the default tokenizer lies in ``$TOKENIZER_DIR``."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.packing_report(_table(spark, tables_dir, "documents"), path)
