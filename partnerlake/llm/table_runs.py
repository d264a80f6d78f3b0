"""Each operator over a folder of stored tables (<dir>/<name>.parquet)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from partnerlake.llm import (
    benchmark_overlap,
    bit_plane_clusters,
    byte_bpe,
    html_text,
    license_texts,
    line_quality,
    line_references,
    near_duplicates,
    personal_data,
    token_files,
    toxicity,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded text."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.round_trip_digests(_table(spark, tables_dir, "documents"), ranks)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    return html_text.main_text(_table(spark, tables_dir, "pages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line measures of all documents, and which pass the quality rules."""
    return line_quality.quality_report(_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents, by a model trained on the labels not held out."""
    return toxicity.toxicity_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def packed_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as packed token ids, as read back from the files."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        return token_files.token_file_report(_table(spark, tables_dir, "documents"), f.read())


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licenses found in all documents."""
    return license_texts.find_licenses(_table(spark, tables_dir, "documents"), license_texts.known_licenses(spark))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in all documents."""
    return benchmark_overlap.contamination_report(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents, by 85 % of their three-word shingles."""
    like = near_duplicates.Similarity(words=3, percent=85)
    return near_duplicates.near_duplicate_classes(_table(spark, tables_dir, "documents"), like)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents, and the terms that disclose it."""
    return personal_data.personal_data_report(_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of all embeddings of 64 components around 16 centroids."""
    return bit_plane_clusters.cluster_vectors(_table(spark, tables_dir, "embeddings"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without lines that an earlier document holds."""
    return line_references.repeated_line_report(_table(spark, tables_dir, "documents"))
