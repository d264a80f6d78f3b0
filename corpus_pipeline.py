"""The corpus pipeline: raw documents in, tokenised training text out.

Each stage takes (spark, docs, sf_dir), where sf_dir holds the stored tables,
and works on all rows its predecessor kept. All but the last return the columns
of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlake.llm import benchmark_overlap, byte_bpe, near_duplicates, personal_data, toxicity
from partnerlake.llm.stored import stored
from partnerlake.llm.table_runs import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates: five-word shingles, 80 % in common."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return benchmark_overlap.without_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts generalised."""
    return personal_data.sanitised(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, as packed little-endian unsigned 32-bit integers, and the text decoded from them."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    found = docs.select("doc_id", byte_bpe.encode_and_decode(F.col("text"), ranks).alias("t"))
    return found.select("doc_id", (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"), "t.ids", "t.text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", sanitise),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over documents; what a stage returns is stored and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
