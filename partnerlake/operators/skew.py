"""Joins that stay balanced when a few keys hold a large share of the rows.

Adaptive execution splits a skewed sort-merge join only when both inputs are
plain shuffle reads. Here the per-key side is usually an aggregate already
partitioned by the key, which Spark joins without a new shuffle, so that split
never applies. Instead, the keys of the large side that have more rows than an
even share of a shuffle partition get buckets, as many as their rows fill such
shares. Their rows are spread over these buckets by a hash of all columns, which
a repeated task computes again alike, and the per-key side's rows of those keys
are copied into every bucket. All other rows join in bucket 0.

Fewer keys than shuffle partitions can exceed an even share, so the hot keys are
joined by broadcast, whatever the size of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets for each even share of rows: several small ones fill the partitions more evenly than one.
BUCKETS_A_SHARE = 8


def hot_keys(df: DataFrame, key: str) -> DataFrame:
    """The non-NULL values of key with more than an even share of the rows, and their number of _buckets.

    The share is taken from the most frequent keys, one for each shuffle
    partition: no other key can exceed it, and the buckets' number is
    bounded by the number of partitions.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    most = counts.orderBy(F.desc("_n"), key).limit(partitions)
    share = F.sum("_n").over(Window.partitionBy()) / partitions
    marked = most.withColumn("_shares", F.col("_n") / share).filter("_shares > 1")
    return marked.select(key, F.ceil(F.col("_shares") * BUCKETS_A_SHARE).cast("int").alias("_buckets"))


def _salt(df: DataFrame, key: str, partitions: int) -> Column:
    """Bucket of each row: NULL keys match nothing, so they are spread as well."""
    buckets = F.when(F.col(key).isNull(), partitions).otherwise(F.coalesce("_buckets", F.lit(1)))
    return F.pmod(F.xxhash64(*df.columns), buckets).cast("int")


def _salted(df: DataFrame, hot: DataFrame, key: str) -> DataFrame:
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.join(hot, key, "left").withColumn("_salt", _salt(df, key, partitions)).drop("_buckets")


def _copied(df: DataFrame, hot: DataFrame, key: str) -> DataFrame:
    """df with a copy of each row for every bucket of its key."""
    last = F.coalesce("_buckets", F.lit(1)) - 1
    return df.join(hot, key, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), last)))


def salted_join(large: DataFrame, per_key: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """large JOIN per_key USING (key), with large's hot keys spread over buckets.

    how is one that keeps large on the left: inner, left, left_semi or left_anti.
    per_key should hold few rows per key: those of hot keys are copied into
    every bucket.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    hot = F.broadcast(hot_keys(large, key))
    copied = _copied(per_key, hot, key).drop("_buckets")
    return _salted(large, hot, key).join(copied, [key, "_salt"], how).drop("_salt")


def left_join_copies(per_key: DataFrame, large: DataFrame, key: str) -> DataFrame:
    """per_key LEFT JOIN large USING (key), with large's hot keys spread over buckets."""
    hot = F.broadcast(hot_keys(large, key))
    salted = _salted(large, hot, key).withColumn("_found", F.lit(True))
    joined = _copied(per_key, hot, key).join(salted, [key, "_salt"], "left")
    # a hot key has rows in large, so buckets without any add nothing
    return joined.filter(F.col("_buckets").isNull() | F.col("_found").isNotNull()).drop("_salt", "_buckets", "_found")
