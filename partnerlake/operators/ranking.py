"""Ranking helpers that never gather a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerlake.session import materialize


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first k rows in the given total order, numbered 1..k.

    `orderBy(...).limit(k)` plans as a per-partition top-k followed by a merge,
    so only k rows per partition move; the numbering window then sees k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def sequence_within(
    df: DataFrame, group_col: str, order: Sequence[Column], out_col: str, checkpoint: bool = True
) -> DataFrame:
    """Row number within each group in a total order, computed without a per-group task.

    The rows are range-partitioned and sorted globally (group first), then each
    row's position inside its sorted partition plus the number of rows of the
    same group in earlier partitions gives its number. The small table of
    per-(partition, group) counts is the only thing combined across partitions.
    The sorted data is checkpointed to the shared checkpoint folder so that the
    positions are stable when the plan is evaluated twice.
    """
    ordered = df.orderBy(F.col(group_col), *order)
    if checkpoint:
        ordered = materialize(ordered, "ranking")
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id())
    stats = tagged.groupBy("_part", group_col).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stats = stats.withColumn("_offset", F.sum("_n").over(w) - F.col("_n"))
    out = tagged.join(stats, ["_part", group_col])
    out = out.withColumn(out_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("int"))
    return out.drop("_part", "_pos", "_first", "_n", "_offset")
