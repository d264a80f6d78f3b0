"""Left join of rows with one value per key, balanced when few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# This many of the most frequent keys are joined by broadcast, so every other
# key holds less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 1000


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: list[str], count: str, spread: str) -> DataFrame:
    """rows LEFT JOIN per_key USING (keys), with the columns of both but count.

    per_key has one row per key; its column count says how many rows have the
    key. The HOT_KEYS most frequent keys are broadcast, whatever the size of
    the input. Their rows, and rows with a NULL key, are then dealt out by the
    column spread instead of the key, so rows of one key should differ in it.
    """
    values = [c for c in per_key.columns if c not in keys and c != count]
    hot = per_key.orderBy(F.desc(count), *keys).limit(HOT_KEYS)
    hot = hot.select(*keys, F.struct(F.lit(1), *values).alias("_hot"))
    no_key = F.lit(False)
    for key in keys:
        no_key = no_key | F.col(key).isNull()
    marked = rows.join(F.broadcast(hot), keys, "left").withColumn(
        "_part", F.when(F.col("_hot").isNotNull() | no_key, F.abs(F.hash(spread)) % 1_000_000 + 1).otherwise(0)
    )
    # exploded, because the optimiser would turn a plain constant into a filter and shuffle by the keys alone
    part = F.explode(F.array(F.lit(0))).alias("_part")
    rest = per_key.select(*keys, part, *[F.col(v).alias(f"_rest_{v}") for v in values])
    joined = marked.join(rest, [*keys, "_part"], "left")
    return joined.select(
        *rows.columns,
        *[F.when(F.col("_hot").isNotNull(), F.col(f"_hot.{v}")).otherwise(F.col(f"_rest_{v}")).alias(v) for v in values],
    )
