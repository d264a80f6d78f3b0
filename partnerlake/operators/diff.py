"""Change sets between two versions of a table, keyed by company id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlake.schemas import COMPANY_FIELDS


def keyed_multiset_diff(
    old: DataFrame, new: DataFrame, cols: Sequence[str], key: str = "cnpj", keep_null_key: bool = False
) -> DataFrame:
    """Keys whose multiset of rows differs between old and new.

    Each side is reduced to (full row, multiplicity) first, so each distinct row
    is compared once; an outer join on all columns (NULLs equal) lines up the
    two multiplicities, and a key is unchanged only if every row of it has the
    same multiplicity on both sides. change is `added`, `removed` or `changed`.
    """
    cols = list(cols)

    def counted(df: DataFrame, tag: str) -> DataFrame:
        kept = df if keep_null_key else df.filter(F.col(key).isNotNull())
        return kept.groupBy(*cols).agg(F.count(F.lit(1)).alias(tag))

    o = counted(old, "_o")
    n = counted(new, "_n")
    rows = o.join(n, [o[c].eqNullSafe(n[c]) for c in cols], "full").select(
        F.coalesce(o[key], n[key]).alias(key),
        F.coalesce(o["_o"], F.lit(0)).alias("_o"),
        F.coalesce(n["_n"], F.lit(0)).alias("_n"),
    )
    per_key = rows.groupBy(key).agg(
        F.sum("_o").cast("bigint").alias("old_rows"),
        F.sum("_n").cast("bigint").alias("new_rows"),
        F.count_if(F.col("_o") != F.col("_n")).alias("_diff"),
    )
    change = (
        F.when(F.col("old_rows") == 0, F.lit("added"))
        .when(F.col("new_rows") == 0, F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return per_key.filter(F.col("_diff") > 0).select(key, change.alias("change"), "old_rows", "new_rows")


def snapshot_diff_companies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Non-NULL company ids added, removed or changed between two parsed company snapshots."""
    return keyed_multiset_diff(old, new, [n for n, _ in COMPANY_FIELDS])


def gold_change_log(old_gold: DataFrame, new_gold: DataFrame) -> DataFrame:
    """Company ids (the NULL group included) whose Gold rows differ between two Gold results."""
    cols = ["cnpj", "qtde_socios", "flag_socio_estrangeiro", "doc_alvo"]
    return keyed_multiset_diff(old_gold, new_gold, cols, keep_null_key=True)
