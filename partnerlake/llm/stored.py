"""Intermediate tables in the folder that all machines share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from partnerlake.session import new_workspace


def stored(df: DataFrame, label: str) -> DataFrame:
    """df written as Parquet and read again: computed once, safe from lost executors, columns read as needed."""
    path = f"{new_workspace(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
