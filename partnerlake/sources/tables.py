"""Layer tables: whole-table replacement, reads by path, and SQL publishing.

Layers are stored as Parquet by default; the format is a parameter so a table
format with transactional overwrite (such as Delta Lake, when its package is on
the classpath) can be used instead. A plain Parquet overwrite is not atomic:
readers that race a rewrite can fail, so jobs resolve all inputs before writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FORMAT = "parquet"


def layer_overwrite(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Replace the whole table at path with df (unpartitioned; no append or merge)."""
    df.write.format(fmt).mode("overwrite").save(path)


def layer_scan(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """The current content of the table at path."""
    return spark.read.format(fmt).load(path)


def parquet_glob_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All columns of every `*.parquet` file directly under a plain Parquet folder."""
    return spark.read.option("pathGlobFilter", "*.parquet").parquet(folder)


def publish_table(
    spark: SparkSession, layer_path: str, name: str, serving_path: str, fmt: str = DEFAULT_FORMAT
) -> DataFrame:
    """Create or replace catalog table `name` as a copy of the layer, in its own storage.

    The copy is read through layer_scan, so it holds exactly the current layer
    and no files of earlier writes. Returns the published table.
    """
    if serving_path.rstrip("/") == layer_path.rstrip("/"):
        raise ValueError("the serving table needs its own storage, apart from the layer")
    layer_scan(spark, layer_path, fmt).write.format(fmt).mode("overwrite").option("path", serving_path).saveAsTable(
        name
    )
    spark.catalog.refreshTable(name)
    return spark.table(name)


def publish_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a table in an outside database over JDBC."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties or {})
