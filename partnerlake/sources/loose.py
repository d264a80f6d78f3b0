"""Bronze as a folder of loose snapshot files (`<category>_<YYYYMMDD_HHMMSS>.csv`).

This reads a Bronze layer kept as plain files, one per snapshot, without
landing it again. The file listing comes from the binaryFile source without
content; lines come from the text source split only at line feeds, so the
bytes (a trailing carriage return included) stay as written and large files
are read in parallel splits. Line numbers are rebuilt per file: rows keep
their order inside a split, and each split's offset is the number of lines
in the file's earlier splits, computed from one small row per split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partnerlake.functions.naming import base_name, parent_dir
from partnerlake.session import qualified_path


def _decoded_metadata_path() -> Column:
    # _metadata.file_path is percent-encoded; a literal '+' must survive decoding
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def loose_snapshot_files(spark: SparkSession, folder: str, subfolders: bool = False) -> DataFrame:
    """Listing of the files directly in folder (or also below it): file_id, name, modified_at, length, source_path.

    file_id is a hash of the full path. The binaryFile source skips zero-byte files.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", subfolders).load(folder)
    listing = listing.select("path", "modificationTime", "length")
    if not subfolders:
        listing = listing.filter(parent_dir(F.col("path")) == F.lit(qualified_path(spark, folder)))
    return listing.select(
        F.xxhash64("path").alias("file_id"),
        base_name(F.col("path")).alias("name"),
        F.col("modificationTime").alias("modified_at"),
        "length",
        F.col("path").alias("source_path"),
    )


def numbered_lines(
    spark: SparkSession, paths: Sequence[str], root: str | None = None, subfolders: bool = False
) -> DataFrame:
    """(file_id, line_no, line) of text files, split at line feeds only, numbered from 1.

    root leaves out files that aren't directly in that folder; subfolders takes those below the paths as well.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", subfolders).text(list(paths))
    rows = raw.select(
        F.col("value").cast("binary").alias("line"),
        _decoded_metadata_path().alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    if root is not None:
        rows = rows.filter(parent_dir(F.col("_path")) == F.lit(root))
    splits = rows.groupBy("_path", "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = rows.join(splits, ["_path", "_block"])
    return out.select(
        F.xxhash64("_path").alias("file_id"),
        (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).alias("line_no"),
        "line",
    )


def loose_snapshot_lines(spark: SparkSession, folder: str, subfolders: bool = False) -> DataFrame:
    """Lines of every file directly in folder, or also below it."""
    return numbered_lines(spark, [folder], None if subfolders else qualified_path(spark, folder), subfolders)
