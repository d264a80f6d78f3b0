"""The inbox of zipped deliveries: listing, matching and routing.

A listing has one row per file: (path, modification_time, length[, content]).
`list_inbox_folder` builds it with the binaryFile source without reading any
content; executors open the archives themselves later. A stored listing with an
inline `content` column is accepted as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlake.functions.naming import base_name, parent_dir, snapshot_name

# Words that route an archive, checked on the lower-cased base name; a name
# holding both is a partner delivery.
PARTNER_WORD = "socio"
COMPANY_WORD = "empresas"
ARCHIVE_SUFFIX = ".zip"


def list_inbox_folder(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """The files directly in inbox_dir, without their content.

    The binaryFile source skips zero-byte files and names starting with `_` or
    `.`; neither can be a usable archive.
    """
    listing = spark.read.format("binaryFile").load(inbox_dir)
    return listing.select("path", F.col("modificationTime").alias("modification_time"), "length")


def _normalized_dir(inbox_dir: str) -> str:
    return inbox_dir.rstrip("/")


def archive_category(path: Column) -> Column:
    """`socio` if the lower-cased base name contains `socio`, else `empresas`."""
    name = F.lower(base_name(path))
    return F.when(name.contains(PARTNER_WORD), F.lit("socio")).otherwise(F.lit("empresas"))


def archive_scan(listing: DataFrame, inbox_dir: str) -> DataFrame:
    """Non-empty files directly in inbox_dir whose lower-cased base name ends in
    `.zip` and contains `socio` or `empresas`; folder names play no part."""
    name = F.lower(base_name(F.col("path")))
    in_inbox = parent_dir(F.col("path")) == F.lit(_normalized_dir(inbox_dir))
    matches = name.endswith(ARCHIVE_SUFFIX) & (name.contains(PARTNER_WORD) | name.contains(COMPANY_WORD))
    return listing.filter(in_inbox & matches & (F.col("length") > 0)).withColumn("name", base_name(F.col("path")))


def archive_identity(df: DataFrame) -> Column:
    """Stable 64-bit id of an archive version: hash of path, length and modification time."""
    return F.xxhash64(F.col("path"), F.col("length"), F.col("modification_time"))


def with_routing(scanned: DataFrame) -> DataFrame:
    """Adds category and snapshot file id to scanned archives."""
    return scanned.withColumn("category", archive_category(F.col("path"))).withColumn(
        "file_id", archive_identity(scanned)
    )


def archive_snapshot_names(scanned: DataFrame) -> DataFrame:
    """The Bronze name each archive gets when its modification time is the clock."""
    return scanned.select(
        "path", snapshot_name(archive_category(F.col("path")), F.col("modification_time")).alias("snapshot_name")
    )


ARCHIVE_SCAN_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS name, length, modification_time FROM archives
WHERE regexp_extract(path, '^(.*)/[^/]*$', 1) = '/landing/inbox' AND length > 0
  AND ends_with(lower(regexp_extract(path, '[^/]*$')), '.zip')
  AND (contains(lower(regexp_extract(path, '[^/]*$')), 'socio')
       OR contains(lower(regexp_extract(path, '[^/]*$')), 'empresas'))
"""

ARCHIVE_CATEGORY_SQL = f"""
SELECT path, CASE WHEN contains(lower(name), 'socio') THEN 'socio' ELSE 'empresas' END AS category
FROM ({ARCHIVE_SCAN_SQL}) s
"""

SNAPSHOT_NAME_SQL = f"""
SELECT path,
       (CASE WHEN contains(lower(name), 'socio') THEN 'socio' ELSE 'empresas' END)
       || '_' || strftime(timezone('UTC', modification_time), '%Y%m%d_%H%M%S') || '.csv' AS snapshot_name
FROM ({ARCHIVE_SCAN_SQL}) s
"""
