"""Choosing Bronze snapshot files: candidates, the latest per category, rankings.

A file listing is small next to the lines it names, but it still grows with the
deliveries, so choices are aggregates (`max_by` over a total order) rather than
per-category windows, and only the chosen ids ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlake.functions.naming import name_time
from partnerlake.operators.ranking import sequence_within

# Category of a snapshot file, decided by its name prefix (case-sensitive);
# candidates must also end in `.csv`.
SNAPSHOT_PREFIXES = (("empresas", "empresas_"), ("socio", "socio_"))
SNAPSHOT_SUFFIX = ".csv"


def snapshot_category(name: Column) -> Column:
    """The category a snapshot name belongs to, or NULL if it is not a candidate."""
    expr = None
    for category, prefix in SNAPSHOT_PREFIXES:
        cond = name.startswith(prefix) & name.endswith(SNAPSHOT_SUFFIX)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr


def _order_key(files: DataFrame) -> Column:
    # Latest is the greatest modification time, then name, then source path
    # (landed snapshots of one run share a time and a name).
    fields = [F.col("modified_at"), F.col("name")]
    if "source_path" in files.columns:
        fields.append(F.col("source_path"))
    return F.struct(*fields)


def snapshot_filter(files: DataFrame) -> DataFrame:
    """Candidate snapshot files with their category."""
    cat = snapshot_category(F.col("name"))
    return files.withColumn("category", cat).filter(F.col("category").isNotNull())


def latest_snapshot(files: DataFrame, as_of: Column | None = None) -> DataFrame:
    """One row per category with a candidate: the latest candidate file.

    With as_of, only files modified at or before that time are considered.
    """
    cands = snapshot_filter(files)
    if as_of is not None:
        cands = cands.filter(F.col("modified_at") <= as_of)
    keep = [c for c in ("file_id", "name", "modified_at", "source_path") if c in cands.columns]
    best = cands.groupBy("category").agg(F.max_by(F.struct(*keep), _order_key(cands)).alias("_w"))
    return best.select("category", *[F.col(f"_w.{c}").alias(c) for c in keep])


def snapshot_ranking(files: DataFrame) -> DataFrame:
    """Every candidate numbered from latest (1) to oldest within its category."""
    cands = snapshot_filter(files).select("category", "file_id", "name", "modified_at")
    ranked = sequence_within(cands, "category", [F.col("modified_at").desc(), F.col("name").desc()], "recency")
    return ranked.select(
        "category", "file_id", "name", "modified_at", "recency", name_time(F.col("name")).alias("name_time")
    )


def pick_snapshot_ids(files: DataFrame, category: str, as_of: Column | None = None) -> list[int]:
    """The id of the latest candidate of one category; raises if there is none."""
    rows = latest_snapshot(files, as_of).filter(F.col("category") == category).select("file_id").collect()
    if not rows:
        raise FileNotFoundError(f"no candidate '{category}' snapshot in Bronze")
    return [rows[0]["file_id"]]


def pick_latest_ids(files: DataFrame, categories: Sequence[str], as_of: Column | None = None) -> dict[str, int]:
    """Latest candidate id of each category, in one aggregate; raises if one has none."""
    rows = latest_snapshot(files, as_of).filter(F.col("category").isin(list(categories))).collect()
    found = {r["category"]: r["file_id"] for r in rows}
    missing = [c for c in categories if c not in found]
    if missing:
        raise FileNotFoundError(f"no candidate {missing} snapshot in Bronze")
    return found


def check_candidate_frame(files: DataFrame, category: str, file_ids: DataFrame) -> DataFrame:
    """Validate a DataFrame of snapshot ids of one category; raises on any non-candidate.

    The check is an anti-join, so a long list never reaches the driver; only a
    few offending ids are fetched for the error message.
    """
    ids = file_ids.select(F.col("file_id").cast("bigint").alias("file_id")).distinct()
    cands = snapshot_filter(files).filter(F.col("category") == category).select("file_id")
    bad = [r["file_id"] for r in ids.join(cands, "file_id", "left_anti").limit(20).collect()]
    if bad:
        raise ValueError(f"not candidate '{category}' snapshots: {sorted(bad)}")
    if ids.isEmpty():
        raise ValueError("empty snapshot list")
    return ids


def check_candidate_ids(files: DataFrame, category: str, file_ids: Sequence[int]) -> list[int]:
    """Validate an explicit list of snapshot ids of one category; raises on any non-candidate."""
    ids = sorted(set(int(i) for i in file_ids))
    if not ids:
        raise ValueError("empty snapshot list")
    found = (
        snapshot_filter(files)
        .filter((F.col("category") == category) & F.col("file_id").isin(ids))
        .select("file_id")
        .distinct()
        .collect()
    )
    missing = set(ids) - {r["file_id"] for r in found}
    if missing:
        raise ValueError(f"not candidate '{category}' snapshots: {sorted(missing)}")
    return ids


SNAPSHOT_FILTER_SQL = """
SELECT file_id,
       CASE WHEN starts_with(name, 'empresas_') THEN 'empresas' ELSE 'socio' END AS category,
       name, modified_at
FROM bronze_files
WHERE (starts_with(name, 'empresas_') OR starts_with(name, 'socio_')) AND ends_with(name, '.csv')
"""

LATEST_SNAPSHOT_SQL = f"""
SELECT category, file_id, name, modified_at FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY modified_at DESC, name DESC) AS r
  FROM ({SNAPSHOT_FILTER_SQL}) c) t
WHERE r = 1
"""
