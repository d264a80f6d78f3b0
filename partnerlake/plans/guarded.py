"""Refresh from plausible deliveries only, so that an empty, truncated or garbled snapshot never replaces good data."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlake.operators.snapshots import snapshot_filter
from partnerlake.plans.gold import gold_job
from partnerlake.plans.refresh import Workspace
from partnerlake.plans.silver import BronzeView, silver_companies, silver_partners
from partnerlake.schemas import COMPANY_FIELDS, PARTNER_FIELDS
from partnerlake.sources.delimited import checked_lines
from partnerlake.sources.tables import DEFAULT_FORMAT, layer_overwrite, layer_scan

# A snapshot may have this share of lines that don't parse cleanly, and must have
# this share of the lines of the accepted one before it.
MOST_BAD, LEAST_SIZE = 0.1, 0.5
ORDER = ["modified_at", "name", "file_id"]


def count_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Candidate snapshots with data_lines, and how many of these are bad_lines; both are 0 for a file without lines."""
    candidates = snapshot_filter(files).select("category", *ORDER)
    counts = None
    for category, fields in (("empresas", COMPANY_FIELDS), ("socio", PARTNER_FIELDS)):
        ids = candidates.filter(F.col("category") == category)
        found = checked_lines(lines, fields, ids).groupBy("file_id")
        found = found.agg(F.count(F.lit(1)).alias("data_lines"), F.count("reason").alias("bad_lines"))
        counts = found if counts is None else counts.unionByName(found)
    return candidates.join(counts, "file_id", "left").fillna(0, ["data_lines", "bad_lines"])


def accept_snapshots(counted: DataFrame, most_bad: float = MOST_BAD, least_size: float = LEAST_SIZE) -> DataFrame:
    """counted with accepted: whether a snapshot has data, few bad lines, and no sudden loss of lines.

    A snapshot is measured against the last accepted one before it in its
    category, so each verdict needs the one before. The rows, one per file,
    pass in order through one task per category, which keeps a single number.
    """
    bad_share, size_share = Fraction(str(most_bad)), Fraction(str(least_size))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yardstick = {}
        for batch in batches:
            verdicts = []
            for category, data, bad in zip(batch["category"], batch["data_lines"], batch["bad_lines"]):
                good = data > 0 and bad <= bad_share * data and data >= size_share * yardstick.get(category, 0)
                if good:
                    yardstick[category] = data
                verdicts.append(good)
            yield batch.assign(accepted=pd.Series(verdicts, index=batch.index, dtype=bool))

    ordered = counted.repartition("category").sortWithinPartitions("category", *ORDER)
    fields = ", ".join(f"{name} {kind}" for name, kind in counted.dtypes)
    return ordered.mapInPandas(judge, f"{fields}, accepted boolean")


def guarded_refresh(
    spark: SparkSession,
    view: BronzeView,
    ws: Workspace,
    most_bad: float = MOST_BAD,
    least_size: float = LEAST_SIZE,
    fmt: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Rebuild and publish Silver and Gold from the last accepted snapshot of each category.

    Returns the verdict on every candidate, also kept as `deliveries` beside the
    Silver layers; in_use marks the snapshots that Silver is built from. If a
    category has no accepted snapshot, Silver and Gold stay as they are.
    Rejected snapshots stay in Bronze.
    """
    path = f"{ws.silver}/deliveries"
    layer_overwrite(accept_snapshots(count_lines(view.files, view.lines), most_bad, least_size), path, fmt)
    verdicts = layer_scan(spark, path, fmt)
    last = verdicts.filter("accepted").groupBy("category").agg(F.max(F.struct(*ORDER)).alias("last"))
    chosen = {r["category"]: r["last"]["file_id"] for r in last.collect()}
    if len(chosen) == 2:
        companies = silver_companies(spark, view, ws.silver, ws.serving, fmt, chosen["empresas"])
        partners = silver_partners(spark, view, ws.silver, ws.serving, fmt, chosen["socio"])
        gold_job(spark, companies, partners, ws.gold, ws.serving, fmt)
    in_use = F.col("accepted") & F.col("file_id").isin(list(chosen.values()))
    return verdicts.select("file_id", "category", "data_lines", "bad_lines", "accepted", in_use.alias("in_use"))
