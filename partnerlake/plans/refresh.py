"""Full refresh: inbox archives in, published Gold table out, on one session."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlake.operators.snapshots import pick_latest_ids
from partnerlake.plans.bronze import bronze_job, path_exists
from partnerlake.plans.gold import GOLD_LAYER, GOLD_SERVING, gold_job
from partnerlake.plans.silver import (
    COMPANY_SERVING,
    PARTNER_SERVING,
    AS_DELIVERED,
    ReadOptions,
    bronze_view,
    silver_companies,
    silver_partners,
)
from partnerlake.sources.tables import DEFAULT_FORMAT, layer_scan


@dataclass(frozen=True)
class Workspace:
    """Storage roots of the layers, and of the record of what they were built from."""

    bronze: str
    silver: str
    gold: str
    serving: str
    state: str | None = None

    @classmethod
    def under(cls, root: str) -> "Workspace":
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold", f"{root}/serving", f"{root}/state")


def _built_from(spark: SparkSession, ws: Workspace) -> dict[str, int] | None:
    """Snapshot ids the current Silver and Gold layers were built from, if recorded."""
    if ws.state is None or not path_exists(spark, f"{ws.state}/built_from"):
        return None
    return {r["category"]: r["file_id"] for r in spark.read.parquet(f"{ws.state}/built_from").collect()}


def _record_built_from(spark: SparkSession, ws: Workspace, latest: dict[str, int]) -> None:
    if ws.state is None:
        return
    rows = sorted(latest.items())
    spark.createDataFrame(rows, "category string, file_id bigint").coalesce(1).write.mode("overwrite").parquet(
        f"{ws.state}/built_from"
    )


def _register_serving(spark: SparkSession, ws: Workspace, fmt: str) -> None:
    """Name the existing serving copies in this session's catalog, without rewriting them."""
    for name in (COMPANY_SERVING, PARTNER_SERVING, GOLD_SERVING):
        path = f"{ws.serving}/{name}"
        if spark.catalog.tableExists(name):
            # the name may still stand for another workspace's copy
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
        else:
            spark.catalog.createTable(name, path=path, source=fmt)


def full_refresh(
    spark: SparkSession,
    listing: DataFrame,
    inbox_dir: str,
    ws: Workspace,
    base_files: DataFrame | None = None,
    base_lines: DataFrame | None = None,
    run_ts: dt.datetime | None = None,
    fmt: str = DEFAULT_FORMAT,
    options: ReadOptions = AS_DELIVERED,
) -> DataFrame:
    """Land new archives, rebuild both Silver tables and Gold, and publish all three.

    Both snapshots are resolved before anything is written, so a category with
    no snapshot raises and leaves Silver and Gold untouched. When the latest
    snapshots are the ones the layers were last built from (a rerun with no new
    delivery), no table is rewritten: the serving tables are only named again.
    With read options of the caller's own, the tables are always rewritten.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    if base_files is not None:
        # snapshots landed now must rank after every stored one, whatever the clocks say
        newest = base_files.agg(F.max("modified_at").alias("t")).first()["t"]
        if newest is not None:
            newest = newest if newest.tzinfo else newest.astimezone()
            run_ts = max(run_ts, newest + dt.timedelta(seconds=1))
    bronze_job(spark, listing, inbox_dir, ws.bronze, run_ts)
    view = bronze_view(spark, ws.bronze, base_files, base_lines)
    latest = pick_latest_ids(view.files, ("empresas", "socio"))
    if options == AS_DELIVERED and _built_from(spark, ws) == latest:
        _register_serving(spark, ws, fmt)
        return layer_scan(spark, f"{ws.gold}/{GOLD_LAYER}", fmt)
    companies = silver_companies(spark, view, ws.silver, ws.serving, fmt, latest["empresas"], options)
    partners = silver_partners(spark, view, ws.silver, ws.serving, fmt, latest["socio"], options)
    gold = gold_job(spark, companies, partners, ws.gold, ws.serving, fmt)
    # no snapshot has an id of NULL, so a later run without these options rebuilds
    _record_built_from(spark, ws, latest if options == AS_DELIVERED else dict.fromkeys(latest))
    return gold
