"""Gold: the company profile from both Silver tables, replaced and published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from partnerlake.operators.profile import gold_profile
from partnerlake.operators.snapshots import pick_latest_ids
from partnerlake.plans.silver import COMPANY_LAYER, PARTNER_LAYER, BronzeView, parse_latest, write_and_publish
from partnerlake.sources.tables import DEFAULT_FORMAT, layer_scan

GOLD_LAYER, GOLD_SERVING = "gold_empresas", "gold_empresas"


def gold_job(
    spark: SparkSession,
    companies: DataFrame,
    partners: DataFrame,
    gold_dir: str,
    serving_dir: str,
    fmt: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Compute the Gold profile, replace the Gold layer, publish `gold_empresas`."""
    gold = gold_profile(partners, companies)
    return write_and_publish(spark, gold, f"{gold_dir}/{GOLD_LAYER}", GOLD_SERVING, f"{serving_dir}/{GOLD_SERVING}", fmt)


def gold_from_silver(
    spark: SparkSession, silver_dir: str, gold_dir: str, serving_dir: str, fmt: str = DEFAULT_FORMAT
) -> DataFrame:
    """The Gold job over the Silver layers as stored."""
    companies = layer_scan(spark, f"{silver_dir}/{COMPANY_LAYER}", fmt)
    partners = layer_scan(spark, f"{silver_dir}/{PARTNER_LAYER}", fmt)
    return gold_job(spark, companies, partners, gold_dir, serving_dir, fmt)


def gold_as_of(view: BronzeView, as_of: Column) -> DataFrame:
    """The Gold profile from the snapshots that were latest at as_of; raises if a category has none."""
    latest = pick_latest_ids(view.files, ("empresas", "socio"), as_of)
    companies = parse_latest(view, "empresas", file_ids=[latest["empresas"]])
    partners = parse_latest(view, "socio", file_ids=[latest["socio"]])
    return gold_profile(partners, companies)
