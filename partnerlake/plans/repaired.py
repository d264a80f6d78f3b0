"""Gold from repaired registry tables, which are kept beside the given ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlake.operators.repair import is_usable, profile_of_repaired, repaired_cnpj, repaired_companies, repaired_partners
from partnerlake.sources.tables import DEFAULT_FORMAT, layer_overwrite, layer_scan


def repaired_gold_profile(
    spark: SparkSession, companies: DataFrame, partners: DataFrame, repaired_dir: str, fmt: str = DEFAULT_FORMAT
) -> DataFrame:
    """The Gold profile of the repaired tables.

    Writes `companies` and `partners` as repaired under repaired_dir, and
    `quarantine` with the rows of both, unchanged, whose id can't be repaired
    (the column source names their table).
    """
    usable = is_usable(F.col("cnpj"))
    for name, repaired in (("companies", repaired_companies(companies)), ("partners", repaired_partners(partners))):
        layer_overwrite(repaired.filter(usable), f"{repaired_dir}/{name}", fmt)
    unusable = ~is_usable(repaired_cnpj(F.col("cnpj")))
    aside = [df.filter(unusable).withColumn("source", F.lit(n)) for n, df in (("companies", companies), ("partners", partners))]
    layer_overwrite(aside[0].unionByName(aside[1], allowMissingColumns=True), f"{repaired_dir}/quarantine", fmt)
    return profile_of_repaired(*(layer_scan(spark, f"{repaired_dir}/{name}", fmt) for name in ("companies", "partners")))
