"""History of the Gold profile over all deliveries, as periods in which a company's state held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlake.functions.flags import TARGET_SIZE_CODE, target_flag
from partnerlake.operators.profile import partner_aggregate_by
from partnerlake.operators.snapshots import snapshot_filter
from partnerlake.plans.silver import AS_DELIVERED, BronzeView, ReadOptions

STATE = ["qtde_socios", "flag_socio_estrangeiro", "doc_alvo"]


def delivery_moments(files: DataFrame) -> DataFrame:
    """Moments (n, at, until) at which a snapshot arrived, with the latest snapshot of each category.

    Moments before both categories have one are left out. The windows run over
    the file listing alone, a row per delivery.
    """
    candidates = snapshot_filter(files)
    so_far = Window.orderBy("modified_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def latest(category: str):
        order = F.struct("modified_at", "name", "file_id")
        return F.max(F.when(F.col("category") == category, order)).over(so_far)["file_id"]

    found = candidates.select(F.col("modified_at").alias("at"), latest("empresas").alias("companies"), latest("socio").alias("partners"))
    by_time = Window.orderBy("at")
    return found.dropna().distinct().select("*", F.row_number().over(by_time).alias("n"), F.lead("at").over(by_time).alias("until"))


def profile_history(view: BronzeView, options: ReadOptions = AS_DELIVERED) -> DataFrame:
    """One row per company id and longest run of moments at which its Gold state stayed the same.

    valid_to is the first moment after the run, NULL if the run still lasts. NULL
    is an id like any other. Each snapshot is parsed and aggregated once,
    however many moments it is the latest at.
    """
    moments = delivery_moments(view.files)
    used = lambda category: moments.select(F.col(category).alias("file_id")).distinct()
    partners = partner_aggregate_by(options.scan("socio", view.lines, used("partners"), True), ["file_id", "cnpj"])
    targets = (
        options.scan("empresas", view.lines, used("companies"), True)
        .filter((F.col("cod_porte") == TARGET_SIZE_CODE) & F.col("cnpj").isNotNull())
        .select(F.col("file_id").alias("companies"), "cnpj", "cod_porte")
        .distinct()
    )
    states = (
        partners.withColumnRenamed("file_id", "partners")
        .join(moments, "partners")
        .join(targets, ["companies", "cnpj"], "left")
        .withColumn("doc_alvo", target_flag(F.col("cod_porte"), F.col("qtde_socios")))
    )
    by_id = Window.partitionBy("cnpj").orderBy("n")
    before = F.lag(F.struct("n", *STATE)).over(by_id)
    same = before == F.struct((F.col("n") - 1).alias("n"), *STATE)
    runs = states.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(by_id))
    return (
        runs.groupBy("cnpj", "_run", *STATE)
        .agg(F.min("at").alias("valid_from"), F.max_by("until", "n").alias("valid_to"))
        .select("cnpj", *STATE, "valid_from", "valid_to")
    )
