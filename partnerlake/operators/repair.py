"""Repairs of registry tables: damaged company ids, size codes and role codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlake.functions.cnpj import cnpj_is_valid
from partnerlake.functions.flags import FOREIGN_CODE, TARGET_SIZE_CODE
from partnerlake.operators.profile import partner_aggregate

BLANK = r"[\s\x85\p{Z}]"
CNPJ_LENGTH = 14


def repaired_cnpj(cnpj: Column) -> Column:
    """cnpj without white space and the marks `.`, `/` and `-`, and with its leading zeros."""
    bare = F.regexp_replace(cnpj, r"[\s\x85\p{Z}./-]", "")
    return F.when(F.length(bare) < CNPJ_LENGTH, F.lpad(bare, CNPJ_LENGTH, "0")).otherwise(bare)


def is_usable(cnpj: Column) -> Column:
    """Whether a repaired id can name a company: valid check digits, and not all zeros. Never NULL."""
    return F.coalesce(cnpj_is_valid(cnpj) & (cnpj != F.lit("0" * CNPJ_LENGTH)), F.lit(False))


def _unless_written(code: Column, pattern: str, meant: str) -> Column:
    return F.when(code.rlike(rf"^{BLANK}*(?i:{pattern}){BLANK}*\z"), F.lit(meant)).otherwise(code)


def repaired_companies(companies: DataFrame) -> DataFrame:
    """companies with repaired ids, and with the target size code where it lost its zero or gained blanks."""
    size = _unless_written(F.col("cod_porte"), f"0?{TARGET_SIZE_CODE.lstrip('0')}", TARGET_SIZE_CODE)
    return companies.withColumns({"cnpj": repaired_cnpj(F.col("cnpj")), "cod_porte": size})


def repaired_partners(partners: DataFrame) -> DataFrame:
    """partners with repaired ids, and with the foreign role code where it was written in other case or with blanks."""
    role = _unless_written(F.col("codigo_qualificacao_socio"), FOREIGN_CODE, FOREIGN_CODE)
    return partners.withColumns({"cnpj": repaired_cnpj(F.col("cnpj")), "codigo_qualificacao_socio": role})


def profile_of_repaired(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """One Gold row per company id of repaired partners; equal partner rows count once.

    An id is a target if any of its company rows has the target size code, so
    repeated or conflicting rows never repeat it.
    """
    per_id = partner_aggregate(partners.distinct())
    small = companies.filter(F.col("cod_porte") == TARGET_SIZE_CODE).select("cnpj").distinct().withColumn("_small", F.lit(True))
    target = F.col("_small").isNotNull() & (F.col("qtde_socios") > 1)
    return per_id.join(small, "cnpj", "left").select("cnpj", "qtde_socios", "flag_socio_estrangeiro", target.alias("doc_alvo"))
