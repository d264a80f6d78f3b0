"""The Gold company profile and the operators it is composed of.

Partners are aggregated per company id first (map-side partial aggregation
absorbs hot ids such as placeholders), and only then joined to companies, so a
repeated company id fans out the aggregate rather than inflating the counts.
The join carries no hint: companies grow with the data, and adaptive execution
picks broadcast or sort-merge from the measured sizes at run time. On large
inputs it becomes an inner join salted on hot company ids plus an anti-join
for partner groups without a company (see left_join_companies).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlake.functions.flags import (
    FOREIGN_CODE,
    TARGET_MIN_PARTNERS_EXCLUSIVE,
    TARGET_SIZE_CODE,
    foreign_indicator,
    target_flag,
)
from partnerlake.operators.skew import left_join_copies, salted_join

COMPANY_ATTRIBUTES = ("razao_social", "natureza_juridica", "qualificacao_responsavel", "capital_social", "cod_porte")


def flag_foreign_rows(partners: DataFrame, foreign_code: str = FOREIGN_CODE) -> DataFrame:
    """Every partner row with is_foreign (exact code match, never NULL)."""
    return partners.select(
        "cnpj",
        "codigo_qualificacao_socio",
        foreign_indicator(F.col("codigo_qualificacao_socio"), foreign_code).alias("is_foreign"),
    )


def partner_aggregate(partners: DataFrame, foreign_code: str = FOREIGN_CODE) -> DataFrame:
    """One row per partner cnpj (NULL is one group): row count and any-foreign flag."""
    return partner_aggregate_by(partners, ["cnpj"], foreign_code)


def partner_aggregate_by(partners: DataFrame, keys: Sequence[str], foreign_code: str = FOREIGN_CODE) -> DataFrame:
    """partner_aggregate within the groups of keys."""
    return partners.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("qtde_socios"),
        F.bool_or(foreign_indicator(F.col("codigo_qualificacao_socio"), foreign_code)).alias(
            "flag_socio_estrangeiro"
        ),
    )


def partner_count(partners: DataFrame) -> DataFrame:
    """Partner rows per cnpj, repeats and NULL fields included."""
    return partners.groupBy("cnpj").agg(F.count(F.lit(1)).alias("qtde_socios"))


def any_foreign_partner(partners: DataFrame, foreign_code: str = FOREIGN_CODE) -> DataFrame:
    """Whether each partner cnpj has a row with the exact foreign code."""
    return partner_aggregate(partners, foreign_code).select("cnpj", "flag_socio_estrangeiro")


def left_join_companies(agg: DataFrame, companies: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """agg LEFT JOIN companies ON cnpj, balanced when a company id is repeated in many rows."""
    return left_join_copies(agg, companies.select("cnpj", *attributes), "cnpj")


def company_left_join(partners: DataFrame, companies: DataFrame, foreign_code: str = FOREIGN_CODE) -> DataFrame:
    """The partner aggregate joined to every company row with the same id.

    Partner groups without a company keep one row with NULL attributes; companies
    without partners give no row.
    """
    agg = partner_aggregate(partners, foreign_code)
    joined = left_join_companies(agg, companies, COMPANY_ATTRIBUTES)
    return joined.select("qtde_socios", "flag_socio_estrangeiro", "cnpj", *COMPANY_ATTRIBUTES)


def gold_profile(
    partners: DataFrame,
    companies: DataFrame,
    foreign_code: str = FOREIGN_CODE,
    target_size: str = TARGET_SIZE_CODE,
    threshold: int = TARGET_MIN_PARTNERS_EXCLUSIVE,
) -> DataFrame:
    """Per partner-side company id: partner count, any foreign partner, target flag.

    Only the id and size code of companies are read, so the scan prunes the rest.
    """
    agg = partner_aggregate(partners, foreign_code)
    joined = left_join_companies(agg, companies, ["cod_porte"])
    return joined.select(
        "cnpj",
        "qtde_socios",
        "flag_socio_estrangeiro",
        target_flag(F.col("cod_porte"), F.col("qtde_socios"), target_size, threshold).alias("doc_alvo"),
    )


def target_companies(gold: DataFrame) -> DataFrame:
    """Distinct ids with at least one Gold row flagged as target."""
    return gold.filter(F.col("doc_alvo")).groupBy("cnpj").agg(F.max("qtde_socios").alias("qtde_socios"))


def target_partner_list(partners: DataFrame, targets: DataFrame) -> DataFrame:
    """All partner rows of target ids, unchanged, repeats included."""
    return salted_join(partners, targets.select("cnpj"), "cnpj", "left_semi").select(*partners.columns)


# SQL of the Gold profile, a test oracle over tables `companies`
# and `partners`.
GOLD_PROFILE_SQL = """
SELECT p.cnpj, p.qtde_socios, p.flag_socio_estrangeiro,
       coalesce(c.cod_porte = '03' AND p.qtde_socios > 1, false) AS doc_alvo
FROM (SELECT cnpj, count(*) AS qtde_socios,
             bool_or(coalesce(codigo_qualificacao_socio = 'foreign', false)) AS flag_socio_estrangeiro
      FROM partners GROUP BY cnpj) p
LEFT JOIN companies c ON p.cnpj = c.cnpj
"""

GOLD_PROFILE_PARAMETERIZED_SQL = """
SELECT p.cnpj, p.qtde_socios, p.flag_socio_estrangeiro,
       coalesce(c.cod_porte = '05' AND p.qtde_socios > 2, false) AS doc_alvo
FROM (SELECT cnpj, count(*) AS qtde_socios,
             bool_or(coalesce(codigo_qualificacao_socio = '37', false)) AS flag_socio_estrangeiro
      FROM partners GROUP BY cnpj) p
LEFT JOIN companies c ON p.cnpj = c.cnpj
"""

PARTNER_COUNT_SQL = "SELECT cnpj, count(*) AS qtde_socios FROM partners GROUP BY cnpj"

ANY_FOREIGN_PARTNER_SQL = """
SELECT cnpj, bool_or(coalesce(codigo_qualificacao_socio = 'foreign', false)) AS flag_socio_estrangeiro
FROM partners GROUP BY cnpj
"""

FOREIGN_INDICATOR_SQL = """
SELECT cnpj, codigo_qualificacao_socio, coalesce(codigo_qualificacao_socio = 'foreign', false) AS is_foreign
FROM partners
"""

COMPANY_LEFT_JOIN_SQL = """
SELECT p.qtde_socios, p.flag_socio_estrangeiro, p.cnpj, c.razao_social, c.natureza_juridica,
       c.qualificacao_responsavel, c.capital_social, c.cod_porte
FROM (SELECT cnpj, count(*) AS qtde_socios,
             bool_or(coalesce(codigo_qualificacao_socio = 'foreign', false)) AS flag_socio_estrangeiro
      FROM partners GROUP BY cnpj) p
LEFT JOIN companies c ON p.cnpj = c.cnpj
"""

TARGET_COMPANIES_SQL = f"""
SELECT cnpj, max(qtde_socios) AS qtde_socios FROM ({GOLD_PROFILE_SQL}) g
WHERE doc_alvo GROUP BY cnpj
"""

TARGET_PARTNER_LIST_SQL = f"""
SELECT * FROM partners WHERE cnpj IN (SELECT cnpj FROM ({GOLD_PROFILE_SQL}) g WHERE doc_alvo)
"""


def target_flag_rows(partners: DataFrame, companies: DataFrame) -> DataFrame:
    """The partner aggregate joined to companies with the size code, count and target flag."""
    agg = partner_aggregate(partners)
    joined = left_join_companies(agg, companies, ["cod_porte"])
    return joined.select(
        "cnpj",
        "cod_porte",
        "qtde_socios",
        target_flag(F.col("cod_porte"), F.col("qtde_socios")).alias("doc_alvo"),
    )


TARGET_FLAG_SQL = """
SELECT p.cnpj, c.cod_porte, p.qtde_socios, coalesce(c.cod_porte = '03' AND p.qtde_socios > 1, false) AS doc_alvo
FROM (SELECT cnpj, count(*) AS qtde_socios FROM partners GROUP BY cnpj) p
LEFT JOIN companies c ON p.cnpj = c.cnpj
"""


def gold_summary(partners: DataFrame, companies: DataFrame) -> DataFrame:
    """One row to watch a refresh by: Gold rows, rows with a foreign partner, target
    rows, rows with no company, and company ids that the profile leaves out.

    Gold rows and left-out company ids are tagged and summed in one aggregate.
    """
    gold = gold_profile(partners, companies)
    known = companies.select("cnpj").filter(F.col("cnpj").isNotNull()).distinct()
    named = partners.select("cnpj").filter(F.col("cnpj").isNotNull()).distinct()
    gold_rows = salted_join(gold, known.withColumn("_known", F.lit(True)), "cnpj", "left").select(
        F.lit(1).alias("_gold"),
        F.col("flag_socio_estrangeiro").alias("_foreign"),
        F.col("doc_alvo").alias("_target"),
        F.col("_known").isNull().alias("_orphan"),
        F.lit(0).alias("_left_out"),
    )
    left_out = known.join(named, "cnpj", "left_anti").select(
        F.lit(0).alias("_gold"), F.lit(False).alias("_foreign"), F.lit(False).alias("_target"),
        F.lit(False).alias("_orphan"), F.lit(1).alias("_left_out"),
    )
    tagged = gold_rows.unionByName(left_out)
    return tagged.agg(
        F.coalesce(F.sum("_gold"), F.lit(0)).cast("bigint").alias("gold_rows"),
        F.count_if(F.col("_foreign")).alias("foreign_rows"),
        F.count_if(F.col("_target")).alias("target_rows"),
        F.count_if(F.col("_orphan")).alias("rows_without_company"),
        F.coalesce(F.sum("_left_out"), F.lit(0)).cast("bigint").alias("companies_without_partners"),
    )


GOLD_SUMMARY_SQL = f"""
WITH g AS ({GOLD_PROFILE_SQL}),
known AS (SELECT DISTINCT cnpj FROM companies WHERE cnpj IS NOT NULL)
SELECT (SELECT count(*) FROM g) AS gold_rows,
       (SELECT count(*) FROM g WHERE flag_socio_estrangeiro) AS foreign_rows,
       (SELECT count(*) FROM g WHERE doc_alvo) AS target_rows,
       (SELECT count(*) FROM g WHERE cnpj IS NULL OR cnpj NOT IN (SELECT cnpj FROM known)) AS rows_without_company,
       (SELECT count(*) FROM known WHERE cnpj NOT IN (SELECT cnpj FROM partners WHERE cnpj IS NOT NULL))
         AS companies_without_partners
"""
