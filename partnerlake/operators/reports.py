"""Analytic reports over the typed companies and partners tables.

Every report aggregates partners per company id before joining to companies,
so each join moves one row per id, and hot ids are absorbed by partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlake.functions.flags import FOREIGN_CODE, TARGET_MIN_PARTNERS_EXCLUSIVE, TARGET_SIZE_CODE
from partnerlake.operators.ranking import top_k
from partnerlake.operators.skew import salted_join


def _per_company_partners(partners: DataFrame, foreign_code: str = FOREIGN_CODE) -> DataFrame:
    code = F.col("codigo_qualificacao_socio")
    return (
        partners.filter(F.col("cnpj").isNotNull())
        .groupBy("cnpj")
        .agg(
            F.count(F.lit(1)).alias("_partners"),
            F.count_if(code.eqNullSafe(F.lit(foreign_code))).alias("_foreign"),
        )
    )


def _companies_with_partner_counts(companies: DataFrame, partners: DataFrame, column: str) -> DataFrame:
    """Company rows by id and column, counted as _rows, with the id's partner rows.

    Repeated ids, and the rows without one, are a few groups before the join.
    """
    groups = companies.groupBy("cnpj", column).agg(F.count(F.lit(1)).alias("_rows"))
    joined = groups.join(_per_company_partners(partners), "cnpj", "left")
    return joined.fillna(0, ["_partners", "_foreign"])


def _rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("_rows")).otherwise(F.lit(0)))


def profile_by_size_code(
    companies: DataFrame,
    partners: DataFrame,
    target_size: str = TARGET_SIZE_CODE,
    threshold: int = TARGET_MIN_PARTNERS_EXCLUSIVE,
) -> DataFrame:
    """Per size code: company rows, with partners, with a foreign partner, targets, partner rows."""
    c = _companies_with_partner_counts(companies, partners, "cod_porte")
    return c.groupBy("cod_porte").agg(
        F.sum("_rows").alias("company_rows"),
        _rows_where(F.col("_partners") > 0).alias("with_partners"),
        _rows_where(F.col("_foreign") > 0).alias("with_foreign"),
        _rows_where(F.col("cod_porte").eqNullSafe(F.lit(target_size)) & (F.col("_partners") > threshold)).alias("targets"),
        F.sum(F.col("_partners") * F.col("_rows")).cast("bigint").alias("partner_rows"),
    )


def profile_by_legal_form(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Per legal-form code: company rows, mean partner rows per company, share with a foreign partner."""
    c = _companies_with_partner_counts(companies, partners, "natureza_juridica")
    return c.groupBy("natureza_juridica").agg(
        F.sum("_rows").alias("company_rows"),
        (F.sum(F.col("_partners") * F.col("_rows")) / F.sum("_rows")).cast("double").alias("avg_partners"),
        (_rows_where(F.col("_foreign") > 0) / F.sum("_rows")).cast("double").alias("foreign_share"),
    )


def partner_count_histogram(partners: DataFrame) -> DataFrame:
    """Number of partner groups (NULL id one group) per partner-row count."""
    counts = partners.groupBy("cnpj").agg(F.count(F.lit(1)).alias("qtde_socios"))
    return counts.groupBy("qtde_socios").agg(F.count(F.lit(1)).alias("ids"))


def top_companies_by_partners(partners: DataFrame, k: int = 100) -> DataFrame:
    """The k non-NULL ids with most partner rows, ties by id in byte order."""
    counts = (
        partners.filter(F.col("cnpj").isNotNull()).groupBy("cnpj").agg(F.count(F.lit(1)).alias("qtde_socios"))
    )
    ranked = top_k(counts, k, [F.col("qtde_socios").desc(), F.col("cnpj").asc()])
    return ranked.select("rank", "cnpj", "qtde_socios")


def foreign_partner_companies(companies: DataFrame, partners: DataFrame, foreign_code: str = FOREIGN_CODE) -> DataFrame:
    """Company rows with at least one exact-foreign partner row, and how many."""
    code = F.col("codigo_qualificacao_socio")
    per = (
        partners.filter(F.col("cnpj").isNotNull() & code.eqNullSafe(F.lit(foreign_code)))
        .groupBy("cnpj")
        .agg(F.count(F.lit(1)).alias("foreign_partners"))
    )
    return salted_join(companies.select("cnpj", "razao_social", "capital_social"), per, "cnpj", "inner")


def capital_by_size_code(companies: DataFrame) -> DataFrame:
    """Per size code: rows, NULL capital rows, total and mean capital (floats widened to double)."""
    cap = F.col("capital_social").cast("double")
    return companies.groupBy("cod_porte").agg(
        F.count(F.lit(1)).alias("company_rows"),
        F.count_if(F.col("capital_social").isNull()).alias("null_capital"),
        F.sum(cap).alias("total_capital"),
        F.avg(cap).alias("avg_capital"),
    )


def partner_type_mix(partners: DataFrame) -> DataFrame:
    """Per partner id: rows of type 1 (company), 2 (person), 3 (foreign) and any other."""
    t = F.col("tipo_socio")
    return partners.groupBy("cnpj").agg(
        F.count_if(t == 1).alias("companies"),
        F.count_if(t == 2).alias("persons"),
        F.count_if(t == 3).alias("foreigners"),
        F.count_if(t.isNull() | ~t.isin(1, 2, 3)).alias("unknown"),
    )


def _usable_documents(partners: DataFrame) -> DataFrame:
    doc = F.col("documento_socio")
    return partners.filter(doc.isNotNull() & ~doc.contains("*"))


def partner_document_companies(partners: DataFrame) -> DataFrame:
    """Per unmasked document: distinct non-NULL company ids and rows.

    Pre-aggregated on (document, id) so a document present in a large share of
    rows is reduced before the per-document step.
    """
    pairs = _usable_documents(partners).groupBy("documento_socio", "cnpj").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("documento_socio").agg(
        F.count("cnpj").alias("companies"),
        F.sum("_n").cast("bigint").alias("rows"),
    )


def multi_company_partners(partners: DataFrame, k: int = 100) -> DataFrame:
    """The k documents present in most companies, ties by document in byte order."""
    per = partner_document_companies(partners)
    ranked = top_k(per, k, [F.col("companies").desc(), F.col("documento_socio").asc()])
    return ranked.select("rank", "documento_socio", "companies")


def approx_distinct_documents_by_size(companies: DataFrame, partners: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per size code: estimated distinct non-NULL documents of the matched partner rows.

    Documents are reduced to distinct (id, document) pairs first; each company
    row then contributes its id's documents, and HyperLogLog++ sketches merge
    per size code.
    """
    pairs = (
        partners.filter(F.col("cnpj").isNotNull() & F.col("documento_socio").isNotNull())
        .select("cnpj", "documento_socio")
        .distinct()
    )
    sizes = companies.filter(F.col("cnpj").isNotNull()).select("cnpj", "cod_porte").distinct()
    matched = salted_join(pairs, sizes, "cnpj", "inner")
    return matched.groupBy("cod_porte").agg(
        F.approx_count_distinct("documento_socio", rsd).cast("bigint").alias("documents")
    )


def partner_count_percentiles(
    partners: DataFrame, percentiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna sketch) of partner rows per id, NULL id included."""
    counts = partners.groupBy("cnpj").agg(F.count(F.lit(1)).alias("qtde_socios"))
    arr = F.percentile_approx("qtde_socios", list(percentiles), accuracy)
    row = counts.agg(arr.alias("_v"))
    pcts = F.array(*[F.lit(float(p)) for p in percentiles])
    zipped = row.select(F.explode(F.arrays_zip(pcts.alias("percentile"), F.col("_v").alias("qtde_socios"))).alias("z"))
    return zipped.select(F.col("z.percentile").alias("percentile"), F.col("z.qtde_socios").cast("bigint").alias("qtde_socios"))


PROFILE_BY_SIZE_CODE_SQL = """
WITH p AS (
  SELECT cnpj, count(*) AS n, count(*) FILTER (WHERE codigo_qualificacao_socio = 'foreign') AS f
  FROM partners WHERE cnpj IS NOT NULL GROUP BY cnpj
)
SELECT c.cod_porte, count(*) AS company_rows,
       count(*) FILTER (WHERE coalesce(p.n, 0) > 0) AS with_partners,
       count(*) FILTER (WHERE coalesce(p.f, 0) > 0) AS with_foreign,
       count(*) FILTER (WHERE c.cod_porte = '03' AND coalesce(p.n, 0) > 1) AS targets,
       CAST(coalesce(sum(coalesce(p.n, 0)), 0) AS BIGINT) AS partner_rows
FROM companies c LEFT JOIN p ON c.cnpj = p.cnpj
GROUP BY c.cod_porte
"""

PROFILE_BY_LEGAL_FORM_SQL = """
WITH p AS (
  SELECT cnpj, count(*) AS n, count(*) FILTER (WHERE codigo_qualificacao_socio = 'foreign') AS f
  FROM partners WHERE cnpj IS NOT NULL GROUP BY cnpj
)
SELECT c.natureza_juridica, count(*) AS company_rows,
       avg(CAST(coalesce(p.n, 0) AS DOUBLE)) AS avg_partners,
       CAST(count(*) FILTER (WHERE coalesce(p.f, 0) > 0) AS DOUBLE) / count(*) AS foreign_share
FROM companies c LEFT JOIN p ON c.cnpj = p.cnpj
GROUP BY c.natureza_juridica
"""

PARTNER_COUNT_HISTOGRAM_SQL = """
SELECT qtde_socios, count(*) AS ids FROM (SELECT cnpj, count(*) AS qtde_socios FROM partners GROUP BY cnpj) g
GROUP BY qtde_socios
"""

TOP_COMPANIES_BY_PARTNERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY qtde_socios DESC, cnpj ASC) AS INT) AS rank, cnpj, qtde_socios
FROM (SELECT cnpj, count(*) AS qtde_socios FROM partners WHERE cnpj IS NOT NULL GROUP BY cnpj) g
ORDER BY qtde_socios DESC, cnpj ASC LIMIT 100
"""

FOREIGN_PARTNER_COMPANIES_SQL = """
SELECT c.cnpj, c.razao_social, c.capital_social, p.foreign_partners
FROM companies c
JOIN (SELECT cnpj, count(*) AS foreign_partners FROM partners
      WHERE cnpj IS NOT NULL AND codigo_qualificacao_socio = 'foreign' GROUP BY cnpj) p
  ON c.cnpj = p.cnpj
"""

CAPITAL_BY_SIZE_CODE_SQL = """
SELECT cod_porte, count(*) AS company_rows,
       count(*) FILTER (WHERE capital_social IS NULL) AS null_capital,
       sum(CAST(capital_social AS DOUBLE)) AS total_capital,
       avg(CAST(capital_social AS DOUBLE)) AS avg_capital
FROM companies GROUP BY cod_porte
"""

PARTNER_TYPE_MIX_SQL = """
SELECT cnpj,
       count(*) FILTER (WHERE tipo_socio = 1) AS companies,
       count(*) FILTER (WHERE tipo_socio = 2) AS persons,
       count(*) FILTER (WHERE tipo_socio = 3) AS foreigners,
       count(*) FILTER (WHERE tipo_socio IS NULL OR tipo_socio NOT IN (1, 2, 3)) AS unknown
FROM partners GROUP BY cnpj
"""

PARTNER_DOCUMENT_COMPANIES_SQL = """
SELECT documento_socio, count(DISTINCT cnpj) AS companies, count(*) AS rows
FROM partners WHERE documento_socio IS NOT NULL AND NOT contains(documento_socio, '*')
GROUP BY documento_socio
"""

MULTI_COMPANY_PARTNERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY companies DESC, documento_socio ASC) AS INT) AS rank,
       documento_socio, companies
FROM ({PARTNER_DOCUMENT_COMPANIES_SQL}) d
ORDER BY companies DESC, documento_socio ASC LIMIT 100
"""
