"""Data-quality reports over the typed tables and the raw Bronze lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlake.functions.cnpj import cnpj_is_valid
from partnerlake.functions.flags import FOREIGN_CODE
from partnerlake.functions.text import is_blank_line, is_valid_utf8_bytes
from partnerlake.schemas import COMPANY_FIELDS, PARTNER_FIELDS


def cnpj_validation(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Distinct invalid non-NULL ids per source table, with their row counts.

    Each table is aggregated on its own before the union, so the union moves
    one row per id rather than every row.
    """

    def invalid(df: DataFrame, source: str) -> DataFrame:
        return (
            df.select("cnpj")
            .filter(F.col("cnpj").isNotNull())
            .groupBy("cnpj")
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter(~cnpj_is_valid(F.col("cnpj")))
            .select(F.lit(source).alias("source"), "cnpj", "rows")
        )

    return invalid(companies, "companies").unionByName(invalid(partners, "partners"))


def foreign_code_variants(partners: DataFrame, foreign_code: str = FOREIGN_CODE) -> DataFrame:
    """Role codes equal to the foreign code only after stripping white space and folding case."""
    code = F.col("codigo_qualificacao_socio")
    return (
        partners.select(code)
        .filter(code.isNotNull() & (code != F.lit(foreign_code)))
        .filter(F.lower(F.regexp_replace(code, r"^\s+|\s+$", "")) == F.lit(foreign_code.lower()))
        .groupBy(code)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def orphan_partners(partners: DataFrame, companies: DataFrame) -> DataFrame:
    """Partner groups whose id matches no company row (the NULL group always)."""
    counts = partners.groupBy("cnpj").agg(F.count(F.lit(1)).alias("qtde_socios"))
    known = companies.select("cnpj").filter(F.col("cnpj").isNotNull()).distinct()
    return counts.join(known, "cnpj", "left_anti")


def companies_without_partners(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Non-NULL company ids that no partner row names, with their company row counts."""
    ids = companies.filter(F.col("cnpj").isNotNull()).groupBy("cnpj").agg(F.count(F.lit(1)).alias("company_rows"))
    named = partners.select("cnpj").filter(F.col("cnpj").isNotNull()).distinct()
    return ids.join(named, "cnpj", "left_anti")


def company_duplicate_ids(companies: DataFrame) -> DataFrame:
    """Ids held by two or more company rows, with distinct rows and size-code conflicts.

    Rows are first reduced to distinct full rows with their multiplicity, so the
    per-id step sees each distinct row once.
    """
    cols = [n for n, _ in COMPANY_FIELDS]
    distinct_rows = companies.filter(F.col("cnpj").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_id = distinct_rows.groupBy("cnpj").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        # NULL counts as a value: distinct over a tagged copy of the size code
        F.count_distinct(F.coalesce(F.concat(F.lit("v"), F.col("cod_porte")), F.lit("n"))).alias("_codes"),
    )
    return per_id.filter(F.col("rows") >= 2).select(
        "cnpj", "rows", "distinct_rows", (F.col("_codes") > 1).alias("conflicting")
    )


def partner_duplicate_rows(partners: DataFrame) -> DataFrame:
    """Distinct partner rows occurring more than once (NULLs equal), with copies."""
    cols = [n for n, _ in PARTNER_FIELDS]
    return (
        partners.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)
    )


def bronze_encoding_check(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per Bronze file: lines, lines that are not valid UTF-8, and blank lines."""
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~is_valid_utf8_bytes(F.col("line"))).alias("invalid_lines"),
        F.count_if(is_blank_line(F.col("line"))).alias("blank_lines"),
    )
    out = files.select("file_id", "name").join(per_file, "file_id", "left")
    return out.select(
        "file_id",
        "name",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("lines", "invalid_lines", "blank_lines")],
    )


CNPJ_VALIDATION_SQL = """
WITH ids AS (
  SELECT 'companies' AS source, cnpj, count(*) AS rows FROM companies WHERE cnpj IS NOT NULL GROUP BY cnpj
  UNION ALL
  SELECT 'partners' AS source, cnpj, count(*) AS rows FROM partners WHERE cnpj IS NOT NULL GROUP BY cnpj
), d AS (
  SELECT source, cnpj, rows, regexp_matches(cnpj, '^[0-9]{14}$') AS shaped FROM ids
), c AS (
  SELECT source, cnpj, rows, shaped,
    CASE WHEN shaped THEN
      (5*CAST(substr(cnpj,1,1) AS INT) + 4*CAST(substr(cnpj,2,1) AS INT) + 3*CAST(substr(cnpj,3,1) AS INT)
       + 2*CAST(substr(cnpj,4,1) AS INT) + 9*CAST(substr(cnpj,5,1) AS INT) + 8*CAST(substr(cnpj,6,1) AS INT)
       + 7*CAST(substr(cnpj,7,1) AS INT) + 6*CAST(substr(cnpj,8,1) AS INT) + 5*CAST(substr(cnpj,9,1) AS INT)
       + 4*CAST(substr(cnpj,10,1) AS INT) + 3*CAST(substr(cnpj,11,1) AS INT) + 2*CAST(substr(cnpj,12,1) AS INT)) % 11
    END AS r1,
    CASE WHEN shaped THEN
      (6*CAST(substr(cnpj,1,1) AS INT) + 5*CAST(substr(cnpj,2,1) AS INT) + 4*CAST(substr(cnpj,3,1) AS INT)
       + 3*CAST(substr(cnpj,4,1) AS INT) + 2*CAST(substr(cnpj,5,1) AS INT) + 9*CAST(substr(cnpj,6,1) AS INT)
       + 8*CAST(substr(cnpj,7,1) AS INT) + 7*CAST(substr(cnpj,8,1) AS INT) + 6*CAST(substr(cnpj,9,1) AS INT)
       + 5*CAST(substr(cnpj,10,1) AS INT) + 4*CAST(substr(cnpj,11,1) AS INT) + 3*CAST(substr(cnpj,12,1) AS INT)
       + 2*CAST(substr(cnpj,13,1) AS INT)) % 11
    END AS r2
  FROM d
)
SELECT source, cnpj, rows FROM c
WHERE NOT shaped
   OR CAST(substr(cnpj,13,1) AS INT) <> CASE WHEN r1 < 2 THEN 0 ELSE 11 - r1 END
   OR CAST(substr(cnpj,14,1) AS INT) <> CASE WHEN r2 < 2 THEN 0 ELSE 11 - r2 END
"""

FOREIGN_CODE_VARIANTS_SQL = """
SELECT codigo_qualificacao_socio, count(*) AS rows FROM partners
WHERE codigo_qualificacao_socio IS NOT NULL AND codigo_qualificacao_socio <> 'foreign'
  AND lower(regexp_replace(codigo_qualificacao_socio, '^\\s+|\\s+$', '', 'g')) = 'foreign'
GROUP BY codigo_qualificacao_socio
"""

ORPHAN_PARTNERS_SQL = """
SELECT cnpj, count(*) AS qtde_socios FROM partners p
WHERE cnpj IS NULL OR NOT EXISTS (SELECT 1 FROM companies c WHERE c.cnpj = p.cnpj)
GROUP BY cnpj
"""

COMPANIES_WITHOUT_PARTNERS_SQL = """
SELECT cnpj, count(*) AS company_rows FROM companies c
WHERE cnpj IS NOT NULL AND NOT EXISTS (SELECT 1 FROM partners p WHERE p.cnpj = c.cnpj)
GROUP BY cnpj
"""

COMPANY_DUPLICATE_IDS_SQL = """
SELECT cnpj, rows, distinct_rows, codes > 1 AS conflicting FROM (
  SELECT cnpj, sum(n) AS rows, count(*) AS distinct_rows,
         count(DISTINCT coalesce('v' || cod_porte, 'n')) AS codes
  FROM (SELECT cnpj, razao_social, natureza_juridica, qualificacao_responsavel, capital_social, cod_porte,
               count(*) AS n
        FROM companies WHERE cnpj IS NOT NULL
        GROUP BY ALL) t
  GROUP BY cnpj) s
WHERE rows >= 2
"""

PARTNER_DUPLICATE_ROWS_SQL = """
SELECT cnpj, tipo_socio, nome_socio, documento_socio, codigo_qualificacao_socio, count(*) AS copies
FROM partners GROUP BY ALL HAVING count(*) >= 2
"""

BRONZE_ENCODING_CHECK_SQL = """
SELECT f.file_id, f.name,
       coalesce(l.lines, 0) AS lines,
       coalesce(l.invalid_lines, 0) AS invalid_lines,
       coalesce(l.blank_lines, 0) AS blank_lines
FROM bronze_files f
LEFT JOIN (
  SELECT file_id, count(*) AS lines,
         count(*) FILTER (WHERE NOT utf8_ok) AS invalid_lines,
         count(*) FILTER (WHERE octet_length(line) = 0 OR line = '\\x0D'::BLOB) AS blank_lines
  FROM (SELECT file_id, line, try(decode(line)) IS NOT NULL AS utf8_ok FROM bronze_lines) b
  GROUP BY file_id
) l ON f.file_id = l.file_id
"""


# Size codes a company can carry as written.
SIZE_CODES = ("00", "01", "03", "05")


def _digits_id(cnpj):
    # digits of an id, left-padded to 14, when it has between 1 and 14 digits
    digits = F.regexp_replace(cnpj, "[^0-9]", "")
    return F.when((F.length(digits) >= 1) & (F.length(digits) <= 14), F.lpad(digits, 14, "0"))


def size_code_variants(companies: DataFrame) -> DataFrame:
    """Size codes that are not a valid code as written but become one once trimmed and zero-padded.

    Such companies never meet the target rule, which compares the code exactly.
    """
    code = F.col("cod_porte")
    trimmed = F.trim(code)
    resembles = F.when(trimmed.rlike("^[0-9]{1,2}\\z"), F.lpad(trimmed, 2, "0"))
    return (
        companies.select("cod_porte")
        .filter(code.isNotNull() & ~code.isin(*SIZE_CODES))
        .withColumn("resembles", resembles)
        .filter(F.col("resembles").isin(*SIZE_CODES))
        .groupBy("cod_porte", "resembles")
        .agg(F.count(F.lit(1)).alias("company_rows"))
    )


def rescuable_orphan_ids(partners: DataFrame, companies: DataFrame) -> DataFrame:
    """Orphan partner ids that match company ids once both are reduced to 14 digits.

    Ids that lost leading zeros or carry punctuation or spaces are the usual
    cause. One row per orphan id (non-NULL) with its digit form, its partner
    rows and how many distinct company ids share that digit form.
    """
    known = companies.select("cnpj").filter(F.col("cnpj").isNotNull()).distinct()
    orphans = (
        partners.select("cnpj")
        .filter(F.col("cnpj").isNotNull())
        .groupBy("cnpj")
        .agg(F.count(F.lit(1)).alias("partner_rows"))
        .join(known, "cnpj", "left_anti")
        .withColumn("normalized_cnpj", _digits_id(F.col("cnpj")))
        .filter(F.col("normalized_cnpj").isNotNull())
    )
    forms = (
        known.withColumn("normalized_cnpj", _digits_id(F.col("cnpj")))
        .filter(F.col("normalized_cnpj").isNotNull())
        .groupBy("normalized_cnpj")
        .agg(F.count(F.lit(1)).alias("company_matches"))
    )
    return orphans.join(forms, "normalized_cnpj").select("cnpj", "normalized_cnpj", "partner_rows", "company_matches")


def partner_name_variants(partners: DataFrame) -> DataFrame:
    """Unmasked documents written with more than one partner name.

    spellings counts distinct non-NULL names as written; folded_spellings counts
    them after trimming and upper-casing, so 1 means the variants differ only in
    case or surrounding spaces.
    """
    doc, name = F.col("documento_socio"), F.col("nome_socio")
    names = (
        partners.filter(doc.isNotNull() & ~doc.contains("*"))
        .groupBy("documento_socio", "nome_socio")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_doc = names.groupBy("documento_socio").agg(
        F.count(name).alias("spellings"),
        F.count_distinct(F.upper(F.trim(name))).alias("folded_spellings"),
        F.sum("_n").cast("bigint").alias("rows"),
    )
    return per_doc.filter(F.col("spellings") > 1)


SIZE_CODE_VARIANTS_SQL = """
SELECT cod_porte, lpad(trim(cod_porte), 2, '0') AS resembles, count(*) AS company_rows
FROM companies
WHERE cod_porte IS NOT NULL AND cod_porte NOT IN ('00', '01', '03', '05')
  AND regexp_full_match(trim(cod_porte), '[0-9]{1,2}')
  AND lpad(trim(cod_porte), 2, '0') IN ('00', '01', '03', '05')
GROUP BY ALL
"""

RESCUABLE_ORPHAN_IDS_SQL = """
WITH known AS (SELECT DISTINCT cnpj FROM companies WHERE cnpj IS NOT NULL),
norm AS (
  SELECT cnpj, CASE WHEN length(regexp_replace(cnpj, '[^0-9]', '', 'g')) BETWEEN 1 AND 14
                    THEN lpad(regexp_replace(cnpj, '[^0-9]', '', 'g'), 14, '0') END AS normalized_cnpj
  FROM known),
forms AS (SELECT normalized_cnpj, count(*) AS company_matches FROM norm
          WHERE normalized_cnpj IS NOT NULL GROUP BY normalized_cnpj),
orphans AS (
  SELECT cnpj, count(*) AS partner_rows FROM partners p
  WHERE cnpj IS NOT NULL AND cnpj NOT IN (SELECT cnpj FROM known) GROUP BY cnpj)
SELECT o.cnpj, f.normalized_cnpj, o.partner_rows, f.company_matches
FROM orphans o
JOIN forms f ON f.normalized_cnpj = CASE WHEN length(regexp_replace(o.cnpj, '[^0-9]', '', 'g')) BETWEEN 1 AND 14
                    THEN lpad(regexp_replace(o.cnpj, '[^0-9]', '', 'g'), 14, '0') END
"""

PARTNER_NAME_VARIANTS_SQL = """
SELECT documento_socio, count(DISTINCT nome_socio) AS spellings,
       count(DISTINCT upper(trim(nome_socio))) AS folded_spellings, count(*) AS rows
FROM partners
WHERE documento_socio IS NOT NULL AND NOT contains(documento_socio, '*')
GROUP BY documento_socio
HAVING count(DISTINCT nome_socio) > 1
"""
