"""Full documents of partners who are listed with a masked one.

Registries mask a person's document as `***456789**`: digits 4 to 9 stay
visible. Where the same name has a full document with these digits elsewhere,
that document is a candidate, and a single candidate is taken as the person's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MASKED = r"^\*\*\*[0-9]{6}\*\*\z"
FULL = r"^[0-9]{11}\z"


def masked_partner_matches(partners: DataFrame) -> DataFrame:
    """Per masked document and name: partner rows, candidates, and the full document if it is the only one.

    Names compare in upper case without outer spaces. Both sides are reduced to
    one row per name and visible digits before the join, so no name is hot there.
    """
    document = F.col("documento_socio")
    rows = partners.select("documento_socio", F.trim(F.upper("nome_socio")).alias("nome"), F.substring(document, 4, 6).alias("_visible"))
    masked = rows.filter(document.rlike(MASKED)).groupBy("documento_socio", "nome", "_visible").agg(F.count(F.lit(1)).alias("partner_rows"))
    known = (
        rows.filter(document.rlike(FULL) & F.col("nome").isNotNull())
        .distinct()
        .groupBy("nome", "_visible")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("documento_socio").alias("_document"))
    )
    return masked.join(known, ["nome", "_visible"], "left").select(
        "documento_socio",
        "nome",
        "partner_rows",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("_n") == 1, F.col("_document")).alias("documento_completo"),
    )


MASKED_PARTNER_MATCHES_SQL = """
WITH p AS (SELECT documento_socio AS d, trim(upper(nome_socio), ' ') AS nome FROM partners),
m AS (SELECT d, nome, count(*) AS partner_rows FROM p WHERE regexp_full_match(d, '\\*{3}[0-9]{6}\\*{2}') GROUP BY d, nome),
f AS (SELECT DISTINCT d, nome FROM p WHERE regexp_full_match(d, '[0-9]{11}'))
SELECT m.d AS documento_socio, m.nome, any_value(partner_rows) AS partner_rows, count(f.d) AS candidates,
       CASE WHEN count(f.d) = 1 THEN min(f.d) END AS documento_completo
FROM m LEFT JOIN f ON m.nome = f.nome AND substr(m.d, 4, 6) = substr(f.d, 4, 6)
GROUP BY m.d, m.nome
"""
