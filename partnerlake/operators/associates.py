"""Persons who are partners together in several companies.

Pairing all partners of each company would cost the square of the largest one.
Two persons in two or more common companies also have a pair of companies in
common, so persons with few companies are grouped by the pairs of their
companies: all who meet in such a group belong to the result. Only persons with
many companies, of whom there can't be many, are paired company by company.
Persons and companies are numbered first, as the pairs are many more than the
rows and numbers take far less room in them than documents and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlake.operators.skew import salted_join
from partnerlake.session import materialize, numbered

# Persons in more companies than this are paired company by company.
FEW_COMPANIES = 16


def partner_associates(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Pairs of person documents that are partners of two or more common companies, and how many those are.

    Masked documents, which may stand for several persons, and ids that no
    company row has are left out. Repeated rows count once.
    """
    document = F.col("documento_socio")
    links = partners.filter((F.col("tipo_socio") == 2) & ~document.contains("*") & F.col("cnpj").isNotNull())
    links = links.select(document.alias("document"), "cnpj").distinct()
    links = salted_join(links, numbered(companies.select("cnpj").filter(F.col("cnpj").isNotNull()).distinct(), "company"), "cnpj")
    links = materialize(links.select("document", "company"), "document-companies")
    persons = numbered(links.groupBy("document").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "person")
    many = (F.col("n") > FEW_COMPANIES).alias("many")
    links = materialize(salted_join(links, persons, "document").select("person", "company", many), "person-companies")
    found = materialize(_by_company_pairs(links.filter("NOT many")).unionByName(_by_company(links)), "associates")
    for end in ("person_a", "person_b"):
        found = salted_join(found, persons.select(F.col("person").alias(end), F.col("document").alias(f"{end}_document")), end)
    ends = F.col("person_a_document"), F.col("person_b_document")
    return found.select(F.least(*ends).alias("person_a"), F.greatest(*ends).alias("person_b"), "shared_companies")


def _by_company_pairs(links: DataFrame) -> DataFrame:
    """Pairs among persons with few companies."""
    ids = links.groupBy("person").agg(F.array_sort(F.collect_list("company")).alias("ids"))
    pairs = F.flatten(
        F.transform("ids", lambda a: F.transform(F.filter("ids", lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    )
    met = ids.select("person", F.explode(pairs).alias("companies"))
    # nearly all pairs of companies have one person only: these are dropped after a single shuffle
    persons = F.count(F.lit(1)).over(Window.partitionBy("companies"))
    met = materialize(met.withColumn("persons", persons).filter("persons > 1").drop("persons"), "shared-company-pairs")
    shared = salted_join(met.withColumnRenamed("person", "person_a"), met.withColumnRenamed("person", "person_b"), "companies")
    found = shared.filter("person_a < person_b").groupBy("person_a", "person_b").agg(F.count(F.lit(1)).alias("n"))
    # s common companies make n = s * (s - 1) / 2 common pairs
    return found.select("person_a", "person_b", F.round((1 + F.sqrt(1 + 8 * F.col("n"))) / 2).cast("long").alias("shared_companies"))


def _by_company(links: DataFrame) -> DataFrame:
    """Pairs with a person who has many companies."""
    busy = links.filter("many").select(F.col("person").alias("busy"), "company")
    met = salted_join(links, busy, "company").filter((F.col("person") < F.col("busy")) | ((F.col("person") > F.col("busy")) & ~F.col("many")))
    ends = F.least("person", "busy").alias("person_a"), F.greatest("person", "busy").alias("person_b")
    return met.groupBy(*ends).agg(F.count(F.lit(1)).alias("shared_companies")).filter("shared_companies > 1")


PARTNER_ASSOCIATES_SQL = """
WITH links AS (
  SELECT DISTINCT documento_socio AS person, cnpj
  FROM partners
  WHERE tipo_socio = 2 AND NOT contains(documento_socio, '*') AND cnpj IN (SELECT cnpj FROM companies WHERE cnpj IS NOT NULL))
SELECT a.person AS person_a, b.person AS person_b, count(*) AS shared_companies
FROM links a JOIN links b ON a.cnpj = b.cnpj AND a.person < b.person
GROUP BY ALL
HAVING count(*) > 1
"""
