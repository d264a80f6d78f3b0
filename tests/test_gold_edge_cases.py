"""Gold profile edge cases: NULLs, orphans, duplicates and the strict threshold."""

from compare import assert_same, spark_rows
from partnerlake.operators.profile import company_left_join, gold_profile

# (cnpj, company size codes, partner role codes) made up for the test
CASES = [
    ("00000001", ["03"], ["49", "foreign"]),
    ("00000002", ["03"], ["49"]),
    ("00000003", ["01"], ["49", "Foreign"]),
    ("00000004", [None], [None, None]),
    ("00000005", ["03"], []),
    ("00000006", [], ["foreign", "49"]),
    ("00000007", ["03", "05"], ["49", "22"]),
    ("00000008", ["3"], ["49", "22"]),
    ("00000009", ["03"], ["49", "49"]),
    (None, ["03"], ["49", "49"]),
]

EXPECTED = [
    ("00000001", 2, True, True),
    ("00000002", 1, False, False),
    ("00000003", 2, False, False),
    ("00000004", 2, False, False),
    ("00000006", 2, True, False),
    ("00000007", 2, False, True),
    ("00000007", 2, False, False),
    ("00000008", 2, False, False),
    ("00000009", 2, False, True),
    (None, 2, False, False),
]


def _tables(spark):
    companies = [(c, "N", 2062, 49, 1.0, s) for c, sizes, _ in CASES for s in sizes]
    partners = [(c, 2, "P", "00000000000", code) for c, _, codes in CASES for code in codes]
    cdf = spark.createDataFrame(
        companies,
        "cnpj string, razao_social string, natureza_juridica int, qualificacao_responsavel int, "
        "capital_social float, cod_porte string",
    )
    pdf = spark.createDataFrame(
        partners, "cnpj string, tipo_socio int, nome_socio string, documento_socio string, codigo_qualificacao_socio string"
    )
    return cdf, pdf


def test_gold_edge_cases(spark):
    companies, partners = _tables(spark)
    gold = gold_profile(partners, companies)
    assert gold.schema.simpleString() == (
        "struct<cnpj:string,qtde_socios:bigint,flag_socio_estrangeiro:boolean,doc_alvo:boolean>"
    )
    assert_same(spark_rows(gold), EXPECTED)


def test_left_join_keeps_orphans_and_fans_out(spark):
    companies, partners = _tables(spark)
    rows = company_left_join(partners, companies).collect()
    assert len(rows) == len(EXPECTED)
    orphan = [r for r in rows if r["cnpj"] == "00000006"][0]
    assert orphan["razao_social"] is None and orphan["qtde_socios"] == 2


def test_sum_of_counts_is_row_count(spark, tables_dir):
    from partnerlake.plans import folder_runs as fr

    partners = fr.table(spark, tables_dir, "partners")
    total = fr.partner_count(spark, tables_dir).agg({"qtde_socios": "sum"}).first()[0]
    assert total == partners.count()
    gold = fr.gold_profile_parameterized(spark, tables_dir)
    assert gold.filter("flag_socio_estrangeiro IS NULL OR doc_alvo IS NULL").count() == 0
