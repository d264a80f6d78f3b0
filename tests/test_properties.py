"""Properties of the Gold profile over generated inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import assert_same, spark_rows
from partnerlake.operators.profile import gold_profile, partner_count

IDS = st.one_of(st.none(), st.sampled_from(["00000001", "00000002", "00000003", " 00000001", "1", "00000000000000"]))
CODES = st.one_of(st.none(), st.sampled_from(["foreign", "Foreign", " foreign", "49", ""]))
SIZES = st.one_of(st.none(), st.sampled_from(["03", "3", " 03", "01", "05"]))

PARTNER_DDL = "cnpj string, tipo_socio int, nome_socio string, documento_socio string, codigo_qualificacao_socio string"
COMPANY_DDL = (
    "cnpj string, razao_social string, natureza_juridica int, qualificacao_responsavel int, "
    "capital_social float, cod_porte string"
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    partners=st.lists(st.tuples(IDS, CODES), min_size=1, max_size=40),
    companies=st.lists(st.tuples(IDS, SIZES), max_size=15),
    parts=st.integers(min_value=1, max_value=7),
)
def test_gold_does_not_depend_on_partitioning(spark, partners, companies, parts):
    pdf = spark.createDataFrame([(c, 2, "P", "D", code) for c, code in partners], PARTNER_DDL)
    cdf = spark.createDataFrame([(c, "N", 1, 1, 1.0, s) for c, s in companies], COMPANY_DDL)
    one = gold_profile(pdf.coalesce(1), cdf.coalesce(1))
    many = gold_profile(pdf.repartition(parts), cdf.repartition(parts))
    assert_same(spark_rows(one), spark_rows(many))
    rows = one.collect()
    assert all(r["flag_socio_estrangeiro"] is not None and r["doc_alvo"] is not None for r in rows)
    assert all(r["qtde_socios"] >= 1 for r in rows)
    total = sum(r["qtde_socios"] for r in partner_count(pdf).collect())
    assert total == len(partners)
    if len({c for c, _ in companies if c is not None}) == len([c for c, _ in companies if c is not None]):
        # unique company ids: one Gold row per partner group
        assert len(rows) == len({c for c, _ in partners})
