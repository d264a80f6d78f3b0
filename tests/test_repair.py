"""Repaired tables and their Gold profile, against the rules applied row by row."""

import re

import brute_force as bf
from compare import assert_same, spark_rows

from partnerlake.plans import folder_runs as fr
from partnerlake.plans.repaired import repaired_gold_profile
from partnerlake.sources.tables import layer_scan

COMPANY = (
    "cnpj string, razao_social string, natureza_juridica int, qualificacao_responsavel int, capital_social float, cod_porte string"
)
PARTNER = "cnpj string, tipo_socio int, nome_socio string, documento_socio string, codigo_qualificacao_socio string"


def _id(cnpj):
    """The repaired id, or None if it can't name a company."""
    bare = re.sub(r"[\s./-]", "", cnpj or "").rjust(14, "0")
    if not re.fullmatch("[0-9]{14}", bare) or bare == "0" * 14:
        return None
    digits = [int(c) for c in bare]
    for n, weights in ((12, (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)), (13, (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2))):
        rest = sum(d * w for d, w in zip(digits, weights)) % 11
        if digits[n] != (0 if rest < 2 else 11 - rest):
            return None
    return bare


def _profile(companies, partners):
    small = {_id(c["cnpj"]) for c in companies if re.fullmatch(r"\s*0?3\s*", c["cod_porte"] or "")}
    rows = {}
    for p in partners:
        if _id(p["cnpj"]):
            code = p["codigo_qualificacao_socio"]
            foreign = (code or "").strip().lower() == "foreign"
            rest = (p["tipo_socio"], p["nome_socio"], p["documento_socio"], "foreign" if foreign else code)
            rows.setdefault(_id(p["cnpj"]), {})[rest] = foreign
    return [(i, len(r), any(r.values()), len(r) > 1 and i in small) for i, r in rows.items()]


def test_stored_tables(spark, tables_dir):
    got = fr.repaired_gold_profile(spark, tables_dir)
    assert_same(spark_rows(got), _profile(bf.read(tables_dir, "companies"), bf.read(tables_dir, "partners")))


def test_worked_example(spark, scratch):
    # 11.222.333/0001-81 and 191 are valid ids; all rows are made up
    companies = [(" 11.222.333/0001-81", "A", 1, 1, 1.0, "3 "), ("11222333000181", "A", 1, 1, 1.0, "01"), ("x", "B", 1, 1, 1.0, "03"), (None, "C", 1, 1, 1.0, None)]
    partners = [("11222333000181", 2, "P", "1", "49"), ("11222333/0001-81", 2, "P", "1", "49"), ("11222333000181", 2, "Q", None, "\tFOREIGN ")]
    partners += [("191", 1, "R", "2", None), ("0", 1, "R", "2", None), ("111222333000181", 1, "R", "2", "foreign"), (None, 1, "R", "2", None)]
    tables = spark.createDataFrame(companies, COMPANY), spark.createDataFrame(partners, PARTNER)
    got = repaired_gold_profile(spark, *tables, scratch)
    assert_same(spark_rows(got), [("11222333000181", 2, True, True), ("00000000000191", 1, False, False)])
    aside = layer_scan(spark, f"{scratch}/quarantine").select("source", "cnpj").collect()
    assert_same([tuple(r) for r in aside], [("companies", "x"), ("companies", None), ("partners", "0"), ("partners", "111222333000181"), ("partners", None)])
    again = repaired_gold_profile(spark, layer_scan(spark, f"{scratch}/companies"), layer_scan(spark, f"{scratch}/partners"), f"{scratch}/again")
    assert_same(spark_rows(again), spark_rows(got))
