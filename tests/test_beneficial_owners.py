"""Persons behind companies, against a plain breadth-first search."""

import brute_force as bf
from compare import assert_same, spark_rows

from partnerlake.operators.ownership import beneficial_owners
from partnerlake.plans import folder_runs as fr


def _search(companies, partners):
    known = {c["cnpj"] for c in companies} - {None}
    owners, persons = {}, {}
    for p in partners:
        cnpj, document = p["cnpj"], p["documento_socio"]
        if cnpj is not None and document is not None:
            if p["tipo_socio"] == 2:
                persons.setdefault(cnpj, set()).add(document)
            if p["tipo_socio"] == 1 and document in known:
                owners.setdefault(cnpj, set()).add(document)
    rows = []
    for cnpj in {p["cnpj"] for p in partners} - {None}:
        found, seen, level, depth = {}, {cnpj}, {cnpj}, 0
        while level:
            for through in sorted(level):
                for document in persons.get(through, ()):
                    found.setdefault(document, (depth, through))
            level = {o for c in level for o in owners.get(c, ())} - seen
            seen |= level
            depth += 1
        rows += [(cnpj, document, *nearest) for document, nearest in found.items()]
    return rows


def test_stored_tables(spark, tables_dir):
    want = _search(bf.read(tables_dir, "companies"), bf.read(tables_dir, "partners"))
    assert_same(spark_rows(fr.beneficial_owners(spark, tables_dir)), want)


def test_worked_example(spark):
    # A is owned by B and C, both by D, and D by A: a ring; E owns itself
    links = [("A", "B"), ("A", "C"), ("B", "D"), ("C", "D"), ("D", "A"), ("E", "E"), ("B", "unknown")]
    people = [("A", "p1"), ("B", "p2"), ("C", "p2"), ("D", "p3"), ("D", "p3"), ("E", "***1**"), ("D", None), (None, "p9")]
    partners = [(c, 1, o) for c, o in links] + [(c, 2, p) for c, p in people]
    table = spark.createDataFrame(partners, "cnpj string, tipo_socio int, documento_socio string")
    companies = spark.createDataFrame([(c,) for c in "ABCDE"], "cnpj string")
    got = {(r["cnpj"], r["documento_socio"]): (r["depth"], r["through_cnpj"]) for r in beneficial_owners(companies, table).collect()}
    assert got == {
        ("A", "p1"): (0, "A"), ("A", "p2"): (1, "B"), ("A", "p3"): (2, "D"),
        ("B", "p1"): (2, "A"), ("B", "p2"): (0, "B"), ("B", "p3"): (1, "D"),
        ("C", "p1"): (2, "A"), ("C", "p2"): (0, "C"), ("C", "p3"): (1, "D"),
        ("D", "p1"): (1, "A"), ("D", "p2"): (2, "B"), ("D", "p3"): (0, "D"), ("E", "***1**"): (0, "E"),
    }
