"""Persons who share companies, on rows worked out by hand and against SQL on random ones."""

import random

import duckdb

from partnerlake.operators import associates
from partnerlake.operators.associates import FEW_COMPANIES, PARTNER_ASSOCIATES_SQL, partner_associates
from partnerlake.operators.skew import salted_join

PARTNERS = "cnpj string, tipo_socio int, documento_socio string"


def _found(spark, companies, partners):
    rows = partner_associates(
        spark.createDataFrame([(c,) for c in companies], "cnpj string"), spark.createDataFrame(partners, PARTNERS)
    ).collect()
    assert len(rows) == len({(r["person_a"], r["person_b"]) for r in rows})
    return {(r["person_a"], r["person_b"]): r["shared_companies"] for r in rows}


def test_worked_example(spark):
    people = {"A": ["p1", "p2", "p3", "p1"], "B": ["p2", "p1", None], "C": ["p3", "***1**"], "D": ["p3", "***1**"], "unknown": ["p1", "p3"]}
    partners = [(c, 2, p) for c, ps in people.items() for p in ps]
    partners += [("B", 1, "p3"), (None, 2, "p1"), (None, 2, "p3"), ("C", None, "p1"), ("D", 3, "p1")]
    assert _found(spark, ["A", "B", "B", "C", "D", None], partners) == {("p1", "p2"): 2}


def test_no_rows(spark):
    assert _found(spark, [], []) == {}
    assert _found(spark, ["A"], [("A", 2, "p1"), ("A", 2, "p2")]) == {}


def test_busy_persons_and_a_large_company_against_sql(spark):
    rng = random.Random(5)
    companies = [f"c{i}" for i in range(60)]
    partners = [("c0", 2, f"p{i}") for i in range(120)]
    partners += [(rng.choice(companies), 2, f"p{rng.randrange(120)}") for _ in range(300)]
    for busy in ("p3", "p50", "p7"):  # p3 and p50 are above the bound, p7 is at it
        many = FEW_COMPANIES if busy == "p7" else 3 * FEW_COMPANIES
        partners = [p for p in partners if p[2] != busy] + [(c, 2, busy) for c in companies[:many]]
    con = duckdb.connect()
    con.execute("CREATE TABLE companies (cnpj text)")
    con.execute("CREATE TABLE partners (cnpj text, tipo_socio int, documento_socio text)")
    con.executemany("INSERT INTO companies VALUES (?)", [(c,) for c in companies])
    con.executemany("INSERT INTO partners VALUES (?, ?, ?)", partners)
    want = {(a, b): n for a, b, n in con.sql(PARTNER_ASSOCIATES_SQL).fetchall()}
    assert len(want) > 200
    assert _found(spark, companies, partners) == want


def test_company_pairs_of_one_person_are_not_joined(spark, monkeypatch):
    joined = []

    def counted(large, per_key, key, how="inner"):
        if key == "companies":
            joined.append(large.count())
        return salted_join(large, per_key, key, how)

    monkeypatch.setattr(associates, "salted_join", counted)
    # ten persons with ten companies of their own, and two who share two of them
    partners = [(f"c{p}-{i}", 2, f"p{p}") for p in range(10) for i in range(10)]
    partners += [("c0-0", 2, "q"), ("c0-1", 2, "q")]
    assert _found(spark, [c for c, _, _ in partners], partners) == {("p0", "q"): 2}
    assert joined == [2]
