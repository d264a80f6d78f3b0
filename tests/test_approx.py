"""Approximate reports stay within their stated error of the exact answers."""

import math
from collections import Counter, defaultdict

import brute_force as bf

from partnerlake.plans import folder_runs as fr


def test_percentiles_rank_error(spark, tables_dir):
    counts = sorted(Counter(p["cnpj"] for p in bf.read(tables_dir, "partners")).values())
    n = len(counts)
    got = {r["percentile"]: r["qtde_socios"] for r in fr.partner_count_percentiles(spark, tables_dir).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 0.999}
    for p, v in got.items():
        below = sum(1 for c in counts if c < v)
        at_or_below = sum(1 for c in counts if c <= v)
        slack = math.ceil(0.01 * n)
        assert v in counts
        assert below <= math.floor(p * n) + slack and at_or_below >= math.floor(p * n) - slack


def test_distinct_documents_within_five_percent(spark, tables_dir):
    sizes = defaultdict(list)
    for c in bf.read(tables_dir, "companies"):
        if c["cnpj"] is not None:
            sizes[c["cnpj"]].append(c["cod_porte"])
    exact = defaultdict(set)
    for p in bf.read(tables_dir, "partners"):
        if p["documento_socio"] is not None:
            for s in sizes.get(p["cnpj"], ()):
                exact[s].add(p["documento_socio"])
    got = {r["cod_porte"]: r["documents"] for r in fr.approx_distinct_documents_by_size(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for k, docs in exact.items():
        assert abs(got[k] - len(docs)) <= 0.05 * len(docs)
