"""Ownership closure and shared-partner groups against breadth-first search and union-find."""

import brute_force as bf

from compare import assert_same, spark_rows
from partnerlake.operators import ownership
from partnerlake.plans import folder_runs as fr


def test_owner_edges(spark, tables_dir):
    want = bf.owner_edges(bf.read(tables_dir, "companies"), bf.read(tables_dir, "partners"))
    assert_same(spark_rows(fr.company_owner_edges(spark, tables_dir)), [(*k, v) for k, v in want.items()])


def test_ancestors(spark, tables_dir):
    edges = bf.owner_edges(bf.read(tables_dir, "companies"), bf.read(tables_dir, "partners"))
    want = [(*k, d) for k, d in bf.ancestors(edges).items()]
    assert_same(spark_rows(fr.ownership_ancestors(spark, tables_dir)), want)


def test_ancestors_with_cycle_and_chain(spark):
    pairs = [("b", "a"), ("c", "b"), ("a", "c"), ("d", "c"), ("e", "d"), ("x", "x")]
    edges = spark.createDataFrame([(o, w, 1) for o, w in pairs], "owner_cnpj string, owned_cnpj string, rows bigint")
    got = spark_rows(ownership.ownership_ancestors(edges))
    assert_same(got, [(*k, d) for k, d in bf.ancestors(pairs).items()])
    assert ("a", "a", 3) in got and ("x", "x", 1) in got and ("a", "e", 4) in got


def test_shared_partner_groups(spark, tables_dir):
    want = [(c, g, n) for c, (g, n) in bf.shared_partner_groups(bf.read(tables_dir, "partners")).items()]
    assert_same(spark_rows(fr.company_groups_by_shared_partner(spark, tables_dir)), want)


def test_groups_on_a_long_chain(spark):
    # company i shares document i with company i+1: one group of 40 spanning a path
    rows = []
    for i in range(40):
        rows.append((f"{i:03d}", 2, "n", f"D{i}", "49"))
        rows.append((f"{i + 1:03d}", 2, "n", f"D{i}", "49"))
    rows.append(("999", 2, "n", "***1**", "49"))
    rows.append(("998", 2, "n", None, "49"))
    partners = spark.createDataFrame(
        rows, "cnpj string, tipo_socio int, nome_socio string, documento_socio string, codigo_qualificacao_socio string"
    )
    got = {r["cnpj"]: (r["group_id"], r["group_size"]) for r in ownership.company_groups_by_shared_partner(partners).collect()}
    assert got["040"] == ("000", 41) and got["999"] == ("999", 1) and got["998"] == ("998", 1)


def test_groups_are_found_over_numbers(spark, monkeypatch):
    seen = []

    def labels(edges):
        seen.extend(kind for _, kind in edges.dtypes)
        return connected_labels(edges)

    connected_labels = ownership.connected_labels
    monkeypatch.setattr(ownership, "connected_labels", labels)
    # "10" is less than "9" in byte order, whatever their numbers are
    links = [("9", "x"), ("10", "x"), ("10", "y"), ("30", "y"), ("7", "z"), ("7", "z"), (None, "z")]
    partners = spark.createDataFrame(links, "cnpj string, documento_socio string")
    got = spark_rows(ownership.company_groups_by_shared_partner(partners))
    assert_same(got, [("9", "10", 3), ("10", "10", 3), ("30", "10", 3), ("7", "7", 1)])
    assert seen == ["bigint", "bigint"]


def test_labels_are_least_nodes(spark):
    import random

    from partnerlake.operators.ownership import connected_labels

    rng = random.Random(5)
    cases = [[("a", "b")], [("a", "c"), ("b", "c")]]
    cases += [[(str(rng.randrange(12)), str(rng.randrange(12))) for _ in range(rng.randrange(1, 10))] for _ in range(4)]
    for edges in cases:
        label = {n: n for e in edges for n in e}
        for _ in label:
            for u, v in edges:
                label[u] = label[v] = min(label[u], label[v])
        linked = {n for u, v in edges if u != v for n in (u, v)}
        got = {r["node"]: r["label"] for r in connected_labels(spark.createDataFrame(edges, "u string, v string")).collect()}
        assert got == {n: label[n] for n in linked}


def test_indirect_foreign_partners(spark, tables_dir):
    partners = bf.read(tables_dir, "partners")
    owners = {}
    for owner, owned in bf.owner_edges(bf.read(tables_dir, "companies"), partners):
        owners.setdefault(owned, set()).add(owner)
    direct = {r["cnpj"] for r in partners if r["codigo_qualificacao_socio"] == "foreign"}
    want = []
    for start in {r["cnpj"] for r in partners} - {None}:
        level, seen, depth = {start}, {start}, 0
        while level and not level & direct:
            level = {o for c in level for o in owners.get(c, ())} - seen
            seen |= level
            depth += 1
        want.append((start, depth, min(level & direct)) if level else (start, None, None))
    assert_same(spark_rows(fr.indirect_foreign_partners(spark, tables_dir)), want)


def test_foreign_partner_behind_a_ring(spark):
    # a owns b owns c owns a; f, with a foreign partner, owns a; g owns itself
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("f", "a"), ("g", "g")]
    rows = [(owned, 1, "n", owner, "49") for owner, owned in links] + [("f", 2, "n", "x", "foreign")]
    partners = spark.createDataFrame(
        rows, "cnpj string, tipo_socio int, nome_socio string, documento_socio string, codigo_qualificacao_socio string"
    )
    companies = spark.createDataFrame([(c,) for c in "abcfg"], "cnpj string")
    got = spark_rows(ownership.indirect_foreign_partners(companies, partners))
    assert sorted(got, key=str) == [("a", 1, "f"), ("b", 2, "f"), ("c", 3, "f"), ("f", 0, "f"), ("g", None, None)]
