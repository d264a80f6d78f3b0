"""Periods of the Gold profile against the profile rebuilt at every delivery."""

import brute_force as bf

from compare import assert_same, spark_rows
from partnerlake.plans import folder_runs as fr


def _gold(lines, companies, partners):
    sizes = {}
    for r in bf.parse(lines, {companies}, bf.COMPANY_TYPES):
        sizes.setdefault(r[2], set()).add(r[7])
    groups = {}
    for r in bf.parse(lines, {partners}, bf.PARTNER_TYPES):
        n, foreign = groups.get(r[2], (0, False))
        groups[r[2]] = (n + 1, foreign or r[6] == "foreign")
    return {c: (n, f, c is not None and n > 1 and "03" in sizes.get(c, ())) for c, (n, f) in groups.items()}


def test_profile_history(spark, tables_dir):
    files, lines = bf.read(tables_dir, "bronze_files"), bf.read(tables_dir, "bronze_lines")
    candidates = bf.candidates(files)
    golds = []
    for at in sorted({f["modified_at"] for f in files if f["file_id"] in candidates}):
        best = [bf.latest(files, category, at) for category in ("empresas", "socio")]
        if all(best):
            golds.append((at, _gold(lines, *[b["file_id"] for b in best])))
    want, running = [], {}
    for at, gold in [*golds, (None, {})]:
        for c in [c for c in running if gold.get(c) != running[c][0]]:
            state, since = running.pop(c)
            want.append((c, *state, since, at))
        for c, state in gold.items():
            running.setdefault(c, (state, at))
    assert_same(spark_rows(fr.profile_history(spark, tables_dir)), want)


def test_silver_partners_from_list(spark, tables_dir):
    files, lines = bf.read(tables_dir, "bronze_files"), bf.read(tables_dir, "bronze_lines")
    ids = {i for i, category in bf.candidates(files).items() if category == "socio"}
    rows = spark_rows(fr.silver_partners_from_list(spark, tables_dir))
    assert_same(rows, bf.parse(lines, ids, bf.PARTNER_TYPES))
    assert_same(spark_rows(spark.table("socio")), rows)
