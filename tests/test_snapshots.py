"""Snapshot choice, Silver parsing of the latest snapshot, as-of Gold and diffs."""

import datetime as dt

import brute_force as bf
from pyspark.sql import functions as F
import pytest

from compare import assert_same, spark_rows
from partnerlake.operators import snapshots
from partnerlake.plans import folder_runs as fr
from partnerlake.plans.silver import bronze_view, parse_latest

UTC = dt.timezone.utc


def _files(spark, rows):
    data = [(i + 1, n, dt.datetime.fromtimestamp(t, UTC), 10) for i, (n, t) in enumerate(rows)]
    return spark.createDataFrame(data, "file_id bigint, name string, modified_at timestamp, length bigint")


LISTING = [
    ("empresas_20240101_000000.csv", 300),
    ("empresas_20240301_000000.csv", 200),
    ("Empresas_20240401_000000.csv", 400),
    ("empresas_20240501_000000.txt", 500),
    ("socio_20240101_000000.csv", 100),
    ("socio_20240102_000000.csv", 100),
    ("socios_20240601_000000.csv", 900),
    ("empresas_20240601_000000.csv.tmp", 900),
]


def test_latest_by_mtime_then_name(spark):
    got = {r["category"]: r["name"] for r in snapshots.latest_snapshot(_files(spark, LISTING)).collect()}
    assert got == {"empresas": "empresas_20240101_000000.csv", "socio": "socio_20240102_000000.csv"}


def test_candidates(spark):
    names = {r["name"] for r in snapshots.snapshot_filter(_files(spark, LISTING)).collect()}
    assert names == {n for n, _ in LISTING[:2] + LISTING[4:6]}


def test_no_candidate_raises(spark):
    files = _files(spark, [("Empresas_x.csv", 1), ("socio_x.csv", 1)])
    with pytest.raises(FileNotFoundError):
        snapshots.pick_snapshot_ids(files, "empresas")


def test_ranking_and_name_time(spark):
    got = snapshots.snapshot_ranking(_files(spark, LISTING)).collect()
    by_name = {r["name"]: (r["recency"], r["name_time"]) for r in got}
    assert by_name["empresas_20240101_000000.csv"][0] == 1
    assert by_name["empresas_20240301_000000.csv"] == (2, dt.datetime(2024, 3, 1))
    assert by_name["socio_20240102_000000.csv"][0] == 1 and by_name["socio_20240101_000000.csv"][0] == 2


def test_ranking_matches_sort(spark, tables_dir):
    got = spark_rows(fr.snapshot_ranking(spark, tables_dir), ["category", "file_id", "recency"])
    assert_same(got, bf.ranking(bf.read(tables_dir, "bronze_files")))


def test_ranking_many_partitions(spark):
    # more files than partitions, with shared times, so groups span partitions
    rows = [(f"{'empresas' if i % 3 else 'socio'}_{i:05d}.csv", i // 7) for i in range(3000)]
    files = _files(spark, rows).repartition(13)
    got = spark_rows(snapshots.snapshot_ranking(files), ["category", "file_id", "recency"])
    plain = [dict(file_id=i + 1, name=n, modified_at=dt.datetime.fromtimestamp(t, UTC)) for i, (n, t) in enumerate(rows)]
    assert_same(got, bf.ranking(plain))


@pytest.mark.parametrize("category,types", [("empresas", bf.COMPANY_TYPES), ("socio", bf.PARTNER_TYPES)])
def test_silver_is_latest_file_only(spark, tables_dir, category, types):
    files, lines = bf.read(tables_dir, "bronze_files"), bf.read(tables_dir, "bronze_lines")
    best = bf.latest(files, category)
    want = [r[2:] for r in bf.parse(lines, {best["file_id"]}, types)]
    query = fr.silver_companies if category == "empresas" else fr.silver_partners
    assert_same(spark_rows(query(spark, tables_dir)), want, digits=2)
    serving = "empresa" if category == "empresas" else "socio"
    assert_same(spark_rows(spark.table(serving)), want, digits=2)


def test_silver_from_list_is_union(spark, tables_dir):
    files, lines = bf.read(tables_dir, "bronze_files"), bf.read(tables_dir, "bronze_lines")
    ids = {fid for fid, c in bf.candidates(files).items() if c == "empresas"}
    assert_same(spark_rows(fr.silver_companies_from_list(spark, tables_dir)), bf.parse(lines, ids, bf.COMPANY_TYPES), 2)


def test_listed_non_candidate_raises(spark, tables_dir):
    files = bf.read(tables_dir, "bronze_files")
    other = [f["file_id"] for f in files if bf.candidates(files).get(f["file_id"]) != "empresas"]
    with pytest.raises(ValueError):
        fr.parse_listed_companies(spark, tables_dir, other[:1])


def test_gold_as_of(spark, tables_dir):
    files, lines = bf.read(tables_dir, "bronze_files"), bf.read(tables_dir, "bronze_lines")
    t = dt.datetime(2024, 9, 1, tzinfo=UTC)
    c, p = bf.latest(files, "empresas", t), bf.latest(files, "socio", t)
    if c is None or p is None:
        with pytest.raises(FileNotFoundError):
            fr.gold_as_of(spark, tables_dir).collect()
        return
    companies = [r[2:] for r in bf.parse(lines, {c["file_id"]}, bf.COMPANY_TYPES)]
    partners = [r[2:] for r in bf.parse(lines, {p["file_id"]}, bf.PARTNER_TYPES)]
    assert_same(spark_rows(fr.gold_as_of(spark, tables_dir)), bf.gold(partners, companies))


def test_snapshot_diff(spark, tables_dir):
    files, lines = bf.read(tables_dir, "bronze_files"), bf.read(tables_dir, "bronze_lines")
    cands = sorted(
        (f for f in files if bf.candidates(files).get(f["file_id"]) == "empresas"),
        key=lambda f: (f["modified_at"], f["name"].encode()),
    )
    new, old = cands[-1], cands[-2]
    from collections import Counter, defaultdict

    def rows(fid):
        out = defaultdict(Counter)
        for r in bf.parse(lines, {fid}, bf.COMPANY_TYPES):
            if r[2] is not None:
                out[r[2]][r[2:]] += 1
        return out

    o, n = rows(old["file_id"]), rows(new["file_id"])
    want = []
    for cnpj in set(o) | set(n):
        if o.get(cnpj) == n.get(cnpj):
            continue
        change = "added" if cnpj not in o else "removed" if cnpj not in n else "changed"
        want.append((cnpj, change, sum(o.get(cnpj, Counter()).values()), sum(n.get(cnpj, Counter()).values())))
    assert_same(spark_rows(fr.snapshot_diff_companies(spark, tables_dir)), want)


def test_latest_reads_one_file(spark, tables_dir):
    view = bronze_view(spark, None, fr.table(spark, tables_dir, "bronze_files"), fr.table(spark, tables_dir, "bronze_lines"))
    plan = parse_latest(view, "empresas")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "file_id" in plan


def test_listed_frame_with_non_candidate_raises(spark, tables_dir):
    from partnerlake.plans.silver import parse_listed

    view = bronze_view(spark, None, fr.table(spark, tables_dir, "bronze_files"), fr.table(spark, tables_dir, "bronze_lines"))
    ids = fr.table(spark, tables_dir, "bronze_files").select("file_id")
    with pytest.raises(ValueError):
        parse_listed(view, "empresas", ids)


def test_name_time_rejects_invalid_times(spark):
    from partnerlake.functions.naming import name_time

    names = ["socio_20240229_235959.csv", "socio_20230229_000000.csv", "socio_20240101_240000.csv",
             "socio_20240101_235960.csv", "socio_2024_01.csv", "socio_20240101_000000.csv.tmp"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r["name"]: r["t"] for r in df.select("name", name_time(F.col("name")).alias("t")).collect()}
    assert got["socio_20240229_235959.csv"] == dt.datetime(2024, 2, 29, 23, 59, 59)
    assert all(got[n] is None for n in names[1:])


def test_gold_change_log(spark, tables_dir):
    from collections import Counter, defaultdict

    files, lines = bf.read(tables_dir, "bronze_files"), bf.read(tables_dir, "bronze_lines")

    def two_latest(category):
        cands = sorted(
            (f for f in files if bf.candidates(files).get(f["file_id"]) == category),
            key=lambda f: (f["modified_at"], f["name"].encode()),
        )
        return cands[-1]["file_id"], (cands[-2]["file_id"] if len(cands) > 1 else cands[-1]["file_id"])

    (c_new, c_old), (p_new, p_old) = two_latest("empresas"), two_latest("socio")

    def gold(c, p):
        comp = [r[2:] for r in bf.parse(lines, {c}, bf.COMPANY_TYPES)]
        part = [r[2:] for r in bf.parse(lines, {p}, bf.PARTNER_TYPES)]
        out = defaultdict(Counter)
        for row in bf.gold(part, comp):
            out[row[0]][row] += 1
        return out

    o, n = gold(c_old, p_old), gold(c_new, p_new)
    want = []
    for k in set(o) | set(n):
        if o.get(k) != n.get(k):
            change = "added" if k not in o else "removed" if k not in n else "changed"
            want.append((k, change, sum(o.get(k, Counter()).values()), sum(n.get(k, Counter()).values())))
    assert_same(spark_rows(fr.gold_change_log(spark, tables_dir)), want)
