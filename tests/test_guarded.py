"""Refreshes that pass over implausible deliveries. All file contents are made up for the tests."""

import datetime as dt
import os
from collections import Counter

from partnerlake.plans import folder_runs as fr
from partnerlake.plans.guarded import accept_snapshots, guarded_refresh
from partnerlake.plans.refresh import Workspace
from partnerlake.plans.silver import bronze_view

COMPANY, PARTNER = b"%d;Made up Ltda;2062;49;100.0;03", b"%d;2;Made up person;%d;49"


def _at(day):
    return dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)


def _view(spark, contents):
    """Bronze with one file per (name, day, data lines)."""
    files = [(i, name, _at(day), 1) for i, (name, day, _) in enumerate(contents)]
    lines = [(i, n, line) for i, (_, _, data) in enumerate(contents) for n, line in enumerate([b"header", *data] if data else [], 1)]
    return bronze_view(
        spark,
        None,
        spark.createDataFrame(files, "file_id bigint, name string, modified_at timestamp, length bigint"),
        spark.createDataFrame(lines, "file_id bigint, line_no bigint, line binary"),
    )


def test_each_snapshot_is_measured_against_the_last_accepted_one(spark):
    sizes = [(0, 0), (100, 11), (100, 10), (49, 0), (50, 0), (30, 0), (14, 0), (15, 0)]
    rows = [("socio", _at(i + 1), "socio_1.csv", i, data, bad) for i, (data, bad) in enumerate(sizes)]
    rows += [("empresas", _at(9), "empresas_1.csv", 100, 5, 0)]
    counted = spark.createDataFrame(
        rows[::-1], "category string, modified_at timestamp, name string, file_id bigint, data_lines bigint, bad_lines bigint"
    )
    accepted = sorted(r["file_id"] for r in accept_snapshots(counted, 0.1, 0.5).collect() if r["accepted"])
    assert accepted == [2, 4, 5, 7, 100]


def test_bad_deliveries_replace_nothing(spark, scratch):
    companies = [COMPANY % i for i in range(10)]
    partners = [PARTNER % (i, i) for i in range(10)]
    good = [("empresas_1.csv", 1, companies), ("empresas_2.csv", 2, companies[:4]), ("empresas_3.csv", 3, [])]
    ws = Workspace.under(scratch)
    garbled = ("socio_1.csv", 1, [b"no fields"] * 10)
    verdicts = {r["file_id"]: r for r in guarded_refresh(spark, _view(spark, [*good, garbled]), ws).collect()}
    assert [verdicts[i]["accepted"] for i in range(4)] == [True, False, False, False]
    assert (verdicts[3]["data_lines"], verdicts[3]["bad_lines"]) == (10, 10)
    assert not os.path.exists(ws.gold) and not os.path.exists(f"{ws.silver}/empresa")
    view = _view(spark, [*good, garbled, ("socio_2.csv", 2, partners), ("socio_3.csv", 3, partners[:1])])
    assert sorted(r["file_id"] for r in guarded_refresh(spark, view, ws).collect() if r["in_use"]) == [0, 4]
    assert spark.table("gold_empresas").count() == spark.table("empresa").count() == spark.table("socio").count() == 10


def test_stored_tables(spark, tables_dir):
    rows = fr.guarded_refresh(spark, tables_dir).collect()
    data = Counter(r["file_id"] for scan in (fr.company_csv_scan, fr.partner_csv_scan) for r in scan(spark, tables_dir).collect())
    bad = Counter(
        r["file_id"] for scan in (fr.company_line_quarantine, fr.partner_line_quarantine) for r in scan(spark, tables_dir).collect()
    )
    order = {r["file_id"]: (r["category"], r["modified_at"], r["name"], r["file_id"]) for r in fr.snapshot_filter(spark, tables_dir).collect()}
    assert {r["file_id"] for r in rows} == set(order)
    last = {}
    want = {}
    for i in sorted(order, key=order.get):
        before = last.get(order[i][0])
        want[i] = data[i] > 0 and 10 * bad[i] <= data[i] and (before is None or 2 * data[i] >= data[before])
        if want[i]:
            last[order[i][0]] = i
    for r in rows:
        i = r["file_id"]
        assert tuple(r) == (i, order[i][0], data[i], bad[i], want[i], i in last.values())
