"""Whole refresh from zipped deliveries: equality with Gold SQL, reruns, replacement, failure."""

import io
import os
import time
import zipfile

import pytest

from compare import assert_same, spark_rows
from partnerlake.operators.profile import GOLD_PROFILE_SQL
from partnerlake.plans.bronze import BronzeStore, landed_lines, read_ledger
from partnerlake.plans.refresh import Workspace, full_refresh
from partnerlake.session import qualified_path
from partnerlake.sources.inbox import list_inbox_folder
from partnerlake.sources.tables import layer_scan

COMPANIES_SQL = """
SELECT lpad(CAST(o_orderkey AS STRING), 8, '0') AS cnpj, 'EMPRESA ' || CAST(o_custkey AS STRING) AS razao_social,
       CAST(2000 + o_custkey % 100 AS INT) AS natureza_juridica, CAST(o_custkey % 70 AS INT) AS qualificacao_responsavel,
       CAST(o_totalprice AS FLOAT) AS capital_social, '0' || substr(o_orderpriority, 1, 1) AS cod_porte
FROM orders WHERE o_orderkey % 50 <> 0
"""
PARTNERS_SQL = """
SELECT lpad(CAST(l_orderkey AS STRING), 8, '0') AS cnpj, CAST(1 + l_linenumber % 3 AS INT) AS tipo_socio,
       'SOCIO ' || CAST(l_suppkey AS STRING) AS nome_socio, lpad(CAST(l_partkey AS STRING), 11, '0') AS documento_socio,
       CASE l_partkey % 20 WHEN 0 THEN 'foreign' WHEN 1 THEN NULL ELSE '49' END AS codigo_qualificacao_socio
FROM lineitem
"""


def _csv(rows, header):
    def cell(v):
        return "" if v is None else str(v)

    text = ";".join(header) + "\n" + "".join(";".join(cell(v) for v in r) + "\n" for r in rows)
    return text.encode("utf-8")


def _put_zip(folder, name, member, data, mtime):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr(member, data)
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())
    os.utime(path, (mtime, mtime))


@pytest.fixture(scope="module")
def derived(spark, data_root):
    d = f"{data_root}/sf0.001"
    spark.read.parquet(f"{d}/orders.parquet").createOrReplaceTempView("orders")
    spark.read.parquet(f"{d}/lineitem.parquet").createOrReplaceTempView("lineitem")
    companies = spark.sql(COMPANIES_SQL)
    partners = spark.sql(PARTNERS_SQL)
    return companies, partners, [tuple(r) for r in companies.collect()], [tuple(r) for r in partners.collect()]


def _expected_gold(spark, companies, partners):
    companies.createOrReplaceTempView("companies")
    partners.createOrReplaceTempView("partners")
    return spark_rows(spark.sql(GOLD_PROFILE_SQL), ["cnpj", "qtde_socios", "flag_socio_estrangeiro", "doc_alvo"])


def test_refresh_reruns_and_replacement(spark, scratch, derived):
    companies, partners, crow, prow = derived
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    _put_zip(inbox, "empresas_f1.zip", "dados/empresas.csv", _csv(crow, companies.columns), 1_000_000)
    _put_zip(inbox, "socios_f1.zip", "dados/socios.csv", _csv(prow, partners.columns), 1_000_000)
    ws = Workspace.under(os.path.join(scratch, "lake"))
    uri = qualified_path(spark, inbox)

    gold = full_refresh(spark, list_inbox_folder(spark, inbox), uri, ws)
    want = _expected_gold(spark, companies, partners)
    assert len(want) == 1473
    assert_same(spark_rows(gold), want)
    assert_same(spark_rows(spark.table("gold_empresas")), want)

    store = BronzeStore(ws.bronze)
    lines_before = landed_lines(spark, store).count()
    layer_files = sorted(
        (os.path.join(r, f), os.path.getmtime(os.path.join(r, f)))
        for top in (ws.silver, ws.gold, ws.serving)
        for r, _, fs in os.walk(top)
        for f in fs
    )
    full_refresh(spark, list_inbox_folder(spark, inbox), uri, ws)
    assert landed_lines(spark, store).count() == lines_before
    # no new delivery: no layer or serving file is rewritten
    assert layer_files == sorted(
        (os.path.join(r, f), os.path.getmtime(os.path.join(r, f)))
        for top in (ws.silver, ws.gold, ws.serving)
        for r, _, fs in os.walk(top)
        for f in fs
    )
    assert read_ledger(spark, store).count() == 2
    assert_same(spark_rows(spark.table("gold_empresas")), want)

    smaller = partners.filter("tipo_socio = 2")
    small_rows = [tuple(r) for r in smaller.collect()]
    time.sleep(1)
    _put_zip(inbox, "socios_f1_small.zip", "socios.csv", _csv(small_rows, partners.columns), 2_000_000)
    full_refresh(spark, list_inbox_folder(spark, inbox), uri, ws)
    assert_same(spark_rows(layer_scan(spark, f"{ws.silver}/socio")), small_rows)
    assert_same(spark_rows(spark.table("socio")), small_rows)
    assert_same(spark_rows(spark.table("gold_empresas")), _expected_gold(spark, companies, smaller))


def test_refresh_without_company_snapshot_raises(spark, scratch, derived):
    companies, partners, crow, prow = derived
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    _put_zip(inbox, "socios_only.zip", "socios.csv", _csv(prow, partners.columns), 1_000_000)
    ws = Workspace.under(os.path.join(scratch, "lake"))
    with pytest.raises(FileNotFoundError):
        full_refresh(spark, list_inbox_folder(spark, inbox), qualified_path(spark, inbox), ws)
    assert not os.path.exists(os.path.join(scratch, "lake", "gold"))
    assert not os.path.exists(os.path.join(scratch, "lake", "silver"))


def test_full_refresh_on_stored_tables(spark, tables_dir):
    import brute_force as bf

    from partnerlake.plans import folder_runs as fr

    files, lines = bf.read(tables_dir, "bronze_files"), bf.read(tables_dir, "bronze_lines")
    landed = [a for a in bf.archive_rows(bf.read(tables_dir, "archives")) if a["status"] == "landed"]
    parsed = {}
    for category, types in (("empresas", bf.COMPANY_TYPES), ("socio", bf.PARTNER_TYPES)):
        mine = [a for a in landed if a["category"] == category]
        if mine:
            best = max(mine, key=lambda a: a["path"].encode())
            rows = [dict(file_id=-1, line_no=i + 1, line=b) for i, b in enumerate(best["lines"])]
            parsed[category] = [r[2:] for r in bf.parse(rows, {-1}, types)]
        else:
            f = bf.latest(files, category)
            parsed[category] = [r[2:] for r in bf.parse(lines, {f["file_id"]}, types)]
    want = bf.gold(parsed["socio"], parsed["empresas"])
    assert_same(spark_rows(fr.full_refresh(spark, tables_dir)), want)
