"""Bronze kept as loose snapshot files: listing, byte-exact numbered lines, Silver from it."""

import os

import brute_force as bf
import pytest

from compare import assert_same, spark_rows
from partnerlake.plans.silver import loose_bronze_view, parse_latest, silver_companies_from_loose_files
from partnerlake.sources.loose import numbered_lines


def _write(folder, name, data, mtime):
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(data)
    os.utime(path, (mtime, mtime))


def test_lines_are_numbered_and_kept_as_bytes(spark, scratch):
    # made-up snapshot text; the second name needs percent-decoding
    _write(scratch, "empresas_20240101_000000.csv", b"h\na\n\nb\r\n\xc3O\nlast", 100)
    _write(scratch, "socio a+b%.csv", b"h\r\nx\n", 100)
    view = loose_bronze_view(spark, scratch)
    names = {r["file_id"]: r["name"] for r in view.files.collect()}
    got = sorted((names[r["file_id"]], r["line_no"], bytes(r["line"])) for r in view.lines.collect())
    assert got == sorted(
        [("empresas_20240101_000000.csv", i + 1, b) for i, b in enumerate([b"h", b"a", b"", b"b\r", b"\xc3O", b"last"])]
        + [("socio a+b%.csv", 1, b"h\r"), ("socio a+b%.csv", 2, b"x")]
    )


def test_numbering_across_many_splits(spark, scratch):
    lines = [f"line {i};{'x' * (i % 17)}".encode() for i in range(20000)]
    _write(scratch, "empresas_20240101_000000.csv", b"\n".join(lines) + b"\n", 100)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = numbered_lines(spark, [scratch])
        assert df.rdd.getNumPartitions() > 4
        got = sorted((r["line_no"], bytes(r["line"])) for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i + 1, b) for i, b in enumerate(lines)]


def test_silver_from_loose_files_matches_stored_lines(spark, scratch, tables_dir):
    files, lines = bf.read(tables_dir, "bronze_files"), bf.read(tables_dir, "bronze_lines")
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_id"], []).append(r)
    for f in files:
        rows = sorted(by_file.get(f["file_id"], []), key=lambda r: r["line_no"])
        data = b"".join(r["line"] + b"\n" for r in rows)
        if data:
            _write(scratch, f["name"], data, f["modified_at"].timestamp())
    view = loose_bronze_view(spark, scratch)
    best = bf.latest([f for f in files if by_file.get(f["file_id"])], "empresas")
    want = [r[2:] for r in bf.parse(lines, {best["file_id"]}, bf.COMPANY_TYPES)]
    assert_same(spark_rows(parse_latest(view, "empresas")), want, digits=2)


def test_silver_keeps_files_of_one_name_apart(spark, scratch):
    # made-up snapshots
    header = b"cnpj;razao_social;natureza_juridica;qualificacao_responsavel;capital_social;cod_porte\n"
    with pytest.raises(FileNotFoundError):
        os.makedirs(f"{scratch}/none")
        _write(f"{scratch}/none", "empresa.csv", header, 100)
        silver_companies_from_loose_files(spark, loose_bronze_view(spark, f"{scratch}/none"), scratch, scratch, every=True)
    for day, cnpj in ((1, b"11"), (2, b"22")):
        os.makedirs(f"{scratch}/bronze/{day}")
        _write(f"{scratch}/bronze/{day}", "empresas_20240101_000000.csv", header + cnpj + b";A;1;1;1;01\n", 100 * day)
    view = loose_bronze_view(spark, f"{scratch}/bronze", subfolders=True)
    found = silver_companies_from_loose_files(spark, view, f"{scratch}/s", f"{scratch}/v", every=True)
    assert sorted((r["name"], r["cnpj"]) for r in found.collect()) == [("empresas_20240101_000000.csv", c) for c in ("11", "22")]
    latest = silver_companies_from_loose_files(spark, view, f"{scratch}/s", f"{scratch}/v")
    assert [r["cnpj"] for r in latest.collect()] == [r["cnpj"] for r in spark.table("empresa").collect()] == ["22"]
