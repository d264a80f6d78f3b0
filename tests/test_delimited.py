"""Delimited-text rules for company and partner snapshot lines."""

import brute_force as bf
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import assert_same, spark_rows
from partnerlake.plans import folder_runs as fr
from partnerlake.schemas import COMPANY_FIELDS
from partnerlake.sources import delimited

HEADER = b"cnpj;razao_social;natureza_juridica;qualificacao_responsavel;capital_social;cod_porte"

# Dirty company lines made up for the test, with the typed values expected.
DIRTY = [
    (b"00000001;OK;2062;49;1000.50;03", ("OK", 2062, 49, 1000.5, "03")),
    (b"00000002;COMMA;2062;49;1000,50;03", ("COMMA", 2062, 49, None, "03")),
    (b"00000003;BADINT;x;49;1;03", ("BADINT", None, 49, 1.0, "03")),
    (b"00000004;SHORT;2062", ("SHORT", 2062, None, None, None)),
    (b"00000005;LONG;2062;49;1;03;extra", ("LONG", 2062, 49, 1.0, "03")),
    (b'"00000006";"A;B";"2062";"05";"16777217";"3"', ("A;B", 2062, 5, 16777216.0, "3")),
    (b'00000007;"";;;;', (None, None, None, None, None)),
    # outer spaces are ignored in decimal numbers, not in integers
    (b"00000008;SP; 7;1; 1; 03", ("SP", None, 1, 1.0, " 03")),
    (b"00000009;CR;1;2;3.5;01\r", ("CR", 1, 2, 3.5, "01")),
    (b"00000010;BIG;99999999999;-4;-2.;05", ("BIG", None, -4, -2.0, "05")),
]


def _lines(spark, raw_lines, file_id=1):
    rows = [(file_id, i + 1, bytearray(b)) for i, b in enumerate(raw_lines)]
    return spark.createDataFrame(rows, "file_id bigint, line_no bigint, line binary")


def test_dirty_company_lines(spark):
    lines = _lines(spark, [b"", HEADER] + [d for d, _ in DIRTY] + [b"\r"])
    got = delimited.company_csv_scan(lines, [1]).orderBy("line_no").collect()
    assert [r["cnpj"] for r in got] == [f"{i:08d}" for i in range(1, 11)]
    for row, (_, want) in zip(got, DIRTY):
        assert tuple(row[c] for c in row.__fields__[3:]) == want


def test_first_line_is_header_whatever_it_holds(spark):
    lines = _lines(spark, [b"00000001;A;1;1;1;01", b"00000002;B;1;1;1;01", HEADER])
    got = delimited.company_csv_scan(lines, [1]).orderBy("line_no").collect()
    assert [r["cnpj"] for r in got] == ["00000002", "cnpj"]
    assert got[1]["natureza_juridica"] is None


def test_header_only_file_gives_no_rows(spark):
    assert delimited.company_csv_scan(_lines(spark, [HEADER, b""]), [1]).count() == 0


def test_charset(spark):
    # ISO-8859-1 bytes of a made-up name: "JO", A-tilde, "O"
    lines = _lines(spark, [HEADER, b"00000001;JO\xc3O;1;1;1;01", b"00000002;JO\xc3\x83O;1;1;1;01"])
    utf8 = [r["razao_social"] for r in delimited.company_csv_scan(lines, [1]).orderBy("line_no").collect()]
    latin = [
        r["razao_social"] for r in delimited.company_csv_scan(lines, [1], "ISO-8859-1").orderBy("line_no").collect()
    ]
    assert utf8 == ["JO�O", "JOÃO"]
    assert latin == ["JOÃO", "JOÃ\u0083O"]


def test_quarantine_reasons(spark):
    lines = _lines(spark, [HEADER, b"00000001;OK;1;1;1.5;01", b"00000002;SHORT;1", b"00000003;X;x;1;1;01",
                           b"00000004;\xff;1;1;1;01", b"00000005;E;;;;01"])
    got = {r["line_no"]: r["reason"] for r in delimited.company_line_quarantine(lines, [1]).collect()}
    assert set(got) == {3, 4, 5}
    assert got[5] == "invalid_utf8" and got[3].startswith("field_count") and got[4].startswith("bad_number")


def _bf_scan(tables_dir, category, types, charset="utf-8"):
    files, lines = bf.read(tables_dir, "bronze_files"), bf.read(tables_dir, "bronze_lines")
    ids = {fid for fid, c in bf.candidates(files).items() if c == category}
    return bf.parse(lines, ids, types, charset)


@pytest.mark.parametrize(
    "query,category,types,charset",
    [
        (fr.company_csv_scan, "empresas", bf.COMPANY_TYPES, "utf-8"),
        (fr.company_csv_scan_latin1, "empresas", bf.COMPANY_TYPES, "latin-1"),
        (fr.partner_csv_scan, "socio", bf.PARTNER_TYPES, "utf-8"),
        (fr.partner_csv_scan_latin1, "socio", bf.PARTNER_TYPES, "latin-1"),
    ],
)
def test_scans_match_row_by_row_parse(spark, tables_dir, query, category, types, charset):
    df = query(spark, tables_dir)
    assert_same(spark_rows(df), _bf_scan(tables_dir, category, types, charset), digits=2)


@pytest.mark.parametrize(
    "query,category,types",
    [
        (fr.company_line_quarantine, "empresas", bf.COMPANY_TYPES),
        (fr.partner_line_quarantine, "socio", bf.PARTNER_TYPES),
    ],
)
def test_quarantine_matches_row_by_row_checks(spark, tables_dir, query, category, types):
    files, lines = bf.read(tables_dir, "bronze_files"), bf.read(tables_dir, "bronze_lines")
    ids = {fid for fid, c in bf.candidates(files).items() if c == category}
    df = query(spark, tables_dir)
    assert df.filter(F.col("reason").isNull()).count() == 0
    assert_same(spark_rows(df, ["file_id", "line_no", "line"]), bf.quarantine(lines, ids, types))


def test_header_after_many_blank_lines(spark):
    from partnerlake.sources.delimited import file_extents

    raw = [b""] * 9 + [b"\r", HEADER, b"00000001;A;1;1;1;01"]
    lines = _lines(spark, raw, file_id=7).unionByName(_lines(spark, [b"", b""], file_id=8))
    got = {r["file_id"]: (r["_header"], r["_last"]) for r in file_extents(lines).collect()}
    assert got == {7: (11, 12), 8: (None, 2)}
    rows = delimited.company_csv_scan(lines, [7, 8]).collect()
    assert [(r["file_id"], r["line_no"]) for r in rows] == [(7, 12)]


def test_long_quoted_fields(spark):
    # closed and unclosed quotes of 200,000 characters, made up for the test
    closed, unclosed = b"A;" * 100_000, b"B" * 200_000
    raw = [HEADER, b'1;"' + closed + b'";7;1;1;01', b'2;"' + unclosed + b";7;1;1;01"]
    got = delimited.company_csv_scan(_lines(spark, raw), [1]).orderBy("line_no").collect()
    assert [r["natureza_juridica"] for r in got] == [7, 7]
    assert got[0]["razao_social"] == closed.decode() and got[1]["razao_social"] == '"' + unclosed.decode()


def test_header_far_into_a_file(spark):
    rows = [(1, 2000, HEADER), (1, 2007, b"1;A;1;1;1;01"), (1, 9000, b"2;B;1;1;1;01")]  # high numbers with gaps
    rows += [(2, i, b"") for i in range(1, 1101)] + [(2, 1101, HEADER), (2, 1102, b"3;C;1;1;1;01")]
    rows += [(3, 5, b"")]
    lines = spark.createDataFrame([(f, n, bytearray(b)) for f, n, b in rows], "file_id bigint, line_no bigint, line binary")
    assert sorted(r["cnpj"] for r in delimited.company_csv_scan(lines).collect()) == ["1", "2", "3"]


def test_each_file_in_its_own_charset_with_exact_capital(spark):
    # made-up lines; the name in the first file is ISO-8859-1, in the second UTF-8
    capitals = [b"16777217.25", b"0.005", b"-0.005", b"1000,50", b" 1", b"1" * 17, b"9" * 60]
    first = [HEADER, b"1;JO\xc3O;1;1;1;01"]
    second = [HEADER, "2;JO\u00c3O;1;1;1;01".encode()] + [b"3;N;1;1;" + c + b";01" for c in capitals]
    lines = _lines(spark, first, 1).unionByName(_lines(spark, second, 2))
    exact = tuple((n, T.DecimalType(18, 2) if n == "capital_social" else t) for n, t in COMPANY_FIELDS)
    rows = delimited.company_csv_scan(lines, [1, 2], delimited.file_charsets(lines), fields=exact).orderBy("file_id", "line_no").collect()
    assert [r["razao_social"] for r in rows[:2]] == ["JO\u00c3O"] * 2
    want = ["16777217.25", "0.01", "-0.01", None, "1.00", None, None]
    assert [None if r["capital_social"] is None else str(r["capital_social"]) for r in rows[2:]] == want


def test_files_of_several_ranges(spark, monkeypatch):
    monkeypatch.setattr(delimited, "RANGE_LINES", 3)
    lines = _lines(spark, [b""] * 4 + [HEADER] + [b"%d;A;1;1;1;01" % i for i in range(20)], 1).unionByName(_lines(spark, [HEADER, b"x;B"], 2))
    rows = delimited.company_csv_scan(lines, lines.select("file_id")).collect()
    assert sorted(r["cnpj"] for r in rows) == sorted([str(i) for i in range(20)] + ["x"])
