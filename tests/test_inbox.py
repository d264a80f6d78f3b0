"""Inbox matching, member choice, landing, failures and reruns."""

import io
import os
import zipfile

import brute_force as bf
import pytest
from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from partnerlake.plans import folder_runs as fr
from partnerlake.plans.bronze import BronzeStore, bronze_job, bronze_land_lines, landed_lines
from partnerlake.sources.inbox import list_inbox_folder
from partnerlake.streaming.inbox_stream import start_inbox_landing


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            if name.endswith("/"):
                zf.writestr(zipfile.ZipInfo(name), b"")
            else:
                zf.writestr(name, data)
    return buf.getvalue()


def _build_inbox(root):
    inbox = os.path.join(root, "inbox")
    os.makedirs(os.path.join(inbox, "sub"))
    files = {
        "Empresas0.zip": _zip([("data.txt", b"h\n1\n2\n")]),
        "SOCIOS0.ZIP": _zip([("d/", b""), ("d/z.csv", b"h\nz1\nz2"), ("a.csv", b"h\na\n")]),
        "empresas_socios.zip": _zip([("x.csv", b"h\r\nx\r\n")]),
        "empresas_empty.zip": _zip([("d/", b"")]),
        # bytes that are not an archive, made up for the test
        "socio_broken.zip": b"PK\x03\x04 this is not an archive",
        "empresa.zip": _zip([("e.csv", b"h\n")]),
        "other.zip": _zip([("o.csv", b"h\n")]),
        "socios.csv": b"h\n",
        "sub/socios1.zip": _zip([("s.csv", b"h\n")]),
    }
    for name, data in files.items():
        with open(os.path.join(inbox, name), "wb") as fh:
            fh.write(data)
    return inbox


@pytest.mark.parametrize("parent", ["plain", "socio"])
def test_inbox_rules_on_a_folder(spark, scratch, parent):
    inbox = _build_inbox(os.path.join(scratch, parent))
    listing = list_inbox_folder(spark, inbox)
    base = listing.select("path").first()["path"].rsplit("/", 1)[0]
    base = base if not base.endswith("/sub") else base[:-4]
    bronze = os.path.join(scratch, "bronze")
    report = {r["path"].rsplit("/", 1)[1]: r for r in bronze_job(spark, listing, base, bronze).collect()}
    assert set(report) == {"Empresas0.zip", "SOCIOS0.ZIP", "empresas_socios.zip", "empresas_empty.zip", "socio_broken.zip"}
    assert report["Empresas0.zip"]["category"] == "empresas" and report["Empresas0.zip"]["member"] == "data.txt"
    assert report["SOCIOS0.ZIP"]["member"] == "d/z.csv" and report["SOCIOS0.ZIP"]["line_count"] == 3
    assert report["empresas_socios.zip"]["category"] == "socio"
    assert report["empresas_empty.zip"]["status"] == "empty" and report["empresas_empty.zip"]["line_count"] is None
    assert report["socio_broken.zip"]["status"] == "failed" and report["socio_broken.zip"]["error"]
    lines = bronze_land_lines(spark, bronze, bronze_job(spark, listing, base, bronze))
    assert lines.count() == 0
    second = bronze_job(spark, listing, base, bronze).collect()
    assert [r["path"].rsplit("/", 1)[1] for r in second] == ["socio_broken.zip"]


def test_landed_lines_keep_bytes(spark, scratch):
    inbox = _build_inbox(scratch)
    listing = list_inbox_folder(spark, inbox)
    base = listing.select("path").first()["path"].rsplit("/", 1)[0]
    base = base if not base.endswith("/sub") else base[:-4]
    bronze = os.path.join(scratch, "bronze")
    report = bronze_job(spark, listing, base, bronze)
    got = {(r["path"].rsplit("/", 1)[1], r["line_no"]): bytes(r["line"]) for r in bronze_land_lines(spark, bronze, report).collect()}
    assert got[("empresas_socios.zip", 1)] == b"h\r" and got[("empresas_socios.zip", 2)] == b"x\r"
    assert got[("SOCIOS0.ZIP", 3)] == b"z2" and ("Empresas0.zip", 4) not in got


def test_a_stream_does_not_start_a_task_for_each_file(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    for i in range(40):
        with open(os.path.join(inbox, f"socios{i}.zip"), "wb") as fh:
            fh.write(_zip([("s.csv", f"{i}\n".encode())]))
    query = start_inbox_landing(spark, inbox, os.path.join(scratch, "bronze"), os.path.join(scratch, "checkpoint"))
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(query.runId) for s in tracker.getJobInfo(job).stageIds]
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert 0 < max(tasks) < 40
    landed = landed_lines(spark, BronzeStore(os.path.join(scratch, "bronze")))
    assert sorted(int(r["line"]) for r in landed.collect()) == list(range(40))


def _bf_archives(tables_dir):
    return bf.archive_rows(bf.read(tables_dir, "archives"))


def test_bronze_job_matches(spark, tables_dir):
    want = [(a["path"], a["category"], a["member"], a["status"], a["line_count"]) for a in _bf_archives(tables_dir)]
    assert_same(spark_rows(fr.bronze_job(spark, tables_dir)), want)


def test_bronze_land_matches(spark, tables_dir):
    want = [(a["path"], i + 1, line) for a in _bf_archives(tables_dir) for i, line in enumerate(a["lines"])]
    assert_same(spark_rows(fr.bronze_land(spark, tables_dir)), want)


def test_archive_extract_matches(spark, tables_dir):
    want = [(a["path"], a["member"], a["member_bytes"]) for a in _bf_archives(tables_dir) if a["status"] != "failed"]
    assert_same(spark_rows(fr.archive_extract(spark, tables_dir)), want)


def test_errors_and_second_run(spark, tables_dir):
    failed = [(a["path"], a["category"]) for a in _bf_archives(tables_dir) if a["status"] == "failed"]
    errors = fr.ingest_errors(spark, tables_dir)
    assert errors.filter(F.col("error").isNull()).count() == 0
    assert_same(spark_rows(errors, ["path", "category"]), failed)
    assert_same(spark_rows(fr.ingest_once(spark, tables_dir)), [(p,) for p, _ in failed])


def test_reader_lines_across_chunks(spark):
    from partnerlake.sources.archives import read_archives

    # made-up member text: long lines, runs of empty lines, CRLF, no final line feed
    member = b"head\r\n" + b"x" * 50 + b"\n\n\n" + b"tail;" * 9 + b"\r\n" + b"y" * 23
    data = _zip([("m.csv", member)])
    routed = spark.createDataFrame(
        [("/in/socios.zip", 7, "socio", bytearray(data))], "path string, file_id bigint, category string, content binary"
    )
    rows = read_archives(routed, emit_lines=True, chunk_bytes=7).collect()
    lines = sorted((r["line_no"], bytes(r["line"])) for r in rows if r["kind"] == "line")
    want = member.split(b"\n")
    assert lines == [(i + 1, b) for i, b in enumerate(want)]
    status = [r for r in rows if r["kind"] == "status"][0]
    assert status["status"] == "landed" and status["line_count"] == len(want)


def test_archives_with_any_name_open_by_path(spark, scratch):
    import io
    import zipfile

    from partnerlake.sources.archives import describe_archives

    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        archive.writestr("socio.csv", "a;b\n")
    names = ["socio 1.zip", "socio%202.zip", "socio#3.zip", "s\u00f3cios4.zip", "socio+5.zip"]
    for name in names:
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(content.getvalue())
    with open(f"{scratch}/broken.zip", "wb") as f:
        f.write(b"no archive")
    paths = [(i, f"file:{scratch}/{name}", "socio") for i, name in enumerate([*names, "broken.zip"])]
    listing = spark.createDataFrame(paths, "file_id bigint, path string, category string")
    got = {r["file_id"]: r["status"] for r in describe_archives(listing).collect()}
    assert [got[i] for i in range(6)] == ["landed"] * 5 + ["failed"]
    with pytest.raises(Exception, match="missing.zip"):
        describe_archives(listing.selectExpr("file_id", f"'file:{scratch}/missing.zip' AS path", "category")).collect()
