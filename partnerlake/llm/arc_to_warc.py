"""Convert legacy ARC crawl archives to WARC, with one stored copy of equal payloads.

ARC files (versions 1 and 2) hold records that each begin with one header line.
The file's first record names the version and the header's fields. Conversion
follows the declared lengths and synthesises what WARC needs besides: record
ids, ISO timestamps, record types and payload digests. Archives may be gzipped,
as a whole or record by record. HTTP responses may end their headers' lines with
bare line feeds; records of other protocols become resources. An archive that
can't be read to its end is reported, and its records up to there are kept.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlake.llm import shared_files
from partnerlake.llm.hot_keys import join_per_key
from partnerlake.llm.stored import stored
from partnerlake.session import new_workspace

# Equal payloads below this size are stored each time.
LEAST_REVISIT_BYTES = 100
# Records are handed on in batches of about this size.
BATCH_BYTES = 4_000_000

# The blank line after an HTTP response's headers.
HEAD_END = re.compile(rb"\r?\n\r?\n")

CONVERTED = (
    "archive string, error string, kind string, mime string, sequence long, record_id string, uri string, date string, ip string, "
    "head binary, payload binary, payload_bytes long, payload_digest string"
)
RECORDS = "sequence long, record_type string, uri string, payload_bytes long, payload_digest string, refers_to long"


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and body of each record of an ARC file, its own description left out.

    Raises ValueError where a header line or a declared length doesn't hold, and
    what gzip raises where compressed data is damaged.
    """
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    names: list[str] = []
    at = 0
    while raw := stream.readline():
        if raw.strip():
            line = raw.decode("utf-8", "replace").rstrip("\r\n")
            values = line.rsplit(" ", max(1, len(names) - 1))  # only the address can hold blanks
            if len(values) != (len(names) or 2):
                raise ValueError(f"no ARC header line at byte {at}")
            size = int(values[-1])
            body = stream.read(size)
            if len(body) < size or size < 0:
                raise ValueError(f"the ARC record at byte {at} is cut off")
            if names:
                yield at, dict(zip(names, values)), body
            else:
                version, _, fields = body.decode("utf-8", "replace").partition("\n")
                names = fields.partition("\n")[0].strip().split(" ")
                if version.split(" ")[0] not in ("1", "2") or names[-1] != "Archive-length":
                    raise ValueError(f"unknown ARC version {version!r}")
            at += size
        at += len(raw)


def _sequence(head: bytes, name: str) -> int | None:
    for line in head.splitlines():
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode() and value.strip().isdigit():
            return int(value)
    return None


def convert_archives(archives: DataFrame, sequence_header: str) -> DataFrame:
    """One row per record of archives (name, content), with the fields its WARC record needs.

    sequence_header names the HTTP header in which the crawler numbered its
    responses; records without it have a NULL sequence. Archives without
    content have no records. An archive that can't be read to its end has a last
    row with its error.
    """
    columns = [field.split(" ")[0] for field in CONVERTED.split(", ")]

    def converted(name: str, at: int, header: dict[str, str], body: bytes) -> tuple:
        end = HEAD_END.search(body) if body[:5] == b"HTTP/" else None
        head, payload = (body[: end.end()], body[end.end() :]) if end else (b"", body)
        d = header["Archive-date"].ljust(14, "0")
        return (
            name,
            None,
            "response" if end else "resource",
            header["Content-type"],
            _sequence(head, sequence_header),
            f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}>",
            header["URL"],
            f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
            header["IP-address"],
            head,
            payload,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                rows, size = [], 0
                try:
                    for record in arc_records(content or b""):
                        rows.append(converted(name, *record))
                        size += len(record[2])
                        if size > BATCH_BYTES:
                            yield _typed(rows, columns)
                            rows, size = [], 0
                except (ValueError, KeyError, EOFError, OSError, zlib.error) as error:
                    rows.append((name, f"{type(error).__name__}: {error}", *[None] * (len(columns) - 2)))
                yield _typed(rows, columns)

    return archives.select("name", "content").mapInPandas(convert, CONVERTED)


def _typed(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    """rows with numbers that can be NULL."""
    numbers = {"sequence", "payload_bytes", "refers_to"} & set(columns)
    return pd.DataFrame(rows, columns=columns).astype(dict.fromkeys(numbers, "Int64"))


def with_revisits(records: DataFrame) -> DataFrame:
    """records with first_sequence and first_id: the response of least sequence with an equal payload.

    Payloads below LEAST_REVISIT_BYTES, or found once, have NULL there.
    """
    large = (F.col("payload_bytes") >= LEAST_REVISIT_BYTES) & (F.col("kind") == "response")
    firsts = (
        records.filter(large)
        .groupBy("payload_digest")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("sequence", "record_id")).alias("first"))
        .filter("n > 1")
        .select("payload_digest", "n", F.col("first.sequence").alias("first_sequence"), F.col("first.record_id").alias("first_id"))
    )
    return join_per_key(records, stored(firsts, "repeated-payloads"), ["payload_digest"], "n", "record_id")


def _warc_record(row) -> bytes:
    http = row.kind == "response"
    revisit = http and row.first_id is not None and row.first_id != row.record_id
    body = row.head + (b"" if revisit else row.payload)
    lines = [
        "WARC/1.0",
        f"WARC-Type: {'revisit' if revisit else row.kind}",
        f"WARC-Record-ID: {row.record_id}",
        f"WARC-Date: {row.date}",
        f"WARC-Target-URI: {row.uri}",
        f"WARC-IP-Address: {row.ip}",
        f"WARC-Payload-Digest: sha256:{row.payload_digest}",
        f"Content-Type: {'application/http; msgtype=response' if http else row.mime}",
        f"Content-Length: {len(body)}",
        f"Payload-Length: {row.payload_bytes}",
    ]
    if not pd.isna(row.sequence):
        lines.append(f"Crawl-Sequence: {row.sequence}")
    if revisit:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest",
            f"WARC-Refers-To: {row.first_id}",
        ]
        if not pd.isna(row.first_sequence):
            lines.append(f"Refers-To-Sequence: {row.first_sequence}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_warc(records: DataFrame, folder: str) -> DataFrame:
    """Write records as gzipped WARC files into folder, one per partition, one member per record.

    Returns (path, records) of each file, stored beside the files.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, out, written = None, None, 0
        for batch in batches:
            batch = batch.astype({"sequence": "Int64", "first_sequence": "Int64", "payload_bytes": "Int64"})
            for row in batch.itertuples(index=False):
                if out is None:
                    path, out = shared_files.create(folder, ".warc.gz")
                out.write(gzip.compress(_warc_record(row), 1, mtime=0))
                written += 1
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [written]})

    listing = f"{folder}/listing"
    records.mapInPandas(write, "path string, records long").write.parquet(listing)
    return records.sparkSession.read.parquet(listing)


def read_warc(files: DataFrame) -> DataFrame:
    """One row per record of WARC files (path): type, address, full payload's size and digest, and
    the sequence of the record that a revisit refers to."""
    columns = [field.split(" ")[0] for field in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                rows = []
                with shared_files.open_file(path) as raw, gzip.open(io.BufferedReader(raw)) as stream:
                    while line := stream.readline():
                        if not line.startswith(b"WARC/"):
                            raise ValueError(f"{path}: no record where one should begin")
                        header = {}
                        while (line := stream.readline().decode()) not in ("\r\n", ""):
                            key, _, value = line.partition(":")
                            header[key] = value.strip()
                        body = stream.read(int(header["Content-Length"]) + 4)[:-4]
                        digest = header["WARC-Payload-Digest"].removeprefix("sha256:")
                        size = int(header["Payload-Length"])
                        if header["WARC-Type"] != "revisit":
                            payload = body[HEAD_END.search(body).end() :] if header["WARC-Type"] == "response" else body
                            digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
                        numbers = [header.get(k) for k in ("Crawl-Sequence", "Refers-To-Sequence")]
                        own, other = (None if x is None else int(x) for x in numbers)
                        rows.append((own, header["WARC-Type"], header["WARC-Target-URI"], size, digest, other))
                        if len(rows) == 10_000:
                            yield _typed(rows, columns)
                            rows = []
                yield _typed(rows, columns)

    # one file is one task's work
    paths = files.select("path")
    return paths.repartition(max(1, paths.count())).mapInPandas(read, RECORDS)


def arc_to_warc(spark: SparkSession, archives: DataFrame, sequence_header: str) -> DataFrame:
    """Convert archives (name, content), write them as WARC, and return the records read back.

    Each archive that can't be read to its end adds a row of type damaged, with its name as uri.
    """
    folder = new_workspace(spark, "warc")
    records = stored(convert_archives(archives, sequence_header), "converted")
    found = read_warc(write_warc(with_revisits(records.filter("error IS NULL")), folder))
    damaged = records.filter("error IS NOT NULL").select(F.lit("damaged").alias("record_type"), F.col("archive").alias("uri"))
    return found.unionByName(damaged, allowMissingColumns=True)
