"""Reading ZIP deliveries on executors.

Spark has no ZIP codec, and one archive cannot be split across tasks, so this
is the one Python stage: `mapInArrow` hands each task a few archives, and the
task opens each one (from the inline `content` column, or by path through
pyarrow's filesystem layer), finds the first entry that is not a folder and,
when landing, streams that member in 1 MiB chunks. Line feeds are located
with numpy and each chunk's lines become one Arrow batch built from offsets,
with no Python object per line. Lines stay undecoded bytes.

Input batches are bounded by Spark's Arrow batch limits (rows and bytes), so
a listing with inline bytes hands each task few archives at a time.

Per archive it also emits one status row: `landed` (a member exists),
`empty` (only folder entries) or `failed` (not a readable ZIP archive), with
the error text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType(), False),
        T.StructField("file_id", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.BinaryType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("member", T.StringType(), True),
        T.StructField("member_bytes", T.LongType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("line_count", T.LongType(), True),
    ]
)


def _make_reader(emit_lines: bool, batch_rows: int, chunk_bytes: int):
    """Build the per-task function; it is self-contained so it pickles by value."""

    def read(batches):
        import io
        import zipfile
        import zlib
        from urllib.parse import quote

        import numpy as np
        import pyarrow as pa

        out_schema = pa.schema(
            [
                ("kind", pa.string()),
                ("file_id", pa.int64()),
                ("path", pa.string()),
                ("line_no", pa.int64()),
                ("line", pa.binary()),
                ("category", pa.string()),
                ("member", pa.string()),
                ("member_bytes", pa.int64()),
                ("status", pa.string()),
                ("error", pa.string()),
                ("line_count", pa.int64()),
            ]
        )
        names = out_schema.names
        buf = {n: [] for n in names}

        def add(**row):
            for n in names:
                buf[n].append(row.get(n))

        def flush():
            batch = pa.RecordBatch.from_pydict(buf, schema=out_schema)
            for n in names:
                buf[n].clear()
            return batch

        def line_batch(data, file_id, path, first):
            # complete lines of data (up to its last line feed) as one Arrow batch,
            # built from offsets over the bytes with the line feeds removed
            raw = np.frombuffer(data, dtype=np.uint8)
            feeds = np.flatnonzero(raw == 10)
            if feeds.size == 0:
                return None, 0, data
            count = int(feeds.size)
            values = np.delete(raw[: feeds[-1] + 1], feeds).tobytes()
            offsets = np.concatenate([[0], feeds - np.arange(count)]).astype(np.int32)
            lines = pa.Array.from_buffers(pa.binary(), count, [None, pa.py_buffer(offsets), pa.py_buffer(values)])
            columns = {
                "kind": pa.repeat(pa.scalar("line"), count),
                "file_id": pa.repeat(pa.scalar(file_id, pa.int64()), count),
                "path": pa.repeat(pa.scalar(path), count),
                "line_no": pa.array(np.arange(first + 1, first + count + 1, dtype=np.int64)),
                "line": lines,
            }
            arrays = [columns.get(f.name, pa.nulls(count, f.type)) for f in out_schema]
            return pa.RecordBatch.from_arrays(arrays, schema=out_schema), count, data[feeds[-1] + 1 :]

        def open_source(path, content):
            if content is not None:
                return io.BytesIO(content)
            from pyarrow import fs as pafs

            # Hadoop names S3 s3a:// or s3n://; pyarrow knows it as s3://
            for hadoop_scheme in ("s3a://", "s3n://"):
                if path.startswith(hadoop_scheme):
                    path = "s3://" + path[len(hadoop_scheme) :]
            # a listing has paths as they are; a URI needs blanks, accents, % and # encoded
            filesystem, inner = pafs.FileSystem.from_uri(quote(path, safe="/:"))
            return filesystem.open_input_file(inner)

        for rb in batches:
            has_content = "content" in rb.schema.names
            for i in range(rb.num_rows):
                path = rb.column("path")[i].as_py()
                file_id = rb.column("file_id")[i].as_py()
                category = rb.column("category")[i].as_py()
                content = rb.column("content")[i].as_py() if has_content else None
                member = member_bytes = line_count = error = None
                source = open_source(path, content)
                try:
                    with zipfile.ZipFile(source) as zf:
                        info = next((z for z in zf.infolist() if not z.filename.endswith("/")), None)
                        if info is None:
                            status = "empty"
                        else:
                            member, member_bytes = info.filename, info.file_size
                            if emit_lines:
                                n = 0
                                rest = b""
                                with zf.open(info) as fh:
                                    while True:
                                        chunk = fh.read(chunk_bytes)
                                        if not chunk:
                                            break
                                        data = rest + chunk
                                        batch, count, rest = line_batch(data, file_id, path, n)
                                        if batch is not None:
                                            n += count
                                            yield batch
                                if rest:
                                    batch, count, _ = line_batch(rest + b"\n", file_id, path, n)
                                    n += count
                                    yield batch
                                line_count = n
                            status = "landed"
                except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError, ValueError) as exc:
                    # bad content is recorded; errors of storage or network fail the task, which is tried again
                    status, member, member_bytes, line_count = "failed", None, None, None
                    error = f"{type(exc).__name__}: {exc}" or "unreadable archive"
                add(
                    kind="status",
                    file_id=file_id,
                    path=path,
                    category=category,
                    member=member,
                    member_bytes=member_bytes,
                    status=status,
                    error=error,
                    line_count=line_count,
                )
                if len(buf["kind"]) >= batch_rows:
                    yield flush()
        if buf["kind"]:
            yield flush()

    return read


def read_archives(
    routed: DataFrame, emit_lines: bool, batch_rows: int = 32768, chunk_bytes: int = 1 << 20
) -> DataFrame:
    """Status rows (and line rows when emit_lines) of routed archives.

    routed needs path, file_id and category, plus content when the listing
    carries it. Archives are spread over tasks by id before reading.
    """
    cols = ["path", "file_id", "category"] + (["content"] if "content" in routed.columns else [])
    return routed.select(*cols).mapInArrow(_make_reader(emit_lines, batch_rows, chunk_bytes), EXTRACT_SCHEMA)


def describe_archives(routed: DataFrame) -> DataFrame:
    """Per archive: first non-folder member and its uncompressed size, from the central directory only."""
    return read_archives(routed, emit_lines=False).select(
        "path", "file_id", "category", "member", "member_bytes", "status", "error"
    )
