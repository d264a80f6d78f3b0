"""Bronze landing: every new inbox archive becomes a raw snapshot of lines.

Layout under `bronze_dir`:

* `runs/run_id=<run>/kind=line/`   member lines of a run's archives, bytes unchanged
* `runs/run_id=<run>/kind=status/` one status row per archive that the run attempted
* `ledger/`                        one row per attempt, appended last

Tasks write lines and status rows together, and the run reads its status rows
once to append them to the ledger, so its work on the driver doesn't depend on
the number of archives. A snapshot exists for Silver only once its ledger row
says `landed`: what a stopped run has written is never read. Archives recorded as
`landed` or `empty` are consumed and skipped by later runs; `failed` ones are
attempted again. Inbox files are never changed or moved.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partnerlake.functions.naming import snapshot_name
from partnerlake.sources.archives import read_archives
from partnerlake.sources.inbox import archive_scan, with_routing

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("modification_time", T.TimestampType(), False),
        T.StructField("file_id", T.LongType(), False),
        T.StructField("category", T.StringType(), True),
        T.StructField("member", T.StringType(), True),
        T.StructField("member_bytes", T.LongType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("error", T.StringType(), True),
        T.StructField("line_count", T.LongType(), True),
        T.StructField("snapshot_name", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), False),
        T.StructField("run_id", T.StringType(), False),
    ]
)
CONSUMED = ("landed", "empty")
RUN_SCHEMA = """
file_id bigint, path string, line_no bigint, line binary, category string, member string, member_bytes bigint,
status string, error string, line_count bigint, run_id string, kind string
"""


@dataclass(frozen=True)
class BronzeStore:
    """Paths of one Bronze store."""

    root: str

    @property
    def runs_dir(self) -> str:
        return f"{self.root}/runs"

    @property
    def ledger_dir(self) -> str:
        return f"{self.root}/ledger"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if path exists on its file system."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_ledger(spark: SparkSession, store: BronzeStore) -> DataFrame:
    """All ledger rows (empty with the ledger schema before the first run)."""
    if not path_exists(spark, store.ledger_dir):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(store.ledger_dir)


def consumed_archives(ledger: DataFrame) -> DataFrame:
    """Identities (path, length, modification_time) already landed or empty, once per run that consumed them."""
    return ledger.filter(F.col("status").isin(*CONSUMED)).select("path", "length", "modification_time")


def _landed(ledger: DataFrame) -> DataFrame:
    """One ledger row per landed archive: the first, should two runs have landed it."""
    landed = ledger.filter(F.col("status") == "landed")
    first = F.min_by(F.struct("snapshot_name", "landed_at", "member_bytes", "path", "run_id"), F.struct("landed_at", "run_id"))
    return landed.groupBy("file_id").agg(first.alias("_r")).select("file_id", "_r.*")


def landed_files(ledger: DataFrame) -> DataFrame:
    """The snapshot files landed so far, in the Bronze file-listing form."""
    return _landed(ledger).select(
        "file_id",
        F.col("snapshot_name").alias("name"),
        F.col("landed_at").alias("modified_at"),
        F.col("member_bytes").alias("length"),
        F.col("path").alias("source_path"),
    )


def _run_rows(spark: SparkSession, store: BronzeStore, kind: str) -> DataFrame:
    """Rows of one kind that runs have written, committed or not."""
    if not path_exists(spark, store.runs_dir):
        return spark.createDataFrame([], RUN_SCHEMA)
    return spark.read.schema(RUN_SCHEMA).parquet(store.runs_dir).filter(F.col("kind") == kind)


def landed_lines(spark: SparkSession, store: BronzeStore, file_ids: list[int] | None = None) -> DataFrame:
    """Lines of landed snapshots: (file_id, line_no, line).

    With file_ids, only the runs that landed them are read, and of these only
    what Parquet can't skip.
    """
    lines, landed = _run_rows(spark, store, "line"), _landed(read_ledger(spark, store))
    if file_ids is not None:
        lines, landed = (df.filter(F.col("file_id").isin(file_ids)) for df in (lines, landed))
    return lines.join(landed, ["file_id", "run_id"], "left_semi").select("file_id", "line_no", "line")


def pending_archives(listing: DataFrame, inbox_dir: str, ledger: DataFrame) -> DataFrame:
    """Matching inbox archives not yet consumed, routed (category, file_id), with the listing's columns."""
    todo = archive_scan(listing, inbox_dir).join(consumed_archives(ledger), ["path", "length", "modification_time"], "left_anti")
    return with_routing(todo)


def write_attempts(spark: SparkSession, routed: DataFrame, store: BronzeStore, run_id: str) -> None:
    """Read the routed archives and write their lines and status rows (no commit)."""
    dealt = routed.repartition(spark.sparkContext.defaultParallelism, "file_id")
    read_archives(dealt, emit_lines=True).write.partitionBy("kind").parquet(f"{store.runs_dir}/run_id={run_id}")


def commit_attempts(
    spark: SparkSession, routed: DataFrame, store: BronzeStore, run_ts: dt.datetime, run_id: str
) -> DataFrame:
    """Append one ledger row per attempted archive; returns those rows."""
    ts = F.lit(run_ts).cast("timestamp")
    # only this run's folder is listed, however many runs the store has
    run = f"{store.runs_dir}/run_id={run_id}/kind=status"
    status = spark.read.schema(RUN_SCHEMA).option("basePath", store.runs_dir).parquet(run)
    rows = status.join(routed.select("file_id", "length", "modification_time"), "file_id").select(
        "path",
        "length",
        "modification_time",
        "file_id",
        "category",
        "member",
        "member_bytes",
        "status",
        "error",
        "line_count",
        F.when(F.col("status") == "landed", snapshot_name(F.col("category"), ts)).alias("snapshot_name"),
        ts.alias("landed_at"),
        F.lit(run_id).alias("run_id"),
    )
    rows.write.mode("append").parquet(store.ledger_dir)
    return read_ledger(spark, store).filter(F.col("run_id") == run_id)


def bronze_job(
    spark: SparkSession,
    listing: DataFrame,
    inbox_dir: str,
    bronze_dir: str,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Land every new matching archive; one status row per archive attempted in this run.

    Columns: path, category, member, status, line_count (NULL unless landed),
    error, file_id.
    """
    store = BronzeStore(bronze_dir)
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    run_id = uuid.uuid4().hex
    pending = pending_archives(listing, inbox_dir, read_ledger(spark, store))
    if pending.isEmpty():
        return _report(spark.createDataFrame([], LEDGER_SCHEMA))
    write_attempts(spark, pending, store, run_id)
    return _report(commit_attempts(spark, with_routing(archive_scan(listing, inbox_dir)), store, run_ts, run_id))


def _report(ledger_rows: DataFrame) -> DataFrame:
    return ledger_rows.select(
        "path",
        "category",
        "member",
        "status",
        F.when(F.col("status") == "landed", F.col("line_count")).alias("line_count"),
        "error",
        "file_id",
    )


def bronze_land_lines(spark: SparkSession, bronze_dir: str, report: DataFrame) -> DataFrame:
    """Lines written for the archives a run landed, with the archive path."""
    landed = report.filter(F.col("status") == "landed").select("file_id", "path")
    return landed_lines(spark, BronzeStore(bronze_dir)).join(landed, "file_id").select("path", "line_no", "line")
