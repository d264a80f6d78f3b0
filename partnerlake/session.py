"""Session settings and shared storage locations.

Jobs never pick a master or a machine-local folder on their own. Lineage cuts
and job scratch space live under the shared folder named by the session's
``spark.checkpoint.dir``; only a local session without that setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: adaptive execution (runtime coalescing,
# skew-join splitting, broadcast conversion) and UTC for time rendering.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "partnerlake") -> SparkSession:
    """A local session for development and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on, on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch space.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). Only when neither exists and the master is local is a fresh
    temporary folder created and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="partnerlake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    root = shared_root(spark)
    path = f"{root}/work/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def qualified_path(spark: SparkSession, path: str) -> str:
    """A path as the file sources report it (scheme and authority filled in)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Cut df's lineage with a reliable checkpoint in the shared checkpoint folder.

    Used for the state of iterative jobs: the checkpoint survives executor loss,
    keeps df's partitioning for the next round's joins, and bounds the plan that
    each round re-optimizes. label names the step for the reader of the code.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """df with a different number for each row in the column name.

    The rows are stored with their numbers, which a repeated task could otherwise deal out anew.
    """
    return materialize(df.withColumn(name, F.monotonically_increasing_id()), f"numbered-{name}")
