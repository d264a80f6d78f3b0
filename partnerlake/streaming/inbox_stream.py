"""Land inbox archives continuously as they arrive.

The inbox is read as a file stream (binaryFile, oldest modification time
first) without the archive bytes; each micro-batch is handed to the Bronze
landing job through `foreachBatch`. Progress lives in the stream's checkpoint,
and the landing job skips archives that its ledger has as consumed, so a batch
replayed after a stop lands nothing twice and a restart resumes where the
checkpoint left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from partnerlake.plans.bronze import bronze_job
from partnerlake.session import qualified_path

# How old a newly arriving inbox file may be, relative to the newest one seen.
MAX_FILE_AGE = "36500d"


def _landing_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of spark, in which a micro-batch looks up its files in few tasks.

    By default Spark starts one task for each file of a batch.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    tasks = str(spark.sparkContext.defaultParallelism)
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", tasks)
    return session


def inbox_stream(spark: SparkSession, inbox_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming listing (path, modification_time, length) of files arriving in inbox_dir."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    # Delivery times are not in order: a file arriving late with an old modification
    # time must still be seen, so files are never aged out (the default is one week).
    reader = (
        spark.readStream.format("binaryFile")
        .schema(schema)
        .option("latestFirst", "false")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(inbox_dir)
    return stream.select("path", F.col("modificationTime").alias("modification_time"), "length")


def start_inbox_landing(
    spark: SparkSession,
    inbox_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the landing stream; returns the running query.

    With available_now the query lands what has arrived and stops; otherwise it
    keeps polling every processing_time.
    """
    inbox_uri = qualified_path(spark, inbox_dir)

    def land_batch(batch: DataFrame, epoch_id: int) -> None:
        bronze_job(batch.sparkSession, batch, inbox_uri, bronze_dir)

    writer = (
        inbox_stream(_landing_session(spark), inbox_dir, max_files_per_trigger)
        .writeStream.foreachBatch(land_batch)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"inbox_landing_{abs(hash(bronze_dir)) % 10**8}")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
