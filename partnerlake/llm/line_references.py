"""Incremental line dedup: documents come and go, and each repeated line stays in one document.

A store in shared files remembers which documents hold which lines:

* references: one row per line long enough to count, with its document;
* counts: per line key, its exact number of references and the least and the
  greatest document that holds it;
* filters: the keys with references as cuckoo filters, one for each shard of
  keys. A new batch asks them first: only keys that they may know are looked up
  in the counts, all others are certainly new.

Every change adds a version: the counts of the keys it touched, and the filters
of the shards. A version counts once its row in the list of versions is
written, so a run that stopped midway changes nothing. Removing a document takes
its references away and brings lines back that it alone kept from others.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from partnerlake.llm.cuckoo import BUCKET, CuckooFilter
from partnerlake.llm.hot_keys import join_per_key
from partnerlake.llm.stored import stored
from partnerlake.session import new_workspace

# Shorter lines (in code points) never count as repeated.
LINE_CHARS = 10
BLANKS = " \t\n\v\f\r"
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Shards are doubled beyond this many keys each; a filter has slots for twice as many.
SHARD_KEYS = 1 << 17

COUNTS = "key binary, refs long, first long, last long"
VERSIONS = "version int, path string, shards int, keys long"


def line_keys(text: str) -> list[bytes | None]:
    """A 128-bit hash of each line's key, None for short ones.

    The key is the line without ASCII blanks at both ends, A-Z in lower case.
    """
    keys: list[bytes | None] = []
    for line in text.encode().translate(LOWER).split(b"\n"):
        line = line.strip(BLANKS.encode())
        short = len(line) < LINE_CHARS or (len(line) < 4 * LINE_CHARS and len(line.decode()) < LINE_CHARS)
        keys.append(None if short else xxhash.xxh3_128_digest(line))
    return keys


@F.pandas_udf(ArrayType(BinaryType()))
def _keys(texts: pd.Series) -> pd.Series:
    return pd.Series([line_keys(text) for text in texts], index=texts.index, dtype=object)


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    out = []
    for text, places in zip(texts, dropped):
        if text is not None:
            gone = set(places)
            text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
        out.append(text)
    return pd.Series(out, index=texts.index, dtype=object)


def _words(keys: pd.Series) -> np.ndarray:
    """64 bits of each key, as the filters take them."""
    return np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)[:, 0]


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard")


def _lookup(key: tuple, batch: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
    """The keys of a batch that a shard's filter may know."""
    if not len(held) or not len(batch):
        return batch[["key"]][:0]
    return batch.loc[CuckooFilter.from_bytes(held["slots"].iloc[0]).contains(_words(batch["key"])), ["key"]]


def _change(key: tuple, changes: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
    """A shard's filter after keys were added or removed."""
    known = CuckooFilter.from_bytes(held["slots"].iloc[0]) if len(held) else CuckooFilter(2 * SHARD_KEYS // BUCKET)
    if len(changes):
        known.remove(_words(changes["key"][~changes["added"]]))
        known.add(_words(changes["key"][changes["added"]]))
    return pd.DataFrame({"shard": [key[0]], "slots": [known.to_bytes()]}).astype({"shard": "int32"})


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(
        F.count(F.lit(1)).alias("refs"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )


class LineReferences:
    """The lines of a changing set of documents, kept in one folder.

    One change runs at a time. Documents are rows with doc_id and text; rows
    without a doc_id are ignored, rows that share one are one document.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.versions: list[tuple[int, str, int, int]] = []
        if self._exists(f"{folder}/versions"):
            listed = spark.read.schema(VERSIONS).parquet(f"{folder}/versions")
            self.versions = sorted(map(tuple, listed.collect()))  # one row per change

    def _exists(self, path: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def _tables(self, name: str, schema: str) -> DataFrame:
        """Rows of a table in all versions that have it, with the column version."""
        found = self.spark.createDataFrame([], f"{schema}, version int")
        for version, path, *_ in self.versions:
            if self._exists(f"{path}/{name}"):
                rows = self.spark.read.schema(schema).parquet(f"{path}/{name}").withColumn("version", F.lit(version))
                found = found.unionByName(rows)
        return found

    def counts(self) -> DataFrame:
        """Exact references per line key: refs, first and last document. Keys without any have refs 0."""
        rows = self._tables("counts", COUNTS)
        if len(self.versions) <= 1:
            return rows.drop("version")
        latest = F.max_by(F.struct("refs", "first", "last"), "version").alias("c")
        return rows.groupBy("key").agg(latest).select("key", "c.*")

    def references(self) -> DataFrame:
        """Lines of the documents in the store: doc_id, text_key, at (the line's place), key."""
        rows = self._tables("references", "doc_id long, text_key long, at int, key binary")
        gone = self._tables("removed", "doc_id long").groupBy("doc_id").agg(F.max("version").alias("until"))
        left = rows.join(gone, "doc_id", "left").filter("until IS NULL OR version > until") if self._removals() else rows
        return left.select("doc_id", "text_key", "at", "key")

    def _removals(self) -> bool:
        return any(self._exists(f"{path}/removed") for _, path, *_ in self.versions)

    def _filters(self) -> DataFrame:
        schema = "shard int, slots binary"
        if not self.versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.versions[-1][1]}/filters")

    def _commit(self, path: str, changes: DataFrame, new: int) -> None:
        """Write the filters after changes (key, added) and make the version at path count."""
        keys = (self.versions[-1][3] if self.versions else 0) + new
        shards = self.versions[-1][2] if self.versions else 1
        number = self.versions[-1][0] + 1 if self.versions else 1
        held = self._filters()
        if keys > shards * SHARD_KEYS:
            while keys > shards * SHARD_KEYS:
                shards *= 2
            # more shards: all filters are built anew from the exact counts
            before = self.counts().filter("refs > 0").select("key")
            changes = changes.filter("added").select("key").unionByName(before).withColumn("added", F.lit(True))
            held = held.limit(0)
        changed = changes.withColumn("shard", _shard(shards)).groupBy("shard").cogroup(held.groupBy("shard"))
        changed.applyInPandas(_change, "shard int, slots binary").write.parquet(f"{path}/filters")
        row = (number, path, shards, keys)
        self.spark.createDataFrame([row], VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.folder}/versions")
        self.versions.append(row)

    def add(self, docs: DataFrame) -> None:
        """Add documents that are not in the store."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
        lines = texts.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(_keys("text")).alias("at", "key"))
        lines.filter("key IS NOT NULL").write.parquet(f"{path}/references")
        batch = _counted(self.spark.read.parquet(f"{path}/references"))
        if self.versions:
            batch = stored(batch, "batch-counts")
            shards = self.versions[-1][2]
            asked = batch.select("key", _shard(shards)).groupBy("shard").cogroup(self._filters().groupBy("shard"))
            maybe = asked.applyInPandas(_lookup, "key binary")
            older = self.counts().join(maybe, "key", "left_semi").filter("refs > 0")
            older = older.select("key", *[F.col(c).alias(f"old_{c}") for c in ("refs", "first", "last")])
            batch = batch.join(older, "key", "left").select(
                "key",
                (F.col("refs") + F.coalesce("old_refs", F.lit(0))).alias("refs"),
                F.least("first", "old_first").alias("first"),  # NULLs are skipped
                F.greatest("last", "old_last").alias("last"),
                F.col("old_refs").isNull().alias("new"),
            )
        else:
            batch = batch.withColumn("new", F.lit(True))
        batch.write.parquet(f"{path}/counts")
        new = self.spark.read.parquet(f"{path}/counts").filter("new").select("key", F.lit(True).alias("added"))
        self._commit(path, new, new.count())

    def remove(self, doc_ids: DataFrame) -> None:
        """Take the documents with these doc_ids out of the store; unknown ones are ignored."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        doc_ids.select(F.col("doc_id").cast("long")).filter("doc_id IS NOT NULL").distinct().write.parquet(f"{path}/removed")
        gone = self.spark.read.parquet(f"{path}/removed").withColumn("gone", F.lit(True))
        marked = self.references().join(gone, "doc_id", "left")
        touched = stored(marked.filter("gone").groupBy("key").agg(F.count(F.lit(1)).alias("lost")), "touched-lines")
        left = _counted(marked.filter("gone IS NULL").join(touched, "key", "left_semi"))
        after = touched.select("key").join(left, "key", "left").withColumn("refs", F.coalesce("refs", F.lit(0)))
        after.write.parquet(f"{path}/counts")
        ended = self.spark.read.schema(COUNTS).parquet(f"{path}/counts").filter("refs = 0")
        ended = ended.select("key", F.lit(False).alias("added"))
        self._commit(path, ended, -ended.count())

    def repeated_lines(self) -> DataFrame:
        """Lines that an earlier document holds too: doc_id, text_key and their places in the text."""
        shared = self.counts().filter("first < last").select("key", "refs", F.col("first").alias("keeper"))
        found = join_per_key(self.references(), stored(shared, "shared-lines"), ["key"], "refs", "at")
        return found.filter("doc_id > keeper").groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("dropped"))

    def deduplicated(self, docs: DataFrame) -> DataFrame:
        """docs, all of them in the store, with the columns kept_text and n_dropped (lines).

        A line that several documents hold stays in the one of least doc_id,
        there as often as it occurs. Other lines stay in order. NULL texts count
        as empty; rows without a doc_id keep all lines.
        """
        text = F.coalesce("text", F.lit(""))
        keyed = docs.withColumn("text_key", F.xxhash64(text))
        joined = keyed.join(self.repeated_lines(), ["doc_id", "text_key"], "left")
        shorter = _without_lines(F.when(F.col("dropped").isNotNull(), text), F.col("dropped"))
        return joined.select(
            *docs.columns,
            F.coalesce(shorter, text).alias("kept_text"),
            F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        )


def repeated_line_report(docs: DataFrame) -> DataFrame:
    """Per document: lines, lines dropped because an earlier document holds them, and a digest of the text left.

    One row per input row; a text without a line break is one line, also if it is empty or NULL.
    """
    docs = docs.select("doc_id", "text")
    store = LineReferences(docs.sparkSession, new_workspace(docs.sparkSession, "line-references"))
    store.add(docs)
    text = F.coalesce("text", F.lit(""))
    return store.deduplicated(docs).select(
        "doc_id",
        (F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        "n_dropped",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )
