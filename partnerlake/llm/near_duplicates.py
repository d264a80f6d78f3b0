"""Near-duplicate documents: classes of documents linked by the similarity of their shingle sets.

1. Documents of equal sets count as one from the start.
2. MinHash values, in bands, put similar sets into common buckets. All values
   of a set are also folded into an odd sketch, a small bitmap of parities: the
   number of bits in which two sketches differ estimates high similarities.
3. In each bucket, every member is compared with one pivot, the member found in
   the fullest buckets: near copies of one text gather around it.
4. Only buckets that still hold several classes are looked at again. Their
   sketches tell which members may have a link to another class, and these are
   compared. Large buckets are dealt out in blocks.

Sketches only choose what to compare; links are confirmed on full sets. No step
lists the pairs of a bucket.
"""

from __future__ import annotations

import dataclasses
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlake.llm.hot_keys import join_per_key
from partnerlake.llm.shingles import mix, overlap, shingle_sets
from partnerlake.llm.stored import stored
from partnerlake.llm.worker_memory import return_freed_memory
from partnerlake.operators.ownership import connected_labels

SKETCH_BITS = 512
# Sketches may underestimate a similarity by this much (about four standard deviations).
SKETCH_SLACK = 0.13
# Chance that a pair of the least similarity shares no bucket.
MISSED = 1e-4
# Members of a bucket, or of a pivot, that one task compares at a time.
BLOCK = 1024


@dataclasses.dataclass(frozen=True)
class Similarity:
    """Shingles of words words; two sets are linked from percent % of their union in common."""

    words: int = 5
    percent: int = 80

    @property
    def rows(self) -> int:
        return 6 if self.percent >= 85 else 5

    @property
    def bands(self) -> int:
        return math.ceil(math.log(MISSED) / math.log(1 - (self.percent / 100) ** self.rows))

    def linked(self, common: int | np.ndarray, a: int, b: int | np.ndarray) -> bool | np.ndarray:
        return 100 * common >= self.percent * (a + b - common)


def _signatures(text: Column, like: Similarity) -> Column:
    """Set size, digest of the set, band keys and odd sketch of a text."""
    hashes = like.rows * like.bands
    factors = np.random.default_rng(7).integers(1, 1 << 63, hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    @F.pandas_udf("n long, digest binary, bands array<long>, sketch binary")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for s in shingle_sets(texts.tolist(), like.words):
                if not len(s):
                    out.append((0, None, None, None))
                    continue
                least = np.array([(s * f).min() for f in factors])
                keys = np.arange(like.bands, dtype=np.uint64)
                for row in least.reshape(like.bands, like.rows).T:
                    keys = mix(keys ^ row)
                bits = mix(least + np.arange(hashes, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
                odd = np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) % 2 == 1
                digest = hashlib.blake2b(s.tobytes(), digest_size=16).digest()
                out.append((len(s), digest, keys.view(np.int64), np.packbits(odd).tobytes()))
            yield pd.DataFrame(out, columns=["n", "digest", "bands", "sketch"], index=texts.index)
        return_freed_memory()

    return signed(F.coalesce(text, F.lit("")))


def _may_link(differing: np.ndarray, like: Similarity) -> np.ndarray:
    """Whether sketches that differ in so many bits may belong to linked sets."""
    share = np.minimum(2 * differing / SKETCH_BITS, 1 - 1e-9)
    estimate = 1 + SKETCH_BITS / (4 * like.rows * like.bands) * np.log(1 - share)
    return estimate >= like.percent / 100 - SKETCH_SLACK


def _grouped(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of a partition that is sorted by keys, one at a time."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        changes = np.flatnonzero((rest[keys] != rest[keys].shift()).any(axis=1).to_numpy())
        for begin, end in zip(changes, changes[1:]):
            yield rest.iloc[begin:end]
        if len(changes):
            rest = rest.iloc[changes[-1] :]
    if rest is not None and len(rest):
        yield rest


def _pivot_links(members: DataFrame, sketches: DataFrame, texts: DataFrame, like: Similarity) -> DataFrame:
    """Confirmed links (u, v) of bucket members (key, id, size) with their buckets' pivots."""
    fame = members.groupBy("id").agg(F.sum("size").alias("fame"))
    known = members.join(fame, "id")
    pivots = (
        known.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("fame", (-F.col("id")).alias("minus"))).alias("p"))
        .select("key", "n", (-F.col("p.minus")).alias("pivot"))
    )

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), np.uint64).reshape(len(x), -1) for x in (a, b))
        return pd.Series(_may_link(np.bitwise_count(a ^ b).sum(axis=1), like))

    met = join_per_key(members.select("key", "id"), pivots, ["key"], "n", "id").filter("id != pivot")
    met = stored(met.select("id", "pivot").distinct(), "pivots-met")
    known = met.groupBy("pivot").agg(F.count(F.lit(1)).alias("n")).join(sketches.select(F.col("id").alias("pivot"), F.col("sketch").alias("b")), "pivot")
    edges = join_per_key(met.join(sketches, "id"), known, ["pivot"], "n", "id")
    edges = stored(edges.filter(near("sketch", "b")).select("id", "pivot"), "pivot-edges")
    sizes = edges.groupBy("pivot").agg(F.count(F.lit(1)).alias("n"))
    blocks = sizes.select("pivot", "n", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    sides = join_per_key(edges, blocks, ["pivot"], "n", "id").select(
        "id", "pivot", (F.abs(F.hash("id")) % F.col("blocks")).alias("block"), F.lit(1).alias("side")
    )
    own = blocks.select(
        F.col("pivot").alias("id"), "pivot", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(0).alias("side")
    )
    places = sides.unionByName(own).groupBy("id").agg(F.collect_list(F.struct("pivot", "block", "side")).alias("places"))
    rows = texts.join(places, "id").select("id", "text", F.explode("places").alias("p")).select("id", "text", "p.*")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pivot, against = None, np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            for i, p, side, s in zip(batch["id"], batch["pivot"], batch["side"], shingle_sets(batch["text"].tolist(), like.words)):
                if side == 0:
                    pivot, against = p, s
                elif p == pivot and like.linked(overlap(s, against), len(s), len(against)):
                    found.append((i, p))
            yield pd.DataFrame(found, columns=["u", "v"], dtype="int64")
        return_freed_memory()

    dealt = rows.repartition("pivot", "block").sortWithinPartitions("pivot", "block", "side")
    return dealt.mapInPandas(compare, "u long, v long")


def _cross_links(members: DataFrame, sketches: DataFrame, classes: DataFrame, texts: DataFrame, like: Similarity) -> DataFrame:
    """Confirmed links between classes (node, label) that meet in a bucket."""
    labelled = members.join(classes.select(F.col("node").alias("id"), "label"), "id", "left")
    labelled = labelled.withColumn("label", F.coalesce("label", "id"))
    mixed = (
        labelled.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
        .filter("low != high")
        .select("key", "n", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    rows = join_per_key(labelled.select("key", "id", "label"), mixed, ["key"], "n", "id").filter("blocks IS NOT NULL")
    rows = rows.join(sketches, "id")
    # a pair of blocks is one task's work; a bucket of up to BLOCK members is one block
    block = F.abs(F.hash("id")) % F.col("blocks")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(block, other).alias("i"), F.greatest(block, other).alias("j")),
    )
    rows = rows.select("key", "id", "label", "sketch", F.explode(pairs).alias("b")).select("key", "b.*", "id", "label", "sketch")
    group = ["key", "i", "j"]

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for members in _grouped(batches, group):
            sketches = np.frombuffer(b"".join(members["sketch"]), np.uint64).reshape(len(members), -1)
            labels = members["label"].to_numpy()
            chosen = np.zeros(len(members), bool)
            for a in range(0, len(members), 64):
                bits = np.bitwise_count(sketches[a : a + 64, None] ^ sketches[None]).sum(axis=2)
                chosen[a : a + 64] = (_may_link(bits, like) & (labels[a : a + 64, None] != labels[None])).any(axis=1)
            if chosen.any():
                waiting.append(members.loc[chosen, [*group, "id", "label"]])
                size += len(waiting[-1])
            if size > 10_000:
                yield pd.concat(waiting)
                waiting, size = [], 0
        if waiting:
            yield pd.concat(waiting)

    chosen = rows.repartition(*group).sortWithinPartitions(*group).mapInPandas(choose, "key long, i int, j int, id long, label long")
    places = chosen.groupBy("id").agg(F.collect_list(F.struct(*group, "label")).alias("places"))
    found = texts.join(places, "id").select("id", "text", F.explode("places").alias("p")).select("id", "text", "p.*")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for members in _grouped(batches, group):
            ids, labels = members["id"].to_numpy(), members["label"].to_numpy()
            sets = list(shingle_sets(members["text"].tolist(), like.words))
            sizes = np.array([len(s) for s in sets])
            _, which = np.unique(np.concatenate(sets), return_inverse=True)
            begins = np.cumsum(sizes) - sizes
            largest = pd.Series(labels).mode()[0]
            links = []
            for a in np.flatnonzero(labels != largest):
                inside = np.zeros(which.max() + 1, np.int64)
                inside[which[begins[a] : begins[a] + sizes[a]]] = 1
                common = np.add.reduceat(inside[which], begins)
                hits = np.flatnonzero(like.linked(common, sizes[a], sizes) & (labels != labels[a]))
                _, first = np.unique(labels[hits], return_index=True)  # one link to each other class
                links += [(ids[a], ids[b]) for b in hits[first]]
            if links:
                yield pd.DataFrame(links, columns=["u", "v"], dtype="int64")

    return found.repartition(*group).sortWithinPartitions(*group).mapInPandas(compare, "u long, v long")


def near_duplicate_classes(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """Class of every document (doc_id, text), one row per input row.

    n_shingles is the size of the document's set. component_id is the least
    doc_id that a chain of links reaches, itself included; kept marks it. A text
    without words has an empty set and no links. Rows that share a doc_id are
    one document; rows without one are linked with nothing.
    """
    texts = docs.select("doc_id", "text")
    signed = stored(texts.select("doc_id", _signatures(F.col("text"), like).alias("s")).select("doc_id", "s.*"), "signatures")
    sets = (
        signed.filter(F.col("digest").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("digest")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("doc_id").alias("id"),
            F.first("n").alias("n"),
            F.first("bands").alias("bands"),
            F.first("sketch").alias("sketch"),
        )
    )
    # smaller sets can't be similar without being equal
    banded = sets.filter((100 - like.percent) * F.col("n") >= like.percent).select("id", F.explode("bands").alias("key"))
    sizes = banded.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").withColumn("size", F.col("n"))
    # a set has many band keys: its sketch, far longer than a key, is joined only to the rows that need it
    members = stored(join_per_key(banded, sizes, ["key"], "n", "id").filter("size IS NOT NULL").select("key", "id", "size"), "buckets")
    candidates = stored(members.select("id").distinct(), "candidates")
    sketches = stored(sets.select("id", "sketch").join(candidates, "id", "left_semi"), "sketches")
    near = stored(texts.withColumnRenamed("doc_id", "id").join(candidates, "id", "left_semi"), "candidate-texts")
    links = stored(_pivot_links(members, sketches, near, like), "links")
    classes = connected_labels(links)
    more = stored(_cross_links(members, sketches, classes, near, like), "more-links")
    classes = classes.select(F.col("node").alias("u"), F.col("label").alias("v")).unionByName(more)
    classes = connected_labels(classes)
    named = sets.join(classes.select(F.col("node").alias("id"), "label"), "id", "left").select(
        "digest", "copies", F.coalesce("label", "id").alias("component_id")
    )
    result = join_per_key(signed.select("doc_id", "n", "digest"), named, ["digest"], "copies", "doc_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """Rows of docs, with their columns, of one document per class."""
    dropped = near_duplicate_classes(docs, like).filter("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
