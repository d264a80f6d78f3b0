"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Rows are dealt out in shards, anchors in blocks, and each pair of both is one
group of work, so no group grows with the input. Within a shard, rows lie in
the cells of an inverted multi-index: each half of a vector belongs to the
nearest entry of its half's codebook, and two entries make a cell. A row's score
is at most the sum of its half-scores' bounds (the entry's score plus its
radius times the anchor's length). A heap visits cells in the order of these
sums, and a search stops once what it holds can no longer be outdone, so results
are exact; the codebooks only decide how early that is.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlake.llm.hot_keys import join_per_key
from partnerlake.llm.stored import stored

SCALE = 256
# Scaled components stay below this, so that scores of up to 2**17 components fit into 64 bits.
LIMIT = 1 << 23
SHARD_ROWS = 1 << 14
BLOCK_ANCHORS = 1 << 12
# Codebooks: entries of each half, fitted on this many rows.
ENTRIES = 16
SAMPLE = 4096


def _bytes(vectors: pa.Array) -> pa.Array:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype("<i4").tobytes()
    ends = (4 * (vectors.offsets.to_numpy() - vectors.offsets[0].as_py())).tolist()
    return pa.array([values[a:b] for a, b in zip(ends, ends[1:])], pa.binary())


def _matrix(packed: list[bytes], width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    return np.frombuffer(b"".join(v.ljust(4 * width, b"\0") for v in packed), "<i4").reshape(-1, width)


def fit_codebook(points: np.ndarray, entries: int = ENTRIES, rounds: int = 5) -> np.ndarray:
    """Centres of points by a few rounds of k-means."""
    centres = np.unique(points, axis=0)
    centres = centres[:: max(1, len(centres) // entries)][:entries].astype(float)
    for _ in range(rounds if len(points) else 0):
        nearest = _nearest(points, centres)
        for i in np.unique(nearest):
            centres[i] = points[nearest == i].mean(axis=0)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres * centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


class MultiIndex:
    """A shard's vectors in cells. order lists them by cell; positions below refer to that order."""

    def __init__(self, vectors: np.ndarray, codebooks: list[np.ndarray]):
        self.halves = [slice(0, codebooks[0].shape[1]), slice(codebooks[0].shape[1], None)]
        self.centres, self.radii, codes = [], [], []
        for half, centres in zip(self.halves, codebooks):
            points = vectors[:, half].astype(float)
            used, code = np.unique(_nearest(points, centres), return_inverse=True)
            distance = np.sqrt(((points - centres[used][code]) ** 2).sum(axis=1))
            radius = np.zeros(len(used))
            np.maximum.at(radius, code, distance)
            self.centres.append(centres[used])
            self.radii.append(radius)
            codes.append(code)
        self.columns = len(self.radii[1])
        cell = codes[0] * self.columns + codes[1]
        self.order = np.argsort(cell, kind="stable")
        self.sizes = np.bincount(cell, minlength=len(self.radii[0]) * self.columns)

    def visit(self, anchor: np.ndarray, rows: int = 512) -> Iterator[tuple[np.ndarray, float]]:
        """Positions of rows by falling bound, at least rows and then ever more at a time, with a bound for all later rows."""
        bounds, ranked = [], []
        for half, centres, radii in zip(self.halves, self.centres, self.radii):
            part = anchor[half].astype(float)
            upper = centres @ part + radii * np.sqrt(part @ part)
            rank = np.argsort(-upper)
            ranked.append(rank.tolist())
            bounds.append(upper[rank].tolist())
        first, second = bounds
        sizes = self.sizes.tolist()
        heap = [(-(first[0] + second[0]), 0, 0)]
        while heap:
            taken, held = np.zeros(len(sizes), bool), 0
            while heap and held < rows:
                _, i, j = heapq.heappop(heap)
                cell = ranked[0][i] * self.columns + ranked[1][j]
                taken[cell] = True
                held += sizes[cell]
                if j + 1 < len(second):
                    heapq.heappush(heap, (-(first[i] + second[j + 1]), i, j + 1))
                if j == 0 and i + 1 < len(first):
                    heapq.heappush(heap, (-(first[i + 1] + second[0]), i + 1, 0))
            # one more than the bound makes up for rounding
            yield np.flatnonzero(np.repeat(taken, self.sizes)), (1 - heap[0][0] if heap else -np.inf)
            rows *= 4


class Shard:
    """Rows of a shard, ready for exact searches."""

    def __init__(self, rows: pd.DataFrame, anchors: np.ndarray, codebooks: list[np.ndarray]):
        vectors = _matrix(rows["x"].tolist(), anchors.shape[1])
        self.index = MultiIndex(vectors, codebooks)
        longest = [np.sqrt((v.astype(float) ** 2).sum(axis=1).max()) for v in (vectors, anchors)]
        # no sum of products exceeds the product of the lengths: the smallest type that holds it exactly
        top = longest[0] * longest[1]
        self.kind = np.float32 if top < 1 << 23 else np.float64 if top < 1 << 52 else np.int64
        self.vectors = vectors[self.index.order].astype(self.kind)
        self.ids = rows["vec_id"].to_numpy()[self.index.order]
        self.labels = rows["label"].to_numpy()[self.index.order]

    def best(self, anchor: np.ndarray, allowed: np.ndarray, count: int, low: int, high: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """vec_ids and scores of allowed rows with scores from low to top, best first.

        Complete as far down as the first count rows with a score of at most high.
        """
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        own = anchor.astype(self.kind)
        for at, bound in self.index.visit(anchor):
            at = at[allowed[at]]
            found = (self.vectors[at] @ own).astype(np.int64)
            keep = (found >= low) & (found <= top)
            ids, scores = np.concatenate([ids, self.ids[at[keep]]]), np.concatenate([scores, found[keep]])
            below = scores[scores <= high]
            if len(below) >= count:
                low = max(low, int(np.partition(below, len(below) - count)[len(below) - count]))
                keep = scores >= low
                ids, scores = ids[keep], scores[keep]
            if bound < low:
                break
        order = np.lexsort((ids, -scores))
        return ids[order], scores[order]


def _sharded(rows: DataFrame, anchors: DataFrame, scope: str, search, schema: str) -> DataFrame:
    """search applied to every pair of a shard of rows and a block of anchors with the same value in the column scope."""
    sizes = rows.groupBy(scope).agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.join(anchors.groupBy(scope).agg(F.count(F.lit(1)).alias("m")), scope)
    sizes = stored(
        sizes.select(
            scope, "n", F.ceil(F.col("n") / SHARD_ROWS).alias("shards"), F.ceil(F.col("m") / BLOCK_ANCHORS).alias("blocks")
        ),
        "shards",
    )

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        placed = join_per_key(table, sizes, [scope], "n", "row").filter("shards IS NOT NULL")
        placed = placed.withColumn(own[:-1], F.pmod(F.hash("row"), F.col(own)))
        return placed.withColumn(other[:-1], F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))).drop("shards", "blocks")

    keys = [scope, "shard", "block"]
    left, right = dealt(rows, "shards", "blocks"), dealt(anchors, "blocks", "shards")
    right = right.select([F.col(c).alias(c) for c in right.columns])  # columns of their own, though anchors are rows too
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, schema)


def mine_hard_negatives(
    vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """Hard negatives of each anchor and positive in vectors (vec_id, embedding, label).

    Components count as floor(256 * x), and a score is the inner product with
    the anchor. Higher scores come first, ties by smaller vec_id. Anchors are
    the rows whose vec_id every divides; an anchor's positives are the first
    rows of its label, and for each of them the first rows of other labels whose
    scores are low to high percent of the positive's are its negatives.

    Rows without a vec_id or label, and vectors with a component that is NULL,
    NaN, infinite or 32,768 and more, take no part. Shorter vectors are filled
    up with zeros. Repeated rows count as often as they occur, but a row is never
    compared with rows of its own vec_id. Anchors without positives, and
    positives without negatives in range, have no rows in the result.
    """
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) < LIMIT - 1, F.lit(False)))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & fits)
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    rows = usable.select(
        F.monotonically_increasing_id().alias("row"),
        "vec_id",
        F.col("label").cast("long").alias("label"),
        F.lit(0).alias("everywhere"),  # the scope of searches in all labels
        F.arrow_udf(_bytes, "binary")(scaled).alias("x"),
    )
    rows = stored(rows, "scaled-vectors")
    width = max(2, (rows.agg(F.max(F.octet_length("x"))).first()[0] or 0) // 4)
    sample = _matrix([r["x"] for r in rows.orderBy(F.hash("vec_id"), "row").select("x").limit(SAMPLE).collect()], width)
    codebooks = [fit_codebook(half) for half in (sample[:, : width // 2], sample[:, width // 2 :])]
    anchors = rows.filter(F.col("vec_id") % every == 0)

    def find_positives(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(block):
            wanted = _matrix(block["x"].tolist(), width)
            held = Shard(shard, wanted, codebooks)
            lowest, highest = np.iinfo(np.int64).min, np.iinfo(np.int64).max
            for row, vec_id, anchor in zip(block["row"], block["vec_id"], wanted):
                ids, scores = held.best(anchor, held.ids != vec_id, positives, lowest, highest, highest)
                found += [(row, i, s) for i, s in zip(ids[:positives].tolist(), scores[:positives].tolist())]
        return pd.DataFrame(found, columns=["row", "positive_id", "positive_score"], dtype="int64")

    near = _sharded(rows, anchors, "label", find_positives, "row long, positive_id long, positive_score long")
    first = Window.partitionBy("row").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= positives)
    pairs = near.groupBy("row").agg(  # at most as many as positives
        F.array_sort(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("positives")
    )
    paired = stored(anchors.join(pairs, "row"), "anchors-with-positives")

    def find_negatives(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(block):
            wanted = _matrix(block["x"].tolist(), width)
            held = Shard(shard, wanted, codebooks)
            for row, vec_id, label, anchor, own in zip(block["row"], block["vec_id"], block["label"], wanted, block["positives"]):
                # positives of negative scores have no scores in range
                ranges = [(p, -(-low * p["positive_score"] // 100), high * p["positive_score"] // 100) for p in own if p["positive_score"] >= 0]
                if not ranges:
                    continue
                least, lowest, highest = min(r[1] for r in ranges), min(r[2] for r in ranges), max(r[2] for r in ranges)
                ids, scores = held.best(anchor, held.labels != label, negatives, least, lowest, highest)
                for p, at_least, at_most in ranges:
                    inside = np.flatnonzero((scores >= at_least) & (scores <= at_most))[:negatives]
                    found += [(row, vec_id, *p.values(), i, s) for i, s in zip(ids[inside].tolist(), scores[inside].tolist())]
        return pd.DataFrame(found, columns=columns, dtype="int64")

    columns = ["row", "anchor_id", "place", "positive_id", "positive_score", "negative_id", "negative_score"]
    far = _sharded(rows, paired, "everywhere", find_negatives, " long, ".join(columns) + " long")
    best = Window.partitionBy("row", "place").orderBy(F.desc("negative_score"), "negative_id")
    ranked = far.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
