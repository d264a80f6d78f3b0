"""Cluster integer vectors of 64 components around centroids, by bit planes.

A vector is held as its bit planes: one 64-bit word for each bit of its
components, in two's complement. The bits two planes have in common, counted
and weighted by both places, add up to the exact dot product of two vectors, so
distances are exact integers and no result depends on the order of additions.

Centroids (a few words each) travel with the tasks. Tasks return one sum per
centroid and component; only these totals reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlake.llm.stored import stored

COMPONENTS = 64
# Scaled components stay below this, so that squared distances fit into 64 bits.
LIMIT = 1 << 27


def pack_planes(values: np.ndarray) -> list[bytes]:
    """Each row of values (n x 64 integers) as 8, 16, 24 or 32 planes, as many as it needs."""
    widest = (values ^ (values >> 63)).max(axis=1, initial=0)
    width = np.digitize(widest, [1 << 7, 1 << 15, 1 << 23]) * 8 + 8
    out = np.empty(len(values), object)
    for w in np.unique(width).tolist():
        rows = np.flatnonzero(width == w)
        bits = (values[rows, None, :] >> np.arange(w)[:, None] & 1).astype(np.uint8)
        packed = np.packbits(bits, axis=2).tobytes()
        out[rows] = [packed[i : i + 8 * w] for i in range(0, len(packed), 8 * w)]
    return out.tolist()


def unpack_planes(planes: np.ndarray) -> np.ndarray:
    """The components of vectors, given as n x planes words."""
    n, width = planes.shape
    bits = np.unpackbits(planes.view(np.uint8).reshape(n, width, 8), axis=2)
    values = np.zeros((n, COMPONENTS), np.int64)
    for place, weight in enumerate(_weights(width)):
        values += bits[:, place].astype(np.int64) * weight
    return values


def _weights(width: int) -> list[int]:
    """What a bit of each plane is worth; the last one holds the sign."""
    return [1 << i for i in range(width - 1)] + [-(1 << (width - 1))]


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact dot products of vectors given as planes (words along the last axis); other axes broadcast."""
    total = np.zeros(np.broadcast_shapes(a.shape[:-1], b.shape[:-1]), np.int64)
    for i, left in enumerate(_weights(a.shape[-1])):
        for j, right in enumerate(_weights(b.shape[-1])):
            total += np.bitwise_count(a[..., i] & b[..., j]).astype(np.int64) * (left * right)
    return total


class Centroids:
    """Centroids as bit planes, ready to be compared with many vectors."""

    def __init__(self, values: list[list[int]]):
        centroids = np.array(values, np.int64).reshape(-1, COMPONENTS)
        self.planes = [np.frombuffer(p, np.uint64) for p in pack_planes(centroids)]
        self.squares = (centroids * centroids).sum(axis=1).tolist()

    def nearest(self, planes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector, and its squared distance. Ties go to the smaller number."""
        own = dot_products(planes, planes)
        distances = np.stack([own - 2 * dot_products(planes, c) + s for c, s in zip(self.planes, self.squares)])
        cluster = distances.argmin(axis=0)
        return cluster, distances[cluster, np.arange(len(planes))]


def _by_width(packed: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and planes of the vectors of each width."""
    sizes = np.array([len(p) for p in packed])
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield rows, np.frombuffer(b"".join(packed[i] for i in rows), np.uint64).reshape(len(rows), -1)


def _planes(embedding: Column, scale: int) -> Column:
    @F.arrow_udf("binary")
    def packed(vectors: pa.Array) -> pa.Array:
        return pa.array(pack_planes(vectors.flatten().to_numpy().reshape(-1, COMPONENTS)), pa.binary())

    return packed(F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def _assigned(planes: Column, centroids: Centroids) -> Column:
    @F.pandas_udf("cluster int, distance long")
    def assign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for vectors in batches:
            found = np.zeros((2, len(vectors)), np.int64)
            for rows, words in _by_width(vectors.tolist()):
                found[:, rows] = centroids.nearest(words)
            yield pd.DataFrame({"cluster": found[0].astype(np.int32), "distance": found[1]}, index=vectors.index)

    return assign(planes)


def _moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    known = Centroids(centroids)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros((len(centroids), COMPONENTS), np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, words in _by_width(batch["planes"].tolist()):
                cluster, _ = known.nearest(words)
                np.add.at(sums, cluster, unpack_planes(words))
                counts += np.bincount(cluster, minlength=len(centroids))
        some = np.flatnonzero(counts)
        if len(some):
            yield pd.DataFrame({"cluster": some.astype(np.int32), "n": counts[some], "sums": sums[some].tolist()})

    parts = vectors.select("planes").mapInPandas(add_up, "cluster int, n long, sums array<long>")
    totals = (
        parts.select("cluster", "n", F.posexplode("sums").alias("component", "value"))
        .groupBy("cluster", "component")
        .agg(F.sum("n").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))
    )
    moved = [list(c) for c in centroids]
    for row in totals.collect():  # one row per centroid and component
        moved[row["cluster"]][row["component"]] = int(row["total"]) // row["n"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: str = "1") -> DataFrame:
    """Nearest centroid of each vector (vec_id, embedding), and how tight its cluster is.

    Components are multiplied by scale and rounded down. Centroids start as the
    vectors whose `<seed>:<vec_id>` has the smallest SHA-256, move to the mean of
    their vectors rounds times, and vectors are then assigned once more.

    Vectors take part if they have exactly 64 components, none of them NULL,
    infinite, NaN or LIMIT and more when scaled; others have no row in the
    result. Repeated rows count as often as they occur. Rows without a vec_id
    are clustered, but start a centroid only if nothing else can. With fewer
    vectors than clusters, each starts one.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all), centroid_sha256 (of the
    components as decimals joined by commas).
    """
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LIMIT - 1, F.lit(False)))
    kept = vectors.filter((F.size("embedding") == COMPONENTS) & fits)
    kept = stored(kept.select("vec_id", _planes(F.col("embedding"), scale).alias("planes")), "bit-planes")
    spark = vectors.sparkSession
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "planes").limit(clusters).collect()
    centroids = [unpack_planes(np.frombuffer(r["planes"], np.uint64)[None])[0].tolist() for r in first]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    if not centroids:
        return kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).join(
            spark.createDataFrame([], schema), "cluster"
        ).select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    for _ in range(rounds):
        centroids = _moved(kept, centroids)
    found = kept.select("vec_id", _assigned(F.col("planes"), Centroids(centroids)).alias("a")).select("vec_id", "a.*")
    spread = {r["cluster"]: int(r["d"]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    total = sum(spread.values())
    about = spark.createDataFrame([(c, d, total, digests[c]) for c, d in sorted(spread.items())], schema)
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
