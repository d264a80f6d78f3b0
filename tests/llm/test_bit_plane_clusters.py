"""Clusters by bit planes against plain integer arithmetic."""

import hashlib
import random

import numpy as np

from partnerlake.llm import bit_plane_clusters as planes

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def _brute_force(rows, clusters, rounds):
    kept = []
    for vec_id, vector, _ in rows:
        if vector is not None and len(vector) == 64 and all(x is not None and np.isfinite(x) for x in vector):
            kept.append((vec_id, [int(np.floor(64 * float(np.float32(x)))) for x in vector]))
    digest = lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest()
    centroids = [list(v) for _, v in sorted(kept, key=lambda r: (digest(r), r[1]))[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [nearest(v)[1] for _, v in kept]
        for i in set(members):
            own = [v for (_, v), m in zip(kept, members) if m == i]
            centroids[i] = [sum(column) // len(own) for column in zip(*own)]
    found = [(vec_id, *nearest(v)) for vec_id, v in kept]
    inertia = {i: sum(d for _, d, c in found if c == i) for i in range(clusters)}
    text = [",".join(map(str, c)) for c in centroids]
    return sorted(
        (vec_id, i, d, inertia[i], sum(inertia.values()), hashlib.sha256(text[i].encode()).hexdigest()) for vec_id, d, i in found
    )


def test_planes_hold_any_width():
    rng = np.random.default_rng(3)
    for top in (1, 100, 30_000, 1 << 22, planes.LIMIT - 1):
        values = rng.integers(-top, top, (5, 64), endpoint=True)
        words = [np.frombuffer(p, np.uint64) for p in planes.pack_planes(values)]
        assert all((planes.unpack_planes(w[None])[0] == v).all() for w, v in zip(words, values))
        assert [[int(planes.dot_products(a[None], b)[0]) for b in words] for a in words] == (values @ values.T).tolist()


def test_clusters_match_plain_arithmetic(spark):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.2) for _ in range(64)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.05) for x in centres[i % 5]], "s") for i in range(400)]
    rows += rows[:20]  # repeated rows
    rows += [(500, [9.5] * 64, None), (501, [-700.25] * 64, None), (502, rows[0][1], None)]
    rows += [(600, None, "s"), (601, [], "s"), (602, [0.1] * 63, "s"), (603, [0.1] * 65, "s")]
    rows += [(604, [None] + [0.1] * 63, "s"), (605, [float("nan")] + [0.1] * 63, "s"), (606, [float("inf")] * 64, "s")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = planes.cluster_vectors(table, clusters=7)
    assert sorted(map(tuple, found.collect())) == _brute_force(rows, 7, 3)


def test_few_equal_or_no_vectors(spark):
    same = [(i, [0.5] * 64, "s") for i in range(3)]
    found = planes.cluster_vectors(spark.createDataFrame(same, SCHEMA)).collect()
    assert [(r["cluster"], r["distance"], r["inertia"]) for r in found] == [(0, 0, 0)] * 3  # ties go to the first centroid
    nothing = planes.cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert nothing.columns == planes.cluster_vectors(spark.createDataFrame(same, SCHEMA)).columns and nothing.count() == 0
    no_id = planes.cluster_vectors(spark.createDataFrame([(None, [0.5] * 64, "s"), (1, [1.5] * 64, "s")], SCHEMA), clusters=1)
    assert {r["vec_id"]: r["cluster"] for r in no_id.collect()} == {None: 0, 1: 0}
