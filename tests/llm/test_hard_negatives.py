"""Hard negatives against all scores computed plainly."""

import random

import numpy as np

from partnerlake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row string"


def _brute_force(rows, every):
    kept = []
    for vec_id, vector, label, *_ in rows:
        if None not in (vec_id, label, vector) and all(x is not None and np.isfinite(x) for x in vector):
            kept.append((vec_id, label, [int(np.floor(256 * float(np.float32(x)))) for x in vector]))
    out = []
    for anchor_id, anchor_label, a in kept:
        if anchor_id % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, label, v in kept if i != anchor_id)
        for p, positive_id, _ in [s for s in scored if s[2] == anchor_label][:5]:
            fitting = [s for s in scored if s[2] != anchor_label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out += [(anchor_id, positive_id, rank, s[1], -p, -s[0]) for rank, s in enumerate(fitting, 1)]
    return sorted(out)


def _clustered(rng, n, width=16, labels=4):
    centres = [[rng.gauss(0, 0.3) for _ in range(width)] for _ in range(6)]
    return [(i, [x + rng.gauss(0, 0.1) for x in rng.choice(centres)], rng.randrange(labels), "s") for i in range(n)]


def test_result_matches_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 90)  # several shards and blocks
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    rng = random.Random(4)
    rows = _clustered(rng, 500)
    rows += [(1000 + i, rows[10][1], i % 3, "s") for i in range(150)]  # many ties
    rows += rows[20:25]  # repeated rows, an anchor among them
    rows += [(None, rows[0][1], 1, None), (2000, None, 1, None), (2010, rows[0][1], None, None), (2020, [None] * 16, 1, None)]
    rows += [(2030, [float("nan")] * 16, 1, None), (2040, [float("inf")] * 16, 1, None), (2050, [], 1, None), (2060, [0.5] * 9, 2, None)]
    rows += [(2070, [-0.2] * 16, 77, None), (2080, [900.0] * 16, 3, None), (2081, [30000.0] * 16, 3, None)]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), every=10)
    assert sorted(map(tuple, found.collect())) == _brute_force(rows, 10)


def test_no_rows(spark):
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 and found.columns[:3] == ["anchor_id", "positive_id", "rank"]


def test_search_leaves_out_far_cells():
    rng = np.random.default_rng(6)
    centres = rng.normal(0, 300, (8, 32))
    vectors = np.rint(np.repeat(centres, 400, axis=0) + rng.normal(0, 5, (3200, 32))).astype("<i4")
    books = [hard_negatives.fit_codebook(vectors[:, :16]), hard_negatives.fit_codebook(vectors[:, 16:])]
    index = hard_negatives.MultiIndex(vectors, books)
    anchor = vectors[0]
    scores = (vectors[index.order].astype(np.int64) @ anchor.astype(np.int64))
    seen = np.zeros(len(vectors), bool)
    for at, bound in index.visit(anchor, rows=100):
        assert not seen[at].any()
        seen[at] = True
        assert scores[~seen].max(initial=-(10**15)) <= bound  # what is left can't exceed the bound
        if bound < np.sort(scores[seen])[-10:][0]:
            break
    assert seen.sum() <= 800 and set(np.argsort(-scores)[:10]) <= set(np.flatnonzero(seen))
