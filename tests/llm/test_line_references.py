"""Incremental line dedup against a plain computation. All texts are made up for the tests."""

import hashlib
import random
import string

import numpy as np

from partnerlake.llm import line_references
from partnerlake.llm.cuckoo import CuckooFilter

LINES = ["Subscribe to our letter", "  SUBSCRIBE to our letter\t", "all rights reserved", "short", "", "é" * 9, "é" * 10, "Ä" * 12, "ä" * 12]


def _key(line):
    line = line.strip(" \t\n\v\f\r").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    return line if len(line) >= 10 else None


def _brute_force(rows):
    """(doc_id, lines, dropped, kept text) of each row."""
    holders = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and _key(line):
                holders.setdefault(_key(line), set()).add(doc_id)
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or not _key(x) or doc_id == min(holders[_key(x)])]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def _rows(seed, first, n):
    rng = random.Random(seed)
    own = [f"line number {i} of this corpus" for i in range(60)]
    return [(first + i, "\n".join(rng.choices(LINES + own, k=rng.randrange(8)))) for i in range(n)]


def test_filter_adds_finds_and_removes():
    keys = np.random.default_rng(2).integers(0, 1 << 63, 3000, dtype=np.uint64)
    found = CuckooFilter(1024)
    found.add(keys)
    assert found.contains(keys).all()
    assert found.contains(keys + np.uint64(1 << 20)).mean() < 0.01
    found.remove(keys[:2000])
    found = CuckooFilter.from_bytes(found.to_bytes())
    assert found.contains(keys[2000:]).all() and found.contains(keys[:2000]).mean() < 0.01
    found.remove(keys[2000:])
    assert not found.slots.any()


def test_report_matches_plain_computation(spark):
    rows = [(*r, "x", "y") for r in _rows(1, 0, 80)]
    rows += [(90, None, "x", None), (91, "", "x", None), (None, "all rights reserved", "x", None), (92, "\n".join(["one more line"] * 20_000), "", "")]
    rows += [rows[3], (5, "all rights reserved\nanother text of one id", "x", "y"), (95, "x" * 300_000 + "\nall rights reserved", "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, dropped string").repartition(3)
    found = line_references.repeated_line_report(docs)
    wanted = [(d, n, k, hashlib.sha256(t.encode()).hexdigest()) for d, n, k, t in _brute_force(rows)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)
    assert line_references.repeated_line_report(docs.limit(0)).count() == 0


def test_changes_equal_a_fresh_start(spark, scratch, monkeypatch):
    monkeypatch.setattr(line_references, "SHARD_KEYS", 32)  # so that shards are doubled on the way
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    folder = f"{scratch}/lines"
    later, earlier, last = _rows(2, 100, 40), _rows(3, 0, 40), _rows(4, 50, 20)
    line_references.LineReferences(spark, folder).add(table(later))
    line_references.LineReferences(spark, folder).add(table(earlier))
    store = line_references.LineReferences(spark, folder)  # each run opens the store anew
    removed = earlier[:25] + later[10:12]
    store.remove(table(removed + [(12345, "")]))
    store.add(table(last + removed[:5]))  # a removed document may come back
    rows = [r for r in later + earlier if r not in removed] + last + removed[:5]
    found = store.deduplicated(table(rows)).select("doc_id", "n_dropped", "kept_text").collect()
    assert sorted(map(tuple, found), key=str) == [(d, k, t) for d, _, k, t in _brute_force(rows)]
    live = {_key(line) for _, text in rows for line in text.split("\n")} - {None}
    counts = store.counts().filter("refs > 0").collect()
    assert len(counts) == len(live) == store.versions[-1][3]
    assert sum(r["refs"] for r in counts) == sum(_key(line) is not None for _, text in rows for line in text.split("\n"))
    slots = [CuckooFilter.from_bytes(r["slots"]).slots for r in store._filters().collect()]
    assert sum(int((s > 0).sum()) for s in slots) == len(live)
