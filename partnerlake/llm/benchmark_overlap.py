"""Find benchmark questions and answers inside documents.

All windows of ten consecutive words of the benchmark items form one
Aho-Corasick automaton, so each document is read once however many items there
are. Texts are compared as lower-case words; hits are given as offsets in the
original text. The automaton reads words as numbers, which takes a sixth of the
states that characters would.

Items are sent to every task, so their size must be bounded: those beyond
SLICE_CHARS characters form further automata, which read the text again.
"""

from __future__ import annotations

import functools
import itertools
import pickle
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlake.llm.worker_memory import return_freed_memory

WINDOW_WORDS = 10
# Characters of benchmark text in one automaton, which then takes up to about 120 MB.
SLICE_CHARS = 1_500_000

# Bytes of UTF-8: A-Z to lower case; every other ASCII byte but a-z and 0-9 separates words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _words(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


class Windows:
    """All windows of size words of items (item_id, text), to be found in documents.

    An item of fewer words is one window; one without words has none.
    """

    def __init__(self, items: list[tuple[int | None, str | None]], size: int = WINDOW_WORDS):
        self.numbers: dict[bytes, int] = {}  # of the items' words, from 1
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for item_id, text in items:
            words = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in _words(text or ""))
            for i in range(max(1, len(words) - size + 1) if words else 0):
                window = words[i : i + size]
                _, ids = self.automaton.get(window, (0, ()))
                if item_id is not None and item_id not in ids:
                    ids += (item_id,)
                self.automaton.add_word(window, (len(window), ids))
        self.automaton.make_automaton()

    def find(self, text: str) -> tuple[int, list[int], list[int], list[int]]:
        """Number of words, offsets where hit words start and end, and the items found."""
        words = _words(text)
        numbers = tuple(map(self.numbers.get, words, itertools.repeat(0)))
        hits = list(self.automaton.iter(numbers)) if len(self.automaton) and words else []
        if not hits:
            return len(words), [], [], []
        change = np.zeros(len(words) + 1, np.int64)
        last = np.array([end for end, _ in hits]) + 1
        np.add.at(change, last, -1)
        np.add.at(change, last - [n for _, (n, _) in hits], 1)
        hit = np.cumsum(change)[:-1] > 0
        spans = [m.span() for m, inside in zip(WORD.finditer(text), hit.tolist()) if inside]
        items = sorted({i for _, (_, ids) in hits for i in ids})
        return len(words), [a for a, _ in spans], [b for _, b in spans], items


@functools.lru_cache(maxsize=2)
def _windows(pickled: bytes) -> Windows:
    """The windows of pickled items, prepared once in each process."""
    return Windows(pickle.loads(pickled))


def _overlap(text: Column, items: list[tuple[int | None, str | None]]) -> Column:
    pickled = pickle.dumps(items)

    @F.pandas_udf("n_words long, starts array<int>, ends array<int>, items array<long>")
    def overlap(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        windows = _windows(pickled)
        for texts in batches:
            rows = [windows.find(text) for text in texts]
            yield pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"], index=texts.index)
        return_freed_memory()

    return overlap(F.coalesce(text, F.lit("")))


def slices_of(benchmark: DataFrame, slice_chars: int) -> Iterator[list[tuple[int | None, str | None]]]:
    """The benchmark's items, in lists of about slice_chars characters."""
    part: list[tuple[int | None, str | None]] = []
    size = 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        part.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= slice_chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def benchmark_overlap(text: Column, benchmark: DataFrame, slice_chars: int = SLICE_CHARS) -> Column:
    """How text overlaps the benchmark (item_id, text), as a struct.

    n_words: words of the text. starts, ends: offsets of the words inside any
    window found, in code points of the original text. items: ids of the items
    found. A NULL or empty text has no words; an empty benchmark hits nothing.
    """
    parts = [_overlap(text, items) for items in slices_of(benchmark, slice_chars)] or [_overlap(text, [])]
    if len(parts) == 1:
        return parts[0]
    merged = {
        name: functools.reduce(F.array_union, [part[name] for part in parts]) for name in ("starts", "ends", "items")
    }
    return F.struct(
        parts[0]["n_words"].alias("n_words"), *[F.array_sort(column).alias(name) for name, column in merged.items()]
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words hit, and a digest of the benchmark items found.

    One row per input row; NULL texts have no words.
    """
    found = docs.select("doc_id", benchmark_overlap(F.col("text"), benchmark).alias("o"))
    names = F.array_join(F.array_sort(F.transform("o.items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        F.col("o.n_words").alias("n_words"),
        F.size("o.starts").cast("long").alias("n_hit"),
        F.size("o.items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.size("o.starts") > 0).alias("contaminated"),
    )


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of docs, with their columns, whose text holds no benchmark window."""
    return docs.filter(F.size(benchmark_overlap(F.col("text"), benchmark)["starts"]) == 0)
