"""Byte-level BPE: text to token ids by a vocabulary's merge ranks, and back.

A vocabulary is a file of base64 tokens and ranks, one pair a line. Its size is
fixed by the file, not by the corpus; its bytes travel with the function.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlake.llm.pieces import piece_bounds
from partnerlake.llm.shingles import run_hashes
from partnerlake.llm.worker_memory import return_freed_memory

# Texts are scanned together up to this many characters, which bounds the arrays.
SCAN_CHARS = 500_000
# Distinct pieces are remembered until they have this many ids (about 15 bytes each), then forgotten.
REMEMBERED_IDS = 4_000_000
# Pieces above this many bytes are merged one by one, with a heap.
LONG_PIECE = 40
# This many shorter pieces are merged together.
MERGED_TOGETHER = 20_000
NO_RANK = 1 << 60


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges in O(n log n): a heap of pairs over a linked list of parts."""
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n))  # by a part's first byte
    live = [True] * n
    heap: list[tuple[int, int, int]] = []

    def offer(i: int) -> None:
        j = end[i]
        if j < n and (rank := ranks.get(piece[i : end[j]])) is not None:
            heapq.heappush(heap, (rank, i, end[j]))

    for i in range(n):
        offer(i)
    while heap:
        _, i, stop = heapq.heappop(heap)
        j = end[i]
        if not live[i] or j >= n or end[j] != stop:
            continue
        live[j], end[i] = False, stop
        if stop < n:
            before[stop] = i
        offer(i)
        if before[i] >= 0:
            offer(before[i])
    return [ranks[piece[i : end[i]]] for i in range(n) if live[i]]


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces met before.

    Pieces are told apart by 64-bit hashes computed for all of them at once, and
    only new ones are cut out of the text. With all of them in memory, one
    piece in about ten trillion could be taken for another.
    """

    def __init__(self):
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # sorted, with the place and number of each piece's ids
        self.places = np.zeros((0, 2), np.int32)
        self.ids = np.zeros(0, "<u4")

    def ids_of(self, pieces: list[str]) -> Iterable[tuple[str, bytes]]:
        """Each piece with its ids, packed as little-endian unsigned 32-bit integers."""
        raise NotImplementedError

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Each text's ids."""
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text)
            size += len(text) + 1
            if size >= SCAN_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        if group:
            yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> Iterator[np.ndarray]:
        joined = "\n".join(texts) + "\n"
        edges = np.cumsum([len(t) + 1 for t in texts]) - 1
        bounds = piece_bounds(joined, edges)
        hashes = run_hashes(np.frombuffer(joined.encode("utf-32-le"), np.uint32), bounds)
        kinds, first, kind = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.ids) > REMEMBERED_IDS:
            self._forget()
        new = ~np.isin(kinds, self.hashes, assume_unique=True)
        if new.any():
            ends = np.append(bounds[1:], len(joined))
            self._remember(kinds[new], [joined[a:b] for a, b in zip(bounds[first[new]].tolist(), ends[first[new]].tolist())])
        place, count = self.places[np.searchsorted(self.hashes, kinds)][kind].T.astype(np.int64)
        separators = np.searchsorted(bounds, edges)
        count[separators] = 0
        stops = np.cumsum(count)
        ids = self.ids[np.repeat(place - stops + count, count) + np.arange(stops[-1])]
        yield from np.split(ids, stops[separators[:-1]])

    def _remember(self, hashes: np.ndarray, pieces: list[str]) -> None:
        found = dict(self.ids_of(pieces))
        packed = [found[piece] for piece in pieces]
        counts = np.array([len(p) // 4 for p in packed])
        places = np.stack([len(self.ids) + np.cumsum(counts) - counts, counts], axis=1)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(packed), "<u4")])
        at = np.searchsorted(self.hashes, hashes)  # both are sorted
        self.hashes, self.places = np.insert(self.hashes, at, hashes), np.insert(self.places, at, places, axis=0)


class Vocabulary(PieceEncoder):
    """Merge ranks, and each id's bytes as one blob with offsets."""

    def __init__(self, content: bytes):
        super().__init__()
        self.ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in content.splitlines() if line)}
        tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.blob = np.frombuffer(b"".join(tokens), np.uint8)
        self.byte_ids = np.array([self.ranks.get(bytes([b]), 0) for b in range(256)], np.int64)
        merges = {
            self.ranks[t[:i]] << 32 | self.ranks[t[i:]]: rank
            for t, rank in self.ranks.items()
            for i in range(1, len(t))
            if t[:i] in self.ranks and t[i:] in self.ranks
        }
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[k] for k in self.pairs.tolist()] or [NO_RANK], np.int64)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of each merged pair, NO_RANK where the pair is no token. Ids of -1 stand for no token."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), max(len(self.pairs) - 1, 0))
        found = self.pairs[at] == key if len(self.pairs) else np.zeros(key.shape, bool)
        return np.where(found & (right >= 0), self.merged[at], NO_RANK)

    def _merge_together(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Packed ids of many pieces of at most width bytes: one merge in every piece at a time.

        A row holds a piece's ids and the ranks of its pairs; each step merges
        the leftmost pair of least rank in each row that still has one.
        """
        counts = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < counts[:, None], self.byte_ids[raw], -1)
        ids = np.pad(ids, ((0, 0), (0, 1)), constant_values=-1)
        done = np.empty(ids.shape, "<u4")
        rows = np.arange(len(pieces))
        ranks = np.full(ids.shape, NO_RANK)
        ranks[:, :-1] = self._pair_ranks(ids[:, :-1], ids[:, 1:])
        column = np.arange(width + 1)
        while len(rows):
            at = ranks.argmin(axis=1)
            every = np.arange(len(rows))
            rank = ranks[every, at]
            if not (more := rank < NO_RANK).all():
                done[rows[~more]] = ids[~more]
                rows, ids, ranks, at, rank = rows[more], ids[more], ranks[more], at[more], rank[more]
                every = np.arange(len(rows))
            counts[rows] -= 1
            shifted = np.minimum(column + (column > at[:, None]), width)
            ids = np.take_along_axis(ids, shifted, 1)
            ids[every, at] = rank
            ranks = np.take_along_axis(ranks, shifted, 1)
            ranks[every, at] = self._pair_ranks(rank, ids[every, np.minimum(at + 1, width)])
            left = np.flatnonzero(at)
            ranks[left, at[left] - 1] = self._pair_ranks(ids[left, at[left] - 1], rank[left])
        packed, size = done.tobytes(), 4 * (width + 1)
        return [packed[i * size : i * size + 4 * n] for i, n in enumerate(counts.tolist())]

    def ids_of(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        by_width: dict[int, list[str]] = {}
        for piece in pieces:
            raw = piece.encode()
            if (whole := self.ranks.get(raw)) is not None:
                yield piece, whole.to_bytes(4, "little")
            elif len(raw) > LONG_PIECE:
                yield piece, np.array(_merge_long(raw, self.ranks), "<u4").tobytes()
            else:
                by_width.setdefault(-(-len(raw) // 4) * 4, []).append(piece)
        for width, some in by_width.items():
            for i in range(0, len(some), MERGED_TOGETHER):
                part = some[i : i + MERGED_TOGETHER]
                yield from zip(part, self._merge_together([p.encode() for p in part], width))

    def token_offsets(self, packed: bytes) -> np.ndarray:
        """Where each id's bytes start in the decoded text, and the end."""
        return np.append(0, np.cumsum(self.lengths[np.frombuffer(packed, "<u4")]))

    def decode(self, packed: bytes) -> bytes:
        """The bytes of packed ids, placed by their offsets."""
        ids = np.frombuffer(packed, "<u4")
        offsets = self.token_offsets(packed)
        shift = self.offsets[ids] - offsets[:-1]
        return self.blob[np.repeat(shift, self.lengths[ids]) + np.arange(offsets[-1])].tobytes()


@functools.lru_cache(maxsize=2)
def vocabulary(content: bytes) -> Vocabulary:
    """The vocabulary of a rank file's content, parsed once in each process."""
    parsed = Vocabulary(content)
    return_freed_memory()
    return parsed


def read_ranks(path: str) -> bytes:
    """Content of a rank file."""
    with open(path, "rb") as f:
        return f.read()


def encode(text: Column, ranks: bytes) -> Column:
    """Token ids of text as packed little-endian unsigned 32-bit integers.

    Whole texts are encoded, without special tokens; NULL counts as empty, and
    an empty text has no ids.
    """

    @F.pandas_udf("binary")
    def packed_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = vocabulary(ranks)
        for texts in batches:
            yield pd.Series([ids.tobytes() for ids in known.encode(texts.tolist())], index=texts.index, dtype=object)
        return_freed_memory()

    return packed_ids(F.coalesce(text, F.lit("")))


def decode(packed: Column, ranks: bytes) -> Column:
    """The UTF-8 bytes that packed ids stand for; NULL stays NULL."""

    @F.pandas_udf("binary")
    def decoded_bytes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = vocabulary(ranks)
        for ids in batches:
            yield pd.Series([None if x is None else known.decode(x) for x in ids], index=ids.index, dtype=object)

    return decoded_bytes(packed)


def encode_and_decode(text: Column, ranks: bytes) -> Column:
    """The packed ids of text and the text decoded from them, as a struct (ids, text); NULL counts as empty."""

    @F.pandas_udf("ids binary, text string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = vocabulary(ranks)
        for texts in batches:
            ids = [found.tobytes() for found in known.encode(texts.tolist())]
            yield pd.DataFrame({"ids": ids, "text": [known.decode(x).decode() for x in ids]}, index=texts.index, dtype=object)
        return_freed_memory()

    return both(F.coalesce(text, F.lit("")))


def round_trip_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document: token count, and digests of its ids and of the text decoded from them.

    One row per input row, repeated and NULL doc_ids included. NULL texts count as empty.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = vocabulary(ranks)
        for texts in batches:
            rows = []
            for ids in known.encode(texts.tolist()):
                packed = ids.tobytes()
                rows.append((len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(known.decode(packed)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"], index=texts.index)
        return_freed_memory()

    return docs.select("doc_id", digests(F.coalesce("text", F.lit(""))).alias("d")).select("doc_id", "d.*")
