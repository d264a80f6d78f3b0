"""Token-id files for training: all documents' ids in doc_id order, packed with Simple-8b.

A file holds blocks of BLOCK_IDS ids, then an index: each document's id and
length and each block's place, so a reader can decode any block by itself.
Layout, little-endian: blocks of 64-bit words; block ends in words (int64 each);
NULL flags (int8), doc_ids and lengths (int64 each) of the documents; then the
numbers of blocks and documents (int64) and the mark.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from partnerlake.llm import shared_files, simple8b
from partnerlake.llm.byte_bpe import PieceEncoder
from partnerlake.session import new_workspace

BLOCK_IDS = 1 << 17
END_ID = 0
# How tokenizer files write a blank.
BLANK = "\u0120"
WORDS_TOGETHER = 500
MARK = b"IDS8B\0\0\1"


class LibraryTokenizer(PieceEncoder):
    """A byte-level tokenizer file; the tokenizers library encodes each new piece once."""

    def __init__(self, content: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        tokens = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(tokens.values(), default=0) + 1, bool)  # ids of tokens that begin with a blank
        self.opens[[i for token, i in tokens.items() if token.startswith(BLANK)]] = True

    def ids_of(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        # words with a blank before them are split alike side by side, so many are encoded as one text
        words = [p for p in pieces if p[0] == " " and p[1:].isalpha()]
        groups = [words[i : i + WORDS_TOGETHER] for i in range(0, len(words), WORDS_TOGETHER)]
        for group, found in zip(groups, self._encoded(["".join(g) for g in groups])):
            ids = np.array(found.ids, "<u4")
            cuts = (4 * np.append(np.flatnonzero(self.opens[ids]), len(ids))).tolist()
            yield from zip(group, map(ids.tobytes().__getitem__, map(slice, cuts, cuts[1:])), strict=True)
        others = list(set(pieces).difference(words))
        for piece, found in zip(others, self._encoded(others)):
            yield piece, array("I", found.ids).tobytes()

    def _encoded(self, texts: list[str]) -> list[Encoding]:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)


@functools.lru_cache(maxsize=2)
def _tokenizer(content: str) -> LibraryTokenizer:
    return LibraryTokenizer(content)


def encode_texts(texts: list[str], content: str) -> Iterator[np.ndarray]:
    """Ids of each text, with END_ID behind them."""
    for ids in _tokenizer(content).encode(texts):
        yield np.append(ids, np.uint32(END_ID))


class TokenFileWriter:
    """Writes one file, holding no more than a block and the index in memory."""

    def __init__(self, folder: str):
        self.path, self.out = shared_files.create(folder, ".ids")
        self.waiting: list[np.ndarray] = []
        self.size = self.ids = self.words = 0
        self.ends: list[int] = []
        self.docs: list[tuple[bool, int, int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id is None, doc_id or 0, len(ids)))
        self.waiting.append(ids)
        self.size += len(ids)
        self.ids += len(ids)
        if self.size >= BLOCK_IDS:
            self._write_blocks(final=False)

    def _write_blocks(self, final: bool) -> None:
        ids = np.concatenate(self.waiting or [np.zeros(0, np.uint32)])
        stop = len(ids) if final else len(ids) // BLOCK_IDS * BLOCK_IDS
        for i in range(0, stop, BLOCK_IDS):
            words = simple8b.pack(ids[i : min(i + BLOCK_IDS, stop)])
            self.out.write(words.astype("<u8").tobytes())
            self.words += len(words)
            self.ends.append(self.words)
        self.waiting, self.size = [ids[stop:]], len(ids) - stop

    def close(self) -> None:
        self._write_blocks(final=True)
        missing, doc_ids, lengths = zip(*self.docs) if self.docs else ((), (), ())
        for values, kind in ((self.ends, "<i8"), (missing, "i1"), (doc_ids, "<i8"), (lengths, "<i8")):
            self.out.write(np.array(values, kind).tobytes())
        self.out.write(np.array([len(self.ends), len(self.docs)], "<i8").tobytes() + MARK)
        self.out.close()


def read_token_file(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Documents of a file in order: doc_id and ids."""
    with shared_files.open_file(path) as f:
        tail = f.read_at(16 + len(MARK), f.size() - 16 - len(MARK))
        if tail[16:] != MARK:
            raise ValueError(f"{path} is no token file")
        blocks, docs = np.frombuffer(tail[:16], "<i8").tolist()
        index = f.read_at(8 * blocks + 17 * docs, f.size() - 16 - len(MARK) - 8 * blocks - 17 * docs)
        ends = np.frombuffer(index, "<i8", blocks)
        missing = np.frombuffer(index, "i1", docs, 8 * blocks).tolist()
        doc_ids, lengths = np.frombuffer(index, "<i8", 2 * docs, 8 * blocks + docs).reshape(2, docs).tolist()
        left, block, ids = sum(lengths), 0, np.zeros(0, np.uint32)
        for absent, doc_id, length in zip(missing, doc_ids, lengths):
            parts = [ids]
            while (have := sum(map(len, parts))) < length:
                begin = int(ends[block - 1]) if block else 0
                words = np.frombuffer(f.read_at(8 * (int(ends[block]) - begin), 8 * begin), "<u8")
                parts.append(simple8b.unpack(words, min(BLOCK_IDS, left)).astype(np.uint32))
                left -= len(parts[-1])
                block += 1
            ids = np.concatenate(parts) if have > len(ids) else ids
            yield (None if absent else doc_id), ids[:length]
            ids = ids[length:]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Encode all texts and write them in doc_id order. Returns each file's path and first id's position.

    tokenizer is the content of a tokenizer file. NULL texts count as empty, so
    they hold END_ID alone; NULL doc_ids come first; rows that share a doc_id
    are ordered by text.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        writer = None
        for batch in batches:
            writer = writer or TokenFileWriter(folder)
            for doc_id, ids in zip(batch["doc_id"], encode_texts(batch["text"].tolist(), tokenizer)):
                writer.add(None if pd.isna(doc_id) else int(doc_id), ids)
        if writer:
            writer.close()
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "path": [writer.path], "ids": [writer.ids]})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    listing = f"{folder}/listing"
    ordered.mapInPandas(write, "part int, path string, ids long").write.parquet(listing)
    files = docs.sparkSession.read.parquet(listing)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of token files (path, start): doc_id, position of the first id, and the packed ids."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                rows, size = [], 0
                for doc_id, ids in read_token_file(path):
                    rows.append((doc_id, start, ids.astype("<u4").tobytes()))
                    start += len(ids)
                    size += len(ids)
                    if size >= 2_000_000:
                        yield _frame(rows)
                        rows, size = [], 0
                yield _frame(rows)

    # one file is one task's work
    return files.repartition(max(1, files.count())).mapInPandas(read, "doc_id long, start long, ids binary")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["doc_id", "start", "ids"]).astype({"doc_id": "Int64", "start": "int64"})


def token_file_report(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write docs as token files and report each document as read back from them."""
    folder = new_workspace(docs.sparkSession, "token-ids")
    found = read_token_files(write_token_files(docs, tokenizer, folder))
    return found.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
