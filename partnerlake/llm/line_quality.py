"""Quality rules for documents, with lines that recur across a host's documents.

Lines are normalised and hashed; the number of a host's different documents
that hold a line tells boilerplate from text, copies of a document count once. A document is rejected when little is left of
it without such lines, or when the plain rules on words fail.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlake.llm.hot_keys import join_per_key
from partnerlake.llm.stored import stored

LEAST_WORDS = 50
# A line is boilerplate if it is in this many different documents of a host. Lines of fewer than LONG_LINE words
# recur by chance, so they must also be in more than this share of them.
LINE_DOCUMENTS = 10
LONG_LINE = 10
LINE_SHARE = 0.02
# A document is depleted if boilerplate holds more than this share of its words.
DEPLETED_SHARE = 0.5

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, lines array<long>, line_words array<int>, long_lines array<boolean>"


def _repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words inside windows of width words that occur twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(width):
        windows = (windows ^ ids[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        windows ^= windows >> np.uint64(29)
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[k : k + n] |= repeated
    return int(covered.sum())


def measure(text: str) -> tuple:
    """The word and line measures of one text, in the order of MEASURES."""
    words = text.encode().split()
    full, lines, long_lines, repeats = set(), {}, {}, 0
    for line in text.split("\n"):
        inside = line.encode().split()
        if inside:
            repeats += line in full
            full.add(line)
            key = xxhash.xxh3_64_intdigest(b" ".join(inside).lower()) - (1 << 63)
            lines[key] = lines.get(key, 0) + len(inside)
            long_lines[key] = len(inside) >= LONG_LINE
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        repeats,
        _repeated_words(words),
        list(lines),
        list(lines.values()),
        list(long_lines.values()),
    )


def measures(text: Column) -> Column:
    """Struct of MEASURES: counts, and per distinct normalised line its hash and words. NULL counts as empty."""

    @F.pandas_udf(MEASURES)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [field.split(" ")[0] for field in MEASURES.split(", ")]
        for texts in batches:
            yield pd.DataFrame(list(map(measure, texts)), columns=names, index=texts.index)

    return measured(F.coalesce(text, F.lit("")))


def quality_report(docs: DataFrame, host: str = "source") -> DataFrame:
    """Per document: measures, whether the word rules fail, its words in boilerplate lines, and the verdict.

    One row per input row. NULL texts are empty and fail; a NULL host is a host of its own.
    """
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
            F.xxhash64("text").alias("digest"),
            measures(F.col("text")).alias("m"),
        ).select("row", "doc_id", "host", "digest", "m.*"),
        "line-quality",
    )
    zipped = F.explode(F.arrays_zip("lines", "line_words", "long_lines")).alias("l")
    held = rows.select("row", "host", "digest", zipped).select(
        "row", "host", "digest", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words"), F.col("l.long_lines").alias("long")
    )
    lines = held.select("row", "host", "line", "words")
    common = (
        held.groupBy("host", "line", "long")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("digest").alias("holders"))
        .filter(F.col("holders") >= LINE_DOCUMENTS)
    )
    hosts = rows.groupBy("host").agg(F.count(F.lit(1)).alias("n_host"), F.count_distinct("digest").alias("documents"))
    common = join_per_key(common, hosts, ["host"], "n_host", "line")
    common = common.filter(F.col("long") | (F.col("holders") > LINE_SHARE * F.col("documents"))).select("host", "line", "n", F.lit(True).alias("common"))
    removed = (
        join_per_key(lines, common, ["host", "line"], "n", "row")
        .filter("common")
        .groupBy("row")
        .agg(F.sum("words").alias("boilerplate_words"))
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    lost = F.coalesce("boilerplate_words", F.lit(0))
    return rows.join(removed, "row", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (lost <= DEPLETED_SHARE * F.col("n_words"))).alias("kept"),
        lost.alias("boilerplate_words"),
    )
