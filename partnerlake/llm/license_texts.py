"""Find license texts in documents by the digest of their canonical form.

Texts that differ only in case, punctuation, copyright lines, white space or
equivalent spellings have one canonical form. Every run of whole lines that is
as long as a known text is digested, so a plain join finds licenses anywhere in
a document, however many are known.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlake.llm.stored import stored

# Spellings that count as equal, the canonical one last.
SPELLINGS = [
    ("licence", "license"),
    ("licences", "licenses"),
    ("licenced", "licensed"),
    ("sub-license", "sublicense"),
    ("non-infringement", "noninfringement"),
    ("cannot", "can not"),
    ("http://", "https://"),
]

# Short notices by which documents name their license.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-only",
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "SPDX-License-Identifier: CC-BY-4.0"],
}

# Whole license texts; those in TEXT_FILES are named by their license.
TEXT_FILES = Path(__file__).parent / "licenses"
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
}


# Titles that may stand above a text that has none of its own.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License'],
}

# Where the terms begin, after titles and addresses that vary, and what follows them.
TERMS_BEGIN = re.compile(r"^.*(?:Everyone is permitted to copy|TERMS AND CONDITIONS FOR USE|1\. Definitions\.)", re.M)
TERMS_END = re.compile(r"^ *(?:END OF TERMS AND CONDITIONS|EXHIBIT A -|ADDENDUM: How to use).*$", re.M | re.I)

# A line that only names a copyright; (c) may also be the third item of a list.
COPYRIGHT_LINE = (
    r"(?m)^[^a-z0-9©(\n]*(?:copyright\s*(?:\(c\)|©|[0-9]|by\b|[\[<{])|\(c\)[^\S\n]*(?:[0-9]|(?:\S++[^\S\n]*+){0,5}+$)|©|all rights reserved)[^\n]*$"
)
# Digests are polynomials of the words' hashes in this odd number, modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
RUNS = "array<struct<n_words:int,digest:long,whole_text:boolean>>"


def canonical(text: Column) -> Column:
    """Lower case, one spelling, without copyright lines and punctuation; line breaks stay."""
    text = F.lower(text)
    text = F.when(text.rlike("copyright|\\(c\\)|©"), F.regexp_replace(text, COPYRIGHT_LINE, " ")).otherwise(text)
    spelled = functools.reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), SPELLINGS, text)
    words = F.regexp_replace(spelled, r"[^\p{L}\p{N}\n]+", " ")
    return F.regexp_replace(words, r"copyright(\s+)holder", "copyright$1owner")


def line_runs(text: str, sizes: list[int] | None) -> list[tuple[int, int, bool]]:
    """Words, digest and whether it is the whole text, of each run of whole lines with one of sizes words.

    Without sizes, only the whole text counts.
    """
    ends = np.cumsum([0] + [len(line.split()) for line in text.split("\n")])
    total = int(ends[-1])
    if not total:
        return []
    ends = np.unique(ends)
    starts, stops = [], []
    for size in [total] if sizes is None else sizes:
        if size <= total:
            begin = ends[np.isin(ends + size, ends, assume_unique=True)]
            starts.append(begin)
            stops.append(begin + size)
    if not any(map(len, starts)):
        return []
    start, stop = np.concatenate(starts), np.concatenate(stops)
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64, total)
    powers = np.cumprod(np.full(total, BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)])
    # a run's sum, moved to where the text begins
    inverse = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(total, pow(BASE, -1, 1 << 64), np.uint64))])
    digests = ((sums[stop] - sums[start]) * inverse[start]).view(np.int64)
    return list(zip((stop - start).tolist(), digests.tolist(), (stop - start == total).tolist()))


def _runs(text: Column, sizes: list[int] | None = None) -> Column:
    @F.pandas_udf(RUNS)
    def runs(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [[dict(zip(("n_words", "digest", "whole_text"), run)) for run in line_runs(t, sizes)] for t in texts]
            yield pd.Series(found, index=texts.index, dtype=object)

    return runs(F.coalesce(canonical(text), F.lit("")))


def _versions(name: str, text: str) -> list[str]:
    """text as licenses are copied: with a title, without what follows the terms, and the terms alone."""
    found = [text, *[f"{title}\n\n{text}" for title in TITLES.get(name, [])]]
    if name.startswith("BSD"):
        found += [re.sub(r"(?m)^[1-3]\. ", "* ", version) for version in found]
    end = TERMS_END.search(text)
    if end:
        found += [text[: end.end()], text[: end.start()]]
    begin = TERMS_BEGIN.search(text)
    if begin:
        found.append(text[begin.start() : end.start() if end else None])
    return found


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licenses above, one row (license_id, passage, text) per notice and version of a text.

    Versions of one text have the same passage.
    """
    texts = TEXTS | {path.stem: path.read_text(encoding="utf-8") for path in sorted(TEXT_FILES.glob("*.txt"))}
    rows = [(name, notice, notice) for name, notices in NOTICES.items() for notice in notices]
    rows += [(name, "text", version) for name, text in texts.items() for version in _versions(name, text)]
    return spark.createDataFrame(rows, "license_id string, passage string, text string")


def find_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """Licenses (license_id, text) that occur in docs as a run of one or more whole lines.

    One row per doc_id and license found: whole_text tells whether a document is
    nothing but the license; passages counts the distinct texts of the license that match,
    where those with the same passage, if licenses has that column, count as one.
    Documents without a license, NULL and empty texts have no row.
    """
    passage = F.col("passage") if "passage" in licenses.columns else F.col("run.digest")
    known = stored(
        licenses.filter(F.col("license_id").isNotNull())
        .select("*", F.explode(_runs(F.col("text"))).alias("run"))
        .select("license_id", passage.alias("passage"), "run.n_words", "run.digest")
        .distinct(),
        "known-licenses",
    )
    sizes = [row["n_words"] for row in known.select("n_words").distinct().collect()]
    runs = docs.select("doc_id", F.explode(_runs(F.col("text"), sizes)).alias("run")).select("doc_id", "run.*")
    return (
        runs.join(F.broadcast(known), ["n_words", "digest"])
        .groupBy("doc_id", "license_id")
        .agg(F.max("whole_text").alias("whole_text"), F.count_distinct("passage").alias("passages"))
    )
