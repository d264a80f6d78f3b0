"""Extract the main text of web pages.

Markup settles most of a page: what stands in its article or main element, less
menus, forms, notices, adverts and the like, is main text. Pages that declare
no article are settled by their hosts: text that lies in a long run of tokens
which other pages of the host repeat is boilerplate. The runs come from an index
of all suffixes of the host's token streams, cut at SHARED_TOKENS tokens: every
longer repeated run is made of such pieces, each repeated as well, so together
they cover exactly what whole suffixes would. Pages with equal texts count as
one, so an article stored under several addresses stays whole.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from partnerlake.llm.hot_keys import join_per_key
from partnerlake.llm.stored import stored

# A run of this many tokens is boilerplate if SHARED_PAGES different texts of a host have it, and at least as many
# as the square root of the number of the host's different texts: large hosts quote passages and repeat phrases.
SHARED_TOKENS = 8
SHARED_PAGES = 3

MAIN = {"article", "main"}
SKIPPED = {
    "script", "style", "noscript", "template", "head", "title", "nav", "footer", "aside", "form", "button", "select",
    "textarea", "iframe", "svg", "object", "dialog", "menu",
}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
    "s", "samp", "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# An open paragraph ends where one of these starts.
ENDS_PARAGRAPH = {
    "address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div", "dl", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "menu",
    "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul", "dt", "dd",
}
# An element on the left ends the nearest open one of those on the right, unless an element of ENCLOSING lies between.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"},
    "tbody": {"thead", "tbody"}, "tfoot": {"thead", "tbody"},
}
ENCLOSING = {"ul", "ol", "dl", "table", "article", "section", "nav", "aside", "main", "header", "footer", "blockquote", "body"}
# Words in an element's class, id or role that mark what isn't main text, and words that may stand beside them. A name
# with any other word means something else, as in share-prices.
FURNITURE = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "commentlist", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "nav", "navigation",
    "navbar", "newsletter", "notice", "notices", "popup", "promo", "promotion", "related", "search", "share", "sharing",
    "sidebar", "social", "sponsored", "subscribe", "toolbar", "widget", "widgets", "complementary", "contentinfo",
}
BESIDE = {
    "area", "bar", "block", "body", "bottom", "box", "btn", "button", "buttons", "consent", "container", "content",
    "desktop", "fixed", "form", "global", "group", "head", "header", "icon", "icons", "inner", "item", "items", "left",
    "level", "link", "links", "list", "main", "media", "mobile", "outer", "page", "panel", "post", "posts", "primary",
    "right", "row", "secondary", "section", "site", "slot", "sticky", "text", "thread", "title", "tools", "top", "unit",
    "wrap", "wrapper",
}


@functools.lru_cache(maxsize=10_000)
def is_furniture(names: str) -> bool:
    """Whether one of an element's names (parted by blanks) marks something that isn't main text."""
    for name in names.lower().split():
        words = {w for w in re.split("[-_]+", name) if w and not w.isdigit()}
        if words & FURNITURE and words <= FURNITURE | BESIDE:
            return True
    return False


class _Blocks(HTMLParser):
    """Collects a page's text blocks, those inside its article apart.

    End tags that HTML lets authors leave out are supplied. Every element is
    opened and closed once, so the time is in proportion to the page's length.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # open elements: name, skipped, main, and the inline elements that were open in the block around a block
        self.open: list[tuple[str, bool, bool, Counter | None]] = [("", False, False, None)]
        self.blocks: Counter = Counter()  # open blocks by name
        self.inline: Counter = Counter()  # open inline elements of the innermost block
        self.text: list[str] = []
        self.main: list[str] = []
        self.other: list[str] = []
        self.declared = False

    def end_block(self) -> None:
        if self.text:
            block = " ".join("".join(self.text).split())
            self.text = []
            if block:
                (self.main if self.open[-1][2] else self.other).append(block)

    def _pop(self) -> str:
        tag, _, _, around = self.open.pop()
        if around is None:
            self.inline[tag] -= 1
        else:
            self.blocks[tag] -= 1
            self.inline = around
        return tag

    def _close(self, tags: set[str]) -> None:
        """Close the nearest open block of these names, with all that it holds."""
        self.end_block()
        while self._pop() not in tags:
            pass

    def _supply_end_tags(self, tag: str) -> None:
        if tag in ENDS_PARAGRAPH and self.blocks["p"]:
            self._close({"p"})
        ended = ENDS.get(tag, ())
        if any(self.blocks[t] for t in ended):
            for name, *_ in reversed(self.open):
                if name in ended:
                    self._close(ended)
                if name in ended or name in ENCLOSING:
                    return

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._supply_end_tags(tag)
            self.end_block()
        if tag in VOID:
            return
        _, skipped, main, _ = self.open[-1]
        mark = tag in SKIPPED or (tag == "header" and not main) or any(k == "hidden" for k, _ in attributes)
        if not mark and attributes and tag not in MAIN | {"body", "html"}:
            mark = is_furniture(" ".join(v or "" for k, v in attributes if k in ("class", "id", "role")))
        if tag in MAIN and not skipped and not mark:
            main = self.declared = True
        if tag in INLINE:
            self.open.append((tag, skipped or mark, main, None))
            self.inline[tag] += 1
        else:
            self.open.append((tag, skipped or mark, main, self.inline))
            self.blocks[tag] += 1
            self.inline = Counter()

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            if self.inline[tag]:
                while self._pop() != tag:
                    pass
        elif self.blocks[tag]:
            self._close({tag})

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.text.append(data)


def page_blocks(html: str) -> tuple[bool, list[str]]:
    """Whether html declares an article, and its text blocks (the article's, if so)."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.declared, parser.main if parser.declared else parser.other


def _parse(html: Column) -> Column:
    @F.pandas_udf("declared boolean, blocks array<string>")
    def parsed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for pages in batches:
            yield pd.DataFrame(list(map(page_blocks, pages)), columns=["declared", "blocks"], index=pages.index)

    return parsed(F.coalesce(html, F.lit("")))


@F.pandas_udf(ArrayType(LongType()))
def _suffixes(text: pd.Series) -> pd.Series:
    """A hash of the first SHARED_TOKENS tokens of each suffix of a text, in order."""
    out = []
    for t in text:
        tokens = t.lower().split()
        size = max(0, len(tokens) - SHARED_TOKENS + 1)
        out.append([xxhash.xxh3_64_intdigest(" ".join(tokens[i : i + SHARED_TOKENS])) - (1 << 63) for i in range(size)])
    return pd.Series(out, index=text.index, dtype=object)


@F.pandas_udf(StringType())
def _unique_runs(text: pd.Series, shared: pd.Series) -> pd.Series:
    """text without the tokens that shared suffixes (their positions) cover."""
    out = []
    for t, positions in zip(text, shared):
        tokens = np.array(t.split(), object)
        keep = np.ones(len(tokens), bool)
        for i in positions if positions is not None else ():
            keep[i : i + SHARED_TOKENS] = False
        out.append(" ".join(tokens[keep]))
    return pd.Series(out, index=text.index, dtype=object)


def main_text(pages: DataFrame) -> DataFrame:
    """Main text of pages (page_id, url, html), one row per input row.

    Blocks are joined by one space in page order. NULL and empty pages have an
    empty text. Pages without a url count as one host.
    """
    parsed = stored(
        pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", _parse(F.col("html")).alias("p")).select(
            "row", "page_id", "url", "p.declared", F.array_join("p.blocks", " ").alias("text")
        ),
        "page-text",
    )
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1)), F.lit(""))
    open_pages = parsed.filter(~F.col("declared") & (F.col("text") != ""))
    digest = F.xxhash64(F.lower("text")).alias("digest")
    indexed = open_pages.select("row", host.alias("host"), digest, F.posexplode(_suffixes("text")).alias("at", "suffix"))
    suffixes = indexed.drop("digest")
    repeated = (
        indexed.groupBy("host", "suffix")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("digest").alias("holders"))
        .filter(F.col("holders") >= SHARED_PAGES)
    )
    hosts = (
        open_pages.select(host.alias("host"), digest)
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("n_host"), F.count_distinct("digest").alias("texts"))
    )
    shared = (
        join_per_key(repeated, hosts, ["host"], "n_host", "suffix")
        .filter(F.col("holders") >= F.sqrt("texts"))
        .select("host", "suffix", "n", F.lit(True).alias("shared"))
    )
    covered = (
        join_per_key(suffixes, shared, ["host", "suffix"], "n", "row")
        .filter("shared")
        .groupBy("row")
        .agg(F.collect_list("at").alias("positions"))  # of one page
    )
    settled = open_pages.join(covered, "row", "left").select("page_id", "url", _unique_runs("text", "positions").alias("text"))
    declared = parsed.filter(F.col("declared") | (F.col("text") == "")).select("page_id", "url", "text")
    return declared.unionByName(settled).withColumn("n_chars", F.char_length("text").cast("long"))
