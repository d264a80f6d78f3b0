"""Main text of made-up web pages."""

import math
import random
import time

import pytest

from partnerlake.llm import html_text

SCHEMA = "page_id long, url string, html string, text string, host string"


@pytest.mark.parametrize(
    "html,text",
    [
        ("<article><p class='share'>Share<p>Body text", "Body text"),
        ("<article><section id='share-prices'><p>Prices rose.</section><div class=share-buttons>x</div><ul><li>a<li>b</ul>", "Prices rose. a b"),
        ("<div><article>wo<span hidden>no</span>rd <b>bold<p>next</b> still</article>after</div>", "word bold next still"),
        ("<table><tr><td>1<td>2<tr><td>3</table>end</li></p>", "1 2 3 end"),
        ("<nav><ul><li>m<li>n</nav><main><dl><dt>T<dd>D<dt class='ad-slot-2'>ad</dl></main>", "T D"),
        ("<main><header>Title</header><p>x &amp; y&nbsp;z</main><footer>f", "Title x & y z"),
    ],
)
def test_tags_left_out_and_names(html, text):
    assert " ".join(html_text.page_blocks(html)[1]) == text


@pytest.mark.parametrize(
    "html", ["<p>x" * 40_000, "<p>x</i>" * 20_000 + "</div></b>" * 20_000, "<div>x" * 40_000, "<i><div>" + "<b>" * 40_000 + "</i>" * 40_000]
)
def test_time_grows_with_the_page(html):
    begin = time.process_time()
    html_text.page_blocks(html)
    assert time.process_time() - begin < 4  # minutes, if each tag looked at all open ones


def _brute_force(rows):
    """Text left of undeclared pages once repeated runs of every length are covered."""
    hosts = {}
    for _, url, html, *_ in rows:
        hosts.setdefault((url or "//").split("/")[2], set()).add(tuple(html[3:].lower().split()))
    out = []
    for page_id, url, html, *_ in rows:
        texts = hosts[(url or "//").split("/")[2]]
        enough = max(html_text.SHARED_PAGES, math.ceil(math.sqrt(len(texts))))
        tokens = html[3:].split()
        low = [t.lower() for t in tokens]
        keep = [True] * len(tokens)
        for size in range(html_text.SHARED_TOKENS, len(tokens) + 1):
            for i in range(len(tokens) - size + 1):
                run = low[i : i + size]
                if sum(any(list(t[k : k + size]) == run for k in range(len(t) - size + 1)) for t in texts) >= enough:
                    keep[i : i + size] = [False] * size
        out.append((page_id, " ".join(t for t, k in zip(tokens, keep) if k)))
    return sorted(out)


def test_repeated_runs_match_brute_force(spark):
    rng = random.Random(8)
    runs = [[f"r{k}w{i}" for i in range(rng.randrange(5, 20))] for k in range(6)]
    rows = []
    for i in range(40):
        words = [f"own{i}x{k}" for k in range(6)]
        for run in rng.sample(runs, 2):
            at = rng.randrange(len(words))
            words[at:at] = [w.upper() if rng.random() < 0.2 else w for w in run[rng.randrange(3) :]]
        url = None if i % 10 == 9 else f"https://h{i % 3 % 2}.example/{i}"
        rows.append((i, url, "<p>" + " ".join(words), "", ""))
    rows += rows[:3]  # repeated rows are no further texts
    got = html_text.main_text(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted((r["page_id"], r["text"]) for r in got.collect()) == _brute_force(rows)


def test_odd_tables(spark):
    long = "<article>" + "word " * 200_000
    rows = [(1, None, None, None, None), (2, "u", "", "", ""), (3, "u", long, "", ""), (None, "u", "<article>x", "", "")]
    found = html_text.main_text(spark.createDataFrame(rows, SCHEMA))
    assert {r["page_id"]: r["n_chars"] for r in found.collect()} == {1: 0, 2: 0, 3: 999_999, None: 1}
    assert html_text.main_text(spark.createDataFrame([], SCHEMA)).count() == 0
