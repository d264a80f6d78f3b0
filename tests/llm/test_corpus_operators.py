"""Corpus operators against brute force, round trips and held-out labels.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from partnerlake.llm import (
    benchmark_overlap,
    byte_bpe,
    html_text,
    license_texts,
    line_quality,
    near_duplicates,
    personal_data,
    token_files,
    toxicity,
)

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "\n\n", "a", "don't  stop\t\n x1½ 中文 é!", "'s 're   z", "x" * 30_000, "word " * 4000, "\x00\x1c"]


def _docs(spark, texts):
    """Documents with repeated rows, rows without an id, and columns whose names clash with the operators' own."""
    rows = [(i, t, "s", 1) for i, t in enumerate(texts)] + [(0, texts[0], "s", 1), (None, "no id here", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n long"), rows


def _words(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def corpus(data_root):
    import pyarrow.parquet as pq

    return lambda name: pq.read_table(f"{data_root}/sf0.001/{name}.parquet").to_pylist()


def test_byte_pairs_match_tiktoken(spark, corpus):
    ranks = byte_bpe.read_ranks(f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken")
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT, mergeable_ranks=byte_bpe.vocabulary(ranks).ranks, special_tokens={}
    )
    rng = random.Random(1)
    bits = ["'", "s", "re", "ll", " ", "  ", "\n", "\t", "1", "½", "é", "中", "!", " ", "'s", "\U000105e7"]
    texts = ODD + ["".join(rng.choices(bits, k=rng.randrange(20))) for _ in range(300)] + [d["text"] for d in corpus("documents")]
    docs, rows = _docs(spark, texts)
    got = sorted(map(tuple, byte_bpe.round_trip_digests(docs, ranks).collect()), key=str)
    want = []
    for i, text, *_ in rows:
        ids = encoding.encode_ordinary(text or "")
        packed = b"".join(x.to_bytes(4, "little") for x in ids)
        want.append((i, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert got == sorted(want, key=str)


def test_pipeline_tokens_give_back_the_text(spark):
    docs, rows = _docs(spark, ODD)
    got = corpus_pipeline.tokenise(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, got), key=str) == sorted(((i, text or "") for i, text, *_ in rows), key=str)


def test_token_files_round_trip(spark):
    with open(f"{TOKENIZERS}/byte_bpe_50k.json", encoding="utf-8") as f:
        content = f.read()
    docs, rows = _docs(spark, ODD)
    got = [tuple(r) for r in token_files.token_file_report(docs.repartition(3), content).orderBy("start").collect()]
    start, want = 0, []
    for i, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*Tokenizer.from_str(content).encode(text or "", add_special_tokens=False).ids, 0]
        want.append((i, start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))))
        start += len(ids)
    assert got == want
    assert token_files.token_file_report(docs.limit(0), content).count() == 0


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(spark, words, percent):
    rng = random.Random(words)
    vocabulary = [f"w{i}" for i in range(500)]
    base = rng.choices(vocabulary, k=120)
    texts = [None, "", "one two", "One  two", "one two three"]
    for edits in [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 6, 7, 8] * 3:  # a group of ever looser copies
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(120)] = rng.choice(vocabulary)
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 90))) for _ in range(40)]
    docs, rows = _docs(spark, texts)
    sets = []
    for i, text, *_ in rows:
        w = _words(text, r"[^\x20\x09-\x0D]+")
        sets.append((i, {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()))
    label = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if None not in (i, j) and a and b and label[i] != label[j] and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    want = sorted(((i, len(s), label[i], i == label[i]) for i, s in sets), key=str)
    like = near_duplicates.Similarity(words, percent)
    assert sorted(map(tuple, near_duplicates.near_duplicate_classes(docs, like).collect()), key=str) == want
    if words == 5:
        left = near_duplicates.without_near_duplicates(docs)
        assert left.columns == docs.columns
        assert {r["doc_id"] for r in left.collect()} == {i for i, label_i in label.items() if i == label_i}
        assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_benchmark_windows_match_brute_force(spark, corpus):
    items = [(r["item_id"], r["text"]) for r in corpus("benchmark")] + [(900, "Ça va, tiny item"), (901, None), (None, "no id in here")]
    passage = items[0][1]
    texts = ODD + [f"Before. {passage.upper()} after", f"x {passage[20:140]} y", "say ÇA va; ça VA -- tiny, item!", "no id in here"]
    docs, rows = _docs(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    want = []
    for i, text, *_ in rows:
        words, hit, found = _words(text, pattern), set(), set()
        for item, item_text in items:
            w = _words(item_text, pattern)
            size = min(10, len(w))
            windows = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if w else set()
            for k in range(len(words) - size + 1 if w else 0):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= {item} - {None}
        names = ",".join(sorted(map(str, found)))
        want.append((i, len(words), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit)))
    assert any(w[-1] for w in want)
    assert sorted(map(tuple, benchmark_overlap.contamination_report(docs, benchmark).collect()), key=str) == sorted(want, key=str)
    # several automata find the same
    several = docs.select(benchmark_overlap.benchmark_overlap(F.col("text"), benchmark, 500)["starts"].alias("s"))
    one = docs.select(benchmark_overlap.benchmark_overlap(F.col("text"), benchmark)["starts"].alias("s"))
    assert sorted(map(str, several.collect())) == sorted(map(str, one.collect()))
    assert benchmark_overlap.without_benchmark_text(docs, benchmark.limit(0)).count() == len(rows)


FORMS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def _holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data_matches_brute_force(spark):
    texts = ODD + [
        "a@b.co%x@y.zz. é😀 1.2.3.4.5 300.1.1.1 0001.2.3.4", "4111-1111 1111 1111, 4111111111111112", "1" * 20_000,
        "+1 (212) 555-1234 +49 30", "@@a.b@c.d-e.f..", "+1 212 555 1234 4111111111111111 x", "1.2.3.4@5.6",
    ]
    docs, rows = _docs(spark, texts)
    want = []
    for i, text, *_ in rows:
        spans = [f"{k}:{m.start()}:{m.end()}" for k, p in FORMS for m in re.finditer(p, text or "") if _holds(k, m[0])]
        counts = [sum(s.startswith(k) for s in spans) for k, _ in FORMS]
        want.append((i, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()))
    got = [tuple(r)[:6] for r in personal_data.personal_data_report(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_terms_that_disclose_a_value_are_generalised(spark):
    texts = [f"text {'abcdef'[i] * 4} so ask Zorblax at zorb@x.com for {'ghijkl'[i] * 4}" for i in range(5)]
    texts += ["so ask at the text for more"] * 20 + ["Where is Zorblax"]
    docs, _ = _docs(spark, texts)
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitised(docs).collect()}
    assert clean[1] == "text bbbb so ask <term> at <email> for hhhh"
    assert clean[25] == "Where is <term>" and clean[7] == texts[7]


def test_terms_beside_a_value_in_repeated_text(spark):
    # names and addresses made up for the test
    footer = "\nYours, Quillon at desk@x.com"
    texts = [f"{'abcdefgh'[i] * 5} " + "filler " * 20 + footer for i in range(8)]
    copied = [f"{'abcde'[i] * 4} met Vandrel at van@y.com by {'klmno'[i] * 4}" for i in range(5)] * 3
    one_text = ["Only Morwen writes from mor@z.com"] * 9
    docs = spark.createDataFrame(list(enumerate(texts + copied + one_text)), "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitised(docs).collect()}
    assert all("Quillon" not in clean[i] for i in range(8))
    assert all("Vandrel" not in clean[i] for i in range(8, 23))
    assert all(clean[i] == "Only Morwen writes from <email>" for i in range(23, 32))


def test_quality_measures_and_common_lines(spark):
    rng = random.Random(2)
    footer = "All rights belong to the makers of this page " * 8
    texts = ODD + [" ".join(str(rng.random()) for _ in range(60)) + "\n" + (footer if i % 2 else "") for i in range(60)]
    docs, rows = _docs(spark, texts)
    got = {r["doc_id"]: r for r in line_quality.quality_report(docs).collect()}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = {w for w in set(windows) if windows.count(w) > 1} if len(words) < 3000 else set(windows)
        repeated = {k + j for k, w in enumerate(windows) if w in often for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    first = len(ODD)
    assert got[first]["kept"] and not got[first + 1]["kept"]  # most of the second is the common footer


def test_long_common_lines_in_a_large_source(spark):
    rng = random.Random(3)
    own = lambda n: " ".join(str(rng.random()) for _ in range(n))
    passage, short = "this passage stands in a few documents of a large source " * 8, "see you soon"
    texts = [f"{own(60)}\n{passage}" for _ in range(12)] + [f"{own(60)}\n{short}" for _ in range(12)]
    texts += [own(60)] * 30 + [own(60) for _ in range(1000)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in line_quality.quality_report(docs).collect()}
    assert all(not got[i]["kept"] and got[i]["boilerplate_words"] == 88 for i in range(12))
    assert all(got[i]["kept"] and got[i]["boilerplate_words"] == 0 for i in range(12, len(texts)))


def test_toxicity_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    scored = toxicity.toxicity_report(docs, labels).filter("held_out").join(labels, "doc_id").toPandas()
    toxic = scored["toxic"] == 1
    assert scored.loc[toxic, "predicted"].mean() > 0.9 and scored.loc[~toxic, "predicted"].mean() < 0.02
    odd, rows = _docs(spark, ODD)
    assert toxicity.toxicity_report(odd, labels.limit(0)).filter("score BETWEEN 0 AND 1").count() == len(rows)


def test_main_text(spark):
    menu = "<div>Home News Sports Weather Travel Food Music Films Books</div>"
    pages = [
        "<title>T</title><nav>menu</nav><article><h1>A &amp; B</h1><p>one <b>t</b>wo<br>three<div class='comments'>c</div>"
        "<script>x='</p>'</script></article><footer>f</footer>",
        *[f"<body>{menu}<p>{'xyz'[i] * 3} begins what page {i} says</p><form>f</form>" for i in range(3)],
        None, "", "<p>unclosed <b>text", "plain &lt;text&gt;",
    ]
    rows = [(i, None if i == 5 else "https://a.example/x", h) for i, h in enumerate(pages)]
    got = {r["page_id"]: r for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = ["A & B one two three", *[f"{'xyz'[i] * 3} begins what page {i} says" for i in range(3)], "", "", "unclosed text", "plain <text>"]
    assert [got[i]["text"] for i in range(len(pages))] == want
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())


def test_main_text_of_copies_and_quotes(spark):
    menu, quote = "Home News Sports Weather Travel Food Music Films", "to be or not to be that is the question"
    article = "one article that three addresses of the same host have in common"
    pages = [("a", article)] * 3 + [("b", f"{menu} {i} says {quote if i < 5 else i} end{i}") for i in range(50)]
    rows = [(i, f"https://{host}.example/{i}", f"<p>{text}</p>") for i, (host, text) in enumerate(pages)]
    got = {r["page_id"]: r["text"] for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(3)] == [article] * 3
    assert [got[i + 3] for i in range(50)] == [f"{i} says {quote if i < 5 else i} end{i}" for i in range(50)]


def test_licenses_by_canonical_digest(spark):
    mit = license_texts.TEXTS["MIT"]
    texts = [
        "Copyright (c) 2020 Someone\n\n" + mit.upper().replace(".", " ;"), "Text.\nreleased under the mit licence\nMore.",
        mit[:-40], None, "", "© 2019 X\n" + license_texts.TEXTS["ISC"],
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r["doc_id"], r["license_id"], r["whole_text"]) for r in license_texts.find_licenses(docs, license_texts.known_licenses(spark)).collect()}
    assert got == {(0, "MIT", True), (1, "MIT", False), (5, "ISC", True)}


def test_licenses_with_titles_and_inside_documents(spark):
    mit = license_texts.TEXTS["MIT"]
    files = {path.stem: path.read_text() for path in license_texts.TEXT_FILES.glob("*.txt")}
    apache = files["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Someone")
    gpl = files["GPL-2.0"].replace("51 Franklin Street", "59 Temple Place")
    texts = {
        "title": ("MIT License\n\nCopyright (c) 2020 Someone\n\n" + mit, "MIT", True),
        "readme": ("# Tool\n\nIt works.\n\n## License\n\n" + mit + "\n\n## Thanks\n\nTo all.", "MIT", False),
        "comment": ("#!/bin/sh\n" + "".join(f"# {line}\n" for line in mit.split("\n")) + "exit 0", "MIT", False),
        "wrapped": (" ".join(apache.split("\n\n")[0].split()) + "\n\n" + "\n\n".join(" ".join(p.split()) for p in apache.split("\n\n")[1:]), "Apache-2.0", True),
        "address": (gpl, "GPL-2.0", False),
        "bullets": ("BSD 3-Clause License\n\n" + re.sub(r"(?m)^[123]\.", " *", files["BSD-3-Clause"]), "BSD-3-Clause", True),
        **{name: (text, name, True) for name, text in files.items()},
    }
    docs = spark.createDataFrame([(k, v[0]) for k, v in texts.items()], "doc_id string, text string")
    got = {(r["doc_id"], r["license_id"], r["whole_text"], r["passages"]) for r in license_texts.find_licenses(docs, license_texts.known_licenses(spark)).collect()}
    assert got == {(k, name, whole, 1) for k, (_, name, whole) in texts.items()}
