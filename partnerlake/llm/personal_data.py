"""Find and sanitise personal data, and the terms that give it away.

Addresses and numbers are found by their form. Other terms are judged by the
corpus: a term that mostly occurs where one and the same protected value does
discloses that value, so it has to go too. Everything here is SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlake.llm.hot_keys import join_per_key
from partnerlake.llm.stored import stored

SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"

# Terms are words of this many letters or more, within so many characters of a protected value.
TERM = r"[^\p{L}]+"
LEAST_LETTERS = 3
CONTEXT_CHARS = 60
# A term discloses a value if it is beside it in this many different texts and if
# this share of all texts with the term are such, whether copies count or not.
LEAST_TEXTS = 3
DISCLOSURE = 0.5


def _parts_up_to_255(value: Column) -> Column:
    number = lambda part: F.regexp_replace(part, "^0+", "")
    return F.forall(
        F.split(value, r"\."), lambda p: (F.length(number(p)) <= 3) & (F.coalesce(number(p).try_cast("int"), F.lit(0)) <= 255)
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = _digits(value)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return F.length(digits).between(16, 19) & (F.when(F.length(digits).between(16, 19), total) % 10 == 0)


# By kind: a quick test of the whole text, the form, and a test of each match.
# Runs are possessive and begin where a run begins, so long ones take linear time.
FORMS: dict[str, tuple[Callable, str, Callable]] = {
    "email": (
        lambda text: text.contains("@"),
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": (
        lambda text: text.rlike(r"[0-9]\.[0-9]"),
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _parts_up_to_255,
    ),
    "card": (
        lambda text: text.rlike(r"[0-9]{2}|[0-9][ -][0-9]"),
        r"[0-9](?:[ -]?[0-9])++",
        _passes_luhn,
    ),
    "phone": (
        lambda text: text.contains("+"),
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_digits(value)).between(8, 15),
    ),
}


def _matches(text: Column, kind: str, form: Column, holds: Callable) -> Column:
    """Spans of form in text for which holds is true, in code points."""
    pieces = F.arrays_zip(F.split(text, form, -1).alias("gap"), F.regexp_extract_all(text, form, F.lit(0)).alias("value"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        found = F.when(
            piece["value"].isNotNull() & holds(piece["value"]), F.concat(state["found"], F.array(span))
        ).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))
    return F.aggregate(pieces, start, add, lambda state: state["found"])


def personal_spans(text: Column) -> Column:
    """Email and IP addresses, card and phone numbers in text, by kind, then start."""
    none = F.array().cast(SPANS)
    return F.concat(
        *[
            F.coalesce(F.when(test(text), _matches(text, kind, F.lit(form), holds)), none)
            for kind, (test, form, holds) in FORMS.items()
        ]
    )


def _terms(text: Column) -> Column:
    return F.filter(F.array_distinct(F.split(F.lower(text), TERM)), lambda t: F.length(t) >= LEAST_LETTERS)


def _mentions(text: Column, spans: Column) -> Column:
    """Each span's value with the whole words around it."""

    def mention(span: Column) -> Column:
        begin = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.regexp_replace(F.substring(text, begin + 1, span["start"] - begin), r"^\p{L}+", "")
        after = F.regexp_replace(F.substring(text, span["end"] + 1, F.lit(CONTEXT_CHARS)), r"\p{L}+$", "")
        return F.struct(span["value"].alias("value"), F.concat(before, F.lit(" "), after).alias("context"))

    return F.transform(spans, mention)


def disclosing_terms(texts: DataFrame) -> DataFrame:
    """Terms that disclose a protected value, with the share of their texts that hold it beside them.

    texts has each different text of the corpus once, with its number of copies.
    The share is the smaller of that of different texts and that of all copies.
    """
    spans = personal_spans(F.col("text"))
    mentions = texts.select(
        F.xxhash64("text").alias("key"), "copies", F.explode(_mentions(F.col("text"), spans)).alias("m")
    )
    beside = (
        mentions.select("key", "copies", "m.value", F.explode(_terms(F.col("m.context"))).alias("term"))
        .distinct()
        .groupBy("value", "term")
        .agg(F.count(F.lit(1)).alias("texts"), F.sum("copies").alias("copies"))
        .filter(F.col("texts") >= LEAST_TEXTS)
        .groupBy("term")
        .agg(F.max(F.struct("texts", "copies")).alias("beside"))
    )
    beside = stored(beside, "terms-beside-values")
    every = (
        texts.select("copies", F.explode(_terms(F.col("text"))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("texts"), F.sum("copies").alias("copies"))
    )
    share = F.least(F.col("beside.texts") / F.col("texts"), F.col("beside.copies") / F.col("copies"))
    return beside.join(every, "term").filter(share >= DISCLOSURE).select("term", share.alias("disclosure"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """docs with the column spans: personal data by form, then disclosing terms (kind term).

    Offsets are code points, ends exclusive. NULL texts have no spans. docs may
    have any columns but spans, which would be replaced.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.xxhash64(text)
    texts = stored(docs.groupBy(text.alias("text")).agg(F.count(F.lit(1)).alias("copies")), "different-texts")
    terms = stored(disclosing_terms(texts), "disclosing-terms")
    docs = docs.drop("spans")
    if terms.isEmpty():
        return docs.withColumn("spans", personal_spans(text))
    words = docs.select(key.alias("_text_key"), F.explode(_terms(text)).alias("term"))
    by_text = (
        words.join(terms, "term")
        .groupBy("_text_key", "term")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("_text_key")
        .agg(F.max("n").alias("n"), F.array_sort(F.collect_set("term")).alias("_terms"))  # of one text
    )
    form = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("_terms", "|"), F.lit(r")(?!\p{L})"))
    named = F.when(F.col("_terms").isNotNull(), _matches(text, "term", form, lambda value: F.lit(True)))
    keyed = docs.withColumn("_text_key", key).withColumn("_row", F.monotonically_increasing_id())
    joined = join_per_key(keyed, by_text, ["_text_key"], "n", "_row")
    spans = F.concat(personal_spans(text), F.coalesce(named, F.array().cast(SPANS)))
    return joined.withColumn("spans", spans).drop("_text_key", "_terms", "_row")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: spans by kind, a digest of those found by form, and all spans as kind:start:end.

    One row per input row.
    """
    found = find_personal_data(docs.select("doc_id", "text"))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in FORMS]
    by_form = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(_written(by_form), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))


def sanitised(docs: DataFrame) -> DataFrame:
    """docs, with their columns, with every span of personal data in text generalised to its kind, as in <email>.

    Spans that overlap become one.
    """

    def add(state: Column, span: Column) -> Column:
        text = F.col("text")
        fresh = F.concat(
            state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit("<"), span["kind"], F.lit(">")
        )
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), F.when(span["start"] >= state["at"], fresh).otherwise(state["out"]).alias("out")
        )

    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    clean = F.aggregate(
        ordered,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        add,
        lambda state: F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, F.length("text"))),
    )
    found = find_personal_data(docs)
    return found.withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))).select(*docs.columns)
