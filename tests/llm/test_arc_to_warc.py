"""Made-up ARC archives converted to WARC and read back."""

import gzip
import hashlib
import random

from partnerlake.llm import arc_to_warc

FIELDS = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
SCHEMA = "name string, content binary, error string"


def _record(version, body, url="http://a.example/a b", mime="text/html"):
    extra = "200 - - 0 x " if version == 2 else ""
    return f"{url} 1.2.3.4 20240102030405 {mime} {extra}{len(body)}\n".encode() + body + b"\n"


def _arc(version, pages, end="\r\n", pack=lambda record: record):
    """An archive of (number, payload) pages; pack compresses each record."""
    about = f"{version} 0 crawl\n{FIELDS[version]}\n".encode()
    out = pack(f"filedesc://x 0.0.0.0 20240101000000 text/plain {len(about)}\n".encode() + about + b"\n")
    for number, payload in pages:
        out += pack(_record(version, f"HTTP/1.1 200 OK{end}No: {number}{end}{end}".encode() + payload))
    return out


def _converted(spark, archives):
    table = spark.createDataFrame([(*a, "x") for a in archives], SCHEMA)
    return arc_to_warc.arc_to_warc(spark, table, "No").collect()


def _brute_force(pages):
    """Type, reference, size and digest by number."""
    first = {}
    for number, payload in sorted(pages):
        first.setdefault(payload, number)
    return {
        n: ("revisit", first[p], len(p), hashlib.sha256(p).hexdigest())
        if len(p) >= 100 and first[p] != n
        else ("response", None, len(p), hashlib.sha256(p).hexdigest())
        for n, p in pages
    }


def test_records_match_plain_rules(spark):
    rng = random.Random(3)
    payloads = [b"", b"x", "é\r\n\r\n".encode() * 40, b"\n\nafter blank lines" * 9, b"y" * 100, b"y" * 99, b"z" * 500_000]
    pages = [(n, rng.choice(payloads)) for n in rng.sample(range(1000), 60)]
    archives = [
        ("plain", _arc(1, pages[:15])),
        ("bare line feeds", _arc(2, pages[15:30], end="\n")),
        ("gzipped records", _arc(1, pages[30:45], pack=gzip.compress)),
        ("gzipped file", gzip.compress(_arc(2, pages[45:]))),
        ("nothing", None),
        ("empty", b""),
    ]
    rows = _converted(spark, archives)
    assert len(rows) == len(pages) and {r["uri"] for r in rows} == {"http://a.example/a b"}
    assert {r["sequence"]: (r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"]) for r in rows} == _brute_force(pages)


def test_damaged_archives_are_reported(spark):
    good = _arc(1, [(1, b"one"), (2, b"two")])
    packed = _arc(1, [(5, b"five"), (6, b"six" * 50)], pack=gzip.compress)
    archives = [("good", good), ("cut off", _arc(1, [(3, b"three"), (4, b"four")])[:-4]), ("cut gzip", packed[:-20]), ("other", b"no archive\n")]
    rows = _converted(spark, archives)
    assert sorted(r["uri"] for r in rows if r["record_type"] == "damaged") == ["cut gzip", "cut off", "other"]
    assert sorted(r["sequence"] for r in rows if r["record_type"] != "damaged") == [1, 2, 3, 5]


def test_other_protocols_are_resources(spark):
    dns = b"20240102030405\na.example. 60 IN A 1.2.3.4\n" * 5
    archive = _arc(1, [(1, dns)]) + _record(1, dns, "dns:a.example", "text/dns") * 2
    rows = sorted(_converted(spark, [("dns", archive)]), key=lambda r: r["uri"])
    assert [(r["record_type"], r["payload_bytes"], r["refers_to"]) for r in rows] == [("resource", len(dns), None)] * 2 + [("response", len(dns), None)]
    assert _converted(spark, [("a", None)]) == []
