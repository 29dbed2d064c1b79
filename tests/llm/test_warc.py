"""Archives: what was written comes back, whole and in order."""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from claimscope.llm import warc

SCHEMA = "page_id long, url string, html string, seen timestamp, payload string, archive int"


def made_up_pages() -> list[tuple]:
    """Invented pages: copies, missing values, a page that quotes a record."""
    day = lambda n: dt.datetime(2024, 1, 1 + n)
    quoted = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    bodies = ["<p>same</p>", quoted, "", None, "é€😀\n\n", "<p>same</p>", "x" * 3_000_000, "<p>same</p>\r\n"]
    urls = ["http://www.Example.org/b?x=1#top", "https://user@example.org:8080/b", "http://a.example.org/>c", None, "",
            "no address", "http://example.org/a\r\nWARC-Type: revisit"]
    rows = [(i, urls[i % 7], bodies[i % 8], day(i * 5 % 9), "clash", 1) for i in range(70)]
    return rows + [(None, urls[0], bodies[0], None, None, None), (None, None, None, None, None, None), rows[1], rows[69]]


def test_round_trip(spark):
    rows = made_up_pages()
    folder, run = warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(4), date_col="seen")
    captures = warc.read_archives(spark, folder, run)
    largest: dict = {}
    for page_id, _, html, *_ in rows:
        if page_id is not None:
            largest[html or ""] = max(page_id, largest.get(html or "", 0))
    expected = []
    for page_id, url, html, seen, *_ in rows:
        payload = (html or "").encode()
        whole = page_id is None or page_id == largest[html or ""]
        expected.append((page_id, (url or "").replace("\r", "%0D").replace("\n", "%0A") or None,
                         seen or dt.datetime(1970, 1, 1), "response" if whole else "revisit",
                         None if whole else largest[html or ""], len(payload),
                         base64.b32encode(hashlib.sha1(payload).digest()).decode(), payload if whole else None))
    columns = ["id", "url", "captured_at", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    got = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in captures.select(columns).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)

    index = warc.capture_index(captures).select("*", "_metadata.file_name").collect()
    index.sort(key=lambda r: r["file_name"])
    keys = [(r["url_key"].encode(), r["captured_at"], r["id"] is None, r["id"] or 0) for r in index]
    assert len(index) == len(rows) and sorted(keys) == keys
    assert {r["url_key"] for r in index if r["id"] in (0, 1)} == {"org,example)/b?x=1", "org,example)/b"}


def test_archives_follow_the_format(spark):
    """Records are found by their lengths alone, as other readers do."""
    rows = made_up_pages()
    folder, _ = warc.write_archives(spark.createDataFrame(rows, SCHEMA), min_bytes=1)
    kinds = []
    for path in Path(urlparse(folder).path).glob("*.gz"):
        data = gzip.decompress(path.read_bytes())
        while data:
            head, rest = data.split(b"\r\n\r\n", 1)
            fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
            size = int(fields[b"Content-Length"])
            assert head.startswith(b"WARC/1.1\r\n") and rest[size:size + 4] == b"\r\n\r\n"
            kinds.append(fields[b"WARC-Type"])
            data = rest[size + 4:]
    assert len(kinds) == len(rows) + 1 and kinds.count(b"warcinfo") == 1
    assert kinds.count(b"revisit") < sum(1 for r in rows if r[2])


def test_damage_is_found(spark):
    page = spark.createDataFrame([(1, "http://example.org/", "<p>whole</p>")], "page_id long, url string, html string")
    folder, run = warc.write_archives(page)
    cut = spark.read.option("lineSep", "\0").text(folder).selectExpr("replace(value, 'whole', 'w-ole') as value")
    cut.write.option("lineSep", "\0").text(folder + "-damaged")
    with pytest.raises(Exception, match="damaged record"):
        warc.read_archives(spark, folder + "-damaged", run).collect()


@pytest.mark.parametrize("runs", [0, 1, 2, 7])
def test_merging_runs(runs):
    rng = random.Random(runs)
    parts = [sorted((rng.randrange(9), i) for i in range(rng.randint(1, 30))) for _ in range(runs)]
    assert list(warc.merged(parts)) == sorted(entry for part in parts for entry in part)


def test_no_pages(spark):
    archives = warc.write_archives(spark.createDataFrame([], SCHEMA))
    assert warc.capture_index(warc.read_archives(spark, *archives)).count() == 0
