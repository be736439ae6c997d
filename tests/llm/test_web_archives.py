"""Writing pages to archives and reading them back."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from salesatlas.llm.web_archives import archived_pages, read_archives, write_archives

LONG = "<p>%s</p>" % ("repeated text é " * 100)
PAGES = [
    (1, "http://a.test/1", LONG), (2, "http://a.test/2?q=x y\r\nWARC-Type: fake", LONG), (5, None, LONG), (None, "http://a.test/none", LONG),
    (3, "http://a.test/short", "short"), (4, "http://é.test/short", "short"), (6, "", None), (7, "u", ""), (8, "v", "\r\n\r\nWARC/1.1\r\n" * 90),
    (9, "w", "y" * 999), (10, "w", "y" * 999), (11, "w", "z" * 1000), (12, "w", "z" * 1000), (12, "w", "z" * 1000),
    (None, "n", "q" * 2000), (None, "n", "q" * 2000), (13, "w", "long page " * 300_000),
]


def expected(pages):
    latest = {}
    for key, _, html in pages:
        if key is not None:
            latest[html or ""] = max(key, latest.get(html or "", key))
    for key, _, html in pages:
        data = (html or "").encode()
        top = latest.get(html or "")
        older = len(data) >= 1000 and top is not None and key != top
        yield key, len(data), hashlib.sha1(data).hexdigest(), "revisit" if older else "response", top if older else None


@pytest.fixture()
def pages(spark):
    rows = [(*p, "x", 1) for p in PAGES]
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string, chunk int").repartition(3)


def test_round_trip(spark, pages):
    archives = write_archives(pages)
    chunks = read_archives(archives)
    got = sorted((tuple(r) for r in archived_pages(chunks).collect()), key=repr)
    assert got == sorted(expected(PAGES), key=repr)
    assert archives.agg(F.sum("records")).first()[0] == len(PAGES)
    # The payload of the longest page lies in chunks, and each carries the digest up to its end.
    parts = chunks.where("record_id = 'urn:page:13'").orderBy("chunk").collect()
    payload, whole = b"", PAGES[-1][2].encode()
    assert len(parts) == 3 and [p.last for p in parts] == [False, False, True]
    for part in parts:
        payload += part.data
        assert (part.payload_bytes, part.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert payload == whole


def test_archives_hold_plain_records(spark, pages, scratch):
    folder = os.path.join(scratch, "archives")
    paths = [r.path for r in write_archives(pages.where("page_id in (1, 5)"), folder, date="2024-01-01T00:00:00Z").collect()]
    assert all(os.path.dirname(p) == folder for p in paths)
    text = b"".join(gzip.open(p).read() for p in paths)
    assert text.count(b"WARC/1.1\r\nWARC-Type: ") == 2 and text.count(LONG.encode() + b"\r\n\r\n") == 1
    assert b"WARC-Refers-To: <urn:page:5>\r\n" in text and b"WARC-Date: 2024-01-01T00:00:00Z\r\n" in text


def test_damaged_archives_fail(spark, scratch):
    page = spark.createDataFrame([(1, "u", LONG)], "page_id long, url string, html string")
    (path,) = (r.path for r in write_archives(page).collect())
    text = gzip.open(path).read()
    for name, damaged in (("changed", text.replace(b"repeated", b"Repeated", 1)), ("short", text[:-500])):
        file = os.path.join(scratch, name + ".warc.gz")
        with gzip.open(file, "wb") as out:
            out.write(damaged)
        with pytest.raises(Exception, match="digest|cut short"):
            read_archives(spark.createDataFrame([(file,)], "path string")).collect()


def test_empty_table_and_new_archives(pages):
    assert read_archives(write_archives(pages.limit(0))).count() == 0
    archives = write_archives(pages, archive_bytes=10)
    assert archives.count() > 3 and archived_pages(read_archives(archives)).count() == len(PAGES)
