"""WARC archives: exact round trips, also of pages that hold archive records themselves."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from arcwallet.llm import warc
from arcwallet.session import fresh_run_dir

SCHEMA = "page_id long, url string, html string, record_type int"       # record_type clashes with an output column


def expected(rows):
    groups, out = defaultdict(list), []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        groups[hashlib.sha1(payload).hexdigest(), len(payload)].append(page_id)
    for (digest, size), ids in groups.items():
        original = max((i for i in ids if i is not None), default=None)
        again = [size >= 1000 and original is not None and i != original for i in ids]
        out += [(i, size, digest, "revisit" if a else "response", original if a else None) for i, a in zip(ids, again, strict=True)]
    return sorted(out, key=repr)


def round_trip(spark, rows, parts=3):
    path = fresh_run_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).repartition(parts), path)
    return path, sorted((tuple(r) for r in warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
                         .collect()), key=repr)


#: Made up: a page that shows a complete archive record.
RECORD = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:5>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


@pytest.fixture
def small_blocks(spark):
    """Archives of a few kilobytes are then split between readers."""
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_magic_inside_payloads(spark, small_blocks):
    rows = [(1, "http://a", RECORD * 3), (2, None, "WARC/1.1\r\n"), (3, "a b\r\nc", "é" * 2000 + RECORD + "WARC/1.1\r\n\r\n\r\n"),
            (4, "u", "é" * 2000 + RECORD + "WARC/1.1\r\n\r\n\r\n"), (5, "u", RECORD), (6, "", None), (7, "", "\r\n\r\nWARC/1.1"),
            (8, "q", "ab" * 5000 + RECORD), *((i, "w", f"<p>{i}</p>" * (i % 40)) for i in range(10, 90))]
    assert round_trip(spark, rows)[1] == expected(rows)


def test_copies_are_stored_once(spark):
    page, other = "x" * 1000, "ü" * 499
    rows = [*((i, "u", page) for i in range(20)), (19, "u", page), (None, "u", page), *((i, "u", other) for i in range(30, 35)), (None, "u", "y" * 2000)]
    path, got = round_trip(spark, rows)
    assert got == expected(rows)
    text = "".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    assert text.count(page) == 2        # both rows of the page with the largest page_id


def test_records_follow_the_standard(spark):
    """Walks the files byte by byte, as any reader of archives would."""
    path, _ = round_trip(spark, [(1, "http://a/b c", "<p>ä</p>"), (2, None, "z" * 1500), (3, None, "z" * 1500)], parts=1)
    seen = []
    for row in spark.read.format("binaryFile").load(path).select("content").collect():
        data = bytes(row.content)
        while data:
            head, data = data.split(b"\r\n\r\n", 1)
            magic, *lines = head.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            size = int(fields["Content-Length"])
            assert magic == "WARC/1.1" and data[size:size + 4] == b"\r\n\r\n"
            assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "WARC-Target-URI"} <= fields.keys()
            seen.append((fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Refers-To"), data[:size].split(b"\r\n\r\n", 1)[1].decode()))
            data = data[size + 4:]
    assert sorted(seen) == [("<urn:page:1>", "response", None, "<p>ä</p>"), ("<urn:page:2>", "revisit", "<urn:page:3>", ""),
                            ("<urn:page:3>", "response", None, "z" * 1500)]


def test_no_pages(spark):
    path = fresh_run_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame([], SCHEMA), path)
    assert warc.read_archives(spark, path).collect() == []
