"""Worked examples of text and records derived from a made-up page."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import re
import time

import pytest

from revgov.llm.warc import _links, derive_records, digest, visible_text, write_warc

PAGE = (
    '<html lang="en"><head><title>A &amp; B</title></head><body><script>var t = "</p>";</script><!-- <p>no</p> -->'
    '<p>One  two\t<b>three</b></p>\n<a href="/x?a=1&amp;b=2">Link</a><a href=\'http://other.example/\'>!</a></body></html>'
)


def test_visible_text():
    assert visible_text(PAGE) == "One two three\nLink!"


def test_records_refer_to_their_source(spark):
    source = spark.createDataFrame([(1, "http://a.example/p/", PAGE, "<urn:x>", "HTTP/1.1 200 OK\r\nServer: s\r\n"), (None, None, None, None, None)],
                                   "page_id long, url string, html string, record_id string, http_headers string")
    rows = derive_records(source).collect()
    metadata, text = (r for r in rows if r.page_id == 1)
    assert metadata.refers_to == text.refers_to == "<urn:x>" and metadata.record_id != text.record_id
    assert text.content == "One two three\nLink!"
    fields = metadata.content.split("\r\n")
    assert "title: A & B" in fields and "source-header: Server: s" in fields and "language: en" in fields
    assert "outlink: http://a.example/x?a=1&b=2" in fields and "outlink: http://other.example/" in fields
    assert [r.record_type for r in rows if r.page_id is None] == ["metadata", "conversion"]


@pytest.mark.parametrize("part", ["<!--", "<script>", "<a ", "<a href", "<title>", "<html ", "<p", "<!doctype ", "<a href='x", "</script ", "<head><style>"])
def test_unclosed_markup_takes_no_longer(spark, part):
    """A made-up broken page of one megabyte; each part is never closed."""
    page = "<p>Start</p>" + part * (1_000_000 // len(part))
    began = time.monotonic()
    assert visible_text(page).startswith("Start")
    assert len(_links("http://a.example/", page)) <= 2
    assert time.monotonic() - began < 10


def test_unclosed_markup_is_text():
    assert visible_text("a <!-- b <p>c</p><!-- d --> e") == "a e"
    assert visible_text("a<p>b <!-- c <script> d") == "a\nb <!-- c d"
    assert _links("", "<a class=x href=1 href=2>.<a>href=3</a><a\nHREF = '4>5'>") == ["1", "4>5"]


def test_written_records_can_be_read_back(spark, tmp_path):
    pages = [(1, "http://a.example/p q\r\nX: y", PAGE, dt.datetime(2024, 5, 6, 7, 8, 9)), (2, None, "<p>\u00e9\r\n\r\n\u65e5</p>", None), (3, "http://b.example/", None, None)]
    records = derive_records(spark.createDataFrame(pages, "page_id long, url string, html string, date timestamp"))
    write_warc(records, f"{tmp_path}/warc")
    data = b"".join(gzip.open(path).read() for path in sorted(glob.glob(f"{tmp_path}/warc/*.gz")))
    read = []
    while data:
        head, data = data.split(b"\r\n\r\n", 1)
        first, *fields = head.decode().split("\r\n")
        fields = dict(field.split(": ", 1) for field in fields)
        size = int(fields["Content-Length"])
        content, data = data[:size].decode(), data[size:]
        assert first == "WARC/1.1" and data.startswith(b"\r\n\r\n") and fields["WARC-Block-Digest"] == digest(content)
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
        read.append((fields["WARC-Type"], fields["WARC-Record-ID"], fields["WARC-Refers-To"], fields["WARC-Target-URI"], content))
        data = data[4:]
    assert sorted(read) == sorted((r.record_type, r.record_id, r.refers_to, r.target_uri, r.content) for r in records.collect())
    assert any("2024-05-06T07:08:09Z" == r.date for r in records.collect()) and len(read) == 6
