"""Fill-in-the-middle forms against a plain version on whole strings."""

from __future__ import annotations

import hashlib
import re

import pytest
import zstandard
from conftest import data_dir

from revgov.llm import fill_in_middle as fim
from revgov.llm import queries

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]", re.S)
SCHEMA = "doc_id long, text string, n string"


def expected(doc_id, text, seed="1"):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    first, middle, last = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(first), len(middle), f"<S>{last}<P>{first}<M>{middle}"
    return len(units), "psm", len(first), len(middle), f"<P>{first}<S>{last}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the tests."""
    texts = [
        None, "", "a", "one two", "é日本語 ünï", "<P", "x <S> y", "< M > <<P", "\n\t \x00", "😀" * 50, "a" * 200_000,
        "long text, with words " * 9000, "日本" * 30_000 + "abc", "same", "same",
    ]
    ids = [*range(len(texts) - 1), len(texts) - 2]
    return [*zip(ids, texts, strict=True), (None, "no id here"), *((100 + k, f"Text {k}: " + "word é, " * k) for k in range(60))]


def test_forms_match_whole_strings(spark, rows):
    docs = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)
    made = fim.fill_in_middle(fim.framed_texts(docs))
    got = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.text) for r in fim.with_text(made).collect()]
    key = lambda row: (row[0] is None, row[0] or 0, row[-1])
    assert sorted(got, key=key) == sorted(((k, *expected(k, text)) for k, text in rows), key=key)
    assert {row[2] for row in got} == {"plain", "psm", "spm"}
    original = sorted(hashlib.sha256((text or "").encode()).hexdigest() for _, text in rows)
    assert sorted(r.restored_sha256 for r in fim.with_digests(made).collect()) == original


def test_frames_are_independent_and_reused(spark):
    text = "some words, again and again. " * 10_000
    framed = fim.framed_texts(spark.createDataFrame([(k, text) for k in range(9)], "doc_id long, text string"))
    frames = framed.first().frames
    assert len(frames) > 5 and [f.units for f in frames] == sorted({f.units for f in frames})
    assert all(text[f.chars :].startswith(zstandard.decompress(f.data).decode()) for f in frames)
    whole = {bytes(f.data) for f in frames}
    for row in fim.fill_in_middle(framed, plain=0).collect():
        assert sum(bytes(data) not in whole for data in row.output) <= 7  # three marks and the sides of two cuts


def test_query_on_documents(spark):
    got = {r.doc_id: r for r in queries.documents_with_middle_last(spark, data_dir("odd")).collect()}
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet").collect()
    assert len(got) == len(docs)
    for d in docs:
        n, form, first, middle, output = expected(d.doc_id, d.text)
        row = got[d.doc_id]
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == (n, form, first, middle)
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((d.text or "").encode()).hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert fim.with_digests(fim.fill_in_middle(fim.framed_texts(docs))).count() == 0
