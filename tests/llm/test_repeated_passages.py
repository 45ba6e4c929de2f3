"""Removed passages against a count of every window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from conftest import data_dir

from revgov.llm import queries
from revgov.llm.repeated_passages import COVERS, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(texts, length):
    """Kept text, words and removed words of each text."""
    words = [WORD.findall(text or "") for text in texts]
    windows = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - length + 1):
            if windows[tuple(w[i : i + length])] > 1:
                gone.update(range(i, i + length))
        out.append((" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return out


def test_covers_hold_every_difference():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("length", [1, 2, 5, 12, 35])
def test_matches_a_count_of_every_window(spark, length):
    draw = random.Random(length)
    word = lambda: draw.choice(["ab", "Ab", "é", "x,", "日本", " y"]) + str(draw.randrange(6))
    shared = [[word() for _ in range(draw.randrange(length, 3 * length + 2))] for _ in range(6)]
    texts = [None, "", " \n", "loop " * (length + 1), "once " * length, "copy " + "of this " * length, "copy  of\n" + "this of " * length]
    texts += ["all the same words " * length] * 3
    for _ in range(60):
        parts = [w for _ in range(draw.randrange(4)) for w in [*(word() for _ in range(draw.randrange(20))), *draw.choice(shared)]]
        texts.append(draw.choice([" ", "\t", " \r\n"]).join(parts))
    ids = [*range(len(texts) - 2), 0, None]  # one id on two rows, and none
    docs = spark.createDataFrame([(k, text, "clash", 1) for k, text in zip(ids, texts, strict=True)], "doc_id long, text string, content string, node long")
    got = Counter((r.doc_id, r.text, r.n_words, r.n_removed) for r in remove_repeated_passages(docs, length).collect())
    assert got == Counter((k, *row) for k, row in zip(ids, expected(texts, length), strict=True))


def test_query_on_documents(spark):
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet").collect()
    got = {r.doc_id: (r.kept_sha256, r.n_words, r.n_removed) for r in queries.documents_without_repeated_passages(spark, data_dir("odd")).collect()}
    want = expected([d.text for d in docs], 35)
    assert got == {d.doc_id: (hashlib.sha256(text.encode()).hexdigest(), n, gone) for d, (text, n, gone) in zip(docs, want, strict=True)}
    assert sum(gone for _, _, gone in want) > 1000


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
