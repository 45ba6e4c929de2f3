"""Packing where nearly all pieces are very short."""

from __future__ import annotations

from revgov.llm.packing import pack


def test_thousands_of_empty_texts_are_packed(spark):
    # An empty text is its end id alone.
    items = spark.range(5000).selectExpr("id as piece_id", "1L as length")
    rows = pack(items, 4096).collect()
    assert sorted(row.piece_id for row in rows) == list(range(5000))
    assert len({(row.sequence_id, row.offset) for row in rows}) == 5000
    assert len({row.sequence_id for row in rows}) == 2
