"""The sample of texts that the language classifier is trained on."""

from __future__ import annotations

from collections import Counter

from revgov.llm.language_id import _drawn


def test_copies_of_a_text_are_drawn_once(spark):
    rows = [("en", f"text {k % 40}") for k in range(4000)] + [("de", f"Wort {k}") for k in range(900)] + [("fr", "mot")] * 50
    drawn = _drawn(spark.createDataFrame(rows, "lang string, text string"), 100).collect()
    assert Counter(row.lang for row in drawn) == {"en": 40, "de": 100, "fr": 1}
    assert len(set(drawn)) == len(drawn)
