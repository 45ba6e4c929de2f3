"""The language stage on documents of which none has a label."""

from __future__ import annotations

from corpus_pipeline import known_language


def test_documents_without_labels_stay(spark):
    texts = ["Plain words.", "Слова", "言葉", None, "", "12 + 34 !"]
    rows = [(k, text, None, "made up", len(text or "")) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(row.doc_id for row in known_language(spark, docs, "").collect()) == [0, 1, 2]
