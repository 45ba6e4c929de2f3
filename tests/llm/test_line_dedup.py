"""Counts of lines can be taken back, and other columns do no harm."""

from __future__ import annotations

from pyspark.sql import functions as F

from revgov.llm.line_dedup import document_lines, drop_repeated_lines, repeated_lines, update_counts
from revgov.llm.storage import stored


def test_removing_documents_undoes_adding_them(spark):
    """Lines made up for the test, shared by many documents."""
    line = lambda k: f"line number {k} is long enough to be counted here"
    docs = spark.createDataFrame([(k, "\n".join(line(i) for i in range(k % 7, k % 7 + 5))) for k in range(60)], "doc_id long, text string")
    lines = document_lines(docs, 40).distinct()
    old, new = lines.where("doc_id < 30"), lines.where("doc_id >= 30")
    counts = lambda state: {(bytes(r.line), r.documents) for r in repeated_lines(state, 1).collect()}
    before = update_counts(None, old)
    both = update_counts(before, new)
    assert counts(both) == counts(update_counts(None, lines)) != counts(before)
    assert counts(update_counts(both, new, change=-1)) == counts(before)
    assert counts(update_counts(update_counts(both, new, change=-1), old, change=-1)) == set()


def test_shards_are_split_as_lines_arrive(spark):
    """Lines made up for the test; one shard may hold a single line on average."""
    texts = ["\n".join(f"line number {i} is long enough to be counted here" for i in range(k * 20, k * 20 + 40)) for k in range(100)]
    lines = document_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 40).distinct()
    old, new = lines.where("doc_id < 10"), lines.where("doc_id >= 10")
    counts = lambda state: {(bytes(r.line), r.documents) for r in repeated_lines(state, 1).collect()}
    before = stored(update_counts(None, old, shard_lines=1), "before")
    both = stored(update_counts(before, new, shard_lines=1), "both")
    shards = lambda state: {r.shards for r in state.select("shards").distinct().collect()}
    assert shards(before) == {512} and min(shards(both)) >= 2048
    assert both.groupBy("shard").count().where("count > 1").isEmpty()
    assert counts(both) == counts(update_counts(None, lines)) and len(counts(both)) == 2020
    assert counts(update_counts(both, new, change=-1)) == counts(before)


def test_columns_with_any_name_are_kept(spark):
    text = "The same made-up line stands in all of these documents."
    columns = ["dropped_id", "dropped_lines", "line", "last", "_", "n_lines"]
    docs = spark.createDataFrame([(k, text, *"abcdef") for k in range(6)], "doc_id long, text string, " + ", ".join(f"`{c}` string" for c in columns))
    rows = drop_repeated_lines(docs, F.col("doc_id") < 3).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [""] * 5 + [text]
    assert all((r.dropped_id, r.dropped_lines, r["_"], r.n_lines) == ("a", "b", "e", 1) for r in rows)
