"""Each stage of the pipeline, and all of them, on documents with odd rows made up for the test."""

from __future__ import annotations

from collections import Counter

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(data_dir("odd") + "/documents.parquet").select(pipeline.COLUMNS)


def added(spark, docs, rows):
    more = spark.createDataFrame([(k, text, None, "made up", len(text or "")) for k, text in rows], SCHEMA)
    return docs.unionByName(more.select([F.col(c).cast(docs.schema[c].dataType).alias(c) for c in docs.columns]))


def ids(rows):
    return Counter(r.doc_id for r in rows.select("doc_id").collect())


def test_language_stage_rejects_what_fits_no_language(spark, docs):
    odd = [(9001, None), (9002, ""), (9003, "12 34 !"), (9004, "\u042d\u0442\u043e \u0440\u0443\u0441\u0441\u043a\u0438\u0439 \u0442\u0435\u043a\u0441\u0442, \u043a\u043e\u0442\u043e\u0440\u044b\u0439 \u043d\u0438\u043a\u0442\u043e \u043d\u0435 \u0443\u0447\u0438\u043b")]
    kept = pipeline.known_language(spark, added(spark, docs, odd), "")
    assert kept.columns == pipeline.COLUMNS
    assert ids(kept) == ids(docs.where("text rlike '\\\\p{L}'"))


def test_line_and_copy_stages(spark, docs):
    line = "This made-up line is long enough to be counted as repeated."
    own = " ".join(f"word{k}" for k in range(90))
    odd = [*((9000 + k, line) for k in range(6)), (9010, own), (9011, own + " more"), (9011, own + " more"), (9012, None), (9013, "")]
    kept = pipeline.without_repeated_lines(spark, added(spark, docs.limit(0), odd), "")
    assert ids(kept) == {9005: 1, 9010: 1, 9011: 2, 9012: 1, 9013: 1}
    assert ids(pipeline.without_near_duplicates(spark, kept, "")) == {9005: 1, 9010: 1, 9012: 1, 9013: 1}


def test_mix_stage_takes_documents_as_often_as_the_mix_says(spark, docs):
    copies = {r.doc_id: r.copies for r in pipeline.mixing.mix_sources(docs).collect()}
    taken = ids(pipeline.mixed(spark, docs, ""))
    assert taken == {k: n for k, n in copies.items() if n}


def test_all_stages(spark, docs, tmp_path):
    added(spark, docs, [(9001, None), (9002, ""), (9003, "x"), (9003, "x")]).write.parquet(f"{tmp_path}/in/documents.parquet")
    packed = pipeline.run(spark, f"{tmp_path}/in")
    assert packed.count() > 500 and set(ids(packed)) <= set(ids(docs)) | {9003}
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert pipeline.run(spark, f"{tmp_path}/none").count() == 0
