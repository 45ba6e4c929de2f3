"""From raw documents to packed training sequences.

Run with ``run(spark, folder)``, where the folder holds ``documents.parquet``.
Each stage gets what the one before kept, written to the cluster's shared folder.
All but the last return the columns of ``COLUMNS``; others are left out. Repeated rows
are documents of their own until copies are removed, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgov.llm import language_id, line_dedup, mixing, near_dedup, packing
from revgov.llm.queries import first_half, vocabulary
from revgov.llm.storage import per_document, stored

#: A text whose best language is less likely than this is in none that was learned.
LEAST_SCORE = 0.4

#: Columns of a table of documents.
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in one of the languages that documents are labelled with.

    Texts that are null or have no letter go, and so do those that fit no language.
    Without any label there is no model, and all documents with a letter stay.
    """
    model = language_id.train(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(COLUMNS)
    found = language_id.predict(docs.select(COLUMNS), model)
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(COLUMNS)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that five or more documents have, and documents of which nothing stays.

    The document with the largest id keeps such a line. Null and empty texts stay.
    """
    found = line_dedup.drop_repeated_lines(docs.select(COLUMNS), first_half(docs))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return found.where("n_dropped = 0 or length(trim(text)) > 0").withColumn("n_chars", length).select(COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest id.

    Rows that share that id all stay, as do texts without words and rows without an id.
    """
    groups = stored(near_dedup.near_duplicates(docs), "groups")
    gone = groups.where("not kept").select("doc_id").distinct()
    return docs.join(per_document(gone), "doc_id", "left_anti").select(COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that sources reach their weights; one taken twice comes twice.

    Documents without a source are a source of their own. Texts without words add
    nothing to a source; they come as often as the source is taken whole.
    """
    copies = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies"))
    taken = docs.select(COLUMNS).join(per_document(stored(copies.where("copies > 0"), "copies")), F.col("doc_id").eqNullSafe(F.col("taken_id")))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096; a null text is its end mark alone."""
    return packing.packed_documents(docs, vocabulary(), end_id=1)


STAGES = [
    ("language", known_language),
    ("lines", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("mix", mixed),
    ("pack", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
