"""The corpus operations, each applied to a folder of tables.

Every function takes a Spark session and a folder with ``documents.parquet``,
``embeddings.parquet`` and ``pages.parquet``. The vocabulary file lies in the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revgov.llm import clustering, exact_dedup, fill_in_middle, language_id, line_dedup, mixing, near_dedup, packing
from revgov.llm import repeated_passages, secret_scan, token_files, vector_search, warc
from revgov.llm.checksums import with_ids_crc32
from revgov.llm.storage import new_folder, stored


def vocabulary() -> str:
    """The vocabulary used for training sequences."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def first_half(docs: DataFrame) -> Column:
    """Whether a ``doc_id`` is in the lower half of the range: documents that came first."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    return F.col("doc_id") <= ((low or 0) + (high or 0)) // 2


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all documents takes from each."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, lines dropped as repeated, and a digest of what stays."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(docs, first_half(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted languages; a fifth of the documents is held out of training."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = language_id.train(docs.where(~held_out))
    return language_id.predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), words=3, percent=85)


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and summarise what is read back."""
    path = new_folder(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), path, vocabulary(), end_id=2)
    return with_ids_crc32(token_files.read_token_files(spark, path))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return packing.packed_summary(_table(spark, folder, "documents"), vocabulary(), end_id=1)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = vector_search.scaled_vectors(_table(spark, folder, "embeddings"))
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts, a digest of the plain ones, and all spans."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"))
    plain = secret_scan.KINDS[:3]
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = text(F.filter("spans", lambda s: s.kind.isin(*plain)))
    return found.select("doc_id", *map(count, plain), F.sha2(base, 256).alias("base_sha256"), text("spans").alias("spans"))


def equal_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose text differs in white space at most."""
    docs = _table(spark, folder, "documents")
    found = exact_dedup.equal_documents(docs, first_half(docs))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def page_derivatives(spark: SparkSession, folder: str) -> DataFrame:
    """Write metadata and plain-text records of all pages as WARC files, and return them."""
    records = stored(warc.derive_records(_table(spark, folder, "pages")), "records")
    warc.write_warc(records, new_folder(spark, "warc"))
    return records


def documents_with_middle_last(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with digests of result and round trip."""
    framed = stored(fill_in_middle.framed_texts(_table(spark, folder, "documents")), "frames")
    return fill_in_middle.with_digests(fill_in_middle.fill_in_middle(framed))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, words removed with passages that occur elsewhere too, and a digest of what stays."""
    kept = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of the embeddings with 64 components."""
    vectors = clustering.whole_vectors(_table(spark, folder, "embeddings"), "embedding", width=64)
    return clustering.summary(clustering.cluster_vectors(vectors))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    # Python workers of a local session find this package where it was imported from.
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)
    return spark.read.parquet(f"{folder}/{name}.parquet")
