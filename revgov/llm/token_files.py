"""Token ids of documents in ORC files that can be read in parallel and pruned.

Rows lie in ascending order of document id. ORC stores the ids of a stripe as
run-length encoded integers; row indexes and Bloom filters on ``doc_id`` let a
reader skip stripes and row groups that can't hold a wanted document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revgov.llm.storage import stored
from revgov.llm.text import slices
from revgov.llm.tokens import encoder
from revgov.operators.sizing import broadcast_if_small

#: Bytes of text that a file gets on average, at most.
FILE_BYTES = 128 << 20

_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"


def with_end(ids: np.ndarray, sizes: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Add ``end_id`` after the ids of each row."""
    return np.insert(ids, np.cumsum(sizes), end_id), sizes + 1


def id_lists(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive runs of ids as a column of integer lists."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(ids.astype(np.int32)))


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode every text and write it to ``path``.

    ``vocabulary`` is a tokenizer file. A null text counts as empty, and every
    document ends with ``end_id``. Rows with a null ``doc_id`` come first; rows
    that share one are all kept, in no fixed order. Other columns are ignored.
    The number of files grows with the texts.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                ids, sizes = with_end(*encoder(vocabulary).encode(texts), end_id)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, len(texts)), pa.array(np.full(len(texts), part, np.int32)),
                        pa.array(start + ends - sizes), pa.array(sizes), id_lists(ids, ends),
                    ],
                    names=["doc_id", "part", "part_start", "n_tokens", "ids"],
                )
                start += int(ends[-1])

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(size // FILE_BYTES + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(files, "doc_id")
    rows = ordered.sortWithinPartitions("doc_id").mapInArrow(encode, _SCHEMA)
    rows.write.option("orc.bloom.filter.columns", "doc_id").option("compression", "zstd").orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``; ``start`` counts the ids of all documents before.

    Only the files' totals are moved between tasks, not the ids.
    """
    rows = spark.read.schema(_SCHEMA).orc(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # one row per file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return rows.join(broadcast_if_small(stored(parts, "totals")), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )
