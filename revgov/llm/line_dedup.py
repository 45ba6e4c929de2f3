"""Drop lines that many documents repeat, with counts that can be taken back.

The state is sharded by line. A shard holds an exact table of how many documents
have each line, and in front of it a cuckoo filter of its lines. Lines that
arrive or leave are counted per batch first. The filter tells which of them can be
known at all; only those are looked up in the table. Adding documents raises the
counts and inserts new lines, and removing documents lowers them and deletes
lines that no document holds any more, so a removal undoes an addition exactly.
When the lines outgrow the shards, each shard is split into equal parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revgov.llm.cuckoo import CuckooFilter
from revgov.llm.storage import per_document, stored
from revgov.llm.text import WHITE_SPACE

#: Least number of shards, a power of two.
SHARDS = 512
#: Lines in a shard, on average at most: about 16 MB with their counts and filter.
SHARD_LINES = 1 << 19

_STATE = "shard int, shards int, size long, filter binary, lines binary, counts binary"


def line_keys(text: str, least: int) -> list[bytes | None]:
    """A 128-bit key for each line, None for lines under ``least`` characters.

    White space at both ends and the case of A-Z don't matter.
    """
    keys: list[bytes | None] = []
    for line in text.encode().split(b"\n"):
        line = line.strip(WHITE_SPACE)
        long = len(line) >= least and (len(line) >= 4 * least or len(line.decode()) >= least)
        keys.append(hashlib.blake2b(line.lower(), digest_size=16).digest() if long else None)
    return keys


def document_lines(docs: DataFrame, least: int) -> DataFrame:
    """``doc_id, line``: the distinct long lines of each document with an id."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(line_keys(text or "", least)) - {None}) for text in batch.column("text").to_pylist()]
            ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found])))
            yield pa.RecordBatch.from_arrays([ids, pa.array([k for x in found for k in x], pa.binary())], names=["doc_id", "line"])

    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(lines, "doc_id long, line binary")


def update_counts(state: DataFrame | None, lines: DataFrame, change: int = 1, shard_lines: int = SHARD_LINES) -> DataFrame:
    """The state after adding (``change`` 1) or removing (-1) documents.

    ``lines`` has the lines of whole documents: none that is already counted
    when adding, and only counted ones when removing. Store the state to keep it.
    Before lines are added, shards are split until they hold ``shard_lines`` each
    or fewer on average.
    """
    known, old = (0, SHARDS) if state is None else state.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("shards"), F.lit(SHARDS))).first()
    added = lines.agg(F.approx_count_distinct("line")).first()[0] if change > 0 else 0
    shards = old
    while shards * shard_lines < known + added:
        shards *= 2
    counts = lines.groupBy("line").agg((F.count("*") * change).alias("change")).withColumn("shard", _shard(shards))
    if state is None:
        return counts.groupBy("shard").applyInArrow(lambda table: _update(None, table, shards), _STATE)
    if shards > old:
        state = state.mapInArrow(_splitter(shards), _STATE)
    return state.groupBy("shard").cogroup(counts.groupBy("shard")).applyInArrow(lambda held, changes: _update(held, changes, shards), _STATE)


def repeated_lines(state: DataFrame, documents: int) -> DataFrame:
    """``line, documents`` of lines that at least ``documents`` documents have."""

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines, counts in zip(batch.column("lines").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                counts = np.frombuffer(counts, np.int64)
                keep = counts >= documents
                keys = [k.tobytes() for k in np.frombuffer(lines, "V16")[keep]]
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(counts[keep])], names=["line", "documents"])

    return state.select("lines", "counts").mapInArrow(often, "line binary, documents long")


def drop_repeated_lines(docs: DataFrame, known: Column, least: int = 40, documents: int = 5) -> DataFrame:
    """All columns of ``docs`` with shorter ``text``, and ``n_lines, n_dropped``.

    Lines of at least ``least`` characters that ``documents`` or more documents
    have are dropped, except in the largest ``doc_id`` that has them; the other
    lines stay, joined by line feeds. The documents for which ``known``, a
    condition on ``doc_id``, holds are counted first and the others added.

    Rows that share a ``doc_id`` count as one document for each distinct line.
    Rows with a null ``doc_id`` are not counted and keep all lines. A null text
    is one empty line and stays null. Columns of ``docs`` named ``n_lines`` or
    ``n_dropped`` are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    lines = stored(document_lines(docs, least).distinct(), "lines")
    before, after = lines.where(known), lines.where(~F.coalesce(known, F.lit(False)))
    state = stored(update_counts(stored(update_counts(None, before), "counts"), after), "counts")
    often = stored(repeated_lines(state, documents), "repeated")
    held = stored(lines.join(often.select("line"), "line"), "held")
    last = stored(held.groupBy("line").agg(F.max("doc_id").alias("last")), "last")
    drops = held.join(last, "line").where("doc_id < last").groupBy("doc_id").agg(F.collect_set("line").alias("dropped_lines"))
    drops = stored(drops.withColumnRenamed("doc_id", "dropped_id"), "drops")
    names = docs.columns
    # The lists come last under names that no column of ``docs`` has.
    free = "_" * (1 + max(len(name) for name in names))
    drops = drops.select(F.col("dropped_id").alias(free), F.col("dropped_lines").alias(free + "lines"))
    found = docs.join(per_document(drops), F.col("doc_id").cast("long") == F.col(free), "left").drop(free)
    schema = docs.withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    text_at = names.index("text")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, drop in zip(batch.column("text").to_pylist(), batch.column(len(names)).to_pylist(), strict=True):
                n_lines.append((text or "").count("\n") + 1)
                n_dropped.append(0)
                if drop:
                    gone = set(drop)
                    kept = [line for line, key in zip(text.split("\n"), line_keys(text, least), strict=True) if key not in gone]
                    n_dropped[-1] = n_lines[-1] - len(kept)
                    text = "\n".join(kept)
                texts.append(text)
            columns = batch.columns[: len(names)]
            columns[text_at] = pa.array(texts, batch.column("text").type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], names=[*names, "n_lines", "n_dropped"])

    return found.mapInArrow(rewrite, schema)


def _shard(shards: int) -> Column:
    """A line's shard, from bytes of its key that the filter's buckets don't depend on."""
    return (F.conv(F.hex(F.substring("line", 5, 4)), 16, 10).cast("long") % shards).cast("int")


def _splitter(shards: int):
    """Deals the lines of each shard to those of ``shards`` that take its place."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lines = np.frombuffer(batch.column("lines")[row].as_py(), "V16")
                counts = np.frombuffer(batch.column("counts")[row].as_py(), np.int64)
                place = np.frombuffer(lines.tobytes(), ">u4").reshape(-1, 4)[:, 1] % shards
                order = np.argsort(place, kind="stable")
                parts, starts = np.unique(place[order], return_index=True)
                for part, chosen in zip(parts.tolist(), np.split(order, starts[1:]), strict=False):
                    known = CuckooFilter.holding(_pairs(lines[chosen]))
                    yield from _state(part, shards, known, lines[chosen], counts[chosen]).to_batches()

    return split


def _state(shard: int, shards: int, known: CuckooFilter, lines: np.ndarray, counts: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "shard": pa.array([shard], pa.int32()), "shards": pa.array([shards], pa.int32()), "size": pa.array([len(lines)], pa.int64()),
            "filter": [known.to_bytes()], "lines": [lines.tobytes()], "counts": [counts.tobytes()],
        }
    )


def _update(state: pa.Table | None, changes: pa.Table, shards: int) -> pa.Table:
    """One shard's state after its lines' changes."""
    shard = (changes if changes.num_rows else state)["shard"][0].as_py()
    lines, counts, known = np.empty(0, "V16"), np.empty(0, np.int64), CuckooFilter.holding(np.empty((0, 2), np.uint64))
    if state is not None and state.num_rows:
        lines, counts = np.frombuffer(state["lines"][0].as_py(), "V16"), np.frombuffer(state["counts"][0].as_py(), np.int64).copy()
        known = CuckooFilter.from_bytes(state["filter"][0].as_py())
    asked = np.frombuffer(b"".join(changes["line"].to_pylist()), "V16")
    change = np.asarray(changes["change"]).astype(np.int64)
    fresh = np.ones(len(asked), bool)
    maybe = np.flatnonzero(known.contains(_pairs(asked)))
    if len(maybe):  # only these can be in the exact table
        place = {line: k for k, line in enumerate(lines.tolist())}
        at = np.array([place.get(line, -1) for line in asked[maybe].tolist()])
        counts[at[at >= 0]] += change[maybe[at >= 0]]
        fresh[maybe[at >= 0]] = False
    fresh &= change > 0
    gone = counts <= 0
    known.remove(_pairs(lines[gone]))
    lines, counts = np.concatenate([lines[~gone], asked[fresh]]), np.concatenate([counts[~gone], change[fresh]])
    if not known.insert(_pairs(asked[fresh])):
        known = CuckooFilter.holding(_pairs(lines))
    return _state(shard, shards, known, lines, counts)


def _pairs(lines: np.ndarray) -> np.ndarray:
    return np.frombuffer(lines.tobytes(), np.uint64).reshape(-1, 2)
