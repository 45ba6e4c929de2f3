"""Find documents with equal text against an index of those already known.

The index holds the distinct SHA-256 digests of known texts in shards. Each shard
has a minimal perfect hash: a function without collisions from its digests onto
the slots 0 to n-1. A slot holds the full digest, the document that stays and the
number of documents. A digest is known only if its slot holds the same 32 bytes.
New documents are first counted per digest, so a text of any number of copies is
one look-up; digests that aren't known form groups of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revgov.llm.storage import stored
from revgov.llm.text import constants, mix

#: Digests in a shard, on average.
SHARD = 1000
#: New digests that are looked up together, on average. A shard that gets more is copied.
LOOKUP = 10_000

_GROUP = "digest binary, keep_id long, group_size long"
_FACTORS = constants(64, 31)


def text_digest(text: str = "text") -> Column:
    """SHA-256 of a text with each run of white space as one space; null is empty."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(plain, 256))


def text_groups(rows: DataFrame) -> DataFrame:
    """``digest, keep_id, group_size`` of rows of ``doc_id, digest``."""
    return rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def build_index(groups: DataFrame) -> DataFrame:
    """An index of known groups: one row per shard. Store it to use it again."""
    shards = max(1, -(-groups.count() // SHARD))

    def shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        digests = _words(table["digest"])
        sizes, bits = _perfect_hash(digests)
        slots = np.argsort(_slot(digests, sizes, bits))
        return pa.table({
            "shard": [key[0].as_py()], "shards": [shards], "sizes": [sizes.tobytes()], "bits": [np.packbits(bits).tobytes()],
            "digests": [digests[slots].tobytes()], "keep": [table["keep_id"].take(pa.array(slots)).to_pylist()],
            "counts": [table["group_size"].take(pa.array(slots)).to_pylist()],
        })

    schema = "shard long, shards long, sizes binary, bits binary, digests binary, keep array<long>, counts array<long>"
    return groups.withColumn("shard", _shard(shards)).groupBy("shard").applyInArrow(shard, schema)


def add_to_index(index: DataFrame, groups: DataFrame) -> DataFrame:
    """All groups after ``groups`` have met the known ones of ``index``.

    A known text's group grows and keeps the smaller ``keep_id``; other texts are
    groups of their own. ``groups`` is read twice. If it is large for the index,
    each shard is copied, and a copy answers for its part of the digests.
    """
    first = index.select("shards").first()
    if first is None:
        return groups
    parts = max(1, -(-groups.count() // (first.shards * LOOKUP)))

    def merge(key: tuple[pa.Scalar, ...], known: pa.Table, new: pa.Table) -> pa.Table:
        new = new.select(["digest", "keep_id", "group_size"])
        if not known.num_rows:
            return new
        row = {name: known[name][0].as_py() for name in ("sizes", "bits", "digests", "keep", "counts")}
        sizes, held = np.frombuffer(row["sizes"], np.int64), np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8))[: sizes.sum()].astype(bool)
        asked = _words(new["digest"])
        slot = _slot(asked, sizes, bits)
        same = (slot >= 0) & (held[slot] == asked).all(axis=1)
        keep, counts = row["keep"], row["counts"]
        repeats = new.filter(pa.array(same))
        for at, doc, count in zip(slot[same].tolist(), repeats["keep_id"].to_pylist(), repeats["group_size"].to_pylist(), strict=True):
            keep[at] = min((k for k in (keep[at], doc) if k is not None), default=None)
            counts[at] += count
        digests = pa.array([x.tobytes() for x in held], pa.binary())
        grown = pa.table({"digest": digests, "keep_id": pa.array(keep, pa.int64()), "group_size": pa.array(counts, pa.int64())})
        own = np.frombuffer(row["digests"], ">u4")[::8] % parts == key[1].as_py()
        return pa.concat_tables([grown.filter(pa.array(own)), new.filter(pa.array(~same)).cast(grown.schema)])

    part = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long") % parts
    groups = groups.withColumns({"shard": _shard(first.shards), "part": part})
    index = index.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    return index.groupBy("shard", "part").cogroup(groups.groupBy("shard", "part")).applyInArrow(merge, _GROUP)


def equal_documents(docs: DataFrame, known: Column) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest`` for every row of ``docs``.

    The rows for which ``known`` holds are indexed first, and the others are
    looked up. Of equal texts the row with the smallest ``doc_id`` stays; a null
    text equals an empty one. A null ``doc_id`` gives way to any other; if a
    group has no other, all its rows stay. So do repeated rows of the document
    that stays. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest"), F.coalesce(known, F.lit(False)).alias("known"))
    rows = stored(rows, "digests")
    index = stored(build_index(stored(text_groups(rows.where("known")), "known")), "index")
    groups = stored(add_to_index(index, stored(text_groups(rows.where("not known")), "new")), "groups")
    return rows.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("long")


def _words(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)


def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(digests[:, level % 4] * _FACTORS[level % 64]) % np.uint64(size)).astype(np.int64)


def _perfect_hash(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The size of each level, and the bits of all levels.

    A digest alone at its place in a level sets that place's bit; those that
    meet go on to the next level. A digest's slot is the number of bits before
    its own.
    """
    sizes, levels = [], []
    while len(digests):
        size = 2 * len(digests)
        place = _place(digests, len(sizes), size)
        alone = np.bincount(place, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        digests = digests[~alone[place]]
    return np.array(sizes, np.int64), np.concatenate(levels)


def _slot(digests: np.ndarray, sizes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The slot of each digest; any slot or -1 for one that isn't held."""
    slots = np.full(len(digests), -1, np.int64)
    rank = np.cumsum(bits) - 1
    left, base = np.arange(len(digests)), 0
    for level, size in enumerate(sizes.tolist()):
        place = base + _place(digests[left], level, size)
        found = bits[place]
        slots[left[found]] = rank[place[found]]
        left, base = left[~found], base + size
    return slots
