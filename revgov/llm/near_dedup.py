"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of distinct word shingles. Two documents are linked when
the sets' Jaccard similarity reaches a threshold, and documents that links
connect form one group.

Candidates come from hash tables. Plain banding computes fresh minhashes for
every table. Here two small collections of bands are computed, and every pair
of a band from the first and one from the second is the key of one table: with
``m`` bands in each, ``2 m`` bands serve ``m * m`` tables. In every table each
document is tied to the smallest id of its bucket, so a bucket of any size gives
one tie per document. Ties whose minhashes agree enough form clusters of documents
to compare.

A passage that very many documents share can put two like documents into buckets
whose smallest id is unlike both. Two things prevent that they miss each other.
Buckets hold only documents of similar size, as linked ones are, so a long text that
quotes a short one doesn't come between its copies. And a document that is unlike its
bucket's smallest id goes on to a smaller bucket of the same table, by one further
minhash. It has one row per table at most, whatever the bucket's size.

Within a cluster all full shingle sets are compared by matrix products over
blocks of documents. A large cluster is split into pairs of blocks, each a task
of bounded size, and a task returns only a spanning set of the links it found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgov.llm.graph import components
from revgov.llm.storage import per_document, stored
from revgov.llm.text import constants, mix, shingle_sets, slices

#: Minhashes in a band. A table's key joins two bands.
BAND = 2
#: Chance that two documents exactly at the threshold meet in no table.
MISS = 0.0005
#: How often buckets are made before all their ties are kept.
LEVELS = 4
#: Share of equal minhashes from which a document is tied to its bucket's smallest id,
#: and from which it doesn't go on to a smaller bucket. They lie so far apart that of two
#: like documents one is hardly ever only tied and the other only sent on.
TIED, SETTLED = 0.3, 0.75
#: Documents of one cluster that a task compares with as many others.
BLOCK = 512


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked when ``100 * intersection >= percent * union`` holds
    for their sets of ``words``-word shingles. ``component_id`` is the smallest
    ``doc_id`` that links reach, and ``kept`` marks that document.

    A text with fewer words is one shingle. A null text or one without words has
    no shingles and is linked with nothing. Rows with a null ``doc_id`` are
    linked with nothing, have a null ``component_id`` and are kept. Rows with
    the same ``doc_id`` count as one document: they share a group, and all stay
    if it is the group's smallest. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bands = math.ceil(math.log(MISS / 2) / math.log(1 - (percent / 100) ** BAND))  # for either collection
    signed = stored(
        docs.mapInArrow(_signer(words, 2 * bands * BAND + (LEVELS - 1) * bands), "doc_id long, n_shingles long, content binary, minhashes binary"), "signed"
    )
    # Equal sets need no comparison: one document stands for all of them.
    distinct = stored(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy("content")
        .agg(F.min("doc_id").alias("node"), F.min("n_shingles").alias("size"), F.min("minhashes").alias("minhashes")), "distinct",
    )
    links = _links(docs, _clusters(distinct, bands, percent), words, percent)
    groups = components(links)
    owners = stored(
        distinct.select("content", "node").join(groups, "node", "left")
        .select("content", F.coalesce("component", "node").alias("component_id")), "owners",
    )
    # A doc_id on rows with different texts ties their groups together.
    found = signed.select("doc_id", "n_shingles", "content").join(owners, "content", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def _signer(words: int, count: int):
    """Sizes, fingerprints and ``count`` minhashes of shingle sets."""
    factors, offsets = constants(count, 11), constants(count, 12)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                sets = shingle_sets(texts, words)
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                content, minhashes = [None] * len(sets), [None] * len(sets)
                if len(full):
                    every = np.concatenate([sets[k] for k in full])
                    starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    least = np.stack([np.minimum.reduceat((every ^ b) * a, starts) for a, b in zip(factors, offsets, strict=True)], axis=1)
                    prints = np.stack([np.add.reduceat(every, starts), np.add.reduceat(mix(every), starts)], axis=1)
                    for k, row, mark in zip(full.tolist(), least, prints, strict=True):
                        content[k], minhashes[k] = mark.tobytes(), row.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), pa.array(sizes), pa.array(content, pa.binary()), pa.array(minhashes, pa.binary())],
                    names=["doc_id", "n_shingles", "content", "minhashes"],
                )

    return sign


def _clusters(distinct: DataFrame, bands: int, percent: int) -> DataFrame:
    """``node, cluster`` of documents that may have links among them."""

    width = 2 * bands * BAND

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = constants(bands * BAND, 21).reshape(bands, BAND), constants(bands * BAND, 22).reshape(bands, BAND)
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                least = _matrix(part.column("minhashes"))[:, :width].reshape(part.num_rows, 2, bands, BAND)
                left = mix((least[:, 0] * first).sum(axis=2, dtype=np.uint64))
                right = mix((least[:, 1] * second).sum(axis=2, dtype=np.uint64) + np.uint64(1))
                keys = mix(left[:, :, None] * np.uint64(3) + right[:, None, :]).reshape(part.num_rows, -1)
                row, group = size_groups(np.asarray(part.column("size")), percent)
                keys = mix(keys[row] + mix(group.astype(np.uint64))[:, None])
                number = np.tile(np.arange(bands * bands, dtype=np.int16), len(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.reshape(-1).view(np.int64)), pa.array(number), pa.array(np.repeat(np.asarray(part.column("node"))[row], bands * bands))],
                    names=["key", "number", "node"],
                )

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, others = _matrix(batch.column("minhashes")), _matrix(batch.column("others"))
            same = (own == others)[:, :width].mean(axis=1) if len(own) else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("head"), pa.array(same)], names=["node", "head", "same"])

    marks = distinct.select("node", "minhashes")
    keyed = stored(distinct.select("node", "size", "minhashes").mapInArrow(tables, "key long, number short, node long"), "keyed")
    near = None
    for level in range(LEVELS):
        buckets = keyed.groupBy("key").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head < last").select("key", "head")
        # A document is one row with all its tables, so joins don't repeat it for each of them.
        met = keyed.join(buckets, "key").where("node > head")
        met = stored(met.groupBy("node").agg(F.collect_list(F.struct("head", "key", "number")).alias("tables")), "met")
        ties = met.join(marks, "node").select("node", "minhashes", F.explode(F.array_distinct("tables.head")).alias("head"))
        ties = ties.join(marks.select(F.col("node").alias("head"), F.col("minhashes").alias("others")), "head")
        ties = stored(ties.select("node", "head", "minhashes", "others").mapInArrow(alike, "node long, head long, same double"), "ties")
        last = level == LEVELS - 1
        close = ties.where(F.lit(last) | (F.col("same") >= TIED)).select(F.col("node").alias("a"), F.col("head").alias("b"))
        near = close if near is None else near.unionByName(close)
        unlike = ties.where(F.col("same") < SETTLED).groupBy("node").agg(F.collect_list("head").alias("unlike"))
        if last or unlike.isEmpty():
            break
        again = met.join(unlike, "node").select("node", F.filter("tables", lambda t: F.array_contains("unlike", t["head"])).alias("tables"))
        again = again.join(marks.select("node", F.substring("minhashes", 8 * (width + level * bands) + 1, 8 * bands).alias("more")), "node")
        again = again.select("node", "more", F.inline("tables")).select("node", "key", "number", "more")
        keyed = stored(again.mapInArrow(_divider(level, bands), "key long, number short, node long"), "keyed")
    return components(near).withColumnRenamed("component", "cluster")


def _divider(level: int, bands: int):
    """Keys of smaller buckets: a table's next key joins one more minhash to the one before.

    Each level has as many further minhashes as there are bands. Tables share them by
    their first band, then by their second, then by both, so that one unequal minhash
    never parts a pair in all tables.
    """

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = np.asarray(batch.column("number")).astype(np.int64)
            one, two = number // bands, number % bands
            more = _matrix(batch.column("more"))
            chosen = more[np.arange(len(number)), (one, two, (one + two) % bands)[level % 3]] if len(number) else np.empty(0, np.uint64)
            keys = mix(np.asarray(batch.column("key")).view(np.uint64) + mix(chosen))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column("number"), batch.column("node")], names=["key", "number", "node"])

    return divide


def size_groups(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and their groups, such that sizes of which one is ``percent`` or more of the other share a group.

    On a scale where such sizes are at most 1 apart, group k reaches from 2 k to 2 k + 3.
    So every second size, on average, is in two groups.
    """
    place = np.log(sizes) / (math.log(100 / percent) * (1 + 1e-9)) + 2 if percent < 100 else 2.0 * sizes
    group = (place // 2).astype(np.int64)
    also = np.flatnonzero(place - 2 * group < 1) if percent < 100 else np.empty(0, np.int64)
    return np.concatenate([np.arange(len(sizes)), also]), np.concatenate([group, group[also] - 1])


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of a column of equally long binaries, as 64-bit values."""
    if not len(column):
        return np.empty((0, 1), np.uint64)
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def _links(docs: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between documents of a cluster, enough of them to connect what is linked."""
    clusters = stored(clusters, "clusters")
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    clusters = stored(clusters.join(sizes, "cluster"), "blocks")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                part = batch.slice(at, len(texts))
                found = [s.tobytes() for s in shingle_sets(texts, words)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), part.column("cluster"), part.column("blocks"), pa.array(found, pa.binary())],
                    names=["node", "cluster", "blocks", "shingles"],
                )

    members = docs.withColumnRenamed("doc_id", "node").join(per_document(clusters), "node").select("node", "cluster", "blocks", "text")
    members = members.mapInArrow(sets, "node long, cluster long, blocks long, shingles binary")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    members = members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = members.select(
        "cluster", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "node", "shingles"
    )

    def compare(table: pa.Table) -> pa.Table:
        nodes, roots = _spanning(np.asarray(table["node"]), table["shingles"].to_pylist(), percent)
        return pa.table({"a": nodes, "b": roots})

    return pairs.groupBy("cluster", "one", "two").applyInArrow(compare, "a long, b long")


def _spanning(nodes: np.ndarray, shingles: list[bytes], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For linked documents, their id and the smallest id that links reach here."""
    sets = [np.frombuffer(s, np.uint64) for s in shingles]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1  # what only one document has is in no intersection
    keep = shared[column]
    column, owner = (np.cumsum(shared) - 1)[column[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(64, (1 << 22) // len(sets))
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [low, low + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    roots = nodes.copy()
    while True:  # each takes the smallest id among its neighbours, until nothing changes
        lowest = np.array([roots[row].min() for row in linked])
        if (lowest == roots).all():
            break
        roots = lowest
    return nodes[roots < nodes], roots[roots < nodes]
