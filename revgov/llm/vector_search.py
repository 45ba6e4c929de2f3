"""Exact nearest vectors by inner product, with metric trees.

Inner products have no triangle inequality, so vectors get one more component
that makes all of them equally long. Then the largest inner product belongs to
the smallest Euclidean distance.

The vectors are dealt into shards of bounded size, each an M-tree: nodes hold
pages of vectors, and every node and page keeps its centre, covering radius and
distance to its parent's centre. A search visits the nearest node first. From the
stored distances the triangle inequality bounds how near a page can come, often
without computing the distance to its centre; pages that can't beat the results
so far are skipped. Blocks of queries go to every shard, and the best results of
all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revgov.llm.storage import stored

#: Vectors in a shard and queries in a block, on average.
SHARD, BLOCK = 8192, 1024
#: Vectors in a page and pages in a node, at most.
PAGE, FAN_OUT = 128, 8

_NONE = np.iinfo(np.int64).min


def scaled_vectors(rows: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id, vector``: each component x as the integer floor(scale * x).

    Rows with a null id, or a vector that is null, empty or has a null or
    non-finite component, are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return rows.where(F.col("vec_id").isNotNull() & (F.size(vector) > 0) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector")
    )


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` largest inner products.

    Both tables have ``vec_id`` and ``vector``, a list of integers. A vector is
    never a result for its own id. Equal scores rank by smaller ``vec_id``; with
    fewer than ``k`` others, all are returned. Shorter vectors count as filled up
    with zeros.
    """
    vectors, queries = stored(vectors.select("vec_id", "vector"), "vectors"), stored(queries.select("vec_id", "vector"), "queries")
    count, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    asked, wider = queries.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    width, shards, blocks = max(width, wider), -(-count // SHARD) or 1, -(-asked // BLOCK) or 1

    def tree(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, matrix = _matrix(table, width)
        order, nodes, pages = build_tree(matrix)
        return pa.table({
            "shard": [key[0].as_py()], "ids": [ids[order].tobytes()], "vectors": [matrix[order].tobytes()],
            "nodes": [nodes.tobytes()], "pages": [pages.tobytes()],
        })

    def block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, matrix = _matrix(table, width)
        return pa.table({"block": [key[0].as_py()], "query_ids": [ids.tobytes()], "queries": [matrix.tobytes()]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = {name: np.frombuffer(row[name], np.int64) for name in ("ids", "vectors", "query_ids", "queries")}
                parts = [np.frombuffer(row[name]).reshape(-1, width + 6) for name in ("nodes", "pages")]
                scores, found = search_tree(
                    data["ids"], data["vectors"].reshape(-1, width), *parts, data["query_ids"], data["queries"].reshape(-1, width), k
                )
                query, slot = np.nonzero(scores != _NONE)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(data["query_ids"][query]), pa.array(found[query, slot]), pa.array(scores[query, slot])],
                    names=["query_id", "vec_id", "score"],
                )

    trees = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).groupBy("shard")
    trees = stored(trees.applyInArrow(tree, "shard long, ids binary, vectors binary, nodes binary, pages binary"), "trees")
    sets = queries.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks))).groupBy("block")
    sets = stored(sets.applyInArrow(block, "block long, query_ids binary, queries binary"), "blocks")
    work = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))).join(sets, "block")
    work = work.repartition(min(shards * blocks, 20_000), "shard", "block")
    found = work.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    rows = table["vector"].to_pylist()
    matrix = np.zeros((len(rows), width), np.int64)
    for row, vector in zip(matrix, rows, strict=True):
        row[: len(vector)] = vector
    return np.asarray(table["vec_id"]), matrix


def _equally_long(matrix: np.ndarray) -> np.ndarray:
    """The vectors with one more component, so that all have the longest one's length."""
    points = matrix.astype(np.float64)
    squares = (points**2).sum(axis=1)
    return np.column_stack([points, np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))])


def build_tree(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the vectors, and the tree's nodes and pages over that order.

    A row of ``nodes`` is a centre, its covering radius, its distance to the
    parent's centre, and the first page and the page after its last. A row of
    ``pages`` has the same, with vectors in place of pages. (One column is spare
    for the longest vector's squared length.)
    """
    points = _equally_long(matrix)
    longest = float((points**2).sum(axis=1).max(initial=0))
    order: list[np.ndarray] = []
    nodes, pages = [], []
    size = 0
    for group in _halves(points, np.arange(len(points)), PAGE * FAN_OUT):
        centre, first = points[group].mean(axis=0), len(pages)
        for page in _halves(points, group, PAGE):
            middle = points[page].mean(axis=0)
            radius = np.sqrt(((points[page] - middle) ** 2).sum(axis=1)).max()
            pages.append([*middle, radius, np.sqrt(((middle - centre) ** 2).sum()), size, size + len(page), longest])
            order.append(page)
            size += len(page)
        radius = np.sqrt(((points[group] - centre) ** 2).sum(axis=1)).max()
        nodes.append([*centre, radius, 0.0, first, len(pages), longest])
    return np.concatenate(order), np.array(nodes), np.array(pages)


def _halves(points: np.ndarray, group: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """Split a group between two far points, in equal halves, down to ``most`` members."""
    if len(group) <= most:
        yield group
        return
    own = points[group]
    one = own[((own - own[0]) ** 2).sum(axis=1).argmax()]
    two = own[((own - one) ** 2).sum(axis=1).argmax()]
    side = np.argsort(own @ (two - one), kind="stable")
    yield from _halves(points, group[side[: len(side) // 2]], most)
    yield from _halves(points, group[side[len(side) // 2 :]], most)


def search_tree(
    ids: np.ndarray, vectors: np.ndarray, nodes: np.ndarray, pages: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's best ``k``; missing ones have the lowest integer."""
    scores, found = np.full((len(queries), k), _NONE), np.full((len(queries), k), np.iinfo(np.int64).max)
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * vectors.shape[1]
    exact = np.float64 if largest < 2**52 else np.int64  # products of small integers are exact in floating point
    candidates, wanted = vectors.astype(exact), queries.astype(exact)
    points = np.column_stack([queries.astype(np.float64), np.zeros(len(queries))])
    squares, longest, width = (points**2).sum(axis=1), nodes[0, -1], points.shape[1]
    slack = 1e-6 * (1 + np.sqrt(squares + longest))

    def reach() -> np.ndarray:
        """The distance within which a vector can still be among the best."""
        worst = scores[:, -1]
        return np.where(worst == _NONE, np.inf, np.sqrt(np.maximum(squares + longest - 2.0 * worst, 0)) + slack)

    def distance(who: np.ndarray, centre: np.ndarray) -> np.ndarray:
        return np.sqrt(((points[who] - centre) ** 2).sum(axis=1))

    everyone = np.arange(len(queries))
    to_node = np.column_stack([distance(everyone, node[:width]) for node in nodes])
    bound = to_node - nodes[:, width]
    nearest_first = np.argsort(bound, axis=1)
    for turn in range(len(nodes)):
        for number, node in enumerate(nodes):
            here = everyone[nearest_first[:, turn] == number]
            here = here[bound[here, number] <= reach()[here]]
            for page in pages[int(node[width + 2]) : int(node[width + 3])]:
                if not len(here):
                    break
                # First by the stored distance between centres, then by the page's own.
                limit = reach()[here]
                who = here[np.abs(to_node[here, number] - page[width + 1]) - page[width] <= limit]
                who = who[distance(who, page[:width]) - page[width] <= reach()[who]]
                if len(who):
                    low, high = int(page[width + 2]), int(page[width + 3])
                    new = (wanted[who] @ candidates[low:high].T).astype(np.int64)
                    own = query_ids[who][:, None] == ids[None, low:high]
                    new[own] = _NONE
                    others = np.where(own, np.iinfo(np.int64).max, ids[None, low:high])
                    both, names = np.hstack([scores[who], new]), np.hstack([found[who], others])
                    best = np.lexsort((names, ~both), axis=1)[:, :k]
                    scores[who], found[who] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
    return scores, found
