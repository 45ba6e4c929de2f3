"""Group vectors around centroids, exactly, while computing few distances.

Each round assigns every vector to its nearest centroid and moves the centroids to
the middle of their vectors. Vectors remember their nearest and second-nearest
centroid with a bound on either distance. Where the bounds still tell the two apart
after the centroids have moved, nothing is computed. Elsewhere a search starts from
the closer of the two and tries its neighbours from near to far, within a ball that
shrinks with every better one found. Bounds are floating-point numbers with a margin;
which centroid is nearest is decided in integers.

Vectors stay where they lie: a round sends out the centroids and brings back one
partial sum for each task and centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgov.llm.storage import stored

#: Rounding errors of bounds stay far below this share of a distance.
MARGIN = 1e-9
#: Largest component: squared distances of up to 128 such components fit 63 bits.
LARGEST = 1 << 27

_STATE = "vec_id long, vector array<long>, cluster int, second int, upper double, lower double"


@dataclass
class Clusters:
    """The result of :func:`cluster_vectors`."""

    #: ``vec_id, cluster, distance`` (squared) of every vector.
    members: DataFrame
    #: The centroids' components.
    centroids: list[list[int]]


def whole_vectors(rows: DataFrame, vector: str, width: int, scale: int = 256) -> DataFrame:
    """``vec_id, vector``: each component x as the integer floor(scale * x).

    Only vectors of ``width`` components are kept, none of them null, NaN or infinite.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return rows.where((F.size(vector) == width) & finite).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: str = "2") -> Clusters:
    """Group ``vectors`` (``vec_id``, ``vector``: equally many integers) by k-means.

    Centroids start as the vectors with the smallest SHA-256 of ``seed:vec_id``, or
    all vectors if there are fewer. A vector belongs to the nearest centroid, of
    equally near ones to that with the smaller number. After each of ``rounds``
    rounds a centroid is the floor of its vectors' mean; one without vectors stays.

    Rows with the same ``vec_id`` are vectors of their own. Those with a null one
    are grouped too but start no centroid while others can. A component beyond
    ``LARGEST`` raises a ValueError, as distances would exceed a long.
    """
    vectors = stored(vectors.select("vec_id", "vector"), "vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = [list(row.vector) for row in first]
    if not centroids:
        return Clusters(vectors.selectExpr("vec_id", "0 as cluster", "0L as distance"), [])
    if not vectors.where(F.exists("vector", lambda x: ~x.between(-LARGEST, LARGEST))).isEmpty():
        raise ValueError(f"a component lies beyond {LARGEST}; scale the vectors down")
    before, state = None, vectors
    for _ in range(rounds):
        state = stored(state.mapInArrow(_assigner(before, centroids), _STATE), "assigned")
        before, centroids = centroids, _means(state, centroids)
    last = state.mapInArrow(_assigner(before, centroids), _STATE).mapInArrow(_measurer(centroids), "vec_id long, cluster int, distance long")
    return Clusters(stored(last, "members"), centroids)


def summary(found: Clusters) -> DataFrame:
    """Members with their cluster's and the whole ``inertia``, and a digest of the centroid."""
    members = found.members
    totals = {row.cluster: row.total for row in members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in found.centroids]
    own = [int(totals.get(number, 0)) for number in range(len(digests))]
    return members.select(
        "vec_id", "cluster", "distance",
        _chosen(own, "array<long>").alias("cluster_inertia"), F.lit(sum(own)).cast("long").alias("inertia"),
        _chosen(digests, "array<string>").alias("centroid_sha256"),
    )


def _chosen(values: list, kind: str):
    """The member's cluster's entry of a list."""
    return F.get(F.array(*map(F.lit, values)).cast(kind), F.col("cluster"))


def _means(state: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The floor of each cluster's mean, summed exactly; an empty cluster's centroid stays."""
    count, width = len(centroids), len(centroids[0])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, sums = np.zeros(count, np.int64), np.zeros((count, width), np.int64)
        for batch in batches:
            matrix, cluster = _matrix(batch.column("vector"), width), np.asarray(batch.column("cluster"))
            sizes += np.bincount(cluster, minlength=count)
            order = np.argsort(cluster, kind="stable")
            present, at = np.unique(cluster[order], return_index=True)
            if len(present):
                sums[present] += np.add.reduceat(matrix[order], at)
        full = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(full.astype(np.int32)), pa.array(sizes[full]), pa.array(list(sums[full]), pa.list_(pa.int64()))], names=["cluster", "size", "sums"]
        )

    parts = state.select("vector", "cluster").mapInArrow(partial, "cluster int, size long, sums array<long>")
    total = [F.sum(F.get("sums", F.lit(k)).cast("decimal(38,0)")).alias(f"sum_{k}") for k in range(width)]
    out = list(centroids)
    for row in parts.groupBy("cluster").agg(F.sum("size").alias("size"), *total).collect():
        out[row.cluster] = [int(row[f"sum_{k}"]) // row["size"] for k in range(width)]
    return out


def _assigner(before: list[list[int]] | None, centroids: list[list[int]]):
    """Assign batches to ``centroids``, with the bounds left from those ``before``."""
    centres = np.array(centroids, np.int64)
    near = Neighbours(centres)
    moved = None if before is None else np.sqrt(((np.array(before, np.int64) - centres) ** 2).sum(axis=1)) * (1 + MARGIN)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column("vector"), centres.shape[1])
            if moved is None:
                remembered = None
            else:
                remembered = [np.array(batch.column(name)) for name in ("cluster", "second", "upper", "lower")]
            found = nearest_centroids(matrix, near, remembered, moved)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), *map(pa.array, found[:4])],
                names=["vec_id", "vector", "cluster", "second", "upper", "lower"],
            )

    return assign


def _measurer(centroids: list[list[int]]):
    """The squared distance of each vector to its centroid."""
    centres = np.array(centroids, np.int64)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch.column("cluster")
            distance = _squares(_matrix(batch.column("vector"), centres.shape[1]), centres[np.asarray(cluster)])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), cluster, pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return measure


class Neighbours:
    """Centroids, and for each of them all others from near to far."""

    def __init__(self, centres: np.ndarray):
        self.centres = centres
        apart = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(axis=2)) * (1 - MARGIN)
        np.fill_diagonal(apart, -1)  # each comes first in its own list
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, axis=1)
        #: Half the distance to the nearest other centroid: what is closer has no rival.
        self.half = self.apart[:, 1] / 2 if len(centres) > 1 else np.full(1, np.inf)


def nearest_centroids(matrix: np.ndarray, near: Neighbours, remembered: list[np.ndarray] | None, moved: np.ndarray | None):
    """``cluster, second, upper, lower`` of each vector, and the number of distances computed.

    ``upper`` bounds the distance to the nearest centroid, ``lower`` that to all others.
    ``remembered`` has the four as they were before the centroids ``moved``.
    """
    size, last = len(matrix), len(near.centres) - 1
    if remembered is None:
        cluster, second = np.zeros(size, np.int32), np.full(size, min(1, last), np.int32)
        upper, lower = np.full(size, np.inf), np.zeros(size)
    else:
        cluster, second, upper, lower = (part.copy() for part in remembered)
        far = np.argsort(moved)[::-1]
        # What others can have come nearer: the largest move of any but the own centroid.
        lower -= np.where(cluster == far[0], moved[far[min(1, last)]], moved[far[0]])
        upper += moved[cluster]
    open_ones = np.flatnonzero(upper >= np.maximum(lower, near.half[cluster]))
    own = _squares(matrix[open_ones], near.centres[cluster[open_ones]])
    computed = len(open_ones)
    upper[open_ones] = np.sqrt(own) * (1 + MARGIN)
    still = upper[open_ones] >= np.maximum(lower, near.half[cluster])[open_ones]
    open_ones, own = open_ones[still], own[still]
    if last and len(open_ones):
        one, two, d_one, d_two, more = _search(matrix[open_ones], near, cluster[open_ones], second[open_ones], own)
        cluster[open_ones], second[open_ones] = one, two
        upper[open_ones], lower[open_ones] = np.sqrt(d_one) * (1 + MARGIN), np.sqrt(d_two) * (1 - MARGIN)
        computed += more
    return cluster, second, upper, lower, computed


def _search(points: np.ndarray, near: Neighbours, one: np.ndarray, two: np.ndarray, d_one: np.ndarray):
    """The nearest and second-nearest centroid of each point, from two to start with."""
    d_two = _squares(points, near.centres[two])
    computed = len(points)
    swap = (d_two < d_one) | ((d_two == d_one) & (two < one))
    one, two = np.where(swap, two, one), np.where(swap, one, two)
    d_one, d_two = np.where(swap, d_two, d_one), np.where(swap, d_one, d_two)
    start, tried, reach = one.copy(), two.copy(), np.sqrt(d_one) * (1 + MARGIN)
    active = np.arange(len(points))
    for step in range(1, len(near.centres)):
        # A centroid nearer than the second is no further from the start than this.
        ball = reach[active] + np.sqrt(d_two[active]) * (1 + MARGIN)
        active = active[near.apart[start[active], step] <= ball]
        if not len(active):
            break
        other = near.order[start[active], step].astype(np.int32)
        fresh = other != tried[active]
        at, other = active[fresh], other[fresh]
        d = _squares(points[at], near.centres[other])
        computed += len(at)
        best = (d < d_one[at]) | ((d == d_one[at]) & (other < one[at]))
        runner = ~best & (d < d_two[at])
        two[at[best]], d_two[at[best]] = one[at[best]], d_one[at[best]]
        one[at[best]], d_one[at[best]] = other[best], d[best]
        two[at[runner]], d_two[at[runner]] = other[runner], d[runner]
    return one, two, d_one, d_two, computed


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return np.asarray(vectors.flatten()).reshape(-1, width)
