"""Pack documents into as few token sequences of a fixed length as possible.

Pieces are dealt at random into groups of bounded size, and each group is packed
in a task of its own: best fit, longest first, then a local search that moves a
piece, or swaps one or two pieces for one, between underfull sequences. Each
step raises the sum of squared fills, which empties the emptiest sequences. The
emptiest sequence of every group is then packed again together with those of
other groups, until one group is left.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgov.llm.checksums import with_ids_crc32
from revgov.llm.storage import per_document, stored
from revgov.llm.text import slices
from revgov.llm.token_files import id_lists, with_end
from revgov.llm.tokens import encoder

#: Pieces that one task packs together.
GROUP = 2000
#: Sequences that a group's tokens fill at least, on average. Short pieces form larger groups.
FILLED = 16


def packed_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """``doc_id, piece, start, length, ids, sequence_id, offset`` for every piece.

    A document is its text's ids and ``end_id``; a null text counts as empty.
    Only documents over ``capacity`` are cut, into pieces of that length and a
    rest. Pieces of a sequence lie one after the other from offset 0. Rows that
    share a ``doc_id``, or have none, are packed separately. Other columns are
    ignored.
    """
    pieces = _pieces(docs, vocabulary, end_id, capacity)
    places = pack(pieces.select("piece_id", "length"), capacity)
    return pieces.join(per_document(places), "piece_id").drop("piece_id")


def packed_summary(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """As ``packed_documents``, with ``ids_crc32`` in place of the ids."""
    pieces = _pieces(docs, vocabulary, end_id, capacity)
    places = pack(pieces.select("piece_id", "length"), capacity)
    return with_ids_crc32(pieces).join(places, "piece_id").drop("piece_id")


def _pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    return stored(cut(docs, vocabulary, end_id, capacity).withColumn("piece_id", F.monotonically_increasing_id()), "pieces")


def cut(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of every document's pieces."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                ids, sizes = with_end(*encoder(vocabulary).encode(texts), end_id)
                parts = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(sizes)), parts)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
                start = piece * capacity
                length = np.minimum(sizes[owner] - start, capacity)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(owner + at)), pa.array(piece.astype(np.int32)),
                        pa.array(start), pa.array(length), id_lists(ids, np.cumsum(length)),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids array<int>")


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """``piece_id, sequence_id, offset`` for items of ``piece_id, length``.

    Lengths lie between 1 and ``capacity``; ``piece_id`` is unique. At most one
    sequence of each group is packed again, so each turn leaves at most one in
    ``FILLED`` of the tokens to the next.
    """
    placed, level = None, 0
    while True:
        count, tokens = items.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        groups = max(1, min(-(-count // GROUP), tokens // (FILLED * capacity)))
        dealt = items.withColumn("group", F.pmod(F.xxhash64("piece_id", F.lit(level)), F.lit(groups)))
        done = stored(
            dealt.groupBy("group").applyInArrow(_packer(capacity, level, groups == 1), "piece_id long, length long, sequence_id long, offset long, again boolean"),
            "packed",
        )
        final = done.where("not again").select("piece_id", "sequence_id", "offset")
        placed = final if placed is None else placed.unionByName(final)
        if groups == 1:
            return placed
        items, level = done.where("again").select("piece_id", "length"), level + 1


def _packer(capacity: int, level: int, last: bool):
    """Packs one group. Unless it is the ``last``, its emptiest sequence is marked."""

    def fill(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("piece_id")
        ids, lengths = np.asarray(table["piece_id"]), np.asarray(table["length"])
        sequences = fewest_sequences(lengths.tolist(), capacity)
        order = np.concatenate(sequences)
        sizes = np.array([len(s) for s in sequences])
        number = np.repeat(np.arange(len(sequences)), sizes)
        before = np.cumsum(lengths[order]) - lengths[order]
        offset = before - before[np.cumsum(sizes) - sizes][number]
        fills = np.bincount(number, weights=lengths[order])
        emptiest = (number == fills.argmin()) & (not last) & (fills.min() < capacity)
        base = (level << 56) + (key[0].as_py() << 16)
        return pa.table({
            "piece_id": ids[order], "length": lengths[order], "sequence_id": base + number, "offset": offset, "again": emptiest,
        })

    return fill


def fewest_sequences(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` by sequence."""
    rooms: list[tuple[int, int]] = []  # of sequences not yet full, in order
    found: list[list[int]] = []
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        at = bisect_left(rooms, (lengths[k], -1))
        if at < len(rooms):
            room, number = rooms.pop(at)
            found[number].append(k)
        else:
            room, number = capacity, len(found)
            found.append([k])
        if room > lengths[k]:
            insort(rooms, (room - lengths[k], number))
    least = -(-sum(lengths) // capacity)
    if len(found) == least:
        return found
    full = [s for s in found if sum(lengths[k] for k in s) == capacity]
    part = [s for s in found if sum(lengths[k] for k in s) < capacity]
    return full + exchange(part, lengths, capacity, least - len(full))


def exchange(sequences: list[list[int]], lengths: list[int], capacity: int, least: int) -> list[list[int]]:
    """Move and swap items towards fuller sequences until no step helps.

    It ends early once ``least`` sequences are left, as fewer can't hold all.
    """
    fills = np.array([sum(lengths[k] for k in s) for s in sequences])
    offers = [_offers(s, lengths) for s in sequences]
    while (fills > 0).sum() > least:
        open_ones = np.flatnonzero((fills > 0) & (fills < capacity))
        targets = np.repeat(open_ones, [len(offers[k][0]) for k in open_ones])
        back = [np.concatenate([offers[k][part] for k in open_ones]) for part in (0, 1)]
        steps = (_best_step(k, targets, *back, offers[k], fills, capacity) for k in open_ones[np.argsort(fills[open_ones])])
        step = next(filter(None, steps), None)
        if step is None:
            break
        source, target, out, home = step
        for a, b, sizes in ((source, target, out), (target, source, home)):
            for size in sizes[sizes > 0].tolist():
                item = next(k for k in sequences[a] if lengths[k] == size)
                sequences[a].remove(item)
                sequences[b].append(item)
        moved = out.sum() - home.sum()
        fills[source] -= moved
        fills[target] += moved
        offers[source], offers[target] = _offers(sequences[source], lengths), _offers(sequences[target], lengths)
    return [s for s in sequences if s]


def _best_step(source: int, targets: np.ndarray, back: np.ndarray, count: np.ndarray, own: tuple, fills: np.ndarray, capacity: int):
    """The exchange out of ``source`` that raises the squared fills most, if one does."""
    best, chosen = 0, None
    sums = back.sum(axis=1)
    for given in (1, 2):  # at most three items change places
        mine = own[0][own[1] == given]
        if not len(mine):
            continue
        mine = mine[np.argsort(mine.sum(axis=1))]
        at = np.searchsorted(mine.sum(axis=1), sums + capacity - fills[targets], side="right") - 1
        moved = np.where((at >= 0) & (count + given <= 3) & (targets != source), mine.sum(axis=1)[at] - sums, 0)
        score = np.where(moved > 0, moved * (fills[targets] + moved - fills[source]), 0)
        k = int(score.argmax())
        if score[k] > best:
            best, chosen = score[k], (source, int(targets[k]), mine[at[k]], back[k])
    return chosen


def _offers(items: list[int], lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sizes of none, one or two items, as pairs, and the number of items."""
    sizes = sorted(lengths[k] for k in items)
    single = sorted(set(sizes))
    twice = {a for a, b in zip(sizes, sizes[1:], strict=False) if a == b}
    pairs = [(0, 0), *((a, 0) for a in single), *combinations(single, 2), *((a, a) for a in twice)]
    return np.array(pairs), np.array([0] + [1] * len(single) + [2] * (len(pairs) - len(single) - 1))
