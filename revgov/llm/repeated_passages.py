"""Remove passages that occur more than once, found through difference-cover anchors.

A passage is a window of consecutive words. Comparing a hash of every window would
make a row for every word of the corpus. Instead, shorter runs of words, the anchors,
are hashed only where their position modulo a period lies in a difference cover: a
few residues such that any two positions are both on the cover after the same shift,
shorter than the period. So two equal windows share an anchor at the same place within
them, wherever they start. Only around anchors that occur more than once are whole
windows hashed and compared.

Hashes travel packed: one row holds all of a batch of texts that one shard compares. A
hash goes there once for a batch, however often the batch has it, so a passage that a
third of all texts share is no burden for the shard it falls to.

Copies of a whole text are set aside first. One of them stands for all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgov.llm.storage import per_document, stored
from revgov.llm.text import Words, constants, find_words, mix, slices

#: Difference covers by period: each difference modulo the period occurs between two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27)}
#: Hashes that one shard compares, on average.
SHARD = 1 << 21

#: Hashes (``keys`` and ``checks``) at words of texts, with whether the batch has them ``again``, and words known to repeat.
_DEALT = "shard long, keys binary, checks binary, again binary, nodes binary, places binary, known_nodes binary, known_places binary"


def remove_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` for every row of ``docs``.

    A word is removed if it lies in a run of ``length`` words that also starts
    anywhere else, in the same text or another. All such runs go, the first one
    too, and runs are judged on the texts as they came. The words that stay are
    joined by single spaces.

    Every row is a text of its own, also rows with equal or null ids. A null text
    has no words. Other columns are left out.
    """
    words = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _split, "doc_id long, words binary, n_words long, content binary"
    )
    texts = words.where(F.col("n_words") >= length).groupBy("content").agg(
        F.count("*").alias("copies"), F.first("n_words").alias("n_words"), F.first("words").alias("words")
    )
    texts = stored(texts.withColumn("node", F.monotonically_increasing_id()), "texts")
    total = texts.agg(F.sum("n_words")).first()[0] or 0
    period = max(period for period in COVERS if 3 * (period - 1) <= 2 * length)
    marked = _repeated(texts.select("node", "words"), _anchors(length, period), total * len(COVERS[period]) // period)
    near = texts.select("node", "words").join(per_document(marked), "node")
    found = _repeated(near, _windows(length, period), total)
    removed = texts.select("node", "content", "copies").join(found, "node", "left").where("copies > 1 or places is not null")
    removed = stored(removed.select("content", F.when(F.col("copies") == 1, F.col("places")).alias("places"), F.lit(True).alias("cut")), "removed")
    rows = words.join(per_document(removed), "content", "left").select("doc_id", "words", "n_words", "cut", "places")
    return rows.mapInArrow(_remover(length), "doc_id long, text string, n_words long, n_removed long")


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed texts with single spaces between words, the number of words, and a digest."""
    pack = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        texts, counts, digests = [], [], []
        for text in batch.column("text").to_pylist():
            words = (text or "").encode().split()  # bytes are split at ASCII white space only
            joined = b" ".join(words)
            texts.append(pack(joined))
            counts.append(len(words))
            digests.append(hashlib.blake2b(joined, digest_size=16).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.binary()), pa.array(counts, pa.int64()), pa.array(digests, pa.binary())],
            names=["doc_id", "words", "n_words", "content"],
        )


def _repeated(texts: DataFrame, hashed: Callable, expected: int) -> DataFrame:
    """``node, places``: at which words of each text a hash stands that occurs elsewhere too.

    ``hashed`` finds the hashes of a batch's words, about ``expected`` in all.
    """
    shards = expected // SHARD + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for at, packed in slices(batch.column("words")):
                part = batch.slice(at, len(packed))
                words = find_words(pa.array([read(text) for text in packed.to_pylist()], pa.large_binary()).cast(pa.large_string()), fold=False)
                chosen, keys, checks = hashed(words, part)
                row = np.repeat(np.arange(len(packed)), words.counts)[chosen]
                nodes, places = np.asarray(part.column("node"))[row], (chosen - _firsts(words)[row]).astype(np.int32)
                order, first, times = _grouped(keys, checks)
                once, rest = order[first], np.delete(order, first)
                shard = keys[once] % np.uint64(shards)
                dealt = np.argsort(shard, kind="stable")
                numbers, starts = np.unique(shard[dealt], return_index=True)
                if not len(numbers):
                    continue
                columns = [x[dealt] for x in (keys[once], checks[once], times > 1, nodes[once], places[once])]
                cut = lambda values: [x.tobytes() for x in np.split(values, starts[1:])]
                # What a batch itself shows to repeat needs no comparison and is spread over all shards.
                known = [[x.tobytes() for x in np.array_split(values[rest], len(numbers))] for values in (nodes, places)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers.astype(np.int64)), *(pa.array(x, pa.binary()) for x in (*map(cut, columns), *known))],
                    names=["shard", "keys", "checks", "again", "nodes", "places", "known_nodes", "known_places"],
                )

    def compare(table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        nodes, places = read("nodes", np.int64), read("places", np.int32)
        order, first, times = _grouped(read("keys", np.uint64), read("checks", np.uint32))
        again = np.logical_or.reduceat(read("again", bool)[order], first)
        repeated = order[np.repeat((times > 1) | again, times)]
        return pa.table({
            "node": np.concatenate([nodes[repeated], read("known_nodes", np.int64)]),
            "at": np.concatenate([places[repeated], read("known_places", np.int32)]),
        })

    found = texts.mapInArrow(deal, _DEALT).groupBy("shard").applyInArrow(compare, "node long, at int")
    return found.groupBy("node").agg(F.collect_list("at").alias("places"))


def _grouped(keys: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that puts equal hashes together, where in it each begins, and how often it occurs."""
    order = np.lexsort((checks, keys))
    keys, checks = keys[order], checks[order]
    new = np.ones(len(order), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (checks[1:] != checks[:-1])
    first = np.flatnonzero(new)
    return order, first, np.diff(np.append(first, len(order)))


def _anchors(length: int, period: int):
    """Hashes of short runs of words at the cover's positions.

    Unlike runs with the same hash cost a comparison but no error, so no checks are needed.
    """
    size = length - period + 1
    on_cover = np.isin(np.arange(period), COVERS[period])

    def anchors(words: Words, texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        place = np.arange(len(words.hashes)) - np.repeat(_firsts(words), words.counts)
        chosen = np.flatnonzero(on_cover[place % period] & (place + size <= np.repeat(words.counts, words.counts)))
        return chosen, _runs(words.hashes, chosen, size, 31), np.zeros(len(chosen), np.uint32)

    return anchors


def _windows(length: int, period: int):
    """Hashes, of 96 bits with their checks, of all windows that hold an anchor marked in ``places``."""

    def windows(words: Words, texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        places, firsts = texts.column("places"), _firsts(words)
        low = np.repeat(firsts, np.diff(np.asarray(places.offsets)))
        marks = np.asarray(places.flatten()) + low
        holds = np.zeros(len(words.hashes), bool)
        for shift in range(period):
            holds[(marks - shift)[marks - shift >= low]] = True
        place = np.arange(len(holds)) - np.repeat(firsts, words.counts)
        chosen = np.flatnonzero(holds & (place + length <= np.repeat(words.counts, words.counts)))
        return chosen, _runs(words.hashes, chosen, length, 32), _runs(mix(words.hashes), chosen, length, 33).astype(np.uint32)

    return windows


def _remover(length: int):
    """Remove windows by the words they start at, or whole texts that have copies."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            texts, removed = [], []
            for packed, count, cut, places in zip(*(batch.column(name) for name in ("words", "n_words", "cut", "places")), strict=True):
                count, cut = count.as_py(), cut.is_valid
                removed.append(0)
                if cut and not places.is_valid:
                    removed[-1] = count
                    texts.append(b"")
                    continue
                texts.append(read(packed.as_py()))
                if cut:
                    first = np.asarray(places.values)
                    edges = np.bincount(first, minlength=count + 1) - np.bincount(first + length, minlength=count + 1)
                    stays = np.cumsum(edges[:count]) == 0
                    texts[-1] = b" ".join(compress(texts[-1].split(b" "), stays.tolist()))
                    removed[-1] = count - int(stays.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), batch.column("n_words"), pa.array(removed, pa.int64())],
                names=["doc_id", "text", "n_words", "n_removed"],
            )

    return remove


def _firsts(words: Words) -> np.ndarray:
    """The number of words before each row."""
    return np.cumsum(words.counts) - words.counts


def _runs(hashes: np.ndarray, starts: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A hash of the ``size`` words from each start."""
    total = np.zeros(len(starts), np.uint64)
    for k, weight in enumerate(constants(size, seed)):
        total += hashes[starts + k] * weight
    return mix(total)
