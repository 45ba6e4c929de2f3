"""Words, shingles and hashes of whole batches of text, without a loop per word.

White space is space, tab, line feed, vertical tab, form feed and carriage
return. Words are the runs of other characters; A-Z count as a-z unless asked otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_AS_IS = np.arange(256, dtype=np.uint8)
_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
_GOLDEN = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(count: int, seed: int) -> np.ndarray:
    """``count`` fixed odd 64-bit multipliers."""
    steps = np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed * 1_000_003)
    return mix(steps * np.uint64(_GOLDEN)) | np.uint64(1)


_BYTE = constants(256, 1)
_BASE = int(constants(1, 2)[0]) | 5
_WINDOW = 1 << 19


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base & (2**64 - 1), dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_UP = _powers(_BASE, _WINDOW)
_DOWN = _powers(pow(_BASE, -1, 2**64), _WINDOW)


def slices(texts: pa.Array, most: int = 1 << 21) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive runs of rows with about ``most`` bytes of text or one row."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    ends, at = np.cumsum(sizes), 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


@dataclass
class Words:
    """Every word of some rows: its hash and its place in their joined bytes."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    #: Number of words in each row.
    counts: np.ndarray


def find_words(texts: pa.Array, fold: bool = True) -> Words:
    """The words of each row, with a 64-bit hash; a null text has none.

    With ``fold``, words that differ in the case of A-Z alone have equal hashes.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    if low == high:
        none = np.empty(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none.astype(np.uint8), np.zeros(len(texts), np.int64))
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[low:high]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_IS_SPACE[data]
    starts_at = inside[1:-1] & ~inside[:-2]
    ends_at = inside[1:-1] & ~inside[2:]
    edges = offsets[:-1][np.diff(offsets) > 0] - low  # a row's first byte starts a word
    starts_at[edges] = inside[1:-1][edges]
    last = edges[1:] - 1
    ends_at[last] = inside[1:-1][last]
    starts, ends = np.flatnonzero(starts_at), np.flatnonzero(ends_at) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _WINDOW, side="right")))
        hashes[at:to] = _hash(data, starts[at:to], ends[at:to], _FOLD if fold else _AS_IS)
        at = to
    counts = np.diff(np.searchsorted(starts, offsets - low))
    return Words(hashes, starts, ends, data, counts)


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """Polynomial hashes from one running sum over the bytes of all words."""
    low, size = starts[0], int(ends[-1] - starts[0])
    if size > _WINDOW:  # one word longer than a window
        parts = range(0, size, _WINDOW)
        total = np.zeros(1, np.uint64)
        for at, weight in zip(parts, constants(len(parts), 3), strict=True):
            part = data[low + at : low + min(size, at + _WINDOW)]
            total += (_BYTE[fold[part]] * _UP[: len(part)]).sum(dtype=np.uint64, keepdims=True) * weight
        return mix(total + np.uint64(size))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE[fold[data[low : low + size]]] * _UP[:size], out=sums[1:])
    begin = starts - low
    return mix((sums[ends - low] - sums[begin]) * _DOWN[begin] + (ends - starts).astype(np.uint64))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each row, the sorted distinct hashes of its runs of ``words`` words.

    A row with fewer words has its whole sequence as one shingle; a row without
    words has none.
    """
    found = find_words(texts)
    hashes, counts = found.hashes, found.counts
    weights = constants(words, 7)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        runs += hashes[k : k + len(runs)] * weights[k]
    runs = mix(runs)
    out, at = [], 0
    for n in counts.tolist():
        if n >= words:
            own = np.sort(runs[at : at + n - words + 1])
            keep = np.empty(len(own), bool)
            keep[0] = True
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            out.append(own[keep])
        elif n:
            whole = (hashes[at : at + n] * weights[:n]).sum(dtype=np.uint64)
            out.append(mix(np.array([whole + np.uint64(n)], np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
        at += n
    return out
