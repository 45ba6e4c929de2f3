"""Rearrange documents for fill-in-the-middle training, over seekable compressed frames.

A text is stored as zstandard frames that can each be read alone, with the number
of units and characters before every frame. To cut a text, only the frames that
hold the cuts are read; all others move to their new place as they are. One
document's frames in a row are a valid zstandard stream of its text, so results can
be saved as they come and are read frame by frame, never whole.

A unit is a run of the letters A-Z and a-z, or one other character.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text in a frame, at least; a frame ends where a unit ends.
FRAME = 1 << 15
#: What stands before the first, last and middle part of a text.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The order of the parts in each form.
ORDER = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

_FRAMES = "frames array<struct<units: bigint, chars: bigint, data: binary>>"
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


def framed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, n, chars, marked, frames`` for every row of ``docs``.

    ``n`` counts the text's units, ``marked`` tells whether it contains one of the
    three marks. A frame has the ``units`` and ``chars`` before it. A null or empty
    text has no frames. Other columns are left out.
    """

    def frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            rows = []
            for text in pc.fill_null(batch.column("text"), "").cast(pa.large_binary()):
                data = text.as_buffer()
                units, chars = _starts(data)
                cuts = np.unique(np.searchsorted(units, np.arange(0, len(data), FRAME)))
                cuts = cuts[cuts < len(units)]
                places = units[cuts].tolist()
                view = memoryview(data)
                frames = [
                    {"units": before, "chars": int(so_far), "data": pack(view[a:b])}
                    for before, so_far, a, b in zip(cuts.tolist(), np.searchsorted(chars, places), places, [*places, len(data)][1:], strict=True)
                ]
                whole = data.to_pybytes()
                rows.append((len(units), len(chars), any(mark in whole for mark in (PREFIX, SUFFIX, MIDDLE)), frames))
            n, chars, marked, frames = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(chars, pa.int64()), pa.array(marked, pa.bool_()), pa.array(frames, _ARROW)],
                names=["doc_id", "n", "chars", "marked", "frames"],
            )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(frame, f"doc_id long, n long, chars long, marked boolean, {_FRAMES}")


def fill_in_middle(framed: DataFrame, seed: str = "1", plain: int = 10, spm: int = 20) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for framed texts.

    Two cuts between units, drawn from ``seed`` and ``doc_id``, make a first,
    middle and last part. The middle moves to the end, where a model learns to fill
    it in, and marks tell the parts. ``spm`` percent of these documents start with
    the last part. ``plain`` percent of all documents stay as they are, as do empty
    texts and those that contain a mark. Rows with equal ids are cut by the same
    draws; a null id draws as an empty one.

    ``output`` is a list of zstandard frames. A plain text has no ``prefix_chars``
    and ``middle_chars``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        marks = {mark: pack(mark) for mark in (PREFIX, SUFFIX, MIDDLE)}
        for batch in batches:
            forms, firsts, middles, outputs = [], [], [], []
            for row in batch.select(["doc_id", "n", "chars", "marked", "frames"]).to_pylist():
                key = "" if row["doc_id"] is None else row["doc_id"]
                digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
                draws = [int(digest[at : at + 8], 16) for at in (0, 8, 16, 24)]
                if not row["n"] or row["marked"] or draws[2] % 100 >= 100 - plain:
                    forms.append("plain"), firsts.append(None), middles.append(None)
                    outputs.append([frame["data"] for frame in row["frames"]])
                    continue
                text = _Frames(row["frames"], row["chars"])
                a, b = (text.place(unit) for unit in sorted(draw % (row["n"] + 1) for draw in draws[:2]))
                end = (len(row["frames"]), 0, row["chars"])
                parts = {PREFIX: text.between((0, 0, 0), a, pack), MIDDLE: text.between(a, b, pack), SUFFIX: text.between(b, end, pack)}
                forms.append("spm" if draws[3] % 100 < spm else "psm")
                firsts.append(a[2]), middles.append(b[2] - a[2])
                outputs.append([data for mark in ORDER[forms[-1]] for data in (marks[mark], *parts[mark])])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("n"), pa.array(forms, pa.string()), pa.array(firsts, pa.int64()),
                    pa.array(middles, pa.int64()), pa.array(outputs, pa.list_(pa.binary())),
                ],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    return framed.mapInArrow(cut, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>")


def with_text(rows: DataFrame, frames: str = "output") -> DataFrame:
    """Replace a column of frames by the ``text`` they hold."""

    def read(data: list[bytes]) -> str:
        return b"".join(_read(data)).decode()

    return _replaced(rows, frames, {"text": (pa.string(), lambda form, data: read(data))})


def with_digests(rows: DataFrame) -> DataFrame:
    """Replace ``output`` by ``output_sha256`` and ``restored_sha256``, in lowercase hex.

    The second is that of the original text, put together again from the output
    and its form alone.
    """
    return _replaced(rows, "output", {
        "output_sha256": (pa.string(), lambda form, data: _digest(_read(data))),
        "restored_sha256": (pa.string(), lambda form, data: _digest(restored(form, data))),
    })


def restored(form: str, output: list[bytes]) -> Iterator[bytes]:
    """The original text of an output, a frame at a time."""
    if form == "plain":
        return _read(output)
    parts: dict[bytes, list[bytes]] = {}
    for frame in output:
        # No text with a mark is cut, so what reads as a mark is one.
        content = _content(frame) if len(frame) < 64 else b""
        if content in ORDER[form]:
            parts[content] = part = []
        else:
            part.append(frame)
    return _read([frame for mark in (PREFIX, MIDDLE, SUFFIX) for frame in parts[mark]])


class _Frames:
    """One text's frames, of which only those asked for are read."""

    def __init__(self, frames: list[dict], chars: int):
        self.frames, self.chars = frames, chars
        self.read: dict[int, bytes] = {}

    def content(self, at: int) -> bytes:
        if at not in self.read:
            self.read[at] = _content(self.frames[at]["data"])
        return self.read[at]

    def place(self, unit: int) -> tuple[int, int, int]:
        """Where a unit starts: the frame, the byte in it, and the characters before."""
        at = bisect_right(self.frames, unit, key=lambda frame: frame["units"]) - 1
        units, chars = _starts(self.content(at))
        within = unit - self.frames[at]["units"]
        if within >= len(units):  # the end of the text
            return len(self.frames), 0, self.chars
        byte = int(units[within])
        return at, byte, self.frames[at]["chars"] + int(np.searchsorted(chars, byte))

    def between(self, a: tuple[int, int, int], b: tuple[int, int, int], pack) -> list[bytes]:
        """Frames of the text from one place to another."""
        (first, low, _), (last, high, _) = a, b
        if first == last:
            return [pack(self.content(first)[low:high])] if low < high else []
        out = [pack(self.content(first)[low:])] if low else [self.frames[first]["data"]]
        out += [frame["data"] for frame in self.frames[first + 1 : last]]
        return [*out, pack(self.content(last)[:high])] if high else out


def _starts(data) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions at which units and characters start."""
    codes = np.frombuffer(data, np.uint8)
    first = (codes & 0xC0) != 0x80
    letter = _LETTER[codes]
    inside = letter.copy()
    inside[1:] &= letter[:-1]
    inside[:1] = False
    return np.flatnonzero(first & ~inside), np.flatnonzero(first)


def _content(frame: bytes) -> bytes:
    return zstandard.decompress(frame)


def _read(frames: list[bytes]) -> Iterator[bytes]:
    return map(_content, frames)


def _digest(parts: Iterator[bytes]) -> str:
    found = hashlib.sha256()
    for part in parts:
        found.update(part)
    return found.hexdigest()


def _replaced(rows: DataFrame, frames: str, new: dict) -> DataFrame:
    """Replace a column of frames by columns computed from a row's form and frames."""
    kept = [name for name in rows.columns if name != frames and name not in new]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = batch.column("form").to_pylist() if "form" in kept else [None] * batch.num_rows
            data = batch.column(frames).to_pylist()
            found = [pa.array([make(*pair) for pair in zip(forms, data, strict=True)], kind) for kind, make in new.values()]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), *found], names=[*kept, *new])

    schema = StructType([rows.schema[name] for name in kept])
    for name in new:
        schema = schema.add(name, "string")
    return rows.mapInArrow(compute, schema)


_ARROW = pa.list_(pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))
