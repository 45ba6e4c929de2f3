"""Find credentials in text, also those whose parts mean little on their own.

Assignments such as ``password = ...``, access ids and long hex strings are
reported wherever they stand. Account names, random-looking strings and service
addresses are too common for that. They are joined by distance, and reported only
where complementary parts stand within one scope: an account or access id and a
secret, and an address near both.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "account", "key", "endpoint")
#: Characters that may lie between parts of one credential.
SCOPE = 300

_ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
_NAMES = (b"passw", b"secret", b"token", b"api")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(rb"[0-9a-f]{24,}")
_KEY = re.compile(rb"[A-Za-z0-9+/]{32,}")
_ACCOUNT = re.compile(rb"""(?:client|account|user|login)(?:[_-]?(?:id|name))?["']?\x20*[:=]\x20*["']?[a-z0-9._@-]{3,}""")
_ENDPOINT = re.compile(rb"(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp|s3)://[^\s\"'<>]+")


def _runs(characters: bytes, length: int) -> tuple[bytes, bytes]:
    """A table that marks ``characters``, and the marks of a run of them."""
    return bytes(int(k in characters) for k in range(256)), b"\x01" * length


_HEX_RUN = _runs(b"0123456789abcdef", 24)
_KEY_RUN = _runs(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 32)


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of all credentials in order; positions count characters."""
    raw = text.encode()
    lower = raw.lower()
    found: list[tuple[int, int, str]] = []
    if any(name in lower for name in _NAMES):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(lower) if len(m[1]) >= 6]
    if b"AKIA" in raw:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(raw)]
    if _HEX_RUN[1] in raw.translate(_HEX_RUN[0]):
        found += [(*m.span(), "hex") for m in _HEX.finditer(raw)]
    keys = []
    if _KEY_RUN[1] in raw.translate(_KEY_RUN[0]):
        keys = [(*m.span(), "key") for m in _KEY.finditer(raw) if re.search(rb"[A-Z]", m[0]) and re.search(rb"[a-z]", m[0]) and re.search(rb"[0-9]", m[0])]
    if found or keys:
        placed = _places(raw)
        found, keys = placed(found), placed(keys)
        found += _linked(lower, found, keys, placed)
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _places(raw: bytes) -> Callable[[list], list]:
    """A function that turns spans of bytes into spans of characters."""
    if raw.isascii():
        return lambda spans: spans
    begins = (np.frombuffer(raw, np.uint8) & 0xC0) != 0x80
    before = np.concatenate([[0], np.cumsum(begins)])
    return lambda spans: [(int(before[a]), int(before[b]), kind) for a, b, kind in spans]


def _linked(lower: bytes, strong: list, keys: list, placed: Callable[[list], list]) -> list[tuple[int, int, str]]:
    """Weak parts with their complements in scope; ``strong`` and ``keys`` count characters."""
    keys = [k for k in keys if not _near([k], strong, 0)[0]]
    ids = [s for s in strong if s[2] == "access"]
    secrets = [s for s in strong if s[2] != "access"] + keys
    accounts = placed([(*m.span(), "account") for m in _ACCOUNT.finditer(lower)]) if secrets else []
    keys = [k for k, near in zip(keys, _near(keys, ids + accounts), strict=True) if near]
    accounts = [a for a, near in zip(accounts, _near(accounts, secrets), strict=True) if near]
    endpoints = placed([(*m.span(), "endpoint") for m in _ENDPOINT.finditer(lower)]) if ids or accounts else []
    both = zip(endpoints, _near(endpoints, ids + accounts), _near(endpoints, secrets), strict=True)
    return keys + accounts + [e for e, owned, opened in both if owned and opened]


def _near(spans: list, others: list, scope: int = SCOPE) -> list[bool]:
    """Whether any of ``others`` lies within ``scope`` of each span: an interval join."""
    if not spans or not others:
        return [False] * len(spans)
    others = sorted(others)
    starts = np.array([s[0] for s in others])
    ends = np.maximum.accumulate([s[1] for s in others])
    upto = np.searchsorted(starts, [s[1] + scope for s in spans], side="right")  # those that start early enough
    return [bool(k and ends[k - 1] >= s[0] - scope) for k, s in zip(upto.tolist(), spans, strict=True)]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row; ``spans`` lists ``kind, start, end`` in order.

    Positions count characters and ``end`` is exclusive. A null text counts as
    empty. Repeated rows give repeated results, and other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for a, b, k in find_secrets(text or "")] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], names=["doc_id", "spans"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind:string,start:bigint,end:bigint>>"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)
