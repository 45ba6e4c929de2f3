"""Derive metadata and plain-text records from web responses, as WARC files do.

Each response gives two records that name it in ``WARC-Refers-To``: a
``conversion`` with its visible text, and ``metadata`` with the source's own
headers, its payload digest, title, language and links.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Of responses that come without a date.
UNDATED = "1970-01-01T00:00:00Z"

# What isn't shown starts with one of these, up to its end below.
_HIDDEN = re.compile(r"<!--|<(?:script|style|noscript|template|head)\b|<!doctype", re.I)
_ENDS = {"<!--": re.compile("-->"), "<!doctype": re.compile(">")}
_ENDS |= {f"<{name}": re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "head")}
_BLOCK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|header|footer|nav|main|pre|blockquote|body|hr|dd|dt)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z][^>]*>")
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")  # not allowed in an address, and line ends would end its header
_SPACE = re.compile(r"[^\S\n ][^\S\n]*| [^\S\n]+")  # all runs but a single space
_LINES = re.compile(r" ?\n[ \n]*")
_TITLE, _TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile("</title", re.I)
_HTML, _LANGUAGE = re.compile(r"<html\b([^>]*)", re.I), re.compile(r"\blang\s*=\s*[\"']?([\w-]+)", re.I)
_ANCHOR, _LINK = re.compile(r"<a\b", re.I), re.compile(r"\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

_COLUMNS = ("url", "html", "record_id", "date", "http_headers")
_SCHEMA = "record_type string, record_id string, refers_to string, target_uri string, date string, block_digest string, content_type string, content string"


def visible_text(page: str) -> str:
    """A page's text, one line per block, without markup, scripts or comments.

    What is opened and never closed counts as text. Each end is looked for once, so
    the time grows with the page alone.
    """
    text = _without_hidden(page).replace("\r", "\n").replace("\n", " ")
    last = text.rfind(">") + 1  # no tag ends later
    text = _TAG.sub("", _BLOCK.sub("\n", text[:last])) + text[last:]
    return _LINES.sub("\n", _SPACE.sub(" ", html.unescape(text).replace("\r", "\n"))).strip()


def _without_hidden(page: str) -> str:
    parts, at, start, endless = [], 0, 0, set()
    while found := _HIDDEN.search(page, start):
        kind, start = found[0].lower(), found.end()
        if kind in endless:
            continue
        end = _ENDS[kind].search(page, start)
        if end:
            parts += [page[at : found.start()], " "]
            at = start = end.end()
        else:
            endless.add(kind)
    return "".join([*parts, page[at:]])


def digest(data: str) -> str:
    """A digest as WARC headers give it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data.encode()).digest()).decode()


def derive_records(responses: DataFrame, key: str = "page_id") -> DataFrame:
    """Two records for every row of ``responses``, with its ``key``.

    ``url`` and ``html`` are a response's address and body; a null counts as
    empty. ``record_id``, ``date`` and ``http_headers`` are used where there are
    such columns and they aren't null; a timestamp is given in UTC. White space and
    control characters in an address are escaped. Without a ``record_id`` one is made from
    key, address and body, so that reruns agree and repeated rows repeat their
    records. Other columns are ignored.
    """
    have = set(responses.columns)
    kinds = dict(responses.dtypes)

    def column(name: str) -> Column:
        if name not in have:
            return F.lit(None).cast("string").alias(name)
        if name == "date" and kinds[name] in ("timestamp", "date"):
            return F.date_format(F.to_utc_timestamp(name, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias(name)
        return F.col(name).cast("string").alias(name)

    rows = responses.select(key, *map(column, _COLUMNS))

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [r for k, row in enumerate(batch.select(_COLUMNS).to_pylist()) for r in _derived(str(batch.column(key)[k]), **row)]
            keys = batch.column(key).take(pa.array([k for k in range(batch.num_rows) for _ in (0, 1)], pa.int64()))
            columns = [pa.array([r[name] for r in found], pa.string()) for name in names]
            yield pa.RecordBatch.from_arrays([keys, *columns], names=[key, *names])

    names = [part.split()[0] for part in _SCHEMA.split(", ")]
    return rows.mapInArrow(derive, f"`{key}` {responses.schema[key].dataType.simpleString()}, {_SCHEMA}")


def _derived(key: str, url: str | None, html: str | None, record_id: str | None, date: str | None, http_headers: str | None) -> list[dict]:
    url, body = url or "", html or ""
    payload = digest(body)
    source = record_id or _record_id(f"{key} {payload} {url}")
    title, language = _title(body), _language(body)
    fields = [("source-payload-digest", payload), ("source-length", str(len(body.encode())))]
    fields += [("source-header", line.strip()) for line in (http_headers or "").splitlines() if line.strip()]
    if title is not None:
        fields.append(("title", " ".join(visible_text(title).split())))
    if language:
        fields.append(("language", language))
    fields += [("outlink", link) for link in _links(url, body)]
    metadata = "".join(f"{name}: {value}\r\n" for name, value in fields)
    address = _UNSAFE.sub(lambda found: "".join(f"%{byte:02X}" for byte in found[0].encode()), url)
    common = {"refers_to": source, "target_uri": address, "date": date or UNDATED}
    return [
        common | {
            "record_type": kind, "record_id": _record_id(f"{kind} {source}"),
            "block_digest": digest(content), "content_type": content_type, "content": content,
        }
        for kind, content_type, content in (
            ("metadata", "application/warc-fields", metadata), ("conversion", "text/plain; charset=UTF-8", visible_text(body))
        )
    ]


def _title(body: str) -> str | None:
    start = _TITLE.search(body, 0, body.rfind(">") + 1)
    end = start and _TITLE_END.search(body, start.end())
    return body[start.end() : end.start()] if end else None


def _language(body: str) -> str | None:
    for tag in _HTML.finditer(body):
        if found := _LANGUAGE.findall(tag[1]):
            return found[-1]
    return None


def _record_id(name: str) -> str:
    """The same id for the same name."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _links(url: str, body: str) -> list[str]:
    """Distinct link targets in order, as full addresses where that is possible."""
    found = {}
    for match in _targets(body):
        link = " ".join(html.unescape(next(filter(None, match.groups()), "")).split())
        try:
            link = urljoin(url, link)
        except ValueError:
            pass  # not an address; kept as it stands
        found[link] = None
    return list(found)


def _targets(body: str) -> Iterator[re.Match]:
    """The first target in each link's tag. The next tag end and target are remembered, not looked for again."""
    at, end, target = 0, -1, _LINK.search(body)
    while target and (tag := _ANCHOR.search(body, at)):
        at = tag.end()
        if end < at:
            end = body.find(">", at)
            end = len(body) if end < 0 else end
        if target.start() < at:
            target = _LINK.search(body, at)
        if target and target.start() < end:
            yield target
            at = target.end()


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records to gzipped WARC 1.1 files below ``path``."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("record_type")), line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Refers-To", F.col("refers_to")), line("WARC-Target-URI", F.col("target_uri")), line("WARC-Date", F.col("date")),
        line("WARC-Block-Digest", F.col("block_digest")), line("Content-Type", F.col("content_type")),
        line("Content-Length", F.octet_length("content").cast("string")), F.lit("\r\n"),
    )
    # Two line ends follow every record.
    records.select(F.concat(head, "content")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
