"""Candidates for near-duplicates where other documents come between them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from revgov.llm import near_dedup
from revgov.llm.near_dedup import BAND, LEVELS, MISS, _clusters, _divider, _signer, near_duplicates, size_groups


def test_unlike_documents_do_not_part_like_ones(spark):
    bands, random = 6, np.random.default_rng(1)
    values = lambda: random.integers(1, 1 << 62, (2, bands, BAND)).astype(np.uint64)
    first = values()
    second = first.copy()
    second[0, 0, 0] += np.uint64(1)
    rows = [(1000, first), (1001, second)]
    # In every table the smallest id is a document with nothing else in common.
    for i in range(bands):
        for j in range(bands):
            other = values()
            other[0, i], other[1, j] = first[0, i], first[1, j]
            rows.append((i * bands + j, other))
    # Of the further minhashes, the two share one at each level, and the others none.
    again = random.integers(1, 1 << 62, (len(rows), LEVELS - 1, bands)).astype(np.uint64)
    again[1, :, 2] = again[0, :, 2]
    distinct = spark.createDataFrame(
        [(node, 100, bytearray(x.tobytes() + y.tobytes())) for (node, x), y in zip(rows, again, strict=True)], "node long, size long, minhashes binary"
    )
    cluster = {row.node: row.cluster for row in _clusters(distinct, bands, 85).collect()}
    assert cluster[1000] == cluster[1001]


def test_pairs_at_the_threshold_share_buckets_at_every_level():
    pairs, bands = 4000, 7
    texts = []
    for k in range(pairs):  # 170 of 200 words are in both texts
        shared = " ".join(f"s{k}x{i}" for i in range(170))
        texts += [" ".join([shared, *(f"{own}{k}x{i}" for i in range(15))]) for own in "ab"]
    rows = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    width = 2 * bands * BAND
    signed = pa.Table.from_batches(_signer(1, width + (LEVELS - 1) * bands)([rows]))["minhashes"].to_pylist()
    values = np.stack([np.frombuffer(x, np.uint64) for x in signed])
    bands_equal = (values[::2] == values[1::2])[:, :width].reshape(pairs, 2, bands, BAND).all(axis=3)
    meet = bands_equal[:, 0, :, None] & bands_equal[:, 1, None, :]
    lost = [(~meet.any(axis=(1, 2))).sum()]
    number = np.tile(np.arange(bands * bands, dtype=np.int16), len(texts))
    for level in range(LEVELS - 1):
        more = np.repeat(values[:, width + level * bands :][:, :bands], bands * bands, axis=0)
        batch = pa.RecordBatch.from_arrays(
            [pa.array(np.zeros(len(number), np.int64)), pa.array(number), pa.array(np.zeros(len(number), np.int64)), pa.array([x.tobytes() for x in more])],
            names=["key", "number", "node", "more"],
        )
        keys = np.asarray(next(_divider(level, bands)([batch])).column("key")).reshape(pairs, 2, bands, bands)
        meet &= keys[:, 0] == keys[:, 1]
        lost.append((~meet.any(axis=(1, 2))).sum())
    # Those few more are lost only if what comes between two texts does so in every table.
    assert lost[0] <= 3 * MISS * pairs and lost[-1] <= 0.01 * pairs


def test_like_sizes_share_a_group():
    sizes = np.arange(1, 3000)
    for percent in (50, 80, 85, 99):
        row, group = size_groups(sizes, percent)
        groups = [set() for _ in sizes]
        for r, g in zip(row.tolist(), group.tolist(), strict=True):
            groups[r].add(g)
        assert min(group) >= 0 and len(row) < 2 * len(sizes)
        for small in (1, 2, 17, 100, 850, 999, 1500):
            for large in range(small, min(3000, 100 * small // percent + 1)):
                assert groups[small - 1] & groups[large - 1], (percent, small, large)


def test_short_copies_are_found_beside_long_texts_that_quote_them(spark):
    """A made-up notice, copied with small changes, is also quoted in long texts with smaller ids."""
    draw = np.random.default_rng(3)
    words = lambda n: " ".join(f"w{k}" for k in draw.integers(0, 10**6, n))
    notice = words(200)
    texts = [words(700) + " " + notice + " " + words(700) for _ in range(40)] + [notice + f" signed {k} {k}" for k in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert got == {k: min(k, 40) for k in range(80)}


def test_like_pages_without_links_make_few_rows(spark):
    """Made-up pages of one site share half their shingles; no two of them are linked."""
    draw = np.random.default_rng(4)
    words = lambda n: " ".join(f"w{k}" for k in draw.integers(0, 10**6, n))
    frame = words(200)
    docs = spark.createDataFrame([(k, frame + " " + words(100)) for k in range(600)], "doc_id long, text string")
    assert near_duplicates(docs).where("kept").count() == 600


def test_a_document_is_joined_once_however_many_buckets_it_shares(spark, monkeypatch):
    """Made-up copies of one notice, each with a few words of its own, meet in most tables."""
    met, real = [], near_dedup.stored

    def noted(df, name):
        result = real(df, name)
        if name == "met":
            met.append(result)
        return result

    monkeypatch.setattr(near_dedup, "stored", noted)
    notice = " ".join(f"w{k}" for k in range(300))
    docs = spark.createDataFrame([(k, f"{notice} signed {k}") for k in range(30)], "doc_id long, text string")
    assert near_duplicates(docs).where("kept").count() == 1
    assert met[0].count() == met[0].select("node").distinct().count() == 29
