"""Learn the language of labelled documents and predict it for others.

Features are hashed character n-grams weighted by TF-IDF. The classifier is a
multinomial logistic regression trained by follow-the-regularised-leader steps;
its L1 penalty keeps most weights at zero and its L2 penalty keeps the others
small. A temperature fitted on documents left out of training turns its outputs
into calibrated probabilities.

Document frequencies count all labelled documents. Training uses a sample of
their distinct texts whose largest size per language is a parameter, and runs on
the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgov.llm.storage import stored

#: Hash buckets for n-grams, and their longest length.
BUCKETS, LONGEST = 1 << 16, 3
#: Most texts per language that the classifier is trained on.
SAMPLE = 1500
UNKNOWN = "und"

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@dataclass
class LanguageModel:
    """Languages, the weight of each n-gram bucket for each, and the temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """One row per text; texts must not be empty."""
        grams, starts, sizes = ngrams(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for row in grams:
            total += np.add.reduceat(self.weights[row], starts, axis=0)
        return _softmax((total / (LONGEST * sizes[:, None]) + self.bias) / self.temperature)


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the n-grams at each character, by length, and each text's place."""
    texts = [text.lower() for text in texts]
    sizes = np.array([len(text) for text in texts], np.int64) + 1
    joined = "\n".join(texts) + "\n" * LONGEST
    letters = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    count = int(sizes.sum())
    value, rows = np.zeros(count, np.uint32), np.empty((LONGEST, count), np.uint16)
    for k in range(LONGEST):
        value = value + letters[k : k + count] * _FACTORS[k] + np.uint32(k)
        rows[k] = ((value ^ (value >> np.uint32(15))) * _FACTORS[0]) >> np.uint32(16)
    return rows, np.cumsum(sizes) - sizes, sizes


def batches_of_text(texts: list[str], most: int = 1 << 19) -> Iterator[list[str]]:
    """Consecutive runs of about ``most`` characters or one text."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > most:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def train(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """A model of the ``text`` and ``lang`` of ``docs``; None if there are no labels.

    Rows with a null or empty text or a null label teach nothing. ``sample`` is
    the largest number of distinct texts per language to train on.
    """
    docs = docs.where("lang is not null and length(text) > 0").select("lang", "text")
    counts = {row.lang: row.docs for row in docs.groupBy("lang").agg(F.count("*").alias("docs")).collect()}
    if not counts:
        return None
    rows = docs.select("text").mapInArrow(_document_counts, "bucket int, docs long").groupBy("bucket").agg(F.sum("docs"))
    found = np.array(rows.collect(), np.int64).reshape(-1, 2)  # at most one row per bucket
    held = np.zeros(BUCKETS)
    held[found[:, 0]] = found[:, 1]
    idf = np.log((1 + sum(counts.values())) / (1 + held)) + 1
    chosen = _drawn(docs, sample).orderBy(F.xxhash64("text", F.lit(9)), "lang").toPandas()
    return _fit(chosen["text"].tolist(), chosen["lang"].tolist(), sorted(counts), idf)


def _drawn(docs: DataFrame, sample: int) -> DataFrame:
    """``lang, text`` of the ``sample`` distinct texts per language with the smallest hashes."""
    docs = docs.withColumn("mark", F.xxhash64("text", F.lit(5)))
    marks = stored(docs.select("lang", "mark").distinct(), "marks")
    sizes = {row.lang: row.texts for row in marks.groupBy("lang").agg(F.count("*").alias("texts")).collect()}
    # About twice the sample comes here, and the exact bound is found among it.
    rate = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, (2 * sample + 100) / n))))
    held = defaultdict(list)
    for lang, mark in marks.where(F.col("mark") / float(1 << 64) + 0.5 <= rate[F.col("lang")]).collect():
        held[lang].append(mark)
    last = F.create_map(*(F.lit(x) for lang, found in held.items() for x in (lang, sorted(found)[:sample][-1])))
    return docs.where(F.col("mark") <= last[F.col("lang")]).groupBy("lang", "mark").agg(F.min("text").alias("text")).drop("mark")


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """All columns of ``docs`` and ``lang_pred, score``.

    ``score`` is the probability of the predicted language. Texts that are null
    or have no letter, and all texts without a model, get ``und`` and score 0.
    Columns of ``docs`` with those names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    names = docs.columns

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            known = [k for k, text in enumerate(texts) if model and text and any(map(str.isalpha, text))]
            labels, scores, at = [UNKNOWN] * len(texts), np.zeros(len(texts)), 0
            for run in batches_of_text([texts[k] for k in known]):
                chances = model.probabilities(run)
                for row in chances:
                    labels[known[at]], scores[known[at]] = model.languages[int(row.argmax())], row.max()
                    at += 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(labels, pa.string()), pa.array(scores)], names=[*names, "lang_pred", "score"])

    return docs.mapInArrow(label, docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's documents each bucket occurs."""
    held, seen = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, bool)
    for batch in batches:
        for run in batches_of_text(batch.column("text").to_pylist()):
            grams, starts, sizes = ngrams(run)
            for low, size in zip(starts.tolist(), sizes.tolist(), strict=True):
                seen[grams[:, low : low + size]] = True
                found = np.flatnonzero(seen)
                held[found] += 1
                seen[found] = False
    found = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(held[found])], names=["bucket", "docs"])


def _fit(
    texts: list[str], labels: list[str], languages: list[str], idf: np.ndarray,
    rounds: int = 4, step: float = 0.5, sparse: float = 0.02, small: float = 0.01,
) -> LanguageModel:
    """Train on four fifths of the texts and fit the temperature on the rest."""
    wanted = np.array([languages.index(lang) for lang in labels], np.int64)
    total, squares = np.zeros((BUCKETS + 1, len(languages))), np.zeros((BUCKETS + 1, len(languages)))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - sparse, 0)
        return -shrunk / ((1 + np.sqrt(n)) / step + small)

    examples = []
    for run in batches_of_text(texts):
        grams, starts, sizes = ngrams(run)
        for low, size in zip(starts.tolist(), sizes.tolist(), strict=True):
            bucket, count = np.unique(grams[:, low : low + size], return_counts=True)
            # The last entry is the constant term.
            value = np.append(100 * count / (LONGEST * size) * idf[bucket], 1.0).astype(np.float32)
            examples.append((np.append(bucket.astype(np.int32), BUCKETS), value))
    for _ in range(rounds):
        for k, (bucket, value) in enumerate(examples):
            if k % 5 == 0:
                continue
            z, n = total[bucket], squares[bucket]
            w = weights(z, n)
            error = _softmax(value @ w)
            error[wanted[k]] -= 1
            gradient = value[:, None] * error
            grown = n + gradient**2
            total[bucket] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / step * w
            squares[bucket] = grown
    w = weights(total, squares)
    model = LanguageModel(languages, (100 * idf[:, None] * w[:-1]).astype(np.float32), w[-1])
    rest = range(0, len(texts), 5)
    if len(rest) and len(languages) > 1:
        chances = np.concatenate([model.probabilities(run) for run in batches_of_text([texts[k] for k in rest])])
        logits = np.log(np.maximum(chances, 1e-300))
        loss = lambda t: -np.log(np.maximum(_softmax(logits / t)[np.arange(len(rest)), wanted[list(rest)]], 1e-300)).mean()
        model.temperature = float(min(np.geomspace(0.25, 16, 61), key=loss))
    return model


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)
