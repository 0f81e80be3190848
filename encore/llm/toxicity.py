"""Toxicity as a chain of linear classifiers over whole texts.

Categories are predicted one after the other. Each model sees which word beginnings a text has
and the probabilities of all earlier categories. While fitting, those probabilities come from
models that did not learn from the text in question (out-of-fold predictions), so later models
do not rely on earlier ones more than new texts will bear out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.words import distinct_sorted, find_words, map_texts, mix, text_slices
from encore.tables import read_table

BUCKET_BITS = 18
BEGINNINGS = (5, 8)
FOLDS = 3
SMOOTHING = 10
LEAST_LOG_ODDS = 1.0
# The chain is fitted on at most so many labelled texts, drawn by a hash of their ids, of at most
# so many bytes each.
TRAINING_TEXTS = 8000
TRAINING_BYTES = 20_000
THRESHOLD = 0.5
_LETTER = np.zeros(256, np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def _letters(data: np.ndarray) -> np.ndarray:
    """Bytes of letters with A-Z as a-z; 0 for all else, signs such as «, ¡ and “ included."""
    letters = _LETTER[data]
    latin = np.flatnonzero(data[:-1] == 0xC2)  # U+0080 to U+00BF
    general = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] & 0xFE == 0x80))  # U+2000 to U+207F
    for signs, width in ((latin, 2), (general, 3)):
        for k in range(width):
            letters[signs + k] = 0
    return letters


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Distinct buckets of each text's word beginnings; null texts are empty and have none.

    A word begins at its first letter, so quotes, brackets and asterisks around it do not count.
    """
    for lo, hi in text_slices(texts):
        found = find_words(texts.slice(lo, hi - lo))
        letters = np.append(_letters(found.data), np.zeros(max(BEGINNINGS) + 1, np.uint8))
        places = np.append(np.flatnonzero(letters), len(found.data))
        starts = places[np.searchsorted(places, found.starts)]
        starts = np.where(starts < found.ends, starts, found.starts)
        code = np.zeros(len(found.starts), np.uint64)
        inside = np.ones(len(found.starts), bool)
        buckets = []
        for k in range(max(BEGINNINGS)):
            letter = letters[starts + k]
            inside &= letter > 0
            code = code * np.uint64(256) + np.where(inside, letter, 0).astype(np.uint64)
            if k + 1 in BEGINNINGS:
                buckets.append((mix(code + np.uint64(k)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
        for a, b in zip(found.first[:-1], found.first[1:]):
            yield distinct_sorted(np.concatenate([x[a:b] for x in buckets]))


@dataclass
class Linear:
    """Logistic regression on present buckets and a few dense inputs."""

    weights: np.ndarray
    dense: np.ndarray
    bias: float

    def predict(self, sparse: Sequence[np.ndarray], dense: np.ndarray) -> np.ndarray:
        sums = np.array([self.weights[f].sum() for f in sparse], dtype=float)
        return 1 / (1 + np.exp(-np.clip(sums + dense @ self.dense + self.bias, -30, 30)))


def fit_linear(sparse: Sequence[np.ndarray], dense: np.ndarray, labels: np.ndarray, steps: int = 80,
               rate: float = 0.3, decay: float = 1e-4) -> Linear:
    """Logistic regression by Adagrad on the whole sample.

    A bucket enters with the log of how much likelier it is in positive texts, smoothed towards
    none for rare ones; buckets that tell the classes apart too little stay out.
    """
    n, positive = len(sparse), labels.sum()
    weights = np.zeros(1 << BUCKET_BITS)
    if not 0 < positive < n:
        return Linear(weights, np.zeros(dense.shape[1]), 8.0 if n and positive else -8.0)
    where, row = np.concatenate(sparse), np.repeat(np.arange(n), [len(f) for f in sparse])
    share = positive / n
    with_label, all_texts = np.bincount(where, labels[row], len(weights)), np.bincount(where, minlength=len(weights))
    odds = np.log((with_label + SMOOTHING * share) / share) - np.log(
        (all_texts - with_label + SMOOTHING * (1 - share)) / (1 - share))
    names = np.flatnonzero(np.abs(odds) >= LEAST_LOG_ODDS)
    place = np.full(len(weights), -1)
    place[names] = np.arange(len(names))
    used = place[where] >= 0
    where, row = place[where[used]], row[used]
    x, size = odds[names][where], len(names)
    w, squares = np.zeros(size + dense.shape[1] + 1), np.full(size + dense.shape[1] + 1, 1e-8)
    for _ in range(steps):
        z = np.bincount(row, w[where] * x, n) + dense @ w[size:-1] + w[-1]
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels
        slope = np.concatenate([np.bincount(where, error[row] * x, size), dense.T @ error, [error.sum()]]) / n + decay * w
        squares += slope**2
        w -= rate * slope / np.sqrt(squares)
    weights[names] = w[:size] * odds[names]
    return Linear(weights, w[size:-1], w[-1])


@dataclass
class Chain:
    categories: tuple[str, ...]
    models: list[Linear]

    def predict(self, sparse: Sequence[np.ndarray]) -> np.ndarray:
        """Probabilities per text (rows) and category (columns)."""
        out = np.zeros((len(sparse), 0))
        for model in self.models:
            out = np.column_stack([out, model.predict(sparse, out)])
        return out


def fit_chain(texts: pa.Array, labels: dict[str, np.ndarray], folds: int = FOLDS, seed: int = 3) -> Chain:
    """One model per category, in the order of `labels`."""
    sparse = list(features(texts))
    fold = np.random.default_rng(seed).integers(0, folds, len(sparse))
    earlier, models = np.zeros((len(sparse), 0)), []
    pick = lambda rows: [sparse[i] for i in np.flatnonzero(rows)]
    for y in labels.values():
        unseen = np.zeros(len(sparse))
        for k in range(folds):
            model = fit_linear(pick(fold != k), earlier[fold != k], y[fold != k])
            unseen[fold == k] = model.predict(pick(fold == k), earlier[fold == k])
        models.append(fit_linear(sparse, earlier, y))
        earlier = np.column_stack([earlier, unseen])
    return Chain(tuple(labels), models)


def fit_on_labels(docs: DataFrame, labels: DataFrame, categories: dict[str, Column], max_texts: int = TRAINING_TEXTS,
                  max_bytes: int = TRAINING_BYTES) -> Chain:
    """A chain fitted on a bounded sample of the documents in `labels` (doc_id and label columns).

    `categories` names each category's condition on the columns of both tables; null is false.
    """
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    rows = (docs.join(chosen, "doc_id").filter(F.octet_length("text") <= max_bytes).orderBy("doc_id", "text")
            .select("text", *[F.coalesce(c, F.lit(False)).alias(name) for name, c in categories.items()]).toArrow())
    return fit_chain(rows.column("text").combine_chunks(), {
        name: rows.column(name).to_numpy().astype(float) for name in categories})


def score_toxicity(docs: DataFrame, chain: Chain, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, toxic (1 if the last category reaches `threshold`), probabilities.

    Null and empty texts have no words to judge and are not toxic.
    """
    names = [f"p_{c}" for c in chain.categories]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sparse = list(features(batch.column("text")))
            p = chain.predict(sparse)
            p[[not len(f) for f in sparse]] = 0
            toxic = (p[:, -1] >= threshold).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(toxic), *map(pa.array, p.T.copy())],
                                             names=["doc_id", "toxic", *names])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_texts(rows, run, "doc_id long, toxic int, " + ", ".join(f"{n} double" for n in names))


def score_toxicity_job(spark: SparkSession, tables: str) -> DataFrame:
    """Abuse in each language first, then toxicity as such."""
    docs = read_table(spark, tables, "documents")
    toxic = F.col("toxic") == 1
    categories = {f"toxic_{lang}": toxic & (F.col("lang") == lang) for lang in ("en", "de", "es", "fr")} | {"toxic": toxic}
    return score_toxicity(docs, fit_on_labels(docs, read_table(spark, tables, "labels"), categories))
