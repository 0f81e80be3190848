"""Quality classifier: a small convolutional network over the bytes of whole texts.

Each byte has a learned vector. Learned filters run over chunks of `CHUNK` bytes that overlap by
half and cover the whole text, and the strongest response of every filter anywhere in the text is
kept. One more layer turns these responses into the probability of good quality. Everything is
numpy, in blocks of bounded size, so the length of a text does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.words import map_texts, text_bytes, text_slices
from encore.tables import read_table

STRIDE = 8
CHUNK = 2 * STRIDE
BYTE_VECTOR = 8
FILTERS = 48
HIDDEN = 16
# The network is fitted on at most so many labelled texts, drawn by a hash of their ids, of at
# most so many bytes each.
TRAINING_TEXTS = 4000
TRAINING_BYTES = 20_000
THRESHOLD = 0.3


@dataclass
class Network:
    """Weights by name."""

    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, rng: np.random.Generator) -> Network:
        normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        return cls({"bytes": normal(256, BYTE_VECTOR, scale=0.5),
                    "filters": normal(CHUNK * BYTE_VECTOR, FILTERS, scale=(CHUNK * BYTE_VECTOR) ** -0.5),
                    "bias": np.zeros(FILTERS, np.float32), "mix": normal(FILTERS, HIDDEN, scale=FILTERS ** -0.5),
                    "mix_bias": np.zeros(HIDDEN, np.float32), "out": normal(HIDDEN, scale=HIDDEN ** -0.5),
                    "out_bias": np.zeros(1, np.float32)})

    def strongest(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text the largest response of each filter, and the half chunk where its chunk begins.

        `data` holds padded texts: text i is data[bounds[i]:bounds[i + 1]], a multiple of STRIDE long.
        """
        w = self.weights
        halves = w["bytes"][data].reshape(-1, STRIDE * BYTE_VECTOR)
        first, second = np.split(w["filters"], 2)
        response = halves[:-1] @ first + halves[1:] @ second
        starts, ends = bounds[:-1] // STRIDE, bounds[1:] // STRIDE - 1
        response[ends[:-1]] = -np.inf  # chunks that would span two texts
        best = np.maximum.reduceat(response, starts)
        return best + w["bias"], response

    def combine(self, best: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w = self.weights
        active = np.maximum(best, 0)
        hidden = np.tanh(active @ w["mix"] + w["mix_bias"])
        return active, hidden, 1 / (1 + np.exp(-np.clip(hidden @ w["out"] + w["out_bias"], -30, 30)))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality per text; null texts are empty, and empty ones get a score too."""
        out = np.empty(len(texts))
        for lo, hi in text_slices(texts, 1 << 18):
            data, offsets = text_bytes(texts.slice(lo, hi - lo))
            if hi - lo == 1 and len(data) > 1 << 19:
                best = None
                for at in range(0, len(data), 1 << 18):  # half a chunk of overlap between the pieces
                    piece, _ = self.strongest(*padded(data[max(0, at - STRIDE):at + (1 << 18)], None))
                    best = piece if best is None else np.maximum(best, piece)
            else:
                best, _ = self.strongest(*padded(data, offsets))
            out[lo:hi] = self.combine(best)[2]
        return out


def padded(data: np.ndarray, offsets: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Texts padded with zero bytes to whole half chunks, two at least."""
    offsets = np.array([0, len(data)]) if offsets is None else offsets
    sizes = np.diff(offsets)
    room = np.maximum(-(-sizes // STRIDE), 2) * STRIDE
    bounds = np.append(0, np.cumsum(room))
    out = np.zeros(bounds[-1], np.uint8)
    out[np.arange(len(data)) + np.repeat(bounds[:-1] - offsets[:-1], sizes)] = data
    return out, bounds


def fit(texts: list[str], labels: list[int], epochs: int = 10, batch: int = 64, rate: float = 4e-3, seed: int = 7) -> Network:
    """Fit by Adam on the log loss; only the chunk that won a filter's maximum learns from it."""
    rng = np.random.default_rng(seed)
    net = Network.start(rng)
    w = net.weights
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    labels, step = np.asarray(labels, np.float32), 0
    steps = epochs * -(-len(texts) // batch)
    for _ in range(epochs if len(texts) else 0):
        order = rng.permutation(len(texts))
        for rows in np.split(order, range(batch, len(order), batch)):
            data, bounds = padded(*text_bytes(pa.array([texts[r] for r in rows], pa.string())))
            best, response = net.strongest(data, bounds)
            active, hidden, p = net.combine(best)
            d_out = (p - labels[rows]) / len(rows)
            d_hidden = np.outer(d_out, w["out"]) * (1 - hidden**2)
            d_best = (d_hidden @ w["mix"].T) * (best > 0)
            won = np.stack([a + response[a:b].argmax(axis=0)
                            for a, b in zip(bounds[:-1] // STRIDE, bounds[1:] // STRIDE - 1)])
            places = won[..., None] * STRIDE + np.arange(CHUNK)
            seen = w["bytes"][data[places]].reshape(len(rows), FILTERS, -1)
            d_bytes = np.zeros_like(w["bytes"])
            np.add.at(d_bytes, data[places], (d_best[..., None] * w["filters"].T).reshape(len(rows), FILTERS, CHUNK, -1))
            slopes = {"bytes": d_bytes, "filters": np.einsum("tf,tfc->cf", d_best, seen), "bias": d_best.sum(0),
                      "mix": active.T @ d_hidden, "mix_bias": d_hidden.sum(0), "out": hidden.T @ d_out,
                      "out_bias": d_out.sum(keepdims=True)}
            step += 1
            for k, slope in slopes.items():
                m, v = moments[k]
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                scale = rate * (1 - step / (steps + 1)) / (1 - 0.9**step)
                w[k] -= (scale * m / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return net


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by their ids; their labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame, label: str = "quality", max_texts: int = TRAINING_TEXTS,
                  max_bytes: int = TRAINING_BYTES) -> Network:
    """A network fitted on a bounded sample of the labelled documents that are not held out."""
    known = labels.select("doc_id", F.col(label).alias("label")).filter(~held_out(F.col("doc_id")) & F.col("label").isNotNull())
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").filter(F.octet_length("text") <= max_bytes)
            .orderBy("doc_id", "text").select("text", "label").toArrow())
    return fit(rows.column("text").to_pylist(), rows.column("label").to_pylist())


def score_texts(docs: DataFrame, net: Network) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id and score, the probability of good quality."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(net.score(batch.column("text")))],
                                             names=["doc_id", "score"])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_texts(rows, run, "doc_id long, score double")


def keep_good(docs: DataFrame, net: Network, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs`, with all their columns, that score at least `threshold`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(net.score(batch.column("text")) >= threshold))
    return map_texts(docs, run, docs.schema)


def score_quality_job(spark: SparkSession, tables: str) -> DataFrame:
    docs = read_table(spark, tables, "documents")
    scores = score_texts(docs, fit_on_labels(docs, read_table(spark, tables, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
