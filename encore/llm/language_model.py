"""A language model of whole texts: learnt from a corpus, giving the probability of any text.

A text is a sequence of lower-case words and one end token. The model is log-bilinear: vectors of
the two tokens before a place predict the vector of the token at that place. Its vocabulary is
the corpus' `MODEL_WORDS` most frequent tokens and one entry for all others, and its probabilities
are normalised. A token that shares the last entry also has a probability within it, by its count,
so every word of the corpus counts, however many there are.

Fitting uses noise-contrastive estimation: the network learns to tell tokens from noise drawn by
frequency, which needs no normalisation. It starts from a bounded sample. Then every task goes on
learning from its share of all texts, and the tasks' weights are averaged.

Word counts can outgrow a machine. Words that make up at least 1 / `FREQUENT_WORDS` of all tokens,
of which there are no more than `FREQUENT_WORDS`, are sent to every task; all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.words import find_words, map_texts, text_slices
from encore.session import fresh_work_dir
from encore.tables import read_table

MODEL_WORDS = 1022
FREQUENT_WORDS = 1 << 21
VECTOR = 16
NOISE = 32
RATE = 0.1
# The network starts from at most so many texts, drawn by a hash of their ids, of at most so many
# bytes each. All texts are learnt from afterwards.
STARTING_TEXTS, STARTING_BYTES = 2500, 20_000
STARTING_EPOCHS = 4
PLACES_PER_STEP = 512
WEIGHTS_PER_ROW = 1024

OTHER, END = 0, 1
END_WORD = np.uint64(0x5EED0F7E47E9D001)
SCORED_SCHEMA = "row long, doc_id long, n_tokens long, n_known long, counts double, model double, n_other long, rare array<long>"


def tokens(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of texts: first and last row, hashes of their tokens, and where each text begins."""
    for lo, hi in text_slices(texts):
        found = find_words(texts.slice(lo, hi - lo), fold_case=True)
        yield lo, hi, np.insert(found.hashes, found.first[1:], END_WORD), found.first[:-1] + np.arange(hi - lo)


def lookup(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of `hashes` in sorted `keys`, len(keys) for those it lacks."""
    if not len(keys):
        return np.zeros(len(hashes), np.int64)
    at = np.searchsorted(keys, hashes)
    return np.where(keys[np.minimum(at, len(keys) - 1)] == hashes, at, len(keys))


def contexts(entries: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries one and two places before; an end token stands before each text."""
    one, two = np.roll(entries, 1), np.roll(entries, 2)
    one[starts] = two[starts] = END
    two[np.minimum(starts + 1, len(entries) - 1)] = END
    return one, two


@dataclass
class Network:
    """Weights of the log-bilinear network, and the frequency of each vocabulary entry."""

    frequency: np.ndarray
    weights: dict[str, np.ndarray]
    slopes: dict[str, np.ndarray]

    @classmethod
    def start(cls, counts: np.ndarray, seed: int = 5) -> Network:
        rng, n = np.random.default_rng(seed), len(counts)
        frequency = (counts + 1) / (counts + 1).sum()
        small = lambda: (rng.standard_normal((n, VECTOR)) * 0.1).astype(np.float32)
        half = np.eye(VECTOR, dtype=np.float32) / 2
        weights = {"context": small(), "one": half, "two": half.copy(), "target": small(),
                   "bias": np.log(frequency).astype(np.float32)}
        return cls(frequency, weights, {k: np.full_like(w, 1e-6) for k, w in weights.items()})

    def learn(self, entries: np.ndarray, starts: np.ndarray, rng: np.random.Generator) -> None:
        """One pass over texts in random order of their places."""
        w, cumulative = self.weights, np.cumsum(self.frequency)
        expected = np.log(NOISE * self.frequency).astype(np.float32)
        one, two = contexts(entries, starts)
        order = rng.permutation(len(entries))
        for lo in range(0, len(order), PLACES_PER_STEP):
            at = order[lo:lo + PLACES_PER_STEP]
            token, before = entries[at], np.concatenate([one[at], two[at]])
            noise = np.minimum(np.searchsorted(cumulative, rng.random(NOISE)), len(cumulative) - 1)
            first, second = np.split(w["context"][before], 2)
            predicted = first @ w["one"] + second @ w["two"]
            odds = np.einsum("pv,pv->p", predicted, w["target"][token]) + w["bias"][token] - expected[token]
            noise_odds = predicted @ w["target"][noise].T + (w["bias"][noise] - expected[noise])
            pull = 1 / (1 + np.exp(np.clip(odds, -30, 30)))
            push = -1 / (1 + np.exp(-np.clip(noise_odds, -30, 30)))
            back = pull[:, None] * w["target"][token] + push @ w["target"][noise]
            heard, more = np.append(token, noise), np.append(pull, push.sum(0))
            slopes = {"one": first.T @ back, "two": second.T @ back,
                      "context": self._sum_by(before, np.concatenate([back @ w["one"].T, back @ w["two"].T])),
                      "target": self._sum_by(heard, np.concatenate([pull[:, None] * predicted, push.T @ predicted])),
                      "bias": np.bincount(heard, more, len(expected)).astype(np.float32)}
            for k, slope in slopes.items():
                slope /= PLACES_PER_STEP
                self.slopes[k] += slope * slope
                w[k] += RATE * slope / np.sqrt(self.slopes[k])

    def _sum_by(self, entries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        order = np.argsort(entries.astype(np.uint16), kind="stable")
        entries = entries[order]
        first = np.flatnonzero(np.append(True, entries[1:] != entries[:-1]))
        out = np.zeros((len(self.frequency), VECTOR), np.float32)
        out[entries[first]] = np.add.reduceat(rows[order], first, axis=0)
        return out

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def replace(self, flat: np.ndarray) -> None:
        ends = np.cumsum([w.size for w in self.weights.values()])
        for (k, w), part in zip(list(self.weights.items()), np.split(flat, ends[:-1])):
            self.weights[k] = part.reshape(w.shape).astype(np.float32)


class Normalized:
    """Log probabilities of a network; the sum over the vocabulary is kept for each context met."""

    def __init__(self, network: Network):
        w = network.weights
        self.one, self.two = (w["context"] @ w[k] @ w["target"].T for k in ("one", "two"))
        self.one += w["bias"]
        self.sums = np.full(len(self.one) ** 2, np.nan, np.float32)

    def log_probabilities(self, entries: np.ndarray, starts: np.ndarray) -> np.ndarray:
        one, two = contexts(entries, starts)
        both = one * len(self.one) + two
        new = np.unique(both[np.isnan(self.sums[both])])
        for part in np.split(new, range(1024, len(new), 1024)):
            self.sums[part] = np.log(np.exp(self.one[part // len(self.one)] + self.two[part % len(self.one)]).sum(1))
        return self.one[one, entries] + self.two[two, entries] - self.sums[both]


@dataclass
class LanguageModel:
    """Corpus counts, of which `counts` stays a table (word, n), and the network."""

    counts: DataFrame
    n_tokens: int
    n_words: int
    words: np.ndarray
    word_counts: np.ndarray
    entries: np.ndarray
    n_other_tokens: int
    network: Network


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [t for _, _, t, _ in tokens(batch.column("text"))]
        words, n = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64),) * 2
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n.astype(np.int64))], names=["word", "n"])


def count_words(texts: DataFrame) -> LanguageModel:
    """Counts of all tokens of `texts`, with a network that has learnt nothing but them."""
    spark, folder = texts.sparkSession, fresh_work_dir(texts.sparkSession, "words")
    map_texts(texts.select("text"), _count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(folder)
    counts = spark.read.parquet(folder)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    end = int(END_WORD.view(np.int64))
    frequent = counts.filter((F.col("n") >= F.lit(total) / FREQUENT_WORDS) | (F.col("word") == end)).toArrow()
    words, n = frequent.column("word").to_numpy().view(np.uint64), frequent.column("n").to_numpy()
    order = np.argsort(words)
    words, n = words[order], n[order]
    entries = np.zeros(len(words) + 1, np.int64)
    chosen = np.lexsort((words, -n))
    chosen = chosen[words[chosen] != END_WORD][:MODEL_WORDS]
    entries[chosen] = np.arange(len(chosen)) + 2
    entries[:-1][words == END_WORD] = END
    known = np.zeros(len(chosen) + 2)
    np.add.at(known, entries[:-1], n)
    known[OTHER] = total - known[1:].sum()
    return LanguageModel(counts, total, distinct, words, n, entries, int(known[OTHER]), Network.start(known))


def fit(texts: DataFrame) -> LanguageModel:
    """Learn from every row of `texts` (doc_id, text)."""
    model = count_words(texts)
    network, chosen = model.network, model.entries[:-1] > 0
    words, entries = model.words[chosen], np.append(model.entries[:-1][chosen], OTHER)

    def learn(network: Network, column: pa.Array, rng: np.random.Generator) -> int:
        n = 0
        for _, _, hashes, starts in tokens(column):
            network.learn(entries[lookup(words, hashes)], starts, rng)
            n += len(hashes)
        return n

    sample = (texts.filter(F.octet_length("text") <= STARTING_BYTES).orderBy(F.xxhash64("doc_id"), "doc_id", "text")
              .limit(STARTING_TEXTS).select("text").toArrow().column("text").combine_chunks())
    rng = np.random.default_rng(3)
    for _ in range(STARTING_EPOCHS):
        learn(network, sample, rng)

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng, n = np.random.default_rng(4), 0
        for batch in batches:
            n += learn(network, batch.column("text"), rng)
        if n:
            parts = np.split(network.flat(), range(WEIGHTS_PER_ROW, network.flat().size, WEIGHTS_PER_ROW))
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(len(parts)), pa.int32()), "n": pa.array([n] * len(parts), pa.int64()),
                                              "weights": pa.array(parts, pa.list_(pa.float32()))})

    learnt = map_texts(texts.select("text"), go_on, "part int, n long, weights array<float>")
    mean = Summarizer.mean(array_to_vector("weights"), F.col("n").cast("double"))
    parts = learnt.groupBy("part").agg(vector_to_array(mean).alias("weights")).orderBy("part").collect()
    if parts:
        network.replace(np.concatenate([p["weights"] for p in parts]))
    return model


def _score(model: LanguageModel):
    words, entries, network = model.words, model.entries, model.network
    logs = np.append(np.log10(model.word_counts + 1.0), 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalized = Normalized(network)
        for batch in batches:
            for lo, hi, hashes, starts in tokens(batch.column("text")):
                at = lookup(words, hashes)
                entry, rare = entries[at], at == len(words)
                total = lambda x: pa.array(np.add.reduceat(x, starts))
                other = entry == OTHER
                model_log = normalized.log_probabilities(entry, starts) / np.log(10) + np.where(other, logs[at], 0)
                ends = np.append(0, np.cumsum(np.add.reduceat(rare.astype(np.int32), starts)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(lo, hi - lo), batch.column("doc_id").slice(lo, hi - lo),
                     pa.array(np.diff(np.append(starts, len(hashes)))), total((~rare).astype(np.int64)), total(logs[at]),
                     total(model_log), total(other.astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[rare].view(np.int64)))],
                    names=["row", "doc_id", "n_tokens", "n_known", "counts", "model", "n_other", "rare"])
    return run


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id and

    - n_tokens, its words and one end token; n_known, those that the model has seen;
    - base_score: log10 probability by smoothed word counts alone;
    - score: log10 probability by the model.

    Null texts are empty and have the end token only. Rows that repeat a doc_id are scored each on
    its own, and so are those without one. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, fresh_work_dir(docs.sparkSession, "scores")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    map_texts(rows, _score(model), SCORED_SCHEMA).write.parquet(folder)
    scored = spark.read.parquet(folder)
    seen = model.counts.select(F.col("word").alias("rare_word"), "n")
    rare = (scored.select("row", F.explode("rare").alias("rare_word")).join(seen, "rare_word").groupBy("row")
            .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_counts")))
    more = lambda name: F.coalesce(name, F.lit(0))
    # Every word of the last vocabulary entry counts once more than seen, and so does an unseen word.
    in_model = np.count_nonzero(model.entries)
    other_total = float(model.n_other_tokens + model.n_words - in_model + 1)
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + more("n_rare")).alias("n_known"),
        (F.col("counts") + more("rare_counts") - F.col("n_tokens") * np.log10(model.n_tokens + model.n_words + 1.0)).alias("base_score"),
        (F.col("model") + more("rare_counts") - F.col("n_other") * np.log10(other_total)).alias("score"))


def held_out(doc_id: Column) -> Column:
    """A seventh of all documents, by their ids; the model never learns from them."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def score_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    docs = read_table(spark, tables, "documents")
    model = fit(docs.filter(~held_out(F.col("doc_id"))))
    return score_texts(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
