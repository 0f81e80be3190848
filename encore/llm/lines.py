"""Quality rules: counts over whole texts, and a sequence labelling of their lines.

A linear-chain conditional random field reads a text line by line and marks each as content or
boilerplate; the Viterbi path gives the likeliest marks for all lines together. A text is kept
when content lines have a large enough share of its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.words import find_words, map_texts, text_bytes, text_slices, windows
from encore.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
# The field is fitted on at most so many labelled texts, drawn by a hash of their ids, of at most
# so many lines each.
TRAINING_TEXTS = 2000
TRAINING_LINES = 60
_SPACE = " \t\n\r\x0b\x0c"
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARKS = re.compile(r"[#*$%&|<>!=_{}\[\]]")
_FEATURES = 10
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def line_features(lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Per line its features, all between 0 and 1, and its number of words."""
    seen: set[str] = set()
    out, sizes = np.zeros((len(lines), _FEATURES)), np.zeros(len(lines))
    for i, line in enumerate(lines):
        words = line.split()
        n = sizes[i] = len(words)
        if not n:
            out[i, 0] = out[i, 1] = 1
            continue
        marks = len(_MARKS.findall(line)) / n
        variety = len(set(words)) / n
        out[i] = (1, 0, n < 4, n < 10, min(1, marks), marks > 0.3, line.upper() == line, variety < 0.5 and n > 5,
                  line in seen, line.rstrip()[-1] not in ".!?\"'")
        seen.add(line)
    return out, sizes


@dataclass
class LineField:
    """States are boilerplate (0) and content (1)."""

    emit: np.ndarray
    step: np.ndarray

    def mark(self, features: np.ndarray) -> np.ndarray:
        """The likeliest states of a text's lines."""
        bad, good = (features @ self.emit).T.tolist()
        (bb, bg), (gb, gg) = self.step.tolist()
        b, g, back = bad[0], good[0], []
        for eb, eg in zip(bad[1:], good[1:]):
            back.append((b + bb < g + gb, b + bg < g + gg))
            b, g = max(b + bb, g + gb) + eb, max(b + bg, g + gg) + eg
        states = [b < g]
        for from_good in reversed(back):
            states.append(from_good[states[-1]])
        return np.array(states[::-1])


def fit_field(texts: Sequence[np.ndarray], labels: Sequence[int], steps: int = 50, rate: float = 0.2) -> LineField:
    """Maximum likelihood by forward and backward sums over all texts at once; a text's label holds for its lines."""
    n, length = len(texts), max(map(len, texts), default=1)
    x, there = np.zeros((n, length, _FEATURES)), np.zeros((n, length), bool)
    for i, f in enumerate(texts):
        x[i, :len(f)], there[i, :len(f)] = f, True
    y = np.asarray(labels, int)
    truth = np.eye(2)[y][:, None, :] * there[..., None]
    pairs = there[:, 1:].sum(1)
    true_steps = np.array([[pairs[y == 0].sum(), 0], [0, pairs[y == 1].sum()]], float)
    total = max(1, there.sum())
    theta = [np.zeros((_FEATURES, 2)), np.zeros((2, 2))]
    squares = [np.full(t.shape, 1e-8) for t in theta]
    for _ in range(steps if n else 0):
        e, t = x @ theta[0], theta[1]
        ahead, behind = e.copy(), np.zeros_like(e)
        for k in range(1, length):
            ahead[:, k] += np.logaddexp.reduce(ahead[:, k - 1, :, None] + t, axis=1)
        for k in range(length - 2, -1, -1):
            after = np.logaddexp.reduce(t + (e[:, k + 1] + behind[:, k + 1])[:, None, :], axis=2)
            behind[:, k] = np.where(there[:, k + 1, None], after, 0)
        both = ahead + behind
        norm = np.logaddexp.reduce(both, axis=2, keepdims=True)
        p = np.exp(both - norm) * there[..., None]
        joint = np.exp(ahead[:, :-1, :, None] + t + (e + behind)[:, 1:, None, :] - norm[:, 1:, :, None])
        slopes = [np.einsum("nlf,nls->fs", x, p - truth) / total + 1e-4 * theta[0],
                  ((joint * there[:, 1:, None, None]).sum((0, 1)) - true_steps) / total + 1e-4 * t]
        for value, square, slope in zip(theta, squares, slopes):
            square += slope**2
            value -= rate * slope / np.sqrt(square)
    return LineField(*theta)


def count_text(texts: pa.Array) -> np.ndarray:
    """Per text, in the order of COUNTS: words, code points in words, symbols, repeated lines, words in repeated windows."""
    out = np.zeros((len(texts), len(COUNTS)), np.int64)
    for lo, hi in text_slices(texts):
        part = texts.slice(lo, hi - lo)
        found, (data, offsets) = find_words(part), text_bytes(part)
        running = lambda flags: np.append(0, np.cumsum(flags, dtype=np.int64))
        letters = (data & 0xC0 != 0x80) & ~np.isin(data, list(_SPACE.encode()))
        out[lo:hi, 0] = np.diff(found.first)
        out[lo:hi, 1] = np.diff(running(letters)[offsets])
        out[lo:hi, 2] = np.diff(running(_SYMBOL[data])[offsets])
        for i, (a, b) in enumerate(zip(found.first[:-1], found.first[1:]), lo):
            w = windows(found.hashes[a:b], 3)
            if len(w) > 1:
                order = np.argsort(w)
                same = w[order[1:]] == w[order[:-1]]
                if same.any():
                    covered = np.zeros(b - a, bool)
                    at = np.concatenate([order[1:][same], order[:-1][same]])
                    covered[at] = covered[at + 1] = covered[at + 2] = True
                    out[i, 4] = covered.sum()
        for i, text in enumerate(part.to_pylist(), lo):
            lines = [x for x in (text or "").split("\n") if x.strip(_SPACE)]
            out[i, 3] = len(lines) - len(set(lines))
    return out


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS, max_lines: int = TRAINING_LINES) -> LineField:
    """A field fitted on a bounded sample of the documents in `labels` (doc_id, quality)."""
    chosen = (labels.select("doc_id", "quality").filter("quality is not null").orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(max_texts))
    short = (F.size(F.split("text", "\n")) <= max_lines) & (F.octet_length("text") <= 1000 * max_lines)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").filter(short).orderBy("doc_id", "text").select("text", "quality")
    rows = rows.toArrow().to_pylist()
    return fit_field([line_features(r["text"].split("\n"))[0] for r in rows], [r["quality"] for r in rows])


def apply_line_rules(docs: DataFrame, field: LineField, min_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, the counts, base_failed, content_share and kept.

    Null texts are empty. Texts under `MIN_WORDS` words, or with more than `MAX_REPEAT_PERCENT`
    percent of their words in repeated three-word windows, fail without a look at their lines.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, shares = count_text(batch.column("text")), np.zeros(len(batch))
            failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])
            for i in np.flatnonzero(~failed):
                x, sizes = line_features(batch.column("text")[int(i)].as_py().split("\n"))
                shares[i] = sizes[field.mark(x)].sum() / max(1, sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, counts.T.copy()), pa.array(failed), pa.array(shares),
                 pa.array(~failed & (shares >= min_share))],
                names=["doc_id", *COUNTS, "base_failed", "content_share", "kept"])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_texts(rows, run, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
                     + ", base_failed boolean, content_share double, kept boolean")


def apply_line_rules_job(spark: SparkSession, tables: str) -> DataFrame:
    docs = read_table(spark, tables, "documents")
    return apply_line_rules(docs, fit_on_labels(docs, read_table(spark, tables, "labels")))
