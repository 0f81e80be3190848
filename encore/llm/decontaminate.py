"""Benchmark decontamination by approximate search for whole test items.

A test item of m characters counts as found where some stretch of a document lies within k
edits of it, with k a fixed share of m. Cut into k + 1 pieces, the item must then have at least
one piece in that stretch unchanged. One automaton finds all pieces of all items in a single
pass over each text, and Myers' bit-parallel edit distance decides around every hit.

Texts are compared in lower case with runs of white space as one space.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.words import map_texts
from encore.tables import read_table

MAX_ERROR_SHARE = 0.05
# Characters of test items searched in one pass; a larger benchmark takes several passes. The
# matcher of a task takes about 70 bytes for each, so 200 MB at most.
CHARS_PER_PASS = 3_000_000
MATCH_SCHEMA = "doc_id long, item_id long, distance int"


def normalize(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def edit_distance_within(masks: dict[str, int], size: int, text: str) -> int:
    """Least number of edits between a pattern of `size` characters and any stretch of `text`.

    `masks` has, for each character of the pattern, the bits of its places.
    """
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, score, best = full, 0, size, size
    for c in text:
        equal = masks.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        worse = down | (full & ~(diagonal | up))
        better = up & diagonal
        if worse & top:
            score += 1
        elif better & top:
            score -= 1
            if score < best:
                best = score
        worse, better = worse << 1 & full, better << 1 & full
        up = better | (full & ~(diagonal | worse))
        down = worse & diagonal
    return best


class Matcher:
    """Finds the items of a benchmark in texts; built once per task from the items."""

    def __init__(self, items: Sequence[tuple[int, str]], max_error_share: float):
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            m = len(text)
            budget = int(m * max_error_share)
            masks: dict[str, int] = {}
            for i, c in enumerate(text):
                masks[c] = masks.get(c, 0) | 1 << i
            for p in range(budget + 1):
                lo, hi = m * p // (budget + 1), m * (p + 1) // (budget + 1)
                pieces.setdefault(text[lo:hi], []).append((len(self.items), lo))
            self.items.append((item_id, m, budget, masks))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    def matches(self, text: str | None) -> dict[int, int]:
        """Distance of the closest stretch per item found in `text`."""
        if not self.items:
            return {}
        text = normalize(text)
        found: dict[int, int] = {}
        tried = set()
        for end, (length, places) in self.automaton.iter(text):
            for item, offset in places:
                item_id, m, budget, masks = self.items[item]
                # Hits whose items would begin within the same few characters share one window.
                band = (end + 1 - length - offset) // (budget + 1)
                if (item, band) in tried or found.get(item_id) == 0:
                    continue
                tried.add((item, band))
                start = band * (budget + 1)
                distance = edit_distance_within(masks, m, text[max(0, start - budget):start + m + 2 * budget + 1])
                if distance <= min(budget, found.get(item_id, budget)):
                    found[item_id] = distance
        return found


def _passes(benchmark: DataFrame, chars_per_pass: int) -> Iterator[list[tuple[int, str]]]:
    """The items in parts of about `chars_per_pass` characters; items without text are left out.

    Items that share an id are in one part, so that the closest of them is found there.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("trim(text) != ''").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-total // chars_per_pass) or 1
    for p in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == p).collect()
        yield sorted(((r["item_id"], t) for r in rows if (t := normalize(r["text"]))), key=str)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, max_error_share: float = MAX_ERROR_SHARE,
                         chars_per_pass: int = CHARS_PER_PASS) -> DataFrame:
    """Pairs of doc_id and item_id with the edit distance of the closest stretch.

    `docs` has doc_id and text, `benchmark` item_id and text; other columns are ignored. Null and
    empty texts match nothing. Repeated documents are reported as often as they occur; test items
    that repeat an id and differ in text report the closest one, and so do those without an id.
    """
    def search(items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(items, max_error_share)
            for batch in batches:
                rows = [(d, i, n) for d, t in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                        for i, n in sorted(matcher.matches(t.as_py()).items(), key=str)]
                d, i, n = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(d, pa.int64()), "item_id": pa.array(i, pa.int64()),
                                                  "distance": pa.array(n, pa.int32())})
        return run
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    out = None
    for items in _passes(benchmark, chars_per_pass):
        found = map_texts(rows, search(items), MATCH_SCHEMA)
        out = found if out is None else out.unionByName(found)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, max_error_share: float = MAX_ERROR_SHARE,
                      chars_per_pass: int = CHARS_PER_PASS) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text holds no item of `benchmark`."""
    def clean(items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(items, max_error_share)
            for batch in batches:
                yield batch.filter(pa.array([not matcher.matches(t.as_py()) for t in batch.column("text")], pa.bool_()))
        return run
    for items in _passes(benchmark, chars_per_pass):
        docs = map_texts(docs, clean(items), docs.schema)
    return docs


def find_benchmark_items_job(spark: SparkSession, tables: str) -> DataFrame:
    return find_benchmark_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
