"""Exact ranked search: the best documents for each of a set of queries.

A document is a vector with one integer impact for each term, and its score for a query is the
sum of the impacts of the query's terms. Documents are ordered by the length of their vectors and
dealt into buckets of similar length, so that most work is skipped without changing any result:

1. By the Cauchy-Schwarz inequality no score exceeds the product of both vectors' lengths. A
   bucket whose longest vector cannot reach a query's best scores so far is passed over.
2. Within a bucket, each coordinate has a largest impact. Only documents that hold one of the
   query's strong coordinates can still reach the best scores; what the other coordinates may add
   to them is bounded again by length and by largest impacts.
3. The documents that remain are scored in integers.

The longest vectors are searched first, and the scores they reach are the bar for all others.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.words import map_texts
from encore.session import fresh_work_dir
from encore.tables import read_table

# Characters of query text searched in one pass; more queries take several passes.
CHARS_PER_PASS = 4_000_000
VECTORS_PER_BUCKET = 4096
LENGTH_WEIGHT = 90
# Lengths are computed in floating point, so bounds get this much slack.
SLACK = 1 + 1e-9
# Stands for a missing doc_id inside arrays of ids.
NO_ID = -2**63

# ASCII characters other than digits and letters end a term; A-Z are read as a-z.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
COUNTS_SCHEMA = "doc_id long, n_terms long, terms array<int>, counts array<int>"
HITS_SCHEMA = "query int, doc_id long, score long"


def split_terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


def _query_passes(queries: DataFrame, chars_per_pass: int) -> Iterator[dict[int | None, set[bytes]]]:
    """Terms per item_id, in parts of about `chars_per_pass` characters."""
    items = queries.select(F.col("item_id").cast("long").alias("item_id"), "text")
    parts = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // chars_per_pass) or 1
    for part in range(parts):
        terms: dict[int | None, set[bytes]] = {}
        for row in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect():
            terms.setdefault(row["item_id"], set()).update(split_terms(row["text"]))
        yield terms


def _count_terms(places: dict[bytes, int]):
    """Per text the number of its terms, and how often each term with a place occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text"):
                terms = split_terms(text.as_py())
                sizes.append(len(terms))
                found.append(Counter(filter(places.__contains__, terms)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array([[places[t] for t in f] for f in found], pa.list_(pa.int32())),
                 pa.array([list(f.values()) for f in found], pa.list_(pa.int32()))],
                names=["doc_id", "n_terms", "terms", "counts"])
    return run


class Bucket:
    """Sparse vectors of similar length, by document and by coordinate."""

    def __init__(self, doc_ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        self.doc_ids, self.starts, self.terms, self.impacts = doc_ids, starts, terms, impacts
        self.rows = np.repeat(np.arange(len(doc_ids)), np.diff(starts))
        self.squares = np.bincount(self.rows, impacts.astype(np.float64) ** 2, len(doc_ids))
        self.longest = math.sqrt(self.squares.max(initial=0)) * SLACK
        self.by_term = np.argsort(terms, kind="stable")
        self.term_starts = np.searchsorted(terms[self.by_term], np.arange(n_terms + 1))
        self.largest = np.zeros(n_terms, np.int64)
        np.maximum.at(self.largest, terms, impacts)

    def candidates(self, query: np.ndarray, bar: int) -> np.ndarray:
        """Rows that may score `bar` or more, and above 0."""
        if self.longest * math.sqrt(len(query)) < bar:
            return query[:0]
        order = query[np.argsort(-self.largest[query], kind="stable")]
        # What the coordinates from each place on can add at most. The strong ones come before
        # the place where that falls below the bar.
        rest = np.append(np.cumsum(self.largest[order][::-1])[::-1], 0)
        strong = int(np.count_nonzero(rest >= max(bar, 1)))
        places = np.concatenate([self.by_term[self.term_starts[t]:self.term_starts[t + 1]] for t in order[:strong]] or [order[:0]])
        rows, impacts = self.rows[places], self.impacts[places].astype(np.float64)
        sums = np.bincount(rows, impacts, len(self.doc_ids))
        squares = np.maximum(self.squares * SLACK - np.bincount(rows, impacts**2, len(self.doc_ids)), 0)
        more = np.minimum(rest[strong], np.sqrt(squares * (len(order) - strong)) * SLACK)
        return np.flatnonzero((sums > 0) & ((sums + more) * SLACK >= bar))

    def scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact scores of `rows`."""
        asked = np.zeros(len(self.largest), bool)
        asked[query] = True
        sizes = self.starts[rows + 1] - self.starts[rows]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(self.starts[rows] - ends + sizes, sizes)
        return np.add.reduceat(np.where(asked[self.terms[places]], self.impacts[places], 0), ends - sizes)


def _search(queries: list[np.ndarray], n_terms: int, bars: list[int], top: int):
    """The `top` best documents of a task per query, among those that reach the query's bar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        reached = list(bars)
        for batch in batches:
            for lo in range(0, len(batch), VECTORS_PER_BUCKET):
                rows = batch.slice(lo, VECTORS_PER_BUCKET)
                terms, impacts = rows.column("terms"), rows.column("impacts")
                starts = terms.offsets.to_numpy().astype(np.int64)
                bucket = Bucket(rows.column("doc_id").to_numpy(zero_copy_only=False), starts - starts[0],
                                terms.flatten().to_numpy(), impacts.flatten().to_numpy(), n_terms)
                for i, query in enumerate(queries):
                    found = bucket.candidates(query, reached[i])
                    if not len(found):
                        continue
                    docs = np.append(best[i][0], bucket.doc_ids[found])
                    scores = np.append(best[i][1], bucket.scores(query, found))
                    first = np.lexsort((docs, -scores))[:top]
                    best[i] = docs[first], scores[first]
                    if len(first) == top:
                        reached[i] = max(reached[i], int(scores[first[-1]]))
        docs = [d for d, _ in best]
        yield pa.RecordBatch.from_arrays([np.repeat(np.arange(len(queries), dtype=np.int32), list(map(len, docs))),
                                          np.concatenate(docs), np.concatenate([s for _, s in best])],
                                         names=["query", "doc_id", "score"])
    return run if queries else (lambda batches: iter(()))


def _rank(hits: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return hits.filter("score > 0").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def _search_pass(docs: DataFrame, items: dict[int | None, set[bytes]], top: int) -> DataFrame:
    spark = docs.sparkSession
    folder = fresh_work_dir(spark, "search")
    vocabulary = sorted(set().union(*items.values()))
    places = {t: i for i, t in enumerate(vocabulary)}
    map_texts(docs, _count_terms(places), COUNTS_SCHEMA).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    n_docs, total = counts.filter("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    holding = dict(counts.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1)))
                        for i in range(len(vocabulary))], np.int64)

    def to_impacts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, tf = batch.column("terms"), batch.column("counts").flatten().to_numpy().astype(np.int64)
            starts = terms.offsets.to_numpy() - terms.offsets[0].as_py()
            length = 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * batch.column("n_terms").to_numpy() * n_docs // max(total or 0, 1)
            impacts = weights[terms.flatten().to_numpy()] * (10**9 * tf // (1000 * tf + 8 * np.repeat(length, np.diff(starts))))
            squares = np.append(0.0, np.cumsum(impacts.astype(np.float64) ** 2))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.sqrt(np.maximum(squares[starts[1:]] - squares[starts[:-1]], 0))),
                 pa.ListArray.from_arrays(pa.array(starts, pa.int32()), terms.flatten()),
                 pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(impacts))],
                names=["doc_id", "length", "terms", "impacts"])

    held = counts.filter("size(terms) > 0")
    vectors = map_texts(held, to_impacts, "doc_id long, length double, terms array<int>, impacts array<long>")
    (vectors.repartitionByRange(F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length"))
     .withColumn("stretch", F.spark_partition_id()).write.parquet(f"{folder}/vectors"))
    vectors = spark.read.parquet(f"{folder}/vectors")

    ids = list(items)
    queries = [np.array(sorted(map(places.__getitem__, items[i])), np.int64) for i in ids]
    bars = [0] * len(ids)
    for name, part in (("longest", F.col("stretch") == 0), ("others", F.col("stretch") > 0)):
        rows = vectors.filter(part).select("doc_id", "terms", "impacts")
        hits = f"{folder}/hits/part={name}"
        map_texts(rows, _search(queries, len(vocabulary), bars, top), HITS_SCHEMA).write.parquet(hits)
        for row in _rank(spark.read.parquet(hits), top).filter(F.col("rank") == top).collect():
            bars[row["query"]] = row["score"]
    names = spark.createDataFrame(list(enumerate(ids)), "query int, item_id long")
    return (_rank(spark.read.parquet(f"{folder}/hits"), top).join(F.broadcast(names), "query")
            .select("item_id", F.col("rank").cast("int").alias("rank"),
                    F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def search_documents(docs: DataFrame, queries: DataFrame, top: int = 10, chars_per_pass: int = CHARS_PER_PASS) -> DataFrame:
    """The `top` best rows of `docs` (doc_id, text) for each item of `queries` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; only scores above 0 are listed, and equal
    scores rank by doc_id. A term is a run of ASCII digits, ASCII letters (A-Z read as a-z) and
    any characters beyond ASCII. Rare terms weigh more, and further occurrences of a term and long
    documents count less. Rows of one item_id are one query; a null item_id is one too. Rows that
    repeat a doc_id are ranked each on its own, and so are those without one. Null texts have no terms. Other columns are ignored.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    out = None
    for items in _query_passes(queries, chars_per_pass):
        found = _search_pass(rows, items, top)
        out = found if out is None else out.unionByName(found)
    return out


def search_benchmark_job(spark: SparkSession, tables: str) -> DataFrame:
    return search_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
