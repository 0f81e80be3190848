"""Join of similar texts: groups of documents linked by the Jaccard similarity of their shingles.

Texts with equal shingle sets are one class. Two different sets can reach the similarity only if
they share one of their first few shingles in an order that puts rare ones first. Shingles with
small hashes are counted over the whole corpus for this: a set with enough of them to itself has
no partner and is done. The others, near copies mostly, fall into blocks by the rare shingles
they share.

Inside a block the sets are points in an R-tree. Their shingles are hashed into groups, and the
group counts are the coordinates. Two sets have at most as many shingles in common as the sum of
their smaller counts, and a set and a node's box at most the sum with the box's upper corner. The
pairs that survive this bound are compared exactly. A search takes what it links out of the
tree, so a dense block costs about one comparison per set and never all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import EDGES, connected_components
from encore.llm.words import find_words, map_texts, shingle_set, text_slices
from encore.session import fresh_work_dir
from encore.tables import read_table

GROUPS = 32
LEAF = 32
FANOUT = 16
# Shingles that one block may hold; larger candidate groups are split.
BLOCK_SHINGLES = 600_000
MEMBER_SCHEMA = "doc_id long, n_shingles long, prefix long, n_counted long, own long, digest binary"
SAMPLED_SCHEMA = "doc_id long, own long, shingle long, counted boolean"


def required_overlap(size, percent: int):
    """Least number of shingles a set of `size` shares with any partner."""
    return -(-size * percent // 100)


def prefix_length(size, percent: int):
    """Two linked sets share a shingle among this many first ones of each, in any common order."""
    return size - required_overlap(size, percent) + 1


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    for lo, hi in text_slices(texts):
        found = find_words(texts.slice(lo, hi - lo), fold_case=True)
        for a, b in zip(found.first[:-1], found.first[1:]):
            yield shingle_set(found.hashes[a:b], words)


def set_digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def sample_bound(sample: float) -> np.uint64:
    """Shingles up to this hash are the given share of all."""
    return np.uint64(min(int(sample * 2**64), 2**64 - 1))


def _own_number(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "little", signed=True)


def _members(words: int, percent: int, sample: float):
    bound = sample_bound(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), prefix_length(len(s), percent), int(np.searchsorted(s, bound, side="right")), set_digest(s))
                    for s in shingle_sets(batch.column("text"), words)]
            n, prefix, counted, digests = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(n, pa.int64()),
                "prefix": pa.array(prefix, pa.int64()), "n_counted": pa.array(counted, pa.int64()),
                "own": pa.array(map(_own_number, digests), pa.int64()), "digest": pa.array(digests, pa.binary())})
    return run


def _sampled(words: int, percent: int, sample: float):
    """Per set its shingles with small hashes, at least as many as its prefix is long."""
    bound = sample_bound(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in text_slices(batch.column("text")):
                part = batch.slice(lo, hi - lo)
                ids, own, shingles, counted = [], [], [], []
                for doc, s in zip(part.column("doc_id").to_pylist(), shingle_sets(part.column("text"), words)):
                    if len(s):
                        low = int(np.searchsorted(s, bound, side="right"))
                        n = max(low, prefix_length(len(s), percent))
                        shingles.append(s[:n])
                        counted.append(np.arange(n) < low)
                        ids.append(np.full(n, doc))
                        own.append(np.full(n, _own_number(set_digest(s))))
                if ids:
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": np.concatenate(ids), "own": np.concatenate(own),
                        "shingle": np.concatenate(shingles).view(np.int64), "counted": np.concatenate(counted)})
    return run


class CountTree:
    """Packed R-tree over the group counts of shingle sets."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.append(0, np.cumsum(self.sizes))
        tokens = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        group = (tokens >> np.uint64(64 - GROUPS.bit_length() + 1)).astype(np.int64)
        self.points = np.bincount(owner * GROUPS + group, minlength=len(sets) * GROUPS).reshape(-1, GROUPS).astype(np.int32)
        names, self.tokens = np.unique(tokens, return_inverse=True)
        self.marked = np.zeros(len(names), dtype=bool)
        # Tiles: slabs of similar size, each cut into leaves along its first coordinate.
        by_size = np.argsort(self.sizes, kind="stable")
        slab = np.arange(len(sets)) // (LEAF * FANOUT)
        self.order = by_size[np.lexsort((self.points[by_size, 0], slab))]
        self.levels = [self._boxes(self.points[self.order], self.sizes[self.order], LEAF)]
        self.levels.append(self._boxes(*self.levels[0], FANOUT))
        self.alive = np.ones(len(sets), dtype=bool)

    @staticmethod
    def _boxes(upper: np.ndarray, least: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Upper corners and smallest set sizes of nodes of `width` entries each."""
        cuts = np.arange(0, len(least), width)
        return np.maximum.reduceat(upper, cuts), np.minimum.reduceat(least, cuts)

    def _may_link(self, query: int, upper: np.ndarray, least: np.ndarray) -> np.ndarray:
        size = self.sizes[query]
        bound = np.minimum(np.minimum(upper, self.points[query]).sum(axis=1), size)
        return bound >= required_overlap(np.maximum(size, least), self.percent)

    def search(self, query: int) -> np.ndarray:
        """Sets still in the tree that are similar to set `query`."""
        (leaf_upper, leaf_least), (node_upper, node_least) = self.levels
        nodes = np.flatnonzero(self._may_link(query, node_upper, node_least))
        leaves = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        leaves = leaves[leaves < len(leaf_least)]
        leaves = leaves[self._may_link(query, leaf_upper[leaves], leaf_least[leaves])]
        places = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        found = self.order[places[places < len(self.order)]]
        found = found[self.alive[found]]
        found = found[self._may_link(query, self.points[found], self.sizes[found])]
        return found[self._similar(query, found)] if len(found) else found

    def _similar(self, query: int, others: np.ndarray) -> np.ndarray:
        own = self.tokens[self.starts[query]:self.starts[query + 1]]
        self.marked[own] = True
        hits = self.marked[np.concatenate([self.tokens[self.starts[o]:self.starts[o + 1]] for o in others])]
        self.marked[own] = False
        shared = np.add.reduceat(hits.astype(np.int64), np.append(0, np.cumsum(self.sizes[others])[:-1]))
        return 100 * shared >= self.percent * (self.sizes[query] + self.sizes[others] - shared)

    def forest(self) -> Iterator[tuple[int, int]]:
        """Links that connect what similarity connects, one per set at most."""
        for first in range(len(self.sizes)):
            if not self.alive[first]:
                continue
            self.alive[first] = False
            open_sets = [first]
            while open_sets:
                query = open_sets.pop()
                found = self.search(query)
                self.alive[found] = False
                for other in found.tolist():
                    yield query, other
                open_sets.extend(found.tolist())


def _link_block(words: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_pylist()
        sets = [s for chunk in table.column("text").chunks for s in shingle_sets(chunk, words)]
        links = [(ids[a], ids[b]) for a, b in CountTree(sets, percent).forest()]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _link_to_pivot(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            linked = []
            for pivot, text, s in zip(batch.column("pivot").to_pylist(), batch.column("pivot_text"),
                                      shingle_sets(batch.column("text"), words)):
                if pivot not in known:
                    known = {pivot: next(shingle_sets(pa.array([text.as_py()]), words))}
                shared = len(np.intersect1d(known[pivot], s, assume_unique=True))
                linked.append(100 * shared >= percent * (len(known[pivot]) + len(s) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("pivot"), pa.array(linked, pa.bool_())],
                                             names=["doc_id", "pivot", "linked"])
    return run


def _suspects(docs: DataFrame, classes: DataFrame, sampled: DataFrame) -> DataFrame:
    """One text for each shingle set that too few counted shingles keep apart from all others."""
    alone = (sampled.filter("counted").groupBy("shingle").agg(F.min("own").alias("own"), F.max("own").alias("other"))
             .filter("own = other").groupBy("own").agg(F.count("*").alias("n_alone")))
    open_sets = classes.join(alone, "own", "left").filter("coalesce(n_alone, 0) < prefix")
    return docs.join(open_sets.select("doc_id", "n_shingles", "prefix", "n_counted"), "doc_id")


def _candidate_edges(suspects: DataFrame, sampled: DataFrame) -> DataFrame:
    """Edges whose connected components hold every linked pair of `suspects`."""
    counts = sampled.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    # Counted shingles come before the others, and rare ones before frequent ones.
    place = F.struct((~F.col("counted")).alias("late"), F.when(F.col("counted"), F.col("n")).alias("n"), "shingle")
    shared = (sampled.join(counts, "shingle").groupBy("doc_id")
              .agg(F.array_sort(F.collect_list(place)).alias("places"), F.count_if("counted").alias("n_shared")))
    # Shingles that only one suspect has stand before all these.
    room = F.greatest(F.lit(0), F.col("prefix") - (F.col("n_counted") - F.col("n_shared"))).cast("int")
    first = (shared.join(suspects.select("doc_id", "prefix", "n_counted"), "doc_id")
             .select("doc_id", F.explode(F.slice("places", F.lit(1), room)).alias("place"))
             .select(F.col("doc_id").alias("a"), "place.shingle"))
    folder = fresh_work_dir(suspects.sparkSession, "prefixes")
    first.write.parquet(folder)
    first = suspects.sparkSession.read.parquet(folder)
    return first.join(first.groupBy("shingle").agg(F.min("a").alias("b")), "shingle").filter("a != b").select("a", "b")


def _links(suspects: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect all similar sets within each group; `groups` has node and component.

    Large groups are first cut by size, since similar sets have similar sizes: each set goes to
    its own band and to the next. Small groups share blocks. Of a band that is still large, the
    sets similar to its first document are one already, so only the rest is compared: with itself
    and with them, in blocks of bounded size.
    """
    spark, half = suspects.sparkSession, BLOCK_SHINGLES // 2
    folder = fresh_work_dir(spark, "blocks")

    def settle(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Large groups are few. Their short lists are written first, so that joining them deals no
    # group's sets to one task.
    sets = settle(suspects.select("doc_id", "n_shingles").join(groups.withColumnRenamed("node", "doc_id"), "doc_id"), "grouped")
    big = settle(sets.groupBy("component").agg(F.sum("n_shingles").alias("size")).filter(F.col("size") > half)
                 .select("component", F.lit(True).alias("big")), "big")
    # Slightly wider than linked sizes can differ, so that rounding never puts two bands between them.
    band = F.floor(F.log("n_shingles") / (-1.001 * math.log(percent / 100)))
    sets = sets.join(big, "component", "left").select("doc_id", "n_shingles", "component", F.explode(
        F.when(F.col("big"), F.array(band, band + 1)).otherwise(F.array(F.lit(-1).cast("long")))).alias("band"))
    sizes = settle(sets.filter("band >= 0").groupBy("component", "band")
                   .agg(F.sum("n_shingles").alias("size"), F.min("doc_id").alias("pivot")), "sizes")
    sets = settle(sets.join(sizes, ["component", "band"], "left").withColumn("size", F.coalesce("size", F.lit(0))), "sets")
    total = sets.filter(F.col("size") <= half).agg(F.sum("n_shingles")).first()[0] or 0
    texts = suspects.select("doc_id", "text")
    link = lambda df: df.join(texts, "doc_id").groupBy("block").applyInArrow(_link_block(words, percent), EDGES)
    links = link(sets.filter(F.col("size") <= half).select("doc_id", F.concat(F.lit("small "), F.pmod(
        F.xxhash64("component", "band"), F.lit(-(-total // half) or 1))).alias("block")))
    large = sets.filter(F.col("size") > half)
    if large.isEmpty():
        return links
    pivots = texts.select(F.col("doc_id").alias("pivot"), F.col("text").alias("pivot_text"))
    pairs = (large.select("doc_id", "pivot").join(texts, "doc_id").join(pivots, "pivot")
             .select("doc_id", "pivot", "text", "pivot_text"))
    near = settle(map_texts(pairs, _link_to_pivot(words, percent), "doc_id long, pivot long, linked boolean"), "near")
    known = large.join(near.distinct(), ["doc_id", "pivot"])
    parts = lambda which: F.ceil(F.coalesce(F.sum(F.when(which, F.col("n_shingles"))), F.lit(0)) / half).cast("int")
    split = (known.groupBy("component", "band").agg(parts(F.col("linked")).alias("n_near"), parts(~F.col("linked")).alias("n_far"))
             .filter("n_far > 0"))
    known = known.join(split, ["component", "band"]).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.when(F.col("linked"), F.col("n_near")).otherwise(F.col("n_far"))).cast("int"))
    blocks = F.expr("""case when linked then transform(sequence(0, n_far - 1), f -> concat('near ', part, ' far ', f))
        else concat(transform(sequence(0, n_near - 1), n -> concat('near ', n, ' far ', part)),
                    transform(filter(sequence(0, n_far - 1), f -> f != part),
                              f -> concat('far ', least(f, part), ' far ', greatest(f, part)))) end""")
    far = (known.select("component", "band", F.explode(blocks).alias("part"), "doc_id")
           .select(F.concat_ws(" ", "component", "band", "part").alias("block"), "doc_id"))
    return (near.filter("linked").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b"))
            .unionByName(links).unionByName(link(far)))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, sample: float | None = None) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_shingles and component_id.

    Two documents are linked when the sets of their shingles of `words` words, with A-Z read as
    a-z, have a Jaccard similarity of at least `percent` / 100. component_id is the smallest
    doc_id that links lead to. A text of fewer words is one shingle; texts without words, empty
    and null ones, are linked with nothing. Rows that repeat a doc_id are one document. `sample`
    is the share of shingles counted over the corpus; it changes the work, not the result.
    """
    spark = docs.sparkSession
    folder = fresh_work_dir(spark, "similar")
    sample = sample or 2 * (1 - percent / 100)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def settle(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    members = settle(map_texts(docs, _members(words, percent, sample), MEMBER_SCHEMA), "members")
    classes = members.filter("n_shingles > 0 and doc_id is not null").groupBy("digest", "own", "n_shingles", "prefix",
                                                                              "n_counted").agg(F.min("doc_id").alias("doc_id"))
    sampled = lambda df: map_texts(df.filter("doc_id is not null").select("doc_id", "text"),
                                   _sampled(words, percent, sample), SAMPLED_SCHEMA)
    suspects = settle(_suspects(docs, classes, sampled(docs)), "suspects")
    groups = connected_components(_candidate_edges(suspects, sampled(suspects)))
    linked = connected_components(_links(suspects, groups, words, percent))
    named = (classes.select("digest", F.col("doc_id").alias("node")).join(linked, "node", "left")
             .select("digest", F.coalesce("component", "node").alias("component_id")))
    return (members.join(named, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_copies_job(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(read_table(spark, tables, "documents"), words=3, percent=90)
