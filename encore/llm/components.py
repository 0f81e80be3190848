"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import fresh_work_dir

EDGES = "a long, b long"
EDGES_PER_FOREST = 1_000_000


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each task's edges as stars around the smallest node of their local components."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    def stars() -> pa.RecordBatch:
        edges = [(x, r) for x in list(parent) if (r := root(x)) != x]
        a, b = zip(*edges) if edges else ((), ())
        return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        if len(parent) > EDGES_PER_FOREST:
            yield stars()
            parent.clear()
    yield stars()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge; a component is named by its smallest node.

    Edges are contracted to stars round by round until none changes. Every round is written to
    the shared working folder, so a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    folder = fresh_work_dir(spark, "components")

    def settle(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(EDGES).parquet(f"{folder}/{name}")

    stars = settle(edges.select("a", "b").filter("a != b").mapInArrow(_forests, EDGES).distinct(), "0")
    rounds = 0
    while not stars.isEmpty():
        # Every edge points from a node to a smaller one. A node with several smaller neighbours
        # joins them all to the least of them.
        least = stars.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
        joined = stars.join(least, "a")
        small = joined.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        small = small.select("e.*").filter("a != b").distinct()
        # Then every node's larger neighbours go on to what the node itself points to.
        up = small.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "b")
        moved = small.join(up, "b", "left").select("a", F.coalesce("least", "b").alias("b"))
        rounds += 1
        stars = settle(moved.distinct(), str(rounds))
        ends = stars.select("b").distinct().join(stars.select("a").distinct(), F.col("a") == F.col("b"), "left_semi")
        if ends.isEmpty() and stars.groupBy("a").count().filter("count > 1").isEmpty():
            break
    named = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return named.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
