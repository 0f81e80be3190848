"""Artists that a listener has not played yet and may like, learned from what everybody plays.

Matrix factorisation gives every listener and every artist a vector, and a preference is the dot
product of the two. The best artists of a listener are found exactly without scoring every pair:
artists are searched in blocks by falling vector length, and a listener is done once even a vector
of the next length, pointing the listener's way, could not enter the list.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.operators.ranking import grouped_row_number
from encore.plans.plays import ARTIST
from encore.session import fresh_work_dir
from encore.sources.store import Store, new_load_id
from encore.tables import read_table

TABLE = "recommend_artists"
TOP = 10
# Artists sent to all tasks at a time, and those among them scored in one product.
ARTISTS_PER_ROUND, ARTISTS_PER_STEP = 100_000, 1024
FACTORS, ROUNDS, REGULARISATION, CONFIDENCE = 8, 8, 0.3, 1.0
# Hidden pairs are compared with at most so many artists.
COMPARED_ARTISTS = 2000
LISTENER_SCHEMA = "listener int, vector array<float>, played array<int>, best array<int>, scores array<double>, done boolean"


@dataclass
class Preferences:
    """Numbered names with their vectors: listeners (username, listener, vector), artists (artist, number, vector)."""

    listeners: DataFrame
    artists: DataFrame


def listener_artists(raw: DataFrame) -> DataFrame:
    """Plays above 0 ms per listener and artist: username, artist, n_plays."""
    plays = raw.filter(F.col(ARTIST).isNotNull() & (F.col("ms_played") > 0))
    return plays.groupBy("username", F.col(ARTIST).alias("artist")).agg(F.count(F.lit(1)).alias("n_plays"))


def numbered(names: DataFrame, name: str, number: str) -> DataFrame:
    """Distinct values of `name` with numbers from 1, as factorisation needs them."""
    rows = names.select(name).distinct().withColumn("_all", F.lit(0))
    return grouped_row_number(rows, ["_all"], [F.col(name)], number).select(name, F.col(number).cast("int").alias(number))


def fit_preferences(pairs: DataFrame, folder: str) -> Preferences:
    """Vectors of all listeners and artists of `pairs`, stored under `folder`."""
    spark = pairs.sparkSession
    numbered(pairs, "username", "listener").write.parquet(f"{folder}/usernames")
    numbered(pairs, "artist", "number").write.parquet(f"{folder}/names")
    usernames, names = spark.read.parquet(f"{folder}/usernames"), spark.read.parquet(f"{folder}/names")
    rated = (pairs.join(usernames, "username").join(names, "artist")
             .select("listener", "number", F.log1p("n_plays").cast("float").alias("strength")))
    rated.write.parquet(f"{folder}/pairs")
    als = ALS(rank=FACTORS, maxIter=ROUNDS, regParam=REGULARISATION, alpha=CONFIDENCE, implicitPrefs=True, seed=11,
              userCol="listener", itemCol="number", ratingCol="strength")
    fitted = als.fit(spark.read.parquet(f"{folder}/pairs"))
    for kind, vectors in (("listeners", fitted.userFactors), ("artists", fitted.itemFactors)):
        vectors.withColumnRenamed("features", "vector").write.parquet(f"{folder}/{kind}")
    vectors = lambda kind, number: spark.read.parquet(f"{folder}/{kind}").withColumnRenamed("id", number)
    return Preferences(usernames.join(vectors("listeners", "listener"), "listener"),
                       names.join(vectors("artists", "number"), "number"))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def _search(numbers: np.ndarray, vectors: np.ndarray, next_length: float, top: int):
    """Improve each listener's list by a block of artists, given by falling vector length."""
    lengths = np.append(np.linalg.norm(vectors, axis=1), next_length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = _matrix(batch.column("vector"))
            reach = np.linalg.norm(wanted, axis=1) * (1 + 1e-9)
            played = [np.asarray(p, np.int32) for p in batch.column("played").to_pylist()]
            best, scores = (np.full((len(batch), top), x, t) for x, t in ((0, np.int32), (-np.inf, np.float64)))
            for i, (b, s) in enumerate(zip(batch.column("best").to_pylist(), batch.column("scores").to_pylist())):
                best[i, :len(b)], scores[i, :len(s)] = b, s
            for lo in range(0, len(numbers), ARTISTS_PER_STEP):
                open_ = np.flatnonzero(reach * lengths[lo] >= scores[:, -1])
                if not len(open_):
                    break
                block = numbers[lo:lo + ARTISTS_PER_STEP]
                new = wanted[open_] @ vectors[lo:lo + ARTISTS_PER_STEP].T
                for row, i in enumerate(open_):
                    new[row, np.isin(block, played[i])] = -np.inf
                both = np.hstack([scores[open_], new])
                artists = np.hstack([best[open_], np.broadcast_to(block, new.shape)])
                order = np.lexsort((artists, -both), axis=1)[:, :top]
                scores[open_] = np.take_along_axis(both, order, 1)
                best[open_] = np.take_along_axis(artists, order, 1)
            found = np.isfinite(scores)
            yield pa.RecordBatch.from_arrays(
                [batch.column("listener"), batch.column("vector"), batch.column("played"),
                 pa.array([b[f] for b, f in zip(best, found)], pa.list_(pa.int32())),
                 pa.array([s[f] for s, f in zip(scores, found)], pa.list_(pa.float64())),
                 pa.array(reach * next_length < scores[:, -1])],
                names=["listener", "vector", "played", "best", "scores", "done"])
    return run


def best_artists(listeners: DataFrame, artists: DataFrame, folder: str, top: int = TOP) -> DataFrame:
    """Per listener (listener, vector, played) the `top` unplayed `artists` (number, vector) by score.

    Returns listener, best (artist numbers, best first) and scores. Equal scores rank by number.
    """
    spark = listeners.sparkSession
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    ranked = grouped_row_number(artists.select("number", "vector", length.alias("length"), F.lit(0).alias("_all")), ["_all"],
                                [F.desc("length"), F.col("number")], "place")
    ranked.withColumn("round", F.expr(f"(place - 1) div {ARTISTS_PER_ROUND}").cast("int")).write.partitionBy("round").parquet(f"{folder}/by_length")
    by_length = spark.read.parquet(f"{folder}/by_length")
    longest = dict(by_length.groupBy("round").agg(F.max("length")).collect())
    empty = lambda kind: F.array().cast(f"array<{kind}>")
    state = listeners.select("listener", "vector", "played", empty("int").alias("best"), empty("double").alias("scores"), F.lit(False).alias("done"))
    for i in sorted(longest):
        block = by_length.filter(F.col("round") == i).orderBy("place").select("number", "vector").toArrow().combine_chunks()
        numbers, vectors = block.column("number").to_numpy().astype(np.int32), _matrix(block.column("vector").combine_chunks())
        search = _search(numbers, vectors, longest.get(i + 1, 0.0), top)
        state.filter("not done").mapInArrow(search, LISTENER_SCHEMA).write.parquet(f"{folder}/found/step={i}")
        state = spark.read.parquet(f"{folder}/found/step={i}")
        if state.filter("not done").isEmpty():
            break
    found = spark.read.parquet(f"{folder}/found")
    return found.filter(F.col("done") | (F.col("step") == found.agg(F.max("step")).first()[0])).select("listener", "best", "scores")


def recommend_artists(raw: DataFrame, folder: str, top: int = TOP) -> DataFrame:
    """Per listener the `top` artists without a play by them, best first; all of them if fewer.

    Plays need an artist and more than 0 ms. Output: username, rank (from 1), artist and score.
    Working tables go under `folder`.
    """
    pairs = listener_artists(raw)
    preferences = fit_preferences(pairs, f"{folder}/all")
    played = pairs.sparkSession.read.parquet(f"{folder}/all/pairs").groupBy("listener").agg(F.collect_list("number").alias("played"))
    found = best_artists(preferences.listeners.join(played, "listener"), preferences.artists, f"{folder}/search", top)
    rows = found.select("listener", F.posexplode(F.arrays_zip("best", "scores")).alias("place", "one"))
    return (rows.select("listener", (F.col("place") + 1).alias("rank"), F.col("one.best").alias("number"), F.col("one.scores").alias("score"))
            .join(preferences.artists.select("number", "artist"), "number")
            .join(preferences.listeners.select("listener", "username"), "listener")
            .select("username", "rank", "artist", "score"))


def hidden_position(raw: DataFrame, folder: str) -> tuple[int, float | None]:
    """How well preferences foresee artists that a listener plays but the model was not shown.

    A fifth of all (listener, artist) pairs is hidden while fitting. Each listener's artists
    without a remaining pair are then ordered by score. Returns the number of hidden pairs and
    their mean position in that order, from 0 (first) to 1 (last); chance gives 0.5. Positions are
    taken among at most `COMPARED_ARTISTS` artists, drawn by a hash of their names.
    """
    pairs = listener_artists(raw)
    hidden = F.pmod(F.xxhash64("username", "artist", F.lit("hidden")), F.lit(5)) == 0
    shown = fit_preferences(pairs.filter(~hidden), folder)
    compared = shown.artists.orderBy(F.xxhash64("artist"), "artist").limit(COMPARED_ARTISTS).select("number", "vector").toArrow().combine_chunks()
    if not len(compared):
        return 0, None
    numbers, vectors = compared.column("number").to_numpy(), _matrix(compared.column("vector").combine_chunks())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _matrix(batch.column("vector")) @ vectors.T
            positions = []
            for row, played, asked in zip(scores, batch.column("played").to_pylist(), batch.column("hidden").to_pylist()):
                row = np.sort(row[~np.isin(numbers, played)])
                own = np.array([a["score"] for a in asked])
                above = len(row) - (np.searchsorted(row, own - 1e-9) + np.searchsorted(row, own + 1e-9, "right")) / 2
                positions.append(float(above.sum() / max(len(row), 1)))
            yield pa.RecordBatch.from_pydict({"n": pa.array([len(h) for h in batch.column("hidden").to_pylist()], pa.int64()),
                                              "positions": pa.array(positions, pa.float64())})

    score = F.aggregate(F.zip_with("vector", "artist_vector", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda s, x: s + x)
    asked = (pairs.filter(hidden).join(shown.listeners, "username")
             .join(shown.artists.select("artist", F.col("vector").alias("artist_vector")), "artist")
             .groupBy("listener").agg(F.first("vector").alias("vector"), F.collect_list(F.struct(score.alias("score"))).alias("hidden")))
    played = raw.sparkSession.read.parquet(f"{folder}/pairs").groupBy("listener").agg(F.collect_list("number").alias("played"))
    n, total = asked.join(played, "listener").mapInArrow(place, "n long, positions double").agg(F.sum("n"), F.sum("positions")).first()
    return n or 0, total / n if n else None


def recommend_artists_job(spark: SparkSession, tables: str) -> DataFrame:
    """Recommendations for all listeners; their quality on hidden pairs goes to the load history."""
    folder = fresh_work_dir(spark, "recommend")
    raw = read_table(spark, tables, "plays_raw")
    n, position = hidden_position(raw, f"{folder}/hidden")
    Store(spark, folder).record(new_load_id("recommend"), TABLE, schemas.STATUS_SUCCESS, schemas.STATE_CREATE,
                                message=json.dumps({"hidden_pairs": n, "mean_position": position}))
    return recommend_artists(raw, folder)
