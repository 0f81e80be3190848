"""Mixing sources to target weights by hierarchical budgets.

Sources form a tree, by default domain, language, source. A token budget flows down from the
root: every node's children share it by weight, none gets more than its documents can supply in
`max_epochs` passes, and what a short child leaves goes to its siblings. Since a node's own
supply is the sum of its children's, only what all siblings together cannot use reaches the
node's siblings one level up.

Each leaf then reads its documents in seeded random order, pass after pass, each pass in an
order of its own, and takes the prefix that fills its budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.session import fresh_work_dir
from encore.tables import read_table

LEVELS = ("domain", "lang", "source")
DOCS_PER_SLICE = 4096


def count_words(text: Column) -> Column:
    """Words between white space; null and blank texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _path(levels: Sequence[str]) -> Column:
    """The tree path of a row as one text; a null level is a node of its own."""
    return F.to_json(F.struct(*levels)) if levels else F.lit("{}")


def leaf_budgets(leaves: DataFrame, total: Column, weights: Mapping[str, Mapping[str, float]],
                 levels: Sequence[str] = LEVELS, max_epochs: float = 4) -> DataFrame:
    """Token budget of every leaf; `leaves` has one row per leaf with its `tokens`.

    `weights` gives a node's weight among its siblings by level and value, 1 where none is given.
    """
    budgets = leaves.groupBy().agg(F.least(total, F.sum("tokens") * max_epochs).cast("double").alias("budget"))
    budgets = budgets.select(_path([]).alias("parent"), "budget")
    for depth in range(1, len(levels) + 1):
        of_level = weights.get(levels[depth - 1], {})
        weight = F.lit(1.0)
        for value, w in of_level.items():
            weight = F.when(F.col(levels[depth - 1]).eqNullSafe(F.lit(value)), F.lit(float(w))).otherwise(weight)
        nodes = (leaves.groupBy(*levels[:depth]).agg((F.sum("tokens") * max_epochs).cast("double").alias("supply"))
                 .select(_path(levels[:depth - 1]).alias("parent"), _path(levels[:depth]).alias("node"), "supply",
                         weight.alias("weight")))
        # Siblings in the order in which a rising water level fills them up; the level reached is
        # the highest that any of them sees once those before it are full.
        order = Window.partitionBy("parent").orderBy(F.try_divide("supply", "weight").asc_nulls_last(), "node")
        before = F.coalesce(F.sum("supply").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        level = F.try_divide(F.col("budget") - before, rest)
        budgets = (nodes.join(budgets, "parent").withColumn("seen", level)
                   .withColumn("level", F.greatest(F.max("seen").over(Window.partitionBy("parent")), F.lit(0.0)))
                   .select(F.col("node").alias("parent"),
                           F.least("supply", F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("budget")))
    return budgets.withColumnRenamed("parent", "leaf")


def plan_mix(docs: DataFrame, folder: str, weights: Mapping[str, Mapping[str, float]], share: float = 0.5,
             levels: Sequence[str] = LEVELS, max_epochs: float = 4, seed: int = 1,
             tokens: Column | None = None) -> DataFrame:
    """Per leaf, its whole passes and where its last pass ends: leaf, passes, cut_at, cut_id.

    The budget is `share` of all tokens of `docs`. `folder` receives the plan and a
    table of ids and token counts, which later steps read instead of the texts.
    """
    spark = docs.sparkSession
    counted = docs.select("doc_id", _path(levels).alias("leaf"), *levels,
                          (count_words(F.col("text")) if tokens is None else tokens).alias("tokens"))
    counted.write.parquet(f"{folder}/counted")
    counted = spark.read.parquet(f"{folder}/counted")
    leaves = counted.groupBy("leaf", *levels).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n_docs"))
    total = F.sum("tokens") * share
    plans = (leaves.join(leaf_budgets(leaves, total, weights, levels, max_epochs), "leaf")
             .withColumn("passes", F.floor(F.coalesce(F.try_divide("budget", "tokens"), F.lit(0.0)) + 1e-9).cast("int"))
             .select("leaf", "passes", (F.col("budget") - F.col("passes") * F.col("tokens")).alias("rest"),
                     F.ceil(F.col("n_docs") / DOCS_PER_SLICE).alias("n_slices")))
    plans.write.parquet(f"{folder}/plans")
    plans = spark.read.parquet(f"{folder}/plans")
    placed = (counted.select("doc_id", "leaf", "tokens").join(plans, "leaf")
              .withColumn("at", place(seed, "passes"))
              .withColumn("slice", F.floor((F.col("at") / 2.0**64 + 0.5) * F.col("n_slices"))))
    by_slice = Window.partitionBy("leaf").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = (placed.groupBy("leaf", "slice", "rest").agg(F.sum("tokens").alias("sum"))
            .withColumn("start", F.coalesce(F.sum("sum").over(by_slice), F.lit(0)))
            .filter((F.col("start") < F.col("rest")) & (F.col("start") + F.col("sum") >= F.floor("rest")))
            .groupBy("leaf").agg(F.min_by(F.struct("slice", "start"), "slice").alias("end"))
            .select("leaf", "end.slice", "end.start"))
    by_place = Window.partitionBy("leaf").orderBy("at", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (placed.join(ends, ["leaf", "slice"])
            .withColumn("begins", F.col("start") + F.coalesce(F.sum("tokens").over(by_place), F.lit(0)))
            .filter(F.col("begins") < F.col("rest"))
            .groupBy("leaf").agg(F.max(F.struct("at", "doc_id")).alias("cut")))
    # Written, so that its measured size decides how it is joined to the texts.
    (plans.join(cuts, "leaf", "left").select("leaf", "passes", F.col("cut.at").alias("cut_at"), F.col("cut.doc_id").alias("cut_id"))
     .write.parquet(f"{folder}/cuts"))
    return spark.read.parquet(f"{folder}/cuts")


def place(seed: int, passes: str) -> Column:
    """A document's place in the last, partial pass of its leaf, after `passes` whole ones."""
    return F.xxhash64(F.lit(seed), F.col(passes), F.col("doc_id"))


def mix_sources(docs: DataFrame, weights: Mapping[str, Mapping[str, float]], share: float = 0.5,
                levels: Sequence[str] = LEVELS, max_epochs: float = 4, seed: int = 1,
                tokens: Column | None = None) -> DataFrame:
    """The chosen rows of `docs` with `epochs`, how many times the mix reads each.

    `docs` has doc_id, text and the columns named in `levels`; other columns pass through. The
    document that reaches a leaf's budget is taken whole. Empty and null texts count no tokens
    and come along when their place lies within the prefix. Rows that repeat a doc_id share one
    place and are taken or left together. An empty table gives an empty mix.
    """
    plan = plan_mix(docs, fresh_work_dir(docs.sparkSession, "mix"), weights, share, levels, max_epochs, seed, tokens)
    plan = plan.select(F.struct("passes", "cut_at", "cut_id").alias("_plan"), F.col("leaf").alias("_leaf"))
    at = place(seed, "_plan.passes")
    within = (at < F.col("_plan.cut_at")) | ((at == F.col("_plan.cut_at")) & (F.col("doc_id") <= F.col("_plan.cut_id")))
    times = F.col("_plan.passes") + F.coalesce(within, F.lit(False)).cast("int")
    chosen = docs.withColumn("_leaf", _path(levels)).join(plan, "_leaf").withColumn("_times", times)
    return chosen.filter("_times > 0").select(*[docs[c] for c in docs.columns if c != "epochs"],
                                              F.col("_times").alias("epochs"))


# Target weights of the corpus mix and the domain of each source: the crawl's one large source
# and the curated ones.
CORPUS_WEIGHTS = {"domain": {"crawl": 1.0, "curated": 2.0}, "lang": {"en": 3.0, "de": 1.0, "es": 1.0, "fr": 1.0}}


def corpus_domain(source: Column) -> Column:
    return F.when(source == "src0", F.lit("crawl")).otherwise(F.lit("curated"))


def mix_corpus_job(spark: SparkSession, tables: str) -> DataFrame:
    """Half of the corpus' tokens at the target weights: doc_id, its leaf and its epochs."""
    docs = read_table(spark, tables, "documents").withColumn("domain", corpus_domain(F.col("source")))
    return mix_sources(docs, CORPUS_WEIGHTS).select("doc_id", "domain", "lang", "source", "epochs")
