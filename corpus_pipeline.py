"""From raw documents to stored token ids, stage by stage.

Every stage takes the documents that the one before it kept, so a run can resume after any of
them. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import decontaminate, mixing, quality, similar, token_codes
from encore.session import fresh_work_dir
from encore.tables import read_table

MIX_SHARE = 0.8


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, quality.fit_on_labels(docs, read_table(spark, sf_dir, "labels")))


def keep_one_row_per_id(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Of rows that repeat a doc_id the smallest, column by column; every other row as it is."""
    folder = fresh_work_dir(spark, "repeated")
    docs.groupBy("doc_id").count().filter("count > 1").select("doc_id").write.parquet(f"{folder}/ids")
    repeated = spark.read.parquet(f"{folder}/ids")
    if repeated.isEmpty():
        return docs
    smallest = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(smallest.select("row.*"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group that shares four fifths of its five-word shingles.

    Rows that repeat a doc_id are one document, and one of them stands for it. Rows without a
    doc_id are in no group and all stay.
    """
    named = keep_one_row_per_id(spark, docs.filter("doc_id is not null"))
    groups = similar.similar_groups(named, words=5, percent=80, sample=0.3)
    first = named.join(groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    return first.select(*docs.columns).unionByName(docs.filter("doc_id is null"))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Most of the remaining words at the corpus' target weights, each document once at most."""
    used = ("doc_id", "text", "lang", "source")
    names = {c: c if c in used else f"own_{i}" for i, c in enumerate(docs.columns)}
    placed = docs.withColumnsRenamed(names).withColumn("domain", mixing.corpus_domain(F.col("source")))
    mixed = mixing.mix_sources(placed, mixing.CORPUS_WEIGHTS, share=MIX_SHARE, max_epochs=1)
    return mixed.select(*[F.col(name).alias(c) for c, name in names.items()])


def store_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token ids and returns, per document, where they lie."""
    folder = fresh_work_dir(spark, "tokens")
    token_codes.write_tokens(docs, folder, token_codes.corpus_tokenizer())
    return token_codes.describe_tokens(spark, folder)


STAGES = [
    ("quality", keep_good_quality),
    ("near copies", keep_one_of_each_group),
    ("decontamination", drop_benchmark_items),
    ("mixing", mix_to_weights),
    ("token ids", store_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is written and read again."""
    folder = fresh_work_dir(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
