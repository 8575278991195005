"""Turn raw documents into a training corpus, stage by stage.

Every stage takes the documents its predecessor kept, as Parquet, and returns
documents with the same columns; the last adds the shard of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowatch.llm import decontaminate, jaccard_join, language_id, queries, shards
from aerowatch.operators.joins import bounded_broadcast
from aerowatch.session import materialize, small_batches

# Texts of whose n-grams a smaller share occurs in the landmarks are in no known language.
# Held-out labelled texts have 0.89 at least; Finnish, Turkish and Polish have 0.5 to 0.7.
MIN_KNOWN_NGRAMS = 0.8


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters, null texts and texts in no language that the labels name."""
    model = language_id.fit_languages(docs)
    rows = docs.select(F.struct("*").alias("row"), "text")
    known = (language_id.identify_languages(rows, model, MIN_KNOWN_NGRAMS)
             .where(F.col("language.lang") != language_id.UNKNOWN).select("row.*"))
    with small_batches(spark):
        return materialize(known)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows that repeat an id and its text, one stays.
    """
    groups = materialize(jaccard_join.near_duplicate_groups(docs))
    repeats = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(bounded_broadcast(materialize(repeats)), "doc_id", "left_anti").select(*docs.columns)
    again = materialize(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if again.isEmpty():
        return kept
    again = bounded_broadcast(again)
    return kept.join(again, "doc_id", "left_anti").select(*docs.columns).union(
        kept.join(again, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"]))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return decontaminate.without_benchmark(docs, queries.table(spark, sf_dir, "benchmark"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that domains, languages and sources have their target shares."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", "lang", "source")
    return queries.mixed(rows).select("row.*")


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents to shards of nearly equal size."""
    return shards.assign_shards(docs, queries.SHARDS)


STAGES = [
    ("language ID", in_known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark_passages),
    ("mixing to target weights", mixed_to_weights),
    ("sharding", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sharded corpus made of the documents of a data folder."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
