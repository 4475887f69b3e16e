"""From raw documents to a training corpus: filter, deduplicate, decontaminate, mix and shard.

Every stage takes ``(spark, docs, tables_root)`` and works on all that the one
before it kept.  ``run`` writes each stage's result to the session's shared
folder and reads it back for the next, so a lost executor costs one stage's
tasks and not the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import decontamination, jaccard_join, quality_rules, sharding, source_mixing
from tripyard.llm.texts import stored

SHARDS = 8


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Documents that the fixed quality rules and those learned from ``labels`` keep."""
    labels = spark.read.parquet(f"{tables_root}/labels.parquet")
    return quality_rules.keep_good(docs, quality_rules.learn_quality_rules(docs, labels))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """One document of each group whose five-word shingles are four fifths the same."""
    return jaccard_join.keep_one_of_each(docs, width=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Documents without an item of ``benchmark``."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_root}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Documents as often as the target weights of their sources take them."""
    return source_mixing.mix_documents(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """All documents with their ``shard`` and ``slot`` in a reproducible shuffle."""
    keyed = docs.withColumn("_content", F.xxhash64(*docs.columns))
    return sharding.shard_rows(keyed, SHARDS, ["doc_id", "_content"]).drop("_content")


STAGES = [
    ("quality rules", keep_good_text),
    ("near-copies", keep_one_copy),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, tables_root: str) -> DataFrame:
    """The corpus made of ``documents`` below ``tables_root``, with each row's shard and slot."""
    docs = spark.read.parquet(f"{tables_root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_root), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, tables_root)
