"""From raw documents to shuffled training shards.

STAGES are applied in order. Each takes what the one before kept and returns
documents; the last one adds each row's shard and its place there. run() writes
every stage's result as a table below the cluster's shared folder, so that a
stage starts from stored rows and none is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msglog.llm import decontamination, near_duplicates, quality, queries, sharding
from msglog.llm.tables import written


def drop_bad(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail the quality rules, or whose host does, go."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, one document stays."""
    return near_duplicates.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark items go."""
    return decontamination.without_leaks(docs, queries.table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources are brought to their target weights; a document may come several times."""
    return queries.mixed_documents(docs).select(*docs.columns)


def shuffle(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All rows are shuffled into shards of equal size."""
    return sharding.shuffle_into_shards(docs, queries.SHARDS)


STAGES = [
    ("quality rules", drop_bad),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", shuffle),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in sf_dir."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
