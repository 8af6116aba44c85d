"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglog.workdir import new_run_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """df as a table in a new folder below the cluster's shared folder: it is
    computed once, its lineage ends there, and it outlives lost executors."""
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused(name: str, *frames: DataFrame) -> str:
    """name, with underscores in front until no frame has such a column."""
    taken = {c.lower() for df in frames for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


#: Ids, at 8 bytes each, that may be sent to every executor.
FEW_IDS = 2_000_000


def by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """A left_semi or left_anti join of docs with a stored table of distinct
    doc_ids. Up to FEW_IDS ids go to the documents, which then stay where they
    lie; more are joined by a shuffle."""
    few = ids.limit(FEW_IDS + 1).count() <= FEW_IDS
    return docs.join(F.broadcast(ids) if few else ids, "doc_id", how)
