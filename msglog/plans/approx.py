"""Approximate monitoring queries: one pass, bounded memory per task, with
stated error bounds, for logs too large to count exactly every minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglog.functions.text import decode_utf8, utf16_length
from msglog.functions.timefn import floor_time
from msglog.operators.sketches import heavy_hitters
from msglog.sources import tables


def approx_distinct_bodies_per_minute(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC minute over all queues: exact rows and a HyperLogLog++
    estimate of distinct raw bodies (relative standard deviation ``rsd``)."""
    d = tables.deliveries(spark, data_dir).select("arrival_ts", "value")
    return d.groupBy(floor_time("arrival_ts", 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("value", rsd).cast("double").alias("distinct_bodies"),
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per queue: exact rows and approximate 50th, 90th and 99th percentiles
    of UTF-16 body length (rank error about 1/accuracy of the rows)."""
    d = tables.deliveries(spark, data_dir).select("queue", utf16_length(decode_utf8("value")).alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("queue").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "queue",
        "rows",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Every raw body making up at least ``support`` of all deliveries, with
    a count estimate within ``error`` of all rows, from mergeable per-task
    Misra-Gries summaries."""
    d = tables.deliveries(spark, data_dir).select(F.col("value").alias("body"))
    return heavy_hitters(d, "body", support, error)
