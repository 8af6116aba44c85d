"""Kinds of message in a log of mostly unique bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msglog.functions.text import decode_utf8
from msglog.sources import tables

UUID = "[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
# A whole run of letters and digits that has a digit; each run is looked at once, from its start.
NUMBERED = "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"
#: Rows of the log that one task takes on average.
ROWS_PER_TASK = 250_000


def template(body: Column | str) -> Column:
    """body with every UUID, number and name with a number in it replaced by #."""
    return F.regexp_replace(F.regexp_replace(body, UUID, "#"), NUMBERED, "#")


def in_parts(rows: DataFrame, parts: int, key: str) -> DataFrame:
    """rows dealt into so many tasks by key. Their part is a column too: what is
    grouped by it is summed within the task, before the next deal."""
    return rows.withColumn("part", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")).repartitionById(parts, "part")


def message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per template: deliveries, distinct bodies and queues, first and last
    arrival, and the first body in log order.

    Deliveries are summed per body and queue before anything is compared, so a
    template's cost follows its different bodies, not how often they came. A
    longer log is dealt into more tasks, so that none needs more memory."""
    log = tables.deliveries(spark, data_dir).select("log_offset", "queue", "arrival_ts", "value")
    parts = log.count() // ROWS_PER_TASK + 1
    once = in_parts(log, parts, "log_offset").dropDuplicates(["part", "log_offset"])
    sums = once.groupBy("part", decode_utf8("value").alias("body"), "queue").agg(
        F.count(F.lit(1)).alias("n"), F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last"), F.min("log_offset").alias("log_offset")
    )
    totals = [F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")]
    bodies = in_parts(sums, parts, "body").groupBy("part", "body", "queue").agg(*totals, F.min("log_offset").alias("log_offset"))
    # A body that came to several queues counts in one of them.
    counted = F.row_number().over(Window.partitionBy("part", "body").orderBy("queue")) == 1
    example = F.min("example").alias("example")
    queues = (
        bodies.select("*", template("body").alias("template"), counted.cast("long").alias("bodies"), F.struct("log_offset", "body").alias("example"))
        .groupBy("part", "template", "queue")
        .agg(*totals, F.sum("bodies").alias("bodies"), example)
    )
    return (
        in_parts(queues, parts, "template")
        .groupBy("part", "template")
        .agg(
            F.sum("n").alias("deliveries"),
            F.sum("bodies").alias("bodies"),
            F.count_distinct("queue").alias("queues"),
            F.min("first").alias("first_arrival_ts"),
            F.max("last").alias("last_arrival_ts"),
            example,
        )
        .drop("part")
        .withColumn("example", F.col("example.body"))
    )
