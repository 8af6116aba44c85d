"""Messages per second of every queue, corrected by rows that come late.

A second closes when a batch has brought a row that is newer than its end by
the delay allowed. Later rows of that second are counted apart, so the count
given at closing and its correction both stay visible and none is lost.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglog.functions.timefn import MICROS, floor_micros
from msglog.sources import tables
from msglog.streaming.jobs import FILES_PER_TRIGGER, run_batches
from msglog.workdir import new_run_dir

COUNT_SCHEMA = "queue string, second long, rows long, newest long, late boolean, folder string"
BATCH_SCHEMA = "batch long, folder string, newest long, late_rows long"

log = logging.getLogger(__name__)


def count_batch(batch: DataFrame, number: int, root: str, delay_seconds: int) -> None:
    """Store a batch's counts. They become valid by the batch's entry, which
    also holds its number of late rows; a batch that has one is not counted again."""
    spark, folder = batch.sparkSession, uuid.uuid4().hex
    before = tables.read_or_empty(spark, f"{root}/batches", BATCH_SCHEMA)
    done, newest = before.select(F.coalesce(F.bool_or(F.col("batch") == number), F.lit(False)), F.max("newest")).first()
    if done:
        return
    counts = batch.groupBy("queue", floor_micros("arrival_ts", 1).alias("second")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.unix_micros("arrival_ts")).alias("newest")
    )
    late = F.lit(False) if newest is None else F.col("second") + MICROS <= newest - delay_seconds * MICROS
    counts.withColumn("late", late).write.parquet(f"{root}/counts/folder={folder}")
    stored = spark.read.schema(COUNT_SCHEMA).parquet(f"{root}/counts/folder={folder}")
    entry = stored.select(
        F.lit(number).cast("long").alias("batch"),
        F.lit(folder).alias("folder"),
        "newest",
        F.when(F.col("late"), F.col("rows")).otherwise(0).alias("late_rows"),
    )
    entry = entry.groupBy("batch", "folder").agg(F.max("newest").alias("newest"), F.sum("late_rows").alias("late_rows"))
    entry.coalesce(1).write.mode("append").parquet(f"{root}/batches")
    log.info("batch %d: %d late rows", number, late_rows(spark, root).get(number, 0))


def late_rows(spark: SparkSession, root: str) -> dict[int, int]:
    """The number of late rows of each batch."""
    return {r.batch: r.late_rows for r in tables.read_or_empty(spark, f"{root}/batches", BATCH_SCHEMA).collect()}


def late_corrected_rate(
    spark: SparkSession,
    data_dir: str,
    delay_seconds: int = 60,
    root: str | None = None,
    runs: int = 2,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Per queue and second: the count at closing, the rows that came later,
    and their sum."""
    root = root or new_run_dir(spark, "late-rates")
    stream = tables.stream_table(spark, data_dir, tables.QUEUE_DELIVERIES, max_files_per_trigger=files_per_trigger)
    run_batches(stream.select("queue", "arrival_ts"), lambda b, n: count_batch(b, n, root, delay_seconds), f"{root}/checkpoint", runs)
    valid = tables.read_or_empty(spark, f"{root}/batches", BATCH_SCHEMA).select("folder")
    counts = tables.read_or_empty(spark, f"{root}/counts", COUNT_SCHEMA).join(valid, "folder", "left_semi")
    return counts.groupBy("queue", F.timestamp_micros("second").alias("window_start")).agg(
        F.sum(F.when(F.col("late"), 0).otherwise(F.col("rows"))).alias("first_count"),
        F.sum(F.when(F.col("late"), F.col("rows")).otherwise(0)).alias("late_count"),
        F.sum("rows").alias("message_count"),
    )
