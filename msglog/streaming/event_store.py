"""The event store: delivered envelopes, one row per event, by day.

Each batch of the log is merged into the days it touches: those days are
written anew into a folder of the batch, and an entry for each day then names
that folder as the day's newest. Until its entries are there, a batch has
changed nothing. Merging keeps the first delivery's values and the set of
queues, so loading a delivery again changes nothing either.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglog.functions import envelope as E
from msglog.functions.uuid1 import is_time_uuid, uuid_time
from msglog.sources import tables
from msglog.streaming.jobs import FILES_PER_TRIGGER, run_batches
from msglog.workdir import new_run_dir

EVENT_SCHEMA = (
    "bucket_name string, event_id string, event_ts timestamp, event_name string, payload string, "
    "first_arrival_ts timestamp, queues array<string>, first_offset long, folder string, day string"
)
UNFILED_SCHEMA = (
    "log_offset long, queue string, arrival_ts timestamp, bucket_name string, event_id string, event_name string, payload string, folder string"
)
# A day without a name stands for the batch itself.
ENTRY_SCHEMA = "day string, folder string, version long"
# Where events go whose bucket is not named like a day.
OTHER_DAYS = "other"


def merge_events(rows: DataFrame) -> DataFrame:
    """One row per event from rows of the store's shape."""
    return (
        rows.groupBy("day", "bucket_name", "event_id")
        .agg(
            F.min(F.struct("first_offset", "event_name", "payload")).alias("first"),
            F.min("first_arrival_ts").alias("first_arrival_ts"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("queues")))).alias("queues"),
        )
        .select("bucket_name", "event_id", uuid_time("event_id").alias("event_ts"), "first.event_name", "first.payload", "first_arrival_ts", "queues", "first.first_offset", "day")
    )


def stored_events(spark: SparkSession, root: str, days: DataFrame | None = None) -> DataFrame:
    """The store's events, of all days or of the given ones. Only each day's newest
    folder is listed and read; their names, one a calendar day, go through the driver."""
    entries = tables.read_or_empty(spark, f"{root}/entries", ENTRY_SCHEMA).where("day is not null")
    if days is not None:
        entries = entries.join(days, "day", "left_semi")
    newest = entries.groupBy("day").agg(F.max_by("folder", "version").alias("folder")).collect()
    if not newest:
        return spark.createDataFrame([], EVENT_SCHEMA)
    paths = [f"{root}/events/folder={r.folder}/day={r.day}" for r in newest]
    return spark.read.schema(EVENT_SCHEMA).option("basePath", f"{root}/events").parquet(*paths)


def unfiled_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes without a bucket or a time UUID, one row per log position."""
    batches = tables.read_or_empty(spark, f"{root}/entries", ENTRY_SCHEMA).select("folder").distinct()
    found = tables.read_or_empty(spark, f"{root}/unfiled", UNFILED_SCHEMA).join(batches, "folder", "left_semi")
    return found.drop("folder").dropDuplicates(["log_offset"])


def load(deliveries: DataFrame, root: str) -> None:
    """Merge deliveries (log_offset, queue, arrival_ts, value) into the store."""
    spark, folder = deliveries.sparkSession, uuid.uuid4().hex
    filed = F.col("bucket_name").isNotNull() & is_time_uuid("event_id")
    found = E.envelopes(deliveries).withColumn("filed", filed).persist()
    try:
        found.where(~F.col("filed")).drop("filed").write.parquet(f"{root}/unfiled/folder={folder}")
        day = F.when(F.col("bucket_name").rlike(r"^date_\d{4}_\d{2}_\d{2}\z"), F.col("bucket_name")).otherwise(OTHER_DAYS)
        new = found.where("filed").select(
            "bucket_name",
            F.lower("event_id").alias("event_id"),
            "event_name",
            "payload",
            F.col("arrival_ts").alias("first_arrival_ts"),
            F.array("queue").alias("queues"),
            F.col("log_offset").alias("first_offset"),
            day.alias("day"),
        )
        days = new.select("day").distinct()
        old = stored_events(spark, root, days).select(*new.columns)
        merge_events(old.union(new)).write.partitionBy("day").parquet(f"{root}/events/folder={folder}")
        version = tables.read_or_empty(spark, f"{root}/entries", ENTRY_SCHEMA).select(F.max("version")).first()[0] or 0
        entries = days.union(spark.createDataFrame([(None,)], "day string"))
        entries = entries.select("day", F.lit(folder).alias("folder"), F.lit(version + 1).cast("long").alias("version"))
        entries.coalesce(1).write.mode("append").parquet(f"{root}/entries")
    finally:
        found.unpersist()


def event_store(
    spark: SparkSession, data_dir: str, root: str | None = None, runs: int = 2, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """The event store after loading the whole log into it as a stream."""
    root = root or new_run_dir(spark, "event-store")
    log = tables.stream_table(spark, data_dir, tables.QUEUE_DELIVERIES, max_files_per_trigger=files_per_trigger)
    log = log.select("log_offset", "queue", "arrival_ts", "value")
    run_batches(log, lambda batch, _: load(batch, root), f"{root}/checkpoint", runs)
    return stored_events(spark, root).select(
        "bucket_name", "event_id", "event_ts", "event_name", "payload", "first_arrival_ts", "queues"
    )
