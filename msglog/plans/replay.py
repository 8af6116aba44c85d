"""Replaying and merging the log in slices, with durable progress.

* ``resume_from_offset``: a consumer restarts strictly after its last
  committed log offset, read from a durable commit folder.
* ``minute_counts_upsert``: a per-queue, per-minute count table kept current
  by merging slices of the log; a ledger of applied offsets makes reruns
  change nothing. Each merge writes a new table version and never rewrites
  the folder it reads from.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msglog.functions.text import byte_length, decode_utf8
from msglog.functions.timefn import floor_time
from msglog.plans.jobs import DEFAULT_QUEUE, queue_rows
from msglog.sources import tables
from msglog.workdir import new_run_dir

COMMIT_SCHEMA = "batch long, log_offset long, folder string"
REPLAY_SCHEMA = "log_offset long, msg_id long, arrival_ts timestamp, body string"


def kth_smallest(df: DataFrame, col: str, k: int, bucket: int = 1 << 16) -> int | None:
    """The value at 0-based position k of the ascending distinct values of an
    integer column, exactly, without sorting the column on one task.

    Values are counted per bucket of ``bucket`` consecutive integers (a small
    table), the bucket holding position k is found from the running counts,
    and only that bucket's distinct values are ranked."""
    vals = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull()).distinct()
    per_bucket = vals.groupBy(F.floor(F.col("v") / F.lit(bucket)).alias("b")).agg(F.count(F.lit(1)).alias("c"))
    upto = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        per_bucket.withColumn("_cum", F.sum("c").over(upto))
        .where((F.col("_cum") - F.col("c") <= F.lit(k)) & (F.lit(k) < F.col("_cum")))
        .select("b", (F.col("_cum") - F.col("c")).alias("_before"))
        .first()
    )
    if found is None:
        return None
    inside = vals.where(F.floor(F.col("v") / F.lit(bucket)) == F.lit(found["b"])).orderBy("v")
    row = inside.offset(k - found["_before"]).limit(1).collect()
    return int(row[0]["v"]) if row else None


def commit_offset(spark: SparkSession, commit_dir: str, batch: int, offset: int, folder: str | None = None) -> None:
    """Durably record that everything up to ``offset`` was processed, and which
    folder holds the batch's rows."""
    spark.createDataFrame([(batch, offset, folder)], COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
        f"{commit_dir}/batch={batch}"
    )


def last_committed(spark: SparkSession, commit_dir: str) -> tuple[int, int] | None:
    """(batch, offset) of the newest commit, or None before the first."""
    try:
        rows = spark.read.schema(COMMIT_SCHEMA).parquet(commit_dir).orderBy(F.col("batch").desc()).limit(1).collect()
    except AnalysisException as error:
        if not tables.path_missing(error):
            raise
        return None
    return (int(rows[0]["batch"]), int(rows[0]["log_offset"])) if rows else None


def consumed_rows(spark: SparkSession, commit_dir: str) -> DataFrame:
    """What the consumer has replayed so far, each row once: rows of batches that
    stopped before their commit don't count."""
    commits = tables.read_or_empty(spark, commit_dir, COMMIT_SCHEMA).where("folder is not null")
    folders = [f"{commit_dir}-rows/{r.folder}" for r in commits.select("folder").collect()]
    return spark.read.schema(REPLAY_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], REPLAY_SCHEMA)


def replay_after(spark: SparkSession, data_dir: str, queue: str, offset: int | None) -> DataFrame:
    """Rows of a queue strictly after a log offset (all rows for None),
    duplicates kept, with decoded bodies."""
    return queue_rows(spark, data_dir, queue, offset).select("log_offset", "msg_id", "arrival_ts", decode_utf8("value").alias("body"))


def resume_from_offset(
    spark: SparkSession,
    data_dir: str,
    queue: str = DEFAULT_QUEUE,
    committed: int | None = None,
    commit_dir: str | None = None,
) -> DataFrame:
    """Restart a consumer of ``queue`` after a stop: replay strictly after the
    last committed offset, store the rows, then commit the new last offset.
    Each call's rows go to a folder of their own below the commit folder's
    ``-rows`` sibling, and the commit names that folder. So a stop before, between
    or after these steps neither loses nor repeats any in ``consumed_rows``.

    Without a commit folder or offset, the stop is taken at the middle
    distinct offset of the queue (position floor(k/2) of k), committed first
    so the restart reads it back from storage like any other."""
    commit_dir = commit_dir or new_run_dir(spark, f"consumer-{queue}")
    state = last_committed(spark, commit_dir)
    if state is None:
        if committed is None:
            offsets = queue_rows(spark, data_dir, queue).select("log_offset")
            k = offsets.select(F.count_distinct("log_offset")).first()[0]
            committed = kth_smallest(offsets, "log_offset", k // 2) if k else None
        if committed is not None:
            commit_offset(spark, commit_dir, 0, committed)
        state = last_committed(spark, commit_dir)
    batch, offset = state if state else (-1, None)
    replayed = replay_after(spark, data_dir, queue, offset)
    folder = uuid.uuid4().hex
    replayed.write.parquet(f"{commit_dir}-rows/{folder}")
    out = spark.read.schema(REPLAY_SCHEMA).parquet(f"{commit_dir}-rows/{folder}")
    newest = out.select(F.max("log_offset")).first()[0]
    if newest is not None:
        commit_offset(spark, commit_dir, batch + 1, int(newest), folder)
    return out


def minute_counts(df: DataFrame) -> DataFrame:
    """Per queue and UTC minute: distinct deliveries and their bytes."""
    per_offset = df.groupBy("queue", "log_offset").agg(
        F.first("arrival_ts").alias("arrival_ts"), F.first(byte_length("value")).alias("n_bytes")
    )
    return per_offset.groupBy("queue", floor_time("arrival_ts", 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("n_bytes").cast("long").alias("bytes")
    )


class MinuteCountTable:
    """A per-queue, per-minute count table merged slice by slice.

    A merge drops slice rows whose offset was applied before, adds the rest to
    matching (queue, minute) rows or inserts new ones, and writes the new
    counts and the offsets it applied into a new folder. Both become valid
    together, by the version's entry in ``root/commits``: a merge that stops
    before it has left no trace. A new object on the same root goes on from the
    last committed version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        try:
            rows = spark.read.schema("version int, folder string").parquet(f"{root}/commits").orderBy("version").collect()
        except AnalysisException as error:
            if not tables.path_missing(error):
                raise
            rows = []
        self.folders = [r.folder for r in rows]

    def table(self) -> DataFrame:
        schema = "queue string, minute_start timestamp, deliveries bigint, bytes bigint"
        if not self.folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{self.folders[-1]}/counts")

    def _applied(self) -> DataFrame | None:
        if not self.folders:
            return None
        return self.spark.read.schema("log_offset bigint").parquet(*(f"{self.root}/{f}/applied" for f in self.folders))

    def merge(self, slice_df: DataFrame) -> None:
        applied = self._applied()
        if applied is not None:
            # Each merge appends its offsets as files of their own, so Parquet
            # min/max statistics skip every ledger file outside this slice.
            lo, hi = slice_df.select(F.min("log_offset"), F.max("log_offset")).first()
            if lo is not None:
                applied = applied.where(F.col("log_offset").between(lo, hi))
        fresh = slice_df if applied is None else slice_df.join(applied, "log_offset", "left_anti")
        delta = minute_counts(fresh)
        merged = (
            self.table()
            .unionByName(delta)
            .groupBy("queue", "minute_start")
            .agg(F.sum("deliveries").alias("deliveries"), F.sum("bytes").alias("bytes"))
        )
        folder, version = uuid.uuid4().hex, len(self.folders) + 1
        merged.write.parquet(f"{self.root}/{folder}/counts")
        fresh.select("log_offset").distinct().write.parquet(f"{self.root}/{folder}/applied")
        entry = self.spark.createDataFrame([(folder,)], "folder string").coalesce(1)
        entry.write.mode("errorifexists").parquet(f"{self.root}/commits/version={version}")
        self.folders.append(folder)


def minute_counts_upsert(spark: SparkSession, data_dir: str, slices: int = 4, root: str | None = None) -> DataFrame:
    """Merge the log into a per-queue, per-minute count table in ``slices``
    consecutive log-offset ranges, merging one slice a second time to show
    that a rerun changes nothing, and return the final table."""
    d = tables.deliveries(spark, data_dir).select("queue", "log_offset", "arrival_ts", "value")
    cuts = d.approxQuantile("log_offset", [i / slices for i in range(1, slices)], 0.001) if slices > 1 else []
    bounds = [None, *sorted(set(int(c) for c in cuts)), None]
    store = MinuteCountTable(spark, root or new_run_dir(spark, "minute-counts"))
    parts = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("log_offset") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("log_offset") <= F.lit(hi))
        parts.append(d.where(cond))
    for i, part in enumerate(parts):
        store.merge(part)
        if i == len(parts) // 2:
            store.merge(part)
    return store.table()
