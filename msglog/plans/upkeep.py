"""Upkeep of the message log: rewriting it compactly, and adding the copies
that bound queues never received."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msglog.operators.routing import routes
from msglog.sources import tables
from msglog.workdir import new_run_dir

# Rows of a compacted file, about: a few hundred MB of typical messages.
FILE_ROWS = 2_000_000
LOG_COLUMNS = ["log_offset", *[f.name for f in tables.DELIVERY_SCHEMA.fields if f.name != "log_offset"]]
REPAIR_SCHEMA = T.StructType([*tables.DELIVERY_SCHEMA.fields, T.StructField("source_offset", T.LongType())])


def contents(log: DataFrame) -> tuple[int, int]:
    """How many different rows a log holds, and a checksum of them that
    depends on neither their order nor their copies."""
    unset = F.concat(*[F.col(c).isNull().cast("string") for c in LOG_COLUMNS])
    rows = log.select("log_offset", F.xxhash64(*LOG_COLUMNS, unset).alias("h")).distinct()
    n, total = rows.agg(F.count(F.lit(1)), F.sum(F.col("h").cast("decimal(38,0)"))).first()
    return n, int(total or 0)


def compact(log: DataFrame, root: str, file_rows: int = FILE_ROWS) -> None:
    """Rewrite a log with one row per log position, partitioned by queue, in
    files of about ``file_rows`` rows ordered by log_offset.

    One exchange by ranges of (queue, log_offset) brings copies together and
    gives each task whole files. The new log is read back and compared with
    the old one; only then does an entry in ``root/current`` make it the
    current log. The old log is never touched, so a run that breaks off or
    finds a difference leaves it as it was."""
    spark = log.sparkSession
    files = max(1, -(-log.count() // file_rows))
    ranged = log.select(*LOG_COLUMNS).repartitionByRange(files, "queue", "log_offset")
    once = ranged.dropDuplicates(["queue", "log_offset"]).sortWithinPartitions("queue", "log_offset")
    folder = uuid.uuid4().hex
    once.write.partitionBy("queue").parquet(f"{root}/{folder}")
    new = read_compacted(spark, f"{root}/{folder}")
    kept, found = contents(log), contents(new)
    if kept != found or new.count() != kept[0]:
        raise ValueError(f"the compacted log differs from the old one: {found} instead of {kept}")
    entry = spark.createDataFrame([(folder,)], "folder string").select("folder", F.current_timestamp().alias("since"))
    entry.coalesce(1).write.mode("append").parquet(f"{root}/current")


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """A compacted log's rows. The empty queue name has the folder of a
    missing value; queue is never null in a log."""
    log = spark.read.schema(tables.DELIVERY_SCHEMA).parquet(path)
    return log.withColumn("queue", F.coalesce("queue", F.lit(""))).select(*LOG_COLUMNS)


def current_log(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete compacted log below root."""
    entries = spark.read.schema("folder string, since timestamp").parquet(f"{root}/current")
    return read_compacted(spark, f"{root}/{entries.orderBy(F.col('since').desc()).first().folder}")


def compact_log(spark: SparkSession, data_dir: str, root: str | None = None, repairs: str | None = None) -> DataFrame:
    """The message log rewritten in few large files, one row per position,
    as read back after the rewrite. Copies that ``repair_fanout`` stored under
    ``repairs`` become part of the new log."""
    root = root or new_run_dir(spark, "compacted-log")
    log = tables.deliveries(spark, data_dir)
    compact(with_repairs(log, repairs) if repairs else log, root)
    return current_log(spark, root)


def missing_copies(log: DataFrame, bindings: DataFrame) -> DataFrame:
    """(exchange, queue, msg_id, source_offset): bound queues that have no
    delivery of a message of their exchange, with the message's first position.

    Only ids and names are grouped; a message's set of queues is as small as
    the number of queues."""
    bound = routes(bindings).groupBy("exchange").agg(F.collect_set("queue").alias("bound"))
    messages = log.groupBy("exchange", "msg_id").agg(F.min("log_offset").alias("source_offset"), F.collect_set("queue").alias("got"))
    owed = messages.join(bound, "exchange").withColumn("queue", F.explode(F.array_except("bound", "got")))
    return owed.select("exchange", "queue", "msg_id", "source_offset")


def read_repairs(spark: SparkSession, path: str) -> DataFrame:
    """The copies added so far; no rows before the first repair."""
    return tables.read_or_empty(spark, path, REPAIR_SCHEMA)


def with_repairs(log: DataFrame, path: str) -> DataFrame:
    """The log together with the copies added to it under ``path``."""
    return log.unionByName(read_repairs(log.sparkSession, path).drop("source_offset"))


def repair_fanout(log: DataFrame, bindings: DataFrame, path: str) -> None:
    """Append the copies that bound queues lack to ``path``, the part of the
    log that holds repairs. They get offsets above all earlier ones. Copies
    appended before count as delivered, so a second run, also after one that
    broke off, adds only what is still missing."""
    whole = with_repairs(log, path)
    newest = whole.select(F.max("log_offset")).first()[0]
    source = log.select(F.col("log_offset").alias("source_offset"), "routing_key", "content_type", "published_ts", "value")
    copies = missing_copies(whole, bindings).join(source, "source_offset").dropDuplicates(["exchange", "queue", "msg_id"])
    rows = copies.withColumns(
        {
            "log_offset": F.lit((newest or 0) + 1) + F.monotonically_increasing_id(),
            "redelivered": F.lit(False),
            "arrival_ts": F.current_timestamp(),
        }
    )
    rows.select(*REPAIR_SCHEMA.names).write.mode("append").parquet(path)


def fanout_repair(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The copies added to the log for queues that are bound to a message's
    fanout exchange but never received it."""
    path = path or new_run_dir(spark, "fanout-repairs")
    repair_fanout(tables.deliveries(spark, data_dir), tables.bindings(spark, data_dir), path)
    return read_repairs(spark, path).select(
        "exchange", "queue", "msg_id", "source_offset", "routing_key", "content_type", "published_ts", "value"
    )


# One row per log position.
ONE_ROW_PER_POSITION_SQL = """
SELECT DISTINCT log_offset, msg_id, queue, exchange, routing_key, content_type, redelivered, published_ts, arrival_ts, value
FROM queue_deliveries
"""

# Bound queues without a delivery of a message, with the message's first delivery.
MISSING_FANOUT_COPIES_SQL = """
WITH m AS (SELECT exchange, msg_id, min(log_offset) AS source_offset FROM queue_deliveries GROUP BY ALL),
     owed AS (SELECT DISTINCT m.exchange, b.queue, m.msg_id, m.source_offset FROM m JOIN queue_bindings b USING (exchange)),
     missing AS (SELECT * FROM owed o WHERE NOT EXISTS (
         SELECT 1 FROM queue_deliveries d WHERE d.exchange = o.exchange AND d.queue = o.queue AND d.msg_id = o.msg_id))
SELECT DISTINCT x.exchange, x.queue, x.msg_id, x.source_offset, d.routing_key, d.content_type, d.published_ts, d.value
FROM missing x JOIN queue_deliveries d ON d.log_offset = x.source_offset
"""
