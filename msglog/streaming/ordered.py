"""Feeding a consumer from one queue in log order.

Files of a log lie in no useful order, and a file stream reads them by age. Here
the stream only takes in what is new: each micro-batch is stored sorted by log
position. From there the consumer gets its own batches, limited by bytes and in
order of position, and its position is stored with each of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msglog.functions.text import decode_utf8
from msglog.plans.jobs import DEFAULT_QUEUE
from msglog.sources.tables import DELIVERY_SCHEMA, read_or_empty
from msglog.streaming.jobs import queue_stream, run_batches
from msglog.workdir import new_run_dir

INTAKE = "intake long, folder string"
FINISHED = "batch long, upto long, note string"
# The sizes of 2^16 positions are added up together.
SPAN_BITS = 16


def byte_limited(sizes: DataFrame, limit: int) -> DataFrame:
    """(first, last): ranges of the positions in sizes(log_offset, size), in order,
    with at most `limit` bytes each. A larger value has a range of its own.

    Running totals are taken over spans of positions first and then within each
    span. A range ends where the total passes another half of the limit, and
    before and after each value of more than half of it."""
    half = max(1, limit // 2)
    sized = sizes.withColumns({"span": F.shiftright("log_offset", SPAN_BITS), "large": (F.col("size") > half).cast("long")})
    spans = sized.groupBy("span").agg(F.sum("size").alias("held"), F.sum("large").alias("larges"))
    before = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("span", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("held"), F.coalesce(F.sum("larges").over(before), F.lit(0)).alias("larges"))
    within = Window.partitionBy("span").orderBy("log_offset").rowsBetween(Window.unboundedPreceding, -1)
    running = {c: F.col(c) + F.coalesce(F.sum(one).over(within), F.lit(0)) for c, one in (("held", "size"), ("larges", "large"))}
    ranges = sized.join(spans, "span").withColumns(running).withColumns({"step": F.expr(f"held div {half}"), "turn": 2 * F.col("larges") + F.col("large")})
    return ranges.groupBy("step", "turn").agg(F.min("log_offset").alias("first"), F.max("log_offset").alias("last")).select("first", "last").orderBy("first")


class Batch(NamedTuple):
    number: int
    upto: int
    rows: DataFrame


class OrderedConsumer:
    """One queue's messages in log order, in batches of at most `limit` bytes
    (default: an eighth of what is waiting).

    take_in() stores what is new in the log, batches() hands it on, and finish()
    stores the position reached, with a note of the caller's. All state lies below
    root, so that a new object goes on after the last finished batch. Copies of a
    log position come once. Positions rise: what turns up at or below the position
    reached counts as a copy."""

    def __init__(self, spark: SparkSession, data_dir: str, queue: str, root: str, limit: int | None = None):
        self.spark, self.root, self.limit = spark, root, limit
        self.stream = queue_stream(spark, data_dir, queue)

    def _enter(self, name: str, schema: str, *values: object) -> None:
        self.spark.createDataFrame([values], schema).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")

    def take_in(self) -> None:
        """Store all waiting messages, sorted by position."""

        def store(batch: DataFrame, number: int) -> None:
            if read_or_empty(self.spark, f"{self.root}/intake", INTAKE).where(F.col("intake") == number).isEmpty():
                folder = uuid.uuid4().hex
                batch.repartitionByRange("log_offset").sortWithinPartitions("log_offset").write.parquet(f"{self.root}/sorted/{folder}")
                self._enter("intake", INTAKE, number, folder)

        run_batches(self.stream, store, f"{self.root}/checkpoint", 1)

    def finished(self) -> DataFrame:
        """(batch, upto, note) of every finished batch."""
        return read_or_empty(self.spark, f"{self.root}/finished", FINISHED)

    def finish(self, batch: Batch, note: str = "") -> None:
        self._enter("finished", FINISHED, batch.number, batch.upto, note)

    def batches(self) -> Iterator[Batch]:
        """What was taken in and not finished, in log order."""
        last = self.finished().orderBy(F.desc("batch")).first()
        folders = [r.folder for r in read_or_empty(self.spark, f"{self.root}/intake", INTAKE).collect()]
        if not folders:
            return
        rows = self.spark.read.schema(DELIVERY_SCHEMA).parquet(*(f"{self.root}/sorted/{f}" for f in folders))
        if last:
            rows = rows.where(F.col("log_offset") > last.upto)
        sizes = rows.select("log_offset", F.coalesce(F.octet_length("value"), F.lit(0)).cast("long").alias("size")).dropDuplicates(["log_offset"])
        # The limit and the ranges need the sizes three times; two numbers a message are kept on disk meanwhile.
        sizes = sizes.persist(StorageLevel.DISK_ONLY)
        try:
            limit = self.limit or -(-(sizes.agg(F.sum("size")).first()[0] or 0) // 8)
            ranges = byte_limited(sizes, limit).collect()
        finally:
            sizes.unpersist()
        for number, (begin, end) in enumerate(ranges, last.batch + 1 if last else 0):
            part = rows.where(F.col("log_offset").between(begin, end)).dropDuplicates(["log_offset"])
            yield Batch(number, end, part.repartitionByRange("log_offset").sortWithinPartitions("log_offset"))


def consume(consumer: OrderedConsumer, at_most: int | None = None) -> None:
    """A consumer that stores the decoded messages, and stops after at_most batches."""
    consumer.take_in()
    for batch in islice(consumer.batches(), at_most):
        folder = uuid.uuid4().hex
        texts = batch.rows.select("log_offset", "msg_id", "arrival_ts", decode_utf8("value").alias("body"))
        texts.write.parquet(f"{consumer.root}/rows/{folder}")
        consumer.finish(batch, folder)


def ordered_replay(spark: SparkSession, data_dir: str, queue: str = DEFAULT_QUEUE, limit: int | None = None, run_dir: str | None = None) -> DataFrame:
    """(batch, log_offset, msg_id, arrival_ts, body): what a consumer of the queue
    got, in which batch. It stops after two batches and is started again."""
    run_dir = run_dir or new_run_dir(spark, "ordered-replay")
    for at_most in (2, None):
        consumer = OrderedConsumer(spark, data_dir, queue, run_dir, limit)
        consume(consumer, at_most)
    rows = read_or_empty(spark, f"{run_dir}/rows/*", "log_offset long, msg_id long, arrival_ts timestamp, body string")
    folder = F.element_at(F.split(F.input_file_name(), "/"), -2)
    return rows.withColumn("note", folder).join(consumer.finished(), "note").select("batch", "log_offset", "msg_id", "arrival_ts", "body")
