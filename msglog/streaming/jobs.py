"""The consumer jobs and the publisher as Structured Streaming queries.

The message log is read as a file stream with a declared schema. Every
query keeps a checkpoint, and the sinks are the exactly-once file sinks, so
a query stopped at any point and restarted from the same checkpoint neither
loses nor repeats a row. Each ``*_stream`` function runs its query to the
end of the available input (``availableNow``) ``runs`` times from the same
checkpoint, which is what a stop and restart does, and returns the output
read back from the sink.
"""

from __future__ import annotations

import io
import logging
import sys
from collections.abc import Callable
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from msglog.functions.text import decode_utf8, pair_line, utf16_length
from msglog.functions.timefn import check_window_seconds
from msglog.operators import publish as P
from msglog.operators.messages import RATE_LABEL
from msglog.sinks.console import print_lines
from msglog.sources import tables
from msglog.sources.tables import read_text_or_empty
from msglog.streaming.running_sums import RunningSums, follow
from msglog.workdir import new_run_dir

DEFAULT_QUEUE = "spark_ingest"
# New log files taken per micro-batch: bounds each batch on a large backlog
# while keeping per-batch overhead small.
FILES_PER_TRIGGER = 1000
# How late rows reach the log, with some to spare: the watermark's default delay.
LATENESS_SECONDS = 1200

log = logging.getLogger(__name__)


def queue_stream(spark: SparkSession, data_dir: str, queue: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One queue of the message log, read as a stream."""
    s = tables.stream_table(spark, data_dir, tables.QUEUE_DELIVERIES, max_files_per_trigger=max_files_per_trigger)
    return tables.of_queue(s, queue)


def length_lines(stream: DataFrame) -> DataFrame:
    """The length job's rows: body, UTF-16 length and pair line. Stateless,
    so late rows are never dropped."""
    body = decode_utf8("value")
    out = stream.select("log_offset", "msg_id", body.alias("body"))
    out = out.withColumn("length", utf16_length("body"))
    return out.withColumn("line", pair_line(F.col("body"), F.col("length")))


def window_sums(stream: DataFrame, seconds: int, delay_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Final per-window, per-body length sums of a stream: each is emitted
    once, when the watermark (latest arrival minus the delay) passes the
    window end; rows arriving after their window closed are dropped."""
    seconds = check_window_seconds(seconds)
    s = stream.select("arrival_ts", decode_utf8("value").alias("body")).withColumn("length", utf16_length("body"))
    s = s.withWatermark("arrival_ts", f"{delay_seconds} seconds")
    agg = s.groupBy(F.window("arrival_ts", f"{seconds} seconds").alias("w"), "body").agg(
        F.sum(F.col("length").cast("long")).alias("total_length")
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "body",
        "total_length",
        pair_line(F.col("body"), F.col("total_length")).alias("line"),
    )


def rate_counts(stream: DataFrame, delay_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Final per-second message counts of a stream, emitted once per second
    when the watermark passes it."""
    s = stream.select("arrival_ts").withWatermark("arrival_ts", f"{delay_seconds} seconds")
    agg = s.groupBy(F.window("arrival_ts", "1 second").alias("w")).agg(F.count(F.lit(1)).alias("message_count"))
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.lit(RATE_LABEL).alias("label"),
        "message_count",
        pair_line(F.lit(RATE_LABEL), F.col("message_count")).alias("line"),
    )


def run_to_parquet(
    df: DataFrame,
    out_dir: str,
    checkpoint: str,
    runs: int = 2,
    partition_by: list[str] | None = None,
    output_mode: str = "append",
) -> int:
    """Run a streaming query over all available input ``runs`` times from one
    checkpoint, appending to a Parquet folder through the file sink. Returns,
    and logs, how many rows came too late for their window and were dropped."""
    dropped = 0
    for _ in range(max(1, runs)):
        writer = (
            df.writeStream.format("parquet")
            .option("path", out_dir)
            .option("checkpointLocation", checkpoint)
            .outputMode(output_mode)
            .trigger(availableNow=True)
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        q = writer.start()
        q.awaitTermination()
        if q.exception():
            raise q.exception()
        dropped += late_rows_dropped(q)
    if dropped:
        log.warning("%d rows came after their window had closed and were dropped", dropped)
    return dropped


def late_rows_dropped(query: StreamingQuery) -> int:
    """Rows that a query's recent batches dropped behind the watermark."""
    return sum(op.get("numRowsDroppedByWatermark", 0) for p in query.recentProgress for op in p.get("stateOperators") or [])


def run_batches(stream: DataFrame, each_batch: Callable[[DataFrame, int], None], checkpoint: str, runs: int = 2) -> None:
    """Hand all available input to each_batch, ``runs`` times from one checkpoint."""
    for _ in range(max(1, runs)):
        q = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def length_sums(stream: DataFrame, seconds: int, delay_seconds: int, root: str, drop_late: bool = False) -> RunningSums:
    """The window job over a stream of messages: UTF-16 lengths per body and window."""
    rows = stream.select("arrival_ts", decode_utf8("value").alias("key")).withColumn("number", utf16_length("key"))
    return RunningSums(rows, seconds, delay_seconds, root, drop_late)


def rate_sums(stream: DataFrame, delay_seconds: int, root: str, drop_late: bool = False) -> RunningSums:
    """The rate job over a stream of messages: messages per second."""
    return RunningSums(stream.select("arrival_ts", F.lit(RATE_LABEL).alias("key"), F.lit(1).alias("number")), 1, delay_seconds, root, drop_late)


def with_line(sums: DataFrame) -> DataFrame:
    return sums.withColumn("line", pair_line(F.col("key"), F.col("total")))


def print_sums(sums: RunningSums, max_rows: int = 1000, out: TextIO | None = None, every: float | None = None) -> None:
    """Print the pair lines of windows as they close, capped per closing."""
    follow(sums, lambda folder, closed: print_lines(with_line(closed), max_rows=max_rows, out=out), every)


def write_sums(sums: RunningSums, path: str, every: float | None = None) -> None:
    """Write the pair lines of windows as they close, each closing into a text
    folder of its own below path. One that broke off is written again only if
    nothing of it is there."""

    def write(folder: str, closed: DataFrame) -> None:
        if read_text_or_empty(closed.sparkSession, f"{path}/{folder}").isEmpty():
            with_line(closed).select("line").write.mode("append").text(f"{path}/{folder}")

    follow(sums, write, every)


def run_rows_and_lines(df: DataFrame, rows_dir: str, lines_dir: str, checkpoint: str, runs: int = 2) -> None:
    """Run a stream ``runs`` times from one checkpoint, writing each
    micro-batch's rows as Parquet and its ``line`` column as text, both into
    folders named after the batch id. A batch replayed after a failure
    overwrites its own folders, so the output holds every batch once."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(f"{rows_dir}/batch={batch_id}")
            batch.select("line").write.mode("overwrite").text(f"{lines_dir}/batch={batch_id}")
        finally:
            batch.unpersist()

    run_batches(df, each_batch, checkpoint, runs)


def length_stream(
    spark: SparkSession,
    data_dir: str,
    queue: str = DEFAULT_QUEUE,
    run_dir: str | None = None,
    runs: int = 2,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """The length job over the log read as a stream, checkpointed: the pair
    lines go to a text folder (``<run_dir>/lines``) and the rows, returned,
    to Parquet (``<run_dir>/rows``)."""
    run_dir = run_dir or new_run_dir(spark, "length-stream")
    out = length_lines(queue_stream(spark, data_dir, queue, max_files_per_trigger=files_per_trigger))
    run_rows_and_lines(out, f"{run_dir}/rows", f"{run_dir}/lines", f"{run_dir}/checkpoint", runs)
    return spark.read.schema(out.schema).parquet(f"{run_dir}/rows").select(*out.columns)


def window_length_stream(
    spark: SparkSession,
    data_dir: str,
    seconds: int = 10,
    delay_seconds: int = LATENESS_SECONDS,
    queue: str = DEFAULT_QUEUE,
    run_dir: str | None = None,
    runs: int = 2,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """The window job over the log read as a stream: closed windows only."""
    run_dir = run_dir or new_run_dir(spark, "window-stream")
    sums = length_sums(queue_stream(spark, data_dir, queue, max_files_per_trigger=files_per_trigger), seconds, delay_seconds, run_dir, drop_late=True)
    for _ in range(max(1, runs)):
        sums.catch_up()
    return with_line(sums.given_out()).withColumnsRenamed({"key": "body", "total": "total_length"})


def message_rate_stream(
    spark: SparkSession,
    data_dir: str,
    delay_seconds: int = LATENESS_SECONDS,
    queue: str = DEFAULT_QUEUE,
    run_dir: str | None = None,
    runs: int = 2,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """The rate job over the log read as a stream: closed seconds only."""
    run_dir = run_dir or new_run_dir(spark, "rate-stream")
    sums = rate_sums(queue_stream(spark, data_dir, queue, max_files_per_trigger=files_per_trigger), delay_seconds, run_dir, drop_late=True)
    for _ in range(max(1, runs)):
        sums.catch_up()
    return with_line(sums.given_out()).withColumnsRenamed({"key": "label", "total": "message_count"})


def publish_stream(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    runs: int = 2,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """The publisher over publish requests read as a stream: envelope, route
    through the (static) bindings and append to a log partitioned by queue."""
    run_dir = run_dir or new_run_dir(spark, "publish-stream")
    reqs = tables.stream_table(spark, data_dir, tables.PUBLISH_REQUESTS, max_files_per_trigger=files_per_trigger)
    rows = P.as_log_rows(P.publish(reqs, tables.bindings(spark, data_dir)))

    def append(batch: DataFrame, batch_id: int) -> None:
        P.append_to_log(spark, batch, f"{run_dir}/log")

    run_batches(rows, append, f"{run_dir}/checkpoint", runs)
    return P.read_log(spark, f"{run_dir}/log").select(
        F.col("msg_id").alias("request_id"),
        "queue",
        "exchange",
        "routing_key",
        "content_type",
        decode_utf8("value").alias("body"),
    )


def console_rate_stream(
    spark: SparkSession,
    data_dir: str,
    queue: str = DEFAULT_QUEUE,
    max_rows: int = 1000,
    out: TextIO | None = None,
    run_dir: str | None = None,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> str:
    """Run the streaming rate job with the capped console sink and return
    what it printed (also written to ``out``, stdout by default)."""
    run_dir = run_dir or new_run_dir(spark, "console-stream")
    buf = io.StringIO()
    stream = queue_stream(spark, data_dir, queue, max_files_per_trigger=files_per_trigger)
    print_sums(rate_sums(stream, LATENESS_SECONDS, run_dir), max_rows=max_rows, out=buf)
    text = buf.getvalue()
    (out or sys.stdout).write(text)
    return text


def write_console(spark: SparkSession, data_dir: str, max_rows: int = 1000) -> DataFrame:
    """The lines the capped console sink printed for the streaming rate job,
    one row each, in print order, including the notices of cut lines."""
    text = console_rate_stream(spark, data_dir, max_rows=max_rows, out=io.StringIO())
    lines = text.split("\n")[:-1] if text else []
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "n int, line string")
