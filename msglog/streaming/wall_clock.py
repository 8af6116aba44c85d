"""Window sums on the processing clock, flushed on time even when idle.

A watermark only moves when newer rows arrive, so an idle stream would
never close its last window. Here rows are stamped with the processing time
of their micro-batch, and a second source adds one tick to every micro-batch.
The ticks carry the watermark along with the clock, so each sum is emitted once
soon after its window's end, whether or not new messages came in. The sums
themselves are Spark's own streaming aggregation, whose cost for a body that
comes only once is that of one row.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress

from msglog.functions.text import decode_utf8, pair_line, utf16_length
from msglog.functions.timefn import check_window_seconds
from msglog.operators.messages import RATE_LABEL
from msglog.sources import tables
from msglog.workdir import new_run_dir

OUTPUT_SCHEMA = "window_start timestamp, window_end timestamp, body string, occurrences long, total_length long"
RESULT_SCHEMA = "key string, number long, line string, job string"
TICKS = "rate-micro-batch"
# A window stays open this long after its end, so that a clock set back by less loses nothing.
CLOCK_STEP_SECONDS = 2


def flushed_windows(stream: DataFrame, jobs: list[tuple[str, int, Column, Column]]) -> DataFrame:
    """Sums on the processing clock for several jobs at once. Each of ``jobs``
    is (job, seconds, body, length) with columns of the stream: the lengths are
    summed per job, body and window of so many seconds, and each sum is emitted
    once, when the clock has passed the window's end."""
    longest = max(seconds for _, seconds, _, _ in jobs)
    now = F.unix_seconds(F.current_timestamp())

    def row(job: Column, seconds: Column, closes: Column, body: Column, length: Column) -> Column:
        return F.struct(
            job.cast("string").alias("job"),
            seconds.cast("long").alias("seconds"),
            F.timestamp_seconds(closes).alias("window_end"),
            body.cast("string").alias("body"),
            length.cast("long").alias("length"),
        )

    none = F.lit(None)
    rows = [row(F.lit(job), F.lit(s), now - F.pmod(now, F.lit(s)) + s, body, F.coalesce(length, F.lit(0))) for job, s, body, length in jobs]
    # No window ends later than a tick, so the ticks alone move the watermark: to their own time.
    ticks = stream.sparkSession.readStream.format(TICKS).option("rowsPerBatch", 1).option("numPartitions", 1).load()
    ticks = ticks.select(F.inline(F.array(row(none, none, now + longest, none, none))))
    timed = stream.select(F.inline(F.array(*rows))).union(ticks).withWatermark("window_end", f"{longest + CLOCK_STEP_SECONDS} seconds")
    sums = timed.groupBy("job", "seconds", "window_end", "body").agg(F.count("length").alias("occurrences"), F.sum("length").alias("total_length"))
    start = F.timestamp_seconds(F.unix_seconds("window_end") - F.col("seconds")).alias("window_start")
    return sums.where("occurrences > 0").select("job", start, "window_end", "body", "occurrences", "total_length")


def window_job(seconds: int, body: Column) -> tuple[str, int, Column, Column]:
    """The window job for ``flushed_windows``: UTF-16 lengths per body."""
    return "window", check_window_seconds(seconds), body, utf16_length(body)


def rate_job() -> tuple[str, int, Column, Column]:
    """The rate job for ``flushed_windows``: messages per second."""
    return "rate", 1, F.lit(RATE_LABEL), F.lit(1)


def wall_clock_sums(stream: DataFrame, seconds: int) -> DataFrame:
    """Per processing-time window and body: occurrences and total UTF-16
    length, each emitted once when the clock passes the window end."""
    return flushed_windows(stream.select(decode_utf8("value").alias("body")), [window_job(seconds, F.col("body"))]).drop("job")


def live_results(stream: DataFrame, seconds: int = 10) -> DataFrame:
    """The length, window and rate jobs over one stream of messages, on the
    processing clock: key, number and pair line of each result, and its job.
    Lengths come out with their batch, sums when the clock closes their window."""
    s = stream.select(decode_utf8("value").alias("body"))
    lengths = s.select(F.lit("length").alias("job"), F.col("body").alias("key"), utf16_length("body").cast("long").alias("number"))
    sums = flushed_windows(s, [window_job(seconds, F.col("body")), rate_job()])
    out = lengths.union(sums.select("job", "body", "total_length"))
    return out.select("key", "number", pair_line(F.col("key"), F.col("number")).alias("line"), "job")


def seconds_of(progress: StreamingQueryProgress, which: str) -> float:
    """One of a micro-batch's event times, in seconds since 1970."""
    return datetime.fromisoformat(progress["eventTime"][which]).timestamp()


def run_until_flushed(writer: DataStreamWriter, seconds: int, trigger_seconds: int, timeout_s: float | None) -> None:
    """Run a query until no input is waiting and the clock has closed every
    window of up to so many seconds. With timeout_s, raise if some are still
    open by then. Messages lost to a clock that was set back far raise too."""
    began = time.time()
    q = writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
    # Windows that an earlier run left open end within one window from now.
    busy, seen, flushed = began, -1, False
    try:
        while not flushed:
            if timeout_s and time.time() > began + timeout_s:
                raise TimeoutError(f"windows were still open after {timeout_s} s")
            time.sleep(trigger_seconds)
            if q.exception():
                raise q.exception()
            for progress in q.recentProgress:
                if progress["batchId"] <= seen:
                    continue
                seen = progress["batchId"]
                if any(op["numRowsDroppedByWatermark"] for op in progress["stateOperators"]):
                    raise RuntimeError("the clock was set back into windows that had been closed")
                if any(s["startOffset"] != s["endOffset"] for s in progress["sources"] if not s["description"].startswith("RatePerMicroBatch")):
                    # The tick lies one longest window after the time that the batch's messages got. A long batch ends much later.
                    busy, flushed = max(busy, seconds_of(progress, "max") - seconds), False
                else:
                    closed = seconds_of(progress, "watermark")
                    flushed = closed >= busy - busy % seconds + seconds
    finally:
        q.stop()


def wall_clock_window_sums(
    spark: SparkSession,
    data_dir: str,
    seconds: int = 10,
    queue: str = "spark_ingest",
    run_dir: str | None = None,
    trigger_seconds: int = 1,
    timeout_s: float | None = None,
    files_per_trigger: int = 1000,
) -> DataFrame:
    """Run the wall-clock window job over one queue until every window it
    opened has been flushed by the clock, then return what it emitted. With
    timeout_s, raise if windows are still open after that time."""
    run_dir = run_dir or new_run_dir(spark, "wall-clock")
    log = tables.stream_table(spark, data_dir, tables.QUEUE_DELIVERIES, max_files_per_trigger=files_per_trigger)
    writer = wall_clock_sums(tables.of_queue(log, queue), seconds).writeStream.format("parquet").option("path", f"{run_dir}/out")
    run_until_flushed(writer.option("checkpointLocation", f"{run_dir}/checkpoint"), seconds, trigger_seconds, timeout_s)
    return spark.read.schema(OUTPUT_SCHEMA).parquet(f"{run_dir}/out")


def live_jobs(
    spark: SparkSession,
    data_dir: str,
    queue: str = "spark_ingest",
    seconds: int = 10,
    run_dir: str | None = None,
    trigger_seconds: int = 1,
    files_per_trigger: int = 1000,
    timeout_s: float | None = None,
) -> DataFrame:
    """Everything the three live jobs emitted for a queue, summed per job and
    key, once all of its messages are processed and all windows flushed. A call
    with the run_dir of an earlier one goes on where that one stopped."""
    run_dir = run_dir or new_run_dir(spark, "live-jobs")
    log = tables.stream_table(spark, data_dir, tables.QUEUE_DELIVERIES, max_files_per_trigger=files_per_trigger)
    results = live_results(tables.of_queue(log, queue), seconds)
    writer = results.writeStream.format("parquet").partitionBy("job").option("path", f"{run_dir}/results")
    run_until_flushed(writer.option("checkpointLocation", f"{run_dir}/checkpoint"), seconds, trigger_seconds, timeout_s)
    emitted = spark.read.schema(RESULT_SCHEMA).parquet(f"{run_dir}/results")
    return emitted.groupBy("job", "key").agg(F.sum("number").alias("total"))
