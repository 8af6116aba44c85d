"""A user's own Python function as a windowed job: it turns each message into
any number of (key, number) pairs, which are summed per key and window."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglog.functions.text import decode_utf8, pair_line
from msglog.functions.timefn import check_window_seconds
from msglog.operators.messages import flat_map_python
from msglog.plans.jobs import DEFAULT_QUEUE, queue_rows
from msglog.streaming.jobs import FILES_PER_TRIGGER, LATENESS_SECONDS, queue_stream
from msglog.streaming.running_sums import RunningSums
from msglog.workdir import new_run_dir

Function = Callable[[str], Iterable[tuple[str, int]]]


def count_words(body: str) -> Iterable[tuple[str, int]]:
    """A pair for every word between spaces, tabs and line ends."""
    return ((word, 1) for word in re.findall(r"[^ \t\n\r]+", body))


def pairs(messages: DataFrame, function: Function) -> DataFrame:
    """(arrival_ts, key, number) of every pair that the function gives for a message's body."""
    texts = messages.select("arrival_ts", decode_utf8("value").alias("body"))
    return flat_map_python(texts, function, "key string, number long", ["body"], keep=["arrival_ts"])


def function_sums(messages: DataFrame, function: Function, seconds: int = 10) -> DataFrame:
    """The job over a batch of messages: (window_start, key, total, line)."""
    window = F.window("arrival_ts", f"{check_window_seconds(seconds)} seconds")
    sums = pairs(messages, function).groupBy(window.alias("w"), "key").agg(F.sum("number").alias("total"))
    return sums.select(F.col("w.start").alias("window_start"), "key", "total", pair_line("key", "total").alias("line"))


def function_batch(spark: SparkSession, data_dir: str, function: Function = count_words, seconds: int = 10, queue: str = DEFAULT_QUEUE) -> DataFrame:
    return function_sums(queue_rows(spark, data_dir, queue), function, seconds)


def running_function(stream: DataFrame, function: Function, seconds: int, delay_seconds: int, root: str) -> RunningSums:
    """The job over a stream of messages; windows are given out as they close."""
    return RunningSums(pairs(stream, function), seconds, delay_seconds, root)


def user_function_job(
    spark: SparkSession,
    data_dir: str,
    function: Function = count_words,
    seconds: int = 10,
    queue: str = DEFAULT_QUEUE,
    run_dir: str | None = None,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """The job over one queue read as a stream: windows that are due close first,
    and once all messages are read, in a second run, the rest."""
    sums = running_function(
        queue_stream(spark, data_dir, queue, files_per_trigger), function, seconds, LATENESS_SECONDS, run_dir or new_run_dir(spark, "user-function")
    )
    sums.catch_up()
    sums.catch_up(close_all=True)
    return sums.given_out().select("window_start", "key", "total", pair_line("key", "total").alias("line"))
