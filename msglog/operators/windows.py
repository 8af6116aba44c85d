"""Tumbling, sliding and nested time windows over message rows.

Windows are half-open ``[start, start + size)`` and epoch-aligned. Every
aggregation here is a plain ``groupBy`` on (window, key), which Spark runs as
a partial aggregate before the shuffle and a final one after it, so a hot key
(a heartbeat body, one busy queue) is combined map-side instead of landing
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglog.functions.timefn import MICROS, check_window_seconds, floor_micros
from msglog.operators.messages import RATE_LABEL


def tumbling_window(df: DataFrame, seconds: int, ts: str = "arrival_ts") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the epoch-aligned window of
    ``seconds`` holding ts. Works on batch and streaming input; on a stream
    with a watermark on ts, the window keeps the watermark."""
    seconds = check_window_seconds(seconds)
    w = F.window(ts, f"{seconds} seconds")
    return df.withColumn("_window", w).withColumns(
        {"window_start": F.col("_window.start"), "window_end": F.col("_window.end")}
    ).drop("_window")


def keyed_window_sum(
    df: DataFrame,
    key: str,
    value: str,
    seconds: int,
    ts: str = "arrival_ts",
    total: str = "total",
    count: str | None = None,
) -> DataFrame:
    """Sum ``value`` (as BIGINT) per tumbling window of ts and key; optionally
    count rows too. Windows without rows give no row."""
    seconds = check_window_seconds(seconds)
    aggs = [F.sum(F.col(value).cast("long")).alias(total)]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    return (
        df.groupBy(F.window(ts, f"{seconds} seconds").alias("_w"), F.col(key))
        .agg(*aggs)
        .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), key, total, *([count] if count else []))
    )


def windowed_length_sum(df: DataFrame, seconds: int = 10, ts: str = "arrival_ts", body: str = "body", length: str = "length") -> DataFrame:
    """The window job: per tumbling window and distinct body, the total
    length, that is occurrences times length, as BIGINT."""
    return keyed_window_sum(df, body, length, seconds, ts, total="total_length")


def message_rate(df: DataFrame, ts: str = "arrival_ts", label: str = RATE_LABEL) -> DataFrame:
    """The rate job: rows per one-second window, labelled. A second without
    rows gives no row."""
    return (
        df.groupBy(F.window(ts, "1 second").alias("_w"))
        .agg(F.count(F.lit(1)).alias("message_count"))
        .select(
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            F.lit(label).alias("label"),
            "message_count",
        )
    )


def nested_window_sums(
    df: DataFrame,
    sizes: list[int],
    keys: list[str],
    length: str = "length",
    ts: str = "arrival_ts",
) -> DataFrame:
    """Occurrences and total length per (size, window, keys) for several
    window sizes in one pass.

    Each row is tagged with its window start at every size and then grouped
    once; the map-side partial aggregate collapses repeats per size before
    the shuffle, so the data crosses the network once for all sizes."""
    sizes = [check_window_seconds(s) for s in sizes]
    tags = F.array(
        *[
            F.struct(F.lit(s).alias("size_s"), floor_micros(ts, s).alias("start_us"))
            for s in sizes
        ]
    )
    return (
        df.select(*keys, F.col(length).cast("long").alias("_len"), F.explode(tags).alias("_t"))
        .groupBy(F.col("_t.size_s").alias("size_s"), F.col("_t.start_us").alias("start_us"), *keys)
        .agg(F.count(F.lit(1)).alias("occurrences"), F.sum("_len").alias("total_length"))
        .withColumn("window_start", F.timestamp_micros("start_us"))
        .drop("start_us")
    )


def sliding_window_sums(
    df: DataFrame,
    size: int,
    slide: int,
    keys: list[str],
    length: str = "length",
    ts: str = "arrival_ts",
) -> DataFrame:
    """Occurrences and total length per sliding window [start, start + size),
    start a multiple of ``slide``, and keys; ``size`` a multiple of ``slide``.

    Rows are first summed per tumbling window of ``slide`` (one shuffle that
    shrinks repeated keys to one row per slide), and only those partial sums
    are copied into the size/slide windows that cover them."""
    size, slide = check_window_seconds(size), check_window_seconds(slide)
    if size % slide:
        raise ValueError("sliding window size must be a multiple of the slide")
    k = size // slide
    per_slide = df.groupBy(floor_micros(ts, slide).alias("slot_us"), *keys).agg(
        F.count(F.lit(1)).alias("occ"), F.sum(F.col(length).cast("long")).alias("tot")
    )
    offsets = F.array(*[F.lit(j * slide * MICROS) for j in range(k)])
    return (
        per_slide.select("*", F.explode(offsets).alias("_off"))
        .groupBy((F.col("slot_us") - F.col("_off")).alias("start_us"), *keys)
        .agg(F.sum("occ").alias("occurrences"), F.sum("tot").alias("total_length"))
        .select(
            F.timestamp_micros("start_us").alias("window_start"),
            F.timestamp_micros(F.col("start_us") + F.lit(size * MICROS)).alias("window_end"),
            *keys,
            "occurrences",
            "total_length",
        )
    )
