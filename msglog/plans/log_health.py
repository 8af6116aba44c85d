"""Health of the message log: at-least-once copies, redeliveries, late rows,
bad encodings and clock skew, and the exactly-once view built from them.

Rows equal in ``log_offset`` are stored copies of one delivery. Counts "over
distinct log offsets" first collapse such copies with an aggregate keyed on
the offset, whose shuffle spreads evenly, and then roll the per-offset rows
up with a partial aggregate, so no hot queue or hour lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglog.functions.text import byte_length, decode_utf8, first_invalid_byte, is_valid_utf8
from msglog.functions.timefn import MICROS, check_window_seconds, floor_micros, floor_time, utc_date
from msglog.operators.series import prior_max
from msglog.sources import tables
from msglog.workdir import new_run_dir


def per_offset(df: DataFrame, keys: list[str], extra: dict | None = None) -> DataFrame:
    """One row per (keys, log_offset): ``copies`` stored and ``n_bytes``,
    plus any extra first-value columns (copies are identical)."""
    aggs = [F.count(F.lit(1)).alias("copies"), F.first(byte_length("value")).alias("n_bytes")]
    for name, c in (extra or {}).items():
        aggs.append(F.first(c).alias(name))
    return df.groupBy(*keys, "log_offset").agg(*aggs)


def dedup_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exactly-once view: one row per queue and message id, keeping the
    earliest delivery (ties to the smallest offset) and counting repeats.

    The result is written as a table keyed by (queue, msg_id), clustered by
    that key in its files, and read back."""
    d = tables.deliveries(spark, data_dir).select("queue", "msg_id", "log_offset", "arrival_ts", "redelivered", "value")
    offs = per_offset(d, ["queue", "msg_id"], {"arrival_ts": F.col("arrival_ts"), "redelivered": F.col("redelivered")})
    kept = F.min(F.struct("arrival_ts", "log_offset", "n_bytes"))
    out = offs.groupBy("queue", "msg_id").agg(
        kept.alias("k"),
        F.max("arrival_ts").alias("last_arrival_ts"),
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count(F.when(F.col("redelivered"), F.lit(1))).alias("n_redelivered"),
    ).select(
        "queue",
        "msg_id",
        F.col("k.log_offset").alias("first_offset"),
        F.col("k.arrival_ts").alias("first_arrival_ts"),
        "last_arrival_ts",
        "n_rows",
        "n_deliveries",
        "n_redelivered",
        F.col("k.n_bytes").alias("value_bytes"),
    )
    out_dir = out_dir or new_run_dir(spark, "dedup-deliveries")
    out.sortWithinPartitions("queue", "msg_id").write.mode("errorifexists").parquet(out_dir)
    return spark.read.schema(out.schema).parquet(out_dir)


def duplicate_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log positions stored two or more times, with their copy count."""
    d = tables.deliveries(spark, data_dir).select("log_offset", "queue", "msg_id")
    # Copies are identical, so queue and msg_id can be grouping keys: the
    # groups stay the same and the aggregate stays a hash aggregate.
    return d.groupBy("log_offset", "queue", "msg_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def redelivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per queue and UTC hour of arrival: rows, distinct deliveries, stored
    duplicates, redeliveries, distinct messages and the redelivery ratio."""
    d = tables.deliveries(spark, data_dir).select("queue", "log_offset", "msg_id", "redelivered", "arrival_ts", "value")
    d = d.withColumn("hour_start", floor_time("arrival_ts", 3600))
    offs = per_offset(d, ["queue", "hour_start"], {"msg_id": F.col("msg_id"), "redelivered": F.col("redelivered")})
    out = offs.groupBy("queue", "hour_start").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.col("redelivered"), F.lit(1))).alias("redeliveries"),
        F.count_distinct("msg_id").alias("messages"),
    )
    return out.select(
        "queue",
        "hour_start",
        "rows",
        "deliveries",
        (F.col("rows") - F.col("deliveries")).alias("duplicate_rows"),
        "redeliveries",
        "messages",
        (F.col("redeliveries") / F.col("deliveries")).cast("double").alias("redelivery_ratio"),
    )


def queue_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ledger per queue and UTC date: rows, distinct deliveries and
    messages, bytes over distinct deliveries, first and last arrival."""
    d = tables.deliveries(spark, data_dir).select("queue", "log_offset", "msg_id", "arrival_ts", "value")
    d = d.withColumn("day", utc_date("arrival_ts"))
    offs = per_offset(d, ["queue", "day"], {"msg_id": F.col("msg_id"), "arrival_ts": F.col("arrival_ts")})
    return offs.groupBy("queue", "day").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("msg_id").alias("messages"),
        F.sum("n_bytes").cast("long").alias("bytes"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )


def late_rows(
    spark: SparkSession, data_dir: str, seconds: int = 10, delay_seconds: int = 0, block: int = 1 << 16
) -> DataFrame:
    """Rows that reach the log after their arrival-time window closed: with
    the watermark at a row being the latest arrival among all rows earlier
    in log order, minus the delay, a row is late when its window end is at
    or before that watermark. The running maximum over log order is computed
    in blocks of offsets (``series.prior_max``)."""
    d = tables.deliveries(spark, data_dir).select("log_offset", "queue", "arrival_ts")
    rows = d.distinct()
    rows = prior_max(rows, [], "log_offset", F.unix_micros("arrival_ts"), "_seen", block)
    wm_us = F.col("_seen") - F.lit(delay_seconds * MICROS)
    end_us = floor_micros("arrival_ts", seconds) + F.lit(seconds * MICROS)
    out = rows.select("log_offset", "queue", "arrival_ts", end_us.alias("_end"), wm_us.alias("_wm"))
    return out.where(F.col("_end") <= F.col("_wm")).select(
        "log_offset",
        "queue",
        "arrival_ts",
        F.timestamp_micros("_end").alias("window_end"),
        F.timestamp_micros("_wm").alias("watermark"),
        (F.col("_wm") - F.unix_micros("arrival_ts")).alias("lag_us"),
    )


def watermark_delay_report(
    spark: SparkSession,
    data_dir: str,
    seconds: int = 10,
    delays: tuple[int, ...] = (0, 1, 5, 10, 30, 60, 300),
    block: int = 1 << 16,
) -> DataFrame:
    """How many rows the streaming window job of each queue would drop as
    late, for several watermark delays: the watermark before a row is the
    latest arrival among earlier rows of the same queue in log order, minus
    the delay, and the row is dropped when its window end is at or before it.

    The lateness margin (watermark without delay minus window end) is computed
    once per distinct log offset; each delay is then one conditional count."""
    seconds = check_window_seconds(seconds)
    d = tables.deliveries(spark, data_dir).select("log_offset", "queue", "arrival_ts")
    rows = d.distinct()
    rows = prior_max(rows, ["queue"], "log_offset", F.unix_micros("arrival_ts"), "_seen", block)
    end_us = floor_micros("arrival_ts", seconds) + F.lit(seconds * MICROS)
    margin = rows.select("queue", (F.col("_seen") - end_us).alias("_margin"))
    counts = margin.groupBy("queue").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col("_margin") >= F.lit(dl * MICROS), F.lit(1))).alias(f"_d{dl}") for dl in delays],
    )
    per_delay = F.array(*[F.struct(F.lit(dl).alias("delay_s"), F.col(f"_d{dl}").alias("late_rows")) for dl in delays])
    return counts.select("queue", "rows", F.inline(per_delay)).select(
        "queue",
        F.col("delay_s").cast("int").alias("delay_s"),
        "rows",
        "late_rows",
        (F.col("late_rows") / F.col("rows")).cast("double").alias("late_share"),
    )


def invalid_utf8_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliveries whose bytes are not valid UTF-8, with the offset of the
    first bad byte and the raw bytes, written to a quarantine table and read
    back. Valid rows are the ones the text jobs go on with."""
    d = tables.deliveries(spark, data_dir).select("log_offset", "queue", "content_type", "value")
    bad = d.where(~is_valid_utf8("value")).select(
        "log_offset", "queue", "content_type", first_invalid_byte("value").alias("first_bad_byte"), "value"
    )
    out_dir = out_dir or new_run_dir(spark, "utf8-quarantine")
    bad.write.mode("errorifexists").parquet(out_dir)
    return spark.read.schema(bad.schema).parquet(out_dir)


def clock_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per queue: rows, missing publisher stamps, stamps after arrival, stamps
    more than an hour away either way, and the largest lead in seconds."""
    d = tables.deliveries(spark, data_dir).select("queue", "published_ts", "arrival_ts")
    diff = F.unix_micros("published_ts") - F.unix_micros("arrival_ts")
    lead_s = F.floor(diff / F.lit(MICROS)).cast("long")
    return d.groupBy("queue").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("published_ts").isNull(), F.lit(1))).alias("missing"),
        F.count(F.when(F.col("published_ts") > F.col("arrival_ts"), F.lit(1))).alias("ahead"),
        F.count(F.when(F.abs(diff) > F.lit(3600 * MICROS), F.lit(1))).alias("far"),
        F.max(F.when(diff > 0, lead_s)).alias("max_ahead_s"),
    )


def content_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per queue and content type as sent (null its own group): rows, bytes
    and rows whose bytes are not valid UTF-8."""
    d = tables.deliveries(spark, data_dir).select("queue", "content_type", "value")
    return d.groupBy("queue", "content_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(byte_length("value")).cast("long").alias("bytes"),
        F.count(F.when(~is_valid_utf8("value"), F.lit(1))).alias("invalid"),
    )


# Reference results in DuckDB SQL over the tables registered as views.

# Exactly-once view per queue and message id.
DEDUP_DELIVERIES_SQL = """
WITH o AS (SELECT queue, msg_id, log_offset, any_value(arrival_ts) AS arrival_ts,
                  any_value(redelivered) AS redelivered, any_value(octet_length(value)) AS nb, count(*) AS copies
           FROM queue_deliveries GROUP BY queue, msg_id, log_offset),
     r AS (SELECT *, row_number() OVER (PARTITION BY queue, msg_id ORDER BY arrival_ts, log_offset) AS rn FROM o)
SELECT queue, msg_id,
       max(CASE WHEN rn = 1 THEN log_offset END) AS first_offset,
       max(CASE WHEN rn = 1 THEN arrival_ts END) AS first_arrival_ts,
       max(arrival_ts) AS last_arrival_ts,
       CAST(sum(copies) AS BIGINT) AS n_rows,
       count(*) AS n_deliveries,
       count(*) FILTER (WHERE redelivered) AS n_redelivered,
       CAST(max(CASE WHEN rn = 1 THEN nb END) AS INTEGER) AS value_bytes
FROM r GROUP BY queue, msg_id
"""

# Log offsets stored more than once.
DUPLICATE_LOG_ROWS_SQL = """
SELECT log_offset, any_value(queue) AS queue, any_value(msg_id) AS msg_id, count(*) AS copies
FROM queue_deliveries GROUP BY log_offset HAVING count(*) >= 2
"""

# Redelivery and duplicate counts per queue and hour.
REDELIVERY_STATS_SQL = """
WITH h AS (SELECT queue, epoch_us(arrival_ts) // 3600000000 AS h, log_offset, msg_id, redelivered FROM queue_deliveries)
SELECT queue, make_timestamp(h * 3600000000) AS hour_start, count(*) AS rows,
       count(DISTINCT log_offset) AS deliveries, count(*) - count(DISTINCT log_offset) AS duplicate_rows,
       count(DISTINCT CASE WHEN redelivered THEN log_offset END) AS redeliveries,
       count(DISTINCT msg_id) AS messages,
       count(DISTINCT CASE WHEN redelivered THEN log_offset END) / count(DISTINCT log_offset) AS redelivery_ratio
FROM h GROUP BY queue, h
"""

# Daily ledger per queue.
QUEUE_DAILY_VOLUME_SQL = """
WITH o AS (SELECT queue, CAST(make_timestamp(epoch_us(arrival_ts)) AS DATE) AS day, log_offset,
                  any_value(msg_id) AS msg_id, any_value(octet_length(value)) AS nb, count(*) AS c,
                  min(arrival_ts) AS a
           FROM queue_deliveries GROUP BY ALL)
SELECT queue, day, CAST(sum(c) AS BIGINT) AS rows, count(*) AS deliveries, count(DISTINCT msg_id) AS messages,
       CAST(sum(nb) AS BIGINT) AS bytes, min(a) AS first_arrival, max(a) AS last_arrival
FROM o GROUP BY queue, day
"""

# Publisher clock checks per queue.
CLOCK_SKEW_REPORT_SQL = """
SELECT queue, count(*) AS rows,
       count(*) FILTER (WHERE published_ts IS NULL) AS missing,
       count(*) FILTER (WHERE published_ts > arrival_ts) AS ahead,
       count(*) FILTER (WHERE abs(epoch_us(published_ts) - epoch_us(arrival_ts)) > 3600000000) AS far,
       max(CASE WHEN epoch_us(published_ts) > epoch_us(arrival_ts)
                THEN CAST(floor((epoch_us(published_ts) - epoch_us(arrival_ts)) / 1000000.0) AS BIGINT) END) AS max_ahead_s
FROM queue_deliveries GROUP BY queue
"""

# Rows behind a running watermark over log order (10 s windows, no delay).
LATE_ROWS_SQL = """
WITH o AS (SELECT DISTINCT log_offset, queue, epoch_us(arrival_ts) AS a FROM queue_deliveries),
     w AS (SELECT *, max(a) OVER (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
                  (a // 10000000 + 1) * 10000000 AS e
           FROM o)
SELECT log_offset, queue, make_timestamp(a) AS arrival_ts, make_timestamp(e) AS window_end,
       make_timestamp(wm) AS watermark, wm - a AS lag_us
FROM w WHERE e <= wm
"""
