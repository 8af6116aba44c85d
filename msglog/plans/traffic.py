"""Traffic views of the log: rates and window sums per queue, rollups,
bursts, latency, length profiles and the busiest bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msglog.functions.text import byte_length, code_points, decode_utf8, is_valid_utf8, length_bucket, pair_line, utf16_length
from msglog.functions.timefn import MICROS, check_window_seconds, diff_millis, floor_time, utc_date
from msglog.operators import series as S
from msglog.operators import windows as W
from msglog.operators.messages import RATE_LABEL
from msglog.operators.sketches import top_k_candidates
from msglog.operators.stats import nearest_rank_stats, top_k_per_group
from msglog.plans.jobs import DEFAULT_QUEUE, queue_rows
from msglog.sources import tables


def _text(df: DataFrame) -> DataFrame:
    """Decoded body and its UTF-16 length."""
    return df.withColumn("body", decode_utf8("value")).withColumn("length", utf16_length("body"))


def message_rate_by_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate job for every queue in one pass: rows per queue and second."""
    d = tables.deliveries(spark, data_dir).select("queue", "arrival_ts")
    out = d.groupBy("queue", floor_time("arrival_ts", 1).alias("window_start")).agg(
        F.count(F.lit(1)).alias("message_count")
    )
    return out.withColumn("line", pair_line(F.lit(RATE_LABEL), F.col("message_count")))


def window_length_by_queue(spark: SparkSession, data_dir: str, seconds: int = 10) -> DataFrame:
    """The window job for every queue in one pass: per queue, window and
    distinct body, occurrences and total UTF-16 length."""
    seconds = check_window_seconds(seconds)
    d = _text(tables.deliveries(spark, data_dir).select("queue", "arrival_ts", "value"))
    return d.groupBy("queue", floor_time("arrival_ts", seconds).alias("window_start"), "body").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum(F.col("length").cast("long")).alias("total_length")
    )


def multi_window_length_sum(
    spark: SparkSession, data_dir: str, sizes: tuple[int, ...] = (1, 10, 60, 3600), queue: str = DEFAULT_QUEUE
) -> DataFrame:
    """The window job at several window sizes in one pass over one queue."""
    d = _text(queue_rows(spark, data_dir, queue).select("arrival_ts", "value"))
    out = W.nested_window_sums(d, list(sizes), ["body"])
    return out.select(F.col("size_s").cast("int").alias("size_s"), "window_start", "body", "occurrences", "total_length")


def window_body_cardinality(spark: SparkSession, data_dir: str, seconds: int = 10, queue: str = DEFAULT_QUEUE) -> DataFrame:
    """Per window of one queue: rows, distinct bodies, total length and the
    share of the most frequent body: the state the window job must hold."""
    seconds = check_window_seconds(seconds)
    d = _text(queue_rows(spark, data_dir, queue).select("arrival_ts", "value"))
    per_body = d.groupBy(floor_time("arrival_ts", seconds).alias("window_start"), "body").agg(
        F.count(F.lit(1)).alias("c"), F.sum(F.col("length").cast("long")).alias("t")
    )
    return per_body.groupBy("window_start").agg(
        F.sum("c").alias("rows"),
        F.count(F.lit(1)).alias("distinct_bodies"),
        F.sum("t").alias("total_length"),
        (F.max("c") / F.sum("c")).cast("double").alias("top_share"),
    )


def sliding_length_sum(
    spark: SparkSession, data_dir: str, size: int = 30, slide: int = 10, queue: str = DEFAULT_QUEUE
) -> DataFrame:
    """The window job over sliding windows: per window and distinct body,
    occurrences and total length, built from per-slide partial sums."""
    d = _text(queue_rows(spark, data_dir, queue).select("arrival_ts", "value"))
    return W.sliding_window_sums(d, size, slide, ["body"])


def top_bodies_per_window(
    spark: SparkSession, data_dir: str, seconds: int = 60, k: int = 3, queue: str = DEFAULT_QUEUE
) -> DataFrame:
    """Per window of one queue, the k bodies with the largest total length
    (ties: more occurrences, then body bytes ascending)."""
    seconds = check_window_seconds(seconds)
    d = _text(queue_rows(spark, data_dir, queue).select("arrival_ts", "value"))
    per_body = d.groupBy(floor_time("arrival_ts", seconds).alias("window_start"), "body").agg(
        F.sum(F.col("length").cast("long")).alias("total_length"), F.count(F.lit(1)).alias("occurrences")
    )
    order = [F.col("total_length").desc(), F.col("occurrences").desc(), F.col("body").asc()]
    top = top_k_per_group(per_body, ["window_start"], order, k, salt_of="body")
    return top.select("window_start", "rank", "body", "total_length", "occurrences")


def event_time_length_sum(spark: SparkSession, data_dir: str, seconds: int = 10, queue: str = DEFAULT_QUEUE) -> DataFrame:
    """The window job keyed on the publisher's timestamp instead of arrival."""
    seconds = check_window_seconds(seconds)
    d = queue_rows(spark, data_dir, queue).where(F.col("published_ts").isNotNull())
    d = _text(d.select("published_ts", "value"))
    return d.groupBy(floor_time("published_ts", seconds).alias("window_start"), "body").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum(F.col("length").cast("long")).alias("total_length")
    )


def end_to_end_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per queue and UTC minute of arrival, publish-to-arrival latency of
    first deliveries (each log position once): n, min, max, mean and the
    nearest-rank 50th and 99th percentiles in milliseconds."""
    d = tables.deliveries(spark, data_dir).select("log_offset", "queue", "redelivered", "published_ts", "arrival_ts")
    d = d.where(~F.col("redelivered") & F.col("published_ts").isNotNull()).dropDuplicates(["log_offset"])
    d = d.select(
        "queue",
        floor_time("arrival_ts", 60).alias("minute_start"),
        diff_millis("arrival_ts", "published_ts").alias("latency_ms"),
    )
    out = nearest_rank_stats(
        d, ["queue", "minute_start"], "latency_ms", {"p50_ms": 0.5, "p99_ms": 0.99}, mean="mean_ms", max_="max_ms", min_="min_ms"
    )
    return out.select("queue", "minute_start", "n", "min_ms", "max_ms", "mean_ms", "p50_ms", "p99_ms")


def peak_second_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per queue and UTC day, the busiest second (ties: earliest), its count,
    and the day's rows."""
    d = tables.deliveries(spark, data_dir).select("queue", "arrival_ts")
    secs = S.second_counts(d, ["queue"])
    secs = secs.withColumn("day", utc_date(F.timestamp_seconds("sec")))
    best = F.max(F.struct(F.col("message_count"), (-F.col("sec")).alias("neg_sec")))
    return secs.groupBy("queue", "day").agg(best.alias("b"), F.sum("message_count").alias("day_rows")).select(
        "queue",
        "day",
        F.timestamp_seconds(-F.col("b.neg_sec")).alias("peak_second"),
        F.col("b.message_count").alias("peak_count"),
        "day_rows",
    )


def minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per queue and UTC minute: rows, bytes, active seconds, busiest-second
    count and distinct raw bodies.

    Seconds are counted without reading bodies; bodies are counted per minute,
    so that repeats are shuffled once. Only the two small results are joined."""
    d = tables.deliveries(spark, data_dir)
    seconds = d.groupBy("queue", floor_time("arrival_ts", 1).alias("second")).agg(F.count(F.lit(1)).alias("n"))
    rates = seconds.groupBy("queue", floor_time("second", 60).alias("minute_start")).agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).cast("int").alias("active_seconds"),
        F.max("n").alias("max_per_second"),
    )
    repeats = d.groupBy("queue", floor_time("arrival_ts", 60).alias("minute_start"), "value").agg(F.count(F.lit(1)).alias("n"))
    bodies = repeats.groupBy("queue", "minute_start").agg(
        F.sum(F.col("n") * byte_length("value")).cast("long").alias("bytes"), F.count(F.lit(1)).alias("distinct_bodies")
    )
    return rates.join(bodies, ["queue", "minute_start"]).select(
        "queue", "minute_start", "rows", "bytes", "active_seconds", "max_per_second", "distinct_bodies"
    )


def burst_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 5) -> DataFrame:
    """Per queue, bursts of traffic: session windows of arrival time that
    close after ``gap_seconds`` without a message (see ``series.sessions``)."""
    gap_seconds = check_window_seconds(gap_seconds)
    d = tables.deliveries(spark, data_dir).select("queue", "arrival_ts", byte_length("value").alias("n_bytes"))
    return S.sessions(d, ["queue"], "arrival_ts", "n_bytes", gap_seconds)


def _filled_rates(spark: SparkSession, data_dir: str, reused: bool = False) -> DataFrame:
    """Gap-free per-second counts per queue: one row per queue and second of
    its active span, sized by time, not by the log. Checkpointed when the
    caller reads it more than once, so the log is still scanned once."""
    d = tables.deliveries(spark, data_dir).select("queue", "arrival_ts")
    series = S.fill_gaps(S.second_counts(d, ["queue"]), ["queue"])
    return series.checkpoint(eager=True) if reused else series


def message_rate_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per second per queue as a gap-free series, zero when idle,
    from the queue's first to its last second."""
    return _filled_rates(spark, data_dir).select(
        "queue", F.timestamp_seconds("sec").alias("second_start"), "message_count"
    )


def rate_ewma(spark: SparkSession, data_dir: str, alpha: float = 0.1) -> DataFrame:
    """Exponentially weighted moving average of each queue's gap-free
    per-second counts."""
    out = S.ewma(_filled_rates(spark, data_dir, reused=True), ["queue"], alpha)
    return out.select("queue", F.timestamp_seconds("sec").alias("second_start"), "message_count", "ewma")


def rate_spikes(
    spark: SparkSession,
    data_dir: str,
    baseline_s: int = 300,
    min_baseline: int = 60,
    min_count: int = 5,
    sigmas: float = 3.0,
    block_s: int = S.BLOCK_SECONDS,
) -> DataFrame:
    """Seconds whose count jumps above the queue's recent baseline: the up
    to ``baseline_s`` preceding seconds of the gap-free series, judged only
    with at least ``min_baseline`` of them; flagged when the count is at
    least ``min_count`` and above mean + sigmas * population std."""
    halo = S.with_halo(_filled_rates(spark, data_dir), ["queue"], baseline_s, block_s)
    # Sums over the preceding seconds come from running sums and their value
    # baseline_s rows back, one pass per block instead of one per frame. The
    # counts are integers, so the sums and n*sum(x^2) - sum(x)^2 are exact.
    order = Window.partitionBy("queue", "_blk").orderBy("sec")
    run = Window.partitionBy("queue", "_blk").orderBy("sec").rowsBetween(Window.unboundedPreceding, 0)
    x = F.col("message_count").cast("long")
    scored = halo.withColumns(
        {
            "_rn": F.row_number().over(order),
            "_c1": F.sum(x).over(run),
            "_c2": F.sum(x * x).over(run),
        }
    )
    prev1 = F.coalesce(F.lag("_c1", 1).over(order), F.lit(0))
    prev2 = F.coalesce(F.lag("_c2", 1).over(order), F.lit(0))
    far1 = F.coalesce(F.lag("_c1", baseline_s + 1).over(order), F.lit(0))
    far2 = F.coalesce(F.lag("_c2", baseline_s + 1).over(order), F.lit(0))
    scored = scored.withColumns(
        {
            "_n": F.least(F.col("_rn") - 1, F.lit(baseline_s)).cast("long"),
            "_s1": prev1 - far1,
            "_s2": prev2 - far2,
        }
    )
    n = F.col("_n")
    mean = F.col("_s1") / n
    var = (n * F.col("_s2") - F.col("_s1") * F.col("_s1")).cast("double") / (n * n).cast("double")
    scored = scored.withColumns({"baseline_mean": mean.cast("double"), "baseline_std": F.sqrt(F.greatest(var, F.lit(0.0)))})
    return scored.where(
        F.col("_core")
        & (n >= min_baseline)
        & (F.col("message_count") >= min_count)
        & (F.col("message_count").cast("double") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_std"))
    ).select("queue", F.timestamp_seconds("sec").alias("second_start"), "message_count", "baseline_mean", "baseline_std")


def rate_forecast(
    spark: SparkSession, data_dir: str, history_s: int = 600, horizon_s: int = 300, step_s: int = 60
) -> DataFrame:
    """Forecast each queue's per-second rate for the next minutes.

    Fits a least-squares line to the last ``history_s`` seconds of the queue's
    gap-free series (closed-form sums, one aggregate per queue) and projects
    it every ``step_s`` seconds up to ``horizon_s`` after the last second,
    never below zero. ``level`` (the fitted rate at the last second) and
    ``slope`` (change per second) are returned so the forecast can be read."""
    series = _filled_rates(spark, data_dir, reused=True)
    last = series.groupBy("queue").agg(F.max("sec").alias("_last"))
    recent = series.join(last, "queue").where(F.col("sec") > F.col("_last") - F.lit(history_s))
    t = (F.col("sec") - F.col("_last")).cast("double")
    x = F.col("message_count").cast("double")
    fit = recent.groupBy("queue", "_last").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(t).alias("st"),
        F.sum(x).alias("sx"),
        F.sum(t * t).alias("stt"),
        F.sum(t * x).alias("stx"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom > 0, (F.col("n") * F.col("stx") - F.col("st") * F.col("sx")) / denom).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("level", (F.col("sx") - F.col("slope") * F.col("st")) / F.col("n"))
    steps = F.sequence(F.lit(step_s), F.lit(horizon_s), F.lit(step_s))
    return fit.select(
        "queue",
        F.timestamp_seconds("_last").alias("last_second"),
        F.explode(steps).alias("horizon_s"),
        "level",
        "slope",
    ).select(
        "queue",
        "last_second",
        F.col("horizon_s").cast("int").alias("horizon_s"),
        F.timestamp_seconds(F.unix_seconds("last_second") + F.col("horizon_s")).alias("forecast_second"),
        F.greatest(F.lit(0.0), F.col("level") + F.col("slope") * F.col("horizon_s")).alias("forecast_rate"),
        "level",
        "slope",
    )


def body_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per queue, UTF-16 body lengths in power-of-two buckets."""
    d = _text(tables.deliveries(spark, data_dir).select("queue", "value"))
    return d.groupBy("queue", length_bucket("length").alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("length").cast("long")).alias("total_length")
    )


def supplementary_char_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per queue: rows, rows with characters above U+FFFF, the largest gap
    between UTF-16 length and code points, and rows that needed repair."""
    d = tables.deliveries(spark, data_dir).select("queue", "value")
    body = decode_utf8("value")
    gap = utf16_length(body) - code_points(body)
    d = d.select("queue", gap.alias("gap"), is_valid_utf8("value").alias("ok"))
    return d.groupBy("queue").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("gap") > 0, F.lit(1))).alias("astral_rows"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("max_gap"),
        F.count(F.when(~F.col("ok"), F.lit(1))).alias("replaced_rows"),
    )


def heavy_hitter_bodies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent raw bodies of the whole log (ties by bytes
    ascending), their share of all rows and the queues they appear in.

    Exact without shuffling every distinct body: a bounded Misra-Gries pass
    finds the bodies that can reach the top k, a broadcast semi-join (its
    size checked first) counts just those exactly, and only when no small
    candidate set exists are all bodies counted. The total is a scalar
    ``count(*)``, which reads only the Parquet row counts."""
    log = tables.deliveries(spark, data_dir)
    total = log.select(F.count(F.lit(1))).scalar()
    d = log.select("queue", F.col("value").alias("body"))
    cands = top_k_candidates(d, "body", k)
    if cands is not None:
        d = d.join(F.broadcast(cands), "body", "left_semi")
    per_body = d.groupBy("body").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("queue").alias("queues")
    )
    top = per_body.orderBy(F.col("occurrences").desc(), F.col("body").asc()).limit(k)
    order = Window.orderBy(F.col("occurrences").desc(), F.col("body").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "body",
        "occurrences",
        (F.col("occurrences") / total).cast("double").alias("share"),
        "queues",
    )


# Reference results in DuckDB SQL over the tables registered as views.

# Rows per queue and second of arrival.
MESSAGE_RATE_BY_QUEUE_SQL = """
SELECT queue, make_timestamp(s * 1000000) AS window_start, count(*) AS message_count,
       '(message/sec,' || count(*) || ')' AS line
FROM (SELECT queue, epoch_us(arrival_ts) // 1000000 AS s FROM queue_deliveries)
GROUP BY queue, s
"""

# Busiest second per queue and UTC day.
PEAK_SECOND_PER_DAY_SQL = """
WITH s AS (SELECT queue, epoch_us(arrival_ts) // 1000000 AS s, count(*) AS c FROM queue_deliveries GROUP BY 1, 2),
     d AS (SELECT *, CAST(make_timestamp(s * 1000000) AS DATE) AS day FROM s),
     r AS (SELECT *, row_number() OVER (PARTITION BY queue, day ORDER BY c DESC, s ASC) AS rn,
                  sum(c) OVER (PARTITION BY queue, day) AS day_rows FROM d)
SELECT queue, day, make_timestamp(s * 1000000) AS peak_second, c AS peak_count, CAST(day_rows AS BIGINT) AS day_rows
FROM r WHERE rn = 1
"""

# Gap-free per-second counts per queue.
MESSAGE_RATE_FILLED_SQL = """
WITH s AS (SELECT queue, epoch_us(arrival_ts) // 1000000 AS s, count(*) AS c FROM queue_deliveries GROUP BY 1, 2),
     b AS (SELECT queue, min(s) AS lo, max(s) AS hi FROM s GROUP BY queue),
     g AS (SELECT queue, unnest(range(lo, hi + 1)) AS s FROM b)
SELECT g.queue, make_timestamp(g.s * 1000000) AS second_start, coalesce(c, 0) AS message_count
FROM g LEFT JOIN s USING (queue, s)
"""

# Publish-to-arrival latency per queue and minute, nearest-rank percentiles.
END_TO_END_LATENCY_SQL = """
WITH o AS (SELECT DISTINCT log_offset, queue, published_ts, arrival_ts FROM queue_deliveries
           WHERE NOT redelivered AND published_ts IS NOT NULL),
     l AS (SELECT queue, epoch_us(arrival_ts) // 60000000 AS m,
                  CAST(epoch_us(arrival_ts) - epoch_us(published_ts) AS DOUBLE) / 1000.0 AS v FROM o),
     r AS (SELECT *, row_number() OVER (PARTITION BY queue, m ORDER BY v) AS rn,
                  count(*) OVER (PARTITION BY queue, m) AS cnt FROM l)
SELECT queue, make_timestamp(m * 60000000) AS minute_start, count(*) AS n, min(v) AS min_ms, max(v) AS max_ms,
       avg(v) AS mean_ms,
       max(CASE WHEN rn = (cnt * 50 + 99) // 100 THEN v END) AS p50_ms,
       max(CASE WHEN rn = (cnt * 99 + 99) // 100 THEN v END) AS p99_ms
FROM r GROUP BY queue, m
"""

# Sessions of arrival time per queue, closed after more than 5 s of quiet.
BURST_SESSIONS_SQL = """
WITH t AS (SELECT queue, epoch_us(arrival_ts) AS a, octet_length(value) AS nb FROM queue_deliveries),
     g AS (SELECT *, CASE WHEN a - lag(a) OVER (PARTITION BY queue ORDER BY a) > 5000000 THEN 1 ELSE 0 END AS brk FROM t),
     s AS (SELECT *, sum(brk) OVER (PARTITION BY queue ORDER BY a ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT queue, make_timestamp(min(a)) AS session_start, make_timestamp(max(a) + 5000000) AS session_end,
       count(*) AS rows, CAST(sum(nb) AS BIGINT) AS bytes
FROM s GROUP BY queue, sid
"""

# Per queue and minute dashboard counts.
MINUTE_ROLLUP_SQL = """
WITH t AS (SELECT queue, epoch_us(arrival_ts) // 60000000 AS m, epoch_us(arrival_ts) // 1000000 AS s, value
           FROM queue_deliveries),
     ps AS (SELECT queue, m, max(c) AS max_per_second, CAST(count(*) AS INTEGER) AS active_seconds
            FROM (SELECT queue, m, s, count(*) AS c FROM t GROUP BY queue, m, s) GROUP BY queue, m),
     tot AS (SELECT queue, m, count(*) AS rows, CAST(sum(octet_length(value)) AS BIGINT) AS bytes,
                    count(DISTINCT value) AS distinct_bodies FROM t GROUP BY queue, m)
SELECT queue, make_timestamp(m * 60000000) AS minute_start, rows, bytes, active_seconds, max_per_second, distinct_bodies
FROM tot JOIN ps USING (queue, m)
"""

# The twenty most frequent raw bodies.
HEAVY_HITTER_BODIES_SQL = """
WITH b AS (SELECT value AS body, count(*) AS occurrences, count(DISTINCT queue) AS queues
           FROM queue_deliveries GROUP BY value),
     r AS (SELECT *, row_number() OVER (ORDER BY occurrences DESC, body ASC) AS rank FROM b)
SELECT CAST(rank AS INTEGER) AS rank, body, occurrences,
       occurrences / (SELECT count(*) FROM queue_deliveries) AS share, queues
FROM r WHERE rank <= 20
"""
