"""How far consumers trail publishers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msglog.functions.timefn import MICROS, floor_micros
from msglog.sources import tables

MINUTE = 60 * MICROS
# Messages that wait longer count as stale, not as backlog.
STALE_MINUTES = 60


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per queue and UTC minute with traffic: messages published and consumed,
    and at the minute's end the messages still waiting, split into backlog and
    stale ones, and the age of the oldest in the backlog.

    A message is consumed at its first delivery and published at that
    delivery's publisher time, or on delivery if that is earlier; without a
    publisher time it is left out. Messages are first counted per pair of
    minutes (published, consumed). Only those counts are spread over the minute
    ends they wait at, at most an hour's."""
    log = tables.deliveries(spark, data_dir).select("queue", "msg_id", "arrival_ts", "log_offset", "published_ts")
    first = log.groupBy("queue", "msg_id").agg(F.min(F.struct("arrival_ts", "log_offset", "published_ts")).alias("d"))
    sent = F.least("d.published_ts", "d.arrival_ts")
    pairs = (
        first.where("d.published_ts is not null")
        .select("queue", F.unix_micros(sent).alias("at"), floor_micros(sent, 60).alias("sent"), floor_micros("d.arrival_ts", 60).alias("got"))
        .groupBy("queue", "sent", "got")
        .agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("oldest"))
    )
    # One row for each side of the traffic, and one for each minute at whose end messages wait.
    last = F.least(F.col("got") - MINUTE, F.col("sent") + (STALE_MINUTES - 1) * MINUTE)
    waits = F.when(F.col("got") > F.col("sent"), F.sequence("sent", last, F.lit(MINUTE))).otherwise(F.array().cast("array<bigint>"))
    none = F.lit(0).cast("long")
    parts = F.concat(
        F.array(
            F.struct(F.col("sent").alias("m"), F.col("n").alias("published"), none.alias("consumed"), none.alias("backlog")),
            F.struct(F.col("got").alias("m"), none.alias("published"), F.col("n").alias("consumed"), none.alias("backlog")),
        ),
        F.transform(waits, lambda m: F.struct(m.alias("m"), none.alias("published"), none.alias("consumed"), F.col("n").alias("backlog"))),
    )
    minutes = (
        pairs.select("queue", "oldest", F.explode(parts).alias("p"))
        .groupBy("queue", F.col("p.m").alias("m"))
        .agg(
            *[F.sum(f"p.{c}").alias(c) for c in ("published", "consumed", "backlog")],
            F.min(F.when(F.col("p.backlog") > 0, F.col("oldest"))).alias("oldest"),
        )
        .where("published > 0 or consumed > 0")
    )
    so_far = Window.partitionBy("queue").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    waiting = F.sum(F.col("published") - F.col("consumed")).over(so_far)
    return minutes.select(
        "queue",
        F.timestamp_micros("m").alias("minute_start"),
        "published",
        "consumed",
        "backlog",
        (waiting - F.col("backlog")).alias("stale"),
        (F.col("m") + MINUTE - F.col("oldest")).alias("oldest_wait_us"),
    )


# The same, by comparing each minute's end with every message of the queue.
WAITING_MESSAGES_SQL = """
WITH f AS (SELECT queue, msg_id, arg_min({'a': epoch_us(arrival_ts), 'p': epoch_us(published_ts)},
                                         {'a': arrival_ts, 'o': log_offset}) AS d
           FROM queue_deliveries GROUP BY ALL),
     m AS (SELECT queue, least(d.p, d.a) AS p, d.a AS c FROM f WHERE d.p IS NOT NULL),
     t AS (SELECT queue, p // 60000000 * 60000000 AS s FROM m UNION SELECT queue, c // 60000000 * 60000000 FROM m),
     e AS (SELECT queue, s, s + 60000000 AS e FROM t)
SELECT e.queue, make_timestamp(e.s) AS minute_start,
       count(*) FILTER (WHERE m.p >= e.s) AS published,
       count(*) FILTER (WHERE m.c >= e.s AND m.c < e.e) AS consumed,
       count(*) FILTER (WHERE m.c >= e.e AND m.p >= e.e - 3600000000) AS backlog,
       count(*) FILTER (WHERE m.c >= e.e AND m.p < e.e - 3600000000) AS stale,
       e.e - min(m.p) FILTER (WHERE m.c >= e.e AND m.p >= e.e - 3600000000) AS oldest_wait_us
FROM e JOIN m ON m.queue = e.queue AND m.p < e.e AND m.c >= e.s
GROUP BY e.queue, e.s, e.e
"""
