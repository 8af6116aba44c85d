"""How fast a queue's consumer has to be.

A consumer of rate r takes messages in order of arrival, each for 1/r seconds.
With i the number and a the arrival time of a message, the longest wait is the
largest difference, over all pairs j <= i, of load(i) - load(j), where load(i) is
i/r - a(i). So a block of time is described by few numbers, and blocks are put
together by a running minimum. Blocks are as long as the allowed wait.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msglog.functions.timefn import MICROS
from msglog.sources import tables
from msglog.workdir import new_run_dir

#: Rates that are tried in one pass.
TRIED = 8
BIG = "decimal(38, 0)"


def numbered_arrivals(log: DataFrame, wait_us: int, path: str) -> DataFrame:
    """(queue, block, i, at, before, start): each delivery's number and time within
    its block, the deliveries of earlier blocks, and the block's start since the
    queue's first."""
    once = log.select("log_offset", "queue", F.unix_micros("arrival_ts").alias("us")).dropDuplicates(["log_offset"])
    timed = once.withColumns({"block": F.expr(f"us div {wait_us}"), "at": F.expr(f"us % {wait_us}")})
    blocks = timed.groupBy("queue", "block").agg(F.count(F.lit(1)).alias("held"))
    in_order = Window.partitionBy("queue").orderBy("block")
    blocks = blocks.select(
        "queue",
        "block",
        (F.sum("held").over(in_order) - F.col("held")).alias("before"),
        ((F.col("block") - F.first("block").over(in_order)) * wait_us).alias("start"),
    )
    number = F.row_number().over(Window.partitionBy("queue", "block").orderBy("at", "log_offset"))
    timed.withColumn("i", number.cast("long")).drop("us", "log_offset").join(blocks, ["queue", "block"]).write.parquet(path)
    return log.sparkSession.read.parquet(path)


def longest_waits(arrivals: DataFrame, rates: DataFrame, exact: bool) -> DataFrame:
    """(queue, rate, wait): the longest wait at each of the rates(queue, rate), in
    microseconds times the rate. If not exact, only whether it exceeds a block's
    length is right; within a block, order then needs no look."""
    load = F.col("i") * MICROS - F.col("at") * F.col("rate")
    loads = arrivals.join(F.broadcast(rates), "queue").withColumn("load", load)
    if exact:
        until = Window.partitionBy("queue", "rate", "block").orderBy("i")
        loads = loads.withColumn("within", F.col("load") - F.min("load").over(until))
    else:
        loads = loads.withColumn("within", F.lit(0).cast("long"))
    blocks = loads.groupBy("queue", "rate", "block", "before", "start").agg(F.max("load").alias("high"), F.min("load").alias("low"), F.max("within").alias("within"))
    base = F.col("before").cast(BIG) * MICROS - F.col("start").cast(BIG) * F.col("rate")
    blocks = blocks.withColumns({"high": base + F.col("high"), "low": base + F.col("low")})
    upto = Window.partitionBy("queue", "rate").orderBy("block").rowsBetween(Window.unboundedPreceding, -1 if exact else 0)
    wait = F.greatest(F.col("within").cast(BIG), F.col("high") - F.min("low").over(upto))
    return blocks.withColumn("wait", wait).groupBy("queue", "rate").agg(F.max("wait").alias("wait"))


def consumer_sizing(spark: SparkSession, data_dir: str, wait_seconds: float = 1, path: str | None = None) -> DataFrame:
    """(queue, deliveries, needed_rate, longest_wait_us): per queue, the smallest
    whole number of messages a second at which none waits longer than allowed.

    The rate is searched for all queues together, TRIED rates a pass. A block with
    n messages bounds it by 2 n a block's length. Only one row per queue and rate
    comes to the driver."""
    wait_us = round(wait_seconds * MICROS)
    if wait_us < 1:
        raise ValueError("the allowed wait must be positive")
    arrivals = numbered_arrivals(tables.deliveries(spark, data_dir), wait_us, path or new_run_dir(spark, "arrivals"))
    most = arrivals.groupBy("queue").agg(F.max("i").alias("most"), F.count(F.lit(1)).alias("n")).collect()
    # Per queue: a rate that is too low, and one that is enough.
    bounds = {r.queue: (0, -(-2 * r.most * MICROS // wait_us)) for r in most}
    while open_ := {q: (low, high) for q, (low, high) in bounds.items() if high - low > 1}:
        tried = [(q, rate) for q, (low, high) in open_.items() for rate in sorted({low + (high - low) * k // (TRIED + 1) for k in range(1, TRIED + 1)} - {low})]
        for r in longest_waits(arrivals, spark.createDataFrame(tried, "queue string, rate long"), exact=False).collect():
            low, high = bounds[r.queue]
            bounds[r.queue] = (low, min(high, r.rate)) if r.wait <= wait_us * r.rate else (max(low, r.rate), high)
    found = spark.createDataFrame([(r.queue, r.n, bounds[r.queue][1]) for r in most], "queue string, deliveries long, rate long")
    waits = longest_waits(arrivals, found.select("queue", "rate"), exact=True)
    return found.join(waits, ["queue", "rate"]).select(
        "queue", "deliveries", F.col("rate").alias("needed_rate"), F.expr(f"cast(greatest(wait, 0) as {BIG}) div rate").alias("longest_wait_us")
    )
