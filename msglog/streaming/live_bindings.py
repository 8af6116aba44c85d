"""Publishing while queues are bound and unbound.

Changes of bindings are rows of a table that grows: (exchange, queue, bound, at).
Every micro-batch of requests reads it anew, so a change takes effect without a
restart. A request goes to the queues that were bound to its exchange when it was
made, whenever it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msglog.operators import publish
from msglog.sources import tables
from msglog.streaming.jobs import FILES_PER_TRIGGER, run_batches
from msglog.workdir import new_run_dir

CHANGE_SCHEMA = "exchange string, queue string, bound boolean, at timestamp"


def binding_periods(changes: DataFrame) -> DataFrame:
    """(exchange, queue, bound_ts, unbound_ts): when each queue was bound, from the
    moment of binding up to that of unbinding; null while it still is. Binding a
    bound queue again changes nothing. At one moment, unbinding comes first."""
    route = Window.partitionBy("exchange", "queue").orderBy("at", "bound")
    turns = changes.withColumn("before", F.lag("bound", 1, False).over(route)).where("bound <> before")
    periods = turns.withColumn("unbound_ts", F.lead("at").over(route)).where("bound")
    return periods.select("exchange", "queue", F.col("at").alias("bound_ts"), "unbound_ts").where("unbound_ts is null or unbound_ts > bound_ts")


def at_its_time(messages: DataFrame, periods: DataFrame, ts: str, on: list[str]) -> DataFrame:
    """messages joined with the periods, matching in `on`, that hold their time ts."""
    inside = (F.col(ts) >= F.col("bound_ts")) & (F.col("unbound_ts").isNull() | (F.col(ts) < F.col("unbound_ts")))
    return messages.join(periods, on).where(inside)


def publish_live(spark: SparkSession, requests: DataFrame, changes: str, run_dir: str, runs: int = 1) -> DataFrame:
    """Publish a stream of requests to the log below run_dir, by the bindings whose
    changes are stored at the path `changes`, and return the log. A run that goes
    on after a stop repeats nothing."""

    def append(batch: DataFrame, number: int) -> None:
        periods = binding_periods(tables.read_or_empty(spark, changes, CHANGE_SCHEMA))
        routed = at_its_time(publish.envelope_requests(batch), periods, "requested_ts", ["exchange"])
        content = F.coalesce("content_type", F.lit(publish.DEFAULT_CONTENT_TYPE))
        publish.append_to_log(spark, publish.as_log_rows(routed.withColumn("content_type", content)), f"{run_dir}/log")

    run_batches(requests, append, f"{run_dir}/checkpoint", runs)
    return tables.read_or_empty(spark, f"{run_dir}/log", tables.DELIVERY_SCHEMA)


def live_routes(spark: SparkSession, data_dir: str, changes: DataFrame, run_dir: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """(request_id, exchange, queue, requested_ts, bound_ts): where each request
    went, and since when that queue was bound."""
    run_dir = run_dir or new_run_dir(spark, "live-bindings")
    changes.write.mode("append").parquet(f"{run_dir}/changes")
    requests = tables.stream_table(spark, data_dir, tables.PUBLISH_REQUESTS, max_files_per_trigger=files_per_trigger)
    log = publish_live(spark, requests, f"{run_dir}/changes", run_dir, runs=2)
    sent = log.select(F.col("msg_id").alias("request_id"), "exchange", "queue", F.col("published_ts").alias("requested_ts"))
    periods = binding_periods(tables.read_or_empty(spark, f"{run_dir}/changes", CHANGE_SCHEMA))
    return at_its_time(sent, periods, "requested_ts", ["exchange", "queue"]).select("request_id", "exchange", "queue", "requested_ts", "bound_ts")
