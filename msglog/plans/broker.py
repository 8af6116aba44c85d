"""Routing and binding reports: what fanout routing does with the requests
and whether the binding table explains what the queues received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglog.functions.timefn import floor_time
from msglog.operators import routing
from msglog.operators.messages import RATE_LABEL
from msglog.functions.text import pair_line
from msglog.sources import tables


def unrouted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish requests whose exchange has no binding, which fanout drops."""
    req = tables.requests(spark, data_dir).select("request_id", "exchange", "event_name", "requested_ts")
    return routing.unrouted(req, tables.bindings(spark, data_dir))


def fanout_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exchange named by requests or bindings: requests received, distinct
    queues bound, copies routing writes, and requests dropped for want of a
    binding. Both sides are aggregated before the (small) outer join."""
    req = tables.requests(spark, data_dir).groupBy("exchange").agg(F.count(F.lit(1)).alias("requests"))
    b = tables.bindings(spark, data_dir)
    bound = routing.routes(b).groupBy("exchange").agg(F.count(F.lit(1)).alias("queues"))
    joined = req.join(bound, "exchange", "full_outer")
    requests = F.coalesce("requests", F.lit(0)).cast("long")
    queues = F.coalesce("queues", F.lit(0)).cast("long")
    return joined.select(
        "exchange",
        requests.alias("requests"),
        queues.alias("queues"),
        (requests * queues).alias("copies"),
        F.when(queues == 0, requests).otherwise(F.lit(0)).cast("long").alias("dropped"),
    )


def binding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct (exchange, queue) binding: its rows, distinct keys, exact
    duplicate rows, and whether another pair collides with it once names are
    trimmed of spaces and lower-cased."""
    b = tables.bindings(spark, data_dir)
    pairs = b.groupBy("exchange", "queue").agg(
        F.count(F.lit(1)).alias("binding_rows"),
        F.count_distinct("binding_key").alias("distinct_keys"),
    )
    norm = pairs.select(
        "*", F.lower(F.trim("exchange")).alias("_nx"), F.lower(F.trim("queue")).alias("_nq")
    )
    clashes = norm.groupBy("_nx", "_nq").agg(F.count(F.lit(1)).alias("_pairs"))
    return norm.join(clashes, ["_nx", "_nq"]).select(
        "exchange",
        "queue",
        "binding_rows",
        "distinct_keys",
        (F.col("binding_rows") - F.col("distinct_keys")).alias("exact_duplicates"),
        (F.col("_pairs") > 1).alias("suspect"),
    )


def _delivered_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (exchange, queue) pairs of the log with their row counts and
    whether every row's routing key named the queue. A partial aggregate
    collapses the log before the shuffle; the result is one row per pair."""
    d = tables.deliveries(spark, data_dir)
    return d.groupBy("exchange", "queue").agg(
        F.count(F.lit(1)).alias("rows"),
        F.bool_and(F.col("routing_key") == F.col("queue")).alias("_by_name"),
    )


def stale_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bindings whose queue never received a delivery from that exchange,
    with the pair's distinct binding keys in ascending byte order."""
    b = tables.bindings(spark, data_dir)
    pairs = b.groupBy("exchange", "queue").agg(F.array_sort(F.collect_set("binding_key")).alias("binding_keys"))
    seen = _delivered_routes(spark, data_dir).select("exchange", "queue")
    return pairs.join(seen, ["exchange", "queue"], "left_anti")


def delivery_binding_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (exchange, queue) of the log: rows, and whether a binding explains
    them. The default exchange '' routes by queue name, so there a pair is
    explained when every routing key equals the queue."""
    seen = _delivered_routes(spark, data_dir)
    b = tables.bindings(spark, data_dir)
    pairs = routing.routes(b).withColumn("_bound", F.lit(True))
    joined = seen.join(pairs, ["exchange", "queue"], "left")
    bound = F.coalesce(F.col("_bound"), F.lit(False)) | ((F.col("exchange") == F.lit("")) & F.col("_by_name"))
    return joined.select("exchange", "queue", "rows", bound.alias("bound"))


def publish_rate_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per exchange and whole UTC second of request time."""
    req = tables.requests(spark, data_dir).where(F.col("requested_ts").isNotNull())
    out = req.groupBy("exchange", floor_time("requested_ts", 1).alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    return out.withColumn("line", pair_line(F.lit(RATE_LABEL), F.col("requests")))


def request_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of requests alike in time, name, payload and exchange (nulls
    equal), i.e. client retries: the first id, the group size and all ids."""
    req = tables.requests(spark, data_dir).select("request_id", "requested_ts", "event_name", "payload", "exchange")
    alike = ["requested_ts", "event_name", "payload", "exchange"]
    # Count first with a hash aggregate and collect ids only for groups that
    # repeat, instead of building a one-element list for every request.
    repeated = req.groupBy(*alike).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    cond = [req[c].eqNullSafe(repeated[c]) for c in alike]
    members = req.join(repeated, cond, "left_semi")
    return (
        members.groupBy(*alike)
        .agg(
            F.min("request_id").alias("first_request_id"),
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_list("request_id")).alias("request_ids"),
        )
        .select("first_request_id", "copies", "request_ids")
    )


# Reference results in DuckDB SQL over the tables registered as views.

# Requests whose exchange has no binding.
UNROUTED_REQUESTS_SQL = """
SELECT request_id, exchange, event_name, requested_ts
FROM publish_requests
WHERE exchange NOT IN (SELECT exchange FROM queue_bindings)
"""

# Requests, queues, copies and drops per exchange.
FANOUT_AMPLIFICATION_SQL = """
WITH req AS (SELECT exchange, count(*) AS requests FROM publish_requests GROUP BY exchange),
     q AS (SELECT exchange, count(DISTINCT queue) AS queues FROM queue_bindings GROUP BY exchange),
     ex AS (SELECT exchange FROM req UNION SELECT exchange FROM q)
SELECT ex.exchange, coalesce(requests, 0) AS requests, coalesce(queues, 0) AS queues,
       coalesce(requests, 0) * coalesce(queues, 0) AS copies,
       CASE WHEN coalesce(queues, 0) = 0 THEN coalesce(requests, 0) ELSE 0 END AS dropped
FROM ex LEFT JOIN req USING (exchange) LEFT JOIN q USING (exchange)
"""

# Binding pairs with repeat counts and near-duplicate names.
BINDING_AUDIT_SQL = """
WITH p AS (SELECT exchange, queue, count(*) AS binding_rows, count(DISTINCT binding_key) AS distinct_keys
           FROM queue_bindings GROUP BY exchange, queue),
     n AS (SELECT *, lower(trim(exchange, ' ')) AS nx, lower(trim(queue, ' ')) AS nq FROM p),
     c AS (SELECT nx, nq, count(*) AS pairs FROM n GROUP BY nx, nq)
SELECT exchange, queue, binding_rows, distinct_keys, binding_rows - distinct_keys AS exact_duplicates,
       pairs > 1 AS suspect
FROM n JOIN c USING (nx, nq)
"""

# Binding pairs that never delivered.
STALE_BINDINGS_SQL = """
SELECT exchange, queue, list_sort(list(DISTINCT binding_key)) AS binding_keys
FROM queue_bindings b
WHERE NOT EXISTS (SELECT 1 FROM queue_deliveries d WHERE d.exchange = b.exchange AND d.queue = b.queue)
GROUP BY exchange, queue
"""

# Delivered (exchange, queue) pairs and whether a binding explains them.
DELIVERY_BINDING_MISMATCH_SQL = """
WITH d AS (SELECT exchange, queue, count(*) AS rows, bool_and(routing_key = queue) AS by_name
           FROM queue_deliveries GROUP BY exchange, queue),
     b AS (SELECT DISTINCT exchange, queue, true AS bound FROM queue_bindings)
SELECT d.exchange, d.queue, d.rows, coalesce(b.bound, false) OR (d.exchange = '' AND d.by_name) AS bound
FROM d LEFT JOIN b USING (exchange, queue)
"""

# Requests per exchange and second of request time.
PUBLISH_RATE_BY_EXCHANGE_SQL = """
SELECT exchange, make_timestamp(s * 1000000) AS window_start, count(*) AS requests,
       '(message/sec,' || count(*) || ')' AS line
FROM (SELECT exchange, epoch_us(requested_ts) // 1000000 AS s FROM publish_requests WHERE requested_ts IS NOT NULL)
GROUP BY exchange, s
"""

# Groups of alike requests (client retries).
REQUEST_RETRIES_SQL = """
SELECT min(request_id) AS first_request_id, count(*) AS copies, list_sort(list(request_id)) AS request_ids
FROM publish_requests
GROUP BY requested_ts, event_name, payload, exchange
HAVING count(*) >= 2
"""
