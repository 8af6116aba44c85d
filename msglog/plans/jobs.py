"""The consumer jobs and the publisher, as batch plans over stored tables.

* Length job: every message of a queue with its UTF-16 length.
* Window job: per tumbling window and distinct body, the summed length.
* Rate job: messages per one-second window.
* Publisher: envelope each request and copy it to every bound queue.

Each function takes the SparkSession and the folder holding the tables and
returns a DataFrame; ``msglog.cli`` runs them with a text or console sink.
"""

from __future__ import annotations

from typing import TextIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglog.functions.text import decode_utf8, is_valid_utf8, pair_line, utf16_length
from msglog.functions.timefn import MICROS, check_window_seconds
from msglog.functions.timefn import date_bucket as utc_day_bucket
from msglog.functions.uuid1 import time_uuid as version1_uuid
from msglog.operators.routing import route_fanout as route_to_queues
from msglog.operators import messages as M
from msglog.operators import publish as P
from msglog.operators import windows as W
from msglog.sinks.console import print_lines
from msglog.sinks.text import read_text, write_text
from msglog.sources import tables
from msglog.workdir import new_run_dir

DEFAULT_QUEUE = "spark_ingest"


def queue_rows(spark: SparkSession, data_dir: str, queue: str = DEFAULT_QUEUE, after: int | None = None) -> DataFrame:
    """Rows of one queue of the log, all or those after a log offset."""
    return tables.of_queue(tables.deliveries(spark, data_dir), queue, after)


def read_queue(spark: SparkSession, data_dir: str, queue: str = DEFAULT_QUEUE) -> DataFrame:
    """Replay one named queue as decoded text rows, duplicates and
    redeliveries kept, properties passed through."""
    return M.decode_body(queue_rows(spark, data_dir, queue)).select(
        "log_offset",
        "msg_id",
        "exchange",
        "routing_key",
        "content_type",
        "redelivered",
        "published_ts",
        "arrival_ts",
        "body",
    )


def length_job(spark: SparkSession, data_dir: str, queue: str = DEFAULT_QUEUE) -> DataFrame:
    """Every delivered message of a queue with body, UTF-16 length and the
    printed pair line."""
    df = M.decode_body(queue_rows(spark, data_dir, queue))
    df = M.message_length(df)
    return M.format_pair(df, "body", "length").select("log_offset", "msg_id", "body", "length", "line")


def window_length_job(
    spark: SparkSession, data_dir: str, seconds: int = 10, queue: str = DEFAULT_QUEUE
) -> DataFrame:
    """Per tumbling arrival-time window and distinct body of a queue, the
    total UTF-16 length (occurrences times length) and its pair line."""
    seconds = check_window_seconds(seconds)
    df = M.message_length(M.decode_body(queue_rows(spark, data_dir, queue)).select("arrival_ts", "body"))
    out = W.windowed_length_sum(df, seconds)
    return M.format_pair(out, "body", "total_length").select(
        "window_start", "window_end", "body", "total_length", "line"
    )


def message_rate_job(spark: SparkSession, data_dir: str, queue: str = DEFAULT_QUEUE) -> DataFrame:
    """Messages of a queue per one-second window, labelled message/sec. Only
    the arrival time is read: the bodies are never decoded."""
    out = W.message_rate(queue_rows(spark, data_dir, queue).select("arrival_ts"))
    return M.format_pair(out, "label", "message_count")


def publish_job(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Envelope every publish request, route it through the fanout bindings,
    append the copies to a message log partitioned by queue, and return the
    published rows read back from that log."""
    log_dir = log_dir or new_run_dir(spark, "published-log")
    published = P.publish(tables.requests(spark, data_dir), tables.bindings(spark, data_dir))
    P.append_to_log(spark, P.as_log_rows(published), log_dir)
    return P.read_log(spark, log_dir).select(
        F.col("msg_id").alias("request_id"),
        "queue",
        "exchange",
        "routing_key",
        "content_type",
        decode_utf8("value").alias("body"),
    )


def route_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each publish request copied to every queue bound to its exchange."""
    return route_to_queues(tables.requests(spark, data_dir), tables.bindings(spark, data_dir)).select(
        "request_id", "exchange", "routing_key", "queue"
    )


def decode_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery's body decoded, with a validity flag and byte count."""
    d = tables.deliveries(spark, data_dir)
    return d.select(
        "log_offset",
        decode_utf8("value").alias("body"),
        is_valid_utf8("value").alias("was_valid"),
        F.octet_length("value").cast("int").alias("n_bytes"),
    )


def format_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery rendered as the pair line (body,length)."""
    body = decode_utf8("value")
    return tables.deliveries(spark, data_dir).select(
        "log_offset", pair_line(body, utf16_length(body)).alias("line")
    )


def tumbling_window(spark: SparkSession, data_dir: str, seconds: int = 7) -> DataFrame:
    """Every delivery with its epoch-aligned tumbling window of arrival time."""
    seconds = check_window_seconds(seconds)
    d = tables.deliveries(spark, data_dir).select("log_offset", "arrival_ts")
    return W.tumbling_window(d, seconds)


def keyed_window_sum(spark: SparkSession, data_dir: str, seconds: int = 7) -> DataFrame:
    """Body bytes summed per routing key and tumbling window, with row counts."""
    seconds = check_window_seconds(seconds)
    d = tables.deliveries(spark, data_dir).select(
        "arrival_ts", "routing_key", F.octet_length("value").alias("n_bytes")
    )
    return W.keyed_window_sum(d, "routing_key", "n_bytes", seconds, total="total", count="n")


def body_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery flat-mapped into one row per line of its body."""
    d = M.decode_body(tables.deliveries(spark, data_dir)).select("log_offset", "body")
    return M.flat_map(d, lambda row: M.split_lines(row["body"]), keep=["log_offset"])


def write_text_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seconds: int = 10, queue: str = DEFAULT_QUEUE
) -> DataFrame:
    """Write the window job's lines to a new text folder and read them back."""
    out_dir = out_dir or new_run_dir(spark, "window-lines")
    write_text(window_length_job(spark, data_dir, seconds, queue), out_dir)
    return read_text(spark, out_dir)


def date_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each publish request's UTC day bucket name, date_YYYY_MM_DD."""
    return tables.requests(spark, data_dir).select("request_id", utc_day_bucket("requested_ts").alias("bucket_name"))


def time_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each publish request's version-1 time UUID from its time and id."""
    return tables.requests(spark, data_dir).select(
        "request_id", version1_uuid("requested_ts", "request_id").alias("event_id")
    )


def event_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each publish request serialized as the four-field JSON envelope, with
    the envelope's UTF-16 length."""
    out = P.envelope_requests(tables.requests(spark, data_dir))
    return out.select("request_id", "body", utf16_length("body").alias("body_length"))


def stamp_arrival(spark: SparkSession, data_dir: str, max_skew_seconds: int = 3600) -> DataFrame:
    """Time every delivery: by the publisher's stamp when it is usable
    (present and within ``max_skew_seconds`` of arrival), otherwise by the
    processing clock, the default time mode of a consumer that receives no
    timestamps. ``clock`` tells which one timed the row."""
    d = tables.deliveries(spark, data_dir).select("log_offset", "queue", "published_ts", "arrival_ts")
    d = M.stamp_arrival(d, ts=None, out="processing_ts")
    skew = F.abs(F.unix_micros("published_ts") - F.unix_micros("arrival_ts"))
    usable = F.col("published_ts").isNotNull() & (skew <= F.lit(max_skew_seconds * MICROS))
    return d.select(
        "log_offset",
        "queue",
        "arrival_ts",
        "processing_ts",
        F.when(usable, F.col("published_ts")).otherwise(F.col("processing_ts")).alias("event_ts"),
        F.when(usable, F.lit("publisher")).otherwise(F.lit("processing")).alias("clock"),
    )


def message_lengths(df: DataFrame, keys: list[str], body: str = "body") -> DataFrame:
    """UTF-16 length and code-point count of a text column, next to keys;
    null text gives null lengths."""
    return df.select(*keys, utf16_length(body).alias("length"), F.length(body).cast("int").alias("code_points"))


# Reference results in DuckDB SQL over the tables registered as views.

# Rate job: rows of spark_ingest per whole epoch second of arrival.
MESSAGE_RATE_PER_SECOND_SQL = """
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 1) * 1000000) AS window_end,
       'message/sec' AS label, count(*) AS message_count, '(message/sec,' || count(*) || ')' AS line
FROM (SELECT epoch_us(arrival_ts) // 1000000 AS s FROM queue_deliveries WHERE queue = 'spark_ingest')
GROUP BY s
"""

# Body bytes and rows per routing key and 7-second window of arrival.
BYTES_PER_ROUTING_KEY_WINDOW_SQL = """
SELECT make_timestamp(w * 7000000) AS window_start, make_timestamp((w + 1) * 7000000) AS window_end,
       routing_key, CAST(sum(octet_length(value)) AS BIGINT) AS total, count(*) AS n
FROM (SELECT epoch_us(arrival_ts) // 7000000 AS w, routing_key, value FROM queue_deliveries)
GROUP BY w, routing_key
"""

# The 7-second window of every delivery.
TUMBLING_WINDOW_BOUNDS_SQL = """
SELECT log_offset, arrival_ts,
       make_timestamp(epoch_us(arrival_ts) // 7000000 * 7000000) AS window_start,
       make_timestamp((epoch_us(arrival_ts) // 7000000 + 1) * 7000000) AS window_end
FROM queue_deliveries
"""

# One copy per request and distinct queue bound to its exchange.
FANOUT_COPIES_SQL = """
SELECT r.request_id, r.exchange, r.routing_key, b.queue
FROM publish_requests r
JOIN (SELECT DISTINCT exchange, queue FROM queue_bindings) b ON r.exchange = b.exchange
"""

# UTC day bucket of each request.
DATE_BUCKET_SQL = """
SELECT request_id,
       CASE WHEN requested_ts IS NULL THEN NULL
            ELSE 'date_' || strftime(make_timestamp(epoch_us(requested_ts)), '%Y_%m_%d') END AS bucket_name
FROM publish_requests
"""

# Version-1 time UUID of each request.
TIME_UUID_SQL = """
WITH k AS (SELECT request_id, epoch_us(requested_ts) * 10 + 122192928000000000 AS k FROM publish_requests)
SELECT request_id,
       CASE WHEN k IS NULL THEN NULL ELSE
         printf('%08x-%04x-1%03x-%04x-%012x', k & 4294967295, (k >> 32) & 65535, (k >> 48) & 4095,
                32768 + ((request_id >> 40) & 16383), 1099511627776 + (request_id & 1099511627775)) END AS event_id
FROM k
"""


def tag_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery tagged with the rate job's constant pair
    (message/sec, 1): the input of its per-second count."""
    d = tables.deliveries(spark, data_dir).select("msg_id")
    return M.tag_constant(d)


def _emit(df: DataFrame, output: str | None, max_rows: int, out: TextIO | None) -> DataFrame:
    """Write the pair lines to a new text folder when ``output`` is given
    (an existing folder is refused), else print them capped."""
    if output:
        write_text(df, output)
    else:
        print_lines(df, max_rows=max_rows, out=out)
    return df


def run_length_job(
    spark: SparkSession,
    data_dir: str,
    queue: str = DEFAULT_QUEUE,
    output: str | None = None,
    max_rows: int = 1000,
    out: TextIO | None = None,
) -> DataFrame:
    """The length job with its sink: print the lines capped with a notice of
    how many were cut, or write them to a new text folder."""
    return _emit(length_job(spark, data_dir, queue), output, max_rows, out)


def run_window_length_job(
    spark: SparkSession,
    data_dir: str,
    seconds: int = 10,
    queue: str = DEFAULT_QUEUE,
    output: str | None = None,
    max_rows: int = 1000,
    out: TextIO | None = None,
) -> DataFrame:
    """The window job with its sink; the window size is checked before any
    data is read."""
    seconds = check_window_seconds(seconds)
    return _emit(window_length_job(spark, data_dir, seconds, queue), output, max_rows, out)


def run_message_rate_job(
    spark: SparkSession,
    data_dir: str,
    queue: str = DEFAULT_QUEUE,
    output: str | None = None,
    max_rows: int = 1000,
    out: TextIO | None = None,
) -> DataFrame:
    """The rate job with its sink."""
    return _emit(message_rate_job(spark, data_dir, queue), output, max_rows, out)
