"""Event analytics over the JSON envelopes found in the message log.

A delivery is an envelope when its bytes are valid UTF-8 and parse under
strict JSON to an object holding bucketName, eventId, eventName and payload,
each a string or null. Event ids compare lower-cased; the send time of an
event is the time stored in its version-1 UUID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msglog.functions import envelope as E
from msglog.functions import jsonfn
from msglog.functions.text import decode_utf8
from msglog.functions.timefn import date_bucket, diff_millis, floor_time
from msglog.functions.uuid1 import is_time_uuid, time_uuid, uuid_clock_seq, uuid_node, uuid_time
from msglog.operators.stats import join_groups, nearest_rank_stats
from msglog.sources import tables
from msglog.workdir import new_run_dir


UUID_PATTERN = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"
# An escape above U+007F that no backslash of its own escapes.
NON_ASCII_ESCAPE = r"(?<!\\)(?:\\\\)*\\u(?!00[0-7])[0-9a-fA-F]{4}"


def parsed_envelopes(
    spark: SparkSession, data_dir: str, columns: list[str] | None = None, keep_value: bool = False
) -> DataFrame:
    """Envelope rows of the log (duplicates kept) with their parsed members.

    ``columns`` picks the log columns to carry along, so the scan reads only
    those and ``value`` (kept in the output only with ``keep_value``)."""
    cols = columns or ["log_offset", "queue"]
    d = tables.deliveries(spark, data_dir).select(*dict.fromkeys(cols + ["value"]))
    return E.envelopes(d, keep_value=keep_value)


def envelope_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four envelope members and the user inside the doubly encoded payload."""
    env = E.with_payload_user(parsed_envelopes(spark, data_dir))
    return env.select("log_offset", "queue", "bucket_name", "event_id", "event_name", "payload", "payload_user")


def event_id_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send time, clock sequence and node read back from each envelope's UUID."""
    env = parsed_envelopes(spark, data_dir)
    return env.select(
        "log_offset",
        "event_id",
        uuid_time("event_id").alias("event_ts"),
        uuid_clock_seq("event_id").alias("clock_seq"),
        uuid_node("event_id").alias("node"),
    )


def event_name_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope deliveries, distinct event ids and queues per day bucket and
    event name as written (nulls form their own group)."""
    env = parsed_envelopes(spark, data_dir)
    return env.groupBy("bucket_name", "event_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.count_distinct("queue").alias("queues"),
    )


def _timed_events(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Envelopes whose eventId is a well-formed version-1 UUID, with the
    lower-cased id as ``event_key`` and the UUID time as ``event_ts``."""
    env = parsed_envelopes(spark, data_dir, columns).where(is_time_uuid("event_id"))
    return env.withColumn("event_key", F.lower("event_id")).withColumn("event_ts", uuid_time("event_id"))


def exactly_once_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events per minute of send time and event name. Redeliveries,
    stored duplicates and fanout copies collapse on the event id; the name
    comes from the event's delivery with the smallest log offset."""
    ev = _timed_events(spark, data_dir, ["log_offset"])
    # Repeats of one name are merged by a hash aggregate before names compete.
    ev = ev.groupBy("event_key", "event_name", "event_ts").agg(F.min("log_offset").alias("log_offset"))
    first = ev.groupBy("event_key").agg(
        F.min(F.struct("log_offset", "event_name", "event_ts")).alias("first")
    )
    return (
        first.groupBy(floor_time("first.event_ts", 60).alias("minute_start"), F.col("first.event_name").alias("event_name"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids held by two or more log positions, with how the repeats
    split into queues (fanout), messages and redeliveries."""
    env = parsed_envelopes(spark, data_dir, ["log_offset", "queue", "msg_id", "redelivered"])
    env = env.where(F.col("event_id").isNotNull()).withColumn("event_id", F.lower("event_id"))
    # Stored copies share their log offset: collapse them first, so the
    # offset counts become plain counts and only two distinct counts remain.
    per_offset = env.select("event_id", "log_offset", "queue", "msg_id", "redelivered").distinct()
    return (
        per_offset.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("queue").alias("queues"),
            F.count_distinct("msg_id").alias("messages"),
            F.count(F.when(F.col("redelivered"), F.lit(1))).alias("redelivered"),
        )
        .where(F.col("deliveries") >= 2)
    )


def _user_envelopes(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    env = E.with_payload_user(parsed_envelopes(spark, data_dir, columns))
    return jsonfn.keep_rows(env, F.col("payload_user").isNotNull())


def payload_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payload user: distinct events, envelope deliveries, and the first
    and last send time of its events."""
    env = _user_envelopes(spark, data_dir, ["log_offset"])
    ts = uuid_time("event_id")
    return env.groupBy("payload_user").agg(
        F.count_distinct(F.lower("event_id")).alias("events"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min(ts).alias("first_event_ts"),
        F.max(ts).alias("last_event_ts"),
    )


def hourly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payload users and envelopes with a user, per UTC hour of arrival."""
    env = _user_envelopes(spark, data_dir, ["arrival_ts"])
    return env.groupBy(floor_time("arrival_ts", 3600).alias("hour_start")).agg(
        F.count_distinct("payload_user").alias("users"),
        F.count(F.lit(1)).alias("envelopes"),
    )


def approx_hourly_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct payload users per UTC hour of arrival, in bounded
    memory (HyperLogLog++), with the exact envelope count."""
    env = _user_envelopes(spark, data_dir, ["arrival_ts"])
    return env.groupBy(floor_time("arrival_ts", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.approx_count_distinct("payload_user", rsd).cast("double").alias("users"),
    )


def envelope_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every envelope rewritten in one canonical byte form, and whether the
    delivered text already was in that form."""
    env = parsed_envelopes(spark, data_dir, keep_value=True)
    canon = E.canonical_envelope(F.col("bucket_name"), F.col("event_id"), F.col("event_name"), F.col("payload"))
    return env.select("log_offset", canon.alias("canonical"), decode_utf8("value").alias("_text")).select(
        "log_offset", "canonical", (F.col("canonical") == F.col("_text")).alias("same_bytes")
    )


def bucket_uuid_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes whose day bucket is not the UTC day of their UUID time."""
    ev = _timed_events(spark, data_dir, ["log_offset"])
    ev = ev.withColumn("uuid_bucket", date_bucket("event_ts"))
    return ev.where(~F.col("bucket_name").eqNullSafe(F.col("uuid_bucket"))).select(
        "log_offset", "bucket_name", "uuid_bucket", "event_ts"
    )


def envelope_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliveries that are not envelopes, each with the first failed check.

    The failures are written with their raw bytes to a quarantine table,
    which is read back; only envelopes go on to the event jobs."""
    d = tables.deliveries(spark, data_dir).select("log_offset", "queue", "value")
    judged = jsonfn.keep_rows(E.with_envelope_fields(d), F.col("env_reason").isNotNull())
    out_dir = out_dir or new_run_dir(spark, "envelope-quarantine")
    judged.select("log_offset", "queue", F.col("env_reason").alias("reason"), "value").write.mode(
        "errorifexists"
    ).parquet(out_dir)
    return spark.read.parquet(out_dir).select("log_offset", "queue", "reason")


def event_latency_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send-to-arrival delay per event name and UTC hour of send time, over
    first deliveries, each log position once: n, mean, max and nearest-rank
    95th percentile in milliseconds."""
    ev = _timed_events(spark, data_dir, ["log_offset", "arrival_ts", "redelivered"])
    ev = ev.where(~F.col("redelivered")).dropDuplicates(["log_offset"])
    ev = ev.select(
        "event_name",
        floor_time("event_ts", 3600).alias("hour_start"),
        diff_millis("arrival_ts", "event_ts").alias("delay_ms"),
    )
    return nearest_rank_stats(
        ev, ["event_name", "hour_start"], "delay_ms", {"p95_ms": 0.95}, mean="mean_ms", max_="max_ms"
    ).select("event_name", "hour_start", "n", "mean_ms", "max_ms", "p95_ms")


def envelope_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher node and hour, the shares of envelopes whose outer object
    has further or repeated members, holds the four in another order, or spells
    non-ASCII characters as escapes: a step in one of them shows a node whose
    format changed. Event ids that are no UUID count under a null node."""
    outbox = tables.read_table(spark, data_dir, tables.PUBLISHER_OUTBOX).select("written_ts", "value")
    env = E.envelopes(outbox, keep_value=True).select("written_ts", "event_id", decode_utf8("value").alias("text"))
    env = env.withColumn("names", F.json_object_keys("text"))
    places = [F.array_position("names", name) for name in E.ENVELOPE_FIELDS]
    in_order = (places[0] < places[1]) & (places[1] < places[2]) & (places[2] < places[3])
    share = lambda condition: F.avg(condition.cast("double"))
    node = F.when(F.col("event_id").rlike(UUID_PATTERN), F.lower(F.right("event_id", F.lit(12))))
    return env.groupBy(node.alias("node"), floor_time("written_ts", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("envelopes"),
        share(F.size("names") > len(E.ENVELOPE_FIELDS)).alias("extra_share"),
        share(~in_order).alias("order_share"),
        share(F.col("text").rlike(NON_ASCII_ESCAPE)).alias("escaped_share"),
    )


def next_in_group(df: DataFrame, key: str, order: list[str], block: str, value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same ``key`` by ``order``,
    null at the key's last row. ``block`` must not fall as rows go on; a key is
    sorted block by block, and each block's last row takes the first of the next."""
    inside = df.withColumn("_next", F.lead(F.struct(value)).over(Window.partitionBy(key, block).orderBy(*order)))
    firsts = df.groupBy(key, block).agg(F.min(F.struct(*order, value)).alias("_first"))
    following = firsts.select(key, block, F.lead("_first").over(Window.partitionBy(key).orderBy(block)).alias("_following"))
    joined = inside.join(following, [key, block])
    found = F.when(F.col("_next").isNotNull(), F.col(f"_next.{value}")).otherwise(F.col(f"_following.{value}"))
    return joined.withColumn(out, found).drop("_next", "_following")


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which event name follows which for the same payload user: how often, for
    how many users, and the median gap in microseconds. Each event counts once,
    as in its envelope with the smallest log offset."""
    env = _user_envelopes(spark, data_dir, ["log_offset"])
    env = env.where(is_time_uuid("event_id")).withColumn("event_key", F.lower("event_id"))
    first = env.groupBy("event_key").agg(F.min(F.struct("log_offset", "payload_user", "event_name")).alias("f"))
    events = first.select("event_key", F.col("f.payload_user").alias("user"), F.col("f.event_name").alias("from_name"), uuid_time("event_key").alias("ts"))
    events = events.withColumns({"step": F.struct("ts", F.col("from_name").alias("name")), "minute": floor_time("ts", 60)})
    steps = next_in_group(events, "user", ["ts", "event_key"], "minute", "step", "next").where("next is not null")
    gap = F.unix_micros("next.ts") - F.unix_micros("ts")
    steps = steps.select("user", "from_name", F.col("next.name").alias("to_name"), gap.alias("gap")).checkpoint()
    names = ["from_name", "to_name"]
    gaps = nearest_rank_stats(steps, names, "gap", {"median_gap_us": 0.5})
    users = steps.groupBy(*names).agg(F.count_distinct("user").alias("users"))
    return join_groups(gaps, users, names).select(
        *names, F.col("n").alias("transitions"), "users", F.col("median_gap_us").cast("long").alias("median_gap_us")
    )


def payload_amount_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly amount totals per currency as written, each event counted once
    from its delivery with the smallest log offset."""
    env = parsed_envelopes(spark, data_dir, ["log_offset", "arrival_ts"]).where(F.col("event_id").isNotNull())
    env = E.with_payload_object(env, "payload", "_p")
    env = env.select(
        "*",
        jsonfn.field(F.col("_p"), "amount").alias("_amount"),
        jsonfn.field(F.col("_p"), "currency").alias("_currency"),
    )
    ok = jsonfn.is_json_number(F.col("_amount")) & (jsonfn.json_kind(F.col("_currency")) == F.lit("STRING"))
    env = env.select(
        F.lower("event_id").alias("event_key"),
        "log_offset",
        "arrival_ts",
        F.variant_get(F.col("_amount"), "$", "double").alias("amount"),
        jsonfn.as_string(F.col("_currency")).alias("currency"),
        ok.alias("_ok"),
    )
    env = jsonfn.keep_rows(env, F.col("_ok")).drop("_ok")
    first = env.groupBy("event_key").agg(F.min(F.struct("log_offset", "arrival_ts", "amount", "currency")).alias("f"))
    return first.groupBy(floor_time("f.arrival_ts", 3600).alias("hour_start"), F.col("f.currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("f.amount").alias("total_amount")
    )


def envelope_table(df: DataFrame, ts: str, unique_id: str, name: str, payload: str) -> DataFrame:
    """Wrap any table of events as envelope messages: adds ``bucket_name``,
    ``uuid`` and ``body``, the JSON envelope holding those two values, the
    name and the payload text."""
    out = df.withColumns({"bucket_name": date_bucket(ts), "uuid": time_uuid(ts, unique_id)})
    return out.withColumn(
        "body",
        E.envelope_json(F.col("bucket_name"), F.col("uuid"), F.col(name).cast("string"), F.col(payload).cast("string")),
    )
