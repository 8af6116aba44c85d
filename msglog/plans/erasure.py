"""Erasing people from the message log."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msglog.functions.envelope import with_envelope_fields, with_payload_user
from msglog.functions.text import decode_utf8
from msglog.plans.upkeep import read_compacted
from msglog.sources import tables
from msglog.workdir import new_run_dir

USERS = ("u_00000", "u_00007", "zoë_k")
ESCAPE = r"\\u[0-9a-fA-F]{4}"


def unescaped(text: Column) -> Column:
    """text with every \\uXXXX, behind however many backslashes, as the character it stands for.

    As a JSON string, text has each of its backslashes twice. Runs of them before
    a character number shrink to one, and reading the string back resolves it."""
    quoted = F.regexp_replace(F.to_json(F.array(text)), r"(?<!\\)(?:\\\\)+u([0-9a-fA-F]{4})", r"\\u$1")
    return F.when(text.rlike(ESCAPE), F.get(F.from_json(quoted, "array<string>"), F.lit(0))).otherwise(text)


def with_named(log: DataFrame, users: Sequence[str]) -> DataFrame:
    """log with `named`: whether the row names one of the users, as the payload's
    user or anywhere in its text as a whole word, escaped or not."""
    word = "(?<![A-Za-z0-9_])(?:" + "|".join(map(re.escape, users)) + ")(?![A-Za-z0-9_])"
    parsed = with_payload_user(with_envelope_fields(log, with_reason=False))
    named = F.coalesce(F.col("payload_user").isin(*users), F.lit(False)) | unescaped(decode_utf8("value")).rlike(word)
    return parsed.select(*log.columns, named.alias("named"))


def erase(log: DataFrame, users: Sequence[str], path: str) -> DataFrame:
    """Write the log without the rows that name one of the users to the new folder
    path, partitioned by queue, and return (queue, erased), the rows left out.

    The old log is only read: a run that breaks off leaves it whole. Its files
    still hold the messages, so the caller removes them once this has returned."""
    if not users or "" in users:
        raise ValueError("give the names of the users to erase")
    with_named(log, users).where(~F.col("named")).drop("named").write.partitionBy("queue").parquet(path)
    left = read_compacted(log.sparkSession, path).groupBy("queue").agg(F.count(F.lit(1)).alias("left"))
    rows = log.groupBy("queue").agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(left, "queue", "left").select("queue", (F.col("rows") - F.coalesce("left", F.lit(0))).alias("erased"))


def erase_users(spark: SparkSession, data_dir: str, users: Sequence[str] = USERS, path: str | None = None) -> DataFrame:
    """The message log without any message that names the users, as read back.
    How many rows each queue lost is stored beside it."""
    path = path or new_run_dir(spark, "log-after-erasure")
    erase(tables.deliveries(spark, data_dir), users, path).write.parquet(f"{path}-report")
    return read_compacted(spark, path).select(
        "log_offset", "msg_id", "queue", "exchange", "routing_key", "content_type", "redelivered", "published_ts", "arrival_ts", "value"
    )
