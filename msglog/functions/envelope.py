"""The four-field JSON event envelope: building it, parsing it, judging it.

An envelope is a JSON object with the string-or-null members bucketName,
eventId, eventName and payload. The payload is itself JSON text stored as a
string, so it is encoded twice on the wire.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msglog.functions import jsonfn
from msglog.functions.text import decode_utf8, is_valid_utf8
from msglog.functions.timefn import date_bucket
from msglog.functions.uuid1 import time_uuid

# Member names of the envelope, in the order the publisher writes them.
ENVELOPE_FIELDS = ("bucketName", "eventId", "eventName", "payload")
# Column names the parsed members get, in the same order.
MEMBER_COLUMNS = ("bucket_name", "event_id", "event_name", "payload")

# Quarantine reasons, in the order they are tested.
NOT_UTF8, NOT_JSON, NOT_OBJECT, MISSING_FIELD, BAD_TYPE = (
    "not_utf8",
    "not_json",
    "not_object",
    "missing_field",
    "bad_type",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def envelope_json(bucket: Column, event_id: Column, name: Column, payload: Column) -> Column:
    """Serialize the four envelope members as one compact JSON object.

    Nulls are written as JSON null, never omitted; non-ASCII is kept raw."""
    return F.to_json(
        F.struct(
            bucket.alias("bucketName"),
            event_id.alias("eventId"),
            name.alias("eventName"),
            payload.alias("payload"),
        ),
        {"ignoreNullFields": "false"},
    )


def event_envelope(ts: str | Column, unique_id: str | Column, name: str | Column, payload: str | Column) -> Column:
    """Envelope body for an event: UTC day bucket and version-1 time UUID of
    ts, the event name unchanged and the payload text as a JSON string."""
    return envelope_json(
        date_bucket(ts),
        time_uuid(ts, unique_id),
        _col(name).cast("string"),
        _col(payload).cast("string"),
    )


def _may_be_object(text: Column) -> Column:
    """False when the text certainly is no JSON object: its first character
    is neither an opening brace nor JSON white space."""
    return F.substring(text, 1, 1).isin("{", " ", "\t", "\n", "\r")


def with_envelope_fields(df: DataFrame, value: str = "value", with_reason: bool = True) -> DataFrame:
    """Add ``env_reason`` (null for an envelope, else the first failing check)
    and the parsed members ``bucket_name``, ``event_id``, ``event_name`` and
    ``payload`` (escapes resolved, null for JSON null) to every row.

    Each step is its own projection: Catalyst keeps projections apart when
    merging them would repeat an expensive expression, so the body is
    decoded, validated and parsed once per row, all in generated code.

    With ``with_reason`` false, bodies that cannot start a JSON object are not
    parsed and are reported as ``not_json`` even when they are other JSON; use
    it when only good envelopes are wanted."""
    cols = df.columns
    s = df.select("*", is_valid_utf8(value).alias("_e_ok"), decode_utf8(value).alias("_e_text"))
    guard = F.col("_e_ok") if with_reason else F.col("_e_ok") & _may_be_object(F.col("_e_text"))
    s = jsonfn.with_strict_json(s, "_e_text", "_e_v", guard)
    s = s.select("*", *[jsonfn.field(F.col("_e_v"), name).alias(f"_e_f{i}") for i, name in enumerate(ENVELOPE_FIELDS)])
    members = [F.col(f"_e_f{i}") for i in range(len(ENVELOPE_FIELDS))]
    present = F.lit(True)
    typed = F.lit(True)
    for m in members:
        present = present & m.isNotNull()
        typed = typed & jsonfn.is_string_or_null(m)
    s = s.select("*", present.alias("_e_present"), typed.alias("_e_typed"))
    reason = (
        F.when(~F.col("_e_ok"), F.lit(NOT_UTF8))
        .when(F.col("_e_v").isNull(), F.lit(NOT_JSON))
        .when(F.col("_e_present") & F.col("_e_typed"), F.lit(None).cast("string"))
        .when(jsonfn.json_kind(F.col("_e_v")) != F.lit("OBJECT"), F.lit(NOT_OBJECT))
        .when(~F.col("_e_present"), F.lit(MISSING_FIELD))
        .otherwise(F.lit(BAD_TYPE))
    )
    s = s.select("*", reason.alias("env_reason"))
    good = F.col("env_reason").isNull()
    return s.select(
        *cols,
        "env_reason",
        *[F.when(good, jsonfn.as_string(m)).alias(c) for m, c in zip(members, MEMBER_COLUMNS)],
    )


def envelopes(df: DataFrame, value: str = "value", keep_value: bool = False) -> DataFrame:
    """Only the deliveries that are envelopes, with their parsed members; the
    raw body is dropped unless ``keep_value``."""
    judged = with_envelope_fields(df, value, with_reason=False)
    if not keep_value:
        judged = judged.drop(value)
    return jsonfn.keep_rows(judged, F.col("env_reason").isNull()).drop("env_reason")


def with_payload_object(df: DataFrame, payload: str = "payload", out: str = "_payload_obj") -> DataFrame:
    """Add ``out``: the payload text parsed as strict JSON (a member lookup on
    anything but an object gives null, so callers need no object test)."""
    guard = F.col(payload).isNotNull() & _may_be_object(F.col(payload))
    return jsonfn.with_strict_json(df, payload, out, guard)


def with_payload_user(df: DataFrame, payload: str = "payload", out: str = "payload_user") -> DataFrame:
    """Add ``out``: the string ``user`` member of an object payload, exactly."""
    s = with_payload_object(df, payload, "_pu_obj")
    s = s.select("*", jsonfn.field(F.col("_pu_obj"), "user").alias("_pu_user"))
    user = F.when(jsonfn.json_kind(F.col("_pu_user")) == F.lit("STRING"), jsonfn.as_string(F.col("_pu_user")))
    return s.select(*df.columns, user.alias(out))




def canonical_envelope(bucket: Column, event_id: Column, name: Column, payload: Column) -> Column:
    """The one canonical byte form of an envelope: members in fixed order, no
    white space outside strings, and minimal escaping (see
    ``jsonfn.quote_json_string``), so equal events give equal bytes."""
    parts = [F.lit("{")]
    for i, (key, c) in enumerate(zip(ENVELOPE_FIELDS, (bucket, event_id, name, payload))):
        parts.append(F.lit(("," if i else "") + f'"{key}":'))
        parts.append(jsonfn.quote_json_string(c))
    parts.append(F.lit("}"))
    return F.concat(*parts)
