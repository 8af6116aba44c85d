"""Plain-Python models of the text and envelope queries, row by row, used as
brute-force references for the Spark plans on small tables."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
GREGORIAN = 122_192_928_000_000_000
UUID1 = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
FIELDS = ("bucketName", "eventId", "eventName", "payload")


def micros(t: dt.datetime | None) -> int | None:
    if t is None:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def load(data_dir: str, table: str = "queue_deliveries") -> list[dict]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime):
                r[k] = micros(v)
    return rows


def decode(b: bytes) -> str:
    return b.decode("utf-8", errors="replace")


def valid(b: bytes) -> bool:
    try:
        b.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def u16(s: str) -> int:
    return len(s.encode("utf-16-le")) // 2


def _no_constants(x):
    raise ValueError(x)


def strict_json(text: str):
    """(ok, value) of strict JSON: no NaN/Infinity, nothing after the value."""
    try:
        return True, json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return False, None


def envelope_reason(b: bytes) -> tuple[str | None, dict | None]:
    if not valid(b):
        return "not_utf8", None
    ok, v = strict_json(b.decode("utf-8"))
    if not ok:
        return "not_json", None
    if not isinstance(v, dict):
        return "not_object", None
    if not all(f in v for f in FIELDS):
        return "missing_field", None
    if not all(v[f] is None or isinstance(v[f], str) for f in FIELDS):
        return "bad_type", None
    return None, v


def payload_user(payload) -> str | None:
    if not isinstance(payload, str):
        return None
    ok, p = strict_json(payload)
    if ok and isinstance(p, dict) and isinstance(p.get("user"), str):
        return p["user"]
    return None


def uuid_micros(event_id) -> int | None:
    if not isinstance(event_id, str) or len(event_id) != 36 or not UUID1.fullmatch(event_id):
        return None
    k = int(event_id[0:8], 16) + (int(event_id[9:13], 16) << 32) + ((int(event_id[14:18], 16) & 4095) << 48)
    return (k - GREGORIAN) // 10


def floor_to(us: int, seconds: int) -> int:
    size = seconds * 1_000_000
    return us - us % size


def canonical(v: dict) -> str:
    def q(s):
        if s is None:
            return "null"
        out = []
        for ch in s:
            c = ord(ch)
            if ch == '"':
                out.append('\\"')
            elif ch == "\\":
                out.append("\\\\")
            elif c < 0x20:
                out.append({8: "\\b", 9: "\\t", 10: "\\n", 12: "\\f", 13: "\\r"}.get(c, "\\u%04x" % c))
            else:
                out.append(ch)
        return '"' + "".join(out) + '"'

    return "{" + ",".join(f'"{f}":{q(v[f])}' for f in FIELDS) + "}"
