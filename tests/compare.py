"""Compare a Spark DataFrame with a DuckDB result as multisets of rows.

Timestamps on both sides become epoch microseconds (Spark's through
``unix_micros``, so the session zone cannot interfere), dates ISO strings,
binary bytes, arrays tuples; doubles compare with a relative tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("queue_deliveries", "publish_requests", "queue_bindings")

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return float(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6) if isinstance(x, float) else x) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df: DataFrame, con, sql: str) -> None:
    cols, expected = duck_rows(con, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = spark_rows(spark_df)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    has_float = any(isinstance(x, float) for r in expected + got for x in r)
    if not has_float:
        diff_a = Counter(got) - Counter(expected)
        diff_b = Counter(expected) - Counter(got)
        assert not diff_a and not diff_b, f"extra {list(diff_a)[:3]} missing {list(diff_b)[:3]}"
        return
    for a, b in zip(sorted(got, key=_key), sorted(expected, key=_key)):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the three tables of data_dir as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
