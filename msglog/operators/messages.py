"""Row-level operators of the consumer jobs. Each takes and returns a
DataFrame, batch or streaming, and only adds columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msglog.functions.text import decode_utf8, pair_line, utf16_length

RATE_LABEL = "message/sec"


def decode_body(df: DataFrame, value: str = "value", out: str = "body") -> DataFrame:
    """Add ``body``: the bytes decoded as UTF-8 with best-practice replacement."""
    return df.withColumn(out, decode_utf8(value))


def message_length(df: DataFrame, body: str = "body", out: str = "length") -> DataFrame:
    """Add ``length``: the body's length in UTF-16 code units (null body, null
    length). Duplicate messages are all kept."""
    return df.withColumn(out, utf16_length(body))


def tag_constant(df: DataFrame, label: str = RATE_LABEL) -> DataFrame:
    """Tag every message with the pair (label, 1), the input of a count."""
    return df.withColumns({"label": F.lit(label), "n": F.lit(1)})


def format_pair(df: DataFrame, key: str, value: str, out: str = "line") -> DataFrame:
    """Add the unescaped text line ``(key,value)``."""
    return df.withColumn(out, pair_line(key, value))


def stamp_arrival(df: DataFrame, ts: str | None = None, out: str = "arrival_ts") -> DataFrame:
    """Time messages: by the given column cast to TIMESTAMP, or, when there is
    none, by the processing clock (one value per micro-batch or query)."""
    clock: Column = F.current_timestamp() if ts is None else F.col(ts).cast("timestamp")
    return df.withColumn(out, clock)


def flat_map(
    df: DataFrame,
    fn: Callable[[Column], Column],
    keep: list[str] | None = None,
) -> DataFrame:
    """Apply a user function that maps a row to zero or more output rows.

    ``fn`` receives a struct column of the input row and returns an array of
    structs; each element becomes one row, next to the ``keep`` columns. The
    function is a column expression, so it stays inside the JVM."""
    keep = keep or []
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(*keep, F.inline(fn(row)))


def flat_map_python(df: DataFrame, fn: Callable[..., Iterable[tuple]], schema: str, args: list[str], keep: list[str] | None = None) -> DataFrame:
    """Apply a user's Python function that gives zero or more rows per message.

    ``fn`` gets the values of the ``args`` columns and gives tuples that fit
    ``schema``; each becomes one row, next to the ``keep`` columns. It runs as a
    table function in a lateral join, on batches and streams alike."""

    class Apply:
        def eval(self, *values: Any) -> Iterable[tuple]:
            yield from fn(*values)

    made = F.udtf(Apply, returnType=schema, useArrow=True)(*[F.col(a).outer() for a in args]).alias("made")
    return df.lateralJoin(made).select(*(keep or []), "made.*")


def split_lines(body: Column) -> Column:
    """Array of (i, piece) structs: the body split at line feeds only.

    An empty body gives no piece; one trailing line feed adds no empty last
    piece; empty pieces between line feeds are kept; carriage returns stay."""
    trimmed = F.when(body.endswith("\n"), body.substr(F.lit(1), F.length(body) - 1)).otherwise(body)
    pieces = F.split(trimmed, "\n", -1)
    return F.when(
        (body.isNull()) | (body == F.lit("")),
        F.array().cast(T.ArrayType(T.StructType([T.StructField("i", T.IntegerType()), T.StructField("piece", T.StringType())]))),
    ).otherwise(
        F.transform(pieces, lambda p, i: F.struct(i.cast("int").alias("i"), p.alias("piece")))
    )
