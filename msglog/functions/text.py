"""Column expressions for message bodies: decoding, lengths and pair lines.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on batch and streaming DataFrames alike.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: str | Column) -> Column:
    """Decode raw bytes as UTF-8, replacing each maximal invalid subsequence
    with one U+FFFD (the Unicode best practice). Valid input, including an
    existing U+FFFD, passes through byte for byte; null stays null."""
    return F.make_valid_utf8(_col(value).cast("string"))


def is_valid_utf8(value: str | Column) -> Column:
    """True when the bytes are well-formed UTF-8 (RFC 3629); empty is valid."""
    return F.is_valid_utf8(_col(value).cast("string"))


def byte_length(value: str | Column) -> Column:
    """Number of bytes of a binary or string column, as INT."""
    return F.octet_length(_col(value)).cast("int")


def utf16_length(body: str | Column) -> Column:
    """Length in UTF-16 code units, as Java's String.length() counts it:
    a character above U+FFFF counts 2, everything else 1.

    Each supplementary character takes four UTF-8 bytes, so when the byte
    count exceeds the code-point count by less than three there is none and
    the code-point count is the answer; only the rest are re-encoded."""
    b = _col(body)
    cps = F.length(b)
    extra = F.octet_length(b) - cps
    u16 = (F.octet_length(F.encode(b, "UTF-16BE")) / 2).cast("int")
    return F.when(extra < 3, cps).otherwise(u16).cast("int")


def code_points(body: str | Column) -> Column:
    """Number of Unicode code points of a (valid) string."""
    return F.length(_col(body)).cast("int")


def pair_line(key: str | Column, value: str | Column) -> Column:
    """Render a result pair as the text line ``(key,value)``: no quoting and
    no escaping, so commas, parentheses and newlines of the key stay raw."""
    return F.concat(F.lit("("), _col(key).cast("string"), F.lit(","), _col(value).cast("string"), F.lit(")"))


def length_bucket(length: str | Column) -> Column:
    """Power-of-two bucket of a length: 0 for 0, else 1 + floor(log2(len)),
    so bucket b > 0 holds lengths in [2^(b-1), 2^b). Computed from the bit
    width of the integer, which is exact where a floating log2 is not."""
    n = _col(length).cast("long")
    # bit width = 64 - number of leading zeros; Spark has no clz, so count
    # the bits of the binary string instead.
    return F.when(n == 0, F.lit(0)).otherwise(F.length(F.bin(n))).cast("int")


@F.pandas_udf(T.IntegerType())
def first_invalid_byte(values: pd.Series) -> pd.Series:
    """Zero-based byte offset where the first invalid UTF-8 subsequence
    starts, or null for valid bytes. Meant to run only on the few rows that
    ``is_valid_utf8`` already rejected."""

    def one(v):
        if v is None:
            return None
        try:
            bytes(v).decode("utf-8")
        except UnicodeDecodeError as err:
            return err.start
        return None

    return values.map(one).astype("Int32")
