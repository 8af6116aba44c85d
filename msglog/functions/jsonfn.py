"""Strict JSON (RFC 8259) parsing to VARIANT, and exact JSON string quoting.

``try_parse_json`` rejects single quotes, comments, NaN, leading zeros and
other relaxations, but stops after the first complete value and ignores
whatever follows it. Two wrapped parses close that gap without leaving the
JVM: ``[s]`` must hold exactly one element (trailing text starting with a
comma adds elements; any other trailing text but ``]`` is a syntax error),
and ``{"k":s}`` must parse (trailing text starting with ``]`` is a syntax
error there). The second parse is only needed when the text holds a ``]``.

An object may repeat a member name; the last value counts. Spark decides this
by a session setting, which ``with_strict_json`` turns on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst inlines a projected column at every place it is used (for
    instance when it pushes a filter below the projection). A lambda variable
    of a higher-order function cannot be inlined, so this binds it exactly
    once; the lambda body runs interpreted, so prefer ``stage`` columns in
    plans and keep this for single column expressions."""
    return F.element_at(F.transform(F.array(value), body), 1)


def wrap_as_array(text: Column) -> Column:
    """``[text]`` parsed as JSON: the first step of a strict parse."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def strict_from_array(in_array: Column, text: Column) -> Column:
    """Finish a strict parse from ``wrap_as_array(text)``: the single element
    when the array holds exactly one and no text follows the value."""
    first = F.variant_get(in_array, "$[0]", "variant")
    one_value = first.isNotNull() & F.variant_get(in_array, "$[1]", "variant").isNull()
    no_bracket_tail = (F.instr(text, "]") == 0) | F.try_parse_json(
        F.concat(F.lit('{"k":'), text, F.lit("}"))
    ).isNotNull()
    return F.when(one_value & no_bracket_tail, first)


def parse_strict_json(text: str | Column) -> Column:
    """Parse text as exactly one strict JSON value; VARIANT, or SQL null when
    the text is not strict JSON (empty, malformed, trailing content)."""
    return let(_col(text), lambda t: let(wrap_as_array(t), lambda arr: strict_from_array(arr, t)))


def with_strict_json(df: DataFrame, text: str, out: str, guard: Column | None = None) -> DataFrame:
    """Add ``out``: ``text`` parsed as strict JSON (VARIANT or null), in two
    stacked projections so that each parse runs once per row in generated
    code. Rows where ``guard`` is false are not parsed."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = wrap_as_array(F.col(text))
    if guard is not None:
        wrapped = F.when(guard, wrapped)
    staged = df.select("*", wrapped.alias(f"{out}__array"))
    return staged.select("*", strict_from_array(F.col(f"{out}__array"), F.col(text)).alias(out)).drop(f"{out}__array")


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` is true, as a generator over a zero- or
    one-element array rather than a filter, so that the optimizer cannot
    push it below the projections that compute its inputs and repeat them."""
    packed = F.array(F.struct(*[F.col(c) for c in df.columns]))
    return df.select(F.inline(F.when(condition, packed)))


def json_kind(v: Column) -> Column:
    """Type of a VARIANT value: OBJECT, ARRAY, STRING, VOID (JSON null), a
    numeric type name, BOOLEAN; SQL null when v is SQL null."""
    return F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)


def field(v: Column, name: str) -> Column:
    """Member ``name`` of a JSON object as VARIANT; SQL null when v is not
    an object or has no such member, a VARIANT null for JSON null."""
    path = f"$.{name}" if name.isidentifier() else f"$['{name}']"
    return F.variant_get(v, path, "variant")


def is_string_or_null(fv: Column) -> Column:
    """True when a present member is a JSON string or JSON null."""
    return F.is_variant_null(fv) | (F.schema_of_variant(fv) == F.lit("STRING"))


def as_string(fv: Column) -> Column:
    """String value of a VARIANT holding a JSON string (null for JSON null)."""
    return F.variant_get(fv, "$", "string")


def is_json_number(fv: Column) -> Column:
    k = json_kind(fv)
    return k.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "FLOAT", "DOUBLE")


# Escapes of the control characters U+0000 to U+001F in canonical JSON: the
# five short forms, every other one as \u00XX with lower-case hex digits.
_SHORT_ESCAPES = {0x08: "\\b", 0x09: "\\t", 0x0A: "\\n", 0x0C: "\\f", 0x0D: "\\r"}


def _control_escape(code: int) -> str:
    return _SHORT_ESCAPES.get(code, "\\u%04x" % code)


def quote_json_string(s: str | Column) -> Column:
    """JSON string literal for a text, or ``null`` for SQL null.

    Only the quote, the backslash and control characters below U+0020 are
    escaped; every other character, non-ASCII included, is written raw, so
    two spellings of one text quote to the same bytes. The control-character
    replacements are evaluated only for the rare texts that hold one."""
    c = _col(s)
    base = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    with_controls = base
    for code in range(0x20):
        with_controls = F.replace(with_controls, F.lit(chr(code)), F.lit(_control_escape(code)))
    body = F.when(c.rlike("[\\x00-\\x1f]"), with_controls).otherwise(base)
    return F.when(c.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), body, F.lit('"')))
