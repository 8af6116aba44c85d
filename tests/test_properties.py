"""Properties of the window and rate operators on generated rows: counts
add up to the input, window totals are occurrences times length, and the
results do not depend on how the rows are partitioned."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model as M
from compare import spark_rows
from msglog.functions.text import utf16_length
from msglog.operators import windows as W

BODIES = st.sampled_from(["", "a", "bb", "A", "a ", "\ta", "é", "é", "日本", "\U0001F600", "x,y)", "l1\nl2"])
ROWS = st.lists(st.tuples(st.integers(-50_000_000, 200_000_000), BODIES), min_size=1, max_size=60)


def _frame(spark, rows, parts):
    df = spark.createDataFrame(rows, "us long, body string").select(
        F.timestamp_micros("us").alias("arrival_ts"), "body", utf16_length("body").alias("length")
    )
    return df.repartition(parts)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, seconds=st.integers(1, 30), parts=st.integers(1, 5))
def test_window_sums_are_occurrences_times_length(spark, rows, seconds, parts):
    out = spark_rows(W.windowed_length_sum(_frame(spark, rows, parts), seconds))
    want = Counter()
    for us, body in rows:
        want[(M.floor_to(us, seconds), body)] += M.u16(body)
    got = {(w, b): t for w, _, b, t in out}
    assert got == dict(want)
    assert all(e - w == seconds * 1_000_000 for w, e, _, _ in out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 5))
def test_rates_add_up_and_ignore_partitioning(spark, rows, parts):
    one = sorted(spark_rows(W.message_rate(_frame(spark, rows, 1))))
    many = sorted(spark_rows(W.message_rate(_frame(spark, rows, parts))))
    assert one == many
    assert sum(r[3] for r in one) == len(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 5))
def test_sliding_windows_sum_three_tumbling(spark, rows, parts):
    df = _frame(spark, rows, parts)
    tumbling = {(w, b): t for w, _, b, t in spark_rows(W.windowed_length_sum(df, 10))}
    for start, end, body, occ, total in spark_rows(W.sliding_window_sums(df, 30, 10, ["body"])):
        assert end - start == 30_000_000
        assert total == sum(tumbling.get((start + j * 10_000_000, body), 0) for j in range(3))


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**12), 10**12) | st.floats(allow_nan=False, allow_infinity=False) | st.text(max_size=8),
    lambda inner: st.lists(inner, max_size=4) | st.dictionaries(st.text(max_size=5), inner, max_size=4),
    max_leaves=12,
)
TAILS = st.sampled_from(["", " ", "\n", "x", "]", "}", ",1", "]x", "}{", ",0]", "],[1", "} ", "//c"])


def _python_strict(text: str) -> bool:
    import json

    def no_constants(x):
        raise ValueError(x)

    try:
        json.loads(text, parse_constant=no_constants)
        return True
    except ValueError:
        return False


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=st.lists(st.tuples(JSON_VALUES, TAILS, st.booleans()), min_size=20, max_size=40))
def test_strict_json_agrees_with_python(spark, docs):
    import json

    from msglog.functions.jsonfn import parse_strict_json

    texts = []
    for value, tail, compact in docs:
        sep = (",", ":") if compact else (", ", ": ")
        texts.append(json.dumps(value, separators=sep, ensure_ascii=not compact) + tail)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r.s: r.ok for r in df.select("s", parse_strict_json("s").isNotNull().alias("ok")).collect()}
    for t in texts:
        assert got[t] == _python_strict(t), t


MEMBER = st.none() | st.text(alphabet=st.sampled_from(list('ab"\\/\x00\x01\x08\x09\x0a\x0c\x0d\x1f\x7fé日\U0001F600 ')), max_size=10)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(envs=st.lists(st.tuples(MEMBER, MEMBER, MEMBER, MEMBER, st.permutations(range(4)), st.booleans()), min_size=10, max_size=30))
def test_canonical_envelope_matches_model(spark, envs):
    import json

    from msglog.functions.envelope import ENVELOPE_FIELDS, canonical_envelope, with_envelope_fields

    rows = []
    for i, (a, b, c, d, order, ascii_only) in enumerate(envs):
        members = dict(zip(ENVELOPE_FIELDS, (a, b, c, d)))
        ordered = {ENVELOPE_FIELDS[j]: members[ENVELOPE_FIELDS[j]] for j in order}
        sep = (", ", ": ") if ascii_only else (",", ":")
        rows.append((i, json.dumps(ordered, ensure_ascii=ascii_only, separators=sep).encode("utf-8"), M.canonical(members)))
    df = spark.createDataFrame([(i, v) for i, v, _ in rows], "log_offset long, value binary")
    judged = with_envelope_fields(df)
    out = judged.select(
        "log_offset",
        "env_reason",
        canonical_envelope(F.col("bucket_name"), F.col("event_id"), F.col("event_name"), F.col("payload")).alias("c"),
    )
    got = {r.log_offset: (r.env_reason, r.c) for r in out.collect()}
    for i, _, want in rows:
        assert got[i] == (None, want)


BYTE = st.sampled_from([0x00, 0x0A, 0x41, 0x7F, 0x80, 0x8F, 0x9F, 0xA0, 0xBF, 0xC0, 0xC1, 0xC2, 0xDF, 0xE0, 0xE2, 0xED, 0xEF, 0xF0, 0xF4, 0xF5, 0xFF])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(blobs=st.lists(st.lists(BYTE, max_size=12).map(bytes), min_size=20, max_size=60))
def test_byte_decoding_matches_python(spark, blobs):
    from msglog.functions.text import decode_utf8, first_invalid_byte, is_valid_utf8

    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i long, v binary")
    out = df.select(
        "i",
        decode_utf8("v").alias("s"),
        is_valid_utf8("v").alias("ok"),
        utf16_length(decode_utf8("v")).alias("n"),
        first_invalid_byte("v").alias("bad"),
    ).collect()
    for r in out:
        b = blobs[r.i]
        assert r.s == b.decode("utf-8", errors="replace")
        assert r.n == len(r.s.encode("utf-16-le")) // 2
        try:
            b.decode("utf-8")
            assert r.ok and r.bad is None
        except UnicodeDecodeError as err:
            assert not r.ok and r.bad == err.start


TIMES = st.lists(
    st.tuples(st.sampled_from(["q", "r"]), st.integers(0, 40).map(lambda s: s * 1_000_000) | st.integers(0, 40_000_000)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=TIMES)
def test_sessions_match_brute_force(spark, rows):
    from msglog.operators.series import sessions

    df = spark.createDataFrame([(q, us, 3) for q, us in rows], "queue string, us long, n_bytes long").select(
        "queue", F.timestamp_micros("us").alias("ts"), "n_bytes"
    )
    got = sorted(spark_rows(sessions(df, ["queue"], "ts", "n_bytes", 5)))
    want = []
    for q in sorted({q for q, _ in rows}):
        times = sorted(us for k, us in rows if k == q)
        start = prev = times[0]
        count = 1
        for t in times[1:]:
            if t - prev > 5_000_000:
                want.append((q, start, prev + 5_000_000, count, 3 * count))
                start, count = t, 0
            count += 1
            prev = t
        want.append((q, start, prev + 5_000_000, count, 3 * count))
    assert got == sorted(want)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    weights=st.lists(st.integers(1, 60), min_size=1, max_size=25),
    parts=st.integers(1, 6),
    k=st.integers(1, 5),
)
def test_misra_gries_bounds_and_candidates(spark, weights, parts, k):
    from msglog.operators.sketches import heavy_hitters, top_k_candidates

    items = [f"v{i}".encode() for i, w in enumerate(weights) for _ in range(w)]
    n = len(items)
    df = spark.createDataFrame([(b,) for b in items], "item binary").repartition(parts)
    counts = Counter(items)
    support, error = 0.1, 0.04
    got = {bytes(r.item): r.est_count for r in heavy_hitters(df, "item", support, error).collect()}
    for item, c in counts.items():
        if c >= support * n:
            assert item in got
        if c < (support - error) * n:
            assert item not in got
    for item, est in got.items():
        assert counts[item] - error * n <= est <= counts[item]
    cands = top_k_candidates(df, "item", k, counters=8)
    if cands is not None:
        pool = {bytes(r.item) for r in cands.collect()}
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        kth = ranked[min(k, len(ranked)) - 1][1]
        assert {item for item, c in counts.items() if c >= kth} <= pool
