"""Edge cases of the operators on small rows built here, and round-trip and
brute-force checks of the jobs that no SQL states."""

from __future__ import annotations

import io
import json
import math
import os
import tempfile
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import model as M
from compare import spark_rows
from msglog.functions import jsonfn
from msglog.functions.text import decode_utf8, pair_line, utf16_length
from msglog.functions.timefn import check_window_seconds, date_bucket
from msglog.plans import approx, jobs, replay, traffic
from msglog.streaming import jobs as streams


def test_utf16_length_and_pair_line(spark):
    bodies = ["", "abc", "\xe9", "é", "日本語", "\U0001F600", "a,b)", "a\nb", None]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = df.select("body", utf16_length("body").alias("n"), pair_line(F.col("body"), utf16_length("body")).alias("l")).collect()
    for r in got:
        if r.body is None:
            assert r.n is None and r.l is None
        else:
            assert r.n == M.u16(r.body) and r.l == f"({r.body},{M.u16(r.body)})"
    assert dict((r.body, r.n) for r in got)["\U0001F600"] == 2


def test_decode_replaces_maximal_subparts(spark):
    cases = ["F09F9880", "61FF62", "E282", "F09F98", "C0AF", "EDA080", "", "EFBFBD", "F4908080"]
    df = spark.createDataFrame([(bytes.fromhex(h),) for h in cases], "v binary")
    for r in df.select("v", decode_utf8("v").alias("s")).collect():
        assert r.s == bytes(r.v).decode("utf-8", errors="replace")
    assert df.select(decode_utf8(F.lit(bytes.fromhex("EDA080")))).first()[0] == "�" * 3


@pytest.mark.parametrize("bad", [0, -1, 1.5, True, "10"])
def test_window_size_checked_before_reading(spark, bad):
    with pytest.raises(ValueError):
        jobs.window_length_job(spark, "/nonexistent/folder", seconds=bad)
    assert check_window_seconds(10.0) == 10


def test_strict_json(spark):
    cases = {
        '{"a":"x"}': True,
        ' {"a":1} ': True,
        '{"a":"x"} trailing': False,
        '{"a":1}{"b":2}': False,
        '{"a":1}]x': False,
        '{"a":1},{"b":2}': False,
        '{"a":1},0]x': False,
        "{'a':'x'}": False,
        '{"a":NaN}': False,
        '{"a":01}': False,
        "": False,
        "[1,2]": True,
        "null": True,
        '{"a":[1,]}': False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.ok for r in df.select("s", jsonfn.parse_strict_json("s").isNotNull().alias("ok")).collect()}
    assert got == cases


def _write_log_file(path, rows):
    """One message-log file of made-up rows (arrival second, body)."""
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(os.path.dirname(path), exist_ok=True)
    n = len(rows)
    utc = pa.timestamp("us", tz="UTC")
    table = pa.table(
        {
            "msg_id": pa.array(range(n), pa.int64()),
            "log_offset": pa.array(range(n), pa.int64()),
            "queue": pa.array(["spark_ingest"] * n),
            "exchange": pa.array(["x"] * n),
            "routing_key": pa.array([""] * n),
            "content_type": pa.array([None] * n, pa.string()),
            "redelivered": pa.array([False] * n),
            "published_ts": pa.array([None] * n, utc),
            "arrival_ts": pa.array([M.EPOCH + dt.timedelta(seconds=t) for t, _ in rows], utc),
            "value": pa.array([b.encode("utf-8") for _, b in rows], pa.binary()),
        }
    )
    pq.write_table(table, path)


def test_window_stream_restarts(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    data = os.path.join(base, "data")
    run_dir = os.path.join(base, "run")
    plan = [
        [(1, "a"), (9, "a"), (10, "bb")],
        [(3, "a"), (12, "bb"), (25, "c")],
        [(40, "d")],
    ]
    seen = []
    for i, rows in enumerate(plan):
        _write_log_file(os.path.join(data, f"part{i}", "queue_deliveries.parquet"), rows)
        out = streams.window_length_stream(spark, data, seconds=10, delay_seconds=0, run_dir=run_dir)
        seen.append(sorted((int(r.window_start.timestamp()), r.body, r.total_length) for r in out.collect()))
    assert seen[0] == [(0, "a", 2)]
    assert seen[1] == [(0, "a", 2), (10, "bb", 4)]
    assert seen[2] == [(0, "a", 2), (10, "bb", 4), (20, "c", 1)]


def test_file_order_and_batches_do_not_change_closed_sums(spark):
    data = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "data")
    for i, at in enumerate([5000, 3000, 100, 4000, 101]):
        path = os.path.join(data, f"part{i}", "queue_deliveries.parquet")
        _write_log_file(path, [(at, "a"), (at + 1, "a")])
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    for files in (1, 2, 1000):
        rates = streams.message_rate_stream(spark, data, files_per_trigger=files).collect()
        assert {int(r.window_start.timestamp()): r.message_count for r in rates} == {100: 1, 101: 2, 102: 1, 3000: 1, 3001: 1}
        sums = streams.window_length_stream(spark, data, files_per_trigger=files).collect()
        assert {int(r.window_start.timestamp()): r.total_length for r in sums} == {100: 4, 3000: 2}


def test_streams_equal_batch(spark, sf001):
    batch = Counter(spark_rows(jobs.length_job(spark, sf001)))
    assert Counter(spark_rows(streams.length_stream(spark, sf001))) == batch
    pub = Counter(map(lambda r: (r[0], r[1], r[2], r[3], r[4], json.dumps(json.loads(r[5]), sort_keys=True)), spark_rows(jobs.publish_job(spark, sf001))))
    pub_s = Counter(map(lambda r: (r[0], r[1], r[2], r[3], r[4], json.dumps(json.loads(r[5]), sort_keys=True)), spark_rows(streams.publish_stream(spark, sf001))))
    assert pub == pub_s
    closed = spark_rows(streams.window_length_stream(spark, sf001))
    full = set(spark_rows(jobs.window_length_job(spark, sf001)))
    assert closed and set(closed) <= full


def test_publish_job_bodies(spark, sf001):
    reqs = {r["request_id"]: r for r in M.load(sf001, "publish_requests")}
    binds = M.load(sf001, "queue_bindings")
    routes = {(b["exchange"], b["queue"]) for b in binds}
    expected = {(rid, q) for rid, r in reqs.items() for (ex, q) in routes if ex == r["exchange"]}
    got = spark_rows(jobs.publish_job(spark, sf001))
    assert {(r[0], r[1]) for r in got} == expected and len(got) == len(expected)
    for rid, queue, exchange, rk, ctype, body in got:
        r = reqs[rid]
        env = json.loads(body)
        assert env["eventName"] == r["event_name"] and env["payload"] == r["payload"]
        assert ctype == (r["content_type"] or "application/json")
        if r["requested_ts"] is None:
            assert env["bucketName"] is None and env["eventId"] is None
        else:
            assert M.uuid_micros(env["eventId"]) == r["requested_ts"]


def test_write_text_roundtrip(spark, sf001):
    lines = Counter()
    for row in jobs.window_length_job(spark, sf001).select("line").collect():
        for piece in row.line.split("\n"):
            lines[piece] += 1
    back = Counter(r.value for r in jobs.write_text_roundtrip(spark, sf001).collect())
    assert back == lines


def test_rate_ewma_matches_sequential(spark, sf001):
    pdf = traffic.rate_ewma(spark, sf001).toPandas()
    for _, g in pdf.groupby("queue"):
        g = g.sort_values("second_start")
        want = g["message_count"].astype(float).ewm(alpha=0.1, adjust=False).mean().to_numpy()
        assert np.allclose(g["ewma"].to_numpy(), want, rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("block_s", [3600, 300, 457])
def test_rate_spikes_brute_force(spark, sf001, block_s):
    filled = traffic.message_rate_filled(spark, sf001).toPandas()
    want = set()
    for q, g in filled.groupby("queue"):
        x = g.sort_values("second_start")["message_count"].to_numpy()
        secs = g.sort_values("second_start")["second_start"].to_numpy()
        for t in range(len(x)):
            base = x[max(0, t - 300):t]
            if len(base) >= 60 and x[t] >= 5 and x[t] > base.mean() + 3 * base.std():
                want.add((q, pd.Timestamp(secs[t])))
    got = {(r.queue, pd.Timestamp(r.second_start)) for r in traffic.rate_spikes(spark, sf001, block_s=block_s).toPandas().itertuples()}
    assert got == want


def test_sketch_bounds(spark, sf001):
    rows = M.load(sf001)
    n = len(rows)
    counts = Counter(r["value"] for r in rows)
    hh = {bytes(r.body): r.est_count for r in approx.approx_heavy_hitters(spark, sf001).collect()}
    for body, c in counts.items():
        if c >= 0.01 * n:
            assert body in hh
        if c < 0.009 * n:
            assert body not in hh
    for body, est in hh.items():
        assert abs(est - counts[body]) <= 0.001 * n
    per_min = {}
    for r in rows:
        per_min.setdefault(M.floor_to(r["arrival_ts"], 60), set()).add(r["value"])
    for r in spark_rows(approx.approx_distinct_bodies_per_minute(spark, sf001)):
        exact = len(per_min[r[0]])
        assert abs(r[2] - exact) <= 0.05 * exact
    lens = {}
    for r in rows:
        lens.setdefault(r["queue"], []).append(M.u16(M.decode(r["value"])))
    for q, nrows, *ps in spark_rows(approx.approx_length_quantiles(spark, sf001)):
        v = np.array(lens[q])
        for p, est in zip((0.5, 0.9, 0.99), ps):
            assert (v < est).sum() <= (p + 0.01) * nrows and (v <= est).sum() >= (p - 0.01) * nrows


def test_upsert_equals_one_pass(spark, sf001):
    merged = Counter(spark_rows(replay.minute_counts_upsert(spark, sf001)))
    one_pass = Counter(spark_rows(replay.minute_counts(jobs.tables.deliveries(spark, sf001))))
    assert merged == one_pass


def test_resume_covers_queue_once(spark, sf001):
    rows = [r for r in M.load(sf001) if r["queue"] == "spark_ingest"]
    offsets = sorted({r["log_offset"] for r in rows})
    c = offsets[len(offsets) // 2]
    got = Counter(r[0] for r in spark_rows(replay.resume_from_offset(spark, sf001)))
    want = Counter(r["log_offset"] for r in rows if r["log_offset"] > c)
    assert got == want
    assert replay.kth_smallest(jobs.tables.deliveries(spark, sf001), "log_offset", 0) == min(r["log_offset"] for r in M.load(sf001))


def test_burst_sessions_cover_rows(spark, sf001):
    total = sum(r[3] for r in spark_rows(traffic.burst_sessions(spark, sf001)))
    assert total == len(M.load(sf001))
    assert math.isfinite(total)


def test_wall_clock_flushes_idle_stream(spark):
    from msglog.streaming.wall_clock import wall_clock_window_sums

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up input: one small file and then no more data.
    _write_log_file(os.path.join(base, "data", "queue_deliveries.parquet"), [(1, "a"), (2, "a"), (3, "bb")])
    out = wall_clock_window_sums(spark, os.path.join(base, "data"), seconds=2, run_dir=os.path.join(base, "run"))
    per_body = Counter()
    for r in out.collect():
        per_body[r.body] += r.total_length
    assert per_body == Counter({"a": 2, "bb": 2})


def test_wall_clock_totals(spark, sf001):
    from msglog.streaming.wall_clock import wall_clock_window_sums

    want = Counter()
    for r in M.load(sf001):
        if r["queue"] == "spark_ingest":
            want[M.decode(r["value"])] += 1
    got = Counter()
    for r in wall_clock_window_sums(spark, sf001).collect():
        got[r.body] += r.occurrences
    assert got == want


def test_length_stream_writes_lines(spark, sf001):
    run_dir = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "run")
    rows = streams.length_stream(spark, sf001, run_dir=run_dir)
    want = Counter()
    for (line,) in rows.select("line").collect():
        for piece in line.split("\n"):
            want[piece] += 1
    back = Counter(r.value for r in spark.read.option("lineSep", "\n").text(os.path.join(run_dir, "lines")).collect())
    assert back == want
    assert Counter(spark_rows(rows)) == Counter(spark_rows(jobs.length_job(spark, sf001)))


def test_declared_schema_rejects_wrong_types(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from msglog.plans.jobs import read_queue

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up log whose offsets are text instead of integers.
    pq.write_table(
        pa.table({"msg_id": [1], "log_offset": ["one"], "queue": ["spark_ingest"], "value": [b"x"]}),
        f"{folder}/queue_deliveries.parquet",
    )
    with pytest.raises(Exception):
        read_queue(spark, folder).collect()
    other = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up log that lacks most columns.
    pq.write_table(pa.table({"msg_id": [1], "log_offset": [1]}), f"{other}/queue_deliveries.parquet")
    with pytest.raises(ValueError):
        read_queue(spark, other)


@pytest.mark.parametrize("block_s", [1, 7, 60])
def test_fill_gaps_small_blocks(spark, block_s):
    from msglog.operators.series import fill_gaps

    # Made-up per-second counts with gaps, two keys, and a single-second key.
    counts = spark.createDataFrame(
        [("a", 10, 2), ("a", 13, 1), ("a", 75, 4), ("b", -5, 1), ("b", 3, 2), ("c", 100, 7)],
        "queue string, sec long, message_count long",
    )
    got = sorted(tuple(r) for r in fill_gaps(counts, ["queue"], block_s=block_s).collect())
    have = {("a", 10): 2, ("a", 13): 1, ("a", 75): 4, ("b", -5): 1, ("b", 3): 2, ("c", 100): 7}
    want = []
    for q, lo, hi in (("a", 10, 75), ("b", -5, 3), ("c", 100, 100)):
        want += [(q, t, have.get((q, t), 0)) for t in range(lo, hi + 1)]
    assert got == sorted(want)


@pytest.mark.parametrize("block_s", [5, 50])
def test_ewma_small_blocks(spark, block_s):
    from msglog.operators.series import ewma

    rng = np.random.default_rng(3)
    rows = [("q", t, int(rng.integers(0, 9))) for t in range(1000, 1400)] + [("r", t, int(rng.integers(0, 3))) for t in range(7, 30)]
    series = spark.createDataFrame(rows, "queue string, sec long, message_count long")
    got = ewma(series, ["queue"], 0.1, block_s=block_s).toPandas()
    for q, g in got.groupby("queue"):
        g = g.sort_values("sec")
        want = g["message_count"].astype(float).ewm(alpha=0.1, adjust=False).mean().to_numpy()
        assert np.allclose(g["ewma"].to_numpy(), want, rtol=1e-9, atol=1e-12)


def test_kth_smallest_small_buckets(spark):
    rng = np.random.default_rng(5)
    vals = [int(v) for v in rng.integers(-500, 500, 300)]
    df = spark.createDataFrame([(v,) for v in vals], "log_offset long")
    distinct = sorted(set(vals))
    for k in (0, 1, len(distinct) // 2, len(distinct) - 1):
        assert replay.kth_smallest(df, "log_offset", k, bucket=8) == distinct[k]
    assert replay.kth_smallest(df, "log_offset", len(distinct), bucket=8) is None


def test_streaming_console_cap(spark, sf001):
    text = streams.console_rate_stream(spark, sf001, max_rows=3, out=io.StringIO())
    lines = text.splitlines()
    printed = [line for line in lines if line.startswith("(message/sec,")]
    notices = [line for line in lines if line.startswith("... ")]
    assert notices and len(printed) == 3 * len(notices)
    total = jobs.message_rate_job(spark, sf001).count()
    emitted = streams.message_rate_stream(spark, sf001).count()
    assert emitted <= total
