"""Message templates, erasure, consumer sizing, clocks, hourly users and forecasts
against plain Python."""

from __future__ import annotations

import re
import tempfile
from collections import Counter, defaultdict
from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

import model
from compare import spark_rows
from msglog.plans import erasure, events, jobs, sizing, templates, traffic
from msglog.sources import tables

SOURCES = pytest.mark.parametrize("which", ["sf0001", "odd"])


@SOURCES
def test_templates_equal_grouping_in_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = jobs.decode_body(spark, data_dir)
    kinds = defaultdict(dict)
    for at, queue, us, body in spark_rows(tables.deliveries(spark, data_dir).join(rows.select("log_offset", "body").distinct(), "log_offset").select("log_offset", "queue", "arrival_ts", "body")):
        kind = re.sub(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", "#", body)
        kinds[re.sub(r"[A-Za-z0-9]+", lambda m: "#" if re.search("[0-9]", m[0]) else m[0], kind)][at] = (queue, us, body)
    want = {
        (kind, len(d), len({x[2] for x in d.values()}), len({x[0] for x in d.values()}), min(x[1] for x in d.values()), max(x[1] for x in d.values()), d[min(d)][2])
        for kind, d in kinds.items()
    }
    got = spark_rows(templates.message_templates(spark, data_dir))
    assert len(got) == len(want) and set(got) == want


def test_templates_of_a_longer_log_take_more_tasks(spark, monkeypatch):
    # A made-up log: ten kinds of message with five bodies each, all of them in three queues.
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    at = datetime(2026, 1, 1)
    rows = [(i, i, f"q{i % 3}", "x", "", None, False, None, at, f"{'abcdefghij'[i % 10]} job {i % 50}".encode()) for i in range(1500)]
    spark.createDataFrame(rows, tables.DELIVERY_SCHEMA).write.parquet(f"{root}/queue_deliveries.parquet")
    monkeypatch.setattr(templates, "ROWS_PER_TASK", 100)
    found = templates.message_templates(spark, root)
    assert found.rdd.getNumPartitions() == 16
    want = {(f"{c} job #", 150, 5, 3, f"{c} job {i}") for i, c in enumerate("abcdefghij")}
    assert {(r.template, r.deliveries, r.bodies, r.queues, r.example) for r in found.collect()} == want


def slowest_rate(arrivals: list[int], wait: int) -> tuple[int, int]:
    """(rate, longest wait) by trying one rate after another."""
    rate = 0
    while True:
        rate += 1
        free, longest = Fraction(0), Fraction(0)
        for at in arrivals:
            begun = max(Fraction(at), free)
            free, longest = begun + Fraction(1_000_000, rate), max(longest, begun - at)
        if longest <= wait:
            return rate, int(longest)


@SOURCES
@pytest.mark.parametrize("wait", [1, 0.02])
def test_sizing_equals_a_walk_through_all_rates(spark, request, which, wait):
    data_dir, by_queue = request.getfixturevalue(which), defaultdict(dict)
    for at, queue, us in spark_rows(tables.deliveries(spark, data_dir).select("log_offset", "queue", "arrival_ts")):
        by_queue[queue][at] = us
    want = {(q, len(d), *slowest_rate(sorted(d.values()), int(wait * 1_000_000))) for q, d in by_queue.items()}
    assert set(spark_rows(sizing.consumer_sizing(spark, data_dir, wait))) == want


def test_escapes_are_resolved_however_often_they_were_encoded(spark):
    # Made-up texts; b is a backslash.
    b = chr(92)
    texts = {f"zo{b}u00eb_k": "zo" + chr(0xEB) + "_k", f"a{b}{b}{b}u00EB{b}n": "a" + chr(0xEB) + b + "n", f"{b}ud83d{b}ude00 {b}u12": chr(0x1F600) + f" {b}u12"}
    texts |= {f"{b}{chr(1)}u0041": f"{b}{chr(1)}u0041", f"{b}{chr(1)} {b}u0041": f"{b}{chr(1)} A", "plain": "plain"}
    rows = spark.createDataFrame(list(texts.items()), "text string, want string")
    assert {r.got == r.want for r in rows.select("want", erasure.unescaped(F.col("text")).alias("got")).collect()} == {True}


@SOURCES
def test_no_row_names_an_erased_user(spark, request, which):
    data_dir, path = request.getfixturevalue(which), f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/log"
    users = set(erasure.USERS)
    by_payload = {r.log_offset for r in events.envelope_parse(spark, data_dir).collect() if r.payload_user in users}
    unit = lambda m: int(m[1], 16).to_bytes(2, "big").decode("utf-16-be", "replace")
    name = re.compile("(?<![A-Za-z0-9_])(" + "|".join(users) + ")(?![A-Za-z0-9_])")
    text = {r.log_offset: r.body for r in jobs.decode_body(spark, data_dir).select("log_offset", "body").collect()}
    gone = by_payload | {at for at, body in text.items() if name.search(re.sub(r"\\+u([0-9a-fA-F]{4})", unit, body))}
    log = tables.deliveries(spark, data_dir)
    got = erasure.erase_users(spark, data_dir, path=path)
    want = [r for r in spark_rows(log.select(got.columns)) if r[0] not in gone]
    assert gone and Counter(spark_rows(got)) == Counter(want)
    erased = {r.queue: r.erased for r in spark.read.parquet(f"{path}-report").collect()}
    assert sum(erased.values()) == log.count() - len(want)
    with pytest.raises(ValueError):
        erasure.erase(log, [""], path)


@SOURCES
def test_every_message_counts_once_under_the_label(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = Counter((r["msg_id"], "message/sec", 1) for r in model.load(data_dir))
    assert Counter(spark_rows(jobs.tag_constant(spark, data_dir))) == want


@SOURCES
def test_the_clock_times_what_has_no_usable_stamp(spark, request, which):
    data_dir = request.getfixturevalue(which)
    started = spark.sql("SELECT unix_micros(current_timestamp())").first()[0]
    want = Counter()
    for r in model.load(data_dir):
        stamp = r["published_ts"]
        usable = stamp is not None and abs(stamp - r["arrival_ts"]) <= 3_600_000_000
        want[r["log_offset"], "publisher" if usable else "processing", stamp if usable else None] += 1
    got, now = Counter(), set()
    columns = ["log_offset", "clock", F.unix_micros("event_ts"), F.unix_micros("processing_ts")]
    for offset, clock, event, processed in jobs.stamp_arrival(spark, data_dir).select(*columns).collect():
        now.add(processed)
        assert clock == "publisher" or event == processed
        got[offset, clock, event if clock == "publisher" else None] += 1
    assert got == want and len({clock for _, clock, _ in want}) == 2
    assert len(now) == 1 and now.pop() >= started


@SOURCES
def test_estimated_users_are_near_the_exact_count(spark, request, which):
    data_dir = request.getfixturevalue(which)
    users = defaultdict(list)
    for r in model.load(data_dir):
        if not model.valid(r["value"]):
            continue
        ok, event = model.strict_json(r["value"].decode())
        if not ok or not isinstance(event, dict) or not set(model.FIELDS) <= event.keys() or not isinstance(event["payload"], str):
            continue
        ok, payload = model.strict_json(event["payload"])
        if ok and isinstance(payload, dict) and isinstance(payload.get("user"), str):
            users[r["arrival_ts"] // 3_600_000_000].append(payload["user"])
    found = events.approx_hourly_users(spark, data_dir).select((F.unix_micros("hour_start") / 3_600_000_000).cast("long"), "envelopes", "users").collect()
    assert {r[0]: r[1] for r in found} == {hour: len(names) for hour, names in users.items()}
    assert all(abs(n - len(set(users[hour]))) <= 0.05 * len(set(users[hour])) for hour, _, n in found)


def test_forecasts_follow_the_fitted_line(spark, sf0001):
    seconds = defaultdict(Counter)
    for r in model.load(sf0001):
        seconds[r["queue"]][r["arrival_ts"] // 1_000_000] += 1
    want = {}
    for queue, counts in seconds.items():
        last, first = max(counts), min(counts)
        ts = range(max(first, last - 599) - last, 1)
        xs = [counts[last + t] for t in ts]
        mean_t, mean_x = sum(ts) / len(xs), sum(xs) / len(xs)
        spread = sum((t - mean_t) ** 2 for t in ts)
        slope = sum((t - mean_t) * (x - mean_x) for t, x in zip(ts, xs)) / spread if spread else 0.0
        for ahead in range(60, 301, 60):
            want[queue, last + ahead] = max(0.0, mean_x + slope * (ahead - mean_t))
    rows = traffic.rate_forecast(spark, sf0001).select("queue", F.unix_seconds("forecast_second"), "forecast_rate").collect()
    assert {(r[0], r[1]): r[2] for r in rows} == pytest.approx(want, abs=1e-9) and len(rows) == len(want)
