"""Log upkeep, consumer lag, event transitions and the event store."""

from __future__ import annotations

import json
import re
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import model
from compare import assert_same_rows, duck, spark_rows
from msglog.functions import envelope as E
from msglog.plans import events, jobs, lag, traffic, upkeep
from msglog.sources import tables
from msglog.streaming import event_store, late_rates, wall_clock

CASES = {
    "compact_log": (upkeep.compact_log, upkeep.ONE_ROW_PER_POSITION_SQL),
    "fanout_repair": (upkeep.fanout_repair, upkeep.MISSING_FANOUT_COPIES_SQL),
    "consumer_lag": (lag.consumer_lag, lag.WAITING_MESSAGES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_compacting_again_changes_nothing(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    once = upkeep.compact_log(spark, sf0001, root)
    upkeep.compact(once, root, file_rows=200)
    again = upkeep.current_log(spark, root)
    assert set(again.inputFiles()).isdisjoint(once.inputFiles())
    assert upkeep.contents(again) == upkeep.contents(once) and again.count() == once.count()


def test_repairs_are_added_once_above_the_log(spark, sf0001):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/repairs"
    n = upkeep.fanout_repair(spark, sf0001, path).count()
    assert n > 0 and upkeep.fanout_repair(spark, sf0001, path).count() == n
    added = upkeep.read_repairs(spark, path).select(F.min("log_offset"), F.count_distinct("log_offset")).first()
    assert added[0] > tables.deliveries(spark, sf0001).select(F.max("log_offset")).first()[0] and added[1] == n


def test_compacting_takes_in_the_repairs(spark, sf0001):
    path, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/new" for _ in range(2))
    copies = upkeep.fanout_repair(spark, sf0001, path).count()
    whole = upkeep.compact_log(spark, sf0001, root, repairs=path)
    assert copies > 0 and whole.count() == tables.deliveries(spark, sf0001).select("log_offset").distinct().count() + copies
    assert upkeep.missing_copies(whole, tables.bindings(spark, sf0001)).count() == 0


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_transitions_equal_a_walk_through_each_user(spark, request, which):
    data_dir = request.getfixturevalue(which)
    first = {}
    parsed = events.envelope_parse(spark, data_dir).where("payload_user is not null").collect()
    for r in sorted(parsed, key=lambda r: r.log_offset):
        if r.event_id and model.UUID1.fullmatch(r.event_id):
            first.setdefault(r.event_id.lower(), (r.payload_user, r.event_name))
    by_user = defaultdict(list)
    for key, (user, name) in first.items():
        ticks = int(key[15:18] + key[9:13] + key[:8], 16) - model.GREGORIAN
        by_user[user].append((ticks // 10, key, name))
    gaps, users = defaultdict(list), defaultdict(set)
    for user, steps in by_user.items():
        steps.sort(key=lambda s: s[:2])
        for a, b in zip(steps, steps[1:]):
            gaps[a[2], b[2]].append(b[0] - a[0])
            users[a[2], b[2]].add(user)
    want = Counter((*k, len(g), len(users[k]), sorted(g)[(len(g) - 1) // 2]) for k, g in gaps.items())
    assert Counter(spark_rows(events.event_transitions(spark, data_dir))) == want and want


@pytest.fixture(scope="module")
def parts(spark, sf0001):
    """The log as a folder of four files, not in order of time."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = tables.deliveries(spark, sf0001)
    for k in (2, 0, 3, 1):
        part = log.where(F.pmod(F.floor(F.unix_seconds("arrival_ts") / 300), F.lit(4)) == k)
        part.coalesce(1).write.mode("append").parquet(f"{root}/queue_deliveries.parquet")
    return root


def test_event_store_in_batches(spark, sf0001, parts):
    want = {}
    arrivals = {r.log_offset: r.arrival_ts for r in tables.deliveries(spark, sf0001).select("log_offset", "arrival_ts").collect()}
    unfiled = set()
    for r in sorted(events.envelope_parse(spark, sf0001).collect(), key=lambda r: r.log_offset):
        if r.bucket_name is None or not model.UUID1.fullmatch(r.event_id or ""):
            unfiled.add(r.log_offset)
            continue
        e = want.setdefault((r.bucket_name, r.event_id.lower()), [r.event_name, r.payload, arrivals[r.log_offset], set()])
        e[2] = min(e[2], arrivals[r.log_offset])
        e[3].add(r.queue)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = event_store.event_store(spark, parts, root, files_per_trigger=1)
    event_store.load(tables.deliveries(spark, sf0001).select("log_offset", "queue", "arrival_ts", "value").limit(100), root)
    for rows in (got, event_store.stored_events(spark, root)):
        found = {(r.bucket_name, r.event_id): [r.event_name, r.payload, r.first_arrival_ts, r.queues] for r in rows.collect()}
        assert found == {k: [*e[:3], sorted(e[3], key=str.encode)] for k, e in want.items()}
    assert {r.log_offset for r in event_store.unfiled_envelopes(spark, root).collect()} == unfiled


def test_late_rows_correct_their_second(spark, sf0001, parts):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = late_rates.late_corrected_rate(spark, parts, 0, root, files_per_trigger=1)
    want = traffic.message_rate_by_queue(spark, sf0001).select("queue", "window_start", "message_count")
    assert Counter(spark_rows(got.select(*want.columns))) == Counter(spark_rows(want))
    late = got.agg(F.sum("late_count")).first()[0]
    assert late > 0 and sum(late_rates.late_rows(spark, root).values()) == late


def test_live_jobs_lose_nothing(spark, sf0001, parts):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = lambda: wall_clock.live_jobs(spark, parts, seconds=2, run_dir=root, files_per_trigger=2, timeout_s=120)
    totals = {(r.job, r.key): r.total for r in run().collect()}
    lengths = jobs.length_job(spark, sf0001).groupBy("body").agg(F.sum("length").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    want = {(job, r.body): r.n for r in lengths for job in ("length", "window")}
    assert totals == want | {("rate", "message/sec"): sum(r.rows for r in lengths)}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_schema_drift_equals_a_reading_of_each_body(spark, request, which):
    data_dir = request.getfixturevalue(which)
    groups = defaultdict(list)
    for row in model.load(data_dir, "publisher_outbox"):
        objects = []
        try:
            text = row["value"].decode()
            outer = json.loads(text, object_pairs_hook=lambda pairs: objects.append(pairs) or dict(pairs), parse_constant=model._no_constants)
        except ValueError:
            continue
        if not isinstance(outer, dict) or not all(f in outer and isinstance(outer[f], str | None) for f in model.FIELDS):
            continue
        names = [name for name, _ in objects[-1]]
        escapes = [m[1] for m in re.finditer(r"\\(u[0-9a-fA-F]{4}|.)", text)]
        uuid = re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-([0-9a-f]{12})", (outer["eventId"] or "").lower())
        marks = (len(names) > 4, sorted(model.FIELDS, key=names.index) != list(model.FIELDS), any(len(e) == 5 and int(e[1:], 16) > 127 for e in escapes))
        groups[uuid and uuid[2], row["written_ts"] // 3_600_000_000 * 3_600_000_000].append(marks)
    want = {k: (len(g), *(pytest.approx(sum(m) / len(g)) for m in zip(*g))) for k, g in groups.items()}
    assert {r[:2]: r[2:] for r in spark_rows(events.envelope_schema_drift(spark, data_dir))} == want and want


def test_repeated_member_names_keep_the_last_value(spark):
    body = '{"bucketName":"a","eventId":null,"eventName":"x","eventName":"y","payload":null}'  # made up for the test
    found = E.envelopes(spark.createDataFrame([(body.encode(),)], "value binary")).collect()
    assert [r.event_name for r in found] == ["y"]
