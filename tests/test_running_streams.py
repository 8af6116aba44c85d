"""Streams that run for long: no message lost whatever the order of files,
stops and restarts, and ends of runs without new messages."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re
import tempfile
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from msglog import cli
from msglog.plans import jobs
from msglog.sources import tables
from msglog.streaming import jobs as streams
from msglog.streaming import live_bindings, ordered, user_functions, wall_clock


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def shuffled(spark, sf0001):
    """The log as six files, each from times all over the log."""
    root = new_folder()
    log = tables.deliveries(spark, sf0001).withColumn("part", F.pmod(F.floor(F.unix_seconds("arrival_ts") / 1800), F.lit(6)))
    for k in (4, 0, 5, 2, 1, 3):
        log.where(F.col("part") == k).drop("part").coalesce(1).write.mode("append").parquet(f"{root}/queue_deliveries.parquet")
    return root


def closed_lines(spark, data_dir, job) -> Counter:
    newest = tables.deliveries(spark, data_dir).where(F.col("queue") == jobs.DEFAULT_QUEUE).agg(F.max(F.unix_micros("arrival_ts"))).first()[0]
    done = job.where(F.unix_micros("window_end") <= newest - streams.LATENESS_SECONDS * 1_000_000)
    return Counter(r.line for r in done.select("line").collect())


@pytest.mark.parametrize("job", ["rate", "window"])
def test_files_out_of_time_order_give_the_batch_jobs_lines(spark, sf0001, shuffled, job):
    batch = jobs.message_rate_job(spark, sf0001) if job == "rate" else jobs.window_length_job(spark, sf0001)
    base = new_folder()
    args = [job, "--data", shuffled, "--stream", "--files", "1", "--checkpoint", f"{base}/state", "--output", f"{base}/out"]
    for _ in range(2):
        cli.run(args, spark)
    written = spark.read.text(f"{base}/out", wholetext=True, recursiveFileLookup=True).collect()
    want = closed_lines(spark, sf0001, batch)
    assert Counter("".join(r.value for r in written).splitlines()) == Counter("".join(f"{line}\n" * n for line, n in want.items()).splitlines())


def test_console_prints_closed_seconds_once(spark, sf0001, shuffled):
    printed, state = io.StringIO(), f"{new_folder()}/state"
    with contextlib.redirect_stdout(printed):
        for _ in range(2):
            cli.run(["rate", "--data", shuffled, "--stream", "--files", "2", "--max-rows", "100000", "--checkpoint", state], spark)
    assert Counter(printed.getvalue().splitlines()) == closed_lines(spark, sf0001, jobs.message_rate_job(spark, sf0001))


def test_messages_after_their_window_closed_are_added(spark, sf0001):
    root = new_folder()
    log = tables.deliveries(spark, sf0001)
    late = F.col("log_offset") % 5 == 0
    log.where(~late).write.parquet(f"{root}/queue_deliveries.parquet")
    rates = streams.rate_sums(streams.queue_stream(spark, root, jobs.DEFAULT_QUEUE), 0, f"{root}/state")
    rates.catch_up()
    log.where(late).write.mode("append").parquet(f"{root}/queue_deliveries.parquet")
    rates.catch_up(close_all=True)
    want = jobs.message_rate_job(spark, sf0001).select("window_start", "message_count")
    assert Counter(spark_rows(rates.given_out().select("window_start", "total"))) == Counter(spark_rows(want))


def test_live_jobs_and_clock_windows_end_without_new_messages(spark, sf0001):
    run = new_folder()
    first = Counter(spark_rows(wall_clock.live_jobs(spark, sf0001, seconds=1, run_dir=run, timeout_s=120)))
    assert Counter(spark_rows(wall_clock.live_jobs(spark, sf0001, seconds=1, run_dir=run, timeout_s=60))) == first
    assert wall_clock.live_jobs(spark, sf0001, queue="no such queue", seconds=1, timeout_s=60).count() == 0
    run = new_folder()
    n = wall_clock.wall_clock_window_sums(spark, sf0001, seconds=1, run_dir=run, timeout_s=120).count()
    assert wall_clock.wall_clock_window_sums(spark, sf0001, seconds=1, run_dir=run, timeout_s=60).count() == n > 0


@pytest.fixture(scope="module")
def unique_bodies(spark, sf0001):
    """A made-up log of 300,000 messages, no two alike."""
    root = new_folder()
    one = tables.deliveries(spark, sf0001).where(F.col("queue") == jobs.DEFAULT_QUEUE).limit(1).drop("log_offset", "value")
    rows = spark.range(300_000).select(F.col("id").alias("log_offset"), F.concat(F.lit("job "), "id").cast("binary").alias("value"))
    one.crossJoin(rows).write.parquet(f"{root}/queue_deliveries.parquet")
    return root


def test_live_jobs_keep_up_with_unique_bodies(spark, unique_bodies):
    found = wall_clock.live_jobs(spark, unique_bodies, seconds=2, timeout_s=45)
    assert {r.job: r["count"] for r in found.groupBy("job").count().collect()} == {"length": 300_000, "window": 300_000, "rate": 1}


def test_clock_windows_keep_up_with_unique_bodies(spark, unique_bodies):
    assert wall_clock.wall_clock_window_sums(spark, unique_bodies, seconds=2, timeout_s=45).count() == 300_000


def test_windows_that_ended_during_a_long_batch_are_not_waited_for():
    def at(seconds):
        return dt.datetime.fromtimestamp(seconds, dt.UTC).isoformat()

    class LongBatch:
        """A made-up query: its one batch of messages takes two windows, and the next closes theirs."""

        def trigger(self, processingTime):
            return self

        def start(self):
            begun = int(time.time())
            moved, idle = ({"description": "files", "startOffset": a, "endOffset": "1"} for a in ("0", "1"))
            self.batches = [
                {"batchId": 0, "stateOperators": [], "sources": [moved], "eventTime": {"max": at(begun + 1), "watermark": at(0)}},
                {"batchId": 1, "stateOperators": [], "sources": [idle], "eventTime": {"max": at(begun + 3), "watermark": at(begun + 1.5)}},
            ]
            return self

        @property
        def recentProgress(self):
            time.sleep(1)
            return self.batches

        def exception(self):
            return None

        def stop(self):
            pass

    wall_clock.run_until_flushed(LongBatch(), 1, 1, timeout_s=5)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_user_function_as_stream_and_batch(spark, request, shuffled, which):
    data_dir = shuffled if which == "sf0001" else request.getfixturevalue(which)
    want = defaultdict(int)
    for at, body in spark_rows(jobs.read_queue(spark, data_dir).select("arrival_ts", "body")):
        for word in re.findall(r"[^ \t\n\r]+", body):
            want[at // 10_000_000 * 10_000_000, word] += 1
    want = {(at, key, n, f"({key},{n})") for (at, key), n in want.items()}
    columns = ["window_start", "key", "total", "line"]
    assert set(spark_rows(user_functions.function_batch(spark, data_dir).select(columns))) == want
    assert set(spark_rows(user_functions.user_function_job(spark, data_dir, files_per_trigger=1).select(columns))) == want


def test_function_may_give_no_pair_or_several(spark, sf0001):
    signs = lambda body: [("(", body.count("(")), (")", -1)] if "(" in body else []
    found = user_functions.function_batch(spark, sf0001, signs, seconds=3600).groupBy("key").agg(F.sum("total")).collect()
    bodies = [r.body for r in jobs.read_queue(spark, sf0001).collect() if "(" in r.body]
    assert dict(found) == {"(": sum(b.count("(") for b in bodies), ")": -len(bodies)}


@pytest.mark.parametrize("limit", [None, 3000, 1])
def test_ordered_consumer_gets_limited_batches_in_log_order(spark, sf0001, shuffled, limit):
    queue = "spark_ingest" if limit != 1 else tables.deliveries(spark, sf0001).groupBy("queue").count().orderBy("count").first().queue
    log = tables.deliveries(spark, sf0001).where(F.col("queue") == queue).dropDuplicates(["log_offset"])
    size = {r.log_offset: len(r.value) for r in log.collect()}
    got = ordered.ordered_replay(spark, shuffled, queue, limit)
    texts = jobs.read_queue(spark, sf0001, queue).select("log_offset", "msg_id", "arrival_ts", "body").distinct()
    assert Counter(spark_rows(got.drop("batch"))) == Counter(spark_rows(texts))
    batches = defaultdict(list)
    for r in got.collect():
        batches[r.batch].append(r.log_offset)
    assert sorted(batches) == list(range(len(batches)))
    for number, offsets in batches.items():
        assert len(offsets) == 1 or sum(map(size.get, offsets)) <= (limit or -(-sum(size.values()) // 8))
        assert not number or min(offsets) > max(batches[number - 1])


def test_ordered_consumer_repeats_only_the_unfinished_batch(spark, sf0001):
    base, log = new_folder(), tables.deliveries(spark, sf0001)
    middle = log.approxQuantile("log_offset", [0.5], 0)[0]
    log.where(F.col("log_offset") > middle).limit(0).union(log.where(F.col("log_offset") <= middle)).write.parquet(f"{base}/queue_deliveries.parquet")
    consumer = ordered.OrderedConsumer(spark, base, jobs.DEFAULT_QUEUE, f"{base}/state", 5000)
    consumer.take_in()
    batches = consumer.batches()
    consumer.finish(next(batches))
    broken_off = next(batches)
    log.where(F.col("log_offset") > middle).write.mode("append").parquet(f"{base}/queue_deliveries.parquet")
    again = ordered.OrderedConsumer(spark, base, jobs.DEFAULT_QUEUE, f"{base}/state", 5000)
    again.take_in()
    rest = list(again.batches())
    assert (rest[0].number, rest[0].rows.first().log_offset) == (1, broken_off.rows.first().log_offset)
    assert rest[-1].upto == log.where(F.col("queue") == jobs.DEFAULT_QUEUE).agg(F.max("log_offset")).first()[0]


def test_ranges_of_a_replay_come_from_sizes_read_once(spark, sf0001, monkeypatch):
    seen, byte_limited = [], ordered.byte_limited

    def watched(sizes, limit):
        ranges = byte_limited(sizes, limit)
        leaves = ranges._jdf.queryExecution().optimizedPlan().collectLeaves()
        seen.append((sizes, {leaves.apply(i).nodeName() for i in range(leaves.size())}))
        return ranges

    monkeypatch.setattr(ordered, "byte_limited", watched)
    consumer = ordered.OrderedConsumer(spark, sf0001, jobs.DEFAULT_QUEUE, f"{new_folder()}/state")
    consumer.take_in()
    assert next(consumer.batches()).number == 0
    [(sizes, sources)] = seen
    assert sources == {"InMemoryRelation"} and sizes.storageLevel.useDisk is False


def test_a_queue_bound_while_the_stream_runs_gets_later_requests(spark):
    base = new_folder()
    second = lambda n: dt.datetime.fromtimestamp(n, dt.timezone.utc)
    request = lambda i, at: (i, at and second(at), "E", None, "x", "", None)
    changes = lambda *rows: spark.createDataFrame([(e, q, b, second(at)) for e, q, b, at in rows], live_bindings.CHANGE_SCHEMA).write.mode("append").parquet(f"{base}/changes")
    add = lambda *rows: spark.createDataFrame(list(rows), tables.REQUEST_SCHEMA).write.mode("append").parquet(f"{base}/publish_requests.parquet")
    add(request(1, 100), request(2, None))
    changes(("x", "a", True, 50), ("x", "a", True, 60), ("X", "c", True, 0))
    stream = tables.stream_table(spark, base, tables.PUBLISH_REQUESTS)
    publish = lambda: {(r.msg_id, r.queue) for r in live_bindings.publish_live(spark, stream, f"{base}/changes", base).collect()}
    assert publish() == {(1, "a")}
    changes(("x", "b", True, 200), ("x", "a", False, 300))
    add(request(3, 199), request(4, 200), request(5, 299), request(6, 300))
    assert publish() == {(1, "a"), (3, "a"), (4, "a"), (4, "b"), (5, "a"), (5, "b"), (6, "b")} == publish()
