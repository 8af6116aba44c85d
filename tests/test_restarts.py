"""Streams over tables stored as part files, and jobs that keep progress:
late files, restarts from new objects, and offsets of appended rows."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from msglog.operators import series
from msglog.plans import jobs, replay
from msglog.sources import tables
from msglog.streaming import jobs as streams


@pytest.fixture(scope="module")
def parts(spark, sf0001):
    """The tables with the log as a folder of four files, not in order of time."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = tables.deliveries(spark, sf0001)
    quarter = F.pmod(F.floor(F.unix_seconds("arrival_ts") / 300), F.lit(4))
    for k in (2, 0, 3, 1):
        log.where(quarter == k).coalesce(1).write.mode("append").parquet(f"{root}/queue_deliveries.parquet")
    return root


def test_length_stream_reads_part_files(spark, sf0001, parts):
    got = streams.length_stream(spark, parts).select("log_offset", "line")
    assert Counter(spark_rows(got)) == Counter(spark_rows(jobs.length_job(spark, sf0001).select("log_offset", "line")))


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        tables.stream_table(spark, str(tmp_path), tables.QUEUE_DELIVERIES)


def test_late_files_within_the_delay_lose_nothing(spark, sf0001, parts):
    day = 2 * 86400
    stream = lambda files: streams.rate_counts(streams.queue_stream(spark, parts, jobs.DEFAULT_QUEUE, files), day)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert streams.run_to_parquet(stream(1), f"{base}/a", f"{base}/ca") == 0
    short = streams.rate_counts(streams.queue_stream(spark, parts, jobs.DEFAULT_QUEUE, 1), 0)
    assert streams.run_to_parquet(short, f"{base}/b", f"{base}/cb") > 0  # beyond the delay, dropped rows are counted


def test_closed_seconds_equal_the_batch_job(spark, sf0001):
    got = streams.message_rate_stream(spark, sf0001).select("window_start", "message_count")
    want = jobs.message_rate_job(spark, sf0001)
    last = want.agg(F.max("window_start")).first()[0]
    closed = want.where(F.col("window_end") < F.lit(last) - F.expr(f"interval {streams.LATENESS_SECONDS + 1} seconds"))
    missing = Counter(spark_rows(closed.select("window_start", "message_count"))) - Counter(spark_rows(got))
    assert got.count() > 0 and not missing


def test_minute_counts_go_on_after_a_restart(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = tables.deliveries(spark, sf0001)
    replay.MinuteCountTable(spark, root).merge(log.where("log_offset % 2 = 0"))
    # A merge that stopped before its commit: its folder has no entry.
    log.select("log_offset").write.parquet(f"{root}/unfinished/applied")
    again = replay.MinuteCountTable(spark, root)
    again.merge(log)
    replay.MinuteCountTable(spark, root).merge(log)
    assert Counter(spark_rows(replay.MinuteCountTable(spark, root).table())) == Counter(spark_rows(replay.minute_counts(log)))


def test_resumed_rows_stay_stored(spark, sf0001):
    commits = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "commits")
    first = replay.resume_from_offset(spark, sf0001, commit_dir=commits)
    assert replay.resume_from_offset(spark, sf0001, commit_dir=commits).count() == 0
    assert first.count() == spark.read.parquet(f"{commits}-rows/*").count() > 0


def test_a_stop_before_the_commit_repeats_no_row(spark, sf0001, monkeypatch):
    commits = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/commits"
    replay.commit_offset(spark, commits, 0, 100)
    want = Counter(spark_rows(replay.replay_after(spark, sf0001, jobs.DEFAULT_QUEUE, 100)))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as broken:
        broken.setattr(replay, "commit_offset", stop)
        with pytest.raises(InterruptedError):
            replay.resume_from_offset(spark, sf0001, commit_dir=commits)
    assert replay.consumed_rows(spark, commits).count() == 0
    for _ in range(2):
        replay.resume_from_offset(spark, sf0001, commit_dir=commits)
        assert Counter(spark_rows(replay.consumed_rows(spark, commits))) == want


@pytest.mark.parametrize("column", ["queue", "arrival_ts", "value"])
def test_a_part_file_without_a_column_fails_the_read(spark, sf0001, column):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = tables.deliveries(spark, sf0001)
    log.coalesce(1).write.parquet(f"{root}/queue_deliveries.parquet")
    assert jobs.read_queue(spark, root).count() == jobs.read_queue(spark, sf0001).count()
    log.drop(column).limit(50).coalesce(1).write.mode("append").parquet(f"{root}/queue_deliveries.parquet")
    # Spark takes the table's columns from one of its files, which may be the one that lacks a column.
    with pytest.raises(Exception, match=f"lacks {column}|{column} is missing"):
        jobs.read_queue(spark, root).collect()
    with pytest.raises(Exception, match=f"lacks {column}"):
        streams.length_stream(spark, root) if column != "arrival_ts" else streams.window_length_stream(spark, root)


def test_queue_filters_reach_the_scan(spark, sf0001, capsys):
    replay.replay_after(spark, sf0001, "spark_ingest", 100).explain()
    plan = capsys.readouterr().out
    assert "EqualTo(queue,spark_ingest)" in plan and "GreaterThan(log_offset,100)" in plan


@pytest.mark.parametrize("alpha", [1.0, 0.5, 0.999])
def test_any_smoothing_factor(spark, alpha):
    counts = [(i, (i * 7) % 5) for i in range(2500)]
    found = dict(series.ewma(spark.createDataFrame(counts, "sec long, message_count long").withColumn("q", F.lit("a")), ["q"], alpha).select("sec", "ewma").collect())
    want = counts[0][1]
    for sec, n in counts:
        want = alpha * n + (1 - alpha) * want
        assert found[sec] == pytest.approx(want, abs=1e-9)
