"""The command line: capped console output, text output to a new folder,
refusal of an existing folder, and window-size validation."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile
import threading
import time

import pytest
from pyspark.sql import functions as F

from msglog import cli
from msglog.plans import jobs
from msglog.sources import tables


def test_console_is_capped(spark, sf0001):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        cli.run(["rate", "--data", sf0001, "--max-rows", "3"], spark)
    lines = buf.getvalue().splitlines()
    total = jobs.message_rate_job(spark, sf0001).count()
    assert len(lines) == 4 and all(line.startswith("(message/sec,") for line in lines[:3])
    assert lines[3] == f"... {total - 3} more lines cut (printed 3 of {total})"


def test_text_output_and_refusal(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "window")
    cli.run(["window", "--data", sf0001, "--output", out], spark)
    back = spark.read.option("lineSep", "\n").text(out).count()
    want = sum(line.count("\n") + 1 for (line,) in jobs.window_length_job(spark, sf0001).select("line").collect())
    assert back == want
    with pytest.raises(Exception):
        cli.run(["window", "--data", sf0001, "--output", out], spark)


def test_bad_window_size_rejected(spark, sf0001):
    with pytest.raises(SystemExit):
        cli.run(["window", "--data", sf0001, "--window", "0"], spark)


def test_stream_mode_writes_text(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out, ckpt = os.path.join(base, "lines"), os.path.join(base, "ckpt")
    cli.run(["length", "--data", sf0001, "--stream", "--checkpoint", ckpt, "--output", out], spark)
    cli.run(["length", "--data", sf0001, "--stream", "--checkpoint", ckpt, "--output", out], spark)
    back = spark.read.option("lineSep", "\n").text(out).count()
    want = sum(line.count("\n") + 1 for (line,) in jobs.length_job(spark, sf0001).select("line").collect())
    assert back == want


def test_live_jobs_run_until_stopped_and_take_up_new_files(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = tables.deliveries(spark, sf0001)
    log.limit(50).write.parquet(f"{base}/queue_deliveries.parquet")
    args = ["live", "--data", base, "--window", "1", "--checkpoint", f"{base}/ckpt", "--output", f"{base}/out"]
    runner = threading.Thread(target=cli.run, args=(args, spark))
    runner.start()

    def rates() -> int:
        if not os.path.isdir(f"{base}/out/job=rate"):
            return 0
        found = spark.read.text(f"{base}/out/job=rate").collect()
        return sum(int(r.value.removeprefix("(message/sec,").removesuffix(")")) for r in found)

    def wait_for(rows: int) -> None:
        until = time.time() + 90
        while rates() < rows and time.time() < until:
            time.sleep(1)
        assert rates() == rows

    first = spark.read.parquet(f"{base}/queue_deliveries.parquet").where(F.col("queue") == jobs.DEFAULT_QUEUE).count()
    wait_for(first)
    log.write.mode("append").parquet(f"{base}/queue_deliveries.parquet")
    wait_for(first + log.where(F.col("queue") == jobs.DEFAULT_QUEUE).count())
    for query in spark.streams.active:
        query.stop()
    runner.join(60)
    assert not runner.is_alive()
