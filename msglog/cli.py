"""Run the consumer jobs and the publisher from the command line.

    python -m msglog.cli length  --data DIR [--queue Q] [--output PATH]
    python -m msglog.cli window  --data DIR [--queue Q] [--window N] [--output PATH]
    python -m msglog.cli rate    --data DIR [--queue Q] [--output PATH]
    python -m msglog.cli live    --data DIR --checkpoint PATH [--queue Q] [--window N] [--output PATH]
    python -m msglog.cli publish --data DIR --log PATH

With ``--output`` the pair lines are written as text files into a new
folder (an existing one is refused); otherwise they are printed, at most
``--max-rows`` per job, with a notice of how many were cut. ``--stream``
runs the length, window or rate job as a checkpointed streaming query over
the log instead (``--checkpoint`` names the folder to resume from).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from msglog.functions.timefn import check_window_seconds
from msglog.plans import jobs
from msglog.sinks.console import stream_console
from msglog.sinks.text import stream_text
from msglog.streaming import jobs as streams
from msglog.streaming.wall_clock import live_results


def _window(value: str) -> int:
    try:
        return check_window_seconds(int(value))
    except ValueError as err:
        raise argparse.ArgumentTypeError(str(err)) from err


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="msglog", description="Message-log stream jobs on Spark")
    p.add_argument("job", choices=["length", "window", "rate", "live", "publish"])
    p.add_argument("--data", required=True, help="folder holding the <table>.parquet files")
    p.add_argument("--queue", default=jobs.DEFAULT_QUEUE)
    p.add_argument("--window", type=_window, default=10, help="window size in whole seconds (window job)")
    p.add_argument("--output", help="new text folder for the pair lines")
    p.add_argument("--max-rows", type=int, default=1000, help="console cap per job or micro-batch")
    p.add_argument("--log", help="message-log folder to append to (publish)")
    p.add_argument("--stream", action="store_true", help="run as a checkpointed streaming query")
    p.add_argument("--checkpoint", help="checkpoint folder of the streaming query")
    p.add_argument("--every", type=float, help="keep streaming, with a batch every so many seconds, until stopped")
    p.add_argument("--delay", type=int, default=streams.LATENESS_SECONDS, help="seconds a row may be late (window and rate streams)")
    p.add_argument("--files", type=int, default=streams.FILES_PER_TRIGGER, help="new log files per micro-batch")
    return p


def run(argv: list[str], spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"msglog-{args.job}").getOrCreate()
    if args.job == "publish":
        if not args.log:
            raise SystemExit("publish needs --log")
        out = jobs.publish_job(spark, args.data, log_dir=args.log)
        print(f"published {out.count()} messages to {args.log}")
        return 0
    if args.stream or args.job == "live":
        if not args.checkpoint:
            raise SystemExit("a stream needs --checkpoint")
        source = streams.queue_stream(spark, args.data, args.queue, args.files)
        if args.job in ("window", "rate"):
            sums = streams.length_sums(source, args.window, args.delay, args.checkpoint) if args.job == "window" else streams.rate_sums(source, args.delay, args.checkpoint)
            if args.output:
                streams.write_sums(sums, args.output, args.every)
            else:
                streams.print_sums(sums, args.max_rows, every=args.every)
            return 0
        df = streams.length_lines(source) if args.job == "length" else live_results(source, args.window)
        every = args.every or (1 if args.job == "live" else None)
        trigger = {"processingTime": f"{every} seconds"} if every else None
        if args.output:
            q = stream_text(df, args.output, args.checkpoint, trigger=trigger, folders="job" if args.job == "live" else None)
        else:
            q = stream_console(df, args.checkpoint, max_rows=args.max_rows, trigger=trigger)
        q.awaitTermination()
        return 0
    sink = {"output": args.output, "max_rows": args.max_rows, "out": sys.stdout}
    if args.job == "length":
        jobs.run_length_job(spark, args.data, args.queue, **sink)
    elif args.job == "window":
        jobs.run_window_length_job(spark, args.data, args.window, args.queue, **sink)
    else:
        jobs.run_message_rate_job(spark, args.data, args.queue, **sink)
    return 0


if __name__ == "__main__":
    sys.exit(run(sys.argv[1:]))
