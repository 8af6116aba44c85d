"""Console sink for pair lines, capped per batch.

Printing brings rows to the Spark driver, so every batch prints at most
``max_rows`` lines followed by a notice of how many were cut. Inside a
streaming ``foreachBatch`` the batch is persisted and fully counted before
the capped take: a bare ``limit`` may skip partitions, and a stateful query
then fails its state-store commit check.
"""

from __future__ import annotations

import sys
from typing import TextIO

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def print_lines(df: DataFrame, line: str = "line", max_rows: int = 1000, out: TextIO | None = None, in_stream: bool = False) -> int:
    """Print up to max_rows lines of df; returns the number of rows in df. A
    micro-batch (``in_stream``) is kept while it is counted and printed."""
    out = out or sys.stdout
    lines = df.select(line)
    if in_stream:
        lines.persist()
    try:
        total = lines.count()
        for row in lines.limit(max_rows).collect():
            out.write(f"{row[0]}\n")
        if total > max_rows:
            out.write(f"... {total - max_rows} more lines cut (printed {max_rows} of {total})\n")
        out.flush()
    finally:
        if in_stream:
            lines.unpersist()
    return total


def stream_console(
    df: DataFrame,
    checkpoint: str,
    line: str = "line",
    max_rows: int = 1000,
    out: TextIO | None = None,
    output_mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Print a stream's lines per micro-batch, capped, resuming from checkpoint."""
    trigger = trigger or {"availableNow": True}

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        print_lines(batch, line=line, max_rows=max_rows, out=out, in_stream=True)

    return (
        df.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(**trigger)
        .start()
    )
