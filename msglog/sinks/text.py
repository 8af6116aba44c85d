"""Text-file sink for pair lines.

Batch writes refuse an existing folder (``errorifexists``), so a finished
result is never overwritten. Streaming writes go to the text file sink,
whose commit log plus checkpoint make restarts add no duplicate files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def write_text(df: DataFrame, path: str, line: str = "line") -> None:
    """Write one text line per row into a new folder; fails if it exists."""
    df.select(line).write.mode("errorifexists").option("encoding", "UTF-8").text(path)


def stream_text(
    df: DataFrame, path: str, checkpoint: str, line: str = "line", trigger: dict | None = None, folders: str | None = None
) -> StreamingQuery:
    """Append a stream's lines to a text folder, resuming from checkpoint; with
    ``folders``, to one sub-folder for each value of that column."""
    trigger = trigger or {"availableNow": True}
    by = [folders] if folders else []
    return (
        df.select(line, *by)
        .writeStream.format("text")
        .partitionBy(*by)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a text folder back, one ``value`` row per stored line. Lines end
    at line feeds only; a carriage return inside a line stays in it."""
    return spark.read.option("encoding", "UTF-8").option("lineSep", "\n").text(path)
