"""Bounded-memory summaries for very large logs.

Heavy hitters use the Misra-Gries summary, which is mergeable: each task
keeps at most ``k`` counters over its rows, and summing the per-task
counters body by body gives, for every body b, an estimate between
c(b) - n/(k+1) and c(b), where n is the number of rows. Every body above
n/(k+1) therefore survives somewhere, and only the small per-task
summaries are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reduce(summary: pa.Table, k: int) -> pa.Table:
    """Keep at most k counters: subtract the (k+1)-th largest count from all
    and drop those that reach zero (the Misra-Gries decrement)."""
    if summary.num_rows <= k:
        return summary
    counts = summary.column("c").to_numpy()
    cut = np.partition(counts, len(counts) - (k + 1))[len(counts) - (k + 1)]
    kept = summary.filter(pc.greater(summary.column("c"), cut))
    return kept.set_column(1, "c", pc.subtract(kept.column("c"), cut))


def misra_gries(df: DataFrame, col: str, k: int) -> DataFrame:
    """Per-task Misra-Gries summaries of ``col`` (at most k rows per task):
    columns ``item`` and ``est``, plus ``rows``, the task's row count, on a
    row of its own with a null item.

    Each Arrow batch is counted exactly, merged into the running summary and
    reduced back to k counters, all with Arrow's vectorized group-by; merging
    summaries this way keeps the Misra-Gries error bound."""
    item_type = df.schema[col].dataType
    out_schema = T.StructType(
        [T.StructField("item", item_type), T.StructField("est", T.LongType()), T.StructField("rows", T.LongType())]
    )

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_type = _arrow_type(item_type)
        summary = pa.table({"k": pa.array([], key_type), "c": pa.array([], pa.int64())})
        rows = 0
        for batch in batches:
            arr = batch.column(0)
            rows += len(arr)
            if len(arr) == 0:
                continue
            vc = pc.value_counts(arr)
            fresh = pa.table({"k": vc.field("values"), "c": pc.cast(vc.field("counts"), pa.int64())})
            merged = pa.concat_tables([summary, fresh]).group_by("k", use_threads=False).aggregate([("c", "sum")])
            summary = _reduce(pa.table({"k": merged.column("k"), "c": merged.column("c_sum")}), k)
        n = summary.num_rows
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([*summary.column("k").chunks, pa.nulls(1, key_type)]),
                pa.concat_arrays([*summary.column("c").chunks, pa.nulls(1, pa.int64())]),
                pa.array([None] * n + [rows], pa.int64()),
            ],
            names=["item", "est", "rows"],
        )

    return df.select(col).mapInArrow(summarize, out_schema)


def _arrow_type(t: T.DataType) -> pa.DataType:
    """Arrow type of the summarized column."""
    return pa.binary() if isinstance(t, T.BinaryType) else pa.string()


def heavy_hitters(df: DataFrame, col: str, support: float, error: float) -> DataFrame:
    """Items of ``col`` making up at least ``support`` of all rows, with an
    estimated count within ``error`` * n of the true one, in bounded memory.

    Uses k = ceil(1/error) counters per task, so the summed estimates fall
    short by at most n/(k+1) < error * n. An item is reported when its
    estimate reaches (support - error) * n: every item at ``support`` does,
    and none below support - error can."""
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    k = int(np.ceil(1.0 / error))
    summaries = misra_gries(df, col, k)
    # The row count is a plain count(*), which a Parquet scan answers from
    # row-group metadata; it does not run the summaries a second time.
    n = df.select(F.count(F.lit(1))).scalar()
    merged = summaries.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("est").alias("est"))
    return merged.where(F.col("est") >= F.lit(support - error) * n).select(
        F.col("item").alias(col), F.col("est").cast("double").alias("est_count")
    )


def top_k_candidates(df: DataFrame, col: str, k: int, counters: int = 1000, max_candidates: int = 100_000) -> DataFrame | None:
    """Items that can be among the k most frequent values of ``col``, found
    from one pass of Misra-Gries summaries, or None when no small exact
    candidate set exists.

    Estimates fall short by at most E = n/(counters+1). If e_k is the k-th
    largest estimate, at least k items have a true count of e_k or more, so
    every top-k item has a true count of at least e_k and an estimate of at
    least e_k - E: those items are the candidates. When e_k - E is not
    positive, items missing from the summaries could qualify, and when the
    candidates exceed ``max_candidates`` they are too many to broadcast; the
    caller then counts exactly without candidates."""
    summaries = misra_gries(df, col, counters)
    merged = summaries.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("est").alias("est"))
    merged = merged.checkpoint(eager=True)
    n = summaries.where(F.col("item").isNull()).select(F.sum("rows")).first()[0] or 0
    slack = n / (counters + 1)
    kth = merged.orderBy(F.col("est").desc()).limit(k).select(F.min("est")).first()[0]
    if kth is None or kth - slack <= 0:
        return None
    cands = merged.where(F.col("est") >= F.lit(kth - slack)).select(F.col("item").alias(col))
    if cands.limit(max_candidates + 1).count() > max_candidates:
        return None
    return cands
