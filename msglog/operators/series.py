"""Per-second count series and the sequential statistics over them.

A series is one row per key and whole second. Window functions over a
series would need one sort of the whole key, so everything here works in
time blocks: a block is ``block_s`` seconds of one key, small and bounded
however much data there is, and each block carries copies of the rows it
needs from its predecessor ("halo" rows) or a small per-block carry.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msglog.functions.timefn import MICROS, floor_div, floor_micros

BLOCK_SECONDS = 3600


def second_counts(df: DataFrame, keys: list[str], ts: str = "arrival_ts") -> DataFrame:
    """Rows per key and whole UTC second: ``sec`` (epoch seconds) and
    ``message_count``. Seconds without rows give no row."""
    sec = (floor_micros(ts, 1) / F.lit(MICROS)).cast("long")
    return df.groupBy(*keys, sec.alias("sec")).agg(F.count(F.lit(1)).alias("message_count"))


def fill_gaps(counts: DataFrame, keys: list[str], block_s: int = BLOCK_SECONDS) -> DataFrame:
    """Gap-free series: every second from each key's first to its last, with
    zero for idle seconds.

    The spine is generated block by block (each array holds at most
    ``block_s`` seconds), then unioned with the counts and summed, so no row
    ever carries a key's whole time span and no join is needed. The counts
    (one row per key and active second) are checkpointed first, so both
    uses read them back instead of aggregating the log twice."""
    counts = counts.checkpoint(eager=True)
    bounds = counts.groupBy(*keys).agg(F.min("sec").alias("_lo"), F.max("sec").alias("_hi"))
    blocks = bounds.select(
        *keys,
        "_lo",
        "_hi",
        F.explode(
            F.sequence(floor_div(F.col("_lo"), block_s) * block_s, floor_div(F.col("_hi"), block_s) * block_s, F.lit(block_s).cast("long"))
        ).alias("_b"),
    )
    spine = blocks.select(
        *keys,
        F.explode(
            F.sequence(F.greatest("_b", "_lo"), F.least(F.col("_b") + F.lit(block_s - 1), F.col("_hi")))
        ).alias("sec"),
        F.lit(0).cast("long").alias("message_count"),
    )
    return (
        counts.select(*keys, "sec", "message_count")
        .unionByName(spine)
        .groupBy(*keys, "sec")
        .agg(F.sum("message_count").alias("message_count"))
    )


def with_halo(series: DataFrame, keys: list[str], halo_s: int, block_s: int = BLOCK_SECONDS) -> DataFrame:
    """Assign rows to time blocks and copy the last ``halo_s`` seconds of each
    block into the next one (``_core`` false), so a window over the
    preceding ``halo_s`` seconds can run per (key, block)."""
    if halo_s > block_s:
        raise ValueError("halo must not exceed the block")
    blk = floor_div(F.col("sec"), block_s)
    in_tail = (F.col("sec") - blk * F.lit(block_s)) >= F.lit(block_s - halo_s)
    tags = F.when(
        in_tail,
        F.array(F.struct(blk.alias("b"), F.lit(True).alias("c")), F.struct((blk + 1).alias("b"), F.lit(False).alias("c"))),
    ).otherwise(F.array(F.struct(blk.alias("b"), F.lit(True).alias("c"))))
    return series.select("*", F.inline(tags)).withColumnRenamed("b", "_blk").withColumnRenamed("c", "_core")


def ewma(series: DataFrame, keys: list[str], alpha: float, block_s: int = 1800) -> DataFrame:
    """Exponentially weighted moving average of ``message_count`` over a
    gap-free per-second series: e_0 = x_0, e_t = alpha*x_t + (1-alpha)*e_(t-1).

    The recurrence is linear, so it splits by blocks. Inside a block the
    contribution of the block's own seconds is a discounted running sum
    (a window function; the discount factors stay within double range for
    the block length); the value carried in from earlier blocks then decays
    geometrically. The carry itself is the same recurrence over one row per
    block, run sequentially per key in a grouped pandas function whose input
    is one row per block, bounded by the key's time span / block_s.

    The series is read twice (per-key first second, and the blocks), so pass
    a checkpointed or otherwise cheap one; the windowed blocks are
    checkpointed here because both the carries and the result need them."""
    d = 1.0 - alpha
    if not 0.0 < alpha <= 1.0:
        raise ValueError("alpha must be in (0, 1]")
    if d == 0:
        return series.select(*keys, "sec", "message_count", F.col("message_count").cast("double").alias("ewma"))
    # Blocks are short enough for the discount factors to stay in double range.
    block_s = min(block_s, max(1, int(280 / -np.log10(d))))
    x = F.col("message_count").cast("double")
    firsts = series.groupBy(*keys).agg(F.min("sec").alias("_first"))
    s = series.join(firsts, keys)
    blk = floor_div(F.col("sec"), block_s)
    s = s.withColumn("_blk", blk).withColumn("_bstart", F.greatest(blk * F.lit(block_s), F.col("_first")))
    # e_0 = x_0 equals alpha*x_0 + (1-alpha)*x_0, so the series starts from a
    # carry of x_0 into its first second and the recurrence holds throughout.
    j = (F.col("sec") - F.col("_bstart")).cast("double")
    within = Window.partitionBy(*keys, "_blk").orderBy("sec").rowsBetween(Window.unboundedPreceding, 0)
    local = (
        F.sum(F.lit(alpha) * x * F.pow(F.lit(d), -j)).over(within) * F.pow(F.lit(d), j)
    )
    s = s.withColumn("_local", local).withColumn("_j", j).checkpoint(eager=True)
    # Per-block summary: local value at the block's last second and length.
    ends = s.groupBy(*keys, "_blk").agg(
        F.max(F.struct("sec", "_local")).alias("_end"),
        F.min("_bstart").alias("_bstart"),
        F.min("_first").alias("_first"),
        F.min(F.when(F.col("sec") == F.col("_first"), x)).alias("_x0"),
    )
    ends = ends.select(
        *keys,
        "_blk",
        F.col("_end._local").alias("_end_local"),
        (F.col("_end.sec") - F.col("_bstart") + 1).alias("_len"),
        "_x0",
    )
    schema = T.StructType(
        [*[series.schema[k] for k in keys], T.StructField("_blk", T.LongType()), T.StructField("_carry_in", T.DoubleType())]
    )

    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_blk")
        carry_in = np.empty(len(pdf))
        c = float(pdf["_x0"].dropna().iloc[0]) if pdf["_x0"].notna().any() else 0.0
        for i, (end_local, n) in enumerate(zip(pdf["_end_local"].to_numpy(), pdf["_len"].to_numpy())):
            carry_in[i] = c
            c = end_local + (d ** n) * c
        out = pdf[[*keys, "_blk"]].copy()
        out["_carry_in"] = carry_in
        return out

    carries = ends.groupBy(*keys).applyInPandas(carry, schema)
    out = s.join(carries, [*keys, "_blk"])
    value = F.col("_local") + F.pow(F.lit(d), F.col("_j") + F.lit(1.0)) * F.col("_carry_in")
    return out.select(*keys, "sec", "message_count", value.alias("ewma"))


def prior_max(df: DataFrame, keys: list[str], order: str, value, out: str, block: int = 1 << 16) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same keys whose
    ``order`` (a BIGINT, unique within the keys) is smaller; null for the
    first row. This is a stream's watermark before each row, in log order.

    Computed in blocks of ``block`` consecutive order values: a running
    maximum inside each (keys, block) window, plus the maximum of all earlier
    blocks taken from a small per-block table, so no task sees a whole key."""
    v = F.col(value) if isinstance(value, str) else value
    rows = df.withColumns({"_pm_blk": floor_div(F.col(order), block), "_pm_v": v})
    per_block = rows.groupBy(*keys, "_pm_blk").agg(F.max("_pm_v").alias("_pm_bmax"))
    earlier = Window.partitionBy(*keys).orderBy("_pm_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_block.select(*keys, "_pm_blk", F.max("_pm_bmax").over(earlier).alias("_pm_before"))
    inside = Window.partitionBy(*keys, "_pm_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_pm_inside", F.max("_pm_v").over(inside)).join(prior, [*keys, "_pm_blk"])
    return rows.withColumn(out, F.greatest("_pm_inside", "_pm_before")).drop("_pm_blk", "_pm_v", "_pm_bmax", "_pm_before", "_pm_inside")


def sessions(df: DataFrame, keys: list[str], ts: str, size: str, gap_seconds: int) -> DataFrame:
    """Session windows per key: a session is a maximal run of rows in time
    order where each follows the previous by at most ``gap_seconds``. One
    row per session: ``session_start`` (first ts), ``session_end`` (last ts
    plus the gap), ``rows`` and ``bytes`` (sum of ``size``).

    Rows are first rolled up per key and second (first and last ts, rows,
    bytes); gaps inside one second are below the session gap, so the first
    and last ts of each second carry every gap that matters, and the session
    windows run over at most two rows per active second of a key."""
    per_sec = df.groupBy(*keys, floor_micros(ts, 1).alias("_s")).agg(
        F.min(ts).alias("_lo"),
        F.max(ts).alias("_hi"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(size).cast("long").alias("_bytes"),
    )
    points = per_sec.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.col("_lo").alias("ts"), F.col("_rows").alias("rows"), F.col("_bytes").alias("bytes")),
                F.struct(F.col("_hi").alias("ts"), F.lit(0).cast("long").alias("rows"), F.lit(0).cast("long").alias("bytes")),
            )
        ),
    )
    sess = points.groupBy(*keys, F.session_window("ts", f"{gap_seconds} seconds").alias("w")).agg(
        F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes")
    )
    return sess.select(
        *keys,
        F.col("w.start").alias("session_start"),
        F.col("w.end").alias("session_end"),
        "rows",
        "bytes",
    )
