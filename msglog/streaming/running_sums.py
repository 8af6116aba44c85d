"""Window sums of a running stream that lose no message.

A watermark drops what comes after its window has closed, and a backlog whose
files are read out of time order looks late to it. Here every micro-batch's sums
are stored instead. The stream catches up with its input, in as many batches as
it takes, and only then are windows closed: those that end by the latest arrival
minus the delay. A message that comes even later is given out as one more sum of
its window, so the sums given out always add up to the batch job's. Where every
window must be given out only once, such messages can be dropped instead.

Each step writes folders of its own and becomes valid by one entry in a small
table. Whatever breaks off before that is done again, and nothing twice.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglog.functions.timefn import MICROS, check_window_seconds
from msglog.sources.tables import read_or_empty

SUMS = "window_start timestamp, window_end timestamp, key string, total long"
BATCH_SUMS = f"{SUMS}, newest long"
BATCHES = "batch long, folder string"
ROUNDS = "round long, folder string, batch long, until long"
SENT = "round long"

log = logging.getLogger(__name__)


class RunningSums:
    """Sums of a stream of rows(arrival_ts, key, number) per key and tumbling window.

    All state lies below root; a new object on the same root goes on where the
    last one stopped. Rows without an arrival time are in no window. With
    drop_late, what comes after its window was closed is dropped, and logged."""

    def __init__(self, rows: DataFrame, seconds: int, delay_seconds: int, root: str, drop_late: bool = False):
        self.rows, self.seconds, self.delay, self.root = rows, check_window_seconds(seconds), delay_seconds, root
        self.drop_late = drop_late
        self.spark = rows.sparkSession

    def _read(self, name: str, schema: str) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/{name}", schema)

    def _enter(self, name: str, schema: str, *values: object) -> None:
        self.spark.createDataFrame([values], schema).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")

    def _store(self, batch: DataFrame, number: int) -> None:
        if not self._read("batches", BATCHES).where(F.col("batch") == number).isEmpty():
            return
        folder = uuid.uuid4().hex
        sums = batch.groupBy(F.window("arrival_ts", f"{self.seconds} seconds").alias("w"), "key").agg(
            F.sum(F.col("number").cast("long")).alias("total"), F.max(F.unix_micros("arrival_ts")).alias("newest")
        )
        sums.select("w.start", "w.end", "key", "total", "newest").toDF("window_start", "window_end", "key", "total", "newest").write.parquet(f"{self.root}/sums/{folder}")
        self._enter("batches", BATCHES, number, folder)

    def catch_up(self, close_all: bool = False) -> None:
        """Read all waiting input, then close the windows that are due, or all of them."""
        query = self.rows.writeStream.foreachBatch(self._store).option("checkpointLocation", f"{self.root}/checkpoint")
        query = query.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception():
            raise query.exception()
        last = self._read("rounds", ROUNDS).orderBy(F.desc("round")).first()
        done = last.batch if last else -1
        new = self._read("batches", BATCHES).where(F.col("batch") > done).orderBy("batch").collect()
        if not new and not (close_all and last):
            return
        sums = self.spark.read.schema(BATCH_SUMS).parquet(*(f"{self.root}/sums/{r.folder}" for r in new)) if new else self.spark.createDataFrame([], BATCH_SUMS)
        newest = sums.agg(F.max("newest")).first()[0]
        times = [t for t in (last and last.until, newest and newest - self.delay * MICROS) if t is not None]
        until = max(times, default=None)
        pending = sums.drop("newest")
        if self.drop_late and last and last.until is not None:
            late = F.unix_micros("window_end") <= last.until
            if dropped := pending.where(late).count():
                log.warning("sums of %d keys came after their window had closed and were dropped", dropped)
            pending = pending.where(~late)
        if last:
            pending = pending.union(self._read(f"given/{last.folder}/open", SUMS))
        pending = pending.groupBy("window_start", "window_end", "key").agg(F.sum("total").alias("total"))
        due = F.lit(True) if close_all else F.coalesce(F.unix_micros("window_end") <= F.lit(until).cast("long"), F.lit(False))
        folder = uuid.uuid4().hex
        pending.where(due).write.parquet(f"{self.root}/given/{folder}/closed")
        pending.where(~due).write.parquet(f"{self.root}/given/{folder}/open")
        self._enter("rounds", ROUNDS, last.round + 1 if last else 0, folder, new[-1].batch if new else done, until)

    def not_sent(self) -> Iterator[tuple[str, DataFrame]]:
        """(folder, sums) of the closings whose sums the caller has not yet dealt
        with. Each counts as dealt with when the next one is asked for."""
        rounds = self._read("rounds", ROUNDS).join(self._read("sent", SENT), "round", "left_anti")
        for r in rounds.orderBy("round").collect():
            yield r.folder, self._read(f"given/{r.folder}/closed", SUMS)
            self._enter("sent", SENT, r.round)

    def given_out(self) -> DataFrame:
        """(window_start, window_end, key, total) of all windows closed so far."""
        folders = [r.folder for r in self._read("rounds", ROUNDS).collect()]
        if not folders:
            return self.spark.createDataFrame([], SUMS)
        given = self.spark.read.schema(SUMS).parquet(*(f"{self.root}/given/{f}/closed" for f in folders))
        return given.groupBy("window_start", "window_end", "key").agg(F.sum("total").alias("total"))


def follow(sums: RunningSums, send: Callable[[str, DataFrame], None], every: float | None = None) -> None:
    """Catch up and hand each closing's sums to send, once, or again and again
    with `every` seconds between until the process is stopped. Sums that were not
    dealt with when an earlier run broke off come first."""
    while True:
        sums.catch_up()
        for folder, closed in sums.not_sent():
            send(folder, closed)
        if not every:
            return
        time.sleep(every)
