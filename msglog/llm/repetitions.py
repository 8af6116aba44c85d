"""Stretches of a text that repeat themselves: the same words over and over.

A run is a longest stretch of words that are equal to the words `period` places
on, where no smaller period holds. It must cover LEAST_TIMES periods and
LEAST_WORDS words.

Runs are found by their diagonals: on the diagonal of lag q, word i stands
against word i + q. Lags from s to 2s - 1, for s = 1, 2, 4 and so on, are
searched together. A run of such a period matches itself, shifted by a period,
over at least 3s words, so every stretch of 3s words in that overlap occurs again
one period on. It can't occur in between: two such occurrences would give the
stretch, and with it the run, a smaller period. Each occurrence is therefore
paired with the next one only, and pairs never grow with the square of a
stretch's frequency. On every diagonal, pairs that follow each other extend one
run; how far the lag is covered already decides whether a pair begins another.

All steps run over whole batches of texts. A text never leaves its batch, and
nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglog.llm.shingles import AS_WRITTEN, MIX, chunks, joined, scramble, span_hashes, spans

LEAST_TIMES = 4
LEAST_WORDS = 6
SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def next_places(grams: np.ndarray, usable: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, next place) of every hash in grams that comes again, over the usable places."""
    bits = np.uint64(max(1, len(grams).bit_length()))
    # Sorting hash and place in one number is fast; the few that seem to recur are then compared in full.
    packed = np.sort((grams[usable] >> bits << bits) | usable.astype(np.uint64))
    again = packed[1:] >> bits == packed[:-1] >> bits
    some = np.zeros(len(packed), bool)
    some[1:] |= again
    some[:-1] |= again
    place = np.sort((packed[some] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64))
    place = place[np.argsort(grams[place], kind="stable")]
    same = grams[place[1:]] == grams[place[:-1]]
    return place[:-1][same], place[1:][same]


def find_runs(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, length, period) of every run, by first word and period.
    hashes: the words of all texts; text i has bounds[i] to bounds[i + 1]."""
    found = [np.zeros((3, 0), np.int64)]
    count = np.diff(bounds)
    step = 1
    place = np.arange(len(hashes))
    gram = hashes.copy()
    for k in (1, 2):
        gram[:-k] = scramble(gram[:-k] * MIX + hashes[k:])
    while True:
        long_enough = count >= max(LEAST_WORDS, LEAST_TIMES * step)
        if not long_enough.any():
            break
        keep = np.repeat(long_enough, count)
        place, gram, count = place[keep], gram[keep], count[long_enough]
        size = 3 * step
        ends = np.cumsum(count)
        inside = np.arange(len(gram)) + size <= np.repeat(ends, count)
        first, then = next_places(gram, np.flatnonzero(inside))
        lag = then - first
        text = np.searchsorted(ends, first, "right")
        fits = (lag >= step) & (lag < 2 * step) & (then < ends[text])
        first, lag = first[fits], lag[fits]
        order = np.lexsort((first, lag))
        first, lag = first[order], lag[order]
        begins = np.ones(len(first), bool)
        covered = first[:-1] + 1
        begins[1:] = (lag[1:] != lag[:-1]) | (first[1:] > covered)
        at = np.flatnonzero(begins)
        last = np.concatenate((at[1:], [len(first)]))[: len(at)] - 1
        length = first[last] - first[at] + size + lag[at]
        run = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * lag[at])
        found.append(np.stack((place[first[at[run]]], length[run], lag[at[run]])))
        gram = scramble(gram[:-size] * MIX + gram[size:])
        gram = np.concatenate((gram, np.zeros(size, np.uint64)))
        step *= 2
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def repetitions(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of docs(doc_id, text).

    runs: all runs by start and period, words counted from 0. collapsed: the
    text's words with one space between them, each run cut down to its first
    period. Words are what stands between ASCII white space, exactly as
    written. Null and blank texts have no runs and collapse to an empty text;
    repeated rows come back each. Further columns are not read."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, flat, offsets in chunks(batch.column(1)):
                starts, ends, bounds = spans(flat, offsets, AS_WRITTEN)
                start, length, period = find_runs(span_hashes(flat, starts, ends, AS_WRITTEN), bounds)
                change = np.zeros(len(starts) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                kept = np.cumsum(change[:-1]) == 0
                kept_bounds = np.concatenate(([0], np.cumsum(kept)))[bounds]
                text = np.searchsorted(bounds, start, "right") - 1
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - bounds[text], length, period)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(bounds) - 1),
                        pa.ListArray.from_arrays(np.searchsorted(start, bounds).astype(np.int32), runs),
                        joined(flat, starts[kept], ends[kept], kept_bounds),
                    ],
                    ["doc_id", "runs", "collapsed"],
                )

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(search, SCHEMA)


def run_digests(found: DataFrame) -> DataFrame:
    """What repetitions() found as one narrow row per document: the number of
    runs, the longest one (the first of several, then that of the smallest
    period; nulls without a run) with its exponent in thousandths, and digests of
    all runs and of the collapsed text."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.expr("-longest.start").alias("start"),
        F.expr("longest.length").alias("length"),
        F.expr("-longest.period").alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
