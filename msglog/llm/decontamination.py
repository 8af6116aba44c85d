"""Benchmark items leaked into documents, exact or edited.

Rare runs of a few words of the items are the seeds. A run is common if many
items have it, or if many different words follow it in the documents: copies of
an item have the same words after each run, so an item's own runs stay rare
however many documents leak it. Two thirds of an item's runs, the rarest, are
seeds in any case. Where a document holds a seed and the passage around it has
enough of the item's words, it is aligned with the item by the Smith-Waterman
method, which finds edited copies as well. A document leaks an item if the
alignment's score comes near that of a full copy.

Items go to the documents in blocks of bounded size; documents are read where
they lie and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglog.llm.shingles import chunks, runs, words
from msglog.llm.tables import by_ids, written

SEED_WORDS = 3
#: Least score of an alignment, as a share of a full copy's.
LEAST_SCORE = 0.6
MATCH, OTHER_WORD, GAP = 1.0, -0.5, -0.5
#: Characters of benchmark text that are sent to the executors at a time.
BLOCK_CHARS = 20_000_000
#: A run is common beyond so many items or next words. The share of an item's runs that stay seeds even so.
COMMON, KEPT_SHARE = 16, 2 / 3
#: Alignments that are computed side by side, and the words of their passages together.
TOGETHER, TOGETHER_WORDS = 256, 200_000


class Seeds:
    """Items as arrays of word hashes, and where each seed lies in them."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        self.ids = np.array(ids, np.int64)
        self.items: list[np.ndarray] = []
        seeds, items, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, flat, offsets in chunks(pa.array(texts, pa.string())):
            hashes, bounds = words(flat, offsets)
            made, begin = runs(hashes, bounds, SEED_WORDS)
            item = np.repeat(np.arange(len(bounds) - 1), np.diff(begin))
            whole = np.diff(bounds)[item] >= SEED_WORDS
            seeds.append(made[whole])
            items.append(item[whole] + len(self.items))
            places.append((np.arange(len(made)) - begin[item])[whole])
            self.items += [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        self._keep(np.concatenate(seeds), np.concatenate(items), np.concatenate(places))

    def _keep(self, seed: np.ndarray, item: np.ndarray, at: np.ndarray) -> None:
        order = np.lexsort((at, item, seed))
        self.seed, self.item, self.at = seed[order], item[order], at[order]

    def keep_rare(self, followed: dict[int, int]) -> None:
        """Drop common runs. followed: how many different words come after a run, where they are many."""
        known, number, rows = np.unique(self.seed, return_inverse=True, return_counts=True)
        commonness = np.maximum(rows, [followed.get(x, 0) for x in known.view(np.int64).tolist()])[number] if len(known) else rows
        order = np.lexsort((commonness, self.item))
        counts = np.bincount(self.item, minlength=len(self.items))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
        keep = (commonness <= COMMON) | (rank < KEPT_SHARE * counts[self.item])
        self._keep(self.seed[keep], self.item[keep], self.at[keep])

    def hits(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For runs of words: (index of the run, index of the seed), every match."""
        if not len(self.seed):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        low = np.searchsorted(self.seed, found)
        run = np.flatnonzero(self.seed[np.minimum(low, len(self.seed) - 1)] == found)
        low = low[run]
        many = np.searchsorted(self.seed, found[run], "right") - low
        return np.repeat(run, many), np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Best local alignment score of each item with its passage."""
    height, width = max(map(len, items)), max(map(len, passages))
    item, passage = np.zeros((len(items), height), np.uint64), np.ones((len(items), width), np.uint64)
    for k, (a, b) in enumerate(zip(items, passages)):
        item[k, : len(a)], passage[k, : len(b)] = a, b
    slope = -GAP * np.arange(1, width + 1)
    row, best = np.zeros((len(items), width + 1)), np.zeros(len(items))
    for i in range(height):
        step = row[:, :-1] + np.where(passage == item[:, i, None], MATCH, OTHER_WORD)
        step = np.maximum(np.maximum(step, row[:, 1:] + GAP), 0)
        # A gap in the item carries a score to the right, less by GAP a word.
        row[:, 1:] = np.maximum.accumulate(step + slope, axis=1) - slope
        best = np.maximum(best, row.max(axis=1))
    return best


def has_words(item: np.ndarray, passage: np.ndarray) -> bool:
    """Whether the passage has enough of the item's words for LEAST_SCORE. No
    alignment scores more than the words that match."""
    there = set(passage.tolist())
    return sum(w in there for w in item.tolist()) >= LEAST_SCORE * len(item)


def _passages(item: np.ndarray, start: np.ndarray, reach: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(item, first, last) word of the stretches that an item's seeds point to, overlapping ones joined."""
    order = np.lexsort((start, item))
    now = None
    for i, a, b in zip(item[order].tolist(), (start - reach)[order].tolist(), (start + 2 * reach)[order].tolist()):
        if now and now[0] == i and a <= now[2] and b - now[1] <= 8 * (b - a):
            now = (i, now[1], max(b, now[2]))
        else:
            if now:
                yield now
            now = (i, a, b)
    if now:
        yield now


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score): the items that each document leaks, with the best
    alignment's share of a full copy's score.

    Reads docs(doc_id, text) and benchmark(item_id, text). Null texts leak
    nothing; items of fewer than SEED_WORDS words can't be told from ordinary
    prose and are not looked for. Repeated documents are reported each, repeated
    items once per item_id."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).where("item_id is not null and text is not null").distinct()
    sized = items.withColumn("chars", F.length("text"))
    blocks = int((sized.agg(F.sum("chars")).first()[0] or 0) // BLOCK_CHARS) + 1
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        seeds = Seeds([r[0] for r in part], [r[1] for r in part])
        seeds.keep_rare(_followed(texts, spark.sparkContext.broadcast(np.unique(seeds.seed))))
        made = _aligned(texts, spark.sparkContext.broadcast(seeds))
        found = made if found is None else found.union(made)
    return found


def _followed(texts: DataFrame, shared) -> dict[int, int]:
    """How many different words come after each of the shared runs, where they are
    more than COMMON. There are no more entries than runs in a block of items."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = shared.value
        for batch in batches:
            for _, flat, offsets in chunks(batch.column(0)):
                if not len(seeds):
                    continue
                hashes, bounds = words(flat, offsets)
                made = runs(hashes, np.array([0, len(hashes)]), SEED_WORDS)[0][: max(0, len(hashes) - SEED_WORDS)]
                at = np.flatnonzero(seeds[np.minimum(np.searchsorted(seeds, made), len(seeds) - 1)] == made)
                at = at[np.searchsorted(bounds, at, "right") == np.searchsorted(bounds, at + SEED_WORDS, "right")]
                pairs = np.unique(np.stack((made[at], hashes[at + SEED_WORDS])), axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["seed", "next"])

    pairs = texts.select("text").mapInArrow(search, "seed long, next long").distinct()
    return dict(pairs.groupBy("seed").count().where(F.col("count") > COMMON).collect())


def _aligned(texts: DataFrame, shared) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = shared.value
        size = np.array([len(x) for x in seeds.items], np.int64)
        for batch in batches:
            for first, flat, offsets in chunks(batch.column(1)):
                hashes, bounds = words(flat, offsets)
                made, begin = runs(hashes, bounds, SEED_WORDS)
                run, seed = seeds.hits(made)
                doc = np.searchsorted(begin, run, "right") - 1
                start = run - begin[doc] - seeds.at[seed]
                todo = []
                cuts = np.flatnonzero(np.diff(doc)) + 1
                for part in np.split(np.arange(len(doc)), cuts) if len(doc) else ():
                    d = doc[part[0]]
                    own = hashes[bounds[d] : bounds[d + 1]]
                    item = seeds.item[seed[part]]
                    for i, a, b in _passages(item, start[part], size[item]):
                        passage = own[max(0, a) : b]
                        if has_words(seeds.items[i], passage):
                            todo.append((d, i, passage))
                todo.sort(key=lambda x: (-len(x[2]), -len(seeds.items[x[1]])))
                best: dict[tuple[int, int], float] = {}
                while todo:
                    n = max(1, min(TOGETHER, TOGETHER_WORDS // len(todo[0][2])))
                    group, todo = todo[:n], todo[n:]
                    for (d, i, _), score in zip(group, align([seeds.items[i] for _, i, _ in group], [p for _, _, p in group])):
                        share = score / (MATCH * size[i])
                        key = (int(d), int(seeds.ids[i]))
                        if share >= LEAST_SCORE:
                            best[key] = max(share, best.get(key, 0))
                rows = sorted(best)
                at = pa.array([d for d, _ in rows], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first).take(at), pa.array([i for _, i in rows], pa.int64()), pa.array([best[r] for r in rows], pa.float64())],
                    ["doc_id", "item_id", "score"],
                )

    return texts.mapInArrow(search, "doc_id long, item_id long, score double")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs that leak no item. Rows with a null doc_id stay."""
    leaking = written(leaks(docs, benchmark).where("doc_id is not null").select("doc_id").distinct(), "leaks")
    return by_ids(docs, leaking, "left_anti").select(*docs.columns)
