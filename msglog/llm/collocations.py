"""Phrases whose words stand together more often than chance would have it.

Frequent phrases are mined level by level. By the Apriori rule a phrase of k
words can only be frequent if its first and its last k - 1 words are, so only
where two frequent phrases overlap does the text hold a candidate. The frequent
phrases of the last level go to the executors as a double-array trie. All word
positions of a batch of texts advance through it side by side, a word at a time;
neighbouring positions that both end in accepting states are an occurrence of a
candidate. Occurrences are counted in each batch and summed over all.

A trie holds at most BLOCK_PHRASES phrases; more are searched in several passes.
Languages share a trie, as a word's symbol depends on its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msglog.llm.shingles import MIX, alphabet, chunks, joined, scramble, span_hashes, spans
from msglog.llm.tables import written

BREAKS = b".,;:!?\n\x0b\x0c\r"
WORDS = alphabet(b" \t" + BREAKS)
LONGEST = 5
#: Phrases that one trie holds.
BLOCK_PHRASES = 1_000_000
#: Parts of a language whose phrases are ranked on their own first.
PARTS = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.isin(np.arange(256), list(BREAKS))


class Trie:
    """Phrases of equal length, as a double array over the hexadecimal digits of
    their words' numbers: from state s, digit d leads to slot base[s] + d if that
    slot's owner is s. States are slots; slot 0 is the root."""

    def __init__(self, phrases: np.ndarray) -> None:
        """phrases: one row of word symbols for each phrase, all different."""
        self.symbols = np.unique(phrases)
        self.digits = max(1, -(-len(self.symbols).bit_length() // 4))
        number = np.searchsorted(self.symbols, phrases)
        path = np.stack([number[:, w] >> 4 * d & 15 for w in range(phrases.shape[1]) for d in reversed(range(self.digits))], axis=1)
        order = np.lexsort(path.T[::-1])
        path = path[order]

        # Nodes in order of depth: each one's parent and the digit that leads to it. Node 0 is the root.
        node = np.zeros(len(path), np.int64)
        parents, steps = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        made = 1
        for depth in range(path.shape[1]):
            new = np.ones(len(path), bool)
            new[1:] = (node[1:] != node[:-1]) | (path[1:, depth] != path[:-1, depth])
            parents.append(node[new])
            steps.append(path[new, depth])
            node = made + np.cumsum(new) - 1
            made += int(new.sum())
        parent, step = np.concatenate(parents), np.concatenate(steps)

        # A node with several children has 16 slots of its own; an only child takes any free slot.
        children = np.bincount(parent, minlength=made)
        several = np.flatnonzero(children > 1)
        base = np.zeros(made, np.int64)
        base[several] = 16 * np.arange(1, len(several) + 1)
        slot = np.zeros(made, np.int64)
        slot[1:] = base[parent] + step
        alone = np.flatnonzero(children[parent] == 1) + 1
        room = 16 * (len(several) + 2) + len(alone)
        free = np.ones(room, bool)
        free[slot[np.flatnonzero(children[parent] > 1) + 1]] = False
        free[:16] = False
        slot[alone] = np.flatnonzero(free)[: len(alone)]
        base[parent[alone - 1]] = slot[alone] - step[alone - 1]
        self.base = np.zeros(room + 16, np.int32)
        self.owner = np.full(room + 16, -1, np.int32)
        self.phrase = np.full(room + 16, -1, np.int32)
        self.base[slot] = base
        self.owner[slot[1:]] = slot[parent]
        self.phrase[slot[node]] = order
        self.length = phrases.shape[1]

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Each word's place in symbols, or -1."""
        number = np.minimum(np.searchsorted(self.symbols, words), len(self.symbols) - 1)
        number[self.symbols[number] != words] = -1
        return number

    def find(self, number: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """The number of the phrase that begins at each position, or -1, from the
        words' numbers. A phrase lies within one piece."""
        at = np.flatnonzero(number[: max(0, len(number) - self.length + 1)] >= 0)
        at = at[piece[at] == piece[at + self.length - 1]]
        state = np.zeros(len(at), np.int64)
        for w in range(self.length):
            known = number[at + w] >= 0
            at, state = at[known], state[known]
            for d in reversed(range(self.digits)):
                slot = self.base[state] + (number[at + w] >> 4 * d & 15)
                there = self.owner[slot] == state
                at, state = at[there], slot[there]
        found = np.full(len(number), -1, np.int64)
        found[at] = self.phrase[state]
        return found


def _symbols(flat: np.ndarray, offsets: np.ndarray, language: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, end, text, symbol, piece) of every word. language: a hash for each text."""
    starts, ends, bounds = spans(flat, offsets, WORDS)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    symbol = scramble(span_hashes(flat, starts, ends, WORDS) ^ scramble(language.view(np.uint64) + MIX)[text])
    return starts, ends, text, symbol, np.cumsum(_BREAK[flat])[starts] + text if len(starts) else starts


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, symbol, word, n) over texts(lang, language, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = batch.column(1).to_numpy()
            for first, flat, offsets in chunks(batch.column(2)):
                starts, ends, text, symbol, _ = _symbols(flat, offsets, language[first : first + len(offsets) - 1])
                found, at, n = np.unique(symbol, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(first + text[at])),
                        pa.array(found.view(np.int64)),
                        joined(_LOWER[flat], starts[at], ends[at], np.arange(len(at) + 1)),
                        pa.array(n),
                    ],
                    ["lang", "symbol", "word", "n"],
                )

    return texts.mapInArrow(count, "lang string, symbol long, word string, n long").groupBy("lang", "symbol", "word").agg(F.sum("n").alias("n"))


def longer_phrases(texts: DataFrame, phrases: DataFrame, least: int) -> DataFrame:
    """(key, symbol, n): phrases of one more word than `phrases`(key, symbols) that
    occur `least` times, as the key of their beginning and their last word."""
    blocks = phrases.count() // BLOCK_PHRASES + 1
    made = None
    for block in range(blocks):
        table = phrases.where(F.pmod("key", F.lit(blocks)) == block).select("key", "symbols").toArrow()
        if not len(table):
            continue
        keys = table.column("key").to_numpy()
        words = np.concatenate([np.asarray(c.flatten()) for c in table.column("symbols").chunks]).view(np.uint64).reshape(len(keys), -1)
        shared = texts.sparkSession.sparkContext.broadcast((keys, Trie(words)))
        if blocks == 1:
            return _numbered_candidates(texts, shared, least)
        counted = _candidates(texts, shared)
        made = counted if made is None else made.union(counted)
    if made is None:
        return phrases.selectExpr("key", "key symbol", "key n").limit(0)
    return made.groupBy("key", "symbol").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _matches(batches: Iterator[pa.RecordBatch], trie: Trie) -> Iterator[tuple[np.ndarray, ...]]:
    """For each chunk of texts: the symbol and number of every word, the number of
    the phrase that begins there, and where another word of its piece follows it."""
    for batch in batches:
        language = batch.column(1).to_numpy()
        for first, flat, offsets in chunks(batch.column(2)):
            _, _, _, symbol, piece = _symbols(flat, offsets, language[first : first + len(offsets) - 1])
            number = trie.numbers(symbol)
            phrase = trie.find(number, piece)
            at = np.flatnonzero(phrase[: max(0, len(phrase) - trie.length)] >= 0)
            yield symbol, number, phrase, at[piece[at] == piece[at + trie.length]]


def _numbered_candidates(texts: DataFrame, shared, least: int) -> DataFrame:
    """longer_phrases with all phrases in one trie. As the rest of a candidate is
    frequent too, the trie knows its last word. So a candidate is counted as one
    number, which makes short rows to sort and shuffle, and only the frequent
    ones get their key and symbol back."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, trie = shared.value
        for _, number, phrase, at in _matches(batches, trie):
            at = at[phrase[at + 1] >= 0]
            candidate, n = np.unique(phrase[at] * len(trie.symbols) + number[at + trie.length], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(candidate), pa.array(n)], ["candidate", "n"])

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, trie = shared.value
        for batch in batches:
            phrase, last = np.divmod(batch.column(0).to_numpy(), len(trie.symbols))
            yield pa.RecordBatch.from_arrays([pa.array(keys[phrase]), pa.array(trie.symbols[last].view(np.int64)), batch.column(1)], ["key", "symbol", "n"])

    counts = texts.mapInArrow(count, "candidate long, n long").groupBy("candidate").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least).mapInArrow(named, "key long, symbol long, n long")


def _candidates(texts: DataFrame, shared) -> DataFrame:
    """(key, symbol, n) where phrases of a trie that holds only some are followed by any word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, trie = shared.value
        for symbol, _, phrase, at in _matches(batches, trie):
            last = symbol[at + trie.length]
            candidate = scramble(phrase[at].view(np.uint64) * MIX ^ last)
            _, one, n = np.unique(candidate, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys[phrase[at[one]]]), pa.array(last[one].view(np.int64)), pa.array(n)], ["key", "symbol", "n"])

    return texts.mapInArrow(count, "key long, symbol long, n long")


def frequent_phrases(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to LONGEST words that occur `least` times, as (lang, words, n), and (lang, total) words."""
    counts = written(word_counts(texts), "words")
    words = written(counts.where(F.col("n") >= least), "phrases")
    levels = [words.select("lang", F.array("word").alias("words"), F.array("symbol").alias("symbols"), F.col("symbol").alias("key"), "n")]
    last = words.select("symbol", "word")
    for _ in range(1, LONGEST):
        begin = levels[-1].drop("n")
        found = longer_phrases(texts, begin, least).join(begin, "key").join(last, "symbol")
        grown = found.select(
            "lang",
            F.concat("words", F.array("word")).alias("words"),
            F.concat("symbols", F.array("symbol")).alias("symbols"),
            F.xxhash64("key", "symbol").alias("key"),
            "n",
        )
        levels.append(written(grown, "phrases"))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.union(level)
    return phrases.select("lang", "words", "n"), counts.groupBy("lang").agg(F.sum("n").alias("total"))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the `top` phrases of each language.

    Reads docs(text, lang). Texts are lower-cased in A-Z and cut into pieces at
    line ends and the marks . , ; : ! ? and pieces into words at spaces and tabs.
    A phrase has 2 to LONGEST words of one piece and occurs a >= `least` times,
    overlaps included. Cut in two, its parts occur l and r times among the
    language's n words: the score is floor(1000 a n / (l r)) at the cut where that
    is least, the first of several. A phrase that never occurs outside some longer
    frequent phrase is left out. Ties go by a, then by the phrase's bytes. Null
    texts are empty, null languages are "und", repeated rows count each."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    texts = texts.select("lang", F.xxhash64("lang").alias("language"), "text")
    phrases, totals = frequent_phrases(texts, least)
    named = phrases.select("lang", F.array_join("words", " ").alias("phrase"), F.size("words").alias("length"), "words", F.col("n").alias("a"))
    known = named.select("lang", "phrase", "a")
    long = named.where("length > 1")

    part = lambda begin, length: F.array_join(F.slice("words", begin, length), " ")
    inside = long.where("length > 2").select("lang", "a", F.explode(F.array(part(1, F.col("length") - 1), part(2, F.col("length") - 1))).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = long.join(inside, ["lang", "phrase"], "left").where("within is null or within < a")

    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(1, F.col("cut")).alias("head"), part(F.col("cut") + 1, F.col("length") - F.col("cut")).alias("tail"))
    scored = (
        cuts.join(known.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l")), ["lang", "head"])
        .join(known.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r")), ["lang", "tail"])
        .join(totals.withColumnRenamed("total", "n"), "lang")
        .withColumn("score", F.expr("(1000 * cast(a as decimal(18, 0)) * cast(n as decimal(18, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"))
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
        .select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score")
    )
    # A language's best are among the best of its parts, so that no task ranks all its phrases.
    place = lambda *by: F.row_number().over(Window.partitionBy("lang", *by).orderBy(F.desc("score"), F.desc("a"), "phrase"))
    parts = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    best = scored.withColumn("part", parts).withColumn("rank", place("part")).where(F.col("rank") <= top)
    best = best.withColumn("rank", place()).where(F.col("rank") <= top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
