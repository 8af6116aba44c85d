"""Passages that occur more than once in a corpus, removed but for the first time.

Documents are parsed against each other by relative Lempel-Ziv factoring: a
text is cut greedily into factors, each as long as some earlier text has the
same words. A factor of WINDOW words or more is a repeated passage. Where one
factor ends, the index is asked again for the words that straddle the boundary,
so that no repeated window is missed between two factors.

No text is compared with every reference block. Each window of WINDOW words has
an anchor, the least of the hashes of its short word runs, and equal windows have
equal anchors. A part is a stretch of windows with one anchor; it goes to the one
block that indexes all parts with that anchor and can only match there. Blocks
hold whole anchors and are of bounded size.

Two things keep an anchor's parts few. Equal parts that lie near each other are
recognised before they are sent, and only the first of them is. And word runs
that are common throughout the corpus are taken as anchors only where a window
has no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglog.llm.shingles import AS_WRITTEN, MIX, chunks, joined, runs, scramble, span_hashes, spans

WINDOW = 20
#: Words of an anchor; a window has REACH of them.
ANCHOR_WORDS = 5
REACH = WINDOW - ANCHOR_WORDS + 1
#: Bytes of a window's hash that are sent. Only windows with equal anchors are compared.
HASH_BYTES = 6
#: Parts that are indexed together, about.
BLOCK_PARTS = 400_000
#: Share of the documents searched for common anchors, the parts from which on an
#: anchor is common, and how many of them are sent to every executor at most.
#: They balance the work and don't change the result.
SAMPLE, COMMON_PARTS, MOST_COMMON = 0.01, 20_000, 2_000_000

#: Rows without a doc_id come after all others.
LAST = (1 << 63) - 1
PARTS = "anchor long, doc long, place long, known int, windows binary"


def anchors(hashes: np.ndarray, bounds: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word, anchor) of every window. common: sorted hashes to avoid."""
    least, _ = runs(hashes, np.array([0, len(hashes)]), ANCHOR_WORDS)
    if len(common):
        at = np.minimum(np.searchsorted(common, least), len(common) - 1)
        least = np.where(common[at] == least, least | np.uint64(1 << 63), least & np.uint64((1 << 63) - 1))
    step = 1
    while step < REACH:
        by = min(step, REACH - step)
        least = np.minimum(least[: max(0, len(least) - by)], least[by:])
        step += by
    first = np.arange(len(hashes))
    first = first[first + WINDOW <= np.repeat(bounds[1:], np.diff(bounds))]
    return first, least[first]


def parts(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """All windows of docs(doc, crc, text) as parts: windows with one anchor that
    follow each other, REACH at most. place: the first one's word number and the
    text's checksum. known: a bit for each window if an equal part stands earlier nearby."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sums = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for at, flat, offsets in chunks(batch.column(2)):
                starts, ends, bounds = spans(flat, offsets, AS_WRITTEN)
                hashes = span_hashes(flat, starts, ends, AS_WRITTEN)
                if len(hashes) < WINDOW:
                    continue
                first, anchor = anchors(hashes, bounds, shared.value)
                if not len(first):
                    continue
                window = runs(hashes, np.array([0, len(hashes)]), WINDOW)[0][first]
                opens = np.ones(len(first), bool)
                opens[1:] = (anchor[1:] != anchor[:-1]) | (first[1:] != first[:-1] + 1)
                opens |= (np.arange(len(first)) - np.maximum.accumulate(np.where(opens, np.arange(len(first)), 0))) % REACH == 0
                begin = np.flatnonzero(opens)
                size = np.diff(np.concatenate((begin, [len(first)])))
                text = np.searchsorted(bounds, first[begin], "right") - 1
                doc, word = ids[at + text], first[begin] - bounds[text]

                # The first and the last window have all words of a part.
                content = scramble(scramble(window[begin] * MIX + window[begin + size - 1]) + size.astype(np.uint64))
                order = np.lexsort((word, doc, content))
                new = np.ones(len(order), bool)
                new[1:] = content[order[1:]] != content[order[:-1]]
                earliest = np.empty(len(order), np.int64)
                earliest[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
                known = (doc != doc[earliest]) | (word != word[earliest])

                sent = np.where(known, 0, size)
                data = np.ascontiguousarray(window[np.repeat(~known, size)]).view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
                ends_at = np.concatenate(([0], np.cumsum(sent))) * HASH_BYTES
                yield pa.RecordBatch.from_arrays(
                    [
                        # Parts that need no comparison go anywhere.
                        pa.array(np.where(known, scramble(content + word.astype(np.uint64) + doc.astype(np.uint64)), anchor[begin]).view(np.int64)),
                        pa.array(doc),
                        pa.array(word << 32 | sums[at + text]),
                        pa.array(np.where(known, (1 << size) - 1, 0), pa.int32()),
                        pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends_at.astype(np.int32)), pa.py_buffer(data.tobytes())]),
                    ],
                    ["anchor", "doc", "place", "known", "windows"],
                )

    return docs.select("doc", "crc", "text").mapInArrow(cut, PARTS)


def common_anchors(docs: DataFrame) -> np.ndarray:
    """Word runs that would gather very many parts, from a sample of docs, as sorted hashes."""
    found = parts(docs.sample(SAMPLE, 5), np.zeros(0, np.uint64)).where("known = 0").groupBy("anchor").count()
    found = found.where(F.col("count") >= SAMPLE * COMMON_PARTS).orderBy(F.desc("count")).limit(MOST_COMMON).toArrow()
    return np.sort(found.column("anchor").to_numpy().view(np.uint64))


def repeated_windows(block: pa.Table) -> np.ndarray:
    """For each part in the block, a bit for each window that occurs earlier."""
    anchor, doc, place, known = (block.column(c).to_numpy() for c in ("anchor", "doc", "place", "known"))
    blobs = block.column("windows").combine_chunks()
    blobs = pa.concat_arrays(blobs.chunks) if isinstance(blobs, pa.ChunkedArray) else blobs
    ends = np.frombuffer(blobs.buffers()[1], np.int32)[blobs.offset : blobs.offset + len(blobs) + 1].astype(np.int64)
    size, data = np.diff(ends) // HASH_BYTES, np.zeros((int(ends[-1] - ends[0]) // HASH_BYTES, 8), np.uint8)
    if not len(data):
        return known
    data[:, :HASH_BYTES] = np.frombuffer(blobs.buffers()[2], np.uint8)[ends[0] : ends[-1]].reshape(-1, HASH_BYTES)
    window = data.view(np.uint64).ravel()

    # The reference: all windows in order of document and place.
    order = np.lexsort((place >> 32, doc))
    count = size[order]
    stop = np.cumsum(count)
    begin = stop - count
    part = np.repeat(order, count)
    within = np.arange(len(window)) - np.repeat(begin, count)
    key = scramble(anchor.view(np.uint64))[part] ^ window[np.repeat((ends[:-1] - ends[0])[order] // HASH_BYTES, count) + within]
    word = (place[part] >> 32) + within
    sorted_ = np.argsort(key, kind="stable")
    new = np.ones(len(key), bool)
    new[1:] = key[sorted_[1:]] != key[sorted_[:-1]]
    index = np.empty(len(key), np.int64)
    index[sorted_] = sorted_[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]

    # All parts are factored side by side, a window at a time: it extends the factor that leads to it or asks the index anew.
    marks = known.astype(np.int64)
    live = np.flatnonzero(count)
    at, stop = begin[live], stop[live]
    source = np.full(len(live), -1)
    while len(at):
        ahead = np.minimum(source + 1, len(key) - 1)
        longer = (source >= 0) & (part[ahead] == part[source]) & (key[ahead] == key[at])
        source = np.where(longer, ahead, index[at])
        earlier = (doc[part[source]] != doc[part[at]]) | (word[source] < word[at])
        marks[part[at]] |= earlier.astype(np.int64) << within[at]
        source = np.where(earlier, source, -1)
        at = at + 1
        live = at < stop
        at, stop, source = at[live], stop[live], source[live]
    return marks


def factored(sent: DataFrame) -> DataFrame:
    """(doc, place, repeated): parts that hold windows which occur earlier."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            # A block ends where an anchor does.
            if sum(map(len, held)) >= BLOCK_PARTS:
                table = pa.Table.from_batches(held)
                anchor = table.column("anchor").to_numpy()
                end = int(np.searchsorted(anchor, anchor[-1]))
                if end:
                    yield table.slice(0, end)
                    held = table.slice(end).to_batches()
        if held:
            yield pa.Table.from_batches(held)

    def factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            marks = repeated_windows(block)
            hit = np.flatnonzero(marks)
            columns = [pa.array(block.column(c).to_numpy()[hit]) for c in ("doc", "place")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(marks[hit], pa.int32())], ["doc", "place", "repeated"])

    return sent.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(factor, "doc long, place long, repeated int")


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row of docs(doc_id, text).

    text: the words of the document, with one space between them, less each word
    in a window of WINDOW words that also begins earlier: in a document with a
    smaller doc_id, or further ahead in the same one. Windows are judged on the
    texts as given, not on what is left of them. Words are what stands between
    ASCII white space, exactly as written. Null, blank and short texts lose
    nothing. Rows with the same doc_id are versions of one document: what stands
    at the same place in two of them doesn't repeat. Rows without a doc_id come
    last in order, as versions of one document. Further columns are not read."""
    text = F.col("text").cast("string")
    known = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"),
        F.coalesce(F.crc32(text.cast("binary")), F.lit(0)).alias("crc"),
        text.alias("text"),
    )
    found = factored(parts(known, common_anchors(known)))
    found = found.distinct().withColumn("crc", F.col("place").bitwiseAND(0xFFFFFFFF))
    marks = found.groupBy("doc", "crc").agg(F.collect_list(F.struct(F.shiftright("place", 32).cast("int").alias("word"), "repeated")).alias("marks"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            reach = np.asarray(lists.offsets)
            fields = lists.values
            word, repeated = (np.asarray(fields.field(k)).astype(np.int64) for k in (0, 1))
            for at, flat, offsets in chunks(batch.column(1)):
                starts, ends, bounds = spans(flat, offsets, AS_WRITTEN)
                n = len(bounds) - 1
                own = slice(reach[at], reach[at + n])
                first = word[own] + np.repeat(bounds[:-1], np.diff(reach[at : at + n + 1]))
                change = np.zeros(len(starts) + 1, np.int64)
                for k in range(REACH):
                    hit = first[repeated[own] >> k & 1 == 1] + k
                    change += np.bincount(hit, minlength=len(change)) - np.bincount(hit + WINDOW, minlength=len(change))
                kept = np.cumsum(change[:-1]) == 0
                kept_bounds = np.concatenate(([0], np.cumsum(kept)))[bounds]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, n),
                        pa.array(np.diff(bounds)),
                        pa.array(np.diff(bounds) - np.diff(kept_bounds)),
                        joined(flat, starts[kept], ends[kept], kept_bounds),
                    ],
                    ["doc_id", "n_words", "n_removed", "text"],
                )

    both = known.join(marks, ["doc", "crc"], "left").select("doc_id", "text", F.coalesce("marks", F.expr("array()").cast("array<struct<word: int, repeated: int>>")).alias("marks"))
    return both.mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string")
