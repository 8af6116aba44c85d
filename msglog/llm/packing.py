"""Packing token ids into rows of fixed length for training.

Documents are encoded; one longer than a row is split into full rows and a
rest, so that no token is lost. Pieces are then packed longest first, each into
the row whose free room fits it best. A segment tree over the possible amounts
of room finds that row in logarithmic time.

Packing runs over blocks of pieces as they lie in the table, without a shuffle.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that is encoded at a time.
LONG_SPACE = 50_000
SPACES = re.compile(rf"(\s{{{LONG_SPACE}}})")
#: Tokens that are packed together at a time, about.
BLOCK_TOKENS = 2_000_000
SCHEMA = (
    "pack_id long, n_tokens int, input_ids array<int>, position_ids array<int>, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_starts array<long>"
)


class RoomTree:
    """Which amounts of free room some row has, as a segment tree over 0 to top."""

    def __init__(self, top: int) -> None:
        self.leaves = 1 << top.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, change: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += change
            at //= 2

    def least(self, room: int) -> int | None:
        """The smallest amount of at least `room` that some row has."""
        at = room + self.leaves
        if self.count[at]:
            return room
        while at > 1 and (at % 2 or not self.count[at + 1]):
            at //= 2
        if at <= 1:
            return None
        at += 1
        while at < self.leaves:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        return at - self.leaves


def best_fit(lengths: Iterable[int], size: int) -> list[list[int]]:
    """Rows of indexes into lengths (all 1 to size), each row's sum at most size."""
    lengths = list(lengths)
    rows: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    tree = RoomTree(size)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        room = tree.least(lengths[i])
        if room is None:
            row, room = len(rows), size
            rows.append([])
        else:
            row = by_room[room].pop()
            tree.add(room, -1)
        rows[row].append(i)
        if left := room - lengths[i]:
            by_room.setdefault(left, []).append(row)
            tree.add(left, 1)
    return rows


@functools.cache
def encoding(ranks_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ids(encoder: tiktoken.Encoding, text: str | None) -> list[int]:
    """The text's token ids. The encoder's pattern fails on very long white space,
    which is therefore encoded in stretches of LONG_SPACE."""
    if text is None or len(text) <= LONG_SPACE:
        return encoder.encode_ordinary(text or "")
    return list(chain.from_iterable(map(encoder.encode_ordinary, SPACES.split(text))))


def count_tokens(ranks_file: bytes) -> Callable[[Column | str], Column]:
    """A column function that counts a text's tokens; a null has none."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encoder = encoding(ranks_file)
        return texts.map(lambda text: len(token_ids(encoder, text)))

    return count


def packed(pieces: list[tuple[int | None, int, np.ndarray]], size: int, first_id: int, pad: int) -> pa.RecordBatch:
    """One row per pack from pieces (doc_id, place in the document, ids)."""
    rows = best_fit((len(p[2]) for p in pieces), size)
    ids = np.full((len(rows), size), pad, np.int32)
    places = np.zeros((len(rows), size), np.int32)
    ends, docs, starts, used = [], [], [], []
    for k, row in enumerate(rows):
        at = 0
        ends.append([0])
        for i in row:
            n = len(pieces[i][2])
            ids[k, at : at + n] = pieces[i][2]
            places[k, at : at + n] = np.arange(n)
            at += n
            ends[-1].append(at)
        used.append(at)
        docs.append([pieces[i][0] for i in row])
        starts.append([pieces[i][1] for i in row])
    bounds = np.arange(len(rows) + 1, dtype=np.int32) * size
    return pa.RecordBatch.from_arrays(
        [
            pa.array(first_id + np.arange(len(rows))),
            pa.array(used, pa.int32()),
            pa.ListArray.from_arrays(bounds, ids.ravel()),
            pa.ListArray.from_arrays(bounds, places.ravel()),
            pa.array(ends, pa.list_(pa.int32())),
            pa.array(docs, pa.list_(pa.int64())),
            pa.array(starts, pa.list_(pa.int64())),
        ],
        ["pack_id", "n_tokens", "input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_starts"],
    )


def pack(docs: DataFrame, ranks_file: bytes, size: int = 2048, end_id: int = 50256) -> DataFrame:
    """Rows of `size` token ids from docs(doc_id, text): a matrix by input_ids.

    ranks_file: the content of a .tiktoken file. Each document ends with end_id,
    which also fills the rest of a row beyond n_tokens. cu_seqlens: where the
    row's segments begin and end; position_ids begin anew at 0 in each.
    doc_ids and doc_starts: the document of each segment, and the place of its
    first token in that document. A null or empty text is just its end_id.
    Repeated rows are packed each. pack_id is unique within a result."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(shared.value)
        next_id = TaskContext.get().partitionId() << 40
        pieces, held = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*token_ids(encoder, text.as_py()), end_id], np.int32)
                pieces += [(doc, at, ids[at : at + size]) for at in range(0, len(ids), size)]
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    made = packed(pieces, size, next_id, end_id)
                    next_id, pieces, held = next_id + len(made), [], 0
                    yield made
        if pieces:
            yield packed(pieces, size, next_id, end_id)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, SCHEMA)


def matrices(packs: DataFrame) -> DataFrame:
    """Packed rows in binary form for training: (pack_ids, input_ids,
    position_ids, cu_seqlens, segments), a block of rows each.

    The binary columns hold little-endian 32-bit integers, as numpy.frombuffer
    reads them: the ids and positions are matrices with a row for each pack, cu_seqlens the
    segment bounds of all rows one after the other, segments how many bounds each
    row has. Written as a table, a set is whole or absent."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = lambda column: np.asarray(column.flatten()).astype("<i4").tobytes()
        for batch in batches:
            if batch.num_rows:
                bounds = batch.column("cu_seqlens")
                counts = np.asarray(bounds.value_lengths()).astype("<i4").tobytes()
                values = [flat(batch.column("input_ids")), flat(batch.column("position_ids")), flat(bounds), counts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("pack_id").to_pylist()]), *(pa.array([v], pa.binary()) for v in values)],
                    ["pack_ids", "input_ids", "position_ids", "cu_seqlens", "segments"],
                )

    schema = "pack_ids array<long>, input_ids binary, position_ids binary, cu_seqlens binary, segments binary"
    return packs.select("pack_id", "input_ids", "position_ids", "cu_seqlens").mapInArrow(join, schema)
