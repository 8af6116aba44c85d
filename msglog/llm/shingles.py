"""Words and word shingles of many texts at once, as 64-bit hashes.

A text is lower-cased in A-Z only and cut into words at ASCII white space
(space and U+0009 to U+000D). A shingle is a run of consecutive words; a text
with fewer words than a shingle has its whole word sequence as its only
shingle, and a text without words has none. Hashes stand for words and
shingles throughout: at 64 bits, two different shingles of a pair of texts
meet by chance about once in 10^13 pairs.

All steps work on flat arrays over a whole batch of texts; there is no Python
work per word or per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at a time; a longer text makes a chunk of its own.
CHUNK_BYTES = 4_000_000
#: Bytes of a chunk whose words are hashed at a time, as that takes some 40 bytes of memory for each; a longer word is hashed alone.
HASHED_BYTES = 100_000

_random = np.random.default_rng(20_240_229)
_BYTES = _random.integers(0, 2**64, 256, np.uint64)


def alphabet(between: bytes, fold_case: bool = True) -> np.ndarray:
    """A weight for every byte: 0 for those between words; a capital letter's is
    the small one's if case is to be ignored."""
    weight = _BYTES.copy()
    weight[list(between)] = 0
    if fold_case:
        weight[65:91] = weight[97:123]
    return weight


_WEIGHT = alphabet(b" \t\n\x0b\x0c\r")
#: The same words with their case kept.
AS_WRITTEN = alphabet(b" \t\n\x0b\x0c\r", fold_case=False)
_STEP = _random.integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = 0x9E3779B97F4A7C15
MIX = np.uint64(_FACTOR)


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finalizer: near inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd factor modulo 2^64 and their inverses, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n >= len(self.up):
            for name, base in (("up", _FACTOR), ("down", pow(_FACTOR, -1, 2**64))):
                factors = np.full(max(n, HASHED_BYTES) + 1, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors))


_powers = _Powers()


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A string array as (index of the first text, its bytes, text offsets),
    in chunks of about CHUNK_BYTES. Nulls are empty texts."""
    texts = texts.fill_null("").cast(pa.large_binary())
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, flat[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def spans(flat: np.ndarray, offsets: np.ndarray, weight: np.ndarray = _WEIGHT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where every word starts and ends, and where each text's words begin (one more at the end)."""
    inside = np.zeros(len(flat) + 1, bool)
    inside[:-1] = (weight != 0)[flat]
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    cut = offsets[:-1][offsets[:-1] < len(flat)]
    opens[cut] = inside[cut]
    starts = np.flatnonzero(opens)
    closes = inside[:-1] & ~inside[1:]
    cut = cut[cut > 0] - 1
    closes[cut] = inside[cut]
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def span_hashes(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray, weight: np.ndarray = _WEIGHT) -> np.ndarray:
    """The hash of every word that spans() found. It depends on the word alone, not on its place."""
    found = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + HASHED_BYTES, "right")))
        part = flat[first : ends[j - 1]]
        _powers.reach(len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(weight[part] * _powers.up[: len(part)], out=total[1:])
        found[i:j] = scramble((total[ends[i:j] - first] - total[starts[i:j] - first]) * _powers.down[starts[i:j] - first])
        i = j
    return found


def words(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and where each text's words begin (one more at the end)."""
    starts, ends, bounds = spans(flat, offsets)
    return span_hashes(flat, starts, ends), bounds


def joined(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> pa.StringArray:
    """Texts made of the words at starts and ends with one space between them.
    Text i has the words bounds[i] to bounds[i + 1]."""
    size = ends - starts + 1
    last = bounds[1:][np.diff(bounds) > 0] - 1
    size[last] -= 1
    end = np.concatenate(([0], np.cumsum(size)))
    made = np.repeat(starts - end[:-1], size) + np.arange(end[-1])
    made = flat[np.minimum(made, len(flat) - 1)] if len(flat) else np.zeros(0, np.uint8)
    space = np.ones(len(size), bool)
    space[last] = False
    made[end[1:][space] - 1] = 32
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(end[bounds].astype(np.int32)), pa.py_buffer(made))


def runs(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of `size` words inside a text, and where each
    text's runs begin. A shorter text gives one run, its whole sequence."""
    counts = np.diff(bounds)
    total = np.zeros(len(hashes), np.uint64)
    for k in range(min(size, len(hashes))):
        total[: len(hashes) - k] += hashes[k:] * _STEP[k]
    short = np.flatnonzero((counts > 0) & (counts < size))
    for n in range(1, size):
        at = bounds[short[counts[short] == n]]
        total[at] = n + sum(hashes[at + k] * _STEP[k] for k in range(n))
    made = np.where(counts < size, np.minimum(counts, 1), counts - size + 1)
    begin = np.concatenate(([0], np.cumsum(made)))
    keep = np.repeat(bounds[:-1] - begin[:-1], made) + np.arange(begin[-1])
    return scramble(total[keep]), begin


def shingle_sets(flat: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of every text, and where each text's begin."""
    found, begin = runs(*words(flat, offsets), size)
    found = found.copy()
    fresh = np.ones(len(found), bool)
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True):
        found[a:b].sort()
    fresh[1:] = found[1:] != found[:-1]
    fresh[begin[:-1][begin[:-1] < len(found)]] = True
    return found[fresh], np.concatenate(([0], np.cumsum(fresh)))[begin]
