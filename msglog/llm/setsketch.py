"""SetSketch: a mergeable, locality-sensitive summary of a set.

Each of m registers holds the minimum, over the elements of the set, of an
exponentially distributed value that element and register determine, stored
as a small integer on an exponential scale and truncated to its range. The
union of two sets has the register-wise maximum. Registers of two sets agree
more often the more alike the sets are, so bands of registers find candidate
pairs, and the numbers of greater, smaller and equal registers together give
a maximum-likelihood estimate of the Jaccard similarity.

An element's values for all registers come from one Poisson process: points
arrive at rate m and each falls on a random register; the first point on a
register is its value there. Points beyond the largest current minimum can't
change a register, so most elements need only one or two of them.
"""

from __future__ import annotations

import numpy as np

from msglog.llm.shingles import MIX, scramble

BASE = 1.001
TOP = 65535
#: The scale's origin: sets of one to about e^45 elements stay within 0..TOP.
ORIGIN = 12_000
#: Points up to START / (set size) are drawn first; sets with registers still open draw on.
START = 8.0


def minima(elements: np.ndarray, begin: np.ndarray, m: int) -> np.ndarray:
    """For each set of distinct 64-bit elements, elements[begin[i]:begin[i+1]],
    the minimum of every register; infinite for an empty set."""
    sizes = np.diff(begin)
    low = np.full(len(sizes) * m, np.inf)
    limit = START / np.maximum(sizes, 1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    state, at = elements, np.zeros(len(elements))
    todo = sizes > 0
    late: list[tuple[np.ndarray, ...]] = []
    while True:
        while len(state):
            state = scramble(state + MIX)
            at = at - np.log1p((state >> np.uint64(11)).astype(np.float64) * -(2.0**-53)) / m
            within = at <= limit[owner]
            late.append((state[~within], at[~within], owner[~within]))
            state, at, owner = state[within], at[within], owner[within]
            _lower(low, state, at, owner, m)
        todo[todo] = low.reshape(-1, m)[todo].max(axis=1) > limit[todo]
        if not todo.any():
            return low.reshape(-1, m)
        limit = np.where(todo, limit * 2, limit)
        state, at, owner = (np.concatenate(x) for x in zip(*late, strict=True))
        near = todo[owner]
        state, at, owner = state[near], at[near], owner[near]
        now = at <= limit[owner]
        late = [(state[~now], at[~now], owner[~now])]
        state, at, owner = state[now], at[now], owner[now]
        _lower(low, state, at, owner, m)


def _lower(low: np.ndarray, state: np.ndarray, at: np.ndarray, owner: np.ndarray, m: int) -> None:
    where = owner * m + (scramble(state ^ MIX) % np.uint64(m)).astype(np.int64)
    np.minimum.at(low, where, at)


def registers(low: np.ndarray) -> np.ndarray:
    """Minima on the exponential scale, truncated to 0..TOP."""
    with np.errstate(divide="ignore"):
        return np.clip(np.floor(ORIGIN + 1 - np.log(low) / np.log(BASE)), 0, TOP).astype(np.uint16)


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The registers of the union of two sets."""
    return np.maximum(a, b)


def bands(sketches: np.ndarray, rows: int) -> np.ndarray:
    """A hash of each band of `rows` registers: one column per band."""
    parts = sketches.reshape(len(sketches), -1, rows).astype(np.uint64)
    total = np.zeros(parts.shape[:2], np.uint64)
    for k in range(rows):
        total = scramble(total * MIX + parts[:, :, k] + np.uint64(1))
    return total


def similarity(equal: np.ndarray, above: np.ndarray, below: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of pairs of sets by maximum likelihood, jointly from
    how many registers are equal, above (a over b) and below, and from the
    known set sizes. The likelihood is concave, so its slope is bisected."""
    share_a = size_a / (size_a + size_b)
    share_b = 1 - share_a
    low = np.zeros(np.broadcast(equal, share_a).shape)
    high = np.minimum(share_a / share_b, share_b / share_a) + low
    for _ in range(14):
        j = (low + high) / 2
        rest_a, rest_b = share_a - share_b * j, share_b - share_a * j
        with np.errstate(divide="ignore", invalid="ignore"):
            slope = equal / j - np.where(above > 0, above * share_b / rest_a, 0) - np.where(below > 0, below * share_a / rest_b, 0)
        low, high = np.where(slope > 0, j, low), np.where(slope > 0, high, j)
    return high
