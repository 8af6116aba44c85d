"""Exact token counts of every prefix of a text, for byte-level BPE.

The encoding of a prefix ends in one token, and what stands before that token
is the encoding of a shorter prefix. Which token it is follows from pairs: a
sequence of tokens is what BPE makes of a text exactly if each two neighbours
are what BPE makes of their own bytes. So one pass over a text gives the count
at every prefix from the counts before it, and questions about truncation and
budgets are answered from the stored counts without encoding anything again.

The counts are those of the tokenizer that reads the same .json file, without
added begin or end tokens. Strings of its special tokens inside a text are
special tokens.
"""

from __future__ import annotations

import functools
import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pieces whose counts a worker remembers before it starts afresh, and the longest of them.
REMEMBERED, REMEMBERED_CHARS = 1_000_000, 60
#: Characters whose counts go to Spark at a time, about.
CHUNK_CHARS = 2_000_000

BREAK = r"\t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACE = " " + BREAK
BLANKS = " \t\n\v\f\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))


def category_class(first_letter: str) -> str:
    """The characters of a Unicode category group, as ranges for a regex class."""
    found, start = [], None
    for c in range(sys.maxunicode + 2):
        inside = c <= sys.maxunicode and unicodedata.category(chr(c))[0] == first_letter
        if inside and start is None:
            start = c
        elif not inside and start is not None:
            found.append(f"\\U{start:08x}-\\U{c - 1:08x}")
            start = None
    return "".join(found)


@functools.cache
def unit_pattern() -> re.Pattern[str]:
    """Cuts a text into units: white space with the letters, digits or other
    signs that follow it, English short forms, and white space at the end."""
    letters, digits = category_class("L"), category_class("N")
    # Most words are Latin and end at an ASCII sign; they need no look at the long lists of ranges.
    latin = r" ?[a-zA-Z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]++(?=[\x00-\x40\x5b-\x60\x7b-\x7f]|\Z)"
    short = rf"(?:[{SPACE}]*[{BREAK}])?'(?:[stmd]|re|ve|ll)"
    return re.compile(rf"{latin}|{short}|[{SPACE}]*(?:[{letters}]+|[{digits}]+|[^{SPACE}{letters}{digits}]+)|[{SPACE}]+")


def byte_alphabet() -> dict[str, int]:
    """The printable stand-ins for bytes that vocabulary files use: printable
    Latin-1 characters stand for themselves, the others follow from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PrefixCounter(dict):
    """Counts tokens of every prefix. As a dict: unit to the changes of the count
    from character to character, as packed 16-bit numbers."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        byte_of = byte_alphabet()
        as_bytes = lambda token: bytes(byte_of[c] for c in token)
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.rank: dict[bytes, dict[bytes, int]] = {}  # left part, right part: the place of their merge
        made: dict[bytes, tuple[bytes, bytes, int]] = {}
        for i, (a, b) in enumerate(merges):
            left, right = as_bytes(a), as_bytes(b)
            self.rank.setdefault(left, {})[right] = i
            made[left + right] = left, right, i
        special = [t["content"] for t in spec["added_tokens"]]
        specials = {t for t in special}
        self.tokens = {as_bytes(t) for t in spec["model"]["vocab"] if t not in specials}
        self.tails = {t: self.edges(t, made, 1) for t in self.tokens}
        self.heads = {t: self.edges(t, made, 0) for t in self.tokens}
        self.longest: dict[bytes, int] = {}  # by a token's last two bytes
        for t in self.tokens:
            self.longest[t[-2:]] = max(len(t), self.longest.get(t[-2:], 0))
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.find = unit_pattern().findall

    @staticmethod
    def edges(token: bytes, made: dict[bytes, tuple[bytes, bytes, int]], side: int) -> list[tuple[bytes, int]]:
        """The tokens that stand at one side of a token while it is being merged,
        each with the place of the merge that takes it up."""
        found, until = [(token, len(made))], len(made)
        while token in made:
            *parts, until = made[token]
            token = parts[side]
            found.append((token, until))
        return found

    def adjoin(self, left: bytes, right: bytes) -> bool:
        """Whether BPE of both tokens' bytes gives just these two tokens: no merge
        across their border comes before those that take up its two sides. Of
        equal merges the leftmost comes first."""
        fits = True
        for a, until_a in self.tails[left]:
            if after := self.rank.get(a):
                for b, until_b in self.heads[right]:
                    place = after.get(b)
                    if place is not None and place < until_a and place <= until_b:
                        fits = False
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        self.pairs[left, right] = fits
        return fits

    def piece(self, text: str) -> list[int]:
        """Tokens of each prefix of text, by characters, where text is one piece to BPE."""
        data = text.encode("utf-8", "surrogatepass")
        tokens, longest, known = self.tokens, self.longest, self.pairs
        count, last = [0], [b""]
        for end in range(1, len(data) + 1):
            reach = longest.get(data[end - 2 : end] if end > 1 else data[:1], 1)
            for start in range(end - reach if end > reach else 0, end):
                token = data[start:end]
                if token in tokens:
                    before = last[start]
                    fits = known.get((before, token)) if start else True
                    if fits or fits is None and self.adjoin(before, token):
                        count.append(count[start] + 1)
                        last.append(token)
                        break
        if len(data) == len(text):
            return count[1:]
        return [n for n, after in zip(count[1:], (*data[1:], 0)) if after & 0xC0 != 0x80]

    def unit(self, text: str) -> list[int]:
        """Tokens of each prefix of a unit. White space at the end of a prefix is
        one piece; once more text follows, its last character parts from it, and
        a space joins what follows."""
        core = text.lstrip(BLANKS)
        gap = text[: len(text) - len(core)]
        if core and gap == " ":
            return self.piece(text)
        blank = self.piece(gap) if gap else []
        if not core:
            return blank
        before = blank[-2] if len(gap) > 1 else 0
        if gap[-1:] == " ":
            return blank + [before + n for n in self.piece(" " + core)[1:]]
        before += self.piece(gap[-1])[-1] if gap else 0
        own = self.piece(core)
        if len(core) == 3 and core[0] == "'" and core[1:].isalpha():
            own[1] = 2  # until 're is complete, it is a quote and a letter
        return blank + [before + n for n in own]

    def __missing__(self, unit: str) -> bytes:
        counts = self.unit(unit)
        steps = array("h", map(int.__sub__, counts, (0, *counts))).tobytes()
        if len(unit) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[unit] = steps
        return steps

    def plain(self, text: str) -> np.ndarray:
        steps = np.frombuffer(b"".join(map(self.__getitem__, self.find(text))), np.int16)
        return np.cumsum(steps, dtype=np.int32)

    def counts(self, text: str) -> np.ndarray:
        """The number of tokens of text[:1], text[:2] and so on to the whole text."""
        found = list(self.special.finditer(text)) if self.special else ()
        if not found:
            return self.plain(text)
        parts, start, before = [], 0, 0
        for match in found:
            part = self.plain(text[start : match.end() - 1])  # a special token is ordinary text until its last character
            parts.append(part + before)
            at = match.start() - start
            before += (int(part[at - 1]) if at else 0) + 1
            parts.append(np.array([before], np.int32))
            start = match.end()
        return np.concatenate([*parts, self.plain(text[start:]) + before])


@functools.cache
def _counter(tokenizer_json: str) -> PrefixCounter:
    return PrefixCounter(tokenizer_json)


def prefix_counts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, n_bytes, prefix_tokens) for every row of docs(doc_id, text).

    tokenizer_json: the content of the tokenizer's file. prefix_tokens[i] is the
    number of tokens of the first i characters, beginning with 0 at i = 0. A
    null text is empty. Repeated rows come back each; other columns are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            first, held, chars = 0, [], 0
            for i, text in enumerate(batch.column(1)):
                held.append(counter.counts(text.as_py() or ""))
                chars += len(held[-1]) + 1
                if chars >= CHUNK_CHARS or i + 1 == len(batch):
                    ends = np.cumsum([0, *(len(x) + 1 for x in held)], dtype=np.int32)
                    flat = np.zeros(ends[-1], np.int32)
                    for a, x in zip(ends, held):
                        flat[a + 1 : a + 1 + len(x)] = x
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(k).slice(first, len(held)) for k in (0, 2)), pa.ListArray.from_arrays(ends, flat)],
                        ["doc_id", "n_bytes", "prefix_tokens"],
                    )
                    first, held, chars = i + 1, [], 0

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", F.col("text").cast("string"), size.alias("n_bytes")).mapInArrow(
        count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, prefix_tokens array<int>"
    )


def total_tokens(prefix_tokens: Column | str) -> Column:
    """The whole text's number of tokens."""
    return F.element_at(prefix_tokens, -1).cast("long")


def fitting_chars(prefix_tokens: Column | str, budget: int) -> Column:
    """Characters of the longest prefix of at most `budget` tokens."""
    fits = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i))
    return F.array_max(fits)
