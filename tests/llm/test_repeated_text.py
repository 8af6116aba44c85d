"""Repetitions, repeated passages and collocations against brute force, on small rows built here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from msglog.llm import collocations, passages, repetitions


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) by looking at every lag."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((i, n, q) for (i, n), q in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {k for i, n, q in runs for k in range(i + q, i + n)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.fixture(scope="module")
def periodic() -> list[str | None]:
    rng = random.Random(8)
    made: list[str | None] = [None, "", " \n\t", "a", "a a a a a", "a  a a\na a a", "x " * 9000, "é é é é é é Z z z z z z z"]
    for _ in range(400):
        words: list[str] = []
        for _ in range(rng.randint(1, 4)):
            root = rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(1, 14))
            words += (root * 9)[: int(len(root) * rng.uniform(0.5, 8))]
        made.append(" ".join(words))
    return made


def test_runs_equal_every_lag_searched(spark, periodic):
    rows = [(i, t, 1) for i, t in enumerate(periodic)] + [(None, "b b b b b b", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3)
    found = repetitions.repetitions(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        words = "b b b b b b".split() if r.doc_id is None else (periodic[r.doc_id] or "").split()
        if len(words) < 1000:
            expected = runs_of(words)
            assert [tuple(x) for x in r.runs] == expected and r.collapsed == collapsed(words, expected)
    long = next(r for r in found if r.doc_id == 6)
    assert [tuple(x) for x in long.runs] == [(0, 9000, 1)] and long.collapsed == "x"
    assert repetitions.repetitions(docs.limit(0)).count() == 0


def test_digest_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c c c c c c"), (2, "a b a b a b a b a"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in repetitions.run_digests(repetitions.repetitions(docs)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[1])[1:] == (2, 0, 6, 1, 6000, sha("0,6,1\n7,6,1\n"), sha("a b c"))
    assert tuple(found[2])[1:] == (1, 0, 9, 2, 4500, sha("0,9,2\n"), sha("a b"))
    assert tuple(found[3])[1:] == (0, None, None, None, None, sha(""), sha(""))


def first_times_only(rows: list[tuple[int | None, str | None]]) -> list[str]:
    """Each text less the words of windows that begin earlier in document order."""
    last = float("inf")
    seen: dict[tuple, list] = {}
    for i, text in rows:
        words = (text or "").split()
        for k in range(len(words) - 19):
            seen.setdefault(tuple(words[k : k + 20]), []).append((last if i is None else i, k))
    left = []
    for i, text in rows:
        words = (text or "").split()
        gone = {j for k in range(len(words) - 19) if min(seen[tuple(words[k : k + 20])]) < (last if i is None else i, k) for j in range(k, k + 20)}
        left.append(" ".join(w for j, w in enumerate(words) if j not in gone))
    return left


@pytest.fixture(scope="module")
def quoting() -> list[tuple[int | None, str | None]]:
    rng = random.Random(9)
    word = lambda: rng.choice(["w", "V", "é"]) + str(rng.randrange(300))
    pool = [[word() for _ in range(rng.randint(15, 90))] for _ in range(12)]
    rows: list[tuple[int | None, str | None]] = [(-4, None), (-3, ""), (-2, " \n"), (-1, "a b"), (500, "x " * 700), (501, "x " * 90), (502, "p q " * 40)]
    for i in range(300):
        words: list[str] = []
        for _ in range(rng.randint(1, 5)):
            quoted = rng.choice(pool)
            a, b = sorted(rng.choices(range(len(quoted) + 1), k=2))
            words += [word() for _ in range(rng.randint(0, 30))] + (quoted[a:b] if rng.random() < 0.6 else quoted)
        rows.append((i, "  ".join(words)))
    rows += [rows[20], rows[21], (25, rows[30][1]), (None, rows[40][1]), (None, "y " * 30)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("block", "common"), [(400_000, 20_000), (50, 1)])
def test_passages_stay_where_they_come_first(spark, quoting, monkeypatch, block, common):
    monkeypatch.setattr(passages, "BLOCK_PARTS", block)
    monkeypatch.setattr(passages, "COMMON_PARTS", common)
    monkeypatch.setattr(passages, "SAMPLE", 0.5)
    docs = spark.createDataFrame([(i, t, 0) for i, t in quoting], "doc_id long, text string, doc int").repartition(4)
    found = sorted(((r.doc_id, r.text, r.n_words, r.n_removed) for r in passages.without_repeats(docs).collect()), key=str)
    left = first_times_only(quoting)
    assert found == sorted(((i, x, len((t or "").split()), len((t or "").split()) - len(x.split())) for (i, t), x in zip(quoting, left)), key=str)
    assert passages.without_repeats(docs.limit(0)).count() == 0


def best_phrases(rows: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    """Collocations by counting every phrase in a dictionary."""
    counts: dict[str, Counter] = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        swallowed = {q[i : i + k] for q, c in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if c >= f[q[i : i + k]]}
        rows_ = []
        for p in frequent.keys() - swallowed:
            score, _, l, r = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows_.append((-score, -f[p], " ".join(p).encode(), l, r))
        found += [(lang, i + 1, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(rows_)[:top])]
    return sorted(found)


@pytest.mark.parametrize("block", [1_000_000, 7])
def test_collocations_equal_counting_all_phrases(spark, monkeypatch, block):
    monkeypatch.setattr(collocations, "BLOCK_PHRASES", block)
    rng = random.Random(10)
    common = ["of the", "New York City", "a a", "é è", "x y z u v w", "#1"]
    rows: list[tuple[str | None, str | None]] = [(None, "en"), ("", None), ("a " * 60, "en"), (" . ", "de")]
    for _ in range(300):
        parts = [rng.choice(common) if rng.random() < 0.4 else rng.choice("abcdefgh") for _ in range(rng.randint(1, 40))]
        rows.append((rng.choice([" ", "  ", "\t"]).join(p + rng.choice(["", "", "", ",", "\n", "\x0c"]) for p in parts), rng.choice(["en", "en", "de", None])))
    docs = spark.createDataFrame([(t, x, "") for t, x in rows], "text string, lang string, word string").repartition(3)
    for least, top in ((12, 2000), (5, 9)):
        found = sorted(map(tuple, collocations.collocations(docs, least, top).collect()))
        assert found == best_phrases(rows, least, top) and len(found) > 20
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_candidates_are_shuffled_as_one_number(spark):
    docs = spark.createDataFrame([("A b c, a b",), ("b c a b",), (None,), ("",)], "text string")
    texts = docs.select(F.lit("en").alias("lang"), F.xxhash64(F.lit("en")).alias("language"), "text")
    words = collocations.word_counts(texts)
    pairs = collocations.longer_phrases(texts, words.select(F.col("symbol").alias("key"), F.array("symbol").alias("symbols")), 2)
    word = {r.symbol: r.word for r in words.collect()}
    assert sorted((word[r.key], word[r.symbol], r.n) for r in pairs.collect()) == [("a", "b", 3), ("b", "c", 2)]
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert {keys.count("#") for keys in re.findall(r"hashpartitioning\((.*)\)", plan)} == {1}
