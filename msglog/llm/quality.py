"""Quality rules for documents, and verdicts on the hosts they come from.

Each document is measured and checked by base rules. A host's failure rate
says more than one document does, but little where the host has few documents;
so rates are shrunk towards all hosts' common rate by a beta prior, whose
strength comes from how much the hosts' rates differ (method of moments).
Documents of hosts whose shrunk rate is too high go, whatever they are like
themselves.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msglog.llm.tables import unused, written

WINDOW = 8
MIN_WORDS = 20
#: Percent of words that may lie in repeated windows.
MAX_REPEATED = 30
#: A host goes if more than this share of its documents is expected to fail.
MAX_HOST_RATE = 0.5
#: The prior counts as at least so many documents, so that a few bad ones don't condemn a small host.
LEAST_PRIOR = 10.0

WORD_GAP = r"[\x20\x09-\x0D]+"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value computed once, though body's lambdas use it for
    every element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def window_hashes(words: Column) -> Column:
    """A 64-bit hash of every window of WINDOW words; null if there are fewer
    than two. Hashes of 1, 2 and 4 words are joined into those of twice as many."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for span in (1, 2, 4):
        hashes = let(hashes, _joined(span))
    return F.when(F.size(words) > WINDOW, F.slice(hashes, F.lit(1), F.size(words) - WINDOW + 1))


def _joined(span: int) -> Callable[[Column], Column]:
    return lambda h: F.zip_with(h, F.slice(h, F.lit(span + 1), F.size(h)), lambda a, b: F.xxhash64(a, b))


def words_in_repeats(windows: Column) -> Column:
    """How many words lie under the windows that occur more than once."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(sorted_: Column) -> Column:
        same = lambda k, j: F.get(sorted_, k)["h"].eqNullSafe(F.get(sorted_, j)["h"])
        return F.filter(
            F.transform(sorted_, lambda x, k: F.when(same(k, k - 1) | same(k, k + 1), x["i"])),
            lambda i: i.isNotNull(),
        )

    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
    step = lambda a, i: F.struct(i.alias("last"), (a["total"] + F.least(F.lit(WINDOW), i - a["last"])).alias("total"))
    return F.aggregate(F.sort_array(let(placed, repeated)), start, step, lambda a: a["total"])


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with the columns MEASURES (long) and base_failed. A null text has no
    words and fails. Columns of these names are replaced."""
    docs = docs.drop(*MEASURES, "base_failed")
    words, lines, windows = (unused(x, docs) for x in ("words", "lines", "windows"))
    body = F.coalesce(F.col(text), F.lit(""))
    with_word = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    found = docs.withColumn(words, F.array_remove(F.split(body, WORD_GAP), "")).withColumn(lines, with_word)
    found = found.withColumn(windows, window_hashes(F.col(words)))
    repeats = F.size(windows) > F.size(F.array_distinct(windows))
    found = found.withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "n_repeat_words": F.when(repeats, words_in_repeats(F.col(windows))).otherwise(0).cast("long"),
        }
    ).drop(words, lines, windows)
    few, same = F.col("n_words") < MIN_WORDS, 100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")
    return found.withColumn("base_failed", few | same)


def host_rates(measures: DataFrame, host: str = "source") -> DataFrame:
    """(host, documents, failures, rate): each host's failure rate, shrunk."""
    hosts = measures.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("documents"), F.count_if("base_failed").alias("failures")
    )
    n, f = F.col("documents"), F.col("failures")
    overall = hosts.agg(F.sum(f).alias("f"), F.sum(n).alias("n"), F.sum(f * f / n).alias("ff"), F.sum(n * n).alias("nn"), F.count("*").alias("k"))
    mean = F.col("f") / F.col("n")
    noise = mean * (1 - mean)
    # Between hosts, the rates vary by what their spread has beyond chance.
    spread = (F.col("ff") - F.col("n") * mean * mean - (F.col("k") - 1) * noise) / (F.col("n") - F.col("nn") / F.col("n"))
    spread = F.when((F.col("k") > 1) & (spread > 0), F.least(spread, noise)).otherwise(0)
    # Rates that don't differ beyond chance would mean an endless prior: a million documents stand for it.
    strength = F.when(spread > noise / 1e6, F.greatest(noise / spread - 1, F.lit(LEAST_PRIOR))).otherwise(F.lit(1e6))
    prior = overall.select(mean.alias("mean"), strength.alias("strength"))
    rate = (f + F.col("mean") * F.col("strength")) / (n + F.col("strength"))
    return hosts.join(F.broadcast(prior), F.lit(True)).select("host", "documents", "failures", rate.alias("rate"))


def with_verdicts(measures: DataFrame, rates: DataFrame, host: str = "source") -> DataFrame:
    """measures with host_rate and kept: false for a document that fails the
    base rules or whose host's rate is above MAX_HOST_RATE. A document without
    a host has no host_rate and is judged alone."""
    name = unused("host", measures)
    rates = rates.select(F.col("host").alias(name), F.col("rate").alias("host_rate"))
    joined = measures.drop("host_rate", "kept").join(rates, F.col(host) == F.col(name), "left").drop(name)
    return joined.withColumn("kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= MAX_HOST_RATE))


def assess(docs: DataFrame, host: str = "source") -> DataFrame:
    """(doc_id, host, measures, base_failed, host_rate, kept) for every row of
    docs(doc_id, text, host). Repeated rows are judged and counted each."""
    measures = written(measured(docs.select("doc_id", host, "text")).drop("text"), "quality")
    return with_verdicts(measures, host_rates(measures, host), host)


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of docs that assess() keeps, with the columns of docs. The rules
    are applied again in this second pass, so that no text is shuffled."""
    rates = written(host_rates(measured(docs.select(host, "text")), host), "hosts")
    body, failed = unused("body", docs), unused("failed", docs)
    bad = rates.where(F.col("rate") > MAX_HOST_RATE).select(F.col("host").alias(host))
    row = docs.select(F.struct(*docs.columns).alias(body), F.col("text"))
    good = measured(row).where("not base_failed").select(f"{body}.*")
    return good.join(bad, host, "left_anti").select(*docs.columns).drop(failed)
