"""The corpus operators applied to a folder of tables, with the parameters used
in production. Each function takes (spark, folder) and returns one result over
the whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msglog.llm import collocations, decontamination, html_text, languages, mixing, near_duplicates, packing, passages, quality, sharding, token_counts

SHARDS = 16
TOKEN_LIMIT = 1024
#: Share of the bulk crawl and of all other sources, and of languages within each.
#: All languages without a share of their own, and documents without a language, have one small share together.
CRAWL = ("src0",)
LANGUAGES = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER, OTHER_SHARE = "other", 0.05
WEIGHTS = {("crawl",): 0.35, ("curated",): 0.65} | {
    (domain, lang): weight for domain in ("crawl", "curated") for lang, weight in (LANGUAGES | {OTHER: OTHER_SHARE}).items()
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and exact tokens of every document, and whether it exceeds the context limit."""
    counts = token_counts.prefix_counts(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json").decode())
    n = token_counts.total_tokens("prefix_tokens")
    return counts.select("doc_id", "n_bytes", n.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates, and whether it stays."""
    groups = near_duplicates.near_duplicates(table(spark, folder, "documents"), percent=85)
    return groups.select("doc_id", F.col("n_shingles").cast("long"), "component_id").withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and alignment scores."""
    return decontamination.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language. A quarter of the documents, by a checksum of
    doc_id, is never learned from, so that accuracy can be measured there."""
    docs = table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    network = languages.fit(docs.where(~held_out))
    return languages.identify(docs, network).withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and its place there, by equal row counts."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = sharding.shuffle_into_shards(docs, SHARDS, key=F.col("doc_id"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def domain(source: str = "source") -> Column:
    return F.when(F.col(source).isin(*CRAWL), "crawl").otherwise("curated")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """docs by domain, language and source in the target proportions."""
    lang = F.when(F.col("lang").isin(*LANGUAGES), F.col("lang")).otherwise(OTHER)
    tokens = packing.count_tokens(tokenizer_file("byte_bpe_50k.tiktoken"))
    return mixing.mix(docs, [domain(), lang, F.col("source")], WEIGHTS, tokens=tokens("text"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents selected for each epoch of the target mixture."""
    return mixed_documents(table(spark, folder, "documents")).select("doc_id", "lang", "source", "epoch")


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and whether the rules keep it."""
    return quality.assess(table(spark, folder, "documents")).select("doc_id", *quality.MEASURES, "base_failed", "kept", "host_rate")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text."""
    text = html_text.main_text(table(spark, folder, "pages"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of every language."""
    return collocations.collocations(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document loses to passages that stand earlier in the corpus, and a digest of what is left."""
    return passages.without_repeats(table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
