"""Near-duplicate documents by SetSketch registers.

Every text becomes its set of word shingles and a SetSketch of it. Bands of
registers deal the sketches into buckets; documents that share a bucket are
compared by a likelihood estimate from their registers, and likely pairs are
confirmed on the full shingle sets. What links documents is only the exact
comparison.

Work grows in proportion to the members of the buckets, and pairs are never
written out. Equal sets are one node from the start. A bucket is dealt into
blocks, and documents are compared within their block. Of each comparison only a
spanning forest of its links comes back, which folds the documents into
components. A bucket whose members are all in one component is finished; that is
how most large ones end, before most bands are even looked at. In the others,
the documents outside the largest component are compared with all of it. Where
there are too many of those, the bucket is split by its rare shingles. Any two
sets that are alike enough share one of them, so the split parts no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglog.llm import setsketch
from msglog.llm.components import components
from msglog.llm.shingles import chunks, scramble, shingle_sets
from msglog.llm.tables import by_ids, written

REGISTERS = 256
#: Chance at most that two documents right at the threshold share no bucket.
MISSED = 1e-5
#: Standard errors by which an estimate may fall short of the threshold.
MARGIN = 4.5
#: Members of a bucket that are compared with each other at a time.
BLOCK = 400
#: Bands looked at before the first links are folded.
FIRST_BANDS = 6

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"


def band_rows(threshold: float) -> int:
    """The most registers a band may have so that MISSED holds."""
    fits = [r for r in range(1, 33) if (1 - threshold**r) ** (REGISTERS // r) <= MISSED]
    return max(fits, default=1)


def sketches(docs: DataFrame, words: int, rows: int) -> DataFrame:
    """One row per document: set size, a 128-bit key of the set, the hash of
    each band, and the registers."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, flat, offsets in chunks(batch.column(1)):
                found, begin = shingle_sets(flat, offsets, words)
                low = setsketch.minima(found, begin, REGISTERS)
                marks = setsketch.registers(low)
                used = marks[:, : REGISTERS // rows * rows]
                hashes = setsketch.bands(used, rows)
                sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(x)))[begin] for x in (found, scramble(found))]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(marks)),
                        pa.array(np.diff(begin)),
                        *(pa.array(np.diff(x).view(np.int64)) for x in sums),
                        pa.ListArray.from_arrays(np.arange(len(marks) + 1, dtype=np.int32) * hashes.shape[1], hashes.ravel().view(np.int64)),
                        pa.array([x.tobytes() for x in marks], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sketch, SKETCH_SCHEMA)


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """(node, shingles): the distinct shingle hashes of each document."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, flat, offsets in chunks(batch.column(1)):
                found, begin = shingle_sets(flat, offsets, words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(begin) - 1), pa.ListArray.from_arrays(begin.astype(np.int32), found.view(np.int64))],
                    ["node", "shingles"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(collect, "node long, shingles array<long>")


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """(band, key, n, node): members of buckets that hold n >= 2 nodes. Buckets with the same members are kept once."""
    return without_repeats(nodes.select("node", F.posexplode("bands").alias("band", "key")))


def without_repeats(dealt: DataFrame) -> DataFrame:
    """(band, key, n, node) of the buckets that dealt(node, band, key) fills with n >= 2 nodes, once for the same members."""
    sizes = dealt.groupBy("band", "key").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("members"))
    kept = sizes.where("n > 1").groupBy("n", "members").agg(F.min(F.struct("band", "key")).alias("bucket")).select("n", "bucket.*")
    return dealt.join(kept, ["band", "key"]).select("band", "key", "n", "node")


def labelled(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """members with the component that the links found so far give each node."""
    if groups is None:
        return members.withColumn("component", F.col("node"))
    return members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def in_blocks(members: DataFrame) -> DataFrame:
    """Members dealt into blocks (low, high) of about BLOCK, without buckets that are one component."""
    open_ = members.groupBy("band", "key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b").select("band", "key")
    block = F.pmod(F.xxhash64("node", "band", "key"), F.ceil(F.col("n") / BLOCK)).cast("int")
    return members.join(open_, ["band", "key"], "left_semi").select("band", "key", "node", "component", block.alias("low"), block.alias("high"))


def rare_buckets(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(band, key, n, node): members dealt anew, by rare shingles. Any two whose
    sets have a similarity of percent / 100 meet in a bucket.

    Such sets share at least that part of either one's shingles. So in any
    common order, their first common shingle has at least that many of each set,
    itself included, from there on. Rare ones come first here, and those
    that only one set has are never looked at."""
    held = sets.join(members.select("node").distinct(), "node", "left_semi")
    size = F.size("shingles")
    each = held.select("node", F.xxhash64("shingles").alias("set"), F.ceil(size * percent / 100).cast("int").alias("least"), F.explode("shingles").alias("key"))
    shared = each.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    lists = each.join(shared, "key").groupBy("node", "set", "least").agg(F.sort_array(F.collect_set(F.struct("n", "key"))).alias("shared"))
    first = F.slice("shared", F.lit(1), F.size("shared") - F.col("least") + 1)
    dealt = lists.where(F.size("shared") >= F.col("least")).select("node", F.explode(first).alias("rare"))
    # As band 0: pairs of such a bucket may not have met in an earlier one.
    return without_repeats(dealt.select("node", F.lit(0).alias("band"), F.col("rare.key").alias("key")))


def left_over(large: DataFrame, sets: DataFrame, groups: DataFrame, percent: int, split: bool) -> tuple[DataFrame, DataFrame] | None:
    """What large buckets still have to compare, in blocks, and the buckets
    that many components were split into; None if all are finished."""
    named = labelled(large, groups)
    sizes = named.groupBy("band", "key", "component").agg(F.count("*").alias("held"))
    sizes = sizes.groupBy("band", "key").agg(F.sum("held").alias("n"), F.max(F.struct("held", "component")).alias("main")).where("n > main.held")
    open_ = written(
        named.drop("n").join(sizes, ["band", "key"]).select("band", "key", "node", "component", "n", (F.col("n") - F.col("main.held")).alias("others"), (F.col("component") == F.col("main.component")).alias("main")),
        "unfinished",
    )
    if open_.isEmpty():
        return None
    # The few others go to every block of the main component.
    blocks = F.ceil((F.col("n") - F.col("others")) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    few = open_.where(F.col("others") <= BLOCK).withColumn("low", F.explode(F.when(F.col("main"), F.array(own)).otherwise(F.sequence(F.lit(0), blocks - 1))))
    few = few.select("band", "key", "node", "component", "low", F.lit(-1).alias("high"))
    many = open_.where(F.col("others") > BLOCK)
    if split:
        parts = written(rare_buckets(many, sets, percent), "split")
        return few.union(in_blocks(labelled(parts, groups))), parts
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    many = many.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return few.union(many.select("band", "key", "node", "component", F.least("own", "other"), F.greatest("own", "other"))), large.limit(0)


def confirmed_links(members: DataFrame, percent: int, rows: int) -> DataFrame:
    """(a, b): links that hold together what all links within the blocks do.

    Pairs of one block whose components differ and whose estimated similarity
    comes near the threshold are taken in order of likeness. A pair whose ends are
    still apart is confirmed on the full sets. A pair that shares several buckets
    is looked at in the first."""
    threshold = percent / 100
    least = threshold - MARGIN * (threshold * (1 - threshold) / REGISTERS) ** 0.5

    def compare(table: pa.Table) -> pa.Table:
        node, size, component, band = (table.column(c).to_numpy() for c in ("node", "n_shingles", "component", "band"))
        group = np.unique(component, return_inverse=True)[1]
        marks = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint16).reshape(len(node), -1)
        hashes = setsketch.bands(marks[:, : REGISTERS // rows * rows], rows)[:, : band[0]]
        found = []
        for i in range(len(node) - 1):
            rest = slice(i + 1, None)
            fit = (np.minimum(size[rest], size[i]) >= least * np.maximum(size[rest], size[i])) & (group[rest] != group[i])
            j = np.flatnonzero(fit) + i + 1
            equal = (marks[j] == marks[i]).sum(axis=1)
            j, equal = j[equal >= (least - 0.1) * REGISTERS], equal[equal >= (least - 0.1) * REGISTERS]
            new = ~(hashes[j] == hashes[i]).any(axis=1)
            j, equal = j[new], equal[new]
            if len(j):
                above = (marks[i] > marks[j]).sum(axis=1)
                likeness = setsketch.similarity(equal, above, REGISTERS - equal - above, size[i], size[j])
                near = likeness >= least
                found.append((np.full(near.sum(), i), j[near], likeness[near]))
        if not found:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        first, second, likeness = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(-likeness, kind="stable")
        shingles = table.column("shingles").combine_chunks()
        ends, flat = shingles.offsets.to_numpy(), shingles.values.to_numpy()
        links = []
        for i, j in zip(first[order].tolist(), second[order].tolist()):
            if group[i] != group[j]:
                both = len(np.intersect1d(flat[ends[i] : ends[i + 1]], flat[ends[j] : ends[j + 1]], assume_unique=True))
                if 100 * both >= percent * (size[i] + size[j] - both):
                    links.append((node[i], node[j]))
                    group[group == group[j]] = group[i]
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return members.groupBy("band", "key", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of docs(doc_id, text).

    Two documents are linked if their sets of `words`-word shingles have a
    Jaccard similarity of at least percent / 100; component_id is the smallest
    doc_id that links reach, the document's own included. Null, empty and blank
    texts have no shingles and stay alone. Rows that repeat a doc_id are
    documents of the same name: each row comes back, with the smallest
    component of that name's texts. A null doc_id gets no links and a null
    component. Further columns of docs are not read."""
    rows = band_rows(percent / 100)
    found = written(sketches(docs, words, rows), "sketches")
    named = found.where("doc_id is not null and n_shingles > 0")
    classes = written(named.groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("node")), "sets")
    nodes = (
        named.join(classes.withColumnRenamed("node", "doc_id"), ["n_shingles", "set_a", "set_b", "doc_id"], "left_semi")
        .dropDuplicates(["doc_id", "set_a", "set_b"])
        .withColumnRenamed("doc_id", "node")
    )
    marks = nodes.select("node", "n_shingles", "sketch")
    members = written(shared_buckets(nodes), "buckets")
    wanted = written(members.select(F.col("node").alias("doc_id")).distinct(), "members")
    sets = written(full_sets(by_ids(docs, wanted, "left_semi"), words), "shingles")

    # Different texts under one doc_id belong together.
    names = named.join(classes, ["n_shingles", "set_a", "set_b"]).groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b"))
    links = written(names.where("a <> b").select("a", "b"), "links")
    groups = None

    def compared(blocks: DataFrame) -> DataFrame:
        return links.union(written(confirmed_links(blocks.join(marks, "node").join(sets, "node"), percent, rows), "links"))

    for bands in (F.col("band") < FIRST_BANDS, F.col("band") >= FIRST_BANDS):
        links = compared(in_blocks(labelled(members.where(bands), groups)))
        groups = components(links)
    large = members.where(F.col("n") > BLOCK)
    for split in (True, False):
        rest = left_over(large, sets, groups, percent, split)
        if rest is None:
            break
        links = compared(rest[0])
        groups = components(links)
        large = rest[1].where(F.col("n") > BLOCK)

    labels = classes.join(groups, "node", "left").select("n_shingles", "set_a", "set_b", F.coalesce("component", "node").alias("component_id"))
    return found.select("doc_id", "n_shingles", "set_a", "set_b").join(labels, ["n_shingles", "set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def one_of_each(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """The rows of docs without near duplicates: of each group that links hold
    together, the document with the smallest doc_id stays. Rows that repeat a
    doc_id are one document and become one row; rows with a null doc_id stay."""
    found = near_duplicates(docs, percent, words)
    seen = found.groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first"), F.count("*").alias("rows"))
    seen = written(seen.where("doc_id is not null and (not first or rows > 1)"), "duplicates")
    repeated = by_ids(docs, seen.where("first").select("doc_id"), "left_semi").dropDuplicates(["doc_id"])
    return by_ids(docs, seen.select("doc_id"), "left_anti").select(*docs.columns).union(repeated.select(*docs.columns))
