"""Mixing sources to target weights by a tree of budgets.

The leaves of the tree are the combinations of its level columns, such as
domain, language and source. A total number of tokens flows down from the
root, at each node in proportion to its children's weights. A leaf can give
all its tokens `epochs` times. What a leaf can't fill goes to its siblings
first; what a whole branch can't fill, to the branch's siblings.

A leaf then gives whole epochs of itself and, of the last one, the documents
that come first in that epoch's seeded order, as many as fit its budget.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msglog.llm.tables import unused, written

#: Ranges of the seeded order per leaf; only the range with the cut is sorted.
RANGES = 4096

Path = tuple[str | None, ...]


def count_words(text: Column | str) -> Column:
    """White-space separated words of a text, the default token measure."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(budget: float, wants: Mapping[object, float], room: Mapping[object, float]) -> dict[object, float]:
    """budget divided in proportion to the weights `wants`, none above its room;
    what one can't take is divided among the others. Weight 0 takes nothing."""
    given = {k: 0.0 for k in wants}
    open_ = {k for k in wants if wants[k] > 0 and room[k] > 0}
    left = min(budget, sum(room[k] for k in open_))
    while open_ and left > 0:
        unit = left / sum(wants[k] for k in open_)
        full = {k for k in open_ if room[k] <= wants[k] * unit}
        for k in full or open_:
            given[k] = room[k] if full else wants[k] * unit
            left -= given[k]
        open_ = open_ - full if full else set()
    return given


def leaf_budgets(supply: Mapping[Path, float], weights: Mapping[Path, float], total: float) -> dict[Path, float]:
    """Tokens for each leaf. supply: what each leaf can give at most. weights:
    of nodes, named by their path from the root; a node without one weighs 1."""
    rooms: dict[Path, dict[Path, float]] = {}
    for leaf, tokens in supply.items():
        for depth in range(len(leaf), 0, -1):
            children = rooms.setdefault(leaf[: depth - 1], {})
            children[leaf[:depth]] = children.get(leaf[:depth], 0) + tokens
            # What lies below a node of weight 0 is no room for the nodes above it.
            tokens = tokens if weights.get(leaf[:depth], 1) > 0 else 0
    budgets: dict[Path, float] = {(): total}
    for node in sorted(rooms, key=len):
        room = rooms[node]
        budgets |= share_out(budgets.pop(node), {c: weights.get(c, 1) for c in room}, room)
    return budgets


def mix(
    docs: DataFrame,
    levels: Sequence[Column],
    weights: Mapping[Path, float],
    total: float | None = None,
    epochs: int = 4,
    seed: int = 11,
    tokens: Column | None = None,
) -> DataFrame:
    """docs in the proportions of the weights, with one more column: epoch, 0 for
    a document's first appearance, 1 for its second and so on.

    levels: the tree's columns from the top; a null is a value of its own.
    total: tokens to select (default: as many as docs has). Documents of one
    leaf with the same doc_id and text are taken or left together. No leaf
    exceeds its budget, and each falls short of it by less than its next
    document. Documents without tokens stand in the order like others. The
    number of leaves is the number of configured sources, so their totals are
    planned on the driver; documents never go there. Tokens are counted once."""
    docs = docs.drop("epoch")
    leaf, key, whole, rest, cut = (unused(x, docs) for x in ("leaf", "key", "whole", "rest", "cut"))
    names = [f"l{i}" for i in range(len(levels))]
    path = F.struct(*(c.cast("string").alias(n) for c, n in zip(levels, names, strict=True)))
    named = docs.withColumns({leaf: F.to_json(path, {"ignoreNullFields": "false"}), key: F.xxhash64("doc_id", "text")})
    measure = count_words("text") if tokens is None else tokens
    sized = written(named.select(F.col(leaf).alias("leaf"), F.col(key).alias("key"), measure.alias("size")), "tokens")
    supply = {r[0]: (tuple(json.loads(r[0]).values()), r[1]) for r in sized.groupBy("leaf").agg(F.sum("size")).collect()}
    total = sum(n for _, n in supply.values()) if total is None else total
    budgets = leaf_budgets({p: n * epochs for p, n in supply.values()}, weights, total)

    plan = []
    for name, (p, n) in supply.items():
        times = min(epochs, int(budgets[p] // n)) if n else int(budgets[p] > 0 or weights.get(p, 1) > 0)
        plan.append((name, times, float(budgets[p] - times * n) if times < epochs else 0.0))
    plan = docs.sparkSession.createDataFrame(plan, "leaf string, whole int, rest double")

    # The last epoch's order, its ranges' totals, and in the range where the budget ends, the last document that fits.
    place = lambda times, row: F.shiftrightunsigned(F.xxhash64(F.lit(seed), times, row), 1)
    narrow = sized.join(F.broadcast(plan), "leaf").where("rest > 0").withColumn("order", place("whole", "key")).withColumn("range", F.shiftright("order", 51).cast("int"))
    ranges = narrow.groupBy("leaf", "rest", "range").agg(F.sum("size").alias("held"))
    reached = F.sum("held").over(Window.partitionBy("leaf").orderBy("range"))
    edge = (
        ranges.withColumn("end", reached)
        .where("end > rest")
        .groupBy("leaf")
        .agg(F.min(F.struct("range", (F.col("end") - F.col("held")).alias("before"))).alias("edge"))
        .select("leaf", F.col("edge.range").alias("edge"), "edge.before")
    )
    inside = narrow.join(F.broadcast(edge), "leaf").where("range = edge")
    taken = F.sum("size").over(Window.partitionBy("leaf").orderBy("order"))
    last = inside.withColumn("taken", taken).groupBy("leaf").agg(F.max(F.when(F.expr("before + taken <= rest"), F.col("order"))).alias("last"))
    floor = F.shiftleft(F.col("edge").cast("long"), 51) - 1
    cuts = edge.join(last, "leaf").select("leaf", F.coalesce("last", floor).alias("cut"))

    shares = plan.join(cuts, "leaf", "left").select(*(F.col(a).alias(b) for a, b in (("leaf", leaf), ("whole", whole), ("rest", rest), ("cut", cut))))
    chosen = named.join(F.broadcast(shares), leaf)
    partly = (F.col(rest) > 0) & (F.col(cut).isNull() | (place(whole, key) <= F.col(cut)))
    times = F.col(whole) + F.when(partly, 1).otherwise(0)
    return chosen.where(times > 0).withColumn("epoch", F.explode(F.sequence(F.lit(0), times - 1))).select(*docs.columns, "epoch")
