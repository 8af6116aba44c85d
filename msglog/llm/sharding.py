"""A uniform shuffle of documents into shards of equal row counts.

The rows lie in cells (by a hash of the row). How many rows each cell sends to
each shard is drawn first, as a matrix: every cell's row follows the
multivariate hypergeometric law for what the shards still have room for, so
the sums are exact and the outcome is distributed like one great shuffle. Then
each cell permutes its rows and deals them out by its row of the matrix, the
rows are exchanged, and each shard permutes what it received.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msglog.llm.tables import unused, written

#: Rows of a cell, about; tables of more than CELLS times that get larger cells.
CELL_ROWS = 20_000
CELLS = 4096
#: Largest population that numpy's generator draws from.
NUMPY_LIMIT = 10**9


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many good ones are among `drawn` of good + bad, for any size. Large
    populations are halved: the middle good one of a random order has a beta
    distributed place, and the bad ones before it are binomial."""
    got = 0
    while good and drawn:
        if good + bad < NUMPY_LIMIT:
            return got + int(rng.hypergeometric(good, bad, drawn))
        middle = (good + 1) // 2
        before = int(rng.binomial(bad, rng.beta(middle, good + 1 - middle)))
        if middle + before <= drawn:
            got, good, bad, drawn = got + middle, good - middle, bad - before, drawn - middle - before
        else:
            good, bad = middle - 1, before
    return got


def communication_matrix(cells: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each cell sends to each shard. Shard totals differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(cells)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = []
    for rows in cells:
        left, free, sent = rows, sum(room), []
        for k in range(shards):
            free -= room[k]
            sent.append(hypergeometric(rng, room[k], free, left) if free else left)
            left -= sent[-1]
        room = [a - b for a, b in zip(room, sent, strict=True)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 7, key: Column | None = None) -> DataFrame:
    """docs with two more columns: shard (0 to shards - 1) and slot (the row's
    place in its shard, from 0 without gaps).

    Without a key, every row is stored with a number of its own first, so that
    copies of a row are scattered like any others. A key that no two rows share
    saves that; which rows are dealt where then depends on it and the seed
    alone, not on how the table is stored. An empty table stays empty. Columns
    named shard or slot are replaced."""
    docs = docs.drop("shard", "slot")
    columns = docs.columns
    if key is None:
        number = unused("number", docs)
        docs = written(docs.withColumn(number, F.monotonically_increasing_id()), "numbered")
        key = F.struct("doc_id", "text", number)
    cell, order, rank, part, place = (unused(x, docs) for x in ("cell", "order", "rank", "part", "place"))
    keyed = docs.withColumn(order, F.xxhash64(F.lit(seed), key))
    count = docs.count()
    cells = int(min(CELLS, max(1, count // CELL_ROWS)))
    keyed = keyed.withColumn(cell, F.pmod(F.xxhash64(order, F.lit(1)), F.lit(cells)).cast("int"))
    found = {r[0]: r[1] for r in keyed.groupBy(cell).count().collect()}
    matrix = communication_matrix([found.get(c, 0) for c in range(cells)], shards, seed)

    # Where each cell's share for each shard ends, in the order of the cell's own permutation.
    ends = np.cumsum(np.array(matrix, np.int64).reshape(cells, shards), axis=1).tolist()
    schema = T.StructType([T.StructField(cell, T.IntegerType()), T.StructField(place, T.ArrayType(T.LongType()))])
    plan = F.broadcast(docs.sparkSession.createDataFrame(list(enumerate(ends)), schema))
    dealt = (
        keyed.withColumn(rank, F.row_number().over(Window.partitionBy(cell).orderBy(order)))
        .join(plan, cell)
        .withColumn("shard", F.size(F.filter(place, lambda end: end < F.col(rank))))
        .drop(place, rank)
    )
    # A shard is permuted in parts, by ranges of a second hash; a part starts where those before it end.
    second = F.xxhash64(order, F.lit(2))
    parts = int(min(CELLS, max(1, count // shards // CELL_ROWS)))
    dealt = dealt.withColumn(part, F.pmod(second, F.lit(parts)).cast("int"))
    sizes = dealt.groupBy("shard", part).count()
    before = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = F.broadcast(sizes.select("shard", part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(place)))
    within = F.row_number().over(Window.partitionBy("shard", part).orderBy(F.xxhash64(order, F.lit(3))))
    return (
        dealt.withColumn(rank, within)
        .join(starts, ["shard", part])
        .withColumn("slot", (F.col(place) + F.col(rank) - 1).cast("long"))
        .select(*columns, "shard", "slot")
    )
