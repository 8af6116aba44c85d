"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglog.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links(a, b), where component is the
    smallest node that links reach. Self-links and repeats are harmless.

    The graph is contracted: each node joins its smallest neighbour, links are
    redrawn between the merged nodes, and so on until none is left. A node
    passes on to its neighbour's choice in the same round, so that chains fold
    up quickly. Each round works on what the last one left."""
    links = written(links.select("a", "b").where("a <> b").distinct(), "links")
    found = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        step = step.select("node", F.least("node", "low").alias("up"))
        over = step.select(F.col("node").alias("up"), F.col("up").alias("top"))
        step = written(step.join(over, "up").select("node", F.col("top").alias("up")), "parents")
        a = step.select(F.col("node").alias("a"), F.col("up").alias("x"))
        b = step.select(F.col("node").alias("b"), F.col("up").alias("y"))
        links = written(
            links.join(a, "a").join(b, "b").where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            "links",
        )
        if found is None:
            found = step.select("node", F.col("up").alias("component"))
        else:
            up = step.select(F.col("node").alias("component"), "up")
            found = written(found.join(up, "component", "left").select("node", F.coalesce("up", "component").alias("component")), "components")
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found
