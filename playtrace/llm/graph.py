"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrace.llm.tables import stored


def _roots(parents: DataFrame) -> DataFrame:
    """Follows ``parent`` (always smaller than ``node``) to the end, in steps of doubled length."""
    while True:
        upper = parents.select(F.col("node").alias("parent"), F.col("parent").alias("upper"))
        parents = stored(
            parents.join(upper, "parent", "left").select("node", F.coalesce("upper", "parent").alias("parent"), F.col("upper").isNotNull().alias("moved")),
            "roots",
        )
        if parents.where("moved").isEmpty():
            return parents.select("node", "parent")
        parents = parents.select("node", "parent")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with over any number of ``a``-``b`` links.

    Each round hangs every node under its smallest neighbour, follows these
    to the top, and keeps the links between different tops.  Rounds grow with
    the logarithm of the longest path.  Nodes without links are left out, and so
    is a component's smallest node.
    """
    ordered = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    links, rounds = links.where("a <> b").select(*ordered), []
    while True:
        roots = _roots(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent")))
        rounds.append(roots)
        top = lambda side: roots.select(F.col("node").alias(side), F.col("parent").alias(f"top_{side}"))
        links = stored(
            links.join(top("a"), "a", "left").join(top("b"), "b", "left")
            .select(F.coalesce("top_a", "a").alias("a"), F.coalesce("top_b", "b").alias("b"))
            .where("a <> b").select(*ordered).distinct(),
            "links",
        )
        if links.isEmpty():
            break
    # A top of one round may hang under another in the next.
    found = rounds[0] if len(rounds) == 1 else _roots(reduce(DataFrame.unionByName, rounds))
    return found.withColumnRenamed("parent", "component")
