"""Totals over the subtrees of a forest, by parallel tree contraction.

Each round first compresses: every unary chain (nodes with one child each) is
taken out, and what hangs below it moves up.  Pointers along a chain double in
length from join to join.  Then it rakes: leaves are finished, and their totals
go to their parents.  A compressed tree has more leaves than inner nodes, so a
round halves it at least, and the number of joins grows with the logarithm of
the tree's size, however deep it is.  At the end the chains are put back, the
last ones first.

Every join is on keys that are unique on both sides, and sums over the children
of a node are combined before the exchange, so a node with very many children
doesn't land in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrace.llm.tables import stored


def _plus(column: str, more: str | Column) -> Column:
    return (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)


def _whole_chains(chains: DataFrame, sums: list[str]) -> DataFrame:
    """Leads ``below`` of every chain node to the end of its chain; ``steps`` and ``sums`` cover the nodes before that."""
    while True:
        ahead = chains.select(
            F.col("node").alias("below"), F.col("below").alias("further"), F.col("steps").alias("more_steps"), *(F.col(s).alias(f"more_{s}") for s in sums)
        )
        chains = stored(
            chains.join(ahead, "below", "left").select(
                "node", "parent", F.coalesce("further", "below").alias("below"), _plus("steps", F.col("more_steps")),
                *(_plus(s, F.col(f"more_{s}")) for s in sums), F.col("further").isNotNull().alias("moved"),
            ),
            "chains",
        )
        if chains.where("moved").isEmpty():
            return chains.drop("moved")


def subtree_totals(forest: DataFrame, sums: list[str]) -> DataFrame:
    """``node``, and each ``bigint`` column of ``sums`` added up over the node and all below it.

    ``forest`` has a row per ``node`` with its ``parent``, null for a root.  Nodes can be of any
    type that can be joined and ordered, and must be unique.
    """
    live = stored(forest.select("node", "parent", *sums), "live")
    finished, compressed = [], []
    while not live.isEmpty():
        children = live.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"), F.max("node").alias("below"))
        counted = stored(live.join(children, "node", "left"), "counted")
        unary = counted.where("children = 1").select("node", "parent", "below", F.lit(1).cast("bigint").alias("steps"), *sums)
        rest = counted.where("children is null or children > 1").drop("below")
        extra = [F.lit(0).alias(f"extra_{s}") for s in sums]
        if not unary.isEmpty():
            chains = _whole_chains(unary, sums)
            compressed.append(chains.select("node", "below", *sums))
            top = F.max_by(F.struct("parent", *sums), "steps").alias("top")
            rest = rest.join(chains.groupBy(F.col("below").alias("node")).agg(top), "node", "left")
            rest = rest.withColumn("parent", F.when(F.col("top").isNull(), F.col("parent")).otherwise(F.col("top.parent")))
            extra = [F.coalesce(f"top.{s}", F.lit(0)).alias(f"extra_{s}") for s in sums]
        rest = stored(rest.select("node", "parent", "children", *sums, *extra), "rest")
        finished.append(rest.where("children is null").select("node", *sums))
        # A leaf gives its total, and a chain the sum of its nodes, to what is above.
        given = (F.sum(F.col(f"extra_{s}") + F.when(F.col("children").isNull(), F.col(s)).otherwise(0)).alias(f"more_{s}") for s in sums)
        gained = rest.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(*given)
        live = stored(
            rest.where("children > 1").join(gained, "node", "left").select("node", "parent", *(_plus(s, F.col(f"more_{s}")) for s in sums)), "live"
        )
    for chains in reversed(compressed):
        below = reduce(DataFrame.unionByName, finished).withColumnsRenamed({"node": "below", **{s: f"more_{s}" for s in sums}})
        finished.append(stored(chains.join(below, "below").select("node", *(_plus(s, F.col(f"more_{s}")) for s in sums)), "expanded"))
    return reduce(DataFrame.unionByName, finished) if finished else live.select("node", *sums)
