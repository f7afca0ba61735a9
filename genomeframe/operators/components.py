"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genomeframe.session import kept


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links (columns ``a`` and ``b``).

    Nodes of a component share one root, which is one of them. In each round every
    node joins the neighbour that comes first in a random order of that round, or
    stays if it comes first itself; then links join what the nodes have joined.
    Rounds grow with the logarithm of the number of nodes, and each works on the
    links that are left. Links to NULL or from a node to itself tie nothing.
    """
    links = kept(links.select("a", "b").where("a != b").distinct())
    rounds = []
    while not links.isEmpty():
        def ordered(node: str) -> F.Column:
            return F.struct(F.xxhash64(node, F.lit(len(rounds))).alias("order"),
                            F.col(node).alias("node"))
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = kept(both.groupBy("a").agg(F.min(ordered("b")).alias("least"))
                      .select(F.col("a").alias("node"),
                              F.least("least", ordered("a"))["node"].alias("root")))
        rounds.append(joined)
        left = joined.select(F.col("node").alias("a"), F.col("root").alias("c"))
        right = joined.select(F.col("node").alias("b"), F.col("root").alias("d"))
        links = kept(links.join(left, "a").join(right, "b").where("c != d")
                     .select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b"))
                     .distinct())
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    result = rounds[0]
    for later in rounds[1:]:
        later = later.select(F.col("node").alias("root"), F.col("root").alias("next"))
        result = result.join(later, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root"))
    return result
