"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): nodes have equal roots if links connect them.

    Each round points every node to the smallest one among itself and its neighbours, and replaces the ends of each link
    by what they point to, until no link joins two nodes. A star, the usual shape here, takes one round; a chain of n nodes
    about log n. The links of a node are reduced before they are shuffled.
    """
    edges = links.filter("a != b").select("a", "b")
    roots = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = saved(both.groupBy("a").agg(F.min("b").alias("_low")).select(F.col("a").alias("node"), F.least("a", "_low").alias("root")), "component-step")
        if roots is None:
            roots = step
        else:
            after = step.select(F.col("node").alias("root"), F.col("root").alias("_next"))
            roots = saved(roots.join(after, "root", "left").select("node", F.coalesce("_next", "root").alias("root")), "component-roots")
        ends = edges.join(step.select(F.col("node").alias("a"), F.col("root").alias("_a")), "a").join(step.select(F.col("node").alias("b"), F.col("root").alias("_b")), "b")
        edges = saved(ends.filter("_a != _b").select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct(), "component-links")
        if edges.isEmpty():
            return roots
