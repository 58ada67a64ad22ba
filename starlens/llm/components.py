"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.support import store


def connected_components(links: DataFrame) -> DataFrame:
    """(a, b) pairs of linked nodes -> (node, root), root being the smallest node that it reaches.

    Each round gives every node the smallest root among itself and its
    neighbours, then the root of that root, which halves long chains. Rounds go
    on until no root changes. Roots that many nodes share are looked up once
    per root and task before the nodes are joined to them.
    """
    both = store(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = store(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
                  .select("node", F.least("node", "root").alias("root")))
    while True:
        near = (both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near")))
        nearer = roots.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("root").alias("was"), F.least("root", "near").alias("via"))
        jump = roots.select(F.col("node").alias("via"), F.col("root").alias("beyond"))
        roots = store(nearer.join(jump, "via").select(
            "node", F.least("via", "beyond").alias("root"), (F.least("via", "beyond") < F.col("was")).alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.select("node", "root")
        roots = roots.select("node", "root")
