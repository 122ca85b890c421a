"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.texts import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of edges ``a``, ``b``.

    Every node takes the smallest root among its neighbours, then the root of that root, until
    nothing changes; the second step halves the way each time. Each round's table is saved.
    """
    both = saved(edges.select("a", "b").union(edges.select("b", "a")).filter("a <> b").distinct(), "edges")
    roots = saved(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")), "roots")
    while True:
        near = (
            both.join(roots, both.b == roots.node)
            .groupBy("a")
            .agg(F.min("root").alias("nearest"))
            .join(roots, F.col("a") == roots.node)
            .select("node", F.col("root").alias("old"), F.least("root", "nearest").alias("via"))
        )
        far = roots.select(F.col("node").alias("via"), F.col("root").alias("further"))
        found = saved(near.join(far, "via").select("node", "old", F.least("via", "further").alias("root")), "roots")
        roots = found.select("node", "root")
        if found.filter("old <> root").isEmpty():
            return roots
