"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import fix


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (a, b): columns ``node`` and ``root``.

    Every round gives a node the smallest root among its own and its neighbours',
    and then its root's root, so long chains shrink fast.  Rounds end when
    nothing changes.
    """
    both = fix(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    roots = fix(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")))
    while True:
        seen = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        new = roots.join(seen, roots["node"] == seen["a"]).select("node", F.least("root", "near").alias("next"), "root")
        jump = new.select(F.col("node").alias("n"), F.col("next").alias("far"))
        new = fix(new.join(jump, new["next"] == jump["n"]).select("node", F.least("next", "far").alias("next"), "root"))
        changed = new.where("next < root").limit(1).count()
        roots = new.select("node", F.col("next").alias("root"))
        if not changed:
            return roots
