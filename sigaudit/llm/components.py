"""Connected components of a link table, by repeated joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigaudit.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node in ``links`` (``a``, ``b``).

    In each round a node takes the smallest root among its neighbours, and then that
    root's own root, so that even a long chain needs few rounds.  Every round is stored,
    which keeps the lineage short.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct(), "links")
    roots = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).withColumnRenamed("a", "node"), "roots")
    while True:
        near = (both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near")))
        nearer = roots.join(near, roots["node"] == near["a"]).select(
            "node", F.col("root").alias("before"), F.least("root", "near").alias("root"))
        onward = roots.select(F.col("node").alias("at"), F.col("root").alias("next"))
        moved = stored(nearer.join(onward, F.col("root") == F.col("at"), "left").select(
            "node", "before", F.least("root", F.coalesce("next", "root")).alias("root")), "roots")
        roots = moved.select("node", "root")
        if moved.filter("before <> root").isEmpty():
            return roots
