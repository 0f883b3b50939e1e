"""Connected components of a graph of document links, without collecting it.

Every node repeatedly points at the smallest node it knows of, first through
its links and then through what its own target points at, so chains shorten by
half or more each pass.  Passes end when no pointer changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable from it as ``component``, for
    every node of the ``(a, b)`` links.  No links give no rows."""
    checkpoint_root(links.sparkSession)
    edges = links.select("a", "b").where("a <> b")
    edges = edges.union(edges.select("b", "a")).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels = labels.checkpoint()
    while True:
        targets = labels.select(F.col("node").alias("b"), F.col("component").alias("near"))
        offers = edges.join(targets, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        closer = (labels.join(offers, "node")
                  .select("node", F.col("component").alias("old"), F.least("component", "near").alias("next")))
        jumps = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        moved = (closer.join(jumps, "next")
                 .select("node", F.least("next", "beyond").alias("component"),
                         (F.least("next", "beyond") != F.col("old")).alias("changed")).checkpoint())
        labels = moved.select("node", "component")
        if moved.where("changed").isEmpty():
            return labels
