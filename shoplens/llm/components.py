"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b, long);
    the component is its smallest node.

    Each round, a node takes the smallest label among its neighbours' and its
    label's own, so chains shorten by half or better. Labels stay in tables;
    a link from a node to itself is fine, and no links give no rows.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component"))
                         .withColumnRenamed("a", "node"), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near")))
        far = labels.select(F.col("node").alias("top"), F.col("component").alias("far"))
        lower = (labels.join(far, F.col("component") == F.col("top")).join(near, F.col("node") == F.col("a"))
                 .select("node", F.least("component", "far", "near").alias("component"),
                         F.col("component").alias("old")))
        stored = materialize(lower, "labels")
        labels = stored.select("node", "component")
        if stored.where(F.col("component") < F.col("old")).isEmpty():
            return labels
