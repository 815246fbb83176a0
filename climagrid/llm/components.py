"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climagrid.operators.common import materialized


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); the smallest node names it.

    Every node takes the smallest label among its neighbours, then its label's own label, until
    nothing changes.  Labels meet by joins and minima that merge before the shuffle, so a node
    with very many links is no special case.  Each pass is checkpointed.
    """
    both = materialized(links.select("a", "b").unionByName(
        links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("component"))
    while True:
        labels = materialized(labels)
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a")
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("label"))
        onward = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        moved = materialized(lower.join(onward, "label").select(
            "node", "before", F.least("label", "next").alias("component")))
        labels = moved.select("node", "component")
        if moved.filter("component != before").isEmpty():
            return labels
