"""Connected components of a graph too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each node of `links` (a, b) with the least node it reaches: columns node, component.

    Every round a node takes the least label among its neighbours, and then the
    label of its label, which halves long chains. Rounds are written to the shared
    folder, so a lost executor repeats one round at most.
    """
    both = links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct()
    edges = stored(both, "component-links")
    labels = stored(
        edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")),
        "component-labels",
    )
    while True:
        offers = (
            edges.join(labels, edges["b"] == labels["node"])
            .groupBy("a")
            .agg(F.min("component").alias("offer"))
        )
        nearer = labels.join(offers, labels["node"] == offers["a"]).select(
            "node", F.col("component").alias("before"), F.least("component", "offer").alias("component")
        )
        jumps = labels.select(F.col("node").alias("component"), F.col("component").alias("jump"))
        step = stored(
            nearer.join(jumps, "component", "left").select(
                "node", F.least("component", "jump").alias("component"), "before"
            ),
            "component-labels",
        )
        labels = step.select("node", "component")
        if step.filter("component <> before").isEmpty():
            return labels
