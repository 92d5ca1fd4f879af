"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b).

    The component is the smallest node reachable.  Each pass points every
    node at the smallest label among its neighbours and then at that label's
    own label, so long chains shrink geometrically; passes end when no label
    changes.  Links are aggregated before they are shuffled, so a node with
    many neighbours costs a row per task.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node"))
                    .agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("low"))
        # What a node learns also holds for the label that it had before.
        told = labels.join(near, labels["node"] == near["a"]).select("node", "component", F.least("component", "low").alias("low"))
        pushed = told.groupBy(F.col("component").alias("root")).agg(F.min("low").alias("root_low"))
        merged = told.join(pushed, told["component"] == pushed["root"], "left").select(
            "node", "component", F.least("low", "root_low").alias("next"))
        merged = stored(merged, "labels")
        changed = not merged.where("next < component").isEmpty()
        labels = merged.select("node", F.col("next").alias("component"))
        if not changed:
            return labels
