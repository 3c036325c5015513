"""Connected components of a link table, by minimum-label propagation with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relform.runtime import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; the component is its smallest node.

    Each round gives a node the smallest label among its neighbours and then that
    label's own label, so labels travel at least twice as far as in the round
    before.  The minimum is combined before each shuffle, so a node with very many
    links costs no single task.  Labels are checkpointed; nothing but one
    "anything changed" flag per round reaches the driver.  Links with a NULL end
    are ignored; an empty table gives an empty table.
    """
    links = links.where("a is not null and b is not null")
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")))
    while True:
        offered = edges.join(labels, edges["b"] == labels["node"]).select(F.col("a").alias("node"), "component")
        nearest = labels.union(offered).groupBy("node").agg(F.min("component").alias("component"))
        target = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        jumped = nearest.join(target, "component", "left").select(
            "node", F.least("component", "further").alias("component"))
        moved = materialize(jumped)
        changed = moved.join(labels.withColumnRenamed("component", "before"), "node").where("component <> before")
        if changed.isEmpty():
            return moved
        labels = moved
