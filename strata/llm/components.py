"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import written_once


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Each round takes the smallest label among a node's neighbours and then the label of that
    label, so long chains shorten quickly. Every round is written to the shared folder. No links
    give an empty result.
    """
    both = written_once(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = written_once(both.groupBy(F.col("a").alias("node"))
                          .agg(F.least(F.min("a"), F.min("b")).alias("component")))
    while True:
        around = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(around, labels["node"] == around["a"]).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("label"))
        jump = lower.select(F.col("node").alias("label"), F.col("label").alias("further"))
        step = written_once(lower.join(jump, "label").select("node", "before", F.least("label", "further").alias("component")))
        labels = step.select("node", "component")
        if step.where(F.col("component") != F.col("before")).isEmpty():
            return labels
