"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import temporary_tables


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    In each round every node joins the one among itself and its neighbours with the smallest hash, or that
    node's own choice; links then lead between what is left. As hashes fall at random, long chains and wide
    stars alike shrink by a good part in each round, and later rounds touch only what is left of the graph.
    No links give no rows.
    """
    with temporary_tables(links.sparkSession) as written:
        left = written(links.select("a", "b").union(links.select("b", "a")).distinct())
        rounds = []
        while not rounds or not left.isEmpty():
            order = F.least(F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("to"))),
                            F.first(F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("to"))))
            chosen = written(left.groupBy("a").agg(order.alias("best")).select(F.col("a").alias("node"), "best.to"))
            further = chosen.select(F.col("node").alias("to"), F.col("to").alias("component"))
            rounds.append(written(chosen.join(further, "to").select("node", "component")))
            ends = {end: rounds[-1].select(F.col("node").alias(end), F.col("component").alias(f"new_{end}")) for end in "ab"}
            left = written(left.join(ends["a"], "a").join(ends["b"], "b").where("new_a <> new_b")
                           .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct())
        placed = rounds.pop()
        for earlier in reversed(rounds):
            later = placed.select(F.col("node").alias("component"), F.col("component").alias("last"))
            placed = earlier.join(later, "component", "left").select("node", F.coalesce("last", "component").alias("component"))
        placed = written(placed)
        names = placed.groupBy("component").agg(F.min("node").alias("name"))
        return placed.join(names, "component").select("node", F.col("name").alias("component")).checkpoint()
