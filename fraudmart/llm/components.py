"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that is linked to a smaller one.

    ``links`` has two columns of node ids; a component is named by its smallest node.
    Every node hands its neighbours its smallest neighbour until all nodes of a
    component point at its smallest node (alternating large and small stars), which
    takes a number of steps that grows with the logarithm of the longest chain. A
    node with very many links is reduced by partial aggregation and a join, so its
    links need not meet in one task. Links with a null end are ignored."""
    a, b = links.columns
    edges = checkpointed(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .distinct()
    )
    state = _state(edges)
    while True:
        both = edges.union(edges.select("other", "node"))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = (
            both.join(least, "node")
            .where("other > node")
            .select(F.col("other").alias("node"), F.least("least", "node").alias("other"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        small = large.join(least, "node").where("other <> least").select("other", "least")
        edges = checkpointed(least.union(small).toDF("node", "other").distinct())
        before, state = state, _state(edges)
        if state == before:
            return edges.toDF("node", "component")


def _state(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
