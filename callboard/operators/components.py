"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .materialize import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b); component is its smallest node.

    Alternates two steps that hook each node's neighbours to the smallest one,
    which shortens long chains in every round; ends when the edges no longer
    change. Edges stay in tables: each round writes its result, and the
    smallest neighbours are written apart so that a join on a node with very
    many neighbours can be split. Loops and null nodes are ignored.
    """
    state = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, before = materialize(state, "components"), None
    while True:
        seen = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            break
        before = seen
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")), "component-roots")
        # Larger neighbours hook to the smallest node around.
        state = materialize(
            both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct(), "components"
        )
        least = materialize(state.groupBy("a").agg(F.min("b").alias("root")), "component-roots")
        # Smaller neighbours, and the node itself, hook to the smallest of them.
        hooked = state.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        state = materialize(hooked.unionByName(least.select("a", F.col("root").alias("b"))).distinct(), "components")
    roots = state.select(F.col("b").alias("node")).distinct()
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
