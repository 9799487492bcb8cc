"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.operators.joins import lookup_join, with_group_aggregates
from hemicycle.sources.scratch import drop_materialized, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` that has an edge to another node with its ``component``, the smallest node in it.

    ``edges`` has two columns, the endpoints of an undirected edge. In each iteration, every node picks as its
    leader the node with the lowest hash among itself and its neighbours, and merges into its leader's leader.
    This shrinks the graph by a constant factor, so even a long path takes a logarithmic number of progressively
    cheaper iterations. Adjacency lists are never collected, and each iteration is materialized before the next.
    """
    edges = _materialize_edges(edges)
    mappings = []
    while not edges.isEmpty():
        initial_leaders = materialize(_choose_leaders(edges, seed=len(mappings)))
        mapping = materialize(_compress_paths(initial_leaders, initial_leaders))
        drop_materialized(initial_leaders)
        mappings.append(mapping)
        half_relabeled = (
            lookup_join(edges, mapping, "node", "inner")
            .select("leader", "neighbour")
            .toDF("neighbour", "node")
        )
        contracted = _materialize_edges(
            lookup_join(half_relabeled, mapping, "node", "inner").select(
                "leader", "neighbour"
            )
        )
        drop_materialized(edges)
        edges = contracted
    if not mappings:
        return edges.toDF("node", "component")

    leaders = mappings.pop()
    for mapping in reversed(mappings):
        leaders = _compress_paths(mapping, leaders)
    return with_group_aggregates(
        materialize(leaders), ["leader"], component=F.min("node")
    ).select("node", "component")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("node", "neighbour").where(
        F.col("node") != F.col("neighbour")
    )
    canonical_edges = non_loop_edges.select(
        F.least(*non_loop_edges.columns).alias("node"),
        F.greatest(*non_loop_edges.columns).alias("neighbour"),
    )
    return materialize(canonical_edges.distinct())


def _compress_paths(leaders: DataFrame, next_leaders: DataFrame) -> DataFrame:
    """Replace each node's leader with that leader's own leader in ``next_leaders``, if it has one."""
    joined = lookup_join(leaders, next_leaders.toDF("leader", "_next"), "leader")
    return joined.select("node", F.coalesce("_next", "leader").alias("leader"))


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in edges.columns
    ]
    return (
        edges.select(
            F.least(*candidates).alias("_bid"),
            F.explode(F.array(*edges.columns)).alias("node"),
        )
        .groupBy("node")
        .agg(F.min("_bid")["node"].alias("leader"))
    )
