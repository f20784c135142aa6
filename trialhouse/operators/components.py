"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each
iteration, every node takes a short walk, always to the neighbour with the smallest hash, and merges
into the visited node with the smallest hash. A star collapses in one iteration and a chain shrinks
by a constant factor, so there are O(log n) iterations, each cheaper than the last. Adjacency lists
are never built.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialhouse.operators.joins import adaptive_skew_join
from trialhouse.sources.scratch import materialize, release

_WALK_LENGTH = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with their connected component.

    Args:
        edges: Columns ``src`` and ``dst`` of the same orderable type. Duplicates, self-loops and
            edges with a null endpoint are ignored. The input is read twice, so materialize it first
            if it is expensive to compute.

    Returns:
        One row per ``node`` that has an edge, with ``component`` (the smallest reachable node) and
        ``size`` (the number of nodes in the component).
    """
    edges = edges.select("src", "dst").filter(F.col("src") != F.col("dst"))
    leader_maps = []
    for seed in count():
        leader_maps.append(_choose_leaders(edges, seed))
        previous_edges = edges
        edges = materialize(_contract_edges(edges, leader_maps[-1]))
        release(previous_edges)
        if edges.isEmpty():
            break

    roots = last_leader_map = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        joined = _lookup_next_node(leader_map, "leader", roots)
        roots = joined.select("node", F.coalesce("next", "leader").alias("leader"))
    if leader_maps:
        roots = materialize(roots)
        release(last_leader_map, *leader_maps)
    release(edges)
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return adaptive_skew_join(roots, components, ["leader"]).select(
        "node", "component", "size"
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return a materialized mapping from each ``node`` to the ``leader`` it merges into."""

    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    both_directions = F.stack(F.lit(2), "src", "dst", "dst", "src").alias(
        "node", "neighbour"
    )
    min_hash_neighbours = materialize(
        edges.select(both_directions)
        .groupBy("node")
        .agg(F.min_by("neighbour", hash_node("neighbour")).alias("neighbour"))
    )
    walks = min_hash_neighbours.toDF("node", "at").withColumn("leader", F.col("at"))
    leader = F.when(hash_node("next") < hash_node("leader"), F.col("next")).otherwise(
        F.col("leader")
    )
    for _ in range(_WALK_LENGTH - 1):
        next_hops = _lookup_next_node(walks, "at", min_hash_neighbours)
        walks = next_hops.select(
            "node", F.col("next").alias("at"), leader.alias("leader")
        )
    leaders = materialize(walks.select("node", "leader"))
    release(min_hash_neighbours)
    return leaders


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for column in ("src", "dst"):
        edges = (
            _lookup_next_node(edges, column, leaders)
            .drop(column)
            .withColumnRenamed("next", column)
        )
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .distinct()
    )


def _lookup_next_node(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Left join a two-column mapping on ``column``, adding the mapped node as ``next``."""
    return adaptive_skew_join(df, mapping.toDF(column, "next"), [column], "left")
