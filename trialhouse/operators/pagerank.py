"""Weighted PageRank of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialhouse.operators.joins import adaptive_skew_join
from trialhouse.sources.scratch import materialize, release

# At most this many iterations are recomputed after an executor is lost.
_CHECKPOINT_INTERVAL = 5


def pagerank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_slice: int = 100_000,
) -> DataFrame:
    """Compute PageRank with a fixed number of power iterations from uniform initial scores.

    Args:
        edges: Columns ``src``, ``dst`` and a positive ``weight``. Weights between the same two
            nodes are summed regardless of direction; self-loops and edges with a null endpoint are
            ignored.
        iterations: Number of power iterations.
        damping: Fraction of each score propagated along edges; the rest is distributed uniformly.
        links_per_slice: Approximate number of edges per salt bucket for hubs (high-degree nodes).
            A hub's score is replicated to each bucket, so no task has to process all of its edges.

    Returns:
        One row per ``node`` that has an edge, with its ``degree`` and ``score``. Scores sum to 1.
    """
    both_directions = F.stack(F.lit(2), "src", "dst", "dst", "src").alias(
        "node", "partner"
    )
    links = materialize(
        edges.filter(F.col("src") != F.col("dst"))
        .select(both_directions, "weight")
        .groupBy("node", "partner")
        .agg(F.sum("weight").alias("weight"))
    )
    nodes = links.groupBy("node").agg(
        F.count("*").alias("degree"), F.sum("weight").alias("total")
    )
    is_hub = F.col("degree") > links_per_slice
    node_count, hub_count = nodes.agg(F.count("*"), F.count_if(is_hub)).first()
    uniform_score = 1 / max(node_count, 1)
    salt_count = F.ceil(F.col("degree") / links_per_slice)
    transitions = materialize(
        adaptive_skew_join(links, nodes, ["node"]).select(
            "node",
            F.pmod(F.xxhash64("partner"), salt_count).alias("slice"),
            "partner",
            (F.col("weight") / F.col("total")).alias("share"),
        )
    )
    incoming_score = F.sum(F.col("score") * F.col("share"))
    # Links are symmetric, so counting incoming contributions gives the node's degree.
    agg_exprs = [
        F.count("*").alias("degree"),
        ((1 - damping) * uniform_score + damping * incoming_score).alias("score"),
    ]

    def propagate_scores(scores: DataFrame) -> DataFrame:
        # Without hubs, scores are already partitioned by node, so each iteration needs one shuffle.
        join_keys = ["node"]
        if hub_count:
            join_keys.append("slice")
            scores = scores.withColumn(
                "slice", F.explode(F.sequence(F.lit(0), salt_count - 1))
            )
        contributions = transitions.join(scores, join_keys)
        return (
            contributions.groupBy("partner")
            .agg(*agg_exprs)
            .withColumnRenamed("partner", "node")
        )

    scores = nodes.select("node", "degree", F.lit(uniform_score).alias("score"))
    last_checkpoint = links
    for iteration in range(1, iterations + 1):
        scores = propagate_scores(scores)
        if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < iterations:
            scores = materialize(scores)
            release(last_checkpoint)
            last_checkpoint = scores
    return scores
