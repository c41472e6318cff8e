"""Personalized PageRank over the host link graph, using only DataFrame operations."""

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from casemill.runtime import checkpoint_to_parquet

DAMPING = 0.85
TOLERANCE = 1e-4


def personalized_pagerank(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return ``host, score`` for ``seeds`` and all hosts reachable via ``source, target`` edges.

    In each iteration, a host distributes a ``damping`` fraction of its score evenly across its
    targets. The remainder, and the entire score of dangling hosts, is split evenly among the seeds.
    Scores sum to the number of seeds, so each seed contributes 1 regardless of graph size.
    Iteration stops when the L1 change is within ``tolerance`` times that sum. Edges and seeds are
    deduplicated; nulls and self-loops are dropped.

    Incoming contributions are partially aggregated before the shuffle. Both sides of the join are
    checkpointed, so adaptive query execution can split the skewed partitions of high-degree hosts.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("The damping and the tolerance lie between 0 and 1")
    edges = edges.select(col("source").alias("host"), "target")
    edges = checkpoint_to_parquet(edges.filter(col("host") != col("target")).distinct())
    hosts = checkpoint_to_parquet(_degrees_and_seeds(edges, seeds))
    is_seed = col("is_seed")
    has_links = col("n_links") > 0
    n_seeds, linked_mass = hosts.agg(
        count_if(is_seed), count_if(is_seed & has_links)
    ).first()
    scores = hosts.filter(is_seed).withColumn("score", lit(1.0))

    # The change decays by at least the damping factor each time, which bounds the iteration count.
    for _ in range(math.ceil(math.log(tolerance / 2, damping)) if linked_mass else 0):
        next_scores = _step(
            edges, hosts, scores, damping, restart=1 - damping * linked_mass / n_seeds
        )
        observation = Observation()
        linked_score = when(has_links, col("score")).otherwise(0.0)
        metrics = F.sum("change").alias("change"), F.sum(linked_score).alias("moving")
        scores = checkpoint_to_parquet(
            next_scores.observe(observation, *metrics).drop("change")
        )
        linked_mass = observation.get["moving"]
        if observation.get["change"] <= tolerance * n_seeds:
            break
    return scores.select("host", "score")


def _degrees_and_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    edges_and_seeds = edges.unionByName(
        seeds.select("host").dropna(), allowMissingColumns=True
    )
    return edges_and_seeds.groupBy("host").agg(
        count("target").alias("n_links"),
        bool_or(col("target").isNull()).alias("is_seed"),
    )


def _step(
    edges: DataFrame,
    hosts: DataFrame,
    scores: DataFrame,
    damping: float,
    restart: float,
) -> DataFrame:
    """Run one power iteration and return the positive scores with their absolute ``change``."""

    def sum_or_zero(col_name: str) -> Column:
        return coalesce(F.sum(col_name), lit(0))

    contribution = (damping * col("score") / col("n_links")).alias("share")
    combined = edges.join(scores, "host").select(
        col("target").alias("host"), contribution
    )
    for df in (hosts, scores.select("host", col("score").alias("before"))):
        combined = combined.unionByName(df, allowMissingColumns=True)
    score = sum_or_zero("share") + restart * count_if("is_seed")
    next_scores = combined.groupBy("host").agg(
        sum_or_zero("n_links").alias("n_links"),
        score.alias("score"),
        F.abs(score - sum_or_zero("before")).alias("change"),
    )
    return next_scores.filter(col("score") > 0)
