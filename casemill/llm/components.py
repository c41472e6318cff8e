"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from casemill.runtime import checkpoint_to_parquet

# A star graph contracts in two rounds with a fixed ordering; long chains need periodic reseeding.
_ROUNDS_PER_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for the edges ``a, b``. A component's id is an arbitrary member.

    In each round, every node picks the first node of its neighbourhood in a pseudo-random ordering
    as its leader, and edges are remapped to the leaders. The number of rounds is logarithmic in the
    node count, and no step collects a node's neighbours or a component's members.
    """
    leaders_by_round = []
    while not (edges := checkpoint_to_parquet(_distinct_links(edges))).isEmpty():
        leaders = checkpoint_to_parquet(
            _elect_leaders(edges, len(leaders_by_round) // _ROUNDS_PER_ORDER)
        )
        leaders_by_round.append(leaders)
        remapped = edges.join(leaders.toDF("a", "of_a"), "a").join(
            leaders.toDF("b", "of_b"), "b"
        )
        edges = remapped.select("of_a", "of_b").toDF("a", "b")

    components = edges.toDF("node", "component")
    for leaders in reversed(leaders_by_round):
        joined = leaders.join(components.toDF("leader", "component"), "leader", "left")
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def _distinct_links(edges: DataFrame) -> DataFrame:
    normalized = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return normalized.filter(col("a") != col("b")).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(seed)).alias("rank"), col(node_col).alias("node")
        )

    candidate = least(rank_node("a"), rank_node("b")).alias("first")
    endpoints = edges.select(explode(array("a", "b")).alias("node"), candidate)
    return endpoints.groupBy("node").agg(
        min_by("first.node", "first.rank").alias("leader")
    )
