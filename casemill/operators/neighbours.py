"""Distributed k-nearest-neighbour search by cosine similarity, without an all-pairs comparison.

Identical vectors are deduplicated into points, which a k-d tree partitions into leaves of bounded
size. Each point first searches its own leaf to bound the distance to any better match, then probes
only the leaves within that radius. The tree is stored as one DataFrame per level and is never
collected.
"""

import math
from collections.abc import Callable
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    count,
    explode,
    isnan,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casemill.functions.scores import TIE_DECIMALS, tie_key
from casemill.kernels.neighbours import closest, descend, plan_splits
from casemill.operators.ordering import top_per_group
from casemill.runtime import evaluate_once, checkpoint_to_parquet

LEAF_POINTS = 1024
# Maximum number of children per cell. Splits are planned from a sample of the cell's points.
MAX_BRANCHES = 256
SAMPLE_POINTS = 16_384
# Rows routed to a cell are salted into buckets of about this size to spread them across tasks.
LOT_ROWS = 2048

_SPLITS_SCHEMA = (
    "cell string, cells array<bigint>, axes array<bigint>, bounds array<double>"
)
_MATCHES_SCHEMA = "id bigint, match bigint, cosine double"


def find_nearest_neighbours(rows: DataFrame, n: int, slack: float = 0.0) -> DataFrame:
    """Find the ``n`` nearest neighbours of each ``id, group, vector`` row, excluding itself.

    Returns ``id, rank, group, match, cosine``. Ids must be unique, and vectors within a group must
    have the same dimension. Zero vectors are ignored. Cosine similarities are exact, and ties at
    nine decimals are broken by match id. A leaf is pruned if it cannot improve a point's matches by
    more than ``slack``, so each similarity is at most ``slack`` below the true value at its rank.
    """
    if n < 1 or not 0 <= slack <= 1:
        raise ValueError(f"Cannot find {n} neighbours with a slack of {slack}")
    # Search for one extra neighbour, since every row also matches itself.
    unit_vectors = checkpoint_to_parquet(_normalize_vectors(rows))
    k = n + 1
    points, plans = _build_tree(_deduplicate_vectors(unit_vectors, k))
    leaves = points.select("cell", "id", "ids", "vector")
    schema = StructType.fromDDL(_MATCHES_SCHEMA)
    search = partial(closest, n=k, tie_decimals=TIE_DECIMALS)
    same_leaf_matches = checkpoint_to_parquet(
        _apply_per_cell(leaves.drop("ids"), leaves, search, schema)
    )

    kth_cosine = when(count("*") == k, F.min("cosine")).otherwise(-math.inf)
    # The squared distance between unit vectors is 2 - 2 cos. The last term is a tolerance for ties.
    squared_radius = (2 - 2 * (kth_cosine + slack - 10.0**-TIE_DECIMALS)).alias("reach")
    bounds = (
        same_leaf_matches.groupBy("id")
        .agg(squared_radius, kth_cosine.alias("worst"))
        .where(col("reach") > 0)
    )
    probes = points.join(bounds, "id")
    probes = probes.selectExpr(
        "id", "vector", "reach", "worst", "cell AS home", "root AS cell"
    )
    probes = checkpoint_to_parquet(probes)
    leaf_dfs = []
    for plan in plans:
        leaf_rows, probes = _route_to_child_cells(probes, plan)
        leaf_dfs.append(leaf_rows)
    probes = reduce(DataFrame.unionByName, leaf_dfs, probes).where(
        col("cell") != col("home")
    )
    cross_leaf_matches = _apply_per_cell(
        probes.drop("reach", "home"), leaves, search, schema
    )
    return _rank_matches(
        unit_vectors, points, same_leaf_matches.union(cross_leaf_matches), n
    )


def _normalize_vectors(rows: DataFrame) -> DataFrame:
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    valid_rows = evaluate_once(rows, "norm", norm).where(
        (col("norm") > 0) & ~isnan("norm")
    )
    unit_vector = transform("vector", lambda x: x / col("norm"))
    return valid_rows.select("id", "group", unit_vector.alias("vector"))


def _deduplicate_vectors(unit_vectors: DataFrame, n_ids: int) -> DataFrame:
    """Deduplicate vectors per group, keeping the lowest ``ids``, as only those can be matches."""
    lowest_id_rows = top_per_group(
        unit_vectors, ["group", "vector"], ["id"], n_ids, "place"
    )
    ids = sort_array(collect_list("id")).alias("ids")
    points = lowest_id_rows.groupBy("group", "vector").agg(F.min("id").alias("id"), ids)
    return points.withColumn("root", F.hex(col("group").cast("string")))


def _build_tree(points: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Build the k-d tree. Return the points with their leaf as ``cell``, and each level's splits.

    A cell is identified by its path, e.g. ``<root>/17/3``. A negative ``reach`` (squared search
    radius) routes each point down a single path.
    """
    leaf_points = LEAF_POINTS
    max_branches = MAX_BRANCHES

    def plan_cell_splits(sample: pa.Table) -> pa.Table:
        return plan_splits(
            sample, min(4 * sample["count"][0].as_py() // leaf_points, max_branches)
        )

    points = checkpoint_to_parquet(
        points.withColumns({"cell": col("root"), "reach": lit(-1.0)})
    )
    plans = []
    leaf_dfs = []
    while True:
        oversized_cells = checkpoint_to_parquet(
            points.groupBy("cell").count().where(col("count") > leaf_points)
        )
        if oversized_cells.isEmpty():
            return (
                checkpoint_to_parquet(
                    reduce(DataFrame.unionByName, leaf_dfs, points).drop("reach")
                ),
                plans,
            )
        is_sampled = pmod(xxhash64("id", "cell"), "count") < SAMPLE_POINTS
        sample = points.join(oversized_cells, "cell").where(is_sampled)
        plans.append(
            checkpoint_to_parquet(
                sample.groupBy("cell").applyInArrow(plan_cell_splits, _SPLITS_SCHEMA)
            )
        )
        leaf_rows, points = _route_to_child_cells(points, plans[-1])
        leaf_dfs.append(leaf_rows)


def _route_to_child_cells(
    rows: DataFrame, plan: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows already in a leaf, and the rest routed to the child cells in ``plan``.

    Only the routed rows are checkpointed again.
    """
    leaf_rows = rows.join(plan, "cell", "left_anti")
    routed_rows = _apply_per_cell(
        rows.join(plan, "cell", "left_semi"), plan, descend, rows.schema
    )
    return leaf_rows, checkpoint_to_parquet(routed_rows)


def _apply_per_cell(
    rows: DataFrame, cell_data: DataFrame, func: Callable, schema: StructType
) -> DataFrame:
    """Salt each cell's ``rows`` into buckets and apply ``func`` to each bucket.

    The matching ``cell_data``, which is bounded in size, is replicated to every bucket.
    """
    bucket_counts = rows.groupBy("cell").agg(
        ceil(count("*") / LOT_ROWS).alias("n_lots")
    )
    bucket_counts = checkpoint_to_parquet(bucket_counts)
    empty_table = to_arrow_schema(schema).empty_table()
    salted = rows.join(bucket_counts, "cell").withColumn(
        "lot", pmod(xxhash64("id"), "n_lots")
    )
    bucket_ids = explode(sequence(lit(0), col("n_lots") - 1))
    replicated = cell_data.join(bucket_counts, "cell").withColumn("lot", bucket_ids)

    def process_bucket(bucket: pa.Table, cell_table: pa.Table) -> pa.Table:
        return (
            func(bucket.drop_columns(["n_lots", "lot"]), cell_table)
            if bucket.num_rows
            else empty_table
        )

    left, right = (
        df.toDF(*df.columns).groupBy("cell", "lot") for df in (salted, replicated)
    )
    return left.cogroup(right).applyInArrow(process_bucket, schema)


def _rank_matches(
    unit_vectors: DataFrame, points: DataFrame, matches: DataFrame, n: int
) -> DataFrame:
    """Join each point's top matches back to the original rows, excluding self-matches."""
    sort_key = (-tie_key("cosine")).alias("place")
    top_matches = top_per_group(
        matches, ["id"], [sort_key, "match"], n + 1, "rank"
    ).groupBy("id")
    match_lists = top_matches.agg(
        sort_array(collect_list(struct(sort_key, "match", "cosine"))).alias("best")
    )
    match_lists = checkpoint_to_parquet(
        points.join(match_lists, "id").select("group", "vector", "best")
    )
    neighbours = F.slice(
        F.filter("best", lambda entry: entry["match"] != col("id")), 1, n
    )
    exploded = unit_vectors.join(match_lists, ["group", "vector"]).select(
        "id", "group", posexplode(neighbours)
    )
    rank = (col("pos") + 1).alias("rank")
    return exploded.select("id", rank, "group", "col.match", "col.cosine")
