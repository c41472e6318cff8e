"""Approximate aggregations using mergeable sketches, whose size is independent of the corpus."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode_outer,
    spark_partition_id,
)

from casemill.runtime import checkpoint

# 2^14 registers give a standard error of 0.8% on a distinct count.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PERCENTILES = (10, 50, 90, 99)
MIN_FREQUENT_TERM_SHARE = 0.001
# Partial sketches are pre-aggregated into this many groups before the final merge.
MERGE_GROUPS = 64


def estimate_vocabulary(term_lists: DataFrame, group_col: str, scope: str) -> DataFrame:
    """Return exact counts and estimated ``distinct_terms`` by group and overall (scope ``all``)."""
    terms = term_lists.select(
        group_col, posexplode_outer("terms").alias("place", "term")
    )
    group_stats = terms.groupBy(group_col).agg(
        count_if(coalesce("place", lit(0)) == 0).alias("n_cases"),
        count("term").alias("n_occurrences"),
        hll_sketch_agg("term", HLL_PRECISION).alias("sketch"),
    )
    group_stats = checkpoint(group_stats.select(lit(scope).alias("scope"), "*"))
    overall_stats = group_stats.agg(
        lit("all").alias("scope"),
        F.sum("n_cases").alias("n_cases"),
        F.sum("n_occurrences").alias("n_occurrences"),
        hll_union_agg("sketch").alias("sketch"),
    )
    stats = group_stats.unionByName(overall_stats, allowMissingColumns=True)
    stats = stats.fillna(0, ["n_cases", "n_occurrences"])
    return stats.withColumn("distinct_terms", hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def find_frequent_terms(
    term_lists: DataFrame, min_share: float = MIN_FREQUENT_TERM_SHARE
) -> DataFrame:
    """Return all terms with at least ``min_share`` of the occurrences, and none below half of that.

    The frequent-items sketch has an error below ``min_share / 4`` regardless of input order, so a
    threshold of ``0.75 * min_share`` satisfies both guarantees.
    """
    max_items_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    terms = term_lists.select(explode_outer("terms").alias("term")).dropna()
    merge_group = (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
    partial_sketches = terms.groupBy(merge_group).agg(
        expr(f"approx_top_k_accumulate(term, {max_items_tracked})").alias("sketch"),
        count("*").alias("n"),
    )
    # Group by a constant so that empty input yields no rows, as the sketch requires.
    # A global aggregate would still produce one.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("n").alias("total_terms"),
    )
    items = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    estimates = merged.select(items.alias("term", "estimated_freq"), "total_terms")
    return estimates.filter(
        col("estimated_freq") >= 0.75 * min_share * col("total_terms")
    )


def estimate_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Return ``n_texts`` and the approximate ``value_col`` for each group and percentile."""
    fractions = [percentile / 100 for percentile in percentiles]
    summary = df.groupBy(group_col).agg(
        count("*").alias("n_texts"),
        percentile_approx(value_col, fractions, QUANTILE_ACCURACY).alias("values"),
    )
    quantiles = inline(arrays_zip(lit(list(percentiles)), "values")).alias(
        "percentile", value_col
    )
    return summary.select(group_col, "n_texts", quantiles).select(
        group_col, "percentile", "n_texts", value_col
    )
