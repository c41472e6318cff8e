"""Reports on themes across courts, years and searches.

``ranked`` comes from ``labels.rank_clusters``. Cases are aggregated before window aggregations run.
"""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
)

from casemill.functions.text import empty_to_null, leading_year
from casemill.operators.clusters import CLUSTER_KEY
from casemill.operators.corpus import drop_short
from casemill.operators.labels import (
    N_TOP_CLUSTERS,
    explode_ranked_clusters,
    get_top_clusters,
)
from casemill.operators.ordering import top_per_group
from casemill.runtime import checkpoint, evaluate_once

TREND_YEARS = 5
N_EXEMPLARS = 10


def compute_share_by_court(ranked: DataFrame, cases: DataFrame) -> DataFrame:
    """Compute each theme's mean score per court and its ``lift`` over the mean of all courts."""
    courts = cases.select("case_id", empty_to_null("court_id").alias("court_id"))
    court_totals = (
        explode_ranked_clusters(ranked.join(courts, "case_id"))
        .groupBy("label", "court_id", "cluster_id")
        .agg(
            count("*").alias("n_cases"),
            count_if(col("cluster_rank") == 1).alias("n_top"),
            F.sum("score").alias("total"),
        )
    )
    cluster_window = Window.partitionBy(CLUSTER_KEY)
    court_mean = col("total") / col("n_cases")
    overall_mean = F.sum("total").over(cluster_window) / F.sum("n_cases").over(
        cluster_window
    )
    return court_totals.withColumns(
        {"mean_score": court_mean, "lift": try_divide(court_mean, overall_mean)}
    ).drop("total")


def compute_trend_by_year(ranked: DataFrame, cases: DataFrame) -> DataFrame:
    """Compute each theme's mean score per filing year and over a trailing five-year window."""
    years = cases.select(
        "case_id", leading_year("date_filed").alias("year_filed")
    ).dropna()
    yearly_totals = (
        explode_ranked_clusters(ranked.join(years, "case_id"))
        .groupBy(*CLUSTER_KEY, "year_filed")
        .agg(count("*").alias("n_cases"), F.sum("score").alias("total"))
    )
    trend_window = (
        Window.partitionBy(CLUSTER_KEY)
        .orderBy("year_filed")
        .rangeBetween(1 - TREND_YEARS, 0)
    )
    means = {
        "mean_score": col("total") / col("n_cases"),
        "five_year_score": F.sum("total").over(trend_window)
        / F.sum("n_cases").over(trend_window),
    }
    return yearly_totals.withColumns(means).drop("total")


def select_exemplars(
    ranked: DataFrame, cases: DataFrame, n: int = N_EXEMPLARS
) -> DataFrame:
    """Return the ``n`` highest-scoring cases per theme, excluding cases with short texts."""
    eligible = drop_short(cases).select("case_id", "case_name")
    candidates = explode_ranked_clusters(ranked.join(eligible, "case_id")).filter(
        col("score") > 0
    )
    top_cases = top_per_group(
        candidates, CLUSTER_KEY, [desc("score"), "case_id"], n, "case_rank"
    )
    return top_cases.select(*CLUSTER_KEY, "case_rank", "case_id", "case_name", "score")


def compute_co_occurrence(ranked: DataFrame) -> DataFrame:
    """Count how often two themes co-occur in a case's top three, with the ``lift`` over chance."""
    top_clusters = F.filter(
        F.slice("ranked", 1, N_TOP_CLUSTERS), lambda entry: entry["score"] > 0
    )
    cases = evaluate_once(ranked, "leaders", sort_array(top_clusters["cluster_id"]))
    # Pre-aggregate cases with the same top clusters so later stages do not grow with the corpus.
    cluster_sets = checkpoint(
        cases.filter(size("leaders") > 0).groupBy("label", "leaders").count()
    )

    index_pairs = combinations(range(N_TOP_CLUSTERS), 2)
    cluster_pairs = array(
        *(struct(get("leaders", i), get("leaders", j)) for i, j in index_pairs)
    )
    pair_counts = (
        cluster_sets.select(
            "label", "count", inline(cluster_pairs).alias("cluster_a", "cluster_b")
        )
        .dropna()
        .groupBy("label", "cluster_a", "cluster_b")
        .agg(F.sum("count").alias("n_both"))
    )
    cluster_counts = (
        cluster_sets.withColumn("cluster_id", explode("leaders"))
        .groupBy(CLUSTER_KEY)
        .sum("count")
    )
    totals = cluster_sets.groupBy("label").agg(F.sum("count").alias("n_cases"))

    lift = (col("n_both") / col("n_a")) * (col("n_cases") / col("n_b"))
    return (
        pair_counts.join(
            cluster_counts.toDF("label", "cluster_a", "n_a"), ["label", "cluster_a"]
        )
        .join(cluster_counts.toDF("label", "cluster_b", "n_b"), ["label", "cluster_b"])
        .join(totals, "label")
        .select(
            "label",
            "cluster_a",
            "cluster_b",
            "n_both",
            "n_a",
            "n_b",
            lift.alias("lift"),
        )
    )


def compute_match_share(
    ranked: DataFrame, cases: DataFrame, matches: DataFrame
) -> DataFrame:
    """Compute the share of each theme's ``cases`` in ``matches``. Unscored cases form one group."""
    match_flags = matches.select("case_id", lit(True).alias("found"))
    counts = (
        cases.select("case_id")
        .join(get_top_clusters(ranked), "case_id", "left")
        .join(match_flags, "case_id", "left")
        .groupBy("label", "top_cluster")
        .agg(count("*").alias("n_cases"), count("found").alias("n_matching"))
    )
    return counts.withColumn("match_share", col("n_matching") / col("n_cases"))
