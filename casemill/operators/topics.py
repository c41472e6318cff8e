"""Operations on topic models stored as DataFrames.

The default long format has one row per ``label, topic_id, term`` with a raw ``weight``; missing
terms have weight 0. The *term rows* format stores the same data in one row per ``label, term``,
with the array columns ``topic_ids`` and ``weights``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    inline,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
    zip_with,
)

from casemill.kernels.topic_matrices import CANDIDATES_SCHEMA, heavy_candidates
from casemill.operators.lookups import lookup_join
from casemill.operators.ordering import top_per_group

TOPIC_KEY = ["label", "topic_id"]
# Hash buckets per requested term, chosen so that few of the top terms collide.
BUCKETS_PER_TERM = 3


def filter_positive_weights(weights: DataFrame) -> DataFrame:
    """Return the rows with a positive weight. A topic with no such rows is treated as absent."""
    return weights.filter(col("weight") > 0)


def select_model(df: DataFrame, label: str | None) -> DataFrame:
    """Return the rows of one model, or an empty DataFrame if ``label`` is None."""
    return df.filter(col("label") == lit(label))


def to_term_rows(weights: DataFrame) -> DataFrame:
    """Group each term's weights into arrays, whose size is bounded by the model's topic count."""
    entries = collect_list(struct("topic_id", "weight"))
    array_cols = [
        entries["topic_id"].alias("topic_ids"),
        entries["weight"].alias("weights"),
    ]
    return filter_positive_weights(weights).groupBy("label", "term").agg(*array_cols)


def from_term_rows(term_rows: DataFrame) -> DataFrame:
    """Explode term rows back to long format. The inverse of ``to_term_rows``."""
    entries = inline(arrays_zip("topic_ids", "weights")).alias("topic_id", "weight")
    exploded = term_rows.select("label", "term", entries)
    return exploded.select(*TOPIC_KEY, "term", col("weight").cast("double"))


def compute_topic_totals(weights: DataFrame) -> DataFrame:
    """Compute ``total_weight`` and ``n_terms`` for each topic."""
    agg_exprs = [F.sum("weight").alias("total_weight"), count("*").alias("n_terms")]
    return filter_positive_weights(weights).groupBy(TOPIC_KEY).agg(*agg_exprs)


def normalize_weights(weights: DataFrame) -> DataFrame:
    """Return the positive weights, normalized to sum to 1 within each topic."""
    with_totals = lookup_join(
        filter_positive_weights(weights), compute_topic_totals(weights), TOPIC_KEY
    )
    normalized = col("weight") / col("total_weight")
    return with_totals.select(*TOPIC_KEY, "term", normalized.alias("weight"))


def normalize_term_rows(term_rows: DataFrame) -> DataFrame:
    """Normalize term rows as in ``normalize_weights``, preserving their format.

    The rows must be dense, listing every topic.
    """
    totals = sort_array(collect_list(struct("topic_id", "total_weight")))[
        "total_weight"
    ]
    models = (
        compute_topic_totals(from_term_rows(term_rows))
        .groupBy("label")
        .agg(totals.alias("totals"))
    )
    normalized = zip_with("weights", "totals", lambda weight, total: weight / total)
    return (
        lookup_join(term_rows, models, ["label"])
        .withColumn("weights", normalized)
        .drop("totals")
    )


def compute_term_distributions(weights: DataFrame) -> DataFrame:
    """Compute each term's ``probability`` in every topic where it has a positive weight."""
    return normalize_weights(weights).withColumnRenamed("weight", "probability")


def select_top_term_candidates(weights: DataFrame, n: int) -> DataFrame:
    """Prune the positive weights to candidates for each topic's top ``n``, without a full sort.

    Each topic's weights are hashed into buckets. The ``n``-th largest bucket maximum is a lower
    bound on the top ``n`` weights, so terms below it can be dropped.
    """
    bucket = pmod(xxhash64("weight"), lit(BUCKETS_PER_TERM * max(n, 1))).alias("lot")
    bucket_maxima = (
        filter_positive_weights(weights)
        .groupBy(*TOPIC_KEY, bucket)
        .agg(F.max("weight").alias("_least"))
    )
    thresholds = top_per_group(
        bucket_maxima, TOPIC_KEY, [desc("_least")], n, "place"
    ).filter(col("place") == n)
    joined = lookup_join(
        filter_positive_weights(weights),
        thresholds.select(*TOPIC_KEY, "_least"),
        TOPIC_KEY,
        "left",
    )
    return joined.filter(col("weight") >= zeroifnull("_least")).select(weights.columns)


def get_top_terms(weights: DataFrame, n: int) -> DataFrame:
    """Return each topic's top ``n`` terms by weight, with their ``term_rank``.

    Ties are broken by term in code point order.
    """
    return _top_n_by_weight(select_top_term_candidates(weights, n), n)


def get_top_terms_from_term_rows(term_rows: DataFrame, n: int) -> DataFrame:
    """Return the top terms as in ``get_top_terms``, without exploding all the term rows.

    The rows must be dense, listing every topic.
    """
    dense = term_rows.select("label", "term", "weights")
    return _top_n_by_weight(
        dense.mapInArrow(partial(heavy_candidates, n=n), CANDIDATES_SCHEMA), n
    )


def collect_top_terms(
    ranked: DataFrame, group_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate terms already limited by ``term_rank`` into a ``top_terms`` array in rank order."""
    terms = sort_array(collect_list(struct("term_rank", "term")))["term"]
    return ranked.groupBy(*group_cols).agg(terms.alias("top_terms"), *agg_exprs)


def describe_topics(weights: DataFrame, n: int) -> DataFrame:
    """Return each topic's top ``n`` terms as a string, with their share of its total weight."""
    top_terms = collect_top_terms(
        get_top_terms(weights, n), TOPIC_KEY, F.sum("weight").alias("top_weight")
    )
    return top_terms.join(compute_topic_totals(weights), TOPIC_KEY).select(
        *TOPIC_KEY,
        array_join("top_terms", "; ").alias("top_terms"),
        least(col("top_weight") / col("total_weight"), lit(1.0)).alias("top_share"),
        "n_terms",
    )


def _top_n_by_weight(weights: DataFrame, n: int) -> DataFrame:
    return top_per_group(
        filter_positive_weights(weights),
        TOPIC_KEY,
        [desc("weight"), "term"],
        n,
        "term_rank",
    )
