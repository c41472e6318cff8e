"""Topic similarity and hierarchical clustering of similar topics into themes."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    log,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from casemill.functions.scores import tie_key
from casemill.kernels.linkage import (
    CLUSTERS_SCHEMA,
    COSINES_SCHEMA,
    MERGES_SCHEMA,
    FLOAT_TOLERANCE,
    cluster_table,
    cosine_table,
    merge_table,
)
from casemill.kernels.topic_matrices import PRODUCTS_SCHEMA, partial_products
from casemill.operators.lookups import lookup_join
from casemill.operators.ordering import top_per_group
from casemill.operators.topics import TOPIC_KEY, collect_top_terms, normalize_weights
from casemill.runtime import checkpoint

CLUSTER_KEY = ["label", "cluster_id"]
OTHER_TOPIC_KEY = ["other_label", "other_topic_id"]


def compute_topic_dot_products(
    probabilities: DataFrame, across_models: bool = False
) -> DataFrame:
    """Compute the ``dot`` product of each pair of topics that share a term, including self-pairs.

    Each batch of terms is reduced by one matrix product to avoid emitting topic pairs per term.
    ``probabilities`` comes from ``normalize_weights``, so its squares stay within floating-point
    range regardless of the original scale.
    """
    partition_keys = ["term"] if across_models else ["label", "term"]
    partitioned = probabilities.repartition(*partition_keys).sortWithinPartitions(
        *partition_keys
    )
    partials = partitioned.mapInArrow(partial_products, PRODUCTS_SCHEMA)
    if not across_models:
        partials = partials.filter(col("label") == col("other_label"))
    return partials.groupBy(*TOPIC_KEY, *OTHER_TOPIC_KEY).agg(F.sum("dot").alias("dot"))


def compute_topic_cosines(weights: DataFrame) -> DataFrame:
    """Compute the cosine similarity of every ordered pair of topics within each model."""
    products_by_model = compute_topic_dot_products(normalize_weights(weights)).groupBy(
        "label"
    )
    return products_by_model.applyInArrow(cosine_table, COSINES_SCHEMA)


def build_merge_tree(weights: DataFrame) -> DataFrame:
    """Return the full sequence of average-linkage merges for each model."""
    products_by_model = compute_topic_dot_products(normalize_weights(weights)).groupBy(
        "label"
    )
    return products_by_model.applyInArrow(merge_table, MERGES_SCHEMA)


def count_clusters(weights: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Return ``n_clusters`` and ``largest_cluster`` per threshold for each multi-topic model."""
    merges = build_merge_tree(weights).withColumn(
        "threshold", explode(lit(list(thresholds)))
    )
    is_merged = col("similarity") > col("threshold") + FLOAT_TOLERANCE
    return merges.groupBy("label", "threshold").agg(
        (count_if(~is_merged) + 1).alias("n_clusters"),
        F.max(when(is_merged, col("merged_size")).otherwise(1)).alias(
            "largest_cluster"
        ),
    )


def cluster_topics(weights: DataFrame, threshold: float) -> DataFrame:
    """Assign each topic a ``cluster_id`` and ``cluster_size`` by average linkage on cosines."""
    return _assign_clusters(normalize_weights(weights), threshold)


def collect_cluster_members(membership: DataFrame) -> DataFrame:
    """Return one row per cluster with its ``topic_ids`` in ascending order."""
    topic_ids = sort_array(collect_list("topic_id"))
    return membership.groupBy(CLUSTER_KEY).agg(topic_ids.alias("topic_ids"))


def compute_cluster_distributions(weights: DataFrame, threshold: float) -> DataFrame:
    """Compute each term's ``score`` as its mean probability over all topics in a cluster."""
    probabilities = normalize_weights(weights)
    return _average_term_probabilities(
        probabilities, _assign_clusters(probabilities, threshold)
    )


def describe_clusters(
    weights: DataFrame, threshold: float, n_top_terms: int
) -> DataFrame:
    """Cluster each model, and return one row per cluster with ``topic_ids`` and ``top_terms``."""
    probabilities = normalize_weights(weights)
    membership = checkpoint(_assign_clusters(probabilities, threshold))
    # Round in log space so that ties depend on significant digits, even for very small scores.
    sort_keys = [tie_key(log("score"), decimals=11).desc(), "term"]
    scores = _average_term_probabilities(probabilities, membership)
    top_terms = top_per_group(scores, CLUSTER_KEY, sort_keys, n_top_terms, "term_rank")
    return collect_cluster_members(membership).join(
        collect_top_terms(top_terms, CLUSTER_KEY), CLUSTER_KEY
    )


def summarize_clusters(clusters: DataFrame, topic_scores: DataFrame) -> DataFrame:
    """Add size and mean coherence to ``describe_clusters`` output and concatenate the top terms."""
    members = clusters.withColumn("topic_id", explode("topic_ids"))
    coherence = (
        members.join(
            topic_scores.select(*TOPIC_KEY, "topic_coherence"), TOPIC_KEY, "left"
        )
        .groupBy(*CLUSTER_KEY, "topic_ids", "top_terms")
        .agg(avg("topic_coherence").alias("average_topic_coherence"))
    )
    return coherence.select(
        *CLUSTER_KEY,
        "topic_ids",
        size("topic_ids").alias("num_topics"),
        "average_topic_coherence",
        array_join("top_terms", "; ").alias("top_terms"),
    )


def match_topics(weights: DataFrame, threshold: float) -> DataFrame:
    """Find each topic's best match in every other model, setting ``recurs`` above ``threshold``."""
    dot_products = checkpoint(
        compute_topic_dot_products(normalize_weights(weights), across_models=True)
    )
    is_same_model = col("label") == col("other_label")
    topic_norms = dot_products.filter(
        is_same_model & (col("topic_id") == col("other_topic_id"))
    )
    topic_norms = topic_norms.select(*TOPIC_KEY, sqrt("dot").alias("length"))
    other_norms = topic_norms.toDF(*OTHER_TOPIC_KEY, "other_length")

    cosine = least(col("dot") / col("length") / col("other_length"), lit(1.0))
    similarities = dot_products.join(topic_norms, TOPIC_KEY).join(
        other_norms, OTHER_TOPIC_KEY
    )
    similarities = similarities.select(
        *TOPIC_KEY, *OTHER_TOPIC_KEY, cosine.alias("cosine")
    )

    # A topic that shares no term with a model falls back to that model's first topic.
    first_topics = other_norms.groupBy("other_label").agg(
        F.min("other_topic_id").alias("other_topic_id")
    )
    fallback_keys = first_topics.agg(collect_list(struct(*OTHER_TOPIC_KEY))).scalar()
    fallbacks = topic_norms.select(
        *TOPIC_KEY, inline(fallback_keys), lit(0.0).alias("cosine")
    )

    candidates = similarities.unionByName(fallbacks).filter(~is_same_model)
    sort_keys = [tie_key("cosine").desc(), "other_topic_id", desc("cosine")]
    best_matches = top_per_group(
        candidates, [*TOPIC_KEY, "other_label"], sort_keys, 1, "place"
    ).drop("place")
    return best_matches.withColumn(
        "recurs", col("cosine") > threshold + FLOAT_TOLERANCE
    )


def compute_topic_recurrence(weights: DataFrame, threshold: float) -> DataFrame:
    """Count the other models in which each topic recurs, setting ``is_stable`` for a majority."""
    n_models = count("*")
    n_recurrences = count_if("recurs")
    return (
        match_topics(weights, threshold)
        .groupBy(TOPIC_KEY)
        .agg(
            n_models.alias("n_other_models"),
            n_recurrences.alias("n_recurrences"),
            avg("cosine").alias("mean_cosine"),
            F.min("cosine").alias("min_cosine"),
            (2 * n_recurrences > n_models).alias("is_stable"),
        )
    )


def _assign_clusters(probabilities: DataFrame, threshold: float) -> DataFrame:
    def cut_tree(dot_products: pa.Table) -> pa.Table:
        return cluster_table(dot_products, threshold)

    return (
        compute_topic_dot_products(probabilities)
        .groupBy("label")
        .applyInArrow(cut_tree, CLUSTERS_SCHEMA)
    )


def _average_term_probabilities(
    probabilities: DataFrame, membership: DataFrame
) -> DataFrame:
    cluster_terms = lookup_join(probabilities, membership, TOPIC_KEY)
    score = F.sum("weight") / F.max("cluster_size")
    return cluster_terms.groupBy(*CLUSTER_KEY, "term").agg(score.alias("score"))
