"""Label cases with themes based on their topic mixtures, without shuffling the cases.

Scores are ranked within each case's row. ``mixtures`` has columns ``case_id, label, scores``.
``clusters`` has one row per cluster with ``label``, ``cluster_id``, ``topic_ids`` and, for text
labels, ``top_terms``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    array_size,
    col,
    collect_list,
    get,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from casemill.functions.scores import sort_by_score_desc, cluster_scores, summary_entry
from casemill.operators.lookups import lookup_join
from casemill.runtime import evaluate_once

N_TOP_CLUSTERS = 3
LABEL_COLUMNS = [
    "top_cluster",
    "top_score",
    "top_cluster_terms",
    "top_3_clusters_summary",
]


def explode_scores(mixtures: DataFrame, output_col: str = "score") -> DataFrame:
    """Explode ``scores`` into one row per element, with the array index as ``topic_id``."""
    # With plain posexplode, Spark infers a filter on the array and so evaluates it twice.
    exploded = mixtures.select(
        "*", posexplode_outer("scores").alias("topic_id", output_col)
    )
    return exploded.filter(col("topic_id").isNotNull()).drop("scores")


def rank_clusters(
    mixtures: DataFrame, clusters: DataFrame, tie_decimals: int | None = None
) -> DataFrame:
    """Replace ``scores`` with ``ranked``, an array of ``(cluster_id, score)`` by descending score.

    All rows are preserved. The array is null or empty for a case without scores.
    """
    return _with_ranked_clusters(mixtures, clusters, tie_decimals).drop("clusters")


def explode_ranked_clusters(ranked: DataFrame, n: int | None = None) -> DataFrame:
    """Explode ``ranked``, or its top ``n``, into ``cluster_rank, cluster_id, score`` rows."""
    entries = col("ranked") if n is None else F.slice("ranked", 1, n)
    exploded = ranked.select("*", posexplode(entries).alias("place", "entry"))
    exploded = exploded.select("*", (col("place") + 1).alias("cluster_rank"), "entry.*")
    return exploded.drop("ranked", "place", "entry")


def get_top_clusters(ranked: DataFrame) -> DataFrame:
    """Return the ``top_cluster`` and ``top_score`` of each scored case."""
    top_clusters = explode_ranked_clusters(ranked, 1).drop("cluster_rank")
    return top_clusters.withColumnsRenamed(
        {"cluster_id": "top_cluster", "score": "top_score"}
    )


def get_related_clusters(ranked: DataFrame, n: int = N_TOP_CLUSTERS) -> DataFrame:
    """Return each case's top ``n`` as ``cluster_rank, related_cluster, relevance_score``."""
    renames = {"cluster_id": "related_cluster", "score": "relevance_score"}
    return explode_ranked_clusters(ranked, n).withColumnsRenamed(renames)


def label_cases(
    mixtures: DataFrame, clusters: DataFrame, tie_decimals: int | None = None
) -> DataFrame:
    """Rank as in ``rank_clusters`` and add ``LABEL_COLUMNS``, which are null for unscored cases."""

    def format_top_terms(entry: Column) -> Column:
        return array_join(get("clusters", entry["cluster_id"])["top_terms"], ", ")

    top_entry = get("ranked", 0)
    entries = transform(
        F.slice("ranked", 1, N_TOP_CLUSTERS),
        lambda entry: summary_entry(
            entry["cluster_id"], entry["score"], format_top_terms(entry)
        ),
    )
    summary = when(top_entry.isNotNull(), array_join(entries, "; "))
    labels = [
        top_entry["cluster_id"],
        top_entry["score"],
        format_top_terms(top_entry),
        summary,
    ]
    ranked = _with_ranked_clusters(mixtures, clusters, tie_decimals)
    return ranked.withColumns(dict(zip(LABEL_COLUMNS, labels, strict=True))).drop(
        "clusters"
    )


def get_top_topics(mixtures: DataFrame, topics: DataFrame) -> DataFrame:
    """Replace ``scores`` with ``top_topic, top_score, top_terms`` for one unclustered model."""
    top_score = array_max("scores")
    top_topic = (array_position("scores", top_score) - 1).cast("int")
    cases = mixtures.withColumns({"top_topic": top_topic, "top_score": top_score}).drop(
        "scores"
    )
    terms = topics.select(
        col("topic_id").alias("top_topic"),
        array_join("top_terms", ", ").alias("top_terms"),
    )
    return lookup_join(cases, terms, ["top_topic"], "left").select(
        *cases.columns, "top_terms"
    )


def count_scores(ranked: DataFrame) -> int:
    """Count the (case, cluster) pairs that have a score."""
    return ranked.agg(F.sum(array_size("ranked"))).first()[0] or 0


def _with_ranked_clusters(
    mixtures: DataFrame, clusters: DataFrame, tie_decimals: int | None
) -> DataFrame:
    """Join each model's ``clusters`` as an array indexed by their contiguous ids, and rank them."""
    detail_cols = clusters.drop("label", "cluster_id").columns
    cluster_array = sort_array(collect_list(struct("cluster_id", *detail_cols))).alias(
        "clusters"
    )
    models = clusters.groupBy("label").agg(cluster_array)
    cases = lookup_join(mixtures, models, ["label"], "left")
    ranked = sort_by_score_desc(cluster_scores("scores", "clusters"), tie_decimals)
    return evaluate_once(cases, "ranked", ranked).drop("scores")
