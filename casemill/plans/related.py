"""Recommend related cases by the similarity of their cluster scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    transform,
    try_element_at,
)

from casemill.operators.lookups import lookup_join
from casemill.operators.neighbours import find_nearest_neighbours
from casemill.plans import job
from casemill.plans.labelling import load_ranked_mixtures
from casemill.runtime import checkpoint
from casemill.settings import SIMILARITY_THRESHOLD

N_RELATED_CASES = 10
COSINE_SLACK = 0.0005


@job
def related_cases(
    spark: SparkSession,
    data_dir: str,
    n_related: int = N_RELATED_CASES,
    slack: float = COSINE_SLACK,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Find each scored case's nearest neighbours by cluster scores, within the same model.

    Cosine similarities are exact, and each is within ``slack`` of the best possible at its rank.
    """
    scores = map_from_entries("ranked").alias("scores")
    ranked_mixtures = load_ranked_mixtures(spark, data_dir, threshold)
    cases = checkpoint(ranked_mixtures.select("case_id", "label", scores))
    max_cluster_id = F.max(array_max(map_keys("scores"))).alias("last_cluster")
    cases = lookup_join(cases, cases.groupBy("label").agg(max_cluster_id), ["label"])

    def get_score(cluster_id: Column) -> Column:
        return coalesce(try_element_at("scores", cluster_id), lit(0.0))

    vector = transform(sequence(lit(0), "last_cluster"), get_score)
    case_vectors = cases.select("case_id", "label", vector).toDF(
        "id", "group", "vector"
    )
    neighbours = find_nearest_neighbours(case_vectors, n_related, slack)
    return neighbours.toDF(
        "case_id", "match_rank", "label", "related_case_id", "cosine"
    )
