"""Jobs that analyse saved topic models: top terms, topic similarity and vocabulary coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from casemill.operators import clusters, topics
from casemill.operators.selection import grid_table
from casemill.operators.term_reports import (
    compute_model_coverage,
    find_shared_top_terms,
)
from casemill.plans import job
from casemill.plans.terms import load_archive_terms
from casemill.settings import FULL_GRID, SIMILARITY_THRESHOLD, TOP_TERMS, ParameterGrid
from casemill.sources.inputs import read_table

THRESHOLDS_TO_COMPARE = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


@job
def grid_work_list(
    spark: SparkSession, data_dir: str, grid: ParameterGrid = FULL_GRID
) -> DataFrame:
    """List the parameter grid with its numeric priors, flagging points that have a saved model."""
    models = read_table(spark, data_dir, "saved_models")
    saved_labels = models.select("label", lit(True).alias("is_saved"))
    grid_points = grid_table(spark, grid.models)
    return (
        grid_points.join(saved_labels, "label", "left")
        .fillna(False)
        .select(*grid_points.columns, "is_saved")
    )


@job
def topic_term_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each topic's raw weights into a probability distribution over terms."""
    return topics.compute_term_distributions(
        read_table(spark, data_dir, "topic_weights")
    )


@job
def topic_top_terms(
    spark: SparkSession, data_dir: str, top_terms: int = TOP_TERMS
) -> DataFrame:
    """List the highest-weighted terms of each topic."""
    return topics.describe_topics(
        read_table(spark, data_dir, "topic_weights"), top_terms
    )


@job
def model_vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's vocabulary coverage of the archive and how many cases it cannot score."""
    weights = read_table(spark, data_dir, "topic_weights")
    return compute_model_coverage(load_archive_terms(spark, data_dir), weights)


@job
def stop_word_candidates(
    spark: SparkSession, data_dir: str, top_terms: int = TOP_TERMS
) -> DataFrame:
    """List top terms shared by several topics of a model, which do little to distinguish them."""
    weights = read_table(spark, data_dir, "topic_weights")
    return find_shared_top_terms(
        load_archive_terms(spark, data_dir), weights, top_terms
    )


@job
def topic_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise cosine similarity of topics within each model."""
    return clusters.compute_topic_cosines(read_table(spark, data_dir, "topic_weights"))


@job
def topic_clusters(
    spark: SparkSession, data_dir: str, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Cluster the topics of each model by similarity, using average linkage."""
    weights = read_table(spark, data_dir, "topic_weights")
    return clusters.cluster_topics(weights, threshold)


@job
def topic_merge_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's full merge tree (dendrogram), to help tune the similarity threshold."""
    return clusters.build_merge_tree(read_table(spark, data_dir, "topic_weights"))


@job
def clusters_by_threshold(
    spark: SparkSession,
    data_dir: str,
    thresholds: tuple[float, ...] = THRESHOLDS_TO_COMPARE,
) -> DataFrame:
    """Count each model's topic clusters at each of the given similarity thresholds."""
    return clusters.count_clusters(
        read_table(spark, data_dir, "topic_weights"), thresholds
    )


@job
def cluster_term_scores(
    spark: SparkSession, data_dir: str, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Average the term distributions of each cluster's topics."""
    weights = read_table(spark, data_dir, "topic_weights")
    return clusters.compute_cluster_distributions(weights, threshold)


@job
def cross_model_topic_matches(
    spark: SparkSession, data_dir: str, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find each topic's closest match in every other model, to assess topic stability."""
    weights = read_table(spark, data_dir, "topic_weights")
    return clusters.match_topics(weights, threshold)
