"""Reports on the topic clusters of labelled cases, by court, filing year and search match."""

from pyspark.sql import DataFrame, SparkSession

from casemill.operators import themes
from casemill.operators.search import searched_records
from casemill.plans import job
from casemill.plans.labelling import load_ranked_mixtures
from casemill.plans.search import search_opinions
from casemill.settings import COPYRIGHT_SEARCH, SIMILARITY_THRESHOLD, SearchSpec
from casemill.sources.inputs import read_table


@job
def cluster_share_by_court(
    spark: SparkSession, data_dir: str, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Compute each cluster's share per court and its lift over the archive as a whole."""
    cases = read_table(spark, data_dir, "case_archive")
    return themes.compute_share_by_court(
        load_ranked_mixtures(spark, data_dir, threshold), cases
    )


@job
def cluster_trend_by_year(
    spark: SparkSession, data_dir: str, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Compute each cluster's mean score by filing year."""
    cases = read_table(spark, data_dir, "case_archive")
    return themes.compute_trend_by_year(
        load_ranked_mixtures(spark, data_dir, threshold), cases
    )


@job
def cluster_exemplar_cases(
    spark: SparkSession, data_dir: str, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Select the most representative cases of each cluster for manual review."""
    cases = read_table(spark, data_dir, "case_archive")
    return themes.select_exemplars(
        load_ranked_mixtures(spark, data_dir, threshold), cases
    )


@job
def cluster_co_occurrence(
    spark: SparkSession, data_dir: str, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Measure how often pairs of clusters co-occur among a case's top clusters."""
    return themes.compute_co_occurrence(
        load_ranked_mixtures(spark, data_dir, threshold)
    )


@job
def search_matches_by_cluster(
    spark: SparkSession,
    data_dir: str,
    threshold: float = SIMILARITY_THRESHOLD,
    search: SearchSpec = COPYRIGHT_SEARCH,
) -> DataFrame:
    """Compute the share of each cluster's cases matching the search, to find off-topic clusters."""
    cases = read_table(spark, data_dir, "case_archive")
    return themes.compute_match_share(
        load_ranked_mixtures(spark, data_dir, threshold),
        searched_records(cases, search),
        search_opinions(spark, data_dir, search),
    )
