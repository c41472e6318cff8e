"""Label cases with topic clusters from saved models. No models are trained here."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from casemill.operators import labels
from casemill.operators.clusters import (
    collect_cluster_members,
    cluster_topics,
    describe_clusters,
)
from casemill.operators.coherence import topic_coherence
from casemill.operators.corpus import assign_doc_ids, merge_cases
from casemill.operators.inference import MixtureModel
from casemill.operators.labeller import Labeller
from casemill.operators.topics import select_model, to_term_rows
from casemill.plans import job
from casemill.plans.coherence import rank_saved_models, report_best, saved_topics
from casemill.plans.terms import load_archive_terms
from casemill.runtime import checkpoint, empty_table, run_in_parallel
from casemill.settings import SAVED_MODEL, SIMILARITY_THRESHOLD, TOP_TERMS, ModelSpec
from casemill.sources.inputs import read_archive, read_repartitioned, read_table
from casemill.sources.outputs import OutputFolder

TOP_LABEL_SCHEMA = """
    case_id bigint, label string, top_cluster int, top_score double, top_cluster_terms string
"""


@job
def infer_topic_mixtures(
    spark: SparkSession, data_dir: str, model: ModelSpec = SAVED_MODEL
) -> DataFrame:
    """Infer every archived case's topic mixture using a saved model."""
    weights = select_model(read_table(spark, data_dir, "topic_weights"), model.label)
    term_lists, mixture_model = run_in_parallel(
        spark,
        lambda: load_archive_terms(spark, data_dir),
        lambda: MixtureModel(to_term_rows(weights), model.alpha_values),
    )
    return labels.explode_scores(
        mixture_model.infer(term_lists), "probability"
    ).dropna()


@job
def unnest_topic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the precomputed topic score arrays into one row per case and topic."""
    return labels.explode_scores(read_table(spark, data_dir, "topic_mixtures"))


@job
def case_cluster_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Aggregate each case's topic scores by cluster and normalize them to sum to 1."""
    ranked = checkpoint(load_ranked_mixtures(spark, data_dir, threshold))
    OutputFolder(spark, out_dir).report("scores", rows=labels.count_scores(ranked))
    return labels.explode_ranked_clusters(ranked).select(
        "case_id", "label", "cluster_id", "score"
    )


@job
def top_cluster_per_case(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Export each case's top cluster, sorted by descending score."""
    top_clusters = checkpoint(
        labels.get_top_clusters(load_ranked_mixtures(spark, data_dir, threshold))
    )
    export_top_clusters(OutputFolder(spark, out_dir), top_clusters)
    return top_clusters


@job
def top_three_clusters_per_case(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Export each case's three most relevant clusters, sorted by descending score."""
    related_clusters = checkpoint(
        labels.get_related_clusters(load_ranked_mixtures(spark, data_dir, threshold))
    )
    export_related_clusters(OutputFolder(spark, out_dir), related_clusters)
    return related_clusters


@job
def label_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = SIMILARITY_THRESHOLD,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Enrich every archived case with its top clusters, using the precomputed topic scores."""
    cases = read_archive(spark, data_dir)

    def label_mixtures() -> DataFrame:
        weights = read_table(spark, data_dir, "topic_weights")
        clusters = describe_clusters(weights, threshold, top_terms)
        labelled = labels.label_cases(
            read_repartitioned(spark, data_dir, "topic_mixtures"), clusters
        )
        return labelled.filter(col("top_cluster").isNotNull())

    doc_ids, scored = run_in_parallel(
        spark, lambda: assign_doc_ids(cases), label_mixtures
    )
    labelled = checkpoint(doc_ids.join(scored, "case_id", "left"))
    export_labelled_corpus(OutputFolder(spark, out_dir), cases, labelled)
    return labelled.drop("ranked")


@job
def label_with_best_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = SIMILARITY_THRESHOLD,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Select the saved model with the highest coherence and label every archived case with it."""
    out = OutputFolder(spark, out_dir)
    term_lists, topics = run_in_parallel(
        spark,
        lambda: checkpoint(load_archive_terms(spark, data_dir)),
        lambda: saved_topics(spark, data_dir),
    )
    ranking = rank_saved_models(topic_coherence(term_lists, topics), data_dir)
    labeller = load_best_labeller(out, ranking, data_dir, threshold, top_terms)
    empty_labels = empty_table(spark, TOP_LABEL_SCHEMA)
    if labeller is None:
        return empty_labels
    labelled = checkpoint(labeller.label_cases(term_lists))
    export_labelled_corpus(out, read_archive(spark, data_dir), labelled)
    return labelled.select(empty_labels.columns)


def load_best_labeller(
    out: OutputFolder,
    ranking: DataFrame,
    model_dir: str,
    threshold: float,
    top_terms: int,
) -> Labeller | None:
    """Report and load the top-ranked model in ``model_dir``, or return ``None`` if there is none."""
    best_model = report_best(out, ranking)
    if best_model is None:
        return None
    spec = ModelSpec(
        best_model.num_topics, best_model.alpha, best_model.beta, name=best_model.label
    )
    return Labeller(
        spec, read_table(out.spark, model_dir, "topic_weights"), threshold, top_terms
    )


def load_ranked_mixtures(
    spark: SparkSession, data_dir: str, threshold: float
) -> DataFrame:
    """Load the precomputed topic scores and rank the clusters for each case."""
    weights = read_table(spark, data_dir, "topic_weights")
    clusters = collect_cluster_members(cluster_topics(weights, threshold))
    ranked = labels.rank_clusters(
        read_repartitioned(spark, data_dir, "topic_mixtures"), clusters
    )
    return ranked.select("case_id", "label", "ranked")


def export_top_clusters(out: OutputFolder, top_clusters: DataFrame) -> None:
    """Write one CSV row per case, globally sorted by descending score."""
    out.export("top_cluster_csv", top_clusters.orderBy(desc("top_score"), "case_id"))


def export_related_clusters(out: OutputFolder, related_clusters: DataFrame) -> None:
    """Write one CSV row per case and related cluster, globally sorted by descending score."""
    ordered = related_clusters.orderBy(
        desc("relevance_score"), "case_id", "cluster_rank"
    )
    out.export("top_three_clusters_csv", ordered)


def export_labelled_corpus(
    out: OutputFolder, cases: DataFrame, labelled: DataFrame
) -> None:
    """Write all case columns and their labels to CSV, and report the score count."""
    enriched = merge_cases(cases, labelled.drop("ranked"), "left")
    run_in_parallel(
        out.spark,
        lambda: out.export("labelled_corpus_csv", enriched),
        lambda: out.report("scores", rows=labels.count_scores(labelled)),
    )
