"""Streaming topic modelling jobs: dictionary updates, case labelling and incremental training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from casemill.operators.continuation import (
    TOPIC_STRENGTH,
    to_training_state,
    continue_training,
)
from casemill.operators.labeller import Labeller
from casemill.operators.terms import Preprocessor
from casemill.operators.topics import select_model, compute_term_distributions
from casemill.operators.vocabulary import (
    update_running_totals,
    count_terms,
    assign_term_ids,
    compute_running_totals,
)
from casemill.plans import job
from casemill.plans.terms import load_preprocessor
from casemill.runtime import checkpoint, run_in_parallel, repartition_if_small
from casemill.settings import (
    PASSES,
    SAVED_MODEL,
    SIMILARITY_THRESHOLD,
    TOP_TERMS,
    ModelSpec,
)
from casemill.sources.inputs import read_stream, read_table
from casemill.sources.outputs import OutputFolder
from casemill.sources.schemas import INPUT_SCHEMAS
from casemill.streaming.runner import for_each_batch


class IncrementalDictionary:
    """A term dictionary that each batch extends without scanning the existing entries.

    Ids are append-only, counts are upserted, and the next unused id is kept in a single-row table.
    """

    def __init__(self, out: OutputFolder):
        self.ids = out.table("term_ids", "term string, term_id int")
        self.next_id = out.table("next_term_id", "term_id bigint")
        self.counts = out.keyed_table(
            "term_counts", "term string, term_freq bigint, doc_freq bigint", ["term"]
        )

    def read(self) -> DataFrame:
        """Return ``term, term_id, term_freq, doc_freq`` as of the last committed batch."""
        return self.ids.read().join(self.counts.read(), "term")

    def update(self, totals: DataFrame, tag: str) -> None:
        """Upsert a batch's ``compute_running_totals`` output and assign ids to its new terms."""
        totals = checkpoint(totals)
        if not self.next_id.has(tag):
            new_terms_df, [first_id] = totals.filter(
                "is_first"
            ), self.next_id.read().first() or [0]
            self.ids.append(
                assign_term_ids(new_terms_df, first_id).select("term", "term_id"), tag
            )
            self.next_id.replace(
                new_terms_df.agg((count("*") + first_id).alias("term_id")), tag
            )
        self.counts.upsert(totals.drop("is_first"), tag)


@job
def stream_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extend the dictionary as cases arrive. Ids are stable, so existing bags of words stay valid.

    Per-term totals are kept in streaming state. Word lists above the broadcast limit cannot be
    applied to a streaming DataFrame, so in that case each batch looks up the saved counts instead.
    """
    out = OutputFolder(spark, out_dir, "streamed_dictionary")
    dictionary = IncrementalDictionary(out)
    preprocessor = load_preprocessor(spark, data_dir)
    stream_df = read_stream(spark, data_dir, "case_archive")

    def update_dictionary(cases_df: DataFrame, tag: str) -> None:
        counts_df = count_terms(_build_term_lists(preprocessor, cases_df))
        dictionary.update(
            update_running_totals(counts_df, dictionary.counts.read()), tag
        )

    if preprocessor.stays_in_rows:
        totals_df = compute_running_totals(
            preprocessor.term_lists(stream_df, "opinion_text")
        )
        for_each_batch(totals_df, out, "vocabulary", dictionary.update, "update")
    else:
        for_each_batch(stream_df, out, "vocabulary", update_dictionary)
    return dictionary.read()


@job
def stream_label_cases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: ModelSpec = SAVED_MODEL,
    threshold: float = SIMILARITY_THRESHOLD,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Label incoming cases with a saved model."""
    out = OutputFolder(spark, out_dir, "streamed_labels")
    labels_table = out.table(
        "labels",
        "case_id bigint, top_cluster int, top_score double, top_cluster_terms string",
    )
    columns = labels_table.read().columns
    preprocessor, labeller = run_in_parallel(
        spark,
        lambda: load_preprocessor(spark, data_dir),
        lambda: Labeller(
            model, read_table(spark, data_dir, "topic_weights"), threshold, top_terms
        ),
    )

    def append_labels(cases_df: DataFrame, tag: str) -> None:
        labels_table.append(
            labeller.label_cases(_build_term_lists(preprocessor, cases_df)).select(
                columns
            ),
            tag,
        )

    for_each_batch(
        read_stream(spark, data_dir, "case_archive"), out, "labels", append_labels
    )
    return labels_table.read()


@job
def update_topic_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    label: str = SAVED_MODEL.label,
    passes: int = PASSES,
    strength: float = TOPIC_STRENGTH,
) -> DataFrame:
    """Continue training a saved model on incoming cases and return its updated topics.

    Topic ids are stable and new terms are added to the model. Raw weights are saved after each
    batch with the ``topic_weights`` schema, so every operator for saved models can read them.

    Each saved topic is rescaled to ``strength`` term occurrences. A batch's topic assignments are
    never revisited, so different batch boundaries give slightly different topics, although the
    total weight of each term is always the same.
    """
    out = OutputFolder(spark, out_dir, "continued_model")
    saved_model = select_model(
        read_table(spark, data_dir, "saved_models"), label
    ).first()
    if saved_model is None:
        raise ValueError(f"No saved model has the label {label}")
    spec = ModelSpec(
        saved_model.num_topics, saved_model.alpha, saved_model.beta, name=label
    )
    weights_table = out.table("topic_weights", INPUT_SCHEMAS["topic_weights"])
    if not weights_table.exists():
        initial_weights_df = select_model(
            read_table(spark, data_dir, "topic_weights"), label
        )
        weights_table.replace(to_training_state(initial_weights_df, spec, strength))
    preprocessor = load_preprocessor(spark, data_dir)

    def train_on_batch(cases_df: DataFrame, tag: str) -> None:
        if not weights_table.has(tag):
            term_lists_df = _build_term_lists(preprocessor, cases_df)
            weights_table.replace(
                continue_training(weights_table.read(), spec, term_lists_df, passes),
                tag,
            )

    for_each_batch(
        read_stream(spark, data_dir, "case_archive"), out, "training", train_on_batch
    )
    return compute_term_distributions(weights_table.read())


def _build_term_lists(preprocessor: Preprocessor, cases_df: DataFrame) -> DataFrame:
    return preprocessor.term_lists(
        repartition_if_small(cases_df, "case_id"), "opinion_text", "case_id"
    )
