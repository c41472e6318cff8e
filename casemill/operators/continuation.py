"""Incremental training of a topic model on new documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    greatest,
    lit,
    sequence,
    transform,
)

from casemill.operators.topics import from_term_rows, normalize_weights, to_term_rows
from casemill.operators.training import EncodedCorpus, fit_models
from casemill.operators.vocabulary import to_bags_of_words, count_terms, assign_term_ids
from casemill.runtime import checkpoint
from casemill.settings import ModelSpec

# Pseudo-count: the assumed number of term occurrences behind each topic of an imported model.
TOPIC_STRENGTH = 100_000.0


def to_training_state(
    weights: DataFrame, spec: ModelSpec, strength: float
) -> DataFrame:
    """Rescale weights of unknown scale to ``strength`` occurrences per topic and add the prior."""
    if not strength > 0:
        raise ValueError(f"The strength of a topic must be positive, not {strength}")
    return normalize_weights(weights).withColumn(
        "weight", col("weight") * strength + spec.beta_value
    )


def continue_training(
    weights: DataFrame, spec: ModelSpec, term_lists: DataFrame, passes: int
) -> DataFrame:
    """Update one model's ``weights`` by allocating term occurrences from new cases to its topics.

    The input weights must be counts plus the prior, as returned by this function or
    ``to_training_state``. They summarize all previous documents, which need not be reprocessed.
    The result covers both existing and new terms.
    """
    term_lists = checkpoint(term_lists)
    existing_terms = to_term_rows(weights)
    all_terms = (
        count_terms(term_lists)
        .join(existing_terms.select("term"), "term", "full")
        .fillna(0)
    )
    dictionary = assign_term_ids(all_terms)
    # Every worker holds the term lookup, so exclude terms that occur only in previous documents.
    bags_of_words = to_bags_of_words(term_lists, dictionary.filter(col("doc_freq") > 0))
    corpus = EncodedCorpus.measure(bags_of_words, "case_id", dictionary)

    def get_previous_count(topic_id: Column) -> Column:
        weight = get("weights", array_position("topic_ids", topic_id).cast("int") - 1)
        return greatest(weight - spec.beta_value, lit(0.0))

    topic_ids = sequence(lit(0), lit(spec.num_topics - 1))
    counts = transform(topic_ids, get_previous_count).alias("counts")
    previous_counts = existing_terms.join(dictionary, "term").select("term_id", counts)
    fitted = fit_models(corpus, [spec], passes, previous_counts).join(
        dictionary, "term_id"
    )
    return from_term_rows(fitted.withColumn("topic_ids", topic_ids))
