"""Exact corpus term statistics for tuning word lists and evaluating saved models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    sort_array,
)

from casemill.functions.text import tokenize
from casemill.operators.lookups import lookup_join
from casemill.operators.ordering import top_per_group
from casemill.operators.terms import make_term_replacer
from casemill.operators.topics import get_top_terms, filter_positive_weights
from casemill.operators.vocabulary import count_terms
from casemill.runtime import checkpoint


def count_token_lemmas(cases: DataFrame, lemma_lookup: DataFrame) -> DataFrame:
    """Return each distinct ``token`` in the texts with its ``lemma`` and occurrence count ``n``."""
    tokens = cases.select(explode(tokenize("opinion_text")).alias("token"))
    counts = tokens.groupBy("token").agg(count("*").alias("n"))
    lemma = coalesce("lemma", "token").alias("lemma")
    return counts.join(lemma_lookup, "token", "left").select("token", lemma, "n")


def count_stop_words(
    cases: DataFrame, lemma_lookup: DataFrame, stop_terms: DataFrame
) -> DataFrame:
    """Return each stop word with its source lists, occurrence count and case count."""
    list_names = array_join(sort_array(collect_set("list_name")), ", ")
    stop_words = stop_terms.groupBy("word").agg(list_names.alias("lists"))
    lemmas = make_term_replacer(lemma_lookup)(
        cases.select("case_id", tokenize("opinion_text").alias("terms"))
    )
    counts = count_terms(lemmas).toDF("word", "n_removed", "n_cases")
    return stop_words.join(counts, "word", "left").fillna(0)


def get_most_frequent_terms(term_lists: DataFrame, group_col: str, n: int) -> DataFrame:
    """Return each group's ``n`` most frequent terms and the share of its rows containing each."""
    # Append a null sentinel to every row so the same scan also counts the rows. It ranks first.
    is_sentinel = col("term").isNull()
    with_sentinel = term_lists.withColumn(
        "terms", array_append("terms", lit(None).cast("string"))
    )
    order_by = [is_sentinel.desc(), desc("term_freq"), "term"]
    top_terms = top_per_group(
        count_terms(with_sentinel, group_col), [group_col], order_by, n + 1, "place"
    )
    share = col("doc_freq") / F.max("doc_freq").over(Window.partitionBy(group_col))
    rank = (col("place") - 1).alias("term_rank")
    return top_terms.select(
        group_col, rank, "term", "term_freq", share.alias("case_share")
    ).filter(~is_sentinel)


def compute_model_coverage(term_lists: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each model's vocabulary overlap with the corpus and its number of scorable cases."""
    model_terms = filter_positive_weights(weights).select("label", "term").distinct()
    term_lists = checkpoint(term_lists)
    vocabulary_stats = (
        model_terms.join(count_terms(term_lists), "term", "left")
        .groupBy("label")
        .agg(
            count("*").alias("model_terms"),
            count("term_freq").alias("shared_terms"),
            F.sum("term_freq").alias("known_occurrences"),
        )
    )
    case_terms = term_lists.select(
        "case_id", explode(array_distinct("terms")).alias("term")
    )
    matched_terms = lookup_join(case_terms, model_terms, ["term"])
    scored_counts = matched_terms.groupBy("label").agg(
        count_distinct("case_id").alias("n_scored")
    )
    n_cases = term_lists.agg(count("*")).scalar()
    coverage = vocabulary_stats.join(scored_counts, "label", "left").fillna(0)
    return coverage.withColumn("n_skipped", n_cases - col("n_scored"))


def find_shared_top_terms(
    term_lists: DataFrame, weights: DataFrame, n: int
) -> DataFrame:
    """Find terms in the top ``n`` of multiple topics of a model, with topic and case shares."""
    top_terms = get_top_terms(weights, n)
    model_sizes = top_terms.groupBy("label").agg(
        count_if(col("term_rank") == 1).alias("model_topics")
    )
    topics_per_term = top_terms.groupBy("label", "term").agg(
        count("*").alias("n_topics")
    )
    n_cases = term_lists.agg(count("*")).scalar()
    return (
        topics_per_term.filter(col("n_topics") > 1)
        .join(model_sizes, "label")
        .join(count_terms(term_lists), "term")
        .select(
            "label",
            "term",
            "n_topics",
            (col("n_topics") / col("model_topics")).alias("topic_share"),
            (col("doc_freq") / n_cases).alias("case_share"),
        )
    )
