"""Merging opinion texts and search hit metadata into a corpus with one row per case."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, sha2, when

from casemill.functions.text import (
    empty_to_null,
    has_min_words,
    is_non_empty,
    word_count,
)
from casemill.operators.collapse import (
    collapse_by_key,
    count_duplicates,
    stringify_columns,
)
from casemill.operators.ordering import number_rows

MIN_WORDS = 10


def flatten_hits(hits: DataFrame, order: str) -> DataFrame:
    """Key hits by ``case_id``, drop excerpts, and stringify all columns except ``order``."""
    metadata = hits.drop("opinions").withColumnRenamed("cluster_id", "case_id")
    return stringify_columns(metadata, keep=[order])


def aggregate_hits_by_case(hits: DataFrame, order: str) -> DataFrame:
    """Aggregate hits into one metadata row per case, keeping every distinct value."""
    return collapse_by_key(flatten_hits(hits, order), "case_id", order)


def merge_cases(left: DataFrame, right: DataFrame, how: str = "full") -> DataFrame:
    """Join two DataFrames with one row per case, suffixing overlapping columns with _x and _y."""
    overlapping_columns = (set(left.columns) & set(right.columns)) - {"case_id"}
    left = left.withColumnsRenamed({name: f"{name}_x" for name in overlapping_columns})
    right = right.withColumnsRenamed(
        {name: f"{name}_y" for name in overlapping_columns}
    )
    return left.join(right, "case_id", how)


def select_missing_text(cases: DataFrame) -> DataFrame:
    """Return the rows whose text is null, as opposed to empty or short."""
    return cases.filter(col("opinion_text").isNull())


def drop_short(cases: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Keep only the rows whose text has at least ``min_words`` words."""
    return cases.filter(has_min_words("opinion_text", min_words))


def assign_doc_ids(cases: DataFrame) -> DataFrame:
    """Return ``case_id, doc_id``, numbering cases from 0 in lexicographic ``case_id`` order."""
    return number_rows(
        cases.select("case_id"), [col("case_id").cast("string")], "doc_id"
    )


def report_duplicates(response_log: DataFrame, hits: DataFrame) -> DataFrame:
    """Return ``count_duplicates`` statistics for the response log and the search hits."""
    log_stats = count_duplicates(response_log, "case_id").select(
        lit("response_log").alias("source"), "*"
    )
    hit_stats = count_duplicates(hits, "cluster_id").select(
        lit("search_hits").alias("source"), "*"
    )
    return log_stats.unionByName(hit_stats)


def classify_merge_outcomes(
    parsed_log: DataFrame, hits: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return the merge outcome and first ``court_id`` for each case in either input.

    Concatenating texts never merges words, so a case's word count is the sum over its distinct
    texts. Only each text's digest and word count are shuffled.
    """
    text = empty_to_null("opinion_text")
    response_stats = (
        parsed_log.filter(is_non_empty("case_id"))
        .groupBy(
            "case_id",
            sha2(text, 256).alias("digest"),
            word_count(text).alias("n_words"),
        )
        .count()
        .groupBy("case_id")
        .agg(F.sum("count").alias("n_responses"), F.sum("n_words").alias("n_words"))
    )
    first_court = min_by("court_id", when(is_non_empty("court_id"), col("hit_seq")))
    hit_stats = (
        hits.filter(col("cluster_id").isNotNull())
        .groupBy(col("cluster_id").cast("string").alias("case_id"))
        .agg(count("*").alias("n_hits"), first_court.alias("court_id"))
    )
    outcome = (
        when(col("n_responses") == 0, "no_response")
        .when(col("n_words").isNull(), "no_text")
        .when(col("n_words") < min_words, "short")
        .otherwise("kept")
    )
    cases = response_stats.join(hit_stats, "case_id", "full").fillna(
        0, ["n_responses", "n_hits"]
    )
    cases = cases.withColumn("fate", outcome)
    return cases.select(
        "case_id", "n_responses", "n_hits", "n_words", "fate", "court_id"
    )


def compute_funnel_by_court(outcomes: DataFrame) -> DataFrame:
    """Count cases with hits per court, and how many were stored, had text and were kept."""
    outcome = col("fate")
    counts = (
        outcomes.filter(col("n_hits") > 0)
        .groupBy("court_id")
        .agg(
            count("*").alias("n_listed"),
            count_if(outcome != "no_response").alias("n_stored"),
            count_if(outcome.isin("short", "kept")).alias("n_with_text"),
            count_if(outcome == "kept").alias("n_kept"),
        )
    )
    return counts.withColumn("kept_share", col("n_kept") / col("n_listed"))
