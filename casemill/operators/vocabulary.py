"""Build a corpus dictionary and convert documents to bags of words."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    current_timestamp,
    desc,
    explode_outer,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from casemill.operators.lookups import ROW_BYTES, get_max_broadcast_bytes, lookup_join
from casemill.operators.ordering import number_rows
from casemill.operators.terms import make_term_filter, make_term_replacer
from casemill.runtime import evaluate_once, run_in_parallel

UNKNOWN_TERM_ID = -1


def count_terms(terms_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count occurrences (``term_freq``) and containing rows (``doc_freq``) per group and ``term``.

    Terms are deduplicated within each row for ``doc_freq``, so both counts are plain sums and only
    partial aggregates are shuffled.
    """
    return (
        _entries(terms_df, *group_cols)
        .groupBy(*group_cols, "term")
        .agg(*_frequency_aggregates())
    )


def assign_term_ids(
    counts_df: DataFrame, first_id: int = 0, group_order: Sequence[Column] = ()
) -> DataFrame:
    """Assign ids to ``count_terms`` output, ordered by ``group_order``, then descending frequency."""
    numbered_df = number_rows(
        counts_df, [*group_order, desc("term_freq"), "term"], "term_id", first_id
    )
    return numbered_df.select(
        "term", col("term_id").cast("int"), "term_freq", "doc_freq"
    )


def build_dictionary(terms_df: DataFrame) -> DataFrame:
    """Build a dictionary with the id and frequencies of every term, without pruning."""
    return assign_term_ids(count_terms(terms_df))


def compute_running_totals(stream_df: DataFrame) -> DataFrame:
    """Compute cumulative term counts over a stream; ``is_first`` flags terms new in the latest batch.

    The totals are kept per term in Spark's state store, so a batch updates only the terms it contains.
    """
    # All rows in a micro-batch get the same timestamp, even on replay.
    timestamped_df = stream_df.withColumn("batch_time", current_timestamp())
    is_first = (F.min("batch_time") == F.max("batch_time")).alias("is_first")
    return (
        _entries(timestamped_df, "batch_time")
        .groupBy("term")
        .agg(*_frequency_aggregates(), is_first)
    )


def update_running_totals(
    counts_df: DataFrame, previous_totals_df: DataFrame
) -> DataFrame:
    """Add previous totals to one batch of ``count_terms`` output, as ``compute_running_totals`` does."""
    joined_df = counts_df.join(
        previous_totals_df.toDF("term", "old_terms", "old_docs"), "term", "left"
    )
    return joined_df.select(
        "term",
        (col("term_freq") + zeroifnull("old_terms")).alias("term_freq"),
        (col("doc_freq") + zeroifnull("old_docs")).alias("doc_freq"),
        col("old_terms").isNull().alias("is_first"),
    )


def to_bags_of_words(terms_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Replace each row's ``terms`` with ascending ``term_ids`` and their ``counts``.

    Out-of-vocabulary terms are dropped. The other columns must form a unique, non-null key.
    """
    ids_df = evaluate_once(
        _to_unordered_term_ids(terms_df, dictionary_df), "terms", sort_array("terms")
    )

    def get_run_start(term_id: Column, position: Column) -> Column:
        previous_id = coalesce(get("terms", position - 1), lit(UNKNOWN_TERM_ID))
        return when(term_id != previous_id, position)

    def get_run_length(start: Column, run_index: Column) -> Column:
        return coalesce(get("_starts", run_index + 1), size("terms")) - start

    runs_df = evaluate_once(
        ids_df, "_starts", array_compact(transform("terms", get_run_start))
    )
    bag_cols = {
        "term_ids": transform("_starts", lambda start: get("terms", start)),
        "counts": transform("_starts", get_run_length),
    }
    return runs_df.withColumns(bag_cols).drop("terms", "_starts")


def with_terms(df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Add a ``term`` column by looking up each row's ``term_id`` in the dictionary."""
    return lookup_join(df, dictionary_df.select("term_id", "term"), ["term_id"])


def _entries(terms_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``terms`` into one row per occurrence, plus one per distinct term (``_place >= _length``)."""
    combined_terms = concat("terms", array_distinct("terms"))
    with_length_df = terms_df.select(
        *passthrough_cols, "terms", size("terms").alias("_length")
    )
    return with_length_df.select(
        *passthrough_cols, "_length", posexplode(combined_terms).alias("_place", "term")
    )


def _frequency_aggregates() -> list[Column]:
    is_occurrence = col("_place") < col("_length")
    return [
        count_if(is_occurrence).alias("term_freq"),
        count_if(~is_occurrence).alias("doc_freq"),
    ]


def _to_unordered_term_ids(terms_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Map ``terms`` to their ids in arbitrary order, possibly with ``UNKNOWN_TERM_ID`` placeholders.

    The most frequent terms have the lowest ids, and those that fit the broadcast limit are looked up
    in place. Only rare terms are joined; they have few occurrences and no hot keys.
    """
    ids_df = dictionary_df.select("term", "term_id")
    is_common = (
        col("term_id") < get_max_broadcast_bytes(ids_df.sparkSession) // ROW_BYTES
    )
    encode_common_terms, all_are_common = run_in_parallel(
        ids_df.sparkSession,
        lambda: make_term_replacer(ids_df.filter(is_common), UNKNOWN_TERM_ID),
        ids_df.filter(~is_common).isEmpty,
    )
    if all_are_common:
        return encode_common_terms(terms_df)

    key_cols = terms_df.drop("terms").columns
    rare_terms_df = make_term_filter(
        ids_df.filter(is_common).select(col("term").alias("word")), 0
    )(terms_df)
    rare_ids_df = rare_terms_df.select(
        *key_cols, explode_outer("terms").alias("term")
    ).join(ids_df, "term")
    rare_ids_df = rare_ids_df.groupBy(key_cols).agg(
        collect_list("term_id").alias("_rare")
    )
    all_ids = concat("terms", coalesce("_rare", array()))
    return (
        encode_common_terms(terms_df)
        .join(rare_ids_df, key_cols, "left")
        .select(*key_cols, all_ids.alias("terms"))
    )
