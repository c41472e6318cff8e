"""Tests for operator scalability on large and skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    desc,
    lit,
    repeat,
    struct,
    when,
)

from casemill.operators import lookups
from casemill.operators.lookups import (
    BROADCAST_BYTES_SETTING,
    ROW_BYTES,
    collect_if_small,
    lookup_join,
    filter_by_keys,
)
from casemill.operators.ordering import (
    with_preceding_count,
    number_rows,
    with_preceding_sum,
)
from casemill.operators.vocabulary import to_bags_of_words, build_dictionary
from casemill.plans import (
    corpus,
    labelling,
    models,
    terms,
    themes,
)
from casemill.runtime import checkpoint
from casemill.sources.inputs import read_table
from casemill.sources.outputs import OutputFolder
from tests.support import (
    assert_same_rows,
    timestamp_at,
    measure_io_bytes,
    max_rows_per_partition,
    collect_sorted_tuples,
)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """Return a 9,000-row DataFrame with half its rows on key 0, and a lookup table of even keys."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 99 > 0, col("id") % 99)
    lookup_df = spark.range(0, 99, 2).select(
        col("id").alias("key"), (col("id") * 3).alias("value")
    )
    return spark.range(9000).withColumn("key", key), lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(skewed, either_size, how):
    df, lookup_df = skewed
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_lookup_join_splits_hot_key_across_partitions(skewed, splitting_skew):
    joined_df = lookup_join(*skewed, ["key"])
    assert "Broadcast" not in physical_plan(joined_df)
    assert max_rows_per_partition(joined_df) < 3000


def test_broadcast_threshold_accounts_for_rows_and_bytes(spark, configure, monkeypatch):
    configure(BROADCAST_BYTES_SETTING, 10 * ROW_BYTES)
    assert collect_if_small(spark.range(10)).num_rows == 10
    monkeypatch.setattr(
        type(spark.range(0)), "toArrow", lambda _: pytest.fail("rows were fetched")
    )
    assert collect_if_small(spark.range(100)) is None
    assert collect_if_small(spark.range(10), unpacked_bytes=ROW_BYTES) is None
    long_string = repeat(lit("x"), 10 * ROW_BYTES)
    for value in (
        long_string,
        array(struct(long_string)),
        create_map("id", long_string),
    ):
        assert (
            collect_if_small(spark.range(1).select(value, lit(None).cast("string")))
            is None
        )


def test_row_numbers_and_preceding_counts_span_partitions(spark, as_if_large):
    df = spark.range(500).repartition(7)
    numbered_df = number_rows(df, [desc("id")], "n", start=5)
    assert collect_sorted_tuples(numbered_df) == [(i, 504 - i) for i in range(500)]
    assert numbered_df.rdd.getNumPartitions() > 1
    counts_df = with_preceding_count(df, ["id"], col("id") % 3 == 0, "n")
    assert collect_sorted_tuples(counts_df) == [(i, (i + 2) // 3) for i in range(500)]


def test_preceding_sum_spans_partitions(spark, as_if_large):
    amount = when(col("id") >= 200, col("id"))
    sums_df = with_preceding_sum(spark.range(500).repartition(7), ["id"], amount, "n")
    assert collect_sorted_tuples(sums_df) == [
        (i, sum(range(200, i))) for i in range(500)
    ]


def test_filter_by_keys_prunes_files_when_keys_exceed_pushdown_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_PUSHED_KEYS", 1)
    path = str(tmp_path / "a table")
    key_expr = "string(id) AS key"
    spark.range(0, 80, numPartitions=8).selectExpr(
        key_expr, "'text' AS wide"
    ).write.parquet(path)
    filtered_df = filter_by_keys(
        spark.read.parquet(path), spark.range(9, 11).selectExpr(key_expr)
    )
    for pruned_file in sorted((tmp_path / "a table").glob("part-*"))[2:]:
        pruned_file.write_text("made unreadable by the test")
    assert collect_sorted_tuples(filtered_df) == [("10", "text"), ("9", "text")]


def test_filter_by_few_keys_avoids_full_scan_of_sorted_table(spark, tmp_path):
    ids_df = spark.range(1_000_000).selectExpr("hex(xxhash64(id)) AS key")
    table = OutputFolder(spark, tmp_path).sorted_table(
        "ids", ids_df.schema, "key", page_rows=128
    )
    table.append(ids_df)
    actual, keys_df = [], ids_df.limit(10)
    bytes_read, _ = measure_io_bytes(
        spark,
        lambda: actual.extend(
            collect_sorted_tuples(filter_by_keys(table.read(), keys_df))
        ),
    )
    assert actual == collect_sorted_tuples(keys_df)
    assert (
        bytes_read
        < measure_io_bytes(spark, table.read().agg(F.max("key")).collect)[0] / 4
    )


def test_filter_by_keys_on_sorted_table_matches_semi_join(
    spark, tmp_path, either_size, monkeypatch
):
    monkeypatch.setattr(lookups, "PUSHED_KEY_BYTES", 1)
    key_expr = (
        "concat('it''s \\\\ é😀', if(id % 3 = 0, 0, nullif(id % 2999, 5))) AS key"
    )
    df = spark.range(9000).selectExpr(key_expr, "id AS value")
    table = OutputFolder(spark, tmp_path).sorted_table(
        "cells", df.schema, "key", page_rows=4
    )
    for predicate in ("value < 4000", "value >= 4000"):
        table.append(df.filter(predicate))
    keys_df = (
        spark.range(0, 4000, 10)
        .selectExpr(key_expr)
        .union(spark.sql("VALUES (''), (NULL), ('z')"))
    )
    assert_same_rows(
        filter_by_keys(table.read(), keys_df), df.join(keys_df, "key", "left_semi")
    )


def test_bags_of_words_are_unchanged_when_only_common_terms_are_broadcast(
    spark, sample_dir, configure
):
    term_lists_df = checkpoint(terms.load_archive_terms(spark, sample_dir))
    dictionary_df = build_dictionary(term_lists_df).filter("term_id % 50 > 0")
    expected = to_bags_of_words(term_lists_df, dictionary_df).toArrow()
    configure(BROADCAST_BYTES_SETTING, 500 * ROW_BYTES)
    assert_same_rows(to_bags_of_words(term_lists_df, dictionary_df), expected)


@pytest.mark.parametrize(
    "job",
    [
        corpus.case_merge_audit,
        corpus.response_field_profile,
        labelling.infer_topic_mixtures,
        models.cross_model_topic_matches,
        terms.approx_frequent_terms,
        terms.preprocess_texts,
        terms.stop_word_effect,
        terms.top_terms_per_court,
        themes.search_matches_by_cluster,
    ],
)
def test_plans_avoid_row_udfs_cross_joins_and_recomputation(
    spark, sample_dir, either_size, job
):
    plan = physical_plan(job(spark, sample_dir))
    assert not re.search("BatchEvalPython|CartesianProduct|NestedLoopJoin", plan)
    assert plan.count("regexp_extract_all(collate") <= 1
    assert plan.count("from_json(") <= 1
    assert plan.count("ArrowEvalPython") <= 1


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = physical_plan(themes.cluster_exemplar_cases(spark, sample_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)
