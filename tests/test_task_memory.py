"""Tests that Python workers process words in bounded batches regardless of partition size."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat, lit, repeat, size
from casemill.kernels.word_lists import drop_words, replace_words
from casemill.operators.terms import Preprocessor
from casemill.runtime import ARROW_BYTES_SETTING


def make_random_model(n_terms: int, n_topics: int) -> tuple[pa.Table, np.ndarray]:
    weights = np.random.default_rng(0).random((n_terms, n_topics))
    terms = [f"term{n}" for n in range(n_terms)]
    topic_ids = [np.arange(n_topics)] * n_terms
    return (
        pa.table({"term": terms, "topic_ids": topic_ids, "weights": list(weights)}),
        weights,
    )


def test_preprocessor_limits_arrow_batch_size_for_long_texts(spark, configure):
    @arrow_udf("bigint")
    def batch_bytes(terms: pa.Array) -> pa.Array:
        return pa.array([terms.nbytes] * len(terms))

    stop_terms_df = spark.createDataFrame([("the",)], "word string")
    configure(ARROW_BYTES_SETTING, "32m")
    configured_limit = spark.conf.get(ARROW_BYTES_SETTING)
    Preprocessor(stop_terms_df)
    assert spark.conf.get(ARROW_BYTES_SETTING) == configured_limit

    spark.conf.unset(ARROW_BYTES_SETTING)
    text = repeat(concat(lit(" " + "w" * 60), "id"), 100)
    texts_df = spark.range(2500, numPartitions=1).withColumn("text", text)
    term_lists_df = Preprocessor(stop_terms_df).term_lists(texts_df, "text", "id")
    sizes_df = term_lists_df.select(
        size("terms").alias("n"), batch_bytes("terms").alias("bytes")
    )
    n_terms, max_batch_bytes = sizes_df.agg(F.sum("n"), F.max("bytes")).first()
    assert n_terms == 250_000 and max_batch_bytes < 5 * 2**20


def test_batch_lookup_does_not_copy_or_index_dictionary():
    vocabulary = pa.array(f"term{n}" for n in range(200_000))
    dictionary = pa.table({"term": vocabulary, "term_id": np.arange(len(vocabulary))})
    term_lists = pa.array([["term7", "other", "term7"], [], ["term0"]])
    pool = pa.default_memory_pool()
    baseline_bytes = pool.total_bytes_allocated()
    assert replace_words(term_lists, dictionary, -1).to_pylist() == [
        [7, -1, 7],
        [],
        [0],
    ]
    assert drop_words(term_lists, vocabulary, 3).to_pylist() == [["other"], [], []]
    assert pool.total_bytes_allocated() - baseline_bytes < vocabulary.nbytes / 10
    assert replace_words(term_lists, dictionary[:0], -1).to_pylist() == [
        [-1, -1, -1],
        [],
        [-1],
    ]
    assert drop_words(term_lists[1:2], vocabulary, 3).to_pylist() == [[]]
