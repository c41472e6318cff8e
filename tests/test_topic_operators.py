"""Tests for term, coherence, cluster and label operators on small, hand-checkable inputs."""

import numpy as np
import pytest
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from casemill.operators.clusters import (
    cluster_topics,
    describe_clusters,
    compute_topic_cosines,
)
from casemill.operators.labels import LABEL_COLUMNS, label_cases
from casemill.operators.topics import (
    select_top_term_candidates,
    from_term_rows,
    get_top_terms_from_term_rows,
    get_top_terms,
)
from casemill.plans.terms import preprocess_texts
from casemill.sources.schemas import INPUT_SCHEMAS
from tests.support import (
    make_archive_rows,
    assert_same_rows,
    write_input_tables,
    collect_sorted_tuples,
)

TERM_LISTS_SCHEMA = "case_id bigint, terms array<string>"
TOP_TERMS_SCHEMA = "label string, topic_id int, top_terms array<string>"
FOUR_TOPICS = [
    (0.7, 0.3, 0, 0),
    (0.5, 0.4, 0.1, 0),
    (0.1, 0.5, 0.4, 0),
    (0, 0, 0.1, 0.9),
]


def make_topic_weights(spark, topics: list[tuple]) -> DataFrame:
    rows = [
        ("m", topic_id, term, float(weight))
        for topic_id, weights in enumerate(topics)
        for term, weight in zip("abcd", weights)
    ]
    return spark.createDataFrame(rows, INPUT_SCHEMAS["topic_weights"])


def test_preprocessing_lemmatizes_and_removes_default_stop_words(
    spark, tmp_path, either_size
):
    expected = {
        "The Courts' copies of children's works, 9th Cir. 2008": "copy child work 9th 2008",
        "Für été a_b": "für été a_b",
        "work work didn't, but would": "work work would",
        "of the": "",
        None: "",
    }
    data_dir = write_input_tables(
        tmp_path,
        case_archive=make_archive_rows(*expected),
        noun_lexicon=[("court",), ("copy",), ("child",), ("work",)],
        noun_exceptions=[("children", "child")],
    )
    actual = [
        " ".join(terms)
        for _, terms, _ in collect_sorted_tuples(preprocess_texts(spark, data_dir))
    ]
    assert actual == list(expected.values())


LETTERS = st.sampled_from("abcdefgh")
CORPORA = st.lists(st.lists(LETTERS, max_size=25), min_size=8, max_size=8)


@pytest.mark.parametrize(
    ("threshold", "expected"),
    [
        pytest.param(0.96, [0, 1, 2, 3], id="nothing is that similar"),
        pytest.param(0.65, [0, 0, 1, 2], id="single linkage would take topic 2"),
        pytest.param(0.55, [0, 0, 0, 1], id="complete linkage would leave topic 2"),
    ],
)
def test_clustering_uses_average_linkage(spark, threshold, expected):
    membership_df = cluster_topics(make_topic_weights(spark, FOUR_TOPICS), threshold)
    assert [row[2] for row in collect_sorted_tuples(membership_df)] == expected


def test_topics_are_not_merged_when_cosine_equals_threshold(spark):
    membership_df = cluster_topics(
        make_topic_weights(spark, [(1, 0, 0, 0), (7, 7, 1, 1)]), 0.7
    )
    assert [row[2] for row in collect_sorted_tuples(membership_df)] == [0, 1]


@pytest.mark.parametrize("factor", [1e-200, 1e200])
def test_topic_cosines_are_scale_invariant(spark, factor):
    scaled_topics = [
        tuple(weight * factor for weight in FOUR_TOPICS[0]),
        *FOUR_TOPICS[1:],
    ]
    cosine_dfs = [
        compute_topic_cosines(make_topic_weights(spark, topics))
        for topics in (scaled_topics, FOUR_TOPICS)
    ]
    assert_same_rows(*cosine_dfs)


@pytest.mark.parametrize("rows_per_batch", [1, 4])
def test_topic_cosines_are_independent_of_arrow_batch_size(
    spark, configure, rows_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    unit_vectors = FOUR_TOPICS / np.linalg.norm(FOUR_TOPICS, axis=1, keepdims=True)
    cosines = [
        row[-1]
        for row in collect_sorted_tuples(
            compute_topic_cosines(make_topic_weights(spark, FOUR_TOPICS))
        )
    ]
    assert cosines == pytest.approx((unit_vectors @ unit_vectors.T).ravel())


def test_dense_model_top_terms_break_ties_by_code_point(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    weights = (
        np.random.default_rng(0).integers(1, [2, 4, 50], (90, 3)).astype(float).tolist()
    )
    terms = [prefix + str(i) for i in range(30) for prefix in "𝐚ﬁz"]
    rows = [(label, *row, [0, 1, 2]) for label in "mn" for row in zip(terms, weights)]
    models_df = spark.createDataFrame(
        rows, ["label", "term", "weights", "topic_ids"]
    ).coalesce(1)
    assert_same_rows(
        get_top_terms_from_term_rows(models_df, 12),
        get_top_terms(from_term_rows(models_df), 12),
    )


def test_case_labels_match_hand_computed_values(spark):
    scores = [
        [0.25, 0.25, 0.375, 0.125],
        [0.0, 0.0, 4.0, 4.0],
        [None, None, 0.0],
        [],
        None,
    ]
    rows = [(case_id, "m", mixture) for case_id, mixture in enumerate(scores)]
    mixtures_df = spark.createDataFrame(rows, INPUT_SCHEMAS["topic_mixtures"])
    labelled_df = label_cases(
        mixtures_df, describe_clusters(make_topic_weights(spark, FOUR_TOPICS), 0.7, 2)
    )
    assert collect_sorted_tuples(labelled_df.select("case_id", *LABEL_COLUMNS)) == [
        (0, 0, 0.5, "a, b", "#0 (0.50): a, b; #1 (0.38): b, c; #2 (0.12): d, c"),
        (1, 1, 0.5, "b, c", "#1 (0.50): b, c; #2 (0.50): d, c; #0 (0.00): a, b"),
        (2, 1, 0.0, "b, c", "#1 (0.00): b, c"),
        (3, None, None, None, None),
        (4, None, None, None, None),
    ]


def test_top_term_candidates_are_pruned_before_sorting(spark):
    rng = np.random.default_rng(0)
    weights_by_topic = {
        0: rng.random(5000).tolist(),
        1: [*range(2, 17), *[1] * 30, *rng.random(2000).tolist()],
        2: [3, 2, 2, 0, -1],
        None: list(range(40)),
    }
    rows = [
        ("m", k, f"t{n:04}", float(w))
        for k, weights in weights_by_topic.items()
        for n, w in enumerate(weights)
    ]
    weights_df = spark.createDataFrame(
        rows, "label string, topic_id int, term string, weight double"
    )
    assert select_top_term_candidates(weights_df, 20).count() < 200
    sorted_rows = sorted(
        (row for row in rows if row[3] > 0), key=lambda row: (-row[3], row[2])
    )
    expected = [
        (*row, rank)
        for topic_id in weights_by_topic
        for rank, row in enumerate(
            [row for row in sorted_rows if row[1] == topic_id][:20], 1
        )
    ]
    actual = map(tuple, get_top_terms(weights_df, 20).collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
