"""Tests for nearest neighbour search against a brute-force baseline."""

import numpy as np
import pyarrow as pa
import pytest

from casemill.kernels.neighbours import closest, descend, plan_splits
from casemill.operators import neighbours
from casemill.plans.related import COSINE_SLACK, related_cases
from casemill.plans.related_sql import CLOSEST_CASES
from casemill.runtime import run_in_parallel
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    write_input_tables,
    run_sql,
    collect_sorted_tuples,
)


def make_topic_mixtures(n: int, n_topics: int = 8) -> np.ndarray:
    return np.random.default_rng(0).dirichlet([0.15] * n_topics, n)


def test_deep_tree_search_matches_brute_force(spark, monkeypatch):
    limits = {
        "LEAF_POINTS": 40,
        "MAX_BRANCHES": 8,
        "SAMPLE_POINTS": 100,
        "LOT_ROWS": 150,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(neighbours, name, limit)
    vectors = np.vstack(
        [make_topic_mixtures(300), np.tile([[1.0, 1, 0, 0, 0, 0, 0, 0]], (150, 1))]
    )
    rows = [(n, "large", vector) for n, vector in enumerate(vectors.tolist())]
    rows += [
        (-1, "small", [1.0, 0.0]),
        (-2, "small", [0.0, 3.0]),
        (-3, "small", [0.0, 0.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*rows, (-4, "", [1.0])], ["id", "group", "vector"]
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = [(-2, 1, "small", -1, 0.0), (-1, 1, "small", -2, 0.0)]
    for n, cosines in enumerate(unit_vectors @ unit_vectors.T):
        neighbour_ids = [
            m for m in np.argsort(-cosines.round(9), kind="stable").tolist() if m != n
        ]
        expected += [
            (n, rank, "large", m, cosines[m])
            for rank, m in enumerate(neighbour_ids[:4], 1)
        ]
    actual = collect_sorted_tuples(neighbours.find_nearest_neighbours(vectors_df, 4))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], abs=1e-12
    )


def test_leaf_visits_per_query_grow_slower_than_sqrt_of_point_count():
    def measure_mean_leaf_visits(n: int) -> float:
        unit_vectors = make_topic_mixtures(n, 12) / np.linalg.norm(
            make_topic_mixtures(n, 12), axis=1, keepdims=True
        )
        points = pa.table(
            {"id": np.arange(n), "vector": list(unit_vectors), "cell": ["root"] * n}
        )
        squared_radii = [
            2 - 2 * np.partition(unit_vectors @ vector, -11)[-11]
            for vector in unit_vectors[:200]
        ]
        queries = points[:200].append_column("reach", [squared_radii])
        return descend(queries, plan_splits(points, n // 256)).num_rows / 200

    assert measure_mean_leaf_visits(16 * 5000) < 4 * measure_mean_leaf_visits(5000)


def test_related_cases_match_exact_neighbours_within_tolerance(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(neighbours, "LEAF_POINTS", 100)
    exact, approx, approx_rerun = run_in_parallel(
        spark,
        lambda: related_cases(spark, sample_dir, slack=0).toArrow(),
        *[lambda: collect_sorted_tuples(related_cases(spark, sample_dir))] * 2,
    )
    assert_same_rows(exact, run_sql(CLOSEST_CASES, sample_dir))
    assert approx == approx_rerun
    for exact_row, approx_row in zip(collect_sorted_tuples(exact), approx, strict=True):
        assert (
            exact_row[:3] == approx_row[:3]
            and approx_row[4] >= exact_row[4] - COSINE_SLACK
        )


def test_related_cases_handles_edge_case_and_empty_tables(spark, tmp_path):
    data_dir = write_input_tables(tmp_path / "awkward", **make_edge_case_tables(seed=1))
    assert_same_rows(
        related_cases(spark, data_dir, slack=0), run_sql(CLOSEST_CASES, data_dir)
    )
    assert related_cases(
        spark, write_input_tables(tmp_path, topic_mixtures=[], topic_weights=[])
    ).isEmpty()


def test_leaf_search_prunes_candidates_below_threshold_and_keeps_ties():
    vectors = [[1.0, 0.0], [0.8, 0.6], [0.6, 0.8]]
    points = pa.table({"id": [1, 2, 3], "ids": [[1], [2], [3]], "vector": vectors})
    thresholds = [0.8 + 4e-10, 0.9, -np.inf]
    queries = pa.table(
        {"id": [7, 8, 9], "vector": [[1.0, 0.0]] * 3, "worst": thresholds}
    )
    actual = [
        row[:2]
        for row in collect_sorted_tuples(closest(queries, points, n=3, tie_decimals=9))
    ]
    assert actual == [(7, 1), (7, 2), (8, 1), (9, 1), (9, 2), (9, 3)]
