"""Tests comparing distributed training with a single-machine reference implementation."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from casemill.kernels import variational
from casemill.kernels.variational import exp_digamma
from casemill.runtime import checkpoint
from casemill.settings import ModelSpec
from tests import brute_force
from tests.brute_force import THEMES, make_themed_texts
from tests.support import collect_sorted_tuples

SPECS = [
    ModelSpec(3, 0.1, 0.1),
    ModelSpec(17, "asymmetric", 0.5, seed=7),
    ModelSpec(1, 0.01, 0.01),
]
VOCABULARY = sum(THEMES, [])


@pytest.fixture(scope="module")
def bags() -> list[Counter]:
    texts = [*make_themed_texts(14), "", "song00", " ".join(VOCABULARY * 40)]
    return [Counter(map(VOCABULARY.index, text.split())) for text in texts]


def fitted_matrix(fitted_models: pa.Table, spec: ModelSpec) -> np.ndarray:
    return np.array(
        [
            weights
            for label, _, weights in collect_sorted_tuples(fitted_models)
            if label == spec.label
        ]
    )


def test_exp_digamma_matches_reference_within_tolerance():
    x = np.geomspace(0.05, 1e6, 300)
    expected = np.exp(brute_force.digamma(x))
    np.testing.assert_allclose(exp_digamma(x), expected, rtol=5e-12)
    np.testing.assert_allclose(exp_digamma(np.float32(x)), expected, rtol=1e-3)


def test_long_text_inference_terminates_despite_rounding_oscillation(monkeypatch):
    # Long single-topic texts sum nearly equal values, so rounding errors accumulate.
    rng = np.random.default_rng(0)
    step_calls = []
    original_step = variational._step
    weights = np.float32(rng.uniform(1e-7, 1e-6, (40, 2000, 20)))
    weights[:, :, 0] = 1e-3
    counts = np.float32(
        rng.integers(1, 9, (40, 1, 1)) + (rng.random((40, 1, 2000)) < 0.1)
    )
    monkeypatch.setattr(
        variational, "_step", lambda *args: step_calls.append(1) or original_step(*args)
    )
    topic_factors = variational.converged_topic_factors(
        weights, counts, np.full(20, 0.01, np.float32)
    )
    np.testing.assert_allclose(topic_factors[:, 0], counts.sum(axis=(1, 2)), rtol=1e-3)
    assert len(step_calls) < 200


def test_inference_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(variational, "MAX_STEPS", 2)
    weights = np.float32(np.random.default_rng(0).random((1, 30, 5)))
    with pytest.raises(ArithmeticError, match="not converged"):
        variational.converged_topic_factors(
            weights, np.ones((1, 1, 30), "f4"), np.full(5, 0.1, "f4")
        )


def test_slow_converging_texts_are_batched_and_match_unbatched_results(monkeypatch):
    # Term IDs below 50 barely distinguish the topics. Each chunk has one text made of these terms.
    rng = np.random.default_rng(0)
    alpha = np.full(2, 0.5, np.float32)
    topics = np.float32(np.vstack([rng.uniform(0.9, 1.1, (50, 2)), [[1, 1e-4]] * 50]))
    term_ids = np.array(
        [np.arange(50) + 50 * (text_index % 10 > 0) for text_index in range(200)]
    )
    counts = np.float32(rng.integers(1, 9, term_ids.shape))
    step_calls = []
    original_step = variational._step
    expected = np.zeros_like(topics)
    steps_per_text = []
    monkeypatch.setattr(
        variational, "_step", lambda *args: step_calls.append(1) or original_step(*args)
    )
    for ids, term_counts in zip(term_ids, counts):
        weights = topics[ids] * variational.converged_topic_factors(
            topics[None, ids], term_counts[None, None], alpha
        )
        expected[ids] += (
            term_counts[:, None] * weights / weights.sum(axis=1, keepdims=True)
        )
        steps_per_text.append(len(step_calls))
        step_calls.clear()

    monkeypatch.setattr(variational, "CHUNK_ENTRIES", 500)
    block = variational.TextBlock(np.arange(201) * 50, term_ids.ravel(), counts.ravel())
    np.testing.assert_allclose(
        block.expected_counts(topics, alpha), expected, rtol=1e-3
    )
    assert len(step_calls) < 1.1 * max(steps_per_text) < sum(steps_per_text[::10]) / 4


def test_short_texts_are_not_padded_to_longest_text():
    rng = np.random.default_rng(0)
    alpha = np.full(10, 0.1, np.float32)
    topics = np.float32(rng.random((20_000, 10)) ** 8 + 1e-6)
    short_texts = [rng.permutation(20_000)[:20] for _ in range(600)]
    long_texts = [np.arange(20_000)]

    def compute_counts(texts: list[np.ndarray]) -> np.ndarray:
        offsets = np.cumsum([0, *map(len, texts)])
        counts = np.zeros_like(topics)
        block = variational.TextBlock(
            offsets, np.concatenate(texts), np.ones(offsets[-1], "f4")
        )
        counts[block.term_ids] = block.expected_counts(topics[block.term_ids], alpha)
        return counts

    tracemalloc.start()
    combined_counts = compute_counts(short_texts + long_texts)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    np.testing.assert_allclose(
        combined_counts,
        compute_counts(short_texts) + compute_counts(long_texts),
        atol=0.01,
    )
    assert peak_bytes < 40 * 2**20
