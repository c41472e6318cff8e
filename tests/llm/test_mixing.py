import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from casemill.llm import mixing
from casemill.llm.kernels.balancing import round_copies
from casemill.llm.mixing import BAND_SOFTNESS, apply_mix, cyclic_weights, plan_mix
from tests.llm.corpora import (
    row_multiset,
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
)


def redistribute_targets(sizes, weights):
    targets, uncapped_sources = {}, set(sizes)
    while uncapped_sources:
        remaining = sum(sizes.values()) - sum(
            targets[source] for source in set(sizes) - uncapped_sources
        )
        total_weight = sum(weights[source] for source in uncapped_sources)
        targets |= {
            source: remaining * weights[source] / total_weight
            for source in uncapped_sources
        }
        if not (
            capped := {
                source
                for source in uncapped_sources
                if targets[source] > 3 * sizes[source]
            }
        ):
            break
        targets |= {source: 3 * sizes[source] for source in capped}
        uncapped_sources -= capped
    return targets


def sum_by_key(plan, key_fn, multiplier_fn):
    totals = defaultdict(float)
    for row in plan:
        totals[key_fn(row)] += row.size * row.n_rows * multiplier_fn(row)
    return dict(totals)


def solve_rates_by_coordinate_descent(word_counts, targets):
    """Solve the balancing dual by alternating updates of the source and band multipliers."""
    band_targets = word_counts.sum(axis=0) * targets.sum() / word_counts.sum()
    scales, tilts, ridge = (
        np.ones(len(word_counts)),
        np.zeros(len(band_targets)),
        BAND_SOFTNESS * band_targets + 1,
    )

    def compute_rates():
        return np.minimum(np.outer(scales, np.exp(tilts)), 3)

    for _ in range(5000):
        scales *= targets / (word_counts * compute_rates()).sum(axis=1)
        band_totals = (word_counts * compute_rates()).sum(axis=0)
        tilts -= (band_totals - band_targets + ridge * tilts) / (
            np.maximum(band_totals, band_targets) + ridge
        )
    return compute_rates()


@pytest.fixture(scope="module")
def uneven(spark):
    """Sources with long, medium and short documents, plus one too small for its weight."""
    rng = Random(5)
    source_specs = [
        ("long", 300, 400),
        ("middling", 400, 150),
        ("short", 900, 60),
        ("tiny", 5, 30),
    ]
    sources = [
        (source, max_words)
        for source, count, max_words in source_specs
        for _ in range(count)
    ]
    rows = [
        (n, "w " * rng.randint(1, max_words), source)
        for n, (source, max_words) in enumerate(sources)
    ]
    weights = [
        ("long", 1.0),
        ("middling", 2.0),
        ("short", 3.0),
        ("tiny", 2.0),
        ("absent", 9.0),
    ]
    return make_documents(spark, rows), spark.createDataFrame(
        weights, "source string, weight double"
    )


def test_targets_and_copy_counts_for_edge_case_documents(spark, either_size):
    rows = make_edge_case_rows() + [
        (70, None, "only blanks"),
        (10, make_edge_case_rows()[0][1], "Z"),
    ]
    docs = make_documents(spark, rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    weights = dict(zip(["Z", "a", "b", "c", "only blanks", "é", None], [5, 2, 1] * 3))
    plan_df = plan_mix(docs, cyclic_weights(docs, [5, 2, 1]))
    plan = plan_df.collect()
    assert {row.source: row.source_size for row in plan} == dict(sizes)
    targets = redistribute_targets(sizes, weights)
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert sum(row.n_rows for row in plan) == len(rows)
    assert all(0 <= row.copies <= 3 * bool(row.size) for row in plan)

    mixed_df = apply_mix(docs, plan_df)
    expected = Counter()
    for row in plan:
        expected[row.doc_key.doc_id, row.source, "extra"] += row.copies * row.n_rows
    assert mixed_df.columns == docs.columns
    assert row_multiset(mixed_df, "doc_id", "source", "copies") == expected


def test_rates_are_optimal_and_rounded_copies_meet_targets(uneven, monkeypatch):
    monkeypatch.setattr(mixing, "LOT_DOCUMENTS", 128)
    plan = plan_mix(*uneven).collect()
    targets = {row.source: row.target for row in plan}
    assert sum_by_key(
        plan, lambda row: row.source, lambda row: row.rate
    ) == pytest.approx(targets)
    sampled_words = sum_by_key(plan, lambda row: row.source, lambda row: row.copies)
    assert sampled_words == pytest.approx(targets, rel=0.002)
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in plan
    )

    # At the optimum, a length band's multiplier is proportional to its word deficit.
    before = sum_by_key(plan, lambda row: row.size.bit_length(), lambda row: 1)
    after = sum_by_key(plan, lambda row: row.size.bit_length(), lambda row: row.rate)
    tilts = {
        band: (n - after[band]) / (BAND_SOFTNESS * n + 1) for band, n in before.items()
    }
    assert max(tilts.values()) - min(tilts.values()) > 1
    for source in ("long", "middling", "short"):
        uncapped = [row for row in plan if row.source == source and row.rate < 3]
        assert (
            np.ptp(
                [math.log(row.rate) - tilts[row.size.bit_length()] for row in uncapped]
            )
            < 0.01
        )

    def get_cell_index(row):
        return list(targets).index(row.source), list(before).index(
            row.size.bit_length()
        )

    word_counts = np.zeros((len(targets), len(before)))
    for index, n_words in sum_by_key(plan, get_cell_index, lambda row: 1).items():
        word_counts[index] = n_words
    expected = solve_rates_by_coordinate_descent(
        word_counts, np.array(list(targets.values()))
    )
    assert [row.rate for row in plan] == pytest.approx(
        [expected[get_cell_index(row)] for row in plan], 0.01
    )


def test_plan_depends_on_seed_but_not_partitioning(uneven):
    docs, weights = uneven
    baseline = row_multiset(plan_mix(docs, weights), "doc_key", "copies")
    assert (
        row_multiset(plan_mix(docs.repartition(7), weights), "doc_key", "copies")
        == baseline
    )
    assert (
        row_multiset(plan_mix(docs, weights, seed=1), "doc_key", "copies") != baseline
    )


def test_rounding_is_unbiased():
    rng = np.random.default_rng(1)
    word_counts = np.arange(400, 100, -1)
    trials = [
        round_copies(np.full(300, 1.3), word_counts, rng.random(300))
        for _ in range(400)
    ]
    assert np.mean(trials, axis=0).reshape(6, -1).mean(axis=1) == pytest.approx(
        [1.3] * 6, abs=0.02
    )


def test_empty_input_and_missing_weights(spark):
    empty_df = make_numbered_documents(spark)
    docs = make_numbered_documents(spark, "no weight", "")
    assert apply_mix(
        empty_df, plan_mix(empty_df, cyclic_weights(empty_df, [1]))
    ).isEmpty()
    assert row_multiset(
        plan_mix(docs, cyclic_weights(empty_df, [1])), "target", "copies"
    ) == {(0.0, 0): 2}
