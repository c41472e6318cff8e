import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from casemill.llm import blocks, language_model
from casemill.llm.kernels.interpolation import COUNT_CLASSES, uniform_weights
from casemill.llm.language_model import score_documents
from tests.llm.corpora import (
    row_multiset,
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
)

START, END = "start", "end"


class BruteForceModel:
    """Dictionary-based reference implementation of the interpolated n-gram language model."""

    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for text in texts:
            self.counts.update(self.count(text))
        self.n_words = sum(len(key) == 2 and key[0] == "gram" for key in self.counts)

    def events(self, text):
        tokens = [START] * self.order + (text or "").encode().lower().split() + [END]
        for end in range(self.order + 1, len(tokens) + 1):
            yield [tuple(tokens[end - n : end]) for n in range(1, self.order + 1)]

    def count(self, text):
        ngrams = [ngram for event in self.events(text) for ngram in event]
        return Counter(
            key
            for ngram in ngrams
            for key in (("gram", *ngram), ("context", *ngram[:-1]))
        )

    def estimates(self, text, deleted):
        deleted_counts = self.count(text) if deleted else Counter()
        for event in self.events(text):
            probs, context_class = [1 / (self.n_words + 1)], 0
            for ngram in event:
                keys = ("gram", *ngram), ("context", *ngram[:-1])
                count, context_count = (
                    self.counts[key] - deleted_counts[key] for key in keys
                )
                probs.append(count / context_count if context_count else 0)
                if context_count:
                    context_class = (
                        len(ngram) * COUNT_CLASSES + context_count.bit_length()
                    )
            yield context_class, probs

    def score(self, text, weights, deleted=False):
        classes, probs = zip(*self.estimates(text, deleted))
        return np.log10((weights[list(classes)] * probs).sum(axis=1)).sum()

    def base(self, text):
        counts = [self.counts["gram", *event[0]] for event in self.events(text)]
        total = self.counts["context",]
        score = sum(
            math.log10((count + 1) / (total + self.n_words + 1)) for count in counts
        )
        return len(counts), sum(map(bool, counts)), total, score


def make_markov_text(rng, n_words):
    """Generate synthetic text from a noisy second-order Markov chain."""
    words = [rng.randrange(40), rng.randrange(40)]
    while len(words) < n_words:
        next_word = (7 * words[-1] + words[-2] % 3) % 40
        words.append(next_word if rng.random() < 0.7 else int(rng.paretovariate(0.5)))
    return " ".join(f"w{word}" for word in words)


@pytest.fixture
def learned(monkeypatch):
    """Capture the interpolation weights of each model trained during the test."""
    captured_weights = []
    original_learn_weights = language_model._learn_weights

    def capture_weights(*args):
        captured_weights.append(original_learn_weights(*args))
        return captured_weights[-1]

    monkeypatch.setattr(language_model, "_learn_weights", capture_weights)
    return captured_weights


@pytest.mark.parametrize(
    "order, block_bytes, max_partners",
    [(3, 4000, blocks.MAX_PARTNERS), (1, 2**22, blocks.MAX_PARTNERS), (2, 4000, 3)],
)
def test_edge_case_document_scores_match_brute_force(
    spark, learned, monkeypatch, order, block_bytes, max_partners
):
    monkeypatch.setattr(blocks, "MAX_PARTNERS", max_partners)
    rows = make_edge_case_rows()
    scores = score_documents(
        make_documents(spark, rows), col("source") == "b", order, block_bytes
    )
    model = BruteForceModel([text for _, text, source in rows if source != "b"], order)
    expected = [
        (doc_id or 0, source == "b", *model.base(text))
        + (model.score(text, learned[0]), model.score(text, learned[0], source != "b"))
        for doc_id, text, source in rows
    ]
    actual = sorted(scores.fillna(0, "doc_id").drop("perplexity").collect())
    np.testing.assert_allclose(
        np.array(actual, float), np.array(sorted(expected), float), rtol=1e-9
    )
    np.testing.assert_allclose(learned[0].sum(axis=1), 1)


def test_weights_match_exact_em_and_generalize_to_held_out_text(spark, learned):
    rng = Random(3)
    texts = [make_markov_text(rng, 100) for _ in range(160)]
    shuffled = " ".join(rng.sample(texts[-1].split(), 100))
    scores = score_documents(
        make_numbered_documents(spark, *texts, shuffled), col("doc_id") >= 140, 3, 8000
    )
    *held_out, shuffled_row = sorted(scores.filter("held_out").collect())
    assert sum(row.score for row in held_out) > 0.75 * sum(
        row.base_score for row in held_out
    )
    assert shuffled_row.perplexity > 2 * max(row.perplexity for row in held_out)

    model = BruteForceModel(texts[:140], 3)
    events = (
        event for text in texts[:140] for event in model.estimates(text, deleted=True)
    )
    classes, estimates = map(np.array, zip(*events))
    exact_weights = uniform_weights(3)
    for _ in range(300):
        joint = exact_weights[classes] * estimates
        soft_counts = (exact_weights > 0).astype(float)
        np.add.at(soft_counts, classes, joint / joint.sum(axis=1, keepdims=True))
        exact_weights = soft_counts / soft_counts.sum(axis=1, keepdims=True)
    np.testing.assert_allclose(learned[0], exact_weights, atol=0.05)
    mean_log_probs = [
        np.log((w[classes] * estimates).sum(axis=1)).mean()
        for w in (learned[0], exact_weights)
    ]
    assert mean_log_probs[0] == pytest.approx(mean_log_probs[1], abs=1e-3)


def test_empty_input_and_empty_training_set(spark):
    assert score_documents(make_numbered_documents(spark), lit(False)).isEmpty()
    scores = score_documents(make_numbered_documents(spark, "a b", None), lit(True))
    actual = row_multiset(scores, "n_tokens", "n_known", "base_score", "score")
    assert sorted(actual) == [(1, 0, 0, 0), (3, 0, 0, 0)]
