"""Brute-force reference implementations that follow the mathematical definitions directly."""

from collections import Counter
from random import Random

import numpy as np

THEMES = [
    [f"{name}{number:02}" for number in range(20)]
    for name in ("song", "patent", "ship")
]


def make_themed_texts(
    n: int, seed: int = 0, themes: list[list[str]] = THEMES
) -> list[str]:
    """Generate synthetic texts. Text ``i`` draws most words from theme ``i % len(themes)``."""
    rng, vocabulary = Random(seed), sum(themes, [])
    return [
        " ".join(
            rng.choices(themes[i % len(themes)], k=45) + rng.choices(vocabulary, k=5)
        )
        for i in range(n)
    ]


def sliding_windows(texts: list[list[str]], size: int) -> list[set[str]]:
    return [
        set(terms[start : start + size])
        for terms in texts
        for start in range(max(len(terms) - size + 1, 1))
    ]


def c_v_coherence(windows: list[set[str]], terms: list[str]) -> float | None:
    occurs = np.array([[term in window for term in terms] for window in windows], float)
    occurs = occurs[:, occurs.any(axis=0)]
    if not occurs.size:
        return None
    joint = occurs.T @ occurs / len(windows)
    vectors = np.log((joint + 1e-12) / np.outer(*[joint.diagonal()] * 2)) / -np.log(
        joint + 1e-12
    )
    total = vectors.sum(axis=0)
    return float(
        np.mean(
            vectors @ total / np.linalg.norm(vectors, axis=1) / np.linalg.norm(total)
        )
    )


def digamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 200
    series = (
        np.log(shifted)
        - 1 / (2 * shifted)
        - 1 / (12 * shifted**2)
        + 1 / (120 * shifted**4)
    )
    return series - (1 / np.add.outer(x, np.arange(200))).sum(axis=-1)


def expected_counts(bags: list[Counter], topics: np.ndarray, alpha: list) -> np.ndarray:
    """Run one E-step of variational LDA as in Hoffman, Blei and Bach (2010), algorithm 1.

    Iterate on each document, with no iteration limit, until the mean absolute change in ``gamma``
    is below 0.001.
    """
    totals = np.zeros_like(topics)
    for bag in filter(None, bags):
        terms = list(bag)
        gamma = np.ones(len(alpha))
        converged = False
        while True:
            weights = topics[terms] * np.exp(digamma(gamma))
            weights *= np.array([*bag.values()])[:, None] / weights.sum(
                axis=1, keepdims=True
            )
            if converged:
                break
            prev_gamma = gamma
            gamma = alpha + weights.sum(axis=0)
            converged = np.abs(gamma - prev_gamma).mean() < 0.001
        totals[terms] += weights
    return totals


def rescaled_expected_counts(bags: list[Counter], topics: np.ndarray) -> np.ndarray:
    """Compute expected counts with each document's log topic weights scaled to unit variance."""
    totals = np.zeros_like(topics)
    for bag in filter(None, bags):
        terms = list(bag)
        counts = np.array([*bag.values()])[:, None]
        masses = (
            counts * topics[terms] / topics[terms].sum(axis=1, keepdims=True)
        ).sum(axis=0)
        scale = masses.std() + 1e-4 * masses.max()
        weights = topics[terms] * np.exp((masses - masses.mean()) / scale)
        totals[terms] += counts * weights / weights.sum(axis=1, keepdims=True)
    return totals


def held_out_gain(
    topics: np.ndarray, texts: list[list[int]], frequencies: np.ndarray
) -> float:
    """Return the mean log-likelihood gain per held-out token over a unigram baseline.

    Each document's topic mixture is inferred from half of its tokens and evaluated on the rest.
    """
    gains = []
    for terms in (terms for terms in texts if len(terms) > 1):
        observed = topics[terms[::2]]
        held_out = terms[1::2]
        mixture = np.full(topics.shape[1], 1 / topics.shape[1])
        for _ in range(30):
            masses = 0.1 + mixture * (observed / (observed @ mixture)[:, None]).sum(
                axis=0
            )
            mixture = masses / masses.sum()
        gains += list(np.log(topics[held_out] @ mixture / frequencies[held_out]))
    return float(np.mean(gains))
