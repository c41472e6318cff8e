"""N-gram interpolation: held-out statistics, EM fitting of mixture weights, and block scoring.

Estimate 0 is the uniform distribution and estimate n is the relative frequency of the n-gram.
"""

import numpy as np
import pyarrow as pa

from casemill.llm.kernels.arrays import sums
from casemill.llm.kernels.ngrams import (
    CorpusStats,
    NgramCounts,
    corpus_counts,
    is_training,
)
from casemill.llm.kernels.parcels import flatten_column

# A context class combines the largest n whose context was seen with the bit length of its count.
COUNT_CLASSES = 64
# For EM, estimates are quantized on a log scale that ends this many halvings below a token's
# largest estimate. That limits each class to about _MAX_PATTERNS patterns per estimate.
_MAX_HALVINGS = 14
_MAX_PATTERNS = 100_000
EM_TOLERANCE = 1e-7
EM_ITERATIONS = 1_000_000


def held_out_patterns(
    block: pa.Table, answers: pa.Table, corpus: CorpusStats
) -> pa.Table:
    """Count training tokens by context class and quantized leave-one-document-out estimates."""
    levels = _quantization_levels(corpus.order)
    key_batches = []
    for _, _, leave_one_out in corpus_counts(block, answers, corpus):
        estimates, keys = _ngram_estimates(leave_one_out, corpus)
        ratios = np.maximum(estimates / estimates.max(axis=0), 2.0**-_MAX_HALVINGS)
        for bins in np.rint(
            np.log2(np.float32(ratios)) * ((1 - levels) / _MAX_HALVINGS)
        ):
            keys = keys * levels + bins.astype(np.int64)
        key_batches.append(keys)
    keys, n_tokens = np.unique(
        np.concatenate(key_batches)[is_training(block)], return_counts=True
    )
    classes, patterns = np.divmod(keys, levels ** (corpus.order + 1))
    return pa.table(
        {"context_class": classes, "pattern": patterns, "n_tokens": n_tokens}
    )


def fit_weights(rows: pa.Table, order: int) -> pa.Table:
    """Fit one context class's mixture weights by EM, maximizing held-out likelihood.

    Each usable estimate gets a pseudocount of one token, so that no weight reaches 0.
    """
    rows = rows.sort_by("pattern")
    levels = _quantization_levels(order)
    context_class = rows["context_class"][0].as_py()
    n_tokens = rows["n_tokens"].to_numpy()
    bins = np.array(
        np.unravel_index(rows["pattern"].to_numpy(), (levels,) * (order + 1))
    )
    estimates = np.where(
        bins < levels - 1, 2.0 ** (-bins * _MAX_HALVINGS / (levels - 1)), 0
    )
    weights = uniform_weights(order)[context_class]
    for _ in range(EM_ITERATIONS):
        expected_counts = weights * (estimates @ (n_tokens / (weights @ estimates))) + (
            weights > 0
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < EM_TOLERANCE:
            return pa.table({"context_class": [context_class], "weights": [weights]})
    raise ArithmeticError(
        f"The mixture weights have not converged in {EM_ITERATIONS} steps"
    )


def uniform_weights(order: int) -> np.ndarray:
    """Return uniform weights for each context class over the estimates with a seen context."""
    usable = np.tri(order + 1)
    return np.repeat(usable / usable.sum(axis=1, keepdims=True), COUNT_CLASSES, axis=0)


def score_block(
    block: pa.Table, answers: pa.Table, corpus: CorpusStats, weights: np.ndarray
) -> pa.Table:
    """Return token counts and log10 probabilities for each document in the block."""
    doc_ids, held_out, lengths = (
        flatten_column(block, name) for name in ("doc_ids", "held_out", "lengths")
    )

    def interpolate(counts: NgramCounts) -> np.ndarray:
        estimates, classes = _ngram_estimates(counts, corpus)
        return (weights.T.take(classes, axis=1) * estimates).sum(axis=0)

    def score_batch(
        docs: slice, full: NgramCounts, leave_one_out: NgramCounts
    ) -> pa.RecordBatch:
        n_tokens = lengths[docs].to_numpy()
        add_one_probs = (full.grams[0] + 1) / (corpus.n_tokens + corpus.n_words + 1)
        return pa.record_batch(
            {
                "doc_id": doc_ids[docs],
                "held_out": held_out[docs],
                "n_tokens": n_tokens,
                "n_known": sums(full.grams[0] > 0, n_tokens),
                "train_tokens": np.full(len(n_tokens), corpus.n_tokens),
                "base_score": sums(np.log10(add_one_probs), n_tokens),
                "score": sums(np.log10(interpolate(full)), n_tokens),
                "deleted_score": sums(np.log10(interpolate(leave_one_out)), n_tokens),
            }
        )

    batches = [score_batch(*batch) for batch in corpus_counts(block, answers, corpus)]
    return pa.table(pa.concat_batches(batches))


def _quantization_levels(order: int) -> int:
    return min(int(_MAX_PATTERNS ** (1 / order)), 128)


def _ngram_estimates(
    counts: NgramCounts, corpus: CorpusStats
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's probability estimates (0 for unseen contexts) and context class."""
    estimates = np.empty((corpus.order + 1, counts.grams.shape[1]))
    estimates[0] = 1 / (corpus.n_words + 1)
    np.divide(counts.grams, np.maximum(counts.contexts, 1), out=estimates[1:])
    orders = np.arange(1, corpus.order + 1)[:, None]
    classes = (orders * COUNT_CLASSES + np.frexp(counts.contexts)[1]) * (
        counts.contexts > 0
    )
    return estimates, classes.max(axis=0)
