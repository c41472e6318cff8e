"""The per-document E-step of variational LDA (Blei, Ng and Jordan, 2003) for one block."""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np

# Target number of sparse matrix entries per padded chunk.
CHUNK_ENTRIES = 32768
# Cells (entries times topics) per batch, chosen so that a batch stays in the CPU cache.
CACHE_CELLS = 400_000
# A batch is padded to its longest document. Longer ones are deferred while that would exceed this.
PADDED_CELLS = 4_000_000
# With fewer topics than this, matrix products run faster along the terms than along the topics.
SMALL_TOPIC_COUNT = 32
# A document has converged when a step changes its topic masses by less than this many occurrences
# on average or, in a very long document, by no more than the relative float32 rounding error.
TOLERANCE = 1e-3
ROUNDING_TOLERANCE = 2e-6
# Steps never decrease the ELBO, so a document that changes no more over a round than in its last
# step has also converged and only oscillates from rounding. Reaching MAX_STEPS is an error.
STEPS_PER_ROUND = 12
MAX_STEPS = 10_000_000


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute exp(digamma(x)) from a series at a shifted argument and the digamma recurrence.

    float64 is accurate to twelve digits. float32, which only training uses, is accurate to three,
    and is clamped from below to avoid very slow subnormal arithmetic.
    """
    if x.dtype == np.float32:
        y = x + 1.5
        return (y + (1 / 24) / y) * np.exp(np.maximum(-1 / x - 1 / (x + 1), -25))
    correction = sum(1 / (x + step) for step in range(10))
    y = x + 9.5
    z = 1 / (y * y)
    series = 1 + z * (
        1 / 24 - z * (37 / 5760 - z * (10313 / 2903040 - z * (5509121 / 1393459200)))
    )
    return y * series * np.exp(-np.minimum(correction, 600))


def expected_topics(weights: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute exp(E[log probability]) under Dirichlet ``weights``, up to a per-term scale factor.

    The factor cancels when normalizing over topics, and keeps rare terms from underflowing.
    """
    topics = exp_digamma(np.float64(weights)) / exp_digamma(totals)
    return np.float32(np.maximum(topics / topics.max(axis=1, keepdims=True), 1e-20))


def _padded_chunks(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and a matrix of entry indices for non-empty rows of similar length.

    Shorter rows are padded with the index just past the last entry.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    start = 0
    while start < len(order):
        width = lengths[order[start]]
        rows = order[start : start + max(1, CHUNK_ENTRIES // width)]
        cols = np.arange(width)
        yield rows, np.where(
            cols < lengths[rows, None], offsets[rows, None] + cols, offsets[-1]
        )
        start += len(rows)


def _group_entries(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ids, their group offsets, and the sort order plus a padding index."""
    # Sorting each id packed with its entry index is much faster than an argsort.
    packed = np.sort(ids.astype(np.int64) << 32 | np.arange(len(ids)))
    starts = np.flatnonzero(np.diff(packed >> 32, prepend=-1))
    order = np.append(packed.astype(np.int32), np.int32(len(ids)))
    return packed[starts] >> 32, np.append(starts, len(ids)), order


def scatter_add_rows(
    totals: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> None:
    """Add each row ``values[i]`` to ``totals[indices[i]]`` in place. Indices may repeat."""
    distinct, offsets, order = _group_entries(indices)
    for rows, grid in _padded_chunks(offsets):
        gathered = values.take(order.take(grid), axis=0, mode="clip")
        gathered[grid == len(indices)] = 0
        totals[distinct[rows]] += gathered.sum(axis=1)


class TextBlock:
    """A sparse document-term count matrix, laid out for batched matrix products.

    Document ``i`` has the entries from ``bounds[i]`` to ``bounds[i + 1]``. Methods take ``topics``
    as a matrix with one column per topic and one row for each of the block's distinct ``term_ids``.
    """

    def __init__(self, bounds: np.ndarray, term_ids: np.ndarray, counts: np.ndarray):
        self.bounds = bounds
        self.term_ids, self._term_bounds, self._term_order = _group_entries(term_ids)
        rows, counts = np.zeros(len(term_ids) + 1, np.int32), np.pad(counts, (0, 1))
        rows[self._term_order[:-1]] = _row_indices(self._term_bounds)
        self._by_text = [
            (texts, entries, rows.take(entries), counts.take(entries)[:, None, :])
            for texts, entries in _padded_chunks(bounds)
        ]

    def topic_masses(
        self, topics: np.ndarray, alpha: np.ndarray, steps: int
    ) -> np.ndarray:
        """Return ``alpha`` plus the expected count for each document and topic (LDA's gamma)."""
        masses = np.zeros((len(self.bounds) - 1, len(alpha)), topics.dtype)
        for texts, _, rows, counts in self._by_text:
            masses[texts] = _run_fixed_steps(
                _gather(topics, rows), counts, alpha, steps
            )
        return masses

    def expected_counts(
        self, topics: np.ndarray, alpha: np.ndarray | None
    ) -> np.ndarray:
        """Return this block's expected count for each term and topic.

        Document-topic factors are computed as in ``converged_topic_factors`` under the prior
        ``alpha``, or by ``rescaled_topic_factors`` if it is None.
        """
        factors = np.zeros((len(self.bounds) - 1, topics.shape[1]), topics.dtype)
        if alpha is not None:
            _run_to_convergence(self._starting(topics), alpha, factors)
        ratios = np.zeros(self.bounds[-1] + 1, topics.dtype)
        for texts, entries, rows, counts in self._in_cache(topics.shape[1]):
            weights = _gather(topics, rows)
            if alpha is None:
                factors[texts] = rescaled_topic_factors(weights, counts)
            ratios[entries] = (counts / (factors[texts, None] @ weights.mT))[:, 0]
        stats = np.empty_like(topics)
        for rows, entries, texts in self._by_term:
            stats[rows] = (
                ratios.take(entries)[:, None, :] @ factors.take(texts, axis=0)
            )[:, 0]
        return np.multiply(stats, topics, out=stats)

    def _in_cache(self, n_topics: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the chunks, shortest documents first, in slices that fill half the CPU cache."""
        for chunk in reversed(self._by_text):
            n_texts, width = chunk[1].shape
            size = max(1, CACHE_CELLS // (2 * width * n_topics))
            for start in range(0, n_texts, size):
                yield tuple(array[start : start + size] for array in chunk)

    def _starting(self, topics: np.ndarray) -> Iterator["_Moving"]:
        for texts, _, rows, counts in self._in_cache(topics.shape[1]):
            yield _Moving.start(texts, topics.take(rows, axis=0), counts)

    @cached_property
    def _by_term(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        texts = np.pad(_row_indices(self.bounds), (0, 1)).take(self._term_order)
        return [
            (rows, self._term_order.take(grid), texts.take(grid))
            for rows, grid in _padded_chunks(self._term_bounds)
        ]


def converged_topic_factors(
    weights: np.ndarray, counts: np.ndarray, alpha: np.ndarray
) -> np.ndarray:
    """Return each document's converged topic factors, exp(digamma(masses)), under prior ``alpha``.

    Each result is taken at the step where its document converges, so batching does not affect it.
    """
    factors = np.empty((len(weights), len(alpha)), weights.dtype)
    _run_to_convergence(
        iter([_Moving.start(np.arange(len(weights)), weights, counts)]), alpha, factors
    )
    return factors


def rescaled_topic_factors(weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return topic factors from one step, with each document's masses scaled to a fixed spread.

    Randomly initialized topics are nearly identical, and standard LDA factors take many passes to
    separate them. These take only a few.
    """
    masses = _run_fixed_steps(
        weights, counts, np.zeros(weights.shape[2], weights.dtype), steps=1
    )
    max_mass = masses.max(axis=1, keepdims=True)
    return np.exp(
        (masses - max_mass) / (masses.std(axis=1, keepdims=True) + 1e-4 * max_mass)
    )


class _Moving(NamedTuple):
    """State of a batch of documents between rounds. ``is_open`` marks the unconverged ones."""

    texts: np.ndarray
    masses: np.ndarray
    limits: np.ndarray
    weights: np.ndarray
    counts: np.ndarray
    is_open: np.ndarray

    @classmethod
    def start(
        cls, texts: np.ndarray, weights: np.ndarray, counts: np.ndarray
    ) -> "_Moving":
        masses = np.ones((len(texts), 1, weights.shape[2]), weights.dtype)
        tolerances = np.maximum(
            TOLERANCE * weights.shape[2], ROUNDING_TOLERANCE * counts.sum(axis=(1, 2))
        )
        return cls(
            texts, masses, tolerances, weights, counts, np.ones(len(texts), bool)
        )

    @classmethod
    def join(cls, parts: list["_Moving"]) -> "_Moving":
        """Merge the unconverged documents of ``parts`` into one batch, padded to equal length."""
        active = [[values[part.is_open] for values in part[:3]] for part in parts]
        texts, masses, tolerances = map(np.concatenate, zip(*active))
        width, n_topics = max(part.weights.shape[1:] for part in parts)
        if n_topics < SMALL_TOPIC_COUNT:
            weights = np.empty((len(texts), n_topics, width), masses.dtype).mT
        else:
            weights = np.empty((len(texts), width, n_topics), masses.dtype)
        counts = np.zeros((len(texts), 1, width), masses.dtype)
        end = 0
        for part in parts:
            start = end
            end = end + np.count_nonzero(part.is_open)
            length = part.weights.shape[1]
            selector = slice(None) if end - start == len(part.texts) else part.is_open
            weights[start:end, :length], weights[start:end, length:] = (
                part.weights[selector],
                1,
            )
            counts[start:end, :, :length] = part.counts[selector]
        return cls(
            texts, masses, tolerances, weights, counts, np.ones(len(texts), bool)
        )

    @property
    def open_cells(self) -> int:
        return np.count_nonzero(self.is_open) * self.weights[0].size

    def fits_beside(self, parts: list["_Moving"]) -> bool:
        """Return whether the unconverged documents of ``parts`` fit when padded to this length."""
        n_active = sum(np.count_nonzero(part.is_open) for part in parts)
        return n_active * self.weights[0].size <= PADDED_CELLS

    def run_lap(self, alpha: np.ndarray, factors: np.ndarray) -> None:
        """Run one round of steps, and fill in ``factors`` for the documents that converge in it."""
        history = np.empty((STEPS_PER_ROUND + 1, *self.masses.shape), self.masses.dtype)
        history[0] = masses = self.masses
        priors = np.tile(alpha, (len(masses), 1, 1))
        for step in range(1, STEPS_PER_ROUND + 1):
            history[step] = masses = _step(self.weights, self.counts, priors, masses)
        deltas = np.abs(history[1:] - history[:-1]).sum(axis=(2, 3))
        done = deltas < self.limits
        done[-1] |= np.abs(masses - history[0]).sum(axis=(1, 2)) <= deltas[-1]
        self.masses[:] = masses
        if len(converged := np.flatnonzero(done.any(axis=0) & self.is_open)):
            factors[self.texts[converged]] = exp_digamma(
                history[done.argmax(axis=0)[converged] + 1, converged, 0]
            )
            self.is_open[converged] = False


def _run_to_convergence(
    pending: Iterator[_Moving], alpha: np.ndarray, factors: np.ndarray
) -> None:
    """Fill in ``factors`` for all documents, refilling the batch from ``pending`` as they converge.

    This keeps the few documents that need thousands of steps batched instead of running alone.
    """
    parts, n_rounds, next_part = [], 0, next(pending, None)
    while n_rounds < MAX_STEPS // STEPS_PER_ROUND:
        cells = sum(part.open_cells for part in parts)
        # Converged documents stay in the batch until dropping them is worth copying the others.
        if not parts or cells <= 0.75 * parts[0].weights.size:
            while (
                cells < 0.75 * CACHE_CELLS
                and next_part
                and next_part.fits_beside(parts)
            ):
                parts, cells, n_rounds = (
                    [*parts, next_part],
                    cells + next_part.open_cells,
                    0,
                )
                next_part = next(pending, None)
            if not cells:
                return
            parts = [_Moving.join(parts)]
        parts[0].run_lap(alpha, factors)
        n_rounds += 1
    raise ArithmeticError(f"A text has not converged after {MAX_STEPS} steps")


def _row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each sparse matrix entry."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def _gather(topics: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Gather the topic weights for a grid of entries, in the faster of the two memory layouts."""
    weights = topics.take(rows, axis=0)
    return weights.mT.copy().mT if topics.shape[1] < SMALL_TOPIC_COUNT else weights


def _run_fixed_steps(
    weights: np.ndarray, counts: np.ndarray, alpha: np.ndarray, steps: int
) -> np.ndarray:
    """Return the topic masses after a fixed number of steps from a uniform initialization."""
    masses = np.ones((len(weights), 1, len(alpha)), weights.dtype)
    for _ in range(steps):
        masses = _step(weights, counts, alpha, masses)
    return masses[:, 0]


def _step(
    weights: np.ndarray, counts: np.ndarray, alpha: np.ndarray, masses: np.ndarray
) -> np.ndarray:
    """Run one variational update, allocating term counts to topics by their current factors."""
    factors = exp_digamma(masses)
    return alpha + factors * ((counts / (factors @ weights.mT)) @ weights)
