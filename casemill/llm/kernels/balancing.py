"""Per-source entropy balancing, and rounding of sampling rates to integer copy counts."""

import numpy as np
import pyarrow as pa

from casemill.llm.kernels.arrays import lengths_to_bounds


def band_words(sources: pa.RecordBatch) -> np.ndarray:
    """Return the ``words`` list column as a matrix with a row per source and a column per band."""
    return (
        sources["words"]
        .flatten()
        .to_numpy()
        .reshape(sources.num_rows, -1)
        .astype(np.float64)
    )


def tilted_rates(sources: pa.RecordBatch, tilts: np.ndarray, cap: float) -> np.ndarray:
    """Solve for the rates ``min(cap, exp(multiplier + tilt))`` that meet each source's ``target``.

    A source's total is concave and piecewise linear in ``exp(multiplier)``. Newton's method from
    below therefore caps more bands in each iteration until it reaches the root.
    """
    words = band_words(sources)
    targets = sources["target"].to_numpy()
    factors = np.exp(tilts)
    capped = np.zeros(words.shape, bool)
    while True:
        shortfall = np.maximum(targets - cap * (words * capped).sum(axis=1), 0)
        slope = (words * ~capped) @ factors
        scales = np.divide(shortfall, slope, out=np.zeros(len(words)), where=slope > 0)
        rates = np.where(capped, cap, np.outer(scales, factors))
        if not (rates > cap).any():
            return rates
        capped |= rates > cap


def dual_terms(sources: pa.RecordBatch, tilts: np.ndarray, cap: float) -> np.ndarray:
    """Return these sources' contribution to the dual value, gradient and Hessian as a flat array.

    Derivatives are with respect to the tilts. Each source's multiplier is solved for and
    eliminated, so the Hessian is a Schur complement.
    """
    rates = tilted_rates(sources, tilts, cap)
    sampled_words = band_words(sources) * rates
    log_rates = np.log(rates, out=np.zeros(rates.shape), where=rates > 0)
    value = (sampled_words * (1 + tilts - log_rates)).sum()
    uncapped = sampled_words * (rates < cap)
    shares = uncapped / np.maximum(
        uncapped.sum(axis=1, keepdims=True), np.finfo(float).tiny
    )
    hessian = np.diag(uncapped.sum(axis=0)) - uncapped.T @ shares
    return np.concatenate([[value], sampled_words.sum(axis=0), hessian.ravel()])


def round_copies(
    rates: np.ndarray, word_counts: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Stochastically round each rate, keeping total sampled words near ``rates @ word_counts``.

    Expects documents sorted longest first and ``draws`` uniform in [0, 1). A rate is rounded up
    with probability equal to its fractional part, adjusted for the accumulated error, unless one
    direction would leave more error than the remaining shorter documents can offset.
    """
    copies = np.floor(rates).astype(np.int64)
    fractional = np.flatnonzero((rates > copies) & (word_counts > 0))
    sizes = word_counts[fractional]
    cum_expected = np.cumsum((rates - copies)[fractional] * sizes)
    suffix_sums = sizes.sum() - lengths_to_bounds(sizes)[1:]
    allocated = 0
    target = float(cum_expected[-1]) if len(cum_expected) else 0.0
    columns = (
        column.tolist()
        for column in (fractional, sizes, cum_expected, suffix_sums, draws[fractional])
    )
    for i, size, expected, remaining, draw in zip(*columns):
        excess = max(allocated + size - target, 0)
        shortfall = max(target - allocated - remaining, 0)
        if excess < shortfall or (
            excess == shortfall and draw * size < expected - allocated
        ):
            copies[i] += 1
            allocated += size
    return copies
