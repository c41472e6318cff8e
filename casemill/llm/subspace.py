"""Matrix-free solver for the leading eigenpairs of a covariance matrix.

Implements Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky, 2006). Only a
block of a few dozen vectors is held in memory, regardless of the row count of the underlying data.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Oversampling widens the gap between the target eigenvalues and those that are damped.
OVERSAMPLING_VECTORS = 24
MAX_DEGREE = 16
# Maximum relative amplification of one vector before the others are lost to rounding error.
MAX_GROWTH = 1e8
# A block that needs more iterations lies within an eigenvalue cluster, so its width is doubled.
ROUNDS_PER_WIDTH = 8

MatrixProduct = Callable[[np.ndarray], np.ndarray]


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, unit eigenvectors as columns, and residual norms."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def compute_top_eigenpairs(
    matmul: MatrixProduct, dim: int, n_pairs: int, tolerance: float
) -> Eigenpairs:
    """Return the top ``n_pairs`` eigenpairs of the positive semi-definite operator ``matmul``.

    Each iteration filters the block, orthonormalizes it by QR and applies a Rayleigh-Ritz rotation.
    A pair has converged once its residual is at most ``tolerance`` times the largest eigenvalue,
    which guarantees a true eigenvalue within that distance. The largest-magnitude entry of each
    vector is positive.
    """
    rng, n_pairs = np.random.default_rng(0), min(n_pairs, dim)
    matrix = _LanczosProbedMatrix(matmul, rng.standard_normal(dim))
    block = rng.standard_normal(
        (dim, min(n_pairs + max(n_pairs, OVERSAMPLING_VECTORS), dim))
    )
    while True:
        for _ in range(ROUNDS_PER_WIDTH):
            pairs, products = _rayleigh_ritz(matrix.times, np.linalg.qr(block).Q)
            excess = pairs.residuals[:n_pairs] - tolerance * pairs.values[0]
            if not (excess > 0).any():
                return _normalize_signs(
                    Eigenpairs(*(part[..., :n_pairs] for part in pairs))
                )
            block = _apply_chebyshev_filter(
                matrix, pairs, products, np.flatnonzero(excess > 0), tolerance
            )
        if block.shape[1] == dim:
            raise ArithmeticError(
                f"Rounding keeps the residuals above a tolerance of {tolerance}"
            )
        block = np.hstack([block, rng.standard_normal(block.shape)])[:, :dim]


class _LanczosProbedMatrix:
    """Operator that appends a Lanczos vector to each product to estimate a spectral lower bound.

    The filter is much steeper when its damping interval need not extend to 0 (Zhou and Li, 2011).
    """

    def __init__(self, matmul: MatrixProduct, start: np.ndarray):
        self.lower_bound = 0.0
        self._times = matmul
        self._basis = self._images = np.empty((len(start), 0))
        self._probe = (start / np.linalg.norm(start))[:, None]

    def times(self, block: np.ndarray) -> np.ndarray:
        product, probe_product = np.hsplit(
            self._times(np.hstack([block, self._probe])), [block.shape[1]]
        )
        if probe_product.size:
            self._advance(probe_product)
        return product

    def _advance(self, probe_product: np.ndarray) -> None:
        self._basis = np.hstack([self._basis, self._probe])
        self._images = np.hstack([self._images, probe_product])
        residual = _project_out(self._basis, _project_out(self._basis, probe_product))
        norm = np.linalg.norm(residual)
        values = np.linalg.eigvalsh(self._basis.T @ self._images)
        self.lower_bound = max(values[0] - norm, 0.0)
        self._probe = residual / norm if norm > 1e-10 * values[-1] else residual[:, :0]


def _rayleigh_ritz(
    matmul: MatrixProduct, basis: np.ndarray
) -> tuple[Eigenpairs, np.ndarray]:
    """Return the Ritz pairs for an orthonormal basis and the matrix products of their vectors."""
    products = matmul(basis)
    values, rotation = (part[..., ::-1] for part in np.linalg.eigh(basis.T @ products))
    vectors, products = basis @ rotation, products @ rotation
    return (
        Eigenpairs(
            values, vectors, np.linalg.norm(products - vectors * values, axis=0)
        ),
        products,
    )


def _apply_chebyshev_filter(
    matrix: _LanczosProbedMatrix,
    pairs: Eigenpairs,
    products: np.ndarray,
    unconverged: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Apply a Chebyshev polynomial that is bounded by 1 on the spectrum below the block.

    Pairs before the first ``unconverged`` index are locked and projected out at every step.
    """
    values, n_locked = pairs.values, unconverged[0]
    upper = max(values[-1], values[unconverged[-1]] / MAX_GROWTH, tolerance * values[0])
    lower = min(matrix.lower_bound, 0.99 * upper)
    centre = (upper + lower) / 2
    radius = (upper - lower) / 2

    growth = np.arccosh(np.maximum((values[unconverged] - centre) / radius, 1 + 1e-9))
    required_degrees = (
        np.log(20 * pairs.residuals[unconverged] / (tolerance * values[0])) / growth
    )
    degree = min(
        math.ceil(required_degrees.max()),
        int(math.log(MAX_GROWTH) / growth[0]),
        MAX_DEGREE,
    )
    # The interval is unreliable while residuals are comparable to the gap; refine it at low degree.
    if pairs.residuals[unconverged[-1]] > 0.5 * (values[unconverged[-1]] - upper):
        degree = min(degree, MAX_DEGREE // 4)

    locked, previous = np.hsplit(pairs.vectors, [n_locked])
    current = _project_out(locked, products[:, n_locked:] - centre * previous) / radius
    for _ in range(degree - 1):
        shifted = _project_out(locked, matrix.times(current) - centre * current)
        previous, current = current, 2 / radius * shifted - previous
    return np.hstack([locked, current])


def _project_out(basis: np.ndarray, block: np.ndarray) -> np.ndarray:
    return block - basis @ (basis.T @ block)


def _normalize_signs(pairs: Eigenpairs) -> Eigenpairs:
    largest_entries = np.take_along_axis(
        pairs.vectors, np.abs(pairs.vectors).argmax(axis=0)[None], axis=0
    )
    return pairs._replace(vectors=pairs.vectors * np.sign(largest_entries))
