"""PCA whitening: project embeddings onto their top principal components, scaled to unit variance.

The covariance matrix is never materialized. The solver needs only its product with a narrow matrix
Q, which takes one pass over the vectors: tasks compute Xᵀ(XQ) for their centred rows X, and the
results are summed by tree aggregation. A pass costs dimensions × components per row, and no
vectors are shuffled.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import closing
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    desc,
    floor,
    forall,
    isnotnull,
    lit,
    size,
    spark_partition_id,
    when,
)

from casemill.llm.kernels.arrays import as_lists
from casemill.llm.kernels.numbers import pack_numbers, unpack_numbers
from casemill.llm.subspace import compute_top_eigenpairs
from casemill.runtime import get_core_count

N_COMPONENTS = 8
TOLERANCE = 1e-13
# Relative to the largest variance or the mean, values within this multiple of the tolerance may be
# rounding error.
_NOISE_TOLERANCE_FACTOR = 100

BLOCK_BYTES = 4 * 2**20
TASK_BYTES = 256 * 2**20
# Tree aggregation fan-in: the maximum number of partial sums merged by one task or the driver.
MAX_SUMMANDS = 64


class Whitening(NamedTuple):
    """A model fitted by ``fit_whitening`` on ``n`` vectors with per-dimension totals ``sums``.

    Each column of ``components`` is a unit eigenvector. ``variances`` is in descending order, and
    ``residuals`` bounds the distance from each variance to a true eigenvalue.
    """

    n: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    components: np.ndarray
    residuals: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def accepts(self, vector: Column) -> Column:
        """Return whether a vector is valid and has the fitted dimension."""
        return _is_valid_vector(vector) & (size(vector) == len(self.sums))

    def whiten(self, vector: Column) -> Column:
        """Return the whitened vector, or null if it fails ``accepts``."""
        mean = self.sums / max(self.n, 1)
        projection = self.components / np.sqrt(self.variances)

        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            valid_mask = np.asarray(vectors.is_valid())
            matrix = vectors.flatten().to_numpy().reshape(valid_mask.sum(), len(mean))
            return as_lists(
                ((matrix - mean) @ projection).ravel(), valid_mask * projection.shape[1]
            )

        is_accepted = self.accepts(vector)
        return when(
            is_accepted, project(when(is_accepted, vector.cast("array<double>")))
        )


def fit_whitening(
    rows: DataFrame,
    vector: Column,
    n_components: int = N_COMPONENTS,
    tolerance: float = TOLERANCE,
) -> Whitening:
    """Fit the top principal components of ``vector`` over ``rows`` using population covariance.

    Skips vectors that are null or empty, or contain a null or non-finite element. Only vectors of
    the most common dimension are used, preferring the larger on a tie. Duplicate rows each count,
    and other columns are ignored. Repeated eigenvalues get an arbitrary orthonormal basis of their
    eigenspace. Zero-variance directions are dropped, so empty or constant input has no components.
    """
    if n_components < 1:
        raise ValueError(f"Whitening needs at least one component, not {n_components}")
    with closing(Covariance(rows, vector)) as covariance:
        n = covariance.n
        sums = covariance.sums
        trace = covariance.trace()
        if trace == 0:
            return Whitening(
                n, sums, trace, np.empty(0), np.empty((len(sums), 0)), np.empty(0)
            )
        eigenpairs = compute_top_eigenpairs(
            covariance.times, len(sums), n_components, tolerance
        )
    noise = _NOISE_TOLERANCE_FACTOR * tolerance
    has_variance = (
        eigenpairs.values
        > noise * eigenpairs.values[0] + np.square(noise * covariance.mean).sum()
    )
    return Whitening(
        n, sums, trace, *(array[..., has_variance] for array in eigenpairs)
    )


def identity_error(rows: DataFrame, whitened: Column) -> float:
    """Return the maximum absolute entry of covariance minus identity, or 0 without any vectors."""
    with closing(Covariance(rows, whitened)) as covariance:
        identity = np.eye(len(covariance.sums))
        return float(np.abs(covariance.times(identity) - identity).max(initial=0))


class Covariance:
    """A matrix-free covariance operator over the valid vectors of the most common dimension.

    Vectors are cached as dense blocks, which Spark recomputes from the input after executor loss.
    They are centred before multiplication, so a large common offset causes no loss of precision.
    """

    def __init__(self, rows: DataFrame, vector: Column):
        vectors = rows.select(vector.cast("array<double>").alias("x")).filter(
            _is_valid_vector(col("x"))
        )
        dim_counts = vectors.groupBy(size("x").alias("size")).count()
        dim, self.n = dim_counts.orderBy(desc("count"), desc("size")).first() or (0, 0)
        n_bytes = 8 * dim * self.n
        cores = get_core_count(rows.sparkSession)
        self._size = dim
        self._n_tasks = max(
            math.ceil(n_bytes / TASK_BYTES), min(n_bytes // BLOCK_BYTES + 1, cores)
        )

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows_per_block = math.ceil(BLOCK_BYTES / (8 * dim))
                for start in range(0, batch.num_rows, rows_per_block):
                    yield pack_numbers(
                        batch["x"][start : start + rows_per_block].flatten().to_numpy()
                    )

        blocks = vectors.filter(size("x") == dim).mapInArrow(
            pack_blocks, "numbers binary"
        )
        self._blocks = blocks.coalesce(self._n_tasks).persist()
        self.sums = self._total(lambda x: x.sum(axis=0), dim)
        self.mean = self.sums / max(self.n, 1)

    def trace(self) -> float:
        """Compute the total variance in one pass."""
        mean = self.mean
        return self._total(lambda x: np.square(x - mean).sum(), 1).item() / max(
            self.n, 1
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the covariance matrix by ``matrix`` in one pass."""
        mean = self.mean

        def multiply_block(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ matrix)

        return self._total(multiply_block, matrix.size).reshape(matrix.shape) / max(
            self.n, 1
        )

    def close(self) -> None:
        """Unpersist the cached blocks."""
        self._blocks.unpersist()

    def _total(
        self, term: Callable[[np.ndarray], np.ndarray], output_size: int
    ) -> np.ndarray:
        """Sum ``term`` over all blocks in an order that is deterministic across retries."""
        dim, zeros = self._size, np.zeros(output_size)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                x.reshape(-1, dim) for batch in batches for x in unpack_numbers(batch)
            )
            yield pack_numbers(sum((term(x).ravel() for x in blocks), zeros))

        def merge_partials(partials: pa.Table) -> pa.Table:
            total = sum(unpack_numbers(partials.sort_by("sender")), zeros)
            group_id = partials["sender"][0].as_py() // MAX_SUMMANDS
            return pa.table(pack_numbers(total)).append_column(
                "sender", [np.int32([group_id])]
            )

        partials = self._blocks.mapInArrow(sum_partition, "numbers binary")
        partials, n_partials = (
            partials.withColumn("sender", spark_partition_id()),
            self._n_tasks,
        )
        while n_partials > MAX_SUMMANDS:
            groups = partials.groupBy(floor(col("sender") / MAX_SUMMANDS))
            partials = groups.applyInArrow(merge_partials, "numbers binary, sender int")
            n_partials = math.ceil(n_partials / MAX_SUMMANDS)
        return sum(unpack_numbers(partials.toArrow().sort_by("sender")), zeros)


def _is_valid_vector(vector: Column) -> Column:
    entries = vector.cast("array<double>")
    is_finite = (array_min(entries) > -math.inf) & (array_max(entries) < math.inf)
    return coalesce(is_finite & forall(entries, isnotnull), lit(False))
