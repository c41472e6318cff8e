import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, size

from casemill.llm import jobs, whitening
from casemill.llm.subspace import compute_top_eigenpairs
from tests.support import write_input_tables, collect_sorted_tuples

RNG = np.random.default_rng(5)
SPECTRA = {
    "a power law": 1 / np.arange(1.0, 300),
    "nearly flat": 1 + RNG.random(120) / 5,
    "two outliers above a narrow bulk": [900, 80, *(1 + RNG.random(62) / 9)],
    "one outlier below the bulk": [*(1 + RNG.random(99) / 100), 0],
    "steep": 0.1 ** np.arange(100.0),
    "a tie wider than the block": [1] * 50 + [*RNG.random(100) * 0.9],
    "a cluster wider than the block": [
        *(1 + 1e-9 * RNG.random(50)),
        *RNG.random(100) * 0.9,
    ],
    "fewer directions than wanted": [3, 2, 1] + [0] * 97,
    "fewer dimensions than wanted": [2, 1],
}


def brute_force_whitening(rows, n_components=8):
    """Compute expected output for valid ``(vec_id, embedding)`` rows by full eigendecomposition."""
    x = np.int64(np.floor(1024 * np.float32([row[1] for row in rows]))) + 100_000
    scaled_deviations = len(x) * x - x.sum(axis=0)
    centred = np.float64(scaled_deviations) / len(x)
    eigvals, eigvecs = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / len(x))
    )
    eigvecs = eigvecs * np.sign(
        eigvecs[np.abs(eigvecs).argmax(axis=0), range(len(eigvals))]
    )
    return sorted(
        (
            row[0],
            k + 1,
            len(x),
            deviation @ deviation,
            centred_row @ eigvecs[:, k] / eigval**0.5,
            eigval / eigvals.sum(),
        )
        for row, deviation, centred_row in zip(rows, scaled_deviations, centred)
        for k, eigval in enumerate(eigvals[:n_components])
        if eigval > 1e-6
    )


def assert_whitened(result, expected):
    actual = collect_sorted_tuples(result)
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    np.testing.assert_allclose(
        [r[4:6] for r in actual], [r[4:] for r in expected], atol=1e-8
    )
    assert all(row[6] < 1e-10 for row in actual)


def run_job(spark, data_dir, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    conflicting_columns = dict.fromkeys(
        ["x", "n", "white", "size", "numbers"], columns["vec_id"]
    )
    return jobs.whitened_embeddings(
        spark,
        write_input_tables(
            data_dir, embeddings=pa.table(columns | conflicting_columns)
        ),
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_solver_finds_top_eigenpairs_within_tolerance(name):
    spectrum = np.sort(np.float64(SPECTRA[name]))[::-1]
    basis = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(spectrum),) * 2)
    ).Q
    matrix = basis * spectrum @ basis.T
    eigvals, eigvecs, residuals = compute_top_eigenpairs(
        matrix.__matmul__, len(matrix), 8, 1e-13
    )
    tolerance = 2e-13 * spectrum[0]
    np.testing.assert_allclose(eigvals, spectrum[:8], rtol=0, atol=tolerance)
    np.testing.assert_allclose(
        matrix @ eigvecs, eigvecs * eigvals, rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(eigvecs.T @ eigvecs, np.eye(len(eigvals)), atol=1e-13)
    assert residuals.max() <= tolerance


def test_filtered_iteration_needs_fewer_passes_than_plain_subspace_iteration():
    spectrum = np.linspace(1.2, 1, 64)
    block_widths = []
    compute_top_eigenpairs(
        lambda q: block_widths.append(q.shape[1]) or spectrum[:, None] * q, 64, 8, 1e-13
    )
    assert len(block_widths) < math.log(1e-13, spectrum[32] / spectrum[7]) / 10
    assert max(block_widths) == 33


def test_tolerance_below_machine_precision_raises():
    matrix = np.cov(RNG.standard_normal((10, 50)))
    with pytest.raises(ArithmeticError, match="Rounding"):
        compute_top_eigenpairs(matrix.__matmul__, 10, 2, 1e-30)


def test_edge_case_embeddings_match_brute_force(spark, tmp_path):
    valid_rows = list(
        enumerate((RNG.standard_normal((150, 40)) / np.arange(1, 41)).tolist())
    )
    valid_rows += [valid_rows[3]] * 60
    invalid_embeddings = [
        None,
        [],
        [0.5] * 39,
        *([0.5] * 39 + [x] for x in (None, math.nan, -math.inf, 1e30)),
    ]
    result = run_job(
        spark, tmp_path, valid_rows + list(enumerate(invalid_embeddings, 200))
    )
    assert_whitened(result, brute_force_whitening(valid_rows))


@pytest.mark.parametrize("n_distinct", [0, 1, 3])
def test_drops_zero_variance_components(spark, tmp_path, n_distinct):
    rows = list(enumerate(RNG.standard_normal((n_distinct, 12)).tolist() * 2))
    result = run_job(spark, tmp_path, rows).toArrow()
    assert result.num_rows == len(rows) * max(n_distinct - 1, 0)
    assert_whitened(result, brute_force_whitening(rows) if rows else [])


def test_tied_variances_and_null_ids(spark, tmp_path):
    unit_vectors = [*np.eye(3).tolist(), *(-np.eye(3)).tolist()]
    result = run_job(
        spark, tmp_path, [(None, vector) for vector in unit_vectors]
    ).toPandas()
    assert len(result) == 18 and result.vec_id.isna().all()
    assert np.allclose(
        result[["explained", "identity_error"]], [1 / 3, 0], rtol=0, atol=1e-12
    )


def test_tree_aggregation_preserves_precision_with_large_offset(spark, monkeypatch):
    for name, limit in {
        "BLOCK_BYTES": 200,
        "TASK_BYTES": 400,
        "MAX_SUMMANDS": 2,
    }.items():
        monkeypatch.setattr(whitening, name, limit)
    x = RNG.integers(0, 99, (90, 5)) * np.arange(1.0, 6)
    train_df = spark.createDataFrame(pa.table({"v": (x + 1e9).tolist()})).repartition(7)
    model = whitening.fit_whitening(train_df, col("v"), 3)
    expected = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    np.testing.assert_allclose(
        model.explained, expected[:3] / expected.sum(), rtol=1e-12
    )

    test_df = spark.createDataFrame(
        [([1e9] * 5,), ([1.0],), (None,)], "v array<double>"
    )
    assert collect_sorted_tuples(test_df.select(size(model.whiten(col("v"))))) == [
        (None,),
        (None,),
        (3,),
    ]
