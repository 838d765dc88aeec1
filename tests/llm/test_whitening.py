"""Tests for the Jacobi-Davidson eigensolver and whitening against dense linear algebra."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfprice.llm.eigen import jacobi_davidson, minres
from shelfprice.llm.queries import whitened_embeddings
from shelfprice.llm.whitening import exact_deviation, fit_whitening, clean_vectors

SPECTRA = {
    "falling": 1 / np.arange(1, 401),
    "clustered": 1 + np.linspace(0, 0.05, 300),
    "repeated": np.repeat([9.0, 5, 2, 1], [3, 20, 40, 100]),
    "low rank": np.append([4.0, 2, 1], np.zeros(97)),
    "steep": 10.0 ** -np.arange(0, 32, 0.5),
    "zero": np.zeros(30),
    "small": np.array([3.0, 1]),
}


def make_symmetric_matrix(spectrum: np.ndarray) -> np.ndarray:
    rotation = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(spectrum),) * 2)
    ).Q
    return rotation * spectrum @ rotation.T


def test_minres_solves_indefinite_system_for_each_column():
    matrix = make_symmetric_matrix(np.linspace(-3, 4, 12))
    rhs = np.eye(12, 3) * [1, 0, 5]
    solution = minres(matrix.__matmul__, rhs, steps=30, reduction=1e-12)
    assert solution == pytest.approx(np.linalg.solve(matrix, rhs))


@pytest.mark.parametrize("name", SPECTRA)
def test_largest_eigenpairs_converge_to_double_precision(name):
    spectrum = np.sort(SPECTRA[name])[::-1]
    matrix = make_symmetric_matrix(SPECTRA[name])
    eigenvalues, eigenvectors = jacobi_davidson(matrix.__matmul__, len(matrix), 16)
    assert eigenvalues == pytest.approx(spectrum[:16], rel=0, abs=1e-13)
    assert (
        np.abs(matrix @ eigenvectors - eigenvalues * eigenvectors).max()
        <= 3e-14 * spectrum[0]
    )
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-13
    )


def write_embeddings(folder, rows: list[tuple]) -> str:
    columns = {"vec_id": pa.array([vec_id for vec_id, _ in rows], pa.int64())}
    columns["embedding"] = pa.array(
        [vector for _, vector in rows], pa.list_(pa.float32())
    )
    conflicting_columns = dict.fromkeys(
        ["vector", "n", "pos", "deviation"], columns["vec_id"]
    )
    pq.write_table(
        pa.table(columns | conflicting_columns), folder / "embeddings.parquet"
    )
    return str(folder)


def test_whitening_matches_dense_solution_and_drops_invalid_rows(spark, tmp_path):
    vectors = np.random.default_rng(2).normal(size=(150, 40)).astype(np.float32)
    valid_rows = [
        *enumerate(vectors.tolist()),
        *[(0, vectors[0].tolist())] * 70,
        (None, [0.5] * 40),
    ]
    invalid_vectors = [
        None,
        *([value] + [0.0] * 39 for value in (None, np.nan, np.inf, -np.inf)),
    ]
    folder = write_embeddings(
        tmp_path, [*valid_rows, *enumerate(invalid_vectors, start=900)]
    )
    rows = whitened_embeddings(spark, folder).collect()

    quantized = {
        vec_id: np.floor(64 * np.array(vector)).astype(int) + 10**6
        for vec_id, vector in valid_rows
    }
    samples = np.array(list(quantized.values()))
    scaled_residuals = {
        vec_id: len(samples) * x - samples.sum(axis=0)
        for vec_id, x in quantized.items()
    }
    covariance = np.cov(samples.T - 10**6, bias=True)
    eigenvalues, components = np.linalg.eigh(-covariance)
    components *= np.sign(components[np.abs(components).argmax(axis=0), np.arange(40)])
    assert len(rows) == 16 * len(valid_rows) and {row.component for row in rows} == set(
        range(1, 17)
    )
    for row in rows:
        scaled_residual = scaled_residuals[row.vec_id]
        variance = -eigenvalues[row.component - 1]
        whitened = (
            scaled_residual / 151 @ components[:, row.component - 1] / variance**0.5
        )
        assert (row.n, row.deviation) == (151, (scaled_residual**2).sum())
        assert row.whitened == pytest.approx(whitened, abs=1e-10)
        assert row.explained == pytest.approx(variance / covariance.trace(), rel=1e-12)
        assert row.identity_error < 1e-12


def test_pads_short_vectors_and_drops_zero_variance_components(spark):
    data = [([1e9 + n, 1e9 - n, 0.0],) for n in (-1, 0)] + [([1e9 + 1, 1e9 - 1],)]
    data = clean_vectors(
        spark.createDataFrame(data, "v array<double>").coalesce(1), "v"
    )
    model = fit_whitening(data, "v")
    assert model.variances == pytest.approx([4 / 3])
    actual = sorted(
        value for ((value,),) in data.select(model.whitened(data, "v")).collect()
    )
    assert actual == pytest.approx([-(1.5**0.5), 0, 1.5**0.5])


def test_deviation_is_exact_within_int64_and_null_on_overflow(spark):
    def create_vectors_df(*values: int):
        return spark.createDataFrame(pa.table({"v": [[value] for value in values]}))

    deviation = exact_deviation(create_vectors_df(2**62, 2**62, 2**62 + 1), "v")
    actual = create_vectors_df(2**62 + 10**9, 0).select(deviation).collect()
    assert actual == [((3 * 10**9 - 1) ** 2,), (None,)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [])], [(1, [1.0, 2.0])] * 2])
def test_returns_no_rows_with_fewer_than_two_distinct_vectors(spark, tmp_path, rows):
    assert whitened_embeddings(spark, write_embeddings(tmp_path, rows)).collect() == []
