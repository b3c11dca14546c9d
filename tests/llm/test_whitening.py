from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from filmkin.llm import queries, spectrum
from filmkin.llm.spectrum import characteristic_polynomial, leading_eigenpairs
from filmkin.llm.whitening import deduplicate_vectors, fit_whitening
from tests.llm.corpus import table


def create_vectors_df(spark, values):
    return table(
        spark, enumerate(values), {"vec_id": pa.int64(), "vector": pa.list_(pa.int64())}
    )


def polynomial_from_traces(matrix) -> list[int]:
    """Compute the characteristic polynomial with the Faddeev-LeVerrier recurrence."""
    coefficients, power = [1], 0 * matrix
    for n in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * np.eye(len(matrix), dtype=object))
        coefficients.append(-power.trace() // n)
    return coefficients


@pytest.mark.parametrize("zeros", [0, 0.8, 1])
def test_characteristic_polynomial_is_exact(spark, zeros):
    rng = np.random.default_rng(1)
    matrix = (
        rng.integers(-(2**62), 2**62, (9, 9)) * (rng.random((9, 9)) >= zeros)
    ).astype(object)
    assert characteristic_polynomial(spark, matrix**3) == polynomial_from_traces(
        matrix**3
    )


def test_characteristic_polynomial_is_exact_for_large_matrix_with_repeated_roots(spark):
    rng = np.random.default_rng(3)
    roots = rng.integers(0, 2**40, 50).repeat(3).astype(object)
    normal = rng.integers(1, 99, len(roots)).astype(object)
    householder = (normal @ normal) * np.eye(len(roots), dtype=object) - 2 * np.outer(
        normal, normal
    )
    expected = np.ones(1, object)
    for root in roots * (normal @ normal) ** 2:
        expected = np.append(expected, 0) - root * np.append(0, expected)
    assert (
        characteristic_polynomial(spark, (householder * roots) @ householder)
        == expected.tolist()
    )


def test_eigenvalues_equal_in_double_precision_get_distinct_eigenvectors(spark):
    diagonal = 10**25
    matrix = np.array([[diagonal, 1, 0], [1, diagonal, 0], [0, 0, 3]], object)
    eigenvalues, eigenvectors = leading_eigenpairs(spark, matrix, 3)
    assert eigenvalues.tolist() == [1e25, 1e25, 3]
    expected = np.array([[1, 1, 0], [1, -1, 0], [0, 0, 2**0.5]]) / 2**0.5
    assert np.abs(eigenvectors - expected).max() < 1e-15


@pytest.mark.parametrize("digits", [1, 5, 8, 10, 13, 17, 30])
def test_eigenvectors_keep_double_precision_for_any_eigengap(digits):
    diagonal = 10**digits
    matrix = np.array([[diagonal, 1], [1, diagonal]], object)
    for root_index, sign in enumerate((1, -1)):
        root, _ = spectrum._isolate_root(
            [1, -2 * diagonal, diagonal**2 - 1], root_index
        )
        (eigenvector,) = spectrum._null_space(matrix, root, 1)
        assert np.abs(eigenvector - np.array([1, sign]) / 2**0.5).max() < 1e-15


def test_large_matrix_with_distinct_roots_skips_high_precision_factorization(
    monkeypatch,
):
    monkeypatch.delattr(spectrum, "_factorize")
    normal = np.random.default_rng(4).integers(1, 9, 300)
    householder = (normal @ normal) * np.eye(300, dtype=int) - 2 * np.outer(
        normal, normal
    )
    matrix = ((householder * np.arange(1001, 1301)) @ householder).astype(object)
    (eigenvector,) = spectrum._null_space(
        matrix, Fraction(1300 * int(normal @ normal) ** 2), 1
    )
    assert np.abs(eigenvector - householder[-1] / (normal @ normal)).max() < 1e-15


def test_equal_variance_components_are_orthogonal_and_zero_variance_ones_are_dropped(
    spark,
):
    corners_df = create_vectors_df(
        spark, [[a, b, 2 * c, 7, d] for a, b, c, d in np.ndindex(2, 2, 2, 2)]
    )
    for num_components, variances in ((3, [1, 0.25, 0.25]), (9, [1, 0.25, 0.25, 0.25])):
        model = fit_whitening(corners_df, num_components)
        assert model.variances.tolist() == variances
        assert model.identity_error(corners_df) < 1e-14


def test_vectors_far_from_the_origin_lose_no_precision(spark):
    base_vectors = np.random.default_rng(2).integers(-9, 9, (40, 3))
    results = []
    for offset in (0, 2**28, -(2**62)):
        df = create_vectors_df(spark, (base_vectors + offset).tolist())
        results.append(df.select(fit_whitening(df, 3).transform()).collect())
    assert results[0] == results[1] == results[2]


def test_whitening_handles_null_empty_and_ragged_vectors(spark):
    df = create_vectors_df(
        spark, [None, [1, None], [], [4], [4], [0, 2**40], [4, 2**40]]
    )
    model = fit_whitening(deduplicate_vectors(df), 4)
    assert (model.count, model.variances.tolist()) == (4, [2**78, 4])
    actual = [
        row[0] and tuple(row[0]) for row in df.select(model.transform()).collect()
    ]
    corners = [[-1, -1], [-1, 1], [-1, 1], [1, -1], [1, 1]]
    assert actual == [
        None,
        None,
        *((pytest.approx(corner), None) for corner in corners),
    ]
    assert fit_whitening(df, 1).count == 5
    with pytest.raises(ValueError, match="more than 1"):
        fit_whitening(df, 1, max_width=1)


@pytest.mark.parametrize("values", [[], [None, [np.nan, 1.0]], [[0.5, 1.0]] * 2])
def test_embeddings_without_variance_return_no_rows(spark, tmp_path, values):
    columns = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    table(spark, enumerate(values), columns).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert queries.whiten_embeddings(spark, str(tmp_path)).collect() == []


def test_whiten_embeddings_matches_numpy_eigendecomposition(spark, tables, tmp_path):
    embeddings = pq.read_table(f"{tables}/embeddings.parquet")["embedding"].to_pylist()
    valid = embeddings + embeddings[:1] * 200
    columns = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    df = table(spark, enumerate([*valid, None, [np.inf] * 64, [None] * 64]), columns)
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = (
        queries.whiten_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toArrow()
    )

    points = np.floor(256 * np.array(valid)).astype(int)
    distinct = np.unique(points, axis=0)
    eigvals, eigvecs = np.linalg.eigh(np.cov(distinct.T, bias=True))
    leading = [-1, -2, -3, -4]
    expected = (
        (points - distinct.mean(axis=0))
        @ eigvecs[:, leading]
        / np.sqrt(eigvals[leading])
    )
    result = {
        name: actual[name].to_numpy().reshape(-1, 4) for name in actual.column_names
    }
    assert (result["vec_id"].T == range(len(valid))).all() and (
        result["n"] == len(distinct)
    ).all()
    assert (result["component"] == [1, 2, 3, 4]).all()
    signs = np.sign(result["whitened"][0] * expected[0])
    assert np.abs(result["whitened"] - signs * expected).max() < 1e-10
    assert np.abs(result["explained"] - eigvals[leading] / eigvals.sum()).max() < 1e-14
    assert (
        result["deviation"].T
        == ((len(distinct) * points - distinct.sum(0)) ** 2).sum(1)
    ).all()
    assert (
        len(np.unique(result["identity_error"])) == 1
        and result["identity_error"][0, 0] < 1e-12
    )
