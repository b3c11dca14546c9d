"""Eigendecomposition of an integer scatter matrix using its exact characteristic polynomial.

1. Each task reduces the matrix to Hessenberg form modulo a prime and computes its characteristic
   polynomial. The Chinese remainder theorem recovers the integer coefficients (Cohen, 1993, 2.2.4).
2. Each requested root is isolated by bisection in one task. All roots of a symmetric matrix are
   real, so Descartes' rule of signs counts them exactly, including multiplicities.
3. The same task computes the null space of ``matrix - root * I`` by inverse iteration.

Roots and vectors are only rounded to doubles at the end, so the result does not depend on the
order of the data or on the gap between eigenvalues.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from filmkin.llm.tasks import Batches, map_batches
from filmkin.workspace import task_count

_ROOT_BITS = 128
_ITERATIONS = 12

# Offset from the root, as a fraction of the trace, used when inverting in double precision.
_OFFSET = 2**-33.5

IterationStep = Callable[[np.ndarray], np.ndarray]


def leading_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``count`` eigenvalues in descending order, and unit eigenvectors as rows.

    ``matrix`` must be a symmetric positive semidefinite matrix of Python integers. Eigenvalues of
    exactly zero are omitted, and repeated eigenvalues get orthogonal eigenvectors. Each vector's
    largest-magnitude entry is positive.
    """
    coefficients = characteristic_polynomial(spark, matrix)
    rank = max(index for index, coefficient in enumerate(coefficients) if coefficient)
    kernel = partial(_compute_eigenpairs, matrix, coefficients[: rank + 1], count)
    schema = "place bigint, value double, vector array<double>"
    eigenpairs = sorted(
        map_batches(
            _distributed_range(spark, min(count, rank)), kernel, schema
        ).collect()
    )
    vectors = np.reshape(
        [row.vector for row in eigenpairs], (len(eigenpairs), len(matrix))
    )
    return np.array([row.value for row in eigenpairs]), vectors


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Return the exact coefficients of ``det(tI - matrix)``, highest degree first."""
    # Upper bound on the coefficients, from Hadamard's bound on each principal minor.
    bound = math.prod(2 + math.isqrt(row @ row) for row in matrix)
    primes = list(_primes_with_product_above(2 * bound, len(matrix)))
    kernel = partial(_compute_polynomial_residues, matrix, primes)
    residues_df = map_batches(
        _distributed_range(spark, len(primes)),
        kernel,
        "prime bigint, rests array<bigint>",
    )

    coefficients, modulus = np.zeros(len(matrix) + 1, object), 1
    for prime, residues in residues_df.collect():
        deltas = np.array(residues, object) - coefficients % prime
        coefficients += deltas * pow(modulus, -1, prime) % prime * modulus
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in coefficients]


def _distributed_range(spark: SparkSession, count: int) -> DataFrame:
    return spark.range(count, numPartitions=min(count, task_count(spark)) or 1)


def _primes_with_product_above(bound: int, size: int) -> Iterator[int]:
    """Yield primes small enough that any dot product of ``size`` residues is exact as a double."""
    candidate = (math.isqrt(2**53 // (size + 1)) - 1) | 1
    product = 1
    divisors = np.arange(3, math.isqrt(candidate) + 1, 2)
    while product <= bound:
        if (candidate % divisors).all():
            yield candidate
            product *= candidate
        candidate -= 2


def _compute_polynomial_residues(
    matrix: np.ndarray, primes: Sequence[int], batches: Batches
) -> Batches:
    for batch in batches:
        batch_primes = [primes[index] for index in batch["id"].to_pylist()]
        residues = [
            _hessenberg_polynomial(_reduce_to_hessenberg(matrix, prime), prime)
            for prime in batch_primes
        ]
        yield pa.record_batch({"prime": batch_primes, "rests": residues})


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Return an upper Hessenberg matrix similar to ``matrix`` modulo ``prime``.

    Solves ``matrix @ basis = basis @ hessenberg`` column by column for a unit lower triangular
    basis (Wilkinson, 1965, chapter 6). This needs only matrix-vector products, which avoids
    reducing a full matrix modulo the prime at each step.
    """
    residues = (matrix % prime).astype(float)
    size = len(matrix)
    basis = np.eye(size)
    inverse = np.eye(size)
    hessenberg = np.zeros((size, size), np.int64)
    for row in range(1, size + 1):
        column, leading = row - 1, slice(row)
        product = _integer_matvec(residues[:, column:], basis[column:, column]) % prime
        hessenberg[leading, column] = (
            _integer_matvec(inverse[leading, leading], product[leading]) % prime
        )
        if row == size:
            break
        residual = (
            product[row:]
            - _integer_matvec(basis[row:, leading], hessenberg[leading, column])
        ) % prime
        if residual.any():
            pivot = row + residual.argmax()
            hessenberg[row, column] = residual.max()
            basis[row:, row] = residual * pow(int(residual.max()), -1, prime) % prime
            for view in (residues, residues.T, basis[:, : row + 1]):
                view[[row, pivot]] = view[[pivot, row]]
        inverse[row, leading] = (
            -_integer_matvec(inverse[leading, leading].T, basis[row, leading]) % prime
        )
    return hessenberg


def _integer_matvec(float_matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute a matrix-vector product in float64 for speed, and return int64 for fast modulo."""
    return (float_matrix @ vector.astype(float)).astype(np.int64)


def _hessenberg_polynomial(hessenberg: np.ndarray, prime: int) -> np.ndarray:
    """Return the characteristic polynomial of a Hessenberg matrix modulo ``prime``.

    Expands each leading principal minor along its last column; ``minors[n]`` is that of size ``n``.
    """
    minors = np.eye(len(hessenberg) + 1)
    subdiagonal = np.zeros(0, np.int64)
    for n in range(len(hessenberg)):
        subdiagonal = np.append(subdiagonal * hessenberg[n, n - 1] % prime, 1)
        weights = subdiagonal * hessenberg[: n + 1, n] % prime
        previous_minors = minors[: n + 1, : n + 2]
        shifted = np.roll(previous_minors[n], 1).astype(np.int64)
        minors[n + 1, : n + 2] = (
            shifted - _integer_matvec(previous_minors.T, weights)
        ) % prime
    return minors[-1, ::-1].astype(np.int64)


def _compute_eigenpairs(
    matrix: np.ndarray, coefficients: Sequence[int], count: int, batches: Batches
) -> Batches:
    for index in (index for batch in batches for index in batch["id"].to_pylist()):
        root, root_indices = _isolate_root(coefficients, index)
        # Compute all eigenvectors of a repeated root at its first index so they are orthogonal.
        if index == root_indices.start:
            requested_indices = list(root_indices[: count - index])
            vectors = list(_null_space(matrix, root, len(requested_indices)))
            values = [float(root)] * len(requested_indices)
            yield pa.record_batch(
                {"place": requested_indices, "value": values, "vector": vectors}
            )


def _isolate_root(coefficients: Sequence[int], place: int) -> tuple[Fraction, range]:
    """Return the root at index ``place`` and the range of indices that share it.

    Positive roots are indexed from 0 in descending order, counting multiplicities.
    """
    low = Fraction(0)
    high = Fraction(-coefficients[1])
    n_above_low = len(coefficients) - 1
    n_above_high = 0
    while (high - low) * 2**_ROOT_BITS > low:
        mid = (low + high) / 2
        if n_above_low - n_above_high > 1:
            n_above_mid = _count_roots_above(coefficients, mid)
        else:
            n_above_mid = n_above_high + (
                _evaluate_scaled_polynomial(coefficients, mid) * (-1) ** n_above_high
                < 0
            )
        if n_above_mid > place:
            low, n_above_low = mid, n_above_mid
        else:
            high, n_above_high = mid, n_above_mid
    return low, range(n_above_high, n_above_low)


def _clear_denominators(coefficients: Sequence[int], point: Fraction) -> list[int]:
    """Scale the polynomial's roots by the denominator of ``point``, which must be a power of 2."""
    bits = point.denominator.bit_length() - 1
    return [
        coefficient << bits * index for index, coefficient in enumerate(coefficients)
    ]


def _evaluate_scaled_polynomial(coefficients: Sequence[int], point: Fraction) -> int:
    return reduce(
        lambda acc, term: acc * point.numerator + term,
        _clear_denominators(coefficients, point),
    )


def _count_roots_above(coefficients: Sequence[int], point: Fraction) -> int:
    """Count the roots above ``point`` from the sign changes in the Taylor coefficients there."""
    quotient = _clear_denominators(coefficients, point)
    signs = []
    while quotient:
        *quotient, remainder = accumulate(
            quotient, lambda acc, term: acc * point.numerator + term
        )
        if remainder:
            signs.append(remainder > 0)
    return sum(a != b for a, b in pairwise(signs))


def _null_space(matrix: np.ndarray, root: Fraction, count: int) -> np.ndarray:
    """Return ``count`` orthonormal row vectors in the null space of ``matrix - root * I``."""
    guard_bits = math.ceil(matrix.trace() / root).bit_length()
    with decimal.localcontext(prec=(2 * _ROOT_BITS + guard_bits) // 3):
        shifted = matrix * decimal.Decimal(1)
        shifted[np.diag_indices(len(matrix))] -= (
            decimal.Decimal(root.numerator) / root.denominator
        )
        basis = _run_inverse_iteration(
            _make_mixed_precision_step(shifted, matrix.trace()), count, len(matrix)
        )
        # The residual of a true null vector is bounded by the error in the root.
        if Fraction(np.abs(basis @ shifted).max()) > 2 * root / 2**_ROOT_BITS:
            basis = _run_inverse_iteration(
                _make_full_precision_step(shifted), count, len(matrix)
            )
    vectors = basis.astype(float)
    return (
        vectors
        * np.sign(vectors[np.arange(count), np.abs(vectors).argmax(axis=1)])[:, None]
    )


def _run_inverse_iteration(step: IterationStep, count: int, size: int) -> np.ndarray:
    """Return ``count`` orthonormal rows by iterating ``step`` from random initial vectors."""
    basis = []
    for initial_vector in np.random.default_rng(0).standard_normal((count, size)):
        vector = _as_decimals(initial_vector)
        for _ in range(_ITERATIONS):
            vector = step(vector)
            for basis_vector in basis:
                vector -= basis_vector * (basis_vector @ vector)
            vector /= (vector @ vector).sqrt()
        basis.append(vector)
    return np.array(basis)


def _make_mixed_precision_step(shifted: np.ndarray, trace: int) -> IterationStep:
    """Build an inverse iteration step using high precision only for the residual (Neumaier, 1985).

    Converges unless another root is too close for a double-precision inverse to separate them.
    """
    inverse = np.linalg.inv(
        shifted.astype(float) - _OFFSET * trace * np.eye(len(shifted))
    )
    return lambda vector: vector - _as_decimals(
        inverse @ (shifted @ vector).astype(float)
    )


def _make_full_precision_step(shifted: np.ndarray) -> IterationStep:
    """Build a full-precision inverse iteration step, which separates any roots but is O(n^3)."""
    factors, permutation = _factorize(shifted.copy())
    return lambda vector: _solve(factors, vector[permutation])


def _as_decimals(vector: np.ndarray) -> np.ndarray:
    return np.array([decimal.Decimal(entry) for entry in vector.tolist()])


def _factorize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """LU-factorize in place with pivoting; return the packed factors and the row permutation."""
    permutation = np.arange(len(matrix))
    for n in range(len(matrix)):
        pivot = n + np.abs(matrix[n:, n]).argmax()
        trailing = slice(n + 1, None)
        matrix[[n, pivot]], permutation[[n, pivot]] = (
            matrix[[pivot, n]],
            permutation[[pivot, n]],
        )
        matrix[trailing, n] /= matrix[n, n]
        matrix[trailing, trailing] -= np.outer(matrix[trailing, n], matrix[n, trailing])
    return matrix, permutation


def _solve(factors: np.ndarray, vector: np.ndarray) -> np.ndarray:
    for n in range(len(vector)):
        vector[n + 1 :] -= factors[n + 1 :, n] * vector[n]
    for n in reversed(range(len(vector))):
        vector[n] /= factors[n, n]
        vector[:n] -= factors[:n, n] * vector[n]
    return vector
