"""PCA whitening of integer embeddings: decorrelate them and scale them to unit variance.

Tasks accumulate the Gram matrix in arbitrary-precision integers, so the scatter matrix is exact
at any scale. :mod:`filmkin.llm.spectrum` computes its principal components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmkin.llm.spectrum import leading_eigenpairs
from filmkin.llm.tasks import Batches, as_matrix, map_batches, map_values
from filmkin.workspace import spill

_MAX_CELLS_PER_CHUNK = 1 << 20

# Partial sums are split into digits of this many bits so Spark can sum them without overflow.
_DIGIT_BITS = 32


@dataclass(frozen=True)
class WhiteningModel:
    """The principal components of ``count`` vectors with per-dimension totals ``sums``.

    ``components`` has one unit-length row per entry of ``variances``, in descending order.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, vector: Column | str = "vector") -> Column:
        """Return a struct of the ``whitened`` vector and its ``deviation``.

        ``whitened`` is the centered vector's projection onto each component, in standard
        deviations. ``deviation`` is the exact sum of ``(count * x - sums) ** 2``, or null if that
        overflows a bigint. A vector that is null or contains a null returns null. Short vectors are
        zero-padded, and long ones are truncated to the fitted width.
        """
        is_complete = _is_complete(vector)
        truncated = F.when(is_complete, F.slice(vector, 1, len(self.sums))).otherwise(
            F.array()
        )
        result_type = "struct<whitened: array<double>, deviation: bigint>"
        transformed = map_values(
            self._transform, result_type, truncated.cast("array<bigint>")
        )
        return F.when(is_complete, transformed)

    def identity_error(self, vectors: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        Uses every ``vector`` without nulls, including duplicates. Returns 0 if there are no rows
        or no components.
        """
        size = len(self.variances) + 1
        moments = np.zeros(size * size)
        partial_sums = map_batches(
            _filter_complete_vectors(vectors),
            self._moments,
            "cell bigint, value double",
        )
        for cell, value in partial_sums.groupBy("cell").sum("value").collect():
            moments[cell] = value
        if not moments[0]:
            return 0.0
        means = moments.reshape(size, size) / moments[0]
        covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
        return float(np.abs(covariance - np.eye(size - 1)).max(initial=0))

    def _centered(self, rows: np.ndarray) -> np.ndarray:
        """Return ``count * x - sums`` in a dtype wide enough for each row's sum of squares."""
        upper_bound = self.count * _max_abs(rows) + _max_abs(self.sums)
        int_dtype = np.int64 if upper_bound**2 * len(self.sums) < 2**63 else object
        return rows.astype(int_dtype) * self.count - self.sums.astype(int_dtype)

    def _project(self, centered: np.ndarray) -> np.ndarray:
        return (
            centered.astype(float)
            @ self.components.T
            / (self.count * np.sqrt(self.variances))
        )

    def _transform(self, vectors: pa.Array) -> pa.Array:
        whitened, deviations = [], []
        for centered in map(
            self._centered, _iter_matrix_chunks(vectors, len(self.sums))
        ):
            whitened.extend(self._project(centered))
            deviations += (centered * centered).sum(axis=1).tolist()
        columns = [
            pa.array(whitened, pa.list_(pa.float64())),
            pa.array(
                [value if value < 2**63 else None for value in deviations], pa.int64()
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["whitened", "deviation"])

    def _moments(self, batches: Batches) -> Batches:
        gram = np.zeros((len(self.variances) + 1,) * 2)
        for batch in batches:
            for rows in _iter_matrix_chunks(batch["vector"], len(self.sums)):
                whitened = np.insert(self._project(self._centered(rows)), 0, 1, axis=1)
                gram += whitened.T @ whitened
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Materialize each distinct ``vector`` without nulls, so duplicates do not bias the fit."""
    return spill(_filter_complete_vectors(vectors).distinct())


def fit_whitening(
    vectors: DataFrame, components: int, max_width: int = 2048
) -> WhiteningModel:
    """Fit the leading principal ``components`` of the integer ``vector`` column.

    Vectors that are null or contain a null are skipped, duplicates count each time, and short
    vectors are zero-padded. Zero-variance directions cannot be whitened, so the model may have
    fewer components than requested, and has none for empty or constant input. Components of equal
    variance are orthogonal and deterministic. Other columns are ignored. The scatter matrix is
    held in memory, so vectors longer than ``max_width`` raise ``ValueError``.
    """
    if components < 1:
        raise ValueError("at least one component must be asked for")
    vectors = _filter_complete_vectors(vectors)
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    if width > max_width:
        raise ValueError(f"a vector has {width} entries, more than {max_width}")

    schema = "cell bigint, shift bigint, digit bigint"
    partial_sums = map_batches(vectors, partial(_compute_gram_matrix, width), schema)
    totals = partial_sums.groupBy("cell", "shift").sum("digit").toArrow()
    cells, shifts, digits = (column.to_numpy() for column in totals.columns)
    upper = np.zeros((width + 1, width + 1), object)
    np.add.at(upper.ravel(), cells, digits.astype(object) << shifts.astype(object))
    gram = upper + np.triu(upper, 1).T

    count, sums = gram[0, 0], gram[0, 1:]
    scatter = count * gram[1:, 1:] - np.outer(sums, sums)
    eigenvalues, eigenvectors = leading_eigenpairs(
        vectors.sparkSession, scatter, components
    )
    scale = float(max(count, 1) ** 2)
    return WhiteningModel(
        count, sums, eigenvectors, eigenvalues / scale, scatter.trace() / scale
    )


def _is_complete(vector: Column | str) -> Column:
    return F.forall(vector, lambda x: x.isNotNull())


def _filter_complete_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(F.col("vector").cast("array<bigint>")).filter(
        _is_complete("vector")
    )


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))


def _iter_matrix_chunks(vectors: pa.Array, width: int) -> Iterator[np.ndarray]:
    chunk_size = max(1, _MAX_CELLS_PER_CHUNK // width)
    return (
        as_matrix(vectors[i : i + chunk_size], width)
        for i in range(0, len(vectors), chunk_size)
    )


def _compute_gram_matrix(width: int, batches: Batches) -> Batches:
    """Yield the upper triangle of ``X'X``; a leading column of ones provides the count and sums."""
    gram = np.zeros((width + 1, width + 1), object)
    for batch in batches:
        for rows in _iter_matrix_chunks(batch["vector"], width):
            rows = np.insert(rows, 0, 1, axis=1)
            upper_bound = len(rows) * _max_abs(rows) ** 2
            int_dtype = np.int64 if upper_bound < 2**63 else object
            # Doubles are fastest to multiply and represent integers exactly up to 2**53.
            rows = rows.astype(float if upper_bound < 2**53 else int_dtype)
            gram += (rows.T @ rows).astype(int_dtype).astype(object)

    cells = np.flatnonzero(np.triu(gram))
    values = gram.ravel()[cells]
    for shift in range(0, _max_abs(gram).bit_length(), _DIGIT_BITS):
        digits = (
            np.sign(values) * ((np.abs(values) >> shift) % 2**_DIGIT_BITS)
        ).astype(np.int64)
        yield pa.record_batch(
            {"cell": cells, "shift": np.full(len(cells), shift), "digit": digits}
        )
