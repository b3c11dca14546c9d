"""Solve one small regularized least-squares problem per user or movie.

Spark aggregates the normal equations in parallel, so a rating history of any length is reduced to
a few coefficients before the solver runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmkin.functions import kernels


def solve(entries: Column) -> Column:
    """Solve the normal equations given as an array of ``(i, j, value)`` structs.

    The entries hold the upper triangle (``i <= j``) and the right-hand side
    (``j = RIGHT_HAND_SIDE``). The solution is ordered by ascending ``i``.
    """
    return solve_arrays(entries["i"], entries["j"], entries["value"])


def solve_arrays(row_indices: Column, col_indices: Column, values: Column) -> Column:
    """Like :func:`solve`, with the entries given as three parallel arrays."""
    return F.arrow_udf(kernels.solve_symmetric, "array<double>")(
        row_indices, col_indices, values
    )
