"""Helpers for building and querying array columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_sorted_structs(*fields: Column | str) -> Column:
    """Aggregate a group into an array of structs, sorted by the fields from left to right."""
    return F.sort_array(F.collect_list(F.struct(*fields)))


def map_literal(entries: Iterable[tuple], data_type: str) -> Column:
    """Build a map literal from a small collection of key-value pairs."""
    return F.create_map(*(F.lit(item) for entry in entries for item in entry)).cast(
        data_type
    )


def empty_if_null(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def genre_ids(flags: Column | str) -> Column:
    """Return the zero-based indices of the flags equal to 1, in ascending order."""
    indices = F.transform(flags, lambda flag, index: F.when(flag == 1, index))
    return empty_if_null(F.array_compact(indices))


def total(values: Column | str) -> Column:
    """Sum the elements of a numeric array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two equal-length arrays."""
    return total(F.zip_with(left, right, lambda a, b: a * b))


def distance(left: Column | str, right: Column | str) -> Column:
    """Compute the Euclidean distance between two equal-length arrays."""
    return F.sqrt(total(F.zip_with(left, right, lambda a, b: (a - b) * (a - b))))
