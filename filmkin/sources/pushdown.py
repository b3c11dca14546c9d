"""Predicate pushdown helpers for id lookups in sorted Parquet files.

Parquet stores min/max statistics for every row group and page. When a file is sorted by an id and
has small pages, a filter on that id skips all but one or two pages.

Evaluating a flat id list against a large row group takes longer than reading it. Row groups are
therefore kept small too, and predicates are binary search trees, so each row group only needs to
evaluate one branch.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import batched

PAGE_ROWS = 64

# For tables with one or two rows per id, where a default page would hold too many unrelated ids.
TINY_PAGE_ROWS = 8

_PAGES_PER_GROUP = 128

# Spark pushes down individual IN values only up to this threshold; for longer lists, Parquet
# uses only the min and max. Lists of more than ten values generate far less code.
IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
IN_FILTER_SETTINGS = {IN_FILTER_THRESHOLD_SETTING: "32"}


def small_page_options(page_rows: int) -> dict[str, int]:
    """Return Parquet writer options for small pages and row groups."""
    return {
        "parquet.page.row.count.limit": page_rows,
        # By default, the size of a row group's first page is not checked until row 100.
        "parquet.page.size.row.check.min": page_rows,
        "parquet.block.row.count.limit": _PAGES_PER_GROUP * page_rows,
    }


def pushdown_in_filter(column: str, sorted_ids: Iterable[int], chunk_size: int) -> str:
    """Build a SQL predicate that pushes up to a few thousand ascending ids down to Parquet."""
    chunks = batched(sorted_ids, max(chunk_size, 1))
    predicates = [
        (chunk[0], f"`{column}` IN ({', '.join(f'{n:d}L' for n in chunk)})")
        for chunk in chunks
    ]
    return binary_search_predicate(column, predicates)


def binary_search_predicate(column: str, predicates: Sequence[tuple[int, str]]) -> str:
    """Combine SQL predicates with OR, nested as a binary search tree on ``column``.

    ``predicates`` holds ``(minimum matching value, SQL)`` pairs in ascending order.
    """
    if len(predicates) == 1:
        return predicates[0][1]
    mid = len(predicates) // 2
    pivot, _ = predicates[mid]
    left = binary_search_predicate(column, predicates[:mid])
    right = binary_search_predicate(column, predicates[mid:])
    return (
        f"(`{column}` < {pivot:d}L AND {left} OR `{column}` >= {pivot:d}L AND {right})"
    )
