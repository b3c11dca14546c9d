"""Rating history as validity intervals (SCD Type 2).

A *winner* is a log row that supersedes all previously received rows for its user and movie. A log's
winners can be recomputed from the winners of any partitioning of it, so they are the only state
needed to update a history incrementally, regardless of ingestion order.

Histories are computed with a window partitioned by user and movie. Keys with too many rows are
further partitioned by day, and the running aggregate of earlier days is carried into each day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from filmkin.operators.ratings import RATING_KEY, usable, version
from filmkin.operators.skew import find_hot_keys
from filmkin.workspace import materialize, spill

_Aggregate = Callable[[Column | str], Column]
_Scan = Callable[..., DataFrame]


def winners(log: DataFrame) -> DataFrame:
    """Return ``(user_id, movie_id, received_at, rating, rated_at)`` for a log's winners.

    Among rows with the same key and ``received_at``, only the highest version is considered.
    """
    deduplicated = spill(
        usable(log)
        .groupBy(*RATING_KEY, "received_at")
        .agg(F.max(version()).alias("best"))
    )

    def drop_stale_updates(rows: DataFrame, scan: _Scan) -> DataFrame:
        updates = scan(rows, F.max, "best", "so_far").filter(
            "so_far IS NULL OR best > so_far"
        )
        return updates.select(
            *RATING_KEY, "received_at", "best.rating", "best.rated_at"
        )

    return _apply_per_history(deduplicated, drop_stale_updates)


def periods(materialized_winners: DataFrame) -> DataFrame:
    """Return ``(user_id, movie_id, version, rating, valid_from, valid_to)`` per rating change.

    Versions start at 1. ``valid_to`` is the start of the next version, or null for the current one.
    """

    def build_intervals(rows: DataFrame, scan: _Scan) -> DataFrame:
        with_previous = scan(
            rows.withColumn("best", version()), F.max, "best", "so_far"
        )
        changes = with_previous.filter("rating IS DISTINCT FROM so_far.rating")
        changes = changes.selectExpr(*RATING_KEY, "received_at", "rating", "1 AS one")
        numbered = scan(changes, F.sum, "one", "earlier")
        return scan(numbered, F.min, "received_at", "valid_to", F.desc).selectExpr(
            *RATING_KEY,
            "int(coalesce(earlier, 0) + 1) AS version",
            "rating",
            "received_at AS valid_from",
            "valid_to",
        )

    return _apply_per_history(materialized_winners, build_intervals)


def in_force(timeline: DataFrame, as_of: Column) -> DataFrame:
    """Return the point-in-time snapshot ``(user_id, movie_id, rating)`` at ``as_of``."""
    started = timeline.filter(F.col("valid_from") <= as_of)
    return started.filter(F.isnull("valid_to") | (F.col("valid_to") > as_of)).select(
        *RATING_KEY, "rating"
    )


def _apply_per_history(
    rows: DataFrame, transform: Callable[[DataFrame, _Scan], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to materialized rows, using the day-partitioned scan for hot keys."""
    keyed = rows.withColumn("pair", F.struct(*RATING_KEY))
    (hot_keys,) = find_hot_keys(keyed, ["pair"])
    non_hot_rows, hot_rows = (
        part.drop("pair") for part in hot_keys.split(keyed, "pair")
    )
    result = transform(non_hot_rows, _scan)
    return (
        result.unionByName(transform(hot_rows, _scan_by_days)) if hot_keys else result
    )


def _preceding_rows_window(
    direction: Callable[[str], Column], time_col: str, *partition_cols: str
) -> WindowSpec:
    window = Window.partitionBy(*RATING_KEY, *partition_cols).orderBy(
        direction(time_col)
    )
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _scan(
    rows: DataFrame, fold: _Aggregate, of: str, name: str, direction=F.asc
) -> DataFrame:
    """Add column ``name`` with the running aggregate ``fold`` of column ``of`` per rating key.

    The frame covers the earlier rows, or the later rows if ``direction`` is descending.
    """
    return rows.withColumn(
        name, fold(of).over(_preceding_rows_window(direction, "received_at"))
    )


def _scan_by_days(
    rows: DataFrame, fold: _Aggregate, of: str, name: str, direction=F.asc
) -> DataFrame:
    """Compute :func:`_scan` with windows partitioned by day.

    Each day starts with a null-timestamp seed row holding the aggregate of all preceding days.
    """
    dated_rows = materialize(rows.withColumn("day", F.to_date("received_at")))
    daily_aggs = dated_rows.groupBy(*RATING_KEY, "day").agg(fold(of).alias("value"))
    seed_rows = daily_aggs.withColumn(
        "value", fold("value").over(_preceding_rows_window(direction, "day"))
    )
    combined = dated_rows.withColumn("value", F.col(of)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    day_window = Window.partitionBy(*RATING_KEY, "day").orderBy(
        F.isnotnull("received_at"), direction("received_at")
    )
    running_agg = fold("value").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return combined.select(*rows.columns, running_agg.alias(name)).filter(
        "received_at IS NOT NULL"
    )
