"""Skew-aware ranking of rows within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmkin.functions.arrays import empty_if_null, collect_sorted_structs
from filmkin.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    hot_key_threshold,
    row_hash,
    salted_join,
)
from filmkin.workspace import materialize, materialize_counted, task_count

Order = Sequence[Column | str]

# Queue members are batched for the join into pages roughly the size of a recommendation list.
PAGE_SIZE = 32


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank``.

    Spark limits each group to ``n`` rows per task before the shuffle, so large groups do not
    cause skew. If ``n`` is too large for that optimization, a salted first pass does the same.
    """
    if n < 1:
        raise ValueError(f"cannot keep {n} rows per group")

    def take_top_n(candidates: DataFrame, *keys: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn("rank", rank).filter(F.col("rank") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = F.pmod(row_hash(df), F.lit(task_count(df.sparkSession)))
        df = take_top_n(df, *group_cols, salt).drop("rank")
    return take_top_n(df, *group_cols)


def with_global_position(df: DataFrame, order_by: Order) -> DataFrame:
    """Add ``position``, a 1-based row number over the entire DataFrame."""
    numbered = _number_by_range_partition(
        df.withColumn("_all", F.lit(0)), "_all", order_by
    )
    return numbered.drop("_all", "group_size")


def with_group_position(
    df: DataFrame, group_col: str, order_by: Order, hot_keys: HotKeys
) -> DataFrame:
    """Add ``position``, a 1-based row number within each group, and ``group_size``.

    Regular groups use a window function; groups in ``hot_keys`` are sorted across multiple tasks.
    """
    regular_rows, hot_rows = hot_keys.split(df, group_col)
    window = Window.partitionBy(group_col).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = regular_rows.select(
        "*",
        F.row_number().over(window).cast("bigint").alias("position"),
        F.count("*").over(unbounded_window).alias("group_size"),
    )
    return (
        numbered.unionByName(_number_by_range_partition(hot_rows, group_col, order_by))
        if hot_keys
        else numbered
    )


def paginate(
    df: DataFrame, group_col: str, order_by: Order, hot_keys: HotKeys, page_size: int
) -> DataFrame:
    """Add each row's 1-based ``page`` number within its sorted group."""
    numbered = with_group_position(df, group_col, order_by, hot_keys)
    return numbered.selectExpr(
        *df.columns, f"(position - 1) DIV {page_size} + 1 AS page"
    )


def _number_by_range_partition(
    df: DataFrame, group_col: str, order_by: Order
) -> DataFrame:
    """Number rows per range partition, then offset by the group's rows in earlier partitions."""
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    partitioned = materialize(
        df.repartitionByRange(group_col, *order_by)
        .sortWithinPartitions(group_col, *order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(group_col)
    offsets = (
        partitioned.groupBy(group_col, "_range")
        .agg(F.count("*").alias("rows"), F.max("_row").alias("last"))
        .select(
            group_col,
            "_range",
            (F.sum("rows").over(group_window.orderBy("_range")) - F.col("last")).alias(
                "_shift"
            ),
            F.sum("rows").over(group_window).alias("group_size"),
        )
    )
    position = (F.col("_row") + F.col("_shift")).alias("position")
    return partitioned.join(offsets, [group_col, "_range"]).select(
        *df.columns, position, "group_size"
    )


def join_top_queue_members(
    requests: DataFrame,
    members: DataFrame,
    queue_col: str,
    exclusions: DataFrame | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Join each row of ``requests`` to only the first ``depth`` members of its queue.

    ``members`` has a 1-based ``position`` within each queue. Join cost scales with the number of
    members requested rather than queue length, and heavily requested queues are salted. Each row
    of ``exclusions`` excludes a ``position`` for the requests that match its other columns.
    """
    value_cols = [
        column for column in members.columns if column not in (queue_col, "position")
    ]

    def get_page_index(position_col: str) -> Column:
        return F.expr(f"({position_col} - 1) DIV {page_size}")

    page_key = F.struct(queue_col, get_page_index("position").alias("_n")).alias(
        "_page"
    )
    pages = members.groupBy(page_key).agg(
        F.collect_list(F.struct("position", *value_cols)).alias("_members")
    )
    page_requests = (
        requests.filter("depth > 0")
        .withColumn("_n", F.explode(F.sequence(F.lit(0), get_page_index("depth"))))
        .withColumn("_page", F.struct(queue_col, "_n"))
    )
    is_selected = F.expr("position <= depth")
    if exclusions is not None:
        join_keys = [
            column
            for column in exclusions.columns
            if column not in (queue_col, "position")
        ]
        page_exclusions = exclusions.groupBy(*join_keys, page_key).agg(
            F.collect_list("position").alias("_taken")
        )
        page_requests = page_requests.join(
            page_exclusions, [*join_keys, "_page"], "left"
        )
        is_selected &= F.expr("_taken IS NULL OR NOT array_contains(_taken, position)")
    materialized, row_count = materialize_counted(page_requests)
    # A page is hot once its join output is as large as the self-join of a hot key.
    threshold = max(1, hot_key_threshold(requests.sparkSession) ** 2 // page_size)
    hot_pages = (
        find_hot_keys(materialized, ["_page"], threshold)[0]
        if row_count > threshold
        else NO_HOT_KEYS
    )
    return (
        salted_join(materialized, pages, "_page", left_hot=hot_pages, expands=True)
        .select("*", F.inline("_members"))
        .filter(is_selected)
        .select(*requests.columns, "position", *value_cols)
        .drop("depth")
    )


def sorted_ranked_lists(
    ranked: DataFrame, owners: DataFrame, owner_col: str, **array_cols: str
) -> DataFrame:
    """Build :func:`ranked_lists` sorted by owner, using a single shuffle.

    Every owner in ``ranked`` must appear in ``owners``. Both inputs are read twice, so they
    should be materialized.
    """
    rows = ranked.select(owner_col, "rank", *array_cols.values())
    entry = F.when(F.isnotnull("rank"), F.struct("rank", *array_cols.values()))
    return (
        rows.unionByName(owners.select(owner_col), allowMissingColumns=True)
        .repartitionByRange(owner_col)
        .groupBy(owner_col)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(
            owner_col,
            *(
                F.col(f"entries.{source}").alias(name)
                for name, source in array_cols.items()
            ),
        )
        .sortWithinPartitions(owner_col)
    )


def ranked_lists(
    ranked: DataFrame, owners: DataFrame, owner_col: str, **array_cols: str
) -> DataFrame:
    """Return one row per owner, with the given columns as parallel arrays in rank order.

    ``ranked_lists(rows, users, "user_id", titles="title")`` returns ``(user_id, titles)``. Owners
    without ranked rows get empty arrays.
    """
    entries = ranked.groupBy(owner_col).agg(
        collect_sorted_structs("rank", *array_cols.values()).alias("entries")
    )
    columns = [
        empty_if_null(f"entries.{source}").alias(name)
        for name, source in array_cols.items()
    ]
    return owners.join(entries, owner_col, "left").select(*owners.columns, *columns)
