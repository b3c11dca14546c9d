"""Hot key detection and skew-aware joins.

Rating data is skewed: a popular movie is rated by a fixed fraction of all users, and a shared guest
account rates a fixed fraction of the catalog. Operators detect hot keys first and incur the
overhead of skew handling only when there are any.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from filmkin.workspace import (
    materialize_counted,
    materialize_with,
    spill,
    spread,
    task_count,
)

HOT_KEY_SETTING = "spark.filmkin.hotKeyRows"

# Self-joining this many rows takes a single task several seconds.
DEFAULT_HOT_KEY_ROWS = 5_000

# Maximum number of *hubs*: the hottest keys, which are inlined in query plans as literals.
MAX_HUBS = 32

# Broadcast up to this many keys (a few megabytes at most); use a shuffle join above that.
MAX_BROADCAST_KEYS = 500_000

# Broadcast limit for tables with variable-width rows, measured as serialized JSON.
MAX_BROADCAST_BYTES = 32 << 20

_INTEGERS = ("bigint", "int")


def hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def row_hash(rows: DataFrame) -> Column:
    """Hash the integer columns. Unlike a random number, the hash is stable across task retries."""
    return F.xxhash64(*(name for name, dtype in rows.dtypes if dtype in _INTEGERS))


@dataclass(frozen=True)
class HotKeys:
    """The ``count`` values of a column that have more than ``limit`` rows. Falsy if empty.

    ``hubs`` maps the hottest keys to their row counts, in descending order. If there are more hot
    keys than hubs, ``table`` lists them all as ``(key, size)``.
    """

    count: int = 0
    limit: int = DEFAULT_HOT_KEY_ROWS
    hubs: Mapping[int, int] = field(default_factory=dict)
    table: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.count > 0

    def without(self, keys: Collection[int]) -> HotKeys:
        """Return the hot keys that may remain after rows with the given keys are filtered out."""
        hubs = {hub: size for hub, size in self.hubs.items() if hub not in keys}
        return replace(self, count=self.count - len(self.hubs) + len(hubs), hubs=hubs)

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with a non-hot ``key`` and those with a hot one."""
        if not self:
            return rows, rows.limit(0)
        with_salt_count = self._with_salt_count(rows, key, "_salts")
        return tuple(
            with_salt_count.filter(cond).drop("_salts")
            for cond in ("_salts = 1", "_salts > 1")
        )

    def salt(self, rows: DataFrame, key: str, salt_col: str) -> DataFrame:
        """Add ``salt_col``, distributing each hot key's rows across several salt values."""
        salt_value = F.pmod(row_hash(rows), F.col(salt_col))
        return self._with_salt_count(rows, key, salt_col).withColumn(
            salt_col, salt_value
        )

    def replicate(self, rows: DataFrame, key: str, salt_col: str) -> DataFrame:
        """Replicate each row once per salt value that :meth:`salt` can assign to its key."""
        all_salts = F.expr(f"explode(sequence(0L, {salt_col} - 1))")
        return self._with_salt_count(rows, key, salt_col).withColumn(
            salt_col, all_salts
        )

    def gather(self, rows: DataFrame, key: str) -> DataFrame:
        """Repartition by ``key``, salting hot keys across multiple partitions.

        Call this before exploding rows that are then aggregated by ``key``, so the exploded rows
        are aggregated map-side instead of being shuffled.
        """
        if not self:
            return spread(rows, key)
        return spread(self.salt(rows, key, "_salt"), key, "_salt").drop("_salt")

    def with_sizes(self, rows: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the row count of each row's ``key``, or null if it is not hot."""
        if self.table is None:
            entries = ", ".join(f"{hub}L, {size}L" for hub, size in self.hubs.items())
            size = f"map({entries})[{_numeric_key_expr(rows, key)}]" if self else "NULL"
            return rows.withColumn(output_col, F.expr(size))
        sizes = self.table.toDF("_key", output_col)
        if self.count <= MAX_BROADCAST_KEYS:
            sizes = F.broadcast(sizes)
        return rows.join(
            sizes, F.expr(f"{_numeric_key_expr(rows, key)} = _key"), "left"
        ).drop("_key")

    def _with_salt_count(self, rows: DataFrame, key: str, output_col: str) -> DataFrame:
        # A few salts per task distribute a key evenly; more would only increase replication.
        max_salts = 4 * task_count(rows.sparkSession)
        salt_count = F.expr(
            f"least(ceil(coalesce({output_col}, 1) / {self.limit}), {max_salts})"
        )
        return self.with_sizes(rows, key, output_col).withColumn(output_col, salt_count)


NO_HOT_KEYS = HotKeys()


def _numeric_key_expr(rows: DataFrame, key: str) -> str:
    """Return SQL that casts or hashes ``key`` to bigint; a collision only salts an extra key."""
    return (
        f"CAST({key} AS bigint)"
        if dict(rows.dtypes)[key] in _INTEGERS
        else f"xxhash64({key})"
    )


def find_hot_keys(
    rows: DataFrame, columns: Sequence[str], limit: int | None = None
) -> list[HotKeys]:
    """Find the hot keys of each column, counting all columns in a single pass."""
    limit = limit or hot_key_threshold(rows.sparkSession)
    key_exprs = ", ".join(_numeric_key_expr(rows, column) for column in columns)
    sizes = (
        rows.selectExpr(f"posexplode(array({key_exprs})) AS (place, key)")
        .groupBy("place", "key")
        .agg(F.count("*").alias("size"))
        .filter(f"size > {limit} AND key IS NOT NULL")
    )

    def collect_top_keys(key_sizes: DataFrame, n: int) -> list[Row]:
        return key_sizes.orderBy(F.desc("size"), "key").limit(n).collect()

    top_keys = collect_top_keys(sizes, MAX_HUBS + 1)
    if len(top_keys) <= MAX_HUBS:
        hubs = [
            {key: size for col_index, key, size in top_keys if col_index == i}
            for i in range(len(columns))
        ]
        return [HotKeys(len(column_hubs), limit, column_hubs) for column_hubs in hubs]

    filters = {column: F.col("place") == i for i, column in enumerate(columns)}
    sizes, counts = materialize_with(
        sizes, **{c: F.count_if(filters[c]) for c in columns}
    )
    tables = {column: sizes.filter(filters[column]).drop("place") for column in columns}
    return [
        HotKeys(counts[c], limit, dict(collect_top_keys(t, MAX_HUBS)), t)
        for c, t in tables.items()
    ]


def materialize_measured(
    rows: DataFrame, *columns: str
) -> tuple[DataFrame, list[HotKeys]]:
    """Materialize ``rows`` and find each column's hot keys if the row count allows for any."""
    materialized, count = materialize_counted(rows)
    return materialized, find_hot_keys_if_large(materialized, count, columns)


def find_hot_keys_if_large(
    materialized: DataFrame, count: int, columns: Sequence[str]
) -> list[HotKeys]:
    """Find each column's hot keys, skipping the scan if ``count`` rows are too few to have any."""
    limit = hot_key_threshold(materialized.sparkSession)
    no_hot_keys = [HotKeys(limit=limit)] * len(columns)
    return find_hot_keys(materialized, columns) if count > limit else no_hot_keys


def as_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Treat every distinct id in a column as hot, so that other tables can be split by them."""
    table, count = materialize_counted(
        rows.select(key).distinct().withColumn("size", F.lit(2))
    )
    return HotKeys(count, 1, table=table)


def semi_join_on_key(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Semi-join ``rows`` to ``other`` on ``key``, broadcasting the keys if there are few enough."""
    keys, count = materialize_counted(other.select(key).distinct())
    return rows.join(
        F.broadcast(keys) if count <= MAX_BROADCAST_KEYS else keys, key, "left_semi"
    )


def prefilter_by_keys(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Semi-join ``rows`` to ``other`` if its keys can be broadcast; otherwise return all rows."""
    keys, count = materialize_counted(other.select(key).distinct())
    return (
        rows.join(F.broadcast(keys), key, "left_semi")
        if count <= MAX_BROADCAST_KEYS
        else rows
    )


def anti_join_on_key(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Anti-join materialized ``rows`` to ``other`` on ``key``, which must not be null.

    The rows are not shuffled if either the excluded or the remaining keys can be broadcast.
    """
    keys, count = materialize_counted(other.select(key).distinct())
    if count <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(keys), key, "left_anti")
    return semi_join_on_key(rows, rows.select(key).distinct().exceptAll(keys), key)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    *,
    left_hot: HotKeys = NO_HOT_KEYS,
    right_hot: HotKeys = NO_HOT_KEYS,
    expands: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, salting hot keys to distribute them across tasks.

    Each side's hot keys are salted and the matching rows on the other side are replicated; a key
    that is hot on both sides gets a two-dimensional salt. ``right_hot`` requires an inner join. Set
    ``expands`` when the output is much larger than the input, to maintain full parallelism.
    """
    if right_hot and how != "inner":
        raise ValueError("only an inner join can repeat the rows of its left side")
    join_keys = [key]
    if left_hot:
        left = left_hot.salt(left, key, "_left_salt")
        right = left_hot.replicate(right, key, "_left_salt")
        join_keys.append("_left_salt")
    if right_hot:
        right = right_hot.salt(right, key, "_right_salt")
        left = right_hot.replicate(left, key, "_right_salt")
        join_keys.append("_right_salt")
    if expands and len(join_keys) > 1:
        # Salted partitions have tiny inputs but huge outputs, so they must not be coalesced.
        n_partitions = task_count(left.sparkSession)
        left = left.repartition(n_partitions, *join_keys)
        right = right.repartition(n_partitions, *join_keys)
    elif expands:
        left = spread(left, key)
        right = spread(right, key)
    # A broadcast join would produce all of its output in the streamed side's few tasks.
    return left.join(right.hint("merge") if expands else right, join_keys, how).drop(
        *join_keys[1:]
    )


def look_up(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per ``key``, salting any hot keys.

    Salting a lookup is cheap, so a key is hot once it exceeds half the average row count per task.
    This gives at most two hot keys per task. ``rows`` is counted first, so it should be
    materialized or cheap to recompute.
    """
    count, non_null_count = rows.agg(F.count("*"), F.count(key)).first()
    if count <= hot_key_threshold(rows.sparkSession):
        return rows.join(table, key, how)
    limit = math.ceil(count / (2 * task_count(rows.sparkSession)))
    if count - non_null_count > limit and how in ("left", "left_anti"):
        # Null keys never match, so bypass the join rather than shuffle them into one partition.
        joined = look_up(rows.filter(F.isnotnull(key)), table, key, how)
        return joined.unionByName(rows.filter(F.isnull(key)), allowMissingColumns=True)
    hot_keys = find_hot_keys(rows, [key], limit)[0]
    # Add the partition id so that rows with identical integer columns can get different salts.
    tagged = rows.withColumn("_task", F.spark_partition_id()) if hot_keys else rows
    return salted_join(tagged, table, key, how, left_hot=hot_keys).drop("_task")


def enrich(rows: DataFrame, table: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join computed ``rows`` to a materialized dimension table with one row per ``key``.

    The table is broadcast if its measured size allows. Otherwise ``rows`` is materialized so that
    its hot keys can be detected and salted.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key, how)
    return look_up(spill(rows), table, key, how)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table is within the broadcast row and byte limits."""
    row_sizes = table.select(F.octet_length(F.to_json(F.struct("*"))).alias("bytes"))
    count, total_bytes = (
        row_sizes.limit(MAX_BROADCAST_KEYS + 1)
        .agg(F.count("*"), F.sum("bytes"))
        .first()
    )
    return count <= MAX_BROADCAST_KEYS and (total_bytes or 0) <= MAX_BROADCAST_BYTES
