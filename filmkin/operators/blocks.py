"""Graph partitioning that co-locates related nodes, so shared data is shuffled once per task.

Users who rate the same movies need the same rater lists, neighbor histories and factors. Hash
partitioning would replicate that data for each user. Instead, nodes are grouped into communities by
label propagation (Raghavan, Albert and Kumara, 2007), sorted by community and split into *blocks*
with equal edge counts. Each block is one task, so task size does not grow with the data. Blocks
affect data locality but never results: a graph without community structure only causes more
replication.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from filmkin.operators.skew import fits_broadcast
from filmkin.workspace import materialize, lazy_once, spill, task_count

BLOCK_COLUMN = "_block"
BLOCK_ROWS_SETTING = "spark.filmkin.blockRows"

# This many ratings expand to a few million paths, whose aggregates fit easily in one task.
DEFAULT_BLOCK_ROWS = 50_000

# Below this many blocks, community detection takes longer than processing the data directly.
_MIN_BLOCKS = 8

# Blocks per task for lightweight operations that produce one row per edge.
_BLOCKS_PER_LIGHT_TASK = 16


def block_rows(spark: SparkSession) -> int:
    """Return the configured number of edges per block."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def block_count(spark: SparkSession, n_edges: float) -> int:
    """Return the number of blocks needed for ``n_edges``, at least the session's task count."""
    return max(math.ceil(n_edges / block_rows(spark)), task_count(spark))


@dataclass(frozen=True)
class BlockPartitioner:
    """Partitions nodes into ``count`` blocks.

    ``homes`` returns the ``(node, block)`` assignments, which are materialized on first use.
    """

    count: int
    homes: Callable[[], DataFrame]

    @classmethod
    def at_both_ends(
        cls, edges: DataFrame, n_edges: int
    ) -> tuple[BlockPartitioner | None, BlockPartitioner | None]:
        """Build a partitioner for each of the two node columns, or neither if ``n_edges`` is small.

        ``edges`` must be materialized and have no hot keys in either column.
        """
        spark = edges.sparkSession
        if n_edges < _MIN_BLOCKS * block_rows(spark):
            return None, None
        n_blocks = block_count(spark, n_edges)

        def assign_src_blocks() -> DataFrame:
            by_dst = src.spread(edges.toDF("other", "node"), "node").groupBy("node")
            neighbors = F.collect_list("other").alias("others")
            labeled = by_dst.agg(F.min(F.hash("other")).alias("label"), neighbors)
            for _ in range(3):
                messages = labeled.selectExpr("explode(others)", "node", "label")
                labeled = src._elect(messages.toDF("node", "other", "label"))
            return src._cut(labeled)

        def assign_dst_blocks() -> DataFrame:
            by_src = dst.spread(edges.toDF("other", "node"), "other")
            src_assignments = src.homes().toDF("other", "label").hint("shuffle_hash")
            return dst._cut(dst._elect(by_src.join(src_assignments, "other")))

        src = cls(n_blocks, lazy_once(assign_src_blocks))
        dst = cls(n_blocks, lazy_once(assign_dst_blocks))
        return src, dst

    def renamed(self, id_mapping: DataFrame) -> BlockPartitioner:
        """Remap node ids without changing their blocks; ``id_mapping`` holds (old id, new id)."""
        assignments = self.homes().join(id_mapping.toDF("node", "name"), "node")
        remapped = materialize(assignments.selectExpr("name AS node", BLOCK_COLUMN))
        return BlockPartitioner(self.count, lambda: remapped)

    def recut(self, loads: DataFrame) -> BlockPartitioner:
        """Rebalance over only the nodes in materialized ``(node, links)``, keeping block order."""
        n_blocks = block_count(
            loads.sparkSession, loads.agg(F.sum("links")).first()[0] or 0
        )
        node_ranges = materialize(
            self.label(loads, "node").withColumnRenamed(BLOCK_COLUMN, "range")
        )
        assignments = _split_ranges_into_blocks(node_ranges, n_blocks, "node")
        return BlockPartitioner(n_blocks, lambda: assignments)

    def coarse(self) -> BlockPartitioner:
        """Merge consecutive blocks, for operations that produce one row per edge."""
        assignments = self.homes()
        n_blocks = self._light_tasks(assignments)
        merged = assignments.withColumn(
            BLOCK_COLUMN, F.expr(f"int({BLOCK_COLUMN} * {n_blocks}L DIV {self.count})")
        )
        return BlockPartitioner(n_blocks, lambda: merged)

    def spread(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition by ``keys`` into tasks of bounded size, assuming about one row per edge."""
        return rows.repartition(self._light_tasks(rows), *keys)

    def label(self, rows: DataFrame, key: str) -> DataFrame:
        """Add the block id of each row's ``key``, falling back to a hash for unassigned nodes."""
        if BLOCK_COLUMN in rows.columns:
            return rows
        assignments = self.homes().toDF(key, BLOCK_COLUMN).hint("shuffle_hash")
        fallback = F.pmod(F.hash(F.col(key).cast("bigint")), F.lit(self.count))
        return rows.join(assignments, key, "left").withColumn(
            BLOCK_COLUMN, F.coalesce(BLOCK_COLUMN, fallback)
        )

    def send(self, rows: DataFrame) -> DataFrame:
        """Repartition by block id, so later joins and aggregations keyed on it need no shuffle."""
        return rows.repartitionById(self.count, BLOCK_COLUMN)

    def place(self, rows: DataFrame, key: str) -> DataFrame:
        """Shuffle the rows of each non-hot ``key`` to its block, packed as arrays in transit.

        Rows that already have a block id are repartitioned directly.
        """
        if BLOCK_COLUMN in rows.columns:
            return self.send(rows)
        value_cols = [column for column in rows.columns if column != key]
        packed = (
            self.spread(rows.filter(F.isnotnull(key)), key)
            .groupBy(key)
            .agg(F.collect_list(F.struct(*value_cols)).alias("_pack"))
            .select(
                key, *(F.col("_pack")[column].alias(column) for column in value_cols)
            )
        )
        # Unpacking the key too makes every consumer read all columns, so they reuse one shuffle.
        entries = F.arrays_zip(
            F.array_repeat(key, F.size(value_cols[0])).alias(key), *value_cols
        )
        return self.send(self.label(packed, key)).select(
            BLOCK_COLUMN, F.inline_outer(entries)
        )

    def deliver(self, lookup: DataFrame, partitioned: DataFrame, key: str) -> DataFrame:
        """Replicate each ``lookup`` row once per block of ``partitioned`` that has its ``key``."""
        block_keys = partitioned.select(BLOCK_COLUMN, key).distinct()
        return self.send(lookup.join(block_keys.hint("shuffle_hash"), key))

    def _light_tasks(self, rows: DataFrame) -> int:
        return max(self.count // _BLOCKS_PER_LIGHT_TASK, task_count(rows.sparkSession))

    def _elect(self, messages: DataFrame) -> DataFrame:
        """Give each node its neighbors' most frequent label, as ``(node, label, links, others)``."""
        mode_label = F.mode("label", deterministic=True).alias("label")
        per_node = self.spread(messages, "node").groupBy("node")
        # Count edges separately, so the last iteration need not shuffle the neighbor list.
        degree = F.count("*").alias("links")
        return per_node.agg(mode_label, degree, F.collect_list("other").alias("others"))

    def _cut(self, labeled: DataFrame) -> DataFrame:
        """Sort nodes by label and split them into blocks with equal edge counts."""
        nodes = materialize(labeled.select("node", "label", "links"))
        # Range bounds are sampled, so materialize the ranges before reading them twice.
        partitioned = nodes.repartitionByRange(
            self._light_tasks(nodes), "label", "node"
        )
        node_ranges = materialize(
            partitioned.withColumn("range", F.spark_partition_id())
        )
        return _split_ranges_into_blocks(node_ranges, self.count, "label", "node")


def _split_ranges_into_blocks(
    node_ranges: DataFrame, n_blocks: int, *order: str
) -> DataFrame:
    """Split materialized nodes, sorted by ``range`` and ``order``, into edge-balanced blocks."""
    sizes = dict(node_ranges.groupBy("range").sum("links").collect())
    offsets = [0]
    for range_id in range(max(sizes, default=0) + 1):
        offsets.append(offsets[-1] + sizes.get(range_id, 0))
    running_total = F.sum("links").over(Window.partitionBy("range").orderBy(*order))
    offset = F.expr(f"array({', '.join(f'{n}L' for n in offsets)})[range]")
    block_id = F.floor(
        (offset + running_total - F.col("links")) / (offsets[-1] // n_blocks + 1)
    )
    return materialize(
        node_ranges.select("node", block_id.cast("int").alias(BLOCK_COLUMN))
    )


def join_in_blocks(
    rows: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join two DataFrames co-partitioned by block, preserving the order of ``rows``."""
    return rows.join(lookup.hint("shuffle_hash"), [BLOCK_COLUMN, *keys], how)


def enrich_lists(lists: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join computed ``lists`` to a materialized table without shuffling them by ``key``.

    Lists in one partition repeat the same movies. Each partition is kept as a block, which receives
    each matching row of a large table once. This avoids key skew, and the result compresses well.
    """
    if fits_broadcast(lookup):
        return lists.join(F.broadcast(lookup), key, "left")
    spilled = spill(lists.withColumn(BLOCK_COLUMN, F.spark_partition_id()))
    n_blocks = 1 + (spilled.agg(F.max(BLOCK_COLUMN)).first()[0] or 0)
    block_keys = spilled.select(BLOCK_COLUMN, key).distinct()
    join_sides = spilled, lookup.join(block_keys.hint("shuffle_hash"), key)
    copartitioned = (
        side.repartitionById(n_blocks, BLOCK_COLUMN) for side in join_sides
    )
    return without_block(join_in_blocks(*copartitioned, key, how="left"))


def group_in_blocks(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys``, and by the block column if present."""
    return rows.groupBy(*get_block_columns(rows), *keys)


def get_block_columns(rows: DataFrame) -> list[str]:
    """Return ``[BLOCK_COLUMN]`` if the column is present, otherwise an empty list."""
    return [BLOCK_COLUMN] if BLOCK_COLUMN in rows.columns else []


def without_block(rows: DataFrame) -> DataFrame:
    """Drop the block column if present."""
    return rows.drop(BLOCK_COLUMN)
