"""Two-hop path aggregation, the dominant cost in collaborative filtering.

* user -> movie -> user gives the sums for a similarity,
* user -> neighbor -> movie gives the contributions to a predicted rating,
* user -> movie -> similar movie gives the contributions in item-based filtering.

There are tens of paths per link, so paths are not shuffled. Instead, second-hop links are collected
into one bounded adjacency list (a *pack*) per intermediate node. The lists are shuffled to the
source's partition, then exploded and aggregated there. If the sources are block-partitioned, a list
is shuffled once per block that needs it rather than once per link.

Paths that start at or pass through a hot node would overload those tasks. Without blocks, they use
a salted join. With blocks, they are counted to determine the number of tasks: sources linked to hot
nodes get dedicated blocks, and the paths of a source that is hot or too large for a block are
repartitioned by source and target. :mod:`filmkin.operators.hubs` avoids generating most of them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmkin.operators.blocks import (
    BLOCK_COLUMN,
    BlockPartitioner,
    block_count,
    get_block_columns,
    block_rows,
    group_in_blocks,
    join_in_blocks,
    without_block,
)
from filmkin.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    enrich,
    as_hot_keys,
    materialize_measured,
    prefilter_by_keys,
    salted_join,
    semi_join_on_key,
)
from filmkin.workspace import materialize, materialize_counted, spread

# Approximate pairs produced per non-hot link. A path through a hot node usually produces one.
_PATHS_PER_LINK = 10


@dataclass(frozen=True)
class Links:
    """A weighted edge list of distinct ``(source, target, value)`` rows, with its hot keys.

    A large edge list may also have block partitioners for its sources and targets, and its rows
    may include the block id of their source.
    """

    rows: DataFrame
    hot_sources: HotKeys = NO_HOT_KEYS
    hot_targets: HotKeys = NO_HOT_KEYS
    source_blocks: BlockPartitioner | None = None
    target_blocks: BlockPartitioner | None = None
    stored_packs: DataFrame | None = None

    @classmethod
    def measure(
        cls, df: DataFrame, source_blocks: BlockPartitioner | None = None
    ) -> Links:
        """Materialize the links and detect their hot nodes."""
        links = df.select(*get_block_columns(df), "source", "target", "value")
        materialized, hot_keys = materialize_measured(links, "source", "target")
        return cls(materialized, *hot_keys, source_blocks)

    def reversed(self) -> Links:
        """Return the links with source and target swapped."""
        swapped = self.rows.selectExpr("target AS source", "source AS target", "value")
        partitioners = self.target_blocks, self.source_blocks
        return Links(swapped, self.hot_targets, self.hot_sources, *partitioners)

    def with_rows(self, df: DataFrame) -> Links:
        """Return a copy backed by ``df``, a subset of these links whose values may differ."""
        links = df.select(*get_block_columns(df), "source", "target", "value")
        return replace(self, rows=links, stored_packs=None)

    def reached_by(self, first_hop: Links) -> Links:
        """Filter to links reachable from ``first_hop``, or keep all if that would need a shuffle."""
        via_nodes = first_hop.rows.selectExpr("target AS source")
        return self.with_rows(prefilter_by_keys(self.rows, via_nodes, "source"))

    def packs(self, ordered: bool = False) -> DataFrame:
        """Return ``(via, targets, ys)``: each non-hot source's adjacency list as parallel arrays."""
        if self.stored_packs is not None:
            return self.stored_packs
        non_hot_links, _ = self.hot_sources.split(self.rows, "source")
        # Sort by value unless target order is required: runs of equal values compress well.
        entry = F.struct("target", "value") if ordered else F.struct("value", "target")
        repartition = self.source_blocks.spread if self.source_blocks else spread
        return (
            repartition(non_hot_links, "source")
            .groupBy("source")
            .agg(F.sort_array(F.collect_list(entry)).alias("pack"))
            .selectExpr("source AS via", "pack.target AS targets", "pack.value AS ys")
        )

    def sent_to(
        self, partitioner: BlockPartitioner, first_hop_df: DataFrame
    ) -> DataFrame:
        """Replicate each adjacency list to the blocks linking to its ``via``, chunking hot ones."""
        hot_keys = self.hot_sources
        non_hot_routes, hot_routes = hot_keys.split(
            first_hop_df.select(BLOCK_COLUMN, "via").distinct(), "via"
        )
        salted_links = hot_keys.salt(
            hot_keys.split(self.rows, "source")[1], "source", "_page"
        )
        chunks = (
            spread(salted_links, "source", "_page")
            .groupBy("source", "_page")
            .agg(
                F.sort_array(F.collect_list(F.struct("value", "target"))).alias("pack")
            )
            .selectExpr(
                "source AS via", "_page", "pack.target AS targets", "pack.value AS ys"
            )
        )
        chunk_routes = hot_keys.replicate(hot_routes, "via", "_page")
        hot_adjacency = chunks.join(
            chunk_routes.hint("shuffle_hash"), ["via", "_page"]
        ).drop("_page")
        non_hot_adjacency = self.packs().join(
            non_hot_routes.hint("shuffle_hash"), "via"
        )
        return partitioner.send(non_hot_adjacency.unionByName(hot_adjacency))

    def prepacked(self) -> Links:
        """Return a copy with its adjacency lists materialized for reuse."""
        return replace(self, stored_packs=materialize(self.packs(ordered=True)))

    def join_sources(self, source_df: DataFrame) -> DataFrame:
        """Join the links to a table keyed by ``source``, per adjacency list instead of per link.

        Block-partitioned sources are joined within their blocks. This co-locates most links to a
        target, so aggregating by target shuffles a few rows per target rather than one per link.
        """
        adjacency = self.packs().withColumnRenamed("via", "source")
        _, hot_links = self.hot_sources.split(self.rows, "source")

        def explode_links(df: DataFrame) -> DataFrame:
            links = _explode_packs(df.select(*source_df.columns, "targets", "ys"))
            return links.withColumnRenamed("y", "value")

        if self.source_blocks:
            partitioner = self.source_blocks.coarse()
            block_expr = f"pmod(hash(target), {partitioner.count})"
            singleton_lists = hot_links.selectExpr(
                "source", "array(target)", "array(value)", block_expr
            )
            partitioned = partitioner.send(
                partitioner.label(adjacency, "source").union(singleton_lists)
            )
            colocated_sources = partitioner.deliver(source_df, partitioned, "source")
            return explode_links(
                join_in_blocks(partitioned, colocated_sources, "source")
            )

        if self.hot_sources:
            # The table is read twice, which would double the query plan on every loop iteration.
            source_df = materialize(source_df)
        joined = explode_links(adjacency.join(source_df.hint("shuffle_hash"), "source"))
        if not self.hot_sources:
            return joined
        return joined.unionByName(
            salted_join(hot_links, source_df, "source", left_hot=self.hot_sources)
        )


class PathAggregate(Protocol):
    """A SQL aggregate over a path's intermediate node ``via`` and link values ``x`` and ``y``."""

    def of_paths(self) -> str:
        """Return SQL that aggregates a group of paths."""

    def of_parts(self, column: str) -> str:
        """Return SQL that merges the partial aggregates in ``column``."""

    def plus(self, column: str, hubs: str) -> str:
        """Return SQL that adds the paths in the arrays ``hubs``, ``xs`` and ``ys`` to ``column``.

        Null entries mark missing links.
        """


@dataclass(frozen=True)
class Sum:
    """The sum of a SQL expression over ``x`` and ``y``."""

    term: str
    data_type: str = "double"

    def of_paths(self) -> str:
        return f"sum(CAST({self.term} AS {self.data_type}))"

    def of_parts(self, column: str) -> str:
        return f"sum({column})"

    def plus(self, column: str, hubs: str) -> str:
        terms = (
            f"zip_with(xs, ys, (x, y) -> IF(x IS NULL OR y IS NULL, 0, {self.term}))"
        )
        return f"coalesce(aggregate({terms}, {column}, (a, b) -> a + b), {column})"


@dataclass(frozen=True)
class CollectPaths:
    """Collects paths into an unordered array of ``(via, x, y)``."""

    def of_paths(self) -> str:
        return "collect_list(struct(via, x, y))"

    def of_parts(self, column: str) -> str:
        return f"flatten(collect_list({column}))"

    def plus(self, column: str, hubs: str) -> str:
        paths = (
            f"transform({hubs}, (hub, i) -> struct(hub AS via, xs[i] AS x, ys[i] AS y))"
        )
        return f"concat({column}, filter({paths}, p -> p.x IS NOT NULL AND p.y IS NOT NULL))"


PathAggregates = Mapping[str, PathAggregate]

# A post-aggregation step, such as ranking. It is applied to parts of the result, each with all rows
# for its sources. A part with a block column is already partitioned, so ranking needs no shuffle.
Finalizer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class DetailTables:
    """Materialized lookup tables, one row per ``source`` or ``target``, used to enrich results.

    There are hundreds of results per source, so the lookup rows are moved instead of the results.
    Unmatched sources are dropped (inner join); unmatched targets get nulls (left join).
    """

    of_sources: DataFrame | None = None
    of_targets: DataFrame | None = None

    def of(self, sources: HotKeys) -> DetailTables:
        """Filter the source lookup table to the given sources."""
        if self.of_sources is None:
            return self
        return replace(self, of_sources=sources.split(self.of_sources, "source")[1])

    def added_to(self, df: DataFrame) -> DataFrame:
        """Enrich ``df`` with each lookup table whose join key it contains."""
        if self.of_sources is not None and "source" in df.columns:
            df = enrich(df, self.of_sources, "source", "inner")
        if self.of_targets is not None and "target" in df.columns:
            df = enrich(df, self.of_targets, "target")
        return df

    def added_in(
        self, partitioner: BlockPartitioner, aggregated: DataFrame, adjacency: DataFrame
    ) -> DataFrame:
        """Enrich results that are still in the blocks where ``adjacency`` was exploded."""
        if self.of_sources is not None:
            source_details = partitioner.send(
                partitioner.label(self.of_sources, "source")
            )
            aggregated = join_in_blocks(aggregated, source_details, "source")
        if self.of_targets is not None:
            block_targets = adjacency.select(
                BLOCK_COLUMN, F.explode("targets").alias("target")
            )
            target_details = partitioner.deliver(
                self.of_targets, block_targets, "target"
            )
            aggregated = join_in_blocks(
                aggregated, target_details, "target", how="left"
            )
        return aggregated


NO_DETAILS = DetailTables()


def with_path_count(aggregates: PathAggregates) -> PathAggregates:
    """Prepend a ``paths`` count to the given aggregates."""
    return {"paths": Sum("1", "bigint"), **aggregates}


def aggregate_path_rows(paths: DataFrame, aggregates: PathAggregates) -> DataFrame:
    """Aggregate ``(source, via, target, x, y)`` rows to ``(source, target, paths, *aggregates)``."""
    all_aggregates = with_path_count(aggregates).items()
    agg_exprs = [
        F.expr(aggregate.of_paths()).alias(name) for name, aggregate in all_aggregates
    ]
    return group_in_blocks(paths, "source", "target").agg(*agg_exprs)


def merge_partial_aggregates(
    partials: DataFrame, aggregates: PathAggregates
) -> DataFrame:
    """Merge the results of :func:`aggregate_path_rows` over disjoint sets of paths."""
    all_aggregates = with_path_count(aggregates).items()
    agg_exprs = [
        F.expr(aggregate.of_parts(name)).alias(name)
        for name, aggregate in all_aggregates
    ]
    return partials.groupBy("source", "target").agg(*agg_exprs)


def fold_paths(
    first_hop: Links,
    second_hop: Links,
    aggregates: PathAggregates,
    ascending: bool = False,
    details: DetailTables = NO_DETAILS,
    finish: Finalizer = without_block,
) -> DataFrame:
    """Return ``(source, target, paths, *aggregates)`` for all pairs connected by a two-hop path.

    ``ascending`` keeps only ``source < target``, which halves the work for a symmetric measure.
    Results are enriched with the columns from ``details``.
    """
    left = first_hop.rows.selectExpr(
        *get_block_columns(first_hop.rows), "source", "target AS via", "value AS x"
    )
    right = second_hop.rows.selectExpr("source AS via", "target", "value AS y")
    partitioner = first_hop.source_blocks
    hot_vias = second_hop.hot_sources

    def aggregate(paths: DataFrame) -> DataFrame:
        return aggregate_path_rows(
            paths.filter("source < target") if ascending else paths, aggregates
        )

    def join_with_salt(first_hop_df: DataFrame, second_hop_df: DataFrame) -> DataFrame:
        left_hot = first_hop.hot_targets
        return salted_join(
            first_hop_df,
            second_hop_df,
            "via",
            left_hot=left_hot,
            right_hot=hot_vias,
            expands=True,
        )

    non_hot_links, hot_source_links = first_hop.hot_sources.split(left, "source")
    if not partitioner:
        non_hot_links, hot_via_links = hot_vias.split(non_hot_links, "via")
        adjacency = second_hop.packs(ascending)
        non_hot_results = aggregate(
            _packed_paths(non_hot_links, adjacency, first_hop.hot_targets, ascending)
        )
        if not (first_hop.hot_sources or hot_vias):
            return finish(details.added_to(non_hot_results))
        hot_results = aggregate(
            join_with_salt(
                without_block(hot_source_links.unionByName(hot_via_links)), right
            )
        )
        if not hot_vias:
            return finish(details.added_to(non_hot_results)).unionByName(
                finish(details.added_to(hot_results))
            )
        return finish(
            details.added_to(
                merge_partial_aggregates(
                    without_block(non_hot_results).unionByName(hot_results), aggregates
                )
            )
        )

    def aggregate_in_blocks(
        blocks: BlockPartitioner,
        partitioned: DataFrame,
        adjacency: DataFrame,
        lookups: DetailTables,
    ) -> DataFrame:
        aggregated = aggregate(
            _explode_packs(join_in_blocks(partitioned, adjacency, "via"))
        )
        return lookups.added_in(blocks, aggregated, adjacency)

    workloads, hot_via_sources, oversized_sources = _estimate_source_workloads(
        non_hot_links, hot_vias
    )
    non_hot_links, oversized_source_links = oversized_sources.split(
        non_hot_links, "source"
    )
    non_hot_links, links_to_rebalance = hot_via_sources.split(non_hot_links, "source")
    partitioned = partitioner.place(non_hot_links, "source")
    adjacency = partitioner.deliver(
        second_hop.packs(),
        non_hot_links if get_block_columns(non_hot_links) else partitioned,
        "via",
    )
    results = [aggregate_in_blocks(partitioner, partitioned, adjacency, details)]

    if hot_via_sources:
        dedicated_blocks = partitioner.recut(workloads)
        first_hop_df = materialize(
            dedicated_blocks.label(without_block(links_to_rebalance), "source")
        )
        aggregated = aggregate_in_blocks(
            dedicated_blocks,
            dedicated_blocks.send(first_hop_df),
            second_hop.sent_to(dedicated_blocks, first_hop_df),
            details.of(hot_via_sources),
        )
        # Drop these block ids so downstream steps don't mistake them for the regular source blocks.
        results.append(without_block(aggregated))

    if first_hop.hot_sources or oversized_sources:
        first_hop_df, n_links = materialize_counted(
            without_block(hot_source_links.unionByName(oversized_source_links))
        )
        if n_links:
            second_hop_df = semi_join_on_key(right, first_hop_df, "via")
            n_tasks = block_count(
                first_hop_df.sparkSession,
                _path_count(first_hop_df, second_hop_df) / _PATHS_PER_LINK,
            )
            repartitioned = join_with_salt(first_hop_df, second_hop_df).repartition(
                n_tasks, "source", "target"
            )
            results.append(details.added_to(aggregate(repartitioned)))
    return reduce(DataFrame.unionByName, map(finish, results))


def _estimate_source_workloads(
    first_hop_df: DataFrame, hot_vias: HotKeys
) -> tuple[DataFrame | None, HotKeys, HotKeys]:
    """Estimate the workload, in equivalent links, of each source linked to a hot node.

    Returns ``(node, links)`` for the sources that fit in a block, their ids, and the ids of the
    oversized sources.
    """
    if not hot_vias:
        return None, NO_HOT_KEYS, NO_HOT_KEYS
    workloads = materialize(
        hot_vias.with_sizes(first_hop_df, "via", "size")
        .groupBy("source")
        .agg(F.count("*").alias("steps"), F.sum("size").alias("paths"))
        .filter("paths > 0")
        .selectExpr("source AS node", f"steps + paths DIV {_PATHS_PER_LINK} AS links")
    )
    fits_in_block = F.col("links") <= block_rows(first_hop_df.sparkSession)
    small_workloads = workloads.filter(fits_in_block)
    return (
        small_workloads,
        as_hot_keys(small_workloads, "node"),
        as_hot_keys(workloads.filter(~fits_in_block), "node"),
    )


def _path_count(first_hop_df: DataFrame, second_hop_df: DataFrame) -> float:
    """Return the number of paths a join on ``via`` would produce."""
    in_degrees = first_hop_df.groupBy("via").agg(
        F.count("*").cast("double").alias("entering")
    )
    degrees = second_hop_df.groupBy("via").count().join(in_degrees, "via")
    return degrees.agg(F.expr("sum(entering * count)")).first()[0] or 0


def paths_between(
    pairs: DataFrame, first_hop_df: DataFrame, first_hop: Links, reverse_links: Links
) -> list[DataFrame]:
    """Find the paths for the given ``(source, target)`` pairs using block-local joins.

    ``first_hop_df`` links a ``source`` to a ``via``; ``first_hop`` supplies the partitioner and hot
    keys for those sources. ``reverse_links`` point from targets to intermediate nodes. ``pairs``
    and ``first_hop_df`` must be materialized. Each path has the columns of both, plus its
    second-hop value ``y``. All paths for a pair are in the same returned DataFrame.
    """
    partitioner = first_hop.source_blocks
    hot_sources = first_hop.hot_sources
    non_hot_pairs, hot_source_pairs = hot_sources.split(pairs, "source")
    non_hot_pairs, hot_target_pairs = reverse_links.hot_sources.split(
        non_hot_pairs, "target"
    )
    partitioned = partitioner.place(non_hot_pairs, "source")
    adjacency = partitioner.deliver(
        reverse_links.packs().toDF("target", "vias", "ys"), partitioned, "target"
    )
    target_links = (
        join_in_blocks(partitioned, adjacency, "target")
        .selectExpr(*partitioned.columns, "ys", "posexplode(vias) AS (i, via)")
        .selectExpr(*partitioned.columns, "via", "ys[i] AS y")
    )
    source_links = partitioner.place(
        hot_sources.split(first_hop_df, "source")[0], "source"
    )
    non_hot_paths = join_in_blocks(target_links, source_links, "source", "via")
    if not (hot_sources or reverse_links.hot_sources):
        return [non_hot_paths]

    hot_pairs = materialize(hot_source_pairs.unionByName(hot_target_pairs))
    source_links = semi_join_on_key(without_block(first_hop_df), hot_pairs, "source")
    candidate_paths = salted_join(
        hot_pairs,
        source_links,
        "source",
        left_hot=hot_sources,
        right_hot=hot_sources,
        expands=True,
    )
    target_links = reverse_links.rows.selectExpr(
        "source AS target", "target AS via", "value AS y"
    )
    return [
        non_hot_paths,
        candidate_paths.join(
            semi_join_on_key(target_links, hot_pairs, "target"), ["via", "target"]
        ),
    ]


def _packed_paths(
    left: DataFrame, adjacency: DataFrame, left_hot: HotKeys, ascending: bool
) -> DataFrame:
    """Join first-hop links to adjacency lists and return the paths, partitioned by source."""
    joined = salted_join(left, adjacency, "via", left_hot=left_hot, expands=True)
    if ascending:
        # The lists are sorted, so only entries after the source's own need to be shuffled.
        slice_args = "CAST(array_position(targets, source) AS int) + 1, size(targets)"
        joined = joined.withColumns(
            {c: F.expr(f"slice({c}, {slice_args})") for c in ("targets", "ys")}
        )
    # Sorting by source keeps the aggregation's working set in the CPU cache.
    return _explode_packs(spread(joined, "source").sortWithinPartitions("source"))


def _explode_packs(df: DataFrame) -> DataFrame:
    """Explode each adjacency list into one row per ``target`` and its value ``y``."""
    passthrough_columns = [
        column for column in df.columns if column not in ("targets", "ys")
    ]
    # An inner explode would make Spark recompute every slice to check whether it is empty.
    return (
        df.selectExpr(
            *passthrough_columns, "ys", "posexplode_outer(targets) AS (i, target)"
        )
        .filter("i IS NOT NULL")
        .selectExpr(*passthrough_columns, "target", "ys[i] AS y")
    )
