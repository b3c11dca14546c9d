"""Exact set similarity join using Voronoi partitioning on the Jaccard distance metric.

Each region samples a few pivots and computes the distance from every set to each pivot. This finds
the pivots' own matches and assigns every other set to its nearest pivot. By the triangle
inequality, a set can match one assigned to another pivot only if that pivot is at most twice the
join radius farther away than its own. Sets in this window are replicated to that pivot's region,
and each new region is joined recursively until no pivot candidates remain (Jacox and Samet,
TODS 2008; Silva and Reed, SIGMOD 2012).

Spark splits regions that are too large for one task, in task-sized pages. The rest of the
recursion runs inside tasks. Large regions that splitting does not shrink fall back to a tiled
(block nested-loop) join.

Within a region, ``hosts`` flags the build side of the join and ``visits`` the probe side: every
host must be checked against every visitor. Initially, every set is on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmkin.llm.hashing import mix_bits
from filmkin.llm.tasks import Batches, map_batches
from filmkin.operators.ranking import top_n_per_group
from filmkin.operators.skew import enrich
from filmkin.workspace import materialize_with, spill, spread

# Fixed overhead added to each set's size, which bounds the number of small sets per task.
_BASE_SET_WEIGHT = 256

# Spark splits a region again only if it has at most this fraction of its parent's weight.
_SHRINK_THRESHOLD = 0.75

# Widens every window enough to absorb floating-point error in the distances.
_TOLERANCE = 1e-9

_ROUTED_SCHEMA = (
    "parent bigint, parent_weight bigint, id bigint, weight bigint, elements array<bigint>,"
    " places array<struct<cell: bigint, hosts: boolean, visits: boolean>>,"
    " links array<struct<a: bigint, b: bigint, similarity: double>>"
)


@dataclass(frozen=True)
class VoronoiJoin:
    """Finds pairs of sets whose Jaccard similarity is at least ``threshold``.

    With ``connect_only``, sets already in the same connected component are not compared, so a
    cluster of near-duplicates costs little more than one pass. A task processes about
    ``task_elements`` elements at a time; neither that nor the number of ``pivots`` affects which
    sets are linked.
    """

    threshold: Fraction
    connect_only: bool = False
    pivots: int = 8
    task_elements: int = 1 << 19

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.pivots, self.task_elements) < 1:
            raise ValueError(
                "a join needs a threshold in (0, 1], a pivot and room for an element"
            )

    def links(self, sets: DataFrame) -> DataFrame:
        """Return ``(a, b, similarity)`` for similar sets in the same ``region``; pairs may repeat.

        ``sets`` is a materialized ``(region, id, size, elements)`` table of non-empty sets. With
        ``connect_only``, the edges give the same connected components as the full result, and
        ``similarity`` is null.
        """
        members = sets.selectExpr(
            "region",
            "CAST(NULL AS bigint) AS parent_weight",
            "id",
            f"size + {_BASE_SET_WEIGHT}L AS weight",
            "elements",
            "true AS hosts",
            "true AS visits",
        )
        pivot_links, tiles = [], []
        for level in count():
            plans, n_splits = self._plans(members)
            planned = enrich(members, plans, "region").fillna(
                {"idle": False, "split": False}
            )
            tiles.append(self._tiles(planned.filter("NOT idle AND NOT split")))
            if not n_splits:
                break
            pages = self._pages(planned.filter("split"), level)
            routed = spill(map_batches(pages, self._route_pages, _ROUTED_SCHEMA))
            pivot_links.append(routed.select(F.inline("links")))
            assigned = routed.select("*", F.inline("places"))
            members = assigned.withColumn("region", F.xxhash64("parent", "cell"))[
                members.columns
            ]

        tile_sets = _collect_member_sets(
            reduce(DataFrame.unionByName, tiles), "region", "tile"
        )
        tile_links = map_batches(
            tile_sets, self._join_tiles, "a bigint, b bigint, similarity double"
        )
        return reduce(DataFrame.unionByName, pivot_links, tile_links)

    def _plans(self, members: DataFrame) -> tuple[DataFrame, int]:
        """Return a plan for each oversized or idle region, and the number of regions to split."""

        def count_pages(weight: Column) -> Column:
            return F.least(F.ceil(F.sum(weight) / self.task_elements), F.count(weight))

        weight = F.col("weight")
        region_stats = members.groupBy("region").agg(
            F.sum(weight).alias("region_weight"),
            count_pages(weight).alias("pages"),
            count_pages(F.when(F.col("hosts"), weight)).alias("host_pages"),
            count_pages(F.when(F.col("visits"), weight)).alias("visitor_pages"),
            F.expr("NOT (any(hosts) AND any(visits)) AS idle"),
            F.expr(
                f"(sum(weight) > {_SHRINK_THRESHOLD} * max(parent_weight)) IS NOT TRUE AS shrunk"
            ),
        )
        should_split = F.expr("NOT idle AND shrunk AND host_pages > 1")
        plans = (
            region_stats.filter("idle OR pages > 1")
            .withColumn("split", should_split)
            .drop("shrunk")
        )
        materialized, metrics = materialize_with(plans, splits=F.count_if("split"))
        return materialized, metrics["splits"]

    def _pages(self, members: DataFrame, level: int) -> DataFrame:
        """Hash-partition each region's sets into pages, replicating its pivots to every page."""
        order = [F.xxhash64(F.lit(level), "id"), "id"]
        pivots = top_n_per_group(
            members.filter("hosts"), ["region"], order, self.pivots
        )
        replicated_pivots = pivots.withColumn(
            "page", F.expr("explode(sequence(0L, pages - 1))")
        )
        paged = members.withColumn("page", F.expr("pmod(xxhash64(id), pages)"))
        combined = replicated_pivots.unionByName(paged, allowMissingColumns=True)
        keys = ("region", "region_weight", "page")
        return _collect_member_sets(
            combined.select(*keys, "id", "elements", "hosts", "visits", "rank"), *keys
        )

    @staticmethod
    def _tiles(members: DataFrame) -> DataFrame:
        """Replicate each host across a row of its region's tile grid, and each visitor down a column."""
        assigned = members.fillna({"host_pages": 1, "visitor_pages": 1}).selectExpr(
            "*",
            "IF(hosts, pmod(xxhash64(id), host_pages), NULL) AS own_row",
            "IF(visits, pmod(xxhash64('column', id), visitor_pages), NULL) AS own_column",
        )
        # By symmetry, two hosts that are also visitors only need to be compared in the later row.
        last_row = "coalesce(own_row, host_pages - 1)"
        row_expr = f"explode(sequence(IF(visits, 0L, own_row), {last_row}))"
        column_expr = "explode(IF(i = own_row, sequence(0L, visitor_pages - 1), array(own_column)))"
        return (
            assigned.withColumn("i", F.expr(row_expr))
            .withColumn("j", F.expr(column_expr))
            .selectExpr(
                "region",
                "i * visitor_pages + j AS tile",
                "id",
                "elements",
                "i <=> own_row AS hosts",
                "j <=> own_column AS visits",
            )
        )

    def _route_pages(self, batches: Batches) -> Batches:
        for batch in batches:
            for region, weight, page in zip(
                batch["region"], batch["region_weight"], batch["sets"]
            ):
                members, n_pivots = _order_pivots_first(page.values)
                local_join = _LocalJoin(self, members)
                hosts, visits = local_join.route(
                    local_join.everyone, np.arange(n_pivots)
                )
                rows, cells = np.nonzero(hosts | visits)
                assignments = {
                    "cell": cells,
                    "hosts": hosts[rows, cells],
                    "visits": visits[rows, cells],
                }
                links, n_sets = local_join.links(), len(members)
                yield pa.record_batch(
                    {
                        "parent": pa.repeat(region, n_sets),
                        "parent_weight": pa.repeat(weight, n_sets),
                        "id": local_join.ids,
                        "weight": local_join.sizes + _BASE_SET_WEIGHT,
                        "elements": members.field("elements"),
                        "places": _lists(pa.record_batch(assignments), rows, n_sets),
                        "links": _lists(links, np.zeros(len(links), int), n_sets),
                    }
                )

    def _join_tiles(self, batches: Batches) -> Batches:
        for batch in batches:
            for tile in batch["sets"]:
                local_join = _LocalJoin(self, tile.values)
                local_join.join()
                yield local_join.links()


def _collect_member_sets(members: DataFrame, *keys: str) -> DataFrame:
    member = F.struct(*(column for column in members.columns if column not in keys))
    grouped = (
        spread(members, *keys).groupBy(*keys).agg(F.collect_list(member).alias("sets"))
    )
    return grouped.filter(F.size("sets") > 1)


def _order_pivots_first(page: pa.StructArray) -> tuple[pa.StructArray, int]:
    """Return a page's deduplicated sets, with pivots first in rank order, and the pivot count."""
    ordered = page.take(pc.sort_indices(page.field("rank")))
    _, first_indices = np.unique(ordered.field("id").to_numpy(), return_index=True)
    return ordered.take(np.sort(first_indices)), pc.count(page.field("rank")).as_py()


def _lists(
    entries: pa.RecordBatch, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1))
    return pa.ListArray.from_arrays(offsets, entries.to_struct_array())


class _Region(NamedTuple):
    rows: np.ndarray
    hosts: np.ndarray
    visits: np.ndarray


class _LocalJoin:
    """In-memory join of one page or tile, holding its sets as bitsets and the matches found."""

    def __init__(self, config: VoronoiJoin, members: pa.StructArray):
        self._join = config
        self.ids = members.field("id").to_numpy()
        self.sizes = (
            pc.list_value_length(members.field("elements")).to_numpy().astype(np.int64)
        )
        role_masks = (
            members.field(role).to_numpy(zero_copy_only=False)
            for role in ("hosts", "visits")
        )
        self.everyone = _Region(np.arange(len(members)), *role_masks)
        self._bits = _build_shared_bitsets(
            members.field("elements").flatten().to_numpy(), self.sizes
        )
        self._family = np.arange(len(members))
        self._pairs = [(self.ids[:0], self.ids[:0], np.zeros(0))]

    def join(self) -> None:
        """Split regions until every host has been a pivot or has no visitors left to compare."""
        hashes = mix_bits(self.ids.view(np.uint64))
        pending = [self.everyone]
        while pending:
            region = pending.pop()
            components = self._family[region.rows]
            host_indices = np.flatnonzero(region.hosts)
            if not len(host_indices) or (components == components[0]).all():
                continue
            pivots = host_indices[
                np.argsort(hashes[region.rows[host_indices]])[: self._join.pivots]
            ]
            pending.extend(_iter_regions(region.rows, *self.route(region, pivots)))

    def route(
        self, region: _Region, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Record the pivots' matches and return set-by-cell host and visitor masks for the rest.

        Each pivot has two cells: a core cell for sets that match it and an outer cell for the others.
        """
        distances, is_match = self._measure(region, pivots)
        radius = float(1 - self._join.threshold)
        indices = np.arange(len(distances))
        # Break ties round-robin to balance sets across equidistant pivots.
        priorities = (indices[:, None] + np.arange(len(pivots))) % len(pivots)
        min_distance = distances.min(axis=1, keepdims=True)
        nearest = np.where(distances == min_distance, priorities, -1).argmax(axis=1)
        assigned_cell = np.where(
            is_match[indices, nearest], nearest, nearest + len(pivots)
        )[:, None]

        in_window = distances <= min_distance + 2 * radius + _TOLERANCE
        near_core = distances <= 2 * radius + _TOLERANCE
        if self._join.connect_only:
            components = self._family[region.rows]
            near_core &= components[:, None] != components[pivots]
        cells = np.arange(2 * len(pivots))
        hosts = region.hosts[:, None] & (cells == assigned_cell)
        visits = region.visits[:, None] & np.hstack([near_core, in_window])
        if region.visits[region.hosts].all():
            # Matching hosts lie in each other's window, so replicating in one direction is enough.
            visits &= ~region.hosts[:, None] | (cells >= assigned_cell)
        hosts[pivots] = visits[pivots] = False
        return hosts, visits

    def links(self) -> pa.RecordBatch:
        """Return the pairs found so far or, with ``connect_only``, edges to each component's root."""
        if self._join.connect_only:
            non_roots = np.flatnonzero(self._family != self.everyone.rows)
            a = self.ids[non_roots]
            b = self.ids[self._family[non_roots]]
            similarity = pa.nulls(len(non_roots), pa.float64())
        else:
            a, b, similarity = map(np.concatenate, zip(*self._pairs))
        endpoints = {"a": np.minimum(a, b), "b": np.maximum(a, b)}
        return pa.record_batch({**endpoints, "similarity": similarity})

    def _measure(
        self, region: _Region, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Record the pivots' matches and return the set-to-pivot distances and match mask."""
        rows = region.rows
        threshold = self._join.threshold
        bits, sizes = self._bits[rows], self.sizes[rows]
        overlaps = [
            np.bitwise_count(bits & bits[pivot]).sum(1, np.int64) for pivot in pivots
        ]
        intersection_sizes = np.column_stack(overlaps)
        intersection_sizes[pivots, np.arange(len(pivots))] = sizes[pivots]
        union_sizes = sizes[:, None] + sizes[pivots] - intersection_sizes
        is_match = (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        similarities = intersection_sizes / union_sizes
        if self._join.connect_only:
            for pivot_matches in is_match.T:
                to_merge = np.zeros(len(self._family), bool)
                to_merge[self._family[rows[pivot_matches]]] = True
                self._family[to_merge[self._family]] = to_merge.argmax()
        else:
            ids = self.ids[rows]
            a, b = np.nonzero(is_match & (ids[:, None] != ids[pivots]))
            self._pairs.append((ids[a], ids[pivots[b]], similarities[a, b]))
        return 1 - similarities, is_match


def _iter_regions(
    rows: np.ndarray, hosts: np.ndarray, visits: np.ndarray
) -> Iterator[_Region]:
    for cell in np.flatnonzero(hosts.any(axis=0) & visits.any(axis=0)):
        in_cell = hosts[:, cell] | visits[:, cell]
        yield _Region(rows[in_cell], hosts[in_cell, cell], visits[in_cell, cell])


def _build_shared_bitsets(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode each set as a row of 64-bit words, with one bit per element found in multiple sets."""
    _, codes, counts = np.unique(elements, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    mask = is_shared[codes]
    positions = (np.cumsum(is_shared) - 1)[codes[mask]].astype(np.uint64)
    bits = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    word_indices = np.arange(len(sizes)).repeat(sizes)[mask] * bits.shape[1] + (
        positions >> 6
    ).astype(int)
    np.add.at(bits.ravel(), word_indices, np.uint64(1) << (positions & 63))
    return bits
