"""Exact path aggregation that avoids enumerating paths through the hottest intermediate nodes.

The number of paths through a hub, such as a popular movie between two users or a guest account
between a user and a movie, grows quadratically. Salting distributes that work but does not reduce
it. Instead, each node gets a short *hub profile*: its link values to the few hubs, null where it
has no link. Candidate pairs are generated through non-hub nodes, and their aggregates are completed
from the two profiles. This leaves the pairs connected only by hubs, and most queries need few or
none of those.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmkin.operators.blocks import get_block_columns, without_block
from filmkin.operators.paths import (
    NO_DETAILS,
    DetailTables,
    Finalizer,
    PathAggregates,
    Links,
    fold_paths,
    merge_partial_aggregates,
    aggregate_path_rows,
    with_path_count,
)
from filmkin.operators.ranking import (
    PAGE_SIZE,
    join_top_queue_members,
    with_group_position,
    top_n_per_group,
)
from filmkin.operators.skew import (
    MAX_BROADCAST_BYTES,
    MAX_HUBS,
    find_hot_keys,
    as_hot_keys,
    materialize_measured,
    salted_join,
)
from filmkin.workspace import materialize, materialize_counted, materialize_with

# Use queues only if they prune at least this fraction of their members.
_WORTH_QUEUEING = 0.1

# Members per page for queues that are read in full.
_LONG_PAGE = 2_048


@dataclass(frozen=True)
class Hubs:
    """A small set of intermediate nodes, hottest first, with their second-hop out-degrees."""

    sizes: Mapping[int, int]

    def __len__(self) -> int:
        return len(self.sizes)

    @property
    def sql(self) -> str:
        """The hub ids as a SQL array literal."""
        return f"array({', '.join(f'{hub}L' for hub in self.sizes)})"

    def include(self, column: str) -> Column:
        """Return a predicate that is true where ``column`` is a hub id."""
        return F.col(column).isin(*self.sizes)

    def profiles(self, links: Links) -> DataFrame:
        """Return ``(source, profile)`` for every source with a link to a hub."""
        values_sql = ", ".join(
            f"max(IF(target = {hub}L, value, NULL))" for hub in self.sizes
        )
        hub_links = links.rows.filter(self.include("target"))
        return hub_links.groupBy("source").agg(
            F.expr(f"array({values_sql})").alias("profile")
        )

    def links_of(self, profiles: DataFrame) -> DataFrame:
        """Explode ``(source, profile)`` rows back into source-to-hub links."""
        return (
            profiles.select("source", F.posexplode("profile").alias("i", "value"))
            .filter("value IS NOT NULL")
            .selectExpr("source", f"{self.sql}[i] AS target", "value")
        )

    def removed_from(self, first: Links, second: Links) -> tuple[Links, Links]:
        """Return both hops without the links to and from the hubs."""
        non_hub_second = second.with_rows(second.rows.filter(~self.include("source")))
        return (
            first.with_rows(first.rows.filter(~self.include("target"))),
            replace(non_hub_second, hot_sources=second.hot_sources.without(self.sizes)),
        )

    def fold_around(
        self,
        first: Links,
        second: Links,
        aggregates: PathAggregates,
        min_paths: int = 1,
        ascending: bool = False,
        finish: Finalizer = without_block,
    ) -> DataFrame:
        """Return :func:`fold_paths` rows with at least ``min_paths`` paths, not all through hubs."""
        add_hub_paths = self.completion(first, second, aggregates, min_paths)
        hops = self.removed_from(first, second)
        return _aggregate_and_finalize(
            lambda pairs: finish(add_hub_paths(pairs)), *hops, aggregates, ascending
        )

    def complete(
        self,
        pairs: DataFrame,
        deferred_links: Links,
        second: Links,
        aggregates: PathAggregates,
        min_paths: int,
    ) -> DataFrame:
        """Add the paths that start with a deferred link to a hub to each pair's aggregates."""
        return self.completion(deferred_links, second, aggregates, min_paths)(pairs)

    def completion(
        self,
        deferred_links: Links,
        second: Links,
        aggregates: PathAggregates,
        min_paths: int,
    ) -> Finalizer:
        """Return a finalizer that applies :meth:`complete` to each batch of pairs."""
        join_source_profiles = self._profile_join(deferred_links, "source", "xs")
        join_target_profiles = self._profile_join(second.reversed(), "target", "ys")
        all_aggregates = with_path_count(aggregates)
        total_exprs = [
            f"{aggregate.plus(name, self.sql)} AS {name}"
            for name, aggregate in all_aggregates.items()
        ]
        can_reach_min_paths = (
            f"paths >= {min_paths} OR paths + {_link_count('xs')} >= {min_paths}"
        )

        def add_hub_paths(pairs: DataFrame) -> DataFrame:
            candidates = join_source_profiles(
                pairs.filter(f"paths + {len(self)} >= {min_paths}")
            ).filter(can_reach_min_paths)
            completed = join_target_profiles(candidates).selectExpr(
                *get_block_columns(pairs), "source", "target", *total_exprs
            )
            return (
                completed.filter(f"paths >= {min_paths}")
                if min_paths > 1
                else completed
            )

        return add_hub_paths

    def _profile_join(self, links: Links, end: str, output_col: str) -> Finalizer:
        """Return a finalizer that joins hub profiles on the ``end`` column.

        For blocked links, profiles are broadcast if small enough, so pairs stay in their blocks.
        """
        profiles = self.profiles(links).toDF(end, output_col)
        if links.source_blocks:
            profiles, count = materialize_counted(profiles)
            # Each row takes one 8-byte word per hub, plus five for its id and headers.
            if 8 * (len(self) + 5) * count <= MAX_BROADCAST_BYTES:
                return lambda pairs: pairs.join(F.broadcast(profiles), end, "left")
        return lambda pairs: salted_join(
            pairs, profiles, end, "left", left_hot=links.hot_sources
        )


def _aggregate_and_finalize(
    finish: Finalizer,
    first: Links,
    second: Links,
    aggregates: PathAggregates,
    ascending: bool,
) -> DataFrame:
    """Aggregate paths, applying ``finish`` per batch for blocked links or else to the full result."""
    if first.source_blocks:
        return fold_paths(first, second, aggregates, ascending, finish=finish)
    return finish(fold_paths(first, second, aggregates, ascending))


def _link_count(profile_col: str) -> str:
    return f"array_size(array_compact({profile_col}))"


def aggregate_paths_with_min_count(
    first: Links,
    second: Links,
    aggregates: PathAggregates,
    min_paths: int,
    ascending: bool = False,
    finish: Finalizer = without_block,
) -> DataFrame:
    """Return the rows of :func:`fold_paths` that have at least ``min_paths`` paths.

    Each source's ``min_paths - 1`` hottest links to hot nodes are excluded from candidate
    generation: a pair that meets the threshold must have another path, and is found through that
    one. This is the prefix filter of Chaudhuri, Ganti and Kaushik (ICDE 2006). It works for any
    number of hot nodes.
    """
    hot_nodes = second.hot_sources
    hubs = Hubs(second.hot_sources.hubs)

    def filter_and_finalize(pairs: DataFrame) -> DataFrame:
        return finish(pairs.filter(f"paths >= {min_paths}"))

    if not hot_nodes or min_paths < 2:
        return _aggregate_and_finalize(
            filter_and_finalize, first, second, aggregates, ascending
        )
    if hot_nodes.count == len(hubs) < min_paths:
        return hubs.fold_around(first, second, aggregates, min_paths, ascending, finish)

    non_hot_links, hot_links = hot_nodes.split(first.rows, "target")
    sized_links = hot_nodes.with_sizes(hot_links, "target", "size")
    hottest_links = top_n_per_group(
        sized_links, ["source"], [F.desc("size"), "target"], min_paths - 1
    )
    deferred_links = first.with_rows(materialize(hottest_links))
    prefix_links = non_hot_links.unionByName(
        hot_links.join(deferred_links.rows, ["source", "target"], "left_anti")
    )
    search_args = first.with_rows(prefix_links), second, aggregates, ascending
    if hot_nodes.count == len(hubs):
        add_hub_paths = hubs.completion(deferred_links, second, aggregates, min_paths)
        return _aggregate_and_finalize(
            lambda pairs: finish(add_hub_paths(pairs)), *search_args
        )
    return finish(
        complete_by_lookup(
            fold_paths(*search_args), deferred_links, second, aggregates, min_paths
        )
    )


def complete_by_lookup(
    partial_pairs: DataFrame,
    deferred_links: Links,
    second: Links,
    aggregates: PathAggregates,
    min_paths: int,
) -> DataFrame:
    """Like :meth:`Hubs.complete`, but use a join to support deferred links to any node."""
    deferred_counts = deferred_links.rows.groupBy("source").agg(
        F.count("*").alias("spare")
    )
    with_counts = salted_join(
        partial_pairs,
        deferred_counts,
        "source",
        "left",
        left_hot=deferred_links.hot_sources,
    )
    candidates = with_counts.filter(f"paths + coalesce(spare, 0) >= {min_paths}").drop(
        "spare"
    )
    pairs, (hot_sources,) = materialize_measured(candidates, "source")

    first_hops = deferred_links.rows.selectExpr("source", "target AS via", "value AS x")
    lookups = salted_join(
        pairs.select("source", "target"),
        first_hops,
        "source",
        left_hot=hot_sources,
        right_hot=deferred_links.hot_sources,
        expands=True,
    )
    second_hops = second.rows.selectExpr("source AS via", "target", "value AS y")
    partial_aggregates = pairs.unionByName(
        aggregate_path_rows(lookups.join(second_hops, ["via", "target"]), aggregates)
    )
    return merge_partial_aggregates(partial_aggregates, aggregates).filter(
        f"paths >= {min_paths}"
    )


def same_profile(profiles: DataFrame) -> DataFrame:
    """Assign the same ``queue`` key to targets with identical hub profiles."""
    return profiles.withColumn("queue", F.col("profile").cast("string"))


@dataclass(frozen=True)
class TopKSpec:
    """Describes how the caller of :func:`aggregate_top_k_paths` ranks each source's targets.

    The caller keeps ``length`` targets, or all of them if ``length`` is ``None``, and breaks ties
    by applying ``tie_break`` to the id column. ``alike`` adds a string ``queue`` key to
    ``(target, profile)`` such that targets in the same queue tie for every source that reaches
    them only through hubs.
    """

    length: int | None
    tie_break: Callable[[str], Column] = F.asc
    alike: Callable[[DataFrame], DataFrame] = same_profile


def aggregate_top_k_paths(
    first: Links,
    second: Links,
    aggregates: PathAggregates,
    shortlist: TopKSpec,
    min_paths: int = 1,
    details: DetailTables = NO_DETAILS,
    finish: Finalizer = without_block,
) -> DataFrame:
    """Return a subset of :func:`aggregate_paths_with_min_count` containing each source's top k.

    Targets with the same hub profile form a queue, sorted in tie-break order. They all score the
    same for a source that reaches them only through hubs, so only a prefix of the queue can enter
    its top k: ``shortlist.length`` members, plus one for each member also reached by a non-hub path.
    """

    def enrich_and_finalize(pairs: DataFrame) -> DataFrame:
        return finish(details.added_to(pairs))

    def aggregate_without_queues() -> DataFrame:
        if min_paths == 1:
            return fold_paths(first, second, aggregates, details=details, finish=finish)
        return aggregate_paths_with_min_count(
            first, second, aggregates, min_paths, finish=enrich_and_finalize
        )

    hubs = _select_expensive_hubs(first, second)
    if len(hubs) < min_paths:
        return aggregate_without_queues()

    has_enough_hubs = f"{_link_count('profile')} >= {min_paths}"
    target_profiles = (
        hubs.profiles(second.reversed())
        .toDF("target", "profile")
        .filter(has_enough_hubs)
    )
    members, prunable_fraction = _assign_queue_positions(target_profiles, shortlist)
    if prunable_fraction < _WORTH_QUEUEING:
        return aggregate_without_queues()

    source_profiles = materialize(hubs.profiles(first).filter(has_enough_hubs))
    other_links, profiled_links = map(
        first.with_rows,
        as_hot_keys(source_profiles, "source").split(first.rows, "source"),
    )
    if min_paths == 1:
        hops = hubs.removed_from(other_links, second)
        other_pairs = fold_paths(*hops, aggregates, details=details, finish=finish)
    else:
        other_pairs = hubs.fold_around(
            other_links, second, aggregates, min_paths, finish=enrich_and_finalize
        )
    reachable_second = (
        second.reached_by(profiled_links) if first.source_blocks else second
    )
    direct_pairs = materialize(
        hubs.fold_around(profiled_links, reachable_second, aggregates, min_paths)
    )

    hub_links = Links(hubs.links_of(source_profiles), hot_targets=first.hot_targets)
    queue_aggregates = _aggregate_per_queue(
        hubs, hub_links, members, aggregates
    ).filter(f"paths >= {min_paths}")
    hub_only_pairs = _top_queue_members(
        queue_aggregates, members, direct_pairs, shortlist.length, details
    )
    return other_pairs.unionByName(
        finish(details.added_to(direct_pairs).unionByName(hub_only_pairs))
    )


def _aggregate_per_queue(
    hubs: Hubs, hub_links: Links, members: DataFrame, aggregates: PathAggregates
) -> DataFrame:
    """Aggregate hub paths per source and queue, representing each queue by its first member."""
    queue_heads = members.filter("position = 1")
    head_links = Links.measure(
        hubs.links_of(queue_heads.selectExpr("target AS source", "profile"))
    )
    aggregated = fold_paths(hub_links, head_links.reversed(), aggregates).join(
        queue_heads, "target"
    )
    return aggregated.select("source", "queue", "group_size", "paths", *aggregates)


def _top_queue_members(
    queue_aggregates: DataFrame,
    members: DataFrame,
    direct_pairs: DataFrame,
    length: int | None,
    details: DetailTables,
) -> DataFrame:
    """Return, per source and queue, at least the first ``length`` members not in ``direct_pairs``.

    Rows are generated in the last step, page by page, to avoid holding or shuffling whole queues.
    """
    depth_sql = (
        f"least(group_size, coalesce(count, 0) + {length})" if length else "group_size"
    )
    positions = members.select("queue", "position", "target")
    excluded = materialize(
        direct_pairs.join(positions, "target").select("source", "queue", "position")
    )
    requests = (
        queue_aggregates.join(
            excluded.groupBy("source", "queue").count(), ["source", "queue"], "left"
        )
        .withColumn("depth", F.expr(depth_sql))
        .drop("group_size", "count")
    )
    requests = details.added_to(requests)
    positions = details.added_to(positions)
    page_size = PAGE_SIZE if length else _LONG_PAGE
    return join_top_queue_members(
        requests, positions, "queue", excluded, page_size
    ).drop("queue", "position")


def _select_expensive_hubs(first: Links, second: Links) -> Hubs:
    """Return the hot intermediate nodes with the most paths, or none if enumeration is cheaper."""
    candidates = Hubs({**first.hot_targets.hubs, **second.hot_sources.hubs})
    if not candidates:
        return candidates
    incoming_links = first.rows.selectExpr("target AS via", "false AS leaves")
    top_hubs = (
        incoming_links.union(second.rows.selectExpr("source", "true"))
        .filter(candidates.include("via"))
        .groupBy("via")
        .agg(
            F.count_if("leaves").alias("size"),
            F.expr("double(count_if(NOT leaves)) AS fans"),
        )
        .selectExpr("via", "size", "size * fans AS paths")
        .filter("paths > 0")
        .orderBy(F.desc("paths"), "via")
        .take(MAX_HUBS)
    )
    exceeds_threshold = sum(hub.paths for hub in top_hubs) > second.hot_sources.limit**2
    return Hubs({hub.via: hub.size for hub in top_hubs} if exceeds_threshold else {})


def _assign_queue_positions(
    targets: DataFrame, shortlist: TopKSpec
) -> tuple[DataFrame, float]:
    """Return the targets with their queue positions, and the fraction ranked beyond the top k.

    If there is no top-k limit, the fraction counts the targets beyond the first page.
    """
    keyed_targets = materialize(shortlist.alike(targets))
    (hot_queues,) = find_hot_keys(keyed_targets, ["queue"])
    members, metrics = materialize_with(
        with_group_position(
            keyed_targets, "queue", [shortlist.tie_break("target")], hot_queues
        ),
        waiting=F.expr(f"avg(int(position > {shortlist.length or PAGE_SIZE}))"),
    )
    return members, metrics["waiting"] or 0.0
