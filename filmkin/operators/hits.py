"""Top-k neighbor search for data with many hot movies (hits) and no minimum overlap.

Without a minimum overlap, any rater of a user's hot movies is a candidate neighbor, so the number
of pairs grows quadratically. Two observations prune nearly all of them.

* Raters tie if they share exactly the same *combination* of hot movies with a user and rated them
  identically. They form an ordered tie group (a *queue*), of which only the first few are fetched.
  Raters who share more movies are found under a longer combination, which has far fewer raters.
  Combinations are extended in ascending order of popularity until it is cheaper to compare all
  their raters.
* The results so far give each user a threshold (``floor``): the minimum overlap another candidate
  needs to enter their top k. Pairs that share a non-hot movie are therefore processed first and
  queues last, and each stage prunes candidates that cannot reach the threshold.

As in :mod:`filmkin.operators.paths`, users are sources and targets; movies are intermediate nodes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmkin.functions.arrays import collect_sorted_structs
from filmkin.operators.hubs import complete_by_lookup
from filmkin.operators.paths import (
    PathAggregates,
    Links,
    fold_paths,
    aggregate_path_rows,
)
from filmkin.operators.ranking import top_n_per_group
from filmkin.operators.skew import (
    HotKeys,
    materialize_measured,
    salted_join,
    semi_join_on_key,
)
from filmkin.workspace import materialize, materialize_counted, run_concurrently

_PAIR_COLUMNS = ["source", "target"]

# Users with more hot movies than this have too many combinations and are joined per movie instead.
_MAX_HITS = 32

# Split a combination only if at most this fraction of its work would remain.
_SHRINK_THRESHOLD = 0.75


def aggregate_paths_with_decreasing_threshold(
    first: Links,
    second: Links,
    aggregates: PathAggregates,
    length: int,
    get_thresholds: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return a subset of :func:`fold_paths` rows containing each source's top ``length`` targets.

    ``get_thresholds`` maps the results so far to ``(source, floor)``: a target with fewer paths
    cannot be among the top targets. If two targets' paths pass through the same nodes and end in
    the same values (or the same sign, for a single path), the smaller id must rank higher.
    """
    hot_nodes = second.hot_sources
    non_hot_first, hot_first = map(
        first.with_rows, hot_nodes.split(first.rows, "target")
    )
    non_hot_second, hot_second = hot_nodes.split(second.rows, "source")
    target_links = second.with_rows(materialize(hot_second)).reversed()
    workloads, n_targets = materialize_counted(
        _hot_node_workloads(target_links, hot_nodes)
    )
    heavy_target_links, light_target_links = _split_links_by_source(
        target_links, workloads.filter(f"hits > {_MAX_HITS}")
    )

    # A source that shares two hot nodes with the average target would match most targets anyway.
    dense_sources = _hot_node_workloads(hot_first, hot_nodes).filter(
        f"hits > {_MAX_HITS} OR reach > {2 * n_targets}"
    )
    dense_sources = materialize(dense_sources)
    dense_pairs = fold_paths(
        _split_links_by_source(first, dense_sources)[0], second, aggregates
    )
    deferred_links = first.with_rows(
        materialize(_split_links_by_source(hot_first, dense_sources)[1].rows)
    )

    partial_pairs = fold_paths(
        _split_links_by_source(non_hot_first, dense_sources)[1],
        Links(non_hot_second),
        aggregates,
    )
    direct_pairs = materialize(
        complete_by_lookup(
            partial_pairs, deferred_links, target_links.reversed(), aggregates, 1
        )
    )

    sources = (
        _hot_node_maps(deferred_links, hot_nodes)
        .join(get_thresholds(direct_pairs), "source", "left")
        .fillna({"floor": 1})
    )
    search = _HotNodeSearch(
        materialize(sources.filter("size(hits) >= floor")),
        materialize(
            _hot_node_maps(light_target_links, hot_nodes).withColumn("floor", F.lit(1))
        ),
        length,
    )
    exhaustive_join, queue_join = search.plan()
    heavy_pairs = fold_paths(
        _split_links_by_source(deferred_links, search.fans)[0],
        heavy_target_links.reversed(),
        aggregates,
    )
    hot_pairs = aggregate_path_rows(
        search.all_paths(exhaustive_join), aggregates
    ).unionByName(heavy_pairs)
    candidates = direct_pairs.unionByName(
        materialize(hot_pairs.join(direct_pairs, _PAIR_COLUMNS, "left_anti"))
    )

    requests = queue_join.asked.join(get_thresholds(candidates), "source", "left")
    queue_join = queue_join._replace(
        asked=requests.filter("size(combo) >= coalesce(floor, 1)")
    )
    queue_pairs = aggregate_path_rows(
        search.first_paths(queue_join, direct_pairs), aggregates
    )
    return dense_pairs.unionByName(candidates).unionByName(queue_pairs)


class _CombinationJoin(NamedTuple):
    """The source (``asked``) and target (``offered``) sides of a join on hot-node combinations.

    Rows are ``(source, parent, combo, marks, spare)``. ``parent`` is ``combo`` without its last
    node, and ``spare`` counts the source's hot nodes that are hotter than that node.
    """

    asked: DataFrame
    offered: DataFrame

    def split(
        self, combos: HotKeys, column: str = "combo"
    ) -> tuple[_CombinationJoin, _CombinationJoin]:
        """Split both sides into ``(unmatched, matched)`` by whether ``column`` is in ``combos``."""
        return tuple(
            map(_CombinationJoin, *(combos.split(side, column) for side in self))
        )

    def plus(self, other: _CombinationJoin) -> _CombinationJoin:
        """Union each side with the corresponding side of ``other``."""
        return _CombinationJoin(*map(DataFrame.unionByName, self, other))


@dataclass(frozen=True)
class _HotNodeSearch:
    """Matches sources (``fans``) to targets (``raters``) through shared hot nodes.

    Both are materialized DataFrames with columns ``(source, hits, floor)``.
    """

    fans: DataFrame
    raters: DataFrame
    length: int

    def plan(self) -> tuple[_CombinationJoin, _CombinationJoin]:
        """Return the combinations to join exhaustively and those to process as queues."""
        root_exprs = (
            "source",
            "array() AS combo",
            "array() AS marks",
            "size(hits) AS spare",
        )
        root = _CombinationJoin(
            self.fans.selectExpr(*root_exprs), self.raters.selectExpr(*root_exprs)
        )
        (level, costs), planned_joins = self._extended(root), []
        while True:
            split_keys = candidate_keys = _combination_hot_keys(
                costs.filter("budget > 0")
            )
            if candidate_keys:
                next_level, next_costs = self._extended(level.split(candidate_keys)[1])
                remaining_costs = (
                    next_costs.groupBy("parent").sum("pairs").toDF("combo", "remaining")
                )
                joined_costs = costs.join(remaining_costs, "combo", "left")
                split_keys = _combination_hot_keys(
                    joined_costs.filter("coalesce(remaining, 0) < budget")
                )
            planned_joins.append(level.split(split_keys))
            if not split_keys:
                return tuple(
                    reduce(_CombinationJoin.plus, joins)
                    for joins in zip(*planned_joins)
                )
            level = next_level.split(split_keys, "parent")[1]
            costs = split_keys.split(next_costs, "parent")[1]

    def all_paths(self, combo_join: _CombinationJoin) -> DataFrame:
        """Return each pair's hot-node paths, from the combination that prefixes its shared nodes."""
        return _expand_shared_paths(
            self._met(combo_join), "slice(shared, 1, size(combo)) = combo"
        )

    def first_paths(
        self, queue_join: _CombinationJoin, known_pairs: DataFrame
    ) -> DataFrame:
        """Return paths to each queue's first ``length`` targets sharing no other node with a source."""
        known_pairs = known_pairs.select(*_PAIR_COLUMNS, F.lit(True).alias("known"))
        is_new = "known IS NULL AND size(shared) = size(combo)"
        pending = queue_join.asked
        paths = []
        previous_depth = 0
        depth = self._first_depth
        while True:
            top_members = top_n_per_group(
                _with_queue_key(queue_join.offered),
                ["combo", "queue"],
                ["source"],
                depth,
            )
            pairs = self._met(_CombinationJoin(pending, top_members), "queue", "rank")
            candidates = materialize(pairs.join(known_pairs, _PAIR_COLUMNS, "left"))
            paths.append(
                _expand_shared_paths(
                    candidates, f"{is_new} AND rank > {previous_depth}"
                )
            )
            pending, n_pending = materialize_counted(
                candidates.groupBy("source", "combo", "queue")
                .agg(
                    F.count("*").alias("drawn"), F.count_if(F.expr(is_new)).alias("new")
                )
                .filter(f"drawn = {depth} AND new < {self.length}")
                .select("source", "combo")
                .distinct()
            )
            if not n_pending:
                return reduce(DataFrame.unionByName, paths)
            previous_depth, depth = depth, 4 * depth

    @property
    def _first_depth(self) -> int:
        return 2 * self.length

    def _extended(
        self, combo_join: _CombinationJoin
    ) -> tuple[_CombinationJoin, DataFrame]:
        """Extend the combinations by one hot node and return them with their costs.

        Cost rows are ``(parent, combo, raters, pairs, budget)``. A combination is worth splitting
        if its extensions produce fewer pairs than its ``budget``.
        """
        source_combos = materialize(_extend_combinations(combo_join.asked, self.fans))
        target_combos = semi_join_on_key(
            _extend_combinations(combo_join.offered, self.raters),
            source_combos,
            "combo",
        )
        extended = _CombinationJoin(source_combos, materialize(target_combos))
        costs = (
            _with_queue_key(extended.offered)
            .groupBy("parent", "combo", "queue")
            .agg(F.count("*").alias("waiting"), F.sum("spare").alias("spare"))
            .groupBy("parent", "combo")
            .agg(
                F.sum("waiting").alias("raters"),
                F.sum(F.least("waiting", F.lit(self._first_depth))).alias("drawn"),
                F.sum("spare").alias("spare"),
            )
            .join(
                source_combos.groupBy("combo").agg(
                    F.count("*").cast("double").alias("fans")
                ),
                "combo",
            )
            .selectExpr(
                "parent",
                "combo",
                "raters",
                "fans * raters AS pairs",
                f"fans * ({_SHRINK_THRESHOLD}D * raters - drawn) - spare AS budget",
            )
        )
        return extended, materialize(costs)

    def _met(self, combo_join: _CombinationJoin, *extra_cols: str) -> DataFrame:
        """Join both sides on ``combo`` into ``(source, target, combo, shared, xs, ys, *extra_cols)``."""
        source_combos, target_combos = combo_join
        (source_combos, (source_hot_keys,)), (target_combos, (target_hot_keys,)) = (
            run_concurrently(
                self.fans.sparkSession,
                partial(
                    materialize_measured,
                    source_combos.select("source", "combo"),
                    "combo",
                ),
                partial(
                    materialize_measured,
                    target_combos.select("source", "combo", *extra_cols),
                    "combo",
                ),
            )
        )
        sources = source_combos.join(self.fans, "source").selectExpr(
            "combo", "source", "hits AS xs"
        )
        targets = target_combos.join(self.raters, "source")
        targets = targets.selectExpr(
            "combo", "source AS target", "hits AS ys", *extra_cols
        )
        pairs = salted_join(
            sources,
            targets,
            "combo",
            left_hot=source_hot_keys,
            right_hot=target_hot_keys,
            expands=True,
        )
        return pairs.withColumn(
            "shared", F.array_intersect(F.map_keys("xs"), F.map_keys("ys"))
        )


def _split_links_by_source(links: Links, sources: DataFrame) -> tuple[Links, Links]:
    """Split links into ``(matched, unmatched)`` by whether their source is in ``sources``."""
    source_ids = sources.select("source")
    hot_sources = links.hot_sources
    return tuple(
        links.with_rows(
            salted_join(links.rows, source_ids, "source", how, left_hot=hot_sources)
        )
        for how in ("left_semi", "left_anti")
    )


def _hot_node_workloads(hot_links: Links, hot_nodes: HotKeys) -> DataFrame:
    """Count each source's hot nodes (``hits``) and the paths through them (``reach``)."""
    sized_links = hot_nodes.with_sizes(hot_links.rows, "target", "size")
    return sized_links.groupBy("source").agg(
        F.count("*").alias("hits"), F.sum("size").alias("reach")
    )


def _hot_node_maps(hot_links: Links, hot_nodes: HotKeys) -> DataFrame:
    """Return ``(source, hits)``: a small map of hot node to link value, by ascending node degree."""
    sized_links = hot_nodes.with_sizes(hot_links.rows, "target", "size")
    per_source = sized_links.groupBy("source").agg(
        collect_sorted_structs("size", "target", "value").alias("hits")
    )
    return per_source.selectExpr(
        "source", "map_from_arrays(hits.target, hits.value) AS hits"
    )


def _extend_combinations(combos: DataFrame, node_maps: DataFrame) -> DataFrame:
    """Extend each combination with each hotter node of its source, if it can still reach ``floor``."""
    hotter_nodes_sql = "slice(map_entries(hits), size(hits) - spare + 1, spare)"
    return (
        combos.join(node_maps, "source")
        .selectExpr("*", f"posexplode({hotter_nodes_sql}) AS (i, hit)")
        .filter("size(combo) + spare - i >= floor")
        .selectExpr(
            "source",
            "CAST(combo AS array<bigint>) AS parent",
            "concat(combo, array(bigint(hit.key))) AS combo",
            "concat(marks, array(hit.value)) AS marks",
            "spare - i - 1 AS spare",
        )
    )


def _with_queue_key(combos: DataFrame) -> DataFrame:
    return combos.selectExpr(
        "*", "IF(size(marks) = 1, array(signum(marks[0])), marks) AS queue"
    )


def _combination_hot_keys(costs: DataFrame) -> HotKeys:
    """Return the combinations as hashed hot keys.

    A hash collision is harmless: it only splits an extra combination, on both sides of the join.
    """
    table, count = materialize_counted(costs.select(F.xxhash64("combo"), "raters"))
    return HotKeys(count, 1, table=table)


def _expand_shared_paths(pairs: DataFrame, condition: str) -> DataFrame:
    exploded = pairs.selectExpr("*", f"explode(IF({condition}, shared, NULL)) AS via")
    return exploded.selectExpr(*_PAIR_COLUMNS, "via", "xs[via] AS x", "ys[via] AS y")
