"""Similarity between users over the movies that both rated, and their nearest neighbors.

``x`` is the user's and ``y`` the neighbor's rating of a shared movie. Applied to a transposed
matrix, the same operators compare movies over the users who rated both.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmkin.functions.numeric import norm_product, round9, safe_ratio
from filmkin.operators.blocks import get_block_columns, without_block
from filmkin.operators.hits import aggregate_paths_with_decreasing_threshold
from filmkin.operators.hubs import (
    TopKSpec,
    aggregate_top_k_paths,
    aggregate_paths_with_min_count,
)
from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.paths import Finalizer, PathAggregates, Sum
from filmkin.operators.ranking import ranked_lists, top_n_per_group
from filmkin.operators.skew import MAX_HUBS
from filmkin.workspace import materialize, spill

USER_PAIR = ["user_id", "neighbor_id"]

PRODUCT_SUMS = {"sum_xy": Sum("x * y"), "sum_xx": Sum("x * x"), "sum_yy": Sum("y * y")}
PAIR_SUMS = {"sum_x": Sum("x"), "sum_y": Sum("y"), **PRODUCT_SUMS}

# So few hits can be rated in so few ways that their raters are best queued by those.
_FEW_HOT_MOVIES = 4


def _cosine() -> Column:
    return safe_ratio("sum_xy", norm_product(F.col("sum_xx"), F.col("sum_yy")))


def _pearson() -> Column:
    covariance = F.expr("overlap * sum_xy - sum_x * sum_y")
    spreads = norm_product(_variance("sum_x", "sum_xx"), _variance("sum_y", "sum_yy"))
    return safe_ratio(covariance, spreads)


def _variance(total: str, squares: str) -> Column:
    """The variance times the squared overlap, and 0 where it is within the sums' own error.

    Equal ratings such as 3.7, which a double cannot hold exactly, would otherwise seem to vary.
    """
    variance = f"overlap * {squares} - {total} * {total}"
    error = f"{2 * sys.float_info.epsilon}D * overlap * overlap * {squares}"
    return F.expr(f"IF({variance} > {error}, {variance}, 0D)")


@dataclass(frozen=True)
class Measure:
    """A similarity: the sums that it needs for a pair, and its formula over them.

    It is at most 1. Over a single movie it depends only on the signs of the two ratings, and is at
    most ``best_of_one``.
    """

    sums: PathAggregates
    formula: Callable[[], Column]
    ignores_shifts: bool = False
    best_of_one: float = 1.0

    def prepared(self, matrix: RatingMatrix) -> RatingMatrix:
        """The matrix over which to sum: the given one, unless a shift makes sums more precise."""
        return matrix.anchored() if self.ignores_shifts else matrix

    def edges(self, stats: DataFrame) -> DataFrame:
        """``(user_id, neighbor_id, overlap, similarity)`` from the rows of :func:`pair_stats`."""
        similarity = round9(self.formula()).alias("similarity")
        return stats.select(
            *get_block_columns(stats), *USER_PAIR, "overlap", similarity
        )


COSINE = Measure(PRODUCT_SUMS, _cosine)
PEARSON = Measure(PAIR_SUMS, _pearson, ignores_shifts=True, best_of_one=0.0)


def pair_stats(
    matrix: RatingMatrix,
    min_overlap: int,
    sums: PathAggregates = PAIR_SUMS,
    users: DataFrame | None = None,
) -> DataFrame:
    """``(user_id, neighbor_id, overlap, *sums)`` for users sharing ``min_overlap`` movies or more.

    Without ``users`` every pair appears once, smaller id first. With them, ``user_id`` is one of
    the given users and ``neighbor_id`` anyone else, and no other pairs are computed.
    """
    first = matrix.of_users(users).links()
    second = matrix.links().reversed()
    return _as_user_pairs(
        aggregate_paths_with_min_count(first, second, sums, min_overlap, users is None)
    )


def similarity_graph(
    matrix: RatingMatrix,
    measure: Measure,
    min_overlap: int,
    users: DataFrame | None = None,
) -> DataFrame:
    """``(user_id, neighbor_id, overlap, similarity)`` for the pairs of :func:`pair_stats`."""
    return measure.edges(
        pair_stats(measure.prepared(matrix), min_overlap, measure.sums, users)
    )


def edges_per_measure(
    matrix: RatingMatrix,
    measures: Iterable[Measure],
    stats: Callable[[RatingMatrix], DataFrame],
) -> list[DataFrame]:
    """The edges under each measure. Those that sum over the same matrix share one pass."""
    shared = cache(lambda: materialize(stats(matrix)))
    prepared = ((measure, measure.prepared(matrix)) for measure in measures)
    return [
        measure.edges(shared() if own is matrix else stats(own))
        for measure, own in prepared
    ]


def _as_user_pairs(folded: DataFrame) -> DataFrame:
    names = {"source": "user_id", "target": "neighbor_id", "paths": "overlap"}
    return folded.filter("source != target").withColumnsRenamed(names)


def _user_pair_finalizer(finish: Finalizer) -> Finalizer:
    return lambda folded: finish(_as_user_pairs(folded))


def _directed_stats(
    matrix: RatingMatrix, min_overlap: int, sums: PathAggregates, finish: Finalizer
) -> DataFrame:
    """:func:`pair_stats` from both sides, so that all pairs of a user lie in that user's block."""
    links = matrix.links()
    last = _user_pair_finalizer(finish)
    return aggregate_paths_with_min_count(
        links, links.reversed(), sums, min_overlap, finish=last
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Every symmetric edge as seen from each of its two users, in one pass over the edges."""
    values = [column for column in edges.columns if column not in USER_PAIR]
    mirrored = "struct(neighbor_id AS user_id, user_id AS neighbor_id)"
    return edges.selectExpr(
        f"inline(array(struct(user_id, neighbor_id), {mirrored}))", *values
    )


def top_k_edges(
    edges: DataFrame, k: int, per: tuple[str, ...] = ("user_id",)
) -> DataFrame:
    """Each user's ``k`` best directed edges, with their ``rank``.

    The signed similarity decides, then the overlap, then the smaller id. Zero and negative
    similarities stay eligible.
    """
    order = [F.desc("similarity"), F.desc("overlap"), "neighbor_id"]
    return top_n_per_group(edges, [*per, *get_block_columns(edges)], order, k)


def nearest_neighbors(
    matrix: RatingMatrix,
    measure: Measure,
    k: int,
    min_overlap: int,
    users: DataFrame | None = None,
) -> DataFrame:
    """``(user_id, neighbor_id, overlap, similarity, rank)``: the ``k`` nearest of each user.

    The overlap floor applies before the cut. ``users`` limits whose neighbors are wanted, not
    who can be one.
    """
    return without_block(neighbors_in_blocks(matrix, measure, k, min_overlap, users))


def neighbors_in_blocks(
    matrix: RatingMatrix,
    measure: Measure,
    k: int,
    min_overlap: int,
    users: DataFrame | None = None,
) -> DataFrame:
    """:func:`nearest_neighbors`, ranked in their user's block and naming it, if there are any."""

    def nearest(stats: DataFrame) -> DataFrame:
        return matrix.with_user_block(top_k_edges(measure.edges(stats), k))

    if users is not None or len(matrix.hot_movies.hubs) >= min_overlap:
        prepared = measure.prepared(matrix)
        return contender_stats(
            prepared, k, min_overlap, measure.sums, users, [measure], nearest
        )
    if matrix.user_blocks:
        return _directed_stats(
            measure.prepared(matrix), min_overlap, measure.sums, nearest
        )
    return top_k_edges(
        symmetrize_edges(similarity_graph(matrix, measure, min_overlap)), k
    )


def neighbors_per_measure(
    matrix: RatingMatrix, measures: Sequence[Measure], k: int, min_overlap: int
) -> list[DataFrame]:
    """Everyone's :func:`neighbors_in_blocks` under each measure, from one pass where possible."""
    if not matrix.user_blocks:
        graphs = edges_per_measure(
            matrix, measures, partial(pair_stats, min_overlap=min_overlap)
        )
        return [top_k_edges(symmetrize_edges(edges), k) for edges in graphs]
    if any(measure.prepared(matrix) is not matrix for measure in measures):
        return [
            neighbors_in_blocks(matrix, measure, k, min_overlap) for measure in measures
        ]

    def nearest(stats: DataFrame) -> DataFrame:
        values = F.array(*(round9(measure.formula()) for measure in measures))
        each = F.posexplode(values).alias("measure", "similarity")
        edges = stats.select(*get_block_columns(stats), *USER_PAIR, "overlap", each)
        return matrix.with_user_block(top_k_edges(edges, k, per=("user_id", "measure")))

    stored = spill(_directed_stats(matrix, min_overlap, PAIR_SUMS, nearest))
    return [
        stored.filter(F.col("measure") == n).drop("measure")
        for n in range(len(measures))
    ]


def contender_stats(
    matrix: RatingMatrix,
    k: int,
    min_overlap: int,
    sums: PathAggregates = PAIR_SUMS,
    users: DataFrame | None = None,
    measures: Sequence[Measure] = (),
    finish: Finalizer = without_block,
) -> DataFrame:
    """Directed :func:`pair_stats` that include each user's ``k`` nearest under any measure.

    Where hit movies alone are enough to make a neighbor, most of their raters are left out. So
    are most of a crowd of copied accounts, which shows as more hot movies than there can be hubs.
    Naming the only ``measures`` that matter lets each user's search stop early among many hits.
    """
    # One spare place allows for a user's pair with themselves.
    places = k + 1
    crowded = matrix.hot_movies.count > MAX_HUBS
    candidates = matrix.without_surplus_copies(places) if crowded else matrix
    first = matrix.of_users(users).links()
    second = candidates.links().reversed()
    if measures and min_overlap == 1 and candidates.hot_movies.count > _FEW_HOT_MOVIES:
        floors = partial(_overlap_thresholds, measures, k)
        return finish(
            _as_user_pairs(
                aggregate_paths_with_decreasing_threshold(
                    first, second, sums, places, floors
                )
            )
        )
    last = _user_pair_finalizer(finish)
    return aggregate_top_k_paths(
        first, second, sums, TopKSpec(places), min_overlap, finish=last
    )


def _overlap_thresholds(
    measures: Sequence[Measure], k: int, folded: DataFrame
) -> DataFrame:
    """``(source, floor)``: the overlap that it takes to displace one of a user's ``k`` nearest.

    A perfect similarity can only be beaten by as many shared movies, and one that a single movie
    cannot give by at least two.
    """

    def floors(measure: Measure) -> DataFrame:
        last = top_k_edges(measure.edges(_as_user_pairs(folded)), k).filter(
            F.col("rank") == k
        )
        floor = (
            F.when(F.col("similarity") >= 1, F.col("overlap"))
            .when(
                F.col("similarity") >= measure.best_of_one, F.least("overlap", F.lit(2))
            )
            .otherwise(1)
        )
        return last.select(F.col("user_id").alias("source"), floor.alias("floor"))

    each = reduce(DataFrame.union, map(floors, measures))
    return each.groupBy("source").agg(F.min("floor").alias("floor"))


def connecting_pairs(matrix: RatingMatrix, min_overlap: int) -> DataFrame:
    """Enough of the pairs that share ``min_overlap`` movies to connect all whom they connect."""
    if len(matrix.hot_movies.hubs) < min_overlap:
        return pair_stats(matrix, min_overlap, {})
    unmarked = matrix.with_ratings(matrix.ratings.withColumn("rating", F.lit(1.0)))
    return contender_stats(unmarked, 1, min_overlap, {})


def adjacency_lists(users: DataFrame, edges: DataFrame, k: int) -> DataFrame:
    """``(user_id, candidates, neighbors)``: how many directed edges, and the best ``k`` of them."""
    counts = edges.groupBy("user_id").agg(F.count("*").alias("candidates"))
    owners = (
        users.select("user_id")
        .join(counts, "user_id", "left")
        .fillna({"candidates": 0})
    )
    entry = F.struct("neighbor_id", "similarity", "overlap")
    nearest = top_k_edges(edges, k).withColumn("entry", entry)
    return ranked_lists(nearest, owners, "user_id", neighbors="entry")
