"""Collaborative filtering: ranked recommendations from a rating matrix."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmkin.functions.arrays import collect_sorted_structs
from filmkin.operators import prediction
from filmkin.operators.blocks import get_block_columns, enrich_lists
from filmkin.operators.hubs import TopKSpec
from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.prediction import Divisor
from filmkin.operators.ranking import (
    join_top_queue_members,
    with_global_position,
    top_n_per_group,
)
from filmkin.operators.ratings import RATING_KEY
from filmkin.operators.similarity import (
    COSINE,
    PEARSON,
    Measure,
    contender_stats,
    edges_per_measure,
    top_k_edges,
    nearest_neighbors,
    neighbors_in_blocks,
)
from filmkin.operators.skew import salted_join
from filmkin.workspace import materialize


@dataclass(frozen=True)
class RecommenderConfig:
    """Configuration for a user-based recommender.

    ``centered`` predicts deviations from each user's mean rather than raw ratings. ``damping`` then
    shrinks predictions toward that mean, with the weight of that many neighbors of similarity 1.
    Score ties are broken by higher support and then the smaller movie id, or by descending
    lexicographic id if ``ties_by_id_text`` is set.
    """

    measure: Measure = COSINE
    neighbors: int = 200
    min_overlap: int = 10
    length: int = 30
    centered: bool = False
    damping: float = 0.0
    divisor: Divisor = Divisor.SUM
    exclude_seen: bool = False
    ties_by_id_text: bool = False

    def __post_init__(self) -> None:
        for name in ("neighbors", "min_overlap", "length"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if self.damping < 0 or (self.damping and not self.centered):
            raise ValueError(
                "damping must not be negative, and needs a centered recipe"
            )


NEAREST_NEIGHBORS = RecommenderConfig()
COSINE_FILTERING = RecommenderConfig(
    neighbors=100,
    min_overlap=1,
    length=20,
    divisor=Divisor.ABS_OF_SUM,
    ties_by_id_text=True,
)
PEARSON_FILTERING = RecommenderConfig(
    measure=PEARSON,
    neighbors=100,
    min_overlap=1,
    length=20,
    centered=True,
    divisor=Divisor.ABS_OF_SUM,
    ties_by_id_text=True,
)
UNSEEN_NEAREST_NEIGHBORS = RecommenderConfig(exclude_seen=True)
STABLE_PEARSON = RecommenderConfig(
    measure=PEARSON,
    neighbors=100,
    length=20,
    centered=True,
    divisor=Divisor.SUM_OF_ABS,
    exclude_seen=True,
)
DAMPED = RecommenderConfig(
    centered=True, damping=10.0, divisor=Divisor.SUM_OF_ABS, exclude_seen=True
)


def select_neighbors(
    matrix: RatingMatrix, config: RecommenderConfig, users: DataFrame | None = None
) -> DataFrame:
    """Return the ranked neighbors of the given users, or of all users by default."""
    return nearest_neighbors(
        matrix, config.measure, config.neighbors, config.min_overlap, users
    )


def select_neighbors_with_blocks(
    matrix: RatingMatrix, config: RecommenderConfig, users: DataFrame | None = None
) -> DataFrame:
    """Like :func:`select_neighbors`, but keep any block column for scoring on the same matrix."""
    return neighbors_in_blocks(
        matrix, config.measure, config.neighbors, config.min_overlap, users
    )


def recommend(
    matrix: RatingMatrix,
    config: RecommenderConfig = NEAREST_NEIGHBORS,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return ``(user_id, rank, movie_id, score, support)`` for the given users, or for all users.

    Users without neighbors get no rows.
    """
    return recommend_from_neighbors(
        matrix, select_neighbors_with_blocks(matrix, config, users), config
    )


def recommend_for_configs(
    matrix: RatingMatrix,
    configs: Mapping[str, RecommenderConfig],
    users: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Return recommendations keyed by config name, from a single pass over co-rated movies."""
    max_k = max(config.neighbors for config in configs.values())
    min_overlap = min(config.min_overlap for config in configs.values())
    measures = [config.measure for config in configs.values()]
    stats_fn = partial(
        contender_stats,
        k=max_k,
        min_overlap=min_overlap,
        users=users,
        measures=measures,
    )
    graphs = edges_per_measure(matrix, measures, stats_fn)

    def recommend_from_graph(config: RecommenderConfig, graph: DataFrame) -> DataFrame:
        edges = graph.filter(F.col("overlap") >= config.min_overlap)
        return recommend_from_neighbors(
            matrix, top_k_edges(edges, config.neighbors), config
        )

    return {
        name: recommend_from_graph(configs[name], graph)
        for name, graph in zip(configs, graphs)
    }


def recommend_from_neighbors(
    matrix: RatingMatrix,
    neighbors: DataFrame,
    config: RecommenderConfig = NEAREST_NEIGHBORS,
) -> DataFrame:
    """Like :func:`recommend`, using precomputed or previously published neighbors."""
    id_order = _desc_as_string if config.ties_by_id_text else F.asc
    top_k_spec = TopKSpec(config.length, id_order)
    if config.centered:
        compute_votes = prediction.centered_votes
        score = prediction.centered_score(config.divisor, config.damping)
    else:
        compute_votes = prediction.neighbor_votes
        score = prediction.weighted_score(config.divisor)
    tie_breakers = [] if config.ties_by_id_text else [F.desc("support")]
    tie_breakers.append(id_order("movie_id"))
    rank_movies = partial(
        _rank_by_votes, score=score, ties=tie_breakers, length=config.length
    )
    return compute_votes(
        matrix, neighbors, config.exclude_seen, top_k_spec, finish=rank_movies
    )


def _desc_as_string(column: str) -> Column:
    return F.col(column).cast("string").desc()


def _rank_by_votes(
    votes: DataFrame, score: Column, ties: list[Column], length: int
) -> DataFrame:
    keys = ["user_id", *get_block_columns(votes)]
    scored = votes.filter("NOT seen").select(
        *keys, "movie_id", score.alias("score"), "support"
    )
    ranked = top_n_per_group(scored, keys, [F.desc("score"), *ties], length)
    return ranked.select("user_id", "rank", "movie_id", "score", "support")


def nearest_movies(matrix: RatingMatrix, k: int, min_overlap: int) -> DataFrame:
    """Find each movie's ``k`` nearest neighbors by cosine similarity over shared raters.

    Returns ``(movie_id, rank, similar_id, similarity, overlap)``.
    """
    return nearest_neighbors(matrix.transposed(), COSINE, k, min_overlap).selectExpr(
        "user_id AS movie_id",
        "rank",
        "neighbor_id AS similar_id",
        "similarity",
        "overlap",
    )


def recommend_from_similar_movies(
    matrix: RatingMatrix, similar: DataFrame, length: int
) -> DataFrame:
    """Return each user's top unrated movies, scored from their own ratings of similar movies."""
    top_k_spec = TopKSpec(length, alike=prediction.same_weighted_mean)
    score = prediction.weighted_score(Divisor.SUM)
    tie_breakers = [F.desc("support"), F.asc("movie_id")]
    rank_movies = partial(_rank_by_votes, score=score, ties=tie_breakers, length=length)
    return prediction.similar_movie_votes(
        matrix, materialize(similar), top_k_spec, rank_movies
    )


@dataclass(frozen=True)
class PopularityRanking:
    """A matrix's ``movies``, with ``position`` ordered by descending rater count and then id."""

    matrix: RatingMatrix
    movies: DataFrame

    @classmethod
    def of(cls, matrix: RatingMatrix) -> PopularityRanking:
        """Rank all rated movies."""
        ranked = with_global_position(matrix.movies(), [F.desc("raters"), "movie_id"])
        return cls(matrix, ranked.select("position", "movie_id"))

    def best_unrated(self, users: DataFrame, length: int) -> DataFrame:
        """Return each distinct user's most popular unrated movies as ``(user_id, rank, movie_id)``.

        A user with ``n`` ratings needs at most the top ``length + n`` movies as candidates.
        """
        limits = (
            users.select("user_id")
            .join(self.matrix.users(), "user_id", "left")
            .selectExpr(
                "user_id", "0 AS chart", f"coalesce(n_movies, 0) + {length} AS depth"
            )
        )
        candidates = join_top_queue_members(
            limits, self.movies.withColumn("chart", F.lit(0)), "chart"
        )
        ranked = top_n_per_group(
            self.matrix.unseen(candidates), ["user_id"], ["position"], length
        )
        return ranked.select("user_id", "rank", "movie_id")

    def fill(
        self, recommendations: DataFrame, users: DataFrame, length: int
    ) -> DataFrame:
        """Pad short or missing recommendation lists with the most popular unrated movies.

        Returns ``(user_id, rank, movie_id, score)``; fallback movies have a null score.
        """
        existing = materialize(
            recommendations.selectExpr(*RATING_KEY, "score", "rank AS place")
        )
        users_to_pad = users.join(
            existing.filter(F.col("place") == length), "user_id", "left_anti"
        )
        fallback = (
            self.best_unrated(users_to_pad, length)
            .join(existing, RATING_KEY, "left_anti")
            .selectExpr(*RATING_KEY, "NULL AS score", f"{length} + rank AS place")
        )
        ranked = top_n_per_group(
            existing.unionByName(fallback), ["user_id"], ["place"], length
        )
        return ranked.select("user_id", "rank", "movie_id", "score")


def explain(
    matrix: RatingMatrix, neighbors: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return one row per recommendation and neighbor who rated it, with similarity and rating."""
    neighbor_ratings = matrix.ratings.selectExpr(
        "user_id AS neighbor_id", "movie_id", "rating"
    )
    similarities = neighbors.select("user_id", "neighbor_id", "similarity")
    return (
        salted_join(recommendations, similarities, "user_id", expands=True)
        .join(neighbor_ratings, ["neighbor_id", "movie_id"])
        .select(*RATING_KEY, "neighbor_id", "rank", "score", "similarity", "rating")
    )


def with_old_ranks(new: DataFrame, old: DataFrame) -> DataFrame:
    """Add each movie's ``old_rank``, or null. Each old list is packed into one row for the join."""
    entries = old.groupBy("user_id").agg(
        collect_sorted_structs("rank", "movie_id").alias("entry")
    )
    packed = entries.selectExpr(
        "user_id", "entry.movie_id AS _movies", "entry.rank AS _ranks"
    )
    old_rank = "get(_ranks, int(array_position(_movies, movie_id)) - 1) AS old_rank"
    return enrich_lists(new, materialize(packed), "user_id").selectExpr(
        *new.columns, old_rank
    )


def find_rank_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``(user_id, movie_id, old_rank, new_rank)`` for added, removed or reranked movies."""
    return (
        old.selectExpr(*RATING_KEY, "rank AS old_rank")
        .join(new.selectExpr(*RATING_KEY, "rank AS new_rank"), RATING_KEY, "full")
        .filter("old_rank IS DISTINCT FROM new_rank")
    )
