"""Matrix factorization: biases plus the inner product of user and movie factors.

Training uses alternating least squares (ALS). Each iteration solves an exact ridge regression per
user and then per movie, with the normal equations aggregated across tasks. Initial factors depend
only on the IDs, so the model is the same regardless of partitioning or key skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmkin.functions.arrays import dot
from filmkin.functions.kernels import RIGHT_HAND_SIDE
from filmkin.functions.numeric import round9
from filmkin.models import ridge
from filmkin.models.biases import BiasModel
from filmkin.operators.blocks import BLOCK_COLUMN, group_in_blocks, join_in_blocks
from filmkin.operators.matching import top_unrated_by_inner_product
from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.skew import semi_join_on_key
from filmkin.workspace import IterationTables, materialize, spill

# Relative diagonal jitter that keeps a system solvable when large values dominate the penalty.
_JITTER = 1e-10


@dataclass(frozen=True)
class Training:
    """Hyperparameters for training a factor model.

    The L2 penalty on the factors is ``regularization`` times the number of ratings. Each bias is
    fitted as if it had ``bias_damping`` additional ratings at the mean.
    """

    rank: int = 8
    iterations: int = 6
    regularization: float = 0.15
    bias_damping: float = 5.0
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.rank, self.iterations) < 1 or self.regularization <= 0:
            raise ValueError("rank, iterations and regularization must be positive")


@dataclass(frozen=True)
class FactorModel(BiasModel):
    """A bias model whose users and movies also have an array of latent ``factors``."""

    @classmethod
    def train(cls, matrix: RatingMatrix, config: Training = Training()) -> FactorModel:
        """Train with ALS, initializing the movie factors from hashes of the movie ID."""
        mean = matrix.ratings.agg(F.avg("rating")).first()[0] or 0.0
        hashes = (
            F.expr(f"xxhash64(movie_id, {config.seed}, {n})")
            for n in range(config.rank)
        )
        movies = matrix.ratings.groupBy("movie_id").agg(
            (
                F.sum(F.col("rating") - mean) / (F.count("*") + config.bias_damping)
            ).alias("bias"),
            F.array(*(hash_value / 2.0**64 for hash_value in hashes)).alias("factors"),
        )
        iteration_tables = IterationTables(matrix.ratings.sparkSession)
        with (
            _user_equation_builder(matrix, mean, config.rank) as build_for_users,
            _user_equation_builder(
                matrix.transposed(), mean, config.rank
            ) as build_for_movies,
        ):
            for _ in range(config.iterations):
                with iteration_tables.next():
                    users = solve_equations(build_for_users(movies), "user_id", config)
                    equations = build_for_movies(
                        users.withColumnRenamed("user_id", "movie_id")
                    )
                    equations = equations.withColumnRenamed("user_id", "movie_id")
                    movies = solve_equations(equations, "movie_id", config)
        return cls(mean, users, movies)

    def rank(self) -> int | None:
        """Return the number of latent factors, or ``None`` if the model has no movies."""
        first_row = self.movies.select(F.size("factors")).first()
        return first_row and first_row[0]

    def _prediction(self) -> Column:
        interaction = F.coalesce(dot("of_user.factors", "of_movie.factors"), F.lit(0.0))
        return super()._prediction() + interaction

    def recommend(
        self, matrix: RatingMatrix, length: int, among: DataFrame
    ) -> DataFrame:
        """Return ``(user_id, rank, movie_id, score)`` for each user's top unrated movies in ``among``."""
        candidates = self.movies.join(among, "movie_id", "left_semi")
        users = self.users.selectExpr("user_id", "array_append(factors, 1D) AS vector")
        # A negative bias cannot raise a score, so exclude it from the norm that bounds the score.
        norm_bound = F.sqrt(
            dot("factors", "factors") + F.pow(F.greatest("bias", F.lit(0.0)), 2)
        )
        vector = F.expr("array_append(factors, bias) AS vector")
        movies = candidates.select("movie_id", vector, norm_bound.alias("potential"))
        top_movies = top_unrated_by_inner_product(matrix, users, movies, length)
        score = round9(self.mean + F.col("bias") + F.col("score")).alias("score")
        return top_movies.join(self.users, "user_id").select(
            "user_id", "rank", "movie_id", score
        )


def fit_user_factors(
    matrix: RatingMatrix, movies: DataFrame, mean: float, config: Training
) -> DataFrame:
    """Fit each user's bias and factors with ``movies`` fixed, using zeros for unknown movies."""
    equations = _build_user_equations(matrix, mean, config.rank, movies)
    return solve_equations(equations, "user_id", config)


def _build_user_equations(
    matrix: RatingMatrix, mean: float, rank: int, movies: DataFrame
) -> DataFrame:
    ratings_with_factors = matrix.hot_users.gather(
        matrix.join_movies(movies, "left"), "user_id"
    )
    return build_normal_equations(ratings_with_factors, "user_id", mean, rank)


@contextmanager
def _user_equation_builder(
    matrix: RatingMatrix, mean: float, rank: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function from fitted movies to per-user :func:`build_normal_equations` rows.

    For a large matrix, the ratings stay partitioned by user block. A movie's factors are then
    shuffled once per block that rated it instead of once per rating.
    """
    if not matrix.user_blocks:
        yield partial(_build_user_equations, matrix, mean, rank)
        return

    def build_equations(movies: DataFrame) -> DataFrame:
        factors = blocks.deliver(
            movies.select("movie_id", "bias", "factors"), ratings, "movie_id"
        )
        joined = join_in_blocks(ratings, factors, "movie_id", how="left")
        block_equations = build_normal_equations(joined, "user_id", mean, rank)
        if not matrix.hot_users:
            return block_equations
        hot_user_movies = semi_join_on_key(movies, hot_matrix.ratings, "movie_id")
        return block_equations.unionByName(
            _build_user_equations(hot_matrix, mean, rank, hot_user_movies)
        )

    blocks = matrix.user_blocks.coarse()
    hot_matrix = matrix.with_ratings(
        materialize(matrix.hot_users.split(matrix.ratings, "user_id")[1])
    )
    # Unlike checkpointing, caching preserves partitioning metadata, which avoids another shuffle.
    packs = blocks.send(blocks.label(matrix.links().packs(), "via")).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        packs.count()
        unpack_expr = "inline(arrays_zip(targets, ys)) AS (movie_id, rating)"
        ratings = packs.selectExpr(BLOCK_COLUMN, "via AS user_id", unpack_expr)
        yield build_equations
    finally:
        packs.unpersist()


def build_movie_equations(
    matrix: RatingMatrix, users: DataFrame, mean: float, rank: int
) -> DataFrame:
    """Apply :func:`build_normal_equations` per movie, with ``users`` fixed."""
    ratings_with_factors = matrix.hot_movies.gather(
        matrix.join_users(users, "left"), "movie_id"
    )
    return build_normal_equations(ratings_with_factors, "movie_id", mean, rank)


def build_normal_equations(
    ratings_with_factors: DataFrame, key: str, mean: float, rank: int, sign: str = "1"
) -> DataFrame:
    """Return ``(key, n_ratings, sums)`` from ratings joined to the fixed side's bias and factors.

    Both aggregates are additive across sets of ratings. A row whose ``sign`` is -1 retracts the
    contribution of an identical row.
    """
    features = ratings_with_factors.selectExpr(
        *(
            column
            for column in ratings_with_factors.columns
            if column in (BLOCK_COLUMN, key)
        ),
        f"{sign} AS sign",
        f"rating - {mean!r}D - coalesce(bias, 0D) AS y",
        "1D AS x0",
        *(f"coalesce(factors[{n}], 0D) AS x{n + 1}" for n in range(rank)),
    )
    terms = (
        f"x{i} * y" if j == RIGHT_HAND_SIDE else f"x{i} * x{j}"
        for i, j in _equation_indices(rank)
    )
    sums = ", ".join(f"sum(sign * {term})" for term in terms)
    agg_exprs = ("sum(sign) AS n_ratings", f"array({sums}) AS sums")
    return (
        group_in_blocks(features, key).agg(*map(F.expr, agg_exprs)).drop(BLOCK_COLUMN)
    )


def solve_equations(equations: DataFrame, key: str, config: Training) -> DataFrame:
    """Solve a ridge regression per ``key``; coefficient 0 is the bias and the rest are factors."""

    def regularize(index: int, i: int, j: int) -> str:
        penalty = (
            f"{config.regularization}D * n_ratings" if i else f"{config.bias_damping}D"
        )
        return (
            f"sums[{index}] * {1 + _JITTER!r}D + {penalty}"
            if i == j
            else f"sums[{index}]"
        )

    entries = [
        (i, j, regularize(index, i, j))
        for index, (i, j) in enumerate(_equation_indices(config.rank))
    ]
    arrays = (
        F.expr(f"array({', '.join(map(str, values))})") for values in zip(*entries)
    )
    solved = equations.select(
        key, "n_ratings", ridge.solve_arrays(*arrays).alias("solution")
    )
    factors = f"slice(solution, 2, {config.rank}) AS factors"
    return spill(solved.selectExpr(key, "n_ratings", "solution[0] AS bias", factors))


def _equation_indices(rank: int) -> list[tuple[int, int]]:
    """Return the ``(row, column)`` of each sum in the right-hand side and the upper triangle."""
    return [
        (i, j) for i in range(rank + 1) for j in (RIGHT_HAND_SIDE, *range(i, rank + 1))
    ]
