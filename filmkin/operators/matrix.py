"""The user-by-movie rating matrix used by the collaborative filtering operators."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from filmkin.operators.blocks import BlockPartitioner
from filmkin.operators.paths import Links
from filmkin.operators.ranking import top_n_per_group
from filmkin.operators.ratings import (
    RATING_KEY,
    latest_ratings_split_by_skew,
    means_by_user,
    usable,
)
from filmkin.operators.skew import (
    HotKeys,
    find_hot_keys,
    find_hot_keys_if_large,
    look_up,
    salted_join,
)
from filmkin.workspace import materialize, materialize_counted

# Sums over ratings below this magnitude keep ample precision for nine decimals.
_FAR_FROM_ZERO = 16


@dataclass(frozen=True)
class RatingMatrix:
    """One finite rating per user and movie, together with the hot user and movie keys.

    A large matrix also has block partitioners that co-locate related users and related movies.
    """

    ratings: DataFrame
    hot_users: HotKeys
    hot_movies: HotKeys
    user_blocks: BlockPartitioner | None = None
    movie_blocks: BlockPartitioner | None = None

    @classmethod
    def of(cls, ratings: DataFrame) -> RatingMatrix:
        """Materialize ``(user_id, movie_id, rating, ...)`` rows and detect hot keys.

        Each user-movie pair must be unique.
        """
        for column in RATING_KEY:
            if not isinstance(
                data_type := ratings.schema[column].dataType, (IntegerType, LongType)
            ):
                raise TypeError(
                    f"{column} must be int or bigint, not {data_type.simpleString()}"
                )
        materialized, n_ratings = materialize_counted(ratings)
        hot_users, hot_movies = find_hot_keys_if_large(
            materialized, n_ratings, RATING_KEY
        )
        non_hot, _ = hot_users.split(materialized.select(RATING_KEY), "user_id")
        non_hot, _ = hot_movies.split(non_hot, "movie_id")
        return cls(
            materialized,
            hot_users,
            hot_movies,
            *BlockPartitioner.at_both_ends(non_hot, n_ratings),
        )

    @classmethod
    def from_log(cls, log: DataFrame, include_timestamps: bool = False) -> RatingMatrix:
        """Build a matrix from the latest ratings in a log, optionally keeping ``rated_at``."""
        timestamp_columns = ["rated_at"] if include_timestamps else []
        (hot_users,) = find_hot_keys(usable(log), ["user_id"])
        non_hot_ratings, hot_ratings = latest_ratings_split_by_skew(log, hot_users)
        latest = (
            non_hot_ratings.unionByName(hot_ratings) if hot_users else non_hot_ratings
        )
        return cls.of(latest.select(*RATING_KEY, "rating", *timestamp_columns))

    @property
    def is_skewed(self) -> bool:
        """Whether any user or movie is a hot key."""
        return bool(self.hot_users or self.hot_movies)

    def with_ratings(self, ratings: DataFrame) -> RatingMatrix:
        """Return a copy with ``ratings``, a subset of this matrix's cells whose values may differ."""
        return replace(self, ratings=ratings)

    def in_blocks_of(self, other: RatingMatrix | None) -> RatingMatrix:
        """Reuse the block partitioners of a similar matrix instead of computing new ones."""
        if not (self.user_blocks and other and other.user_blocks):
            return self
        return replace(
            self, user_blocks=other.user_blocks, movie_blocks=other.movie_blocks
        )

    def transposed(self) -> RatingMatrix:
        """Swap users and movies, so that user-based operators can compare movies."""
        swapped = self.ratings.selectExpr(
            "movie_id AS user_id", "user_id AS movie_id", "rating"
        )
        partitioners = self.movie_blocks, self.user_blocks
        return RatingMatrix(swapped, self.hot_movies, self.hot_users, *partitioners)

    def links(self) -> Links:
        """Return the ratings as weighted links from users to movies."""
        rows = self.ratings.selectExpr(
            "user_id AS source", "movie_id AS target", "rating AS value"
        )
        return Links(
            rows, self.hot_users, self.hot_movies, self.user_blocks, self.movie_blocks
        )

    def with_user_block(self, rows: DataFrame) -> DataFrame:
        """Add the block id for each row's ``user_id``, if the matrix is block-partitioned."""
        return self.user_blocks.label(rows, "user_id") if self.user_blocks else rows

    def users(self) -> DataFrame:
        """Return ``(user_id, n_movies)`` for every user."""
        return self.ratings.groupBy("user_id").agg(F.count("*").alias("n_movies"))

    def movies(self) -> DataFrame:
        """Return ``(movie_id, raters)`` for every rated movie."""
        return self.ratings.groupBy("movie_id").agg(F.count("*").alias("raters"))

    def join_users(self, user_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the ratings to a table keyed by ``user_id``, salting the hot users."""
        return salted_join(
            self.ratings, user_df, "user_id", how, left_hot=self.hot_users
        )

    def deviations(self, means: DataFrame) -> DataFrame:
        """Subtract the ``user_mean`` in ``means`` from each rating, keeping join tasks bounded."""
        if self.user_blocks:
            join_keys = ["user_id", "_salt"]
            salted_ratings = self.user_blocks.spread(
                self.hot_users.salt(self.ratings, *join_keys), *join_keys
            )
            replicated_means = self.user_blocks.spread(
                self.hot_users.replicate(means, *join_keys), *join_keys
            )
            joined = salted_ratings.join(
                replicated_means.hint("shuffle_hash"), join_keys
            )
        else:
            joined = self.join_users(means)
        return joined.selectExpr(*RATING_KEY, "rating - user_mean AS rating")

    def join_movies(self, movie_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the ratings to a table keyed by ``movie_id``, salting the hot movies."""
        return salted_join(
            self.ratings, movie_df, "movie_id", how, left_hot=self.hot_movies
        )

    def of_users(self, users: DataFrame | None) -> RatingMatrix:
        """Filter to the given users, or keep all users if ``None``."""
        if users is None:
            return self
        return self.with_ratings(self.join_users(users.select("user_id"), "left_semi"))

    def without_surplus_copies(self, max_copies: int) -> RatingMatrix:
        """Deduplicate users with identical ratings, keeping the ``max_copies`` smallest ids.

        Candidate groups come from a hash of each rating history. To guard against collisions, a
        group is deduplicated only after a count confirms that all members share all of its ratings.
        """
        fingerprint = F.bit_xor(_cell_hash()).alias("copy_of")
        user_hashes = materialize(self.ratings.groupBy("user_id").agg(fingerprint))
        rating_counts = (
            self.join_users(user_hashes)
            .groupBy("copy_of", "movie_id", "rating")
            .count()
        )
        group_sizes = user_hashes.groupBy("copy_of").count()
        verified_groups = (
            rating_counts.groupBy("copy_of").min("count").intersect(group_sizes)
        )
        user_groups = look_up(
            user_hashes, verified_groups.toDF("copy_of", "members"), "copy_of", "left"
        )
        with_dedup_key = user_groups.withColumn(
            "own", F.when(F.isnull("members"), F.col("user_id"))
        )
        retained_users = top_n_per_group(
            with_dedup_key, ["copy_of", "own"], ["user_id"], max_copies
        )
        return RatingMatrix.of(self.of_users(retained_users).ratings)

    def of_movies(self, movies: DataFrame) -> RatingMatrix:
        """Filter to the given movies."""
        return self.with_ratings(
            self.join_movies(movies.select("movie_id"), "left_semi")
        )

    def of_active_users(self, min_movies: int) -> RatingMatrix:
        """Filter to users who rated at least ``min_movies`` movies."""
        return self.of_users(self.users().filter(F.col("n_movies") >= min_movies))

    def of_shared_movies(self, min_raters: int = 2) -> RatingMatrix:
        """Filter to movies with at least ``min_raters``; a single rater yields no user pairs."""
        return self.of_movies(self.movies().filter(F.col("raters") >= min_raters))

    def with_user_means(self) -> DataFrame:
        """Return the ratings with ``user_mean``, the mean of the user's whole history."""
        means = means_by_user(self.ratings).selectExpr(
            "user_id", "mean_rating AS user_mean"
        )
        return self.join_users(means)

    def centered(self) -> RatingMatrix:
        """Mean-center the ratings per user."""
        deviations = self.with_user_means().selectExpr(
            *RATING_KEY, "rating - user_mean AS rating"
        )
        return self.with_ratings(deviations)

    def anchored(self) -> RatingMatrix:
        """Shift a user's ratings toward zero if they are all far from it, for numerical stability.

        Squaring such ratings would lose their differences to rounding. Returns ``self`` if no user
        needs shifting.
        """
        nearest_zero = F.least(F.greatest(F.min("rating"), F.lit(0.0)), F.max("rating"))
        offsets = self.ratings.groupBy("user_id").agg(nearest_zero.alias("anchor"))
        large_offsets = offsets.filter(F.abs("anchor") > _FAR_FROM_ZERO)
        if not large_offsets.count():
            return self
        rating_expr = "rating - coalesce(anchor, 0D) AS rating"
        shifted = self.join_users(large_offsets, "left").selectExpr(
            *RATING_KEY, rating_expr
        )
        return self.with_ratings(materialize(shifted))

    def unseen(self, candidates: DataFrame) -> DataFrame:
        """Return the ``(user_id, movie_id, ...)`` rows whose user has not rated the movie."""
        return candidates.join(self.ratings.select(RATING_KEY), RATING_KEY, "left_anti")


def _cell_hash() -> Column:
    return F.xxhash64("movie_id", "rating")
