"""Baseline predictor: global mean plus user bias plus movie bias."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmkin.operators.matrix import RatingMatrix
from filmkin.workspace import materialize, run_concurrently

_SWEEPS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class BiasModel:
    """The global ``mean`` and ``(id, n_ratings, bias)`` tables for ``users`` and ``movies``."""

    mean: float
    users: DataFrame
    movies: DataFrame

    @classmethod
    def fit(cls, matrix: RatingMatrix, sweeps: int, damping: float) -> BiasModel:
        """Alternately fit movie and user biases, shrunk toward zero by a ``damping`` pseudo-count."""
        if sweeps < 1:
            raise ValueError("sweeps must be at least 1")
        mean, user_links, movie_links = run_concurrently(
            matrix.ratings.sparkSession,
            lambda: matrix.ratings.agg(F.avg("rating")).first()[0] or 0.0,
            matrix.links().prepacked,
            matrix.links().reversed().prepacked,
        )

        def fit_biases(links_with_bias: DataFrame) -> DataFrame:
            bias = F.expr(
                f"sum(value - {mean!r}D - bias) / (count(*) + {damping}D) AS bias"
            )
            per_target = links_with_bias.groupBy(F.col("target").alias("source"))
            return per_target.agg(F.expr("count(*) AS n_ratings"), bias)

        movies = fit_biases(user_links.rows.withColumn("bias", F.lit(0.0)))
        for sweep in range(1, sweeps):
            movies = fit_biases(
                user_links.join_sources(fit_biases(movie_links.join_sources(movies)))
            )
            if sweep % _SWEEPS_PER_CHECKPOINT == 0:
                movies = materialize(movies)
        movies = materialize(movies)
        users = materialize(fit_biases(movie_links.join_sources(movies)))
        return cls(
            mean,
            users.withColumnRenamed("source", "user_id"),
            movies.withColumnRenamed("source", "movie_id"),
        )

    def to_rows(self) -> DataFrame:
        """Serialize the model to ``(kind, entity_id, ...)`` rows so it can be saved in one write.

        ``kind`` is ``user`` or ``movie``; one extra ``mean`` row stores the global mean in ``bias``.
        """
        mean_row = self.users.sparkSession.range(1, numPartitions=1).select(
            F.lit("mean").alias("kind"),
            F.col("id").alias("entity_id"),
            F.lit(self.mean).alias("bias"),
        )
        return self.entity_rows().unionByName(mean_row, allowMissingColumns=True)

    def entity_rows(self) -> DataFrame:
        """Return the user and movie rows of :meth:`to_rows`."""

        def tag_with_kind(df: DataFrame, kind: str) -> DataFrame:
            value_columns = [column for column in df.columns if column != f"{kind}_id"]
            return df.selectExpr(
                f"'{kind}' AS kind", f"{kind}_id AS entity_id", *value_columns
            )

        return tag_with_kind(self.users, "user").unionByName(
            tag_with_kind(self.movies, "movie")
        )

    @classmethod
    def from_rows(cls, df: DataFrame) -> Self:
        """Load a model from the output of :meth:`to_rows`."""
        mean, users, movies = (
            cls.of_kind(df, kind) for kind in ("mean", "user", "movie")
        )
        return cls(mean.first()["bias"], users, movies)

    @staticmethod
    def of_kind(df: DataFrame, kind: str) -> DataFrame:
        """Select one ``kind`` from :meth:`to_rows` output and restore its ID column name."""
        filtered = df.filter(F.col("kind") == kind).drop("kind")
        return filtered.withColumnRenamed("entity_id", f"{kind}_id")

    def predict(self, matrix: RatingMatrix) -> DataFrame:
        """Add a ``predicted`` column to the ratings. Unknown users and movies have zero bias."""
        users = self.users.selectExpr("user_id", "struct(*) AS of_user")
        movies = self.movies.selectExpr("movie_id", "struct(*) AS of_movie")
        joined = matrix.with_ratings(matrix.join_users(users, "left")).join_movies(
            movies, "left"
        )
        return joined.select(
            *matrix.ratings.columns, self._prediction().alias("predicted")
        )

    def _prediction(self) -> Column:
        return self.mean + F.expr(
            "coalesce(of_user.bias, 0D) + coalesce(of_movie.bias, 0D)"
        )
