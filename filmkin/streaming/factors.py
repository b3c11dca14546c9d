"""Persisted factor model with incremental updates that scale with the affected users' histories.

A movie's factors depend on its raters only through the sums in its normal equations, which are
stored. When users are refitted, their old terms are subtracted from those sums and their new terms
are added. A popular movie therefore gets the same fit as a full recomputation from all its ratings,
without reading any other raters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmkin.models.factors import (
    FactorModel,
    Training,
    fit_user_factors,
    build_movie_equations,
    build_normal_equations,
    solve_equations,
)
from filmkin.operators.incremental import overlay
from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.ratings import (
    RATING_KEY,
    latest_ratings,
    newer_ratings,
    split_by_arrival,
)
from filmkin.operators.skew import semi_join_on_key
from filmkin.sources.store import KeyedTable, Output
from filmkin.workspace import materialize, materialize_with

_LARGEST_SUM = "array_max(transform(sums, x -> abs(x)))"

# Sums that drop from their peak by a factor of 1e6 (e.g. after an extreme outlier rating is
# corrected) have lost six digits of precision.
_PRECISION_LOST = f"isnan({_LARGEST_SUM}) OR peak > 1e6 * {_LARGEST_SUM}"


class StoredFactors:
    """Maintain the ``model`` table and its state tables, ``known_ratings`` and per-movie ``equations``.

    A new output folder is bootstrapped with the ratings received more than ``days`` days before the
    end of ``rating_log``. The initial model is loaded from the table at the path ``start_from`` if
    given, and is otherwise trained on those ratings.
    """

    def __init__(
        self, output: Output, rating_log: DataFrame, days: int, start_from: str = ""
    ):
        keyed_table = output.keyed_table
        self.model = keyed_table(
            "model", "kind", "entity_id", bucket_by="entity_id", tiny_pages=True
        )
        self._ratings = keyed_table("known_ratings", *RATING_KEY, bucket_by="user_id")
        self._equations = keyed_table(
            "equations", "movie_id", bucket_by="movie_id", tiny_pages=True
        )
        if not self._ratings.exists():
            if self.model.exists():
                raise ValueError(
                    f"{self.model.path} belongs to another job; pass it as start_from"
                )
            initial_ratings = latest_ratings(
                split_by_arrival(rating_log, days)[0]
            ).drop("versions")
            self._ratings.replace(
                initial_ratings.withColumn("replaced", F.lit(None).cast("double"))
            )
        if start_from and not self.model.exists():
            self.model.replace(
                KeyedTable(output.spark, start_from, self.model.key).read()
            )
        elif not self.model.exists():
            self.model.replace(
                FactorModel.train(RatingMatrix.of(self._all_ratings())).to_rows()
            )

        initial_model = FactorModel.from_rows(self.model.read())
        self._mean = initial_model.mean
        self._training = Training(rank=initial_model.rank() or Training.rank)
        if not self._equations.exists():
            self._equations.replace(
                self._added_up(self._all_ratings(), initial_model.users)
            )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Refit the users whose current ratings change in this batch, then the affected movies.

        The model is written last, so a retry after an interruption can still derive the old terms
        to subtract.
        """
        known_ratings = materialize(
            self._ratings.read_for(batch_df).withColumn("replaced", F.col("rating"))
        )
        updates = newer_ratings(known_ratings, batch_df).join(
            known_ratings.select(*RATING_KEY, "replaced"), RATING_KEY, "left"
        )
        changes = self._ratings.upsert(updates.drop("outcome"), batch_id)
        if changes.isEmpty():
            return
        histories = RatingMatrix.of(
            overlay(
                semi_join_on_key(known_ratings, changes, "user_id"), changes, RATING_KEY
            )
        )
        rated_movie_factors = self._fitted("movie", histories.ratings)
        user_factors = fit_user_factors(
            histories, rated_movie_factors, self._mean, self._training
        )
        equations = self._equations.upsert(
            self._equations_after(histories, user_factors), batch_id
        )
        affected_equations = semi_join_on_key(equations, changes, "movie_id")
        movie_factors = solve_equations(affected_equations, "movie_id", self._training)
        self.model.upsert(
            FactorModel(self._mean, user_factors, movie_factors).entity_rows(), batch_id
        )

    def _equations_after(self, histories: RatingMatrix, users: DataFrame) -> DataFrame:
        """Return the normal equations of all movies in ``histories``, updated for the refitted ``users``."""
        stored_equations = self._equations.read_for(histories.ratings)
        updated_equations, metrics = materialize_with(
            self._differences(histories, users)
            .join(
                stored_equations.selectExpr("movie_id", "struct(*) AS old"),
                "movie_id",
                "left",
            )
            .selectExpr(
                "movie_id",
                "n_ratings + coalesce(old.n_ratings, 0) AS n_ratings",
                "coalesce(zip_with(sums, old.sums, (a, b) -> a + b), sums) AS sums",
                "old.peak",
            )
            .withColumn("peak", F.expr(f"greatest(peak, {_LARGEST_SUM})")),
            worn=F.count_if(F.expr(_PRECISION_LOST)),
        )
        if not metrics["worn"]:
            return updated_equations
        movie_ratings = materialize(
            semi_join_on_key(
                self._all_ratings(),
                updated_equations.filter(_PRECISION_LOST),
                "movie_id",
            )
        )
        rater_factors = overlay(self._fitted("user", movie_ratings), users, ["user_id"])
        return overlay(
            updated_equations,
            materialize(self._added_up(movie_ratings, rater_factors)),
            ["movie_id"],
        )

    def _differences(self, histories: RatingMatrix, users: DataFrame) -> DataFrame:
        """Compute per-movie equation deltas: the new terms for ``users`` minus their stored terms."""
        previous_rows = histories.join_users(
            self._fitted("user", users), "left"
        ).dropna(subset="replaced")
        current_rows = histories.join_users(users)
        shared_cols = (*RATING_KEY, "bias", "factors")
        retractions = previous_rows.selectExpr(
            *shared_cols, "replaced AS rating", "-1 AS sign"
        )
        signed_terms = retractions.union(
            current_rows.selectExpr(*shared_cols, "rating", "1 AS sign")
        )
        terms_by_movie = histories.hot_movies.gather(signed_terms, "movie_id")
        return build_normal_equations(
            terms_by_movie, "movie_id", self._mean, self._training.rank, "sign"
        )

    def _added_up(self, ratings: DataFrame, users: DataFrame) -> DataFrame:
        equations = build_movie_equations(
            RatingMatrix.of(ratings), users, self._mean, self._training.rank
        )
        return equations.withColumn("peak", F.expr(_LARGEST_SUM))

    def _all_ratings(self) -> DataFrame:
        return self._ratings.read().select(*RATING_KEY, "rating")

    def _fitted(self, kind: str, df: DataFrame) -> DataFrame:
        entity_ids = df.selectExpr(f"{kind}_id AS entity_id")
        return FactorModel.of_kind(self.model.read_for(entity_ids), kind)
