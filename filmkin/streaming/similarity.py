"""A stored similarity graph, updated incrementally by recomputing only the affected edges."""

from __future__ import annotations

from pyspark.sql import DataFrame

from filmkin.operators.incremental import changed_rows, pair_stats_touching
from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.ratings import RATING_KEY
from filmkin.operators.similarity import COSINE, USER_PAIR, similarity_graph
from filmkin.sources.store import Output
from filmkin.workspace import materialize


class CosineGraph:
    """The ``similarities`` table and its underlying current ratings, sorted by user and by movie.

    Each lookup from users to movies to co-raters reads only the pages that contain its ids.
    """

    def __init__(self, output: Output, min_overlap: int):
        self.by_user = output.keyed_table(
            "current_ratings", *RATING_KEY, bucket_by="user_id"
        )
        self.by_movie = output.keyed_table(
            "ratings_by_movie", *RATING_KEY, bucket_by="movie_id"
        )
        self.edges = output.keyed_table("similarities", *USER_PAIR, bucket_by="user_id")
        self._min_overlap = min_overlap

    def update(self, changed_ratings: DataFrame, batch_id: int) -> None:
        """Propagate a batch already upserted into ``by_user`` to ``by_movie`` and ``edges``."""
        changed_ratings = self.by_movie.upsert(
            changed_ratings.drop("rated_at"), batch_id
        )
        if not self.edges.exists():
            full_graph = similarity_graph(
                RatingMatrix.of(changed_ratings), COSINE, self._min_overlap
            )
            self.edges.upsert(full_graph, batch_id)
            return
        recomputed = materialize(self._edges_touched_by(changed_ratings))
        changed_edges = changed_rows(
            self.edges.read_for(recomputed), recomputed, USER_PAIR
        )
        self.edges.upsert(changed_edges.drop("outcome"), batch_id)

    def _edges_touched_by(self, changed_ratings: DataFrame) -> DataFrame:
        """Recompute every edge that may be affected by ``changed_ratings``.

        A regular user is compared with the raters of all their movies. A hot user (such as a guest
        account) has too many, so they are compared only with the raters of their changed movies.
        """
        histories = RatingMatrix.of(
            self.by_user.read_for(changed_ratings).drop("rated_at")
        )
        hot_users = histories.hot_users
        regular_changes, hot_changes = hot_users.split(changed_ratings, "user_id")
        regular_ratings, _ = hot_users.split(histories.ratings, "user_id")
        edges = self._edges_of(regular_changes, self.by_movie.read_for(regular_ratings))
        if not hot_users:
            return edges
        co_raters = materialize(self.by_movie.read_for(hot_changes))
        hot_edges = self._edges_of(hot_changes, self.by_user.read_for(co_raters))
        return edges.unionByName(hot_edges).dropDuplicates(USER_PAIR)

    def _edges_of(
        self, changed_ratings: DataFrame, neighborhood_ratings: DataFrame
    ) -> DataFrame:
        users = materialize(changed_ratings.select("user_id").distinct())
        matrix = RatingMatrix.of(neighborhood_ratings.drop("rated_at"))
        return COSINE.edges(pair_stats_touching(matrix, users, self._min_overlap))
