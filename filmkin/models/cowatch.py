"""Co-watch recommendations from implicit feedback: who rated what, ignoring the rating values.

The model is item-based top-N with conditional probabilities (Deshpande and Karypis, ACM TOIS
2004): each movie maps to the movies that the largest fraction of its viewers also watched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmkin.functions.numeric import BILLION
from filmkin.operators.collaborative import PopularityRanking
from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.prediction import similar_movie_votes
from filmkin.operators.ranking import top_n_per_group
from filmkin.operators.ratings import RATING_KEY
from filmkin.operators.similarity import symmetrize_edges, pair_stats


def fit_cowatch(matrix: RatingMatrix, top_n: int, min_overlap: int) -> DataFrame:
    """Return ``(watched_id, movie_id, probability)`` for each movie's ``top_n`` co-watched movies."""
    cooccurrences = symmetrize_edges(
        pair_stats(matrix.transposed(), min_overlap, {})
    ).selectExpr("user_id AS watched_id", "neighbor_id AS movie_id", "overlap")
    rater_counts = matrix.movies().withColumnRenamed("movie_id", "watched_id")
    return (
        top_n_per_group(
            cooccurrences, ["watched_id"], [F.desc("overlap"), "movie_id"], top_n
        )
        .join(rater_counts, "watched_id")
        .selectExpr("watched_id", "movie_id", "overlap / raters AS probability")
    )


def rank_by_cowatch(
    popularity: PopularityRanking, model: DataFrame, length: int
) -> DataFrame:
    """Return ``(user_id, rank, movie_id, score)`` for each user's top unwatched movies.

    A movie's score is the sum of its conditional probabilities given each movie in the user's
    history. Short lists are padded with the most popular movies, with a score of 0.
    """
    similar = model.selectExpr(
        "movie_id", "watched_id AS similar_id", "probability AS similarity"
    )
    votes = similar_movie_votes(popularity.matrix, similar).filter("NOT seen")
    scored = votes.select(*RATING_KEY, (F.col("weight") / BILLION).alias("score"))
    ranked = top_n_per_group(scored, ["user_id"], [F.desc("score"), "movie_id"], length)
    return popularity.fill(ranked, popularity.matrix.users(), length).fillna(
        {"score": 0.0}
    )
