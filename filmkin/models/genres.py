"""Genre models: per-user genre weights, user segmentation and movie genre prediction."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmkin.functions.arrays import distance, total
from filmkin.functions.kernels import RIGHT_HAND_SIDE
from filmkin.functions.numeric import round9, safe_ratio
from filmkin.models import ridge
from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.ratings import RATING_KEY
from filmkin.workspace import materialize, materialize_with, spread

# Fraction of a genre's overall popularity that is subtracted from its score.
_POPULARITY_DISCOUNT = 0.65


def fit_genre_weights(
    matrix: RatingMatrix, catalog: DataFrame, penalty: float
) -> DataFrame:
    """Fit a ridge regression per user and return ``(user_id, genre_id, n_movies, weight)``.

    A rating is modelled as the user's mean plus their weights for the movie's genres.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    j_indices = (
        f"array_append(slice(genre_ids, place + 1, size(genre_ids)), {RIGHT_HAND_SIDE})"
    )
    ratings = matrix.centered().join_movies(catalog.select("movie_id", "genre_ids"))
    normal_equations = (
        matrix.hot_users.gather(ratings, "user_id")
        .selectExpr(
            "user_id", "rating", "genre_ids", "posexplode(genre_ids) AS (place, i)"
        )
        .selectExpr("user_id", "rating", "i", f"explode({j_indices}) AS j")
        .groupBy("user_id", "i", "j")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("deviation"))
        .withColumn(
            "value",
            F.expr(
                f"IF(j = {RIGHT_HAND_SIDE}, deviation, n + IF(i = j, {penalty}D, 0D))"
            ),
        )
    )
    diagonal = F.when(F.col("i") == F.col("j"), F.struct("i", "n"))
    return (
        normal_equations.groupBy("user_id")
        .agg(
            F.collect_list(F.struct("i", "j", "value")).alias("cells"),
            F.sort_array(F.collect_list(diagonal)).alias("genres"),
        )
        .select("user_id", "genres", ridge.solve(F.col("cells")).alias("weights"))
        .select("user_id", F.inline(F.arrays_zip("genres", "weights")))
        .select(
            "user_id",
            F.col("genres.i").alias("genre_id"),
            F.col("genres.n").alias("n_movies"),
            round9(F.col("weights")).alias("weight"),
        )
    )


def segment_users(
    profiles: DataFrame, n_segments: int, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Cluster users with a positive total weight by their genre shares, using k-means.

    Returns ``(user_id, segment, distance)`` and ``(segment, users, mean_profile)``, where
    ``mean_profile`` is indexed by genre id.
    """
    valid_profiles, metrics = materialize_with(
        spread(profiles, "user_id")
        .withColumn("total", total(F.map_values("weights")))
        .filter("total > 0")
        .sortWithinPartitions("user_id"),
        last_genre=F.max(F.array_max(F.map_keys("weights"))),
        users=F.count("*"),
    )
    genres = range((metrics["last_genre"] or 0) + 1)
    shares = f"transform(sequence(0, {genres[-1]}), genre -> coalesce(weights[genre], 0D) / total)"
    points = valid_profiles.selectExpr("user_id", f"{shares} AS profile")
    if metrics["users"]:
        vectors = points.withColumn("features", array_to_vector("profile"))
        model = KMeans(
            k=n_segments, seed=seed, maxIter=20, predictionCol="segment"
        ).fit(vectors)
        assignments = materialize(model.transform(vectors).drop("features"))
    else:
        assignments = points.withColumn("segment", F.lit(0))

    mean_profile = F.expr(
        f"array({', '.join(f'avg(profile[{genre}])' for genre in genres)})"
    )
    centroids = materialize(
        assignments.groupBy("segment").agg(
            F.count("*").alias("users"), mean_profile.alias("mean_profile")
        )
    )
    # Safe to broadcast: there is one centroid per segment, regardless of the number of users.
    with_centroids = assignments.join(F.broadcast(centroids), "segment")
    centroid_distance = distance("profile", "mean_profile").alias("distance")
    return with_centroids.select("user_id", "segment", centroid_distance), centroids


def predict_genres(
    matrix: RatingMatrix, catalog: DataFrame, min_raters: int, n_folds: int
) -> DataFrame:
    """Predict each movie's genre from its raters, as ``(movie_id, fold, labeled, genre_id)``.

    The prediction is the genre with the largest share of the raters' other rated movies, after
    discounting overall genre popularity. Only out-of-fold labels are used, so accuracy on labeled
    movies estimates how reliable the predictions for unlabeled ones are.
    """
    fold = f"CAST(pmod(movie_id, {n_folds}) AS int)"
    user_fold_window = Window.partitionBy("user_id", "fold")
    other_folds = f"explode(array_remove(sequence(0, {n_folds - 1}), {fold})) AS fold"
    ratings = matrix.join_movies(catalog.select("movie_id", "genre_ids"))
    profiles = materialize(
        matrix.hot_users.gather(ratings, "user_id")
        .selectExpr("user_id", "movie_id", "explode(genre_ids) AS genre_id")
        .selectExpr("user_id", "genre_id", other_folds)
        .groupBy("user_id", "fold", "genre_id")
        .count()
        .withColumn("share", F.col("count") / F.sum("count").over(user_fold_window))
        .groupBy("user_id", "fold")
        .agg(F.collect_list(F.struct("genre_id", "share", "count")).alias("taste"))
        .groupBy("user_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("fold", "taste"))).alias(
                "tastes"
            )
        )
    )
    # Add zero counts so that genres found only on unrated movies remain candidates.
    zero_counts = catalog.selectExpr(
        "movie_id", "explode(genre_ids) AS genre_id"
    ).selectExpr(other_folds, "genre_id", "0L AS count")
    popularity = (
        profiles.selectExpr("explode(tastes) AS (fold, taste)")
        .select("fold", F.inline("taste"))
        .drop("share")
        .unionByName(zero_counts)
        .groupBy("fold", "genre_id")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "usual",
            safe_ratio("count", F.sum("count").over(Window.partitionBy("fold"))),
        )
    )
    movies = materialize(
        catalog.join(
            matrix.movies().filter(F.col("raters") >= min_raters), "movie_id"
        ).selectExpr(
            "movie_id", f"{fold} AS fold", "size(genre_ids) > 0 AS labeled", "raters"
        )
    )
    rater_profiles = matrix.join_users(profiles).selectExpr(
        *RATING_KEY, f"tastes[{fold}] AS taste"
    )
    share_totals = (
        matrix.hot_movies.gather(rater_profiles, "movie_id")
        .select("movie_id", F.inline("taste"))
        .groupBy("movie_id", "genre_id")
        .agg(F.sum("share").alias("shares"))
    )
    lift = F.expr(f"coalesce(shares, 0D) / raters - {_POPULARITY_DISCOUNT}D * usual")
    # Safe to broadcast: popularity has one row per fold and genre.
    return (
        movies.join(F.broadcast(popularity), "fold", "left")
        .join(share_totals, ["movie_id", "genre_id"], "left")
        .groupBy("movie_id", "fold", "labeled")
        .agg(
            F.max_by("genre_id", F.struct(round9(lift), -F.col("genre_id"))).alias(
                "genre_id"
            )
        )
    )
