"""Association rule mining over users' liked movies (Agrawal and Srikant, VLDB 1994)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.paths import paths_between
from filmkin.operators.ratings import RATING_KEY
from filmkin.operators.similarity import pair_stats
from filmkin.operators.skew import look_up, salted_join
from filmkin.workspace import materialize, spill


def association_rules(
    likes: RatingMatrix, min_support: int, min_confidence: float
) -> DataFrame:
    """Mine association rules with one or two movies in the antecedent.

    Returns ``(liked_ids, movie_id, support, confidence, lift)``.
    """
    like_counts = materialize(likes.movies())
    pairs = spill(
        pair_stats(likes.transposed(), min_support, {}).toDF("a", "b", "support")
    )
    triples = _frequent_triples(likes, pairs, like_counts, min_support)
    itemsets = spill(pairs.selectExpr("array(a, b) AS ids", "support").union(triples))

    rules = itemsets.selectExpr(
        "ids", "explode(ids) AS movie_id", "support"
    ).withColumn("ids", F.array_remove("ids", F.col("movie_id")))
    antecedents = like_counts.selectExpr("array(movie_id)", "raters").union(
        itemsets.filter("size(ids) = 2")
    )
    strong_rules = spill(
        look_up(rules, antecedents.toDF("ids", "premise"), "ids")
        .withColumn("confidence", F.col("support") / F.col("premise"))
        .filter(F.col("confidence") >= min_confidence)
    )
    lift = F.col("confidence") / (F.col("raters") / likes.users().count())
    return look_up(strong_rules, like_counts, "movie_id").select(
        F.col("ids").alias("liked_ids"),
        "movie_id",
        "support",
        "confidence",
        lift.alias("lift"),
    )


def _frequent_triples(
    likes: RatingMatrix, pairs: DataFrame, like_counts: DataFrame, min_support: int
) -> DataFrame:
    """Return ``(ids, support)`` for frequent 3-itemsets.

    Each itemset is counted over the users who like its least frequent movie, the anchor. Only
    movies that form a frequent pair with the anchor are candidates. This limits fan-out for users
    with long histories, and a popular anchor is paired only with movies at least as popular.
    """
    for item_col in ("a", "b"):
        pairs = look_up(
            pairs, like_counts.toDF(item_col, f"{item_col}_likers"), item_col
        )
    sorted_pair = "IF(a_likers <= b_likers, array(a, b), array(b, a))"
    anchor_pairs = pairs.selectExpr(
        f"{sorted_pair}[0] AS anchor", f"{sorted_pair}[1] AS movie_id"
    )

    movie_ids = F.sort_array(F.collect_list("movie_id")).alias("ids")
    hot_movies = likes.hot_movies
    blocks = likes.movie_blocks
    baskets = (
        _users_liking_both(likes, anchor_pairs)
        .groupBy("anchor", "user_id")
        .agg(movie_ids)
    )
    if not blocks:
        return _count_triples(hot_movies.gather(baskets, "anchor"), min_support)

    # Salting shuffles partial counts, even for infrequent triples, so only salt the hot anchors.
    regular_baskets, hot_baskets = hot_movies.split(materialize(baskets), "anchor")
    triples = _count_triples(
        regular_baskets.repartition(blocks.count, "anchor"), min_support
    )
    return triples.union(
        _count_triples(hot_movies.gather(hot_baskets, "anchor"), min_support)
    )


def _users_liking_both(likes: RatingMatrix, anchor_pairs: DataFrame) -> DataFrame:
    """Return ``(anchor, movie_id, user_id)`` for each user who likes both movies of a pair."""
    if not likes.movie_blocks:
        anchor_likes = likes.ratings.selectExpr("movie_id AS anchor", "user_id")
        candidates = salted_join(
            anchor_likes,
            anchor_pairs,
            "anchor",
            left_hot=likes.hot_movies,
            expands=True,
        )
        return candidates.join(likes.ratings, RATING_KEY, "left_semi")
    endpoints = materialize(anchor_pairs.toDF("source", "target"))
    movie_links = likes.links().reversed()
    parts = paths_between(
        endpoints,
        movie_links.rows.selectExpr("source", "target AS via"),
        movie_links,
        movie_links,
    )
    matches = reduce(
        DataFrame.union, (paths.select("source", "target", "via") for paths in parts)
    )
    return likes.movie_blocks.spread(matches, "source", "via").toDF(
        "anchor", "movie_id", "user_id"
    )


def _count_triples(baskets: DataFrame, min_support: int) -> DataFrame:
    return (
        baskets.selectExpr("anchor", "ids", "posexplode(ids) AS (place, b)")
        .selectExpr("anchor", "b", "explode(slice(ids, place + 2, size(ids))) AS c")
        .groupBy("anchor", "b", "c")
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") >= min_support)
        .selectExpr("sort_array(array(anchor, b, c)) AS ids", "support")
    )
