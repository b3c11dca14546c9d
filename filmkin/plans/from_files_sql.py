"""DuckDB reference queries for :mod:`filmkin.plans.from_files`."""

from filmkin.plans.inputs_sql import (
    MOVIE_LINES,
    RATING_LINES,
    REQUESTED,
    item_lists,
    knn_lists,
    nearest_movies,
    ranked_lists_cte,
    votes,
)

_COSINE = f"""{votes("cosine", "delivered", "cosine", 100, 1, only_requested=True)},
{ranked_lists_cte("cosine", "abs_score", 20, "movie_id::VARCHAR DESC")}"""

_PEARSON = f"""{votes("pearson", "delivered", "pearson", 100, 1, only_requested=True)},
{ranked_lists_cte("pearson", "centered_score", 20, "movie_id::VARCHAR DESC")}"""

_KNN = knn_lists("knn", "delivered", only_requested=True)

RECOMMEND_COSINE = f"""
WITH {RATING_LINES}, {MOVIE_LINES}, {REQUESTED}, {_COSINE}
SELECT user_id, rank, movie_id, score, ascii_title AS title
FROM cosine_lists LEFT JOIN titles USING (movie_id)
"""

RECOMMEND_PEARSON = f"""
WITH {RATING_LINES}, {MOVIE_LINES}, {REQUESTED}, {_PEARSON}
SELECT user_id, rank, movie_id, score, ascii_title AS title
FROM pearson_lists LEFT JOIN titles USING (movie_id)
"""

RECOMMEND_KNN = f"""
WITH {RATING_LINES}, {MOVIE_LINES}, {REQUESTED}, {_KNN}
SELECT user_id, rank, movie_id, score, support, title
FROM knn_lists LEFT JOIN titles USING (movie_id)
"""

RECOMMEND_TITLE_LISTS = f"""
WITH {RATING_LINES}, {MOVIE_LINES}, {knn_lists("knn", "delivered")}
SELECT user_id, coalesce(ids, []) AS movie_ids, coalesce(names, []) AS titles
FROM (SELECT DISTINCT user_id FROM delivered)
LEFT JOIN (
    SELECT user_id, list(movie_id ORDER BY rank) AS ids, list(title ORDER BY rank) AS names
    FROM knn_lists LEFT JOIN titles USING (movie_id) GROUP BY user_id) USING (user_id)
"""

COMPARE_RECOMMENDERS = f"""
WITH {RATING_LINES}, {REQUESTED}, {_COSINE}, {_PEARSON}, {_KNN},
listed AS (
    SELECT user_id, c.rank AS c, p.rank AS p, k.rank AS k
    FROM cosine_lists c FULL JOIN pearson_lists p USING (user_id, movie_id)
    FULL JOIN knn_lists k USING (user_id, movie_id))
SELECT user_id, count(c) AS n_cosine, count(p) AS n_pearson, count(k) AS n_knn,
    count(c + p) AS cosine_pearson, count(c + k) AS cosine_knn, count(p + k) AS pearson_knn,
    count(c + p + k) AS in_all
FROM requested LEFT JOIN listed USING (user_id) GROUP BY user_id
"""

RECOMMEND_FOR_VISITORS = f"""
WITH {RATING_LINES}, {nearest_movies("delivered")},
typed_in AS (
    SELECT visitor_id AS user_id, movie_id, max(rating) AS rating FROM visitor_ratings
    WHERE isfinite(rating) GROUP BY ALL),
{item_lists("typed_in")}
SELECT user_id AS visitor_id, rank, movie_id, score, support FROM item_lists
"""
