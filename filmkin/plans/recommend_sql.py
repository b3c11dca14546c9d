"""DuckDB reference queries for :mod:`filmkin.plans.recommend`."""

from filmkin.plans.content_sql import USER_SCORES
from filmkin.plans.inputs_sql import (
    CURRENT,
    REQUESTED,
    item_lists,
    knn_lists,
    nearest_movies,
    ranked_lists_cte,
    votes,
)

RECOMMEND_ALL_USERS = f"""
WITH {CURRENT}, {knn_lists("knn", "latest")}
SELECT knn_lists.*, title FROM knn_lists LEFT JOIN movies USING (movie_id)
"""

RECOMMEND_UNSEEN = f"""
WITH {CURRENT}, {knn_lists("knn", "latest", unseen=True)}
SELECT knn_lists.*, title FROM knn_lists LEFT JOIN movies USING (movie_id)
"""

RECOMMEND_PEARSON_ALL_USERS = f"""
WITH {CURRENT}, {votes("pearson", "latest", "pearson", 100, 10)},
{ranked_lists_cte("pearson", "stable_score", 20, "support DESC, movie_id", unseen=True)}
SELECT * FROM pearson_lists
"""

RECOMMEND_DAMPED = f"""
WITH {CURRENT}, {votes("damped", "latest", "cosine", 200, 10)},
{ranked_lists_cte("damped", "damped_score", 30, "support DESC, movie_id", unseen=True)}
SELECT * FROM damped_lists
"""

RECOMMEND_ITEM_BASED = f"""
WITH {CURRENT}, {nearest_movies("latest")}, {item_lists("latest")} SELECT * FROM item_lists
"""

RECOMMEND_HYBRID = f"""
WITH {CURRENT}, {USER_SCORES}, {votes("knn", "latest", "cosine", 200, 10)},
blended AS (
    SELECT user_id, v.movie_id, mean_score AS collaborative, coalesce(fit, 0) AS content,
        round(collaborative + 5 * content, 9) AS score
    FROM knn_votes v LEFT JOIN scores s ON person = user_id AND s.movie_id = v.movie_id
    WHERE NOT seen)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank,
    movie_id, collaborative, content, score
FROM blended QUALIFY rank <= 20
"""

RECOMMEND_WITH_FALLBACK = f"""
WITH {CURRENT}, {REQUESTED}, {knn_lists("knn", "latest", unseen=True, only_requested=True)}
SELECT user_id, place::INT AS rank, movie_id, origin, score FROM (
    SELECT user_id, movie_id, score, if(rank IS NULL, 'popular', 'neighbors') AS origin,
        row_number() OVER (
            PARTITION BY user_id ORDER BY rank NULLS LAST, raters DESC, movie_id) AS place
    FROM requested CROSS JOIN (SELECT movie_id, count(*) AS raters FROM latest GROUP BY ALL)
    ANTI JOIN latest USING (user_id, movie_id) LEFT JOIN knn_lists USING (user_id, movie_id))
WHERE place <= 30
"""

EXPLAIN_RECOMMENDATIONS = f"""
WITH {CURRENT}, {REQUESTED}, {knn_lists("knn", "latest", only_requested=True)}
SELECT l.user_id, l.movie_id, neighbor_id, l.rank, score, similarity, rating
FROM knn_lists l JOIN knn_neighbors n USING (user_id)
JOIN latest r ON r.user_id = neighbor_id AND r.movie_id = l.movie_id
"""

PREDICT_WEIGHTED = f"""
WITH {CURRENT}, {REQUESTED}, {votes("cosine", "latest", "cosine", 100, 1, only_requested=True)}
SELECT user_id, movie_id, abs_score AS score, support, seen FROM cosine_votes
"""

PREDICT_CENTERED = f"""
WITH {CURRENT}, {REQUESTED}, {votes("pearson", "latest", "pearson", 100, 1, only_requested=True)}
SELECT user_id, movie_id, centered_score AS score, stable_score, support FROM pearson_votes
"""
