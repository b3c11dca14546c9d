"""DuckDB reference queries for :mod:`filmkin.plans.text_ids`."""

from filmkin.plans.inputs_sql import MOVIE_LINES, RATING_LINES, knn_lists

INDEX_TEXT_IDS = rf"""
WITH {RATING_LINES},
named AS (
    SELECT line_id, f[1] AS user_text, f[2] AS movie_text, TRY_CAST(f[3] AS DOUBLE) AS rating,
        min(line_id) OVER (PARTITION BY f[1]) AS user_line,
        min(line_id) OVER (PARTITION BY f[2]) AS movie_line
    FROM rating_fields WHERE regexp_full_match(f[3], '[+-]?[0-9]{{1,18}}(\.[0-9]+)?'))
SELECT line_id, user_text, movie_text, dense_rank() OVER (ORDER BY user_line) AS user_id,
    dense_rank() OVER (ORDER BY movie_line) AS movie_id, rating
FROM named
"""

RECOMMEND_TEXT_IDS = f"""
WITH numbered AS MATERIALIZED ({INDEX_TEXT_IDS}), {MOVIE_LINES},
highest AS (SELECT user_id, movie_id, max(rating) AS rating FROM numbered GROUP BY ALL),
{knn_lists("knn", "highest")},
names AS (
    SELECT f[1] AS movie_text, arg_max(f[2], line_id) AS title
    FROM movie_fields WHERE len(f) >= 2 GROUP BY ALL)
SELECT user_text, rank, movie_text, score, support, title
FROM knn_lists
    JOIN (SELECT DISTINCT user_id, user_text FROM numbered) USING (user_id)
    JOIN (SELECT DISTINCT movie_id, movie_text FROM numbered) USING (movie_id)
    LEFT JOIN names USING (movie_text)
"""
