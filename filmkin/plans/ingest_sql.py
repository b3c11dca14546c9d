"""DuckDB reference queries for :mod:`filmkin.plans.ingest`."""

from filmkin.plans.inputs_sql import CURRENT, GENRE_NAMES, MOVIE_LINES, RATING_LINES

SCAN_RATINGS = f"WITH {RATING_LINES} SELECT user_id, movie_id, rating FROM accepted"

SCAN_MOVIES = (
    f"WITH {MOVIE_LINES} SELECT movie_id, title, genre_flags FROM delivered_movies"
)

SCAN_TITLES = f"WITH {MOVIE_LINES} SELECT * FROM titles"

SCAN_GENRES = f"WITH {GENRE_NAMES} SELECT * FROM genre_names"

REJECTED_LINES = f"""
WITH {RATING_LINES}, {MOVIE_LINES}
SELECT * FROM (
    SELECT 'rating_lines' AS origin, line_id, status AS reason FROM rating_status
    UNION ALL SELECT 'movie_lines', line_id, status FROM movie_status)
WHERE reason NOT IN ('accepted', 'blank')
"""

MERGE_RATINGS = f"""
WITH {CURRENT}, {RATING_LINES},
offers AS (SELECT *, true AS is_stored FROM latest UNION ALL SELECT *, false FROM accepted)
SELECT user_id, movie_id, rating, rated_at, CASE
    WHEN is_stored THEN 'kept'
    WHEN bool_or(is_stored) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
    ELSE 'inserted' END AS outcome
FROM offers
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
    ORDER BY rated_at DESC NULLS LAST, rating DESC, is_stored DESC) = 1
"""

MERGE_MOVIES = f"""
WITH {MOVIE_LINES}
SELECT movie_id, coalesce(d.title, m.title) AS title,
    coalesce(d.genre_flags, m.genre_flags) AS genre_flags, CASE
    WHEN m.movie_id IS NULL THEN 'inserted'
    WHEN d.movie_id IS NULL THEN 'kept'
    WHEN d.title IS DISTINCT FROM m.title OR d.genre_flags IS DISTINCT FROM m.genre_flags
        THEN 'updated'
    ELSE 'kept' END AS outcome
FROM movies m FULL JOIN delivered_movies d USING (movie_id)
"""
