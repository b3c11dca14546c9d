"""DuckDB SQL equivalents of the final results of :mod:`filmkin.streaming.activity`."""

from filmkin.plans.inputs_sql import CURRENT, knn_lists

STREAM_RATING_SESSIONS = f"""
WITH {CURRENT},
timed AS (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM usable WHERE rated_at NOTNULL),
gaps AS (
    SELECT *, rated_at > lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at)
        + INTERVAL 30 MINUTE AS opens
    FROM timed),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting
    FROM gaps)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_ratings,
    avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, sitting
"""

STREAM_TRENDING_MOVIES = f"""
WITH {CURRENT},
weekly AS (
    SELECT date_trunc('week', rated_at)::DATE AS week_start, movie_id,
        count(DISTINCT user_id) AS raters
    FROM usable WHERE received_at <= rated_at + INTERVAL 7 DAY GROUP BY ALL)
SELECT week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY raters DESC, movie_id)::INT AS rank,
    movie_id, raters
FROM weekly QUALIFY rank <= 10
"""

STREAM_ATTRIBUTE_RATINGS = f"""
WITH {CURRENT},
earlier AS (
    SELECT user_id, movie_id, rating FROM usable
    WHERE received_at < (SELECT min(requested_at) FROM rec_requests)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1),
{knn_lists("served", "earlier", unseen=True)},
credited AS (
    SELECT request_id, user_id, movie_id, rating
    FROM (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM usable)
        JOIN rec_requests USING (user_id)
    WHERE requested_at BETWEEN rated_at - INTERVAL 7 DAY AND rated_at
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, rating, rated_at
        ORDER BY requested_at DESC, request_id DESC) = 1)
SELECT request_id, user_id, count(rating) AS n_ratings, avg(rating) AS mean_rating,
    count(DISTINCT movie_id) FILTER (rank IS NOT NULL) AS hits
FROM rec_requests LEFT JOIN credited USING (request_id, user_id)
    LEFT JOIN served_lists USING (user_id, movie_id)
GROUP BY request_id, user_id
"""
