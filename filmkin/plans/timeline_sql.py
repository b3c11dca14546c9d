"""DuckDB reference query for :mod:`filmkin.plans.timeline`, evaluated at each ``received_at``."""

from filmkin.plans.inputs_sql import CURRENT

RATING_TIMELINE = f"""
WITH {CURRENT},
moments AS (SELECT DISTINCT user_id, movie_id, received_at AS moment FROM usable),
in_force AS (
    SELECT user_id, movie_id, moment, rating
    FROM moments JOIN usable USING (user_id, movie_id) WHERE received_at <= moment
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, moment
        ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1),
starts AS (
    FROM in_force
    QUALIFY rating IS DISTINCT FROM lag(rating) OVER (
        PARTITION BY user_id, movie_id ORDER BY moment))
SELECT user_id, movie_id, (row_number() OVER pair)::INT AS version, rating,
    moment AS valid_from, lead(moment) OVER pair AS valid_to
FROM starts WINDOW pair AS (PARTITION BY user_id, movie_id ORDER BY moment)
"""
