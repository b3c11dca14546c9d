"""DuckDB reference queries for :mod:`filmkin.plans.ratings`."""

from filmkin.plans.inputs_sql import CURRENT, movie_genres

AUDIT_RATINGS = f"""
WITH {CURRENT}
SELECT (SELECT count(*) FROM ratings) AS n_ratings,
    (SELECT count(*) FROM movies) AS n_movies,
    (SELECT count(*) FROM ratings WHERE user_id IS NULL OR movie_id IS NULL) AS missing_ids,
    (SELECT count(*) FROM ratings WHERE rating IS NULL OR NOT isfinite(rating)) AS bad_ratings,
    count(*) AS usable,
    count(DISTINCT user_id) AS n_users,
    count(*) FILTER (rating < 1 OR rating > 5) AS off_scale,
    count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie,
    count(*) - (SELECT count(*) FROM latest) AS surplus
FROM usable
"""

DISTINCT_RATINGS = f"""
WITH {CURRENT}
SELECT user_id, movie_id, rating, count(*) AS copies,
    count(*) OVER (PARTITION BY user_id, movie_id) > 1 AS conflicting
FROM usable GROUP BY user_id, movie_id, rating
"""

CURRENT_RATINGS = f"""
WITH {CURRENT}
SELECT * FROM latest
JOIN (SELECT user_id, movie_id, count(*) AS versions FROM usable GROUP BY ALL)
    USING (user_id, movie_id)
"""

SHARED_MOVIE_RATINGS = f"""
WITH {CURRENT}
SELECT user_id, movie_id, rating FROM latest QUALIFY count(*) OVER (PARTITION BY movie_id) > 1
"""

MOVIE_RATERS = f"""
WITH {CURRENT}
SELECT movie_id, count(*) AS n_entries,
    list(struct_pack(user_id, rating) ORDER BY user_id, rating) AS raters
FROM (SELECT DISTINCT user_id, movie_id, rating FROM usable)
GROUP BY movie_id HAVING count(*) > 1
"""

MOVIE_RATER_PAGES = f"""
WITH {CURRENT}
SELECT movie_id, (place + 99) // 100 AS page, count(*) AS n_entries,
    list(struct_pack(user_id, rating) ORDER BY user_id) AS raters
FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY user_id) AS place FROM latest)
GROUP BY ALL
"""

USER_HISTORIES = f"""
WITH {CURRENT}
SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids,
    list(rating ORDER BY movie_id) AS ratings
FROM latest GROUP BY user_id
"""

USER_HISTORY_PAGES = f"""
WITH {CURRENT}
SELECT user_id, (place + 99) // 100 AS page, list(movie_id ORDER BY movie_id) AS movie_ids,
    list(rating ORDER BY movie_id) AS ratings
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY movie_id) AS place FROM latest)
GROUP BY ALL
"""

USER_MEANS = f"""
WITH {CURRENT}
SELECT *
FROM (SELECT user_id, count(*) AS n_rows, avg(rating) AS log_mean FROM usable GROUP BY ALL)
JOIN (SELECT user_id, count(*) AS n_movies, avg(rating) AS mean_rating FROM latest GROUP BY ALL)
    USING (user_id)
"""

CENTERED_RATINGS = f"""
WITH {CURRENT}
SELECT user_id, movie_id, rating, avg(rating) OVER (PARTITION BY user_id) AS user_mean,
    round(rating - user_mean, 9) AS deviation
FROM latest
"""

_MOVIE_STATS = f"""{CURRENT},
stats AS (
    SELECT movie_id, count(*) AS raters, round(avg(rating), 9) AS mean_rating,
        round(stddev_pop(rating), 9) AS spread
    FROM latest GROUP BY movie_id)"""

MOVIE_RATING_STATS = f"""
WITH {_MOVIE_STATS}
SELECT movie_id, m.movie_id IS NOT NULL AS in_catalog, title, coalesce(raters, 0) AS raters,
    mean_rating, spread
FROM movies m FULL JOIN stats USING (movie_id)
"""

TOP_MOVIES_PER_GENRE = f"""
WITH {_MOVIE_STATS}, {movie_genres()}
SELECT genre_id, row_number() OVER (
        PARTITION BY genre_id ORDER BY mean_rating DESC, raters DESC, movie_id)::INT AS rank,
    movie_id, title, raters, mean_rating
FROM movie_genres JOIN stats USING (movie_id) JOIN movies USING (movie_id)
WHERE raters >= 10 QUALIFY rank <= 20
"""
