"""DuckDB reference queries for :mod:`filmkin.plans.content`."""

from filmkin.plans.inputs_sql import CURRENT, GENRE_NAMES, MOVIE_LINES, movie_genres


def content_scores(ratings_query: str, catalog: str = "movies") -> str:
    """Build the ``weights`` (per person and genre) and ``scores`` (per person and movie) CTEs.

    Only movies with a genre in the person's profile are scored. ``ratings_query`` must return
    ``(person, movie_id, rating)``.
    """
    return f"""{movie_genres(catalog)},
weights AS (
    SELECT person, genre_id, count(*) AS n_movies, sum(rating) AS weight,
        nullif(sum(weight) OVER (PARTITION BY person), 0) AS total
    FROM ({ratings_query}) JOIN movie_genres USING (movie_id) WHERE isfinite(rating)
    GROUP BY person, genre_id),
scores AS (
    SELECT person, movie_id, round(sum(weight) / any_value(total), 9) AS fit
    FROM weights JOIN movie_genres USING (genre_id) GROUP BY person, movie_id)"""


USER_SCORES = content_scores("SELECT user_id AS person, movie_id, rating FROM latest")

_VISITOR_SCORES = content_scores(
    "SELECT visitor_id AS person, movie_id, rating FROM visitor_ratings",
    "delivered_movies",
)

_DECODED = f"""{GENRE_NAMES},
decoded AS (
    SELECT movie_id, string_agg(genre, ',' ORDER BY genre_id) AS genres
    FROM movie_genres JOIN genre_names USING (genre_id) GROUP BY movie_id)"""

VISITOR_LISTS = f"""{MOVIE_LINES}, {_VISITOR_SCORES},
visitor_lists AS (
    SELECT person AS visitor_id, row_number() OVER (
            PARTITION BY person ORDER BY coalesce(fit, 0) DESC, movie_id)::INT AS rank,
        movie_id, coalesce(fit, 0) AS score, title, line_id
    FROM (SELECT DISTINCT visitor_id AS person FROM visitor_ratings) CROSS JOIN delivered_movies
    LEFT JOIN scores USING (person, movie_id) QUALIFY rank <= 20)"""

RECOMMEND_CONTENT = f"""
WITH {VISITOR_LISTS}, {_DECODED}
SELECT visitor_id, rank, movie_id, score, title, coalesce(genres, '') AS genres
FROM visitor_lists LEFT JOIN decoded USING (movie_id)
"""

CONTENT_REPORT = f"""
WITH {VISITOR_LISTS}, {_DECODED}
SELECT visitor_id, row_number() OVER (PARTITION BY visitor_id ORDER BY line_id)::INT AS position,
    concat('Movie ID: ', movie_id, chr(9), 'Title: ', title, chr(9), 'Genres: ', genres) AS line
FROM visitor_lists LEFT JOIN decoded USING (movie_id)
"""

VISITOR_PROFILES = f"""
WITH {MOVIE_LINES}, {_VISITOR_SCORES}
SELECT person AS visitor_id, genre_id, n_movies, weight, coalesce(weight / total, 0) AS share
FROM weights
"""

MOVIE_GENRE_ROWS = f"""
WITH {movie_genres()}, {GENRE_NAMES}
SELECT movie_id, genre_id, genre FROM movie_genres LEFT JOIN genre_names USING (genre_id)
"""

DECODE_GENRES = f"""
WITH {movie_genres()}, {_DECODED}
SELECT movie_id, title, coalesce(genres, '') AS genres
FROM movies LEFT JOIN decoded USING (movie_id)
"""

CONTENT_PROFILES = f"""
WITH {CURRENT}, {USER_SCORES}
SELECT person AS user_id, genre_id, n_movies, weight, coalesce(weight / total, 0) AS share
FROM weights
"""

SORT_CATALOG = f"""
WITH {content_scores("SELECT 0 AS person, movie_id, rating FROM visitor_ratings")}
SELECT movie_id, row_number() OVER (ORDER BY coalesce(fit, 0) DESC, movie_id) AS rank,
    coalesce(fit, 0) AS score, title
FROM movies LEFT JOIN scores USING (movie_id)
"""

RECOMMEND_CONTENT_ALL_USERS = f"""
WITH {CURRENT}, {USER_SCORES}
SELECT person AS user_id, row_number() OVER (
        PARTITION BY person ORDER BY coalesce(fit, 0) DESC, movie_id)::INT AS rank,
    movie_id, coalesce(fit, 0) AS score, title
FROM (SELECT DISTINCT user_id AS person FROM latest) CROSS JOIN movies
ANTI JOIN (SELECT user_id AS person, movie_id FROM latest) USING (person, movie_id)
LEFT JOIN scores USING (person, movie_id) QUALIFY rank <= 20
"""

AUDIENCE_FOR_NEW_MOVIES = f"""
WITH {CURRENT}, {USER_SCORES}
SELECT movie_id, row_number() OVER (
        PARTITION BY movie_id ORDER BY coalesce(fit, 0) DESC, person)::INT AS rank,
    person AS user_id, coalesce(fit, 0) AS score
FROM (SELECT movie_id FROM movie_genres EXCEPT SELECT movie_id FROM latest)
CROSS JOIN (SELECT user_id AS person FROM latest GROUP BY user_id HAVING count(*) >= 10)
LEFT JOIN scores USING (person, movie_id) QUALIFY rank <= 20
"""

SIMILAR_MOVIES_BY_GENRE = f"""
WITH {CURRENT}, {movie_genres()},
sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS n FROM movie_genres),
alike AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) / (a.n + b.n - count(*)) AS similarity
    FROM sized a JOIN sized b USING (genre_id) WHERE a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.n, b.n),
known AS (SELECT movie_id AS similar_id, count(*) AS n FROM latest GROUP BY ALL)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id
        ORDER BY similarity DESC, coalesce(n, 0) DESC, similar_id)::INT AS rank,
    similar_id, similarity, coalesce(n, 0) AS raters
FROM alike LEFT JOIN known USING (similar_id) QUALIFY rank <= 10
"""
