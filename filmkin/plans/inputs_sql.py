"""Common table expressions (CTEs) shared by the ``*_sql`` modules.

Those modules define a DuckDB reference query for each job, over views named after the input
tables. The queries are not optimized for scale; the tests use them to verify each job's output.
"""

CURRENT = """
usable AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)),
latest AS (
    SELECT user_id, movie_id, rating, rated_at FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1)"""

HOLDOUT = f"""{CURRENT},
marked AS (
    SELECT *, row_number() OVER (
            PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, movie_id DESC)
        <= count(*) OVER (PARTITION BY user_id) // 5 AS held
    FROM latest),
training AS (SELECT user_id, movie_id, rating FROM marked WHERE NOT held),
held_out AS (SELECT user_id, movie_id, rating FROM marked WHERE held)"""

REQUESTED = """
requested AS (SELECT DISTINCT user_id FROM rec_requests WHERE user_id IS NOT NULL)"""

# The characters with the Unicode property White_Space.
_SPACE = r"\t-\r\x{85}\p{Z}"

RATING_LINES = rf"""
rating_fields AS (SELECT *, regexp_extract_all(line, '[^{_SPACE}]+') AS f FROM rating_lines),
rating_status AS (
    SELECT *, CASE
        WHEN len(f) = 0 THEN 'blank'
        WHEN len(f) < 3 THEN 'short'
        WHEN NOT regexp_full_match(f[1] || ' ' || f[2], '[0-9]{{1,18}} [0-9]{{1,18}}') THEN 'id'
        WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]{{1,18}}(\.[0-9]+)?') THEN 'value'
        ELSE 'accepted' END AS status
    FROM rating_fields),
accepted AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS movie_id,
        TRY_CAST(f[3] AS DOUBLE) AS rating,
        CASE WHEN regexp_full_match(f[4], '[0-9]{{1,10}}')
            THEN make_timestamp(TRY_CAST(f[4] AS BIGINT) * 1000000) END AS rated_at
    FROM rating_status WHERE status = 'accepted'),
delivered AS (SELECT user_id, movie_id, max(rating) AS rating FROM accepted GROUP BY ALL)"""

MOVIE_LINES = rf"""
movie_text AS (
    SELECT line_id, coalesce(array_to_string(list_transform(
        regexp_extract_all(hex(line), '..'), lambda b: chr(('0x' || b)::INT)), ''), '') AS line
    FROM movie_lines),
movie_fields AS (SELECT *, string_split(line, '|') AS f FROM movie_text),
movie_status AS (
    SELECT *, TRY_CAST(f[1] AS BIGINT) AS movie_id, CASE
        WHEN regexp_full_match(line, '[{_SPACE}]*') THEN 'blank'
        WHEN len(f) < 6 THEN 'short'
        WHEN NOT regexp_full_match(f[1], '[0-9]{{1,18}}') THEN 'id'
        WHEN NOT list_has_all(['0', '1'], f[6:]) THEN 'value'
        ELSE 'accepted' END AS status
    FROM movie_fields),
delivered_movies AS (
    SELECT movie_id, f[2] AS title, TRY_CAST(f[6:] AS INT[]) AS genre_flags, line_id
    FROM movie_status WHERE status = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1),
titles AS (
    SELECT movie_id, f[2] AS title, regexp_replace(f[2], '[^\x00-\x7F]', '', 'g') AS ascii_title
    FROM movie_status WHERE len(f) >= 2 AND regexp_full_match(f[1], '[0-9]{{1,18}}')
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1)"""

GENRE_NAMES = """
genre_names AS (
    SELECT TRY_CAST(f[2] AS INT) AS genre_id, arg_max(f[1], line_id) AS genre
    FROM (SELECT line_id, string_split(line, '|') AS f FROM genre_lines)
    WHERE regexp_full_match(f[2], '[0-9]{1,9}') GROUP BY ALL)"""


def movie_genres(catalog: str = "movies") -> str:
    """Build the ``movie_genres(movie_id, genre_id)`` CTE from a catalog's genre flags."""
    return f"""
movie_genres AS (
    SELECT movie_id, genre_id::INT AS genre_id FROM (
        SELECT movie_id, unnest(genre_flags) AS flag, unnest(range(len(genre_flags))) AS genre_id
        FROM {catalog})
    WHERE flag = 1)"""


def pair_sums(
    name: str, ratings: str, min_overlap: int, only_requested: bool = False
) -> str:
    """Build a CTE of rating sums and cosine and Pearson similarities per ordered user pair."""
    user_filter = "AND a.user_id IN (FROM requested)" if only_requested else ""
    return f"""
{name} AS (
    SELECT a.user_id, b.user_id AS neighbor_id, count(*) AS overlap,
        sum(a.rating) AS sum_x, sum(b.rating) AS sum_y, sum(a.rating * b.rating) AS sum_xy,
        sum(a.rating * a.rating) AS sum_xx, sum(b.rating * b.rating) AS sum_yy,
        round(coalesce(sum_xy / nullif(sqrt(sum_xx * sum_yy), 0), 0), 9) AS cosine,
        CASE WHEN min(a.rating) = max(a.rating) OR min(b.rating) = max(b.rating) THEN 0
            ELSE round(corr(a.rating, b.rating), 9) END AS pearson
    FROM {ratings} a JOIN {ratings} b USING (movie_id)
    WHERE a.user_id <> b.user_id {user_filter}
    GROUP BY a.user_id, b.user_id HAVING count(*) >= {min_overlap})"""


def neighbors(
    name: str,
    ratings: str,
    metric: str,
    k: int,
    min_overlap: int,
    only_requested: bool = False,
) -> str:
    """Build the ``<name>_neighbors`` CTE, ranking each user's ``k`` nearest neighbors."""
    return f"""{pair_sums(f"{name}_pairs", ratings, min_overlap, only_requested)},
{name}_neighbors AS (
    SELECT user_id, row_number() OVER (
            PARTITION BY user_id ORDER BY {metric} DESC, overlap DESC, neighbor_id)::INT AS rank,
        neighbor_id, {metric} AS similarity, overlap
    FROM {name}_pairs QUALIFY rank <= {k})"""


def votes(
    name: str,
    ratings: str,
    metric: str,
    k: int,
    min_overlap: int,
    only_requested: bool = False,
) -> str:
    """Build the ``<name>_votes`` CTE with all score variants per user and neighbor-rated movie."""
    return f"""{neighbors(name, ratings, metric, k, min_overlap, only_requested)},
{name}_means AS (SELECT user_id, avg(rating) AS mean FROM {ratings} GROUP BY ALL),
{name}_sums AS (
    SELECT n.user_id, r.movie_id, count(*) AS support,
        sum(similarity * rating) AS weighted, sum(similarity * (rating - mean)) AS deviations,
        nullif(round(sum(similarity), 9), 0) AS weight,
        nullif(round(sum(abs(similarity)), 9), 0) AS abs_weight
    FROM {name}_neighbors n JOIN {ratings} r ON r.user_id = n.neighbor_id
        JOIN {name}_means m ON m.user_id = n.neighbor_id
    GROUP BY n.user_id, r.movie_id),
{name}_votes AS (
    SELECT user_id, movie_id, support, rating IS NOT NULL AS seen, weighted, abs_weight,
        round(coalesce(weighted / weight, 0), 9) AS mean_score,
        round(coalesce(weighted / abs(weight), 0), 9) AS abs_score,
        round(coalesce(mean + deviations / abs(weight), 0), 9) AS centered_score,
        round(coalesce(mean + deviations / abs_weight, 0), 9) AS stable_score,
        round(mean + deviations / (coalesce(abs_weight, 0) + 10), 9) AS damped_score
    FROM {name}_sums JOIN {name}_means USING (user_id)
        LEFT JOIN {ratings} USING (user_id, movie_id))"""


def ranked_lists_cte(
    name: str, score: str, length: int, ties: str, unseen: bool = False
) -> str:
    """Build the ``<name>_lists`` CTE with each user's top ``length`` movies in ``<name>_votes``."""
    return f"""
{name}_lists AS (
    SELECT user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY {score} DESC, {ties})::INT AS rank,
        movie_id, {score} AS score, support
    FROM {name}_votes WHERE {"NOT seen" if unseen else "true"} QUALIFY rank <= {length})"""


def knn_lists(
    name: str, ratings: str, unseen: bool = False, only_requested: bool = False
) -> str:
    """Build the ``<name>_lists`` CTE with each user's top 30 movies.

    Uses the 200 nearest neighbors by cosine similarity with at least 10 co-rated movies.
    """
    return f"""{votes(name, ratings, "cosine", 200, 10, only_requested)},
{ranked_lists_cte(name, "mean_score", 30, "support DESC, movie_id", unseen)}"""


def nearest_movies(ratings: str) -> str:
    """Build the ``nearest_movies`` CTE with each movie's 20 nearest neighbors.

    Uses cosine similarity and requires at least 10 raters in common.
    """
    return f"""
transposed AS (SELECT movie_id AS user_id, user_id AS movie_id, rating FROM {ratings}),
{neighbors("movie", "transposed", "cosine", 20, 10)},
nearest_movies AS (
    SELECT user_id AS movie_id, rank, neighbor_id AS similar_id, similarity, overlap
    FROM movie_neighbors)"""


def item_lists(ratings: str) -> str:
    """Build the ``item_lists`` CTE with each user's top 20 unrated movies.

    Each movie is scored from the user's ratings of its neighbors in ``nearest_movies``.
    """
    return f"""
item_votes AS (
    SELECT * FROM (
        SELECT user_id, n.movie_id, count(*) AS support, round(coalesce(
            sum(similarity * rating) / nullif(round(sum(similarity), 9), 0), 0), 9) AS mean_score
        FROM nearest_movies n JOIN {ratings} r ON r.movie_id = n.similar_id GROUP BY ALL)
    ANTI JOIN {ratings} USING (user_id, movie_id)),
{ranked_lists_cte("item", "mean_score", 20, "support DESC, movie_id")}"""
