"""DuckDB reference queries for :mod:`filmkin.plans.similarity`."""

from filmkin.plans.inputs_sql import (
    CURRENT,
    REQUESTED,
    nearest_movies,
    neighbors,
    pair_sums,
)

CORATING_PAIRS = f"""
WITH {CURRENT}, {REQUESTED}
SELECT a.user_id, b.user_id AS neighbor_id, movie_id, a.rating, b.rating AS neighbor_rating
FROM latest a JOIN latest b USING (movie_id)
WHERE a.user_id <> b.user_id AND a.user_id IN (FROM requested)
"""

CAPPED_CORATING_PAIRS = f"""
WITH {CURRENT},
kept AS (
    SELECT * FROM latest QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY md5(movie_id || ':' || user_id), user_id) <= 10)
SELECT movie_id, a.user_id, b.user_id AS neighbor_id, a.rating, b.rating AS neighbor_rating
FROM kept a JOIN kept b USING (movie_id) WHERE a.user_id < b.user_id
"""

ALL_USER_PAIRS = f"""
WITH {CURRENT}, {REQUESTED}, {pair_sums("pairs", "latest", 1, only_requested=True)},
members AS (SELECT DISTINCT user_id FROM latest JOIN requested USING (user_id))
SELECT a.user_id, b.user_id AS neighbor_id, coalesce(overlap, 0) AS overlap,
    coalesce(cosine, 0) AS similarity
FROM members a JOIN members b ON a.user_id < b.user_id
LEFT JOIN pairs p ON p.user_id = a.user_id AND p.neighbor_id = b.user_id
"""

OVERLAP_HISTOGRAM = f"""
WITH {CURRENT}, {pair_sums("sharing", "latest", 1)},
counts AS (
    SELECT overlap, count(*) // 2 AS pairs FROM sharing GROUP BY overlap
    UNION ALL
    SELECT 0, (n * (n - 1) - (SELECT count(*) FROM sharing)) // 2
    FROM (SELECT count(DISTINCT user_id) AS n FROM latest))
SELECT overlap, pairs, sum(pairs) OVER (ORDER BY overlap DESC)::BIGINT AS pairs_at_least
FROM counts WHERE pairs > 0
"""

COMMON_RATINGS = f"""
WITH {CURRENT}
SELECT a.user_id, b.user_id AS neighbor_id, count(*) AS overlap,
    list(struct_pack(movie_id, rating := a.rating, neighbor_rating := b.rating)
        ORDER BY movie_id) AS shared
FROM latest a JOIN latest b USING (movie_id) WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id HAVING count(*) >= 10
"""

COSINE_SIMILARITY = f"""
WITH {CURRENT}, {pair_sums("pairs", "latest", 10)}
SELECT user_id, neighbor_id, overlap, cosine AS similarity FROM pairs WHERE user_id < neighbor_id
"""

PEARSON_SIMILARITY = f"""
WITH {CURRENT}, {pair_sums("pairs", "latest", 10)}
SELECT user_id, neighbor_id, overlap, pearson AS similarity FROM pairs WHERE user_id < neighbor_id
"""

TOP_K_NEIGHBORS = f"""
WITH {CURRENT}, {neighbors("knn", "latest", "cosine", 200, 10)} SELECT * FROM knn_neighbors
"""

NEIGHBOR_LISTS = f"""
WITH {CURRENT}, {neighbors("best", "latest", "pearson", 100, 10)}
SELECT user_id, coalesce(candidates, 0) AS candidates, coalesce(neighbors, []) AS neighbors
FROM (SELECT DISTINCT user_id FROM latest)
LEFT JOIN (SELECT user_id, count(*) AS candidates FROM best_pairs GROUP BY ALL) USING (user_id)
LEFT JOIN (
    SELECT user_id, list(struct_pack(neighbor_id, similarity, overlap) ORDER BY rank) AS neighbors
    FROM best_neighbors GROUP BY ALL) USING (user_id)
"""

SIMILAR_MOVIES = (
    f"""WITH {CURRENT}, {nearest_movies("latest")} SELECT * FROM nearest_movies"""
)

MOVIE_ASSOCIATION_RULES = f"""
WITH {CURRENT},
likes AS (SELECT user_id, movie_id FROM latest WHERE rating >= 4),
premises AS (
    SELECT *, count(*) OVER (PARTITION BY liked_ids) AS premise FROM (
        SELECT user_id, [movie_id] AS liked_ids FROM likes
        UNION ALL
        SELECT user_id, [a.movie_id, b.movie_id] FROM likes a JOIN likes b USING (user_id)
        WHERE a.movie_id < b.movie_id)
    QUALIFY premise >= 10),
shares AS (
    SELECT movie_id, count(*) / (SELECT count(DISTINCT user_id) FROM likes) AS share
    FROM likes GROUP BY movie_id)
SELECT liked_ids, movie_id, count(*) AS support, count(*) / premise AS confidence,
    count(*) / premise / share AS lift
FROM premises JOIN likes USING (user_id) JOIN shares USING (movie_id)
WHERE NOT list_contains(liked_ids, movie_id)
GROUP BY liked_ids, movie_id, premise, share HAVING support >= 10 AND confidence >= 0.5
"""
