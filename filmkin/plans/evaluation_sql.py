"""DuckDB reference queries for :mod:`filmkin.plans.evaluation`."""

from filmkin.plans.inputs_sql import CURRENT, HOLDOUT, knn_lists, pair_sums, votes

EVALUATE_RATING_ERROR = f"""
WITH {HOLDOUT}, {votes("cosine", "training", "cosine", 100, 10)},
{votes("pearson", "training", "pearson", 100, 10)},
errors AS (
    SELECT 'user_mean' AS method, mean - rating AS miss
    FROM held_out JOIN cosine_means USING (user_id)
    UNION ALL SELECT 'cosine', weighted / abs_weight - rating
    FROM held_out JOIN cosine_votes USING (user_id, movie_id)
    UNION ALL SELECT 'pearson', stable_score - rating
    FROM held_out JOIN pearson_votes USING (user_id, movie_id) WHERE abs_weight IS NOT NULL)
SELECT method, (SELECT count(*) FROM held_out) AS held_out, count(miss) AS predicted,
    sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM (VALUES ('user_mean'), ('cosine'), ('pearson')) m(method) LEFT JOIN errors USING (method)
GROUP BY method
"""

EVALUATE_TOP_N = f"""
WITH {HOLDOUT}, {knn_lists("knn", "training", unseen=True)},
cutoffs(cutoff) AS (VALUES (10), (20), (30)),
liked AS (
    SELECT user_id, rank, row_number() OVER (PARTITION BY user_id) AS ideal_rank
    FROM held_out LEFT JOIN knn_lists USING (user_id, movie_id) WHERE rating >= 4),
per_user AS (
    SELECT cutoff, user_id, count(*) FILTER (rank <= cutoff) AS hits, count(*) AS n_liked,
        sum(if(rank <= cutoff, 1 / log2(rank + 1), 0))
            / sum(if(ideal_rank <= cutoff, 1 / log2(ideal_rank + 1), 0)) AS gain
    FROM liked CROSS JOIN cutoffs GROUP BY cutoff, user_id)
SELECT cutoff, count(user_id) AS users, avg(hits / cutoff) AS precision,
    avg(hits / n_liked) AS recall, avg(gain) AS ndcg
FROM cutoffs LEFT JOIN per_user USING (cutoff) GROUP BY cutoff
"""

TUNE_NEIGHBORHOOD = f"""
WITH {HOLDOUT}, {pair_sums("pairs", "training", 5)},
grid AS (SELECT k, unnest([5, 10, 20]) AS min_overlap FROM (VALUES (50), (100), (200)) t(k)),
chosen AS (
    SELECT * FROM grid JOIN pairs ON overlap >= min_overlap
    QUALIFY row_number() OVER (PARTITION BY k, min_overlap, user_id
        ORDER BY cosine DESC, overlap DESC, neighbor_id) <= k),
errors AS (
    SELECT k, min_overlap, sum(cosine * t.rating) / sum(cosine) - h.rating AS miss
    FROM held_out h JOIN chosen c USING (user_id)
    JOIN training t ON t.user_id = neighbor_id AND t.movie_id = h.movie_id
    GROUP BY k, min_overlap, h.user_id, h.movie_id, h.rating HAVING round(sum(cosine), 9) > 0)
SELECT k, min_overlap, (SELECT count(*) FROM held_out) AS held_out, count(miss) AS predicted,
    sqrt(avg(miss * miss)) AS rmse
FROM grid LEFT JOIN errors USING (k, min_overlap) GROUP BY k, min_overlap
"""

CATALOG_EXPOSURE = f"""
WITH {CURRENT}, {knn_lists("knn", "latest", unseen=True)}
SELECT movie_id, (SELECT count(*) FROM latest r WHERE r.movie_id = m.movie_id) AS raters,
    count(rank) AS n_lists, min(rank) AS best_rank
FROM movies m LEFT JOIN knn_lists USING (movie_id) GROUP BY m.movie_id
"""
