"""DuckDB reference query for :mod:`filmkin.plans.erasure`.

Recommendations are fully recomputed both before and after the erasure.
"""

from filmkin.plans.inputs_sql import CURRENT, REQUESTED, knn_lists

ERASE_USERS = f"""
WITH {CURRENT}, {REQUESTED}, remaining AS (FROM latest ANTI JOIN requested USING (user_id)),
{knn_lists("old", "latest")}, {knn_lists("new", "remaining")},
everyone AS (
    SELECT user_id, count(*) FILTER (user_id IN (FROM requested)) AS rows_deleted
    FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id),
turnover AS (
    SELECT user_id, count(*) - count(n.rank) AS lost, count(*) - count(o.rank) AS gained
    FROM old_neighbors o FULL JOIN new_neighbors n USING (user_id, neighbor_id) GROUP BY user_id),
old_ids AS (SELECT user_id, list(movie_id ORDER BY rank) AS was FROM old_lists GROUP BY user_id),
new_ids AS (SELECT user_id, list(movie_id ORDER BY rank) AS now FROM new_lists GROUP BY user_id)
SELECT user_id, rows_deleted, coalesce(lost, 0) AS neighbors_lost,
    coalesce(gained, 0) AS neighbors_gained, coalesce(now, []) AS movie_ids,
    was IS DISTINCT FROM now AS list_changed
FROM everyone LEFT JOIN turnover USING (user_id)
    LEFT JOIN old_ids USING (user_id) LEFT JOIN new_ids USING (user_id)
"""
