"""DuckDB reference queries for :mod:`filmkin.plans.refresh`, comparing two full recomputes."""

from filmkin.plans.inputs_sql import CURRENT, knn_lists, pair_sums

_BEFORE_AND_AFTER = f"""{CURRENT},
earlier AS (
    SELECT user_id, movie_id, rating FROM usable
    WHERE received_at < (SELECT max(received_at) FROM ratings) - INTERVAL 7 DAY
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1)"""

_ROUNDED = "SELECT user_id, neighbor_id, overlap, round(COLUMNS('sum_.*'), 9)"

REFRESH_PAIR_STATS = f"""
WITH {_BEFORE_AND_AFTER}, {pair_sums("old_pairs", "earlier", 10)},
{pair_sums("new_pairs", "latest", 10)}
SELECT n.*,
    CASE WHEN o.overlap IS NULL THEN 'inserted' WHEN n = o THEN 'kept' ELSE 'updated' END AS outcome
FROM ({_ROUNDED} FROM new_pairs) n
LEFT JOIN ({_ROUNDED} FROM old_pairs) o USING (user_id, neighbor_id)
WHERE user_id < neighbor_id
"""

REFRESH_RECOMMENDATIONS = f"""
WITH {_BEFORE_AND_AFTER}, {knn_lists("old", "earlier")}, {knn_lists("new", "latest")}
SELECT user_id, movie_id, o.rank AS old_rank, n.rank AS new_rank
FROM old_lists o FULL JOIN new_lists n USING (user_id, movie_id)
WHERE o.rank IS DISTINCT FROM n.rank
"""
