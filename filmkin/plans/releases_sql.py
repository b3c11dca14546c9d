"""DuckDB reference query for :mod:`filmkin.plans.releases`, comparing two full recomputes."""

from filmkin.plans.ingest_sql import MERGE_MOVIES, MERGE_RATINGS
from filmkin.plans.inputs_sql import CURRENT, knn_lists

PUBLISH_DELIVERY = f"""
WITH merged AS MATERIALIZED ({MERGE_RATINGS}), merged_movies AS ({MERGE_MOVIES}), {CURRENT},
{knn_lists("old", "latest", unseen=True)}, {knn_lists("new", "merged", unseen=True)}
SELECT n.*, title, o.rank AS old_rank
FROM new_lists n LEFT JOIN old_lists o USING (user_id, movie_id)
    LEFT JOIN merged_movies USING (movie_id)
"""
