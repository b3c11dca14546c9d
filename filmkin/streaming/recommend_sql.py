"""DuckDB SQL reference queries for the final results of :mod:`filmkin.streaming.recommend`."""

from filmkin.plans.content_sql import VISITOR_LISTS
from filmkin.plans.inputs_sql import CURRENT, REQUESTED, knn_lists

STREAM_RECOMMEND_CONTENT = f"""
WITH {VISITOR_LISTS} SELECT visitor_id, rank, movie_id, score FROM visitor_lists
"""

STREAM_SERVE_REQUESTS = f"""
WITH {CURRENT}, {REQUESTED}, {knn_lists("knn", "latest", only_requested=True)}
SELECT request_id, user_id, coalesce(ids, []) AS movie_ids
FROM rec_requests
LEFT JOIN (SELECT user_id, list(movie_id ORDER BY rank) AS ids FROM knn_lists GROUP BY user_id)
    USING (user_id)
"""
