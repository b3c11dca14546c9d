"""DuckDB SQL reference queries for the final results of :mod:`filmkin.streaming.ratings`."""

from filmkin.plans.inputs_sql import CURRENT, RATING_LINES
from filmkin.plans.similarity_sql import COSINE_SIMILARITY

STREAM_INGEST_RATINGS = f"""
WITH {RATING_LINES}
SELECT file_name, count(*) FILTER (status = 'accepted') AS accepted,
    count(*) FILTER (status NOT IN ('accepted', 'blank')) AS rejected,
    count(*) FILTER (status = 'blank') AS blank
FROM rating_status GROUP BY file_name
"""

STREAM_CURRENT_RATINGS = f"WITH {CURRENT} SELECT * FROM latest"

STREAM_USER_MEANS = f"""
WITH {CURRENT}
SELECT user_id, count(*) AS n_movies, avg(rating) AS mean_rating FROM latest GROUP BY user_id
"""

STREAM_USER_SIMILARITY = COSINE_SIMILARITY
