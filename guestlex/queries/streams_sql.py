"""DuckDB SQL equivalents of the final results in ``streams``, computed in one batch over the full history."""

from guestlex.queries.exports_sql import EXPORTED_REVIEWS
from guestlex.queries.scores_sql import LATEST_MESSAGES_SQL
from guestlex.queries.shared_sql import build_query

# Each distinct post or edit message is scored as a separate review.
_MESSAGES_SQL = """
SELECT DISTINCT * REPLACE (message_id AS review_id), review_id AS subject_id
FROM review_feed WHERE change_type <> 'delete'
"""

STREAM_CSV_FOLDER = build_query(
    """
    SELECT file_name, count(*) AS n_records, count(score) AS n_scored, count(*) FILTER (prediction = 1) AS n_positive,
           count(*) FILTER (error = 0) AS n_correct, n_correct / nullif(n_scored, 0) AS accuracy
    FROM reviews LEFT JOIN polarity USING (review_id, file_name)
    GROUP BY file_name
    """,
    EXPORTED_REVIEWS,
)

STREAM_SCORE_MESSAGES = build_query(
    """
    SELECT message_id, subject_id AS review_id, max(score) FILTER (method = 'polarity') AS score,
           max(prediction) FILTER (method = 'polarity') AS prediction,
           max(prediction) FILTER (method = 'stars') AS stars
    FROM reviews LEFT JOIN scores USING (review_id)
    GROUP BY message_id, subject_id
    """,
    _MESSAGES_SQL,
)

STREAM_HOTEL_STANDING = build_query(
    """
    SELECT hotel_id, count(*) AS n_scored, count(*) FILTER (prediction = 0) AS n_negative, avg(score) AS mean_score
    FROM polarity WHERE change_type <> 'delete'
    GROUP BY hotel_id
    """,
    LATEST_MESSAGES_SQL,
)

STREAM_DAILY_ACCURACY = build_query(
    """
    SELECT changed_at::DATE AS change_date, count(*) AS n_scored, count(*) FILTER (n_votes = 0) AS n_no_votes,
           count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS n_late,
           count(*) FILTER (error = 0) AS n_correct, n_correct / n_scored AS accuracy
    FROM polarity
    GROUP BY change_date
    """,
    _MESSAGES_SQL,
)

STREAM_HOTEL_ALERTS = build_query(
    """
    SELECT hotel_id, window_start, count(*) AS n_scored, count(*) FILTER (prediction = 0) AS n_negative,
           n_negative >= 2 AND n_negative * 2 >= n_scored AS alert
    FROM (SELECT *, changed_at::DATE - unnest(range(7))::INT AS window_start FROM polarity)
    WHERE change_type = 'post' AND hotel_id IS NOT NULL
    GROUP BY hotel_id, window_start
    """,
    _MESSAGES_SQL,
)
