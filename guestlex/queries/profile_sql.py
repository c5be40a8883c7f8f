"""DuckDB SQL equivalents of the ``profile`` queries that have exact results."""

from guestlex.queries.shared_sql import build_query

_LENGTHS = """
SELECT review_id, reviews.rating, reviews.label, nullif(count(word), 0) AS n_words
FROM reviews LEFT JOIN content USING (review_id)
GROUP BY ALL
"""

PREVIEW_REVIEWS = build_query(
    "SELECT review_id, rating, label FROM reviews ORDER BY review_id LIMIT 6"
)

TABLE_SUMMARY = build_query(
    " UNION ALL ".join(
        f"""
        SELECT '{column}' AS column_name, '{kind}' AS kind, count(*) AS n_rows, count(*) - count({column}) AS n_missing,
               min(x) AS minimum, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, avg(x) AS mean,
               quantile_cont(x, 0.75) AS q3, max(x) AS maximum
        FROM (SELECT *, {column if kind == "numeric" else "NULL"}::DOUBLE AS x FROM reviews)
        """
        for column, kind in [
            ("review_id", "numeric"),
            ("rating", "numeric"),
            ("label", "numeric"),
            ("review", "text"),
        ]
    )
)

REVIEW_QUALITY_CHECK = build_query("""
    WITH counts AS (
        SELECT count(*) FILTER (review IS NULL) AS missing_text,
               count(*) FILTER (review IS NOT NULL AND all_stop IS NULL) AS no_words,
               count(*) FILTER (all_stop) AS only_stop_words,
               count(*) FILTER (NOT all_stop AND no_content) AS only_numbers,
               count(*) FILTER (rating IS NULL) AS missing_rating,
               count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS rating_out_of_range,
               count(*) FILTER (hotel_id IS NULL) AS missing_hotel,
               count(*) FILTER (posted_at IS NULL) AS missing_time
        FROM reviews LEFT JOIN (
            SELECT review_id, bool_and(is_stop) AS all_stop, bool_and(is_stop OR is_number) AS no_content
            FROM tokens GROUP BY review_id
        ) USING (review_id)
    )
    SELECT problem, n, n / nullif((SELECT count(*) FROM reviews), 0) AS share
    FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME problem VALUE n)
""")

RATING_DISTRIBUTION = build_query(f"""
    SELECT rating, label, count(*) AS n, count(n_words) AS n_scored,
           sum(n) OVER (PARTITION BY label)::BIGINT AS n_label, sum(n) OVER ()::BIGINT AS n_total
    FROM ({_LENGTHS})
    GROUP BY rating, label
""")

MEAN_WORDS_BY_CLASS = build_query(f"""
    SELECT grouped_by, group_value, count(*) AS n_reviews, count(*) FILTER (n_words IS NULL) AS n_wordless,
           CASE WHEN n_wordless = 0 THEN avg(n_words) END AS mean_words, avg(n_words) AS mean_words_present
    FROM (SELECT unnest(['rating', 'label']) AS grouped_by, unnest([rating, label]) AS group_value, n_words
          FROM ({_LENGTHS}))
    GROUP BY grouped_by, group_value
""")
