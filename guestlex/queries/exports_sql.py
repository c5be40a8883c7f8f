"""DuckDB SQL equivalents of the ``exports`` queries. CSV files are parsed into records and fields with regexes."""

from guestlex.queries.shared_sql import build_histogram_query, build_query

_FILE_COPIES = """
SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY location <> 'primary', file_id) = 1 AS used
FROM review_files
"""

# Each file's header row has record_number 0.
_FIELDS = rf"""
WITH lines AS (
    SELECT file_id, file_name, used, generate_subscripts(parts, 1) AS line_number, unnest(parts) AS line
    FROM (SELECT *, regexp_extract_all(ltrim(content, chr(65279)), '(?:[^"\n]|"[^"]*")+') AS parts FROM ({_FILE_COPIES}))
),
split AS (
    SELECT *, regexp_extract_all(rtrim(line, chr(13)) || ',', '((?:[^",]|"[^"]*")*),', 1) AS quoted,
           row_number() OVER (PARTITION BY file_id ORDER BY line_number) - 1 AS record_number
    FROM lines
    WHERE NOT regexp_full_match(line, '\s*')
),
unquoted AS (
    SELECT *, [replace(regexp_replace(field, '(?s)^\s*"(.*)"\s*$', '\1'), '""', '"') FOR field IN quoted] AS padded
    FROM split
),
trimmed AS (SELECT *, [trim(field, ' ' || chr(9)) FOR field IN padded] AS texts FROM unquoted)
SELECT *, [nullif(nullif(field, ''), 'NA') FOR field IN texts] AS fields FROM trimmed
"""

_RECORDS = f"""
SELECT file_id, file_name, used, line_number, fields[1] AS review,
       CASE WHEN len(fields) = 2 AND regexp_full_match(fields[2], '[+-]?[0-9]+')
            THEN try_cast(fields[2] AS INT) END AS rating,
       CASE WHEN len(fields) <> 2 THEN 'bad_shape'
            WHEN fields[2] IS NULL THEN 'missing_rating'
            WHEN rating IS NULL THEN 'unreadable_rating'
            WHEN rating NOT BETWEEN 1 AND 5 THEN 'out_of_range'
            WHEN review IS NULL THEN 'missing_review'
            ELSE 'clean' END AS problem
FROM ({_FIELDS})
WHERE record_number > 0
"""

EXPORTED_REVIEWS = f"""
SELECT row_number() OVER (ORDER BY file_name, line_number) AS review_id, file_name, review, rating
FROM ({_RECORDS})
WHERE used
"""

LOAD_REVIEWS = build_query(
    "SELECT review_id AS id, file_name, review, rating, label FROM reviews",
    EXPORTED_REVIEWS,
)

CSV_FILE_AUDIT = f"""
SELECT file_id, copies.used, count(problem) AS n_records,
       count(*) FILTER (problem = 'bad_shape') AS n_bad_shape,
       count(*) FILTER (problem = 'missing_rating') AS n_missing_rating,
       count(*) FILTER (problem = 'unreadable_rating') AS n_unreadable_rating,
       count(*) FILTER (problem = 'out_of_range') AS n_out_of_range,
       count(*) FILTER (problem = 'missing_review') AS n_missing_review,
       count(*) FILTER (problem = 'clean') AS n_clean
FROM ({_FILE_COPIES}) AS copies LEFT JOIN ({_RECORDS}) USING (file_id)
GROUP BY ALL
"""

_TYPED_COLUMNS = rf"""
WITH parsed AS (SELECT * FROM ({_FIELDS}) WHERE used),
headers AS (SELECT file_id, texts AS titles FROM parsed WHERE record_number = 0),
titles AS (
    SELECT *, row_number() OVER (PARTITION BY file_id, title ORDER BY place) AS occurrence
    FROM (SELECT file_id, generate_subscripts(titles, 1) AS place, unnest(titles) AS title FROM headers)
),
records AS (
    SELECT *, row_number() OVER (ORDER BY file_name, record_number) AS id, len(fields) = len(titles) AS fits
    FROM parsed JOIN headers USING (file_id)
    WHERE record_number > 0
),
cells AS (
    SELECT id, file_name, record_number, title, occurrence, fields[place] AS written
    FROM records JOIN titles USING (file_id)
    WHERE fits AND written IS NOT NULL
),
readings AS (
    SELECT *, unnest(range(5)) AS width, unnest(['boolean', 'bigint', 'double', 'date', 'timestamp_ntz']) AS kind,
           unnest([
               lower(written) IN ('true', 'false'),
               regexp_full_match(written, '[+-]?(0|[1-9]\d*)') AND try_cast(written AS BIGINT) IS NOT NULL,
               regexp_full_match(written, '[+-]?(\d{{1,15}}(\.\d*)?|\.\d+)([eE][+-]?\d\d?)?')
                   AND NOT regexp_matches(written, '^[+-]?0\d'),
               regexp_full_match(written, '[1-9]\d\d\d-\d\d-\d\d') AND try_cast(written AS DATE) IS NOT NULL,
               regexp_full_match(written[:10], '[1-9]\d\d\d-\d\d-\d\d') AND try_cast(written[:10] AS DATE) IS NOT NULL
                   AND regexp_full_match(written[11:], '([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{{1,6}})?)?Z?)?')
           ]) AS is_read
    FROM cells
),
best AS (
    SELECT title, occurrence, kind, count(*) AS n_values, count(*) FILTER (NOT is_read) AS n_failed
    FROM readings
    GROUP BY title, occurrence, kind, width
    QUALIFY row_number() OVER (PARTITION BY title, occurrence ORDER BY n_failed, width) = 1
),
typed AS (
    SELECT title, occurrence, if(n_failed <= 0.05 * n_values, kind, 'string') AS column_type, n_files,
           coalesce(n_values, 0) AS n_values, if(column_type = 'string', 0, n_failed) AS n_unread
    FROM (SELECT title, occurrence, count(*) AS n_files FROM titles GROUP BY ALL)
    LEFT JOIN best USING (title, occurrence)
)"""

EXPORT_COLUMN_TYPES = f"{_TYPED_COLUMNS} SELECT * EXCLUDE (occurrence) FROM typed"

EXPORT_PROBLEM_FIELDS = f"""{_TYPED_COLUMNS}
SELECT id, file_name, record_number, title, column_type AS expected, written
FROM readings JOIN typed USING (title, occurrence)
WHERE kind = column_type AND NOT is_read
UNION ALL
SELECT id, file_name, record_number, NULL, 'one field per title', rtrim(line, chr(13)) FROM records WHERE NOT fits
"""

POLARITY_ANALYSIS = build_query(
    """
    SELECT (SELECT count(*) FROM reviews) AS n_reviews, count(*) AS n_scored,
           count(*) FILTER (prediction = 1) AS n_positive, count(*) FILTER (error = 0) AS n_correct,
           count(*) FILTER (error <> 0) AS n_wrong, n_correct / nullif(n_scored, 0) AS accuracy
    FROM polarity
    """,
    EXPORTED_REVIEWS,
)

_MISCLASSIFIED_BY_RATING = """
SELECT rating, label, prediction, count(*) AS n, n_scored, accuracy
FROM (
    SELECT *, count(*) OVER () AS n_scored, count(*) FILTER (error = 0) OVER () / n_scored AS accuracy
    FROM scores WHERE method = '{method}'
)
WHERE error <> 0
GROUP BY ALL
"""

VALENCE_ANALYSIS = build_query(
    _MISCLASSIFIED_BY_RATING.format(method="valence"), EXPORTED_REVIEWS
)

EMOTION_ANALYSIS = build_query(
    _MISCLASSIFIED_BY_RATING.format(method="emotion"), EXPORTED_REVIEWS
)

STAR_ANALYSIS = build_query(
    """
    SELECT 'mae' AS measure, rating AS item, count(*) AS n, avg(abs(error)) AS value
    FROM scores WHERE method = 'stars' GROUP BY rating
    UNION ALL
    SELECT 'error_share', error, count(*), count(*) / sum(count(*)) OVER () AS share
    FROM scores WHERE method = 'stars' GROUP BY error QUALIFY share > 0.01
    """,
    EXPORTED_REVIEWS,
)

SENTIMENT_REPORT = build_query(
    f"""
    SELECT 'rating' AS section, rating::VARCHAR AS item, count(*)::DOUBLE AS value FROM reviews GROUP BY rating
    UNION ALL SELECT 'label', label::VARCHAR, count(*) FROM reviews GROUP BY label
    UNION ALL SELECT 'mean_words', reviews.rating::VARCHAR, if(count(word_count) = count(*), avg(word_count), NULL)
              FROM reviews LEFT JOIN polarity USING (review_id) GROUP BY reviews.rating
    UNION ALL SELECT 'lexicon', sentiment, count(*) FROM polarity_lexicon GROUP BY sentiment
    UNION ALL SELECT 'prediction', prediction::VARCHAR, count(*) FROM polarity GROUP BY prediction
    UNION ALL SELECT 'score_bin', bin::VARCHAR, n FROM ({build_histogram_query("score")}) WHERE method = 'polarity'
    UNION ALL SELECT 'error_bin', bin::VARCHAR, n FROM ({build_histogram_query("error")}) WHERE method = 'polarity'
    UNION ALL SELECT 'result', 'total', count(*) FROM polarity
    UNION ALL SELECT 'result', 'correct', count(*) FROM polarity WHERE error = 0
    UNION ALL SELECT 'result', 'wrong', count(*) FROM polarity WHERE error <> 0
    UNION ALL SELECT 'result', 'accuracy', count(*) FILTER (error = 0) / nullif(count(*), 0) FROM polarity
    """,
    EXPORTED_REVIEWS,
)
