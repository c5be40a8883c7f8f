"""DuckDB SQL equivalents of the queries in ``scores``."""

from guestlex.queries.shared_sql import WORD_PATTERN, build_query

# The latest change feed message for each review.
LATEST_MESSAGES_SQL = """
SELECT * FROM review_feed
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC, message_id DESC) = 1
"""

SCORES_BY_METHOD_SQL = """
SELECT review_id, reviews.rating,
       max(score) FILTER (method = 'polarity') AS polarity_score,
       max(score) FILTER (method = 'valence') AS valence_score,
       max(score) FILTER (method = 'emotion') AS emotion_score,
       max(score) FILTER (method = 'stars') AS star_score,
       ceil(star_score)::INT AS stars,
       count(*) FILTER (method <> 'stars' AND score > 0.5)::INT AS n_positive,
       CASE WHEN count(*) FILTER (method <> 'stars') > 0 THEN (n_positive >= 2)::INT END AS majority
FROM reviews LEFT JOIN scores USING (review_id)
GROUP BY review_id, reviews.rating
"""

_CLASSIFICATION_TEMPLATE = "SELECT review_id, rating, label, word_count, score, prediction, error FROM scores WHERE method = '{}'"

CLASSIFY_POLARITY = build_query(_CLASSIFICATION_TEMPLATE.format("polarity"))

CLASSIFY_VALENCE = build_query(_CLASSIFICATION_TEMPLATE.format("valence"))

CLASSIFY_EMOTION = build_query(_CLASSIFICATION_TEMPLATE.format("emotion"))

ESTIMATE_STARS = build_query(
    "SELECT review_id, rating, word_count, score, prediction, error FROM scores WHERE method = 'stars'"
)

SCORE_ALL_LEXICONS = build_query(SCORES_BY_METHOD_SQL)

NEGATION_AWARE_SCORES = build_query("""
    WITH negated AS (
        SELECT review_id, pos + 1 AS pos, true AS flipped FROM tokens
        WHERE word IN ('not', 'no', 'never') OR word LIKE '%n''t' OR word LIKE '%n’t'
    )
    SELECT review_id, coalesce(avg(vote), 0.5) AS plain_score, count(vote) FILTER (flipped) AS n_flipped,
           coalesce(avg(if(flipped, 1 - vote, vote)), 0.5) AS score, (score > 0.5)::INT AS prediction
    FROM matches LEFT JOIN negated USING (review_id, pos)
    WHERE method = 'polarity'
    GROUP BY review_id
""")

EXPORT_SCORED_REVIEWS = build_query("""
    SELECT unnest(['parquet', 'csv']) AS file_format, review_id, review, rating, score, prediction, error
    FROM polarity
""")

RESUMABLE_MONTHLY_SCORING = build_query("""
    SELECT date_trunc('month', reviews.posted_at)::DATE AS month_start, count(*) AS n_reviews,
           count(score) AS n_scored, count(*) FILTER (error = 0) AS n_correct, avg(score) AS mean_score
    FROM reviews LEFT JOIN polarity USING (review_id)
    GROUP BY ALL
""")

MERGE_FEED_INTO_SCORES = build_query(
    "SELECT review_id, hotel_id, rating, score, prediction, message_id FROM polarity",
    f"""
    SELECT review_id, review, rating, hotel_id, message_id FROM ({LATEST_MESSAGES_SQL}) WHERE change_type <> 'delete'
    UNION ALL
    SELECT review_id, review, rating, hotel_id, NULL FROM guest_reviews ANTI JOIN review_feed USING (review_id)
    """,
)

_RESCORED_CTES = """
    WITH corrected AS (
        SELECT word, sentiment FROM polarity_lexicon ANTI JOIN polarity_changes USING (word)
        UNION ALL
        SELECT DISTINCT word, sentiment FROM polarity_changes WHERE sentiment IS NOT NULL
    ),
    rescored AS (
        SELECT review_id,
               coalesce(count(*) FILTER (sentiment <> 'negative') / nullif(count(sentiment), 0), 0.5) AS new_score
        FROM tokens LEFT JOIN corrected USING (word) WHERE NOT is_stop GROUP BY review_id
    )
"""

RESCORE_AFTER_LEXICON_CHANGE = build_query(f"""{_RESCORED_CTES}
    SELECT review_id, score AS old_score, new_score,
           prediction AS old_prediction, (new_score > 0.5)::INT AS new_prediction
    FROM polarity JOIN rescored USING (review_id)
    WHERE score <> new_score
""")

MAINTAIN_SCORE_HISTORY = build_query(
    f"""{_RESCORED_CTES}
    SELECT review_id, hotel_id, rating, message_id, date_trunc('month', changed_at)::DATE AS month_start,
           new_score AS score, (new_score > 0.5)::INT AS prediction
    FROM reviews LEFT JOIN rescored USING (review_id)
    """,
    f"""
    SELECT review_id, review, rating, hotel_id, message_id, changed_at
    FROM ({LATEST_MESSAGES_SQL}) WHERE change_type <> 'delete'
    UNION ALL
    SELECT review_id, review, rating, hotel_id, NULL, posted_at
    FROM guest_reviews ANTI JOIN review_feed USING (review_id)
    """,
)

SENTENCE_SENTIMENT = build_query(rf"""
    WITH marks AS (
        SELECT review_id, generate_subscripts(found, 1) AS pos, unnest(found) AS word
        FROM (SELECT *, regexp_extract_all(lower(review), '{WORD_PATTERN}|[\n.!?…]') AS found FROM reviews)
    ),
    placed AS (
        SELECT *, regexp_full_match(word, '[\n.!?…]') AS is_end,
               count(*) FILTER (is_end) OVER (PARTITION BY review_id ORDER BY pos) AS n_ends
        FROM marks QUALIFY NOT is_end
    ),
    texts AS (SELECT review_id, n_ends, string_agg(word, ' ' ORDER BY pos) AS sentence FROM placed GROUP BY ALL),
    votes AS (
        SELECT review_id, n_ends, count(vote) AS n, avg(vote) AS mean
        FROM placed ANTI JOIN stop_words USING (word) JOIN entries USING (word) WHERE method = 'polarity' GROUP BY ALL
    )
    SELECT review_id, row_number() OVER (PARTITION BY review_id ORDER BY n_ends)::INT AS sentence_no, sentence,
           coalesce(n, 0) AS n_votes, coalesce(mean, 0.5) AS score, prediction AS review_prediction,
           coalesce(mean < 0.5 AND prediction = 1 OR mean > 0.5 AND prediction = 0, false) AS dissents
    FROM texts LEFT JOIN votes USING (review_id, n_ends) LEFT JOIN polarity USING (review_id)
""")
