"""DuckDB SQL equivalents of the queries in ``words``."""

from guestlex.queries.shared_sql import build_query

_LINK_PATTERN = r"https://t\.example/[A-Za-z\p{Nd}]+|&amp;"

_IMPUTED_SQL = """
SELECT *, coalesce(vote, avg(vote) OVER review, 0.5) AS value,
       CASE WHEN vote IS NOT NULL THEN 'lexicon'
            WHEN count(vote) OVER review > 0 THEN 'review_mean' ELSE 'neutral' END AS origin
FROM matches WHERE method = 'polarity'
WINDOW review AS (PARTITION BY review_id)
"""

STRIP_LINKS = f"""
SELECT review_id, regexp_replace(review, '{_LINK_PATTERN}', '', 'g') AS review,
       coalesce(len(regexp_extract_all(review, '{_LINK_PATTERN}')), 0)::INT AS n_removed
FROM guest_reviews
"""

TOKENIZE_REVIEWS = build_query("SELECT review_id, pos, word, rating FROM tokens")

REMOVE_STOP_WORDS = build_query(
    "SELECT review_id, pos, word FROM tokens WHERE NOT is_stop"
)

CONTENT_TOKENS = build_query("SELECT review_id, pos, word, rating, label FROM content")

TOKENIZE_BY_SEPARATOR = r"""
SELECT review_id, pos, regexp_replace(piece, '^''', '') AS word
FROM (
    SELECT review_id, (generate_subscripts(pieces, 1) - 1)::INT AS pos, unnest(pieces) AS piece
    FROM (SELECT review_id, regexp_extract_all(lower(review), '[\p{L}\p{M}\p{Nd}#@'']+') AS pieces FROM guest_reviews)
)
WHERE piece NOT IN (SELECT word FROM stop_words) AND NOT regexp_full_match(piece, '\p{Nd}+')
"""

REVIEW_WORD_COUNTS = build_query("""
    SELECT review_id, reviews.rating, nullif(count(*) FILTER (NOT is_stop), 0) AS word_count,
           nullif(count(*) FILTER (NOT is_stop AND NOT is_number), 0) AS content_count
    FROM reviews LEFT JOIN tokens USING (review_id)
    GROUP BY ALL
""")

IMPUTED_TOKEN_VALUES = build_query(
    f"SELECT review_id, pos, word, value, origin FROM ({_IMPUTED_SQL})"
)

PREVIEW_TOKENS = build_query(f"""
    SELECT row_number() OVER (ORDER BY review_id, pos, value)::INT AS place, review_id, label, value, word
    FROM ({_IMPUTED_SQL})
    QUALIFY place <= 6
""")

LEXICON_JOIN = build_query(
    "SELECT review_id, pos, word, category::INT AS valence, vote::DOUBLE AS value FROM matches WHERE method = 'stars'"
)

EMOTION_TOKEN_MATCHES = build_query(
    "SELECT review_id, pos, word, category AS sentiment, vote::DOUBLE AS value FROM matches WHERE method = 'emotion'"
)

VALUE_RATING_PIVOT = build_query("""
    SELECT coalesce(vote::VARCHAR, 'none') AS value,
           nullif(count(*) FILTER (rating = 1), 0) AS rating_1,
           nullif(count(*) FILTER (rating = 2), 0) AS rating_2,
           nullif(count(*) FILTER (rating = 3), 0) AS rating_3,
           nullif(count(*) FILTER (rating = 4), 0) AS rating_4,
           nullif(count(*) FILTER (rating = 5), 0) AS rating_5,
           nullif(count(*) FILTER (rating IS NULL OR rating NOT BETWEEN 1 AND 5), 0) AS rating_other
    FROM matches WHERE method = 'stars'
    GROUP BY ALL
""")

RECURRING_PHRASES = build_query("""
    WITH runs AS (
        SELECT review_id, label, n_words, list(word) OVER run AS words,
               bool_or(NOT is_stop AND NOT is_number) OVER run AS has_content
        FROM (SELECT *, unnest([2, 3]) AS n_words FROM tokens)
        WINDOW run AS (PARTITION BY review_id, n_words ORDER BY pos ROWS BETWEEN CURRENT ROW AND n_words - 1 FOLLOWING)
    ),
    phrases AS (
        SELECT words, n_words, count(*) AS n_reviews, sum(n)::BIGINT AS n_occurrences, avg(label) AS positive_share
        FROM (SELECT *, count(*) AS n FROM runs WHERE has_content AND len(words) = n_words GROUP BY ALL)
        GROUP BY ALL HAVING n_reviews >= 5
    ),
    shares AS (SELECT word, count(*) / (SELECT count(*) FROM tokens) AS share FROM tokens GROUP BY word),
    votes AS (
        SELECT word, count(vote) AS n_votes, sum(vote) AS points
        FROM entries ANTI JOIN stop_words USING (word) WHERE method = 'polarity' GROUP BY word
    )
    SELECT array_to_string(words, ' ') AS phrase, n_words, n_reviews, n_occurrences,
           n_occurrences / (SELECT count(*) FROM tokens) / product(share) AS lift, positive_share,
           sum(points) / nullif(sum(n_votes), 0) AS lexicon_score
    FROM (SELECT *, unnest(words) AS word FROM phrases) JOIN shares USING (word) LEFT JOIN votes USING (word)
    GROUP BY words, n_words, n_reviews, n_occurrences, positive_share
""")
