"""Shared CTEs for the DuckDB queries, in long format with one row per token and per vote.

DuckDB lowercases one character at a time, so unlike the library it has no special handling for
the final sigma or the dotted capital I.
"""

# Matches a word without lookaround, which DuckDB's regex engine lacks. Apostrophes are doubled for SQL.
WORD_PATTERN = r"(?:[\p{L}\p{M}](?:[''’.]\p{L})*|\p{Nd}(?:[''’.,;]\p{Nd})*|_)+"

STORED_REVIEWS_SQL = "SELECT * FROM guest_reviews"

_SHARED_CTES = rf"""
reviews AS (SELECT *, (rating > 2)::INT AS label FROM source),
methods(method, drop_numbers, neutral) AS (
    VALUES ('polarity', false, 0.5), ('valence', true, 0.5), ('emotion', true, 0.5), ('stars', true, 2.5)
),
entries AS (
    SELECT 'polarity' AS method, word, sentiment AS category, (sentiment <> 'negative')::INT AS vote
    FROM polarity_lexicon
    UNION ALL
    SELECT 'valence', word, valence::VARCHAR, (valence > 0)::INT FROM valence_lexicon
    UNION ALL
    SELECT 'emotion', word, sentiment, (sentiment NOT IN ('anger', 'disgust', 'fear', 'negative', 'sadness'))::INT
    FROM emotion_lexicon
    UNION ALL
    SELECT 'stars', word, valence::VARCHAR,
           CASE WHEN valence BETWEEN -5 AND 5 THEN [0, 0, 1, 2, 2, 0, 3, 4, 4, 5, 5][valence + 6] ELSE valence END
    FROM valence_lexicon
),
tokens AS (
    SELECT *, word IN (SELECT word FROM stop_words) AS is_stop, regexp_full_match(word, '\p{{Nd}}+') AS is_number
    FROM (
        SELECT review_id, rating, label, (generate_subscripts(words, 1) - 1)::INT AS pos, unnest(words) AS word
        FROM (SELECT *, regexp_extract_all(lower(review), '{WORD_PATTERN}') AS words FROM reviews)
    )
),
content AS (SELECT * FROM tokens WHERE NOT is_stop AND NOT is_number),
matches AS (
    SELECT *
    FROM tokens JOIN methods ON NOT is_stop AND NOT (is_number AND drop_numbers)
    LEFT JOIN entries USING (method, word)
),
scores AS (
    SELECT method, review_id, rating, label, count(DISTINCT pos) AS word_count, count(vote) AS n_votes,
           coalesce(sum(vote), 0)::BIGINT AS points,
           CASE WHEN n_votes > 0 THEN points / n_votes ELSE neutral END AS score,
           (CASE WHEN method = 'stars' THEN ceil(score) ELSE round_even(score, 0) END)::INT AS prediction,
           prediction - CASE WHEN method = 'stars' THEN rating ELSE label END AS error
    FROM matches
    GROUP BY method, review_id, rating, label, neutral
),
polarity_votes AS (SELECT * FROM matches WHERE method = 'polarity' AND vote IS NOT NULL),
polarity AS (
    SELECT reviews.*, word_count, n_votes, points, score, prediction, error
    FROM reviews JOIN scores USING (review_id)
    WHERE method = 'polarity'
)"""


def build_query(body_sql: str, source_sql: str = STORED_REVIEWS_SQL) -> str:
    """Prepend the shared CTEs to ``body_sql``, using ``source_sql`` to select the input reviews."""
    return f"WITH source AS ({source_sql}),{_SHARED_CTES}\nSELECT * FROM ({body_sql})"


def build_histogram_query(value_expr: str) -> str:
    """Build a query that computes a per-method histogram of ``value_expr`` over the ``scores`` CTE."""
    return f"""
    WITH binned AS (
        SELECT method, ({value_expr})::DOUBLE AS x,
               coalesce(nullif((max(x) OVER whole - min(x) OVER whole) / 29, 0), 0.1) AS w,
               w / 2 + floor((min(x) OVER whole - w / 2) / w) * w AS origin,
               greatest(ceil((x - origin) / w - 1e-8) - 1, 0)::INT AS bin
        FROM scores WHERE x IS NOT NULL
        WINDOW whole AS (PARTITION BY method)
    ),
    bins AS (SELECT method, w, origin, unnest(range(max(bin) + 1))::INT AS bin FROM binned GROUP BY 1, 2, 3)
    SELECT method, bin, origin + bin * w AS lo, lo + w AS hi, count(x) AS n
    FROM bins LEFT JOIN binned USING (method, w, origin, bin)
    GROUP BY method, w, origin, bin
    """
