"""DuckDB SQL equivalents of the ``lexicons`` queries."""

from guestlex.queries.shared_sql import WORD_PATTERN, build_query

LOAD_WORD_LISTS = build_query(f"""
    SELECT method AS scheme, word, category, count(*) AS n_entries, vote::DOUBLE AS value,
           word IN (SELECT word FROM stop_words) AS is_stop,
           regexp_extract_all(lower(word), '{WORD_PATTERN}') = [word] AS matchable
    FROM (SELECT * FROM entries UNION ALL SELECT 'stop', word, NULL, NULL FROM stop_words)
    GROUP BY method, word, category, vote
""")

LEXICON_DISTRIBUTION = build_query("""
    SELECT method AS scheme, 'raw' AS stage, category, count(*) AS n FROM entries GROUP BY ALL
    UNION ALL
    SELECT method, 'recoded', vote::VARCHAR, count(*) FROM entries GROUP BY ALL
""")

LEXICON_COVERAGE = build_query("""
    WITH known AS (SELECT DISTINCT method AS lexicon, word FROM entries WHERE vote IS NOT NULL),
    used AS (
        SELECT lexicon, count(DISTINCT known.word) AS n_known, count(DISTINCT content.word) AS n_used,
               count(content.word) AS n_matched, count(DISTINCT review_id) AS n_reviews
        FROM (SELECT method AS lexicon FROM methods WHERE method <> 'stars')
        LEFT JOIN known USING (lexicon) LEFT JOIN content ON content.word = known.word
        GROUP BY lexicon
    )
    SELECT lexicon, n_known, n_used, (SELECT count(*) FROM content) AS n_tokens, n_matched,
           n_matched / nullif((SELECT count(*) FROM content), 0) AS coverage,
           (SELECT count(DISTINCT review_id) FROM content) - n_reviews AS n_neutral_reviews
    FROM used
""")

UNMATCHED_FREQUENT_WORDS = build_query("""
    SELECT word, row_number() OVER (ORDER BY count(*) DESC, word)::INT AS place, count(*) AS n_reviews,
           sum(n)::BIGINT AS n_occurrences, avg(rating) AS mean_rating
    FROM (SELECT word, review_id, rating, count(*) AS n FROM content ANTI JOIN entries USING (word) GROUP BY ALL)
    GROUP BY word
    QUALIFY place <= 200
""")

LEXICON_CONFLICTS = build_query("""
    SELECT word, avg(vote) FILTER (method = 'polarity') AS polarity_mean,
           avg(vote) FILTER (method = 'valence') AS valence_mean,
           avg(vote) FILTER (method = 'emotion') AS emotion_mean, coalesce(n, 0) AS n_occurrences
    FROM entries LEFT JOIN (SELECT word, count(*) AS n FROM content GROUP BY word) USING (word)
    WHERE method <> 'stars'
    GROUP BY word, n
    HAVING min(vote) < max(vote)
""")

SENTIMENT_WORDS_BY_RATING = build_query("""
    SELECT rating, vote, word, row_number() OVER (side ORDER BY count(*) DESC, word)::INT AS place,
           count(*) AS n_votes, n_votes / sum(n_votes) OVER side AS share
    FROM polarity_votes
    GROUP BY rating, vote, word
    WINDOW side AS (PARTITION BY rating, vote)
    QUALIFY place <= 20
""")

EMOTION_PROFILE_BY_RATING = build_query("""
    SELECT rating, category AS sentiment, count(*) AS n_matches, count(DISTINCT review_id) AS n_reviews,
           n_matches / sum(n_matches) OVER (PARTITION BY rating) AS match_share,
           n_reviews / (SELECT count(*) FROM reviews WHERE rating IS NOT DISTINCT FROM matches.rating) AS review_share
    FROM matches WHERE method = 'emotion' AND category IS NOT NULL
    GROUP BY rating, category
""")

WORD_REMOVAL_EFFECT = build_query("""
    WITH without_word AS (
        SELECT word, error = 0 AS was_right,
               (coalesce((points - own_points) / nullif(n_votes - own_votes, 0), 0.5) > 0.5)::INT = label AS is_right
        FROM (SELECT review_id, word, count(*) AS own_votes, sum(vote) AS own_points FROM polarity_votes GROUP BY ALL)
        JOIN polarity USING (review_id)
        WHERE label IS NOT NULL
    )
    SELECT word, count(*) AS n_reviews, count(*) FILTER (is_right AND NOT was_right) AS n_fixed,
           count(*) FILTER (was_right AND NOT is_right) AS n_broken, n_fixed - n_broken AS gain
    FROM without_word
    GROUP BY word
""")
