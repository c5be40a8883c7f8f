"""DuckDB SQL equivalents of the ``models`` queries that have a closed-form solution."""

from guestlex.queries.shared_sql import build_query

_WORD_ODDS = """
WITH counts AS (
    SELECT word, count(DISTINCT review_id) AS n_reviews,
           count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
           n_positive + 0.5::DOUBLE AS a, sum(n_positive) OVER () - n_positive + 0.5::DOUBLE AS b,
           n_negative + 0.5::DOUBLE AS c, sum(n_negative) OVER () - n_negative + 0.5::DOUBLE AS d
    FROM content WHERE label IS NOT NULL AND {training}
    GROUP BY word
)
SELECT word, n_positive, n_negative, ln(a * d / (b * c)) AS log_odds,
       log_odds / sqrt(1 / a + 1 / b + 1 / c + 1 / d) AS z,
       CASE WHEN z >= 1.96 THEN 'positive' WHEN z <= -1.96 THEN 'negative' END AS sentiment
FROM counts WHERE n_reviews >= 5
"""

LEARN_POLARITY_LEXICON = build_query(_WORD_ODDS.format(training="true"))

LEARNED_LEXICON_HOLDOUT = build_query(f"""
    WITH names(lexicon) AS (VALUES ('given'), ('learned'), ('extended')),
    learned AS ({_WORD_ODDS.format(training="review_id % 5 <> 0")}),
    lexicons AS (
        SELECT unnest(['given', 'extended']) AS lexicon, word, sentiment FROM polarity_lexicon
        UNION ALL SELECT 'learned', word, sentiment FROM learned
        UNION ALL SELECT 'extended', word, sentiment FROM learned ANTI JOIN polarity_lexicon USING (word)
    ),
    tested AS (
        SELECT lexicon, label, count(sentiment) AS n_votes,
               ((count(*) FILTER (sentiment <> 'negative') * 2 > n_votes)::INT = label)::INT AS is_right
        FROM tokens JOIN names ON NOT is_stop AND label IS NOT NULL AND review_id % 5 = 0
        LEFT JOIN lexicons USING (lexicon, word)
        GROUP BY lexicon, review_id, label
    )
    SELECT lexicon, count(label) AS n_scored, count(*) FILTER (n_votes = 0) AS n_no_votes, avg(is_right) AS accuracy,
           (avg(is_right) FILTER (label = 0) + avg(is_right) FILTER (label = 1)) / 2 AS balanced_accuracy
    FROM names LEFT JOIN tested USING (lexicon)
    GROUP BY lexicon
""")

PROPAGATE_WORD_POLARITY = build_query("""
    WITH RECURSIVE pairs AS (
        SELECT word, lag(word) OVER (PARTITION BY review_id ORDER BY pos) AS other FROM content QUALIFY word <> other
    ),
    links AS MATERIALIZED (
        SELECT word, other, seed, count(*) AS weight
        FROM (SELECT word, other FROM pairs UNION ALL SELECT other, word FROM pairs)
        LEFT JOIN (SELECT word, avg(vote) AS seed FROM entries WHERE method = 'polarity' GROUP BY word) USING (word)
        GROUP BY ALL
    ),
    passes AS (
        SELECT 0 AS done, word, seed, sum(weight) AS link_weight, coalesce(seed, 0.5) AS value
        FROM links GROUP BY word, seed
        UNION ALL
        SELECT done + 1, links.word, links.seed, sum(weight), coalesce(links.seed, sum(weight * value) / sum(weight))
        FROM links JOIN passes ON passes.word = links.other
        WHERE done < 10
        GROUP BY done, links.word, links.seed
    )
    SELECT word, seed IS NOT NULL AS is_seed, link_weight::BIGINT AS link_weight, value AS polarity
    FROM passes WHERE done = 10
""")

# Isotonic regression via the max-min formula: the fitted value at index i is the maximum over a <= i
# of the minimum over b >= i of the share of positive labels in the interval [a, b].
CALIBRATE_POLARITY_SCORE = build_query("""
    WITH points AS (
        SELECT row_number() OVER upward AS place, score, count(*) AS n, sum(label)::BIGINT AS n_positive,
               sum(n) OVER upward AS n_so_far, sum(n_positive) OVER upward AS positive_so_far
        FROM polarity WHERE label IS NOT NULL
        GROUP BY score
        WINDOW upward AS (ORDER BY score)
    ),
    stretches AS (
        SELECT b.place,
               min((b.positive_so_far - a.positive_so_far + a.n_positive) / (b.n_so_far - a.n_so_far + a.n))
                   OVER (PARTITION BY a.place ORDER BY b.place DESC) AS smallest_share
        FROM points AS a JOIN points AS b ON a.place <= b.place
    )
    SELECT place, score, n, n_positive, max(smallest_share) AS probability
    FROM points JOIN stretches USING (place)
    GROUP BY ALL
""")
