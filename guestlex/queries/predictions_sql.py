"""DuckDB SQL equivalents of the ``predictions`` queries that have exact results."""

from guestlex.queries.scores_sql import SCORES_BY_METHOD_SQL
from guestlex.queries.shared_sql import build_histogram_query, build_query

_PREDICTIONS_BY_THRESHOLD = """
SELECT *, if(n_votes = 0, 50 > threshold_pct, points * 100 > threshold_pct * n_votes)::INT AS answer
FROM (SELECT method, unnest(range(101))::INT AS threshold_pct FROM methods WHERE method <> 'stars')
LEFT JOIN scores USING (method)
"""

_CONFUSION_COUNTS = """
count(*) FILTER (answer = 1 AND label = 1) AS tp, count(*) FILTER (answer = 1 AND label = 0) AS fp,
count(*) FILTER (answer = 0 AND label = 0) AS tn, count(*) FILTER (answer = 0 AND label = 1) AS fn,
(tp + tn) / nullif(count(answer), 0) AS accuracy
"""

ACCURACY = build_query("""
    SELECT method, count(*) AS n_scored, count(*) FILTER (prediction = 1) AS n_positive,
           count(*) FILTER (error = 0) AS n_correct, count(*) FILTER (error <> 0) AS n_wrong,
           n_correct / n_scored AS accuracy
    FROM scores WHERE method <> 'stars'
    GROUP BY method
""")

PREDICTION_DISTRIBUTION = build_query(
    "SELECT method, prediction, count(*) AS n FROM scores GROUP BY ALL"
)

MISCLASSIFICATIONS = build_query("""
    SELECT method, rating, label, prediction, count(*) AS n FROM scores WHERE method <> 'stars' AND error <> 0
    GROUP BY ALL
""")

MAE_BY_RATING = build_query(
    "SELECT rating, count(*) AS n, avg(abs(error)) AS mae FROM scores WHERE method = 'stars' GROUP BY rating"
)

ERROR_SHARE = build_query("""
    SELECT error, count(*) AS n, n / sum(n) OVER () AS share FROM scores WHERE method = 'stars'
    GROUP BY error
    QUALIFY share > 0.01
""")

SCORE_HISTOGRAM = build_query(build_histogram_query("score"))

ERROR_HISTOGRAM = build_query(
    build_histogram_query("if(method = 'stars', abs(error), error)")
)

STAR_CONFUSION_MATRIX = build_query("""
    SELECT rating, prediction, count(*) AS n, n / sum(n) OVER (PARTITION BY rating) AS share_of_rating,
           sum(n) OVER (PARTITION BY prediction)::BIGINT AS n_predicted
    FROM scores WHERE method = 'stars'
    GROUP BY rating, prediction
""")

ACCURACY_BY_LENGTH = build_query("""
    SELECT (SELECT max(1::BIGINT << power) FROM range(40) AS t(power) WHERE 1::BIGINT << power <= word_count)
               AS min_words,
           count(*) AS n_scored, count(*) FILTER (n_votes = 0) AS n_no_votes,
           count(*) FILTER (n_votes > 0 AND score = 0.5) AS n_ties, count(*) FILTER (error = 0) AS n_correct,
           n_correct / n_scored AS accuracy
    FROM polarity
    GROUP BY 1
""")

MISCLASSIFIED_REVIEWS = build_query("""
    WITH culprits AS (
        SELECT review_id, vote AS prediction, word AS top_word FROM polarity_votes GROUP BY review_id, vote, word
        QUALIFY row_number() OVER (PARTITION BY review_id, vote ORDER BY count(*) DESC, word) = 1
    )
    SELECT review_id, rating, prediction, points AS positive_votes, n_votes - points AS negative_votes,
           CASE WHEN n_votes = 0 THEN 'no_votes' WHEN score = 0.5 THEN 'tie' ELSE 'outvoted' END AS cause, top_word
    FROM polarity LEFT JOIN culprits USING (review_id, prediction)
    WHERE error <> 0
""")

COMPARE_CLASSIFIERS = build_query(f"""
    WITH answers AS (
        SELECT method, label, if(method = 'stars', (prediction >= 3)::INT, prediction) AS answer FROM scores
        UNION ALL SELECT 'majority', (rating > 2)::INT, majority FROM ({SCORES_BY_METHOD_SQL})
        UNION ALL SELECT 'always_positive', label, 1 FROM reviews
    )
    SELECT method, count(answer) AS n_scored, {_CONFUSION_COUNTS},
           tn / nullif(tn + fn, 0) AS negative_precision, tn / nullif(tn + fp, 0) AS negative_recall,
           (negative_recall + tp / nullif(tp + fn, 0)) / 2 AS balanced_accuracy
    FROM (SELECT method FROM methods UNION ALL VALUES ('majority'), ('always_positive'))
    LEFT JOIN answers USING (method)
    GROUP BY method
""")

CLASSIFIER_AGREEMENT = build_query("""
    WITH pairs(method_a, method_b) AS (VALUES ('emotion', 'polarity'), ('emotion', 'valence'), ('polarity', 'valence')),
    shared AS (
        SELECT a.method AS method_a, b.method AS method_b, a.prediction AS pa, b.prediction AS pb, a.label
        FROM scores AS a JOIN scores AS b USING (review_id)
    )
    SELECT * EXCLUDE (chance) FROM (
        SELECT method_a, method_b, count(pa) AS n, count(*) FILTER (pa = pb) AS n_agree,
               avg(pa) * avg(pb) + (1 - avg(pa)) * (1 - avg(pb)) AS chance,
               (n_agree / nullif(n, 0) - chance) / nullif(1 - chance, 0) AS kappa,
               count(*) FILTER (pa = label AND pb <> label) AS only_a_correct,
               count(*) FILTER (pb = label AND pa <> label) AS only_b_correct,
               (only_a_correct - only_b_correct) ^ 2 / nullif(only_a_correct + only_b_correct, 0) AS mcnemar
        FROM pairs LEFT JOIN shared USING (method_a, method_b)
        GROUP BY method_a, method_b
    )
""")

COMPARE_TEXT_PREPARATION = build_query("""
    WITH variants(drop_stop_words, drop_numbers) AS (VALUES (false, false), (false, true), (true, false), (true, true)),
    rescored AS (
        SELECT drop_stop_words, drop_numbers, review_id, count(DISTINCT pos) AS n_words, count(sentiment) AS n_votes,
               (coalesce(avg((sentiment <> 'negative')::INT), 0.5) > 0.5)::INT = label AS is_correct
        FROM tokens JOIN variants ON NOT (is_stop AND drop_stop_words) AND NOT (is_number AND drop_numbers)
        LEFT JOIN polarity_lexicon USING (word)
        GROUP BY drop_stop_words, drop_numbers, review_id, label
    )
    SELECT drop_stop_words, drop_numbers, coalesce(sum(n_words), 0)::BIGINT AS n_words,
           coalesce(sum(n_votes), 0)::BIGINT AS n_votes, count(review_id) AS n_scored,
           count(*) FILTER (is_correct) AS n_correct, n_correct / nullif(n_scored, 0) AS accuracy
    FROM variants LEFT JOIN rescored USING (drop_stop_words, drop_numbers)
    GROUP BY drop_stop_words, drop_numbers
""")

THRESHOLD_SWEEP = build_query(
    f"SELECT method, threshold_pct, {_CONFUSION_COUNTS} FROM ({_PREDICTIONS_BY_THRESHOLD}) GROUP BY method, threshold_pct"
)

CROSS_VALIDATED_THRESHOLD = build_query(f"""
    WITH folds AS (
        SELECT method, ((review_id % 5 + 5) % 5)::INT AS fold, threshold_pct, count(*) AS n_test,
               count(*) FILTER (answer = label) AS n_correct,
               sum(n_correct) OVER (PARTITION BY method, threshold_pct) - n_correct AS elsewhere
        FROM ({_PREDICTIONS_BY_THRESHOLD}) WHERE label IS NOT NULL
        GROUP BY method, fold, threshold_pct
    )
    SELECT method, fold, tuned.threshold_pct, n_test,
           tuned.n_correct / n_test AS tuned_accuracy, plain.n_correct / n_test AS default_accuracy
    FROM folds AS tuned JOIN folds AS plain USING (method, fold, n_test)
    WHERE plain.threshold_pct = 50
    QUALIFY row_number() OVER (
        PARTITION BY method, fold ORDER BY tuned.elsewhere DESC, abs(tuned.threshold_pct - 50), tuned.threshold_pct
    ) = 1
""")

SCORE_AUC = build_query("""
    WITH ranked AS (
        SELECT method, label, rank() OVER (PARTITION BY method ORDER BY score)
                              + (count(*) OVER (PARTITION BY method, score) - 1) / 2 AS mean_rank
        FROM scores WHERE label IS NOT NULL
    )
    SELECT method, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
           (sum(mean_rank * label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
    FROM methods LEFT JOIN ranked USING (method)
    GROUP BY method
""")

RATING_CORRELATIONS = build_query("""
    WITH ranked AS (
        SELECT *,
               rank() OVER (PARTITION BY measure ORDER BY x) + count(*) OVER (PARTITION BY measure, x) / 2 AS x_rank,
               rank() OVER (PARTITION BY measure ORDER BY y) + count(*) OVER (PARTITION BY measure, y) / 2 AS y_rank
        FROM (SELECT method AS measure, score AS x, rating AS y FROM scores
              UNION ALL SELECT 'word_count', word_count, rating FROM polarity)
        WHERE y IS NOT NULL
    )
    SELECT measure, count(x) AS n,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
           CASE WHEN pearson IS NOT NULL THEN corr(x_rank, y_rank) END AS spearman
    FROM (SELECT method AS measure FROM methods UNION ALL SELECT 'word_count') LEFT JOIN ranked USING (measure)
    GROUP BY measure
""")
