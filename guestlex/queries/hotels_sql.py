"""DuckDB SQL equivalents of the ``hotels`` queries."""

from guestlex.queries.shared_sql import build_query

HOTEL_SCORECARD = build_query("""
    WITH hotels AS (
        SELECT reviews.hotel_id, count(*) AS n_reviews, avg(reviews.rating) AS mean_rating, count(score) AS n_scored,
               avg(score) AS mean_score, sum(prediction) / nullif(n_scored, 0) AS positive_share
        FROM reviews LEFT JOIN polarity USING (review_id)
        GROUP BY reviews.hotel_id
    )
    SELECT * FROM hotels LEFT JOIN (
        SELECT hotel_id, rank() OVER (ORDER BY positive_share DESC) AS place
        FROM hotels WHERE hotel_id IS NOT NULL AND n_scored >= 5
    ) USING (hotel_id)
""")

HOTEL_MONTHLY_TREND = build_query("""
    WITH months AS (
        SELECT hotel_id, date_trunc('month', posted_at)::DATE AS month_start, count(*) AS n, sum(prediction) AS positive
        FROM polarity WHERE hotel_id IS NOT NULL AND posted_at IS NOT NULL
        GROUP BY ALL
    )
    SELECT this.hotel_id, this.month_start, this.n AS n_scored, this.positive / this.n AS positive_share,
           coalesce(sum(earlier.n), 0)::BIGINT AS n_before, sum(earlier.positive) / sum(earlier.n) AS share_before
    FROM months AS this LEFT JOIN months AS earlier
      ON earlier.hotel_id = this.hotel_id AND date_diff('month', earlier.month_start, this.month_start) BETWEEN 1 AND 3
    GROUP BY ALL
""")

EXPLAIN_SCORE_CHANGE = build_query("""
    WITH dated AS (
        SELECT review_id, hotel_id, year(posted_at)::INT AS posted, n_votes AS all_votes,
               count(*) OVER (PARTITION BY hotel_id, year(posted_at)) AS n_reviews
        FROM polarity WHERE hotel_id IS NOT NULL AND posted_at IS NOT NULL
    ),
    explained AS (SELECT hotel_id, posted AS year FROM dated INTERSECT SELECT hotel_id, posted + 1 FROM dated),
    pulls AS (
        SELECT hotel_id, posted, word, (vote::DOUBLE - 0.5) / all_votes / n_reviews AS pull
        FROM dated JOIN polarity_votes USING (review_id)
    )
    SELECT hotel_id, year, word,
           count(*) FILTER (posted = year) AS n_votes, count(*) FILTER (posted < year) AS n_votes_before,
           coalesce(sum(pull) FILTER (posted = year), 0) AS contribution,
           coalesce(sum(pull) FILTER (posted < year), 0) AS contribution_before,
           contribution - contribution_before AS shift
    FROM explained JOIN pulls USING (hotel_id) WHERE posted IN (year, year - 1)
    GROUP BY hotel_id, year, word
""")

HOTEL_MOST_NEGATIVE_REVIEWS = build_query("""
    SELECT hotel_id, row_number() OVER (PARTITION BY hotel_id ORDER BY score, n_votes DESC, review_id)::INT AS place,
           review_id, score, n_votes, rating, review
    FROM polarity WHERE hotel_id IS NOT NULL AND score < 0.5
    QUALIFY place <= 5
""")

ASPECT_SENTIMENT = build_query("""
    WITH mentions AS (
        SELECT review_id, pos, word AS aspect, hotel_id FROM tokens JOIN reviews USING (review_id)
        WHERE word IN ('room', 'staff', 'breakfast', 'location', 'pool', 'price', 'bathroom')
    )
    SELECT hotel_id, aspect, count(DISTINCT (mentions.review_id, mentions.pos)) AS n_mentions,
           count(vote) AS n_votes, avg(vote) AS positive_share
    FROM mentions LEFT JOIN polarity_votes AS near
      ON near.review_id = mentions.review_id AND abs(near.pos - mentions.pos) BETWEEN 1 AND 3
    GROUP BY hotel_id, aspect
""")
