"""Per-hotel sentiment reports. Each task reduces its rows before the shuffle, so large hotels do not cause skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guestlex.functions.columns import (
    month_start,
    null_to_zero,
    safe_divide,
    array_of_structs,
    total,
)
from guestlex.methods import POLARITY, Method
from guestlex.operators.layout import (
    join_review_columns,
    join_skewed,
    with_exclusive_running_total,
)
from guestlex.operators.reports import count_by, top_per_group
from guestlex.operators.scoring import score_reviews, votes_by_review
from guestlex.sources.word_lists import WordLists
from guestlex.storage import checkpoint, stage

MIN_SCORED_TO_RANK = 5
LOOKBACK_MONTHS = 3
NEGATIVE_REVIEWS_PER_HOTEL = 5


def hotel_scorecard(
    reviews: DataFrame,
    word_lists: WordLists,
    method: Method = POLARITY,
    min_scored: int = MIN_SCORED_TO_RANK,
) -> DataFrame:
    """Aggregate ratings and scores per hotel, and rank hotels (``place``) by their share of positive predictions.

    Ties share a rank. The rank is null for hotels with fewer than ``min_scored`` scored reviews and
    for the group of reviews with a null ``hotel_id``.
    """
    scores = score_reviews(
        reviews, word_lists, method, carry=["hotel_id"], keep_unscored=True
    )
    is_eligible = F.col("hotel_id").isNotNull() & (F.col("n_scored") >= min_scored)
    hotel_stats = checkpoint(
        scores.groupBy("hotel_id").agg(
            F.count("*").alias("n_reviews"),
            F.avg("rating").alias("mean_rating"),
            F.count("score").alias("n_scored"),
            F.avg("score").alias("mean_score"),
            F.avg("prediction").alias("positive_share"),
        )
    )
    eligible_hotels = hotel_stats.filter(is_eligible).withColumn(
        "best_first", -F.col("positive_share")
    )
    ranks = with_exclusive_running_total(
        count_by(eligible_hotels, "best_first"), "n", "best_first"
    ).select("best_first", (F.col("total_before") + 1).alias("place"))
    ranked_hotels = join_skewed(
        eligible_hotels, checkpoint(ranks), ["best_first"], by="hotel_id"
    ).drop("best_first")
    return ranked_hotels.unionByName(
        hotel_stats.filter(~is_eligible), allowMissingColumns=True
    )


def hotel_monthly_trend(
    reviews: DataFrame,
    word_lists: WordLists,
    method: Method = POLARITY,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Return each hotel's share of positive reviews per month and over the preceding calendar months."""
    month = F.col("month_start")
    dated_reviews = reviews.dropna(subset=["hotel_id", "posted_at"]).withColumn(
        "month_start", month_start(F.col("posted_at"))
    )
    lookback_window = (
        Window.partitionBy("hotel_id")
        .orderBy("month_number")
        .rangeBetween(-lookback_months, -1)
    )
    return (
        score_reviews(
            dated_reviews, word_lists, method, carry=["hotel_id", "month_start"]
        )
        .groupBy("hotel_id", month)
        .agg(F.count("*").alias("n_scored"), F.sum("prediction").alias("n_positive"))
        .withColumn("month_number", F.year(month) * 12 + F.month(month))
        .select(
            "hotel_id",
            month,
            "n_scored",
            safe_divide("n_positive", "n_scored").alias("positive_share"),
            null_to_zero(F.sum("n_scored").over(lookback_window)).alias("n_before"),
            safe_divide(
                F.sum("n_positive").over(lookback_window),
                F.sum("n_scored").over(lookback_window),
            ).alias("share_before"),
        )
    )


def explain_score_change(
    reviews: DataFrame, word_lists: WordLists, method: Method = POLARITY
) -> DataFrame:
    """Decompose the year-over-year change in each hotel's mean score into per-word contributions.

    A word's effect on a review is its deviation from the neutral score, weighted by its share of the votes.
    Its ``contribution`` to a calendar year is its mean effect over all the hotel's scored reviews of that year.
    ``shift`` is the difference from ``contribution_before``, and the shifts sum to the change in mean score.
    A year is included only if the hotel has scored reviews in both it and the prior year, with one row for
    each word that votes in either.
    """
    year = F.col("year")
    is_prior_year = F.col("is_before")
    hotel_year_keys = ["hotel_id", "year"]
    dated_reviews = reviews.dropna(subset=["hotel_id", "posted_at"]).withColumn(
        "year", F.year("posted_at")
    )
    review_votes = stage(
        votes_by_review(dated_reviews, word_lists, method, carry=hotel_year_keys)
    )

    def with_prior_year(
        yearly_df: DataFrame, by: list[str], *metrics: str
    ) -> DataFrame:
        periods = array_of_structs(
            [{"year": year, "is_before": False}, {"year": year + 1, "is_before": True}]
        )
        grouped = yearly_df.select(
            "hotel_id", *by, *metrics, F.inline(periods)
        ).groupBy(*hotel_year_keys, *by)
        return grouped.agg(
            *(total(name, ~is_prior_year).alias(name) for name in metrics),
            *(total(name, is_prior_year).alias(f"{name}_before") for name in metrics),
        )

    effect = (F.col("points") - method.neutral * F.col("n_votes")) / F.col("all_votes")
    word_effects = review_votes.select(
        *hotel_year_keys, "all_votes", F.inline("votes")
    ).groupBy(*hotel_year_keys, "word")
    word_effects = word_effects.agg(
        F.sum("n_votes").alias("n_votes"), F.sum(effect).alias("pull")
    )
    review_counts = with_prior_year(
        count_by(review_votes, *hotel_year_keys), [], "n"
    ).filter("n > 0 AND n_before > 0")
    contribution = safe_divide("pull", "n")
    prior_contribution = safe_divide("pull_before", "n_before")
    # Rows per join key are bounded by the lexicon size, so large hotels cannot skew this join.
    word_stats = with_prior_year(word_effects, ["word"], "n_votes", "pull").join(
        review_counts, hotel_year_keys
    )
    return word_stats.select(
        *hotel_year_keys,
        "word",
        "n_votes",
        "n_votes_before",
        contribution.alias("contribution"),
        prior_contribution.alias("contribution_before"),
        (contribution - prior_contribution).alias("shift"),
    )


def most_negative_reviews(
    reviews: DataFrame,
    word_lists: WordLists,
    method: Method = POLARITY,
    per_hotel: int = NEGATIVE_REVIEWS_PER_HOTEL,
) -> DataFrame:
    """Return each hotel's lowest-scoring reviews below neutral, with their text. Ties are broken by most votes."""
    hotel_reviews = reviews.dropna(subset="hotel_id")
    negative_reviews = score_reviews(
        hotel_reviews, word_lists, method, carry=["hotel_id"]
    ).filter(F.col("score") < method.neutral)
    columns = ["hotel_id", "place", "review_id", "score", "n_votes", "rating"]
    most_negative = top_per_group(
        negative_reviews,
        ["hotel_id"],
        ["score", F.desc("n_votes"), "review_id"],
        per_hotel,
    )
    return join_review_columns(
        most_negative.select(*columns), reviews, ["review"]
    ).select(*columns, "review")
