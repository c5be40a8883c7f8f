"""Review scoring: each token gets one vote per matching lexicon row, and the score is the mean vote.

The word lists are pre-aggregated to one row per word. Regardless of the number of methods, the
text is tokenized once, each token is joined once, and the shuffle carries one narrow row per
review, keyed by its unique id. Votes are integers, so results do not depend on row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlex.functions.columns import (
    null_to_zero,
    safe_divide,
    array_of_structs,
    total,
)
from guestlex.functions.text import is_number
from guestlex.functions.votes import rating_to_label
from guestlex.methods import ALL_METHODS, LABEL_METHODS, STARS, Method
from guestlex.operators.reports import union_all
from guestlex.operators.tokens import filter_content_words, look_up, explode_words
from guestlex.sources.word_lists import WordLists

REVIEW_COLUMNS = ("review_id", "rating")


def with_label(reviews: DataFrame) -> DataFrame:
    """Add the class ``label`` derived from the review's rating."""
    return reviews.withColumn("label", rating_to_label(F.col("rating")))


def build_vote_lookup(word_lists: WordLists, methods: Sequence[Method]) -> DataFrame:
    """Build a lookup table with one row per word: ``is_stop`` and each method's vote count and sum.

    The count and sum are in ``<method>_votes`` and ``<method>_points``. Numeric tokens have no votes
    under a method that drops numbers.
    """

    def select_method_votes(method: Method) -> DataFrame:
        vote = method.vote(F.col(method.category))
        effective_vote = (
            F.when(~is_number(F.col("word")), vote) if method.drop_numbers else vote
        )
        return word_lists.lexicon(method).select(
            "word", effective_vote.alias(method.name)
        )

    entries = union_all(
        [
            word_lists.stop_words.withColumn("stop", F.lit(1)),
            *map(select_method_votes, methods),
        ]
    )
    return entries.groupBy("word").agg(
        (F.count("stop") > 0).alias("is_stop"),
        *(F.count(method.name).alias(f"{method.name}_votes") for method in methods),
        *(total(method.name).alias(f"{method.name}_points") for method in methods),
    )


def get_voting_words(word_lists: WordLists, method: Method) -> DataFrame:
    """Return the non-stop words with votes under ``method``, with ``n_votes`` and ``points`` per occurrence."""
    n_votes, points = (F.col(name) for name in _tally_column_names(method))
    return (
        build_vote_lookup(word_lists, [method])
        .filter(~F.col("is_stop") & (n_votes > 0))
        .select("word", n_votes.alias("n_votes"), points.alias("points"))
    )


def join_token_votes(
    tokens: DataFrame, word_lists: WordLists, methods: Sequence[Method]
) -> DataFrame:
    """Left join tokens to :func:`build_vote_lookup` and drop stop words. Unmatched tokens get null votes."""
    return look_up(tokens, build_vote_lookup(word_lists, methods)).filter(
        ~F.col("is_stop").eqNullSafe(True)
    )


def tally(
    reviews: DataFrame,
    word_lists: WordLists,
    methods: Sequence[Method] = (),
    keep: Sequence[str] = REVIEW_COLUMNS,
) -> DataFrame:
    """Aggregate word and vote counts per review, including reviews with no words.

    Returns the ``keep`` columns, which must uniquely identify a review; ``word_count``, excluding
    stop words; ``content_count``, also excluding numbers; and ``<method>_votes`` and
    ``<method>_points`` for each method. Counts are never null.
    """
    return (
        join_token_votes(explode_words(reviews), word_lists, methods)
        .groupBy(*keep)
        .agg(
            F.count("word").alias("word_count"),
            F.count_if(~is_number(F.col("word"))).alias("content_count"),
            *(
                total(name).alias(name)
                for method in methods
                for name in _tally_column_names(method)
            ),
        )
    )


def votes_by_review(
    reviews: DataFrame, word_lists: WordLists, method: Method, carry: Sequence[str] = ()
) -> DataFrame:
    """Collect the token votes of each review scored by ``method``, grouped by ``review_id`` and ``carry``.

    ``votes`` is an unordered array with the ``word``, ``n_votes`` and ``points`` of each token that has
    votes, and ``all_votes`` is the sum of those ``n_votes``.
    """
    n_votes, points = (F.col(name) for name in _tally_column_names(method))
    is_counted = (
        ~is_number(F.col("word")) if method.drop_numbers else F.col("word").isNotNull()
    )
    vote = F.when(
        n_votes > 0, F.struct("word", n_votes.alias("n_votes"), points.alias("points"))
    )
    grouped = (
        join_token_votes(explode_words(reviews), word_lists, [method])
        .filter(is_counted)
        .groupBy("review_id", *carry)
    )
    return grouped.agg(
        F.collect_list(vote).alias("votes"), total(n_votes).alias("all_votes")
    )


def mean_vote(points: Column, n_votes: Column, method: Method) -> Column:
    """Return the mean vote, or the neutral score of ``method`` if there are no votes."""
    return F.coalesce(safe_divide(points, n_votes), F.lit(method.neutral))


def prediction_columns(method: Method) -> dict[str, Column]:
    """Build the score and prediction expressions for ``method`` over labelled :func:`tally` output.

    A review with no words left after the method's filtering is unscored: ``word_count``, ``score``,
    ``prediction`` and ``error`` are null. A review with words but no votes gets the neutral score.
    """
    n_words = F.col("content_count" if method.drop_numbers else "word_count")
    n_votes, points = (F.col(name) for name in _tally_column_names(method))
    has_words = n_words > 0
    score = F.when(has_words, mean_vote(points, n_votes, method))
    prediction = method.predict(score)
    return {
        "word_count": F.when(has_words, n_words),
        "n_votes": n_votes,
        "points": points,
        "score": score,
        "prediction": prediction,
        "error": F.try_subtract(prediction, method.truth),
    }


def score_reviews(
    reviews: DataFrame,
    word_lists: WordLists,
    method: Method,
    carry: Sequence[str] = (),
    keep_unscored: bool = False,
) -> DataFrame:
    """Score reviews (``review_id``, ``review``, ``rating``) and compare each prediction with the ground truth.

    Returns ``review_id``, ``rating``, the ``carry`` columns, ``label`` and the :func:`prediction_columns`.
    """
    scores = score_tallies(
        tally(reviews, word_lists, [method], [*REVIEW_COLUMNS, *carry]), method, carry
    )
    return scores if keep_unscored else filter_scored(scores)


def score_tallies(
    tallies: DataFrame, method: Method, carry: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`score_reviews` output, including unscored rows, from a :func:`tally` that covers ``method``."""
    result_columns = (
        column.alias(name) for name, column in prediction_columns(method).items()
    )
    return with_label(tallies).select(*REVIEW_COLUMNS, *carry, "label", *result_columns)


def method_score_columns() -> list[Column]:
    """Build one score expression per method, for use on a :func:`tally` of all methods."""
    label_scores = [
        prediction_columns(method)["score"].alias(f"{method.name}_score")
        for method in LABEL_METHODS
    ]
    return [*label_scores, prediction_columns(STARS)["score"].alias("star_score")]


def score_by_method(
    reviews: DataFrame, word_lists: WordLists, methods: Sequence[Method]
) -> DataFrame:
    """Return :func:`score_reviews` output for several methods in long format, with a ``method`` column."""
    method_results = array_of_structs(
        {"method": method.name, **prediction_columns(method)} for method in methods
    )
    tallies = with_label(tally(reviews, word_lists, methods))
    return filter_scored(
        tallies.select(*REVIEW_COLUMNS, "label", F.inline(method_results))
    )


def score_all_methods_wide(reviews: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return each review's four scores, predicted ``stars`` and the ``majority`` of the three label predictions."""
    predictions = [prediction_columns(method)["prediction"] for method in LABEL_METHODS]
    n_positive = sum(null_to_zero(prediction) for prediction in predictions)
    majority = F.when(
        F.coalesce(*predictions).isNotNull(),
        (n_positive * 2 > len(predictions)).cast("int"),
    )
    return tally(reviews, word_lists, ALL_METHODS).select(
        *REVIEW_COLUMNS,
        *method_score_columns(),
        prediction_columns(STARS)["prediction"].alias("stars"),
        n_positive.alias("n_positive"),
        majority.alias("majority"),
    )


def word_counts(reviews: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return ``word_count`` and ``content_count`` per review, with zeros replaced by null."""
    counts = {
        name: F.nullif(name, F.lit(0)) for name in ("word_count", "content_count")
    }
    return tally(reviews, word_lists).withColumns(counts)


def category_counts(
    reviews: DataFrame,
    word_lists: WordLists,
    method: Method,
    categories: Sequence[object],
) -> DataFrame:
    """Count each review's lexicon matches in the given categories, such as emotions.

    Returns ``review_id``, ``rating``, the ``counts`` array in the order of ``categories``, and its
    sum ``n_matches``. Reviews with no matches are omitted.
    """
    category = F.col(method.category)
    count_names = [f"in_{index}" for index in range(len(categories))]
    filtered_lexicon = word_lists.lexicon(method).filter(category.isin(*categories))
    entries = (
        filter_content_words(
            filtered_lexicon, word_lists.stop_words, method.drop_numbers
        )
        .groupBy("word")
        .agg(
            *(
                F.count_if(category == value).alias(name)
                for value, name in zip(categories, count_names, strict=True)
            )
        )
    )
    sums = [F.sum(name) for name in count_names]
    matches = look_up(explode_words(reviews), entries, "inner")
    return matches.groupBy(*REVIEW_COLUMNS).agg(
        F.array(*sums).alias("counts"), sum(sums).alias("n_matches")
    )


def filter_scored(scores: DataFrame) -> DataFrame:
    """Drop reviews with a null score."""
    return scores.filter(F.col("score").isNotNull())


def _tally_column_names(method: Method) -> tuple[str, str]:
    return f"{method.name}_votes", f"{method.name}_points"
