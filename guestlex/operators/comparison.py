"""Compare scoring methods and text preprocessing options. Each comparison makes a single pass over the text."""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlex.functions.columns import safe_divide, total
from guestlex.functions.text import is_number
from guestlex.functions.votes import predict_label, rating_to_label
from guestlex.methods import LABEL_METHODS, POLARITY
from guestlex.operators.evaluation import with_accuracy
from guestlex.operators.reports import aggregate_to_rows, count_by
from guestlex.operators.scoring import (
    REVIEW_COLUMNS,
    build_vote_lookup,
    prediction_columns,
    score_all_methods_wide,
    tally,
    with_label,
)
from guestlex.operators.tokens import look_up, explode_words
from guestlex.sources.word_lists import WordLists


def compare_classifiers(reviews: DataFrame, word_lists: WordLists) -> DataFrame:
    """Compute confusion counts and metrics for each method, the majority vote and an always-positive baseline.

    Most reviews are positive, so accuracy alone overstates performance. The other metrics show how well
    each method detects negative reviews. Star predictions are mapped to labels in the same way as ratings.
    """
    predictions = {
        **{
            method.name: predict_label(F.col(f"{method.name}_score"))
            for method in LABEL_METHODS
        },
        "stars": rating_to_label(F.col("stars")),
        "majority": F.col("majority"),
        "always_positive": F.lit(1),
    }
    scores = with_label(score_all_methods_wide(reviews, word_lists))
    prediction_counts = count_by(
        scores,
        "label",
        *(prediction.alias(name) for name, prediction in predictions.items()),
    )

    def build_confusion_aggs(name: str) -> dict[str, object]:
        predicted_positive = F.col(name) == 1
        is_positive = F.col("label") == 1
        return {
            "method": name,
            "n_scored": total("n", predicted_positive.isNotNull()),
            "tp": total("n", predicted_positive & is_positive),
            "fp": total("n", predicted_positive & ~is_positive),
            "tn": total("n", ~predicted_positive & ~is_positive),
            "fn": total("n", ~predicted_positive & is_positive),
        }

    tp, fp, tn, fn = (F.col(name) for name in ("tp", "fp", "tn", "fn"))
    return aggregate_to_rows(
        prediction_counts, map(build_confusion_aggs, predictions)
    ).withColumns(
        {
            "accuracy": safe_divide(tp + tn, "n_scored"),
            "negative_precision": safe_divide(tn, tn + fn),
            "negative_recall": safe_divide(tn, tn + fp),
            "balanced_accuracy": (safe_divide(tn, tn + fp) + safe_divide(tp, tp + fn))
            / 2,
        }
    )


def classifier_agreement(reviews: DataFrame, word_lists: WordLists) -> DataFrame:
    """Compute Cohen's kappa and McNemar's statistic for each pair of label methods, over the reviews both score.

    Kappa measures agreement beyond chance. A ``mcnemar`` value above 3.84 means that one method is
    significantly more accurate than the other at the 5% level.
    """
    predictions = [
        prediction_columns(method)["prediction"].alias(method.name)
        for method in LABEL_METHODS
    ]
    prediction_counts = count_by(
        with_label(tally(reviews, word_lists, LABEL_METHODS)), "label", *predictions
    )

    def build_pair_aggs(name_a: str, name_b: str) -> dict[str, object]:
        a = F.col(name_a)
        b = F.col(name_b)
        label = F.col("label")
        return {
            "method_a": name_a,
            "method_b": name_b,
            "n": total("n", a.isNotNull() & b.isNotNull()),
            "n_agree": total("n", a == b),
            "a_positive": total("n", (a == 1) & b.isNotNull()),
            "b_positive": total("n", (b == 1) & a.isNotNull()),
            "only_a_correct": total("n", (a == label) & (b != label)),
            "only_b_correct": total("n", (b == label) & (a != label)),
        }

    pairs = combinations(sorted(method.name for method in LABEL_METHODS), 2)
    positive_rate_a = safe_divide("a_positive", "n")
    positive_rate_b = safe_divide("b_positive", "n")
    expected_agreement = positive_rate_a * positive_rate_b + (1 - positive_rate_a) * (
        1 - positive_rate_b
    )
    only_a = F.col("only_a_correct")
    only_b = F.col("only_b_correct")
    return aggregate_to_rows(
        prediction_counts, (build_pair_aggs(*pair) for pair in pairs)
    ).select(
        "method_a",
        "method_b",
        "n",
        "n_agree",
        safe_divide(
            safe_divide("n_agree", "n") - expected_agreement, 1 - expected_agreement
        ).alias("kappa"),
        only_a,
        only_b,
        safe_divide(F.pow(only_a - only_b, 2), only_a + only_b).alias("mcnemar"),
    )


def compare_text_preparation(reviews: DataFrame, word_lists: WordLists) -> DataFrame:
    """Compare word counts, vote counts and polarity accuracy with and without removing stop words and numbers.

    A stop list can contain opinion words, so stop words that are kept vote like any other word here.
    """
    word = F.col("word")
    variants = dict(enumerate(product((False, True), repeat=2)))
    tokens = look_up(
        explode_words(reviews), build_vote_lookup(word_lists, [POLARITY])
    ).filter(word.isNotNull())
    tokens = tokens.withColumns(
        {"is_stop": F.col("is_stop").eqNullSafe(True), "is_number": is_number(word)}
    )

    def build_review_aggs(variant: int) -> list[Column]:
        drop_stop_words, drop_numbers = variants[variant]
        is_included = ~(
            (F.col("is_stop") & drop_stop_words) | (F.col("is_number") & drop_numbers)
        )
        return [
            F.count_if(is_included).alias(f"words_{variant}"),
            total("polarity_votes", is_included).alias(f"votes_{variant}"),
            total("polarity_points", is_included).alias(f"points_{variant}"),
        ]

    def build_summary_aggs(variant: int) -> dict[str, object]:
        drop_stop_words, drop_numbers = variants[variant]
        n_words, n_votes, points = (
            F.col(f"{name}_{variant}") for name in ("words", "votes", "points")
        )
        return {
            "drop_stop_words": drop_stop_words,
            "drop_numbers": drop_numbers,
            "n_words": total(n_words),
            "n_votes": total(n_votes),
            "n_scored": F.count_if(n_words > 0),
            "n_correct": F.count_if(
                (n_words > 0) & ((points * 2 > n_votes) == (F.col("label") == 1))
            ),
        }

    review_totals = tokens.groupBy(*REVIEW_COLUMNS).agg(
        *(column for variant in variants for column in build_review_aggs(variant))
    )
    return with_accuracy(
        aggregate_to_rows(with_label(review_totals), map(build_summary_aggs, variants))
    )
