"""Check queries against hand-computed values and Python reference implementations independent of the library and its SQL."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from fractions import Fraction
from itertools import combinations, product
from statistics import fmean
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from guestlex import POLARITY, STARS, Tables, score_reviews
from guestlex.learning.propagation import propagate_polarity
from guestlex.operators.evaluation import error_shares
from guestlex.operators.hotels import explain_score_change
from guestlex.operators.phrases import recurring_phrases, sentence_sentiment
from guestlex.operators.reports import create_local_table
from guestlex.queries import get_query_catalogue
from guestlex.sources import schemas
from tests.helpers import assert_same_rows, make_rated_texts, rows, split_words
from tests.samples import EDGE_CASE_TABLES

STOP_WORDS = {word for (word,) in EDGE_CASE_TABLES["stop_words"]}
STAR_VALUES = dict(zip(range(-5, 6), [0, 0, 1, 2, 2, 0, 3, 4, 4, 5, 5]))
SCORING_RULES = {
    "polarity": ("polarity_lexicon", lambda sentiment: sentiment != "negative"),
    "valence": ("valence_lexicon", lambda valence: valence > 0),
    "emotion": (
        "emotion_lexicon",
        lambda emotion: emotion
        not in ("anger", "disgust", "fear", "negative", "sadness"),
    ),
    "stars": ("valence_lexicon", lambda valence: STAR_VALUES.get(valence, valence)),
}
BINARY_METHODS = ["emotion", "polarity", "valence"]
NEUTRAL_SCORES = {
    **dict.fromkeys(BINARY_METHODS, Fraction(1, 2)),
    "stars": Fraction(5, 2),
}


def get_word_votes(word, method="polarity"):
    table, to_vote = SCORING_RULES[method]
    votes = [
        int(to_vote(value))
        for entry, value in EDGE_CASE_TABLES[table]
        if entry == word and value is not None
    ]
    return [] if word in STOP_WORDS else votes


def mean_or_default(values, default=None):
    values = [value for value in values if value is not None]
    return Fraction(sum(values), len(values)) if values else default


def share(numerator, denominator):
    return numerator / denominator if denominator else None


def build_expected_review(review_id, text, rating, hotel_id, posted_at):
    words = split_words(text)
    non_stop_words = [word for word in words if word not in STOP_WORDS]
    content_words = [word for word in non_stop_words if not word.isdecimal()]
    scores = {
        method: mean_or_default(
            (vote for word in tokens for vote in get_word_votes(word, method)),
            NEUTRAL_SCORES[method],
        )
        for method in SCORING_RULES
        if (tokens := non_stop_words if method == "polarity" else content_words)
    }
    return SimpleNamespace(
        id=review_id,
        text=text,
        rating=rating,
        label=None if rating is None else int(rating > 2),
        hotel=hotel_id,
        month=posted_at and posted_at.year * 12 + posted_at.month - 1,
        words=words,
        content=content_words,
        votes=[vote for word in words for vote in get_word_votes(word)],
        scores=scores,
        says={
            method: int(score > (2 if method == "stars" else 0.5))
            for method, score in scores.items()
        },
    )


REVIEWS = [build_expected_review(*row) for row in EDGE_CASE_TABLES["guest_reviews"]]
SCORED_REVIEWS = [review for review in REVIEWS if "polarity" in review.scores]


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def confusion_counts(pairs):
    counts = Counter(pairs)
    return counts[1, 1], counts[1, 0], counts[0, 0], counts[0, 1]


def negation_aware_scores():
    for review in SCORED_REVIEWS:
        previous_words = ["", *review.words]
        negations = [
            word in ("not", "no", "never") or word.endswith(("n't", "n’t"))
            for word in previous_words
        ]
        votes = [
            (vote ^ negated, negated)
            for word, negated in zip(review.words, negations)
            for vote in get_word_votes(word)
        ]
        score = mean_or_default((vote for vote, _ in votes), 0.5)
        yield review.id, review.scores["polarity"], sum(
            negated for _, negated in votes
        ), score, int(score > 0.5)


def aspect_sentiment():
    mentions = defaultdict(list)
    for review in REVIEWS:
        for index, word in enumerate(review.words):
            if word in (
                "room",
                "staff",
                "breakfast",
                "location",
                "pool",
                "price",
                "bathroom",
            ):
                context = (
                    review.words[max(index - 3, 0) : index]
                    + review.words[index + 1 : index + 4]
                )
                mentions[review.hotel, word].append(
                    [vote for neighbor in context for vote in get_word_votes(neighbor)]
                )
    for key, votes_per_mention in mentions.items():
        votes = [vote for mention_votes in votes_per_mention for vote in mention_votes]
        yield *key, len(votes_per_mention), len(votes), mean_or_default(votes)


def hotel_scorecard():
    cards = [
        (
            hotel,
            len(hotel_reviews),
            mean_or_default(review.rating for review in hotel_reviews),
            sum("polarity" in review.scores for review in hotel_reviews),
            mean_or_default(review.scores.get("polarity") for review in hotel_reviews),
            mean_or_default(review.says.get("polarity") for review in hotel_reviews),
        )
        for hotel, hotel_reviews in group_by(
            REVIEWS, lambda review: review.hotel
        ).items()
    ]
    ranked = [card for card in cards if card[0] is not None and card[3] >= 5]
    return [
        (
            *card,
            1 + sum(other[5] > card[5] for other in ranked) if card in ranked else None,
        )
        for card in cards
    ]


def hotel_monthly_trend():
    def get_predictions(hotel, months):
        return [
            review.says["polarity"]
            for review in SCORED_REVIEWS
            if review.hotel == hotel and review.month in months
        ]

    for hotel, month in {
        (review.hotel, review.month)
        for review in SCORED_REVIEWS
        if review.hotel and review.month
    }:
        current = get_predictions(hotel, [month])
        prior = get_predictions(hotel, range(month - 3, month))
        yield hotel, date(month // 12, month % 12 + 1, 1), len(
            current
        ), mean_or_default(current), len(prior), mean_or_default(prior)


def hotel_most_negative_reviews():
    negative = [
        review
        for review in SCORED_REVIEWS
        if review.hotel and review.scores["polarity"] < 0.5
    ]
    negative.sort(
        key=lambda review: (review.scores["polarity"], -len(review.votes), review.id)
    )
    for hotel, hotel_reviews in group_by(negative, lambda review: review.hotel).items():
        for rank, review in enumerate(hotel_reviews[:5], 1):
            yield hotel, rank, review.id, review.scores["polarity"], len(
                review.votes
            ), review.rating, review.text


def threshold_sweep():
    for method, threshold in product(BINARY_METHODS, range(101)):
        pairs = [
            (100 * review.scores[method] > threshold, review.label)
            for review in REVIEWS
            if method in review.scores
        ]
        tp, fp, tn, fn = confusion_counts(pairs)
        yield method, threshold, tp, fp, tn, fn, (tp + tn) / len(pairs)


def cross_validated_threshold():
    def accuracy(reviews, method, threshold):
        return fmean(
            (100 * review.scores[method] > threshold) == review.label
            for review in reviews
        )

    for method in BINARY_METHODS:
        rated = [
            review
            for review in REVIEWS
            if method in review.scores and review.label is not None
        ]
        for fold, holdout in group_by(rated, lambda review: review.id % 5).items():
            train = [review for review in rated if review.id % 5 != fold]
            *_, best = min(
                (-accuracy(train, method, threshold), abs(threshold - 50), threshold)
                for threshold in range(101)
            )
            yield method, fold, best, len(holdout), accuracy(
                holdout, method, best
            ), accuracy(holdout, method, 50)


def classifier_agreement():
    for method_a, method_b in combinations(BINARY_METHODS, 2):
        scored_by_both = [
            review
            for review in REVIEWS
            if method_a in review.says and method_b in review.says
        ]
        outcomes = [
            (review.says[method_a], review.says[method_b], review.label)
            for review in scored_by_both
        ]
        n_agree = sum(a == b for a, b, _ in outcomes)
        chance_agreement = fmean(
            first[0] == second[1] for first, second in product(outcomes, outcomes)
        )
        only_a_correct = sum(a == label != b for a, b, label in outcomes)
        only_b_correct = sum(b == label != a for a, b, label in outcomes)
        kappa = (n_agree / len(outcomes) - chance_agreement) / (1 - chance_agreement)
        mcnemar = share(
            (only_a_correct - only_b_correct) ** 2, only_a_correct + only_b_correct
        )
        yield method_a, method_b, len(
            outcomes
        ), n_agree, kappa, only_a_correct, only_b_correct, mcnemar


def compare_classifiers():
    pairs_by_method = defaultdict(list)
    for review in REVIEWS:
        majority = (
            {
                "majority": sum(review.says.get(method, 0) for method in BINARY_METHODS)
                >= 2
            }
            if review.says
            else {}
        )
        for method, prediction in {
            **review.says,
            **majority,
            "always_positive": 1,
        }.items():
            pairs_by_method[method].append((prediction, review.label))
    for method, pairs in pairs_by_method.items():
        tp, fp, tn, fn = confusion_counts(pairs)
        rates = (
            (tp + tn) / len(pairs),
            share(tn, tn + fn),
            tn / (tn + fp),
            (tn / (tn + fp) + tp / (tp + fn)) / 2,
        )
        yield method, len(pairs), tp, fp, tn, fn, *rates


def rating_correlations():
    lengths = [
        sum(word not in STOP_WORDS for word in review.words)
        for review in SCORED_REVIEWS
    ]
    table = pd.DataFrame(
        [{"rating": review.rating, **review.scores} for review in SCORED_REVIEWS]
    ).assign(word_count=lengths)
    for measure in [*SCORING_RULES, "word_count"]:
        pairs = table[[measure, "rating"]].astype(float).dropna()
        yield measure, len(pairs), pairs.corr().iat[0, 1], pairs.rank().corr().iat[0, 1]


def misclassified_reviews():
    for review in SCORED_REVIEWS:
        if (
            prediction := review.says["polarity"]
        ) != review.label and review.label is not None:
            positive = review.votes.count(1)
            negative = review.votes.count(0)
            contributions = Counter(
                word
                for word in review.words
                for vote in get_word_votes(word)
                if vote == prediction
            )
            cause = (
                "outvoted"
                if positive != negative
                else "tie" if positive else "no_votes"
            )
            top_word = max(sorted(contributions), key=contributions.get, default=None)
            yield review.id, review.rating, prediction, positive, negative, cause, top_word


def lexicon_coverage():
    tokens = [word for review in REVIEWS for word in review.content]
    for method in BINARY_METHODS:
        vocabulary = {
            word
            for word, value in EDGE_CASE_TABLES[SCORING_RULES[method][0]]
            if value is not None
        }
        n_matched = sum(word in vocabulary for word in tokens)
        n_neutral = sum(
            vocabulary.isdisjoint(review.content)
            for review in REVIEWS
            if review.content
        )
        n_used = len(vocabulary.intersection(tokens))
        yield method, len(vocabulary), n_used, len(tokens), n_matched, n_matched / len(
            tokens
        ), n_neutral


def calibrate_polarity_score():
    rated = [review for review in SCORED_REVIEWS if review.label is not None]
    by_score = group_by(rated, lambda review: review.scores["polarity"])
    scores = sorted(by_score)

    def positive_rate(low, high):
        return mean_or_default(
            review.label for review in rated if low <= review.scores["polarity"] <= high
        )

    for index, score in enumerate(scores):
        probability = max(
            min(positive_rate(low, high) for high in scores[index:])
            for low in scores[: index + 1]
        )
        yield index + 1, score, len(by_score[score]), sum(
            review.label for review in by_score[score]
        ), probability


@pytest.mark.parametrize(
    "plain",
    [
        negation_aware_scores,
        aspect_sentiment,
        hotel_scorecard,
        hotel_monthly_trend,
        hotel_most_negative_reviews,
        threshold_sweep,
        cross_validated_threshold,
        classifier_agreement,
        compare_classifiers,
        rating_correlations,
        misclassified_reviews,
        lexicon_coverage,
        calibrate_polarity_score,
    ],
)
def test_query_matches_reference_implementation(spark, awkward_folder, plain):
    expected = [
        tuple(float(value) if isinstance(value, Fraction) else value for value in row)
        for row in plain()
    ]
    assert expected
    assert_same_rows(
        rows(get_query_catalogue()[plain.__name__](spark, awkward_folder)), expected
    )


def test_value_rating_pivot_on_sample_reviews(spark, plain_tables):
    assert rows(
        get_query_catalogue()["value_rating_pivot"](spark, plain_tables.folder)
    ) == [
        ("0", None, None, 2, None, None, None),
        ("1", None, None, None, 1, None, None),
        ("2", 2, None, 1, None, None, None),
        ("4", None, 1, 2, None, 3, None),
        ("5", None, None, None, None, None, 1),
        ("none", 2, None, None, 3, 2, None),
    ]


def test_error_shares_excludes_share_of_exactly_one_percent(spark, word_lists):
    reviews = make_rated_texts(
        spark,
        [
            (review_id, "lovely", rating)
            for review_id, rating in enumerate([1, 2, 2, *[4] * 97])
        ],
    )
    assert rows(error_shares(score_reviews(reviews, word_lists, STARS))) == [
        (0, 97, 0.97),
        (2, 2, 0.02),
    ]


def test_propagation_on_hub_graph_matches_ten_numpy_iterations(
    spark, word_lists, without_broadcasts
):
    chains = [
        [
            "hub",
            f"leaf{n}",
            f"twig{n % 7}",
            ("lovely", "dirty", "cheap", f"tip{n}")[n % 4],
        ]
        for n in range(60)
    ]
    words = sorted({word for chain in chains for word in chain})
    weights = np.zeros((len(words), len(words)))
    for chain in chains:
        for src, dst in zip(map(words.index, chain), map(words.index, chain[1:])):
            weights[[src, dst], [dst, src]] += 1
    seeds = np.array(
        [{"lovely": 1, "dirty": 0, "cheap": 0.5}.get(word, np.nan) for word in words]
    )
    polarity = np.nan_to_num(seeds, nan=0.5)
    for _ in range(10):
        polarity = np.where(
            np.isnan(seeds), weights @ polarity / weights.sum(axis=1), seeds
        )
    reviews = make_rated_texts(
        spark,
        [
            (review_id, " the ".join(chain), None)
            for review_id, chain in enumerate(chains)
        ],
    )
    actual = rows(propagate_polarity(reviews, word_lists, max_hubs=10))
    assert_same_rows(
        actual, zip(words, (~np.isnan(seeds)).tolist(), weights.sum(axis=1), polarity)
    )


def test_sentence_sentiment_splits_at_word_boundaries_and_flags_disagreement(
    spark, word_lists
):
    texts = [
        "Lovely, clean.staff: 3.5 superb!? But... RUDE\nfriendly…a.1",
        "It was. The",
        "?!",
        None,
    ]
    assert rows(
        sentence_sentiment(
            make_rated_texts(spark, [(n, text, 5) for n, text in enumerate(texts)]),
            word_lists,
        )
    ) == [
        (0, 1, "lovely clean.staff 3.5 superb", 2, 1, 1, False),
        (0, 2, "but", 0, 0.5, 1, False),
        (0, 3, "rude", 1, 0, 1, True),
        (0, 4, "friendly", 1, 1, 1, False),
        (0, 5, "a", 0, 0.5, 1, False),
        (0, 6, "1", 0, 0.5, 1, False),
        (1, 1, "it was", 0, 0.5, None, False),
        (1, 2, "the", 0, 0.5, None, False),
    ]


def test_recurring_phrases_counts_distinct_reviews_and_overlapping_occurrences(
    spark, word_lists
):
    texts = [(1, "Not clean, not-clean. On the", 1), (2, "not clean on the", 5)]
    texts += [(3, "ha ha ha", None), (4, "ha ha", None)]
    assert_same_rows(
        rows(
            recurring_phrases(make_rated_texts(spark, texts), word_lists, min_reviews=2)
        ),
        [
            ("clean on", 2, 2, 2, 2 * 15 / (3 * 2), 0.5, 1.0),
            ("clean on the", 3, 2, 2, 2 * 15**2 / (3 * 2 * 2), 0.5, 1.0),
            ("ha ha", 2, 2, 3, 3 * 15 / (5 * 5), None, None),
            ("not clean", 2, 2, 3, 3 * 15 / (3 * 3), 0.5, 1.0),
            ("not clean on", 3, 2, 2, 2 * 15**2 / (3 * 3 * 2), 0.5, 1.0),
        ],
    )


@pytest.mark.parametrize("max_words", [2, 3, 4])
def test_recurring_phrases_counts_are_exact_on_skewed_edge_case_data(
    spark, word_lists, max_words
):
    # Synthetic data: words with a common prefix, texts without words, and null or duplicate ids.
    rng = random.Random(7)
    vocabulary = ["x", "xy", "x's", "x.y", "x_", "xé", *(f"x{n}" for n in range(20))]
    weights = [1 / rank**1.5 for rank in range(1, len(vocabulary) + 1)]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 25)))
        for _ in range(300)
    ]
    texts += [None, "?!", "x\tx\x01x\nx", *texts[:20]]
    records = [
        (rng.choice([None, 1, 2]), text, rng.choice([None, 1, 5])) for text in texts
    ]

    n_occurrences = Counter()
    ratings_by_ngram = defaultdict(list)
    for _, text, rating in records:
        words = split_words(text)
        ngrams = [
            " ".join(words[i : i + n])
            for n in range(2, max_words + 1)
            for i in range(len(words) - n + 1)
        ]
        n_occurrences.update(ngrams)
        for ngram in set(ngrams):
            ratings_by_ngram[ngram].append(rating)
    expected = [
        (
            ngram,
            len(ratings),
            n_occurrences[ngram],
            (
                ratings.count(5) / (ratings.count(1) + ratings.count(5))
                if any(ratings)
                else None
            ),
        )
        for ngram, ratings in ratings_by_ngram.items()
        if len(ratings) >= 3
    ]
    actual = recurring_phrases(
        make_rated_texts(spark, records).repartition(5), word_lists, 3, max_words
    )
    assert_same_rows(
        rows(actual, "phrase", "n_reviews", "n_occurrences", "positive_share"), expected
    )


@pytest.mark.parametrize("texts", [[], [None, "", "?!"], ["clean"] * 5])
def test_recurring_phrases_is_empty_for_texts_under_two_words(spark, word_lists, texts):
    assert (
        rows(
            recurring_phrases(
                make_rated_texts(spark, [(1, text, 5) for text in texts]), word_lists
            )
        )
        == []
    )


def test_explain_score_change_matches_hand_computed_values(spark, word_lists):
    posts = [
        ("clean clean dirty lovely", 1, datetime(2021, 12, 31, 23, 59)),
        ("room", 1, datetime(2021, 1, 1)),
        ("it was the", 1, datetime(2021, 1, 1)),
        ("dirty cheap rude", 1, datetime(2022, 1, 1)),
        ("clean", 1, datetime(2024, 1, 1)),
        ("clean", 1, None),
        *(("clean", None, datetime(year, 1, 1)) for year in (2021, 2022)),
    ]
    records = [
        (review_id, text, 3, hotel_id, posted_at)
        for review_id, (text, hotel_id, posted_at) in enumerate(posts)
    ]
    assert rows(
        explain_score_change(
            create_local_table(spark, records, schemas.to_ddl(schemas.REVIEWS_SCHEMA)),
            word_lists,
        )
    ) == [
        (1, 2022, "cheap", 2, 0, 0, 0, 0),
        (1, 2022, "clean", 0, 2, 0, 1 / 8, -1 / 8),
        (1, 2022, "dirty", 1, 1, -1 / 8, -1 / 16, -1 / 16),
        (1, 2022, "lovely", 0, 1, 0, 1 / 16, -1 / 16),
        (1, 2022, "rude", 1, 0, -1 / 8, 0, -1 / 8),
    ]


@pytest.mark.parametrize("method", [POLARITY, STARS], ids=lambda method: method.name)
def test_word_shifts_sum_to_change_in_mean_score(spark, stored_folder, method):
    inputs = Tables(spark, stored_folder).inputs(method)
    scores = score_reviews(*inputs, method, carry=["hotel_id", "posted_at"]).dropna(
        subset=["hotel_id", "posted_at"]
    )
    means = {
        row[:2]: row[2]
        for row in rows(scores.groupBy("hotel_id", F.year("posted_at")).avg("score"))
    }
    shifts = (
        explain_score_change(*inputs, method).groupBy("hotel_id", "year").sum("shift")
    )
    sums = {row[:2]: row[2] for row in rows(shifts)}
    keys_with_prior_year = {
        (hotel_id, year) for hotel_id, year in means if (hotel_id, year - 1) in means
    }
    assert set() < sums.keys() <= keys_with_prior_year
    for hotel_id, year in keys_with_prior_year:
        change = means[hotel_id, year] - means[hotel_id, year - 1]
        assert sums.get((hotel_id, year), 0) == pytest.approx(change, abs=1e-12)
