"""Test fitted models against brute-force references, optimality conditions, and held-out reviews and words."""

import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from guestlex import POLARITY, Tables
from guestlex.functions.votes import EMOTIONS, STARS_BY_VALENCE
from guestlex.learning import clusters, text_models
from guestlex.learning.holdout import is_held_out
from guestlex.learning.similarity import find_similar_word_candidates
from guestlex.learning.topics import extract_complaint_topics
from guestlex.operators.reports import create_local_table
from guestlex.plans import training
from guestlex.queries import models
from tests.helpers import query_duckdb, make_rated_texts, rows, split_words


def test_greedy_pruning_matches_brute_force(spark, folder):
    labels = dict(
        query_duckdb(
            folder, "SELECT review_id, label FROM polarity WHERE label NOTNULL"
        )
    )
    votes = defaultdict(list)
    review_ids_by_word = defaultdict(set)
    vote_rows = query_duckdb(
        folder, "SELECT review_id, word, vote FROM polarity_votes WHERE label NOTNULL"
    )
    for review_id, word, vote in vote_rows:
        votes[review_id].append((word, vote))
        review_ids_by_word[word].add(review_id)

    def count_correct(review_ids, removed):
        votes_by_review = {
            key: [vote for word, vote in votes[key] if word not in removed]
            for key in review_ids
        }
        return sum(
            (2 * sum(values) > len(values)) == labels[key]
            for key, values in votes_by_review.items()
        )

    removed, expected = set(), []
    for step in range(1, 11):
        gains = {
            word: count_correct(ids, removed | {word}) - count_correct(ids, removed)
            for word, ids in review_ids_by_word.items()
        }
        best = max(sorted(gains), key=gains.get, default=None)
        if best is None or gains[best] <= 0:
            break
        removed.add(best)
        expected.append((step, best, gains[best], count_correct(labels, removed)))
    assert rows(models.prune_lexicon_greedily(spark, folder)) == expected


def test_writes_pruned_and_learned_lexicons(spark, word_lists, output):
    reviews = make_rated_texts(
        spark,
        [(n, "noisy clean", 5) for n in range(9)]
        + [(-n, "mould", 1) for n in range(1, 10)],
    )
    assert rows(training.prune_lexicon(reviews, word_lists, output)) == [
        (1, "noisy", 9, 18)
    ]
    assert rows(spark.read.parquet(f"{output}/polarity_lexicon")) == rows(
        word_lists.polarity.where("word <> 'noisy'")
    )
    training.learn_lexicon(reviews, word_lists, output)
    assert rows(spark.read.parquet(f"{output}/polarity_lexicon")) == [
        ("mould", "negative")
    ]


def test_gradient_is_zero_at_fitted_blend_coefficients(spark, folder):
    terms = ["polarity", "valence", "emotion", "stars"]
    score_columns = ", ".join(
        f"max(score) FILTER (method = '{term}')" for term in terms
    )
    sql = f"SELECT label, 1, {score_columns} FROM scores WHERE label NOTNULL GROUP BY review_id, label HAVING count(*) = 4"
    data = np.array(query_duckdb(folder, sql), float)
    fitted = {
        term: (coefficient, n)
        for term, coefficient, n in rows(models.blend_lexicon_scores(spark, folder))
    }
    if not len(data):
        assert not fitted
        return
    weights, sample_sizes = np.array([fitted[term] for term in ["intercept", *terms]]).T
    labels, features = data[:, 0], data[:, 1:]
    gradient = features.T @ (1 / (1 + np.exp(-features @ weights)) - labels) / len(data)
    assert set(sample_sizes) == {len(data)}
    np.testing.assert_allclose(
        gradient + 0.001 * weights * [0, 1, 1, 1, 1], 0, atol=1e-11
    )


def test_blend_requires_both_labels_and_handles_perfect_separation(
    spark, word_lists, output
):
    reviews = make_rated_texts(
        spark, [(1, "superb", 5), (2, "lovely", 4), (3, "awful", 1)]
    )
    assert training.blend_scores(
        reviews.where("rating > 2"), word_lists, output
    ).isEmpty()
    assert (
        training.blend_scores(reviews, word_lists, output)
        .where("coefficient > 0")
        .count()
        == 4
    )


def test_star_scale_matches_least_squares_solution(spark, folder):
    matches = query_duckdb(
        folder,
        """SELECT rating, list(valence) FROM content JOIN valence_lexicon USING (word)
           WHERE rating BETWEEN 1 AND 5 AND valence BETWEEN -5 AND 5 GROUP BY review_id, rating""",
    )
    shares = [
        [valences.count(valence) / len(valences) for valence in STARS_BY_VALENCE]
        for _, valences in matches
    ]
    targets = [rating for rating, _ in matches] + list(STARS_BY_VALENCE.values())
    solution = np.linalg.lstsq(np.vstack([*shares, np.eye(11)]), targets)[0]
    n_matches = Counter(valence for _, valences in matches for valence in valences)
    assert rows(models.fit_star_scale(spark, folder)) == [
        (
            valence,
            n_matches[valence],
            default_stars,
            pytest.approx(fitted_stars, abs=1e-9),
        )
        for (valence, default_stars), fitted_stars in zip(
            STARS_BY_VALENCE.items(), solution, strict=True
        )
    ]


def test_emotion_clusters_are_compact_and_profiles_are_exact(spark, folder):
    sql = f"""SELECT review_id, list(category) FROM matches
              WHERE method = 'emotion' AND category IN {EMOTIONS} GROUP BY review_id"""
    expected = [
        (key, [categories.count(name) / len(categories) for name in EMOTIONS])
        for key, categories in query_duckdb(folder, sql)
    ]
    clustered = rows(models.emotion_clusters(spark, folder))
    assert [row[:2] for row in clustered] == sorted(expected)
    if clustered:
        profiles = np.array([row[1] for row in clustered])
        assignments = np.array([row[2] for row in clustered])
        assert set(assignments) == set(range(5))
        distances = np.array(
            [
                ((profiles - profiles[assignments == k].mean(axis=0)) ** 2).sum(axis=1)
                for k in range(5)
            ]
        )
        assigned_distances = distances[assignments, np.arange(len(assignments))]
        assert (assigned_distances <= distances.min(axis=0)).mean() >= 0.95
        assert (
            assigned_distances.sum()
            <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
        )


def test_written_centroids_equal_mean_cluster_profiles(
    spark, ten_reviews, word_lists, output
):
    profiles_by_cluster = defaultdict(list)
    for _, profile, cluster in rows(
        training.cluster_emotions(ten_reviews, word_lists, output)
    ):
        profiles_by_cluster[cluster].append(profile)
    assert rows(spark.read.parquet(f"{output}/cluster_centres")) == [
        pytest.approx((cluster, len(profiles), *np.mean(profiles, axis=0)))
        for cluster, profiles in sorted(profiles_by_cluster.items())
    ]


@pytest.mark.parametrize("n_distinct", [1, 2, 5, 6])
def test_rare_and_near_duplicate_profiles_leave_no_empty_clusters(spark, n_distinct):
    shares = [0.0] * 1000 + [1 - 10.0**-power for power in range(1, n_distinct)]
    profiles = create_local_table(
        spark,
        enumerate([x, 1 - x] for x in shares),
        "review_id int, profile array<double>",
    )
    cluster_ids = {row.cluster for row in clusters.cluster_profiles(profiles).collect()}
    assert cluster_ids == set(range(min(5, n_distinct)))


def test_classifier_beats_majority_baseline_on_holdout(spark, stored_folder, output):
    reviews = Tables(spark, stored_folder).reviews()
    predictions = training.train_label_classifier(reviews, output).toPandas()
    assert (
        len(predictions) == reviews.count()
        and predictions.probability.between(0, 1).all()
    )
    holdout = predictions[predictions.held_out].dropna()
    positive, negative = (
        holdout.probability[holdout.label == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(positive[:, None] - negative).mean() + 1) / 2
    accuracy = (holdout.prediction == holdout.label).mean()
    assert auc >= 0.9 and accuracy >= holdout.label.mean() + 0.05
    assert rows(
        spark.read.parquet(f"{output}/held_out_quality"), "auc", "accuracy"
    ) == [pytest.approx((auc, accuracy))]


def test_regressor_beats_mean_baseline_on_holdout(spark, stored_folder, output):
    predictions = training.train_star_regressor(
        Tables(spark, stored_folder).reviews(), output
    ).toPandas()
    assert predictions.estimate.between(1, 5).all()
    rated = predictions[predictions.rating.between(1, 5)]
    holdout = rated[rated.held_out]
    train_mean = rated.rating[~rated.held_out].mean()
    assert np.linalg.norm(holdout.estimate - holdout.rating) <= 0.75 * np.linalg.norm(
        train_mean - holdout.rating
    )
    one_star_errors = (
        spark.read.parquet(f"{output}/held_out_errors").where("rating = 1").first()
    )
    assert one_star_errors.mae == pytest.approx(
        (holdout.estimate[holdout.rating == 1] - 1).mean()
    )


@pytest.mark.parametrize(
    "fit", [text_models.fit_label_model, text_models.fit_star_model]
)
def test_fit_converges_before_max_iterations(spark, stored_folder, fit):
    losses = fit(
        text_models.extract_text_features(Tables(spark, stored_folder).reviews())
    ).summary.objectiveHistory
    assert len(losses) < text_models.MAX_ITERATIONS and losses[-1] == pytest.approx(
        losses[-2], rel=1e-3
    )


def test_holdout_reviews_do_not_leak_into_training(spark, awkward_folder):
    reviews = Tables(spark, awkward_folder).reviews()
    overrides = {"review": "rude", "rating": 5}
    modified_reviews = reviews.withColumns(
        {
            name: F.when(is_held_out(), value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    for fit in (text_models.fit_label_model, text_models.fit_star_model):
        original_coefs, modified_coefs = (
            fit(text_models.extract_text_features(df)).coefficients.toArray()
            for df in (reviews, modified_reviews)
        )
        np.testing.assert_allclose(original_coefs, modified_coefs, atol=1e-9)


@pytest.mark.parametrize(
    ("train", "column", "neutral", "highest"),
    [
        (training.train_label_classifier, "probability", 0.5, 1),
        (training.train_star_regressor, "estimate", 3, 5),
    ],
)
def test_training_handles_constant_ratings_and_empty_training_set(
    spark, output, train, column, neutral, highest
):
    all_positive = make_rated_texts(
        spark, [(1, "fine", 4), (2, None, 4), (5, "new", None)]
    )
    assert all(
        neutral < value < highest
        for (value,) in rows(train(all_positive, output), column)
    )
    no_training_rows = make_rated_texts(spark, [(1, "fine", None), (5, "held out", 4)])
    assert (
        rows(train(no_training_rows, output), column) == [(pytest.approx(neutral),)] * 2
    )
    assert train(make_rated_texts(spark, []), output).isEmpty()


@pytest.mark.parametrize("seed", [1, 2])
def test_topics_recover_synthetic_complaints_and_ignore_positive_reviews(
    spark, word_lists, seed
):
    themes = [
        set(theme.split())
        for theme in ("tap drain tub tile", "egg toast jam tea", "bus tram taxi metro")
    ]
    rng = random.Random(seed)

    def generate_text(theme):
        return " ".join(rng.choices(sorted(theme), k=12))

    # Synthetic reviews: three complaint topics of different sizes, plus positive reviews on an unrelated topic.
    texts = [
        f"awful hotel {generate_text(theme)}"
        for size, theme in zip((90, 60, 30), themes)
        for _ in range(size)
    ]
    texts += ["lovely garden"] * 50 + ["awful", None]
    reviews = make_rated_texts(spark, [(n, text, 1) for n, text in enumerate(texts)])
    unassigned, *topics = rows(extract_complaint_topics(reviews, word_lists))
    assert unassigned == (None, None, 1, 1 / 181, 0, 1, 230)
    assert [(set(words.split()[:4]), n) for _, words, n, *_ in topics] == list(
        zip(themes, (90, 60, 30))
    )
    assert not any(
        word in words for word in ("awful", "garden") for _, words, *_ in topics
    )


def test_cooccurring_word_pair_does_not_form_topic(spark, word_lists):
    # Synthetic complaints: one topic, plus URL fragments mixed with words that occur only once.
    texts = [f"awful tap one{n} drain two{n} tub" for n in range(80)] + [
        f"awful https own{n} p" for n in range(40)
    ]
    topics = extract_complaint_topics(
        make_rated_texts(spark, [(n, text, 1) for n, text in enumerate(texts)]),
        word_lists,
        reach=2,
    )
    assert [
        (words and {*words.split()}, n)
        for words, n in rows(topics, "top_words", "n_reviews")
    ] == [
        (None, 40),
        ({"tap", "drain", "tub"}, 80),
    ]


def test_detects_topic_below_one_percent_and_counts_every_complaint(spark, word_lists):
    rng = random.Random(3)
    rare_theme = "bedbugs bites itching welts exterminator fumigate".split()
    themes = [
        [f"{theme}{i}" for i in range(15)] for theme in ("bath", "food", "street")
    ] * 1333 + [rare_theme] * 30
    noise_words = [f"word{rank}" for rank in range(3000)]
    weights = [1 / rank for rank in range(1, 3001)]
    # Synthetic complaints: four topic words mixed with twenty noise words.
    texts = [
        rng.sample(theme, 4) + rng.choices(noise_words, weights, k=20)
        for theme in themes
    ]
    texts = [rng.sample(text, len(text)) for text in texts]
    reviews = make_rated_texts(
        spark,
        [
            (review_id, " ".join(["awful", *text]), 1)
            for review_id, text in enumerate(texts)
        ],
    )
    topics = extract_complaint_topics(reviews, word_lists).collect()
    assert sum(topic.n_reviews for topic in topics) == len(texts)
    (rare_topic,) = (topic for topic in topics if "bedbugs" in (topic.top_words or ""))
    assert (
        set(rare_topic.top_words.split()) == set(rare_theme)
        and rare_topic.n_reviews == 30
        and rare_topic.example_review_id >= 3999
    )


@pytest.mark.parametrize(
    "query", [models.complaint_topics, models.similar_word_candidates]
)
def test_empty_input_returns_no_topics_or_candidates(spark, empty_folder, query):
    assert query(spark, empty_folder).isEmpty()


def test_held_out_lexicon_words_are_recovered_with_correct_sentiment(
    spark, stored_folder
):
    reviews, word_lists = Tables(spark, stored_folder).inputs(POLARITY)
    sentiment_by_word = dict(rows(word_lists.polarity))
    reduced_lists = replace(
        word_lists, polarity=word_lists.polarity.where(F.crc32("word") % 4 != 0)
    )
    candidates = find_similar_word_candidates(
        reviews, reduced_lists, per_class=20
    ).collect()
    recovered = [
        candidate for candidate in candidates if candidate.word in sentiment_by_word
    ]
    assert len(candidates) == 40 and all(
        zlib.crc32(candidate.word.encode()) % 4 == 0 for candidate in recovered
    )
    assert len(recovered) >= 15
    assert (
        np.mean(
            [
                sentiment_by_word[candidate.word] == candidate.sentiment
                for candidate in recovered
            ]
        )
        >= 0.9
    )
    assert all(candidate.nearest_word in sentiment_by_word for candidate in candidates)
    assert all(
        0 < candidate.margin <= candidate.similarity <= 1 for candidate in candidates
    )


def test_nearest_word_is_most_similar_lexicon_word_with_same_sentiment(
    spark, stored_folder
):
    reviews, word_lists = Tables(spark, stored_folder).inputs(POLARITY)
    stop_words = {word for (word,) in rows(word_lists.stop_words)}
    sentiments_by_word = defaultdict(set)
    for word, sentiment in rows(word_lists.polarity.dropna()):
        sentiments_by_word[word].add(
            "negative" if sentiment == "negative" else "positive"
        )
    seed_words = {
        word: min(labels)
        for word, labels in sentiments_by_word.items()
        if len(labels) == 1 and word not in stop_words
    }
    cooccurrences = defaultdict(Counter)
    for words in (split_words(text) for (text,) in rows(reviews, "review")):
        for position, context_word in enumerate(words):
            for word in (
                words[max(position - 5, 0) : position + 6]
                if context_word in seed_words
                else ()
            ):
                cooccurrences[word][context_word] += (
                    word != context_word and not word.isdecimal()
                )

    def compute_similarity(left, right):
        dot_product = sum(
            np.sqrt(n * cooccurrences[left][context])
            for context, n in cooccurrences[right].items()
        )
        return dot_product and dot_product / np.sqrt(
            cooccurrences[left].total() * cooccurrences[right].total()
        )

    for candidate in find_similar_word_candidates(
        reviews, word_lists, per_class=10
    ).collect():
        max_similarity = max(
            compute_similarity(candidate.word, word)
            for word, label in seed_words.items()
            if label == candidate.sentiment
        )
        assert compute_similarity(
            candidate.word, candidate.nearest_word
        ) == pytest.approx(max_similarity)
