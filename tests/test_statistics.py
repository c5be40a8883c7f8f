"""Test quartiles, histograms, smoothing, sketches and random sampling against reference implementations."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from guestlex import POLARITY, Tables, score_reviews
from guestlex.operators.histograms import histogram
from guestlex.operators.reports import create_local_table
from guestlex.operators.sampling import stratified_sample
from guestlex.operators.smoothing import smooth
from guestlex.operators.summary import summarize_columns
from guestlex.queries import predictions, profile
from tests.helpers import query_duckdb, rows


def reference_loess(x, y, span):
    """Return the LOESS grid, fitted values and standard errors, with NaN where undefined.

    Each fitted value comes from its own weighted least-squares problem.
    """
    x, y = np.array(x, float), np.array(y, float)

    def compute_weights(x0):
        distance = np.abs(x - x0)
        radius = np.sort(distance)[math.floor(span * len(x)) - 1]
        if len(set(x[distance < radius])) < 3:
            return np.full(len(x), np.nan)
        weighted_design = (
            np.vander(x - x0, 3).T * np.clip(1 - (distance / radius) ** 3, 0, None) ** 3
        )
        return np.linalg.solve(weighted_design @ np.vander(x - x0, 3), weighted_design)[
            -1
        ]

    grid = np.linspace(x.min(), x.max(), 80)
    grid_weights, hat_matrix = (
        np.array([compute_weights(x0) for x0 in points]) for points in (grid, x)
    )
    residual_dof = len(x) - 2 * np.trace(hat_matrix) + (hat_matrix**2).sum()
    variance = (
        ((y - hat_matrix @ y) ** 2).sum() / residual_dof
        if residual_dof >= 1e-9
        else np.nan
    )
    return np.column_stack(
        [grid, grid_weights @ y, np.sqrt(variance * (grid_weights**2).sum(axis=1))]
    )


def collect_curve(df, *columns):
    return np.array(rows(df, "step", *columns), float)[:, 1:]


def run_smoothing(spark, x, y, **options):
    points = [("only", *point) for point in zip(x, y, strict=True)]
    return smooth(
        create_local_table(spark, points, "series string, x double, y double"),
        **options
    )


@pytest.mark.parametrize(
    "values",
    [
        [1, 2, 3, 10],
        [7],
        [5] * 90 + [1, 9],
        [*range(1000), 2**62, -(2**62)],
        [2**power for power in range(60)],
        np.random.default_rng(1).lognormal(0, 9, 2001).tolist(),
    ],
    ids=["four", "one", "ties", "far outliers", "doubling", "skewed"],
)
def test_quartiles_are_exact(spark, values):
    df = create_local_table(
        spark, [(float(value),) for value in values] + [(None,)], "x double"
    )
    summary = summarize_columns(df, buckets_per_pass=16).first()
    assert (summary.n_rows, summary.n_missing) == (len(values) + 1, 1)
    assert [summary.q1, summary.median, summary.q3] == pytest.approx(
        np.quantile(values, [0.25, 0.5, 0.75]), rel=1e-12
    )


def test_summary_rejects_infinite_values(spark):
    with pytest.raises(ValueError, match="not finite"):
        summarize_columns(create_local_table(spark, [(1.0,), (math.inf,)], "x double"))


@pytest.mark.parametrize(
    ("values", "bins"),
    [([0, 0.5, 1], [0, 14, 29]), ([-1, 0, 1], [0, 15, 29]), ([3, None], [0])],
)
def test_histogram_is_right_closed_and_includes_empty_bins(spark, values, bins):
    binned = histogram(
        create_local_table(
            spark, [("m", value) for value in values], "method string, x double"
        ),
        F.col("x"),
    )
    assert rows(binned, "bin", "n") == [
        (bin_index, int(bin_index in bins)) for bin_index in range(bins[-1] + 1)
    ]


def test_smoothing_five_points_requires_full_span(spark):
    x, y = [1, 2, 3, 4, 5], [10, 14, 13, 9, 8]
    fits = collect_curve(run_smoothing(spark, x, y, span=1, n_steps=5), "fit").ravel()
    assert fits == pytest.approx([10.068858, 13.739905, 13, 9.780286, 7.793425])
    assert (
        run_smoothing(spark, x, y, span=0.75, n_steps=5).dropna(subset="fit").isEmpty()
    )


@pytest.mark.parametrize(
    ("n_points", "span"), [(1, 0.75), (3, 1), (4, 1), (300, 0.75), (300, 0.2)]
)
def test_aggregating_duplicate_x_preserves_fit_and_standard_error(
    spark, n_points, span
):
    rng = np.random.default_rng(n_points)
    x = rng.geometric(0.1, n_points)
    y = rng.normal(size=n_points)
    actual = collect_curve(
        run_smoothing(spark, x, y, span=span, standard_errors=True), "x", "fit", "se"
    )
    np.testing.assert_allclose(actual, reference_loess(x, y, span), rtol=1e-6)


def test_smoothed_queries_match_reference_loess_on_review_level_data(spark, folder):
    points = query_duckdb(
        folder,
        "SELECT rating, count(*) FROM content WHERE rating NOTNULL GROUP BY review_id, rating",
    )
    trends = profile.smoothed_rating_trends(spark, folder)
    by_length = profile.smoothed_rating_by_length(spark, folder)
    if not points:
        assert trends.isEmpty() and by_length.isEmpty()
        return
    ratings, lengths = np.array(points).T
    np.testing.assert_allclose(
        collect_curve(by_length, "x", "fit"),
        reference_loess(np.log(lengths), ratings, 0.75)[:, :2],
    )
    distinct_ratings = np.unique(ratings)
    for series, agg_func in {"mean_words": np.mean, "reviews": len}.items():
        expected = reference_loess(
            distinct_ratings,
            [agg_func(lengths[ratings == rating]) for rating in distinct_ratings],
            1,
        )
        np.testing.assert_allclose(
            collect_curve(trends.filter(F.col("series") == series), "x", "fit", "se"),
            expected,
        )


def test_approximate_quantiles_are_within_rank_error(spark, folder):
    sql_by_measure = {
        "review_id": "SELECT review_id FROM reviews",
        "word_count": "SELECT word_count FROM polarity",
        "polarity_score": "SELECT score FROM polarity",
        "star_score": "SELECT score FROM scores WHERE method = 'stars'",
    }
    values_by_measure = {
        measure: np.array(query_duckdb(folder, sql))
        for measure, sql in sql_by_measure.items()
    }
    actual = rows(profile.approx_review_quantiles(spark, folder))
    assert len(actual) == 5 * sum(
        len(values) > 0 for values in values_by_measure.values()
    )
    for measure, pct, n, value in actual:
        values, target_rank, tolerance = (
            values_by_measure[measure],
            n * pct / 100,
            n / 1000 + 1,
        )
        assert n == len(values) and value in values
        assert (values < value).sum() <= target_rank + tolerance and (
            values <= value
        ).sum() >= target_rank - tolerance


def test_vocabulary_size_estimates_are_within_tolerance(spark, folder):
    months = query_duckdb(
        folder,
        """SELECT date_trunc('month', posted_at)::DATE, count(*), list(DISTINCT word)
           FROM content JOIN reviews USING (review_id) WHERE posted_at NOTNULL GROUP BY 1""",
    )
    estimates = rows(profile.approx_vocabulary_size(spark, folder))
    cumulative_vocabulary = set()
    for actual, (month, n_tokens, words) in zip(estimates, sorted(months), strict=True):
        cumulative_vocabulary.update(words)
        assert actual[:2] == (month, n_tokens)
        assert actual[2:] == pytest.approx(
            (len(words), len(cumulative_vocabulary)), rel=0.05, abs=2
        )


def test_frequent_words_are_complete_and_counts_are_within_tolerance(spark, folder):
    counts = Counter(
        query_duckdb(folder, "SELECT label, word FROM content WHERE label NOTNULL")
    )
    totals = Counter(label for label, _ in counts.elements())
    actual = rows(profile.approx_frequent_words(spark, folder))
    assert {row[:2] for row in actual} >= {
        key for key, n in counts.items() if n >= 0.002 * totals[key[0]]
    }
    for label, word, estimate, n_tokens in actual:
        assert n_tokens == totals[label] and counts[label, word] >= 0.001 * n_tokens
        assert abs(estimate - counts[label, word]) <= 0.0005 * n_tokens


def test_stratified_sample_is_uniform_within_each_stratum(spark, folder):
    strata = defaultdict(dict)
    sampled_ids = defaultdict(list)
    sql = "SELECT review_id, label, prediction, score, review FROM polarity WHERE label NOTNULL"
    for row in query_duckdb(folder, sql):
        strata[row[1:3]][row[0]] = row
    for row in rows(predictions.stratified_review_sample(spark, folder)):
        stratum = strata[row[1:3]]
        assert row == (
            *stratum[row[0]],
            len(stratum),
            len(stratum) / min(100, len(stratum)),
        )
        sampled_ids[row[1:3]].append(row[0])
    for key, stratum in strata.items():
        assert (
            len(sampled_ids[key])
            == len(set(sampled_ids[key]))
            == min(100, len(stratum))
        )
        assert (
            len(stratum) <= 100
            or 25 <= (np.array(sampled_ids[key]) < np.median(list(stratum))).sum() <= 75
        )


def test_stratified_sample_depends_on_seed_but_not_partitioning(spark, stored_folder):
    scores = score_reviews(*Tables(spark, stored_folder).inputs(POLARITY), POLARITY)
    sample = rows(stratified_sample(scores, seed=1))
    assert (
        rows(
            stratified_sample(
                scores.repartition(3).sortWithinPartitions("score"), seed=1
            )
        )
        == sample
    )
    assert rows(stratified_sample(scores, seed=2)) != sample


def test_bootstrap_interval_matches_explicit_resampling(spark, folder):
    actual = rows(predictions.bootstrap_accuracy_interval(spark, folder))
    sql = "SELECT method, list(coalesce(error = 0, false)) FROM scores WHERE method <> 'stars' GROUP BY method"
    outcomes = query_duckdb(folder, sql)
    for (*summary, low, high), (method, is_correct) in zip(
        actual, sorted(outcomes), strict=True
    ):
        resampled = (
            np.random.default_rng(1)
            .choice(is_correct, (4000, len(is_correct)))
            .mean(axis=1)
        )
        assert summary == [method, len(is_correct), np.mean(is_correct)]
        sampling_noise = resampled.std() / 4 + 1 / len(is_correct)
        assert [low, high] == pytest.approx(
            np.quantile(resampled, [0.025, 0.975]), abs=sampling_noise
        )
    assert rows(predictions.bootstrap_accuracy_interval(spark, folder)) == actual
