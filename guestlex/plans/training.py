"""Training jobs that fit models to the reviews and persist the artifacts. Each returns its main result."""

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlex.learning import clusters, text_models
from guestlex.learning.blend import blend_coefficients
from guestlex.learning.calibration import build_calibration_table
from guestlex.learning.lexicon import log_odds_to_lexicon, compute_word_log_odds
from guestlex.learning.star_scale import fit_star_scale
from guestlex.methods import POLARITY
from guestlex.operators.evaluation import mae_by_rating
from guestlex.operators.rank_statistics import area_under_curve
from guestlex.operators.scoring import score_reviews
from guestlex.operators.tokens import look_up
from guestlex.operators.word_influence import select_greedy_removals
from guestlex.sources.sinks import write_table
from guestlex.sources.word_lists import WordLists
from guestlex.storage import checkpoint, child


def learn_lexicon(reviews: DataFrame, word_lists: WordLists, output: str) -> DataFrame:
    """Write a ``polarity_lexicon`` learned from the ratings, and return the per-word log odds."""
    log_odds = compute_word_log_odds(reviews, word_lists)
    write_table(log_odds_to_lexicon(log_odds), output, "polarity_lexicon")
    return log_odds


def prune_lexicon(reviews: DataFrame, word_lists: WordLists, output: str) -> DataFrame:
    """Write the ``polarity_lexicon`` without its most misleading words, and return the removed words."""
    removals = select_greedy_removals(reviews, word_lists)
    write_table(
        look_up(word_lists.lexicon(POLARITY), removals.select("word"), "left_anti"),
        output,
        "polarity_lexicon",
    )
    return removals


def blend_scores(reviews: DataFrame, word_lists: WordLists, output: str) -> DataFrame:
    """Write ``blend_coefficients``, the weight of each method in the ensemble prediction."""
    return write_table(
        blend_coefficients(reviews, word_lists), output, "blend_coefficients"
    )


def calibrate_score(
    reviews: DataFrame, word_lists: WordLists, output: str
) -> DataFrame:
    """Write ``calibration``, the probability of a positive rating at each polarity score."""
    return write_table(
        build_calibration_table(score_reviews(reviews, word_lists, POLARITY)),
        output,
        "calibration",
    )


def learn_star_scale(
    reviews: DataFrame, word_lists: WordLists, output: str
) -> DataFrame:
    """Write ``star_scale``, the predefined and fitted star values for each valence."""
    return write_table(fit_star_scale(reviews, word_lists), output, "star_scale")


def cluster_emotions(
    reviews: DataFrame, word_lists: WordLists, output: str
) -> DataFrame:
    """Write ``cluster_centres`` with cluster sizes, and return each review's emotion profile and cluster assignment."""
    clustered_profiles = clusters.cluster_profiles(
        clusters.build_emotion_profiles(reviews, word_lists)
    )
    write_table(clusters.cluster_centres(clustered_profiles), output, "cluster_centres")
    return clustered_profiles


def train_label_classifier(reviews: DataFrame, output: str) -> DataFrame:
    """Train a classifier, save the ``model`` and its ``held_out_quality``, and return predictions for all reviews."""
    features = checkpoint(text_models.extract_text_features(reviews))
    model = _save_and_reload(text_models.fit_label_model(features), output)
    predictions = write_table(
        text_models.predict_labels(model, features), output, "predictions"
    )
    holdout_df = predictions.filter(F.col("held_out") & F.col("label").isNotNull())
    accuracy = holdout_df.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("int"))
    ).scalar()
    metrics = area_under_curve(
        holdout_df.withColumnRenamed("probability", "score")
    ).withColumn("accuracy", accuracy)
    write_table(metrics, output, "held_out_quality")
    return predictions


def train_star_regressor(reviews: DataFrame, output: str) -> DataFrame:
    """Train a regressor, save the ``model`` and its ``held_out_errors`` per rating, and return all estimates."""
    features = checkpoint(text_models.extract_text_features(reviews))
    model = _save_and_reload(text_models.fit_star_model(features), output)
    estimates = write_table(
        text_models.predict_ratings(model, features), output, "estimates"
    )
    holdout_df = estimates.filter(F.col("held_out") & F.col("rating").isNotNull())
    errors = holdout_df.withColumn("error", F.col("estimate") - F.col("rating"))
    write_table(mae_by_rating(errors), output, "held_out_errors")
    return estimates


def _save_and_reload(model: Model, output: str) -> Model:
    """Save and reload the model, so that predicting with it verifies that the saved artifact is complete."""
    path = child(output, "model")
    model.write().overwrite().save(path)
    return type(model).load(path)
