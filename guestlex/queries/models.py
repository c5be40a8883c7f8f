"""Queries that train and evaluate models on the stored reviews."""

from pyspark.sql import DataFrame, SparkSession

from guestlex.learning import lexicon, propagation, similarity, topics
from guestlex.methods import ALL_METHODS, EMOTION, POLARITY, STARS
from guestlex.plans import training
from guestlex.sources.tables import Tables
from guestlex.storage import create_unique_folder


def learn_polarity_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Classify words as positive or negative based on the ratings of the reviews that contain them."""
    return training.learn_lexicon(
        *Tables(spark, folder).inputs(), create_unique_folder(spark, "learned_lexicon")
    )


def learned_lexicon_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the given lexicon, a learned lexicon and their combination on a holdout set."""
    return lexicon.evaluate_lexicons_on_holdout(*Tables(spark, folder).inputs(POLARITY))


def prune_lexicon_greedily(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily prune up to ten words from the polarity lexicon, removing the most misleading word at each step."""
    return training.prune_lexicon(
        *Tables(spark, folder).inputs(POLARITY),
        create_unique_folder(spark, "pruned_lexicon")
    )


def propagate_word_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate polarity to out-of-lexicon words from adjacent words, without using ratings."""
    return propagation.propagate_polarity(*Tables(spark, folder).inputs(POLARITY))


def similar_word_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest out-of-lexicon words that occur in contexts similar to those of positive or negative lexicon words."""
    return similarity.find_similar_word_candidates(
        *Tables(spark, folder).inputs(POLARITY)
    )


def blend_lexicon_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the weight of each method's score in an ensemble prediction."""
    return training.blend_scores(
        *Tables(spark, folder).inputs(*ALL_METHODS),
        create_unique_folder(spark, "blend")
    )


def calibrate_polarity_score(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability of a positive rating at each polarity score."""
    return training.calibrate_score(
        *Tables(spark, folder).inputs(POLARITY),
        create_unique_folder(spark, "calibration")
    )


def fit_star_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a valence-to-stars mapping from the ratings and return it alongside the manually defined scale."""
    return training.learn_star_scale(
        *Tables(spark, folder).inputs(STARS), create_unique_folder(spark, "star_scale")
    )


def learned_label_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train a binary sentiment classifier on 80% of the reviews and apply it to all reviews."""
    return training.train_label_classifier(
        Tables(spark, folder).reviews(), create_unique_folder(spark, "label_classifier")
    )


def learned_star_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Train a star rating regressor on 80% of the reviews and apply it to all reviews."""
    return training.train_star_regressor(
        Tables(spark, folder).reviews(), create_unique_folder(spark, "star_regressor")
    )


def emotion_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group the reviews into five clusters by emotion distribution."""
    return training.cluster_emotions(
        *Tables(spark, folder).inputs(EMOTION),
        create_unique_folder(spark, "emotion_clusters")
    )


def complaint_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Extract recurring topics from negative reviews to identify causes of dissatisfaction that scores do not show."""
    return topics.extract_complaint_topics(*Tables(spark, folder).inputs(POLARITY))
