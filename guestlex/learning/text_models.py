"""Linear models that predict the sentiment label or star rating from text alone, without a lexicon.

Words are hashed into a fixed-length vector, so model size does not grow with the vocabulary and
a review's features depend only on its own text.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlex.functions.text import words_marking_negated
from guestlex.functions.votes import RATING_SCALE, is_valid_rating, predict_label
from guestlex.learning.holdout import is_held_out
from guestlex.operators.layout import spread
from guestlex.operators.reports import create_local_table
from guestlex.operators.scoring import REVIEW_COLUMNS, with_label
from guestlex.sources.schemas import RATED_TEXT_SCHEMA, to_ddl

N_FEATURES = 1 << 16
# Training stops when the relative change in loss falls below this. MAX_ITERATIONS only guards against non-convergence.
TOLERANCE = 1e-3
MAX_ITERATIONS = 1000

# L2 penalties apply to the summed loss, so regularization weakens as the training set grows.
_CLASSIFIER_REG_PARAM = 0.1
_REGRESSOR_REG_PARAM = 1.0


def extract_text_features(reviews: DataFrame) -> DataFrame:
    """Return each review with its ``features``, ``label`` and ``held_out`` flag.

    Features are binary term frequencies, normalized to unit length. A negated word is treated as a
    separate term.
    """
    tokens = words_marking_negated(F.coalesce("review", F.lit("")))
    terms = spread(reviews).select(*REVIEW_COLUMNS, tokens.alias("terms"))
    hashed = HashingTF(
        inputCol="terms", outputCol="present", numFeatures=N_FEATURES, binary=True
    ).transform(terms)
    normalized = Normalizer(inputCol="present", outputCol="features").transform(hashed)
    return with_label(
        normalized.select(*REVIEW_COLUMNS, is_held_out().alias("held_out"), "features")
    )


def fit_label_model(
    features: DataFrame,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> LogisticRegressionModel:
    """Fit a logistic regression on the labeled reviews that are not held out."""
    train_df = _build_training_set(features.dropna(subset="label"))
    reg_param = _CLASSIFIER_REG_PARAM / train_df.count()
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, tol=tolerance, maxIter=max_iterations
    )
    return estimator.fit(train_df)


def predict_labels(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Return each review's ``probability`` of being positive and the resulting ``prediction``."""
    probability = vector_to_array("probability")[1].alias("probability")
    predictions = model.transform(features).select(
        "review_id", "held_out", "label", probability
    )
    return predictions.withColumn("prediction", predict_label(F.col("probability")))


def fit_star_model(
    features: DataFrame,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> LinearRegressionModel:
    """Fit a linear regression on the reviews that have a valid rating and are not held out."""
    train_df = _build_training_set(features.filter(is_valid_rating(F.col("rating"))))
    estimator = LinearRegression(
        labelCol="rating",
        regParam=_REGRESSOR_REG_PARAM / train_df.count(),
        standardization=False,
        solver="l-bfgs",
        tol=tolerance,
        maxIter=max_iterations,
    )
    return estimator.fit(train_df)


def predict_ratings(model: LinearRegressionModel, features: DataFrame) -> DataFrame:
    """Return each review's predicted rating as ``estimate``, unrounded and clamped to the rating scale."""
    estimate = F.least(
        F.greatest("prediction", F.lit(RATING_SCALE[0])), F.lit(RATING_SCALE[-1])
    )
    return model.transform(features).select(
        "review_id", "held_out", "rating", estimate.alias("estimate")
    )


def _build_training_set(rated_reviews: DataFrame) -> DataFrame:
    """Drop held-out reviews and apply add-one smoothing: one empty review for each end of the rating scale.

    Smoothing keeps the model finite if all reviews have the same label, and neutral if there are no reviews.
    """
    prior_rows = [(1, None, RATING_SCALE[0]), (2, None, RATING_SCALE[-1])]
    prior = extract_text_features(
        create_local_table(
            rated_reviews.sparkSession, prior_rows, to_ddl(RATED_TEXT_SCHEMA)
        )
    )
    return rated_reviews.filter(~F.col("held_out")).unionByName(prior.coalesce(1))
