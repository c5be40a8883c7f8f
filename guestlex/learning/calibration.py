"""Calibrate scores to the probability of a positive rating."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlex.operators.layout import with_exclusive_running_total
from guestlex.storage import checkpoint


def build_calibration_table(scores: DataFrame) -> DataFrame:
    """Return one row per distinct score among rated reviews, with a non-decreasing ``probability``.

    Fits an isotonic regression to the positive rate per score, weighted by ``n``. This gives the
    same fit as training on individual reviews, with far fewer rows.
    """
    score_counts = (
        scores.dropna(subset="label")
        .groupBy("score")
        .agg(
            F.count("*").alias("n"),
            F.sum("label").alias("n_positive"),
            F.lit(1).alias("n_scores"),
        )
    )
    points = checkpoint(
        with_exclusive_running_total(score_counts, "n_scores", "score").select(
            (F.col("total_before") + 1).alias("place"),
            "score",
            "n",
            "n_positive",
            (F.col("n_positive") / F.col("n")).alias("share"),
        )
    )
    regression = IsotonicRegression(
        featuresCol="score",
        labelCol="share",
        weightCol="n",
        predictionCol="probability",
    )
    return regression.fit(points).transform(points).drop("share")
