"""Cluster reviews by their emotion distribution."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlex.functions.votes import EMOTIONS
from guestlex.methods import EMOTION
from guestlex.operators.reports import count_by
from guestlex.operators.sampling import SEED
from guestlex.operators.scoring import category_counts
from guestlex.sources.word_lists import WordLists
from guestlex.storage import checkpoint

N_CLUSTERS = 5

# A fit can leave a cluster empty, mainly with very few profiles; it is then retried with the next init mode.
_INIT_MODES = ("k-means||", "random", "random", "random")


def build_emotion_profiles(reviews: DataFrame, word_lists: WordLists) -> DataFrame:
    """Build a ``profile`` for each review with an emotion word: the fraction of matches in each of ``EMOTIONS``."""
    fractions = F.array(
        *(F.col("counts")[index] / F.col("n_matches") for index in range(len(EMOTIONS)))
    )
    return category_counts(reviews, word_lists, EMOTION, EMOTIONS).select(
        "review_id", fractions.alias("profile")
    )


def cluster_profiles(
    profiles: DataFrame,
    n_clusters: int = N_CLUSTERS,
    seed: int = SEED,
    tolerance: float = 0.002,
    max_iterations: int = 1000,
) -> DataFrame:
    """Assign each review a ``cluster`` using k-means. Identical profiles are fitted as one weighted point.

    The fit converges when no centroid moves by ``tolerance``; ``max_iterations`` only guards against non-convergence.
    """
    profiles = checkpoint(profiles)
    features = array_to_vector(F.col("profile"))
    points = checkpoint(
        count_by(profiles, "profile").select(features.alias("features"), "n")
    )
    effective_k = points.limit(n_clusters).count()
    if effective_k < 2:
        return profiles.withColumn("cluster", F.lit(0))
    kmeans = KMeans(
        k=effective_k,
        weightCol="n",
        predictionCol="cluster",
        maxIter=max_iterations,
        tol=tolerance,
    )
    return (
        _fit_kmeans(kmeans, points, seed)
        .transform(profiles.withColumn("features", features))
        .drop("features")
    )


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return the size and centroid (mean fraction of each emotion) of each cluster."""
    means = (
        F.avg(F.col("profile")[index]).alias(emotion)
        for index, emotion in enumerate(EMOTIONS)
    )
    return clustered.groupBy("cluster").agg(F.count("*").alias("n_reviews"), *means)


def _fit_kmeans(kmeans: KMeans, points: DataFrame, seed: int) -> KMeansModel:
    for attempt, init_mode in enumerate(_INIT_MODES):
        model = kmeans.setInitMode(init_mode).setSeed(seed + attempt).fit(points)
        if all(model.summary.clusterSizes):
            break
    return model
