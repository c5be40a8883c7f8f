"""Map lexicon entries to votes, and scores and ratings to classes. All functions propagate nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGHEST_NEGATIVE_RATING = 2
RATING_SCALE = (1, 2, 3, 4, 5)

# Emotion lexicon categories, and the subset that counts as a negative vote.
EMOTIONS = (
    "anger",
    "anticipation",
    "disgust",
    "fear",
    "joy",
    "negative",
    "positive",
    "sadness",
    "surprise",
    "trust",
)
NEGATIVE_EMOTIONS = ("anger", "disgust", "fear", "negative", "sadness")

# Star value of each valence. The mapping is not monotonic: valence 0 has the same value as -5.
STARS_BY_VALENCE = {
    -5: 0,
    -4: 0,
    -3: 1,
    -2: 2,
    -1: 2,
    0: 0,
    1: 3,
    2: 4,
    3: 4,
    4: 5,
    5: 5,
}


def polarity_vote(sentiment: Column) -> Column:
    """Return 0 for exactly "negative" and 1 for any other class."""
    return (sentiment != "negative").cast("int")


def valence_vote(valence: Column) -> Column:
    """Return 1 for a positive valence and 0 for a zero or negative one."""
    return (valence > 0).cast("int")


def emotion_vote(sentiment: Column) -> Column:
    """Return 0 for a negative emotion and 1 for any other category."""
    return (~sentiment.isin(*NEGATIVE_EMOTIONS)).cast("int")


def star_vote(valence: Column) -> Column:
    """Map ``valence`` to the star scale. Values outside -5..5 pass through unchanged."""
    star_map = F.create_map(
        *(F.lit(number) for pair in STARS_BY_VALENCE.items() for number in pair)
    )
    return F.coalesce(star_map[valence], valence)


def rating_to_label(rating: Column) -> Column:
    """Return 0 (negative) for ratings of up to two stars and 1 (positive) for higher ratings."""
    return (rating > HIGHEST_NEGATIVE_RATING).cast("int")


def is_valid_rating(rating: Column) -> Column:
    """Return whether ``rating`` is within the rating scale."""
    return rating.between(RATING_SCALE[0], RATING_SCALE[-1])


def predict_label(score: Column) -> Column:
    """Return 1 if more than half the votes are positive, otherwise 0. Ties are negative."""
    return (score > 0.5).cast("int")


def predict_stars(score: Column) -> Column:
    """Round ``score`` up to whole stars, without clamping."""
    return F.ceil(score).cast("int")
