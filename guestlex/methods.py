"""The four review scoring methods. They share one query plan and differ only in the settings defined here."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from guestlex.functions import votes


@dataclass(frozen=True)
class Method:
    """A scoring method: how lexicon entries map to votes, and how the mean vote maps to a prediction.

    Attributes:
        name: the method's name in results and column names.
        lexicon: the ``WordLists`` attribute that holds the lexicon.
        category: the lexicon column that determines the vote.
        vote: maps that column to an integer vote, or null for no vote.
        drop_numbers: whether to filter out all-digit tokens like stop words.
        neutral: the default score for a review that has words but no votes.
        predict: maps a score to a prediction.
        truth: the ground-truth column that predictions are compared with.
    """

    name: str
    lexicon: str
    category: str
    vote: Callable[[Column], Column]
    drop_numbers: bool = True
    neutral: float = 0.5
    predict: Callable[[Column], Column] = votes.predict_label
    truth: str = "label"


POLARITY = Method(
    "polarity", "polarity", "sentiment", votes.polarity_vote, drop_numbers=False
)
VALENCE = Method("valence", "valence", "valence", votes.valence_vote)
EMOTION = Method("emotion", "emotion", "sentiment", votes.emotion_vote)
STARS = Method(
    "stars",
    "valence",
    "valence",
    votes.star_vote,
    neutral=2.5,
    predict=votes.predict_stars,
    truth="rating",
)

LABEL_METHODS = (POLARITY, VALENCE, EMOTION)
ALL_METHODS = (*LABEL_METHODS, STARS)
