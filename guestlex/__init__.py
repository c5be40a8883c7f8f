"""Lexicon-based sentiment analytics for rated guest reviews, on Apache Spark."""

from guestlex.methods import EMOTION, POLARITY, STARS, VALENCE, Method
from guestlex.operators.scoring import score_reviews
from guestlex.session import build_session
from guestlex.sources.tables import Tables
from guestlex.sources.word_lists import WordLists

__all__ = [
    "EMOTION",
    "POLARITY",
    "STARS",
    "VALENCE",
    "Method",
    "Tables",
    "WordLists",
    "build_session",
    "score_reviews",
]
