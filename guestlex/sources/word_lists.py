"""Stop words and lexicons. None are bundled with the library; the caller supplies them as tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlex.methods import Method
from guestlex.session import run_concurrently
from guestlex.sources import schemas

_SCHEMAS = {
    "stop_words": schemas.STOP_WORDS_SCHEMA,
    "polarity": schemas.SENTIMENT_LEXICON_SCHEMA,
    "valence": schemas.VALENCE_LEXICON_SCHEMA,
    "emotion": schemas.SENTIMENT_LEXICON_SCHEMA,
}


@dataclass
class WordLists:
    """A stop word list and up to three lexicons, validated against their schemas.

    Entries are used as is: they are not trimmed, lower-cased or deduplicated, so each duplicate
    lexicon row counts as an additional vote.

    Attributes:
        stop_words: ``word``.
        polarity: ``word`` and ``sentiment``, which is "positive" or "negative".
        valence: ``word`` and ``valence``, an integer from -5 to 5.
        emotion: ``word`` and ``sentiment``, one row for each emotion of the word.
    """

    stop_words: DataFrame
    polarity: DataFrame | None = None
    valence: DataFrame | None = None
    emotion: DataFrame | None = None

    def __post_init__(self) -> None:
        for name, schema in _SCHEMAS.items():
            if (df := getattr(self, name)) is not None:
                setattr(
                    self, name, schemas.enforce_schema(df, schema, f"the {name} list")
                )

    @classmethod
    def read(cls, spark: SparkSession, **paths: str) -> "WordLists":
        """Read each named list from its path: as CSV with a header if it ends in ``.csv``, otherwise as Parquet."""
        return cls(
            **run_concurrently(
                spark,
                {name: partial(_read, spark, path) for name, path in paths.items()},
            )
        )

    def lexicon(self, method: Method) -> DataFrame:
        """Return the lexicon required by ``method``."""
        if (df := getattr(self, method.lexicon)) is None:
            raise ValueError(
                f"the {method.name} method needs a {method.lexicon} lexicon"
            )
        return df

    def recoded(self, method: Method) -> DataFrame:
        """Return the lexicon for ``method`` with a ``vote`` column added, keeping duplicate rows."""
        return self.lexicon(method).withColumn(
            "vote", method.vote(F.col(method.category))
        )


def _read(spark: SparkSession, path: str) -> DataFrame:
    if path.lower().endswith(".csv"):
        return spark.read.csv(path, header=True, escape='"', inferSchema=True)
    return spark.read.parquet(path)
