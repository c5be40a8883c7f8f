"""Read input tables from a folder in which each is a Parquet file or folder named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from guestlex.methods import Method
from guestlex.session import run_concurrently
from guestlex.sources import schemas
from guestlex.sources.word_lists import WordLists
from guestlex.storage import child


@dataclass(frozen=True)
class Tables:
    """Reads the tables in ``folder`` and validates each against its schema."""

    spark: SparkSession
    folder: str

    def reviews(self) -> DataFrame:
        """Read ``guest_reviews``: the stored reviews, one row per ``review_id``."""
        return self._read("guest_reviews", schemas.REVIEWS_SCHEMA)

    def file_archive(self) -> DataFrame:
        """Read ``review_files``: raw CSV exports, one row per stored copy of a file."""
        return self._read("review_files", schemas.FILE_ARCHIVE_SCHEMA)

    def feed(self) -> DataFrame:
        """Read ``review_feed``: the change log of posted, edited and deleted reviews. It may contain duplicates."""
        return self._read("review_feed", schemas.FEED_SCHEMA)

    def polarity_changes(self) -> DataFrame:
        """Read ``polarity_changes``: an editor's corrections to the polarity lexicon."""
        return self._read("polarity_changes", schemas.SENTIMENT_LEXICON_SCHEMA)

    def word_lists(self, *methods: Method) -> WordLists:
        """Read ``stop_words`` and the lexicons required by ``methods``."""
        lexicon_paths = {
            method.lexicon: self._path(f"{method.lexicon}_lexicon")
            for method in methods
        }
        return WordLists.read(
            self.spark, stop_words=self._path("stop_words"), **lexicon_paths
        )

    def inputs(self, *methods: Method) -> tuple[DataFrame, WordLists]:
        """Read the reviews and the word lists for ``methods``, which are the first two arguments of most operators."""
        loaded = run_concurrently(
            self.spark,
            {"reviews": self.reviews, "lists": lambda: self.word_lists(*methods)},
        )
        return loaded["reviews"], loaded["lists"]

    def _path(self, table: str) -> str:
        return child(self.folder, f"{table}.parquet")

    def _read(self, table: str, schema: schemas.Schema) -> DataFrame:
        return schemas.enforce_schema(
            self.spark.read.parquet(self._path(table)), schema, table
        )
