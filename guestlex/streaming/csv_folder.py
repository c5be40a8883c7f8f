"""Streaming job that scores CSV exports as they arrive in a landing folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from guestlex.methods import POLARITY, Method
from guestlex.operators.evaluation import accuracy
from guestlex.plans.ingest import score_exports
from guestlex.sources.headed_exports import POSITIONAL_FALLBACK_CONFIG, HeaderConfig
from guestlex.sources.word_lists import WordLists
from guestlex.storage import scratch_folder
from guestlex.streaming.runner import append_batch, read_batches, start_foreach_batch

MAX_FILES_PER_BATCH = 10_000

_FILE_SCHEMA = {
    "file_name": "string",
    "n_records": "bigint",
    "n_scored": "bigint",
    "n_positive": "bigint",
    "n_correct": "bigint",
    "accuracy": "double",
}


def stream_file_paths(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each new file in ``folder`` without reading its contents."""
    reader = spark.readStream.format("binaryFile")
    reader = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    # The default maxFileAge would skip files modified more than a week before the newest file.
    reader = reader.options(
        maxFileAge="36500d",
        maxFilesPerTrigger=max_files_per_batch or MAX_FILES_PER_BATCH,
    )
    return reader.load(folder).select("path")


@dataclass
class FileScores:
    """Appends records to ``scored_records`` and per-file metrics to ``file_accuracy`` under ``output``.

    Records are keyed by ``file_name`` and ``record_number``. Spark tracks processed files and assigns
    each to exactly one micro-batch, so a file's metrics are final once written.
    Files are parsed by the same reader as in a batch load, so a malformed record does not fail the
    stream. It fails only if the reader rejects a whole file: either the header is missing a column
    required by ``names``, or an unterminated quote spans hundreds of megabytes.
    """

    spark: SparkSession
    word_lists: WordLists
    output: str
    method: Method = POLARITY
    names: HeaderConfig | None = POSITIONAL_FALLBACK_CONFIG

    def start(
        self, files: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a :func:`stream_file_paths` stream, resuming from any checkpoint in ``output``."""
        return start_foreach_batch(files, self.process, self.output, trigger_interval)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score the files in one micro-batch."""
        if not (paths := [path for (path,) in batch_df.collect()]):
            return
        with scratch_folder(self.spark, "batch") as staging_folder:
            scores = score_exports(
                self.spark,
                paths,
                self.word_lists,
                self.method,
                self.names,
                staging_folder,
            )
            stored_scores = append_batch(
                scores.drop("review_id"), self.output, "scored_records", batch_id
            )
        file_metrics = accuracy(stored_scores, "file_name").withColumnRenamed(
            "n_reviews", "n_records"
        )
        append_batch(
            file_metrics.select(*_FILE_SCHEMA), self.output, "file_accuracy", batch_id
        )

    def result(self) -> DataFrame:
        """Return the metrics for every processed file that has at least one record."""
        return read_batches(self.spark, self.output, "file_accuracy", _FILE_SCHEMA)
