"""Helpers for ``foreachBatch`` processing with effectively exactly-once semantics.

After a restart, Spark replays the uncommitted micro-batch with the same batch ID. Every job in this
package writes under that ID and reads only state from earlier batches, so the replay is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from guestlex import storage
from guestlex.sources.schemas import Schema, to_ddl
from guestlex.sources.sinks import write_table


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, batch_id)`` per micro-batch, resuming from any checkpoint in ``output``.

    With a ``trigger_interval`` such as "1 minute", the query runs until it is stopped. Without one, it
    processes the available data and terminates (``availableNow``), which suits scheduled jobs.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", storage.child(output, "progress")
    ).start()


def append_batch(df: DataFrame, output: str, table: str, batch_id: int) -> DataFrame:
    """Append a batch to a table, overwriting any earlier attempt at ``batch_id``, and read the batch back."""
    return write_table(df, storage.child(output, table), f"batch={batch_id}")


def read_batches(
    spark: SparkSession, output: str, table: str, schema: Schema
) -> DataFrame:
    """Read all rows written to a table by :func:`append_batch`."""
    folder = storage.ensure_folder(spark, storage.child(output, table))
    return (
        spark.read.schema(to_ddl(schema))
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )
