"""Writing results. Every table is a subfolder of a job's output folder, which a rerun replaces."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from guestlex.session import run_concurrently
from guestlex.storage import child

# A table, or a function that builds it. One that runs jobs of its own is best given as a function,
# so that these overlap with the other writes.
TableSource = DataFrame | Callable[[], DataFrame]

# Text survives these character for character: nothing is trimmed, a backslash is plain text, and
# a fixed line separator stops the reader from rewriting the line breaks inside quotes.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(frame: DataFrame, output: str, name: str) -> DataFrame:
    """Store ``frame`` as the Parquet table ``name`` in ``output`` and return it as read back."""
    path = child(output, name)
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_tables(
    tables: Mapping[str, TableSource], output: str
) -> dict[str, DataFrame]:
    """Store several tables at once and return them as read back."""

    def write(name: str) -> DataFrame:
        source = tables[name]
        return write_table(
            source if isinstance(source, DataFrame) else source(), output, name
        )

    return run_concurrently(
        SparkSession.active(), {name: partial(write, name) for name in tables}
    )


def write_csv(frame: DataFrame, output: str, name: str) -> DataFrame:
    """Store ``frame`` as headed UTF-8 CSV files and return it as read back.

    The one thing that CSV cannot keep is an empty string, which reads back as null.
    """
    path = child(output, name)
    frame.write.mode("overwrite").options(**_LOSSLESS_CSV_OPTIONS, quoteAll=True).csv(
        path
    )
    reader = frame.sparkSession.read.schema(frame.schema)
    return reader.options(**_LOSSLESS_CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(
        path
    )


def write_lines(lines: DataFrame, output: str, name: str) -> DataFrame:
    """Store a single text column as plain text files and return it as read back."""
    path = child(output, name)
    lines.write.mode("overwrite").text(path)
    return lines.sparkSession.read.text(path)
