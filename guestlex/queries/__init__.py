"""Predefined queries over a folder of stored tables.

Each query takes a SparkSession and that folder and returns a DataFrame. Queries that run a job write to
a new output folder under ``spark.checkpoint.dir``; to choose the folder, call the job directly.

Each module has a companion ``..._sql`` module with a DuckDB SQL reference implementation, written for
clarity rather than scale. The tests check that both produce the same results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from guestlex.queries import (
    exports,
    hotels,
    lexicons,
    models,
    predictions,
    profile,
    scores,
    streams,
    words,
)


def get_query_catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            exports,
            scores,
            words,
            profile,
            predictions,
            lexicons,
            hotels,
            streams,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
