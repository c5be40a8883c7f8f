"""Helpers for building small test inputs and comparing results."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
import regex
from pyspark.sql import DataFrame

from guestlex.operators.reports import create_local_table
from guestlex.queries.shared_sql import build_query
from guestlex.sources import schemas
from tests.samples import SCHEMAS

_WORD_PATTERN = regex.compile(
    r"(?:[\p{L}\p{M}]++(?:['’.](?=\p{L}))?+|\p{Nd}++(?:['’.,;](?=\p{Nd}))?+|_)++"
)


def split_words(text: str | None) -> list[str]:
    """Tokenize text with a reference implementation that is independent of the library's tokenizer."""
    return _WORD_PATTERN.findall((text or "").lower())


def make_rated_texts(spark, rows) -> DataFrame:
    return create_local_table(spark, rows, schemas.to_ddl(schemas.RATED_TEXT_SCHEMA))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(unsorted_rows) -> list[tuple]:
    """Sort rows with nulls first, rounding floats so that floating-point noise does not affect the order."""

    def sort_key(row):
        return [
            (value is not None, round(value, 7) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(unsorted_rows, key=sort_key)


def assert_same_rows(actual, expected, message: str = "") -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected), message
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or actual_row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-11)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        ), message


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    return connection


def query_duckdb(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the shared SQL definitions, such as ``scores`` and ``content``."""
    with connect_duckdb(folder) as connection:
        return connection.execute(build_query(sql)).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def task_metrics(spark, folder: Path) -> Iterator[list[dict]]:
    """Log Spark events to a new ``folder`` and yield a list that is filled with per-task metrics on exit."""
    folder.mkdir()
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield (tasks := [])
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    metrics = (
        json.loads(line).get("Task Metrics")
        for line in (folder / "events").read_bytes().splitlines()
    )
    tasks += [task for task in metrics if task]


@contextmanager
def shuffle_writes(spark, folder: Path) -> Iterator[list[int]]:
    """Log Spark events to a new ``folder`` and yield a list that is filled with per-task shuffle bytes on exit."""
    with task_metrics(spark, folder) as tasks:
        yield (bytes_written := [])
    bytes_written += [
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    ]
