"""Test that every query with a reference SQL version returns the same columns, types and rows as DuckDB."""

import importlib
from functools import partial

import pytest

from guestlex.queries import get_query_catalogue
from guestlex.session import run_concurrently
from tests.helpers import assert_same_rows, connect_duckdb, rows

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def get_query_sql_params():
    for name, query in get_query_catalogue().items():
        if sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        ):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(get_query_sql_params()))
def test_query_matches_reference_sql(
    spark, query, sql, stored_folder, awkward_folder, empty_folder
):
    def assert_matches_duckdb(folder):
        with connect_duckdb(folder) as connection:
            cursor = connection.execute(sql)
            expected_dtypes = [
                (name, SPARK_TYPES.get(str(dtype), str(dtype).lower()))
                for name, dtype, *_ in cursor.description
            ]
            expected = cursor.fetchall()
        result = query(spark, folder)
        assert result.dtypes == expected_dtypes
        assert_same_rows(rows(result), expected, f"in {folder}")

    folders = stored_folder, awkward_folder, empty_folder
    run_concurrently(
        spark, {folder: partial(assert_matches_duckdb, folder) for folder in folders}
    )
