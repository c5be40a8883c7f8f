"""Tests for loading all columns of CSV exports with type inference. All files, even malformed ones, are synthetic."""

import csv
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from guestlex.cli import main
from guestlex.operators.reports import create_local_table
from guestlex.plans import ingest
from guestlex.session import default_setting
from guestlex.sources import typed_exports
from guestlex.sources.column_types import (
    TYPE_PATTERNS,
    SUPPORTED_TYPES,
    infer_type,
    parse_as_type,
)
from guestlex.sources.schemas import SchemaError
from guestlex.sources.typed_exports import read_all_columns
from tests.helpers import rows


def read(spark, folder, files: dict[str, str], **options):
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    return read_all_columns(spark, [str(folder)], **options)


def test_strings_parse_only_as_compatible_types(spark):
    expected = {
        "TRUE": {"boolean": True},
        "false": {"boolean": False},
        "0": {"bigint": 0, "double": 0.0},
        "+12": {"bigint": 12, "double": 12.0},
        "-9223372036854775808": {"bigint": -(2**63)},
        "3.5": {"double": 3.5},
        "-.5E2": {"double": -50.0},
        "2024-02-29": {
            "date": date(2024, 2, 29),
            "timestamp_ntz": datetime(2024, 2, 29),
        },
        "2023-09-24 02:30": {"timestamp_ntz": datetime(2023, 9, 24, 2, 30)},
        "2023-09-24T02:30Z": {"timestamp_ntz": datetime(2023, 9, 24, 2, 30)},
        "2021-12-31T23:59:59.000001Z": {
            "timestamp_ntz": datetime(2021, 12, 31, 23, 59, 59, 1)
        },
    }
    unparseable = [
        "t",
        "007",
        "9223372036854775808",
        "1,200",
        "4/5",
        "５",
        "5\n",
        "NaN",
        "1e999",
        "2d",
        "2023-02-29",
    ]
    expected |= {
        text: {}
        for text in (*unparseable, "2021-01-01 24:00", "2021-01-01T10:00:00+02:00")
    }
    texts_df = create_local_table(spark, [(text,) for text in expected], "text string")
    parsed = texts_df.select(
        "text", *(parse_as_type(F.col("text"), dtype) for dtype in TYPE_PATTERNS)
    ).collect()
    assert {
        text: {
            dtype: value
            for dtype, value in zip(TYPE_PATTERNS, values)
            if value is not None
        }
        for text, *values in parsed
    } == expected


@pytest.mark.parametrize(
    ("n_readable", "tolerance", "expected"),
    [
        ({"bigint": 100, "double": 100}, 0, "bigint"),
        ({"bigint": 99, "double": 100}, 0.5, "double"),
        ({"bigint": 99, "double": 99}, 0, "string"),
        ({"bigint": 99, "double": 99}, 0.01, "bigint"),
        ({"date": 99, "timestamp_ntz": 100}, 0, "timestamp_ntz"),
        ({"string": 0}, 0, "string"),
    ],
)
def test_infers_narrowest_type_that_parses_the_most_values(
    n_readable, tolerance, expected
):
    assert (
        infer_type(
            {**dict.fromkeys(SUPPORTED_TYPES, 0), "string": 100, **n_readable},
            tolerance,
        )
        == expected
    )


def test_files_with_different_schemas_round_trip(spark, tmp_path, without_broadcasts):
    rng = random.Random(41)
    generators = {
        "Review": lambda: "".join(
            ["a", *rng.choices(["é", ",", '"', "\n", "\n\n", "\nfine,5\n"], k=4), "z"]
        ),
        "Rating": lambda: rng.randint(1, 5),
        "Price": lambda: rng.randint(1, 10**6) / 128,
        "Verified": lambda: rng.random() < 0.5,
        "Arrived": lambda: date(2021, 1, 1) + timedelta(rng.randrange(999)),
        "Posted at": lambda: datetime(2021, 1, 1)
        + timedelta(microseconds=rng.randrange(10**14)),
    }
    file_headers = {
        "a.csv": ["Review", "Rating", "Price", "Verified"],
        "b.csv": ["Arrived", "Posted at", "Rating", "Review"],
    }
    expected = []
    for name, headers in file_headers.items():
        records = [
            {header: generators[header]() for header in headers if rng.random() < 0.9}
            for _ in range(500)
        ]
        with open(tmp_path / name, "w", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows(
                [
                    headers,
                    *([record.get(header) for header in headers] for record in records),
                ]
            )
        expected += [
            (len(expected) + n, name, n, *map(record.get, generators))
            for n, record in enumerate(records, 1)
        ]
    with default_setting(spark, "spark.sql.files.maxPartitionBytes", "5000"):
        result = read_all_columns(spark, [str(tmp_path)])
    assert result.records.dtypes[3:] == [
        ("review", "string"),
        ("rating", "bigint"),
        ("price", "double"),
        ("verified", "boolean"),
        ("arrived", "date"),
        ("posted_at", "timestamp_ntz"),
    ]
    assert rows(result.records) == expected
    assert result.problem_fields.isEmpty()


def test_blank_duplicate_and_colliding_headers_get_unique_column_names(spark, tmp_path):
    files = {
        "a.csv": 'Id,,x,x,X,x_2,"a.b `c`"\n1,2,3,4,5,6,7\n',
        "b.csv": "x,Größe\n8,9\n",
        "c.csv": "unused\n",
    }
    records_df = read(spark, tmp_path, files).records.drop("file_name", "record_number")
    assert records_df.columns == [
        "id",
        "id_2",
        "column",
        "x",
        "x_2",
        "x_3",
        "x_2_2",
        "a_b_c",
        "grösse",
        "unused",
    ]
    assert rows(records_df) == [
        (1, 1, 2, 3, 4, 5, 6, 7, None, None),
        (2, None, None, 8, None, None, None, None, 9, None),
    ]


def test_unparseable_values_become_null_and_are_reported(spark, tmp_path):
    content = "Review,Rating,Room\ngood,5,1\nfine, 4 ,2\nodd,five,3\nnone,NA,4\nbig, clean,3,5\r\nshort\n"
    result = read(
        spark, tmp_path, {"a.csv": content}, tolerance=0.4, types={"Room": "string"}
    )
    assert rows(result.records, "id", "review", "rating", "room") == [
        (1, "good", 5, "1"),
        (2, "fine", 4, "2"),
        (3, "odd", None, "3"),
        (4, "none", None, "4"),
        (5, "big", None, "3"),
        (6, "short", None, None),
    ]
    assert ("rating", "Rating", "bigint", 1, 3, 1) in rows(result.column_types)
    assert rows(result.problem_fields, "id", "column_name", "expected", "written") == [
        (3, "rating", "bigint", "five"),
        (5, None, "one field per title", "big, clean,3,5"),
        (6, None, "one field per title", "short"),
    ]


def test_schema_errors_preserve_existing_output(spark, tmp_path, output, monkeypatch):
    (tmp_path / "a.csv").write_text("Review,Rating,Room\ngood,5,12\n")
    main(
        f"load-all --reviews {tmp_path}/a.csv --output {output} --type Room string".split()
    )
    with pytest.raises(SchemaError, match="no export has the column Stars"):
        ingest.load_all_columns(
            spark, [f"{tmp_path}/a.csv"], output, types={"Stars": "bigint"}
        )
    monkeypatch.setattr(typed_exports, "MAX_COLUMNS", 2)
    with pytest.raises(SchemaError, match="with a.csv the exports have over 2 columns"):
        ingest.load_all_columns(spark, [f"{tmp_path}/a.csv"], output)
    assert rows(spark.read.parquet(f"{output}/records")) == [
        (1, "a.csv", 1, "good", 5, "12")
    ]


@pytest.mark.parametrize("options", [{"tolerance": 1}, {"types": {"Rating": "stars"}}])
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError, match="tolerance must be"):
        read_all_columns(spark, ["unread.csv"], **options)
