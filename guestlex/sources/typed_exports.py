"""Read all columns of CSV exports, taking names from the headers and inferring types from the values.

Files may have different columns in different orders. Records are split and numbered by multiple
tasks per file, and each record is split into fields only once.
"""

import re
from collections.abc import Mapping, Sequence
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from guestlex import storage
from guestlex.functions.columns import array_of_structs
from guestlex.operators.layout import join_skewed
from guestlex.operators.reports import create_local_table
from guestlex.sources.column_types import (
    STRING_TYPE,
    SUPPORTED_TYPES,
    infer_type,
    count_parseable_values,
    parse_as_type,
)
from guestlex.sources.csv_quoting import field_text, split_fields
from guestlex.sources.csv_records import split_into_records
from guestlex.sources.exports import LINEAGE_COLUMNS, nullify_missing
from guestlex.sources.schemas import SchemaError

# Limit on distinct columns across all exports. Exceeding it most likely means the files have no header row.
MAX_COLUMNS = 1000

_KEY = ("id", *LINEAGE_COLUMNS)
# Holds the raw record if its field count differs from the header's. No normalized header name can collide with it.
_MISSHAPEN = "_misshapen"
_COLUMNS = "column_name string, title string, column_type string, n_files bigint, n_values bigint, n_unread bigint"


class TypedExports(NamedTuple):
    """The parsed ``records`` with sequential ``id`` and lineage columns, plus column profiles and parse failures.

    ``column_types`` has each column's ``column_name``, header name (``title``), ``column_type``, file count
    (``n_files``), value count in well-formed records (``n_values``) and parse failure count (``n_unread``).
    ``problem_fields`` has the raw text (``written``) and ``expected`` type of each unparseable value.
    A record with the wrong field count appears there in full, with a null column name.
    """

    records: DataFrame
    column_types: DataFrame
    problem_fields: DataFrame


class _ColumnProfile(NamedTuple):
    name: str
    title: str
    kind: str
    n_files: int
    n_values: int
    n_unread: int


def read_all_columns(
    spark: SparkSession,
    paths: Sequence[str],
    tolerance: float = 0.0,
    types: Mapping[str, str] | None = None,
    single_line: bool = False,
    staging: str | None = None,
) -> TypedExports:
    """Read the union of all columns of the exports at ``paths`` in first-seen order, with nulls for missing columns.

    Header names are matched exactly, and a name repeated within a header becomes a separate column.
    Names are normalized to lower case with underscores and numbered on collision: ``Id`` becomes ``id_2``.

    Each column gets the narrowest type that parses all but a ``tolerance`` fraction of its values, unless
    ``types`` overrides it by header name. Records with the wrong field count are excluded from inference;
    they keep their string values, but all other values are set to null. Fields are trimmed of spaces and tabs;
    empty and NA values become null. See :func:`split_into_records` for ``single_line`` and ``staging``.
    """
    types = types or {}
    if not 0 <= tolerance < 1 or set(types.values()) - set(SUPPORTED_TYPES):
        raise ValueError(
            f"tolerance must be from 0 up to 1, and each type one of {', '.join(SUPPORTED_TYPES)}"
        )
    with storage.scratch_folder(spark, "load") as scratch_dir:
        headers, records = split_into_records(spark, paths, single_line, scratch_dir)
        header_fields = storage.stage(_explode_headers(headers), scratch_dir)
        column_info = _assign_column_names(header_fields)
        if missing := types.keys() - {column.title for column in column_info.values()}:
            raise SchemaError(
                f"no export has the column {' or '.join(sorted(missing))}"
            )
        texts = storage.stage(
            _align_raw_columns(records, header_fields, column_info), staging
        )

    columns = []
    for name, n_parseable in count_parseable_values(
        texts.filter(F.col(_MISSHAPEN).isNull()), list(column_info)
    ).items():
        title = column_info[name].title
        n_values = n_parseable[STRING_TYPE]
        dtype = types.get(title) or infer_type(n_parseable, tolerance)
        columns.append(
            _ColumnProfile(
                name,
                title,
                dtype,
                column_info[name].n_files,
                n_values,
                n_values - n_parseable[dtype],
            )
        )
    return TypedExports(
        texts.select(
            *_KEY, *(_parse_column(column).alias(column.name) for column in columns)
        ),
        create_local_table(spark, columns, _COLUMNS),
        _find_invalid_fields(texts, [column for column in columns if column.n_unread]),
    )


def _explode_headers(headers: DataFrame) -> DataFrame:
    """Return one row per header field, with its position (``place``), name (``title``) and ``occurrence`` number."""
    fields = headers.select(
        "path",
        "file_name",
        F.posexplode(split_fields(F.col("written"))).alias("place", "title"),
    )
    occurrence = F.row_number().over(
        Window.partitionBy("path", "title").orderBy("place")
    )
    return fields.withColumn("title", field_text(F.col("title"))).withColumn(
        "occurrence", occurrence
    )


def _assign_column_names(header_fields: DataFrame) -> dict[str, Row]:
    """Map a unique, Spark-safe name to the ``title``, ``occurrence`` and ``n_files`` of each distinct column."""
    columns = (
        header_fields.groupBy("title", "occurrence")
        .agg(
            F.count("*").alias("n_files"),
            F.min(F.struct("file_name", "path", "place")).alias("first_seen"),
        )
        .orderBy("first_seen")
        .take(MAX_COLUMNS + 1)
    )
    if len(columns) > MAX_COLUMNS:
        raise SchemaError(
            f"with {columns[-1].first_seen.file_name} the exports have over {MAX_COLUMNS} columns"
        )
    columns_by_name = {}
    for column in columns:
        base_name = (
            "_".join(re.findall(r"[^\W_]+", column.title.casefold())) or "column"
        )
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        columns_by_name[
            next(
                name
                for name in candidates
                if name not in columns_by_name and name not in _KEY
            )
        ] = column
    return columns_by_name


def _align_raw_columns(
    records: DataFrame, header_fields: DataFrame, columns: Mapping[str, Row]
) -> DataFrame:
    def find_position(column: Row) -> Column:
        is_match = (F.col("title") == column.title) & (
            F.col("occurrence") == column.occurrence
        )
        return F.max(F.when(is_match, F.col("place")))

    positions = F.array(*map(find_position, columns.values())).cast("array<int>")
    layouts = header_fields.groupBy("path").agg(
        F.count("*").alias("width"), positions.alias("places")
    )
    with_layout = join_skewed(records, layouts, ["path"], by="id").withColumn(
        "fields", split_fields(F.col("written"))
    )
    texts = (
        nullify_missing(field_text(F.get("fields", F.col("places")[index])))
        for index in range(len(columns))
    )
    malformed_record = F.when(
        F.size("fields") != F.col("width"), F.rtrim("written", F.lit("\r"))
    )
    return with_layout.select(*_KEY, malformed_record, *texts).toDF(
        *_KEY, _MISSHAPEN, *columns
    )


def _parse_column(column: _ColumnProfile) -> Column:
    value = parse_as_type(F.col(column.name), column.kind)
    return (
        value
        if column.kind == STRING_TYPE
        else F.when(F.col(_MISSHAPEN).isNull(), value)
    )


def _find_invalid_fields(
    texts: DataFrame, invalid_columns: Sequence[_ColumnProfile]
) -> DataFrame:
    """Return malformed records and unparseable values. Scans only ``invalid_columns``, which are never strings."""

    def build_error(column: _ColumnProfile) -> dict[str, object]:
        invalid_value = F.when(
            F.col(_MISSHAPEN).isNull() & _parse_column(column).isNull(),
            F.col(column.name),
        )
        return {
            "column_name": column.name,
            "title": column.title,
            "expected": column.kind,
            "written": invalid_value,
        }

    null_str = F.lit(None).cast("string")
    row_error = {
        "column_name": null_str,
        "title": null_str,
        "expected": "one field per title",
        "written": F.col(_MISSHAPEN),
    }
    return texts.select(
        *_KEY,
        F.inline(array_of_structs([row_error, *map(build_error, invalid_columns)])),
    ).dropna(subset="written")
