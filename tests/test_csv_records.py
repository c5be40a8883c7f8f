"""Check parallel reads of a single CSV file against a sequential read. All malformed files are synthetic."""

import csv
import gzip
import io
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from guestlex.plans import ingest
from guestlex.session import default_setting
from guestlex.sources import csv_records, exports
from guestlex.sources.csv_quoting import parse_speculatively
from guestlex.sources.csv_records import split_into_records
from guestlex.sources.headed_exports import DEFAULT_HEADER_CONFIG
from guestlex.sources.schemas import SchemaError
from tests.helpers import rows, shuffle_writes

# Fragments that a parser could mistake for a field boundary, a blank line, a record or a header.
ADVERSARIAL_FRAGMENTS = [
    "a",
    "é",
    " ",
    "\x0c",
    ",",
    '"',
    "\\",
    "\n",
    "\r\n",
    "\n\n",
    "\nfine,5\n",
    '",3\n"',
    "\nReview,Rating\n",
]


def ends_inside(line: str, starts_in_quotes: bool) -> bool:
    """Return whether the line ends inside a quoted field, scanning it character by character."""
    state = "quoted" if starts_in_quotes else "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
        elif character == ",":
            state = "start"
        elif character == '"' and state != "plain":
            state = "quoted"
        elif not (state == "start" and character in " \t"):
            state = "plain"
    return state == "quoted"


def reference_split_records(content: str) -> list[str]:
    records, in_quotes = [], False
    for line in content.removesuffix("\n").split("\n"):
        if in_quotes:
            records[-1] += f"\n{line}"
        elif line.strip(" \t\r"):
            records.append(line)
        in_quotes = ends_inside(line, in_quotes)
    return records


def use_split_size(spark, n_bytes: int):
    return default_setting(spark, "spark.sql.files.maxPartitionBytes", str(n_bytes))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.text('a, \t""\r', max_size=8), st.booleans()), min_size=1))
def test_speculative_parse_matches_sequential_parse_for_both_initial_states(
    flagged_lines,
):
    lines, is_first = zip(*flagged_lines)
    is_first = np.array([True, *is_first[1:]])
    for initial_state, parsed in enumerate(
        parse_speculatively(pa.array(lines).cast(pa.binary()), is_first)
    ):
        expected = []
        for line, resets_state in zip(lines, is_first):
            _, in_quotes, _, n_records_started = (
                (None, bool(initial_state), None, 0) if resets_state else expected[-1]
            )
            is_skipped = not in_quotes and not line.strip()
            n_records_started += not in_quotes and not is_skipped
            expected.append(
                (in_quotes, ends_inside(line, in_quotes), is_skipped, n_records_started)
            )
        assert list(zip(*parsed)) == expected


@pytest.mark.parametrize(
    ("split_bytes", "batch_lines", "least_tasks"), [(1 << 20, 10_000, 1), (3001, 7, 20)]
)
def test_multiline_records_and_ids_are_independent_of_split_and_batch_size(
    spark, tmp_path, split_bytes, batch_lines, least_tasks
):
    rng = random.Random(31)
    texts = [
        "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(0, 9)))
        for _ in range(2000)
    ]
    texts[1000] = "no quote for many splits,1\n" * 500
    csv.writer(content := io.StringIO()).writerows(
        [("Rating", "Review"), *enumerate(texts)]
    )
    (tmp_path / "a.csv").write_bytes(content.getvalue().encode())
    batch_size_setting = default_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_lines)
    )
    with use_split_size(spark, split_bytes), batch_size_setting:
        loaded = exports.read_records(spark, [str(tmp_path)], DEFAULT_HEADER_CONFIG)
    assert len(loaded.inputFiles()) >= least_tasks
    assert rows(loaded, "id", "rating", "review") == [
        (index + 1, index, text.strip(" ") or None) for index, text in enumerate(texts)
    ]


def test_stray_and_unclosed_quotes_match_sequential_parse(
    spark, tmp_path, without_broadcasts
):
    rng, headers, records = random.Random(32), [], []
    for name in ("a.csv", "b.csv", "c.csv"):
        content = " \n" * 400 + "".join(
            rng.choices('ab ,"\n', [9, 9, 2, 4, 3, 3], k=2000)
        )
        (tmp_path / name).write_text(content)
        header, *data_records = reference_split_records(content)
        headers.append((name, header))
        records += [
            (len(records) + number, name, number, record)
            for number, record in enumerate(data_records, 1)
        ]
    with use_split_size(spark, 500):
        files = split_into_records(spark, [str(tmp_path)])
    assert rows(files.headers, "file_name", "written") == headers
    assert rows(files.records, "id", "file_name", "record_number", "written") == records


@pytest.mark.parametrize("template", ['"{}\n{}",5', "{} {},5"])
def test_shuffles_only_records_at_split_boundaries(spark, tmp_path, template):
    rng = random.Random(33)
    lines = (
        template.format(rng.randbytes(200).hex(), rng.randbytes(200).hex())
        for _ in range(5000)
    )
    file_size = (tmp_path / "a.csv").write_text("\n".join(["Review,Rating", *lines]))
    with use_split_size(spark, file_size // 10), shuffle_writes(
        spark, tmp_path / "log"
    ) as shuffle_bytes:
        tables = ingest.load_reviews(
            spark, [str(tmp_path / "a.csv")], str(tmp_path / "output")
        )
    assert 0 < sum(shuffle_bytes) < file_size / 100
    assert rows(tables["reviews"].selectExpr("max(id)", "sum(length(review))")) == [
        (5000, 5000 * 801)
    ]


def test_single_line_mode_confines_unclosed_quote_to_its_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'Review,Rating\n5" screen,4\n"never closed,1\nmore,2\n'
    )
    multiline_df, single_line_df = (
        exports.read_records(spark, [str(tmp_path)], single_line=flag)
        for flag in (False, True)
    )
    assert rows(multiline_df, "id", "rating", "problem") == [
        (1, 4, None),
        (2, None, "bad_shape"),
    ]
    assert rows(single_line_df, "id", "review", "rating") == [
        (1, '5" screen', 4),
        (2, '"never closed', 1),
        (3, "more", 2),
    ]


def test_oversized_unclosed_quote_raises_before_merging_lines_or_overwriting_output(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_QUOTED_BYTES", 4000)
    # Each record is under the limit, although their combined size is well over it.
    valid_csv = "Review,Rating\n" + ('"' + "a long stay\n" * 300 + '",4\n') * 3
    (tmp_path / "sound.csv").write_text(valid_csv)
    (tmp_path / "broken.csv").write_text(
        'Review,Rating\nfine,5\n"never closed,1\n' + "a quiet room,4\n" * 500
    )
    with default_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "20"
    ), use_split_size(spark, 3000):
        loaded = ingest.load_reviews(spark, [str(tmp_path / "sound.csv")], output)[
            "reviews"
        ]
        with pytest.raises(
            SchemaError, match="record 2 of broken.csv leaves a quote open"
        ):
            ingest.load_reviews(spark, [str(tmp_path / "broken.csv")], output)
        assert (
            exports.read_records(
                spark, [str(tmp_path / "broken.csv")], single_line=True
            ).count()
            == 502
        )
    assert rows(loaded.selectExpr("id", "length(review)")) == [
        (record_id, 3600) for record_id in (1, 2, 3)
    ]


def test_reads_gzip_file_with_invalid_utf8(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(b'\xef\xbb\xbf"Review",Rating\n"caf\xe9\nau lait",5\n')
    )
    loaded = exports.read_records(spark, [str(tmp_path)], DEFAULT_HEADER_CONFIG)
    assert rows(loaded, "review", "rating") == [("caf\ufffd\nau lait", 5)]


def test_load_by_header_preserves_control_characters_and_reports_malformed_records(
    spark, tmp_path, output
):
    lines = [
        'Rating, "Review" ,Hotel',
        "5,\x0cgood\x0b,7",
        "4,\x0c,\x1f8",
        "\x0c3,\0x\uffff\x1a,",
        "\x0b",
        "2,a,b,9",
    ]
    (tmp_path / "a.csv").write_bytes("\n".join(lines).encode())
    locations = [str(tmp_path / "a.csv")]
    tables = ingest.load_reviews(
        spark,
        locations,
        output,
        names=DEFAULT_HEADER_CONFIG,
        numbers={"hotel_id": "Hotel"},
    )
    assert rows(tables["reviews"], "id", "review", "rating", "hotel_id") == [
        (1, "\x0cgood\x0b", 5, 7),
        (2, "\x0c", 4, None),
        (3, "\0x\uffff\x1a", None, None),
        (4, None, None, None),
        (5, "a", None, None),
    ]
    assert rows(tables["problem_records"], "id", "problem") == [
        (3, "unreadable_rating"),
        (4, "bad_shape"),
        (5, "bad_shape"),
    ]


def test_rejects_extra_columns_with_reserved_names(spark):
    with pytest.raises(ValueError, match="cannot be called"):
        exports.read_records(spark, ["unread.csv"], DEFAULT_HEADER_CONFIG, {"id": "Id"})
