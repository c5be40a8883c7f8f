"""Tests for reading and writing CSV and for the analyses of CSV exports. All malformed files are synthetic."""

import csv
import random
from pathlib import Path

import pytest

from guestlex import EMOTION, POLARITY, VALENCE, Tables
from guestlex.operators.reports import create_local_table
from guestlex.operators.scoring import score_all_methods_wide
from guestlex.plans import analyses, ingest
from guestlex.session import default_setting
from guestlex.sources import exports, schemas
from guestlex.sources.archive import restore_locations
from guestlex.sources.headed_exports import DEFAULT_HEADER_CONFIG, HeaderConfig
from guestlex.sources.sinks import write_csv
from tests.helpers import assert_same_rows, make_rated_texts, rows
from tests.samples import SAMPLE_REVIEWS

SPECIAL_FRAGMENTS = [
    "a",
    "é",
    "NA",
    " ",
    "\t",
    ",",
    '"',
    '""',
    "\\",
    '\\"',
    "\n",
    "\r\n",
    "\r",
    "#",
    "'",
    " ",
    "﻿",
]


def write_export(
    path: Path, records, line_terminator="\n", header=("Review", "Rating")
) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_terminator).writerows([header, *records])


def generate_edge_case_texts(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SPECIAL_FRAGMENTS, k=rng.randint(1, 8))) for _ in range(n)
    ]


def make_archive(spark, contents, location="primary"):
    files = [
        (file_id, name, location, content)
        for file_id, (name, content) in enumerate(contents.items())
    ]
    return create_local_table(spark, files, schemas.to_ddl(schemas.FILE_ARCHIVE_SCHEMA))


@pytest.fixture
def ten_exported(tmp_path):
    write_export(
        tmp_path / "exports" / "b.csv", [review[1:] for review in SAMPLE_REVIEWS[4:]]
    )
    write_export(
        tmp_path / "exports" / "a.csv", [review[1:] for review in SAMPLE_REVIEWS[:4]]
    )
    return [str(tmp_path / "exports")]


def test_many_edge_case_files_load_in_order_with_consecutive_ids(spark, tmp_path):
    expected = []
    for file_index in range(70):
        name = f"{file_index:03}.csv"
        texts = generate_edge_case_texts(
            5000 if file_index == 13 else file_index % 9 * 5, seed=file_index
        )
        write_export(
            tmp_path / name,
            [(text, index) for index, text in enumerate(texts)],
            ["\n", "\r\n"][file_index % 2],
        )
        for index, text in enumerate(texts):
            trimmed = text.strip(" \t")
            expected.append(
                (
                    len(expected) + 1,
                    name,
                    index + 1,
                    None if trimmed in ("", "NA") else trimmed,
                    index,
                )
            )
    loaded = ingest.read_reviews(spark, [str(tmp_path)])
    assert (
        rows(loaded, "review_id", "file_name", "record_number", "review", "rating")
        == expected
    )


def test_records_spanning_or_exceeding_parser_buffer_stay_intact(spark, tmp_path):
    rng = random.Random(3)
    texts = [rng.choice(["x", 'x"\n,x']) * rng.randint(1, 300) for _ in range(8000)]
    texts[10:10] = ["y" * 2_500_000, "y,\ny" * 600_000]
    for offset in range(12):
        # Make the first 1 MiB buffer end at each position near the end of a record in turn.
        write_export(
            tmp_path / f"a{offset:02}.csv",
            [("z" * ((1 << 20) - 25 + offset), 1), ("next", 2)],
            "\r\n",
        )
    write_export(tmp_path / "b.csv", [(text, 3) for text in texts])
    loaded = ingest.read_reviews(spark, [str(tmp_path)]).selectExpr(
        "review_id", "length(review)", "rating"
    )
    expected = [
        record
        for offset in range(12)
        for record in (((1 << 20) - 25 + offset, 1), (4, 2))
    ]
    assert [row[1:] for row in rows(loaded)] == expected + [
        (len(text), 3) for text in texts
    ]


def test_invalid_records_are_kept_and_reported(spark, tmp_path, output):
    (tmp_path / "a.csv").write_text(
        '\n \nReview,Rating\nok,5\nalone\n\nx,4/5\nx,NA\n "padded, quoted" ,9\nNA,1\nx,1,2'
    )
    tables = ingest.load_reviews(spark, [str(tmp_path / "a.csv")], output)
    assert tables["reviews"].count() == 7
    assert rows(
        tables["problem_records"], "record_number", "problem", "review", "rating_field"
    ) == [
        (2, "bad_shape", "alone", None),
        (3, "unreadable_rating", "x", "4/5"),
        (4, "missing_rating", "x", None),
        (5, "out_of_range", "padded, quoted", "9"),
        (6, "missing_review", None, "1"),
        (7, "bad_shape", "x", "1"),
    ]


def test_missing_and_malformed_quotes_do_not_affect_other_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Review,Rating\n" + "word, " * 50_000 + "5\nnext,4\n"
    )
    (tmp_path / "b.csv").write_text(
        'Review,Rating\n"a "b" c,5\n5" screen,4\n"never closed,1\nmore,2\n'
    )
    records = ingest.read_reviews(spark, [str(tmp_path)])
    assert rows(records, "review_id", "rating", "problem")[:2] == [
        (1, None, "bad_shape"),
        (2, 4, None),
    ]


def test_extremely_wide_record_is_reported_as_bad_shape(spark, output):
    archive = make_archive(
        spark, {"a.csv": "Review,Rating\nwide" + "," * 260_000 + "\nnext,4\n"}
    )
    tables = ingest.audit_archive(archive, output)
    assert rows(tables["file_audit"], "n_records", "n_bad_shape", "n_clean") == [
        (2, 1, 1)
    ]
    assert rows(tables["problem_records"], "record_number", "review") == [(1, "wide")]


@pytest.mark.parametrize(
    ("single_line", "names"),
    [(False, None), (True, None), (False, DEFAULT_HEADER_CONFIG)],
)
def test_only_spaces_and_tabs_are_trimmed(spark, tmp_path, single_line, names):
    lines = [
        "Review,Rating",
        "\x0cgood\x0b,5\x0c",
        "x,\x1f4",
        '\t "a, b" \t, "3" ',
        '"\x0cin quotes", 2\t',
    ]
    lines += ["y,1,", "z,1,,"]
    (tmp_path / "a.csv").write_bytes("\r\n".join(lines).encode())
    loaded = ingest.read_reviews(spark, [str(tmp_path)], single_line, names)
    assert rows(loaded, "review_id", "review", "rating", "problem") == [
        (1, "\x0cgood\x0b", None, "unreadable_rating"),
        (2, "x", None, "unreadable_rating"),
        (3, "a, b", 3, None),
        (4, "\x0cin quotes", 2, None),
        (5, "y", None, "bad_shape"),
        (6, "z", None, "bad_shape"),
    ]


@pytest.mark.parametrize("location", ["primary", "mirror"])
def test_long_and_non_ascii_file_names_load_in_sorted_order(spark, tmp_path, location):
    names = [
        "a" * 300 + ".csv",
        "b.csv",
        "отзывы_гостей_гостиницы_москва_за_январь_и_февраль.csv",
    ]
    archive = make_archive(
        spark, dict.fromkeys(names, "Review,Rating\nfine,5\n"), location
    )
    archive = archive.union(
        archive.filter("file_name = 'b.csv'")
        .replace({"mirror": "primary"})
        .replace({1: 9})
    )
    loaded = ingest.read_reviews(spark, restore_locations(archive, str(tmp_path)))
    assert rows(loaded, "review_id", "file_name") == list(enumerate(names, 1))


def test_single_line_mode_reads_large_file_in_parallel_with_ordered_ids(
    spark, tmp_path
):
    texts = [
        text.replace("\n", "n").replace("\r", "r")
        for text in generate_edge_case_texts(3000, seed=2)
    ]
    texts = [text * (index % 90) for index, text in enumerate(texts)]
    records = [
        *((text, index) for index, text in enumerate(texts)),
        (None, None),
        ("Review", None),
    ]
    write_export(tmp_path / "a.csv", [*records[:-1], ("Review", "Rating")])
    with default_setting(spark, "spark.sql.files.maxPartitionBytes", "30000"):
        loaded = exports.read_records(spark, [str(tmp_path)], single_line=True)
    assert len(loaded.inputFiles()) > 10
    assert rows(loaded, "id", "record_number", "review", "rating") == [
        (
            number,
            number,
            None if (trimmed := (text or "").strip(" \t")) in ("", "NA") else trimmed,
            rating,
        )
        for number, (text, rating) in enumerate(records, 1)
    ]


def test_columns_are_resolved_from_each_file_header(spark, tmp_path, output):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "a.csv").write_text(
        '\ufeffText,Stars\n"two\nlines, ""quoted"" \\",5\nNA,five\n', encoding="utf-8"
    )
    (folder / "b c.csv").write_bytes(
        b'\r\nHotel,"Note, long",Stars,text,Text\r\n7,x,1,wrong, right \r\n'
    )
    (folder / "empty.csv").touch()
    loaded = ingest.load_reviews_by_header(
        spark, [str(folder)], output, "Text", "Stars", {"hotel_id": "Hotel"}
    )
    assert rows(loaded) == [
        (1, "a.csv", 'two\nlines, "quoted" \\', 5, None, 1),
        (2, "a.csv", None, None, None, None),
        (3, "b c.csv", "right", 1, 7, 0),
    ]
    (folder / "odd.csv").write_text("Text,Rating\n")
    with pytest.raises(schemas.SchemaError, match="odd.csv lacks the column Stars"):
        ingest.load_reviews_by_header(spark, [str(folder)], output, "Text", "Stars")


def test_scores_and_ids_are_independent_of_partition_size(
    spark, ten_exported, word_lists
):
    def collect_scores():
        return rows(ingest.score_exports(spark, ten_exported, word_lists, POLARITY))

    expected = collect_scores()
    with default_setting(spark, "spark.sql.files.maxPartitionBytes", "40"):
        assert collect_scores() == expected and len(expected) == 10


def test_each_file_is_read_from_first_location_containing_it(spark, tmp_path):
    for location, names in {
        "first": ["a"],
        "second": ["a", "b [*]", "empty"],
        "third": ["b [*]", "c"],
    }.items():
        for name in names:
            write_export(tmp_path / location / name, [(location, 1)])
    (tmp_path / "first" / "empty").touch()
    records = ingest.read_reviews(
        spark, [str(tmp_path / name) for name in ("absent", "first", "second", "third")]
    )
    assert rows(records, "file_name", "review") == [
        ("a", "first"),
        ("b [*]", "second"),
        ("c", "third"),
    ]


def test_fallback_file_is_used_only_when_primary_is_missing(spark, tmp_path):
    for name in ("local", "backup"):
        write_export(tmp_path / name, [(name, 1)])
    for primary, expected in (("local", "local"), ("absent", "backup")):
        records = ingest.read_reviews(
            spark, [str(tmp_path / primary), str(tmp_path / "backup")]
        )
        assert rows(records, "review") == [(expected,)]


def test_raises_when_no_location_exists(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        ingest.read_reviews(spark, [str(tmp_path / "absent")])


def test_restore_is_idempotent_and_preserves_archived_bytes(
    spark, awkward_folder, tmp_path
):
    archive = Tables(spark, awkward_folder).file_archive()
    for _ in range(2):
        primary, mirror = map(
            Path, restore_locations(archive, str(tmp_path / "a folder"))
        )
    assert sorted(path.name for path in primary.iterdir()) == [
        "%5Ftwice.csv",
        "b.csv",
        "empty.csv",
        "header.csv",
    ]
    assert (primary / "b.csv").read_bytes() == archive.filter(
        "file_id = 9"
    ).first().content.encode()
    assert (mirror / "b.csv").read_bytes() == archive.filter(
        "file_id = 8"
    ).first().content.encode()


def test_audit_lists_problem_records_by_file_and_record_number(
    spark, awkward_folder, output
):
    tables = ingest.audit_archive(
        Tables(spark, awkward_folder).file_archive().filter("file_id IN (3, 9)"), output
    )
    assert rows(tables["problem_records"], "file_id", "record_number", "problem") == [
        (3, 1, "unreadable_rating"),
        (3, 2, "missing_rating"),
        (9, 3, "missing_rating"),
    ]


def test_csv_output_round_trips_exactly(spark, output):
    texts = [*generate_edge_case_texts(5000, seed=1), None, "\0", "a\0\\\0"]
    reviews = make_rated_texts(
        spark, [(index, text, index % 3 or None) for index, text in enumerate(texts)]
    )
    write_csv(reviews.limit(3), output, "reviews")
    assert rows(write_csv(reviews, output, "reviews")) == rows(reviews)


def test_label_analysis_writes_all_tables_and_overwrites_on_rerun(
    spark, ten_exported, word_lists, output
):
    analyses.run_label_analysis(spark, ten_exported, word_lists, output)
    (Path(output) / "accuracy" / "part-left-by-a-stopped-run.parquet").write_text(
        "half a file"
    )
    (Path(output) / "notes.txt").write_text("not the job's")
    tables = analyses.run_label_analysis(
        spark, ten_exported, word_lists, output, EMOTION
    )

    assert {path.name for path in Path(output).iterdir()} == {*tables, "notes.txt"}
    scored = rows(tables["scored_reviews"], "review_id", "word_count", "score")
    assert scored[2:5] == [(3, 2, 0.75), (4, 3, 0.5), (7, 1, 1)]
    assert rows(tables["accuracy"]) == [(10, 8, 4, 3, 4, 3 / 8)]
    assert rows(tables["misclassifications"]) == [
        (2, 0, 1, 1),
        (3, 1, 0, 1),
        (4, 1, 0, 2),
    ]
    assert rows(tables["label_counts"]) == [(None, 1), (0, 3), (1, 6)]
    assert rows(tables["prediction_counts"]) == [(0, 4), (1, 4)]
    assert rows(
        tables["mean_words"], "group_value", "mean_words", "mean_words_present"
    ) == [
        (None, 1, 1),
        (0, None, 2.5),
        (1, None, 2.8),
    ]
    assert rows(
        tables["lexicon_counts"].filter("stage = 'recoded'"), "category", "n"
    ) == [("0", 7), ("1", 7)]
    assert rows(tables["error_histogram"].filter("n > 0"), "bin", "n") == [
        (0, 3),
        (15, 3),
        (29, 1),
    ]


def test_star_analysis_writes_counts_errors_and_trends(
    spark, ten_exported, word_lists, output
):
    tables = analyses.star_analysis(spark, ten_exported, word_lists, output)
    assert rows(tables["rating_counts"]) == [
        (None, 1, 1),
        (1, 1, 1),
        (2, 2, 1),
        (3, 2, 2),
        (4, 2, 2),
        (5, 2, 1),
    ]
    assert rows(tables["mean_errors"], "rating", "mae") == [
        (None, None),
        (1, 1),
        (2, 2),
        (3, 0.5),
        (4, 2),
        (5, 1),
    ]
    assert rows(tables["smoothed_trends"].groupBy("series").count()) == [
        ("mean_words", 80),
        ("reviews", 80),
    ]
    scores, errors = (
        rows(tables[f"{name}_histogram"].filter("n > 0"), "bin", "n")
        for name in ("score", "error")
    )
    assert scores == [(0, 1), (3, 1), (7, 1), (11, 1), (15, 1), (22, 2), (29, 1)]
    assert errors == [(0, 1), (10, 4), (19, 1), (29, 1)]


def test_sentiment_report_includes_previews_summary_and_accuracy_line(
    spark, ten_exported, word_lists, output
):
    tables = analyses.sentiment_report(spark, ten_exported, word_lists, output)
    assert rows(tables["accuracy_line"]) == [(f"Accuracy = {3 / 9}",)]
    assert rows(tables["first_reviews"], "review_id", "label") == [
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 1),
        (5, 0),
        (6, 1),
    ]
    assert rows(tables["first_words"], "place", "word", "value")[4:] == [
        (5, "staff", 1),
        (6, "dirty", 0),
    ]
    assert dict(rows(tables["column_summary"], "column_name", "n_missing")) == {
        "review_id": 0,
        "review": 0,
        "rating": 1,
        "label": 1,
    }


def test_run_all_analyses_on_reordered_columns_matches_individual_analyses(
    spark, tmp_path, ten_exported, ten_reviews, word_lists, output
):
    folder = tmp_path / "reordered"
    header_config = HeaderConfig("Text", "Stars")
    write_export(
        folder / "a.csv",
        [review[:0:-1] for review in SAMPLE_REVIEWS[:4]],
        header=["Stars", "Text"],
    )
    write_export(
        folder / "b.csv",
        [("x\n,", *review[1:]) for review in SAMPLE_REVIEWS[4:]],
        header=["Id", *header_config[:2]],
    )
    with default_setting(spark, "spark.sql.files.openCostInBytes", "40"):
        tables = analyses.run_all_analyses(
            spark, [str(folder)], word_lists, output, header_config
        )

    inputs = spark, ten_exported, word_lists
    individual_runs = {
        "polarity": analyses.run_label_analysis(*inputs, f"{output}-polarity"),
        "valence": analyses.run_label_analysis(
            spark,
            [str(folder)],
            word_lists,
            f"{output}-valence",
            VALENCE,
            header_config,
        ),
        "emotion": analyses.run_label_analysis(*inputs, f"{output}-emotion", EMOTION),
        "stars": analyses.star_analysis(*inputs, f"{output}-stars"),
        "report": analyses.sentiment_report(*inputs, f"{output}-report"),
    }
    expected = {
        f"{analysis}/{name}": table
        for analysis, results in individual_runs.items()
        for name, table in results.items()
    }
    assert tables.keys() == {"scored_reviews", "problem_records", *expected}
    for name, table in expected.items():
        assert_same_rows(rows(tables[name]), rows(table), name)
    score_columns = "polarity_score", "valence_score", "emotion_score", "star_score"
    wide_scores = score_all_methods_wide(ten_reviews, word_lists)
    assert rows(tables["scored_reviews"], "id", *score_columns) == rows(
        wide_scores, "review_id", *score_columns
    )
    assert rows(tables["problem_records"], "file_name", "problem") == [
        ("b.csv", "missing_rating")
    ]

    write_export(folder / "c.csv", [])
    with pytest.raises(
        schemas.SchemaError, match="c.csv lacks the column Text and Stars"
    ):
        analyses.run_all_analyses(
            spark, [str(folder)], word_lists, output, header_config
        )
    assert tables["scored_reviews"].count() == 10


def test_columns_resolve_by_default_header_names_with_positional_fallback(
    spark, tmp_path, word_lists, output
):
    folder = tmp_path / "mixed"
    write_export(
        folder / "a.csv", [(5, 7, "lovely")], header=["Rating", "Hotel", "Review"]
    )
    write_export(folder / "b.csv", [("awful", 1)], header=["Text", "Stars"])
    tables = analyses.run_label_analysis(spark, [str(folder)], word_lists, output)
    assert rows(tables["scored_reviews"], "review_id", "rating", "score") == [
        (1, 5, 1),
        (2, 1, 0),
    ]
    by_position = ingest.read_reviews(spark, [str(folder)], names=None)
    assert rows(by_position, "review", "problem") == [
        ("5", "bad_shape"),
        ("awful", None),
    ]
