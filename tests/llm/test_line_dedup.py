"""Tests for line-level deduplication across documents."""

import random
from collections import defaultdict

import pytest

from guestlex.llm import line_dedup, queries, queries_sql
from guestlex.llm.line_dedup import remove_repeated_lines, without_repeated_lines
from guestlex.session import default_setting
from tests.helpers import sort_rows, get_physical_plan, rows, shuffle_writes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    query_duckdb,
    documents,
    random_text,
    read_parquet_rows,
)

SHARED = "shared é" * 5
TOO_SHORT = "é" * 39
TOO_RARE = "in only four documents, however often in one"
TEXTS = [
    (1, f"{SHARED}\n{TOO_SHORT}\n{SHARED}"),
    (2, f" \t{SHARED.replace('s', 'S')}\r\n{TOO_SHORT}\n{TOO_RARE}\n{TOO_RARE}\n"),
    (3, f"{TOO_SHORT}\n{SHARED}\n{TOO_RARE}"),
    (3, f"{TOO_SHORT}\n{SHARED}\n{TOO_RARE}"),
    (4, f"{TOO_SHORT}\n{TOO_RARE}\n{SHARED.upper()}"),
    (4, SHARED),
    (5, f"{TOO_SHORT}\n{TOO_RARE}\n{SHARED}"),
    (None, TOO_RARE),
]


def brute_force(texts):
    """Return the expected output of ``remove_repeated_lines`` with ``keep="last"``."""

    def normalize_line(line):
        return line.encode().strip().lower().decode()

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in texts]
    doc_ids_by_key = defaultdict(set)
    for doc_id, lines in doc_lines:
        for line in lines:
            doc_ids_by_key[normalize_line(line)].add(doc_id)
    last_doc_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_key.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    results = []
    for doc_id, lines in doc_lines:
        dropped_indices = [
            i
            for i, line in enumerate(lines)
            if last_doc_ids.get(normalize_line(line), doc_id) != doc_id
        ]
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in dropped_indices
        )
        results.append((doc_id, cleaned_text, len(lines), dropped_indices))
    return sort_rows(results)


def test_keeps_repeated_lines_only_in_first_document(spark):
    assert rows(remove_repeated_lines(documents(spark, TEXTS))) == [
        (1, TEXTS[0][1], 3, []),
        (2, f"{TOO_SHORT}\n{TOO_RARE}\n{TOO_RARE}\n", 5, [0]),
        *[(3, f"{TOO_SHORT}\n{TOO_RARE}", 3, [1])] * 2,
        (4, "", 1, [0]),
        (4, TEXTS[4][1], 3, []),
        (5, f"{TOO_SHORT}\n{TOO_RARE}", 3, [2]),
    ]


def test_handles_edge_cases_and_long_texts_with_saturated_filters_and_shuffle_joins(
    spark, without_broadcasts
):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{SHARED}\nown\n" * 20_000),
        *((doc_id, SHARED) for doc_id in range(21, 25)),
    ]
    assert rows(
        remove_repeated_lines(documents(spark, texts), keep="last", bits_per_line=0)
    ) == [
        *(
            (doc_id, text or "", (text or "").count("\n") + 1, [])
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
        (20, "own\n" * 20_000, 40_001, list(range(0, 40_000, 2))),
        *((doc_id, "", 1, [0]) for doc_id in range(21, 24)),
        (24, SHARED, 1, []),
    ]


def test_filters_flag_all_duplicates_with_few_false_positives(spark, monkeypatch):
    rng = random.Random(5)
    candidates = set()
    find_candidates = line_dedup._suspected_repeats

    def record_candidates(*args):
        candidates_df = find_candidates(*args)
        candidates.update(rows(candidates_df, "part", "row", "line"))
        return candidates_df

    monkeypatch.setattr(line_dedup, "_suspected_repeats", record_candidates)
    texts = [
        "\n".join([f"{SHARED}{n // 2}", *(random_text(rng, 12) for _ in range(50))])
        for n in range(100)
    ]
    remove_repeated_lines(documents(spark, enumerate(texts)).repartition(7))
    assert (
        sum(line == 0 for *_, line in candidates) == 100
        and len(candidates) < 100 + 0.02 * 5000
    )


def test_without_repeated_lines_preserves_rows_and_schema(spark):
    input_df = documents(spark, [*TEXTS, (6, None)])
    cleaned_df = without_repeated_lines(input_df, min_documents=4, keep="last")
    assert cleaned_df.schema.simpleString() == input_df.schema.simpleString()
    assert rows(cleaned_df.drop("text")) == rows(input_df.drop("text"))
    assert rows(
        cleaned_df.filter("doc_id IN (1, 5, 6) OR doc_id IS NULL"), "doc_id", "text"
    ) == sort_rows([(1, TOO_SHORT), *TEXTS[-2:], (6, None)])


@pytest.mark.parametrize("clean", [remove_repeated_lines, without_repeated_lines])
def test_non_candidate_lines_are_not_shuffled_even_without_broadcasts(
    spark, tmp_path, without_broadcasts, clean
):
    rng = random.Random(7)
    texts = list(
        enumerate(f"{rng.randbytes(5000).hex()}\n{SHARED}{i % 9}" for i in range(600))
    )
    documents(spark, texts).write.option("parquet.block.size", 100_000).parquet(
        folder := str(tmp_path / "stored")
    )
    stored_df = spark.read.parquet(folder)
    with pytest.MonkeyPatch.context() as monkeypatch, shuffle_writes(
        spark, tmp_path / "log"
    ) as shuffle_bytes:
        # Small inputs would otherwise be repartitioned to use all cores.
        monkeypatch.setattr(line_dedup, "spread", lambda df, key: df)
        cleaned_df = clean(stored_df, keep="last").select("doc_id", "text")
        with default_setting(spark, "spark.sql.files.maxPartitionBytes", "300000"):
            assert rows(cleaned_df) == [row[:2] for row in brute_force(texts)]
    assert "Exchange" not in get_physical_plan(cleaned_df)
    assert sum(shuffle_bytes) < 0.05 * sum(len(text) for _, text in texts)


def test_can_drop_mostly_duplicated_documents_and_keep_short_pages_with_boilerplate(
    spark,
):
    rng = random.Random(8)
    article = "\n".join(random_text(rng, 12) for _ in range(6))
    licence = random_text(rng, 40)
    duplicates = [
        article,
        f" \n{article}\n",
        *(f"{article}\n{random_text(rng, 12)}" for _ in range(4)),
    ]
    pages = [
        licence,
        *(f"{licence}\nshort {i}" for i in range(4)),
        f"{licence}\n{random_text(rng, 60)}",
    ]
    cleaned_df = without_repeated_lines(
        documents(spark, enumerate([*duplicates, *pages, " ", None])),
        40,
        5,
        "last",
        True,
    )
    assert rows(cleaned_df, "doc_id", "text") == [
        (5, duplicates[-1]),
        *((7 + i, f"short {i}") for i in range(4)),
        *enumerate([pages[-1], " ", None], 11),
    ]


def test_empty_input_returns_no_rows_and_invalid_min_documents_raises(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 2"):
        remove_repeated_lines(documents(spark, []), min_documents=1)


def test_stored_documents_match_reference_sql(spark, stored_folder):
    expected = query_duckdb(stored_folder, "documents", queries_sql.REPEATED_LINES)
    assert rows(queries.repeated_lines(spark, stored_folder)) == expected


def test_stored_documents_with_nulls_and_duplicate_rows_match_brute_force(
    spark, stored_folder
):
    stored_rows = read_parquet_rows(stored_folder, "documents", "doc_id", "text")
    texts = [
        (doc_id, text if doc_id % 17 else None) for doc_id, text in stored_rows
    ] + stored_rows[::9]
    assert rows(
        remove_repeated_lines(documents(spark, texts), keep="last")
    ) == brute_force(texts)
