"""Tests for selecting and dropping documents by id against a plain Python filter."""

import random

import pytest

from guestlex.llm.selection import filter_by_ids, drop_rejected_ids
from guestlex.operators.reports import create_local_table
from guestlex.session import default_setting
from tests.helpers import sort_rows, get_physical_plan, rows, shuffle_writes
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text


@pytest.mark.parametrize("as_for_many_ids", [False, True])
def test_preserves_columns_and_duplicates_for_edge_case_rows(
    spark, request, as_for_many_ids
):
    if as_for_many_ids:
        request.getfixturevalue("without_broadcasts")
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (1, ""),
        (2, " "),
        (2, "another text"),
    ]
    df = documents(spark, texts).selectExpr(
        "*", "1 AS listed", "2 AS given", "3 AS mark", "4 AS row", "5 AS note"
    )
    ids = create_local_table(spark, [(0,), (2,), (2,), (99,), (None,)], "doc_id long")
    matched_df = filter_by_ids(df, ids)
    unmatched_df = drop_rejected_ids(df, lambda: ids)
    assert matched_df.dtypes == unmatched_df.dtypes == df.dtypes
    assert rows(matched_df) == [row for row in rows(df) if row[0] in (0, 2)]
    assert rows(unmatched_df) == [row for row in rows(df) if row[0] not in (0, 2, None)]
    assert (
        rows(filter_by_ids(df, ids.limit(0)))
        == rows(drop_rejected_ids(df.limit(0), lambda: ids))
        == []
    )


def test_text_is_not_shuffled_when_ids_exceed_broadcast_threshold(
    spark, tmp_path, without_broadcasts
):
    rng = random.Random(41)
    texts = [(doc_id, random_text(rng, 400)) for doc_id in range(600)]
    documents(spark, texts).write.option("parquet.block.size", 100_000).parquet(
        path := str(tmp_path / "stored")
    )
    df = spark.read.parquet(path)
    with shuffle_writes(spark, tmp_path / "log") as shuffle_bytes:
        filtered_df = drop_rejected_ids(df, lambda: df.filter("doc_id % 3 = 0")).select(
            "doc_id", "text"
        )
        with default_setting(spark, "spark.sql.files.maxPartitionBytes", "100000"):
            assert rows(filtered_df) == sort_rows(row for row in texts if row[0] % 3)
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert 0 < sum(shuffle_bytes) < 0.05 * sum(len(text) for _, text in texts)
