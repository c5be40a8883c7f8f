"""Tests that persisted score tables stay correct across incremental updates, failures and reruns."""

from dataclasses import replace
from datetime import date
from itertools import permutations
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from guestlex import POLARITY, Tables, storage
from guestlex.operators.reports import create_local_table
from guestlex.plans import monthly, upkeep
from guestlex.queries.scores_sql import MAINTAIN_SCORE_HISTORY
from guestlex.sources.keyed_table import KeyedTable
from tests.helpers import assert_same_rows, connect_duckdb, get_physical_plan, rows


@pytest.fixture
def tables(spark, awkward_folder):
    return Tables(spark, awkward_folder)


@pytest.fixture
def counters(spark, output):
    return KeyedTable(
        spark, output, {"name": "string", "n": "int"}, key=["name"], max_changes=2
    )


def put(table, *changes, **options):
    table.upsert(
        create_local_table(table.spark, changes, "name string, n int"),
        delete_where=F.col("n") == 0,
        **options,
    )


@pytest.mark.parametrize("part", ["0", "name"])
def test_upsert_inserts_updates_and_deletes_across_compactions(counters, part):
    table, expected = replace(counters, part=part), {}
    keys_df = create_local_table(table.spark, [("a",), ("b",), (None,)], "name string")
    assert rows(table.read()) == []
    for changes in [
        {"a": 1, None: 1},
        {"b": 2},
        {"a": 0, "c": 0},
        {None: 4},
        {"b": 0, "a": 5},
        {},
        {None: 0, "a": 6},
    ]:
        put(table, *changes.items())
        previous, expected = expected, {
            name: n for name, n in (expected | changes).items() if n
        }
        assert dict(rows(table.read())) == expected and table.read().count() == len(
            expected
        )
    assert dict(rows(table.look_up(keys_df, before=6))) == previous


def test_run_deletes_own_obsolete_versions_and_lists_those_of_earlier_runs(counters):
    put(counters, ("a", 1))
    reopened_table = replace(counters)
    for n in range(2, 9):
        put(reopened_table, ("b", n))
    assert sorted(int(path.name) for path in Path(counters.path).iterdir()) == [0, 6, 7]
    assert counters.obsolete_folders() == [f"{counters.path}/{0:012d}/part=0"]
    assert rows(counters.read()) == [("a", 1), ("b", 8)]


def test_uncommitted_version_is_ignored_then_overwritten(counters):
    put(counters, ("a", 1))
    put(counters, ("a", 2), ("b", 2))
    max(Path(counters.path).glob("*/_manifest.json")).unlink()
    assert rows(counters.read()) == [("a", 1)]
    put(counters, ("c", 3))
    assert rows(counters.read()) == [("a", 1), ("c", 3)]


def test_resume_skips_completed_months_and_overwrites_partial_ones(tables, tmp_path):
    reviews_df, word_lists = tables.inputs(POLARITY)
    expected = rows(
        monthly.score_history(reviews_df, word_lists, str(tmp_path / "unbroken"))
    )
    assert len(expected) == reviews_df.count()

    output = str(tmp_path / "stopped")
    scores_dir = Path(output, monthly.SCORES)
    months = {
        month.start: month for month in monthly.find_pending_months(reviews_df, output)
    }
    monthly.score_months(
        reviews_df,
        word_lists,
        output,
        [months[date(2022, 1, 1)], months[date(2022, 3, 1)]],
    )
    completed_mtimes = {
        path: path.stat().st_mtime_ns for path in scores_dir.glob("*/*.parquet")
    }
    for month in ("2022-02-01", "__HIVE_DEFAULT_PARTITION__"):
        (scores_dir / f"month_start={month}").mkdir()
        (scores_dir / f"month_start={month}" / "part-0.parquet").write_text(
            "half a file"
        )
    assert months[date(2022, 1, 1)] not in monthly.find_pending_months(
        reviews_df, output
    )

    assert (
        rows(monthly.score_history(reviews_df, word_lists, output, months_per_step=5))
        == expected
    )
    assert {
        path: path.stat().st_mtime_ns for path in completed_mtimes
    } == completed_mtimes
    assert monthly.find_pending_months(reviews_df, output) == []


def test_late_review_rewrites_only_its_month_partition(tables, output):
    reviews_df, word_lists = tables.inputs(POLARITY)
    monthly.score_history(
        reviews_df.filter("review_id NOT IN (21, 100)"),
        word_lists,
        output,
        months_per_step=99,
    )
    files_before = set(Path(output, monthly.SCORES).glob("*/*.parquet"))
    assert rows(
        monthly.score_history(reviews_df, word_lists, output), "review_id"
    ) == rows(reviews_df, "review_id")
    rewritten_partitions = {
        path.parent.name for path in files_before if not path.exists()
    }
    assert rewritten_partitions == {
        "month_start=2022-02-01",
        "month_start=__HIVE_DEFAULT_PARTITION__",
    }


def test_steps_read_each_review_once_when_late_reviews_make_id_ranges_overlap(
    spark, word_lists, output
):
    # Fifty reviews per month, with every tenth arriving three months late. A few have a null timestamp.
    month_expr = "greatest(1 + id DIV 50 - IF(id % 10 = 3, 3, 0), 1)"
    posted_at_expr = f"IF(id % 97 = 0, NULL, make_timestamp_ntz(2022, {month_expr}, 5, 0, 0, 0)) AS posted_at"
    reviews_df = spark.range(450).selectExpr(
        "id AS review_id", "'a clean room' AS review", "5 AS rating", posted_at_expr
    )
    with patch.object(
        monthly, "reviews_of", wraps=monthly.reviews_of
    ) as reviews_of_spy:
        scores_df = monthly.score_history(
            reviews_df, word_lists, output, months_per_step=2
        )
    ids_per_step = [
        rows(call.args[0], "review_id") for call in reviews_of_spy.call_args_list
    ]
    assert len(ids_per_step) > 2 and sum(ids_per_step, []) == rows(
        reviews_df, "review_id"
    )
    expected_df = reviews_df.selectExpr("review_id", "trunc(date(posted_at), 'month')")
    assert rows(scores_df, "review_id", "month_start") == rows(expected_df)


def test_month_id_range_filter_is_pushed_down_to_scan(tables, output):
    months = [
        month
        for month in monthly.find_pending_months(tables.reviews(), output)
        if month.start == date(2022, 7, 1)
    ]
    pushed_filters = get_physical_plan(
        monthly.reviews_of(tables.reviews(), months)
    ).partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(review_id,7), LessThanOrEqual(review_id,24)"
        in pushed_filters
    )


@pytest.mark.parametrize(
    "order", [" ".join(order) for order in permutations(["rescore", "merge", "late"])]
)
def test_incremental_updates_match_full_rescore_in_any_order_after_failure(
    tables, output, monkeypatch, order
):
    (reviews_df, word_lists), feed_df = tables.inputs(POLARITY), tables.feed()
    jobs = {
        "rescore": lambda table: upkeep.rescore(
            table, reviews_df, word_lists, tables.polarity_changes(), output, feed_df
        ),
        "merge": lambda table: upkeep.merge_feed(table, feed_df, word_lists),
        "late": lambda table: upkeep.insert_late_reviews(table, reviews_df, word_lists),
    }
    first_job, second_job, third_job = map(jobs.get, order.split())
    table = upkeep.build_score_table(
        reviews_df.filter("review_id % 2 <> 0"), word_lists, output
    )
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(storage, "write_bytes", lambda *_: 1 / 0)
        second_job(table)
    for job in (first_job, second_job, third_job, first_job):
        job(upkeep.open_score_table(tables.spark, output))
    with connect_duckdb(tables.folder) as connection:
        assert_same_rows(
            rows(upkeep.read_current_reviews(table)),
            connection.execute(MAINTAIN_SCORE_HISTORY).fetchall(),
        )


def test_unchanged_month_partitions_get_no_new_files(tables, output):
    reviews_df, word_lists = tables.inputs(POLARITY)
    table = upkeep.build_score_table(
        reviews_df.filter("review_id <> 21"), word_lists, output
    )
    files_before = set(Path(table.path).glob("*/part=*/*.parquet"))
    upkeep.insert_late_reviews(table, reviews_df, word_lists)
    changed_files = files_before ^ set(Path(table.path).glob("*/part=*/*.parquet"))
    assert [path.parent.name for path in changed_files] == ["part=2022-02-01"]


def test_merge_feed_is_idempotent_and_independent_of_batching_and_order(
    tables, tmp_path
):
    (reviews_df, word_lists), feed_df = tables.inputs(POLARITY), tables.feed()
    table = upkeep.build_score_table(reviews_df, word_lists, str(tmp_path / "at once"))
    expected = rows(upkeep.merge_feed(table, feed_df, word_lists))

    table = upkeep.build_score_table(reviews_df, word_lists, str(tmp_path / "in parts"))
    upkeep.merge_feed(table, feed_df.filter("message_id % 2 = 1"), word_lists)
    assert (
        rows(upkeep.merge_feed(table, feed_df.filter("message_id % 2 = 0"), word_lists))
        == expected
    )
    assert rows(upkeep.merge_feed(table, feed_df, word_lists)) == expected


@pytest.mark.parametrize("with_feed", [False, True])
def test_rescore_matches_full_rebuild_and_is_idempotent(tables, tmp_path, with_feed):
    (reviews_df, word_lists), corrections_df = (
        tables.inputs(POLARITY),
        tables.polarity_changes(),
    )
    feed_df = tables.feed() if with_feed else None
    output = str(tmp_path / "updated")

    def build_table(lexicons, output_dir):
        table = upkeep.build_score_table(reviews_df, lexicons, output_dir)
        if with_feed:
            upkeep.merge_feed(table, feed_df, lexicons)
        return table

    lexicon_df = upkeep.apply_lexicon_corrections(word_lists.polarity, corrections_df)
    expected = rows(
        build_table(
            replace(word_lists, polarity=lexicon_df), str(tmp_path / "fresh")
        ).read()
    )
    table = build_table(word_lists, output)
    assert rows(table.read()) != expected
    for _ in range(2):
        upkeep.rescore(table, reviews_df, word_lists, corrections_df, output, feed_df)
        assert rows(table.read()) == expected

    corrected_word_lists = replace(
        word_lists, polarity=tables.spark.read.parquet(f"{output}/corrected_lexicon")
    )
    assert upkeep.rescore(
        table, reviews_df, corrected_word_lists, corrections_df, output, feed_df
    ).isEmpty()
    assert rows(tables.spark.read.parquet(f"{output}/corrected_lexicon")) == rows(
        lexicon_df
    )


def test_rescore_requires_feed_for_merged_reviews(tables, output):
    reviews_df, word_lists = tables.inputs(POLARITY)
    table = upkeep.open_score_table(tables.spark, output)
    upkeep.merge_feed(table, tables.feed(), word_lists)
    with pytest.raises(ValueError, match="needs the feed"):
        upkeep.rescore(table, reviews_df, word_lists, tables.polarity_changes(), output)
