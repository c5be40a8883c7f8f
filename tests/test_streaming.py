"""Tests for streaming jobs with late and duplicate messages, restarts and crashes. All messages are synthetic."""

import itertools
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from guestlex import Tables
from guestlex.queries import streams_sql
from guestlex.sources import schemas
from guestlex.sources.headed_exports import HeaderConfig
from guestlex.streaming.csv_folder import FileScores, stream_file_paths
from guestlex.streaming.feed import (
    DailyAccuracy,
    HotelAlerts,
    HotelStanding,
    MessageScores,
    read_feed,
)
from guestlex.streaming.replay import replay_feed
from tests.helpers import assert_same_rows, connect_duckdb, rows
from tests.samples import EDGE_CASE_FEED, make_message, write_parquet


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(spark, inbox):
    """Return a function that writes each message list to its own file and runs the job with one file per batch."""
    file_counter = itertools.count()

    def write_and_run(job, *batches):
        for messages in batches:
            write_parquet(
                inbox / f"{next(file_counter)}.parquet", messages, schemas.FEED_SCHEMA
            )
        job.start(
            read_feed(spark, str(inbox), max_files_per_batch=1)
        ).awaitTermination()

    return write_and_run


def inject_crash_before_commit(job):
    """Make the job fail after writing a micro-batch but before Spark commits it to the checkpoint."""
    original_process = job.process

    def process_and_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("power cut")

    job.process = process_and_fail
    return job


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        pytest.param(MessageScores, streams_sql.STREAM_SCORE_MESSAGES, id="messages"),
        pytest.param(DailyAccuracy, streams_sql.STREAM_DAILY_ACCURACY, id="days"),
        pytest.param(HotelAlerts, streams_sql.STREAM_HOTEL_ALERTS, id="alerts"),
        pytest.param(HotelStanding, streams_sql.STREAM_HOTEL_STANDING, id="standing"),
    ],
)
def test_matches_sql_despite_reordering_duplicates_and_crash(
    spark, awkward_folder, deliver, output, job_type, sql
):
    def create_job():
        return job_type(
            spark, Tables(spark, awkward_folder).word_lists(*job_type.METHODS), output
        )

    reversed_feed = EDGE_CASE_FEED[::-1]
    assert create_job().result().isEmpty()
    deliver(create_job(), reversed_feed[1::2])
    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(inject_crash_before_commit(create_job()), reversed_feed[:9])
    deliver(create_job(), [], reversed_feed[6:], reversed_feed[:3])
    with connect_duckdb(awkward_folder) as connection:
        assert_same_rows(
            rows(create_job().result()), connection.execute(sql).fetchall()
        )


def test_job_processes_new_messages_after_replay(
    spark, awkward_folder, word_lists, inbox, deliver, output
):
    job = MessageScores(spark, word_lists, output)
    replayed_ids = rows(
        replay_feed(job, Tables(spark, awkward_folder).feed(), str(inbox)), "message_id"
    )
    deliver(job, [EDGE_CASE_FEED[0], make_message(99, 1, "edit", "lovely")])
    assert rows(job.result(), "message_id") == [*replayed_ids, (99,)]


def test_hotel_sentiment_tracks_review_post_edit_and_delete(
    spark, word_lists, deliver, output
):
    job = HotelStanding(spark, word_lists, output)
    for message, expected in [
        (
            make_message(1, 7, "post", "dirty dirty clean", hotel_id=1, day=1),
            [(1, 1, 1, 1 / 3)],
        ),
        (
            make_message(2, 7, "edit", "lovely", hotel_id=None, day=2),
            [(None, 1, 0, 1.0)],
        ),
        (make_message(4, 7, "delete", None, day=4), []),
        (make_message(3, 7, "edit", "late and older", day=3), []),
    ]:
        deliver(job, [message])
        assert_same_rows(rows(job.result()), expected)


def test_alerts_are_raised_and_retracted(spark, word_lists, deliver, output):
    job = HotelAlerts(spark, word_lists, output)

    def get_alert_start_days():
        return sorted(row.window_start.day for row in job.alerts.read().collect())

    deliver(job, [make_message(1, 1, "post", "dirty", day=10)])
    assert get_alert_start_days() == []
    deliver(job, [make_message(2, 2, "post", "rude", day=12)])
    assert get_alert_start_days() == [6, 7, 8, 9, 10]
    deliver(
        job,
        [
            make_message(n, n, "post", "lovely", day=8, hours_late=500)
            for n in (3, 4, 5)
        ],
    )
    assert get_alert_start_days() == [9, 10]


@pytest.mark.parametrize("job_type", [HotelStanding, HotelAlerts])
def test_single_message_batch_reads_and_writes_only_affected_partitions(
    spark, word_lists, deliver, output, job_type
):
    job = job_type(spark, word_lists, output, ids_per_part=10)
    deliver(
        job,
        [
            make_message(n, n, "post", "dirty", hotel_id=n, day=n)
            for n in range(100, 300, 2)
        ],
    )
    rows_before = rows(job.result())
    original_files = {
        path: path.read_bytes() for path in Path(output).glob("*/*/part=*/*.parquet")
    }
    # Corrupt every file outside the message's ID range and week partitions, so reading any of them would fail.
    unaffected_files = [
        path
        for path in original_files
        if path.parent.name not in ("part=20", "part=797", "part=798")
    ]
    for path in unaffected_files:
        path.write_text("spoiled")
    deliver(job, [make_message(201, 201, "post", "rude", hotel_id=200, day=200)])
    new_files = set(Path(output).glob("*/*/part=*/*.parquet")) - set(original_files)
    assert len(unaffected_files) > 30 and len(new_files) <= 5
    for path in unaffected_files:
        path.write_bytes(original_files[path])
    assert {row[0] for row in set(rows(job.result())) ^ set(rows_before)} == {200}
    assert set(
        rows(job.result().filter("hotel_id = 200"), "n_scored", "n_negative")
    ) == {(2, 2)}


def test_files_are_ingested_exactly_once_despite_crash_or_old_mtime(
    spark, word_lists, inbox, output
):
    def run_and_collect(job):
        job.start(stream_file_paths(spark, str(inbox))).awaitTermination()
        return rows(job.result())

    (inbox / "a.csv").write_text("Review,Rating\nlovely,5\nthe,1\n")
    assert run_and_collect(FileScores(spark, word_lists, output)) == [
        ("a.csv", 2, 1, 1, 1, 1)
    ]
    (inbox / "b.csv").write_text('Review,Rating\n"very\ndirty",4\n')
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_and_collect(
            inject_crash_before_commit(FileScores(spark, word_lists, output))
        )
    (inbox / "old.csv").write_text("Review,Rating\nNA" + "," * 70_000)
    os.utime(inbox / "old.csv", (1e9, 1e9))
    assert run_and_collect(FileScores(spark, word_lists, output))[1:] == [
        ("b.csv", 1, 1, 0, 0, 0),
        ("old.csv", 1, 0, 0, 0, None),
    ]
    stored_rows = rows(
        spark.read.parquet(f"{output}/scored_records"), "file_name", "record_number"
    )
    assert stored_rows == [("a.csv", 1), ("a.csv", 2), ("b.csv", 1), ("old.csv", 1)]


def test_landing_file_columns_are_resolved_by_header_name(
    spark, word_lists, inbox, output
):
    (inbox / "a.csv").write_text('Stars,Text\n5,"lovely\nroom"\n1,lovely\n')
    (inbox / "b.csv").write_text("Text,Guest,Stars\nawful,x,1\n")
    job = FileScores(spark, word_lists, output, names=HeaderConfig("Text", "Stars"))
    job.start(stream_file_paths(spark, str(inbox))).awaitTermination()
    assert rows(job.result()) == [("a.csv", 2, 2, 2, 1, 0.5), ("b.csv", 1, 1, 0, 1, 1)]
