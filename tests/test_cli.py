"""Tests for the CLI, run in-process on the shared test SparkSession."""

import pytest

from guestlex.cli import main
from guestlex.plans import upkeep
from guestlex.queries import get_query_catalogue
from guestlex.sources import schemas
from tests.helpers import rows
from tests.samples import make_message, write_parquet

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    ("kind", "printed"),
    [("polarity", "0.5"), ("report", "Accuracy = 0.5"), ("stars", "mae")],
)
def test_analyze_prints_results_for_csv_inputs(tmp_path, capsys, kind, printed):
    (tmp_path / "reviews.csv").write_text("Review,Rating\nthe fine room,5\nfine,1\n")
    (tmp_path / "stop.csv").write_text("word\nthe\n")
    (tmp_path / "lexicon.csv").write_text("word,sentiment,valence\nfine,positive,2\n")
    main(
        f"""analyze {kind} --reviews {tmp_path}/absent.csv {tmp_path}/reviews.csv --stop-words {tmp_path}/stop.csv
            --lexicon {tmp_path}/lexicon.csv --output {tmp_path}/output""".split()
    )
    assert printed in capsys.readouterr().out


def test_analyze_all_accepts_custom_column_names(
    plain_tables, tmp_path, output, capsys
):
    (tmp_path / "reviews.csv").write_text(
        'Stars,Guest,Text\n5,a,"a clean\nroom"\n1,b,clean\n'
    )
    folder = plain_tables.folder
    lexicon_args = " ".join(
        f"--{name} {folder}/{name}_lexicon.parquet"
        for name in ("polarity", "valence", "emotion")
    )
    main(
        f"""analyze-all --reviews {tmp_path}/reviews.csv --columns Text Stars
            --stop-words {folder}/stop_words.parquet {lexicon_args} --output {output}""".split()
    )
    assert "|polarity|2|2|2|1|1|0.5|" in capsys.readouterr().out.replace(" ", "")


def test_wrong_lexicon_type_exits_with_clear_error(plain_tables, output):
    folder = plain_tables.folder
    word_list_args = f"--stop-words {folder}/stop_words.parquet --lexicon {folder}/emotion_lexicon.parquet"
    with pytest.raises(SystemExit, match="valence list lacks the column"):
        main(
            f"analyze stars --reviews unread.csv {word_list_args} --output {output}".split()
        )


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_query_catalogue())
    assert all(line.endswith((".", "?")) for line in lines)


def test_query_writes_result_to_output_path(spark, plain_tables, output):
    main(
        [
            "query",
            "preview_reviews",
            "--tables",
            plain_tables.folder,
            "--output",
            output,
            "--format",
            "csv",
        ]
    )
    assert spark.read.csv(f"{output}/preview_reviews", header=True).count() == 6


def test_load_resolves_columns_by_position_or_header(spark, tmp_path, output):
    (tmp_path / "a.csv").write_text("Stars,Text\n4,5\n")
    for options, expected in (
        ("--single-line", ("4", 5)),
        ("--columns Text Stars", ("5", 4)),
    ):
        main(f"load --reviews {tmp_path}/a.csv --output {output} {options}".split())
        assert rows(spark.read.parquet(f"{output}/reviews"), "review", "rating") == [
            expected
        ]


@pytest.mark.parametrize(
    "jobs", ["build merge-feed rescore history", "build rescore add-late merge-feed"]
)
def test_maintenance_jobs_share_output_directory(spark, awkward_folder, output, jobs):
    for job in jobs.split():
        main(["maintain", job, "--tables", awkward_folder, "--output", output])
    scores = upkeep.read_current_scores(upkeep.open_score_table(spark, output))
    assert rows(scores.filter("review_id = 501"), "score", "message_id") == [(0.5, 9)]


def test_stream_processes_available_data_and_terminates(
    plain_tables, tmp_path, output, capsys
):
    (tmp_path / "inbox").mkdir()
    write_parquet(
        tmp_path / "inbox" / "0.parquet",
        [make_message(1, 1, "post", "lovely", hotel_id=4711)],
        schemas.FEED_SCHEMA,
    )
    main(
        f"stream hotel-standing --inbox {tmp_path}/inbox --tables {plain_tables.folder} --output {output}".split()
    )
    assert "4711" in capsys.readouterr().out
