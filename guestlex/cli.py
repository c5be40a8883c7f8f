"""Score guest reviews with sentiment lexicons and compare the scores with the guests' ratings."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from guestlex.methods import EMOTION, POLARITY, STARS, VALENCE
from guestlex.plans import analyses, ingest, monthly, upkeep
from guestlex.queries import get_query_catalogue
from guestlex.session import build_session, limit_listing_parallelism
from guestlex.sources.headed_exports import (
    DEFAULT_HEADER_CONFIG,
    POSITIONAL_FALLBACK_CONFIG,
    HeaderConfig,
)
from guestlex.sources.schemas import SchemaError
from guestlex.sources.sinks import write_csv, write_table
from guestlex.sources.tables import Tables
from guestlex.sources.word_lists import WordLists
from guestlex.streaming.csv_folder import FileScores, stream_file_paths
from guestlex.streaming.feed import (
    DailyAccuracy,
    HotelAlerts,
    HotelStanding,
    MessageScores,
    read_feed,
)

MAX_DISPLAY_ROWS = 100

_ANALYSES = {
    "polarity": POLARITY,
    "valence": VALENCE,
    "emotion": EMOTION,
    "stars": STARS,
    "report": POLARITY,
}
_LEXICONS = ("polarity", "valence", "emotion")
_STREAMING_JOBS = {
    "messages": MessageScores,
    "daily-accuracy": DailyAccuracy,
    "hotel-alerts": HotelAlerts,
    "hotel-standing": HotelStanding,
}
_WRITERS = {"parquet": write_table, "csv": write_csv}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    try:
        result = arguments.run(arguments)
    except (FileNotFoundError, SchemaError) as error:
        raise SystemExit(f"guestlex: {error}") from error
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=80)


def _run_analysis(arguments: Namespace) -> DataFrame:
    """Run a complete analysis of CSV exports and write all its tables."""
    spark = _get_or_create_session()
    method = _ANALYSES[arguments.kind]
    word_lists = WordLists.read(
        spark, stop_words=arguments.stop_words, **{method.lexicon: arguments.lexicon}
    )
    inputs = (spark, arguments.reviews, word_lists, arguments.output)
    header_config = _resolve_header_names(arguments)
    if arguments.kind == "stars":
        return analyses.summarize_star_metrics(
            analyses.star_analysis(*inputs, header_config)
        ).orderBy("measure", "item")
    if arguments.kind == "report":
        return analyses.sentiment_report(*inputs, header_config)["accuracy_line"]
    return analyses.run_label_analysis(*inputs, method, header_config)["accuracy"]


def _run_all_analyses(arguments: Namespace) -> DataFrame:
    """Run all four analyses and the report on CSV exports of any layout, reading them once."""
    spark = _get_or_create_session()
    lexicons = {lexicon: getattr(arguments, lexicon) for lexicon in _LEXICONS}
    word_lists = WordLists.read(spark, stop_words=arguments.stop_words, **lexicons)
    header_config = _resolve_header_names(arguments, DEFAULT_HEADER_CONFIG)
    return analyses.summarize_accuracy(
        analyses.run_all_analyses(
            spark, arguments.reviews, word_lists, arguments.output, header_config
        )
    )


def _load_reviews(arguments: Namespace) -> DataFrame:
    """Load CSV exports into a reviews table."""
    inputs = _get_or_create_session(), arguments.reviews, arguments.output
    return ingest.load_reviews(
        *inputs, arguments.single_line, _resolve_header_names(arguments)
    )["reviews"]


def _load_all_columns(arguments: Namespace) -> DataFrame:
    """Load all columns of CSV exports into a table, inferring the column types."""
    inputs = (_get_or_create_session(), arguments.reviews, arguments.output)
    type_overrides = dict(arguments.type or ())
    return ingest.load_all_columns(
        *inputs, arguments.tolerance, type_overrides, arguments.single_line
    )["column_types"]


def _run_query(arguments: Namespace) -> DataFrame:
    """Run a predefined query against the stored tables."""
    result = get_query_catalogue()[arguments.name](
        _get_or_create_session(), arguments.tables
    )
    return (
        _WRITERS[arguments.format](result, arguments.output, arguments.name)
        if arguments.output
        else result
    )


def _list_queries(_: Namespace) -> None:
    """List the predefined queries."""
    for name, query in get_query_catalogue().items():
        print(f"{name:30} {inspect.getdoc(query)}")


def _update_score_tables(arguments: Namespace) -> DataFrame:
    """Build or update the score tables in an output folder."""
    tables = Tables(_get_or_create_session(), arguments.tables)
    output = arguments.output
    word_lists = tables.word_lists(POLARITY)
    if arguments.job == "history":
        return monthly.summarize_months(
            monthly.score_history(tables.reviews(), word_lists, output)
        )
    if arguments.job == "build":
        return upkeep.read_current_scores(
            upkeep.build_score_table(tables.reviews(), word_lists, output)
        )
    table = upkeep.open_score_table(tables.spark, output)
    if arguments.job == "merge-feed":
        return upkeep.merge_feed(table, tables.feed(), word_lists)
    if arguments.job == "add-late":
        return upkeep.insert_late_reviews(table, tables.reviews(), word_lists)
    return upkeep.rescore(
        table,
        tables.reviews(),
        word_lists,
        tables.polarity_changes(),
        output,
        tables.feed(),
    )


def _run_streaming_job(arguments: Namespace) -> DataFrame:
    """Run a streaming job on the files that land in an inbox."""
    spark = _get_or_create_session()
    tables = Tables(spark, arguments.tables)
    if arguments.job == "files":
        job = FileScores(
            spark,
            tables.word_lists(POLARITY),
            arguments.output,
            names=_resolve_header_names(arguments),
        )
        source = stream_file_paths(spark, arguments.inbox, arguments.max_files)
    else:
        job_class = _STREAMING_JOBS[arguments.job]
        job = job_class(spark, tables.word_lists(*job_class.METHODS), arguments.output)
        source = read_feed(spark, arguments.inbox, arguments.max_files)
    with limit_listing_parallelism(spark):
        job.start(source, arguments.every).awaitTermination()
    return job.result()


def _resolve_header_names(
    arguments: Namespace, default: HeaderConfig = POSITIONAL_FALLBACK_CONFIG
) -> HeaderConfig:
    return HeaderConfig(*arguments.columns) if arguments.columns else default


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="guestlex", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], DataFrame | None]
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    analyze = add_command("analyze", _run_analysis)
    analyze.add_argument("kind", choices=_ANALYSES)
    analyze.add_argument(
        "--lexicon", required=True, help="the lexicon, as CSV or Parquet"
    )

    analyze_all = add_command("analyze-all", _run_all_analyses)
    for lexicon in _LEXICONS:
        analyze_all.add_argument(
            f"--{lexicon}",
            required=True,
            help=f"the {lexicon} lexicon, as CSV or Parquet",
        )

    load = add_command("load", _load_reviews)
    load_all = add_command("load-all", _load_all_columns)
    load_all.add_argument(
        "--tolerance",
        type=float,
        default=0.0,
        help="the share of values that need not fit a type",
    )
    load_all.add_argument(
        "--type",
        nargs=2,
        action="append",
        metavar=("TITLE", "TYPE"),
        help="set a column's type",
    )

    add_command("list", _list_queries)
    query = add_command("query", _run_query)
    query.add_argument(
        "name",
        choices=get_query_catalogue(),
        metavar="NAME",
        help="one of those that 'list' names",
    )
    query.add_argument(
        "--output", help="also write the result, to a subfolder of this one"
    )
    query.add_argument("--format", choices=_WRITERS, default="parquet")

    maintain = add_command("maintain", _update_score_tables)
    maintain.add_argument(
        "job", choices=["build", "merge-feed", "add-late", "rescore", "history"]
    )

    stream = add_command("stream", _run_streaming_job)
    stream.add_argument("job", choices=["files", *_STREAMING_JOBS])
    stream.add_argument(
        "--inbox",
        required=True,
        help="the folder that CSV exports or feed files land in",
    )
    stream.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    stream.add_argument(
        "--max-files", type=int, help="the most files to take into one batch"
    )

    for subparser in (load, load_all):
        subparser.add_argument(
            "--single-line", action="store_true", help="end each record with its line"
        )
    for subparser in (analyze, analyze_all):
        subparser.add_argument(
            "--stop-words", required=True, help="the stop list, as CSV or Parquet"
        )
    for subparser in (analyze, analyze_all, load, stream):
        subparser.add_argument(
            "--columns",
            nargs=2,
            metavar=("REVIEW", "RATING"),
            help="find the fields by header",
        )
    for subparser in (analyze, analyze_all, load, load_all):
        subparser.add_argument(
            "--reviews",
            nargs="+",
            required=True,
            help="a CSV file or folder, then its fallbacks",
        )
    for subparser in (query, maintain, stream):
        subparser.add_argument(
            "--tables", required=True, help="the folder of stored tables and word lists"
        )
    for subparser in (analyze, analyze_all, load, load_all, maintain, stream):
        subparser.add_argument(
            "--output",
            required=True,
            help="the folder that the job keeps its tables in",
        )
    return parser
