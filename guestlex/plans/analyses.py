"""End-to-end analysis jobs, from CSV exports to result tables.

Each job tokenizes the text once into a narrow table with one row per review and derives all results
from it. It returns the tables it wrote, keyed by name. Columns in each file are resolved by the header
``names``; if ``names`` is None, the review is the first field and the rating is the second.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlex.functions.columns import array_of_structs
from guestlex.methods import ALL_METHODS, LABEL_METHODS, POLARITY, STARS, Method
from guestlex.operators import evaluation, histograms, profiling
from guestlex.operators.lexicon_audit import lexicon_distribution
from guestlex.operators.reports import count_by, union_all
from guestlex.operators.scoring import (
    REVIEW_COLUMNS,
    method_score_columns,
    filter_scored,
    score_reviews,
    score_tallies,
    tally,
)
from guestlex.operators.smoothing import rating_trends
from guestlex.operators.summary import summarize_columns
from guestlex.operators.token_values import preview_token_values
from guestlex.plans.ingest import problem_records, read_reviews, score_exports
from guestlex.sources.exports import LINEAGE_COLUMNS, resolve_export_paths
from guestlex.sources.headed_exports import (
    DEFAULT_HEADER_CONFIG,
    POSITIONAL_FALLBACK_CONFIG,
    HeaderConfig,
)
from guestlex.sources.sinks import TableSource, write_lines, write_tables
from guestlex.sources.word_lists import WordLists
from guestlex.storage import child, scratch_folder, stage


def run_label_analysis(
    spark: SparkSession,
    locations: Sequence[str],
    word_lists: WordLists,
    output: str,
    method: Method = POLARITY,
    names: HeaderConfig | None = POSITIONAL_FALLBACK_CONFIG,
) -> dict[str, DataFrame]:
    """Classify reviews as positive or negative with ``method`` and report accuracy and misclassifications."""
    with scratch_folder(spark, "analysis") as staging:
        scores = score_exports(
            spark,
            resolve_export_paths(spark, locations),
            word_lists,
            method,
            names,
            staging,
        )
        return write_tables(
            _build_label_tables(
                stage(scores, staging), word_lists, method, length_by="label"
            ),
            output,
        )


def star_analysis(
    spark: SparkSession,
    locations: Sequence[str],
    word_lists: WordLists,
    output: str,
    names: HeaderConfig | None = POSITIONAL_FALLBACK_CONFIG,
) -> dict[str, DataFrame]:
    """Estimate star ratings from word valences and report the MAE per rating and the most common errors."""
    with scratch_folder(spark, "analysis") as staging:
        scores = score_exports(
            spark,
            resolve_export_paths(spark, locations),
            word_lists,
            STARS,
            names,
            staging,
        )
        return write_tables(
            _build_star_tables(stage(scores, staging), word_lists), output
        )


def sentiment_report(
    spark: SparkSession,
    locations: Sequence[str],
    word_lists: WordLists,
    output: str,
    names: HeaderConfig | None = POSITIONAL_FALLBACK_CONFIG,
) -> dict[str, DataFrame]:
    """Run the polarity analysis and add data previews, a column summary and a one-line accuracy summary."""
    with scratch_folder(spark, "analysis") as staging:
        records = _stage_parsed_records(spark, locations, names, staging)
        scores = stage(
            score_reviews(
                records, word_lists, POLARITY, LINEAGE_COLUMNS, keep_unscored=True
            ),
            staging,
        )
        return _write_report(records, scores, word_lists, output)


def run_all_analyses(
    spark: SparkSession,
    locations: Sequence[str],
    word_lists: WordLists,
    output: str,
    names: HeaderConfig | None = DEFAULT_HEADER_CONFIG,
) -> dict[str, DataFrame]:
    """Run all four analyses and the report, reading and tokenizing the exports only once.

    Writes ``scored_reviews`` (every record with its sequential ``id``, text and all four scores) and
    ``problem_records``. The other tables are written to the subfolders ``polarity``, ``valence``, ``emotion``,
    ``stars`` and ``report``, and are returned under keys such as ``valence/accuracy``. A file whose
    header is missing one of ``names`` is rejected before any existing output is overwritten.
    """
    with scratch_folder(spark, "analysis") as staging:
        records = _stage_parsed_records(spark, locations, names, staging)
        tallies = stage(
            tally(
                records, word_lists, ALL_METHODS, [*REVIEW_COLUMNS, *LINEAGE_COLUMNS]
            ),
            staging,
        )
        method_scores = {
            method: score_tallies(tallies, method, LINEAGE_COLUMNS)
            for method in ALL_METHODS
        }
        method_tables = {
            method: _build_label_tables(
                method_scores[method], word_lists, method, "label"
            )
            for method in LABEL_METHODS
        }
        method_tables[STARS] = _build_star_tables(method_scores[STARS], word_lists)

        records_with_id = records.withColumnRenamed("review_id", "id")
        scores = tallies.select(F.col("review_id").alias("id"), *method_score_columns())
        tables = {
            "scored_reviews": records_with_id.select(
                "id", "file_name", "review", "rating", "label"
            ).join(scores, "id"),
            "problem_records": problem_records(records_with_id, "id", "file_name"),
            **{
                child(method.name, name): table
                for method, results in method_tables.items()
                for name, table in results.items()
            },
        }
        written_tables = write_tables(tables, output)
        report_tables = _write_report(
            records, method_scores[POLARITY], word_lists, child(output, "report")
        )
    return written_tables | {
        child("report", name): table for name, table in report_tables.items()
    }


def summarize_accuracy(tables: dict[str, DataFrame]) -> DataFrame:
    """Summarize :func:`run_all_analyses` output as the accuracy of each ``method`` that predicts a label."""
    method_names = (method.name for method in LABEL_METHODS)
    return union_all(
        tables[child(name, "accuracy")].select(F.lit(name).alias("method"), "*")
        for name in method_names
    )


def summarize_label_errors(tables: dict[str, DataFrame]) -> DataFrame:
    """Summarize :func:`run_label_analysis` output as misclassifications per rating, with overall metrics on each row."""
    overall_metrics = (
        tables["accuracy"].select(name).scalar().alias(name)
        for name in ("n_scored", "accuracy")
    )
    return tables["misclassifications"].select("*", *overall_metrics)


def summarize_star_metrics(tables: dict[str, DataFrame]) -> DataFrame:
    """Summarize :func:`star_analysis` output in long format: ``measure``, ``item``, ``n`` and ``value``."""
    metric_dfs = [
        tables["mean_errors"].select(F.lit("mae"), "rating", "n", "mae"),
        tables["error_shares"].select(F.lit("error_share"), "error", "n", "share"),
    ]
    return union_all(df.toDF("measure", "item", "n", "value") for df in metric_dfs)


def summarize_report_metrics(tables: dict[str, DataFrame]) -> DataFrame:
    """Return all :func:`sentiment_report` metrics in long format: ``section``, ``item`` and ``value``."""
    result_columns = {
        "total": "n_scored",
        "correct": "n_correct",
        "wrong": "n_wrong",
        "accuracy": "accuracy",
    }
    result_rows = array_of_structs(
        {"item": item, "value": F.col(name).cast("double")}
        for item, name in result_columns.items()
    )
    sections = {
        "rating": (tables["rating_counts"], "rating", "n"),
        "label": (tables["label_counts"], "label", "n"),
        "mean_words": (tables["mean_words"], "group_value", "mean_words"),
        "lexicon": (
            tables["lexicon_counts"].filter(F.col("stage") == "raw"),
            "category",
            "n",
        ),
        "prediction": (tables["prediction_counts"], "prediction", "n"),
        "score_bin": (tables["score_histogram"], "bin", "n"),
        "error_bin": (tables["error_histogram"], "bin", "n"),
        "result": (tables["accuracy"].select(F.inline(result_rows)), "item", "value"),
    }
    return union_all(
        table.select(
            F.lit(section).alias("section"),
            F.col(item_col).cast("string").alias("item"),
            F.col(value_col).cast("double").alias("value"),
        )
        for section, (table, item_col, value_col) in sections.items()
    )


def _stage_parsed_records(
    spark: SparkSession,
    locations: Sequence[str],
    names: HeaderConfig | None,
    staging: str,
) -> DataFrame:
    """Stage the parsed records for repeated reads and clean up the intermediate raw text."""
    with scratch_folder(spark, "load") as raw_staging:
        return stage(
            read_reviews(spark, locations, names=names, staging=raw_staging), staging
        )


def _write_report(
    records: DataFrame, scores: DataFrame, word_lists: WordLists, output: str
) -> dict[str, DataFrame]:
    reviews = records.select("review_id", "review", "rating", "label")
    tables = {
        "column_summary": lambda: summarize_columns(reviews),
        "first_words": lambda: preview_token_values(reviews, word_lists, POLARITY),
        "first_reviews": profiling.preview_reviews(reviews),
        **_build_label_tables(scores, word_lists, POLARITY, length_by="rating"),
    }
    written_tables = write_tables(tables, output)
    accuracy_line = F.concat(
        F.lit("Accuracy = "), F.coalesce(F.col("accuracy").cast("string"), F.lit("NA"))
    )
    return {
        **written_tables,
        "accuracy_line": write_lines(
            written_tables["accuracy"].select(accuracy_line), output, "accuracy_line"
        ),
    }


def _build_common_tables(
    scores: DataFrame, word_lists: WordLists, method: Method, length_by: str
) -> dict[str, TableSource]:
    scores_with_method = filter_scored(scores).withColumn("method", F.lit(method.name))
    return {
        "scored_reviews": filter_scored(scores),
        "score_histogram": lambda: histograms.score_histogram(scores_with_method),
        "error_histogram": lambda: histograms.error_histogram(scores_with_method),
        "lexicon_counts": lexicon_distribution(word_lists, [method]),
        "rating_counts": profiling.rating_distribution(scores).select(
            "rating", "n", "n_scored"
        ),
        "mean_words": profiling.mean_words_by_class(scores, length_by),
    }


def _build_label_tables(
    scores: DataFrame, word_lists: WordLists, method: Method, length_by: str
) -> dict[str, TableSource]:
    return {
        **_build_common_tables(scores, word_lists, method, length_by),
        "label_counts": count_by(scores, "label"),
        "prediction_counts": count_by(filter_scored(scores), "prediction"),
        "accuracy": evaluation.accuracy(scores),
        "misclassifications": evaluation.misclassifications(scores),
    }


def _build_star_tables(
    scores: DataFrame, word_lists: WordLists
) -> dict[str, TableSource]:
    return {
        **_build_common_tables(scores, word_lists, STARS, length_by="rating"),
        "smoothed_trends": rating_trends(scores),
        "mean_errors": evaluation.mae_by_rating(filter_scored(scores)),
        "error_shares": evaluation.error_shares(filter_scored(scores)),
    }
