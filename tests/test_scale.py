"""Test query plan properties that matter on a cluster, and code paths that only large inputs trigger."""

import itertools
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from guestlex import POLARITY, Tables, score_reviews, storage
from guestlex.methods import ALL_METHODS
from guestlex.operators import layout, phrases
from guestlex.operators.reports import top_per_group
from guestlex.operators.scoring import score_all_methods_wide
from guestlex.queries import get_query_catalogue
from guestlex.session import default_setting
from tests.helpers import assert_same_rows, get_physical_plan, rows, task_metrics

ONE_PASS_QUERIES = [
    "accuracy",
    "approx_frequent_words",
    "approx_review_quantiles",
    "aspect_sentiment",
    "classifier_agreement",
    "compare_classifiers",
    "compare_text_preparation",
    "cross_validated_threshold",
    "emotion_profile_by_rating",
    "hotel_monthly_trend",
    "imputed_token_values",
    "learned_lexicon_holdout",
    "lexicon_conflicts",
    "lexicon_coverage",
    "misclassified_reviews",
    "negation_aware_scores",
    "threshold_sweep",
    "unmatched_frequent_words",
    "word_removal_effect",
]


def test_scoring_prunes_columns_and_shuffles_only_by_review_id(spark, stored_folder):
    plan = get_physical_plan(
        score_all_methods_wide(*Tables(spark, stored_folder).inputs(*ALL_METHODS))
    )
    plan_above_broadcast = plan.partition("BroadcastExchange")[0]
    assert "ReadSchema: struct<review_id:bigint,review:string,rating:int>" in plan
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == 1
    assert plan_above_broadcast.count("Exchange") == 1
    assert (
        plan.index("Exchange hashpartitioning(review_id")
        < plan.index("partial_sum")
        < plan.index("Generate")
    )


@pytest.mark.parametrize("name", ONE_PASS_QUERIES)
def test_query_tokenizes_once_without_python_udfs_or_cross_joins(
    spark, stored_folder, name
):
    plan = get_physical_plan(get_query_catalogue()[name](spark, stored_folder))
    assert plan.count("regexp_replace(") == 1
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize(
    "name",
    ["tokenize_reviews", "content_tokens", "emotion_token_matches", "strip_links"],
)
def test_token_queries_do_not_shuffle(spark, stored_folder, name):
    assert " Exchange " not in get_physical_plan(
        get_query_catalogue()[name](spark, stored_folder)
    )


def test_small_file_is_repartitioned_with_single_shuffle(
    spark, stored_folder, monkeypatch
):
    reviews, word_lists = Tables(spark, stored_folder).inputs(POLARITY)
    expected = rows(score_reviews(reviews, word_lists, POLARITY))
    monkeypatch.setattr(layout, "_WORTH_SPREADING_BYTES", 0)
    scores = score_reviews(reviews, word_lists, POLARITY)
    plan = get_physical_plan(scores).partition("BroadcastExchange")[0]
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index(
        "REPARTITION_BY_NUM"
    )
    assert rows(scores) == expected


def test_top_per_group_applies_partial_limit_before_shuffle(ten_reviews):
    plan = get_physical_plan(top_per_group(ten_reviews, ["hotel_id"], ["review_id"], 5))
    assert "5, Partial" in plan.partition("Exchange")[2]


def test_lexicon_above_broadcast_limit_uses_shuffle_join(
    spark, ten_reviews, word_lists, monkeypatch
):
    expected = rows(score_reviews(ten_reviews, word_lists, POLARITY))
    monkeypatch.setattr(layout, "TRUSTED_FILE_BYTES", 0)
    assert "Broadcast" in get_physical_plan(
        score_reviews(ten_reviews, word_lists, POLARITY)
    )
    monkeypatch.setattr(layout, "MAX_BROADCAST_BYTES", 5)
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        scores = score_reviews(ten_reviews, word_lists, POLARITY)
        assert rows(scores) == expected and "Broadcast" not in get_physical_plan(scores)


@pytest.mark.parametrize(
    "name",
    [
        "hotel_most_negative_reviews",
        "hotel_scorecard",
        "load_reviews",
        "merge_feed_into_scores",
        "propagate_word_polarity",
        "rating_correlations",
        "calibrate_polarity_score",
    ],
)
def test_results_are_independent_of_broadcasts_and_partition_count(
    spark, stored_folder, request, name
):
    expected = rows(get_query_catalogue()[name](spark, stored_folder))
    request.getfixturevalue("without_broadcasts")
    assert_same_rows(rows(get_query_catalogue()[name](spark, stored_folder)), expected)


@pytest.mark.parametrize(
    "wide", ["text", "array(text)", "struct(text)", "map(1, text)"]
)
def test_table_with_few_wide_rows_is_not_broadcast(spark, monkeypatch, wide):
    monkeypatch.setattr(layout, "MAX_BROADCAST_BYTES", 3 << 20)
    text = F.expr(
        "array_join(transform(sequence(1, 20000), n -> sha2(concat(id, ' ', n), 256)), '')"
    )
    table = storage.stage(
        spark.range(4).withColumn("text", text).select("id", F.expr(wide).alias("wide"))
    )
    assert not layout.fits_broadcast(table)
    assert layout.fits_broadcast(table.filter("id < 2"))


@pytest.mark.parametrize("wide", ["repeat('x', 100000)", "array_repeat(7L, 12000)"])
def test_table_small_on_disk_but_large_in_memory_is_not_broadcast(spark, wide):
    table = storage.stage(spark.range(200).select("id", F.expr(wide).alias("wide")))
    assert layout.has_small_files(table) and not layout.fits_broadcast(table)


def test_skewed_join_distributes_hot_key_across_partitions(spark, without_broadcasts):
    visits = spark.range(3000).select(
        "id", F.when(F.col("id") < 2000, 0).otherwise(F.col("id")).alias("key")
    )
    names = spark.range(2500).select(
        F.col("id").alias("key"), (-F.col("id")).alias("name")
    )
    joined = layout.join_skewed(visits, names, ["key"], by="id", how="left")
    assert rows(joined) == rows(visits.join(names, "key", "left"))
    assert (
        max(n for _, n in rows(joined.groupBy(F.spark_partition_id()).count())) < 1000
    )


def test_phrase_shuffle_records_per_task_stay_bounded_as_input_grows(
    spark, word_lists, tmp_path, monkeypatch
):
    monkeypatch.setattr(phrases, "TASK_TEXT_BYTES", 32 << 10)
    # Synthetic data: each review has one common phrase followed by words unique to that review.
    review = F.expr(
        "concat_ws(' ', 'not clean', transform(sequence(1, 30), n -> concat('w', id, 'x', n)))"
    )
    base_size = 200 * spark.sparkContext.defaultParallelism

    def measure_max_shuffle_records(n_reviews: int) -> tuple[int, int]:
        columns = {
            "review_id": F.col("id"),
            "review": review,
            "rating": F.expr("if(id % 4 = 0, 5, 1)"),
        }
        reviews = spark.range(n_reviews, numPartitions=2).withColumns(columns)
        with (
            default_setting(
                spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k"
            ),
            default_setting(
                spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
            ),
            task_metrics(spark, tmp_path / str(n_reviews)) as tasks,
        ):
            actual = rows(phrases.recurring_phrases(reviews, word_lists))
        assert_same_rows(
            actual, [("not clean", 2, n_reviews, n_reviews, 32.0, 0.25, 1.0)]
        )
        return (
            max(
                task["Shuffle Write Metrics"]["Shuffle Records Written"]
                for task in tasks
            ),
            max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks),
        )

    original_conf = spark.conf.getAll
    (written, read), (written_4x, read_4x) = measure_max_shuffle_records(
        base_size
    ), measure_max_shuffle_records(4 * base_size)
    assert written_4x < 1.5 * written and read_4x < 1.5 * read
    assert spark.conf.getAll == original_conf


def test_phrases_are_independent_of_partitioning(spark, stored_folder, monkeypatch):
    reviews, word_lists = Tables(spark, stored_folder).inputs(POLARITY)
    reviews = reviews.withColumn(
        "review_id", F.nullif(F.col("review_id") % 100, F.lit(0))
    )
    expected = rows(phrases.recurring_phrases(reviews, word_lists))
    monkeypatch.setattr(phrases, "TASK_TEXT_BYTES", 64 << 10)
    assert expected and rows(phrases.recurring_phrases(reviews, word_lists)) == expected


def test_phrase_counting_shuffles_about_one_row_per_token(spark, word_lists, tmp_path):
    # Synthetic data: 100 tokens per review from a 1,000-word vocabulary, so words repeat but phrases rarely do.
    review = F.expr(
        "concat_ws(' ', transform(sequence(1, 100), n -> concat('w', pmod(xxhash64(id, n), 1000))))"
    )
    n_reviews = 200 * (cores := spark.sparkContext.defaultParallelism)
    columns = {"review_id": F.col("id"), "review": review, "rating": F.lit(5)}
    with task_metrics(spark, tmp_path / "log") as tasks:
        phrases.recurring_phrases(
            spark.range(n_reviews, numPartitions=cores).withColumns(columns), word_lists
        ).count()
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < 1.3 * 100 * n_reviews
    )


def test_hot_bigram_is_distributed_across_tasks(spark, word_lists, tmp_path):
    # Synthetic data: one bigram starts at a fifth of all token positions and is followed by any of 200 other words.
    segment_sql = "concat_ws(' ', 'not clean', transform(sequence(1, 3), k -> concat('w', pmod(xxhash64(id, n, k), 200))))"
    review = F.expr(f"concat_ws(' ', transform(sequence(1, 20), n -> {segment_sql}))")
    columns = {"review_id": F.col("id"), "review": review, "rating": F.lit(1)}
    reviews = spark.range(2000, numPartitions=8).withColumns(columns)
    with task_metrics(spark, tmp_path / "log") as tasks:
        actual = rows(phrases.recurring_phrases(reviews, word_lists, min_reviews=1000))
    assert_same_rows(actual, [("not clean", 2, 2000, 40_000, 5.0, 0.0, 1.0)])
    mean_rows_per_bucket = 200_000 / (
        phrases.BUCKETS_PER_TASK * spark.sparkContext.defaultParallelism
    )
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < mean_rows_per_bucket + 40_000 / 4
    )


def test_running_totals_accumulate_across_partitions(spark):
    amounts = spark.range(1000).select(
        "id", (F.col("id") % 7).alias("n"), (F.col("id") % 10 == 0).alias("rare")
    )
    with default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        totals_by_id = dict(
            rows(
                layout.with_exclusive_running_total(amounts, "n", "id", by=["rare"]),
                "id",
                "total_before",
            )
        )
    for is_rare in (True, False):
        ids = [row_id for row_id in range(1000) if (row_id % 10 == 0) == is_rare]
        assert [totals_by_id[row_id] for row_id in ids] == [
            0,
            *itertools.accumulate(row_id % 7 for row_id in ids[:-1]),
        ]


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_folder = spark.conf.get(storage.CHECKPOINT_SETTING)
    assert all(
        shared_folder in path for path in storage.stage(spark.range(3)).inputFiles()
    )
    assert shared_folder in spark.sparkContext.getCheckpointDir()


def test_scratch_folder_cleanup_preserves_sibling_folders(spark):
    sibling_folder = storage.create_unique_folder(spark, "test")
    with storage.scratch_folder(spark, "test") as scratch:
        spark.range(3).write.parquet(f"{scratch}/rows")
    assert storage.exists(spark, sibling_folder) and not storage.exists(spark, scratch)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_default_setting_preserves_user_config_and_is_unset_on_exit(spark):
    with (
        default_setting(spark, "spark.sql.shuffle.partitions", "3"),
        default_setting(spark, "guestlex.other", "x"),
    ):
        assert (
            spark.conf.get("spark.sql.shuffle.partitions"),
            spark.conf.get("guestlex.other"),
        ) == ("8", "x")
    assert spark.conf.get("guestlex.other", None) is None
