"""Single-pass approximate aggregations with bounded error, whose memory and shuffle do not grow with the data.

Large per-task sketches are merged in two stages so that no single task has to merge them all.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guestlex.functions.columns import month_start, array_of_structs
from guestlex.methods import POLARITY, STARS
from guestlex.operators.scoring import prediction_columns, tally, with_label
from guestlex.operators.tokens import filter_content_words, explode_words
from guestlex.sources.word_lists import WordLists

PERCENTILES = (1, 25, 50, 75, 99)
# The relative rank error of a reported quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_REGISTER_BITS = 14
MIN_WORD_SHARE = 0.0015
# Tracking this many words keeps the count error below 0.00022 of the total token count.
TRACKED_WORDS = 10_000
MERGE_GROUPS = 128


def review_quantiles(reviews: DataFrame, word_lists: WordLists) -> DataFrame:
    """Compute approximate percentiles (``pct``) of review ids, lengths and scores, with the non-null count ``n``."""
    measures = {
        "review_id": F.col("review_id"),
        "word_count": prediction_columns(POLARITY)["word_count"],
        "polarity_score": prediction_columns(POLARITY)["score"],
        "star_score": prediction_columns(STARS)["score"],
    }
    values = tally(reviews, word_lists, [POLARITY, STARS]).select(
        _merge_group(),
        *(value.cast("double").alias(name) for name, value in measures.items()),
    )
    # Summarize each merge group by evenly spaced quantiles, each representing an equal fraction of its values.
    grid = F.expr(
        f"array({', '.join(f'{(step + 0.5) / QUANTILE_ACCURACY}D' for step in range(QUANTILE_ACCURACY))})"
    )
    summaries = array_of_structs(
        {
            "measure": name,
            "size": F.count(name),
            "values": F.percentile_approx(name, grid, 2 * QUANTILE_ACCURACY),
        }
        for name in measures
    )
    group_quantiles = (
        values.groupBy("merge_group")
        .agg(summaries.alias("rows"))
        .select(F.inline("rows"))
    )
    measure_window = Window.partitionBy("measure")
    ranked = group_quantiles.withColumn("value", F.explode("values")).withColumns(
        {
            "rank": F.sum("size").over(measure_window.orderBy("value")),
            "weight": F.sum("size").over(measure_window),
        }
    )
    pct_values = (
        F.min(F.when(F.col("rank") / F.col("weight") >= pct / 100, F.col("value")))
        for pct in PERCENTILES
    )
    n = F.expr(f"max(weight) DIV {QUANTILE_ACCURACY}")
    quantiles = ranked.groupBy("measure").agg(
        n.alias("n"), F.array(*pct_values).alias("values")
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(PERCENTILES)), "values")
    ).alias("pct", "value")
    return quantiles.select("measure", "n", by_percentile).select(
        "measure", "pct", "n", "value"
    )


def vocabulary_growth(reviews: DataFrame, word_lists: WordLists) -> DataFrame:
    """Count content words per month and estimate the monthly and cumulative distinct counts."""
    dated_reviews = reviews.dropna(subset="posted_at").withColumn(
        "month_start", month_start(F.col("posted_at"))
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("month_start"))
    return (
        filter_content_words(explode_words(dated_reviews), word_lists.stop_words)
        .groupBy("month_start")
        .agg(
            F.count("*").alias("n_tokens"),
            F.hll_sketch_agg("word", HLL_REGISTER_BITS).alias("sketch"),
        )
        .select(
            "month_start",
            "n_tokens",
            F.hll_sketch_estimate("sketch").alias("distinct_words"),
            F.hll_sketch_estimate(cumulative_sketch).alias("distinct_so_far"),
        )
    )


def frequent_words(
    reviews: DataFrame, word_lists: WordLists, min_share: float = MIN_WORD_SHARE
) -> DataFrame:
    """Find each label's heavy hitters: content words estimated at ``min_share`` or more of its ``n_tokens``."""
    # At most 1 / min_share words can reach the threshold; double that to allow for overestimates.
    n_candidates = 2 * math.ceil(1 / min_share)
    n_tracked = F.lit(max(TRACKED_WORDS, n_candidates))
    sketch = F.call_function("approx_top_k_accumulate", F.col("word"), n_tracked)
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), n_tracked)
    top_k = F.call_function("approx_top_k_estimate", merged_sketch, F.lit(n_candidates))
    return (
        filter_content_words(
            explode_words(with_label(reviews.dropna(subset="rating"))),
            word_lists.stop_words,
        )
        .select("label", "word", _merge_group())
        .groupBy("label", "merge_group")
        .agg(F.count("*").alias("n_tokens"), sketch.alias("sketch"))
        .groupBy("label")
        .agg(F.sum("n_tokens").alias("n_tokens"), top_k.alias("heaviest"))
        .select("label", F.inline("heaviest").alias("word", "estimate"), "n_tokens")
        .filter(F.col("estimate") >= F.col("n_tokens") * min_share)
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
