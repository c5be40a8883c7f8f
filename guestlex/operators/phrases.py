"""Sentence-level sentiment and frequent phrases (n-grams) across reviews."""

import math
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guestlex.functions import text
from guestlex.functions.columns import null_to_zero, safe_divide, total
from guestlex.methods import POLARITY
from guestlex.operators.layout import (
    min_shuffle_partitions,
    repartition_by_review,
    join_skewed,
    spread,
)
from guestlex.operators.scoring import build_vote_lookup, mean_vote, with_label
from guestlex.operators.sketches import MERGE_GROUPS, TRACKED_WORDS
from guestlex.operators.tokens import look_up
from guestlex.sources.word_lists import WordLists
from guestlex.storage import stage

MIN_REVIEWS = 5
MAX_WORDS = 3
# Target amount of text per n-gram extraction task.
TASK_TEXT_BYTES = 8 << 20
# Most n-grams are rare, so their counts need several times the memory of the n-grams, and that many more tasks.
BUCKETS_PER_TASK = 4
# A bigram that would fill more than this share of a bucket is salted across multiple buckets.
MAX_PAIR_SHARE = 0.25


def sentence_sentiment(reviews: DataFrame, word_lists: WordLists) -> DataFrame:
    """Score each sentence and set ``dissents`` if it disagrees with the review-level prediction.

    This surfaces complaints in positive reviews and praise in negative ones. A sentence without
    votes is neutral and is never flagged.
    """
    indexed_sentence = F.posexplode(text.split_sentences("review")).alias(
        "index", "sentence"
    )
    sentences = repartition_by_review(reviews).select("review_id", indexed_sentence)
    tokens = sentences.select(
        "*", F.posexplode(F.split("sentence", " ")).alias("pos", "word")
    )
    # Keep the sentence text on the first token only, to avoid copying a long sentence for every token.
    tokens = tokens.withColumn("sentence", F.when(F.col("pos") == 0, F.col("sentence")))
    metrics = {
        "n_words": F.lit(1),
        "n_votes": F.col("polarity_votes"),
        "points": F.col("polarity_points"),
    }
    sentence_totals = (
        look_up(tokens, build_vote_lookup(word_lists, [POLARITY]))
        .groupBy("review_id", "index", "sentence")
        .agg(
            *(
                total(metric, _is_not_stop_word()).alias(name)
                for name, metric in metrics.items()
            )
        )
        .groupBy("review_id", "index")
        .agg(
            F.max("sentence").alias("sentence"),
            *(F.sum(name).alias(name) for name in metrics),
        )
    )
    n_words, n_votes, points = (
        F.sum(name).over(Window.partitionBy("review_id")) for name in metrics
    )
    review_prediction = F.when(
        n_words > 0, POLARITY.predict(mean_vote(points, n_votes, POLARITY))
    )
    score = mean_vote(F.col("points"), F.col("n_votes"), POLARITY)
    disagrees = (score != POLARITY.neutral) & (
        POLARITY.predict(score) != review_prediction
    ).eqNullSafe(True)
    return sentence_totals.select(
        "review_id",
        (F.col("index") + 1).alias("sentence_no"),
        "sentence",
        "n_votes",
        score.alias("score"),
        review_prediction.alias("review_prediction"),
        disagrees.alias("dissents"),
    )


def recurring_phrases(
    reviews: DataFrame,
    word_lists: WordLists,
    min_reviews: int = MIN_REVIEWS,
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Return the n-grams of two to ``max_words`` words that occur in at least ``min_reviews`` reviews.

    Phrases made up entirely of stop words or numbers are excluded. ``lift`` is the ratio of a phrase's
    observed count to its expected count if words were independent. A large gap between ``positive_share``
    (from the ratings of its reviews) and ``lexicon_score`` (from its words) indicates a phrase that a
    unigram lexicon scores incorrectly, such as "not clean".
    """
    ngram_counts = _stage_phrase_counts(reviews, min_reviews, max_words)
    unigrams = ngram_counts.filter("n_words = 1")
    n_tokens = unigrams.agg(total("n_occurrences")).first()[0]
    words = unigrams.filter(F.col("n_occurrences") >= min_reviews).withColumnRenamed(
        "phrase", "word"
    )
    word_stats = F.struct(
        safe_divide("n_occurrences", F.lit(n_tokens)).alias("share"),
        (_is_not_stop_word() & ~text.is_number(F.col("word"))).alias("is_content"),
        F.when(_is_not_stop_word(), F.col("polarity_votes")).alias("n_votes"),
        F.when(_is_not_stop_word(), F.col("polarity_points")).alias("points"),
    )
    words = stage(
        look_up(words, build_vote_lookup(word_lists, [POLARITY])).select(
            "word", word_stats.alias("about")
        )
    )

    phrases = ngram_counts.filter("n_words > 1")
    parts = [F.col(f"part_{pos}") for pos in range(max_words)]
    for pos in range(max_words):
        phrases = phrases.withColumn("word", F.get(F.split("phrase", " "), pos))
        phrases = join_skewed(
            phrases,
            words.toDF("word", f"part_{pos}"),
            ["word"],
            by="phrase",
            how="left",
        )
    expected_count = (
        reduce(mul, (F.coalesce(part["share"], F.lit(1.0)) for part in parts))
        * n_tokens
    )
    points, n_votes = (
        sum(null_to_zero(part[name]) for part in parts)
        for name in ("points", "n_votes")
    )
    return phrases.filter(F.greatest(*(part["is_content"] for part in parts))).select(
        "phrase",
        "n_words",
        "n_reviews",
        "n_occurrences",
        safe_divide("n_occurrences", expected_count).alias("lift"),
        "positive_share",
        safe_divide(points, n_votes).alias("lexicon_score"),
    )


def _is_not_stop_word() -> Column:
    """Return whether a word joined to the vote lookup is not a stop word. True for unmatched words."""
    return ~F.col("is_stop").eqNullSafe(True)


def _stage_phrase_counts(
    reviews: DataFrame, min_reviews: int, max_words: int
) -> DataFrame:
    """Materialize the counts of all unigrams and of the phrases found in at least ``min_reviews`` reviews.

    Distinct n-grams grow almost linearly with the text, so text size sets the task count on both sides of the shuffle.
    """
    spark = reviews.sparkSession
    n_bytes, bigram_shares = _compute_text_stats(reviews)
    n_tasks = max(
        math.ceil(n_bytes / TASK_TEXT_BYTES), spark.sparkContext.defaultParallelism
    )
    partitioned_reviews = (
        reviews.repartition(n_tasks, "review_id")
        if n_bytes > TASK_TEXT_BYTES
        else spread(reviews)
    )
    n_buckets = BUCKETS_PER_TASK * n_tasks
    hot_bigrams = [
        bigram
        for bigram, share in bigram_shares.items()
        if share * n_buckets > MAX_PAIR_SHARE
    ]
    with min_shuffle_partitions(spark, n_tasks):
        return stage(
            _count_ngrams(
                partitioned_reviews, min_reviews, max_words, n_buckets, hot_bigrams
            )
        )


def _compute_text_stats(reviews: DataFrame) -> tuple[int, dict[str, float]]:
    """Return the total bytes of reviews that contain words, and the approximate share of each top bigram.

    The shares come from a fixed-size sketch. They only affect partitioning, never the final counts.
    """
    pos = F.col("pos")
    n_tracked = F.lit(TRACKED_WORDS)
    bigrams = (
        reviews.select(
            F.octet_length("review").alias("n_bytes"),
            text.words("review").alias("words"),
        )
        .select("*", F.posexplode_outer("words").alias("pos", "word"))
        .dropna(subset="word")
        .select("n_bytes", "pos", _ngram_at(pos, 2).alias("pair"))
    )
    sketch = F.call_function("approx_top_k_accumulate", F.col("pair"), n_tracked)
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), n_tracked)
    # Group by a constant: Spark cannot combine zero sketches, which a global aggregate would do for an empty task.
    stats_row = (
        bigrams.groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(
            total("n_bytes", pos == 0).alias("n_bytes"),
            F.count("*").alias("n"),
            sketch.alias("sketch"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.sum("n_bytes"),
            F.sum("n"),
            F.call_function("approx_top_k_estimate", merged_sketch, n_tracked),
        )
        .first()
    )
    if stats_row is None:
        return 0, {}
    _, n_bytes, n_bigrams, top_bigrams = stats_row
    return n_bytes, {bigram: estimate / n_bigrams for bigram, estimate in top_bigrams}


def _count_ngrams(
    reviews: DataFrame,
    min_reviews: int,
    max_words: int,
    n_buckets: int,
    hot_bigrams: list[str],
) -> DataFrame:
    """Count every prefix of the n-grams from :func:`_longest_ngrams`, and drop infrequent phrases.

    N-grams are bucketed by their leading bigram. All occurrences of a phrase are then in one bucket, so
    infrequent phrases, the vast majority, are pruned before the next shuffle. ``hot_bigrams`` are salted by
    partition ID, so their phrases, like unigrams, have partial counts that are summed in a second aggregation.
    """
    ngram, n_words = F.col("run"), F.col("n_words")
    bigram = _ngram_prefix(ngram, 2)
    salt = F.when(bigram.isin(hot_bigrams), F.spark_partition_id()).otherwise(0)
    bucket = (F.pmod(F.hash(bigram), F.lit(n_buckets)) + salt) % n_buckets
    ngrams = (
        _longest_ngrams(reviews, max_words)
        .select(bucket.alias("bucket"), "*")
        .repartitionById(n_buckets, "bucket")
    )

    is_first_in_review = n_words > F.col("n_repeated")
    is_frequent = F.col("n_reviews") >= min_reviews
    bucket_counts = (
        ngrams.withColumn("n_words", F.explode(F.lit(list(range(1, max_words + 1)))))
        .filter(_ngram_prefix(ngram, n_words - 1) != ngram)
        .groupBy("bucket", _ngram_prefix(ngram, n_words).alias("phrase"))
        .agg(
            F.count_if(is_first_in_review).alias("n_reviews"),
            F.count("*").alias("n_occurrences"),
            F.count(F.when(is_first_in_review, F.col("label"))).alias("n_rated"),
            total("label", is_first_in_review).alias("n_positive"),
        )
    )
    is_unigram = ~F.col("phrase").contains(" ")
    return (
        bucket_counts.filter(
            is_frequent
            | is_unigram
            | _ngram_prefix(F.col("phrase"), 2).isin(hot_bigrams)
        )
        .groupBy("phrase")
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            F.sum("n_occurrences").alias("n_occurrences"),
            safe_divide(F.sum("n_positive"), F.sum("n_rated")).alias("positive_share"),
        )
        .filter(is_frequent | is_unigram)
        .withColumn("n_words", F.size(F.split("phrase", " ")))
    )


def _longest_ngrams(reviews: DataFrame, max_words: int) -> DataFrame:
    """Return one row per token, with the n-gram of up to ``max_words`` words it starts (``run``) and the ``label``.

    N-grams are sorted within each review, and ``n_repeated`` is the length in words of the common prefix with the
    previous n-gram. Any longer prefix is a first occurrence in that review, so distinct reviews can be counted
    without their IDs. ``n_repeated`` is at least 1 because review counts are not computed for unigrams.
    """
    tokenized = with_label(reviews).select("label", text.words("review").alias("words"))
    sorted_ngrams = F.sort_array(
        F.transform("words", lambda _, pos: _ngram_at(pos, max_words))
    )
    ngram = F.col("run")
    prev_ngram = F.get("runs", F.col("pos") - 1)
    common_prefix_lengths = (
        F.when(_ngram_prefix(ngram, n) == _ngram_prefix(prev_ngram, n), n)
        for n in range(2, max_words + 1)
    )
    return (
        tokenized.select("label", sorted_ngrams.alias("runs"))
        .select("*", F.posexplode_outer("runs").alias("pos", "run"))
        .select(
            F.greatest(F.lit(1), *common_prefix_lengths).alias("n_repeated"),
            "run",
            "label",
        )
        .dropna(subset="run")
    )


def _ngram_at(pos: Column, length: int) -> Column:
    """Return up to ``length`` elements of ``words`` starting at ``pos``, joined by spaces."""
    return F.concat_ws(" ", *(F.get("words", pos + offset) for offset in range(length)))


def _ngram_prefix(run: Column, length: Column | int) -> Column:
    """Return the first ``length`` words of the n-gram ``run``, or the whole n-gram if it is shorter."""
    return F.call_function("substring_index", run, F.lit(" "), F.lit(length))
