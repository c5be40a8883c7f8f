"""Topic extraction for negative reviews by clustering a word co-occurrence graph.

Two words share an edge if they co-occur in far more complaints than expected by chance, and a topic
is a community in that graph (Chinese Whispers; Biemann, 2006). The test is independent of word
frequency, so rare complaints form topics just as frequent ones do. All words and complaints are
used, and no data is collected to the driver, since every step is a join or an aggregation.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlex.functions.columns import safe_divide, array_of_structs
from guestlex.functions.text import split_raw_tokens
from guestlex.methods import POLARITY
from guestlex.operators.layout import (
    join_review_columns,
    join_skewed,
    with_exclusive_running_total,
)
from guestlex.operators.reports import count_by, top_per_group
from guestlex.operators.scoring import score_reviews
from guestlex.operators.tokens import filter_content_words
from guestlex.sources.word_lists import WordLists
from guestlex.storage import stage

WORDS_PER_TOPIC = 10


def extract_complaint_topics(
    reviews: DataFrame,
    word_lists: WordLists,
    min_reviews: int = 3,
    min_lift: float = 1.5,
    reach: int = 10,
    max_iterations: int = 30,
    min_words: int = 3,
) -> DataFrame:
    """Return the topics of reviews classified as negative, numbered by descending size, with their ``top_words``.

    Opinion words are excluded, so a topic describes the subject of a complaint rather than its sentiment.
    Each complaint is assigned to its highest-scoring topic, or to a null ``topic`` if it has no topic
    words, so ``n_reviews`` sums to the total number of complaints. ``example_review_id`` is the review
    with the highest score for the topic, with ties broken by lowest ID.

    An edge requires both words to occur within ``reach`` positions in at least ``min_reviews`` distinct texts,
    and at least ``min_lift`` times as often as expected. Clustering runs until convergence or ``max_iterations``.
    Communities with fewer than ``min_words`` words are dropped as noise or fixed phrases.
    """
    negative = score_reviews(reviews, word_lists, POLARITY).filter(
        F.col("prediction") == 0
    )
    complaints = join_review_columns(
        negative.select("review_id", "score"), reviews, ["rating", "review"]
    )
    complaints = stage(complaints.withColumn("text_id", F.xxhash64("review")))
    texts = stage(_extract_topic_words(complaints, word_lists))
    word_labels = _detect_communities(
        _build_cooccurrence_edges(texts, min_reviews, min_lift, reach), max_iterations
    )
    topic_labels = stage(
        count_by(word_labels, "label").filter(F.col("n") >= min_words).drop("n")
    )
    word_labels = join_skewed(word_labels, topic_labels, ["label"], by="word")

    topic_stats = stage(
        join_skewed(
            complaints.drop("review"),
            _assign_topics(texts, word_labels),
            ["text_id"],
            "review_id",
            "left",
        )
        .groupBy("label")
        .agg(
            F.count("*").alias("n_reviews"),
            F.avg("score").alias("mean_score"),
            F.avg("rating").alias("mean_rating"),
            F.min(F.struct(-F.col("clarity"), "review_id"))["review_id"].alias(
                "example_review_id"
            ),
        )
    )
    has_topic = F.col("label").isNotNull()
    ranked = topic_stats.withColumns(
        {"one": F.lit(1), "order": F.struct(~has_topic, -F.col("n_reviews"), "label")}
    )
    return (
        with_exclusive_running_total(ranked, "one", "order")
        .join(_collect_top_words(word_labels), "label", "left")
        .select(
            F.when(has_topic, F.col("total_before") + 1).cast("int").alias("topic"),
            "top_words",
            "n_reviews",
            safe_divide("n_reviews", F.lit(complaints.count())).alias("share"),
            "mean_score",
            "mean_rating",
            "example_review_id",
        )
    )


def _extract_topic_words(complaints: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return each distinct text's ``words`` in order of first occurrence, excluding stop words and opinion words."""
    excluded_words = word_lists.stop_words.union(
        word_lists.lexicon(POLARITY).select("word")
    )
    tokens = complaints.select(
        "text_id",
        F.posexplode(F.array_distinct(split_raw_tokens("review"))).alias("pos", "word"),
    )
    ordered_words = F.sort_array(F.collect_set(F.struct("pos", "word")))["word"]
    return (
        filter_content_words(tokens.filter(F.col("word") != ""), excluded_words)
        .groupBy("text_id")
        .agg(ordered_words.alias("words"))
    )


def _build_cooccurrence_edges(
    texts: DataFrame, min_reviews: int, min_lift: float, reach: int
) -> DataFrame:
    """Return each edge in both directions, with its log-likelihood ratio against independence as ``weight``."""
    word = F.col("word")
    other = F.col("other")
    n = F.col("n")
    # Skip adjacent words: "wi fi" or "top notch" is a fixed phrase, not a topic.
    context_words = F.array(
        *(F.get("words", F.col("pos") + distance) for distance in range(2, reach + 1))
    )
    tokens = texts.select("words", F.posexplode("words").alias("pos", "word"))
    cooccurrences = tokens.select(word, F.explode(context_words).alias("other"))
    pairs = stage(
        count_by(
            cooccurrences.dropna(),
            F.least(word, other).alias("word"),
            F.greatest(word, other).alias("other"),
        )
    )
    n_pairs, n_cooccurrences = pairs.agg(F.count("*"), F.sum(n)).first()

    endpoints = pairs.select(F.explode(F.array(word, other)).alias("word"), n)
    degrees = stage(
        endpoints.groupBy(word)
        .agg(F.sum(n).alias("degree"))
        .filter(F.col("degree") >= min_reviews)
    )
    frequent_pairs = join_skewed(
        pairs.filter(n >= min_reviews), degrees, ["word"], by="other"
    )
    frequent_pairs = join_skewed(
        frequent_pairs, degrees.toDF("other", "other_degree"), ["other"], by="word"
    )
    expected = F.col("degree") / (2 * (n_cooccurrences or 1)) * F.col("other_degree")
    weight = n * F.log(n / expected) - n + expected
    # Correct for multiple testing: fewer than one pair is expected to reach this threshold by chance.
    edges = frequent_pairs.filter(
        (n >= min_lift * expected) & (weight >= math.log(n_pairs + 1))
    )
    directions = array_of_structs(
        [{"word": word, "other": other}, {"word": other, "other": word}]
    )
    # Integer sums do not depend on order, so ties between topics break deterministically.
    return stage(edges.select(F.inline(directions), F.ceil(weight).alias("weight")))


def _detect_communities(edges: DataFrame, max_iterations: int) -> DataFrame:
    """Give each ``word`` the ``label`` with the highest total weight among its neighbours, and that weight as ``support``."""
    label = F.col("label")
    best_label = F.col("favourite")
    word_labels = stage(edges.select("word", F.col("word").alias("label")).distinct())
    for iteration in range(max(max_iterations, 1)):
        votes = (
            join_skewed(
                edges,
                word_labels.select("word", "label").toDF("other", "favourite"),
                ["other"],
                by="word",
            )
            .groupBy("word", "favourite")
            .agg(F.sum("weight").alias("support"))
        )
        # Labels only decrease in one iteration and only increase in the next, so two words cannot swap labels forever.
        new_label = (
            F.greatest(label, best_label)
            if iteration % 2
            else F.least(label, best_label)
        )
        word_labels = stage(
            top_per_group(votes, ["word"], [F.desc("support"), "favourite"], 1)
            .join(word_labels.select("word", "label"), "word")
            .select(
                "word",
                "support",
                new_label.alias("label"),
                (label != best_label).alias("is_unsettled"),
            )
        )
        if word_labels.filter("is_unsettled").isEmpty():
            break
    return word_labels.drop("is_unsettled")


def _assign_topics(texts: DataFrame, word_labels: DataFrame) -> DataFrame:
    """Return each text's best topic ``label`` and its score as ``clarity``, weighting words by IDF."""
    tokens = texts.select(
        "text_id", F.size("words").alias("n_words"), F.explode("words").alias("word")
    )
    idf = F.ceil(1000 * F.log((texts.count() + 1) / F.col("n")))
    word_weights = stage(
        count_by(tokens, "word")
        .join(word_labels, "word")
        .select("word", "label", idf.alias("rarity"))
    )
    topic_scores = join_skewed(tokens, word_weights, ["word"], by="text_id").groupBy(
        "text_id", "label"
    )
    topic_scores = topic_scores.agg(
        (F.sum("rarity") / F.sqrt(F.max("n_words"))).alias("clarity")
    )
    return stage(
        top_per_group(topic_scores, ["text_id"], [F.desc("clarity"), "label"], 1).drop(
            "place"
        )
    )


def _collect_top_words(word_labels: DataFrame) -> DataFrame:
    top_words = top_per_group(
        word_labels, ["label"], [F.desc("support"), "word"], WORDS_PER_TOPIC
    )
    ordered_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("label").agg(
        F.array_join(ordered_words, " ").alias("top_words")
    )
