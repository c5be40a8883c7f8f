"""Audit reports on the contents of the word lists and their coverage of the review vocabulary."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guestlex.functions.columns import null_to_zero, safe_divide, total
from guestlex.functions.text import words
from guestlex.methods import ALL_METHODS, EMOTION, LABEL_METHODS, POLARITY, Method
from guestlex.operators.reports import (
    aggregate_to_rows,
    count_by,
    top_n,
    top_per_group,
    union_all,
)
from guestlex.operators.scoring import build_vote_lookup, get_voting_words
from guestlex.operators.tokens import (
    filter_content_words,
    look_up,
    explode_words,
    explode_words_with_first_flag,
)
from guestlex.sources.word_lists import WordLists

N_UNMATCHED_WORDS = 200
WORDS_PER_RATING = 20


def describe_entries(
    word_lists: WordLists, methods: Sequence[Method] = ALL_METHODS
) -> DataFrame:
    """Return the distinct entries of the stop list and each method's lexicon, with their vote as ``value``.

    An entry never affects a score if ``is_stop`` is true or ``matchable`` is false. Entries with
    uppercase letters, padding, spaces or hyphens are unmatchable because no token can equal them.
    """
    word = F.col("word")
    entries = union_all(
        [
            word_lists.stop_words.withColumn("scheme", F.lit("stop")),
            _lexicon_entries(word_lists, methods),
        ]
    )
    return (
        entries.groupBy("scheme", word, "category")
        .agg(
            F.count("*").alias("n_entries"), F.max("vote").cast("double").alias("value")
        )
        .withColumns(
            {
                "is_stop": F.bool_or(F.col("scheme") == "stop").over(
                    Window.partitionBy(word)
                ),
                "matchable": words(word) == F.array(word),
            }
        )
    )


def lexicon_distribution(
    word_lists: WordLists, methods: Sequence[Method] = ALL_METHODS
) -> DataFrame:
    """Count lexicon rows by original category (stage "raw") and by vote (stage "recoded")."""
    category_by_stage = F.create_map(
        F.lit("raw"), F.col("category"), F.lit("recoded"), F.col("vote").cast("string")
    )
    unpivoted = _lexicon_entries(word_lists, methods).select(
        "scheme", F.explode(category_by_stage).alias("stage", "category")
    )
    return count_by(unpivoted, "scheme", "stage", "category")


def lexicon_coverage(
    reviews: DataFrame, word_lists: WordLists, methods: Sequence[Method] = LABEL_METHODS
) -> DataFrame:
    """Return each lexicon's vocabulary size, how many of its words occur, and its coverage of content tokens.

    ``n_neutral_reviews`` counts reviews that have content words but no lexicon match, and so get the neutral score.
    """
    vocabulary = _unfiltered_votes(word_lists, methods).select(
        "word",
        F.col("word").alias("listed_word"),
        *((F.col(f"{method.name}_votes") > 0).alias(method.name) for method in methods),
    )
    # Use grouping sets to aggregate by review and by lexicon word in a single pass over the text.
    token_counts = (
        look_up(
            filter_content_words(explode_words(reviews), word_lists.stop_words),
            vocabulary,
        )
        .groupingSets([["review_id"], ["listed_word"]], "review_id", "listed_word")
        .agg(
            (F.grouping("review_id") == 0).alias("is_review"),
            F.count("*").alias("n_tokens"),
            *(F.count_if(method.name).alias(method.name) for method in methods),
        )
    )
    is_review = F.col("is_review")

    def build_coverage_metrics(method: Method) -> dict[str, object]:
        n_matched = F.col(method.name)
        return {
            "lexicon": method.name,
            "n_used": F.count_if(~is_review & (n_matched > 0)),
            "n_tokens": total("n_tokens", is_review),
            "n_matched": total(n_matched, is_review),
            "coverage": safe_divide(
                total(n_matched, is_review), total("n_tokens", is_review)
            ),
            "n_neutral_reviews": F.count_if(is_review & (n_matched == 0)),
        }

    lexicon_sizes = aggregate_to_rows(
        vocabulary,
        ({"lexicon": m.name, "n_known": F.count_if(m.name)} for m in methods),
    )
    return lexicon_sizes.join(
        aggregate_to_rows(token_counts, map(build_coverage_metrics, methods)), "lexicon"
    )


def unmatched_frequent_words(
    reviews: DataFrame,
    word_lists: WordLists,
    methods: Sequence[Method] = LABEL_METHODS,
    limit: int = N_UNMATCHED_WORDS,
) -> DataFrame:
    """Return the top out-of-vocabulary content words by review count, with the mean rating of those reviews.

    Words with an unusual mean rating are candidates for a lexicon, and the rest for the stop list.
    """
    known_words = union_all(
        [
            word_lists.stop_words,
            *(word_lists.lexicon(method).select("word") for method in methods),
        ]
    )
    word_stats = (
        filter_content_words(explode_words_with_first_flag(reviews), known_words)
        .groupBy("word")
        .agg(
            F.count_if("is_first").alias("n_reviews"),
            F.count("*").alias("n_occurrences"),
            F.avg(F.when(F.col("is_first"), F.col("rating"))).alias("mean_rating"),
        )
    )
    return top_n(word_stats, [F.desc("n_reviews"), "word"], limit).select(
        "word", "place", *word_stats.columns[1:]
    )


def lexicon_conflicts(
    reviews: DataFrame, word_lists: WordLists, methods: Sequence[Method] = LABEL_METHODS
) -> DataFrame:
    """Return words with both positive and negative votes, within or across lexicons, and their occurrence counts."""
    n_votes = sum(F.col(f"{method.name}_votes") for method in methods)
    n_positive = sum(F.col(f"{method.name}_points") for method in methods)
    conflicts = (
        _unfiltered_votes(word_lists, methods)
        .filter((n_positive > 0) & (n_positive < n_votes))
        .select(
            "word",
            *(
                safe_divide(f"{m.name}_points", f"{m.name}_votes").alias(
                    f"{m.name}_mean"
                )
                for m in methods
            ),
        )
    )
    content_words = filter_content_words(
        conflicts.select("word"), word_lists.stop_words
    )
    occurrence_counts = count_by(
        look_up(explode_words(reviews), content_words, "left_semi"), "word"
    )
    return conflicts.join(occurrence_counts, "word", "left").select(
        *conflicts.columns, null_to_zero("n").alias("n_occurrences")
    )


def sentiment_words_by_rating(
    reviews: DataFrame,
    word_lists: WordLists,
    method: Method = POLARITY,
    limit: int = WORDS_PER_RATING,
) -> DataFrame:
    """Return the top words by positive and by negative votes for each rating, with their ``share`` of those votes."""
    matches = look_up(
        explode_words(reviews), get_voting_words(word_lists, method), "inner"
    )
    counts_by_polarity = F.array(F.sum("n_votes") - F.sum("points"), F.sum("points"))
    votes = (
        matches.groupBy("rating", "word")
        .agg(counts_by_polarity.alias("sides"))
        .select("rating", "word", F.posexplode("sides").alias("vote", "n_votes"))
        .filter(F.col("n_votes") > 0)
        .withColumn(
            "share",
            safe_divide(
                "n_votes", F.sum("n_votes").over(Window.partitionBy("rating", "vote"))
            ),
        )
    )
    top_words = top_per_group(
        votes, ["rating", "vote"], [F.desc("n_votes"), "word"], limit
    )
    return top_words.select("rating", "vote", "word", "place", "n_votes", "share")


def emotion_profile_by_rating(reviews: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return, for each rating, every emotion's share of lexicon matches and the share of reviews that express it."""
    entries = filter_content_words(
        word_lists.lexicon(EMOTION).dropna(subset="sentiment"), word_lists.stop_words
    )
    matches = look_up(
        explode_words(reviews), count_by(entries, "word", "sentiment"), "inner"
    )
    per_review = matches.groupBy("review_id", "rating", "sentiment").agg(
        F.sum("n").alias("n")
    )
    profile = per_review.groupBy("rating", "sentiment").agg(
        F.sum("n").alias("n_matches"), F.count("*").alias("n_reviews")
    )
    per_rating = count_by(reviews, F.col("rating").alias("counted_rating"))
    return profile.join(
        per_rating, F.col("rating").eqNullSafe(F.col("counted_rating"))
    ).select(
        *profile.columns,
        safe_divide(
            "n_matches", F.sum("n_matches").over(Window.partitionBy("rating"))
        ).alias("match_share"),
        safe_divide("n_reviews", "n").alias("review_share"),
    )


def _unfiltered_votes(word_lists: WordLists, methods: Sequence[Method]) -> DataFrame:
    """Build the vote lookup without dropping numbers, so audits also count entries that a method never matches."""
    return build_vote_lookup(
        word_lists, [replace(method, drop_numbers=False) for method in methods]
    )


def _lexicon_entries(word_lists: WordLists, methods: Sequence[Method]) -> DataFrame:
    return union_all(
        word_lists.recoded(method).select(
            F.lit(method.name).alias("scheme"),
            "word",
            F.col(method.category).cast("string").alias("category"),
            "vote",
        )
        for method in methods
    )
