"""Find out-of-lexicon words that are distributionally similar to positive or negative lexicon words.

Each word is represented by the distribution of opinion words in its context window. Similarity is the
Bhattacharyya coefficient of two distributions: the cosine similarity of their square roots.
Words are compared with one pooled vector per class rather than pairwise, so the cost is linear
in the corpus size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guestlex.functions.columns import total
from guestlex.functions.text import neighbours
from guestlex.methods import POLARITY
from guestlex.operators.layout import broadcast_if_small
from guestlex.operators.reports import count_by, top_per_group
from guestlex.operators.scoring import get_voting_words
from guestlex.operators.tokens import filter_content_words, look_up, tokenize_in_context
from guestlex.sources.word_lists import WordLists
from guestlex.storage import checkpoint, stage

CONTEXT_WINDOW = 5
MIN_CONTEXTS = 20
CANDIDATES_PER_CLASS = 50


def find_similar_word_candidates(
    reviews: DataFrame,
    word_lists: WordLists,
    per_class: int = CANDIDATES_PER_CLASS,
    window_size: int = CONTEXT_WINDOW,
    min_contexts: int = MIN_CONTEXTS,
) -> DataFrame:
    """Return up to ``per_class`` out-of-lexicon words per ``sentiment``, ranked by margin. Ratings are not used.

    ``similarity`` is the word's similarity to that class and ``margin`` is the difference from the other class.
    ``n_contexts`` counts the opinion words seen within ``window_size`` tokens of it, and ``nearest_word`` is
    the most similar lexicon word in the class.
    """
    points = F.col("points")
    n_votes = F.col("n_votes")
    sentiment = F.when(points == n_votes, "positive").when(points == 0, "negative")
    opinion_words = (
        get_voting_words(word_lists, POLARITY)
        .select("word", sentiment.alias("sentiment"))
        .dropna()
    )
    word_vectors = stage(
        look_up(
            _normalize_vectors(
                _count_contexts(reviews, word_lists, opinion_words, window_size), "word"
            ),
            opinion_words,
        )
    )

    labelled_vectors = word_vectors.dropna(subset="sentiment")
    class_vectors = _normalize_vectors(
        labelled_vectors.groupBy("sentiment", "context").agg(F.sum("n").alias("n")),
        "sentiment",
    )
    class_vectors = checkpoint(
        class_vectors.groupBy("context")
        .pivot("sentiment", ["positive", "negative"])
        .max("component")
    )

    unlabelled_vectors = look_up(
        word_vectors.drop("sentiment"),
        word_lists.lexicon(POLARITY).select("word"),
        "left_anti",
    )
    positive = F.col("positive")
    negative = F.col("negative")
    similarities = (
        unlabelled_vectors.filter(F.col("n_contexts") >= min_contexts)
        .join(broadcast_if_small(class_vectors), "context")
        .groupBy("word", "n_contexts")
        .agg(
            *(
                total(F.col("component") * F.col(name)).alias(name)
                for name in ("positive", "negative")
            )
        )
        .filter(positive != negative)
        .select(
            "word",
            F.when(positive > negative, "positive")
            .otherwise("negative")
            .alias("sentiment"),
            F.greatest(positive, negative).alias("similarity"),
            F.abs(positive - negative).alias("margin"),
            "n_contexts",
        )
    )
    candidates = checkpoint(
        top_per_group(
            similarities, ["sentiment"], [F.desc("margin"), "word"], per_class
        )
    )
    return candidates.join(
        _find_nearest_lexicon_words(candidates, word_vectors), "word", "left"
    ).select(
        "sentiment",
        "place",
        "word",
        "similarity",
        "margin",
        "n_contexts",
        "nearest_word",
    )


def _count_contexts(
    reviews: DataFrame,
    word_lists: WordLists,
    opinion_words: DataFrame,
    window_size: int,
) -> DataFrame:
    """Count co-occurrences (``n``) of each content ``word`` with each nearby opinion word (``context``)."""
    tokens = tokenize_in_context(reviews).select(
        "word", neighbours("words", F.col("pos"), window_size).alias("neighbours")
    )
    pairs = look_up(tokens, opinion_words, "left_semi").select(
        F.col("word").alias("context"), F.explode_outer("neighbours").alias("word")
    )
    content_pairs = filter_content_words(pairs, word_lists.stop_words)
    return count_by(
        content_pairs.filter(F.col("word") != F.col("context")), "word", "context"
    )


def _normalize_vectors(counts: DataFrame, key_col: str) -> DataFrame:
    """Convert the context counts for each ``key_col`` value to a unit vector of square-root frequencies.

    Each key has at most one row per lexicon word, so window partitions stay small even for the most frequent word.
    """
    n_contexts = F.sum("n").over(Window.partitionBy(key_col))
    return counts.withColumns(
        {"n_contexts": n_contexts, "component": F.sqrt(F.col("n") / n_contexts)}
    )


def _find_nearest_lexicon_words(
    candidates: DataFrame, word_vectors: DataFrame
) -> DataFrame:
    """Find the most similar lexicon word of the same class for each candidate.

    The join size is bounded by the number of candidates and the lexicon size, regardless of data volume.
    """
    lexicon_vectors = word_vectors.dropna(subset="sentiment").withColumnsRenamed(
        {"word": "nearest_word", "component": "other"}
    )
    similarities = (
        word_vectors.select("word", "context", "component")
        .join(broadcast_if_small(candidates.select("word", "sentiment")), "word")
        .join(lexicon_vectors, ["sentiment", "context"])
        .groupBy("word", "nearest_word")
        .agg(F.sum(F.col("component") * F.col("other")).alias("overlap"))
    )
    return top_per_group(
        similarities, ["word"], [F.desc("overlap"), "nearest_word"], 1
    ).select("word", "nearest_word")
