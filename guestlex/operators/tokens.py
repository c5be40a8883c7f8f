"""Tokenization of review text into long format: one row per token.

Each tokenizer replaces the ``review`` column with ``word`` and passes all other columns through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlex.functions import text
from guestlex.operators.layout import fits_broadcast, has_small_files, spread

# Salt factor: a word list too large to broadcast is replicated this many times to spread hot keys across tasks.
_LIST_COPIES = 32


def strip_links(reviews: DataFrame, prefix: str) -> DataFrame:
    """Remove short links starting with ``prefix`` and every ``&amp;``, counting both in ``n_removed``.

    Otherwise they would produce noise tokens such as "https" and "amp".
    """
    review = F.col("review")
    pattern = text.build_link_pattern(prefix)
    # Most reviews contain neither, and a substring check is much cheaper than the regex.
    needs_cleaning = review.contains(prefix) | review.contains(text.ESCAPED_AMPERSAND)
    return reviews.withColumns(
        {
            "review": F.when(
                needs_cleaning, F.regexp_replace(review, pattern, "")
            ).otherwise(review),
            "n_removed": F.when(
                needs_cleaning, F.regexp_count(review, F.lit(pattern))
            ).otherwise(0),
        }
    )


def tokenize(reviews: DataFrame) -> DataFrame:
    """Return one row per token with its zero-based position ``pos``. Reviews with no words produce no rows."""
    return _explode_reviews(
        reviews, F.posexplode(text.words("review")).alias("pos", "word")
    )


def tokenize_in_context(reviews: DataFrame) -> DataFrame:
    """Return the rows of :func:`tokenize`, each with the review's full token array in ``words``.

    Extract the neighbouring tokens and drop the array before any join or shuffle, which would copy it.
    """
    return _explode_with_context(reviews, text.words("review"))


def explode_words(reviews: DataFrame) -> DataFrame:
    """Return one row per token, without positions, for bag-of-words counts.

    Rows with a null ``word`` are padding. Every review has at least one, so grouping by review
    retains every review regardless of which words have been filtered out.
    """
    padded_tokens = text.split_raw_tokens(F.concat("review", F.lit(" ")))
    tokens = _explode_reviews(reviews, F.explode_outer(padded_tokens).alias("word"))
    return tokens.withColumn("word", F.when(F.col("word") != "", F.col("word")))


def explode_words_with_first_flag(reviews: DataFrame) -> DataFrame:
    """Return one row per token, with ``is_first`` true for one occurrence of each word per review.

    Counting the flagged rows gives document frequency without shuffling (review, word) pairs.
    """
    return (
        _explode_with_context(reviews, F.sort_array(text.split_raw_tokens("review")))
        .withColumn(
            "is_first", ~F.col("word").eqNullSafe(F.get("words", F.col("pos") - 1))
        )
        .drop("words", "pos")
    )


def tokenize_by_separator(
    reviews: DataFrame, stop_words: DataFrame, separator: str = text.HASHTAG_SEPARATOR
) -> DataFrame:
    """Split reviews into content words on a custom separator pattern; the default keeps hashtags and handles.

    Leading apostrophes are stripped after stop word removal, so a quoted stop word is kept.
    """
    tokens = _explode_reviews(
        reviews, F.posexplode(text.split_at("review", separator)).alias("pos", "word")
    )
    return filter_content_words(tokens, stop_words).withColumn(
        "word", text.strip_leading_apostrophe(F.col("word"))
    )


def filter_content_words(
    tokens: DataFrame, stop_words: DataFrame, drop_numbers: bool = True
) -> DataFrame:
    """Drop padding rows, stop words and, if ``drop_numbers`` is set, all-digit tokens. Duplicates are kept."""
    word = F.col("word")
    is_valid_token = ~text.is_number(word) if drop_numbers else word.isNotNull()
    return look_up(tokens, stop_words.select("word"), "left_anti").filter(
        is_valid_token
    )


def look_up(tokens: DataFrame, entries: DataFrame, how: str = "left") -> DataFrame:
    """Join tokens to word list entries on an exact ``word`` match.

    The join key is a 64-bit hash, which Spark probes much faster than a string. The ``between``
    predicate guards against hash collisions without adding the string to the join key.
    """
    word, entry = F.col("word"), F.col("entry")
    join_condition = (F.xxhash64(word) == F.xxhash64(entry)) & word.between(
        entry, entry
    )
    entries = entries.withColumnRenamed("word", "entry")
    if has_small_files(entries) or fits_broadcast(entries):
        return tokens.join(F.broadcast(entries), join_condition, how).drop("entry")
    salted = tokens.withColumn("salt", F.spark_partition_id() % _LIST_COPIES)
    replicated = entries.withColumn("copy", F.explode(F.lit(list(range(_LIST_COPIES)))))
    return salted.join(
        replicated, join_condition & (F.col("salt") == F.col("copy")), how
    ).drop("entry", "salt", "copy")


def _explode_reviews(reviews: DataFrame, generator: Column) -> DataFrame:
    return spread(reviews).select(
        *(name for name in reviews.columns if name != "review"), generator
    )


def _explode_with_context(reviews: DataFrame, words: Column) -> DataFrame:
    # Use an outer explode: for a plain one, Spark infers a non-empty filter that tokenizes the text a second time.
    with_words = _explode_reviews(reviews, words.alias("words"))
    return with_words.select(
        "*", F.posexplode_outer("words").alias("pos", "word")
    ).filter(F.col("word") != "")
