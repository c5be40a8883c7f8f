"""Tokenization of review text."""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character other than a letter, mark, digit or underscore. The first class is logically
# redundant; it is a fast path that avoids a Unicode table lookup for the most common characters.
_NON_WORD_CHAR = r"[[^ abcdefghijklmnopqrstuvwxyz]&&[^\p{L}\p{M}\p{Nd}_]]"
# Punctuation inside a token, as in "didn't" and "1,200.50". The {1,2} lets Java's lookbehind
# step back over a UTF-16 surrogate pair.
_MID_WORD_PUNCTUATION = r"(?=\p{L})(?<=[\p{L}\p{M}]{1,2}['’.])"
_MID_NUMBER_PUNCTUATION = r"(?=\p{Nd})(?<=\p{Nd}{1,2}['’.,;])"
_WORD_BREAK = (
    f"{_NON_WORD_CHAR}(?: |(?!{_MID_WORD_PUNCTUATION})(?!{_MID_NUMBER_PUNCTUATION}))"
)
# A full stop ends a sentence only when it is not inside a token.
_SENTENCE_END = rf"[\n!?…]|\.(?!{_MID_WORD_PUNCTUATION})(?!{_MID_NUMBER_PUNCTUATION})"

# Words and suffixes that negate the following word.
NEGATIONS = ("not", "no", "never")
NEGATION_SUFFIXES = ("n't", "n’t")

ESCAPED_AMPERSAND = "&amp;"

# Matches any character except letters, marks, digits, #, @ and the ASCII apostrophe.
HASHTAG_SEPARATOR = r"[^\p{L}\p{M}\p{Nd}#@']"


def split_raw_tokens(text: Column | str) -> Column:
    """Tokenize ``text`` like :func:`words`, but without removing empty strings.

    Replacing punctuation with spaces and splitting on them is much faster than extracting every
    word with a regex, since a text has far fewer punctuation marks than words.
    """
    return F.split(_replace_punctuation_with_spaces(text), " ")


def words(text: Column | str) -> Column:
    """Tokenize ``text`` into lowercase words: maximal runs of letters, marks, digits and underscores.

    A token may contain an apostrophe or full stop between letters, and an apostrophe, full stop,
    comma or semicolon between digits. All other characters are delimiters, including hyphens.
    """
    return F.array_remove(split_raw_tokens(text), "")


def split_sentences(text: Column | str) -> Column:
    """Split ``text`` into non-empty sentences, each normalized to its :func:`words` joined by single spaces.

    A line feed, full stop, exclamation or question mark, or ellipsis between two words ends a sentence.
    """
    sentences = F.split(F.lower(text), _SENTENCE_END)
    return F.array_remove(
        F.transform(sentences, lambda sentence: F.array_join(words(sentence), " ")), ""
    )


def words_marking_negated(text: Column | str) -> Column:
    """Tokenize like :func:`words`, prefixing "¬" to each word that directly follows a negation."""
    word_pattern = "|".join(NEGATIONS)
    suffix_pattern = "|".join(NEGATION_SUFFIXES)
    # A lookahead on the first letter skips the slower alternation at most positions.
    first_letters = "".join(
        sorted({negation[0] for negation in NEGATIONS + NEGATION_SUFFIXES})
    )
    negation_pattern = (
        rf"(?=[{first_letters}])(?:(?<!\S)(?:{word_pattern})|{suffix_pattern}) ++(?=\S)"
    )
    return F.array_remove(
        F.split(
            F.regexp_replace(
                _replace_punctuation_with_spaces(text), negation_pattern, "$0¬"
            ),
            " ",
        ),
        "",
    )


def has_word(text: Column) -> Column:
    """Return whether ``text`` contains at least one word, as defined by :func:`words`."""
    return text.rlike(r"[\p{L}\p{M}\p{Nd}_]")


def split_at(text: Column | str, separator: str) -> Column:
    """Lowercase ``text``, split it on the regex ``separator`` and drop empty tokens."""
    return F.array_remove(F.split(F.lower(text), separator), "")


def is_number(word: Column) -> Column:
    """Return whether ``word`` is all decimal digits, in any script: "101" is, "4th" and "3.5" are not."""
    # Most words start with a-z, and a range check rules them out faster than a failed regex match.
    return ~word.between("a", "{") & word.rlike(r"^\p{Nd}+\z")


def is_negation(word: Column) -> Column:
    """Return whether ``word`` is a negation word or ends with a negation suffix."""
    return reduce(
        or_,
        (word.endswith(suffix) for suffix in NEGATION_SUFFIXES),
        word.isin(*NEGATIONS),
    )


def neighbours(tokens: Column | str, pos: Column, window_size: int) -> Column:
    """Return the ``window_size`` tokens on each side of ``pos``, with null for out-of-bounds positions."""
    return F.array(
        *(
            F.get(tokens, pos + offset)
            for offset in range(-window_size, window_size + 1)
            if offset
        )
    )


def build_link_pattern(prefix: str) -> str:
    """Build a regex matching escaped ampersands and short links that start with ``prefix``."""
    return re.escape(prefix) + r"[A-Za-z\p{Nd}]+|" + ESCAPED_AMPERSAND


def strip_leading_apostrophe(word: Column) -> Column:
    """Remove at most one leading ASCII apostrophe from ``word``."""
    return F.when(word.startswith("'"), F.substr(word, F.lit(2))).otherwise(word)


def _replace_punctuation_with_spaces(text: Column | str) -> Column:
    return F.regexp_replace(F.lower(text), _WORD_BREAK, " ")
