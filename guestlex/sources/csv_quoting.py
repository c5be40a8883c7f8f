"""Quote-aware detection of field and record boundaries in CSV exports.

A quote opens a quoted field only at the start of the field, after optional spaces and tabs. Within it, a doubled
quote is an escaped quote and a single one closes the field. Other quotes, as in ``5" screen``, are literal,
as are backslashes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

PADDING_CHARS = " \t"

# Spark regex. Possessive quantifiers avoid a stack overflow on long fields.
_FIELD_AND_COMMA = r'((?:[ \t]*+"(?:[^"]++|"")*+")?+[^,]*+),'

# Arrow regexes, which run in linear time. They are unambiguous, so each line has only one possible parse.
_QUOTED_TEXT = r'(?:[^"]|"")*'
_OPEN_QUOTED_FIELD = rf'[ \t]*"{_QUOTED_TEXT}'
_CLOSING_QUOTE = r'"(?:[^",][^,]*)?'
_UNQUOTED_FIELD = r'[ \t]*(?:[^", \t][^,]*)?'
_UNTERMINATED_RECORD = rf"(?:(?:{_OPEN_QUOTED_FIELD}{_CLOSING_QUOTE}|{_UNQUOTED_FIELD}),)*{_OPEN_QUOTED_FIELD}"
# Match lines that end inside quotes, given that they start outside or inside quotes, respectively.
_ENDS_IN_QUOTES_PATTERNS = (
    rf"^{_UNTERMINATED_RECORD}$",
    rf"^{_QUOTED_TEXT}(?:{_CLOSING_QUOTE},{_UNTERMINATED_RECORD})?$",
)
_BLANK_LINE = r"^[ \t\r]*$"


class LineParseState(NamedTuple):
    """Per-line parser state, given an assumed quote state at the start of each chunk of lines."""

    begins_inside: np.ndarray
    ends_inside: np.ndarray
    is_skipped: np.ndarray
    n_begun: np.ndarray


def split_fields(record: Column) -> Column:
    """Split a complete record into raw fields, preserving quotes and padding."""
    return F.regexp_extract_all(
        F.concat(F.rtrim(record, F.lit("\r")), F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )


def field_text(field: Column) -> Column:
    """Unquote a raw field and trim spaces and tabs both outside and inside the quotes.

    No other characters are trimmed. A field with trailing text after its closing quote keeps its quotes.
    """
    trimmed = F.btrim(field, F.lit(PADDING_CHARS))
    unquoted = F.replace(
        trimmed.substr(F.lit(2), F.length(trimmed) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        trimmed.like('"%"'), F.btrim(unquoted, F.lit(PADDING_CHARS))
    ).otherwise(trimmed)


def parse_speculatively(
    lines: pa.Array, is_chunk_start: np.ndarray, single_line: bool = False
) -> tuple[LineParseState, LineParseState]:
    """Track quote state through chunks of ``lines``, assuming each starts outside quotes and then inside quotes.

    ``is_chunk_start`` marks the first line of each chunk. Outside quotes, blank lines are skipped and any
    other line starts a record; ``n_begun`` is the running count of records started in the chunk.

    Each line preserves the incoming quote state, toggles it, or resets it to a fixed value.
    The state is therefore determined by the parity of the toggles since the last reset. Nearly every
    line with a quoted field is a reset, so the two parses converge quickly.
    """
    if single_line:
        end_states = np.zeros((2, len(lines)), bool)
    else:
        end_states = np.stack(
            [_match_regex(lines, pattern) for pattern in _ENDS_IN_QUOTES_PATTERNS]
        )
    is_blank = _match_regex(lines, _BLANK_LINE)
    is_reset = is_chunk_start | (end_states[0] == end_states[1])

    def parse_lines(starts_in_quotes: bool) -> LineParseState:
        ends_inside = (
            _segmented_cumsum(
                np.where(
                    is_chunk_start, end_states[int(starts_in_quotes)], end_states[0]
                ),
                is_reset,
            )
            % 2
            == 1
        )
        begins_inside = np.where(
            is_chunk_start, starts_in_quotes, np.roll(ends_inside, 1)
        )
        n_records_started = _segmented_cumsum(
            ~begins_inside & ~is_blank, is_chunk_start
        )
        return LineParseState(
            begins_inside, ends_inside, ~begins_inside & is_blank, n_records_started
        )

    return parse_lines(False), parse_lines(True)


def _match_regex(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _segmented_cumsum(values: np.ndarray, is_segment_start: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``values``, resetting wherever ``is_segment_start`` is true."""
    cumulative_sums = np.cumsum(values)
    return cumulative_sums - np.maximum.accumulate(
        np.where(is_segment_start, cumulative_sums - values, 0)
    )
