"""Vectorized tokenization and 64-bit hashing of words and word n-grams for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from guestlex.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    find_true_runs,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenSpans(NamedTuple):
    """Tokens of a batch of texts, stored as byte spans of ``data`` with per-text token offsets."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)

    def spelled(self) -> pa.Array:
        """Return the tokens as a binary column."""
        boundaries = np.column_stack([self.starts, self.starts + self.lengths]).ravel()
        tokens_and_gaps = pack_binary(self.data, np.append(boundaries, len(self.data)))
        return tokens_and_gaps.take(np.arange(0, len(boundaries), 2))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of the data."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span."""
    blocks = sliding_uint64(data)
    hashes = (
        mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) >> 3
        block_offsets = concat_ranges(1, counts) << 3
        block_sizes = np.minimum(
            np.repeat(lengths[long_spans], counts) - block_offsets, 8
        )
        tail_blocks = (
            blocks[np.repeat(starts[long_spans], counts) + block_offsets]
            & _LOW_BYTE_MASKS[block_sizes]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(mix64(tail_blocks) + block_offsets.view(np.uint64)),
            lengths_to_offsets(counts)[:-1],
        )
    return hashes


def hash_values(column: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each value in a string or binary column."""
    data, offsets = flatten_bytes(column)
    return hash_spans(data, offsets[:-1], np.diff(offsets)).view(np.int64)


def tokenize_whitespace(texts: pa.Array) -> TokenSpans:
    """Split texts on ASCII whitespace, lowercasing A-Z."""
    data, offsets = _flatten_with_separators(pc.ascii_lower(texts))
    return _build_token_spans(
        data, offsets, (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )


def tokenize_search_terms(texts: pa.Array) -> TokenSpans:
    """Split texts into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A-Z."""
    data, offsets = _flatten_with_separators(pc.ascii_lower(texts))
    return _build_token_spans(data, offsets, _is_alphanumeric(data))


def tokenize_alphanumeric(texts: pa.Array) -> TokenSpans:
    """Split texts into lowercased runs of letters and digits.

    All non-ASCII characters count as letters, except for the symbols and punctuation in
    U+0080-U+00BF, U+2000-U+207F and U+3000-U+303F.
    """
    data, offsets = _flatten_with_separators(pc.utf8_lower(texts))
    in_token = _is_alphanumeric(data)
    lead_positions = np.flatnonzero((data == 0xC2) | (data == 0xE2) | (data == 0xE3))
    prefixes = data[lead_positions].astype(np.int64) << 8 | data[lead_positions + 1]
    symbol_starts = lead_positions[
        (data[lead_positions] == 0xC2) | np.isin(prefixes, (0xE280, 0xE281, 0xE380))
    ]
    in_token[
        concat_ranges(symbol_starts, np.where(data[symbol_starts] == 0xC2, 2, 3))
    ] = False
    return _build_token_spans(data, offsets, in_token)


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's word n-grams in order, and their offsets.

    A text with fewer than ``n`` words produces one n-gram of all its words. A text with no words produces none.
    """
    counts = np.diff(offsets)
    # Pad with zeros between texts so that n-grams do not cross text boundaries.
    starts = offsets[:-1] + np.arange(len(counts)) * (n - 1)
    size = len(hashes) + len(counts) * (n - 1)
    padded = np.zeros(size + n - 1, np.uint64)
    padded[concat_ranges(starts, counts)] = hashes
    ngrams = mix64(padded[:size])
    for shift in range(1, n):
        ngrams = mix64(ngrams + padded[shift : shift + size])
    counts = np.maximum(counts - n + 1, counts > 0)
    return ngrams[concat_ranges(starts, counts)], lengths_to_offsets(counts)


def deduplicate_per_text(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashes in ascending order, and their offsets."""
    hashes = hashes.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    unique_idx = np.flatnonzero(is_new[:-1])
    return hashes[unique_idx], np.searchsorted(unique_idx, offsets)


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    return (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )


def _flatten_with_separators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten texts to bytes, appending a space to each so that no token crosses a text boundary."""
    return flatten_bytes(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
        )
    )


def _build_token_spans(
    data: np.ndarray, text_offsets: np.ndarray, in_token: np.ndarray
) -> TokenSpans:
    starts, ends = find_true_runs(in_token)
    return TokenSpans(
        data, starts, ends - starts, np.searchsorted(starts, text_offsets)
    )
