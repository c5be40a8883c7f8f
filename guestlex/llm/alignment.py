"""Batched Smith-Waterman local alignment of word sequences."""

from collections.abc import Sequence

import numpy as np

from guestlex.llm.arrays import chunk_by_size

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its score in the high bits and its start column in the low bits, so a single max selects both.
_SCORE_UNIT = 1 << 32
_CELLS_PER_BATCH = 1 << 14


def compute_local_alignments(
    patterns: Sequence[np.ndarray], texts: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the best local alignment of each pair of word hash sequences: score, start and exclusive end in the text."""
    alignments = np.zeros((len(texts), 3), np.int64)
    widths = np.array([len(text) + 1 for text in texts], np.int64)
    order = np.argsort(-widths)
    for start, count in chunk_by_size(widths[order], _CELLS_PER_BATCH):
        batch_indices = order[start : start + count]
        # Pad patterns and texts with different values so that padding never matches.
        padded_patterns = _pad_sequences([patterns[i] for i in batch_indices], filler=0)
        alignments[batch_indices] = _align_batch(
            padded_patterns, _pad_sequences([texts[i] for i in batch_indices], filler=1)
        )
    return alignments


def _pad_sequences(sequences: list[np.ndarray], filler: int) -> np.ndarray:
    lengths = np.array([len(sequence) for sequence in sequences])
    padded = np.full((len(sequences), lengths.max()), filler, np.uint64)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = np.concatenate(sequences)
    return padded


def _align_batch(patterns: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Fill the scoring matrices of all pairs one pattern word at a time, keeping only the current row."""
    columns = np.arange(texts.shape[1] + 1)
    gap_penalties = columns * GAP * _SCORE_UNIT
    row = np.tile(columns, (len(texts), 1))
    best = row.copy()
    for words in patterns.T:
        diagonal = row[:, :-1] + np.where(
            texts == words[:, None], MATCH * _SCORE_UNIT, MISMATCH * _SCORE_UNIT
        )
        row = np.maximum(row + GAP * _SCORE_UNIT, columns)
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        # The gap penalty is linear, so the best horizontal gap reduces to a running maximum.
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        np.maximum(best, row, out=best)
    ends = (best // _SCORE_UNIT).argmax(axis=1)
    return np.column_stack(
        [*divmod(best[np.arange(len(texts)), ends], _SCORE_UNIT), ends]
    )
