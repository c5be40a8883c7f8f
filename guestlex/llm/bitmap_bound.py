"""Bitmap filter that prunes most candidate pairs in a set similarity join (Sandes, Teodoro and Melo, 2020).

Each element of a set flips one bit of its bitmap. The Hamming distance between two bitmaps is therefore
a lower bound on the size of the sets' symmetric difference, so pairs with distant bitmaps cannot be similar.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from guestlex.llm import arrays

# Unrelated bitmaps differ in half their bits. With this many bits per allowed difference, they far exceed the bound.
_BITS_PER_DIFFERENCE = 4
_PAIR_BATCH_SIZE = 1 << 16


class Bitmaps(NamedTuple):
    """Bitmaps for a batch of sets: one row of 64-bit ``words`` per set, plus the set ``sizes``."""

    words: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls,
        keys: np.ndarray,
        sizes: np.ndarray,
        typical_size: float,
        threshold: Fraction,
    ) -> "Bitmaps":
        """Build bitmaps from concatenated sets of hashed ``keys``. Only those with the same ``typical_size`` are comparable."""
        n_bits = 64 * (
            int(_BITS_PER_DIFFERENCE * typical_size * (1 / threshold - 1)) // 64 + 2
        )
        flip_counts = np.zeros(len(sizes) * n_bits, np.uint8)
        np.add.at(
            flip_counts,
            arrays.lengths_to_segment_ids(sizes) * n_bits
            + (keys % np.uint64(n_bits)).view(np.int64),
            np.uint8(1),
        )
        return cls(
            np.packbits(flip_counts & 1).view(np.uint64).reshape(len(sizes), -1), sizes
        )

    def may_link(
        self, rows: np.ndarray, columns: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of the set indices ``rows``, each with a mask of the sets in ``columns`` that may be similar."""
        column_words = np.ascontiguousarray(self.words[columns].T)
        distance_budgets = self.sizes * float((1 - threshold) / (1 + threshold)) + 1e-6
        batch_size = max(_PAIR_BATCH_SIZE // max(len(columns), 1), 1)
        for start in range(0, len(rows), batch_size):
            batch = rows[start : start + batch_size]
            distances = np.zeros((len(batch), len(columns)), np.int32)
            for left, right in zip(self.words[batch].T, column_words, strict=True):
                distances += np.bitwise_count(left[:, None] ^ right)
            yield batch, distances <= distance_budgets[batch, None] + distance_budgets[
                columns
            ]
