"""T-occurrence search over posting lists using DivideSkip (Li, Lu and Lu, 2008)."""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

from guestlex.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

# The paper's coefficient for the cost of a binary search probe relative to a merge step.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each term to a sorted posting list of the ids of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self._n_sets = len(sets)
        self._terms, term_ids, lengths = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        self._offsets = lengths_to_offsets(lengths)
        # Posting lists are concatenated, each offset by a per-term base, so one binary search can probe any of them.
        self._postings = np.sort(
            term_ids * self._n_sets
            + lengths_to_segment_ids([len(terms) for terms in sets])
        )

    def search(
        self, query: np.ndarray, min_overlaps: np.ndarray, eligible: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for each ``eligible`` set whose overlap with the query meets ``min_overlaps``.

        Posting lists are split into short and long ones. A set that reaches the threshold must appear in
        enough short lists, so only those are merged, and the long lists are probed for each candidate.
        """
        positions = np.searchsorted(self._terms[:-1], query)
        term_ids = positions[self._terms[positions] == query]
        eligible = eligible & (min_overlaps <= len(term_ids))
        if not eligible.any():
            return
        threshold = int(min_overlaps[eligible].min())
        lengths = self._offsets[term_ids + 1] - self._offsets[term_ids]
        n_long = min(
            threshold - 1, int(threshold / (_PROBE_COST * math.log2(lengths.max()) + 1))
        )
        short, long = np.split(np.argsort(lengths), [len(term_ids) - n_long])
        bases = np.sort(term_ids[long]) * self._n_sets
        for set_id, overlap in merge_skip(
            self._lists(term_ids[short], lengths[short], eligible), threshold - n_long
        ):
            probes = bases + set_id
            overlap += np.count_nonzero(
                self._postings[np.searchsorted(self._postings[:-1], probes)] == probes
            )
            if overlap >= min_overlaps[set_id]:
                yield set_id, int(overlap)

    def _lists(
        self, term_ids: np.ndarray, lengths: np.ndarray, eligible: np.ndarray
    ) -> list[list[int]]:
        set_ids = (
            self._postings[concat_ranges(self._offsets[term_ids], lengths)]
            % self._n_sets
        )
        eligible_idx = np.flatnonzero(eligible[set_ids])
        offsets, set_ids = (
            np.searchsorted(eligible_idx, lengths_to_offsets(lengths)).tolist(),
            set_ids[eligible_idx].tolist(),
        )
        return [
            set_ids[start:end] for start, end in zip(offsets, offsets[1:], strict=False)
        ]


def merge_skip(
    posting_lists: Sequence[Sequence[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(id, count)`` in ascending order for each id found in at least ``threshold`` of the sorted lists."""
    heap = [
        (postings[0], index) for index, postings in enumerate(posting_lists) if postings
    ]
    heapq.heapify(heap)
    while len(heap) >= threshold:
        min_id, popped = heap[0][0], []
        while heap and heap[0][0] == min_id:
            popped.append(heapq.heappop(heap)[1])
        if len(popped) >= threshold:
            yield min_id, len(popped)
            target = min_id + 1
        else:
            # Fewer than `threshold` lists cannot produce a match, so advance them to the head of the next list.
            popped.extend(
                heapq.heappop(heap)[1] for _ in range(threshold - 1 - len(popped))
            )
            target = heap[0][0]
        for index in popped:
            position = bisect_left(posting_lists[index], target)
            if position < len(posting_lists[index]):
                heapq.heappush(heap, (posting_lists[index][position], index))
