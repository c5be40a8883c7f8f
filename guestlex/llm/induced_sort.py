"""Suffix array and longest common prefix (LCP) array construction by external-memory induced sorting.

Based on Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).

A suffix is *L-type* if it is larger than the next one and *S-type* otherwise; an *LMS* (leftmost S-type)
suffix is an S-type suffix preceded by an L-type one. Given the sorted LMS suffixes, an ascending pass over
a priority queue induces the order of the L-type suffixes, and a descending pass that of the S-type ones.
The LMS suffixes are sorted by first running the same two passes to name the LMS substrings, then
recursing on the reduced string of names until it is short or all names are unique.

Each suffix is queued as a tuple of its bucket, its position, its LCP with the adjacent suffix (or its
name), and its preceding symbols, which avoids most random access to the text. Each pass pops all
tuples whose order is already final as one batch.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from guestlex.llm.arrays import row_change_mask
from guestlex.llm.spill import SpillQueue, SpillSpace, SpillArray

MAX_SYMBOLS = (1 << 31) - 1

# Each symbol has two buckets per pass: an even one for induced suffixes, then an odd one for input suffixes.
_BUCKET, _POSITION, _CARRIED, _BEFORE = range(4)
_TUPLE_WIDTH = 4
# Recursion stops once the reduced string fits in this many chunks.
_MAX_IN_MEMORY_CHUNKS = 6


def build_suffix_array(
    symbols: SpillArray, alphabet_size: int, space: SpillSpace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array in chunks, along with the LCP of each suffix and its predecessor.

    ``symbols`` must be less than ``alphabet_size`` and end with a unique 0 sentinel.
    """
    if len(symbols) > MAX_SYMBOLS:
        raise ValueError(f"cannot sort more than {MAX_SYMBOLS} suffixes at once")
    if len(symbols) == 1:
        yield np.zeros(1, np.int64), np.zeros(1, np.int64)
        return
    text = _Text(symbols, alphabet_size, space)
    descending_rows = SpillArray(space, np.int32, 2)
    for rows in _induce_sort(text, _sort_lms_suffixes(text), _LcpTracker):
        descending_rows.append(rows[:, _POSITION : _CARRIED + 1])
    for rows in _lag_column(descending_rows.chunks(backwards=True), column=1):
        yield rows[:, 0].astype(np.int64), rows[:, 1].astype(np.int64)
    descending_rows.discard()


class _Text:
    """A string with its LMS suffixes in text order (``valleys``) and per-symbol counts of each suffix type.

    ``n_falling``, ``n_rising`` and ``n_valleys`` count the L-type, S-type and LMS suffixes by first symbol.
    """

    def __init__(self, symbols: SpillArray, alphabet_size: int, space: SpillSpace):
        self.symbols = symbols
        self.alphabet = alphabet_size
        self.space = space
        self.last = len(symbols) - 1
        self.bits = alphabet_size.bit_length()
        self.mask = (1 << self.bits) - 1
        self._steps_back = np.arange(1, 63 // self.bits + 1)[:, None]
        self._shifts = (self._steps_back - 1) * self.bits
        self.n_falling, self.n_rising, self.n_valleys = (
            space.counters(alphabet_size) for _ in range(3)
        )
        self.valleys = SpillArray(space, np.int64, _TUPLE_WIDTH)
        self._classify()

    def before(self, positions: np.ndarray) -> np.ndarray:
        """Pack as many preceding symbols as fit into one integer per position, with the nearest in the low bits."""
        indexes = positions - self._steps_back
        indexes[indexes < 0] = self.last
        return (self.symbols.take(indexes) << self._shifts).sum(axis=0)

    def by_bucket(self, buckets: np.ndarray) -> np.ndarray:
        """Return a stable argsort of a chunk's buckets. NumPy only uses radix sort for narrow integer types."""
        if self.alphabet < 1 << 15:
            return buckets.astype(np.uint16).argsort(kind="stable")
        return np.sort(buckets << 24 | np.arange(len(buckets))) & 0xFFFFFF

    def common_prefixes(
        self,
        left_positions: np.ndarray,
        right_positions: np.ndarray,
        min_lcps: np.ndarray,
    ) -> np.ndarray:
        """Compute the LCP of each pair of distinct suffixes, starting from the lower bounds in ``min_lcps``."""
        lcps = min_lcps.copy()
        pending = np.arange(len(left_positions))
        window_size = 4
        while len(pending):
            starts = (
                np.stack([left_positions[pending], right_positions[pending]])
                + lcps[pending]
            )
            left, right = self.symbols.take(
                np.minimum(starts[:, :, None] + np.arange(window_size), self.last)
            )
            is_mismatch = np.ones((len(pending), window_size + 1), bool)
            np.not_equal(left, right, out=is_mismatch[:, :-1])
            n_matched = is_mismatch.argmax(axis=1)
            lcps[pending] += n_matched
            pending = pending[n_matched == window_size]
            window_size = min(
                2 * window_size, 4 + 4 * self.space.chunk_rows // (len(pending) + 1)
            )
        return lcps

    def _classify(self) -> None:
        # The type of a run of equal symbols is only known once the next run starts, so carry two runs across chunks.
        starts = np.array([-1])
        values = np.array([-1])
        offset = 0
        for chunk in self.symbols.chunks():
            starts = np.concatenate(
                [starts[-2:], np.arange(offset, offset + len(chunk))]
            )
            values = np.concatenate([values[-2:], chunk])
            offset += len(chunk)
            is_start = row_change_mask(values)
            starts = starts[is_start]
            values = values[is_start]
            run_symbols = values[1:-1]
            lengths = np.diff(starts[1:]).astype(np.int32)
            is_s_type = values[1:-1] < values[2:]
            np.add.at(self.n_rising, run_symbols, lengths * is_s_type)
            np.add.at(self.n_falling, run_symbols, lengths * ~is_s_type)
            lms_runs = np.flatnonzero(is_s_type & (run_symbols < values[:-2]))
            np.add.at(self.n_valleys, run_symbols[lms_runs], np.int32(1))
            self._add_valleys(2 * run_symbols[lms_runs] + 1, starts[lms_runs + 1])
        # The sentinel is never induced. It is an LMS suffix but is counted as L-type so that both passes emit it.
        self.n_falling[0] = 1
        self._add_valleys(np.array([0]), np.array([self.last]))

    def _add_valleys(self, buckets: np.ndarray, positions: np.ndarray) -> None:
        self.valleys.append(
            np.column_stack(
                [buckets, positions, np.zeros_like(positions), self.before(positions)]
            )
        )


class _LmsNameTracker:
    """Tracks names during an induction pass. Suffixes share a name if they match up to their next LMS position."""

    def __init__(self, text: _Text):
        self._previous, self._name = -1, 0

    def settle(self, rows: np.ndarray) -> None:
        keys = rows[:, _BUCKET] << 31 | rows[:, _CARRIED]
        is_new = row_change_mask(keys)
        is_new[0] = keys[0] != self._previous
        rows[:, _CARRIED] = self._name + is_new.cumsum()
        self._previous, self._name = keys[-1], rows[-1, _CARRIED]

    def hand_down(
        self, rows: np.ndarray, sources: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        return rows[sources, _CARRIED]

    @staticmethod
    def turn_around(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        return (rows.copy() for rows in chunks)


class _LcpTracker:
    """Tracks the LCP of each suffix with the previously popped suffix during an induction pass.

    The LCP of two adjacent suffixes in a bucket is one more than that of the suffixes that induced
    them, which is the minimum of the LCP values popped between those two. This range minimum query
    only needs a monotonic stack of the earlier values that no smaller value has followed.
    """

    def __init__(self, text: _Text):
        self._text = text
        self._last_induced = text.space.counters(text.alphabet + 1)
        self._times = np.zeros(1, np.int64)
        self._minima = np.zeros(1, np.int64)
        self._previous = np.full((1, _TUPLE_WIDTH), -2)

    def settle(self, rows: np.ndarray) -> None:
        """Fill in the LCP values at the boundary between each symbol's induced and input suffixes."""
        bucket_starts = (rows[:, _CARRIED] == 0).nonzero()[0]
        prev_rows = rows.take(bucket_starts - 1, axis=0)
        prev_rows[bucket_starts == 0] = self._previous
        at_boundary = prev_rows[:, _BUCKET] >> 1 == rows[bucket_starts, _BUCKET] >> 1
        if len(boundaries := bucket_starts[at_boundary]):
            pair = rows[boundaries, _POSITION], prev_rows[at_boundary, _POSITION]
            rows[boundaries, _CARRIED] = self._text.common_prefixes(
                *pair, np.ones_like(boundaries)
            )
        self._previous = rows[-1:].copy()

    def hand_down(
        self, rows: np.ndarray, sources: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        start_time = self._times[-1] + 1
        stack_size = len(self._times)
        values = np.concatenate([self._minima, rows[:, _CARRIED]])
        symbols, ends = buckets >> 1, stack_size + sources
        group_starts = row_change_mask(symbols).nonzero()[0]
        prev_times = self._last_induced[symbols[group_starts]]
        starts = np.empty_like(ends)
        starts[1:] = ends[:-1] + 1
        starts[group_starts] = self._times.searchsorted(prev_times, "right")
        lcps = _query_range_minima(values, starts, ends) + 1
        lcps[group_starts[prev_times == 0]] = 0
        self._last_induced[symbols] = start_time + sources

        is_suffix_min = row_change_mask(np.minimum.accumulate(values[::-1]))[::-1]
        self._times = np.concatenate(
            [self._times, np.arange(start_time, start_time + len(rows))]
        )[is_suffix_min]
        self._minima = values[is_suffix_min]
        return lcps

    @staticmethod
    def turn_around(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        return _lag_column(chunks, _CARRIED)


def _sort_lms_suffixes(text: _Text) -> Iterator[np.ndarray]:
    """Yield the LMS suffix tuples in sorted order, each holding the LCP with its predecessor."""
    last_position = None
    for indexes, reduced_lcps in _sort_reduced_string(
        *_name_lms_substrings(text), text.space
    ):
        rows = text.valleys.take(indexes)
        positions = rows[:, _POSITION]
        # Equal names imply equal LMS substrings, so only the first differing substring needs to be compared.
        min_lcps = text.valleys.take(indexes + reduced_lcps)[:, _POSITION] - positions
        prev_positions = np.append(
            0 if last_position is None else last_position, positions[:-1]
        )
        rows[:, _CARRIED] = text.common_prefixes(positions, prev_positions, min_lcps)
        last_position = positions[-1]
        yield rows
    text.valleys.discard()


def _name_lms_substrings(text: _Text) -> tuple[SpillArray, int]:
    """Return the names (ranks) of the LMS substrings in text order, and the number of distinct names."""
    by_position = SpillQueue(text.space, text.last // 2 + 1, 1)
    prev_name, n_names = -1, 0
    bucketed_lms = (
        rows.take(text.by_bucket(rows[:, _BUCKET]), axis=0)
        for rows in text.valleys.chunks()
    )
    for rows in _coalesce_chunks(
        _induce_sort(text, bucketed_lms, _LmsNameTracker), text.space.chunk_rows
    ):
        symbols = text.alphabet - (rows[:, _BUCKET] >> 1)
        is_s_type = (rows[:, _BUCKET] & 1 == 0) | (symbols == 0)
        lms_rows = rows.compress(
            is_s_type & (rows[:, _BEFORE] & text.mask > symbols), axis=0
        )
        if len(lms_rows):
            descending_ranks = n_names + np.cumsum(
                np.diff(lms_rows[:, _CARRIED], prepend=prev_name) != 0
            )
            by_position.push(lms_rows[:, _POSITION] // 2, descending_ranks[:, None])
            prev_name = lms_rows[-1, _CARRIED]
            n_names = int(descending_ranks[-1])
    names = SpillArray(text.space, np.int32)
    for descending_ranks in by_position.drain():
        names.append(n_names - descending_ranks[:, 0])
    return names, n_names


def _sort_reduced_string(
    names: SpillArray, n_names: int, space: SpillSpace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sort the suffixes of the reduced string, recursing unless it is short or all names are unique."""
    if len(names) <= _MAX_IN_MEMORY_CHUNKS * space.chunk_rows:
        yield from _sort_by_prefix_doubling(names.read(0, len(names)), space.chunk_rows)
    elif n_names < len(names):
        yield from build_suffix_array(names, n_names, space)
    else:
        by_name, offset = SpillQueue(space, n_names, 1), 0
        for chunk in names.chunks():
            by_name.push(
                chunk.astype(np.int64), np.arange(offset, offset + len(chunk))[:, None]
            )
            offset += len(chunk)
        while len(indexes := by_name.pop_consecutive()[:, 0]):
            yield indexes, np.zeros_like(indexes)
    names.discard()


def _sort_by_prefix_doubling(
    names: np.ndarray, chunk_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sort suffixes in memory by prefix doubling, reusing the ranks from each level to compute the LCP array."""
    levels = [names.astype(np.int64)]
    order = np.argsort(names)
    while (ranks := levels[-1])[order[-1]] < len(names) - 1:
        pairs = ranks[order] << 31 | ranks.take(
            order + (1 << len(levels) - 1), mode="clip"
        )
        pair_order = np.argsort(pairs, kind="stable")
        order = order[pair_order]
        levels.append(np.empty_like(ranks))
        levels[-1][order] = np.cumsum(row_change_mask(pairs[pair_order])) - 1
    lcps = np.zeros(len(names), np.int64)
    for level, ranks in reversed(list(enumerate(levels))):
        lcps[1:] += (ranks[order[1:] + lcps[1:]] == ranks[order[:-1] + lcps[1:]]) * (
            1 << level
        )
    for start in range(0, len(names), chunk_rows):
        yield order[start : start + chunk_rows], lcps[start : start + chunk_rows]


def _induce_sort(
    text: _Text, lms_chunks: Iterable[np.ndarray], tracker_cls: type
) -> Iterator[np.ndarray]:
    """Induce the suffix order from the LMS suffixes and yield the tuples in descending order."""
    l_suffixes = SpillArray(text.space, np.int64, _TUPLE_WIDTH)
    l_counts = text.space.counters(text.alphabet)
    for rows in _coalesce_chunks(
        _run_induction_pass(
            text, lms_chunks, text.n_valleys, tracker_cls, descending=False
        ),
        text.space.chunk_rows,
    ):
        symbols = rows[:, _BUCKET] >> 1
        keep_mask = rows[:, _BUCKET] & 1 == 0
        if tracker_cls is _LmsNameTracker:
            # When naming LMS substrings, an L-type suffix is only needed if it induces an S-type suffix.
            keep_mask &= (rows[:, _BEFORE] & text.mask < symbols) | (symbols == 0)
        keep_idx = keep_mask.nonzero()[0]
        l_suffixes.append(rows.take(keep_idx, axis=0))
        np.add.at(l_counts, symbols[keep_idx], np.int32(1))

    def iter_reversed_l_suffixes() -> Iterator[np.ndarray]:
        for rows in tracker_cls.turn_around(l_suffixes.chunks(backwards=True)):
            rows[:, _BUCKET] = 2 * text.alphabet - rows[:, _BUCKET] + 1
            yield rows
        l_suffixes.discard()

    return _run_induction_pass(
        text, iter_reversed_l_suffixes(), l_counts, tracker_cls, descending=True
    )


def _run_induction_pass(
    text: _Text,
    input_chunks: Iterable[np.ndarray],
    input_counts: np.ndarray,
    tracker_cls: type,
    descending: bool,
) -> Iterator[np.ndarray]:
    """Pop suffixes in order, enqueuing the suffix one position earlier if it comes later in this pass."""
    bucket_heads = text.space.counters(2 * text.alphabet + 3)
    if descending:
        bucket_heads[3::2], bucket_heads[4::2] = text.n_rising[::-1], input_counts[::-1]
    else:
        bucket_heads[1:-2:2], bucket_heads[2:-2:2] = text.n_falling, input_counts
    np.cumsum(bucket_heads, out=bucket_heads)
    queue = SpillQueue(text.space, int(bucket_heads[-1]), _TUPLE_WIDTH)

    def push(rows: np.ndarray, buckets: np.ndarray) -> None:
        """Enqueue each tuple with the next free slot in its bucket as priority. ``buckets`` must be ascending."""
        indexes = np.arange(len(rows))
        slots = (
            bucket_heads[buckets]
            + indexes
            - np.maximum.accumulate(indexes * row_change_mask(buckets))
        )
        bucket_heads[buckets] = slots + 1
        queue.push(slots, rows)

    for rows in input_chunks:
        push(rows, rows[:, _BUCKET])
    tracker = tracker_cls(text)
    while len(rows := queue.pop_consecutive()):
        tracker.settle(rows)
        symbols = rows[:, _BEFORE] & text.mask
        targets = (text.alphabet - symbols if descending else symbols) << 1
        sources = ((targets >= rows[:, _BUCKET]) & (symbols > 0)).nonzero()[0]
        sources = sources[text.by_bucket(targets[sources])]
        buckets = targets[sources]
        induced = rows.take(sources, axis=0)
        induced[:, _BUCKET] = buckets
        induced[:, _POSITION] -= 1
        induced[:, _CARRIED] = tracker.hand_down(rows, sources, buckets)
        induced[:, _BEFORE] >>= text.bits
        if len(refill_idx := (induced[:, _BEFORE] == 0).nonzero()[0]):
            induced[refill_idx, _BEFORE] = text.before(induced[refill_idx, _POSITION])
        push(induced, buckets)
        yield rows


def _query_range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values`` over each inclusive range, using a sparse table."""
    levels = np.frexp(ends - starts + 1)[1].astype(np.int64) - 1
    table = np.zeros((levels.max(initial=0) + 1, len(values)), np.int32)
    table[0] = values
    for level in range(len(table) - 1):
        step = 1 << level
        np.minimum(
            table[level, :-step], table[level, step:], out=table[level + 1, :-step]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + ends + 1 - (1 << levels)),
    )


def _lag_column(chunks: Iterable[np.ndarray], column: int) -> Iterator[np.ndarray]:
    """Shift a column down one row, since reversing the order attaches each LCP to the other suffix of its pair."""
    carry = 0
    for chunk in chunks:
        rows = chunk.copy()
        rows[0, column], rows[1:, column], carry = (
            carry,
            chunk[:-1, column],
            chunk[-1, column],
        )
        yield rows


def _coalesce_chunks(
    chunks: Iterable[np.ndarray], target_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate small chunks into chunks of about ``target_rows`` rows."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk)
        if n_buffered >= target_rows:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer)
