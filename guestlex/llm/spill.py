"""Arrays and a priority queue that spill to disk when they exceed their share of a task's memory budget."""

import uuid
from collections.abc import Iterator
from itertools import count
from weakref import WeakSet

import numpy as np
from pyarrow import fs

from guestlex.llm.arrays import runs

# Approximate number of spill arrays and queue buffers that are full at the same time.
_SHARES = 4
_PAGE_ROWS = 1 << 12


class SpillSpace:
    """A memory budget and a spill directory under ``parent_uri``, private to one task attempt.

    The directory is created lazily and deleted when the ``with`` block exits. No other task reads it,
    so a failed attempt can simply be retried.
    """

    def __init__(self, parent_uri: str, memory_bytes: int):
        self.share_bytes = memory_bytes // _SHARES
        self.spilled_bytes = 0
        self.file_system = None
        self.tapes = WeakSet()
        self._parent_uri = parent_uri
        self._folder = None
        self._numbers = count()

    def __enter__(self) -> "SpillSpace":
        return self

    def __exit__(self, *_) -> None:
        for spill_array in list(self.tapes):
            spill_array.discard()
        if self._folder is not None:
            self.file_system.delete_dir(self._folder)

    @property
    def chunk_rows(self) -> int:
        """Number of rows to process per chunk."""
        return min(max(self.share_bytes // 128, 1), 1 << 15)

    def new_path(self) -> str:
        if self._folder is None:
            self.file_system, parent_dir = fs.FileSystem.from_uri(self._parent_uri)
            self._folder = f"{parent_dir}/{uuid.uuid4().hex}"
            self.file_system.create_dir(self._folder)
        return f"{self._folder}/{next(self._numbers)}"

    def counters(self, size: int) -> np.ndarray:
        """Allocate zeroed counters, memory-mapped if they exceed ``share_bytes`` and the file system is mounted."""
        if size * 4 > self.share_bytes and self._parent_uri.startswith("file:"):
            return np.asarray(np.memmap(self.new_path(), np.int32, "w+", shape=size))
        return np.zeros(size, np.int32)


class SpillArray:
    """A spillable array of scalars or rows of ``width`` numbers. All appends must precede the first read."""

    def __init__(self, space: SpillSpace, dtype, width: int | None = None):
        self._space = space
        self._parts = [np.zeros((0, width) if width else 0, dtype)]
        self._row = np.dtype((dtype, (width,))) if width else np.dtype(dtype)
        self._length = 0
        self._path = self._writer = self._reader = None
        space.tapes.add(self)

    def __len__(self) -> int:
        return self._length

    def append(self, rows: np.ndarray) -> None:
        self._parts.append(np.ascontiguousarray(rows, self._row.base))
        self._length += len(rows)
        if (
            self._path is None
            and self._length * self._row.itemsize > self._space.share_bytes
        ):
            self._path = self._space.new_path()
            self._writer = self._space.file_system.open_output_stream(
                self._path, buffer_size=1 << 16
            )
        if self._path is not None:
            self._space.spilled_bytes += sum(
                self._writer.write(chunk.tobytes()) for chunk in self._parts
            )
            self._parts.clear()

    def read(self, start: int, stop: int) -> np.ndarray:
        if self._path is None:
            return self._whole()[start:stop]
        if self._reader is None:
            self._writer.close()
            self._reader = self._space.file_system.open_input_file(self._path)
        row_bytes = self._row.itemsize
        return np.frombuffer(
            self._reader.read_at(
                (min(stop, self._length) - start) * row_bytes, start * row_bytes
            ),
            self._row,
        )

    def chunks(self, backwards: bool = False) -> Iterator[np.ndarray]:
        chunk_rows = self._space.chunk_rows
        direction = -1 if backwards else 1
        for start in range(0, self._length, chunk_rows)[::direction]:
            yield self.read(start, start + chunk_rows)[::direction]

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the rows at ``indices``. If the array has spilled, each required page is read once, in order."""
        if self._path is None:
            return self._whole().take(indices, axis=0)
        order = np.argsort(indices, axis=None)
        sorted_indices = indices.ravel()[order]
        rows = np.empty(len(sorted_indices), self._row)
        for start, length in zip(*runs(sorted_indices // _PAGE_ROWS), strict=True):
            page_rows = sorted_indices[start : start + length]
            rows[order[start : start + length]] = self.read(
                page_rows[0], page_rows[-1] + 1
            )[page_rows - page_rows[0]]
        return rows.reshape(indices.shape + self._row.shape)

    def discard(self) -> None:
        self._parts = []
        if self._path is not None:
            (self._reader or self._writer).close()
            self._space.file_system.delete_file(self._path)
            self._path = None

    def _whole(self) -> np.ndarray:
        if len(self._parts) > 1:
            self._parts = [np.concatenate(self._parts)]
        return self._parts[0]


class SpillQueue:
    """A disk-backed monotone priority queue of rows of ``width`` integers.

    Priorities must be distinct, less than ``limit``, and never lower than one already popped. Only the
    current window of priorities is indexed in memory. Rows beyond it are buffered, and the buffer is
    spilled to disk as a sorted run whenever it fills up, so each row is written and read at most once.
    """

    def __init__(self, space: SpillSpace, limit: int, width: int):
        self._space = space
        self._limit = limit
        self._width = width
        self._span = max(1, min(limit, space.share_bytes // (8 * width)))
        self._window = np.empty((self._span, width), np.int64)
        self._cells = self._as_cells(self._window)
        self._filled = np.zeros(self._span + 1, bool)
        self._start = self._cursor = 0
        self._waiting, self._waiting_bytes = [], 0
        self._runs: list[tuple[SpillArray, np.ndarray]] = []

    def push(self, priorities: np.ndarray, rows: np.ndarray) -> None:
        window_end = self._start + self._span
        if window_end < self._limit and (is_deferred := priorities >= window_end).any():
            self._wait(
                np.column_stack(
                    [priorities[is_deferred], rows.compress(is_deferred, axis=0)]
                )
            )
            priorities = priorities[~is_deferred]
            rows = rows.compress(~is_deferred, axis=0)
        slots = priorities - self._start
        self._cells.put(slots, self._as_cells(rows))
        self._filled[slots] = True

    def pop_consecutive(self) -> np.ndarray:
        """Pop the next chunk of rows, stopping at the first priority that has not been pushed yet."""
        if self._cursor == self._span:
            self._advance()
        start = self._cursor
        is_filled = self._filled[start : start + self._space.chunk_rows]
        self._cursor += int(is_filled.argmin()) or len(is_filled) * bool(is_filled[0])
        return self._window[start : self._cursor].copy()

    def drain(self) -> Iterator[np.ndarray]:
        """Yield all rows in priority order. Call only after the last push."""
        while True:
            yield self._window.compress(self._filled[:-1], axis=0)
            if not self._advance():
                return

    def _wait(self, entries: np.ndarray) -> None:
        self._waiting.append(entries)
        self._waiting_bytes += entries.nbytes
        if self._waiting_bytes > self._space.share_bytes:
            entries = np.concatenate(self._waiting)
            self._waiting, self._waiting_bytes = [], 0
            order = np.argsort(entries[:, 0])
            run = SpillArray(self._space, np.int64, self._width + 1)
            for start in range(0, len(order), self._space.chunk_rows):
                run.append(
                    entries.take(order[start : start + self._space.chunk_rows], axis=0)
                )
            window_bounds = np.arange(0, self._limit + self._span, self._span)
            self._runs.append((run, np.searchsorted(entries[order, 0], window_bounds)))

    def _advance(self) -> bool:
        """Load the next window into memory. Return False if there is none."""
        if self._start + self._span >= self._limit:
            return False
        self._start += self._span
        self._cursor = 0
        self._filled[:] = False
        window_index = self._start // self._span
        for run, offsets in self._runs:
            entries = run.read(offsets[window_index], offsets[window_index + 1])
            self.push(entries[:, 0], entries[:, 1:])
            if offsets[window_index + 1] == len(run):
                run.discard()
        self._runs = [
            (run, offsets)
            for run, offsets in self._runs
            if offsets[window_index + 1] < len(run)
        ]
        buffered, self._waiting, self._waiting_bytes = self._waiting, [], 0
        while buffered:
            entries = buffered.pop()
            self.push(entries[:, 0], entries[:, 1:])
        return True

    def _as_cells(self, rows: np.ndarray) -> np.ndarray:
        """View each row as a single void scalar, which NumPy copies several times faster."""
        return np.ascontiguousarray(rows, np.int64).view(f"V{8 * self._width}").ravel()
