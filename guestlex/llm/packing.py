"""Pack documents into token sequences using harmonic bin packing (Lee and Lee, 1985).

A piece longer than 1/(k+1) and at most 1/k of the capacity belongs to size class k, and a bin of
class k holds exactly k such pieces. Bins are independent of each other, so each task packs its own
partition in a single streaming pass, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlex.llm import arrays, tasks
from guestlex.llm.tokenizer import Encoder, read_tokenizer_definition
from guestlex.operators.layout import spread

_ID_TYPE = np.dtype("<u4")
_BINS_PER_BATCH = 512
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Piece(NamedTuple):
    doc_id: int
    start: int
    doc_tokens: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    end_id: int = 0,
    max_slack: int = 8,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack the pieces into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, its ``sequence_id`` and ``offset`` in that sequence, and its token ``ids`` as little-endian uint32.
    Sequence ids are unique but not consecutive.

    A piece that would leave more than ``max_slack`` positions of its slot unused is split to fill the next
    smaller slot exactly; with ``max_slack=capacity``, only documents longer than a sequence are split.
    Null or empty text yields just ``end_id``, duplicate rows are each packed, and rows with a null id
    are dropped. ``tokenizer_file`` is read on the driver and broadcast to the executors.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("capacity must be positive and max_slack not negative")
    definition = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_file)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> tasks.Parts:
        tokenized_docs = _tokenize_documents(
            batches, _get_cached_encoder(definition.value), end_id
        )
        bins = enumerate(
            pack_harmonic_bins(tokenized_docs, capacity, max_slack),
            TaskContext.get().partitionId() << 32,
        )
        while bin_batch := list(islice(bins, _BINS_PER_BATCH)):
            yield _build_piece_columns(bin_batch)

    # Sort within partitions so that a retried task produces the same sequences.
    texts = tasks.select_texts(spread(documents, "doc_id")).sortWithinPartitions(
        "doc_id", "text"
    )
    return tasks.map_partitions(texts, pack_partition, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``input_ids`` and ``piece_lengths`` for masking.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces["ids"].alias("pieces"))

    def assemble_batch(batch: pa.RecordBatch) -> tuple:
        packed_ids, n_pieces = arrays.flatten_lists(batch["pieces"])
        ids, token_offsets = arrays.unpack_binary(packed_ids, _ID_TYPE)
        piece_offsets = arrays.lengths_to_offsets(n_pieces)
        lengths = np.diff(token_offsets[piece_offsets])
        offsets = arrays.lengths_to_offsets(
            np.where(lengths & (lengths - 1), capacity, lengths)
        )
        padded = np.full(offsets[-1], pad_id, np.int32)
        padded[arrays.concat_ranges(offsets[:-1], lengths)] = ids
        return (
            batch["sequence_id"],
            arrays.listed(padded, offsets),
            arrays.listed(np.diff(token_offsets), piece_offsets),
        )

    schema = "sequence_id long, input_ids array<int>, piece_lengths array<int>"
    return tasks.map_partitions(
        sequences, lambda batches: map(assemble_batch, batches), schema
    )


def pack_harmonic_bins(
    documents: Iterable[Piece], capacity: int, max_slack: int
) -> Iterator[list[Piece]]:
    """Yield each class-k bin as soon as it holds k pieces, then repack the remaining pieces into final bins."""
    open_bins = defaultdict(list)
    for document in documents:
        for piece in _split_to_size_classes(document, capacity, max_slack):
            size_class = capacity // len(piece.ids)
            # Copy the slice so that a buffered piece does not keep the whole document's array in memory.
            open_bins[size_class].append(piece._replace(ids=piece.ids.copy()))
            if len(open_bins[size_class]) == size_class:
                yield open_bins.pop(size_class)
    yield from _concat_and_chunk(
        (piece for pieces in open_bins.values() for piece in pieces), capacity
    )


def _split_to_size_classes(
    remainder: Piece, capacity: int, max_slack: int
) -> Iterator[Piece]:
    while length := len(remainder.ids):
        size_class = capacity // length
        fits = size_class > 0 and capacity // size_class - length <= max_slack
        piece, remainder = remainder.split(
            length if fits else capacity // (size_class + 1)
        )
        yield piece


def _concat_and_chunk(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Fill bins to capacity, so a task ends with at most one partial bin instead of one per size class."""
    current_bin, remaining_capacity = [], capacity
    for remainder in pieces:
        while len(remainder.ids):
            piece, remainder = remainder.split(remaining_capacity)
            current_bin.append(piece)
            remaining_capacity -= len(piece.ids)
            if not remaining_capacity:
                yield current_bin
                current_bin, remaining_capacity = [], capacity
    if current_bin:
        yield current_bin


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> Encoder:
    """Build the encoder once per worker process and reuse it across tasks."""
    return Encoder(definition)


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[Piece]:
    end_token = np.array([end_id], _ID_TYPE)
    for batch in batches:
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), batch["text"], strict=True
        ):
            ids = np.concatenate([encoder.encode(text.as_py()), end_token])
            yield Piece(doc_id, 0, len(ids), ids)


def _build_piece_columns(bins: list[tuple[int, list[Piece]]]) -> tuple:
    rows, ids = [], []
    for sequence_id, pieces in bins:
        offset = 0
        for piece in pieces:
            rows.append(
                (
                    piece.doc_id,
                    piece.start,
                    len(piece.ids),
                    piece.doc_tokens,
                    sequence_id,
                    offset,
                )
            )
            ids.append(piece.ids)
            offset += len(piece.ids)
    columns = np.array(rows, np.int64).T
    return *columns, arrays.pack_binary(
        np.concatenate(ids, dtype=_ID_TYPE), arrays.lengths_to_offsets(columns[2])
    )
