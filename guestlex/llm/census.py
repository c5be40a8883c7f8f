"""Annotate every occurrence of a hashed key, such as a shingle, with that key's corpus-wide count.

Texts are hash-partitioned into blocks. Each block sends its *distinct* keys, packed into arrays, to the
buckets that count them, so even a key in a third of all documents costs only one entry per block. A bucket
responds with one bit per entry, plus details only for the keys that occur more than once.

A key is identified by its bucket and 32 additional bits. Colliding keys are counted as one, which can
only overestimate a count and never gives two occurrences of the same key different results.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlex.llm import tasks
from guestlex.llm.arrays import (
    unpack_binary,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    runs,
)

BLOCK_BYTES = 4 << 20
MAX_COUNT = np.iinfo(np.uint16).max

_REQUEST_SCHEMA = "bucket long, block long, keys binary, counts binary, holders binary"
_RESPONSE_SCHEMA = (
    "bucket long, block long, flags binary, counts binary, leaders binary"
)


class KeyOccurrences(Protocol):
    """A block's uniformly hashed 64-bit ``keys``, with the index of each one's owner (e.g. its document) in ``holders``."""

    keys: np.ndarray
    holders: np.ndarray


class KeyCounts(NamedTuple):
    """Per occurrence: the key's count, capped at ``MAX_COUNT``, and for repeated keys the first owner's ID in ``leaders``."""

    counts: np.ndarray
    leaders: np.ndarray


Found = TypeVar("Found", bound=KeyOccurrences)


def with_key_counts(
    texts: DataFrame,
    find: Callable[[pa.Table], Found],
    finish: Callable[[pa.Table, Found, KeyCounts], tasks.Parts],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Count the keys that ``find`` extracts from each block of ``texts``, then pass the counts to ``finish``.

    The text is shuffled once. ``find`` runs twice, because recomputing its keys is cheaper than storing them.
    """
    n_blocks = tasks.compute_group_count(texts, F.octet_length("text"), block_bytes)
    blocks = texts.withColumn("block", tasks.hash_bucket(n_blocks, "doc_id"))
    leader_type = np.min_scalar_type(n_blocks << 16)

    def build_requests(block: pa.Table) -> tasks.Parts:
        occurrences = find(_sort_block(block))
        yield _DistinctKeys(occurrences.keys, n_blocks).report(
            occurrences.holders, block["block"][0].as_py()
        )

    def apply_counts(block: pa.Table, responses: pa.Table) -> tasks.Parts:
        block = _sort_block(block)
        occurrences = find(block)
        return finish(
            block,
            occurrences,
            _DistinctKeys(occurrences.keys, n_blocks).tally(responses, leader_type),
        )

    requests = tasks.map_groups(
        blocks, ["block"], build_requests, _REQUEST_SCHEMA, n_blocks
    )
    responses = tasks.map_groups(
        requests,
        ["bucket"],
        partial(_build_responses, leader_type=leader_type),
        _RESPONSE_SCHEMA,
        n_blocks,
    )
    return tasks.map_cogroups(
        blocks, responses, ["block"], apply_counts, schema, n_blocks
    )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so that a rerun task assigns the same owner indices, since row order is nondeterministic."""
    return block.sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    ).combine_chunks()


class _DistinctKeys:
    """The distinct keys of a block, sorted by bucket."""

    def __init__(self, keys: np.ndarray, n_buckets: int):
        addresses = (
            ((keys >> 32) * np.uint64(n_buckets) >> 32) << 32 | keys & 0xFFFFFFFF
        ).view(np.int64)
        self._order = np.argsort(addresses)
        addresses = addresses[self._order]
        self._starts, self._counts = runs(addresses)
        self._addresses = addresses[self._starts]
        self._bucket_starts, self._bucket_sizes = runs(self._addresses >> 32)

    def report(self, owners: np.ndarray, block_id: int) -> tuple:
        first_owners = np.minimum.reduceat(
            owners.astype(np.uint16)[self._order], self._starts
        )
        columns = (
            self._addresses.astype(np.uint32),
            self._counts.astype(np.uint32),
            first_owners,
        )
        buckets = self._addresses[self._bucket_starts] >> 32
        offsets = lengths_to_offsets(self._bucket_sizes)
        return (
            buckets,
            np.full(len(buckets), block_id),
            *(pack_binary(column, offsets) for column in columns),
        )

    def tally(self, responses: pa.Table, leader_type: np.dtype) -> KeyCounts:
        responses = responses.sort_by("bucket")
        flags = np.unpackbits(unpack_binary(responses["flags"], np.uint8)[0])
        repeated_indices = np.flatnonzero(
            flags[_compute_flag_positions(self._bucket_sizes)[0]]
        )
        local_counts = self._counts[repeated_indices]
        occurrences = self._order[
            concat_ranges(self._starts[repeated_indices], local_counts)
        ]
        key_counts = KeyCounts(
            np.ones(len(self._order), np.int64), np.full(len(self._order), -1)
        )
        key_counts.counts[occurrences] = np.repeat(
            unpack_binary(responses["counts"], np.uint16)[0], local_counts
        )
        key_counts.leaders[occurrences] = np.repeat(
            unpack_binary(responses["leaders"], leader_type)[0], local_counts
        )
        return key_counts


def _compute_flag_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's bit position and each request's byte offset, with flags byte-aligned per request."""
    offsets = lengths_to_offsets((sizes + 7) // 8)
    return concat_ranges(8 * offsets[:-1], sizes), offsets


def _build_responses(reports: pa.Table, leader_type: np.dtype) -> tasks.Parts:
    keys, offsets = unpack_binary(reports["keys"], np.uint32)
    owners = np.repeat(reports["block"].to_numpy() << 16, np.diff(offsets))
    owners |= unpack_binary(reports["holders"], np.uint16)[0]
    sorted_entries = np.sort(keys.astype(np.int64) << 31 | np.arange(len(keys)))
    order = sorted_entries & 0x7FFFFFFF
    starts, lengths = runs(sorted_entries >> 31)
    totals = np.add.reduceat(
        unpack_binary(reports["counts"], np.uint32)[0][order], starts, dtype=np.int64
    )
    counts = np.empty(len(keys), np.uint16)
    first_owners = np.empty(len(keys), leader_type)
    counts[order] = np.repeat(np.minimum(totals, MAX_COUNT), lengths)
    first_owners[order] = np.repeat(np.minimum.reduceat(owners[order], starts), lengths)

    repeated_indices = np.flatnonzero(counts > 1)
    bit_positions, flag_offsets = _compute_flag_positions(np.diff(offsets))
    flags = np.zeros(8 * flag_offsets[-1], bool)
    flags[bit_positions[repeated_indices]] = True
    details = (
        pack_binary(
            column[repeated_indices], np.searchsorted(repeated_indices, offsets)
        )
        for column in (counts, first_owners)
    )
    yield reports["bucket"], reports["block"], pack_binary(
        np.packbits(flags), flag_offsets
    ), *details
