"""Tests for external suffix sorting and substring deduplication against brute force."""

import hashlib
import random
import re
import tracemalloc
from functools import partial
from os.path import commonprefix
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from guestlex.llm import queries, substring_dedup
from guestlex.llm.census import with_key_counts
from guestlex.llm.induced_sort import build_suffix_array
from guestlex.llm.spill import SpillQueue, SpillSpace, SpillArray
from guestlex.llm.substring_dedup import remove_repeated_substrings
from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    read_parquet_rows,
)


def brute_force(texts, min_bytes):
    """Return the id, size in bytes, removed spans and remaining bytes of each row."""
    contents = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in texts if doc_id is not None
    )
    first_ids, results = {}, []
    for doc_id, content in contents:
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - min_bytes + 1):
            if (
                first_ids.setdefault(content[start : start + min_bytes], doc_id)
                < doc_id
            ):
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
        remaining = b"".join(
            content[slice(*run.span())] for run in re.finditer(b"\0+", duplicate_mask)
        )
        results.append(
            (
                doc_id,
                len(content),
                [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
                remaining,
            )
        )
    return sorted(results)


@pytest.fixture(scope="module")
def spill_uri(tmp_path_factory):
    return tmp_path_factory.mktemp("spill").as_uri()


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.integers(1, 4), max_size=50),
    st.integers(1, 4),
    st.sampled_from([1 << 9, 1 << 11, 1 << 20]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    spill_uri, pattern, repeats, memory_bytes
):
    symbols = [*pattern * repeats, 0]
    with SpillSpace(spill_uri, memory_bytes) as space:
        spill_array = SpillArray(space, np.int16)
        spill_array.append(np.array(symbols))
        positions, lcp = (
            np.concatenate(parts).tolist()
            for parts in zip(*build_suffix_array(spill_array, 5, space))
        )
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in positions] == suffixes
    assert lcp == [
        0,
        *(len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
    ]


def test_shard_exceeding_memory_budget_spills_to_disk(tmp_path):
    rng, budget = random.Random(1), 1 << 19
    text = random_text(rng, 12_000, "abcd")
    content = (
        " ".join(apply_random_edits(rng, text, 300) for _ in range(4)).encode() + b"\0"
    )
    with SpillSpace(tmp_path.as_uri(), budget) as space:
        spill_array = SpillArray(space, np.int16)
        spill_array.append(np.frombuffer(content, np.uint8))
        result, offset = np.zeros((2, len(content)), np.int64), 0
        tracemalloc.start()
        for chunk in build_suffix_array(spill_array, 256, space):
            result[:, offset : offset + len(chunk[0])] = chunk
            offset += len(chunk[0])
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
    assert space.spilled_bytes > 50 * budget and peak < 4 * budget
    assert list(tmp_path.iterdir()) == []
    positions, lcp = result.tolist()
    assert sorted(positions) == list(range(len(content)))
    for lower, upper, n in zip(positions, positions[1:], lcp[1:]):
        assert (
            content[lower : lower + n] == content[upper : upper + n]
            and content[lower + n] < content[upper + n]
        )


def test_spill_queue_drains_rows_in_priority_order(spill_uri):
    priorities = np.random.default_rng(1).permutation(5000)[:3000]
    with SpillSpace(spill_uri, 1 << 12) as space:
        queue = SpillQueue(space, 5000, 2)
        for batch in np.split(priorities, 30):
            queue.push(batch, np.column_stack([batch, -batch]))
        assert np.concatenate(list(queue.drain())).tolist() == [
            [priority, -priority] for priority in sorted(priorities)
        ]
        assert space.spilled_bytes > 0


def test_removes_full_duplicate_windows_only_from_later_documents(spark):
    texts = [
        (3, "..abcdef..cdefg"),
        (1, "abcde abcde"),
        (2, "bcdef abcd"),
        (4, "ab"),
        (5, "cde"),
    ]
    assert rows(remove_repeated_substrings(documents(spark, texts), min_bytes=5)) == [
        (1, 11, [], b"abcde abcde"),
        (2, 10, [(5, 10)], b"bcdef"),
        (3, 15, [(2, 8)], b"....cdefg"),
        (4, 2, [], b"ab"),
        (5, 3, [], b"cde"),
    ]


def test_edge_cases_hot_passages_and_spilled_shards_match_brute_force(
    spark, without_broadcasts
):
    rng = random.Random(2)
    passage = random_text(rng, 30)
    base = random_text(rng, 3000, "abcé😀")
    texts = [
        *EDGE_CASE_TEXTS * 2,
        base,
        apply_random_edits(rng, base, 40),
        "a" * 70_000,
        "ab" * 3000,
        "x" + "ab" * 40,
    ]
    texts += [
        f"{random_text(rng, 5)} {passage} {random_text(rng, 5, 'ab')}"
        for _ in range(200)
    ] + [passage[:90]] * 100
    rng.shuffle(texts)
    texts = [
        *enumerate(texts, -50),
        (None, base),
        (900, passage),
        (900, passage),
        (900, base[:400]),
        (1 << 60, base),
    ]
    size_limits = {"shard_bytes": 8000, "memory_bytes": 1 << 18, "max_cell_bytes": 8000}
    with patch.object(
        substring_dedup,
        "_merge_across_tasks",
        wraps=substring_dedup._merge_across_tasks,
    ) as merge_spy:
        result = remove_repeated_substrings(documents(spark, texts), **size_limits)
    assert (
        merge_spy.call_count == 2
    ), "the hot passage should crowd a cell even after its copies are merged"
    assert rows(result) == brute_force(texts, 50)


def test_skewed_cell_exceeding_memory_budget_uses_external_sort(spark, monkeypatch):
    rng, budget = random.Random(6), 1 << 17
    boilerplate = random_text(rng, 9)
    texts = [
        f"{random_text(rng, 3, 'abc')} {boilerplate} {random_text(rng, 3, 'abc')}"
        for _ in range(1500)
    ]
    texts = list(enumerate(texts + rng.choices(texts, k=500)))
    texts += texts[-50:]
    monkeypatch.setattr(
        substring_dedup, "with_key_counts", partial(with_key_counts, block_bytes=20_000)
    )
    with patch.object(
        substring_dedup, "_sort_shards", wraps=substring_dedup._sort_shards
    ) as sort_spy:
        result = remove_repeated_substrings(
            documents(spark, texts), shard_bytes=4000, memory_bytes=budget
        )
    (max_cell_bytes,) = max(
        rows(
            sort_spy.call_args.args[0]
            .groupBy("cell")
            .agg(F.sum(F.length("content")))
            .drop("cell")
        )
    )
    assert 60 * max_cell_bytes > 20 * budget
    assert rows(result) == brute_force(texts, 50)


def test_boilerplate_cell_shared_by_all_documents_is_split_even_when_small(spark):
    rng = random.Random(7)
    boilerplate = random_text(rng, 9)
    texts = [(doc_id, f"{boilerplate} {random_text(rng, 5)}") for doc_id in range(4000)]
    with patch.object(
        substring_dedup, "_sort_shards", wraps=substring_dedup._sort_shards
    ) as sort_spy:
        result = remove_repeated_substrings(documents(spark, texts))
    (max_cell_passages,) = max(
        rows(sort_spy.call_args.args[0].groupBy("cell").count(), "count")
    )
    assert max_cell_passages < len(texts) / 4
    assert rows(result) == brute_force(texts, 50)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


def test_stored_documents_match_brute_force(spark, stored_folder):
    assert rows(queries.repeated_substrings(spark, stored_folder)) == [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force(
            read_parquet_rows(stored_folder, "documents", "doc_id", "text"), 50
        )
    ]
