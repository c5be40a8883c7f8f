"""Tests that harmonic bin packing emits every token exactly once, in sequences with little padding."""

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from guestlex.llm import queries
from guestlex.llm.packing import (
    Piece,
    assemble_sequences,
    pack_harmonic_bins,
    pack_documents,
)
from guestlex.llm.tokenizer import Encoder, read_tokenizer_definition
from tests.helpers import get_physical_plan, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, read_parquet_rows

FRAGMENTS = [" ", "  ", "\n", "'s", "'LL", "\x85", "\x1c", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer_definition())


def pack_lengths(lengths, capacity, max_slack):
    docs = (
        Piece(doc_id, 0, length, np.arange(length))
        for doc_id, length in enumerate(lengths)
    )
    return list(pack_harmonic_bins(docs, capacity, max_slack))


def check_contiguous_lengths(segments):
    """Assert that each key's (key, start, length) segments are contiguous from 0 and return the total length per key."""
    spans_by_key = defaultdict(list)
    for key, start, length in sorted(segments):
        spans_by_key[key].append((start, length))
    for spans in spans_by_key.values():
        assert [start for start, _ in spans] == [
            0,
            *accumulate(length for _, length in spans[:-1]),
        ]
    return {key: sum(spans[-1]) for key, spans in spans_by_key.items()}


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text() | st.sampled_from(FRAGMENTS)).map("".join))
def test_fast_encoder_matches_reference_tokenizer(encoder, encode, text):
    assert encoder.encode(text).tolist() == encode(text)


def test_encoder_falls_back_to_tokenizer_for_other_tokenizer_types():
    definition = read_tokenizer_definition(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected = (
        Tokenizer.from_str(definition)
        .encode("Some Words", add_special_tokens=False)
        .ids
    )
    assert Encoder(definition).encode("Some Words").tolist() == expected


def test_class_k_bin_holds_k_documents():
    bins = pack_lengths([7, 5, 4, 6, 4, 3, 4, 3], capacity=12, max_slack=12)
    assert [[len(piece.ids) for piece in pieces] for pieces in bins] == [
        [7],
        [5, 6],
        [4, 4, 4],
        [3, 3],
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 200)), st.integers(1, 64), st.integers(0, 8))
def test_bins_contain_every_token_exactly_once(lengths, capacity, max_slack):
    bins = pack_lengths(lengths, capacity, max_slack)
    assert all(
        0 < sum(len(piece.ids) for piece in pieces) <= capacity for pieces in bins
    )
    assert all(piece.ids[0] == piece.start for pieces in bins for piece in pieces)
    segments = (
        (piece.doc_id, piece.start, len(piece.ids))
        for pieces in bins
        for piece in pieces
    )
    assert check_contiguous_lengths(segments) == dict(enumerate(lengths))


def test_edge_cases_and_long_texts_round_trip_without_shuffle(spark, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(random.Random(6), 20_000),
        " " * 1_100_000 + "x",
        "a<|endoftext|>b",
    ]
    pieces_df = pack_documents(documents(spark, [*enumerate(texts), (None, "no id")]))
    restored = defaultdict(list)
    for doc_id, _, ids in rows(pieces_df, "doc_id", "start", "ids"):
        restored[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert restored == {doc_id: [*encode(text), 0] for doc_id, text in enumerate(texts)}
    assert "Exchange" not in get_physical_plan(pieces_df)


def test_packing_is_independent_of_row_order_within_partition(spark):
    texts = [(doc_id, "word " * (doc_id * 7 % 40)) for doc_id in range(60)]
    forward_df, reversed_df = (
        pack_documents(documents(spark, input_rows).coalesce(1), capacity=32)
        for input_rows in (texts, texts[::-1])
    )
    assert rows(forward_df) == rows(reversed_df)


@pytest.mark.parametrize(("repeats", "padding"), [(2, []), (3, [-1, -1])])
def test_duplicate_rows_are_all_packed_and_padded_unless_length_is_power_of_two(
    spark, encode, repeats, padding
):
    pieces_df = pack_documents(
        documents(spark, [(1, "x")] * repeats).coalesce(1), capacity=8, end_id=9
    )
    assert rows(assemble_sequences(pieces_df, 8, pad_id=-1)) == [
        (0, [*encode("x"), 9] * repeats + padding, [2] * repeats)
    ]


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(pack_documents(documents(spark, []))).isEmpty()


def test_stored_documents_are_packed_losslessly_with_little_padding(
    spark, stored_folder, encode
):
    texts = read_parquet_rows(stored_folder, "documents", "doc_id", "text")
    ids_by_doc = {doc_id: np.array([*encode(text), 0], "<u4") for doc_id, text in texts}
    pieces = queries.packed_pieces(spark, stored_folder).collect()
    assert check_contiguous_lengths(piece[:3] for piece in pieces) == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (checksum, doc_tokens) == (
            zlib.crc32(ids_by_doc[doc_id][start : start + length]),
            len(ids_by_doc[doc_id]),
        )
    lengths = check_contiguous_lengths(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    ).values()
    assert max(lengths) <= 1024 and sum(lengths) >= 0.99 * 1024 * len(lengths)
