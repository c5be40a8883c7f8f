"""Tests for the conversation prefix trie against brute-force prefix enumeration. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from guestlex.llm.prefix_trie import build_prefix_trie, with_ending_digests
from guestlex.llm.ternary_tree import ROOT, TernarySearchTree
from guestlex.operators.reports import create_local_table
from tests.helpers import sort_rows, rows, shuffle_writes
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns

TURNS = [
    ("user", "hi"),
    ("bot", "hi"),
    ("user", "two\twords"),
    ("bot", " three more\nwords "),
]


def make_turns(spark, input_rows):
    return with_clashing_columns(
        create_local_table(
            spark, input_rows, "conv_id long, turn int, role string, text string"
        )
    )


def make_trie(spark, conversations, **options):
    input_rows = [
        (conv_id, idx, *turn)
        for conv_id, turns in conversations.items()
        for idx, turn in enumerate(turns)
    ]
    random.Random(1).shuffle(input_rows)
    conv_ids = create_local_table(spark, zip(conversations), "conv_id long")
    return build_prefix_trie(make_turns(spark, input_rows), conv_ids, **options)


def brute_force(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    nodes = []
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        saved_tokens = sum(
            (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode().split())
            for node in subtree
            if node
        )
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        counts = (
            len(conv_ids),
            parents.count(prefix),
            len(set(subtree) - set(parents)),
            saved_tokens,
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        nodes.append(
            (
                conv_ids[0],
                len(prefix),
                parent,
                *counts,
                hashlib.sha256(ending_ids.encode()).hexdigest(),
            )
        )
    return sort_rows(nodes)


@given(st.lists(st.lists(st.integers(0, 3), max_size=5)))
def test_tree_has_one_node_per_distinct_prefix(keys):
    tree = TernarySearchTree(keys)
    prefixes = {ROOT: ()}
    for node, parent in tree.descend():
        prefixes[node] = (*prefixes[parent], tree.symbols[node])
    assert sorted(prefixes.values()) == sorted(
        {(), *(tuple(key[:depth]) for key in keys for depth in range(6))}
    )
    assert [list(prefixes[node]) for node in tree.ends] == keys


def test_sorted_keys_build_balanced_tree():
    tree = TernarySearchTree([[symbol] for symbol in range(1023)])
    level, height = [tree.equal[ROOT]], 0
    while level:
        level, height = [
            child
            for node in level
            for child in (tree.lower[node], tree.higher[node])
            if child
        ], height + 1
    assert height == 10


@pytest.mark.parametrize(
    ("shard_turns", "path_turns"), [(1, 1000), (9, 4), (60, 1000), (1 << 16, 1000)]
)
def test_nodes_are_independent_of_shard_and_path_limits(
    spark, without_broadcasts, shard_turns, path_turns
):
    rng = random.Random(shard_turns)
    conv_ids = rng.sample(range(-1000, 1000), 300)
    conversations = {
        conv_id: rng.choices(TURNS, [6, 1, 3, 2], k=rng.randint(0, 6))
        for conv_id in conv_ids
    }
    trie = make_trie(
        spark, conversations, shard_turns=shard_turns, path_turns=path_turns
    )
    assert rows(with_ending_digests(trie)) == brute_force(conversations)


def test_heavily_duplicated_conversation_is_split_across_shards(spark):
    conversations = {
        conv_id: TURNS[: 2 if conv_id % 5 else conv_id % 4] for conv_id in range(3000)
    }
    trie = make_trie(spark, conversations, shard_turns=300)
    assert rows(trie.endings.filter("depth = 2").selectExpr("max(size(conv_ids))")) == [
        (100,)
    ]
    assert rows(with_ending_digests(trie)) == brute_force(conversations)


def test_edge_case_and_long_texts_are_compared_exactly(spark):
    long_text = "word " * 300_000
    turns = [
        ("user", text or "")
        for text in (*EDGE_CASE_TEXTS, f"{long_text}a", f"{long_text}b", "no\xa0break")
    ]
    conversations = dict(
        enumerate(
            [turn] for turn in [*turns, ("a:", "b"), ("a", ":b"), ("User", "x")] * 2
        )
    )
    assert rows(with_ending_digests(make_trie(spark, conversations))) == brute_force(
        conversations
    )


def test_handles_nulls_and_duplicate_rows(spark):
    input_rows = [
        (1, 5, "user", "hi"),
        (1, None, None, None),
        (2, -1, "", ""),
        *[(2, 0, "user", "hi")] * 2,
    ]
    trie = build_prefix_trie(
        make_turns(spark, [*input_rows, (None, 0, "user", "no id")])
    )
    expected = brute_force({1: [("", ""), TURNS[0]], 2: [("", ""), TURNS[0], TURNS[0]]})
    assert rows(with_ending_digests(trie)) == expected


def test_tied_turn_numbers_are_ordered_deterministically(spark):
    input_rows = [
        (conv_id, 0, *turn)
        for conv_id, turns in enumerate([TURNS, TURNS[::-1]])
        for turn in turns
    ]
    nodes = build_prefix_trie(make_turns(spark, input_rows)).nodes
    assert rows(nodes, "depth", "n_convs") == [(depth, 2) for depth in range(5)]


def test_handles_conversation_deeper_than_recursion_limit(spark):
    nodes = make_trie(
        spark, {1: TURNS * 1500, 2: [*TURNS * 1500, TURNS[0]]}, shard_turns=100
    ).nodes
    assert nodes.count() == 6002
    assert rows(nodes.filter("depth IN (0, 6000, 6001)")) == [
        (1, 0, None, 2, 1, 1, 7 * 1500),
        (1, 6000, 1, 2, 1, 1, 3),
        (2, 6001, 1, 1, 0, 1, 0),
    ]


def test_very_long_conversation_is_not_shuffled_to_one_task(spark, tmp_path):
    conversations = {1: TURNS * 25_000, 2: TURNS[:2]}
    with shuffle_writes(spark, tmp_path / "log") as shuffle_bytes:
        trie = make_trie(spark, conversations, shard_turns=30_000, path_turns=10)
        assert trie.nodes.count() == 100_001
    assert sum(shuffle_bytes) < 50_000
    assert rows(trie.endings) == [(1, 2, [2]), (1, 100_000, [1])]
    assert rows(trie.nodes.filter("n_convs > 1 OR n_children <> 1")) == [
        (1, 0, None, 2, 1, 1, 2),
        (1, 1, 1, 2, 1, 1, 2),
        (1, 2, 1, 2, 1, 1, 1),
        (1, 100_000, 1, 1, 0, 1, 0),
    ]


def test_empty_input_yields_no_nodes_and_empty_conversations_yield_only_root(spark):
    assert rows(with_ending_digests(make_trie(spark, {}))) == []
    assert rows(
        with_ending_digests(make_trie(spark, {10: [], 9: []}, shard_turns=1))
    ) == brute_force({9: [], 10: []})
