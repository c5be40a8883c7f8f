"""Build a prefix trie over conversation turns and compute the tokens saved by sharing each prefix.

Each conversation is encoded as a *path* of 128-bit turn digests, so no text is shuffled. The paths
are sorted and range-partitioned into shards. Ties are broken by id, so even a conversation that makes
up a third of the table is spread over many shards. Each shard dictionary-encodes its turns, builds a
ternary search tree and aggregates its subtrees.

Sorting keeps the members of a node contiguous. Only the *boundary* nodes, those on the first and last
path of a shard, can therefore have members in another shard, and only they are merged afterwards.

Once a very long conversation has diverged from all others, its remainder is a *tail* of single-member
nodes. A tail is generated from its length alone, and its turns are never collected.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guestlex.functions.columns import null_to_zero, total
from guestlex.llm import arrays, tasks
from guestlex.llm.ternary_tree import ROOT, TernarySearchTree
from guestlex.operators.layout import join_skewed, get_shuffle_partitions
from guestlex.operators.reports import count_by, top_per_group, union_all

_DIGEST_BYTES = 16
_WORD = r"[^\x20\x09-\x0D]+"
# Multiplier for the turn limit of conversations that still match on all turns collected so far.
_DEPTH_GROWTH_FACTOR = 16

_COUNT_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
# `prefix` identifies a boundary node across shards; `parent_prefix` is set if the parent is a boundary node.
_SHARD_NODE_SCHEMA = (
    "shard long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, n_words long, tail long, ending array<long>, prefix binary, parent_prefix binary"
)


class PrefixTrie(NamedTuple):
    """A trie with one node per distinct turn prefix, keyed by ``depth`` and the minimum ``conv_id`` of its members.

    A node's members are the conversations that start with its prefix. ``nodes`` holds ``parent_conv_id``
    (null for the root), ``n_convs`` (member count), ``n_children``, and two subtree sums: ``n_leaves``,
    and ``saved_tokens``, the word count of each node's last turn times ``n_convs - 1``.

    ``endings`` lists the members that end at a node as sorted ``conv_ids`` arrays. A node with very
    many has several rows with non-overlapping id ranges; a node with none has no row.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    shard_turns: int = 1 << 16,
    path_turns: int = 1000,
) -> PrefixTrie:
    """Build the prefix trie from ``turns``, which has columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are equal if their role and full text match, treating null as empty. They are ordered by ``turn``,
    nulls first; ties are broken by a digest of role and text, which is arbitrary but consistent across
    conversations. Duplicate rows count as separate turns, and rows with a null id are dropped.
    ``conv_ids`` may include conversations with no turns, which end at the root. With no conversations,
    the trie has no nodes. Words are delimited by ASCII whitespace.

    The last two parameters only affect performance. A shard holds about ``shard_turns`` turns. A path takes
    20 bytes per turn, and exceeds ``path_turns`` turns only if another conversation shares that many.
    """
    if shard_turns < 1 or path_turns < 1:
        raise ValueError("shard_turns and path_turns must be positive")
    paths = union_all(
        _find_distinguishing_paths(
            tasks.settle(_encode_turns(turns, conv_ids)), path_turns
        )
    )
    sorted_paths = paths.orderBy("path", "conv_id")
    build_shards = partial(_build_shards, shard_bytes=shard_turns * _DIGEST_BYTES)
    shard_nodes = tasks.settle(
        tasks.map_partitions(sorted_paths, build_shards, _SHARD_NODE_SCHEMA)
    )
    boundary_nodes = tasks.settle(
        _merge_boundary_nodes(shard_nodes.filter(F.col("prefix").isNotNull()))
    )

    def with_min_conv_id(df: DataFrame, prefix_col: str, id_col: str) -> DataFrame:
        min_conv_ids = boundary_nodes.select(
            F.col("prefix").alias(prefix_col), F.col("conv_id").alias("smallest")
        )
        joined = join_skewed(df, min_conv_ids, [prefix_col], by="conv_id", how="left")
        return joined.withColumn(id_col, F.coalesce("smallest", id_col))

    nodes = shard_nodes.filter(F.col("prefix").isNull()).unionByName(
        boundary_nodes, allowMissingColumns=True
    )
    nodes = with_min_conv_id(nodes, "parent_prefix", "parent_conv_id")
    endings = with_min_conv_id(
        shard_nodes.filter(F.size("ending") > 0), "prefix", "conv_id"
    )
    tail = F.col("tail")
    nodes = nodes.withColumn(
        "n_children", F.when(tail > 0, 1).otherwise(F.col("n_children"))
    )
    return PrefixTrie(
        nodes.select("conv_id", "depth", "parent_conv_id", *_COUNT_COLUMNS).union(
            _expand_tail_nodes(shard_nodes.filter(tail > 0), shard_turns)
        ),
        endings.select(
            "conv_id",
            (F.col("depth") + tail).alias("depth"),
            F.col("ending").alias("conv_ids"),
        ),
    )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the SHA-256 of the sorted, comma-joined ids that end at each node.

    The id rows are hashed incrementally in order, so a node's ids never have to fit in memory at once.
    """
    node_key = ["conv_id", "depth"]
    id_lists = trie.endings.select(
        *node_key,
        F.col("conv_ids")[0].alias("first"),
        F.array_join("conv_ids", ",").alias("ids"),
    )
    sorted_id_lists = (
        id_lists.repartition(*node_key)
        .sortWithinPartitions(*node_key, "first")
        .drop("first")
    )
    digests = tasks.map_partitions(
        sorted_id_lists, _hash_endings, "conv_id long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(digests, node_key, "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )


def _encode_turns(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Encode each turn as a ``step`` struct (number, digest, word count), adding a null step for each of ``conv_ids``."""
    conv_id = F.col("conv_id").cast("long")
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    digest = F.substring(
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)),
        1,
        _DIGEST_BYTES,
    )
    step = F.struct(
        "turn",
        digest.alias("digest"),
        F.regexp_count(text, F.lit(_WORD)).alias("n_words"),
    )
    steps = turns.select(conv_id, step.alias("step"))
    if conv_ids is not None:
        steps = steps.unionByName(conv_ids.select(conv_id), allowMissingColumns=True)
    return steps.dropna(subset="conv_id")


def _find_distinguishing_paths(steps: DataFrame, max_turns: int) -> Iterator[DataFrame]:
    """Yield each conversation's ``path`` and per-turn ``words``, either in full or truncated to a unique prefix.

    ``tail`` counts the remaining turns. Each task emits only its first ``max_turns`` turns per conversation.
    """
    tail = F.col("tail")
    while True:
        lengths = steps.groupBy("conv_id").agg(F.count("step").alias("length"))
        first_steps = top_per_group(
            steps, ["conv_id"], [F.asc_nulls_last("step")], max_turns
        ).groupBy("conv_id")
        collected = first_steps.agg(
            F.sort_array(F.collect_list("step")).alias("steps")
        ).join(lengths, "conv_id")
        path = F.unhex(
            F.array_join(F.transform("steps.digest", lambda digest: F.hex(digest)), "")
        )
        paths = collected.select(
            "conv_id", path, "steps.n_words", F.col("length") - F.size("steps")
        )
        paths = tasks.settle(paths.toDF("conv_id", "path", "words", "tail"))
        if paths.filter(tail > 0).isEmpty():
            yield paths
            return
        paths = paths.withColumn(
            "key", F.when(F.size("words") == max_turns, F.xxhash64("path"))
        )
        duplicate_keys = tasks.settle(
            count_by(paths, "key").filter("key IS NOT NULL AND n > 1")
        )
        flagged_paths = join_skewed(
            paths, duplicate_keys, ["key"], by="conv_id", how="left"
        )
        is_ambiguous = (tail > 0) & F.col("n").isNotNull()
        yield flagged_paths.filter(~is_ambiguous).drop("key", "n")
        ambiguous_ids = tasks.settle(
            flagged_paths.filter(is_ambiguous).select("conv_id")
        )
        steps = tasks.settle(join_skewed(steps, ambiguous_ids, ["conv_id"], by="step"))
        max_turns = max_turns * _DEPTH_GROWTH_FACTOR


def _expand_tail_nodes(tail_roots: DataFrame, chunk_size: int) -> DataFrame:
    """Generate the chain of nodes below each of ``tail_roots``, in chunks distributed across all tasks."""
    first = F.col("first")
    last = F.col("last")
    depth = F.col("depth")
    chains = tail_roots.select("conv_id", depth, (depth + F.col("tail")).alias("last"))
    chunks = chains.withColumn(
        "first", F.explode(F.sequence(depth + 1, last, F.lit(chunk_size)))
    )
    chunks = chunks.repartition(
        get_shuffle_partitions(tail_roots.sparkSession), "conv_id", "first"
    )
    nodes = chunks.withColumn(
        "depth", F.explode(F.sequence(first, F.least(first + chunk_size - 1, last)))
    )
    counts = {
        "n_convs": 1,
        "n_children": depth < last,
        "n_leaves": 1,
        "saved_tokens": 0,
    }
    return nodes.select(
        "conv_id",
        depth,
        "conv_id",
        *(F.lit(counts[name]).cast("long") for name in _COUNT_COLUMNS),
    )


def _build_shards(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> tasks.Parts:
    """Split a sorted partition into shards and yield their nodes. Shard ids follow path order across all tasks."""
    shards = (
        table.slice(offset, length)
        for table in tasks.coalesce_batches(batches, shard_bytes)
        for offset, length in arrays.chunk_by_size(
            pc.binary_length(table["path"]).to_numpy() + _DIGEST_BYTES, shard_bytes
        )
    )
    for shard_id, conversations in enumerate(
        shards, TaskContext.get().partitionId() << 32
    ):
        columns = _build_shard_nodes(conversations)
        yield np.full(len(columns[0]), shard_id), *columns


def _build_shard_nodes(conversations: pa.Table) -> tuple:
    """Build the trie nodes of one shard, with counts local to that shard."""
    digests, offsets = arrays.unpack_binary(conversations["path"], f"S{_DIGEST_BYTES}")
    dictionary, first_indices, turn_ids = np.unique(
        digests, return_index=True, return_inverse=True
    )
    tree = TernarySearchTree(
        [key.tolist() for key in np.split(turn_ids, offsets[1:-1])]
    )
    n_words = [
        0,
        *arrays.flatten_lists(conversations["words"])[0]
        .to_numpy()[first_indices[tree.symbols[1:]]]
        .tolist(),
    ]
    conv_ids = conversations["conv_id"].to_numpy()
    n_ending = np.bincount(tree.ends, minlength=len(tree))
    min_conv_ids = np.full(len(tree), conv_ids.max())
    np.minimum.at(min_conv_ids, tree.ends, conv_ids)
    tail_lengths = np.zeros(len(tree), np.int64)
    tail_lengths[tree.ends] = conversations["tail"].to_numpy()

    edges = list(tree.descend())
    min_conv_ids = min_conv_ids.tolist()
    n_convs = n_ending.tolist()
    parents, depths, n_children, n_leaves, saved_tokens = (
        [0] * len(tree) for _ in range(5)
    )
    for node, parent in edges:
        parents[node], depths[node] = parent, depths[parent] + 1
    for node, parent in reversed(edges):
        n_leaves[node] = n_leaves[node] or 1
        saved_tokens[node] += (n_convs[node] - 1) * n_words[node]
        min_conv_ids[parent] = min(min_conv_ids[parent], min_conv_ids[node])
        n_convs[parent] += n_convs[node]
        n_children[parent] += 1
        n_leaves[parent] += n_leaves[node]
        saved_tokens[parent] += saved_tokens[node]
    n_leaves[ROOT] = n_leaves[ROOT] or 1

    def get_parent_values(values: list) -> list:
        return [None, *(values[parent] for parent in parents[1:])]

    prefixes = _hash_boundary_prefixes(tree, parents, dictionary)
    ending_ids = arrays.listed(
        conv_ids[np.argsort(tree.ends, kind="stable")],
        arrays.lengths_to_offsets(n_ending),
    )
    counts = n_convs, n_children, n_leaves, saved_tokens
    return (
        min_conv_ids,
        depths,
        get_parent_values(min_conv_ids),
        *counts,
        n_words,
        tail_lengths,
        ending_ids,
        prefixes,
        get_parent_values(prefixes),
    )


def _hash_boundary_prefixes(
    tree: TernarySearchTree, parents: list[int], dictionary: np.ndarray
) -> list[bytes | None]:
    """Compute a chained hash of the turn prefix of each node on the paths of the first and last key."""
    prefixes = [b"", *[None] * (len(tree) - 1)]
    for node in (tree.ends[0], tree.ends[-1]):
        unhashed_nodes = []
        while prefixes[node] is None:
            unhashed_nodes.append(node)
            node = parents[node]
        for node in reversed(unhashed_nodes):
            prefixes[node] = hashlib.sha256(
                prefixes[parents[node]] + dictionary[tree.symbols[node]]
            ).digest()
    return prefixes


def _merge_boundary_nodes(shard_nodes: DataFrame) -> DataFrame:
    """Sum the per-shard counts of each boundary node and correct the errors introduced by sharding.

    The nodes that a shard shares with the previous shard lie on one path. Each was counted as a child in
    both shards, and its words were counted as saved once too few. If the earlier shard's last path continues
    in the next shard, its end node is either not a leaf or a double-counted leaf.
    """
    node_window = Window.partitionBy("prefix")
    subtree_window = Window.partitionBy("shard").orderBy(F.desc("depth"))
    shard, depth, in_prev_shard, in_next_shard = (
        F.col(name) for name in ("shard", "depth", "resumes", "goes_on")
    )

    def to_indicator(condition: Column) -> Column:
        return null_to_zero(condition.cast("long"))

    boundary_flags = {
        "resumes": shard > F.min(shard).over(node_window),
        "goes_on": shard < F.max(shard).over(node_window),
    }
    corrections = {
        "double_children": to_indicator(
            in_prev_shard
            & (depth < F.max(F.when(in_prev_shard, depth)).over(subtree_window))
        ),
        "false_leaves": to_indicator(
            in_next_shard
            & F.bool_or(in_next_shard & (F.col("n_children") == 0)).over(subtree_window)
        ),
        "unsaved_words": F.when(
            in_prev_shard,
            F.sum(F.when(in_prev_shard, F.col("n_words"))).over(subtree_window),
        ),
    }
    return (
        shard_nodes.withColumns(boundary_flags)
        .withColumns(corrections)
        .groupBy("prefix", "parent_prefix", "depth", "tail")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"),
            (F.sum("n_children") - F.sum("double_children")).alias("n_children"),
            (F.sum("n_leaves") - F.sum("false_leaves")).alias("n_leaves"),
            (F.sum("saved_tokens") + total("unsaved_words")).alias("saved_tokens"),
        )
    )


def _hash_endings(batches: Iterator[pa.RecordBatch]) -> tasks.Parts:
    current_key, hasher = None, None
    for batch in batches:
        digest_rows = []
        for *node_key, ids in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            if node_key == current_key:
                hasher.update(f",{ids}".encode())
                continue
            if current_key:
                digest_rows.append((*current_key, hasher.hexdigest()))
            current_key, hasher = node_key, hashlib.sha256(ids.encode())
        yield list(zip(*digest_rows, strict=True))
    if current_key:
        yield [[value] for value in (*current_key, hasher.hexdigest())]
