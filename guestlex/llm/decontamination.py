"""Detect exact and near-duplicate benchmark items in training documents using seed-and-extend alignment.

The word n-grams of each item serve as seeds. Rare seeds are the join key between items and candidate
passages, and each candidate is verified with Smith-Waterman alignment. Words are lowercased
alphanumeric tokens, so matching ignores case, punctuation and formatting.

A seed may skip one word before its last word, in the item, the passage or both. These gapped seeds
tolerate a deletion, insertion or substitution, so a match is found even if no n-gram is left intact.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guestlex.functions.columns import null_to_zero, total
from guestlex.llm import arrays, hashing, selection, tasks
from guestlex.llm.alignment import MATCH, compute_local_alignments
from guestlex.operators.layout import fits_broadcast, join_skewed, spread

# Smoothing term added to the corpus word count, so that a few occurrences do not make a word look common.
_PRIOR_WORDS = 10_000
# The candidate items of a document are packed into rows of about this many words.
_WORDS_PER_ROW = 1 << 16


@dataclass(frozen=True)
class MatchRule:
    """Thresholds that determine whether a passage matches an item.

    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion. It must
    reach ``min_similarity`` times the exact-match score, and the score of ``min_words`` matching words
    (or of the whole item, if shorter). The score of ``enough_words`` matching words is always sufficient,
    so partial matches of long items are detected too. Only passages with at least two seeds of
    ``seed_words`` words are aligned, unless the item has just one seed.
    """

    seed_words: int = 3
    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 13

    def needed_scores(self, lengths: np.ndarray) -> np.ndarray:
        required_words = np.clip(
            self.min_similarity * lengths,
            np.minimum(self.min_words, lengths),
            self.enough_words,
        )
        return MATCH * required_words


DEFAULT_RULE = MatchRule()


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
    max_seed_rate: float = 1e-6,
) -> DataFrame:
    """Find all passages that match an item (``item_id``, ``text``) in ``benchmark``.

    Returns ``doc_id``, ``item_id``, the alignment ``score``, ``similarity`` (a fraction of the exact-match
    score), and the zero-based passage bounds ``start_word`` (inclusive) and ``end_word`` (exclusive).

    A seed is rare if its expected rate of chance occurrence, estimated from corpus word frequencies and
    multiplied by the number of items containing it, is at most ``max_seed_rate``. Every item window long
    enough to count as a match also retains the rarer half of its seeds, so exact matches are found
    however common their words are. The observed frequency of the seed itself is not used, so heavily
    duplicated leaks are still detected. Items that are null or shorter than a seed never match,
    duplicate rows count once, and items with a null id are still searched for.
    """
    texts = tasks.select_versioned_texts(spread(documents, "doc_id"))
    raw_items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).dropna(subset="text")
    items = tasks.map_texts(
        raw_items.distinct().withColumn("item", F.xxhash64("item_id", "text")),
        partial(_tokenize_items, n_words=rule.seed_words),
        "item long, item_id long, words array<long>",
    )
    items = tasks.settle(items)
    seeds = tasks.settle(
        _select_rare_seeds(
            items, _compute_word_frequencies(texts, items), rule, max_seed_rate
        )
    )
    hits = tasks.settle(_find_seed_hits(texts, seeds, rule.seed_words))

    candidates = (
        join_skewed(hits, seeds, ["seed"], by="doc_id")
        .groupBy(*tasks.TEXT_KEY, "item", "needed")
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "seed")))["position"].alias(
                "positions"
            )
        )
        .filter(F.size("positions") >= F.col("needed"))
    )
    cumulative_words = F.sum(F.size("words")).over(
        Window.partitionBy(*tasks.TEXT_KEY).orderBy("item")
    )
    candidates_by_text = (
        join_skewed(candidates, items, ["item"], by="doc_id")
        .withColumn("portion", F.floor(cumulative_words / _WORDS_PER_ROW))
        .groupBy(*tasks.TEXT_KEY, "portion")
        .agg(
            F.collect_list(F.struct("item_id", "words", "needed", "positions")).alias(
                "candidates"
            )
        )
    )
    return tasks.map_texts(
        _join_texts(tasks.settle(candidates_by_text), documents),
        partial(_align_candidates, rule=rule),
        "doc_id long, item_id long, score long, similarity double, start_word long, end_word long",
    ).distinct()


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``doc_id``, ``is_contaminated``, ``n_passages`` and the best-matching passage for each row.

    The best match is described by ``similarity`` (0 if there is none), ``item_id``, ``start_word`` and
    ``end_word``. Ties are broken by smallest item id, then earliest passage. Null or empty texts are
    not flagged, rows with a null id are dropped, and rows with the same id get the same result.
    """
    sort_key = F.struct(
        (-F.col("similarity")).alias("order"),
        "item_id",
        "start_word",
        "end_word",
        "similarity",
    )
    leaks = find_leaks(documents, benchmark, rule)
    leaks = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n"), F.min(sort_key).alias("best")
    )
    return (
        tasks.select_texts(documents)
        .join(leaks, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n").isNotNull().alias("is_contaminated"),
            F.coalesce("n", F.lit(0)).alias("n_passages"),
            F.coalesce("best.similarity", F.lit(0.0)).alias("similarity"),
            "best.item_id",
            "best.start_word",
            "best.end_word",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Return the rows of ``documents`` that match no benchmark item, preserving all columns."""
    return selection.drop_rejected_ids(
        documents, lambda: find_leaks(documents, benchmark, rule)
    )


def _tokenize_items(batch: pa.RecordBatch, n_words: int) -> tuple:
    words = hashing.tokenize_alphanumeric(batch["text"])
    hashes = arrays.listed(words.hashes().view(np.int64), words.offsets)
    long_enough = np.diff(words.offsets) >= n_words
    return tuple(
        column.filter(long_enough)
        for column in (batch["item"], batch["item_id"], hashes)
    )


def _extract_seeds(
    words: np.ndarray,
    offsets: np.ndarray,
    n_words: int,
    sift: Callable[[np.ndarray], np.ndarray] | None = None,
) -> tuple[np.ndarray, ...]:
    """Return each seed's row index, positions in ``words`` and hash, optionally prefiltered by ``sift``."""
    patterns = [np.arange(n_words)]
    if n_words > 1:
        patterns.append(np.append(np.arange(n_words - 1), n_words))
    results = []
    for pattern in patterns:
        count = max(len(words) - pattern[-1], 0)
        shifted_words = (words[shift : shift + count] for shift in pattern)
        seeds = reduce(
            lambda acc, word: hashing.mix64(acc + word), shifted_words, np.uint64(0)
        ).view(np.int64)
        starts = sift(seeds) if sift else np.arange(count)
        rows = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + pattern[-1] < offsets[rows + 1]
        results.append(
            (
                rows[in_bounds],
                starts[in_bounds, None] + pattern,
                seeds[starts[in_bounds]],
            )
        )
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def _compute_word_frequencies(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the smoothed corpus frequency (``rate``) of each ``word`` in the items."""
    prefilter = tasks.build_hash_prefilter(items.select(F.explode("words")))

    def count_words(batch: pa.RecordBatch) -> tuple:
        """Count words by hash, grouping those rejected by the prefilter under hash 0."""
        hashes = hashing.tokenize_alphanumeric(batch["text"]).hashes().view(np.int64)
        words, counts = np.unique(hashes[prefilter(hashes)], return_counts=True)
        return np.append(words, 0), np.append(counts, len(hashes) - counts.sum())

    counts = tasks.map_texts(texts, count_words, "word long, n long")
    counts = tasks.settle(counts.groupBy("word").agg(F.sum("n").alias("n")))
    n_words = counts.agg(total("n")).first()[0]
    return counts.select("word", (F.col("n") / (n_words + _PRIOR_WORDS)).alias("rate"))


def _select_rare_seeds(
    items: DataFrame, word_rates: DataFrame, rule: MatchRule, max_rate: float
) -> DataFrame:
    """Return the rare seeds of each ``item`` and the number of seed hits a passage needs to be aligned."""
    n_words = rule.seed_words

    def list_seeds(batch: pa.RecordBatch) -> tuple:
        """List seeds with their runs. A run is a window of the minimum match length, identified by its start."""
        words, lengths = arrays.flatten_lists(batch["words"])
        rows, positions, seeds = _extract_seeds(
            words.to_numpy().view(np.uint64),
            arrays.lengths_to_offsets(lengths),
            n_words,
        )
        seed_words = arrays.listed(
            words.take(positions.ravel()), n_words * np.arange(len(rows) + 1)
        )
        positions -= arrays.lengths_to_offsets(lengths)[rows, None]
        run_lengths = (
            np.ceil(rule.needed_scores(lengths) / MATCH)
            .astype(np.int64)
            .clip(n_words)[rows]
        )
        first_runs = np.maximum(positions[:, -1] - run_lengths + 1, 0)
        last_runs = np.minimum(positions[:, 0], lengths[rows] - run_lengths)
        return (
            batch["item"].take(rows),
            seeds,
            seed_words,
            positions[:, 0],
            np.minimum(first_runs, last_runs),
            last_runs,
        )

    schema = "item long, seed long, words array<long>, place long, first_run long, last_run long"
    seeds = tasks.settle(tasks.map_partitions(items, partial(map, list_seeds), schema))
    item_counts = seeds.groupBy("seed", "words").agg(
        F.count_distinct("item").alias("n_items")
    )
    rates = (
        join_skewed(
            item_counts.withColumn("word", F.explode("words")),
            word_rates,
            ["word"],
            by="seed",
            how="left",
        )
        .groupBy("seed")
        .agg((F.product(null_to_zero("rate")) * F.max("n_items")).alias("rate"))
    )
    item_window = Window.partitionBy("item")
    run_window = Window.partitionBy("item", "run")
    return (
        join_skewed(seeds, tasks.settle(rates), ["seed"], by="item")
        .repartition("item")
        .withColumn("run", F.explode(F.sequence("first_run", "last_run")))
        .withColumn(
            "is_rare",
            F.col("rate")
            <= F.greatest(F.median("rate").over(run_window), F.lit(max_rate)),
        )
        .filter("is_rare")
        .withColumn(
            "in_run", F.size(F.collect_set(F.struct("place", "seed")).over(run_window))
        )
        .select(
            "item",
            "seed",
            F.least(F.min("in_run").over(item_window), F.lit(2)).alias("needed"),
        )
        .distinct()
    )


def _find_seed_hits(texts: DataFrame, seeds: DataFrame, n_words: int) -> DataFrame:
    """Return the n-grams that pass the seed prefilter, with their start ``position``. May include false positives."""
    prefilter = tasks.build_hash_prefilter(seeds.select("seed"))

    def find_hits(batch: pa.RecordBatch) -> tuple:
        words = hashing.tokenize_alphanumeric(batch["text"])
        rows, positions, ngrams = _extract_seeds(
            words.hashes(), words.offsets, n_words, prefilter
        )
        return (
            *(batch[name].take(rows) for name in tasks.TEXT_KEY),
            positions[:, 0] - words.offsets[rows],
            ngrams,
        )

    return tasks.map_texts(
        texts, find_hits, "doc_id long, version long, position int, seed long"
    )


def _join_texts(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    """Join ``candidates`` to their texts. If they are too large to broadcast, shuffle only the matching texts."""
    if fits_broadcast(candidates):
        return tasks.select_versioned_texts(spread(documents, "doc_id")).join(
            F.broadcast(candidates), tasks.TEXT_KEY
        )
    candidate_texts = selection.filter_by_ids(tasks.select_texts(documents), candidates)
    return tasks.select_versioned_texts(candidate_texts).join(
        candidates, tasks.TEXT_KEY
    )


def _iter_candidate_passages(
    positions: list[int], min_hits: int, item_length: int
) -> Iterator[tuple[int, int]]:
    """Yield the word range around each cluster of seed hits, padded to fit the item with insertions."""
    first, margin = 0, 2 * item_length
    for last, position in enumerate(positions):
        if last + 1 == len(positions) or positions[last + 1] - position > margin:
            if last - first + 1 >= min_hits:
                yield max(positions[first] - margin, 0), position + margin
            first = last + 1


def _align_candidates(batch: pa.RecordBatch, rule: MatchRule) -> tuple:
    words = hashing.tokenize_alphanumeric(batch["text"])
    texts = np.split(words.hashes(), words.offsets[1:-1])
    pairs = []
    for row, candidates in enumerate(batch["candidates"].to_pylist()):
        for candidate in candidates:
            item = np.array(candidate["words"], np.int64).view(np.uint64)
            for start, end in _iter_candidate_passages(
                candidate["positions"], candidate["needed"], len(item)
            ):
                pairs.append(
                    (row, candidate["item_id"], start, item, texts[row][start:end])
                )
    if not pairs:
        return ()
    rows, item_ids, offsets, items, passages = map(list, zip(*pairs, strict=True))
    scores, starts, ends = compute_local_alignments(items, passages).T
    lengths = np.array([len(item) for item in items])
    columns = (
        batch["doc_id"].take(rows),
        item_ids,
        scores,
        scores / (MATCH * lengths),
        offsets + starts,
        offsets + ends,
    )
    return tuple(
        pa.array(column).filter(scores >= rule.needed_scores(lengths))
        for column in columns
    )
