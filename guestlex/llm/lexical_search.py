"""Batch BM25 retrieval with pipelined term partitioning (Moffat et al., 2007).

Each term is assigned to one of a few stages. A bundle of items (queries) passes through the stages in
order, with one sparse accumulator per item holding the documents matched so far and their scores. Each
stage cogroups the bundle with its posting lists and adds their scores; the last also selects the top k.

The rarest terms are processed first, so accumulators stay small while they are shuffled and only become
dense in the final stage. Each stage's posting lists are also sharded by document, so very common terms
do not create skewed groups. All score contributions are integers, so summation order does not matter.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlex.functions.columns import total
from guestlex.llm import arrays, hashing, tasks
from guestlex.operators.layout import join_skewed, spread
from guestlex.operators.reports import create_local_table, top_per_group

# Ratio between the maximum document frequencies of consecutive stages.
_STAGE_RATIO = 8
# Per-document overhead, in addition to the text, used when sizing a shard.
_BYTES_PER_DOCUMENT = 128

# Each shard has one row with a null term that lists its documents. Postings refer to positions in that list.
_INDEX_SCHEMA = "shard long, term binary, n_documents long, n_uses long, places binary, counts binary, doc_ids binary"
_ACCUMULATOR_SCHEMA = (
    "shard long, bundle long, item_id long, places binary, scores binary"
)
_ROUTING_KEYS = ["shard", "bundle"]


class CorpusStats(NamedTuple):
    """The number of documents with at least one term, and the total number of term occurrences."""

    n_documents: int
    n_terms: int


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, with ``k1`` in tenths and ``b`` in percent."""

    k1_tenths: int = 20
    b_percent: int = 50

    def weight(self, doc_freq: Column, corpus: CorpusStats) -> Column:
        """Return the inverse document frequency (IDF), in thousandths, of a term found in ``doc_freq`` documents."""
        return F.floor(
            1000 * F.log(float(2 * corpus.n_documents + 2) / (2 * doc_freq + 1))
        )

    def damping(self, doc_lengths: np.ndarray, corpus: CorpusStats) -> np.ndarray:
        """Return each document's length normalization, ``k1 * (1 - b + b * dl / avgdl)``, in thousandths."""
        scaled_lengths = (
            doc_lengths.astype(object)
            * (self.b_percent * corpus.n_documents)
            // max(corpus.n_terms, 1)
        )
        return self.k1_tenths * (100 - self.b_percent + scaled_lengths.astype(np.int64))

    def saturation(self, term_freqs: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return the term frequency saturation, the fraction of its weight that a term contributes, in millionths."""
        return 1_000_000_000 * term_freqs // (1000 * term_freqs + damping)


DEFAULT_BM25 = Bm25()


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    k: int = 50,
    bm25: Bm25 = DEFAULT_BM25,
    n_stages: int = 3,
    bundle_items: int = 256,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each item's top ``k`` documents scoring above 0: ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased, and
    are compared bytewise. Terms are deduplicated within each item (``item_id``, ``text``). Ties go to
    the smaller ``doc_id``. Null or empty texts have no terms and never match, and rows with a null id
    are dropped. Rows with the same ``item_id`` are merged into one item, whereas each row of
    ``documents`` is a separate document, even if duplicated. Empty input returns no rows.

    The last three parameters only affect performance. A task holds ``bundle_items`` accumulators over
    one shard of documents, which covers about ``shard_bytes`` of text. No text is shuffled.
    """
    if min(k, n_stages, bundle_items, shard_bytes) < 1:
        raise ValueError("k, n_stages, bundle_items and shard_bytes must be positive")
    item_terms = tasks.settle(_extract_item_terms(items))
    build_shards = partial(
        _build_inverted_shards,
        sift=tasks.build_hash_prefilter(item_terms.select("hash")),
        shard_bytes=shard_bytes,
    )
    index = tasks.settle(
        tasks.map_partitions(
            tasks.select_texts(spread(documents, "doc_id")), build_shards, _INDEX_SCHEMA
        )
    )
    doc_lists, postings = index.filter(F.col("term").isNull()), index.filter(
        F.col("term").isNotNull()
    )
    n_shards, *corpus_totals = doc_lists.agg(
        F.count("*"), total("n_documents"), total("n_uses")
    ).first()
    corpus = CorpusStats(*corpus_totals)

    n_bundles = items.count() // bundle_items + 1
    term_assignments = tasks.settle(
        _assign_terms(item_terms, postings, bm25, corpus, n_stages, n_bundles)
    )
    assigned_postings = join_skewed(postings, term_assignments, ["term"], by="shard")
    doc_lists = doc_lists.withColumn("bundle", tasks.explode_range(n_bundles))

    def run_stage(
        bundles: DataFrame,
        stage: int,
        finalize: Callable[[_ScoringStage], tasks.Parts],
        schema: str,
    ) -> DataFrame:
        stage_index = assigned_postings.filter(F.col("stage") == stage).unionByName(
            doc_lists, allowMissingColumns=True
        )
        return tasks.map_cogroups(
            bundles,
            stage_index.select(
                *_ROUTING_KEYS, "item_ids", "weight", "places", "counts", "doc_ids"
            ),
            _ROUTING_KEYS,
            lambda accumulators, index_rows: finalize(
                _ScoringStage(accumulators, index_rows, bm25, corpus)
            ),
            schema,
            n_groups=n_shards * n_bundles,
        )

    bundles = create_local_table(documents.sparkSession, [], _ACCUMULATOR_SCHEMA)
    for stage in range(n_stages - 1):
        bundles = run_stage(bundles, stage, _ScoringStage.hand_on, _ACCUMULATOR_SCHEMA)
    shard_top_k = run_stage(
        bundles,
        n_stages - 1,
        partial(_ScoringStage.select, k=k),
        "item_id long, doc_id long, score long",
    )
    ranked = top_per_group(shard_top_k, ["item_id"], [F.desc("score"), "doc_id"], k)
    return ranked.select("item_id", F.col("place").alias("rank"), "doc_id", "score")


def _extract_item_terms(items: DataFrame) -> DataFrame:
    def tokenize(batch: pa.RecordBatch) -> tuple:
        terms = hashing.tokenize_search_terms(batch["text"])
        item_ids = batch["item_id"].take(
            arrays.lengths_to_segment_ids(np.diff(terms.offsets))
        )
        return item_ids, terms.spelled(), terms.hashes().view(np.int64)

    valid_items = items.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).dropna()
    return tasks.map_texts(
        valid_items, tokenize, "item_id long, term binary, hash long"
    ).distinct()


def _build_inverted_shards(
    batches: Iterator[pa.RecordBatch], sift: Callable, shard_bytes: int
) -> tasks.Parts:
    """Split a task's documents into shards and yield each shard's document list and posting lists.

    Posting lists are built only for terms that pass the ``sift`` prefilter.
    """
    shards = (
        shard
        for rows in tasks.coalesce_batches(batches, shard_bytes)
        for chunk in tasks.iter_text_chunks(rows, 2 * shard_bytes)
        for shard in chunk.combine_chunks().to_batches(
            shard_bytes // _BYTES_PER_DOCUMENT + 1
        )
    )
    for shard_id, rows in enumerate(shards, TaskContext.get().partitionId() << 32):
        rows = rows.sort_by("doc_id")
        tokens = hashing.tokenize_search_terms(rows["text"])
        lengths, terms = np.diff(tokens.offsets), tokens.spelled().dictionary_encode()
        doc_list = (
            lengths.astype(np.int32).tobytes(),
            rows["doc_id"].to_numpy().tobytes(),
        )
        yield [
            [value]
            for value in (
                shard_id,
                None,
                np.count_nonzero(lengths),
                lengths.sum(),
                None,
                *doc_list,
            )
        ]

        is_item_term = np.zeros(len(terms.dictionary), bool)
        is_item_term[sift(hashing.hash_values(terms.dictionary))] = True
        term_ids = terms.indices.to_numpy().astype(np.int64)
        pairs, term_freqs = np.unique(
            (term_ids << 32 | arrays.lengths_to_segment_ids(lengths))[
                is_item_term[term_ids]
            ],
            return_counts=True,
        )
        starts, doc_freqs = arrays.runs(pairs >> 32)
        yield (
            np.full(len(starts), shard_id),
            terms.dictionary.take(pairs[starts] >> 32),
            doc_freqs,
            np.add.reduceat(term_freqs, starts),
            *(
                arrays.pack_binary(
                    column.astype(np.int32), arrays.lengths_to_offsets(doc_freqs)
                )
                for column in (pairs, term_freqs)
            ),
            pa.nulls(len(starts)),
        )


def _assign_terms(
    item_terms: DataFrame,
    postings: DataFrame,
    bm25: Bm25,
    corpus: CorpusStats,
    n_stages: int,
    n_bundles: int,
) -> DataFrame:
    """Return each ``term`` with its ``weight``, its assigned ``stage`` and, per ``bundle``, the items containing it."""
    doc_freq = F.sum("n_documents")
    stages_from_last = F.floor(
        F.log(float(_STAGE_RATIO), corpus.n_documents / doc_freq)
    )
    terms = postings.groupBy("term").agg(
        bm25.weight(doc_freq, corpus).alias("weight"),
        F.greatest(n_stages - 1 - stages_from_last, F.lit(0)).alias("stage"),
    )
    grouped = item_terms.groupBy(
        "term", tasks.hash_bucket(n_bundles, "item_id").alias("bundle")
    )
    return grouped.agg(F.collect_list("item_id").alias("item_ids")).join(
        terms.filter("weight > 0"), "term"
    )


class _ScoringStage:
    """Scores one bundle of items against one stage's posting lists in one shard."""

    def __init__(
        self,
        accumulators: pa.Table,
        index_rows: pa.Table,
        bm25: Bm25,
        corpus: CorpusStats,
    ):
        doc_list = index_rows.filter(index_rows["doc_ids"].is_valid())
        postings = index_rows.filter(index_rows["doc_ids"].is_null())
        self._route = [doc_list[name][0].as_py() for name in _ROUTING_KEYS]
        self._doc_ids, _ = arrays.unpack_binary(doc_list["doc_ids"], np.int64)
        self._carried = {row["item_id"]: row for row in accumulators.to_pylist()}

        damping = bm25.damping(
            arrays.unpack_binary(doc_list["counts"], np.int32)[0], corpus
        )
        doc_idx, offsets = arrays.unpack_binary(postings["places"], np.int32)
        term_freqs = arrays.unpack_binary(postings["counts"], np.int32)[0].astype(
            np.int64
        )
        term_scores = np.repeat(
            postings["weight"].to_numpy(), np.diff(offsets)
        ) * bm25.saturation(term_freqs, damping[doc_idx])
        self._lists_of = {item_id: [] for item_id in self._carried}
        for item_ids, start, end in zip(
            postings["item_ids"].to_pylist(), offsets, offsets[1:], strict=False
        ):
            for item_id in item_ids:
                self._lists_of.setdefault(item_id, []).append(
                    (doc_idx[start:end], term_scores[start:end])
                )

    def hand_on(self) -> tasks.Parts:
        """Yield the bundle's updated accumulators for the next stage."""
        rows = [
            (
                *self._route,
                item_id,
                doc_idx.astype(np.int32).tobytes(),
                scores.tobytes(),
            )
            for item_id, doc_idx, scores in self._accumulate()
        ]
        yield list(zip(*rows, strict=True))

    def select(self, k: int) -> tasks.Parts:
        """Yield each item's top ``k`` documents in the shard. Documents are in id order, so a stable sort breaks ties."""
        results = []
        for item_id, doc_idx, scores in self._accumulate():
            candidates = np.flatnonzero(
                scores >= (np.partition(scores, -k)[-k] if len(scores) > k else 0)
            )
            top = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
            results.append(
                (np.full(len(top), item_id), self._doc_ids[doc_idx[top]], scores[top])
            )
        yield [np.concatenate(column) for column in zip(*results, strict=True)]

    def _accumulate(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for item_id, posting_lists in self._lists_of.items():
            scores = np.zeros(len(self._doc_ids), np.int64)
            if acc := self._carried.get(item_id):
                scores[np.frombuffer(acc["places"], np.int32)] = np.frombuffer(
                    acc["scores"], np.int64
                )
            for doc_idx, term_scores in posting_lists:
                scores[doc_idx] += term_scores
            doc_idx = np.flatnonzero(scores)
            yield item_id, doc_idx, scores[doc_idx]
