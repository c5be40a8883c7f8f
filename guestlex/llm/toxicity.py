"""Toxicity grading using ordinal regression on word and word-stem features.

The lowest grade in the training examples means non-toxic. Each text is split into overlapping windows
that cover all of it, and takes the score of its most toxic window. A long text therefore neither dilutes
a single toxic paragraph nor accumulates weak signals from many clean ones.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlex.llm import arrays, hashing, selection, tasks
from guestlex.llm.ordinal import OrdinalModel, CooMatrix, fit_ordinal
from guestlex.operators.layout import broadcast_if_small, spread

# Word prefixes of these byte lengths are also features, so that inflections and compounds share weights.
_STEM_BYTES = range(4, 9)
# Feature selection thresholds: the toxic-to-clean rate ratio, and the G-test critical value at the 0.1% level.
_MIN_RATE_RATIO, _MIN_G = 4, 10.83
_PREFILTER_BITS = 22
# Feature counts are scaled up for texts with fewer words than this.
_LONG_TEXT_WORDS = 1000
# Number of words between window starts. The window size is twice the stride.
_WINDOW_STRIDE = 100


class WindowFeatures(NamedTuple):
    """A ``features`` matrix with one row per window, and the row ``offsets`` of each text's windows."""

    features: CooMatrix
    offsets: np.ndarray

    def worst(self, weights: np.ndarray) -> CooMatrix:
        """Return one row per text: its window with the highest weighted sum. Ties go to the first window."""
        text_ids = arrays.lengths_to_segment_ids(np.diff(self.offsets))
        rows, columns, values, _ = self.features
        top_windows = np.lexsort([-self.features.times(weights), text_ids])[
            self.offsets[:-1]
        ]
        mask = top_windows[text_ids[rows]] == rows
        return CooMatrix(
            text_ids[rows[mask]],
            columns[mask],
            values[mask],
            (len(top_windows), len(weights)),
        )


@dataclass(frozen=True)
class Vocabulary:
    """The hashes of a model's features, sorted in ascending order."""

    hashes: np.ndarray

    @cached_property
    def _sieve(self) -> np.ndarray:
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.hashes >> 64 - _PREFILTER_BITS] = True
        return prefilter

    def windows(self, texts: pa.Array) -> WindowFeatures:
        """Count each feature per window, scaling up short texts by the inverse square root of their relative length."""
        words = hashing.tokenize_alphanumeric(texts)
        hashes, positions = _hash_features(words)
        candidates = np.flatnonzero(
            self._sieve[(hashes >> 64 - _PREFILTER_BITS).view(np.int64)]
        )
        columns = np.searchsorted(self.hashes[:-1], hashes[candidates])
        in_vocab = self.hashes[columns] == hashes[candidates]
        positions = positions[candidates[in_vocab]]
        lengths = np.diff(words.offsets)

        n_windows = np.maximum((lengths - 1) // _WINDOW_STRIDE, 1)
        offsets = arrays.lengths_to_offsets(n_windows)
        text_ids = np.searchsorted(words.offsets, positions, "right") - 1
        window_ids = (positions - words.offsets[text_ids]) // _WINDOW_STRIDE - np.array(
            [[0], [1]]
        )
        keys = (offsets[text_ids] + window_ids) << 32 | columns[in_vocab]
        keys, counts = np.unique(
            keys[(window_ids >= 0) & (window_ids < n_windows[text_ids])],
            return_counts=True,
        )
        rows, columns = divmod(keys, 1 << 32)
        scale = np.sqrt(
            np.maximum(_LONG_TEXT_WORDS / np.repeat(lengths, n_windows)[rows], 1)
        )
        return WindowFeatures(
            CooMatrix(rows, columns, counts * scale, (offsets[-1], len(self.hashes))),
            offsets,
        )


class ToxicityModel(NamedTuple):
    vocabulary: Vocabulary
    regression: OrdinalModel


def fit_toxicity(
    documents: DataFrame,
    grades: DataFrame,
    toxic_grades: int = 1,
    max_examples: int = 40_000,
    l1: float = 0.2,
    l2: float = 0.1,
) -> ToxicityModel:
    """Train a toxicity model on the documents that have an integer ``grade`` in ``grades``, joined on ``doc_id``.

    At most ``max_examples`` labeled documents are sampled, by a hash of their id. Null grades are
    ignored, and texts are deduplicated, keeping the highest grade. Spark selects all features significantly
    associated with toxicity, and each example is collected to the driver as its window with the most of them.

    Binary labels can be refined: ``toxic_grades`` above 1 bins the toxic examples into that many
    grades of similar size, by how much toxic vocabulary they contain.
    """
    valid_grades = (
        grades.select(F.col("doc_id").cast("long"), F.col("grade").cast("long"))
        .dropna()
        .distinct()
    )
    sample = tasks.settle(
        valid_grades.orderBy(F.xxhash64("doc_id"), "grade").limit(max_examples)
    )
    examples = tasks.select_texts(documents).join(broadcast_if_small(sample), "doc_id")
    examples = tasks.settle(examples.groupBy("text").agg(F.max("grade").alias("grade")))
    with tasks.frugally(documents.sparkSession):
        vocabulary = _select_features(examples)
        features, labels = _collect_examples(examples, vocabulary)
    if toxic_grades > 1:
        labels = _refine_labels(labels, features, toxic_grades)
    return ToxicityModel(vocabulary, fit_ordinal(features, labels, l1, l2))


def predict_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, ``is_toxic``, ``toxic_probability``, ``expected_severity`` and median ``grade``.

    ``toxic_probability`` is the probability of any grade above the lowest, and ``is_toxic`` is true if it
    exceeds ``threshold``. A null or empty text scores the same as a text with no in-vocabulary words. A model
    trained on fewer than two grades flags nothing as toxic. Rows with a null id are dropped.
    """

    def predict_batch(batch: pa.RecordBatch) -> tuple:
        regression = model.regression
        exceedances = regression.exceedances(
            model.vocabulary.windows(batch["text"]).worst(regression.weights)
        )
        toxic_prob = exceedances.max(axis=1, initial=0)
        median = regression.grades[(exceedances > 0.5).sum(axis=1)]
        return (
            batch["doc_id"],
            toxic_prob > threshold,
            toxic_prob,
            regression.expected_grades(exceedances),
            median,
        )

    schema = "doc_id long, is_toxic boolean, toxic_probability double, expected_severity double, grade long"
    return tasks.map_texts(
        tasks.select_texts(spread(documents, "doc_id")), predict_batch, schema
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the non-toxic rows of ``documents``, keeping all columns."""
    return selection.drop_rejected_ids(
        documents,
        lambda: predict_toxicity(documents, model, threshold).filter("is_toxic"),
    )


def _hash_features(words: hashing.TokenSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word and stem, and the position of its word within the batch."""
    hashes = [words.hashes()]
    positions = [np.arange(len(words.starts))]
    prefixes = hashing.sliding_uint64(words.data)[words.starts]
    for length in _STEM_BYTES:
        word_indices = np.flatnonzero(words.lengths >= length)
        hashes.append(hashing.mix64(prefixes[word_indices] << 64 - 8 * length))
        positions.append(word_indices)
    return np.concatenate(hashes), np.concatenate(positions)


def _select_features(examples: DataFrame) -> Vocabulary:
    grade_counts = sorted(examples.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        return Vocabulary(np.zeros(0, np.uint64))
    (clean_grade, n_clean), n_toxic = grade_counts[0], sum(
        count for _, count in grade_counts[1:]
    )

    def count_doc_frequencies(batch: pa.RecordBatch) -> tuple:
        words = hashing.tokenize_alphanumeric(batch["text"])
        hashes, positions = _hash_features(words)
        rows = arrays.lengths_to_segment_ids(np.diff(words.offsets))[positions]
        _, first_indices = np.unique(
            hashing.mix64(hashes.copy()) + rows.astype(np.uint64), return_index=True
        )
        features, feature_ids, total_freq = np.unique(
            hashes[first_indices], return_inverse=True, return_counts=True
        )
        is_toxic = batch["grade"].to_numpy()[rows[first_indices]] > clean_grade
        return (
            features.view(np.int64),
            np.bincount(feature_ids[is_toxic], minlength=len(features)),
            total_freq,
        )

    counts = tasks.map_texts(
        examples, count_doc_frequencies, "feature long, in_toxic long, in_all long"
    )
    toxic_freq = F.sum("in_toxic")
    total_freq = F.sum("in_all")
    clean_freq = total_freq - toxic_freq
    g_statistic = 2 * (
        _log_likelihood(toxic_freq, n_toxic) + _log_likelihood(clean_freq, n_clean)
    )
    g_statistic -= 2 * _log_likelihood(total_freq, n_toxic + n_clean)
    meets_rate_ratio = toxic_freq / n_toxic >= _MIN_RATE_RATIO * clean_freq / n_clean
    feature_scores = counts.groupBy("feature").agg(
        F.when(meets_rate_ratio, g_statistic).alias("g")
    )
    selected = feature_scores.filter(F.col("g") >= _MIN_G).toArrow()["feature"]
    return Vocabulary(np.sort(selected.to_numpy().view(np.uint64)))


def _log_likelihood(successes: Column, trials: int) -> Column:
    """Return the binomial log-likelihood at the maximum-likelihood rate, ``successes / trials``."""
    return sum(
        count * F.log(F.greatest(count, F.lit(1)) / trials)
        for count in (successes, trials - successes)
    )


def _collect_examples(
    examples: DataFrame, vocabulary: Vocabulary
) -> tuple[CooMatrix, np.ndarray]:
    def featurize(batch: pa.RecordBatch) -> tuple:
        features = vocabulary.windows(batch["text"]).worst(
            np.ones(len(vocabulary.hashes))
        )
        offsets = np.searchsorted(features.rows, np.arange(len(batch) + 1))
        return (
            batch["key"],
            batch["grade"],
            *(arrays.listed(array, offsets) for array in features[1:3]),
        )

    schema = "key long, grade long, columns array<int>, values array<double>"
    table = (
        tasks.map_texts(
            examples.withColumn("key", F.xxhash64("text")), featurize, schema
        )
        .toArrow()
        .sort_by("key")
    )
    (columns, lengths), (values, _) = arrays.flatten_lists(
        table["columns"]
    ), arrays.flatten_lists(table["values"])
    shape = len(table), len(vocabulary.hashes)
    features = CooMatrix(
        arrays.lengths_to_segment_ids(lengths),
        columns.to_numpy().astype(np.int64),
        values.to_numpy(),
        shape,
    )
    return features, table["grade"].to_numpy()


def _refine_labels(
    labels: np.ndarray, features: CooMatrix, toxic_grades: int
) -> np.ndarray:
    """Assign grade 0 to clean examples and quantile grades from 1 up to toxic ones. Non-binary labels are unchanged."""
    if len(np.unique(labels)) != 2:
        return labels
    is_toxic = labels > labels.min()
    feature_sums = features.times(np.ones(features.shape[1]))
    bin_edges = np.quantile(
        feature_sums[is_toxic], np.arange(1, toxic_grades) / toxic_grades
    )
    return is_toxic * (1 + np.searchsorted(bin_edges, feature_sums))
