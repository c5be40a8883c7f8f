"""Detect and redact PII using gradient-boosted trees over candidate spans.

High-recall patterns generate overlapping candidates, the trees score each by format and context, and a
per-kind threshold is applied to the calibrated probability. Strict pattern matches are always redacted.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlex.llm import arrays, tasks
from guestlex.llm.boosting import BoostedTrees, fit_calibration, fit_trees
from guestlex.llm.ordinal import sigmoid
from guestlex.llm.pii_candidates import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_base_spans,
    find_candidate_spans,
    extract_span_features,
)
from guestlex.operators.layout import spread

_N_FEATURES = len(extract_span_features("0", Span(0, 0, 1)))
_HOLDOUT_MODULUS = 4
_CANDIDATE_BATCH_SIZE = 4096

_REDACTION_SCHEMA = (
    "doc_id long, redacted string, "
    "spans array<struct<kind: string, start: long, end: long, is_base: boolean, probability: double>>"
)


class PiiModel(NamedTuple):
    """Boosted trees, the slope and intercept that calibrate their margins, and per-kind probability thresholds."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.trees.margins(features) + self.intercept)


class _Line(NamedTuple):
    row: int
    offset: int
    text: str

    def in_document(self, span: Span) -> Span:
        return Span(span.start + self.offset, span.kind, span.end + self.offset)


def fit_pii_model(
    examples: DataFrame, min_precision: float = 0.95, max_candidates: int = 40_000
) -> PiiModel:
    """Train on examples whose ``spans`` (``kind``, ``start``, ``end``) label all the PII in their ``text``.

    A candidate is positive if it exactly matches a labeled span. At most ``max_candidates`` are collected
    to the driver, sampled by a hash of the example text. A quarter of the texts is held out to calibrate
    the scores and to select, per kind, the lowest threshold of at least 0.5 that reaches ``min_precision``.
    If no threshold does, for example when a kind has no examples, the model never redacts that kind.
    """
    keyed = examples.dropna(subset="text").select(
        "text", "spans", F.xxhash64("text").alias("key")
    )
    schema = "key long, start long, kind int, end long, is_right boolean, features array<float>"
    candidates = tasks.map_texts(keyed, _label_candidates, schema)
    table = (
        candidates.orderBy("key", "start", "kind", "end")
        .limit(max_candidates)
        .toArrow()
    )
    features = (
        arrays.flatten_lists(table["features"])[0].to_numpy().reshape(-1, _N_FEATURES)
    )
    keys, kinds, labels = (
        table[name].to_numpy() for name in ("key", "kind", "is_right")
    )

    is_holdout = keys % _HOLDOUT_MODULUS == 0
    trees = fit_trees(features[~is_holdout], labels[~is_holdout])
    margins, kinds, labels = (
        trees.margins(features[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    slope, intercept = fit_calibration(margins, labels)
    scores = sigmoid(slope * margins + intercept)
    thresholds = [
        _select_threshold(scores[kinds == kind], labels[kinds == kind], min_precision)
        for kind in range(len(KINDS))
    ]
    return PiiModel(trees, slope, intercept, np.array(thresholds))


def redact_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Return each row's ``doc_id``, PII ``spans``, and ``redacted`` text with placeholders such as ``[EMAIL]``.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and either ``is_base`` set
    (a strict pattern match) or the model's ``probability``. Spans are sorted by start, then kind.
    Base spans of different kinds may overlap. Predicted spans never overlap another span; conflicts are
    resolved by probability, then length. Null text is treated as empty, and rows with a null id are dropped.
    """

    def redact_batch(batch: pa.RecordBatch) -> tuple:
        lines = _prefilter_lines(batch["text"])
        base_by_row = defaultdict(list)
        predicted_by_row = defaultdict(list)
        for line in lines:
            base_by_row[line.row].extend(
                map(line.in_document, find_base_spans(line.text))
            )
        for row, span, probability in _iter_accepted_spans(lines, model):
            predicted_by_row[row].append((span, probability))
        texts = batch["text"].to_pylist()
        findings = [[] for _ in range(len(batch))]
        for row, base_spans in base_by_row.items():
            spans = _resolve_overlaps(
                base_spans, predicted_by_row[row], len(texts[row])
            )
            findings[row] = [
                (KINDS[span.kind], span.start, span.end, score is None, score)
                for span, score in spans
            ]
            texts[row] = _mask_spans(texts[row], (span for span, _ in spans))
        return batch["doc_id"], texts, findings

    return tasks.map_texts(
        tasks.select_texts(spread(documents, "doc_id")), redact_batch, _REDACTION_SCHEMA
    )


def _prefilter_lines(texts: pa.Array) -> list[_Line]:
    """Return the lines that could match a PII pattern, filtering in Arrow so most lines never reach Python."""
    lines, counts = arrays.flatten_lists(pc.split_pattern(texts, "\n"))
    match_indices = (
        pc.indices_nonzero(pc.match_substring_regex(lines, PREFILTER_PATTERN))
        .to_numpy()
        .astype(np.int64)
    )
    rows = arrays.lengths_to_segment_ids(counts)[match_indices]
    starts = arrays.lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    offsets = starts[match_indices] - starts[arrays.lengths_to_offsets(counts)[rows]]
    return list(
        map(
            _Line,
            rows.tolist(),
            offsets.tolist(),
            lines.take(match_indices).to_pylist(),
        )
    )


def _label_candidates(batch: pa.RecordBatch) -> list:
    keys = batch["key"].to_pylist()
    ground_truth = [
        {(span["kind"], span["start"], span["end"]) for span in spans or () if span}
        for spans in batch["spans"].to_pylist()
    ]
    rows = []
    for line in _prefilter_lines(batch["text"]):
        for span in find_candidate_spans(line.text):
            start, kind, end = line.in_document(span)
            is_positive = (KINDS[kind], start, end) in ground_truth[line.row]
            rows.append(
                (
                    keys[line.row],
                    start,
                    kind,
                    end,
                    is_positive,
                    np.float32(extract_span_features(line.text, span)),
                )
            )
    return list(zip(*rows, strict=True))


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    order = np.argsort(probabilities)
    thresholds = np.unique(np.append(probabilities[probabilities > 0.5], 0.5))
    n_below = np.searchsorted(probabilities[order], thresholds)
    true_positives = labels.sum() - arrays.lengths_to_offsets(labels[order])[n_below]
    return thresholds[
        (true_positives > 0)
        & (true_positives >= min_precision * (len(labels) - n_below))
    ].min(initial=np.inf)


def _iter_accepted_spans(
    lines: list[_Line], model: PiiModel
) -> Iterator[tuple[int, Span, float]]:
    candidates = (
        (line, span) for line in lines for span in find_candidate_spans(line.text)
    )
    while candidate_batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
        probabilities = model.probabilities(
            np.float32(
                [
                    extract_span_features(line.text, span)
                    for line, span in candidate_batch
                ]
            )
        )
        for (line, span), probability in zip(
            candidate_batch, probabilities.tolist(), strict=True
        ):
            if probability >= model.thresholds[span.kind]:
                yield line.row, line.in_document(span), probability


def _resolve_overlaps(
    base_spans: list[Span], predicted_spans: list[tuple[Span, float]], text_length: int
) -> list[tuple]:
    selected = []
    coverage_mask = bytearray(text_length)
    ranked = sorted(
        predicted_spans,
        key=lambda pair: (-pair[1], pair[0].start - pair[0].end, pair[0]),
    )
    for span, probability in [*((span, None) for span in base_spans), *ranked]:
        if probability is None or 1 not in coverage_mask[span.start : span.end]:
            coverage_mask[span.start : span.end] = b"\1" * (span.end - span.start)
            selected.append((span, probability))
    return sorted(selected, key=lambda pair: pair[0])


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{KINDS[span.kind].upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
