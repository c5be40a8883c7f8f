"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are
interleaved, one bit per language in each slot, so ANDing an n-gram's slots gives a bitmask of the
languages that contain it. The predicted language is the one with the highest hit rate, after
correcting for its filter's false positive rate.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guestlex.llm import arrays, tasks
from guestlex.llm.hashing import GOLDEN_GAMMA, mix64
from guestlex.operators.layout import spread
from guestlex.operators.reports import create_local_table

UNDETERMINED = "und"
MAX_MODEL_BYTES = 64 << 20

_N_HASHES = 3
_WINDOW_CHARS = 1 << 16
_MAX_BUFFERED_NGRAMS = 1 << 22


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language, in descending order of training text size.

    The filter for ``languages[i]`` is stored in bit ``i % 8`` of ``planes[i // 8]``.
    """

    languages: list[str]
    max_order: int
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its n-gram hit rate, corrected for false positives."""
        labels = np.array([*self.languages, UNDETERMINED], object)
        if not self.languages:
            return np.repeat(labels, len(texts)), np.zeros(len(texts))
        hits = np.zeros((len(texts), len(self.languages)))
        totals = np.zeros(len(texts))
        for ngrams, rows in _iter_ngram_hashes(texts, self.max_order):
            starts, counts = arrays.runs(rows)
            totals[rows[starts]] += counts
            masks = np.bitwise_and.reduce(
                self.planes.take(_hash_to_slots(ngrams, self.planes.shape[1]), axis=1),
                axis=1,
            )
            for lang_idx in range(len(self.languages)):
                hits[rows[starts], lang_idx] += np.add.reduceat(
                    _get_language_bits(masks, lang_idx), starts, dtype=np.int32
                )
        fp_rates = self.false_positive_rates
        scores = np.clip(
            (hits / np.maximum(totals, 1)[:, None] - fp_rates)
            / np.maximum(1 - fp_rates, 1e-9),
            0,
            1,
        )
        return labels[np.where(totals > 0, scores.argmax(axis=1), -1)], scores.max(
            axis=1
        )


def fit_language_filters(
    examples: DataFrame,
    max_order: int = 4,
    slot_bits: int = 20,
    min_rate: float = 1e-6,
    min_relative_rate: float = 0.2,
) -> LanguageFilters:
    """Fit the filters on the rows of ``examples`` with a non-null ``lang`` and at least one letter in ``text``.

    An n-gram of up to ``max_order`` characters is added to a language's filter if its relative frequency
    in that language is at least ``min_rate``, and at least ``min_relative_rate`` times that in any other
    language. This excludes foreign quotations and label noise regardless of corpus size. Each filter has
    ``2 ** slot_bits`` bits.
    """
    spark = examples.sparkSession
    labelled = spread(
        examples.select(
            F.col("lang").cast("string"), F.col("text").cast("string")
        ).dropna(),
        "text",
    )
    count_ngrams = partial(_count_ngrams, max_order=max_order)
    counts = tasks.map_partitions(
        labelled, count_ngrams, "lang string, gram long, n long"
    )
    counts = tasks.settle(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")))

    max_languages = 8 * MAX_MODEL_BYTES >> slot_bits
    totals = (
        counts.groupBy("lang")
        .agg(F.sum("n").alias("total"))
        .orderBy(F.desc("total"), "lang")
    )
    totals = totals.take(max_languages + 1)
    if len(totals) > max_languages:
        raise ValueError(
            f"filters of 2 ** {slot_bits} bits allow for {max_languages} languages at most"
        )
    lang_rows = [(*row, lang_idx) for lang_idx, row in enumerate(totals)]
    counts = counts.join(
        F.broadcast(
            create_local_table(spark, lang_rows, "lang string, total long, number int")
        ),
        "lang",
    )
    rate = F.col("n") / F.col("total")
    threshold = F.greatest(
        F.lit(min_rate),
        min_relative_rate * F.max(rate).over(Window.partitionBy("gram")),
    )
    members = (
        counts.withColumn("is_member", rate >= threshold)
        .filter("is_member")
        .select("number", "gram")
    )

    planes = _build_bit_planes(members, len(totals), 1 << slot_bits)
    fill_ratios = np.array(
        [_get_language_bits(planes, lang_idx).mean() for lang_idx in range(len(totals))]
    )
    return LanguageFilters(
        [row.lang for row in totals], max_order, planes, fill_ratios**_N_HASHES
    )


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred`` and ``score`` (0 to 1), based only on that row's full text.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no
    languages. Ties go to the language with more training text. Rows with a null id are dropped.
    """
    broadcast_filters = documents.sparkSession.sparkContext.broadcast(filters)
    return tasks.map_texts(
        tasks.select_texts(spread(documents, "doc_id")),
        lambda batch: (
            batch["doc_id"],
            *broadcast_filters.value.predict(batch["text"]),
        ),
        "doc_id long, lang_pred string, score double",
    )


def _build_bit_planes(members: DataFrame, n_languages: int, n_slots: int) -> np.ndarray:
    def to_bit_positions(batch: pa.RecordBatch) -> tuple:
        planes, bits = divmod(batch["number"].to_numpy().astype(np.int64), 8)
        slots = _hash_to_slots(batch["gram"].to_numpy().view(np.uint64), n_slots)
        return (((planes * n_slots + slots) * 8 + bits).ravel(),)

    n_planes = -(-n_languages // 8)
    positions = tasks.map_partitions(
        members, lambda batches: map(to_bit_positions, batches), "bit long"
    )
    return tasks.collect_bitmap(positions, n_planes * n_slots).reshape(
        n_planes, n_slots
    )


@cache
def _build_letter_mask() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lowercased letters and the row index of each.

    A single 0 marks each run of non-letters and both ends of every text.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    offsets = arrays.lengths_to_offsets([len(text) for text in padded])
    is_letter = _build_letter_mask()[codepoints]
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    keep_idx = np.flatnonzero(keep_mask)
    return (codepoints * is_letter)[keep_idx], arrays.lengths_to_segment_ids(
        np.diff(np.searchsorted(keep_idx, offsets))
    )


def _iter_ngram_hashes(
    texts: pa.Array, max_order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and ascending row indices of the n-grams containing a letter, per window and n-gram order."""
    all_codepoints, all_rows = _extract_letters(texts)
    for start in range(0, len(all_codepoints), _WINDOW_CHARS):
        window = slice(start, start + _WINDOW_CHARS + max_order - 1)
        codepoints = all_codepoints[window].astype(np.uint64)
        rows = all_rows[window]
        hashes = np.ones(len(codepoints) + 1, np.uint64)
        for offset in range(min(max_order, len(codepoints))):
            hashes = hashes[:-1] * GOLDEN_GAMMA + codepoints[offset:]
            is_valid = rows[:-offset] == rows[offset:] if offset else codepoints > 0
            valid_idx = np.flatnonzero(is_valid[:_WINDOW_CHARS])
            yield mix64(hashes[valid_idx]), rows[valid_idx]


def _hash_to_slots(ngrams: np.ndarray, n_slots: int) -> np.ndarray:
    """Map each n-gram to its slots using double hashing, with one row per hash function."""
    hashes = ngrams.view(np.int64)
    return (hashes + np.arange(_N_HASHES)[:, None] * (hashes >> 32 | 1)) & (n_slots - 1)


def _get_language_bits(masks: np.ndarray, lang_idx: int) -> np.ndarray:
    return (masks[lang_idx // 8] >> (lang_idx % 8)) & 1


def _count_ngrams(batches: Iterator[pa.RecordBatch], max_order: int) -> tasks.Parts:
    """Pre-aggregate n-gram counts within the task, flushing the buffer whenever it grows too large."""
    buffer: dict[str, pa.Table] = {}

    def flush() -> tasks.Parts:
        while buffer:
            lang, counts = buffer.popitem()
            yield pa.repeat(lang, len(counts)), *counts.columns

    for batch in batches:
        for chunk in tasks.iter_text_chunks(
            batch.sort_by("lang"), _MAX_BUFFERED_NGRAMS // max_order
        ):
            for lang in chunk["lang"].unique().to_pylist():
                texts = chunk["text"].filter(pc.equal(chunk["lang"], lang))
                ngrams = np.concatenate(
                    [hashes for hashes, _ in _iter_ngram_hashes(texts, max_order)]
                ).view(np.int64)
                counts = pa.table(pc.value_counts(ngrams).flatten(), ["gram", "n"])
                if lang in buffer:
                    grouped = pa.concat_tables([buffer[lang], counts]).group_by(
                        "gram", use_threads=False
                    )
                    counts = (
                        grouped.aggregate([("n", "sum")])
                        .select(["gram", "n_sum"])
                        .rename_columns(["gram", "n"])
                    )
                buffer[lang] = counts
            if sum(map(len, buffer.values())) > _MAX_BUFFERED_NGRAMS // 2:
                yield from flush()
    yield from flush()
