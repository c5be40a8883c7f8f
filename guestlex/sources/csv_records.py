"""Split CSV files into numbered records in parallel, with support for multiline quoted fields.

A task that starts in the middle of a file cannot know whether it is inside quotes. It therefore parses
each *chunk* of lines speculatively from both initial states, merges lines that belong to the same record
in both cases into *fragments*, and records the chunk's end state and number of record starts. A running
parity over these summaries (one small row per chunk) resolves the actual state, and running sums number
the records.

Files are read once through Spark's text source, so any file system and compressed input are supported.
Only the few records that span multiple fragments are shuffled for reassembly.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from guestlex import storage
from guestlex.functions.columns import null_to_zero
from guestlex.operators.layout import join_skewed, total_bytes
from guestlex.session import limit_listing_parallelism
from guestlex.shipping import ship_package
from guestlex.sources import file_names
from guestlex.sources.csv_quoting import LineParseState, parse_speculatively
from guestlex.sources.schemas import SchemaError

# Each record is reassembled in a single task. A quoted span larger than this is treated as an unclosed quote.
MAX_QUOTED_BYTES = 256 << 20

_AS_READ = "struct<n_begun: long, is_skipped: boolean, is_whole: boolean, ends_inside: boolean>"
# `settled` holds fragments that are complete records under both parse states. All others go in `unsettled`,
# which can be scanned without reading the bulk of the data. The last three columns are set only on the last
# fragment of each chunk.
_PIECES = (
    f"stretch long, line long, settled binary, unsettled binary, if_outside {_AS_READ}, if_inside {_AS_READ}, "
    "path string, split_start long, stretch_bytes long"
)
_NOTE = ("path", "split_start", "stretch_bytes")
_RECORD_KEY = ("id", "path", "file_name", "record_number")


class CsvFiles(NamedTuple):
    """The header of each non-empty file and the data records, with their raw text in ``written``.

    Both DataFrames include ``path`` and ``file_name``. ``records`` are numbered consecutively from 1:
    ``record_number`` within each file, and ``id`` across all files, ordered by file name.
    """

    headers: DataFrame
    records: DataFrame


def split_into_records(
    spark: SparkSession,
    paths: Sequence[str],
    single_line: bool = False,
    staging: str | None = None,
) -> CsvFiles:
    """Split the files at ``paths`` into records, staged in the shared folder (under ``staging`` if given).

    Records end in LF or CRLF. Lines containing only spaces and tabs are skipped unless inside quotes.
    The result is independent of Spark's input splits. As with a sequential parser, an unclosed quote
    consumes the following lines unless ``single_line`` is set. If it spans whole chunks totaling more
    than ``MAX_QUOTED_BYTES``, a :class:`SchemaError` identifies the file and record. This check uses
    only the chunk summaries, so it fails before any task tries to hold that record in memory.
    """
    ship_package(spark)
    split_batches = partial(_split_into_fragments, single_line=single_line)
    fragments = storage.stage(
        _read_lines(spark, paths).mapInArrow(split_batches, _PIECES), staging
    )
    chunks, n_bytes = _resolve_chunk_states(fragments, paths)

    parse_state = _select_parse_state()
    record_number = F.col("begun_in_file") + parse_state["n_begun"] - 1
    numbered = (
        join_skewed(
            fragments.drop(*_NOTE), chunks, ["stretch"], by="line", n_bytes=n_bytes
        )
        .filter(~parse_state["is_skipped"])
        .withColumns(
            {
                "record_number": record_number,
                "id": F.col("in_earlier_files") + record_number,
            }
        )
    )
    sorted_texts = F.sort_array(
        F.collect_list(F.struct("split_start", "line", "unsettled"))
    )["unsettled"]
    fragment_groups = numbered.filter(~parse_state["is_whole"]).groupBy(*_RECORD_KEY)
    reassembled = fragment_groups.agg(
        F.array_join(sorted_texts.cast("array<string>"), "\n")
    )

    def build_records(text: Column) -> DataFrame:
        complete = numbered.filter(parse_state["is_whole"]).select(
            *_RECORD_KEY, text.cast("string").alias("written")
        )
        return complete.union(reassembled)

    # No line before a header can have closed a quote, so headers are always in the `unsettled` column.
    return CsvFiles(
        build_records(F.col("unsettled"))
        .filter("record_number = 0")
        .drop("id", "record_number"),
        build_records(F.coalesce("settled", "unsettled")).filter("record_number > 0"),
    )


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    # Escape glob metacharacters so that Spark treats the paths literally.
    escaped_paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]
    with limit_listing_parallelism(spark):
        lines = spark.read.text(escaped_paths, lineSep="\n")
    return lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").cast("binary").alias("text"),
    )


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch], single_line: bool
) -> Iterator[pa.RecordBatch]:
    """Group lines into fragments. A chunk is one file split's lines within a batch, keyed by its first line ID."""
    for batch in filter(len, batches):
        paths, split_starts, line_ids, lines = batch.columns
        is_chunk_start = _flag_value_changes(paths) | _flag_value_changes(split_starts)
        states = parse_speculatively(lines, is_chunk_start, single_line)
        starts = np.flatnonzero(~(states[0].begins_inside & states[1].begins_inside))
        offsets = np.append(starts, len(lines))
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, lines), pa.scalar(b"\n", lines.type)
        )
        if_outside, if_inside = (
            _build_fragment_metadata(state, offsets) for state in states
        )
        is_complete = pc.and_(if_outside.field("is_whole"), if_inside.field("is_whole"))
        mask_non_final = partial(
            pa.array, mask=~np.append(is_chunk_start, True)[offsets[1:]]
        )
        chunk_indices = np.cumsum(is_chunk_start)[starts] - 1
        sizes = np.add.reduceat(
            pc.binary_length(lines).to_numpy() + 1,
            np.flatnonzero(is_chunk_start),
            dtype=np.int64,
        )
        yield pa.record_batch(
            {
                "stretch": line_ids.filter(is_chunk_start).take(chunk_indices),
                "line": line_ids.take(starts),
                "settled": pc.if_else(is_complete, texts, None),
                "unsettled": pc.if_else(is_complete, None, texts),
                "if_outside": if_outside,
                "if_inside": if_inside,
                "path": paths.take(mask_non_final(starts)),
                "split_start": split_starts.take(mask_non_final(starts)),
                "stretch_bytes": mask_non_final(sizes[chunk_indices]),
            }
        )


def _flag_value_changes(column: pa.Array) -> np.ndarray:
    return np.append(
        True, pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    )


def _build_fragment_metadata(
    state: LineParseState, offsets: np.ndarray
) -> pa.StructArray:
    starts = offsets[:-1]
    ends_inside = state.ends_inside[offsets[1:] - 1]
    fields = {
        "n_begun": state.n_begun[starts],
        "is_skipped": state.is_skipped[starts],
        "is_whole": ~state.begins_inside[starts] & ~ends_inside,
        "ends_inside": ends_inside,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _select_parse_state() -> Column:
    return F.when(F.col("begins_inside"), F.col("if_inside")).otherwise(
        F.col("if_outside")
    )


def _resolve_chunk_states(
    fragments: DataFrame, paths: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return each chunk's initial quote state (``begins_inside``) and record offsets, and that table's size in bytes.

    ``begun_in_file`` includes the header, while ``in_earlier_files`` excludes headers.
    """

    def preceding_rows(*partition_cols: str) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(
            "file_name", "path", "split_start", "stretch"
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    file_window = preceding_rows("file_name", "path")
    file_offset = F.col("begun_in_file")
    n_records = F.col("n_records")
    is_flip = F.col("if_outside.ends_inside")
    n_flips = F.col("n_flips")
    n_begun = _select_parse_state()["n_begun"]
    # A chunk whose end state is independent of its initial state resets the parity, so earlier flips are ignored.
    flips_at_reset = null_to_zero(
        F.max(F.when(is_flip == F.col("if_inside.ends_inside"), n_flips)).over(
            file_window
        )
    )
    local_offset = null_to_zero(
        F.sum(n_records).over(preceding_rows("block"))
    ) - F.greatest(file_offset - 1, F.lit(0))
    is_all_quoted = (n_begun == 0) & _select_parse_state()["ends_inside"]
    record_window = Window.partitionBy("file_name", "path", "begun_in_file")

    summaries = fragments.filter(F.col("path").isNotNull()).drop(
        "line", "settled", "unsettled"
    )
    summaries = summaries.withColumn(
        "file_name", file_names.decode_file_name(F.substring_index("path", "/", -1))
    )
    # Range partitioning relies on sampling, so checkpoint to fix the boundaries. Only one row per partition is collected.
    chunks = storage.checkpoint(
        file_names.restore_long_names(summaries, paths, by="stretch")
        .repartitionByRange("file_name")
        .withColumn("block", F.spark_partition_id())
        .withColumn("n_flips", F.count_if(is_flip).over(file_window))
        .withColumn("begins_inside", (n_flips - flips_at_reset) % 2 == 1)
        .withColumn("begun_in_file", null_to_zero(F.sum(n_begun).over(file_window)))
        .withColumn(
            "n_records",
            F.when((file_offset == 0) & (n_begun > 0), n_begun - 1).otherwise(n_begun),
        )
        .withColumn(
            "quoted_bytes",
            null_to_zero(
                F.sum(F.when(is_all_quoted, F.col("stretch_bytes"))).over(record_window)
            ),
        )
        .withColumn("in_earlier_files", local_offset)
        .drop("if_outside", "if_inside", "n_flips", "stretch_bytes")
    )
    longest_quote = F.max(
        F.struct("quoted_bytes", "begun_in_file", "file_name", "path")
    ).alias("longest")
    partition_stats = (
        chunks.groupBy("block")
        .agg(F.sum(n_records), longest_quote, total_bytes(chunks))
        .collect()
    )
    for row in partition_stats:
        _check_unclosed_quote(*row.longest)
    counts = {partition_id: count for partition_id, count, *_ in partition_stats}
    offsets = accumulate(
        (counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))),
        initial=0,
    )
    partition_offset = F.from_json(F.lit(str(list(offsets))), "array<long>")[
        F.col("block")
    ]
    chunks = chunks.withColumn(
        "in_earlier_files", F.col("in_earlier_files") + partition_offset
    )
    return chunks.drop("block", "n_records", "quoted_bytes"), sum(
        n_bytes for *_, n_bytes in partition_stats
    )


def _check_unclosed_quote(
    quoted_bytes: int, n_begun: int, file_name: str, path: str
) -> None:
    if quoted_bytes > MAX_QUOTED_BYTES:
        record_label = f"record {n_begun - 1}" if n_begun > 1 else "the header"
        raise SchemaError(
            f"{record_label} of {file_name} leaves a quote open for {quoted_bytes:,} bytes or more (at {path}); "
            "close it, or declare every record a single line"
        )
