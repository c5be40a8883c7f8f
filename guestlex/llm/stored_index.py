"""Persist a learned partition index between runs and append vectors to it without retraining.

The index is a directory of numbered segments, one per write. Each segment stores its rows sorted by
partition and is committed once its small metadata file exists. An interrupted run therefore leaves
the index unchanged, and an append never rewrites the rows of earlier segments.
"""

import io
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from guestlex import storage
from guestlex.llm import tasks
from guestlex.llm.learned_partitions import SHARD_VALUES, PartitionIndex, index_vectors
from guestlex.llm.router import Router
from guestlex.operators.reports import union_all

_SEGMENTS_DIR = "segments"


def save_index(index: PartitionIndex, index_dir: str) -> None:
    """Write ``index`` to ``index_dir``, which must not already contain an index."""
    if _list_segment_numbers(index.rows.sparkSession, index_dir):
        raise FileExistsError(f"{index_dir} already holds an index")
    _write_segment(index, index_dir, 0)


def load_index(spark: SparkSession, index_dir: str) -> PartitionIndex:
    """Load all segments in ``index_dir`` as one index, ready for calibration and search."""
    segments = [
        _read_segment(spark, index_dir, segment_number)
        for segment_number in _list_segment_numbers(spark, index_dir)
    ]
    if not segments:
        raise FileNotFoundError(f"{index_dir} holds no index")
    routers, segment_dfs, sizes, shard_rows = zip(*segments, strict=True)
    return PartitionIndex(
        routers[0], union_all(segment_dfs), sum(sizes), max(shard_rows)
    )


def add_vectors(
    vectors: DataFrame, index_dir: str, shard_values: int = SHARD_VALUES
) -> PartitionIndex:
    """Append valid ``vectors`` to the existing partitions of the index in ``index_dir`` and return the full index.

    Existing ids keep their stored vectors, so appends are idempotent and empty input is a no-op.
    Concurrent writers are not supported. Vectors that drift from the training distribution are still
    found, but need more probes: rebuild the index once the calibrated fraction to probe grows.
    """
    spark = vectors.sparkSession
    index = load_index(spark, index_dir)
    with tasks.scratch(spark):
        new_vectors = tasks.settle(
            vectors.join(index.rows.select("vec_id"), "vec_id", "left_anti")
        )
        if new_vectors.isEmpty():
            return index
        segment = index_vectors(new_vectors, index.router, shard_values)
        _write_segment(
            segment, index_dir, _list_segment_numbers(spark, index_dir)[-1] + 1
        )
    return load_index(spark, index_dir)


def _list_segment_numbers(spark: SparkSession, index_dir: str) -> list[int]:
    return sorted(
        map(
            int,
            filter(
                str.isdigit,
                storage.list_entries(spark, storage.child(index_dir, _SEGMENTS_DIR)),
            ),
        )
    )


def _write_segment(
    segment: PartitionIndex, index_dir: str, segment_number: int
) -> None:
    """Write a segment, using a unique row directory so orphaned files from an interrupted run are never read."""
    router, rows, sizes, shard_rows = segment
    rows_path = f"rows/{uuid.uuid4().hex}"
    metadata = io.BytesIO()
    rows.write.option("parquet.block.size", storage.STAGED_ROW_GROUP_BYTES).parquet(
        storage.child(index_dir, rows_path)
    )
    np.savez(
        metadata,
        rows=rows_path,
        weights=router.weights,
        biases=router.biases,
        sizes=sizes,
        shard_rows=shard_rows,
    )
    storage.write_bytes(
        rows.sparkSession,
        storage.child(index_dir, _SEGMENTS_DIR, str(segment_number)),
        metadata.getvalue(),
    )


def _read_segment(
    spark: SparkSession, index_dir: str, segment_number: int
) -> PartitionIndex:
    metadata = np.load(
        io.BytesIO(
            storage.read_bytes(
                spark, storage.child(index_dir, _SEGMENTS_DIR, str(segment_number))
            )
        )
    )
    router = Router(metadata["weights"], metadata["biases"])
    rows = spark.read.parquet(storage.child(index_dir, metadata["rows"].item()))
    return PartitionIndex(
        router, rows, metadata["sizes"], metadata["shard_rows"].item()
    )
