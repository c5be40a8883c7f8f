"""Partitioned side tables that tasks read directly from shared storage.

They replace a broadcast when the table grows with the corpus: each task reads only the partitions it
needs, one batch at a time, so its input rows do not have to be shuffled for a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from guestlex import storage
from guestlex.llm import arrays, tasks
from guestlex.shipping import ship_package

# Each annotation partition covers 2**_PART_BITS consecutive rows of one source file.
_PART_BITS = 16


@dataclass(frozen=True)
class SideTable:
    uri: str

    @classmethod
    def store(cls, df: DataFrame) -> "SideTable":
        """Write ``df`` as Parquet, partitioned by its integer column ``part``."""
        output_dir = tasks.create_work_folder(df.sparkSession, "side")
        writer = df.write.mode("append").option(
            "parquet.block.size", storage.STAGED_ROW_GROUP_BYTES
        )
        with tasks.frugally(df.sparkSession):
            writer.partitionBy("part").parquet(output_dir)
        return cls(storage.to_arrow_uri(df.sparkSession, output_dir))

    def batches(
        self, partition_id: int, batch_size: int = 4096
    ) -> Iterator[pa.RecordBatch]:
        """Yield the batches of one possibly empty partition, without the ``part`` column. Runs on executors."""
        file_system, root = FileSystem.from_uri(self.uri)
        files = file_system.get_file_info(
            FileSelector(f"{root}/part={partition_id}", allow_not_found=True)
        )
        if not files and file_system.get_file_info(root).type == FileType.NotFound:
            raise FileNotFoundError(f"this executor cannot reach {self.uri}")
        for file in files:
            if file.extension == "parquet":
                with file_system.open_input_file(file.path) as stream:
                    yield from pq.ParquetFile(stream).iter_batches(
                        batch_size, use_threads=False
                    )


def make_addressable(df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Return ``df`` as a Parquet scan, along with the ``part`` and ``row`` columns that form each row's address.

    An address is a position in a file, so it is stable regardless of how Spark splits later scans. A DataFrame
    that is more than deterministic projections and filters over Parquet is first materialized to shared storage.
    """
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        df = tasks.settle(df)
    metadata = df.metadataColumn("_metadata")
    partition_id = F.xxhash64(
        metadata["file_path"], F.shiftright(metadata["row_index"], _PART_BITS)
    )
    return df, [partition_id.alias("part"), metadata["row_index"].alias("row")]


class RowAnnotations:
    """Sparse ``note`` values for a table from :func:`make_addressable`, joined back without shuffling that table."""

    def __init__(self, annotations: DataFrame):
        ship_package(annotations.sparkSession)
        self._table = SideTable.store(annotations.select("part", "row", "note"))
        self._type = annotations.schema.toNullable()["note"].dataType
        self._held = {}

    def of(self, partition_ids: pa.Array, row_ids: pa.Array) -> pa.Array:
        """Return the annotation at each address, or null. Runs on executors and caches only this call's partitions."""
        partition_ids, row_ids = partition_ids.to_numpy(), row_ids.to_numpy()
        self._held = {
            part: self._held.get(part) or self._read(part)
            for part in np.unique(partition_ids).tolist()
        }
        chunks = [
            values.take(pc.index_in(row_ids[partition_ids == part], keys))
            for part, (keys, values) in self._held.items()
        ]
        values_by_partition = arrays.unchunked(
            pa.chunked_array(chunks, to_arrow_type(self._type))
        )
        return values_by_partition.take(
            np.argsort(np.argsort(partition_ids, kind="stable"))
        )

    def column(self, address_cols: list[Column]) -> Column:
        """Return the :meth:`of` lookup as a column expression. Only the address columns leave the JVM."""

        def look_up(partition_ids: pa.Array, row_ids: pa.Array) -> pa.Array:
            return self.of(partition_ids, row_ids)

        # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each filter on its result.
        return F.arrow_udf(look_up, self._type).asNondeterministic()(*address_cols)

    def _read(self, partition_id: int) -> tuple[pa.Array, pa.Array]:
        schema = pa.schema({"row": pa.int64(), "note": to_arrow_type(self._type)})
        annotations = pa.Table.from_batches(
            [batch.cast(schema) for batch in self._table.batches(partition_id)], schema
        )
        return tuple(map(arrays.unchunked, annotations.columns))
