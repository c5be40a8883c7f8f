"""Upserts on plain Parquet, for tables that are too large to read or rewrite on every change."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlex import storage
from guestlex.operators.layout import broadcast_if_small
from guestlex.operators.reports import create_local_table, top_per_group
from guestlex.session import limit_listing_parallelism
from guestlex.sources.schemas import Schema, to_ddl

MAX_PARTITIONS = 1024

_MANIFEST_FILE = "_manifest.json"


def range_partition_expr(
    key_expr: str, width: int, max_partitions: int = MAX_PARTITIONS
) -> str:
    """Return a ``part`` expression that maps each range of ``width`` values to one of ``max_partitions`` partitions."""
    return f"pmod(({key_expr}) DIV {width}, {max_partitions})"


@dataclass(frozen=True)
class _Manifest:
    """Maps each partition to its versions: a base snapshot followed by deltas."""

    version: int = -1
    parts: dict[str, list[int]] = field(default_factory=dict)
    properties: dict[str, str] = field(default_factory=dict)

    def pieces(self) -> set[tuple[int, str]]:
        return {
            (version, part)
            for part, versions in self.parts.items()
            for version in versions
        }


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per ``key``, partitioned by the SQL expression ``part`` over the key columns.

    Each write creates a numbered version in a subfolder of ``path``, containing only the changed rows.
    A version is committed by writing its manifest, so a failed job leaves the table unchanged and
    rewriting the latest version is idempotent. Lookups read only the partitions of the requested keys.
    A partition with ``max_changes`` deltas is compacted the next time it changes.

    Data that neither of the last two versions references is deleted if this instance wrote it. Data
    left by earlier runs is listed by :meth:`obsolete_folders`, for the owner to archive or delete.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: Sequence[str]
    part: str = "0"
    max_changes: int = 16
    _own_pieces: set[tuple[int, str]] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        manifest = self._manifest()
        return self._rows(manifest, manifest.parts).select(*self.schema)

    def look_up(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows matching ``keys``, from the current snapshot or the one preceding version ``before``.

        ``before`` should be no older than the latest version. ``keys`` is evaluated twice. If it has only
        some of the key columns, all partitions are scanned and rows are matched on those columns.
        """
        manifest = self._manifest(before)
        join_keys = [name for name in self.key if name in keys.columns]
        parts = (
            self._parts_of(keys)
            if len(manifest.parts) > 1 and join_keys == [*self.key]
            else manifest.parts
        )
        return _join_on_keys(
            self._rows(manifest, parts), keys, join_keys, "left_semi"
        ).select(*self.schema)

    def properties(self) -> dict[str, str]:
        """Return the table properties, which are committed atomically with the rows."""
        return self._manifest().properties

    def replace(
        self, rows: DataFrame, properties: Mapping[str, str] | None = None
    ) -> None:
        """Overwrite the entire table with ``rows``."""
        previous = self._manifest()
        version = previous.version + 1
        self._commit(
            self._stamp(rows, version, F.lit(False)),
            version,
            previous,
            previous.parts,
            properties,
        )

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        delete_where: Column | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Insert or replace ``rows`` by key. Rows matching ``delete_where`` delete their key instead."""
        previous = self._manifest(version)
        version = previous.version + 1 if version is None else version
        changes = self._stamp(
            rows, version, F.lit(False) if delete_where is None else delete_where
        )
        parts_to_compact = {
            part
            for part, versions in previous.parts.items()
            if len(versions) > self.max_changes
        }
        if parts_to_compact:
            changes = storage.checkpoint(changes)
            parts_to_compact &= self._parts_of(changes)
            should_compact = self._part().isin(parts_to_compact)
            changes = changes.filter(~should_compact).union(
                self._rows(previous, parts_to_compact, changes.filter(should_compact))
            )
        self._commit(changes, version, previous, parts_to_compact, properties)

    def next_version(self) -> int:
        """Return the last committed version number plus one."""
        return self._manifest().version + 1

    def obsolete_folders(self) -> list[str]:
        """List the folders that neither the current nor the previous version references."""
        current = self._manifest()
        stored = {
            segment
            for version in self._versions()
            if version < current.version
            for segment in self._pieces(version)
        }
        obsolete = stored - current.pieces() - self._manifest(current.version).pieces()
        return [self._folder(*segment) for segment in sorted(obsolete)]

    def _folder(self, version: int, part: str | None = None) -> str:
        return storage.child(
            self.path, f"{version:012d}", *([] if part is None else [f"part={part}"])
        )

    def _versions(self) -> list[int]:
        return sorted(
            map(int, filter(str.isdigit, storage.list_entries(self.spark, self.path))),
            reverse=True,
        )

    def _pieces(self, version: int) -> set[tuple[int, str]]:
        names = storage.list_entries(self.spark, self._folder(version))
        return {(version, name.removeprefix("part=")) for name in names}

    def _manifest(self, before: int | None = None) -> _Manifest:
        for version in self._versions():
            manifest_path = storage.child(self._folder(version), _MANIFEST_FILE)
            if (before is None or version < before) and storage.exists(
                self.spark, manifest_path
            ):
                return _Manifest(
                    **json.loads(storage.read_bytes(self.spark, manifest_path))
                )
        return _Manifest()

    def _part(self) -> Column:
        return F.coalesce(F.expr(self.part).cast("string"), F.lit("none"))

    def _parts_of(self, keys: DataFrame) -> set[str]:
        """Collect the partitions of ``keys``. ``part`` must be low-cardinality, like :func:`range_partition_expr` or a month."""
        return {part for (part,) in keys.select(self._part()).distinct().collect()}

    def _rows(
        self,
        manifest: _Manifest,
        parts: Iterable[str],
        pending: DataFrame | None = None,
    ) -> DataFrame:
        versions_by_part = {
            part: manifest.parts[part] for part in parts if part in manifest.parts
        }
        snapshot = self._scan(
            [(versions[0], part) for part, versions in versions_by_part.items()]
        )
        deltas = [
            (version, part)
            for part, versions in versions_by_part.items()
            for version in versions[1:]
        ]
        if deltas or pending is not None:
            changes = (
                self._scan(deltas)
                if pending is None
                else self._scan(deltas).union(pending)
            )
            latest = top_per_group(changes, self.key, [F.desc("_version")], 1).drop(
                "place"
            )
            snapshot = _join_on_keys(snapshot, changes, self.key, "left_anti").union(
                latest
            )
        return snapshot.filter(~F.col("_deleted"))

    def _scan(self, segments: list[tuple[int, str]]) -> DataFrame:
        schema = to_ddl({**self.schema, "_version": "bigint", "_deleted": "boolean"})
        if not segments:
            return create_local_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        with limit_listing_parallelism(self.spark):
            return reader.parquet(*(self._folder(*segment) for segment in segments))

    def _stamp(self, rows: DataFrame, version: int, is_deleted: Column) -> DataFrame:
        columns = (F.col(name).cast(dtype) for name, dtype in self.schema.items())
        return rows.select(
            *columns,
            F.lit(version).cast("bigint").alias("_version"),
            is_deleted.alias("_deleted"),
        )

    def _commit(
        self,
        rows: DataFrame,
        version: int,
        previous: _Manifest,
        replaced: Iterable[str],
        properties: Mapping | None,
    ) -> None:
        """Write and commit a version, discarding the earlier history of the ``replaced`` partitions."""
        # Rebalance so that small partitions get a single file and large ones are split across tasks.
        writer = rows.withColumn("part", self._part()).hint("rebalance", "part").write
        writer.option("partitionOverwriteMode", "static").parquet(
            self._folder(version), "overwrite", "part"
        )
        new_segments = self._pieces(version)
        parts = {
            part: versions
            for part, versions in previous.parts.items()
            if part not in replaced
        }
        parts |= {part: [*parts.get(part, ()), version] for _, part in new_segments}
        manifest = _Manifest(
            version, parts, {**previous.properties, **(properties or {})}
        )
        content = json.dumps(asdict(manifest)).encode()
        storage.write_bytes(
            self.spark, storage.child(self._folder(version), _MANIFEST_FILE), content
        )

        self._own_pieces.update(new_segments)
        for old_version, part in (
            self._own_pieces - manifest.pieces() - previous.pieces()
        ):
            self._own_pieces.remove((old_version, part))
            is_last_segment = all(
                other_version != old_version for other_version, _ in self._own_pieces
            )
            storage.remove_owned_folder(
                self.spark, self._folder(old_version, None if is_last_segment else part)
            )


def _join_on_keys(
    rows: DataFrame, keys: DataFrame, columns: Sequence[str], how: str
) -> DataFrame:
    keys_df = keys.select(*(F.col(name).alias(f"_{name}") for name in columns))
    return rows.join(
        broadcast_if_small(keys_df),
        [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in columns],
        how,
    )
