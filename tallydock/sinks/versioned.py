"""Versioned Parquet tables with atomic commits.

Plain Parquet supports neither merges nor safe overwrites, and an upsert needs both.

Spark writes each change to a new directory under ``data/``. The change is committed by publishing a manifest
under ``versions/`` that lists the table's current directories and files. A write that fails before the
commit leaves the table unchanged. Files are never overwritten or deleted, so readers always see a
consistent snapshot. Each table supports one writer at a time.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallydock.folders import Folder
from tallydock.operators.key_sets import KeySet
from tallydock.workspace import materialize

# Auto-compact once a table exceeds this many uncompacted writes, which happens quickly with streaming.
MAX_UNCOMPACTED_WRITES = 50

_COMPACTED_PREFIX = "compacted-"


class BatchId(NamedTuple):
    """An idempotency key: a source and its increasing batch number. Already committed batches are skipped."""

    source: str
    number: int


@dataclass(frozen=True)
class Version:
    """A table snapshot: its ``parts`` (directories and files under ``data/``) and each source's last batch."""

    number: int
    schema: StructType | None
    parts: list[str]
    last_batches: dict[str, int]

    def includes(self, batch_id: BatchId | None) -> bool:
        return batch_id is not None and batch_id.number <= self.last_batches.get(
            batch_id.source, batch_id.number - 1
        )


_EMPTY_VERSION = Version(0, None, [], {})


class VersionedTable:
    """A versioned table stored at ``path`` and created on first write.

    With ``sort_cols``, every write is range-partitioned by those columns. If the first one increases over
    time, a daily batch's keys fall in a few files, and a merge neither reads nor rewrites the others.
    """

    def __init__(self, spark: SparkSession, path: str, sort_cols: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self._order = list(sort_cols)
        self._folder = Folder(spark, path)

    def version(self, number: int | None = None) -> Version:
        """Return the given version (default: latest). Version 0 is the table before its first write."""
        if number is None:
            number = self._newest_number()
        if number == 0:
            return _EMPTY_VERSION
        manifest = self._folder.read_json(_get_manifest_path(number))
        return Version(
            number,
            StructType.fromJson(manifest["schema"]),
            manifest["parts"],
            manifest["last_batches"],
        )

    def exists(self) -> bool:
        return self._has_version(1)

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read a snapshot of the given version (default: latest). Later writes do not affect it."""
        version = self.version(version_number)
        if version is _EMPTY_VERSION:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return self._scan(version.parts, version.schema)

    def files(self) -> set[str]:
        """Return the names of the current version's data files."""
        return self._files(self.version().parts)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table's data and schema with ``rows``."""
        self._publish(self.version(), rows.schema, [self._write(self._arranged(rows))])

    def append(self, rows: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append ``rows``, unless ``batch_id`` has already been committed."""
        base = self.version()
        if not base.includes(batch_id):
            self._check_fit(rows, base)
            self._publish(
                base,
                rows.schema,
                [*base.parts, self._write(self._arranged(rows))],
                batch_id,
            )

    def merge(
        self,
        rows: DataFrame,
        merge_keys: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: BatchId | None = None,
    ) -> None:
        """Merge ``rows``, replacing stored rows that match on ``merge_keys`` with ``merge_fn(matched_df, rows)``.

        Key matching is null-safe. If no stored row matches, ``rows`` are appended unchanged.
        """
        base = self.version()
        if base.includes(batch_id):
            return
        self._check_fit(rows, base)
        # Range partitioning runs the last stage twice (once for sampling), so defer it until after the merge.
        incoming_df = materialize(rows, "incoming") if base.parts else rows
        retained_parts, matched_df = self._take_out(
            base, KeySet(incoming_df.select(*merge_keys))
        )
        merged_df = (
            incoming_df
            if matched_df is None
            else merge_fn(matched_df, incoming_df).select(*rows.columns)
        )
        self._publish(
            base,
            rows.schema,
            [*retained_parts, self._write(self._arranged(merged_df))],
            batch_id,
        )

    def replace(self, scope: KeySet, rows: DataFrame) -> None:
        """Replace the stored rows in ``scope`` with ``rows``."""
        base = self.version()
        self._check_fit(rows, base)
        retained_parts, _ = self._take_out(base, scope)
        self._publish(
            base, rows.schema, [*retained_parts, self._write(self._arranged(rows))]
        )

    def compact(self) -> None:
        """Compact data written since the last compaction into fewer files, ordered by the sort columns.

        A table without sort columns is sorted in ingestion order.
        """
        base = self.version()
        sort_cols = self._order or [
            (
                "response_id"
                if "response_id" in base.schema.names
                else base.schema.names[0]
            )
        ]
        # Break ties on the row index within each file to spread skewed values across tasks.
        sorted_df = self._scan(_get_uncompacted_parts(base.parts), base.schema).orderBy(
            *sort_cols, "_metadata.row_index"
        )
        compacted_parts = [
            part for part in base.parts if part.startswith(_COMPACTED_PREFIX)
        ]
        self._publish(
            base,
            base.schema,
            [*compacted_parts, self._write(sorted_df, _COMPACTED_PREFIX)],
        )

    def added_between(
        self, start_version: int, end_version: int, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Return rows in ``end_version`` but not in ``start_version``, compared on ``columns``.

        Only files that differ between the versions are read.
        """
        old = self.version(start_version)
        new = self.version(end_version)
        old_files, new_files = (
            self._files(set(a.parts) - set(b.parts))
            for a, b in ((old, new), (new, old))
        )
        added_df = self._scan(new_files - old_files, new.schema).select(*columns)
        removed_files = old_files - new_files
        return (
            added_df.exceptAll(self._scan(removed_files, new.schema).select(*columns))
            if removed_files
            else added_df
        )

    def unused_paths(self, oldest_needed: int) -> list[str]:
        """List data files not referenced by version ``oldest_needed`` or later, for a retention job to delete.

        Uncommitted files are included, so only call this while no write is in progress.
        """
        versions = [
            self.version(number)
            for number in range(oldest_needed, self.version().number)
        ]
        live_files = self._files(
            {part for version in (*versions, self.version()) for part in version.parts}
        )
        return [
            self._folder / f"data/{name}"
            for name in sorted(self._files(self._folder.names_in("data")) - live_files)
        ]

    def _has_version(self, number: int) -> bool:
        return self._folder.has(_get_manifest_path(number))

    def _newest_number(self) -> int:
        """Find the latest version number by exponential search.

        This relies on contiguous version numbers. Streaming creates too many manifests to list.
        """
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not self._has_version(number),
        )

    def _take_out(
        self, base: Version, scope: KeySet
    ) -> tuple[list[str], DataFrame | None]:
        """Return the parts containing rows outside ``scope``, and the rows inside it (None if there are none).

        Only files with a matching row are rewritten. Their unmatched rows are written to separate files,
        which gradually isolates cold data from frequently updated rows.
        """
        touched_files = self._files_touching(base, scope)
        if not touched_files:
            return base.parts, None
        touched_dirs = {name.split("/")[0] for name in touched_files} & set(base.parts)
        untouched_parts = (
            (set(base.parts) - touched_dirs) | self._files(touched_dirs)
        ) - touched_files
        existing_df = self._scan(touched_files, base.schema)
        return [
            *sorted(untouched_parts),
            self._write(scope.rows_outside(existing_df)),
        ], scope.rows_in(existing_df)

    def _files_touching(self, version: Version, scope: KeySet) -> set[str]:
        """Return the files containing a row in ``scope``. Only file names are collected to the driver."""
        if not version.parts:
            return set()
        file_keys_df = self._scan(version.parts, version.schema).selectExpr(
            *scope.columns, "substring_index(_metadata.file_path, '/', -2) AS file_name"
        )
        return {
            row.file_name
            for row in scope.rows_in(file_keys_df)
            .select("file_name")
            .distinct()
            .collect()
        }

    def _check_fit(self, rows: DataFrame, base: Version) -> None:
        if (
            base is not _EMPTY_VERSION
            and rows.schema.simpleString() != base.schema.simpleString()
        ):
            raise ValueError(
                f"{self.path} holds {base.schema.simpleString()}, not {rows.schema.simpleString()}"
            )

    def _files(self, parts: Iterable[str]) -> set[str]:
        """Expand ``parts`` (directories or files) into individual file names."""
        files = set()
        for part in parts:
            files |= (
                {part}
                if "/" in part
                else {
                    f"{part}/{name}" for name in self._folder.names_in(f"data/{part}")
                }
            )
        return files

    def _scan(self, parts: Iterable[str], schema: StructType) -> DataFrame:
        paths = [self._folder / f"data/{part}" for part in sorted(parts)]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return (
            rows.repartitionByRange(*self._order).sortWithinPartitions(*self._order)
            if self._order
            else rows
        )

    def _write(self, rows: DataFrame, prefix: str = "") -> str:
        part = prefix + uuid.uuid4().hex
        rows.write.parquet(self._folder / f"data/{part}")
        return part

    def _publish(
        self,
        base: Version,
        schema: StructType,
        parts: list[str],
        batch_id: BatchId | None = None,
    ) -> None:
        last_batches = base.last_batches | (
            {batch_id.source: batch_id.number} if batch_id else {}
        )
        manifest = {
            "schema": schema.jsonValue(),
            "parts": parts,
            "last_batches": last_batches,
        }
        self._folder.publish_json(_get_manifest_path(base.number + 1), manifest)
        if count_uncompacted_writes(parts) > MAX_UNCOMPACTED_WRITES:
            self.compact()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def count_uncompacted_writes(parts: list[str]) -> int:
    """Count the distinct uncompacted writes in ``parts``."""
    return len({part.partition("/")[0] for part in _get_uncompacted_parts(parts)})


def _get_uncompacted_parts(parts: list[str]) -> list[str]:
    return [part for part in parts if not part.startswith(_COMPACTED_PREFIX)]


def _get_manifest_path(version_number: int) -> str:
    return f"versions/{version_number:012d}.json"
