"""Atomic multi-table commits on top of Parquet.

Plain Parquet has no transactions, so a store treats files as immutable. Every write goes to a new
folder under ``tables/``, and a small manifest under ``versions/`` lists the folders that make up
each table. Readers use the latest manifest, so writing the next one publishes all tables
atomically. Files left by an interrupted job are not in any manifest and are never read.

Large tables are partitioned (see :mod:`firmroll.sources.partitions`). Updates are normally
copy-on-write: Spark rewrites the affected partitions and the next manifest points to the new
folders. Small updates use merge-on-read to avoid that cost: the new rows are appended, and readers
anti-join against tombstones for the superseded rows until a partition has enough to be compacted.

A store supports one writer at a time. A concurrent writer is rejected at commit, which is only
guaranteed on file systems whose rename does not overwrite, such as HDFS.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.runtime import (
    COMPRESSION_OPTIONS,
    is_small_scan,
    new_folder,
    run_concurrently,
)
from firmroll.settings import SMALL_TABLE_ROWS, ROWS_PER_FILE
from firmroll.sieve import BloomFilter
from firmroll.sources.filesystem import Location, listed_bytes
from firmroll.sources.partitions import (
    BUCKET,
    LAYOUTS,
    compute_bucket_count,
    partition_value,
)
from firmroll.sources.tables import FILE_COLUMN, TableFiles, Tables, with_file_column

log = logging.getLogger(__name__)

# A transformation applied in the write tasks, after the last shuffle.
FinalTransform = Callable[[DataFrame], DataFrame]

# Only manifests with tombstones use the newer format, as older readers would return superseded rows.
_SUPPORTED_FORMAT_VERSIONS = (2, 3)
_BYTES_PER_KEY = 32
# Small loads add folders to a bucket. It is compacted once it reaches this many.
_MAX_FOLDERS_PER_BUCKET = 128


class ConcurrentCommitError(RuntimeError):
    """Another job committed to the store after this transaction began."""


class Snapshot(Tables):
    """The tables of one committed version, with its commit metadata in ``notes``."""

    def __init__(
        self,
        spark: SparkSession,
        files: Mapping[str, TableFiles],
        version: int,
        notes: Mapping[str, str | int],
    ) -> None:
        super().__init__(spark, files)
        self.version = version
        self.notes = dict(notes)


class Store:
    """A folder of versioned tables. It need not exist before the first commit."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root).uri

    @staticmethod
    def at(spark: SparkSession, root: str | None, purpose: str) -> Store:
        """Open the store at ``root``, or a new store in the shared folder if no root is given."""
        return Store(spark, root or new_folder(spark, purpose))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of ``version`` (default: latest), isolated from later commits."""
        version_pattern = "[0-9]*" if version is None else f"{version:012d}"
        manifest_paths = Location(self.spark, self.root).find(
            f"versions/{version_pattern}.json"
        )
        if not manifest_paths and version:
            raise LookupError(f"{self.root} has no version {version}")
        if not manifest_paths:
            return Snapshot(self.spark, {}, 0, {})
        manifest = json.loads(Location(self.spark, manifest_paths[-1]).read_text())
        if manifest.get("format") not in _SUPPORTED_FORMAT_VERSIONS:
            raise ValueError(
                f"{manifest_paths[-1]} is not a manifest of one of the formats {_SUPPORTED_FORMAT_VERSIONS}"
            )

        def resolve_path(path: str) -> str:
            return path if urlsplit(path).scheme else f"{self.root}/{path}"

        def parse_table_entry(entry: Mapping[str, Any]) -> TableFiles:
            superseded = (
                parse_table_entry(entry["superseded"])
                if "superseded" in entry
                else None
            )
            paths = tuple(map(resolve_path, entry["paths"]))
            return TableFiles(entry["schema"], paths, entry["buckets"], superseded)

        files = {
            name: parse_table_entry(entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self.spark, files, manifest["version"], manifest["notes"])

    def leftovers(self, keep: int = 2) -> list[str]:
        """List the orphaned table folders, which none of the latest ``keep`` versions references.

        They are safe to delete if no job is writing to the store and no other store was seeded from it.
        """
        latest_version = self.snapshot().version
        retained_snapshots = (
            self.snapshot(version)
            for version in range(latest_version, max(latest_version - keep, 0), -1)
        )
        tables = (
            table
            for snapshot in retained_snapshots
            for table in snapshot.files.values()
        )
        referenced_paths = {path for table in tables for path in table.all_paths}
        root = Location(self.spark, self.root)
        folders = {
            path
            for depth in range(3)
            for path in root.find("tables/*/*" + "/*=*" * depth)
        }
        parents = {path.rpartition("/")[0] for path in folders}
        return sorted(folders - parents - referenced_paths)

    def begin(self, arriving_bytes: int = 0) -> Transaction:
        """Begin a transaction on the latest snapshot; ``arriving_bytes`` estimates the input size."""
        return Transaction(self, arriving_bytes)

    def publish(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Write ``tables`` concurrently and atomically replace the tables with the same names."""
        change = self.begin()
        run_concurrently(
            self.spark, *(partial(change.replace, *table) for table in tables.items())
        )
        return change.commit()

    def write(
        self,
        name: str,
        df: DataFrame,
        num_buckets: int = 0,
        final_transform: FinalTransform | None = None,
    ) -> TableFiles:
        """Write ``df`` to new table folders, invisible to readers until a commit references them.

        If ``num_buckets`` is set, the table is partitioned. A rebalance then co-locates each
        partition's rows and splits large partitions across tasks, avoiding small or oversized files.
        """
        path = f"{self.root}/tables/{name}/{uuid.uuid4().hex}"
        partition_columns = (
            LAYOUTS[name].partition_columns(num_buckets) if num_buckets else {}
        )
        if partition_columns:
            df = df.withColumns(partition_columns).hint("rebalance", *partition_columns)
        if final_transform:
            df = final_transform(df)
        if partition_columns:
            df = df.sortWithinPartitions(*partition_columns, *LAYOUTS[name].order)
        options = {
            **COMPRESSION_OPTIONS,
            "maxRecordsPerFile": ROWS_PER_FILE.of(self.spark),
            # The manifest marks a folder as complete, so no _SUCCESS file is needed.
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
        }
        df.write.options(**options).parquet(
            path, partitionBy=list(partition_columns) or None
        )
        pattern = "/".join(f"{column}=*" for column in partition_columns)
        folders = (
            Location(self.spark, path).find(pattern) if partition_columns else [path]
        )
        data_fields = (
            field for field in df.schema if field.name not in partition_columns
        )
        schema = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in data_fields
        )
        return TableFiles(schema, tuple(folders), num_buckets)


@dataclass(frozen=True)
class AffectedPartitions:
    """The ``files`` and ``rows`` of the partitions that may contain the given ``keys``."""

    files: TableFiles
    rows: DataFrame
    keys: DataFrame

    def matching(self) -> DataFrame:
        """Return the rows that match one of the keys."""
        return self.rows.join(self.keys, self.keys.columns, "semi").select(
            self.rows.columns
        )

    def others(self) -> DataFrame:
        """Return the rows in these partitions that match none of the keys."""
        return self.rows.join(self.keys, self.keys.columns, "anti").select(
            self.rows.columns
        )


@dataclass(frozen=True)
class UpsertPlan:
    """The rows and files involved in upserting a set of keys.

    ``former`` contains at least all existing rows with these keys. The new rows must be written
    together with the ``kept`` rows, replacing ``files``.
    """

    former: DataFrame
    kept: DataFrame
    files: TableFiles


class Transaction(Snapshot):
    """The next version of a store, invisible to other readers until :meth:`commit`.

    It reads its own writes, while ``base`` remains the snapshot it started from. Different tables
    may be written from different threads. Every write returns its rows as read back from the files.
    """

    def __init__(self, store: Store, arriving_bytes: int = 0) -> None:
        base = store.snapshot()
        super().__init__(store.spark, base.files, base.version + 1, base.notes)
        self.store = store
        self.base = base
        self.read = base.read
        self._arriving_bytes = arriving_bytes

    def replace(
        self, name: str, df: DataFrame, final_transform: FinalTransform | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df``. A partitioned table's bucket count is based on its size."""
        num_buckets = 0
        if name in LAYOUTS:
            num_buckets = compute_bucket_count(
                self.spark, self.size(name) + self._arriving_bytes
            )
        self.files[name] = self.store.write(name, df, num_buckets, final_transform)
        return self[name]

    def append(
        self, name: str, df: DataFrame, final_transform: FinalTransform | None = None
    ) -> DataFrame:
        """Append ``df`` to the table, creating it if needed. No existing file is read or rewritten."""
        return self.rewrite(name, TableFiles(""), df, final_transform)

    def rewrite(
        self,
        name: str,
        old_files: TableFiles,
        df: DataFrame,
        final_transform: FinalTransform | None = None,
    ) -> DataFrame:
        """Replace the folders in ``old_files`` with ``df``, leaving the rest of the table unchanged."""
        retained_files = self.files.get(name, old_files).without(old_files)
        if not retained_files.paths:
            return self.replace(name, df, final_transform)
        added_files = self.store.write(
            name, df, retained_files.buckets, final_transform
        )
        self.files[name] = replace(
            retained_files,
            schema=added_files.schema,
            paths=retained_files.paths + added_files.paths,
        )
        return self.read(added_files)

    def touching(self, name: str, keys_df: DataFrame) -> AffectedPartitions:
        """Prune a table to the partitions that the keys in ``keys_df`` map to.

        The keys must include the bucketing column. Pruning does not scan the table. For an
        unpartitioned table, the whole table is affected.
        """
        files = self.files[name]
        if files.buckets > 1:
            key_bytes = F.octet_length(F.concat_ws("", *keys_df.columns))
            total_key_bytes = F.sum(F.greatest(key_bytes, F.lit(_BYTES_PER_KEY)))
            # Safe to collect: at most one row per bucket.
            bytes_by_bucket = dict(
                keys_df.groupBy(LAYOUTS[name].bucket(files.buckets))
                .agg(total_key_bytes)
                .collect()
            )
            files = files.partitions(BUCKET, set(map(str, bytes_by_bucket)))
            if (
                sum(bytes_by_bucket.values())
                <= SMALL_TABLE_ROWS.of(self.spark) * _BYTES_PER_KEY
            ):
                keys_df = F.broadcast(keys_df)
        return AffectedPartitions(files, self.read(files), keys_df)

    def displace(self, name: str, keys_df: DataFrame) -> UpsertPlan:
        """Prepare an upsert of the given keys, which the caller must complete with :meth:`rewrite`.

        ``keys_df`` must contain only the string bucketing column. If there are few keys relative to
        their partitions, the matching rows are tombstoned and no other rows are rewritten.
        """
        affected = self.touching(name, keys_df)
        key_count = self._count_if_few(keys_df, affected.files)
        if key_count is None:
            return UpsertPlan(affected.matching(), affected.others(), affected.files)

        table, layout, (key_column,) = self.files[name], LAYOUTS[name], keys_df.columns

        def read_live_rows(key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
            df = key_filter(with_file_column(self.read(affected.files.as_written)))
            if existing_tombstones := affected.files.superseded:
                return df.join(
                    key_filter(self.read(existing_tombstones)),
                    [key_column, FILE_COLUMN],
                    "anti",
                )
            return df

        tombstone_columns = [
            *layout.order,
            *(["source"] if layout.by_source else []),
            FILE_COLUMN,
        ]
        tombstones_df = read_live_rows(
            lambda df: df.join(affected.keys, key_column, "semi")
        ).select(tombstone_columns)
        tombstone_paths = table.superseded.paths if table.superseded else ()
        tombstone_paths += self.store.write(name, tombstones_df, table.buckets).paths
        if tombstone_paths:
            superseded = TableFiles(
                f"{key_column} string, {FILE_COLUMN} string",
                tombstone_paths,
                table.buckets,
            )
            self.files[name] = replace(table, superseded=superseded)
        existing_df = read_live_rows(BloomFilter.of(keys_df, key_count).passing)
        empty_files = TableFiles(table.schema)
        return UpsertPlan(
            existing_df.drop(FILE_COLUMN), self.read(empty_files), empty_files
        )

    def _count_if_few(self, keys_df: DataFrame, files: TableFiles) -> int | None:
        """Return the key count, or None if the affected partitions should be rewritten instead.

        A rewrite is preferred if they are small relative to the input, or once half their rows are
        superseded. This bounds its cost to a multiple of the loads that led up to it.
        """
        df = self.read(files.as_written)
        if not (files.buckets and files.paths) or is_small_scan(df):
            return None
        buckets = {partition_value(path, BUCKET) for path in files.paths}
        is_fragmented = len(files.paths) >= _MAX_FOLDERS_PER_BUCKET * len(buckets)
        if is_fragmented or 2 * listed_bytes(df) <= self._arriving_bytes:
            return None
        tagged_df = df.selectExpr("'row' AS kind").union(keys_df.selectExpr("'key'"))
        if files.superseded:
            tagged_df = tagged_df.union(
                self.read(files.superseded).selectExpr("'superseded'")
            )
        count_exprs = (
            f"count_if(kind = '{kind}')" for kind in ("row", "key", "superseded")
        )
        row_count, key_count, superseded_count = tagged_df.selectExpr(
            *count_exprs
        ).first()
        return key_count if 2 * (superseded_count + key_count) < row_count else None

    def delete_matching(self, name: str, keys_df: DataFrame) -> None:
        """Delete the rows that match ``keys_df`` by rewriting their partitions."""
        affected = self.touching(name, keys_df)
        if affected.files.paths:
            self.rewrite(name, affected.files, affected.others())

    def adopt(self, tables: Tables, name: str) -> None:
        """Shallow-clone one of ``tables`` by referencing its files, which the store never modifies."""
        files = tables.files[name]
        paths = (
            p if urlsplit(p).scheme else Location(self.spark, p).uri
            for p in files.paths
        )
        self.files[name] = replace(files, paths=tuple(paths))

    def document_folder(self, name: str) -> str:
        """Return a new folder path for human-readable files and record it in ``notes[name]``."""
        self.notes[name] = (
            f"{self.store.root}/documents/{self.version:08d}-{uuid.uuid4().hex}"
        )
        return self.notes[name]

    def commit(self) -> Snapshot:
        """Atomically publish all writes and return the new snapshot."""
        # Paths inside the store are saved relative to its root so that the store can be moved.
        root = f"{self.store.root}/"

        def build_table_entry(table: TableFiles) -> dict[str, Any]:
            return {
                "schema": table.schema,
                "paths": [path.removeprefix(root) for path in table.paths],
                "buckets": table.buckets,
                **(
                    {"superseded": build_table_entry(table.superseded)}
                    if table.superseded
                    else {}
                ),
            }

        tables = {
            name: build_table_entry(table) for name, table in sorted(self.files.items())
        }
        format_version = _SUPPORTED_FORMAT_VERSIONS[
            any(table.superseded for table in self.files.values())
        ]
        manifest = dict(
            format=format_version, version=self.version, tables=tables, notes=self.notes
        )
        target = Location(
            self.spark, f"{self.store.root}/versions/{self.version:012d}.json"
        )
        try:
            target.create_text(json.dumps(manifest, indent=2))
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{target.uri} was published by another job"
            ) from error
        log.info("published version %d of %s", self.version, self.store.root)
        return Snapshot(self.spark, self.files, self.version, self.notes)


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open ``folder`` as a store's latest snapshot, or as plain ``<name>.parquet`` tables."""
    folder = str(folder)
    if Location(spark, f"{folder}/versions").exists():
        return Store(spark, folder).snapshot()
    return Tables.in_folder(spark, folder)
