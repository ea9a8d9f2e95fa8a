"""A fixed set of Parquet tables, read by name with declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Container, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmroll.runtime import limit_listing_parallelism
from firmroll.schemas import TABLES
from firmroll.sources.filesystem import Location, listed_bytes
from firmroll.sources.partitions import partition_value

# Holds the name of each row's data file. Spark generates unique file names for every write.
FILE_COLUMN = "_file"


@dataclass(frozen=True)
class TableFiles:
    """A table's DDL schema and the Parquet files or folders that contain its rows.

    If ``buckets`` is set, each path is a partition folder; one partition may have several.
    These folders may still contain rows that have since been replaced. The co-partitioned
    ``superseded`` table holds a tombstone for each of them: its key and its ``FILE_COLUMN``.
    """

    schema: str
    paths: tuple[str, ...] = ()
    buckets: int = 0
    superseded: TableFiles | None = None

    @property
    def as_written(self) -> TableFiles:
        """The same folders without tombstones, so that reads include superseded rows."""
        return replace(self, superseded=None)

    @property
    def all_paths(self) -> tuple[str, ...]:
        """All data and tombstone paths needed to read the table."""
        return self.paths + (self.superseded.paths if self.superseded else ())

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the live rows. With no paths, return an empty DataFrame with the table's schema."""
        if self.paths and self.superseded:
            df = self.as_written.read(spark)
            tombstones_df = self.superseded.read(spark)
            return (
                with_file_column(df)
                .join(tombstones_df, tombstones_df.columns, "anti")
                .select(df.columns)
            )
        if self.paths:
            with limit_listing_parallelism(spark):
                return spark.read.schema(self.schema).parquet(*self.paths)
        fields = StructType.fromDDL(self.schema)
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in fields
        ]
        return spark.range(0).select(null_columns).limit(0)

    def partitions(self, column: str, values: Container[str]) -> TableFiles:
        """Prune to the given partition values. An unpartitioned table is returned unchanged."""
        if not self.buckets:
            return self
        return self._only(lambda path: partition_value(path, column) in values)

    def without(self, other: TableFiles) -> TableFiles:
        """Return a copy that excludes the paths in ``other``."""
        excluded_paths = set(other.all_paths)
        return self._only(lambda path: path not in excluded_paths)

    def _only(self, predicate: Callable[[str], bool]) -> TableFiles:
        tombstones = self.superseded and self.superseded._only(predicate)
        superseded = tombstones if tombstones and tombstones.paths else None
        return replace(
            self, paths=tuple(filter(predicate, self.paths)), superseded=superseded
        )


def with_file_column(scan_df: DataFrame) -> DataFrame:
    """Add each row's data file name as ``FILE_COLUMN``."""
    return scan_df.withColumn(FILE_COLUMN, F.col("_metadata.file_name"))


class Tables:
    """A point-in-time view of a set of tables. ``tables["companies"]`` returns a DataFrame."""

    def __init__(self, spark: SparkSession, files: Mapping[str, TableFiles]) -> None:
        self.spark = spark
        self.files = dict(files)
        self.read = cache(lambda files: files.read(spark))

    @staticmethod
    def in_folder(spark: SparkSession, folder: str) -> Tables:
        """Open the ``<name>.parquet`` tables in ``folder``. Only those that are read need to exist."""
        files = {
            name: TableFiles(schema, (f"{folder}/{name}.parquet",))
            for name, schema in TABLES.items()
        }
        return Tables(spark, files)

    def __contains__(self, name: str) -> bool:
        return name in self.files

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(self.files[name])

    def exists(self, name: str) -> bool:
        """Return whether the table is registered and all its data paths exist."""
        paths = self.files[name].paths if name in self else None
        return paths is not None and all(
            Location(self.spark, path).exists() for path in paths
        )

    def size(self, name: str) -> int:
        """Return the size of the table's data files in bytes, or 0 if there is no such table."""
        if name not in self or not self.files[name].paths:
            return 0
        return listed_bytes(self.read(self.files[name].as_written))

    def row_counts(self, names: Iterable[str]) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each of the named tables."""
        count_dfs = (
            self[n].selectExpr(f"'{n}' AS table_name", "count(*) AS row_count")
            for n in names
        )
        return reduce(DataFrame.union, count_dfs)

    def spread(
        self, name: str, *key_columns: str, split_bytes: int = 2 << 20
    ) -> DataFrame:
        """Read a table with enough partitions to run expensive per-row work on all cores.

        A table smaller than ``split_bytes`` per core yields too few scan tasks, so it is
        repartitioned by its unique key, ``key_columns``. Larger tables are returned unchanged.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        df = self[name]
        return (
            df.repartition(num_cores, *key_columns)
            if self.size(name) < num_cores * split_bytes
            else df
        )
