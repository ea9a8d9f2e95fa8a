"""Read directories of delivered files and restore them from an archive table."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.settings import BATCH_BYTES, WHOLE_FILE_BYTES
from firmroll.sources.filesystem import (
    Location,
    count_files,
    listed_bytes,
    listed_files,
)

_SMALL_FILE_BYTES = 1 << 20
_BYTES_PER_TASK = 32 << 20
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_GLOB_METACHAR = re.compile(r"[\\*?{}\[\]]")


def stream_options(spark: SparkSession) -> dict[str, str | int]:
    """Return file stream options that limit the micro-batch size and accept files of any age.

    By default, a file stream ignores files over a week older than the newest one it has seen.
    """
    return {"maxFileAge": "36500d", "maxBytesPerTrigger": BATCH_BYTES.of(spark)}


@dataclass(frozen=True)
class Delivery:
    """A directory of delivered UTF-8 files.

    ``escaped`` indicates that file names on disk are percent-encoded, as written by :func:`unpack`.
    If ``chosen`` is not empty, the delivery is restricted to those paths.
    """

    spark: SparkSession
    folder: str
    escaped: bool = False
    chosen: tuple[str, ...] = ()

    @staticmethod
    def of_files(spark: SparkSession, paths: Sequence[str]) -> Delivery:
        """Create a delivery from one or more uniquely named files in any directories."""
        folder = posixpath.dirname(posixpath.commonprefix(paths))
        return Delivery(spark, folder, chosen=tuple(paths))

    @property
    def patterns(self) -> list[str]:
        """The input paths for Spark readers, which interpret every path as a glob pattern."""
        return [_GLOB_METACHAR.sub(r"\\\g<0>", path) for path in self.chosen] or [
            self.folder
        ]

    @cached_property
    def size(self) -> int:
        """The total size of all files in bytes."""
        return listed_bytes(self._scan)

    def files(self) -> DataFrame:
        """Return one row per non-empty file: ``file_name``, ``body``, ``length``, ``saved_at``."""
        if not self._has_small_files:
            return self._decoded(self._scan)
        # The scan groups the largest files together. Repartitioning costs far less than cleaning
        # skewed partitions, and a multiple of the core count avoids idle cores in the last wave.
        num_cores = self.spark.sparkContext.defaultParallelism
        tasks_per_core = self.size // (num_cores * _BYTES_PER_TASK) + 1
        return self._decoded(self._packed_scan).repartition(
            tasks_per_core * num_cores, "file_name"
        )

    def small_files(self) -> DataFrame:
        """Return the :meth:`files` that fit in a single task, without opening the others."""
        return self.files().filter(F.col("length") <= WHOLE_FILE_BYTES.of(self.spark))

    def large_names(self) -> DataFrame:
        """Return the ``file_name`` of each file excluded from :meth:`small_files`."""
        large_files_df = self._packed_scan.filter(
            F.col("length") > WHOLE_FILE_BYTES.of(self.spark)
        )
        return large_files_df.select(self.file_name().alias("file_name"))

    @cached_property
    def has_large_file(self) -> bool:
        """Whether :meth:`large_names` returns any rows."""
        return (
            self.size > WHOLE_FILE_BYTES.of(self.spark)
            and self.large_names().count() > 0
        )

    def arrivals(self) -> DataFrame:
        """Stream incoming files, one row each, with the columns of :meth:`files` plus ``path``.

        A file too large for a single task is flagged as ``announced``: it is not opened, and its
        ``body`` is null.
        """
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        scan_df = reader.options(**stream_options(self.spark)).load(self.folder)
        is_large = F.col("length") > WHOLE_FILE_BYTES.of(self.spark)
        files_df = self._decoded(scan_df, "path").withColumn("announced", is_large)
        large_files_df = files_df.filter(is_large).withColumn(
            "body", F.lit(None).cast("string")
        )
        return files_df.filter(~is_large).union(large_files_df)

    def names(self) -> DataFrame:
        """Return the ``file_name`` of every file, including empty files, which scans skip."""
        name = self.name_of(F.substring_index("uri", "/", -1))
        return listed_files(self._scan).select(name.alias("file_name"))

    def file_name(self) -> Column:
        """Return the source file name of each row in a scan of this directory."""
        return self.name_of(F.col("_metadata.file_name"))

    def name_of(self, uri_segment: Column) -> Column:
        """Decode a file name from the last segment of its URI."""
        name = F.url_decode(F.replace(uri_segment, F.lit("+"), F.lit("%2B")))
        return F.url_decode(name) if self.escaped else name

    def _decoded(self, scan_df: DataFrame, *extra_columns: str) -> DataFrame:
        return scan_df.select(
            self.file_name().alias("file_name"),
            F.expr("make_valid_utf8(string(content)) AS body"),
            "length",
            F.col("modificationTime").alias("saved_at"),
            *extra_columns,
        )

    @cached_property
    def _scan(self) -> DataFrame:
        return self.spark.read.format("binaryFile").load(self.patterns)

    @cached_property
    def _has_small_files(self) -> bool:
        return self.size < count_files(self._scan) * _SMALL_FILE_BYTES

    @cached_property
    def _packed_scan(self) -> DataFrame:
        """The scan, coalesced to a partition count based on its total size.

        Spark estimates a 4 MB open cost per file and would otherwise run a task per 32 small files.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        return self._scan.coalesce(max(num_cores, self.size // _BYTES_PER_TASK))


def list_deliveries_by_date(
    spark: SparkSession, inbox: str, escaped: bool = False
) -> dict[str, Delivery]:
    """Return the deliveries in the ``YYYY-MM-DD`` subdirectories of ``inbox``, keyed by date."""
    folders = Location(spark, inbox).find(
        "-".join("[0-9]" * digits for digits in (4, 2, 2))
    )
    return {
        folder.rpartition("/")[2]: Delivery(spark, folder, escaped)
        for folder in folders
    }


def unpack(archive: DataFrame, folder: str, subfolder: str | None = None) -> Delivery:
    """Extract an archive table of ``file_name`` and ``body`` to files in ``folder``.

    Files are written on the executors. Names are percent-encoded to prevent path traversal and to
    keep Spark from treating files as hidden. Each file is written atomically, so task retries are
    safe. If given, ``subfolder`` is the column holding each file's subdirectory name.
    """
    spark = archive.sparkSession
    target = Location(spark, folder)
    target.make_folder()
    uri = target.uri

    def encode_name(name: str) -> str:
        return re.sub(
            "^[._]", lambda match: f"%{ord(match[0]):X}", quote(name, safe="")
        )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Arrow uses the s3 scheme where Hadoop uses s3a.
        filesystem, root = fs.FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", uri), "/:@")
        )
        for batch in batches:
            names = batch["file_name"].to_pylist()
            subdirs = batch["place"].to_pylist()
            for name, subdir, body in zip(names, subdirs, batch["body"]):
                dir_path = f"{root}/{encode_name(subdir)}" if subdir else root
                if subdir:
                    filesystem.create_dir(dir_path)
                temp_path = f"{dir_path}/_draft-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(body.as_buffer())
                filesystem.move(temp_path, f"{dir_path}/{encode_name(name)}")
            yield batch.select(["file_name"])

    subdir_col = F.col(subfolder).cast("string") if subfolder else F.lit("")
    files_df = archive.select("file_name", subdir_col.alias("place"), "body")
    written_df = files_df.mapInArrow(write_files, "file_name string")
    written_df.write.format("noop").mode("append").save()
    return Delivery(spark, uri, escaped=True)
