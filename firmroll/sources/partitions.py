"""Partition layouts for the tables that loads modify, chosen so that a load touches few files.

Companies are partitioned by source and id hash bucket, and both audit tables by file name hash
bucket. Spark writes one directory per partition. Partition values are derived from columns that
remain in the data files, so a directory can be read without knowing the layout.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from firmroll.schemas import CSV_SOURCE, FEED_SOURCE, JSON_SOURCE
from firmroll.settings import BUCKET_BYTES

SOURCE, BUCKET = "of_source", "bucket"

# Sources written by loads get their own partitions. All other sources share a single partition.
DEDICATED_PARTITION_SOURCES = (JSON_SOURCE, CSV_SOURCE, FEED_SOURCE)

# Caps the number of directories in a manifest. Past this limit, buckets grow in size instead.
MAX_BUCKETS = 1 << 16


@dataclass(frozen=True)
class BucketLayout:
    """A layout that buckets rows by the SQL expression ``key`` and sorts them by ``order``."""

    key: str
    order: tuple[str, ...]
    by_source: bool = False

    def bucket(self, num_buckets: int) -> Column:
        """Return each row's hash bucket in the range ``[0, num_buckets)``."""
        return F.expr(f"int(pmod(xxhash64({self.key}), {num_buckets}))")

    def partition_columns(self, num_buckets: int) -> dict[str, Column]:
        """Return the partition column expressions by name, outermost first."""
        source = F.when(
            F.col("source").isin(*DEDICATED_PARTITION_SOURCES), F.col("source")
        ).otherwise("other")
        return {
            **({SOURCE: source} if self.by_source else {}),
            BUCKET: self.bucket(num_buckets),
        }


_JOURNAL_LAYOUT = BucketLayout("source_file", ("source_file", "id"))

LAYOUTS = {
    # Pages contain adjacent ids, so ids that differ only in their last four digits share a bucket.
    "companies": BucketLayout("left(id, length(id) - 4)", ("id",), by_source=True),
    "staging_rejects": _JOURNAL_LAYOUT,
    "load_fixes": _JOURNAL_LAYOUT,
}


def compute_bucket_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the number of buckets for a table of the given size."""
    return min(size_bytes // BUCKET_BYTES.of(spark) + 1, MAX_BUCKETS)


def partition_value(partition_path: str, column: str) -> str:
    """Extract a partition column's value from a partition directory path."""
    return re.findall(f"/{column}=([^/]*)", partition_path)[-1]
