"""Size thresholds at which operators switch strategy, exposed as Spark settings with defaults.

They limit the amount of data per task or broadcast and do not affect results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting whose default can be overridden by the session config ``key``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the effective value for this session."""
        return int(spark.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)

# Row count above which a join key is salted, and the target number of rows per salt.
HOT_KEY_ROWS = IntSetting("spark.firmroll.hotKeyRows", 10_000)

# Maximum row count for broadcasting keys (8 bytes each) to avoid shuffling a large table.
SMALL_TABLE_ROWS = IntSetting("spark.firmroll.fewRows", 500_000)

# Inputs up to this total size are not worth a shuffle and are processed in a single task.
SINGLE_TASK_BYTES = IntSetting("spark.firmroll.oneTaskBytes", 2 << 20)

# Candidate groups above this size are self-joined in tiles of about this many rows per side.
TILE_ROWS = IntSetting("spark.firmroll.tileRows", 2_000)

# Maximum number of elements per row when a list is split into chunks.
LIST_PART_SIZE = IntSetting("spark.firmroll.listPartSize", 8_192)

# A log's distinct searches are broadcast up to this measured size and shuffled above it.
SEARCH_BROADCAST_BYTES = IntSetting("spark.firmroll.searchBroadcastBytes", 64 << 20)

# Number of ranges per level when recursively splitting the listing to count search matches.
SEARCH_FAN_OUT = IntSetting("spark.firmroll.searchFanOut", 256)

# CSV files and JSON pages up to this size are read by one task; larger ones are split.
WHOLE_FILE_BYTES = IntSetting("spark.firmroll.wholeFileBytes", 32 << 20)

# Approximate block size for scanning and parsing large JSON pages.
PAGE_BLOCK_BYTES = IntSetting("spark.firmroll.pageBlockBytes", 1 << 20)

# Maximum input size per micro-batch, so that a backlog is processed incrementally.
BATCH_BYTES = IntSetting("spark.firmroll.batchBytes", 16 << 30)

# Target bucket size, which sets the bucket count when a partitioned table is fully rewritten.
BUCKET_BYTES = IntSetting("spark.firmroll.bucketBytes", 128 << 20)

# Maximum number of rows per output file when writing a table.
ROWS_PER_FILE = IntSetting("spark.firmroll.rowsPerFile", 4_000_000)
