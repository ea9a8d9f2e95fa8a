"""A sharded scratch table whose disk space can be freed as each shard is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmroll.llm.corpus import limit_arrow_batch_size
from firmroll.runtime import scratch_folder, with_settings
from firmroll.sources.filesystem import Location

# Each task keeps one file open per shard to avoid a sort, so keep the per-file buffers small.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
_SMALL_BUFFER_OPTIONS = {"parquet.block.size": str(16 << 20)}


class ScratchShards:
    """A Parquet table in a dedicated scratch folder, partitioned by a long ``shard`` column.

    ``schema`` is a DDL string, and ``options`` are passed to Spark's Parquet writer.
    """

    def __init__(self, spark: SparkSession, schema: str, **options: str) -> None:
        self._spark = spark
        self._schema = schema
        self._options = _SMALL_BUFFER_OPTIONS | options
        self._folder = scratch_folder(spark)

    def add(self, df: DataFrame) -> None:
        """Append rows by ``shard``, limiting the size of Arrow batches that pass text to Python."""
        with limit_arrow_batch_size(self._spark), with_settings(
            self._spark, _CONCURRENT_WRITER_CONF
        ):
            df.write.save(self._folder, "parquet", "append", "shard", **self._options)

    def read(self, shard: int) -> DataFrame:
        """Read one shard, which may be empty."""
        df = self._spark.read.schema(f"{self._schema}, shard long").parquet(
            self._folder
        )
        return df.filter(f"shard = {shard:d}").drop("shard")

    def remove(self, shard: int) -> None:
        """Remove a shard that will not be read again."""
        Location(self._spark, f"{self._folder}/shard={shard:d}").remove()
