"""Exactly-once micro-batch writes to a store, and replay of archived data as streams."""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from firmroll.plans.inputs import feed
from firmroll.plans.staging import prepare_store
from firmroll.runtime import (
    COMPRESSION_OPTIONS,
    limit_listing_parallelism,
    new_folder,
    scratch_space,
)
from firmroll.schemas import TABLES
from firmroll.settings import BATCH_BYTES
from firmroll.sources.filesystem import Location
from firmroll.sources.folders import stream_options
from firmroll.sources.store import Snapshot, Store, Transaction
from firmroll.sources.tables import Tables

# Common interface of the streaming jobs: build a ready-to-start writer from a store and a stream.
WriterFactory = Callable[[Store, DataFrame], DataStreamWriter]

MIN_PERIODS = 3


def read_feed_stream(
    spark: SparkSession, input_path: str, **options: str | int
) -> DataFrame:
    """Stream feed records from the Parquet files that land in ``input_path``."""
    reader = spark.readStream.schema(TABLES["export_rows"])
    return reader.options(**{**stream_options(spark), **options}).parquet(input_path)


def build_store_writer(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that runs ``process_batch`` on each micro-batch in its own transaction.

    The batch id is committed with the tables to make writes idempotent. If the stream stops between
    that commit and its checkpoint commit, Spark replays the batch and the writer skips it.
    """
    last_batch_key = f"last batch of {name}"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        change = store.begin()
        last_batch_id = int(change.notes.get(last_batch_key, -1))
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the store holds batch {last_batch_id} of {name}; its checkpoint is older"
            )
        if batch_id > last_batch_id:
            with scratch_space():
                process_batch(change, batch_df)
            change.notes[last_batch_key] = batch_id
            change.commit()
        else:
            # Stateful operators only save their state when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    checkpoint_path = f"{store.root}/streams/{name}"
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(write_batch)


def process_available(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the stream last ran, then stop."""
    # Spark lists every file in a batch again, by default with one task per file.
    with limit_listing_parallelism(writer._spark):
        writer.trigger(availableNow=True).start().awaitTermination()


def assign_period(
    df: DataFrame, timestamp_column: str, num_periods: int = MIN_PERIODS
) -> Column:
    """Return each row's zero-based index among consecutive periods with roughly equal row counts."""
    timestamp_micros = F.unix_micros(timestamp_column)
    probabilities = [index / num_periods for index in range(1, num_periods)]
    boundaries = df.select(timestamp_micros.alias("time")).approxQuantile(
        "time", probabilities, 0.03 / num_periods
    )

    def build_binary_search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        lower_branch = F.when(
            timestamp_micros <= boundaries[mid], build_binary_search(low, mid)
        )
        return lower_branch.otherwise(build_binary_search(mid + 1, high))

    return build_binary_search(0, len(boundaries))


def replay_feed(tables: Tables, writer_factory: WriterFactory) -> Snapshot:
    """Replay the archived feed records one period at a time and return the final snapshot.

    The stream runs on a fresh copy of the directory. It stops after each period and resumes from
    its checkpoint, as it would under a scheduler. Files within a period are not in arrival order,
    so each period is a single batch and larger archives are split into more periods. All periods
    are written in one pass, then moved into the input folder one at a time.
    """
    spark = tables.spark
    store = Store.at(spark, None, "replay")
    input_path = new_folder(spark, "inbox")
    prepare_store(store, tables)
    num_periods = MIN_PERIODS + tables.size("export_rows") // BATCH_BYTES.of(spark)
    period_index = assign_period(tables["export_rows"], "received_at", num_periods)
    feed_df = feed(tables).withColumn("period", period_index)
    feed_df.write.partitionBy("period").parquet(
        f"{input_path}-due", **COMPRESSION_OPTIONS
    )
    for period in range(num_periods):
        if (
            staging_location := Location(spark, f"{input_path}-due/period={period}")
        ).exists():
            staging_location.move_to(f"{input_path}/{period}")
        else:
            tables["export_rows"].limit(0).write.parquet(f"{input_path}/{period}")
        process_available(
            writer_factory(
                store,
                read_feed_stream(
                    spark, f"{input_path}/*", maxBytesPerTrigger=sys.maxsize
                ),
            )
        )
    return store.snapshot()
