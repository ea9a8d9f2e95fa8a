"""Data quality metrics for incoming feed records, aggregated by hour of export time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from firmroll.operators import cleaning
from firmroll.settings import SHUFFLE_PARTITIONS
from firmroll.sources.store import Store, open_tables
from firmroll.streaming.runner import build_store_writer, replay_feed

COUNTS_TABLE = "hourly_quality"
LATE_AFTER_HOURS = 24
STATE_PARTITIONS = 4


def count_hourly_outcomes(records: DataFrame, city_aliases_df: DataFrame) -> DataFrame:
    """Count on-time and late records per UTC hour and outcome (VALID or the first error)."""
    event_time = "coalesce(exported_at, received_at)"
    delay_micros = f"unix_micros(received_at) - unix_micros({event_time})"
    return (
        cleaning.clean_records(records, city_aliases_df)
        .selectExpr(
            f"timestamp_seconds(floor(unix_seconds({event_time}) / 3600) * 3600) AS hour_start",
            "coalesce(first_error, 'VALID') AS outcome",
            f"{delay_micros} > {LATE_AFTER_HOURS * 3600 * 10**6} AS is_late",
        )
        .groupBy("hour_start", "outcome")
        .agg(
            F.expr("count_if(NOT is_late) AS on_time"),
            F.expr("count_if(is_late) AS late"),
        )
    )


def build_streaming_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of ``spark`` but ``STATE_PARTITIONS`` shuffle partitions."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key) or key.startswith("spark.firmroll."):
            session.conf.set(key, value)
    session.conf.set(SHUFFLE_PARTITIONS.key, STATE_PARTITIONS)
    return session


def follow(store: Store, records: DataFrame) -> DataStreamWriter:
    """Build a writer that maintains the hourly counts table.

    No watermark is set, because it would drop the late records that need to be counted. State is
    limited to eight rows per hour regardless of input volume. Spark keeps a state file per shuffle
    partition, so start the stream in a session from :func:`build_streaming_session`.
    """
    counts_df = count_hourly_outcomes(records, store.snapshot()["city_aliases"])
    writer = build_store_writer(
        counts_df,
        store,
        COUNTS_TABLE,
        lambda change, df: change.replace(COUNTS_TABLE, df),
    )
    return writer.outputMode("complete")


def stream_hourly_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the feeds as a stream and return the resulting hourly counts."""
    return replay_feed(open_tables(build_streaming_session(spark), folder), follow)[
        COUNTS_TABLE
    ]
