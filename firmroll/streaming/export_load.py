"""Validate incoming feed records and deduplicate them against the directory and earlier records.

All streaming state lives in the store: accepted companies carry their entity keys, and the verdicts
table tracks the ids already claimed. State never expires, so no record is dropped for being late.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from firmroll.operators import screening
from firmroll.plans import inputs, staging
from firmroll.runtime import run_concurrently
from firmroll.schemas import FEED_SOURCE, POSITION_COLUMNS
from firmroll.sources.store import Store, Transaction, open_tables
from firmroll.streaming.runner import build_store_writer, replay_feed

VERDICTS_TABLE = "feed_verdicts"

# Any other verdict marks the single record that claimed its id.
_UNCLAIMED_ID_VERDICTS = "('EMPTY_ROW', 'MISSING_ID', 'BAD_ID', 'DUPLICATE_ID_IN_FILE')"


def follow(store: Store, records: DataFrame) -> DataStreamWriter:
    """Build a writer that loads accepted records and quarantines the rest; arrival order breaks ties."""
    return build_store_writer(records, store, "export_load", _process_batch)


def stream_export_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the feeds as a stream and return the validation verdict for every record."""
    return replay_feed(open_tables(spark, folder), follow)[VERDICTS_TABLE]


def _process_batch(change: Transaction, records: DataFrame) -> None:
    staging.stage_match_keys(change)
    now, seen_ids_df = datetime.now(UTC), None
    if VERDICTS_TABLE in change:
        seen_ids_df = (
            change[VERDICTS_TABLE]
            .filter(f"verdict NOT IN {_UNCLAIMED_ID_VERDICTS}")
            .select("id")
        )
    validated_df = inputs.screened(
        change, records, order=["received_at", *POSITION_COLUMNS], seen_ids=seen_ids_df
    )
    accepted_df = staging.with_audit_columns(
        screening.accepted(validated_df), FEED_SOURCE, now
    )
    run_concurrently(
        change.spark,
        lambda: staging.stage_insert(change, accepted_df),
        lambda: staging.stage_journals(change, validated_df, now, files=None),
        lambda: change.append(
            VERDICTS_TABLE,
            validated_df.select(*POSITION_COLUMNS, "id", "verdict", "twin_id"),
        ),
    )
