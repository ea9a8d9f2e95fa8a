"""Emit one alert per phone or website as soon as incoming records link it to a second company id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from firmroll.operators import cleaning, skew
from firmroll.operators.directory import unpivot_contacts, company_contacts
from firmroll.operators.ordering import top_n_per_group
from firmroll.plans.staging import stage_match_keys
from firmroll.sources.store import Store, Transaction, open_tables
from firmroll.sources.tables import Tables
from firmroll.streaming.runner import build_store_writer, replay_feed

# Both tables are append-only. A separate row per id avoids skew from hot keys such as call centres.
SIGHTINGS_TABLE = "contact_sightings"
ALERTS_TABLE = "contact_alerts"

_CONTACT_KEY = ["kind", "contact"]


def follow(store: Store, records: DataFrame) -> DataStreamWriter:
    """Build a writer that tracks the ids using each contact and appends each new alert once."""
    return build_store_writer(records, store, ALERTS_TABLE, _process_batch)


def get_alerts_with_id_counts(tables: Tables) -> DataFrame:
    """Return all alerts, each with the current number of distinct ids that share its contact."""
    id_counts_df = (
        _holders(tables)
        .groupBy(*_CONTACT_KEY)
        .agg(F.expr("count(DISTINCT id) AS holders"))
    )
    return id_counts_df.join(tables[ALERTS_TABLE], _CONTACT_KEY)


def stream_shared_contact_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the feeds as a stream and return the resulting shared-contact alerts."""
    return get_alerts_with_id_counts(replay_feed(open_tables(spark, folder), follow))


def _holders(tables: Tables) -> DataFrame:
    """Union the contacts of streamed records and companies; ``seen_at`` is null for companies."""
    return tables[SIGHTINGS_TABLE].unionByName(
        company_contacts(tables["companies"]), allowMissingColumns=True
    )


def _process_batch(change: Transaction, records: DataFrame) -> None:
    stage_match_keys(change)
    contacts_df = unpivot_contacts(
        cleaning.get_valid_records(records, change["city_aliases"]), "id", "received_at"
    )
    sightings_df = contacts_df.groupBy(*_CONTACT_KEY, "id").agg(
        F.expr("min(received_at) AS seen_at")
    )
    incoming_df = change.append(SIGHTINGS_TABLE, sightings_df)
    key_counts = skew.KeyCounts(incoming_df, ["id"])

    # Contacts of existing companies predate the stream: their timestamp is null, which sorts first.
    holders_df = (
        key_counts.narrow(_holders(change), _CONTACT_KEY)
        .groupBy(*_CONTACT_KEY, "id")
        .agg(F.expr("if(count(seen_at) = count(*), min(seen_at), NULL) AS since"))
    )
    second_holder_df = top_n_per_group(
        holders_df, _CONTACT_KEY, ["since", "id"], 2
    ).filter("position = 2")
    first_seen_df = incoming_df.groupBy(*_CONTACT_KEY).agg(
        F.expr("min(seen_at) AS first_seen")
    )
    shared_df = second_holder_df.join(first_seen_df, _CONTACT_KEY)
    if ALERTS_TABLE in change:
        shared_df = shared_df.join(
            key_counts.narrow(change[ALERTS_TABLE], _CONTACT_KEY),
            _CONTACT_KEY,
            "left_anti",
        )
    change.append(
        ALERTS_TABLE,
        shared_df.selectExpr(
            *_CONTACT_KEY, "greatest(since, first_seen) AS alerted_at"
        ),
    )
