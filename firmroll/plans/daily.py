"""Incrementally load small page deliveries into a large directory, each exactly once.

Write and shuffle volume scale with the size of the delivery. Each delivery is read from its own
folder, and its rows are appended to the buckets for its ids and file names. A bucket is compacted
only once many of its rows are superseded. New ids come from the store's metadata, not from a scan.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.plans import staging
from firmroll.plans.inputs import read_archive
from firmroll.plans.loading import stage_pages
from firmroll.runtime import coalesce_if_small, new_folder, run_concurrently
from firmroll.sources.folders import Delivery, list_deliveries_by_date, unpack
from firmroll.sources.json_pages import is_page
from firmroll.sources.store import Snapshot, Store, Transaction, open_tables
from firmroll.sources.tables import TableFiles

log = logging.getLogger(__name__)

# One row per loaded delivery, committed in the same transaction as the delivery itself.
LOADED_DELIVERIES_TABLE = "loaded_deliveries"

_LOADED_DELIVERIES_SCHEMA = (
    "delivery_date date, pages bigint, rows_read bigint, rows_inserted bigint, "
    "rows_updated bigint, rows_changed bigint, rows_rejected bigint, companies bigint"
)
_UTC_DATE = "date_from_unix_date(int(floor(unix_seconds(fetched_at) / 86400)))"


def loaded_deliveries(snapshot: Snapshot) -> DataFrame:
    """Return the page count, load metrics and post-load company count per ``delivery_date``."""
    return snapshot.read(
        snapshot.files.get(
            LOADED_DELIVERIES_TABLE, TableFiles(_LOADED_DELIVERIES_SCHEMA)
        )
    )


def load_deliveries(store: Store, deliveries: Mapping[str, Delivery]) -> Snapshot:
    """Load deliveries, keyed by ISO date, into a prepared store, skipping those already loaded.

    Deliveries are loaded in date order and committed one at a time, so an interrupted run resumes
    where it stopped and a rerun is a no-op. A late-arriving delivery overwrites the values of newer
    deliveries that were already loaded, and a warning is logged.
    """
    snapshot = store.snapshot()
    days_df = loaded_deliveries(snapshot).selectExpr("string(delivery_date) AS day")
    loaded_days = {row.day for row in days_df.collect()}
    pending_days = sorted(deliveries.keys() - loaded_days)
    company_count = snapshot["companies"].count() if pending_days else 0
    for day in pending_days:
        if day < max(loaded_days, default=day):
            log.warning(
                "the delivery of %s is loaded after that of %s", day, max(loaded_days)
            )
        txn = store.begin(deliveries[day].size)
        metrics = stage_pages(txn, deliveries[day])
        company_count += _row_count_delta(txn, "companies")
        log_entry = staging.create_single_row_df(
            store.spark,
            delivery_date=F.lit(day).cast("date"),
            pages=metrics.pages,
            rows_read=metrics.read,
            rows_inserted=metrics.inserted,
            rows_updated=metrics.updated,
            rows_changed=metrics.changed,
            rows_rejected=metrics.rejected,
            companies=company_count,
        )
        txn.append(LOADED_DELIVERIES_TABLE, log_entry)
        snapshot = txn.commit()
    return snapshot


def load_daily_deliveries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load archived pages day by day into a copy of the directory; return one row per delivery.

    A delivery consists of the pages fetched on one UTC date. ``rows_changed`` counts the updates
    that changed a value. All pending days are restored in a single pass over the archive.
    """
    tables = open_tables(spark, folder)
    store = Store.at(spark, output, "directory")
    already_loaded = loaded_deliveries(staging.prepare_store(store, tables))
    pending_pages = (
        read_archive(tables, "page_files")
        .filter(is_page(F.col("file_name")))
        .withColumn("delivery_date", F.expr(_UTC_DATE))
        .join(already_loaded, "delivery_date", "anti")
    )
    landing_folder = unpack(
        pending_pages, new_folder(spark, "inbox"), subfolder="delivery_date"
    ).folder
    return loaded_deliveries(
        load_deliveries(
            store, list_deliveries_by_date(spark, landing_folder, escaped=True)
        )
    )


def _row_count_delta(txn: Transaction, table_name: str) -> int:
    """Return the net change in a table's row count, scanning only added and removed folders."""
    before = txn.base.files[table_name]
    after = txn.files[table_name]
    added = after.without(before)
    removed = before.without(after)

    def count_rows(files: TableFiles | None) -> int:
        return (
            coalesce_if_small(txn.read(files)).count() if files and files.paths else 0
        )

    count_tasks = (
        partial(count_rows, files)
        for files in (added.as_written, removed, added.superseded)
    )
    added_count, removed_count, superseded_count = run_concurrently(
        txn.spark, *count_tasks
    )
    return added_count - removed_count - superseded_count
