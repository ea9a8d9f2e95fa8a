"""Streaming upserts of JSON pages into the company directory, including late-arriving pages.

A batch's ids may span every bucket, in which case an upsert rewrites the whole directory. Each
batch therefore only appends its accepted items to a staging table, at a cost that depends only on
the batch, and a single merge applies several batches. Pages too large for one task are split into
blocks and read in parallel, as in a batch load.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from firmroll.functions.binding import once
from firmroll.operators import publishing, screening
from firmroll.operators.directory import MATCH_KEYS
from firmroll.operators.skew import KeyCounts
from firmroll.plans import staging
from firmroll.plans.inputs import read_archive, company_view
from firmroll.runtime import materialize, new_folder, run_concurrently, scratch_space
from firmroll.schemas import JSON_SOURCE, VALUE_FIELDS
from firmroll.sources import json_pages
from firmroll.sources.filesystem import Location
from firmroll.sources.folders import Delivery, unpack
from firmroll.sources.store import Store, Transaction, open_tables
from firmroll.streaming.runner import (
    process_available,
    build_store_writer,
    assign_period,
)

# Append-only log of the page each company's values came from. The highest version is current.
VERSIONS_TABLE = "page_versions"
# Accepted items staged for the next merge. The table is dropped after each merge.
PENDING_TABLE = "pending_items"

_PENDING_BATCHES_KEY = "pending batches of page_upserts"
_BACKLOG_BATCHES_PER_MERGE = 16
_PAGE_VERSION_COLUMNS = ("fetched_at", "source_file")


def follow(
    store: Store,
    files: DataFrame,
    fetch_log: DataFrame | None = None,
    merge_every: int = 1,
) -> DataStreamWriter:
    """Build a writer that validates each page separately and upserts the latest fetched item per id.

    Fetch time defaults to the file's modification time. A ``fetch_log`` with ``file_name`` and
    ``fetched_at`` overrides it, e.g. for files that were copied in later. The journals are updated
    after every batch, and the companies every ``merge_every`` batches.
    """
    return build_store_writer(
        files, store, "page_upserts", partial(_process_batch, fetch_log, merge_every)
    )


def process_backlog(
    store: Store, files: DataFrame, fetch_log: DataFrame | None = None
) -> None:
    """Process all available pages with infrequent merges, then merge any items still pending."""
    process_available(follow(store, files, fetch_log, _BACKLOG_BATCHES_PER_MERGE))
    change = store.begin()
    if PENDING_TABLE in change:
        with scratch_space():
            _merge_pending_items(change)
        change.commit()


def stream_page_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the archived pages as files in a watched folder and return the company directory.

    The stream runs on a fresh copy of the directory and is stopped and resumed between periods.
    """
    tables = open_tables(spark, folder)
    store = Store.at(spark, None, "replay")
    staging.prepare_store(store, tables)
    input_path = new_folder(spark, "inbox")
    fetch_log = tables["page_files"].drop("body")
    pages_df = read_archive(tables, "page_files").withColumn(
        "period", assign_period(fetch_log, "fetched_at")
    )
    staging_location = Location(
        spark, unpack(pages_df, f"{input_path}-due", subfolder="period").folder
    )
    for period, period_path in enumerate(staging_location.find("*")):
        Location(spark, period_path).move_to(f"{input_path}/{period}")
        process_backlog(
            store,
            Delivery(spark, f"{input_path}/*", escaped=True).arrivals(),
            fetch_log,
        )
    return company_view(store.snapshot()).drop("created_at", "updated_at")


def _process_batch(
    fetch_log: DataFrame | None, merge_every: int, change: Transaction, files: DataFrame
) -> None:
    pages_df = files.filter(json_pages.is_page(F.col("file_name")))
    num_cores = change.spark.sparkContext.defaultParallelism
    # Selecting only metadata avoids opening the page files.
    metadata_df = materialize(
        _with_fetched_at(pages_df.drop("body"), fetch_log, num_cores)
    )
    small_pages_df = _with_fetched_at(
        pages_df.filter("NOT announced"), fetch_log, num_cores
    )
    items_df = json_pages.explode_page_items(
        json_pages.parse_pages(small_pages_df), keep=["fetched_at"]
    )
    for large_page_items_df in json_pages.read_large_page_items(
        metadata_df.filter("announced"), keep=["fetched_at"]
    ):
        items_df = items_df.unionByName(large_page_items_df)
    validated_df = screening.screen_page_items(
        items_df, change["city_aliases"], scope=_PAGE_VERSION_COLUMNS
    )

    def stage_items() -> None:
        accepted_df = screening.accepted(validated_df)
        change.append(
            PENDING_TABLE,
            accepted_df.select(
                *_PAGE_VERSION_COLUMNS, "id", *VALUE_FIELDS, *MATCH_KEYS
            ),
        )
        change.notes[_PENDING_BATCHES_KEY] = (
            change.notes.get(_PENDING_BATCHES_KEY, 0) + 1
        )
        if change.notes[_PENDING_BATCHES_KEY] >= merge_every:
            _merge_pending_items(change)

    def stage_journals() -> None:
        staging.stage_journals(
            change, validated_df, datetime.now(UTC), metadata_df.select("file_name")
        )

    run_concurrently(change.spark, stage_items, stage_journals)


def _with_fetched_at(
    files: DataFrame, fetch_log: DataFrame | None, num_partitions: int
) -> DataFrame:
    """Repartition the files into ``num_partitions``, deduplicate them and add ``fetched_at``."""
    # Coalesce, or the scan starts a task for every 32 small files. The projection is an optimizer
    # barrier: Catalyst removes a coalesce that is directly followed by a shuffle.
    files = files.coalesce(num_partitions).withColumn(
        "file_name", once(F.col("file_name"))
    )
    # Spark duplicates a batch's files for each of its paths that looks like a glob, such as "a [1]".
    files = files.repartition(num_partitions, "file_name").dropDuplicates(
        ["file_name", "path"]
    )
    if fetch_log is None:
        return files.withColumn("fetched_at", F.col("saved_at"))
    joined_df = files.join(fetch_log, "file_name", "left")
    return joined_df.withColumn("fetched_at", F.coalesce("fetched_at", "saved_at"))


def _merge_pending_items(change: Transaction) -> None:
    """Upsert the latest pending item per id, unless a newer page has already been applied."""
    pending_df = change[PENDING_TABLE]
    latest_df = publishing.latest_per_id(
        pending_df, _PAGE_VERSION_COLUMNS, "source_file", *VALUE_FIELDS, *MATCH_KEYS
    )
    if VERSIONS_TABLE in change:
        applied_versions_df = KeyCounts(
            pending_df, [*_PAGE_VERSION_COLUMNS, "id"]
        ).narrow(change[VERSIONS_TABLE], ["id"])
        latest_df = publishing.not_superseded(latest_df, applied_versions_df)
    latest_df = materialize(
        staging.with_audit_columns(latest_df, JSON_SOURCE, datetime.now(UTC))
    )
    run_concurrently(
        change.spark,
        lambda: change.append(VERSIONS_TABLE, latest_df.select("id", "version")),
        lambda: staging.stage_upsert(change, latest_df),
    )
    del change.files[PENDING_TABLE], change.notes[_PENDING_BATCHES_KEY]
