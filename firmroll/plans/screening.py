"""Individual load steps as standalone jobs: verdicts, journals, warnings and dimensions.

These jobs never modify their input tables. Results are published to the store at ``output``,
which defaults to a new store in the shared folder.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.operators import audit, cleaning, directory, journals, screening
from firmroll.plans import inputs, staging
from firmroll.runtime import run_concurrently, scratch_space
from firmroll.schemas import DIMENSIONS, POSITION_COLUMNS, RECORD_FIELDS
from firmroll.sources import csv_files, json_pages
from firmroll.sources.store import Store, open_tables
from firmroll.sources.tables import Tables

_VERDICT_COLUMNS = (*POSITION_COLUMNS, "id", "verdict", "twin_id")


def screen_page_items(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return a verdict for each JSON page item, and quarantine the rejected items."""
    tables = open_tables(spark, folder)
    screened_df = _screen_pages(tables)
    store = Store.at(spark, output, "screening")
    _publish_journal(store, "staging_rejects", screened_df, _page_file_names(tables))
    return screened_df.select(*_VERDICT_COLUMNS)


def screen_export_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Screen the feed records against the directory, quarantine rejects and return all verdicts."""
    tables = open_tables(spark, folder)
    screened_df = _screen_feed(tables)
    store = Store.at(spark, output, "screening")
    _publish_journal(store, "staging_rejects", screened_df, _feed_file_names(tables))
    return screened_df.select(*_VERDICT_COLUMNS)


@scratch_space()
def explain_rejections(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each rejected feed record's reason, offending value and any record it duplicates.

    The records are quarantined with the same reasons. Each supplier's list is also written as CSV,
    with the raw values, under the folder given by the store's ``repair_lists`` metadata key.
    """
    tables = open_tables(spark, folder)
    txn = Store.at(spark, output, "screening").begin()
    screened_df = inputs.screened(
        tables, inputs.feed(tables), unread=journals.EXTRA_SCREENING_COLUMNS
    )
    raw_columns = F.json_tuple("raw", *RECORD_FIELDS).alias(
        *(f"raw_{field}" for field in RECORD_FIELDS)
    )

    def write_repair_lists() -> DataFrame:
        repairs_df = txn.replace("repairs", journals.build_repair_list(screened_df))
        csv_folder = txn.document_folder("repair_lists")
        csv_files.write_per_source_file(
            repairs_df,
            csv_folder,
            finish=lambda df: df.select("*", raw_columns).drop("raw"),
        )
        return repairs_df

    now = datetime.now(UTC)
    repairs_df, _ = run_concurrently(
        spark,
        write_repair_lists,
        lambda: staging.stage_journal(
            txn, "staging_rejects", screened_df, now, _feed_file_names(tables)
        ),
    )
    txn.commit()
    return repairs_df.drop("raw")


def correction_journal(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all corrections to accepted feed records to ``load_fixes``, and return them."""
    tables = open_tables(spark, folder)
    store = Store.at(spark, output, "screening")
    fixes_df = _publish_journal(
        store, "load_fixes", _screen_feed(tables), _feed_file_names(tables)
    )
    return fixes_df.drop("id", "created_at")


def contact_warnings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish ``contact_warnings`` for invalid or shared phones and sites in the feed records."""
    tables = open_tables(spark, folder)
    warnings_df = screening.contact_warnings(_screen_feed(tables), tables["companies"])
    snapshot = Store.at(spark, output, "screening").publish(
        {"contact_warnings": warnings_df}
    )
    return snapshot["contact_warnings"]


def export_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each verdict, fix and warning per feed file."""
    tables = open_tables(spark, folder)
    screened_df = _screen_feed(tables)
    return audit.build_scorecard(
        screened_df, screening.contact_warnings(screened_df, tables["companies"])
    )


def extend_dimensions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Add new cities and categories from accepted feed records, and return all dimension rows.

    Existing ids are preserved. Publishes both dimensions and ``accepted_records``, which holds the
    records with their dimension ids.
    """
    tables = open_tables(spark, folder)
    store = Store.at(spark, output, "dimensions")
    before = staging.prepare_store(store, tables)
    txn = store.begin()
    accepted_df = staging.stage_dimensions(
        txn, screening.accepted(_screen_feed(tables))
    )
    txn.replace(
        "accepted_records",
        accepted_df.select(*POSITION_COLUMNS, *RECORD_FIELDS, "city_id", "category_id"),
    )
    after = txn.commit()

    def summarize_dimension(field: str, table_name: str) -> DataFrame:
        counts_df = (
            after["accepted_records"].groupBy(F.col(f"{field}_id").alias("id")).count()
        )
        return (
            after[table_name]
            .join(before[table_name].selectExpr("id", "true AS known"), "id", "left")
            .join(counts_df, "id", "left")
            .selectExpr(
                f"'{field}' AS dimension",
                "name",
                "id",
                "known IS NULL AS is_new",
                "coalesce(count, 0) AS records",
            )
        )

    return reduce(
        DataFrame.union,
        (summarize_dimension(*dimension) for dimension in DIMENSIONS.items()),
    )


def replace_file_journals(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rescreen the JSON pages, replace their journal rows and return counts before and after."""
    tables = open_tables(spark, folder)
    store = Store.at(spark, output, "journals")
    before = staging.prepare_store(store, tables)
    txn = store.begin()
    staging.stage_journals(
        txn, _screen_pages(tables), datetime.now(UTC), _page_file_names(tables)
    )
    after = txn.commit()

    journal_dfs = (
        snapshot[journal].selectExpr(
            f"'{journal}' AS journal", "source_file", f"{is_after} AS after"
        )
        for journal in ("staging_rejects", "load_fixes")
        for snapshot, is_after in ((before, False), (after, True))
    )
    reloaded_df = _page_file_names(tables).selectExpr(
        "file_name AS source_file", "true AS reloaded"
    )
    return (
        reduce(DataFrame.union, journal_dfs)
        .groupBy("journal", "source_file")
        .agg(
            F.expr("count_if(NOT after) AS rows_before"),
            F.expr("count_if(after) AS rows_after"),
        )
        .join(reloaded_df, "source_file", "left")
        .fillna(False, ["reloaded"])
        .select("journal", "source_file", "reloaded", "rows_before", "rows_after")
    )


@scratch_space()
def release_from_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Realign shifted columns in quarantined records and release those that now pass screening.

    They move from the store's ``staging_rejects`` to ``released``. Records released by earlier runs
    are kept, and their ids and entity keys count in duplicate checks like those of published
    companies. Returns the full ``released`` table.
    """
    tables = open_tables(spark, folder)
    store = Store.at(spark, output, "quarantine")
    staging.prepare_store(store, tables)
    txn = store.begin()
    quarantine_df = txn["staging_rejects"]
    aliases_df = tables["city_aliases"]
    cities_df = tables["cities"]
    records_df = json_pages.records_from_json(
        quarantine_df.selectExpr("id AS reject_id", "raw"), "raw"
    )
    realigned_df = cleaning.undo_column_shift(records_df.drop("raw"), aliases_df)

    keys = ["id", *directory.MATCH_KEYS]
    existing_df = directory.with_match_keys(
        inputs.read_companies_for_matching(tables), cities_df
    ).select(keys)
    if "released" in txn:
        existing_df = existing_df.union(txn["released"].select(keys))
    screened_df = screening.screen_export(
        realigned_df,
        aliases_df,
        existing_df,
        cities_df,
        order=["reject_id"],
        keep=["unshifted"],
    )
    columns = ["reject_id", *RECORD_FIELDS, "unshifted"]
    accepted_df = screening.accepted(screened_df).select(
        *columns, *directory.MATCH_KEYS
    )
    released_df = txn.append("released", accepted_df)
    to_delete_df = quarantine_df.join(
        released_df.selectExpr("reject_id AS id"), "id", "semi"
    )
    txn.delete_matching("staging_rejects", to_delete_df.select("source_file", "id"))
    return txn.commit()["released"].select(columns)


def _screen_pages(tables: Tables) -> DataFrame:
    items_df = json_pages.explode_page_items(inputs.read_archived_pages(tables))
    return screening.screen_page_items(items_df, tables["city_aliases"])


def _screen_feed(tables: Tables) -> DataFrame:
    return inputs.screened(tables, inputs.feed(tables))


def _page_file_names(tables: Tables) -> DataFrame:
    return (
        tables["page_files"]
        .select("file_name")
        .filter(json_pages.is_page(F.col("file_name")))
    )


def _feed_file_names(tables: Tables) -> DataFrame:
    return tables["export_rows"].selectExpr("source_file AS file_name").distinct()


def _publish_journal(
    store: Store, table_name: str, screened_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    txn = store.begin()
    staged = staging.stage_journal(
        txn, table_name, screened_df, datetime.now(UTC), files_df
    )
    txn.commit()
    return staged.rows
