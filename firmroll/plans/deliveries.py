"""Read and validate the archived deliveries in ``page_files`` and ``csv_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.functions.binding import once
from firmroll.functions.text import normalize
from firmroll.operators.integrity import find_page_issues
from firmroll.plans.inputs import read_archived_pages, restore_delivery
from firmroll.runtime import materialize
from firmroll.schemas import JSON_SOURCE
from firmroll.sources import csv_files, json_pages
from firmroll.sources.store import Store, open_tables


def read_json_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return one raw record per JSON page item, with its file and position.

    The pages are restored to a folder and read from there. Pages that are not a complete JSON
    object produce no records; their file names are published as ``unreadable_pages``.
    """
    delivery = restore_delivery(open_tables(spark, folder), "page_files")
    pages = materialize(json_pages.read_pages(delivery))
    file_names = delivery.names().filter(json_pages.is_page(F.col("file_name")))
    unreadable = file_names.join(pages.filter("readable"), "file_name", "left_anti")
    Store.at(spark, output, "pages").publish({"unreadable_pages": unreadable})
    return json_pages.explode_page_items(pages).drop("item")


def reconcile_page_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row comparing the pages' actual item count with their declared total."""
    return json_pages.reconcile_totals(
        read_archived_pages(open_tables(spark, folder), with_items=False)
    )


def count_page_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's declared and actual counts, to locate where the totals diverge."""
    return json_pages.summarize_pages(
        read_archived_pages(open_tables(spark, folder), with_items=False)
    )


def check_page_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Find the missing, duplicate, unreadable, mislabelled or short pages behind a mismatch."""
    return find_page_issues(
        read_archived_pages(open_tables(spark, folder), with_items=False)
    )


def vanished_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return JSON-sourced companies that are no longer on any page; loads never delete them."""
    tables = open_tables(spark, folder)
    items = json_pages.explode_page_items(read_archived_pages(tables), fields=["id"])
    source_ids = items.select(once(normalize(F.col("id"))).alias("id")).distinct()
    return (
        tables["companies"]
        .filter(F.col("source") == JSON_SOURCE)
        .join(source_ids, "id", "left_anti")
        .select("id", "name", "source_file", "updated_at")
    )


def read_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the CSV files to a folder and read their raw records."""
    return csv_files.read_records(
        restore_delivery(open_tables(spark, folder), "csv_files")
    )


def check_csv_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each CSV file's header and how it differs from the expected one."""
    return csv_files.check_headers(
        csv_files.headers(open_tables(spark, folder)["csv_files"])
    )


def describe_csv_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Report each CSV file's BOM, line endings and ragged records, which the reader tolerates."""
    return csv_files.describe_formats(
        restore_delivery(open_tables(spark, folder), "csv_files")
    )


def check_csv_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Find CSV records with stray or misplaced quotes, and ragged multiline records."""
    return csv_files.find_quote_issues(
        restore_delivery(open_tables(spark, folder), "csv_files")
    )
