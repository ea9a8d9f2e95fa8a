"""Export the directory as paginated JSON and as CSV, in the formats that the load jobs read."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.operators.ordering import number_rows
from firmroll.plans.analytics import COMPANIES_FULL_VIEW_SQL
from firmroll.plans.inputs import company_view
from firmroll.runtime import run_concurrently
from firmroll.schemas import RECORD_FIELDS
from firmroll.sources import csv_files, json_pages
from firmroll.sources.folders import Delivery, unpack
from firmroll.sources.store import Store, open_tables
from firmroll.sources.tables import Tables


def write_export(
    tables: Tables, output: Store, per_page: int = 50, per_file: int = 50_000
) -> list[Delivery]:
    """Write all companies, in id order, to a folder of JSON pages and a folder of CSV files.

    Both folders are new, so they contain no stale files from earlier exports. Once both are
    complete, the ``json_export`` and ``csv_export`` metadata entries of ``output`` are updated to
    point to them.
    """
    txn = output.begin()
    numbered, total = number_rows(company_view(tables).select(*RECORD_FIELDS), ["id"])
    files = {
        "json_export": json_pages.render_json_pages(numbered, total, per_page),
        "csv_export": csv_files.render_csv_files(numbered, per_file),
    }
    write_tasks = (
        partial(unpack, df, txn.document_folder(name)) for name, df in files.items()
    )
    deliveries = run_concurrently(tables.spark, *write_tasks)
    txn.commit()
    return deliveries


def export_directory(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the directory as JSON pages and as CSV; return the companies as read back from both.

    The round trip is lossless, except that CSV cannot distinguish an empty string from null.
    """
    json_delivery, csv_delivery = write_export(
        open_tables(spark, folder), Store.at(spark, output, "export")
    )
    page_expr = "bigint(regexp_extract(source_file, '[0-9]+', 0)) AS page"
    json_records = json_pages.explode_page_items(json_pages.read_pages(json_delivery))
    csv_records = csv_files.read_records(csv_delivery).selectExpr(
        "'csv'", "NULL", *RECORD_FIELDS
    )
    numeric_types = {"rating": "decimal(2,1)", "reviews_count": "int"}
    return (
        json_records.selectExpr("'json' AS format", page_expr, *RECORD_FIELDS)
        .union(csv_records)
        .withColumns(
            {name: F.col(name).cast(dtype) for name, dtype in numeric_types.items()}
        )
    )


# Equivalent DuckDB query, which the tests use as a reference implementation.

EXPORT_DIRECTORY_SQL = f"""
WITH named AS ({COMPANIES_FULL_VIEW_SQL})
SELECT 'json' AS format, (rank() OVER (ORDER BY id) + 49) // 50 AS page,
       id, name, category, city, address, rating, reviews_count, site, phone
FROM named
UNION ALL
SELECT 'csv', NULL, nullif(id, ''), nullif(name, ''), nullif(category, ''), nullif(city, ''),
       nullif(address, ''), rating, reviews_count, nullif(site, ''), nullif(phone, '')
FROM named
"""
