"""Reports on the audit logs of past loads, and integrity checks on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmroll.operators import audit, integrity
from firmroll.plans.inputs import company_view
from firmroll.sources.store import open_tables


def rejects_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Count quarantined rows per file and reason."""
    return audit.rejects_by_file(open_tables(spark, folder)["staging_rejects"])


def reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count quarantined CSV records per reason code, with a sample reason for each."""
    return audit.reject_reasons(
        audit.filter_csv_entries(open_tables(spark, folder)["staging_rejects"])
    )


def reject_details(spark: SparkSession, folder: str) -> DataFrame:
    """List quarantined CSV records in file order, for manual repair."""
    return audit.reject_details(
        audit.filter_csv_entries(open_tables(spark, folder)["staging_rejects"])
    )


def fixes_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Count corrections per fix code and field, with sample values."""
    return audit.fixes_by_code(open_tables(spark, folder)["load_fixes"])


def fixed_ids_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """List the company ids of corrected CSV records per fix code and field."""
    return audit.fixed_ids_by_code(
        audit.filter_csv_entries(open_tables(spark, folder)["load_fixes"])
    )


def fixed_id_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``fixed_ids_by_code`` lists in numbered chunks to support lists of any length."""
    return audit.fixed_id_parts(
        audit.filter_csv_entries(open_tables(spark, folder)["load_fixes"])
    )


def fix_details(spark: SparkSession, folder: str) -> DataFrame:
    """List all corrections to CSV records with their old and new values."""
    return audit.fix_details(
        audit.filter_csv_entries(open_tables(spark, folder)["load_fixes"])
    )


def audit_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Check each logged correction against the current rules and the company's stored value."""
    tables = open_tables(spark, folder)
    return audit.recheck_fixes(
        tables["load_fixes"], tables["city_aliases"], company_view(tables)
    )


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """List loads in run log order, with counts of rows read, written and quarantined."""
    return audit.run_history(open_tables(spark, folder)["load_runs"])


def check_directory_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored rows that violate each directory constraint, with a sample id."""
    tables = open_tables(spark, folder)
    return integrity.directory_violations(
        tables["companies"], tables["cities"], tables["categories"], tables["load_runs"]
    )


# Equivalent DuckDB queries, which the tests use as reference implementations.

REJECTS_BY_FILE_SQL = """
SELECT *,
       rank() OVER (PARTITION BY source_file ORDER BY row_count DESC, reason_code)::INT AS position
FROM (SELECT source_file, reason_code, count(*) AS row_count FROM staging_rejects GROUP BY ALL)
"""

REJECT_REASONS_SQL = """
SELECT rank() OVER (ORDER BY row_count DESC, reason_code)::INT AS position, *
FROM (
    SELECT reason_code, count(*) AS row_count, min(reason) AS sample_reason
    FROM staging_rejects WHERE ends_with(source_file, '.csv') GROUP BY ALL
)
"""

REJECT_DETAILS_SQL = """
SELECT id AS reject_id, source_file,
       rank() OVER (PARTITION BY source_file ORDER BY row_no NULLS LAST, id) AS position,
       row_no, external_id, reason_code, reason
FROM staging_rejects WHERE ends_with(source_file, '.csv')
"""

FIXES_BY_CODE_SQL = """
SELECT rank() OVER (ORDER BY cases DESC, fix_code, field)::INT AS position, *
FROM (
    SELECT fix_code, field, count(*) AS cases, min(old_value) AS sample_old,
           min(new_value) AS sample_new
    FROM load_fixes GROUP BY ALL
)
"""

FIXED_IDS_BY_CODE_SQL = """
SELECT fix_code, field, count(*) AS cases,
       string_agg(DISTINCT external_id, ', ' ORDER BY external_id) AS ids
FROM load_fixes WHERE ends_with(source_file, '.csv') GROUP BY ALL
"""

FIX_DETAILS_SQL = """
SELECT id AS fix_id, rank() OVER (ORDER BY fix_code, external_id NULLS LAST, id) AS position,
       fix_code, external_id, field, old_value, new_value
FROM load_fixes WHERE ends_with(source_file, '.csv')
"""

RUN_HISTORY_SQL = """
SELECT id AS run_id, rank() OVER (ORDER BY id) AS position, source, rows_read, rows_inserted,
       rows_updated, rows_rejected, notes
FROM load_runs
"""
