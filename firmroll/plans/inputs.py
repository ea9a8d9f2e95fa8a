"""Input DataFrames shared by multiple jobs."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.operators import cleaning, directory, screening
from firmroll.runtime import new_folder, scratch_folder
from firmroll.schemas import POSITION_COLUMNS
from firmroll.settings import WHOLE_FILE_BYTES
from firmroll.sources import json_pages
from firmroll.sources.folders import Delivery, unpack
from firmroll.sources.tables import Tables

# Skip the scan for large pages if the archive is this many times smaller than the size threshold.
_TYPICAL_COMPRESSION_RATIO = 8


def feed(tables: Tables) -> DataFrame:
    """Return the raw feed records, partitioned for cleaning."""
    return tables.spread("export_rows", *POSITION_COLUMNS)


def cleaned_feed(tables: Tables) -> DataFrame:
    """Return all feed records after cleaning."""
    return cleaning.clean_records(feed(tables), tables["city_aliases"])


def valid_feed(tables: Tables) -> DataFrame:
    """Return the cleaned feed records that pass all validation rules."""
    return cleaning.get_valid_records(feed(tables), tables["city_aliases"])


def read_archive(tables: Tables, table_name: str) -> DataFrame:
    """Read and repartition a file archive, whose few large rows may all share one row group."""
    return tables.spread(table_name, "file_name", split_bytes=128 << 20)


def read_archived_pages(tables: Tables, with_items: bool = True) -> DataFrame:
    """Parse the archived JSON pages, extracting large files so they can be split across tasks."""
    files_df = read_archive(tables, "page_files")
    max_bytes = WHOLE_FILE_BYTES.of(tables.spark)
    is_large = F.octet_length("body") > max_bytes
    large_df = tables["page_files"].filter(is_large)
    if (
        tables.size("page_files") * _TYPICAL_COMPRESSION_RATIO <= max_bytes
        or large_df.isEmpty()
    ):
        return json_pages.parse_pages(files_df)
    delivery = unpack(large_df, scratch_folder(tables.spark))
    small_df = json_pages.parse_pages(files_df.filter(~is_large))
    return small_df.unionByName(
        json_pages.read_pages(delivery, with_items), allowMissingColumns=True
    )


def restore_delivery(tables: Tables, table_name: str) -> Delivery:
    """Extract an archive's files to a new subfolder of the shared folder."""
    return unpack(
        read_archive(tables, table_name), new_folder(tables.spark, table_name)
    )


def company_view(tables: Tables) -> DataFrame:
    """Return the companies joined with their category and city names."""
    return directory.denormalize_companies(
        tables["companies"], tables["cities"], tables["categories"]
    )


def read_companies_for_matching(tables: Tables) -> DataFrame:
    """Read the companies, repartitioning across all cores if match keys must still be derived."""
    companies_df = tables["companies"]
    return (
        companies_df
        if directory.has_match_keys(companies_df)
        else tables.spread("companies", "id")
    )


def screened(tables: Tables, records_df: DataFrame, **options: Any) -> DataFrame:
    """Screen ``records_df`` as a single export against all companies in ``tables``."""
    companies_df = read_companies_for_matching(tables)
    aliases_df = tables["city_aliases"]
    return screening.screen_export(
        records_df, aliases_df, companies_df, tables["cities"], **options
    )
