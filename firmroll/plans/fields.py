"""Jobs that clean and validate feed records, per field and per record.

Unless noted otherwise, each job returns one row per record of ``export_rows``, keyed by file and
row number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.functions import contacts, encoding
from firmroll.functions.binding import once
from firmroll.operators import cleaning
from firmroll.operators.directory import with_entity_key
from firmroll.plans.inputs import cleaned_feed, feed
from firmroll.schemas import POSITION_COLUMNS, RECORD_FIELDS
from firmroll.sources.store import open_tables


def clean_company_records(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all nine fields and list the corrections applied."""
    cleaned = cleaned_feed(open_tables(spark, folder))
    return cleaned.select(
        *POSITION_COLUMNS, *RECORD_FIELDS, cleaning.fixes().alias("fixes")
    )


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's row-level validation errors, and the first of them."""
    cleaned = cleaned_feed(open_tables(spark, folder))
    return cleaned.select(
        *POSITION_COLUMNS, cleaning.errors().alias("errors")
    ).selectExpr("*", "get(errors, 0) AS first_error")


def repair_mojibake(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per cell with repairable mojibake, with its old and new values."""
    cells = feed(open_tables(spark, folder)).unpivot(
        list(POSITION_COLUMNS), list(cleaning.TEXT_FIELDS), "field", "old_value"
    )
    old_value = F.col("old_value")
    return (
        cells.withColumn("decoded", once(encoding.decode_misread(old_value)))
        .withColumn("new_value", encoding.more_cyrillic(old_value, F.col("decoded")))
        .filter("decoded IS NOT NULL AND new_value <> old_value")
        .drop("decoded")
    )


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Fix encoding and whitespace in the free-text fields, and count the fixes of each type."""
    fields = ("id", "name", "category", "address")
    cleaned = _load_cleaned_fields(spark, folder, *fields).withColumn(
        "codes", _fix_codes(*fields)
    )
    return cleaned.selectExpr(
        *POSITION_COLUMNS,
        *fields,
        "size(array_remove(codes, 'WHITESPACE_TRIMMED')) AS mojibake_fixes",
        "size(array_remove(codes, 'MOJIBAKE_FIXED')) AS whitespace_fixes",
    )


def canonicalize_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Map cities to canonical names, keeping unknown cities and nulling misplaced addresses."""
    tables = open_tables(spark, folder)
    cleaned = cleaning.clean_cities(feed(tables), tables["city_aliases"])
    return cleaned.select(
        *POSITION_COLUMNS,
        "city",
        F.col("city_status").alias("status"),
        _fix_codes("city"),
    )


def parse_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each rating as a number from 0 to 5, reporting any fix or error."""
    fix_code = F.get(_fix_codes("rating"), 0).alias("fix_code")
    return _load_cleaned_fields(spark, folder, "rating").select(
        *POSITION_COLUMNS, "rating", fix_code, F.col("rating_error").alias("error")
    )


def parse_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each review count as a non-negative integer, reporting any error."""
    return _load_cleaned_fields(spark, folder, "reviews_count").selectExpr(
        *POSITION_COLUMNS, "reviews_count", "reviews_count_error AS error"
    )


def clean_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cleaned URL with its match key and label, flagging invalid values dropped."""
    site = F.col("site")
    return _load_cleaned_fields(spark, folder, "site").select(
        *POSITION_COLUMNS,
        site,
        contacts.site_key(site).alias("site_key"),
        contacts.site_label(site).alias("label"),
        F.col("refused_site").isNotNull().alias("warning"),
        _fix_codes("site"),
    )


def check_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Return each phone number with its digits; invalid numbers are flagged but never dropped."""
    phone = F.col("phone")
    cleaned = _load_cleaned_fields(spark, folder, "phone").withColumn(
        "phone_norm", contacts.phone_digits(phone)
    )
    warning = contacts.phone_warning(phone, F.col("phone_norm")).alias("warning")
    return cleaned.select(
        *POSITION_COLUMNS, phone, "phone_norm", warning, _fix_codes("phone")
    )


def build_entity_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Build the deduplication keys that match the same company across different ids."""
    tables = open_tables(spark, folder)
    cleaned = cleaning.clean_cities(
        feed(tables), tables["city_aliases"], also=("name", "address")
    )
    return with_entity_key(cleaned).select(*POSITION_COLUMNS, "name_key", "dedup_key")


def _load_cleaned_fields(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    return cleaning.clean_fields(feed(open_tables(spark, folder)), fields)


def _fix_codes(*fields: str) -> Column:
    return cleaning.fixes(*fields)["fix_code"].alias("fix_codes")
