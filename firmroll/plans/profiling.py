"""Jobs that profile the feeds before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.operators import profiling, similarity, suspicion
from firmroll.plans.inputs import cleaned_feed, company_view, feed, valid_feed
from firmroll.sources.store import open_tables


def profile_export_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each field: its 20 most frequent raw values, nulls, cardinality and length."""
    return profiling.field_profiles(feed(open_tables(spark, folder)))


def check_schema_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per feed file, the records that would violate each constraint if stored uncleaned."""
    tables = open_tables(spark, folder)
    return profiling.constraint_violations(
        tables["export_rows"], tables["cities"], tables["categories"]
    )


def city_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw spellings that normalize to each city, with their relative frequencies."""
    tables = open_tables(spark, folder)
    return profiling.spelling_variants(tables["export_rows"], tables["city_aliases"])


def suggest_city_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Return each unknown city spelling with the nearest alias within edit distance 2, if any."""
    tables = open_tables(spark, folder)
    unknown_cities_df = (
        profiling.city_spellings(tables["export_rows"], tables["city_aliases"])
        .filter("city_status = 'UNKNOWN' AND city_key <> ''")
        .groupBy("city_key")
        .agg(F.expr("sum(records) AS records"))
    )
    return similarity.nearest_aliases(unknown_cities_df, tables["city_aliases"])


def rating_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how far each feed file's rating distribution drifts from the directory's."""
    tables = open_tables(spark, folder)
    return profiling.rating_drift(tables["export_rows"], tables["companies"])


def id_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of consecutive company ids, to expose gaps and reserved ranges."""
    tables = open_tables(spark, folder)
    return profiling.id_ranges(tables["export_rows"], tables["companies"])


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of feed ids, entities, phones and sites, per day and overall."""
    return profiling.distinct_counts(cleaned_feed(open_tables(spark, folder)))


def frequent_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Find high-frequency contacts, such as call center phones and placeholder sites."""
    return profiling.frequent_contacts(feed(open_tables(spark, folder)))


def score_suspicious_records(spark: SparkSession, folder: str) -> DataFrame:
    """Rank valid feed records by how closely they resemble test, placeholder or fake data."""
    tables = open_tables(spark, folder)
    return suspicion.score_records(valid_feed(tables), company_view(tables))
