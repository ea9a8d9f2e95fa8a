"""Deduplication and record matching within and between the feeds and the directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmroll.operators import matching, resolution, similarity
from firmroll.operators.directory import MATCH_KEYS, with_dimension_name
from firmroll.plans.inputs import cleaned_feed, company_view, valid_feed
from firmroll.plans.staging import prepare_store
from firmroll.runtime import materialize, run_concurrently
from firmroll.sources.store import Store, open_tables


def dedup_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first valid feed record per id, and whether its duplicates match it."""
    return matching.deduplicate_by_id(valid_feed(open_tables(spark, folder)))


def dedup_by_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Find published companies that duplicate an older one by name, city and address."""
    tables = open_tables(spark, folder)
    companies_df = tables.spread("companies", "id")
    return matching.find_duplicate_entities(
        with_dimension_name(companies_df, tables["cities"], "city")
    )


def diff_against_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return field-level differences between valid feed records and companies with the same id."""
    tables = open_tables(spark, folder)
    return matching.field_differences(valid_feed(tables), company_view(tables))


def export_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each feed file as updating the directory, duplicating it or adding new companies."""
    tables = open_tables(spark, folder)
    return matching.overlap_by_file(cleaned_feed(tables), company_view(tables))


def match_by_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Match feed records with unknown ids to companies on a contact unique to one company."""
    tables = open_tables(spark, folder)
    return matching.match_by_contacts(valid_feed(tables), tables["companies"])


def contact_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster companies linked directly or transitively by shared phones or sites."""
    return matching.contact_clusters(open_tables(spark, folder)["companies"])


def golden_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the directory with each group of duplicates merged into one golden record."""
    return matching.golden_records(company_view(open_tables(spark, folder)))


def golden_record_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per company with its golden record id, which supports groups of any size."""
    return matching.golden_members(company_view(open_tables(spark, folder)))


def apply_review_verdicts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Remove duplicates confirmed by manual review from a copy of the directory.

    Their full records are appended to ``retired_companies``, with the surviving id in
    ``redirects_to``. Groups with conflicting verdicts are kept and published as
    ``disputed_groups``.
    """
    tables = open_tables(spark, folder)
    store = Store.at(spark, output, "directory")
    prepare_store(store, tables)
    txn = store.begin()
    companies_df = txn["companies"]
    groups_df = materialize(
        resolution.reviewed_groups(tables["pair_reviews"], companies_df)
    )
    retired_df = groups_df.filter("status = 'RETIRED'").selectExpr(
        "id", "group_id AS redirects_to"
    )
    run_concurrently(
        spark,
        lambda: txn.append(
            "retired_companies", companies_df.join(retired_df, "id").drop(*MATCH_KEYS)
        ),
        lambda: txn.delete_matching("companies", retired_df.select("id")),
        lambda: txn.replace("disputed_groups", groups_df.filter("status = 'DISPUTED'")),
    )
    txn.commit()
    return groups_df


def resolve_duplicate_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Transitively resolve each id quarantined as a duplicate to its canonical company."""
    tables = open_tables(spark, folder)
    return matching.resolve_duplicate_chains(
        tables["staging_rejects"], tables["companies"]
    )


def near_duplicate_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of companies in the same city with nearly identical names and addresses."""
    return similarity.near_duplicates(
        open_tables(spark, folder).spread("companies", "id")
    )
