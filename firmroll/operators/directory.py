"""Views of the published companies: with dimension names, with entity keys and by contact.

Dimension joins carry no broadcast hint. Spark broadcasts a dimension while its files are below
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles it, splitting partitions skewed by
a hot city key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.functions import contacts, identity
from firmroll.functions.binding import once
from firmroll.schemas import RECORD_FIELDS

AUDIT_COLUMNS = ("source", "source_file", "created_at", "updated_at")

# Normalized keys for matching companies. Stored at load time so later loads need not recompute them.
MATCH_KEYS = ("dedup_key", "phone_norm", "site_key")


def with_dimension_name(
    df: DataFrame, dimension: DataFrame, field: str, how: str = "left"
) -> DataFrame:
    """Add ``field`` (city or category) by looking up the name for ``<field>_id`` in the dimension."""
    names = dimension.selectExpr(f"id AS {field}_id", f"name AS {field}")
    return df.join(names, f"{field}_id", how)


def with_dimension_names(
    companies: DataFrame, cities: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add the names of each company's ``category`` and ``city``."""
    return with_dimension_name(
        with_dimension_name(companies, categories, "category"), cities, "city"
    )


def denormalize_companies(
    companies: DataFrame, cities: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return all companies with their category and city ids replaced by names."""
    return with_dimension_names(companies, cities, categories).selectExpr(
        *RECORD_FIELDS, *AUDIT_COLUMNS
    )


def with_contact_keys(companies: DataFrame) -> DataFrame:
    """Add the contact match keys ``phone_norm`` and ``site_key``, unless already stored."""
    if has_match_keys(companies):
        return companies
    return companies.withColumns(
        {
            "phone_norm": contacts.phone_digits(F.col("phone")),
            "site_key": contacts.site_key(F.col("site")),
        }
    )


def with_entity_key(companies: DataFrame) -> DataFrame:
    """Add ``name_key`` and ``dedup_key``. The input must include the ``city`` name column."""
    keyed = companies.withColumn("name_key", once(identity.name_key(F.col("name"))))
    dedup_key = identity.entity_key(F.col("name_key"), F.col("city"), F.col("address"))
    return keyed.withColumn("dedup_key", once(dedup_key))


def has_match_keys(companies: DataFrame) -> bool:
    """Return whether all ``MATCH_KEYS`` columns are present."""
    return set(MATCH_KEYS) <= set(companies.columns)


def with_match_keys(companies: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the companies with their ``MATCH_KEYS``, deriving them if not already stored."""
    if has_match_keys(companies):
        return companies
    keyed = with_contact_keys(
        with_entity_key(with_dimension_name(companies, cities, "city"))
    )
    return keyed.select(*companies.columns, *MATCH_KEYS)


def unpivot_contacts(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the non-null contact keys into rows of ``kind`` (phone or site) and ``contact``."""
    unpivoted = df.selectExpr(
        *id_columns,
        "stack(2, 'phone', phone_norm, 'site', site_key) AS (kind, contact)",
    )
    return unpivoted.filter("contact IS NOT NULL")


def company_contacts(companies: DataFrame) -> DataFrame:
    """Return one row per company ``id``, ``kind`` and ``contact``."""
    return unpivot_contacts(with_contact_keys(companies), "id")
