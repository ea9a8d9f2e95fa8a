"""Fill null fields of published companies from feed records, without overwriting or guessing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.operators import directory, skew
from firmroll.runtime import spool
from firmroll.schemas import DIMENSIONS, POSITION_COLUMNS

FILLABLE_FIELDS = ("category", "city", "address", "site", "phone")
FILLED = "FILLED"

_CONTACT_KEYS = {"site": "site_key", "phone": "phone_norm"}


def find_fill_candidates(
    valid_records: DataFrame, enriched_companies: DataFrame
) -> DataFrame:
    """Return each ``value`` that a record provides for a null ``field`` of its matching company.

    ``enriched_companies`` must include match keys and city and category names. Records are matched
    by id, falling back to the company with the greatest ``id`` among those with the same entity
    key. Phone and site candidates also carry their match key as ``contact``.
    """
    records = spool(
        valid_records.select(
            *POSITION_COLUMNS, "id", *FILLABLE_FIELDS, *directory.MATCH_KEYS
        )
    )
    null_flags = ", ".join(f"{field} IS NULL AS {field}" for field in FILLABLE_FIELDS)
    companies = enriched_companies.selectExpr(
        "id", "dedup_key", f"struct(id, {null_flags}) AS company"
    )
    by_key = companies.dropna(subset="dedup_key").groupBy("dedup_key")

    key_counts = skew.KeyCounts(records, POSITION_COLUMNS, ["id"], ["dedup_key"])
    matched = key_counts.join(records, companies.select("id", "company"), ["id"])
    matched = key_counts.join(
        matched, by_key.agg(F.max("company").alias("twin")), ["dedup_key"]
    )
    stack_args = ", ".join(
        f"'{field}', if(company.{field}, {field}, NULL), {_CONTACT_KEYS.get(field, 'NULL')}"
        for field in FILLABLE_FIELDS
    )
    unpivot_sql = (
        f"stack({len(FILLABLE_FIELDS)}, {stack_args}) AS (field, value, contact)"
    )
    resolved = matched.withColumn("company", F.coalesce("company", "twin"))
    return resolved.selectExpr("company.id", *POSITION_COLUMNS, unpivot_sql).filter(
        "value IS NOT NULL"
    )


def classify_fill_candidates(candidates: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the ``status``, candidate count (``offers``) and first candidate per id and field.

    The status is CONFLICT if the candidates differ, SHARED for a phone or site that another company
    has or is a candidate for, and otherwise FILLED. ``candidates`` is read twice, so materialize
    it first.
    """
    field_summary = spool(
        candidates.groupBy("id", "field")
        .agg(
            F.expr("count(*) AS offers"),
            F.expr("min(value) <> max(value) AS conflict"),
            F.expr(
                f"min(struct({', '.join(POSITION_COLUMNS)}, value, contact)) AS first"
            ),
        )
        .select("id", "field", "offers", "conflict", "first.*")
    )
    existing_contacts = directory.company_contacts(companies).selectExpr(
        "id", "kind AS field", "contact"
    )
    shared_contacts = (
        existing_contacts.union(
            candidates.filter("contact IS NOT NULL").select(existing_contacts.columns)
        )
        .groupBy("field", "contact")
        .agg(F.expr("min(id) <> max(id) AS shared"))
        .filter("shared")
    )
    status = f"CASE WHEN conflict THEN 'CONFLICT' WHEN shared THEN 'SHARED' ELSE '{FILLED}' END"
    flagged = skew.lookup(
        field_summary, shared_contacts, ["field", "contact"], ["id", "field"]
    )
    return flagged.selectExpr(
        "id", "field", f"{status} AS status", "offers", "value", *POSITION_COLUMNS
    )


def build_patches(fill_values: DataFrame) -> DataFrame:
    """Pivot to one row per ``id``, with a column per field holding its fill value or null."""
    pivot_columns = (
        F.expr(f"max(if(field = '{name}', value, NULL)) AS {name}")
        for name in FILLABLE_FIELDS
    )
    return fill_values.groupBy("id").agg(*pivot_columns)


def apply_patches(
    companies: DataFrame, patches: DataFrame, cities: DataFrame
) -> DataFrame:
    """Apply the patches and return only the patched companies, with recomputed match keys.

    ``patches`` is the output of :func:`build_patches` with city and category ids added.
    """
    columns = [
        f"{field}_id" if field in DIMENSIONS else field for field in FILLABLE_FIELDS
    ]
    patch_structs = patches.select("id", F.struct(*columns).alias("patch"))
    patched = companies.drop(*directory.MATCH_KEYS).join(patch_structs, "id")
    patched = patched.withColumns(
        {name: F.coalesce(f"patch.{name}", name) for name in columns}
    )
    return directory.with_match_keys(patched.drop("patch"), cities)
