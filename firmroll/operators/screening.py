"""Classify incoming records as accepted, invalid, or duplicates by id or entity key.

Deduplication keeps the first record without sequential processing. The first record for an id is
a minimum per id. Among the remaining records, the first with an entity key is always accepted, so
it is a minimum per key. Both use partial aggregation before the shuffle, and verdicts are joined
back on the unique record position, so a hot id or key never skews a single task.

Cleaned records are stored as Parquet. Verdicts are computed from a few of their columns, and only
the duplicates are joined back.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.functions.contacts import phone_warning
from firmroll.functions.whitespace import trim
from firmroll.operators import cleaning, skew
from firmroll.operators.directory import (
    MATCH_KEYS,
    unpivot_contacts,
    company_contacts,
    with_match_keys,
)
from firmroll.operators.ordering import with_lag
from firmroll.runtime import (
    COMPRESSION_OPTIONS,
    coalesce_if_small,
    is_small_scan,
    materialize,
    run_concurrently,
    spool,
)
from firmroll.schemas import POSITION_COLUMNS, RECORD_FIELDS
from firmroll.settings import SMALL_TABLE_ROWS
from firmroll.sieve import BloomFilter

ACCEPTED = "ACCEPTED"


def _cells(text_template: str, numeric_template: str) -> str:
    templates = {
        name: text_template if name in cleaning.TEXT_FIELDS else numeric_template
        for name in RECORD_FIELDS
    }
    return f"struct({', '.join(f'{template.format(name)} AS {name}' for name, template in templates.items())})"


# Cleaning leaves most text values unchanged, so the raw value is stored only where it differs.
_ALTERED_CELLS = _cells("nullif({0}_raw, {0})", "{0}_raw")
_RAW_CELLS = _cells("coalesce(raw.{0}, {0})", "raw.{0}")


def screen_page_items(
    items: DataFrame, city_aliases: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Clean JSON page items and add ``verdict`` and ``twin_id``.

    Only valid items are deduplicated by id, so an invalid copy never displaces a valid one.
    Published companies are not checked, since pages update them. Duplicates are detected within
    each group of ``scope`` columns; by default, across the whole delivery.
    """
    rules = cleaning.rules()
    checks = {"BAD_ID": rules["MISSING_ID"] | rules["BAD_ID"]}
    checks.update(
        {
            code: rules[code]
            for code in ("MISSING_NAME", "BAD_RATING", "BAD_REVIEWS_COUNT")
        }
    )
    # Two versions of a page have the same positions and differ only in their scope.
    order = list(dict.fromkeys([*POSITION_COLUMNS, *scope]))
    cleaned = _materialize_cleaned(
        cleaning.clean_records(items, city_aliases),
        order,
        error=cleaning.first_failed_check(checks),
        raw=F.col("item"),
    )
    candidates = cleaned.filter("error IS NULL")
    first_records, key_counts = run_concurrently(
        items.sparkSession,
        lambda: materialize(_first_record_per_id(candidates, order, scope)),
        lambda: skew.KeyCounts(cleaned, ["id"], [*scope, "dedup_key"]),
    )
    duplicate_entities = _find_duplicate_entities(
        first_records, key_counts, None, scope
    )
    duplicate_ids = _find_duplicate_ids(
        candidates, first_records, order, "DUPLICATE_ID_IN_SOURCE"
    )
    return _with_verdicts(cleaned, order, duplicate_entities, duplicate_ids)


def screen_export(
    records: DataFrame,
    city_aliases: DataFrame,
    companies: DataFrame,
    cities: DataFrame,
    order: Sequence[str] = POSITION_COLUMNS,
    seen_ids: DataFrame | None = None,
    keep: Sequence[str] = (),
    unread: Sequence[str] = (),
) -> DataFrame:
    """Clean CSV export records and add ``verdict`` and ``twin_id``.

    Exports are insert-only, so a record must not duplicate the id or entity key of any published
    ``companies``. Every record with a well-formed id takes part in id deduplication, even if it is
    later rejected, as do ``seen_ids`` from earlier parts of the same export. ``order`` lists the
    unique, non-null columns that define record order; columns in ``keep`` are passed through.
    Spark cannot prune the columns of a materialized table, so list unused ones in ``unread``.
    """
    cleaned = _materialize_cleaned(
        cleaning.clean_records(records, city_aliases),
        [*order, *keep],
        error=F.col("first_error"),
        raw=F.expr(_ALTERED_CELLS),
        unread=unread,
    )
    candidates = cleaned.filter(
        "error IS NULL OR error NOT IN ('EMPTY_ROW', 'MISSING_ID', 'BAD_ID')"
    )
    first_records, key_counts = run_concurrently(
        records.sparkSession,
        lambda: materialize(_first_record_per_id(candidates, order, ())),
        lambda: skew.KeyCounts(cleaned, ["id"], ["dedup_key"]),
    )
    if seen_ids is not None:
        first_records = materialize(
            first_records.join(key_counts.narrow(seen_ids, ["id"]), "id", "left_anti")
        )
    published_ids = key_counts.narrow(companies.select("id"), ["id"])
    already_published = first_records.filter("error IS NULL").join(
        published_ids, "id", "semi"
    )
    published_keys = key_counts.narrow(
        with_match_keys(companies, cities), ["dedup_key"]
    )
    new_records = first_records.join(published_ids, "id", "anti")
    if key_counts.total > SMALL_TABLE_ROWS.of(records.sparkSession):
        # Too large to broadcast: shuffle the new records once, and prefilter the published keys.
        new_records = materialize(new_records.filter("error IS NULL"))
        published_keys = BloomFilter.of(
            new_records.select("dedup_key"), key_counts.total
        ).passing(published_keys)
    screened = _with_verdicts(
        cleaned,
        order,
        _find_duplicate_entities(new_records, key_counts, published_keys, ()),
        _find_duplicate_ids(candidates, first_records, order, "DUPLICATE_ID_IN_FILE"),
        already_published.selectExpr("at.*", "'ALREADY_IN_DB' AS verdict"),
    )
    return screened.withColumn(
        "raw", F.to_json(F.expr(_RAW_CELLS), {"ignoreNullFields": "false"})
    )


def accepted(screened: DataFrame) -> DataFrame:
    """Return the screened records that can be stored."""
    return screened.filter(f"verdict = '{ACCEPTED}'")


def rejected(screened: DataFrame) -> DataFrame:
    """Return the screened records to quarantine."""
    return screened.filter(f"verdict <> '{ACCEPTED}'")


def contact_warnings(screened: DataFrame, companies: DataFrame) -> DataFrame:
    """Return non-blocking warnings for invalid contacts and contacts already in use.

    Invalid contacts are reported for every record that passed validation, shared contacts only for
    accepted ones. ``holder_id`` is the latest preceding accepted record with the same contact,
    falling back to the highest id among the published companies that have it.
    """
    validated = screened.filter(
        f"verdict IN ('{ACCEPTED}', 'ALREADY_IN_DB', 'DUPLICATE_COMPANY')"
    )
    phone = F.col("phone")
    invalid_phone = F.when(phone_warning(phone, F.col("phone_norm")).isNotNull(), phone)
    invalid_contacts = (
        validated.withColumn("faulty_phone", invalid_phone)
        .selectExpr(
            *POSITION_COLUMNS,
            "id",
            "stack(2, 'BAD_SITE', refused_site, 'BAD_PHONE', faulty_phone) AS (code, value)",
        )
        .filter("value IS NOT NULL")
    )

    contact_keys = ["kind", "contact"]
    incoming_contacts = unpivot_contacts(accepted(validated), *POSITION_COLUMNS, "id")
    published_contacts = skew.KeyCounts(incoming_contacts, POSITION_COLUMNS).narrow(
        company_contacts(companies), contact_keys
    )
    # Published contacts have a null position, so they sort before all incoming records.
    all_contacts = incoming_contacts.unionByName(
        published_contacts.groupBy(*contact_keys).agg(F.max("id").alias("id")),
        allowMissingColumns=True,
    )
    shared_contacts = (
        with_lag(all_contacts, contact_keys, POSITION_COLUMNS, "id", "holder_id")
        .filter("holder_id IS NOT NULL")
        .selectExpr(
            *POSITION_COLUMNS,
            "if(kind = 'phone', 'SHARED_PHONE', 'SHARED_SITE') AS code",
            "id",
            "contact AS value",
            "holder_id",
        )
    )
    return shared_contacts.unionByName(invalid_contacts, allowMissingColumns=True)


def _materialize_cleaned(
    cleaned: DataFrame,
    keep: Sequence[str],
    error: Column,
    raw: Column,
    unread: Sequence[str] = (),
) -> DataFrame:
    """Materialize the columns needed for verdicts, journals and companies, so cleaning runs once."""
    bad_number_sql = "nvl2(rating_error, rating_raw, nvl2(reviews_count_error, reviews_count_raw, NULL))"
    derived_columns = {
        "error": error,
        "number_error": F.coalesce("rating_error", "reviews_count_error"),
        "bad_number": trim(F.expr(bad_number_sql)),
        "raw": raw,
        "fixes": cleaning.fixes(),
    }
    columns = dict.fromkeys(
        [*keep, *RECORD_FIELDS, *MATCH_KEYS, "refused_site", *derived_columns]
    )
    return coalesce_if_small(
        spool(
            cleaned.withColumns(derived_columns).selectExpr(*columns).drop(*unread),
            **COMPRESSION_OPTIONS,
        )
    )


def _first_record_per_id(
    candidates: DataFrame, order: Sequence[str], scope: Sequence[str]
) -> DataFrame:
    """Return the position, error and entity key of the first record for each id."""
    first_record = F.expr(
        f"min(struct(struct({', '.join(order)}) AS at, error, dedup_key)) AS first"
    )
    return (
        candidates.groupBy(*scope, "id")
        .agg(first_record)
        .selectExpr(*scope, "id", "first.*")
    )


def _find_duplicate_ids(
    candidates: DataFrame, first_records: DataFrame, order: Sequence[str], verdict: str
) -> DataFrame:
    """Return the position and ``verdict`` of each record whose id has already been seen."""
    duplicates = candidates.join(first_records.select("at.*"), list(order), "anti")
    return duplicates.select(*order, F.lit(verdict).alias("verdict"))


def _find_duplicate_entities(
    first_records: DataFrame,
    key_counts: skew.KeyCounts,
    published: DataFrame | None,
    scope: Sequence[str],
) -> DataFrame:
    """Return the position, ``verdict`` and ``twin_id`` of records whose entity key already exists."""
    keys = [*scope, "dedup_key"]
    entries = first_records.filter("error IS NULL").selectExpr(
        *keys, "struct(at, id) AS contender", "string(NULL) AS published_id"
    )
    if published is not None:
        published_keys = published.selectExpr("dedup_key", "id AS published_id")
        entries = entries.unionByName(published_keys, allowMissingColumns=True)
    duplicate_keys = (
        entries.groupBy(*keys)
        .agg(
            F.expr("count(*) > 1 AND count(contender) > 0 AS contested"),
            F.expr("coalesce(max(published_id), min(contender).id) AS owner"),
        )
        .filter("contested")
    )
    return (
        key_counts.join(first_records, duplicate_keys, keys, "inner")
        .filter("error IS NULL AND owner <> id")
        .selectExpr("at.*", "'DUPLICATE_COMPANY' AS verdict", "owner AS twin_id")
    )


def _with_verdicts(
    cleaned: DataFrame, order: Sequence[str], *duplicate_dfs: DataFrame
) -> DataFrame:
    """Add each record's verdict: from ``duplicate_dfs``, else its own error, else ACCEPTED.

    Several writes read the result. If there are many records but few duplicates, a broadcast join
    is recomputed on each read. Otherwise the join is materialized so its shuffle or jobs run only
    once. Valid records that a Bloom filter rules out as duplicates bypass the join.
    """

    def join_verdicts(records: DataFrame, duplicates: DataFrame) -> DataFrame:
        verdict = F.coalesce("verdict", "error", F.lit(ACCEPTED))
        return (
            records.join(duplicates, list(order), "left")
            .withColumn("verdict", verdict)
            .drop("error")
        )

    duplicates = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), duplicate_dfs
    )
    if is_small_scan(cleaned):
        return coalesce_if_small(
            spool(join_verdicts(cleaned, duplicates), **COMPRESSION_OPTIONS)
        )
    duplicates = spool(duplicates)
    if is_small_scan(duplicates):
        return join_verdicts(cleaned, F.broadcast(duplicates))
    bloom_filter = BloomFilter.of(
        duplicates.select(*order), duplicates.count()
    ).stored()
    valid = cleaned.filter("error IS NULL")
    invalid = cleaned.filter("error IS NOT NULL")
    possible_rejects = spool(
        join_verdicts(bloom_filter.passing(valid).union(invalid), duplicates),
        **COMPRESSION_OPTIONS,
    )
    non_duplicates = (
        bloom_filter.failing(valid).withColumn("verdict", F.lit(ACCEPTED)).drop("error")
    )
    return possible_rejects.unionByName(non_duplicates, allowMissingColumns=True)
