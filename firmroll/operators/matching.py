"""Exact matching: deduplication, comparison with the directory, and company clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.functions.identity import ID_PATTERN
from firmroll.functions.numbers import percent
from firmroll.operators import skew
from firmroll.operators.directory import (
    company_contacts,
    with_contact_keys,
    with_entity_key,
)
from firmroll.operators.graphs import connected_components, resolve_pointer_chains
from firmroll.operators.ordering import group_in_chunks
from firmroll.runtime import materialize
from firmroll.schemas import POSITION_COLUMNS, VALUE_FIELDS


def _fields_where(condition: str) -> str:
    names = (
        f"if({condition.format(field)}, '{field}', NULL)" for field in VALUE_FIELDS
    )
    return f"array_compact(array({', '.join(names)}))"


# These expressions compare two value structs, aliased as `record` (incoming) and `stored`.
_VALUES = f"struct({', '.join(VALUE_FIELDS)})"
_CHANGED_FIELDS = _fields_where("NOT (record.{0} <=> stored.{0})")
_ERASED_FIELDS = _fields_where("record.{0} IS NULL AND stored.{0} IS NOT NULL")


def deduplicate_by_id(valid_df: DataFrame) -> DataFrame:
    """Return the first record per id, with its ``copies``, ``files`` and ``versions`` counts."""
    # Stack each record into two rows, keyed by its values and by its file, so that one aggregation
    # finds both sets of distinct values and a high-cardinality id is spread over many tasks.
    stacked = valid_df.selectExpr(
        "id",
        *POSITION_COLUMNS,
        f"stack(2, {_VALUES}, NULL, NULL, source_file) AS (record, file)",
    )
    return (
        stacked.groupBy("id", "record", "file")
        .agg(
            F.expr("min(struct(source_file, row_no)) AS at"),
            F.expr("count(*) AS copies"),
        )
        .groupBy("id")
        .agg(
            F.expr("min(nvl2(record, struct(at, record), NULL)) AS first"),
            F.expr("sum(nvl2(record, copies, 0)) AS copies"),
            F.expr("count(file) AS files"),
            F.expr("count(record) AS versions"),
        )
        .selectExpr("id", "first.record.*", "first.at.*", "copies", "files", "versions")
    )


def find_duplicate_entities(companies: DataFrame) -> DataFrame:
    """Find companies that duplicate an older company's entity key, and flag matching contacts."""
    keyed = materialize(
        with_contact_keys(with_entity_key(companies))
        .filter("dedup_key IS NOT NULL")
        .select("id", "dedup_key", "created_at", "phone_norm", "site_key")
    )
    oldest = F.expr("min(struct(created_at, id, phone_norm, site_key)) AS kept")
    return (
        skew.filter_duplicate_keys(keyed, ["dedup_key"], ["id"], oldest)
        .filter("id <> kept.id")
        .selectExpr(
            "id",
            "dedup_key",
            "kept.id AS kept_id",
            "group_size",
            "coalesce(phone_norm = kept.phone_norm, false) AS same_phone",
            "coalesce(site_key = kept.site_key, false) AS same_site",
        )
    )


def field_differences(valid_df: DataFrame, view: DataFrame) -> DataFrame:
    """For each record with a published id, list the fields it would change or set to null."""
    records = materialize(
        valid_df.selectExpr(*POSITION_COLUMNS, "id", f"{_VALUES} AS record")
    )
    stored = view.selectExpr("id", f"{_VALUES} AS stored")
    return skew.lookup(records, stored, ["id"], POSITION_COLUMNS, "inner").selectExpr(
        *POSITION_COLUMNS,
        "id",
        f"{_CHANGED_FIELDS} AS changed_fields",
        f"{_ERASED_FIELDS} AS erased_fields",
        "record = stored AS identical",
    )


def diff_replacement(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Classify each id as removed, added, changed or same if ``incoming`` replaces ``current``."""
    effect_sql = """
        CASE
            WHEN record IS NULL THEN 'REMOVED'
            WHEN stored IS NULL THEN 'ADDED'
            WHEN record = stored THEN 'SAME'
            ELSE 'CHANGED'
        END
    """
    stored = current.selectExpr("id", f"{_VALUES} AS stored")
    return stored.join(
        incoming.selectExpr("id", f"{_VALUES} AS record"), "id", "full"
    ).selectExpr(
        "id",
        "coalesce(record.name, stored.name) AS name",
        f"{effect_sql} AS effect",
        f"if(record <> stored, {_CHANGED_FIELDS}, array()) AS changed_fields",
    )


def overlap_by_file(cleaned: DataFrame, view: DataFrame) -> DataFrame:
    """Count the invalid, unchanged, changed, renumbered and unseen records in each file."""
    records = materialize(
        cleaned.selectExpr(
            *POSITION_COLUMNS,
            "first_error IS NULL AS valid",
            "if(first_error IS NULL, id, NULL) AS id",
            "dedup_key",
            f"{_VALUES} AS record",
        )
    )
    counts = skew.KeyCounts(records, POSITION_COLUMNS, ["id"], ["dedup_key"])
    stored = view.selectExpr("id", f"{_VALUES} AS stored")
    known_keys = (
        with_entity_key(view).selectExpr("dedup_key", "true AS known").distinct()
    )
    compared = counts.join(records, stored, ["id"]).withColumn(
        "same", F.expr("record = stored")
    )
    return (
        counts.join(compared, known_keys, ["dedup_key"])
        .groupBy("source_file")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count_if(NOT valid) AS invalid"),
            F.expr("count_if(same) AS unchanged"),
            F.expr("count_if(NOT same) AS changed"),
            F.expr("count_if(valid AND same IS NULL AND known) AS renumbered"),
            F.expr("count_if(valid AND same IS NULL AND known IS NULL) AS unseen"),
        )
        .withColumn(
            "overlap_pct",
            percent(F.expr("unchanged + changed"), F.expr("records - invalid")),
        )
    )


def match_by_contacts(valid_df: DataFrame, companies: DataFrame) -> DataFrame:
    """Match records with unpublished ids by a phone or site that is unique to one company."""
    records = materialize(
        valid_df.selectExpr(*POSITION_COLUMNS, "id", "phone_norm", "site_key")
    )
    counts = skew.KeyCounts(
        records, POSITION_COLUMNS, ["id"], ["phone_norm"], ["site_key"]
    )
    matched = counts.join(records, companies.select("id"), ["id"], "left_anti")
    for kind, key in (("phone", "phone_norm"), ("site", "site_key")):
        contact_lookup = (
            with_contact_keys(companies)
            .groupBy(key)
            .agg(
                F.expr(f"count(*) AS {kind}_holders"),
                F.expr(f"if(count(*) = 1, min(id), NULL) AS by_{kind}"),
            )
        )
        matched = counts.join(matched, contact_lookup, [key])
    status_sql = """
        CASE
            WHEN by_phone <> by_site THEN 'CONFLICT'
            WHEN coalesce(by_phone, by_site) IS NOT NULL THEN 'MATCHED'
            WHEN coalesce(phone_holders, site_holders) IS NOT NULL THEN 'AMBIGUOUS'
            ELSE 'NEW'
        END
    """
    return matched.selectExpr(
        *POSITION_COLUMNS,
        "id",
        "coalesce(phone_holders, 0) AS phone_holders",
        "coalesce(site_holders, 0) AS site_holders",
        f"{status_sql} AS status",
        "if(by_phone <> by_site, NULL, coalesce(by_phone, by_site)) AS matched_id",
    )


def cluster_by_links(links: DataFrame) -> DataFrame:
    """Return the connected ``component`` of every ``id`` that shares a ``link`` with another.

    Each company connects only to its link's minimum id, so n companies give n edges, not n^2.
    """
    edges = skew.filter_duplicate_keys(
        materialize(links), ["link"], ["id"], F.expr("min(id) AS hub")
    )
    return connected_components(edges.selectExpr("id AS a", "hub AS b")).toDF(
        "id", "component"
    )


def contact_clusters(companies: DataFrame) -> DataFrame:
    """Cluster companies by shared phone or site; give each its cluster's minimum id and size."""
    links = company_contacts(companies).selectExpr("id", "kind || contact AS link")
    aggs = F.expr("min(id) AS cluster_id"), F.expr("count(*) AS cluster_size")
    clusters = skew.with_group_aggregates(
        cluster_by_links(links), ["component"], ["id"], *aggs
    )
    return companies.join(clusters, "id", "left").selectExpr(
        "id",
        "coalesce(cluster_id, id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def golden_records(view: DataFrame) -> DataFrame:
    """Merge companies linked by entity key, or by name, city and phone, into golden records.

    Survivorship rules: the id comes from the oldest member, the rating from the most reviewed,
    and every other field from the most recently updated member with a non-null value.
    """
    members = _with_duplicate_group(view)
    singletons = members.filter("component IS NULL").selectExpr(
        "id", *VALUE_FIELDS, "array(id)"
    )

    recency_order = "-unix_micros(updated_at), id"
    text_fields = [
        field for field in VALUE_FIELDS if field not in ("rating", "reviews_count")
    ]
    survivorship_rules = {
        "oldest": "struct(created_at, id)",
        "reviewed": f"struct(-bigint(reviews_count), {recency_order}, rating, reviews_count)",
        **{
            field: f"nvl2({field}, struct({recency_order}, {field}), NULL)"
            for field in text_fields
        },
    }
    # Large groups are merged in sorted chunks; the last step only concatenates their id lists.
    chunks = group_in_chunks(
        members.filter("component IS NOT NULL"), ["component"], ["id"]
    ).agg(
        F.expr("sort_array(collect_list(id)) AS ids"),
        *(
            F.expr(f"min({rule}) AS {name}")
            for name, rule in survivorship_rules.items()
        ),
    )
    merged = chunks.groupBy("component").agg(
        F.expr(
            "flatten(sort_array(collect_list(struct(part, ids))).ids) AS member_ids"
        ),
        *(F.expr(f"min({name}) AS {name}") for name in survivorship_rules),
    )
    values = (
        f"{field if field in text_fields else 'reviewed'}.{field}"
        for field in VALUE_FIELDS
    )
    return merged.selectExpr("oldest.id", *values, "member_ids").union(singletons)


def golden_members(view: DataFrame) -> DataFrame:
    """Map each company to the ``golden_id`` of its record in :func:`golden_records`."""
    members = _with_duplicate_group(view).select("id", "created_at", "component")
    grouped = materialize(members.filter("component IS NOT NULL"))
    aggs = F.expr("min(struct(created_at, id)).id AS golden_id"), F.expr(
        "count(*) AS members"
    )
    merged = skew.with_group_aggregates(grouped, ["component"], ["id"], *aggs)
    singletons = members.filter("component IS NULL").selectExpr("id", "id", "1L")
    return merged.select("id", "golden_id", "members").union(singletons)


def resolve_duplicate_chains(rejects: DataFrame, companies: DataFrame) -> DataFrame:
    """Transitively resolve each id quarantined as a duplicate to its final company id."""
    published = companies.selectExpr("id", "true AS published")
    pointers = materialize(
        rejects.filter("reason_code = 'DUPLICATE_COMPANY' AND external_id IS NOT NULL")
        .withColumn("target", F.regexp_extract("reason", ID_PATTERN, 0))
        .filter("target <> ''")
        .groupBy(F.col("external_id").alias("node"))
        .agg(F.expr("max_by(target, id) AS target"))
        .join(published.withColumnRenamed("id", "node"), "node", "left")
    )
    chains = resolve_pointer_chains(pointers.filter("published IS NULL")).union(
        pointers.filter("published").selectExpr("node", "node", "0")
    )
    resolved = skew.lookup(
        chains, published.withColumnRenamed("id", "end"), ["end"], ["node"]
    )
    return resolved.selectExpr(
        "node AS external_id",
        "if(`end` IS NULL, 'CYCLE', if(published, 'PUBLISHED', 'GONE')) AS status",
        "`end` AS final_id",
        "int(hops) AS hops",
    )


def _with_duplicate_group(view: DataFrame) -> DataFrame:
    """Add ``component`` for companies linked by entity key, or by name, city and phone."""
    links = (
        with_contact_keys(with_entity_key(view))
        .selectExpr(
            "id",
            "stack(2, dedup_key, concat(name_key, '#', phone_norm, '#', city)) AS link",
        )
        .filter("link IS NOT NULL")
    )
    return view.join(cluster_by_links(links), "id", "left")
