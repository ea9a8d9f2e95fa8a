"""Cleaning and validation of raw company records.

The whole job is a few projections and one join with the city aliases: no shuffle or Python UDFs.
Each step keeps its result in a column, so that the correction journal can record the text before
and after it, and Catalyst prunes the steps whose results a caller does not select. The
expressions do not depend on the data, so each is built once per process.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.functions import contacts, encoding, identity, numbers
from firmroll.functions.binding import record
from firmroll.functions.cities import city_key, looks_like_address
from firmroll.functions.text import is_placeholder, is_normalized
from firmroll.functions.whitespace import collapse_whitespace, trim
from firmroll.schemas import RECORD_FIELDS

TEXT_FIELDS = ("id", "name", "city", "category", "address", "site", "phone")

# The fields that cleaning can correct, in the order in which their fixes are listed.
FIXED_FIELDS = ("id", "name", "city", "category", "address", "rating", "site", "phone")


def clean_fields(
    records: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Clean the given fields, applying only the steps that do not need city aliases.

    Other columns pass through, and each original value is kept in ``<field>_raw``. Depending on
    the fields, ``rating_error``, ``reviews_count_error`` and ``refused_site`` (text that was
    dropped as an invalid URL) are added.
    """
    for projection in _cleaning_projections(tuple(fields)):
        records = records.withColumns(projection)
    return records


def clean_cities(
    records: DataFrame, city_aliases: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Clean city, category and the fields in ``also``, and canonicalize known city names.

    Adds ``city_key`` and ``city_status``: MISSING, ADDRESS, KNOWN or UNKNOWN. A record without a
    usable city uses its category as the lookup key instead, so the same join also detects
    ``shifted`` columns.
    """
    aliases = city_aliases.selectExpr(
        "alias_key AS _place_key", "city_name AS _known_place"
    )
    return (
        clean_fields(records, ["city", "category", *also])
        .withColumn("_place_key", city_key(F.coalesce("city", "category")))
        .join(aliases, "_place_key", "left")
        .withColumns(_city_columns())
    )


def clean_records(records: DataFrame, city_aliases: DataFrame) -> DataFrame:
    """Clean all nine fields and add the columns required for screening.

    These are ``first_error`` (null for a valid record) and the match keys ``name_key``,
    ``dedup_key``, ``phone_norm`` and ``site_key``.
    """
    other_fields = [
        field for field in RECORD_FIELDS if field not in ("city", "category")
    ]
    return clean_cities(records, city_aliases, other_fields).withColumns(
        _record_columns()
    )


def get_valid_records(records: DataFrame, city_aliases: DataFrame) -> DataFrame:
    """Return the cleaned records that pass all validation rules."""
    return clean_records(records, city_aliases).filter("first_error IS NULL")


def undo_column_shift(records: DataFrame, city_aliases: DataFrame) -> DataFrame:
    """Realign city and address values shifted one column left, and flag those rows as ``unshifted``.

    Values stay raw. A record that already has an address is left unchanged, since realigning it
    would overwrite that address.
    """
    field_sources = {"category": "NULL", "city": "category_raw", "address": "city_raw"}
    cleaned = clean_cities(records, city_aliases, also=["address"])
    return cleaned.withColumn(
        "unshifted", F.expr("shifted AND address IS NULL")
    ).selectExpr(
        *(column for column in records.columns if column not in field_sources),
        *(
            f"if(unshifted, {source}, {field}_raw) AS {field}"
            for field, source in field_sources.items()
        ),
        "unshifted",
    )


@cache
def fixes(*fields: str) -> Column:
    """Return the corrections made to ``fields`` (default: all) of a cleaned record, in order.

    Each is a struct of ``field``, ``fix_code``, ``old_value`` and ``new_value``.
    """

    def has_changed(before: Column, after: Column) -> Column:
        return before.isNotNull() & ~before.eqNullSafe(after)

    fields = fields or FIXED_FIELDS
    corrections = [
        F.when(
            has_changed(old, new),
            record(field=field, fix_code=code, old_value=old, new_value=new),
        )
        for field in fields
        for code, old, new in _correction_steps(field)
    ]
    # Fast path: most records need no fix, which takes only a few comparisons in generated code.
    is_unchanged = reduce(and_, map(_is_unmodified, fields))
    return F.when(is_unchanged, F.array()).otherwise(
        F.array_compact(F.array(*corrections))
    )


@cache
def rules() -> dict[str, Column]:
    """Map each row-level rule code to a condition that is true if a cleaned record violates it."""
    is_id_missing = F.col("id").isNull()
    raw_text = F.concat_ws("", *(f"{field}_raw" for field in RECORD_FIELDS))
    return {
        "EMPTY_ROW": is_id_missing & (trim(raw_text) == ""),
        "MISSING_ID": is_id_missing,
        "BAD_ID": ~identity.is_company_id(F.col("id")),
        "MISSING_NAME": F.col("name").isNull(),
        "COLUMN_SHIFT": F.col("shifted"),
        "BAD_RATING": F.col("rating_error").isNotNull(),
        "BAD_REVIEWS_COUNT": F.col("reviews_count_error").isNotNull(),
    }


def first_failed_check(checks: dict[str, Column]) -> Column:
    """Return the code of the first check whose failure condition is true, or null if none is."""
    return F.coalesce(*(F.when(violated, code) for code, violated in checks.items()))


@cache
def errors() -> Column:
    """Return the codes of all rules that a cleaned record violates, in order of precedence."""
    return F.array_compact(
        F.array(*(F.when(violated, code) for code, violated in rules().items()))
    )


def _is_unmodified(field: str) -> Column:
    """Check that cleaning never modified a field, even if a later step reverted the change."""
    output_columns = {"rating": ["_rating.text"], "city": ["_city_text", "city"]}.get(
        field, [field]
    )
    return F.expr(
        " AND ".join(f"{field}_raw <=> {column}" for column in output_columns)
    )


def _correction_steps(field: str) -> list[tuple[str, Column, Column]]:
    """Return the fix code, old value and new value for each step that can correct a field."""
    raw = F.col(f"{field}_raw")
    text = F.col(f"_{field}_text")
    final = F.col(field)
    if field == "rating":
        input_text = F.col("_rating.given")
        number = F.col("_rating.text")
        return [
            ("PLACEHOLDER_TO_NULL", F.when(number.isNull(), input_text), number),
            ("DECIMAL_COMMA_FIXED", F.when(number.isNotNull(), input_text), number),
        ]
    repaired = F.col(f"_{field}.repaired")
    collapsed = F.col(f"_{field}.collapsed")
    steps = [
        ("MOJIBAKE_FIXED", raw, F.coalesce(repaired, raw)),
        ("WHITESPACE_TRIMMED", repaired, collapsed),
    ]
    if field == "city":
        # Dropping an address from the city field does not count as a fix.
        steps.append(("CITY_CANONICALIZED", text, F.coalesce(final, text)))
    elif field == "site":
        # A placeholder has no scheme to repair and is not a URL, so the last step covers it.
        steps.append(("SITE_SCHEME_FIXED", text, F.col("_site_mended")))
        steps.append(("PLACEHOLDER_TO_NULL", F.col("_site_mended"), final))
    elif field == "phone":
        steps.append(("PLACEHOLDER_TO_NULL", text, final))
    return steps


def _repair_texts(raw_texts: Column) -> Column:
    """Map each array element to a struct of its ``repaired`` and ``collapsed`` text, keeping nulls.

    All fields go through one array, so the repair appears in the plan once, not once per field.
    """
    repaired = F.zip_with(
        raw_texts,
        F.transform(raw_texts, encoding.decode_misread),
        encoding.more_cyrillic,
    )
    repair_results = F.transform(
        repaired,
        lambda text: F.when(
            text.isNotNull(), record(repaired=text, collapsed=collapse_whitespace(text))
        ),
    )
    return F.when(F.array_max(raw_texts).isNotNull(), repair_results)


@cache
def _cleaning_projections(fields: tuple[str, ...]) -> list[dict[str, Column]]:
    """Build the projections for :func:`clean_fields`; each may read columns from earlier ones.

    ``detect_step`` selects the unnormalized texts, ``repair_step`` repairs them and parses the
    numbers, ``unpack_step`` extracts each field's normalized text, and ``final_step`` applies the
    field-specific rules.
    """
    detect_step: dict[str, Column] = {}
    repair_step: dict[str, Column] = {}
    unpack_step: dict[str, Column] = {}
    final_step: dict[str, Column] = {}

    text_fields = [field for field in TEXT_FIELDS if field in fields]
    if text_fields:
        detect_step["_untidy"] = F.array(
            *(F.when(~is_normalized(col), col) for col in map(F.col, text_fields))
        )
        repair_step["_mended"] = _repair_texts(F.col("_untidy"))
    for index, field in enumerate(text_fields):
        repair_result = F.get("_mended", index)
        collapsed = repair_result["collapsed"]
        text = F.when(collapsed.isNull(), F.col(field)).when(collapsed != "", collapsed)
        unpack_step.update({f"_{field}": repair_result, f"_{field}_text": text})
        final_step[field] = F.col(f"_{field}_text")

    if "city" in fields:
        final_step["city"] = F.when(
            ~looks_like_address(final_step["city"]), final_step["city"]
        )
    if "phone" in fields:
        final_step["phone"] = F.when(
            ~is_placeholder(final_step["phone"]), final_step["phone"]
        )
    if "site" in fields:
        unpack_step["_site_mended"] = contacts.repair_url_scheme(
            unpack_step["_site_text"]
        )
        site = F.col("_site_mended")
        final_step["site"] = F.when(contacts.is_url(site), site)
        final_step["refused_site"] = F.when(
            ~contacts.is_url(site) & ~is_placeholder(site), site
        )

    for field, parse in (
        ("rating", numbers.parse_rating),
        ("reviews_count", numbers.parse_count),
    ):
        if field in fields:
            repair_step[f"_{field}"] = parse(F.col(field))
            final_step[field] = F.col(f"_{field}.value")
            final_step[f"{field}_error"] = F.col(f"_{field}.error")

    repair_step.update({f"{field}_raw": F.col(field) for field in fields})
    return [
        step for step in (detect_step, repair_step, unpack_step, final_step) if step
    ]


@cache
def _city_columns() -> dict[str, Column]:
    city = F.col("city")
    canonical_city = F.col("_known_place")
    return {
        "city": F.when(city.isNotNull(), F.coalesce(canonical_city, city)),
        "city_key": F.when(city.isNotNull(), F.col("_place_key")),
        "city_status": (
            F.when(F.col("_city_text").isNull(), "MISSING")
            .when(city.isNull(), "ADDRESS")
            .when(canonical_city.isNotNull(), "KNOWN")
            .otherwise("UNKNOWN")
        ),
        "shifted": city.isNull() & canonical_city.isNotNull(),
    }


@cache
def _record_columns() -> dict[str, Column]:
    name_key = identity.name_key(F.col("name"))
    return {
        "first_error": first_failed_check(rules()),
        "name_key": name_key,
        "dedup_key": identity.entity_key(name_key, F.col("city"), F.col("address")),
        "phone_norm": contacts.phone_digits(F.col("phone")),
        "site_key": contacts.site_key(F.col("site")),
    }
