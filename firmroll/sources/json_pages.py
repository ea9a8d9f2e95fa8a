"""Parse paginated JSON responses of the form ``{page, per_page, total, items: [record, ...]}``.

Spark's JSON parser loses information in two ways. It does not distinguish the number 12.0 from the
string "12.0", although only the former is a valid review count, and it converts long numbers via a
double. Numbers are therefore first rewritten as strings with a type marker, preserving every digit.

A page too large for a single task is split into parts (:mod:`firmroll.sources.json_blocks`). Each
part is wrapped as a small standalone page and read by the same parser, producing the same rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import groupby, zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.functions.binding import let, once
from firmroll.functions.numbers import to_plain_decimal
from firmroll.runtime import ObservedMetrics, spool
from firmroll.schemas import RECORD_FIELDS
from firmroll.sources.folders import Delivery
from firmroll.sources.json_blocks import split_large_pages

PAGE_NAME_PATTERN = r"^page_[0-9]+\.json\z"
_PAGINATION_FIELDS = ("page", "per_page", "total")

# The marker is random so that it cannot collide with input data.
_MARKER = f"_{uuid.uuid4().hex[:12]}"

_STRING_BODY = r'(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_NAME_AND_STRING = rf'"{_STRING_BODY}"\s*+:(?:\s*+"{_STRING_BODY}")?+'
# Matches the next number, or the next string in an array, which could be mistaken for an item.
_NEXT_VALUE_TO_MARK = rf'\G((?:[^"0-9-]++|{_NAME_AND_STRING})*+)(?:({_NUMBER})(?=\s*+[,}}\]])|"({_STRING_BODY})")'
_PLAIN_NUMBER = r"^(?:0|-?[1-9][0-9]*+)(?:\.[0-9]*[1-9])?\z"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# The prefix and suffix wrap a part as a full page. The last duplicate key takes precedence, so
# omitted fields keep the absent sentinel. The continued array gets a key and a placeholder element.
_ABSENT = f'{{"{_MARKER}":false}}'
_OPEN_END = f'{{"{_MARKER}":true}}'
_PART_PREFIX = "{{{}, {}".format(
    ", ".join(f'"{member}": {_ABSENT}' for member in _PAGINATION_FIELDS),
    f'"items": [{_ABSENT}], "{_MARKER}_rest": [null',
)
_PART_SUFFIX = f", {_OPEN_END}]}}"

_FIRST_TOTAL = "min_by(declared_total, if(states_total, file_name, NULL))"
_TOTALS_AGGREGATES = {
    "pages": "count_if(is_page)",
    "ignored_files": "count_if(NOT is_page)",
    "unreadable_pages": "count_if(is_page AND NOT readable)",
    "rows_read": "coalesce(sum(item_count), 0)",
    "declared_total": _FIRST_TOTAL,
    "matches": f"if(bool_or(states_total), {_FIRST_TOTAL} <=> sum(item_count), NULL)",
}


def is_page(file_name: Column) -> Column:
    """Return whether a file name identifies a page rather than an unrelated file."""
    return file_name.rlike(PAGE_NAME_PATTERN)


def parse_pages(files_df: DataFrame) -> DataFrame:
    """Replace each file's full ``body`` with ``is_page``, ``readable``, ``item_count``, ``items``.

    A page is readable if its body is a single complete JSON object. Its pagination fields become
    ``declared_page``, ``declared_per_page`` and ``declared_total``. Values that overflow 64 bits
    become null, so ``states_total`` records whether a numeric total was present.
    """
    for step in _parsing_steps():
        files_df = files_df.withColumns(step)
    return files_df.drop("body", "parsed", "numbers")


def read_pages(delivery: Delivery, with_items: bool = True) -> DataFrame:
    """Read a delivery's pages, of any size, into the format of :func:`parse_pages`.

    A large page's row has no ``items``. If ``with_items`` is true, they are returned in extra rows
    that populate only ``file_name``, ``items`` and ``items_before``, leaving ``is_page`` null.
    """
    pages_df = parse_pages(delivery.small_files())
    if not delivery.has_large_file:
        return pages_df
    parts_df = _parse_parts(
        split_large_pages(delivery).filter(is_page(F.col("file_name")))
    )
    parts_df = spool(parts_df if with_items else parts_df.drop("items"))
    offsets_df = spool(_add_item_offsets(parts_df.drop("items")))
    large_pages_df = _aggregate_large_pages(delivery.large_names(), offsets_df)
    if with_items:
        counted_df = offsets_df.filter("is_counted").select(
            "file_name", "part", "items_before"
        )
        items_df = parts_df.select("file_name", "part", "items").join(
            counted_df, ["file_name", "part"]
        )
        large_pages_df = large_pages_df.unionByName(
            items_df.drop("part"), allowMissingColumns=True
        )
    return pages_df.unionByName(large_pages_df, allowMissingColumns=True)


def explode_page_items(
    pages_df: DataFrame, keep: Sequence[str] = (), fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Explode parsed pages into one raw record per item.

    The result has ``source_file``, a one-based ``row_no``, the page columns listed in ``keep``,
    the item's JSON in ``item``, and its ``fields`` as strings.
    """
    items_df = (
        pages_df.selectExpr(
            "file_name", "items_before", *keep, "posexplode_outer(items)"
        )
        .filter("pos IS NOT NULL")
        .withColumn("row_no", F.expr("int(items_before + pos + 1)"))
        .selectExpr("file_name AS source_file", "row_no", *keep, "col AS item")
    )
    item = F.col("item")
    schema = f"struct<{_string_fields_ddl(fields)}>"
    members = F.from_json(F.when(item.startswith("{"), item), schema, _STRICT_JSON)
    return _with_fields(items_df, members, fields).withColumn("item", _as_json(item))


def read_large_page_items(
    files_df: DataFrame, keep: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield :func:`explode_page_items` results for large pages listed by ``path`` in a micro-batch.

    Only the paths are collected to the driver. There are few, since batch size is capped and each
    file has a minimum size. Same-named pages from different directories go in separate DataFrames.
    """
    file_rows = sorted(files_df.select("file_name", "path").collect())
    name_groups = [
        list(group) for _, group in groupby(file_rows, lambda row: row.file_name)
    ]
    for file_batch in zip_longest(*name_groups):
        paths = [row.path for row in file_batch if row]
        items_df = explode_page_items(
            read_pages(Delivery.of_files(files_df.sparkSession, paths))
        )
        metadata_df = files_df.filter(F.col("path").isin(paths)).selectExpr(
            "file_name AS source_file", *keep
        )
        yield items_df.join(F.broadcast(metadata_df), "source_file")


def records_from_json(df: DataFrame, column: str) -> DataFrame:
    """Add the nine record fields from ``column``; all are null if it is not a JSON object."""
    members = _parse_complete_object(
        _add_type_markers(F.col(column)), _string_fields_ddl(RECORD_FIELDS)
    )
    return _with_fields(df, members, RECORD_FIELDS)


def reconcile_totals(pages_df: DataFrame) -> DataFrame:
    """Return one row comparing the first declared total with the number of items read.

    A total that overflows 64 bits is reported as null and counts as a mismatch.
    """
    return pages_df.selectExpr(
        *(f"{aggregate} AS {name}" for name, aggregate in _TOTALS_AGGREGATES.items())
    )


def build_totals_metrics() -> ObservedMetrics:
    """Build :func:`reconcile_totals` as observed metrics, so a load parses its pages only once."""
    return ObservedMetrics(**_TOTALS_AGGREGATES)


def summarize_pages(pages_df: DataFrame) -> DataFrame:
    """Return each page's ``readable`` flag, declared pagination values and item count."""
    declared_columns = (f"declared_{member}" for member in _PAGINATION_FIELDS)
    return pages_df.filter("is_page").select(
        "file_name", "readable", *declared_columns, "item_count"
    )


def render_json_pages(records_df: DataFrame, total: int, per_page: int) -> DataFrame:
    """Paginate ``total`` records by one-based ``position`` into ``file_name`` and ``body`` rows."""
    item = F.struct(*RECORD_FIELDS).alias("item")
    items = F.sort_array(F.collect_list(F.struct("position", item)))
    page = F.expr(f"struct(page, {per_page} AS per_page, {total} AS total, items)")
    return (
        records_df.groupBy(F.expr(f"(position - 1) div {per_page} + 1 AS page"))
        .agg(items["item"].alias("items"))
        .select(
            F.format_string("page_%03d.json", "page").alias("file_name"),
            F.to_json(page, {"ignoreNullFields": "false"}).alias("body"),
        )
    )


@cache
def _parsing_steps() -> list[dict[str, Column]]:
    """Return the projections for :func:`parse_pages`; each may depend on earlier ones."""
    is_page_file = is_page(F.col("file_name"))
    items = F.col("parsed.items")
    counts = {"item_count": F.expr("bigint(coalesce(array_size(parsed.items), 0))")}
    return [
        {"parsed": once(F.when(is_page_file, _parse_page_body(F.col("body"))))},
        *_metadata_steps(),
        {**counts, "items": items, "items_before": F.lit(0).cast("bigint")},
    ]


@cache
def _metadata_steps() -> list[dict[str, Column]]:
    """Return the projections that derive page metadata from the ``parsed`` struct."""

    def to_bigint(member: Column) -> Column:
        digits = F.regexp_replace(_as_text(member), r"\.[0-9]*+\z", "")
        return F.when(member.startswith(_MARKER), digits.try_cast("bigint"))

    members = F.array(*(f"parsed.{member}" for member in _PAGINATION_FIELDS))
    metadata_columns = {
        "is_page": is_page(F.col("file_name")),
        "readable": F.col("parsed").isNotNull(),
        **{
            f"declared_{name}": F.get("numbers", i)
            for i, name in enumerate(_PAGINATION_FIELDS)
        },
        "states_total": F.col("parsed.total").startswith(_MARKER),
    }
    return [{"numbers": F.transform(members, to_bigint)}, metadata_columns]


def _parse_page_body(body: Column, *array_fields: str) -> Column:
    """Parse a page's pagination fields, ``items`` and ``array_fields``; null if unreadable."""
    fields_ddl = ", ".join(
        [
            _string_fields_ddl(_PAGINATION_FIELDS),
            *(f"{name}: array<string>" for name in array_fields),
        ]
    )

    def parse(text: Column) -> Column:
        # The fallback handles a non-array ``items`` value: the page is readable but has no items.
        with_items = _parse_complete_object(text, f"{fields_ddl}, items: array<string>")
        null_items = F.lit(None).cast("array<string>")
        return F.coalesce(
            with_items,
            _parse_complete_object(text, fields_ddl).withField("items", null_items),
        )

    return let(_add_type_markers(body), parse)


def _parse_parts(parts_df: DataFrame) -> DataFrame:
    """Parse each part's validity (``is_sound``), pagination fields (``stated``) and ``size`` items.

    If ``begins_items`` is true, these come from the part's own ``items`` array; otherwise from
    whichever array it starts in. ``is_open`` indicates that the array continues in the next part.
    """
    prefix = F.when(F.col("part") > 0, _PART_PREFIX)
    suffix = F.when(~F.col("is_last"), _PART_SUFFIX)
    # An explicit null overrides an earlier value, so it must be distinct from a missing field.
    declared_exprs = (
        f"nullif(coalesce(parsed.{m}, ''), '{_ABSENT}') AS {m}"
        for m in _PAGINATION_FIELDS
    )
    return (
        parts_df.withColumn("body", F.concat_ws("", prefix, "text", suffix))
        .withColumn("parsed", once(_parse_page_body(F.col("body"), f"{_MARKER}_rest")))
        .withColumn("begins_items", ~F.get("parsed.items", 0).eqNullSafe(_ABSENT))
        .withColumn(
            "items", F.expr(f"if(begins_items, parsed.items, parsed.{_MARKER}_rest)")
        )
        .withColumn(
            "is_open", F.try_element_at("items", F.lit(-1)).eqNullSafe(_OPEN_END)
        )
        .withColumn(
            "size", F.expr("array_size(items) - int(NOT begins_items) - int(is_open)")
        )
        .selectExpr(
            *("file_name", "part", "begins_items", "is_open"),
            "is_whole AND parsed IS NOT NULL AS is_sound",
            f"struct({', '.join(declared_exprs)}) AS stated",
            "coalesce(size, 0) AS size",
            "slice(items, if(begins_items, 1, 2), size) AS items",
        )
    )


def _add_item_offsets(parts_df: DataFrame) -> DataFrame:
    """Flag the parts holding the page's items (``is_counted``) and add offsets (``items_before``).

    The items span from the last part that opens an ``items`` array to the first that closes it.
    """
    page_window = Window.partitionBy("file_name")
    part = F.col("part")
    closes_array = (part >= F.col("first")) & ~F.col("is_open")
    return (
        parts_df.withColumn("readable", F.bool_and("is_sound").over(page_window))
        .withColumn(
            "first", F.max(F.when(F.col("begins_items"), part)).over(page_window)
        )
        .withColumn("last", F.min(F.when(closes_array, part)).over(page_window))
        .withColumn("is_counted", F.expr("readable AND part BETWEEN first AND last"))
        .withColumn("size", F.expr("if(is_counted, size, 0)"))
        .withColumn(
            "items_before",
            F.sum("size").over(page_window.orderBy("part")) - F.col("size"),
        )
    )


def _aggregate_large_pages(file_names_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    """Aggregate parts into one row per large file, in the format of :func:`parse_pages`."""
    last_value_exprs = (
        f"max_by(stated.{m}, nvl2(stated.{m}, part, NULL)) AS {m}"
        for m in _PAGINATION_FIELDS
    )
    readable_df = (
        parts_df.filter("readable")
        .groupBy("file_name")
        .agg(
            F.expr(f"struct({', '.join(last_value_exprs)}) AS parsed"),
            F.expr("sum(size) AS item_count"),
        )
    )
    pages_df = file_names_df.join(readable_df, "file_name", "left").fillna(
        0, ["item_count"]
    )
    for step in _metadata_steps():
        pages_df = pages_df.withColumns(step)
    return pages_df.drop("parsed", "numbers")


def _add_type_markers(text: Column) -> Column:
    """Rewrite JSON numbers as ``<marker>12|`` strings, and strings in arrays as ``<marker>|a``."""
    return F.regexp_replace(text, _NEXT_VALUE_TO_MARK, f'$1"{_MARKER}$2|$3"')


def _strip_type_markers(text: Column) -> Column:
    return F.regexp_replace(text, rf'"{_MARKER}([^|]++)\|"|{_MARKER}\|', "$1")


def _string_fields_ddl(fields: Sequence[str]) -> str:
    return ", ".join(f"{field}: string" for field in fields)


def _parse_complete_object(text: Column, fields_ddl: str) -> Column:
    """Parse ``text`` using ``fields_ddl``, returning null unless it is exactly one JSON object.

    Spark's parser stops after one value and ignores trailing content. To detect it, the text is
    wrapped in an array followed by a sentinel, which must be parsed as the second element.
    """
    envelope = F.concat(
        F.lit(f'{{"{_MARKER}":['), text, F.lit(f',{{"{_MARKER}":true}}]}}')
    )
    schema = f"{_MARKER} array<struct<{fields_ddl}, {_MARKER}: boolean>>, _corrupt_record string"

    def unwrap_envelope(parsed: Column) -> Column:
        elements = parsed[_MARKER]
        is_valid = parsed["_corrupt_record"].isNull() & F.get(elements, 1)[_MARKER]
        return F.when(is_valid, F.get(elements, 0).dropFields(_MARKER))

    return let(F.from_json(envelope, schema, _STRICT_JSON), unwrap_envelope)


def _with_fields(df: DataFrame, members: Column, fields: Sequence[str]) -> DataFrame:
    field_exprs = (f"_cells[{index}] AS {field}" for index, field in enumerate(fields))
    cells_df = df.withColumn("_members", once(members)).withColumn(
        "_cells", _cells(*fields)
    )
    return cells_df.selectExpr("* EXCEPT (_cells, _members)", *field_exprs)


@cache
def _cells(*fields: str) -> Column:
    return F.transform(F.array(*(f"_members.{field}" for field in fields)), _as_text)


def _as_text(member: Column) -> Column:
    """Return strings unchanged, numbers as plain decimals and other values as compact JSON."""

    def normalize_number(number: Column) -> Column:
        return F.when(number.rlike(_PLAIN_NUMBER), number).otherwise(
            to_plain_decimal(number)
        )

    number = F.rtrim(F.substr(member, F.lit(len(_MARKER) + 1)), F.lit("|"))
    return (
        F.when(~member.contains(_MARKER), member)
        .when(member.startswith(_MARKER), let(number, normalize_number))
        .otherwise(_strip_type_markers(member))
    )


def _as_json(item: Column) -> Column:
    """Restore an item's original JSON. Marked strings and numbers lose their quotes in parsing."""
    quoted = F.btrim(F.to_json(F.array(item)), F.lit("[]"))
    text = F.when(item.startswith(_MARKER), quoted).otherwise(
        F.coalesce(item, F.lit("null"))
    )
    return _strip_type_markers(text)
