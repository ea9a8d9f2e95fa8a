"""Read CSV exports as raw string records with their source file and row number.

Spark's CSV source is unsuitable here: it drops blank lines, which must be reported, does not number
records, and applies one header to all files. Instead, files are split into records and cells using
the rules in :mod:`firmroll.sources.csv_syntax`. Small files are parsed with one regex and no
shuffle, large files in parallel (:mod:`firmroll.sources.csv_lines`). Both yield the same records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.runtime import materialize, spool
from firmroll.schemas import RECORD_FIELDS
from firmroll.settings import WHOLE_FILE_BYTES
from firmroll.sources import csv_lines
from firmroll.sources import csv_syntax as syntax
from firmroll.sources.folders import Delivery


def read_records(delivery: Delivery, ragged_spans: bool = True) -> DataFrame:
    """Read one row per CSV record, with ``source_file``, ``row_no`` (from 2) and the nine fields.

    Fields are matched by header name, regardless of column order. A field is null if its column
    is missing, the record is too short or the cell is empty. Values are not trimmed.

    Two stray quotes can turn the lines between them into one well-formed cell. If ``ragged_spans``
    is False, lines are merged only when the resulting record has as many cells as the header.
    """
    records = _read_raw_records(delivery, ragged_spans).select(
        "file_name", "layout", "row_no", "record"
    )
    num_cores = delivery.spark.sparkContext.defaultParallelism
    if delivery.size < num_cores * WHOLE_FILE_BYTES.of(delivery.spark):
        # Repartition to avoid skew: in a small delivery, one unsplit file can dominate the work.
        records = records.repartition(num_cores, "file_name", "row_no")
    cells_df = records.filter("row_no > 1").withColumn(
        "cells", syntax.split_cells(F.col("record"))
    )
    fields_df = cells_df.selectExpr(
        "file_name AS source_file",
        "row_no",
        *(
            f"get(cells, layout[{index}]) AS {field}"
            for index, field in enumerate(RECORD_FIELDS)
        ),
    )
    unquoted_fields = {
        field: F.when(~F.col(field).isin("", '""'), syntax.unquote(F.col(field)))
        for field in RECORD_FIELDS
    }
    return fields_df.withColumns(unquoted_fields)


def read_headers(delivery: Delivery) -> DataFrame:
    """Return the ``file_name`` and ``header`` of every file in a delivery."""
    headers_df = headers(delivery.small_files())
    if delivery.has_large_file:
        lines = csv_lines.read_lines(delivery)
        first_rows = materialize(csv_lines.get_first_lines(lines))
        if not first_rows.filter(
            syntax.matches_fully(F.col("text"), syntax.OPENS_QUOTE)
        ).isEmpty():
            records = csv_lines.assemble_records(spool(lines))
            first_rows = records.filter("row_no = 1").withColumnRenamed(
                "record", "text"
            )
        headers_df = headers_df.union(
            first_rows.select("file_name", _parse_header(F.col("text")))
        )
    return (
        delivery.names()
        .join(headers_df, "file_name", "left")
        .withColumn("header", F.coalesce("header", F.array()))
    )


def headers(files: DataFrame) -> DataFrame:
    """Extract ``file_name`` and ``header`` (the first record's cells) from whole-file rows."""
    text = F.col("text")
    first_record = F.call_function("regexp_extract", text, syntax.record_pattern(text))
    header = F.when(text != "", _parse_header(first_record)).otherwise(F.array())
    return _normalize_file_text(files).select("file_name", header.alias("header"))


def check_headers(headers_df: DataFrame) -> DataFrame:
    """Flag exact matches with the expected header, and list missing and unexpected columns."""
    header = F.col("header")
    expected = F.lit(list(RECORD_FIELDS))
    return headers_df.withColumns(
        {
            "conforms": header == expected,
            "missing_columns": F.array_except(expected, header),
            "unexpected_columns": F.filter(
                header, lambda name: ~F.array_contains(expected, name)
            ),
        }
    )


def describe_formats(delivery: Delivery) -> DataFrame:
    """Profile each file's byte order mark, line endings and record counts by shape.

    Short and long records have fewer or more cells than the header; blank lines count as neither.
    ``line_ends`` is CRLF, LF, MIXED, or null if no record has a line ending.
    """
    record = F.col("record")
    is_blank = record.isin("", "\r")
    cell_count_diff = F.when(
        ~is_blank, F.size(syntax.split_cells(record)) - F.col("columns")
    )
    is_crlf = F.when(F.col("row_no") <= F.col("ended_rows"), record.endswith("\r"))
    line_ends = (
        F.when(F.min(is_crlf) != F.max(is_crlf), "MIXED")
        .when(F.min(is_crlf), "CRLF")
        .when(~F.min(is_crlf), "LF")
    )
    is_data_row = F.col("row_no") > 1
    return (
        _read_raw_records(delivery)
        .unionByName(delivery.names(), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            (F.count_if("byte_order_mark") > 0).alias("byte_order_mark"),
            line_ends.alias("line_ends"),
            F.count_if(is_data_row).alias("records"),
            F.count_if(is_data_row & is_blank).alias("blank_lines"),
            F.count_if(cell_count_diff < 0).alias("short_records"),
            F.count_if(cell_count_diff > 0).alias("long_records"),
            F.count_if(is_data_row & record.contains("\n")).alias("multiline_records"),
        )
    )


def find_quote_issues(delivery: Delivery) -> DataFrame:
    """Return records with suspicious quoting, with their counts of ``lines`` and ``cells``.

    ``finding`` is STRAY_QUOTE if an opening quote was read as a literal character, LOOSE_QUOTE for
    any other invalid quote, and RAGGED_SPAN for a well-formed multiline record whose cell count
    differs from the header's ``columns``, which may indicate two stray quotes.
    """
    record = F.col("record")
    line_count = F.length(record) - F.length(F.replace(record, F.lit("\n"))) + 1
    cell_count = F.size(syntax.split_cells(record))
    finding = (
        F.when(syntax.matches_fully(record, syntax.OPENS_QUOTE), "STRAY_QUOTE")
        .when(~syntax.matches_fully(record, syntax.WELL_FORMED_RECORD), "LOOSE_QUOTE")
        .when((line_count > 1) & (cell_count != F.col("columns")), "RAGGED_SPAN")
    )
    quoted_df = _read_raw_records(delivery).filter(record.contains('"'))
    classified_df = quoted_df.withColumns(
        {"finding": finding, "lines": line_count, "cells": cell_count}
    )
    return classified_df.dropna(subset="finding").selectExpr(
        "file_name AS source_file", "row_no", "finding", "lines", "cells", "columns"
    )


def render_csv_files(records: DataFrame, records_per_file: int) -> DataFrame:
    """Render records with a 1-based ``position`` as CSV files (``file_name`` and ``body``).

    Each file has the expected header and CRLF line endings. Line breaks in values are preserved.
    """
    csv_line = F.concat_ws(
        ",", *(syntax.quote(F.col(field)) for field in RECORD_FIELDS)
    )
    lines = F.sort_array(F.collect_list(F.struct("position", csv_line.alias("line"))))[
        "line"
    ]
    body = F.concat_ws("\r\n", F.lit(",".join(RECORD_FIELDS)), lines, F.lit(""))
    file_name = F.expr(
        f"format_string('companies_%06d.csv', (position - 1) div {records_per_file} + 1)"
    )
    return records.groupBy(file_name.alias("file_name")).agg(body.alias("body"))


def write_per_source_file(
    records: DataFrame,
    folder: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Write records as CSV in row order, with one ``feed=<name>`` partition per ``source_file``.

    Names that are not path-safe are sanitized and suffixed with their hash. Range partitioning
    reads its input twice, so add expensive columns in ``finish``, which runs after the shuffle.
    """
    name = F.col("source_file")
    safe_name = F.left(F.regexp_replace(name, "[^A-Za-z0-9._-]", "_"), F.lit(100))
    hashed_name = F.concat_ws("-", safe_name, F.hex(F.xxhash64(name)))
    feed_df = records.withColumn(
        "feed", F.when(safe_name == name, name).otherwise(hashed_name)
    )
    csv_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "escape": '"',
    }
    partitioned_df = feed_df.repartitionByRange("feed", "row_no")
    sorted_df = (
        finish(partitioned_df) if finish else partitioned_df
    ).sortWithinPartitions("feed", "row_no")
    sorted_df.write.partitionBy("feed").csv(folder, header=True, **csv_options)


def _read_raw_records(delivery: Delivery, ragged_spans: bool = True) -> DataFrame:
    """Read each raw ``record`` with its ``row_no`` (the header is row 1) and file metadata.

    The metadata is ``byte_order_mark``, the header's ``layout`` and number of ``columns``, and
    ``ended_rows``, the number of records that have a line ending.
    """
    records = _split_small_files(delivery.small_files(), ragged_spans)
    if delivery.has_large_file:
        records = records.unionByName(_split_large_files(delivery, ragged_spans))
    return records


def _split_small_files(files: DataFrame, ragged_spans: bool) -> DataFrame:
    text, body = F.col("text"), F.col("body")
    records = F.regexp_extract_all(text, syntax.record_pattern(text, ragged_spans), 1)
    metadata = {
        "byte_order_mark": body.startswith(syntax.BYTE_ORDER_MARK),
        "ended_rows": F.size("records") - (~body.endswith("\n")).cast("int"),
        **_header_metadata(F.get("records", 0)),
    }
    return (
        _normalize_file_text(files)
        .withColumn("records", records)
        .withColumns(metadata)
        .select(
            "file_name",
            *metadata,
            F.posexplode_outer("records").alias("row_no", "record"),
        )
        .withColumn("row_no", F.col("row_no") + 1)
    )


def _split_large_files(delivery: Delivery, ragged_spans: bool) -> DataFrame:
    lines = spool(csv_lines.read_lines(delivery))
    records = spool(csv_lines.assemble_records(lines, ragged_spans))
    # Line sizes exclude the 3-byte BOM and always count a trailing newline, even if it is missing.
    size_diffs = lines.groupBy("file_name").agg(
        F.expr("max(file_bytes) - sum(bytes) AS unseen")
    )
    metadata = {
        "byte_order_mark": F.expr("unseen > 0"),
        "ended_rows": F.expr("rows - int(unseen IN (-1, 2))"),
        **_header_metadata(F.col("record")),
    }
    files = (
        records.filter("row_no = 1")
        .join(
            records.groupBy("file_name").agg(F.max("row_no").alias("rows")), "file_name"
        )
        .join(size_diffs, "file_name")
        .withColumns(metadata)
    )
    return records.join(spool(files.select("file_name", *metadata)), "file_name")


def _normalize_file_text(files: DataFrame) -> DataFrame:
    """Add ``text``: the file body with the BOM stripped and every record newline-terminated."""
    text = F.col("text")
    terminated_text = F.when((text == "") | text.endswith("\n"), text).otherwise(
        F.concat(text, F.lit("\r\n"))
    )
    body = F.col("body")
    without_bom = F.when(
        body.startswith(syntax.BYTE_ORDER_MARK), F.substr(body, F.lit(2))
    )
    return files.withColumn("text", without_bom.otherwise(body)).withColumn(
        "text", terminated_text
    )


def _parse_header(record: Column) -> Column:
    return F.transform(syntax.split_cells(record), syntax.unquote)


def _header_metadata(record: Column) -> dict[str, Column]:
    return {
        "layout": _field_indices(_parse_header(record)),
        "columns": F.size(syntax.split_cells(record)),
    }


def _field_indices(header: Column) -> Column:
    """Return the index of each record field's last occurrence in the header, or null if absent."""
    indexed_cells = F.transform(
        header, lambda name, index: F.struct(name.alias("name"), index.alias("at"))
    )
    return F.transform(
        F.lit(list(RECORD_FIELDS)),
        lambda field: F.array_max(
            F.filter(indexed_cells, lambda cell: cell["name"] == field)["at"]
        ),
    )
