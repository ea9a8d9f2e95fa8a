"""Write and read Markdown tables of any size on the executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmroll.operators.ordering import (
    SortOrder,
    with_sort_sequence,
    with_group_row_number,
)
from firmroll.sources.filesystem import Location

CellFormat = Callable[[Column], Column]

_HEADING_LINES = 2


@dataclass(frozen=True)
class WrittenTable:
    """The result of writing a table: its row count (``rows``) and ordered output ``files``."""

    rows: int
    files: Sequence[str]

    def described(self) -> str:
        """Return a sentence with the row count and a link to each file."""
        links = ", ".join(
            f"[part {number}]({file})" for number, file in enumerate(self.files, 1)
        )
        return f"{self.rows} {'row' if self.rows == 1 else 'rows'}: {links}."


def plain_cell(value: Column) -> Column:
    """Format a table cell, escaping pipes and rendering null as a dash, line breaks as spaces."""
    single_line = F.translate(value.cast("string"), "\r\n", "  ")
    return F.coalesce(F.replace(single_line, F.lit("|"), F.lit(r"\|")), F.lit("—"))


def revealing_cell(value: Column) -> Column:
    """Format like :func:`plain_cell`, but quote unusual whitespace, as it may be the data issue."""
    text = value.cast("string")
    quoted = F.btrim(F.to_json(F.array(text)), F.lit("[]"))
    needs_quoting = text.rlike(r"^ | \z|  |(?! )[\p{C}\p{Z}]")
    display_text = F.when(needs_quoting, quoted).otherwise(text)
    return F.replace(plain_cell(display_text), F.lit("<"), F.lit("&lt;"))


def render_small_table(
    df: DataFrame, order: SortOrder, formatter: CellFormat = plain_cell
) -> str:
    """Render a small summary, such as one row per source or code, as a Markdown string."""
    lines_df = (
        df.coalesce(1)
        .sortWithinPartitions(*order)
        .select(_format_row(df.columns, formatter))
    )
    return "\n".join(
        [_format_header(df.columns), *(row[0] for row in lines_df.collect())]
    )


def write_table(
    df: DataFrame,
    order: SortOrder,
    folder: str,
    name: str,
    columns: Sequence[str] = (),
    formatter: CellFormat = plain_cell,
) -> WrittenTable:
    """Write a materialized ``df`` to ``folder/name`` as part files, each with a header.

    ``order`` must be a total ordering. Returned paths are relative to ``folder``. An empty table
    produces a single header-only file.
    """
    spark = df.sparkSession
    columns = columns or df.columns
    header = f"{_format_header(columns)}\n"
    path = f"{folder}/{name}"
    if row_count := df.count():
        is_part_start = F.expr("_sequence = shiftleft(bigint(_slice), 33)")
        line = F.concat(
            F.when(is_part_start, header).otherwise(""), _format_row(columns, formatter)
        )
        with_sort_sequence(df, order).select(line).write.text(path)
    else:
        Location(spark, f"{path}/part-0.txt").create_text(header)
    files = []
    for part_path in Location(spark, path).find("part-*.txt"):
        files.append(f"part-{len(files) + 1:06d}.md")
        Location(spark, part_path).rename(files[-1])
    return WrittenTable(row_count, [f"{name}/{file}" for file in files])


def read_tables(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """Read the named tables' data rows as ``section`` (table name), ``position`` and ``line``."""
    lines_df = spark.read.text(
        [f"{folder}/{name}" for name in names], lineSep="\n"
    ).selectExpr(
        "split_part(_metadata.file_path, '/', -2) AS section",
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS number",
        "value AS line",
    )
    block_row_number = F.row_number().over(
        Window.partitionBy("section", "file", "block").orderBy("number")
    )
    body_df = lines_df.withColumn("number", block_row_number).filter(
        f"block > 0 OR number > {_HEADING_LINES}"
    )
    numbered_df = with_group_row_number(
        body_df, ["section"], ["file", "block", "number"]
    )
    return numbered_df.select("section", "position", "line")


def _format_header(columns: Sequence[str]) -> str:
    return f"| {' | '.join(columns)} |\n|{' --- |' * len(columns)}"


def _format_row(columns: Sequence[str], formatter: CellFormat) -> Column:
    cells = F.concat_ws(" | ", *(formatter(F.col(name)) for name in columns))
    return F.concat(F.lit("| "), cells, F.lit(" |"))
