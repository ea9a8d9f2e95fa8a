"""Assemble records from the lines of CSV files that are too large for a single task.

Spark reads these files in blocks of whole lines. Whether a line ends inside quotes depends on the
preceding lines, and whether a quote is stray depends on the following lines. Both are resolved with
window functions within each block and one summary row per block, using a few numbers per line
instead of the text. The parsing rules are defined in :mod:`firmroll.sources.csv_syntax`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.runtime import materialize
from firmroll.settings import WHOLE_FILE_BYTES
from firmroll.sources.csv_syntax import (
    CLOSES_QUOTE,
    CONTINUES_QUOTE,
    OPENS_QUOTE,
    WELL_FORMED_RECORD,
    matches_fully,
    split_cells,
)
from firmroll.sources.folders import Delivery

_BLOCK_KEY = ["file_name", "block"]


def read_lines(delivery: Delivery) -> DataFrame:
    """Read each line of the large files with its ``text``, ``block`` and a unique ``line`` id.

    Ids increase within a block. Both ids and blocks can vary between scans, so materialize the
    result before reusing it. ``bytes`` is the line's size on disk, assuming it ends with a newline.
    """
    scan = delivery.spark.read.text(delivery.patterns, lineSep="\n")
    return scan.filter(
        F.col("_metadata.file_size") > WHOLE_FILE_BYTES.of(delivery.spark)
    ).select(
        delivery.file_name().alias("file_name"),
        F.col("_metadata.file_size").alias("file_bytes"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        (F.octet_length("value") + 1).alias("bytes"),
        F.make_valid_utf8("value").alias("text"),
    )


def get_first_lines(lines: DataFrame) -> DataFrame:
    """Return each ``file_name`` with the ``text`` of its first line."""
    first_blocks = lines.filter("block = 0").groupBy("file_name")
    return first_blocks.agg(F.min_by("text", "line").alias("text"))


def assemble_records(lines: DataFrame, ragged_spans: bool = True) -> DataFrame:
    """Merge materialized lines into records: ``file_name``, 1-based ``row_no`` and ``record``.

    Each line either preserves the quote state, toggles it, or resets it to a fixed value. These
    transitions compose over a block, so each block's starting state can be derived from one
    summary row per preceding block.
    """
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("line")
    file_window = Window.partitionBy("file_name").orderBy("block")
    line_states = materialize(
        _accumulate_state(_compute_quote_transitions(lines, ragged_spans), block_window)
    )
    block_summaries = line_states.groupBy(_BLOCK_KEY).agg(
        F.max_by("if_outside", "line").alias("if_outside"),
        F.max_by("if_inside", "line").alias("if_inside"),
        F.count_if(~F.col("if_outside")).alias("ends_if_outside"),
        F.count_if(~F.col("if_inside")).alias("ends_if_inside"),
    )
    block_starts = (
        _accumulate_state(block_summaries, file_window)
        .withColumn(
            "starts_inside", F.lag("if_outside", default=False).over(file_window)
        )
        .withColumn(
            "ends", F.expr("if(starts_inside, ends_if_inside, ends_if_outside)")
        )
        .withColumn("ended_before", F.sum("ends").over(file_window) - F.col("ends"))
        .select(*_BLOCK_KEY, "starts_inside", "ended_before")
    )
    ends_record = F.expr("int(NOT if(starts_inside, if_inside, if_outside))")
    row_no = (
        F.col("ended_before") + F.sum(ends_record).over(block_window) - ends_record + 1
    )
    row_numbers = line_states.join(block_starts, _BLOCK_KEY).select(
        "line", row_no.cast("int").alias("row_no")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line", "text")))
    return (
        lines.join(row_numbers, "line")
        .groupBy("file_name", "row_no")
        .agg(F.array_join(sorted_lines["text"], "\n").alias("record"))
    )


def _compute_quote_transitions(lines: DataFrame, ragged_spans: bool) -> DataFrame:
    """Compute whether each line ends inside quotes, for both possible starting states.

    ``if_inside`` applies when the line starts inside quotes, ``if_outside`` when it does not.

    A quoted section ends at the next ``stop``, the first line that does not continue it. This is
    either in the same block or the first stop of a later block. Running totals of commas and
    malformed lines, compared between the line and its stop, validate the record without building it.
    """

    def following_rows(window: Window, order_column: str) -> Window:
        return window.orderBy(F.desc(order_column)).rowsBetween(
            Window.unboundedPreceding, -1
        )

    def apply_block_offset(stop_column: str, sign: str) -> Column:
        totals = (
            f"{stop_column}.{name} {sign} {name}_before AS {name}" for name in counters
        )
        return F.expr(
            f"nvl2({stop_column}, struct({stop_column}.closes, {', '.join(totals)}), NULL)"
        )

    counters = ("commas", "flaws")
    block_window = Window.partitionBy(*_BLOCK_KEY)
    file_window = Window.partitionBy("file_name")
    running_totals = materialize(
        _classify_lines(lines)
        .withColumns(
            {
                c: F.sum(f"inside.{c}").over(block_window.orderBy("line"))
                for c in counters
            }
        )
        .withColumn("stop", F.when(~F.col("continues"), F.struct("closes", *counters)))
        .withColumn(
            "next",
            F.last("stop", ignorenulls=True).over(following_rows(block_window, "line")),
        )
    )
    block_summaries = (
        running_totals.groupBy(_BLOCK_KEY)
        .agg(
            *(F.max(name).alias(name) for name in counters),
            F.expr("min_by(stop, nvl2(stop, line, NULL)) AS stop"),
        )
        .withColumns(
            {
                f"{c}_before": F.sum(c).over(file_window.orderBy("block")) - F.col(c)
                for c in counters
            }
        )
        .withColumn(
            "later",
            F.last(apply_block_offset("stop", "+"), True).over(
                following_rows(file_window, "block")
            ),
        )
        .select(*_BLOCK_KEY, apply_block_offset("later", "-").alias("later"))
    )
    expected_commas = F.size(split_cells(F.col("text"))) - 1
    headers = get_first_lines(lines).select(
        "file_name", expected_commas.alias("expected")
    )
    is_allowed_span = F.expr("outside.flaws + next.flaws - flaws = 0") & F.lit(
        ragged_spans
    )
    matches_header_width = F.expr("outside.commas + next.commas - commas = expected")
    return (
        running_totals.join(block_summaries.join(headers, "file_name"), _BLOCK_KEY)
        .withColumn("next", F.coalesce("next", "later"))
        .withColumn(
            "if_outside",
            (
                F.col("next.closes") & (is_allowed_span | matches_header_width)
            ).eqNullSafe(True),
        )
        .selectExpr(*_BLOCK_KEY, "line", "if_outside", "continues AS if_inside")
    )


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Flag whether each line ``continues`` or ``closes`` a quoted section, and add its counts.

    The counts are delimiters (``commas``) and malformed lines (``flaws``). ``inside`` holds them
    for a line that starts within a section, ``outside`` for a line that opens one. They are
    computed after adding the missing quotes to the line.
    """

    def compute_counts(*parts: Column) -> Column:
        record = F.concat(*parts)
        malformed = (~matches_fully(record, WELL_FORMED_RECORD)).cast("int")
        return F.struct(
            (F.size(split_cells(record)) - 1).alias("commas"), malformed.alias("flaws")
        )

    text, quote = F.col("text"), F.lit('"')
    inside_counts = compute_counts(
        quote, text, F.when(F.col("continues"), quote).otherwise("")
    )
    zero_counts = F.expr("struct(0 AS commas, 0 AS flaws)")
    return lines.withColumn("continues", matches_fully(text, CONTINUES_QUOTE)).select(
        *_BLOCK_KEY,
        "line",
        "continues",
        matches_fully(text, CLOSES_QUOTE).alias("closes"),
        F.when(text.contains('"'), inside_counts)
        .otherwise(zero_counts)
        .alias("inside"),
        F.when(matches_fully(text, OPENS_QUOTE), compute_counts(text, quote)).alias(
            "outside"
        ),
    )


def _accumulate_state(transitions: DataFrame, window: Window) -> DataFrame:
    """Compose the ``if_outside`` and ``if_inside`` transitions cumulatively over ``window``."""
    outside = F.col("if_outside")
    inside = F.col("if_inside")
    flipped = F.col("flipped")
    settled = F.col("settled")
    return (
        transitions.withColumn(
            "flipped", F.count_if(outside & ~inside).over(window) % 2 == 1
        )
        .withColumn(
            "settled",
            F.last(F.when(outside == inside, outside != flipped), True).over(window),
        )
        .withColumns(
            {
                "if_outside": F.coalesce(settled, F.lit(False)) != flipped,
                "if_inside": F.coalesce(settled, F.lit(True)) != flipped,
            }
        )
        .drop("flipped", "settled")
    )
