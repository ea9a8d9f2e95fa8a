"""Order-dependent operators for groups of any size.

A window function sorts a whole group in one task. These operators range-partition the rows
instead, process each partition separately, and exchange one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from firmroll.runtime import materialize
from firmroll.settings import LIST_PART_SIZE

SortOrder = Sequence[Column | str]


def with_sort_sequence(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Sort by a total ``order``; add the partition id ``_slice`` and an increasing ``_sequence``.

    Sequence numbers are consecutive within a partition, with gaps between partitions.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.selectExpr(
        "*",
        "spark_partition_id() AS _slice",
        "monotonically_increasing_id() AS _sequence",
    )


def number_rows(rows: DataFrame, order: SortOrder) -> tuple[DataFrame, int]:
    """Add a gapless, 1-based ``position`` by a total ``order``. Also return the row count."""
    ordered = materialize(with_sort_sequence(rows, order))
    # Collects only one row per shuffle partition.
    stats = sorted(
        ordered.groupBy("_slice").agg(F.count("*"), F.min("_sequence")).collect()
    )
    cum_counts = [0, *accumulate(size for _, size, _ in stats)]
    offsets = [0] * (stats[-1][0] + 1 if stats else 1)
    for (partition_id, _, min_sequence), preceding_rows in zip(stats, cum_counts):
        offsets[partition_id] = preceding_rows + 1 - min_sequence
    position = F.expr(f"_sequence + array({', '.join(map(str, offsets))})[_slice]")
    return (
        ordered.withColumn("position", position).drop("_slice", "_sequence"),
        cum_counts[-1],
    )


def with_group_row_number(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add a 1-based ``position`` within each group of non-null ``keys``, by a total ``order``."""
    ordered = materialize(with_sort_sequence(rows, [*keys, *order]))
    stats = ordered.groupBy(*keys, "_slice").agg(
        F.count("*").alias("size"), F.max("_sequence").alias("last")
    )
    running_count = F.sum("size").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = stats.select(
        *keys, "_slice", (running_count - F.col("last")).alias("_shift")
    )
    return (
        ordered.join(offsets, [*keys, "_slice"])
        .withColumn("position", F.expr("_sequence + _shift"))
        .drop("_slice", "_sequence", "_shift")
    )


def with_lag(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    column: str,
    output_column: str,
) -> DataFrame:
    """Add the previous row's non-null ``column`` as ``output_column``, per group of ``keys``."""
    ordered = materialize(with_sort_sequence(rows, [*keys, *order]))
    last_row = F.max_by(
        F.struct(*keys, F.col(column).alias("_carried")), "_sequence"
    ).alias("last")
    next_id = F.lead("_slice").over(Window.orderBy("_slice")).alias("_slice")
    # Carry each partition's last row into the next; broadcasts one row per shuffle partition.
    boundary_rows = F.broadcast(
        ordered.groupBy("_slice").agg(last_row).select("last.*", next_id)
    )
    local_lag = F.lag(column).over(
        Window.partitionBy(*keys, "_slice").orderBy("_sequence")
    )
    return (
        ordered.withColumn(output_column, local_lag)
        .join(boundary_rows, [*keys, "_slice"], "left")
        .withColumn(output_column, F.coalesce(output_column, "_carried"))
        .drop("_slice", "_sequence", "_carried")
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``position``.

    Spark applies the limit in every task before the shuffle, so large groups shuffle few rows.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(f"position <= {limit}")


def group_in_chunks(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> GroupedData:
    """Group by ``keys`` into bounded chunks whose ``part`` number increases with ``order``."""
    chunk_id = F.expr(f"_sequence div {LIST_PART_SIZE.of(rows.sparkSession)} AS part")
    return with_sort_sequence(rows, [*keys, *order]).groupBy(*keys, chunk_id)


def concat_in_chunks(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    separators: Mapping[str, str],
) -> DataFrame:
    """Concatenate each group's strings in ``order``, producing one row per bounded chunk.

    ``separators`` maps each string column to its delimiter. The result has the ``keys``, a ``part``
    number that increases with the order, the chunk's ``size`` and the concatenated strings.
    """
    members = F.sort_array(F.collect_list(F.struct("_sequence", *separators)))
    return (
        group_in_chunks(rows, keys, order)
        .agg(F.count("*").alias("size"), members.alias("_members"))
        .withColumns(
            {
                name: F.array_join(f"_members.{name}", sep)
                for name, sep in separators.items()
            }
        )
        .drop("_members")
    )


def number_chunks(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Renumber the chunks of :func:`concat_in_chunks` from 1 and add each group's ``total`` size.

    The window runs over chunk sizes only, so no task holds the strings of a whole group.
    """
    chunks = materialize(chunks)
    window = Window.partitionBy(*keys)
    chunk_numbers = chunks.select(
        *keys,
        "part",
        F.sum("size").over(window).alias("total"),
        F.row_number().over(window.orderBy("part")).alias("number"),
    )
    numbered = chunks.join(chunk_numbers, [*keys, "part"])
    return numbered.withColumn("part", F.col("number")).drop("number")


def merge_chunks(
    chunks: DataFrame, keys: Sequence[str], separators: Mapping[str, str]
) -> DataFrame:
    """Merge the chunks produced by :func:`concat_in_chunks` into one row per group.

    A Spark value is limited to 2 GB. If a list may exceed that, publish the chunks instead.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("part", *separators)))
    return (
        chunks.groupBy(*keys)
        .agg(F.sum("size").alias("size"), sorted_chunks.alias("_pieces"))
        .withColumns(
            {
                name: F.array_join(f"_pieces.{name}", sep)
                for name, sep in separators.items()
            }
        )
        .drop("_pieces")
    )
