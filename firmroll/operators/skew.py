"""Salted joins for skewed data, where one key accounts for a large share of the rows.

A window sends all rows for a key to one task, and a call-centre phone number or a placeholder id
can account for a third of a delivery. Adaptive query execution (AQE) splits a skewed partition
only when both sides of a join come directly from a shuffle, not when one side is an aggregate.

Per-key values are therefore computed with aggregates, which combine map-side before the shuffle,
and joined back here. Rows with a hot key are distributed across several salts, and the matching
row on the other side is replicated once per salt. All other keys join as usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.settings import SMALL_TABLE_ROWS, HOT_KEY_ROWS, SHUFFLE_PARTITIONS


class KeyCounts:
    """Statistics for joining ``rows`` on any of ``key_sets``, collected in one narrow scan.

    ``unique_columns`` identify a row. Salts are derived from them rather than at random, so a
    retried task sends every row to the same partition as the failed attempt.
    """

    def __init__(
        self, rows: DataFrame, unique_columns: Sequence[str], *key_sets: Sequence[str]
    ) -> None:
        self._spark = rows.sparkSession
        self._rows = rows
        self._unique = unique_columns
        num_partitions = SHUFFLE_PARTITIONS.of(self._spark)
        threshold = HOT_KEY_ROWS.of(self._spark)
        # The constant first entry counts every row, giving the total. Key counts affect only the
        # number of salts, never the result, so sampling about 100 rows of a hot key is enough.
        stride = max(threshold // 100, 1)
        is_sampled_sql = f"pmod({_key_hash_sql(unique_columns)}, {stride}) = 0"
        key_hashes_sql = ", ".join(["0L", *map(_key_hash_sql, key_sets)])
        top_counts = (
            rows.selectExpr(
                f"posexplode_outer(if({is_sampled_sql}, array({key_hashes_sql}), array(0L)))"
            )
            .groupBy("pos", "col")
            .count()
            .filter(f"pos = 0 OR count * {stride} > {threshold}")
            .orderBy(F.desc("count"), "pos")
            # Any key beyond this limit has fewer rows than an average partition.
            .take(1 + num_partitions * len(key_sets))
        )
        self.total = top_counts.pop(0)["count"] if top_counts else 0
        self._salts: dict[tuple[str, ...], dict[int, int]] = {
            tuple(keys): {} for keys in key_sets
        }
        for position, key_hash, count in top_counts:
            # Several salts per partition smooth out uneven hash distribution.
            num_salts = min(count * stride // threshold + 1, 4 * num_partitions)
            self._salts[tuple(key_sets[position - 1])][key_hash] = num_salts

    def narrow(self, table: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Prefilter ``table``, keeping at least the rows whose ``keys`` occur in the counted rows.

        If there are few counted rows, a broadcast semi join filters ``table`` during the scan, so a
        small delivery never forces a shuffle of the directory or a stream's history.
        """
        if self.total > SMALL_TABLE_ROWS.of(self._spark):
            return table
        key_hashes = F.broadcast(
            self._rows.selectExpr(f"{_key_hash_sql(keys)} AS _key")
        )
        return table.join(key_hashes, F.expr(f"_key = {_key_hash_sql(keys)}"), "semi")

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        join_hint: str | None = None,
    ) -> DataFrame:
        """Join the counted rows, or rows derived from them, with a table that has few rows per key.

        Pass ``join_hint`` when Spark would misestimate the size of ``table``.
        """

        def apply_hint(df: DataFrame) -> DataFrame:
            return df.hint(join_hint) if join_hint else df

        hot_keys = self._salts[tuple(keys)]
        if not hot_keys:
            return rows.join(apply_hint(table), list(keys), how)

        values_sql = ", ".join(
            f"(bigint('{key_hash}'), {num_salts})"
            for key_hash, num_salts in hot_keys.items()
        )
        salt_counts = F.broadcast(
            self._spark.sql(f"VALUES {values_sql} AS hot(_key, _salts)")
        )

        def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
            joined = df.join(
                salt_counts, F.expr(f"_key = {_key_hash_sql(keys)}"), "left"
            )
            return joined.selectExpr("* EXCEPT (_key, _salts)", f"{salt_sql} AS _salt")

        salted_rows = with_salt(
            rows, f"pmod(hash({', '.join(self._unique)}), coalesce(_salts, 1))"
        )
        replicated_table = with_salt(
            table, "explode_outer(sequence(0, coalesce(_salts, 1) - 1))"
        )
        return salted_rows.join(
            apply_hint(replicated_table), [*keys, "_salt"], how
        ).drop("_salt")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    unique_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, with a table that has few rows per key.

    The join keys must have the same types on both sides. ``rows`` is read twice, so materialize it
    first if it is expensive to compute.
    """
    return KeyCounts(rows, unique_columns, keys).join(rows, table, keys, how)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    unique_columns: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Add group ``aggregates`` to each row, like a window partitioned by the non-null ``keys``."""
    return lookup(
        rows, rows.groupBy(*keys).agg(*aggregates), keys, unique_columns, "inner"
    )


def filter_duplicate_keys(
    rows: DataFrame,
    keys: Sequence[str],
    unique_columns: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return rows with duplicate non-null ``keys``, adding ``group_size`` and ``aggregates``."""
    groups = rows.groupBy(*keys).agg(F.expr("count(*) AS group_size"), *aggregates)
    return lookup(rows, groups.filter("group_size > 1"), keys, unique_columns, "inner")


def splittable(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate that Spark usually broadcasts, where counting keys would be wasteful.

    If it is too large to broadcast, the extra shuffle lets AQE split skewed join partitions.
    """
    return aggregated_df.hint("rebalance")


def force_repartition(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data to a fixed count, so AQE does not coalesce it."""
    return rows.repartition(SHUFFLE_PARTITIONS.of(rows.sparkSession), *keys)


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
