"""Bloom filter for pruning wide, unmatched rows before a shuffle join.

The filter is stored as a table of bounded size and applied with a broadcast join. It has no false
negatives, and the downstream join handles false positives. An undersized filter therefore prunes
fewer rows but does not affect results.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.runtime import spool

_KEYS_PER_SLOT = 4
_LEAST_SLOTS, _MOST_SLOTS = 1 << 16, 1 << 20
# Offsets of the 6-bit hash slices. Each slice selects one bit to set in the key's slot.
_BIT_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """Filters rows on ``columns``, whose types must match the keys it was built from."""

    table: DataFrame
    columns: tuple[str, ...]
    slots: int

    @staticmethod
    def of(keys: DataFrame, expected_count: int) -> BloomFilter:
        """Build a Bloom filter from ``keys``, sized for about ``expected_count`` rows."""
        columns = tuple(keys.columns)
        num_slots = min(
            max(expected_count // _KEYS_PER_SLOT, _LEAST_SLOTS), _MOST_SLOTS
        )
        slot, bitmask = _places(columns, num_slots)
        table = keys.groupBy(slot.alias("_slot")).agg(F.bit_or(bitmask).alias("_bits"))
        return BloomFilter(table, columns, num_slots)

    def stored(self) -> BloomFilter:
        """Return a materialized copy of the filter for reuse across queries."""
        return replace(self, table=spool(self.table))

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus any false positives."""
        return self._join(df, "semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows that definitely match no key, the complement of :meth:`passing`."""
        return self._join(df, "anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        slot, bitmask = _places(self.columns, self.slots)
        all_bits_set = F.bitwise_not("_bits").bitwiseAND(bitmask) == 0
        return df.join(
            F.broadcast(self.table), (F.col("_slot") == slot) & all_bits_set, how
        )


def _places(columns: tuple[str, ...], num_slots: int) -> tuple[Column, Column]:
    """Return expressions for a row's slot index and its bitmask within that slot."""
    hash_sql = f"xxhash64({', '.join(f'`{column}`' for column in columns)})"
    bits = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    return F.expr(f"pmod({hash_sql}, {num_slots})"), F.expr(" | ".join(bits))
