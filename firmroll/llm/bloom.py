"""Size-bounded Bloom filters that keep unmatched rows out of a join's shuffle.

Each key sets a few bits in one 64-bit slot (Putze et al., "Cache-, hash- and space-efficient Bloom
filters", 2007). There are no false negatives, and the downstream join removes false positives, so
an undersized filter prunes fewer rows but never changes the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.llm.words import mix64
from firmroll.runtime import scratch_space, spool
from firmroll.settings import SMALL_TABLE_ROWS
from firmroll.sources.filesystem import listed_bytes

# A hash's low bits select the slot; the six bits at each of these offsets select a bit within it.
_BIT_SHIFTS = (40, 46, 52, 58)
# Lookup table from twelve hash bits to the mask of the two bits they select.
_TWO_BITS = np.array(
    [1 << high | 1 << low for high in range(64) for low in range(64)], np.uint64
)
# Above this many keys per slot, nearly everything passes and the filter is not worth building.
_MAX_KEYS_PER_SLOT = 64
_SLOTS_PER_BLOCK = 1 << 19
_KEYS_PER_TASK = 1 << 24
_MAX_BROADCAST_BYTES = 8 << 20


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter that tasks probe with arrays of 64-bit keys. Its size is a power of two."""

    slots: np.ndarray

    @staticmethod
    def of(keys: DataFrame, most_slots: int = 1 << 22) -> BloomFilter:
        """Build from a materialized table's long ``key``, in up to ``most_slots`` 8-byte slots."""
        num_keys = keys.count()
        size = 1 << min(num_keys.bit_length(), most_slots.bit_length() - 1)
        if not 0 < num_keys <= _MAX_KEYS_PER_SLOT * size:
            return BloomFilter(~np.zeros(1, np.uint64))

        def build_partial(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial = BloomFilter(np.zeros(size, np.uint64))
            for batch in batches:
                np.bitwise_or.at(
                    partial.slots, *partial._places(batch["key"].to_numpy())
                )
            for start in range(0, size, _SLOTS_PER_BLOCK):
                used = start + np.flatnonzero(
                    partial.slots[start : start + _SLOTS_PER_BLOCK]
                )
                yield pa.record_batch(
                    {"slot": used, "bits": partial.slots[used].view(np.int64)}
                )

        # Every task emits a full-size filter, so give each enough keys to amortize that cost.
        num_tasks = num_keys // _KEYS_PER_TASK + 1
        slots_df = (
            keys.select("key")
            .coalesce(num_tasks)
            .mapInArrow(build_partial, "slot long, bits long")
        )
        if num_tasks > 1:
            slots_df = slots_df.groupBy("slot").agg(F.bit_or("bits").alias("bits"))
        slots = np.zeros(size, np.int64)
        with scratch_space():
            merged = spool(slots_df)
            for start in range(0, size, _SLOTS_PER_BLOCK):
                in_block = F.col("slot").between(start, start + _SLOTS_PER_BLOCK - 1)
                block = merged.filter(in_block).toArrow()
                slots[block["slot"].to_numpy()] = block["bits"].to_numpy()
        return BloomFilter(slots.view(np.uint64))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False means the key is definitely absent."""
        slots, masks = self._places(keys)
        return self.slots[slots] & masks == masks

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys.view(np.uint64)).view(np.int64)
        low, high = (
            _TWO_BITS.take(hashes >> shift & 4095) for shift in _BIT_SHIFTS[::2]
        )
        return hashes & (len(self.slots) - 1), low | high


def split_by_ids(
    rows: DataFrame, ids: DataFrame, slots: int = 1 << 20
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible and definite non-matches on ``doc_id`` in the materialized ``ids``.

    The filter is a broadcast table of at most ``slots`` rows, so neither output is shuffled.
    """
    if ids.count() > _MAX_KEYS_PER_SLOT * slots:
        return rows, rows.limit(0)

    def get_slot_and_mask(id_col: str) -> tuple[Column, Column]:
        hashed = f"xxhash64(bigint({id_col}))"
        bits = (
            f"shiftleft(1L, int(shiftright({hashed}, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        return F.expr(f"pmod({hashed}, {slots})"), F.expr(" | ".join(bits))

    slot, mask = get_slot_and_mask("doc_id")
    bloom_df = spool(ids.groupBy(slot.alias("slot")).agg(F.bit_or(mask).alias("bits")))
    bloom_df = F.broadcast(bloom_df.alias("bloom"))
    rows = rows.alias("sifted")
    slot, mask = get_slot_and_mask("sifted.doc_id")
    may_match = (F.col("bloom.slot") == slot) & (
        F.col("bloom.bits").bitwiseAND(mask) == mask
    )
    return rows.join(bloom_df, may_match, "semi"), rows.join(
        bloom_df, may_match, "anti"
    )


def update_by_id(
    rows: DataFrame,
    table: DataFrame,
    update_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``update_fn(rows, table)``, a ``doc_id`` join that must leave unmatched rows as is.

    The materialized ``table`` is broadcast if its measured size is small. Otherwise only rows that
    pass a Bloom filter of its ids are joined, and the rest bypass the join.
    """
    has_few_rows = table.count() <= SMALL_TABLE_ROWS.of(rows.sparkSession)
    if has_few_rows and listed_bytes(table) <= _MAX_BROADCAST_BYTES:
        return update_fn(rows, F.broadcast(table))
    candidates, unmatched = split_by_ids(rows, table)
    return update_fn(candidates, table).union(unmatched)


def exclude_ids(rows: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``excluded_ids``. Other columns may have any name."""

    def anti_join(rows: DataFrame, ids: DataFrame) -> DataFrame:
        join_condition = F.expr("rows.doc_id = dropped.doc_id")
        return rows.alias("rows").join(ids.alias("dropped"), join_condition, "anti")

    return update_by_id(rows, spool(excluded_ids.select("doc_id")), anti_join)
