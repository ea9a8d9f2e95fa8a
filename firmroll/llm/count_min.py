"""A count-min sketch (Cormode and Muthukrishnan, 2005) for identifying unique digests.

Each digest increments one counter per row, and its estimated count is their minimum. Collisions can
only overestimate, so an estimate of one guarantees uniqueness. As that is the only query needed,
counters saturate at two and are stored as two bits: "at least one" and "at least two".
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firmroll.llm.words import mix64

_ROWS = 3
# With this many counters per digest in each row, 99% of unique digests get an estimate of one.
_COUNTERS_PER_DIGEST = 4
# Per-task sketches are split into this many stripes, which are merged in parallel.
_STRIPES = 16
_STRIPE_SCHEMA = "stripe long, once binary, twice binary"


@dataclass(frozen=True)
class CountMinSketch:
    """Rows of ``width`` counters over 1 in ``stride`` digests; ``twice`` flags saturated ones."""

    width: int
    stride: int
    twice: np.ndarray | None = None

    def cells(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the sampled digests and their counter indices in each row."""
        sampled = np.flatnonzero(low % self.stride == 0)
        rows = np.arange(_ROWS, dtype=np.uint64)[:, None]
        hashes = mix64(
            high[sampled].view(np.uint64) + rows * low[sampled].view(np.uint64)
        )
        return sampled, (hashes % self.width + rows * self.width).astype(np.int64)

    def proves_single(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return whether each sketched digest is guaranteed unique. False is inconclusive."""
        sampled, cells = self.cells(high, low)
        is_unique = np.zeros(len(high), bool)
        is_unique[sampled] = ~_get_bits(self.twice, cells).all(axis=0)
        return is_unique


def sketch_digests(digests: DataFrame, max_width: int = 1 << 26) -> CountMinSketch:
    """Sketch the 128-bit digests in the ``high`` and ``low`` columns of a materialized table.

    The sketch grows with the input up to ``max_width`` counters per row (24 MB by default). Larger
    inputs would saturate it, so it then covers only as many digests as it has capacity for, sampled
    by value.
    """
    required_width = max(digests.count(), 1) * _COUNTERS_PER_DIGEST
    alignment = 8 * _STRIPES
    width = math.ceil(min(required_width, max_width) / alignment) * alignment
    sketch = CountMinSketch(width, stride=math.ceil(required_width / max_width))
    num_bytes = _ROWS * width // 8

    def build_partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, num_bytes), np.uint8)
        for batch in batches:
            _, batch_cells = sketch.cells(
                batch["high"].to_numpy(), batch["low"].to_numpy()
            )
            cells, counts = np.unique(batch_cells, return_counts=True)
            _set_bits(twice, cells[(counts > 1) | _get_bits(once, cells)])
            _set_bits(once, cells)
        stripes = zip(np.split(once, _STRIPES), np.split(twice, _STRIPES))
        yield from _stripes_to_batches(dict(enumerate(stripes)))

    partial = digests.select("high", "low").mapInArrow(build_partial, _STRIPE_SCHEMA)
    merged = partial.repartition(_STRIPES, "stripe").mapInArrow(
        _merge_stripes, _STRIPE_SCHEMA
    )
    twice = np.zeros((_STRIPES, num_bytes // _STRIPES), np.uint8)
    for stripe, bits in merged.select("stripe", "twice").collect():
        twice[stripe] = np.frombuffer(bits, np.uint8)
    return replace(sketch, twice=twice.ravel())


def _merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged = {}
    for row in (row for batch in batches for row in batch.to_pylist()):
        once, twice = (np.frombuffer(row[name], np.uint8) for name in ("once", "twice"))
        prev_once, prev_twice = merged.get(row["stripe"], (0, 0))
        merged[row["stripe"]] = once | prev_once, twice | prev_twice | once & prev_once
    yield from _stripes_to_batches(merged)


def _stripes_to_batches(
    stripes: dict[int, tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    for stripe, (once, twice) in stripes.items():
        if once.any():
            row = {"stripe": stripe, "once": once.tobytes(), "twice": twice.tobytes()}
            yield pa.RecordBatch.from_pylist([row])


def _get_bits(bitmap: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return (bitmap[indices >> 3] >> (indices & 7) & 1).astype(bool)


def _set_bits(bitmap: np.ndarray, indices: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, indices >> 3, (1 << (indices & 7)).astype(np.uint8))
