"""Near-duplicate detection using b-bit MinHash (Li and Koenig, "b-Bit minwise hashing", 2010).

1. Sketch every text in one pass: its MinHash values give LSH band keys, their low bits a signature.
2. Deduplicate documents with identical shingle sets, so exact copies add no further work.
3. Treat documents that share a band key as candidates. Buckets with the same minimum ``doc_id``
   form one *neighbourhood*, so a text is shuffled once per neighbourhood rather than once per band.
4. Compare a neighbourhood's candidates within a task: first on matching signature bits, then on
   the full shingle sets. The task emits a spanning forest instead of all matching pairs.
5. Merge the forests into duplicate groups with connected components.

A neighbourhood too large for one task is *oversized*, and is pruned in three lossless steps.
Members with too many unique shingles are dropped. Members linked to a representative member, the
*pivot*, are not compared with each other. Members far from the pivot cannot match those near it, so
they move to a separate neighbourhood. The remainder is compared in tiles. No bucket is capped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmroll.llm.bloom import split_by_ids
from firmroll.llm.corpus import materialize_scan, salted_join, select_texts
from firmroll.llm.words import (
    WordHashes,
    slice_batches,
    run_starts,
    mix64,
    window_hashes,
)
from firmroll.operators import skew
from firmroll.operators.graphs import connected_components
from firmroll.runtime import materialize, spool
from firmroll.settings import SHUFFLE_PARTITIONS

# The bands that place a document in a neighbourhood are stored as a bitmask in a single long.
_MAX_BANDS = 63
# When sizing tiles, a text counts as one extra document per this many shingles.
_SHINGLES_PER_DOCUMENT = 8192
_SHINGLES_PER_STEP = 256
# Computing pivot distances costs one row of tiles, so it only pays off above this many rows.
_MIN_ROWS_TO_SPLIT = 4
# Each split resolves at least this fraction of a neighbourhood, so the round count is logarithmic.
_MIN_RESOLVED_FRACTION = 1 / 8
_TILE_COLUMNS = ("leader", "low_slice", "high_slice")
_MEMBER_COLUMNS = ("leader", "doc_id", "bands", "weight", "open")


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two texts are linked if the Jaccard similarity of their sets of ``words``-word shingles is at
    least ``percent``. Banding and the signature test each have a false negative rate of at most
    ``miss`` at that threshold, and a much lower one for more similar pairs. A signature stores
    ``bits`` bits for each of ``hashes`` MinHash values. A task compares about ``tile`` documents
    against as many others; the tile size never affects the result.
    """

    percent: int = 80
    words: int = 5
    hashes: int = 448
    bits: int = 2
    miss: float = 1e-6
    tile: int = 128

    def banding(self) -> tuple[int, int]:
        """Return the band count and width, using the widest bands that satisfy ``miss``."""
        for width in range(self.hashes, 0, -1):
            band_miss_prob = 1 - (self.percent / 100) ** width
            for bands in range(1, min(_MAX_BANDS, self.hashes // width) + 1):
                if band_miss_prob**bands <= self.miss:
                    return bands, width
        raise ValueError(
            f"no banding finds a similarity of {self.percent}% reliably enough"
        )

    def least_estimate(self) -> float:
        """Return the estimate cutoff that gives a false negative rate of at most ``miss``."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        binomial = np.ones(1)
        for _ in range(self.hashes):
            binomial = np.convolve(binomial, [1 - match_prob, match_prob])
        min_matches = sum(tail <= self.miss for tail in accumulate(binomial))
        return ((min_matches - 0.5) / self.hashes - collision_prob) / (
            1 - collision_prob
        )

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from packed signatures, corrected for random collisions."""
        planes = (others ^ signature).reshape(len(others), self.bits, -1)
        mismatches = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1)
        return 1 - mismatches / self.hashes / (1 - 0.5**self.bits)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted shingle hashes. Short, non-empty texts still get one shingle."""
        for words in WordHashes.between_spaces(pc.ascii_lower(texts)).per_text():
            shingles = np.sort(
                window_hashes(words, max(min(self.words, len(words)), 1))
            )
            yield shingles[run_starts(shingles)]


def find_near_duplicate_groups(
    documents: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag per document.

    ``component_id`` is the lowest ``doc_id`` in the connected component, and that document is kept.
    Texts are split on ASCII whitespace, with A-Z lowercased. A null or empty text has no shingles
    and matches nothing, not even another empty text. Shingles are compared by their 64-bit hashes.
    Null ids, duplicate rows, extra columns and empty tables follow the conventions of
    :mod:`firmroll.llm`.
    """
    texts = select_texts(documents)
    sketches = materialize_scan(compute_signatures(texts, method))
    distinct_sketches = spool(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min(F.struct("doc_id", "n_shingles", "bands", "signature")).alias("first")
        )
        .select("fingerprint", "first.*")
    )
    components = connected_components(
        _find_duplicate_edges(texts, distinct_sketches, method)
    )
    min_ids = components.groupBy("component").agg(F.min("node").alias("least"))
    canonical_ids = salted_join(components, min_ids, "component", "node")
    group_ids = distinct_sketches.join(
        canonical_ids, F.expr("doc_id = node"), "left"
    ).selectExpr("fingerprint", "coalesce(least, doc_id) AS least")
    return (
        skew.lookup(sketches, group_ids, ["fingerprint"], ["doc_id"])
        .selectExpr("doc_id", "n_shingles", "coalesce(least, doc_id) AS component_id")
        .withColumn("kept", F.expr("doc_id = component_id"))
    )


def compute_signatures(texts: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Compute ``n_shingles``, shingle set ``fingerprint``, ``bands`` and ``signature`` per text."""
    bands, width = method.banding()
    salts = mix64(np.arange(1, method.hashes + 1, dtype=np.uint64))
    multipliers = salts.astype(np.uint32) | 1

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 1 << 18):
            sets = list(method.shingle_sets(batch["text"]))
            minima = np.full(
                (len(sets), method.hashes), np.iinfo(np.uint32).max, np.uint32
            )
            for row, shingles in zip(minima, sets):
                odd_hashes = (shingles.astype(np.uint32) | 1)[:, None]
                for start in range(0, len(odd_hashes), _SHINGLES_PER_STEP):
                    permuted = (
                        odd_hashes[start : start + _SHINGLES_PER_STEP] * multipliers
                    )
                    np.minimum(row, permuted.min(axis=0), out=row)
            # The low bits of a product have little entropy, so mix the minima first.
            minima = mix64(minima + salts)
            keys = (
                minima[:, : bands * width]
                .reshape(-1, bands, width)
                .sum(axis=2)
                .view(np.int64)
            )
            planes = [
                np.packbits(minima >> bit & 1 == 1, axis=1)
                for bit in range(method.bits)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "fingerprint": [
                        xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets
                    ],
                    "bands": pa.array(list(keys), pa.list_(pa.int64())),
                    "signature": [packed.tobytes() for packed in np.hstack(planes)],
                }
            )

    schema = "doc_id long, n_shingles long, fingerprint binary, bands array<long>, signature binary"
    return texts.select("doc_id", "text").mapInArrow(sketch_batches, schema)


def _find_duplicate_edges(
    texts: DataFrame, sketches: DataFrame, method: MinHash
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the verified matches."""
    members = spool(_build_neighbourhoods(sketches))
    candidates = sketches.select("doc_id", "signature").join(members, "doc_id", "semi")
    prefiltered_texts, _ = split_by_ids(texts, members)
    candidates = spool(prefiltered_texts.join(candidates, "doc_id"))
    oversized = members.filter(F.col("load") > method.tile)
    small = members.filter(F.col("load") <= method.tile).withColumn("open", F.lit(True))
    if oversized.isEmpty():
        return _compare_members(small, candidates, method)

    pending = materialize(_filter_by_overlap_bound(oversized, candidates, method))
    edges, ready = [], small.select(*_MEMBER_COLUMNS)
    while not pending.isEmpty():
        # An oversized neighbourhood is mostly variants of one text. Members linked to its pivot
        # need not be compared with each other, which leaves few rows of the comparison matrix.
        with_pivot = _with_leader_aggregates(
            pending, "min(struct(oddness, doc_id)).doc_id AS pivot"
        )
        with_pivot = materialize(
            with_pivot.withColumn("open", F.expr("doc_id = pivot"))
        )
        edges.append(materialize(_compare_members(with_pivot, candidates, method)))
        near, far = _split_by_pivot_distance(
            _mark_unconnected_members(with_pivot, edges[-1]), candidates, method
        )
        ready = ready.union(near.select(*_MEMBER_COLUMNS))
        pending = far.select(pending.columns)
    return reduce(
        DataFrame.union, edges, _compare_members(materialize(ready), candidates, method)
    )


def _build_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Return each bucket ``leader``'s members with their shared ``bands`` and total ``load``."""
    entries = sketches.selectExpr(
        "doc_id", "n_shingles", "posexplode(bands) AS (band, bucket)"
    )
    collisions = skew.filter_duplicate_keys(
        entries, ["bucket"], ["doc_id"], F.min("doc_id").alias("leader")
    )
    members = materialize(
        collisions.groupBy("leader", "doc_id", "n_shingles")
        .agg(F.expr("bit_or(shiftleft(1L, band)) AS bands"))
        .withColumn("weight", F.expr(f"1 + n_shingles div {_SHINGLES_PER_DOCUMENT}"))
    )
    return _with_leader_aggregates(
        members, "sum(weight) AS load", "min(n_shingles) AS smallest"
    )


def _with_leader_aggregates(
    members: DataFrame, *aggregates: str, having: str = "true"
) -> DataFrame:
    """Add SQL ``aggregates`` per ``leader``, using a salted join to avoid partition skew."""
    totals = members.groupBy("leader").agg(*map(F.expr, aggregates)).filter(having)
    return salted_join(members, totals, "leader", "doc_id")


def _filter_by_overlap_bound(
    members: DataFrame, candidates: DataFrame, method: MinHash
) -> DataFrame:
    """Drop members that have too many unshared shingles to reach the similarity threshold.

    At threshold t, a match needs an overlap of t / (1 + t) times the sum of both set sizes. The
    other set is at least as large as the smallest member's, and at least t times this member's.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = list(method.shingle_sets(batch["text"]))
            shingles, first_idx, counts = np.unique(
                np.concatenate(sets), True, return_counts=True
            )
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, sets)))[
                first_idx
            ]
            yield pa.record_batch(
                {
                    "shingle": shingles.view(np.int64),
                    "doc_id": doc_ids,
                    "holders": counts,
                }
            )

    unshared_counts = (
        candidates.join(members, "doc_id", "semi")
        .select("doc_id", "text")
        .mapInArrow(count_shingles, "shingle long, doc_id long, holders long")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.sum("holders").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )
    percent = method.percent
    min_size = f"greatest(smallest, {percent} * n_shingles div 100)"
    return (
        members.join(unshared_counts, "doc_id", "left")
        .fillna({"private": 0})
        .filter(
            f"{100 + percent} * (n_shingles - private) >= {percent} * (n_shingles + {min_size})"
        )
        .withColumn("oddness", F.expr("private / n_shingles"))
    )


def _mark_unconnected_members(members: DataFrame, pivot_edges: DataFrame) -> DataFrame:
    """Flag members as ``open`` if they are not yet known to be connected to their ``pivot``.

    A large duplicate cluster spans many overlapping neighbourhoods, so links found in one are reused
    in all. A document's *anchor* is the pivot of the largest neighbourhood in which it was linked.
    """
    linked = pivot_edges.selectExpr("leader", "explode(array(a, b)) AS doc_id")
    anchors = (
        members.join(linked, ["leader", "doc_id"], "semi")
        .groupBy("doc_id")
        .agg(F.expr("max(struct(load, pivot)).pivot AS anchor"))
    )
    with_anchor = materialize(members.join(anchors, "doc_id", "left"))
    pivot_anchor_sql = "max(if(doc_id = pivot, anchor, NULL)) AS pivot_anchor"
    is_connected = F.expr("anchor IN (pivot, pivot_anchor)").eqNullSafe(True)
    return _with_leader_aggregates(with_anchor, pivot_anchor_sql).withColumn(
        "open", ~is_connected
    )


def _split_by_pivot_distance(
    members: DataFrame, candidates: DataFrame, method: MinHash
) -> tuple[DataFrame, DataFrame]:
    """Split members into those near their ``pivot`` and distant ones, which get a new ``leader``.

    Jaccard distance obeys the triangle inequality, so two members cannot match if their pivot
    distances differ by more than the maximum match distance. Each neighbourhood is split at the
    cutoff that prunes the most pairs. Members up to that distance past the cutoff are in both parts.
    """
    members = materialize(
        _with_leader_aggregates(members, "sum(if(open, weight, 0)) AS open_load")
    )
    oversized = members.filter(F.col("open_load") > _MIN_ROWS_TO_SPLIT * method.tile)
    if oversized.isEmpty():
        return members, oversized

    max_distance = 100 - method.percent
    pivot_flagged = oversized.withColumn("open", F.expr("doc_id = pivot"))
    distances = _map_tiles(
        pivot_flagged, candidates, method.tile, partial(_pivot_distances, method)
    )
    distances = distances.toDF("leader", "doc_id", "distance")
    with_distance = materialize(members.join(distances, ["leader", "doc_id"], "left"))
    # Window partitions stay small: one row per integer percentage of distance.
    leader_window = Window.partitionBy("leader")
    inner_window = leader_window.orderBy("distance")
    outer_window = inner_window.rangeBetween(
        max_distance + 1, Window.unboundedFollowing
    )
    load_windows = {
        "inner_load": inner_window,
        "outer_load": outer_window,
        "load": leader_window,
    }
    cutoffs = (
        with_distance.dropna(subset="distance")
        .groupBy("leader", "distance")
        .agg(F.sum("weight").alias("weight"))
        .withColumns(
            {
                name: F.sum("weight").over(window)
                for name, window in load_windows.items()
            }
        )
        .filter(
            f"inner_load >= {_MIN_RESOLVED_FRACTION} * load AND outer_load > {method.tile}"
        )
        .groupBy("leader")
        .agg(
            F.expr(
                "max(struct(double(inner_load) * outer_load, distance)).distance AS cut"
            )
        )
    )
    with_cutoff = materialize(
        salted_join(with_distance, cutoffs, "leader", "doc_id", "left")
    )
    far = with_cutoff.filter("distance > cut").withColumn(
        "leader", F.xxhash64("leader")
    )
    return with_cutoff.filter(f"cut IS NULL OR distance <= cut + {max_distance}"), far


def _assign_tiles(members: DataFrame, tile: int) -> DataFrame:
    """Replicate members so that each pair with an ``open`` member is compared in exactly one tile."""
    sliced = _with_leader_aggregates(
        members.select(*_MEMBER_COLUMNS),
        f"ceil(sum(if(open, weight, 0)) / {tile}) AS open_slices",
        f"ceil(sum(if(open, 0, weight)) / {tile}) AS closed_slices",
        having="open_slices > 0",
    ).selectExpr(
        "*",
        "if(open, 0, open_slices) + pmod(xxhash64(doc_id), if(open, open_slices, closed_slices))"
        " AS slice",
        "explode(sequence(0, open_slices + if(open, closed_slices, 0) - 1)) AS other",
    )
    return sliced.selectExpr(
        "leader",
        "least(slice, other) AS low_slice",
        "greatest(slice, other) AS high_slice",
        "slice",
        "doc_id",
        "bands",
    )


def _compare_members(
    members: DataFrame, candidates: DataFrame, method: MinHash
) -> DataFrame:
    """Return spanning forests ``(leader, a, b)`` of the matches involving an ``open`` member."""
    build_forest = partial(_spanning_forest, method, method.least_estimate())
    return _map_tiles(members, candidates, method.tile, build_forest)


def _map_tiles(
    members: DataFrame,
    candidates: DataFrame,
    tile_size: int,
    func: Callable[[list[dict], bool], list[tuple[int, int]]],
) -> DataFrame:
    """Apply ``func`` to each tile (one or two slices) and return its pairs as ``(leader, a, b)``."""
    schema = pa.schema([(name, pa.int64()) for name in ("leader", "a", "b")])

    def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        buffer = []
        for (leader, low, high), tile in groupby(
            rows, lambda row: [row[key] for key in _TILE_COLUMNS]
        ):
            buffer += [
                {"leader": leader, "a": a, "b": b}
                for a, b in func(list(tile), low == high)
            ]
            if len(buffer) > 10_000:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer = []
        yield pa.RecordBatch.from_pylist(buffer, schema)

    # Range partitioning balances row counts; hash partitioning can give a task several full tiles.
    num_partitions = SHUFFLE_PARTITIONS.of(members.sparkSession)
    tiles = _assign_tiles(members, tile_size).join(candidates, "doc_id")
    ordered = tiles.repartitionByRange(
        num_partitions, *_TILE_COLUMNS
    ).sortWithinPartitions(*_TILE_COLUMNS, "doc_id")
    return ordered.mapInArrow(process_tiles, "leader long, a long, b long")


def _pivot_distances(
    method: MinHash, tile: list[dict], within_slice: bool
) -> list[tuple[int, int]]:
    """Return each document's Jaccard distance from the pivot in slice 0, as a floored percentage."""
    sets = list(method.shingle_sets(pa.array([row["text"] for row in tile])))
    pivot = next(shingles for row, shingles in zip(tile, sets) if row["slice"] == 0)
    distances = []
    for row, shingles in zip(tile, sets):
        if within_slice or row["slice"] != 0:
            overlap = len(np.intersect1d(pivot, shingles, assume_unique=True))
            union_size = len(pivot) + len(shingles) - overlap
            distances.append(
                (row["doc_id"], 100 * (union_size - overlap) // union_size)
            )
    return distances


def _spanning_forest(
    method: MinHash, least_estimate: float, tile: list[dict], within_slice: bool
) -> list[tuple[int, int]]:
    """Return an edge from each matched document to the first in its component within the tile."""
    bands, slices = (
        np.array([row[name] for row in tile]) for name in ("bands", "slice")
    )
    signatures = np.array([np.frombuffer(row["signature"], np.uint8) for row in tile])
    roots = np.arange(len(tile))
    sets = None
    for i in range(1, len(tile)):
        pair_in_tile = within_slice | (slices[:i] != slices[i])
        is_candidate = pair_in_tile & (bands[:i] & bands[i] != 0)
        estimates = method.estimate(signatures[i], signatures[:i])
        likely_matches = np.flatnonzero(is_candidate & (estimates >= least_estimate))
        for j in likely_matches[np.argsort(-estimates[likely_matches])]:
            if roots[j] == roots[i]:
                continue
            sets = sets or list(
                method.shingle_sets(pa.array([row["text"] for row in tile]))
            )
            overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * overlap >= method.percent * (
                len(sets[i]) + len(sets[j]) - overlap
            ):
                low_root, high_root = sorted((roots[i], roots[j]))
                roots[roots == high_root] = low_root
    return [
        (tile[node]["doc_id"], tile[root]["doc_id"])
        for node, root in enumerate(roots)
        if node != root
    ]
