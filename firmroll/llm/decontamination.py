"""Detect benchmark items in a corpus with greedy string tiling, even if their parts are reordered.

A *seed* is a word n-gram of the minimum tile length. Every tile consists of seeds shared by a
document and an item, so a join on seeds yields all candidate pairs and the data needed to tile
them. Document text is scanned once and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmroll.llm.corpus import materialize_scan, select_texts, with_group_aggregates
from firmroll.llm.tiling import Tile, greedy_tiles
from firmroll.llm.words import WordHashes, slice_batches, window_hashes
from firmroll.operators.skew import force_repartition
from firmroll.runtime import materialize, spool

# Cap the seed Bloom filter at this many longs (32 MB), regardless of benchmark size.
_MAX_FILTER_CELLS = 1 << 22
_CELLS_PER_SEED = 4
_FILTER_SHIFTS = (0, 6, 12)
_TILED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item": pa.int64(),
        "covered": pa.int32(),
        "tiles": pa.list_(pa.struct([(name, pa.int32()) for name in Tile._fields])),
    }
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    coverage: float = 0.5,
    min_match: int = 4,
    min_words: int = 8,
) -> DataFrame:
    """Find the (``doc_id``, ``item_id``) pairs whose ``tiles`` meet the coverage threshold.

    Matching ignores case and punctuation, and each tile spans at least ``min_match`` words. Tiles
    must cover at least a ``coverage`` fraction of the item's words, and at least ``min_words``
    unless the item is shorter. Rows include the ``covered`` word count and ``coverage`` fraction.

    Items with null text or fewer than ``min_match`` words never match. Duplicate items count once,
    and item ids may be null. Null or empty documents never match. Null document ids, duplicate
    rows, extra columns and empty tables are handled as elsewhere in :mod:`firmroll.llm`.
    """
    keyed_items = materialize(
        benchmark.select("item_id", "text")
        .dropna(subset="text")
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "text"))
    )
    items = materialize(_tokenize_items(keyed_items, coverage, min_match, min_words))
    seeds = spool(_item_seeds(items, min_match))
    hits = materialize_scan(
        _document_seeds(select_texts(documents), _build_bloom_filter(seeds), min_match)
    )
    candidate_pairs = materialize(
        hits.join(seeds.where("telling"), "seed")
        .groupBy("doc_id", "item", "least_hits")
        .count()
        .where("count >= least_hits")
        .select("doc_id", "item")
    )
    shared_seeds = materialize(
        candidate_pairs.join(seeds, "item")
        .join(hits, ["doc_id", "seed"])
        .groupBy("doc_id", "item")
        .agg(F.collect_list(F.array("item_start", "doc_start")).alias("shared"))
    )

    def tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = []
            for pair in (row.as_py() for row in batch.to_struct_array()):
                doc_tokens = {
                    doc_start + offset: pair["tokens"][item_start + offset]
                    for item_start, doc_start in pair["shared"]
                    for offset in range(min_match)
                }
                tiles = greedy_tiles(pair["tokens"], doc_tokens, min_match)
                if (covered := sum(tile.length for tile in tiles)) >= pair["needed"]:
                    ids = {"doc_id": pair["doc_id"], "item": pair["item"]}
                    matches.append({**ids, "covered": covered, "tiles": sorted(tiles)})
            yield pa.RecordBatch.from_pylist(matches, _TILED_SCHEMA)

    pairs = force_repartition(
        shared_seeds.join(items.drop("seeds"), "item"), "doc_id", "item"
    )
    tiled = materialize(pairs.mapInArrow(tile_pairs, from_arrow_schema(_TILED_SCHEMA)))
    item_sizes = items.join(keyed_items, "item").selectExpr(
        "item", "item_id", "size(tokens) AS size"
    )
    return tiled.join(materialize(item_sizes), "item").selectExpr(
        "doc_id", "item_id", "covered", "covered / size AS coverage", "tiles"
    )


def flag_documents(documents: DataFrame, contamination: DataFrame) -> DataFrame:
    """Return each document's ``contaminated`` flag, match count and highest-coverage item."""
    match_summary = contamination.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.expr("min_by(item_id, struct(-coverage, item_id)) AS item_id"),
        F.max("coverage").alias("coverage"),
    )
    ids = documents.select(F.col("doc_id").cast("long")).dropna().distinct()
    return ids.join(match_summary, "doc_id", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(coverage, 0) AS coverage",
    )


def _tokenize_items(
    df: DataFrame, coverage: float, min_match: int, min_words: int
) -> DataFrame:
    """Return ``tokens``, ``seeds`` and the ``needed`` word count for each matchable ``item``."""
    list_type = pa.list_(pa.int64())

    def get_required_words(num_words: int) -> int:
        return max(
            math.ceil(round(coverage * num_words, 9)), min(num_words, min_words), 1
        )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            items = WordHashes.folded(batch["text"]).per_text()
            seeds = [
                window_hashes(tokens, min_match).view(np.int64) for tokens in items
            ]
            yield pa.record_batch(
                {
                    "item": batch["item"],
                    "tokens": pa.array(
                        [tokens.view(np.int64) for tokens in items], list_type
                    ),
                    "seeds": pa.array(seeds, list_type),
                    "needed": [get_required_words(len(tokens)) for tokens in items],
                }
            )

    schema = "item long, tokens array<long>, seeds array<long>, needed long"
    return (
        df.select("item", "text").mapInArrow(tokenize, schema).where("size(seeds) > 0")
    )


def _item_seeds(items: DataFrame, min_match: int) -> DataFrame:
    """Return each (``item``, ``seed``) with its ``item_start``; ``telling`` marks selective seeds.

    A phrase from a question template would pair every document containing it with every item.
    Candidate generation therefore skips an item's most frequent seeds, provided they cover fewer
    than the required words in total. A matching document must cover the remainder with at least
    ``least_hits`` hits on the other seeds, which also prunes the many coincidental matches.
    """
    seeds = items.selectExpr(
        "item", "needed", "posexplode(seeds) AS (item_start, seed)"
    )
    first_seed = f"greatest(word - {min_match - 1}, 1)"
    max_freq_per_word = (
        f"transform(sequence(1, size(seeds) + {min_match - 1}),"
        f" word -> array_max(slice(seeds, {first_seed}, word - {first_seed} + 1).uses))"
    )
    remaining = "(needed - array_position(words, cutoff) + 1)"
    return (
        with_group_aggregates(seeds, ["seed"], "count(*) AS uses")
        .groupBy("item", "needed")
        .agg(
            F.expr("sort_array(collect_list(struct(item_start, seed, uses))) AS seeds")
        )
        .selectExpr("*", f"sort_array({max_freq_per_word}, false) AS words")
        .selectExpr("*", "get(words, int(needed - 1)) AS cutoff")
        .selectExpr(
            "item",
            "cutoff",
            f"ceil({remaining} / {min_match}) AS least_hits",
            "inline(seeds)",
        )
        .groupBy("item", "least_hits", "seed")
        .agg(
            F.min("item_start").alias("item_start"),
            F.expr("any(uses <= cutoff) AS telling"),
        )
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Set three bits in one long per seed. False positives only cost time: the join drops them."""
    size = min(_CELLS_PER_SEED * seeds.count() + 1, _MAX_FILTER_CELLS)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    cell = F.expr(f"shiftrightunsigned(seed, 32) % {size} AS cell")
    cell_masks = seeds.groupBy(cell).agg(F.expr(f"bit_or({mask}) AS bits")).toArrow()
    cells = np.zeros(size, np.uint64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy().view(np.uint64)
    return cells


def _document_seeds(
    texts: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Return ``doc_id``, ``seed`` and ``doc_start`` for each seed that passes the Bloom filter."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = WordHashes.folded(batch["text"])
            seeds = window_hashes(words.hashes, min_match)
            masks = np.bitwise_or.reduce(
                [1 << (seeds >> shift & 63) for shift in _FILTER_SHIFTS]
            )
            hits = np.flatnonzero(
                bloom_filter[(seeds >> 32) % len(bloom_filter)] & masks == masks
            )
            ends = np.cumsum(words.counts)
            rows = np.searchsorted(ends, hits, "right")
            within_text = hits + min_match <= ends[rows]
            hits, rows = hits[within_text], rows[within_text]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "seed": seeds[hits].view(np.int64),
                    "doc_start": (hits - (ends - words.counts)[rows]).astype(np.int32),
                }
            )

    return texts.mapInArrow(probe, "doc_id long, seed long, doc_start int")
