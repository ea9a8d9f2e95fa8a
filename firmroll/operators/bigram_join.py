"""Exact similarity join of names on bigram Jaccard similarity, across a large number of blocks.

Nearly all blocks are small, so indexing their bigrams would cost more than comparing their members
pairwise. Only large blocks are split into buckets, using the prefix filter described in
:mod:`firmroll.operators.trigram_join`. Members are shuffled once, as bitmasks, and the texts are
joined back only for candidate pairs that pass the bitmask filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.functions.binding import once
from firmroll.functions.text import ngrams
from firmroll.operators import skew
from firmroll.runtime import COMPRESSION_OPTIONS, spool
from firmroll.settings import SMALL_TABLE_ROWS, TILE_ROWS
from firmroll.sieve import BloomFilter

_MASK_COLUMNS = ("mask_0", "mask_1", "mask_2")
# Number of hash classes for counting bigrams. Any ordering is correct; rarest first is faster.
_CLASSES = 2048
_TEXTS_PER_SAMPLE = 16


def with_bigram_masks(texts: DataFrame) -> DataFrame:
    """Add the distinct bigram count (``size``) and the bigram bitmasks of each ``text``."""
    mask_sql = "aggregate(_bits, 0L, (mask, at) -> mask | shiftleft(bigint(at div 64 = {}), at % 64))"
    bit_positions = F.transform(
        _bigrams("text"), lambda gram: F.pmod(F.hash(gram), 64 * len(_MASK_COLUMNS))
    )
    return texts.withColumn("_bits", once(bit_positions)).selectExpr(
        "* EXCEPT (_bits)",
        "array_size(_bits) AS size",
        *(
            f"{mask_sql.format(index)} AS {mask}"
            for index, mask in enumerate(_MASK_COLUMNS)
        ),
    )


def find_similar_pairs(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``left_id`` and ``right_id`` of similar pairs in a ``block`` where either is ``sought``.

    ``texts`` is a materialized result of :func:`with_bigram_masks`, with one row per ``id``.
    ``members`` repeats that row for each block it belongs to, and is read twice. Its ``least``
    column is the block's similarity threshold, as a percentage above 0. Pairs with different
    non-null ``trait`` values must reach ``least_if_unlike``, which is no lower than ``least``.
    """
    pairs = _candidate_pairs(
        spool(_assign_buckets(members, texts), **COMPRESSION_OPTIONS)
    )
    pairs = pairs.groupBy("left_id", "right_id").agg(F.min("least").alias("least"))
    for side in ("left", "right"):
        side_texts = texts.selectExpr(
            f"id AS {side}_id", f"struct(text, size) AS {side}"
        )
        pairs = pairs.join(side_texts.hint("merge"), f"{side}_id")
    overlap = F.array_size(
        F.array_intersect(_bigrams("left.text"), _bigrams("right.text"))
    )
    return (
        pairs.withColumn("shared", once(overlap))
        .filter(_overlap_condition("shared", "left.size + right.size", "least"))
        .select("left_id", "right_id")
    )


def _bigrams(column: str) -> Column:
    return ngrams(F.col(column), 2)


def _overlap_condition(overlap: str, total_size: str, threshold: str) -> str:
    """Build an integer-only SQL predicate for Jaccard similarity >= ``threshold`` percent."""
    return f"({overlap}) * (100 + {threshold}) >= ({total_size}) * {threshold}"


def _large_group_sizes(df: DataFrame, key: str, more_than: int) -> DataFrame:
    """Count the ``sought`` rows (``a_rows``) and total rows (``b_rows``) per group.

    Only groups with at least one ``sought`` row and over ``more_than`` rows are returned.
    """
    counts = F.expr("count_if(sought) AS a_rows"), F.expr("count(*) AS b_rows")
    return spool(
        df.groupBy(key).agg(*counts).filter(f"a_rows > 0 AND b_rows > {more_than}")
    )


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= SMALL_TABLE_ROWS.of(df.sparkSession) else df


def _assign_buckets(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one narrow row per member and ``bucket`` in which it may have a match."""
    block_sizes = _large_group_sizes(members, "block", more_than=1)
    candidates = BloomFilter.of(
        block_sizes.select("block"), block_sizes.count()
    ).passing(members)
    # Shuffling one more row costs about as much as comparing it with an eighth of a tile.
    large_blocks = block_sizes.filter(
        f"a_rows * 8 > {TILE_ROWS.of(members.sparkSession)}"
    )
    large_blocks = _broadcast_if_small(
        large_blocks.selectExpr("block", "true AS crowded")
    )
    prefix = F.slice(
        _bigrams_by_rarity(texts), 1, F.expr("int(size * (100 - least) div 100) + 1")
    )
    return (
        candidates.join(large_blocks, "block", "left")
        .withColumn("gram", F.explode_outer(F.when(F.col("crowded"), prefix)))
        .withColumn("bucket", F.xxhash64("block", "gram"))
        .select(
            "bucket",
            "id",
            "sought",
            "trait",
            "least",
            "least_if_unlike",
            "size",
            *_MASK_COLUMNS,
        )
    )


def _bigrams_by_rarity(texts: DataFrame) -> Column:
    """Encode the bigrams of ``text`` as integers, sorted in a global rarest-first order."""
    sample = texts.filter(f"pmod(hash(id), {_TEXTS_PER_SAMPLE}) = 0")
    grams = sample.select(F.explode(_bigrams("text")).alias("gram"))
    frequencies = dict(
        grams.groupBy(F.pmod(F.hash("gram"), _CLASSES)).count().collect()
    )
    ranks_csv = ",".join(
        str((frequencies.get(i, 0) ** 4).bit_length()) for i in range(_CLASSES)
    )
    ranks = F.split(F.lit(ranks_csv), ",").cast("array<bigint>")

    def encode_bigram(gram: Column) -> Column:
        return F.shiftleft(F.get(ranks, F.pmod(F.hash(gram), _CLASSES)), 32) + F.hash(
            gram
        )

    return F.sort_array(F.transform(_bigrams("text"), encode_bigram))


def _candidate_pairs(buckets: DataFrame) -> DataFrame:
    """Return the pairs that share a bucket and pass the bitmask and size filters.

    Both sides of a large bucket are salted into bands, and each pair of bands is joined as one tile.
    """
    tile_keys = ["bucket", "a_band", "b_band"]
    tile_rows = TILE_ROWS.of(buckets.sparkSession)
    large_buckets = _broadcast_if_small(
        _large_group_sizes(buckets, "bucket", more_than=tile_rows)
    )
    band_counts = {
        side: f"coalesce(ceil({side}_rows / {tile_rows}), 1)" for side in "ab"
    }

    def partition_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = df.join(large_buckets, "bucket", "left").selectExpr(
            *buckets.columns,
            f"pmod(hash(id), {band_counts[side]}) AS {side}_band",
            f"explode(sequence(0, {band_counts[other_side]} - 1)) AS {other_side}_band",
        )
        return skew.force_repartition(salted, *tile_keys).alias(side)

    total_size = "a.size + b.size"
    threshold = "if(a.trait <> b.trait, a.least_if_unlike, a.least)"
    hamming_distance = " + ".join(
        f"bit_count(a.{mask} ^ b.{mask})" for mask in _MASK_COLUMNS
    )
    return (
        partition_by_tile(buckets.filter("sought"), "a", "b")
        .join(partition_by_tile(buckets, "b", "a").hint("merge"), tile_keys)
        .filter(
            _overlap_condition(
                f"{total_size} - ({hamming_distance})", f"2 * ({total_size})", threshold
            )
        )
        .filter(_overlap_condition("least(a.size, b.size)", total_size, threshold))
        .filter("a.id < b.id OR NOT b.sought")
        .selectExpr("least(a.id, b.id)", "greatest(a.id, b.id)", threshold)
        .toDF("left_id", "right_id", "least")
    )
