"""Exact similarity join of texts on the Jaccard similarity of their trigram sets.

Texts are only compared within small buckets, and none of the filters can drop a true match:

* Prefix filter: with trigrams sorted by ascending frequency, similar sets share one of their first
  few (Bayardo, Ma and Srikant, 2007). Only those become bucket keys, so frequent trigrams are
  never joined on.
* Adaptive prefix filter: similar sets also share a second and a third trigram in a slightly longer
  prefix. Oversized buckets are split on these (Wang, Li and Feng, 2012), which keeps buckets small
  as the data grows.
* Positional filter: the shared trigrams plus those after them must be enough to reach the
  threshold (Xiao et al., 2008).
* Bitmap filter: the 64-bit hashed bitmaps of two sets differ in no more bits than the sets do in
  elements (Sandes, Teodoro and Melo, 2020). This prunes nearly all remaining candidates before
  their trigrams are fetched.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.functions.binding import once
from firmroll.functions.text import jaccard
from firmroll.operators import skew
from firmroll.runtime import materialize
from firmroll.settings import TILE_ROWS

# Maximum number of times an oversized bucket is split, each time on one more trigram.
_SPLITS = 3


def similarity_self_join(
    texts: DataFrame, threshold: float, width: int = 3
) -> DataFrame:
    """Return ``a_id``, ``b_id`` and ``similarity`` for each text pair that meets the threshold.

    ``texts`` is scanned twice. It must have a unique ``set_id``, a compacted ``text`` of at least
    ``width`` characters, and a blocking key ``block`` that both texts of a pair must share. Set
    ``width`` to 2 to use bigrams instead of trigrams.
    """
    # Side a is the smaller set. Its match is at least as large, so a much shorter prefix suffices.
    return _join(
        texts.withColumn("sought", F.lit(False)),
        threshold,
        is_a=_overlap_condition("at_most", "2 * size", threshold),
        is_b="true",
        in_order="a.size < b.size OR a.size = b.size AND a.set_id < b.set_id",
        width=width,
    )


def similarity_query_join(
    texts: DataFrame, threshold: float, width: int = 3
) -> DataFrame:
    """Like :func:`similarity_self_join`, but only for pairs where a is ``sought`` and b is not."""
    return _join(
        texts, threshold, is_a="sought", is_b="NOT sought", in_order="true", width=width
    )


def _overlap_condition(overlap: str, size_sum: str, threshold: float) -> str:
    """Build an integer-only SQL predicate testing whether ``overlap`` meets the threshold."""
    ratio = Fraction(str(threshold))
    return f"({overlap}) * {(1 + ratio).numerator} >= ({size_sum}) * {ratio.numerator}"


def _join(
    texts: DataFrame,
    threshold: float,
    is_a: str,
    is_b: str,
    in_order: str,
    width: int = 3,
) -> DataFrame:
    sets = _trigram_sets(texts, width)
    pairs = _candidate_pairs(
        _assign_buckets(sets, threshold, is_a, is_b), threshold, in_order
    ).distinct()
    for side in "ab":
        grams = sets.selectExpr(f"set_id AS {side}_id", f"grams AS {side}").hint(
            "merge"
        )
        pairs = pairs.join(grams, f"{side}_id")
    similarity = once(jaccard(F.col("a"), F.col("b"))).alias("similarity")
    return pairs.select("a_id", "b_id", similarity).filter(
        F.col("similarity") >= threshold
    )


def _trigram_sets(texts: DataFrame, width: int) -> DataFrame:
    """Encode each text as integer ``grams``, sorted rarest first, and their bitmap ``mask``."""
    group_cols = ("set_id", "block", "sought")
    # Compacted texts contain only 16-bit characters, so in UTF-16 a trigram is any six bytes at an
    # even offset and can be sliced without scanning the preceding text.
    trigrams = (
        texts.withColumn("bytes", F.encode("text", "UTF-16BE"))
        .selectExpr(
            "*", f"explode_outer(sequence(1, length(bytes) - {2 * width - 1}, 2)) AS at"
        )
        .selectExpr(*group_cols, f"substring(bytes, at, {2 * width}) AS trigram")
    )
    # The low 48 bits hold the trigram and the high bits its log frequency. The 69-character
    # alphabet caps this lookup table at 69^3 rows, regardless of the number of texts.
    gram_expr = "shiftleft(bigint(16 * log2(count)), 48) + bigint(conv(hex(trigram), 16, 10)) AS gram"
    gram_lookup = trigrams.groupBy("trigram").count().selectExpr("trigram", gram_expr)
    return materialize(
        trigrams.join(F.broadcast(gram_lookup), "trigram")
        .groupBy(*group_cols)
        .agg(
            F.expr("sort_array(collect_set(gram)) AS grams"),
            F.expr("bit_or(shiftleft(1L, pmod(hash(trigram), 64))) AS mask"),
        )
    )


def _assign_buckets(
    sets: DataFrame, threshold: float, is_a: str, is_b: str
) -> DataFrame:
    """Return one narrow row per set and candidate ``bucket``, flagged with its join sides.

    ``slack`` is the number of trigrams a match may still lack, ``at_most`` is the upper bound on
    the overlap, and ``ahead`` lists the remaining prefix trigrams. Bucketing on the n-th of them
    implies that the match lacks n - 1 more. The list is zero-padded so that very small sets stay
    together when a bucket is split.
    """
    max_distance = 1 - Fraction(str(threshold))
    slack = (
        f"int(size(grams) * {max_distance.numerator} div {max_distance.denominator})"
    )
    to_split = sets.selectExpr(
        "* EXCEPT (block, grams)",
        "block AS bucket",
        "size(grams) AS size",
        "size(grams) AS at_most",
        f"{slack} AS slack",
        f"slice(concat(grams, array_repeat(0L, {_SPLITS})), 1, {slack} + 1 + {_SPLITS}) AS ahead",
    )
    # Shuffling one more row costs about as much as comparing it with an eighth of a tile.
    split_condition = (
        f"a_rows * double(b_rows) > choices * {TILE_ROWS.of(sets.sparkSession)} / 8"
    )

    final_buckets = []
    for splits_left in range(_SPLITS, -1, -1):
        entries = (
            to_split.selectExpr(
                "*", "posexplode_outer(slice(ahead, 1, slack + 1)) AS (lost, gram)"
            )
            .selectExpr(
                *("set_id", "sought", "mask", "size"),
                "xxhash64(bucket, gram) AS bucket",
                "at_most - lost AS at_most",
                "slack - lost AS slack",
                "slice(ahead, lost + 2, size(ahead)) AS ahead",
            )
            .selectExpr("*", f"{is_a} AS is_a", f"{is_b} AS is_b")
        )
        bucket_sizes = (
            entries.groupBy("bucket")
            .agg(
                F.expr("count_if(is_a) AS a_rows"),
                F.expr("count_if(is_b) AS b_rows"),
                F.expr("sum(slack + 1) AS choices"),
                F.expr("count(*) > 1 AS shared"),
            )
            .filter("shared AND a_rows > 0 AND b_rows > 0")
            .withColumn("split", F.expr(split_condition if splits_left else "false"))
            .drop("choices", "shared")
        )
        with_sizes = skew.lookup(entries, bucket_sizes, ["bucket"], ["set_id"], "inner")
        with_sizes = materialize(
            with_sizes.withColumn("ahead", F.expr("if(split, ahead, NULL)"))
        )
        final_buckets.append(with_sizes.filter("NOT split"))
        to_split = with_sizes.filter("split")
        if to_split.count() == 0:
            break
    return reduce(DataFrame.union, final_buckets)


def _candidate_pairs(buckets: DataFrame, threshold: float, in_order: str) -> DataFrame:
    """Return ``a_id`` and ``b_id`` of same-bucket sets that pass the bitmap and positional filters.

    Both sides of a bucket are hashed into bands, and each pair of bands is joined as a separate
    tile. This spreads a skewed bucket that could not be split across many tasks.
    """
    join_keys = ["bucket", "a_band", "b_band"]
    tile_rows = TILE_ROWS.of(buckets.sparkSession)

    def partition_by_tile(side: str, other_side: str) -> DataFrame:
        side_df = buckets.filter(f"is_{side}").selectExpr(
            *("bucket", "set_id", "mask", "size", "at_most"),
            f"pmod(hash(set_id), ceil({side}_rows / {tile_rows})) AS {side}_band",
            f"explode(sequence(0, ceil({other_side}_rows / {tile_rows}) - 1)) AS {other_side}_band",
        )
        return skew.force_repartition(side_df, *join_keys).alias(side)

    size_sum = "a.size + b.size"
    return (
        partition_by_tile("a", "b")
        .join(partition_by_tile("b", "a").hint("merge"), join_keys)
        .filter(
            _overlap_condition(
                f"{size_sum} - bit_count(a.mask ^ b.mask)",
                f"2 * ({size_sum})",
                threshold,
            )
        )
        .filter(_overlap_condition("least(a.at_most, b.at_most)", size_sum, threshold))
        .filter(in_order)
        .selectExpr("a.set_id AS a_id", "b.set_id AS b_id")
    )
