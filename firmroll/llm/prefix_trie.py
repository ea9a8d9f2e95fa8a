"""Build a conversation prefix trie and compute the savings from deduplicating shared prefixes.

1. Compute a 128-bit digest for every conversation prefix, without shuffling the text.
2. Use a count-min sketch of the digests to prove that most prefixes are unique to one conversation.
   Their extensions are unique too, so these *tails* become nodes without a shuffle.
3. Shuffle only the potentially shared prefixes and aggregate them exactly.

Subtree statistics need no trie traversal. Each node is owned by its conversation with the lowest
id, so a conversation owns its path below the *branch point* where it diverges from all lower ids.
That point determines its contribution to the children, leaves and savings of each node on its path.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmroll.llm.corpus import broadcast_with_code
from firmroll.llm.count_min import CountMinSketch, sketch_digests
from firmroll.operators import skew
from firmroll.operators.ordering import with_group_row_number
from firmroll.runtime import spool

# Maximum turns per window partition, so that a very long conversation does not cause skew.
_TURNS_PER_CHUNK = 4096

_PREFIX_KEY = ["depth", "high", "low"]
_TURN_KEY = ["conv_id", "depth"]
_STAT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


@dataclass(frozen=True)
class PrefixTrie:
    """The ``nodes`` of a trie and the terminal node of each conversation (``ends``).

    A node is keyed by ``conv_id``, its lowest member id, and ``depth``; it represents the first
    ``depth`` turns of that conversation. It has a ``parent_conv_id`` (null for the root, at depth
    0), ``n_convs`` members, ``n_children``, and ``n_leaves`` in its subtree. ``saved_tokens`` is
    the number of words saved in the subtree by storing each node's text once instead of per member.

    Each row of ``ends`` maps a ``member`` to the ``conv_id`` and ``depth`` of its terminal node. If
    ``single`` is true, that node has no other member.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    sketch_width: int = 1 << 26,
) -> PrefixTrie:
    """Build a prefix trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    ``turn`` may have any orderable type, and nulls sort first. A null role or text is treated as
    empty. Ties on ``turn`` are broken by role and text, and duplicate rows count as repeated turns.
    Rows with a null ``conv_id`` are dropped and extra columns are ignored. ``conversations`` may
    supply additional ids, which are members of the root even if they have no turns. With no
    conversations, the trie is empty. Words are split on ASCII whitespace, in texts of any length.

    ``sketch_width`` caps the sketch size. A smaller sketch prunes fewer prefixes but never changes
    the result.
    """
    prefixes = spool(prefix_digests(turns, conversations))
    flagged = spool(
        flag_unique_prefixes(prefixes, sketch_digests(prefixes, sketch_width))
    )
    branch_points = spool(_find_branch_points(flagged.filter("NOT single")))

    null_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in branch_points.schema[1:]
    }
    tails = flagged.filter("parent_single").withColumns(null_columns)
    heads = skew.lookup(
        flagged.filter("NOT parent_single"), branch_points, ["conv_id"], _TURN_KEY
    )
    tails = _node_contributions(tails)
    heads = spool(_node_contributions(heads))
    aggregated_nodes = (
        heads.filter("NOT single")
        .groupBy(_PREFIX_KEY)
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.min_by("parent_conv_id", "conv_id").alias("parent_conv_id"),
            *(F.sum(stat).alias(stat) for stat in _STAT_COLUMNS),
        )
    )
    columns = [*_TURN_KEY, "parent_conv_id", *_STAT_COLUMNS]
    contributions = tails.union(heads)
    end_key = ("end_owner AS conv_id", "depth")
    return PrefixTrie(
        contributions.filter("single")
        .select(columns)
        .union(spool(aggregated_nodes.select(columns))),
        contributions.filter("is_end").selectExpr(
            *end_key, "conv_id AS member", "single"
        ),
    )


def prefix_digests(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Compute a digest (``high``, ``low``) per ``conv_id`` and ``depth``, from 0 to ``length``.

    ``words`` is the word count of the prefix's last turn, and ``all_words`` that of the whole
    prefix. A digest is the XOR of one hash per turn and depth, so the chunks of a conversation can
    be aggregated independently.
    """
    hashes = _ordered_turns(turns).selectExpr(
        *_TURN_KEY,
        "xxhash64(depth, high, low) AS high",
        "xxhash64(low, high, depth) AS low",
        "words",
    )
    ids = hashes.filter("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.union(
            conversations.select(F.col("conv_id").cast("long")).dropna()
        ).distinct()
    hashes = hashes.union(ids.selectExpr("conv_id", "0L", "0L", "0L", "0L"))
    hashes = hashes.withColumn("stretch", F.expr(f"depth div {_TURNS_PER_CHUNK}"))

    aggs = F.expr("bit_xor(high)"), F.expr("bit_xor(low)"), F.sum("words")
    names = ("high", "low", "words")
    chunk_key = ["conv_id", "stretch"]
    conv_window = Window.partitionBy("conv_id")
    prior_chunks = conv_window.orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_offsets = (
        hashes.groupBy(chunk_key)
        .agg(
            *(agg.alias(name) for name, agg in zip(names, aggs)),
            F.max("depth").alias("last"),
        )
        .select(
            *chunk_key,
            *(
                F.zeroifnull(agg.over(prior_chunks)).alias(f"{name}_before")
                for name, agg in zip(names, aggs)
            ),
            F.max("last").over(conv_window).alias("length"),
        )
    )
    high, low, words = (
        agg.over(Window.partitionBy(chunk_key).orderBy("depth")) for agg in aggs
    )
    return hashes.join(chunk_offsets, chunk_key).select(
        *_TURN_KEY,
        "length",
        high.bitwiseXOR(F.col("high_before")).alias("high"),
        low.bitwiseXOR(F.col("low_before")).alias("low"),
        "words",
        (words + F.col("words_before")).alias("all_words"),
    )


def flag_unique_prefixes(prefixes: DataFrame, sketch: CountMinSketch) -> DataFrame:
    """Flag whether each prefix (``single``) and its parent (``parent_single``) are provably unique.

    Uniqueness propagates to the longer prefixes that directly follow in the same batch.
    """
    broadcast_sketch = broadcast_with_code(prefixes.sparkSession, sketch)

    def flag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv_id, depth, high, low = (
                batch[name].to_numpy() for name in ["conv_id", *_PREFIX_KEY]
            )
            follows_parent = np.r_[
                False, (conv_id[1:] == conv_id[:-1]) & (depth[1:] == depth[:-1] + 1)
            ]
            row_index = np.arange(len(batch))
            proven_unique = broadcast_sketch.value.proves_single(high, low)
            last_unique_index = np.maximum.accumulate(
                np.where(proven_unique, row_index, -1)
            )
            is_unique = last_unique_index >= np.maximum.accumulate(
                np.where(follows_parent, 0, row_index)
            )
            flagged = batch.append_column("single", pa.array(is_unique))
            yield flagged.append_column(
                "parent_single", pa.array(follows_parent & np.roll(is_unique, 1))
            )

    flag_columns = dict.fromkeys(["single", "parent_single"], F.lit(False))
    return prefixes.mapInArrow(flag_batches, prefixes.withColumns(flag_columns).schema)


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """Compute each turn's 1-based ``depth``, word count (``words``) and digest (``high``, ``low``).

    Text is shuffled only where it is needed to break a tie between different turns.
    """
    content_exprs = (
        f"make_valid_utf8(coalesce(string({name}), '')) AS {name}"
        for name in ("role", "text")
    )
    digest = F.expr("sha2(concat(octet_length(role), ':', role, text), 256)")
    turns = (
        turns.selectExpr(
            "bigint(conv_id) AS conv_id", "struct(turn) AS turn", *content_exprs
        )
        .filter("conv_id IS NOT NULL")
        .withColumn("digest", digest)
        .withColumns(
            {"high": F.xxhash64("digest"), "low": F.xxhash64(F.lit(1), "digest")}
        )
        .withColumn(
            "words", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
        )
        .drop("digest")
    )
    digests = spool(turns.drop("role", "text"))
    turn_key = ["conv_id", "turn"]
    ties = spool(
        digests.groupBy(turn_key)
        .agg(F.expr("min(high) <> max(high) AS tie"))
        .filter("tie")
    )
    order_by = ["turn"]
    if not ties.isEmpty():
        tied_turns = turns.join(ties, turn_key, "semi")
        order_by = ["turn", "role", "text"]
        digests = digests.join(ties, turn_key, "anti").unionByName(
            tied_turns, allowMissingColumns=True
        )
    return with_group_row_number(digests, ["conv_id"], order_by).withColumnRenamed(
        "position", "depth"
    )


def _find_branch_points(candidates: DataFrame) -> DataFrame:
    """Return the branch point (``fork``) and ``no_leaf`` flag of conversations that share a prefix.

    The branch point is the longest prefix shared with a lower ``conv_id``; ``owner`` is the lowest
    id with that prefix. ``no_leaf`` is true if another conversation extends this one, or if one
    with a lower id ends at the same node.
    """
    shared_prefixes = spool(
        candidates.groupBy(_PREFIX_KEY)
        .agg(
            *map(
                F.expr,
                ("min(conv_id) AS owner", "max(length) AS longest", "count(*) AS size"),
            )
        )
        .filter("size > 1")
    )
    return (
        skew.lookup(candidates, shared_prefixes, _PREFIX_KEY, _TURN_KEY, "inner")
        .groupBy("conv_id")
        .agg(
            F.expr(
                "max(if(owner < conv_id, struct(depth, all_words, owner), NULL)) AS fork"
            ),
            F.expr(
                "bool_or(depth = length AND (owner < conv_id OR longest > depth)) AS no_leaf"
            ),
        )
    )


def _node_contributions(prefixes: DataFrame) -> DataFrame:
    """Compute each conversation's contribution to the statistics of every node on its path.

    For a unique prefix, the contribution is already the complete node.
    """
    return prefixes.withColumn(
        "borrowed", F.coalesce("fork.depth", F.lit(-1))
    ).selectExpr(
        *("conv_id", *_PREFIX_KEY, "single"),
        "CASE depth WHEN 0 THEN NULL WHEN borrowed + 1 THEN fork.owner ELSE conv_id END"
        " AS parent_conv_id",
        "1L AS n_convs",
        "bigint(depth < length AND depth >= borrowed) AS n_children",
        "bigint(no_leaf IS NOT TRUE) AS n_leaves",
        "if(depth <= borrowed, fork.all_words - all_words + words, 0) AS saved_tokens",
        "depth = length AS is_end",
        "if(length = borrowed, fork.owner, conv_id) AS end_owner",
    )
