"""Align two tokenizations of the same text for cross-vocabulary distillation.

Two tokens are *linked* if their byte spans overlap. A *cut* is a token boundary shared by both
sides, and the tokens between two cuts form a *group*. Alignment is a two-pointer merge of sorted
token end offsets, vectorized with NumPy across all documents in a batch.

Tokens are several times larger than their text, so they are never stored or shuffled. The first
pass counts linked id pairs, and the second recomputes the alignment and looks up those counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.llm.corpus import (
    most_frequent,
    broadcast_with_code,
    materialize_scan,
    select_texts,
)
from firmroll.llm.token_pairs import TokenizerPair, Tokens
from firmroll.llm.words import slice_batches, positions_within_groups, run_starts

# Every word ends at a cut, so long documents can be split into independent lanes of this many
# words. Otherwise the batch would need one merge iteration per token of its longest document.
_WORDS_PER_LANE = 128
_BATCH_BYTES = 3 << 20
_MAX_PAIRS_PER_TASK = 1 << 21

# Two token ids and the document's index within its batch are packed into one long.
_BITS = 21
_MASK = (1 << _BITS) - 1
_PAIR = f"shiftleft(bigint(a_id), {_BITS}) + b_id AS pair"

# Separators that can follow a token id in the serialized groups.
_SEPARATORS = _NEXT_ID, _NEXT_SIDE, _NEXT_GROUP, _NOTHING = ",", "|", ";", ""


@dataclass(frozen=True)
class Alignment:
    """Tokenizations ``a`` and ``b`` of a document batch, and the ordered links between them.

    ``link_a`` and ``link_b`` hold each link's token indexes, and ``is_cut`` marks the last link of
    a group. The ``*_starts`` arrays hold each document's start offset, followed by the total count.
    """

    doc_ids: pa.Array
    a: Tokens
    b: Tokens
    link_a: np.ndarray
    link_b: np.ndarray
    is_cut: np.ndarray
    a_starts: np.ndarray
    b_starts: np.ndarray
    link_starts: np.ndarray

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return packed id pairs, document indexes and link counts, sorted by pair and document."""
        doc_indexes = np.repeat(np.arange(len(self.doc_ids)), np.diff(self.link_starts))
        keys = (
            self.a.ids[self.link_a].astype(np.int64) << _BITS | self.b.ids[self.link_b]
        )
        keys = np.sort(keys << _BITS | doc_indexes)
        starts = run_starts(keys)
        unique_keys = keys[starts]
        return (
            unique_keys >> _BITS,
            unique_keys & _MASK,
            np.diff(starts, append=len(keys)),
        )


def merge_token_offsets(
    a_ends: np.ndarray, b_ends: np.ndarray, lanes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ordered links as indexes into ``a_ends`` and ``b_ends``, with their cut flags.

    Each column of ``lanes`` holds the state of one merge: the A pointer, the B pointer and the A
    stop index. Each iteration links the current tokens in all lanes, advances the pointer whose
    token ends first (both on a tie), and drops finished lanes.
    """
    # The sum of the two pointers strictly increases, giving each link a unique, ordered slot.
    a_by_slot = np.full(len(a_ends) + len(b_ends), -1, np.int32)
    is_cut = np.zeros(len(a_by_slot), bool)
    state = lanes.astype(np.int64)
    while state.size:
        a, b, a_stop = state
        slots, end_diff = a + b, a_ends[a] - b_ends[b]
        a_by_slot[slots], is_cut[slots] = a, end_diff == 0
        a += end_diff <= 0
        b += end_diff >= 0
        if not (is_active := a < a_stop).all():
            state = state.compress(is_active, axis=1)
    slots = np.flatnonzero(a_by_slot >= 0)
    link_a = a_by_slot[slots]
    return link_a, slots - link_a, is_cut[slots]


def align_batch(batch: pa.RecordBatch, tokenizers: TokenizerPair) -> Alignment:
    """Tokenize and align a batch with ``doc_id`` and non-null ``text`` columns."""
    a, b, n_words = tokenizers.encoder.encode(batch["text"])
    bounds = np.append(
        np.flatnonzero(positions_within_groups(n_words) % _WORDS_PER_LANE == 0),
        n_words.sum(),
    )
    lanes = np.array(
        [a.firsts[bounds[:-1]], b.firsts[bounds[:-1]], a.firsts[bounds[1:]]]
    )
    links = merge_token_offsets(a.ends, b.ends, lanes)
    a_starts, b_starts = (side.firsts[np.r_[0, np.cumsum(n_words)]] for side in (a, b))
    link_starts = np.searchsorted(links[0], a_starts)
    return Alignment(batch["doc_id"], a, b, *links, a_starts, b_starts, link_starts)


def align_tokens(documents: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return each document's ``doc_id``, ``a_ids``, ``b_ids`` and the ``links`` between tokens.

    A link holds token indexes ``a`` and ``b``, and ``is_cut`` marks the last link of a group. Both
    tokenizers prepend a space and treat special token strings as plain text. A text yields no
    tokens if it is null or empty, or if either tokenization fails to round-trip. Null ids,
    duplicates, extra columns and empty input are handled as described in :mod:`firmroll.llm`.
    """

    def to_record_batches(alignments: Iterator[Alignment]) -> Iterator[pa.RecordBatch]:
        for aligned in alignments:
            link_counts = np.diff(aligned.link_starts)
            a = aligned.link_a - np.repeat(aligned.a_starts[:-1], link_counts)
            b = aligned.link_b - np.repeat(aligned.b_starts[:-1], link_counts)
            links = pa.record_batch(
                {"a": a, "b": b.astype(np.int32), "is_cut": aligned.is_cut}
            )
            yield pa.record_batch(
                {
                    "doc_id": aligned.doc_ids,
                    "a_ids": pa.ListArray.from_arrays(aligned.a_starts, aligned.a.ids),
                    "b_ids": pa.ListArray.from_arrays(aligned.b_starts, aligned.b.ids),
                    "links": pa.ListArray.from_arrays(
                        aligned.link_starts, links.to_struct_array()
                    ),
                }
            )

    id_fields = "doc_id long, a_ids array<int>, b_ids array<int>"
    schema = f"{id_fields}, links array<struct<a: int, b: int, is_cut: boolean>>"
    tokenizers_bc = broadcast_with_code(documents.sparkSession, tokenizers)
    return _map_aligned(
        select_texts(documents), tokenizers_bc, to_record_batches, schema
    )


@dataclass(frozen=True)
class CorpusAlignment:
    """Corpus-wide counts of linked token id pairs, and per-document alignment statistics.

    ``pairs`` has ``a_id``, ``b_id``, ``count`` (document frequency) and ``is_best``, which marks
    the pairs with the highest count for their ``a_id``, including ties.

    ``documents`` has ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links of best pairs), ``count_sum`` (pair counts summed over links) and ``groups``.
    """

    pairs: DataFrame
    documents: DataFrame


def align_corpus(
    documents: DataFrame,
    tokenizers: TokenizerPair,
    condense: Callable[[Column], Column] = lambda groups: groups,
    held_pairs: int = 1 << 21,
) -> CorpusAlignment:
    """Align documents as in :func:`align_tokens` and score each link by corpus-wide pair counts.

    Groups are serialized as ``a1,a2|b1;a3|b2,b3``, which is several times longer than the text, so
    ``condense`` can shorten them before they are stored. A document without tokens has empty groups
    and all-zero statistics. Counts for up to ``held_pairs`` frequent pairs are broadcast. The rest
    include no hot keys and are looked up with a join, so this limit never affects the result.
    """
    texts = select_texts(documents)
    tokenizers_bc = broadcast_with_code(documents.sparkSession, tokenizers)
    # Each window partition has at most one row per token id of B.
    max_count = F.max("count").over(Window.partitionBy("a_id"))
    pairs = materialize_scan(
        _map_aligned(texts, tokenizers_bc, _count_pairs, "pair long, count long")
        .groupBy(
            F.expr(f"int(pair >> {_BITS}) AS a_id"),
            F.expr(f"int(pair & {_MASK}) AS b_id"),
        )
        .agg(F.sum("count").alias("count"))
        .withColumn("is_best", F.col("count") == max_count)
    )
    top_pairs = (
        most_frequent(pairs, [], held_pairs)
        .selectExpr(_PAIR, "count", "is_best")
        .toArrow()
    )
    top_pairs_bc = broadcast_with_code(
        documents.sparkSession, top_pairs.sort_by("pair")
    )

    def compute_stats(alignments: Iterator[Alignment]) -> Iterator[pa.RecordBatch]:
        ids = range(tokenizers_bc.value.encoder.vocabulary)
        labels = pa.array(
            [f"{n}{sep}" for n in ids for sep in _SEPARATORS], pa.large_string()
        )
        for aligned in alignments:
            columns = {
                **_alignment_sizes(aligned),
                **_score_alignment(aligned, top_pairs_bc.value),
            }
            yield pa.record_batch(
                {**columns, "groups": _serialize_groups(aligned, labels)}
            )

    stat_columns = (
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
    )
    schema = ", ".join(f"{name} long" for name in stat_columns)
    schema += ", rare array<struct<pair: long, times: long>>, groups string"
    doc_stats = _map_aligned(texts, tokenizers_bc, compute_stats, schema)
    doc_stats = materialize_scan(
        doc_stats.withColumn("groups", condense(F.col("groups")))
    )
    rare_pair_scores = (
        doc_stats.selectExpr("doc_id", "inline(rare)")
        .join(pairs.selectExpr(_PAIR, "count", "is_best"), "pair")
        .groupBy("doc_id")
        .agg(
            F.expr(
                "struct(sum(times * int(is_best)) n_best, sum(times * count) count_sum) more"
            )
        )
    )
    totals = {
        name: F.col(name) + F.zeroifnull(f"more.{name}")
        for name in ("n_best", "count_sum")
    }
    scored_docs = doc_stats.join(rare_pair_scores, "doc_id", "left").withColumns(totals)
    return CorpusAlignment(pairs, scored_docs.select(*stat_columns, "groups"))


def _map_aligned(
    texts: DataFrame,
    tokenizers_bc: Broadcast,
    func: Callable[[Iterator[Alignment]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            align_batch(batch, tokenizers_bc.value)
            for batch in slice_batches(batches, _BATCH_BYTES)
        )

    return texts.mapInArrow(align_batches, schema)


def _count_pairs(alignments: Iterator[Alignment]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate document counts per ``pair`` across batches, flushing at the per-task limit."""
    pairs = counts = np.zeros(0, np.int64)
    for aligned in alignments:
        batch_pairs, _, _ = aligned.pairs()
        starts = run_starts(batch_pairs)
        pairs = np.concatenate([pairs, batch_pairs[starts]])
        counts = np.concatenate([counts, np.diff(starts, append=len(batch_pairs))])
        order = np.argsort(pairs, kind="stable")
        starts = run_starts(pairs[order])
        pairs = pairs[order[starts]]
        counts = np.add.reduceat(counts[order], starts)
        if len(pairs) > _MAX_PAIRS_PER_TASK:
            yield pa.record_batch({"pair": pairs, "count": counts})
            pairs, counts = pairs[:0], counts[:0]
    yield pa.record_batch({"pair": pairs, "count": counts})


def _alignment_sizes(aligned: Alignment) -> dict[str, object]:
    offsets = {
        "n_a": aligned.a_starts,
        "n_b": aligned.b_starts,
        "n_groups": np.searchsorted(
            np.flatnonzero(aligned.is_cut), aligned.link_starts
        ),
        "n_links": aligned.link_starts,
    }
    sizes = {name: np.diff(starts).astype(np.int64) for name, starts in offsets.items()}
    return {"doc_id": aligned.doc_ids, **sizes}


def _score_alignment(aligned: Alignment, top_pairs: pa.Table) -> dict[str, object]:
    """Compute per-document scores from ``top_pairs`` and return unmatched pairs as ``rare``."""
    pairs, doc_indexes, link_counts = aligned.pairs()
    pair_starts = run_starts(pairs)
    # Append a sentinel entry for pairs missing from the lookup table.
    keys, counts, is_best = (
        np.append(column.to_numpy(), 0) for column in top_pairs.columns
    )
    positions = np.searchsorted(keys[:-1], pairs[pair_starts])
    positions = np.where(
        keys[positions] == pairs[pair_starts], positions, len(top_pairs)
    )
    positions = np.repeat(positions, np.diff(pair_starts, append=len(pairs)))
    n_best, count_sum = np.zeros((2, len(aligned.doc_ids)), np.int64)
    np.add.at(n_best, doc_indexes, link_counts * is_best[positions])
    np.add.at(count_sum, doc_indexes, link_counts * counts[positions])

    misses = np.flatnonzero(positions == len(top_pairs))
    misses = misses[np.argsort(doc_indexes[misses])]
    entries = pa.record_batch(
        {"pair": pairs[misses], "times": link_counts[misses]}
    ).to_struct_array()
    doc_starts = np.searchsorted(
        doc_indexes[misses], np.arange(len(aligned.doc_ids) + 1)
    )
    rare_pairs = pa.ListArray.from_arrays(doc_starts, entries)
    return {"n_best": n_best, "count_sum": count_sum, "rare": rare_pairs}


def _serialize_groups(aligned: Alignment, labels: pa.Array) -> pa.Array:
    """Serialize each document's groups using ``labels``, a lookup of all id + separator strings."""
    a_stops = aligned.link_a[aligned.is_cut] + 1
    b_stops = aligned.link_b[aligned.is_cut] + 1
    a_sizes = np.diff(a_stops, prepend=0)
    b_sizes = np.diff(b_stops, prepend=0)
    is_b = np.repeat(
        np.tile([False, True], len(a_sizes)), np.c_[a_sizes, b_sizes].ravel()
    )
    token_ids = np.empty(len(is_b), np.int32)
    token_ids[np.flatnonzero(~is_b)], token_ids[np.flatnonzero(is_b)] = (
        aligned.a.ids,
        aligned.b.ids,
    )
    separator_ids = np.full(len(is_b), _SEPARATORS.index(_NEXT_ID), np.int32)
    starts = aligned.a_starts + aligned.b_starts
    separator_ids[a_stops + b_stops - b_sizes - 1] = _SEPARATORS.index(_NEXT_SIDE)
    separator_ids[a_stops + b_stops - 1] = _SEPARATORS.index(_NEXT_GROUP)
    separator_ids[starts[starts > 0] - 1] = _SEPARATORS.index(_NOTHING)

    _, offsets, data = labels.take(
        token_ids * len(_SEPARATORS) + separator_ids
    ).buffers()
    buffers = [None, pa.py_buffer(np.frombuffer(offsets, np.int64)[starts]), data]
    return pa.Array.from_buffers(pa.large_string(), len(starts) - 1, buffers).cast(
        pa.string()
    )
