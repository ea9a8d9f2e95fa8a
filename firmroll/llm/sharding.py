"""Sharding by balanced label propagation (Ugander and Backstrom, WSDM 2013).

Linked documents start out evenly distributed. In each iteration, a join finds the shard holding
most of each document's neighbours and proposes a move there. The proposals are aggregated into
buckets, and quotas accept the highest-gain buckets that keep every shard within capacity. Unlinked
documents do not affect the edge cut, so they are assigned last to balance the shard sizes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from firmroll.llm.corpus import select_texts, with_group_aggregates
from firmroll.operators.ordering import with_group_row_number
from firmroll.runtime import materialize, spool
from firmroll.settings import SHUFFLE_PARTITIONS

# Quotas need one row per (source, target, bucket): about a million rows at this shard count.
MAX_SHARDS = 256
_COST_CLASSES = 32
_TOTAL_BUCKETS_PER_CLASS = 4096


def shard_documents(
    documents: DataFrame,
    links: DataFrame | None = None,
    shards: int = 8,
    slack: float = 0.01,
    max_iterations: int = 10,
) -> DataFrame:
    """Assign documents to shards; return ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``links`` holds pairs of document ids as ``a`` and ``b``; by default, exact duplicates are
    linked. Duplicate links, self-loops and links with a null or unknown id are ignored. ``size`` is
    the text's length in UTF-8 bytes plus one for a separator. A shard exceeds the mean size by at
    most ``slack`` times that mean or by one document, so a group larger than a shard is split.
    ``slot`` is a contiguous 0-based index within the shard, in pseudorandom order. A null text is
    treated as empty. Null ids, duplicate rows, extra columns and empty tables follow the
    conventions of :mod:`firmroll.llm`.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be between 1 and {MAX_SHARDS}")
    metadata = spool(
        select_texts(documents).selectExpr(
            "doc_id",
            "octet_length(text) + 1L AS size",
            "crc32(binary(text)) AS text_crc32",
            "struct(xxhash64(text) AS first, xxhash64(1, text) AS second) AS content",
        )
    )
    edges = materialize(
        _symmetrize_links(_link_exact_duplicates(metadata) if links is None else links)
    )
    sizes = metadata.select("doc_id", "size")
    linked = materialize(sizes.join(edges, "doc_id", "semi"))
    unlinked = materialize(sizes.join(linked, "doc_id", "anti"))
    linked_size = _total_size(linked)
    unlinked_size = _total_size(unlinked)

    capacity = (1 + slack) * (linked_size + unlinked_size) / shards
    initial_assignments = materialize(
        _assign_shards_by_size(linked, [linked_size / shards] * shards)
    )
    assignments, loads = _propagate_labels(
        initial_assignments, edges, shards, capacity, max_iterations
    )
    assignments = materialize(
        assignments.unionByName(
            _assign_shards_by_size(
                unlinked, _water_fill_allocations(loads, unlinked_size)
            )
        )
    )
    numbered = with_group_row_number(
        assignments, ["shard"], [F.xxhash64("doc_id"), "doc_id"]
    )
    slots = numbered.selectExpr("doc_id", "shard", "position - 1 AS slot")
    return metadata.drop("content").join(slots, "doc_id")


def _link_exact_duplicates(metadata: DataFrame) -> DataFrame:
    """Link each duplicate to the lowest id with the same text, as all pairs would be quadratic."""
    duplicates = with_group_aggregates(
        metadata, ["content"], "min(doc_id) AS b", "count(*) AS n", having="n > 1"
    )
    return duplicates.selectExpr("doc_id AS a", "b")


def _symmetrize_links(links: DataFrame) -> DataFrame:
    edges = "array(struct(a AS doc_id, b AS neighbour), struct(b AS doc_id, a AS neighbour))"
    return links.filter("a <> b").selectExpr(f"inline({edges})").distinct()


def _total_size(df: DataFrame) -> int:
    return df.agg(F.sum("size")).first()[0] or 0


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    shards: int,
    capacity: float,
    max_iterations: int,
) -> tuple[DataFrame, list[int]]:
    """Return the assignments with the smallest edge cut found, along with their shard sizes."""
    best, idle_iterations = None, 0
    for iteration in range(max_iterations + 1):
        proposals = _propose_moves(assignments, edges, iteration)
        # Zero-gain moves can oscillate indefinitely, so disallow them in the last two iterations.
        is_eligible = F.col("gain") >= (1 if iteration >= max_iterations - 2 else 0)
        proposals = materialize(
            proposals.withColumn(
                "lot", F.when(is_eligible, _move_bucket(shards, iteration))
            )
        )
        buckets = (
            proposals.groupBy("shard", "target", "lot")
            .agg(F.sum("size").alias("size"), F.sum("cut").alias("cut"))
            .collect()
        )
        loads = [0] * shards
        for bucket in buckets:
            loads[bucket.shard] += bucket.size
        edge_cut = sum(bucket.cut for bucket in buckets)
        if best is None or edge_cut < best[0]:
            best = edge_cut, proposals.select("doc_id", "size", "shard"), loads

        quotas = _compute_move_quotas(
            (bucket for bucket in buckets if bucket.lot is not None), loads, capacity
        )
        idle_iterations = 0 if quotas else idle_iterations + 1
        if edge_cut == 0 or idle_iterations == 2:
            break
        quota_table = ",".join(
            str(quotas.get(divmod(pair_index, shards), -1))
            for pair_index in range(shards**2)
        )
        is_accepted = f"lot <= array({quota_table})[shard * {shards} + target]"
        assignments = proposals.selectExpr(
            "doc_id", "size", f"if({is_accepted}, target, shard) AS shard"
        )
    return best[1:]


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, iteration: int
) -> DataFrame:
    """Propose moving each document to the ``target`` shard that holds most of its neighbours.

    Each row also has the move's ``gain`` and the document's current number of ``cut`` edges.
    """
    neighbour_shards = assignments.selectExpr("doc_id AS neighbour", "shard")
    votes = edges.join(neighbour_shards, "neighbour").selectExpr(
        "doc_id", "shard", "1L AS votes"
    )
    # The document's own row identifies its current shard and supplies its size.
    vote_counts = (
        votes.unionByName(
            assignments.withColumn("votes", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("doc_id", "shard")
        .agg(F.sum("votes").alias("votes"), F.max("size").alias("size"))
    )
    # The allowed direction between any two shards alternates each iteration, so that two neighbours
    # never swap shards. Ties favour a shard in an allowed direction, even over the current shard:
    # such a move has zero gain, but lets an evenly split group converge on one shard.
    direction = f"if((here.shard + to.shard + {iteration}) % 2 = 0, 1, -1)"
    is_allowed = f"sign(to.shard - here.shard) = {direction}"
    tiebreaker = f"xxhash64(doc_id, to.shard, {iteration})"
    rank_key = f"to -> struct(to.votes, {is_allowed} AS is_open, {tiebreaker} AS luck, to.shard)"
    return (
        vote_counts.groupBy("doc_id")
        .agg(
            F.expr(
                "max(struct(size, shard, votes)) FILTER (WHERE size IS NOT NULL) AS here"
            ),
            F.expr("collect_list(struct(shard, votes)) AS options"),
            F.expr("sum(votes) AS degree"),
        )
        .filter("here IS NOT NULL")
        .withColumn("best", F.expr(f"array_max(transform(options, {rank_key}))"))
        .selectExpr(
            "doc_id",
            "here.size",
            "here.shard",
            "best.shard AS target",
            "if(best.is_open, best.votes - here.votes, NULL) AS gain",
            "degree - here.votes AS cut",
        )
    )


def _move_bucket(shards: int, iteration: int) -> Column:
    """Return the bucket of a proposed move. Lower buckets have a higher gain per byte."""
    n_buckets = max(_TOTAL_BUCKETS_PER_CLASS // shards**2, 1)
    log_cost = "if(gain > 0, greatest(int(log2(size / gain)) + 4, 0), NULL)"
    cost_class = f"least({log_cost}, {_COST_CLASSES - 1})"
    return F.expr(
        f"{cost_class} * {n_buckets} + pmod(xxhash64(doc_id, {iteration}), {n_buckets})"
    )


def _compute_move_quotas(
    buckets: Iterable[Row], loads: Sequence[int], capacity: float
) -> dict[tuple, int]:
    """Return the highest accepted bucket for each ``(shard, target)`` pair.

    All moves are accepted at first, so that opposing flows offset each other. The lowest-gain
    incoming moves of any shard over capacity are then reverted.
    """
    limits, loads = [max(load, capacity) for load in loads], list(loads)
    incoming = defaultdict(list)
    for bucket in sorted(buckets, key=lambda bucket: (bucket.lot, bucket.shard)):
        incoming[bucket.target].append(bucket)
        loads[bucket.shard] -= bucket.size
        loads[bucket.target] += bucket.size
    shards_to_check = set(incoming)
    while shards_to_check:
        shard = shards_to_check.pop()
        while loads[shard] > limits[shard]:
            bucket = incoming[shard].pop()
            loads[shard] -= bucket.size
            loads[bucket.shard] += bucket.size
            shards_to_check.add(bucket.shard)
    return {
        (bucket.shard, bucket.target): bucket.lot
        for accepted in incoming.values()
        for bucket in accepted
    }


def _water_fill_allocations(loads: Sequence[int], size: int) -> list[float]:
    """Allocate ``size`` across the shards by water-filling, starting with the least loaded."""
    level = min(
        (size + load) / count for count, load in enumerate(accumulate(sorted(loads)), 1)
    )
    return [max(level - load, 0) for load in loads]


def _assign_shards_by_size(df: DataFrame, target_sizes: Sequence[float]) -> DataFrame:
    """Range-partition documents by cumulative size into shards of the given target sizes."""
    boundaries = F.lit([float(end) for end in accumulate(target_sizes)])
    shard_index = F.size(
        F.filter(boundaries, lambda end: end <= F.expr("preceding + size / 2"))
    )
    shard = F.least(shard_index, F.lit(len(target_sizes) - 1)).alias("shard")
    return _with_preceding_size(df).select("doc_id", "size", shard)


def _with_preceding_size(df: DataFrame) -> DataFrame:
    """Add ``preceding``, the exclusive prefix sum of ``size`` in hashed id order.

    The hash space is split into equal ranges, a few per shuffle partition. Only the range totals
    pass through a single-partition window.
    """
    range_bits = (4 * SHUFFLE_PARTITIONS.of(df.sparkSession)).bit_length()
    sort_key = F.xxhash64(F.lit("pour"), "doc_id")
    size = F.col("size")
    df = df.withColumn("stretch", F.shiftright(sort_key, 64 - range_bits))
    offsets = (
        df.groupBy("stretch")
        .agg(F.sum(size).alias("size"))
        .select(
            "stretch",
            (F.sum(size).over(Window.orderBy("stretch")) - size).alias("offset"),
        )
    )
    range_window = Window.partitionBy("stretch").orderBy(sort_key, "doc_id")
    preceding = F.col("offset") + F.sum(size).over(range_window) - size
    return df.join(offsets, "stretch").withColumn("preceding", preceding)
