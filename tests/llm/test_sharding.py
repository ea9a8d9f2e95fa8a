"""Label propagation co-locates linked documents while keeping shards balanced."""

import random
from collections import Counter
from itertools import permutations, product

import pytest
from pyspark.sql import Row

from firmroll.llm import sharding
from firmroll.llm.sharding import shard_documents
from tests.llm.corpora import by_id, documents, prose


def get_shard_sizes(assignments):
    sizes = Counter()
    for row in assignments.values():
        sizes[row.shard] += row.size
    return sizes


def test_colocates_communities_when_all_shards_are_full(spark):
    rng = random.Random(1)
    texts = [prose(seed, rng.randint(5, 15)) for seed in range(1200)]
    links = [
        (a, a // 12 * 12 + rng.randrange(12)) for a in range(1200) for _ in range(4)
    ]
    degenerate_links = [(1, None), (1, 1), (1, 99_999), links[0]]
    graph = spark.createDataFrame(links + degenerate_links, "a long, b long")

    def compute_edge_cut_ratio(sweeps):
        assignments = by_id(
            shard_documents(documents(spark, texts), graph, 4, 0.03, sweeps)
        )
        sizes = get_shard_sizes(assignments)
        assert (
            len(assignments) == 1200 and max(sizes.values()) <= 1.03 * sizes.total() / 4
        )
        return sum(
            assignments[a].shard != assignments[b].shard for a, b in links
        ) / len(links)

    assert compute_edge_cut_ratio(sweeps=0) > 0.6
    assert compute_edge_cut_ratio(sweeps=6) < 0.1


def test_duplicates_share_a_shard_unless_they_exceed_capacity(spark):
    hot_texts = [prose("hot", 10)] * 1000
    texts = hot_texts + [prose(seed % 100, 10) for seed in range(300)]
    texts += [prose(seed, 10) for seed in range(100, 1800)]
    assignments = by_id(shard_documents(documents(spark, texts)))
    sizes = get_shard_sizes(assignments)
    assert max(sizes.values()) <= 1.01 * sizes.total() / 8 and len(sizes) == 8
    assert min(sizes.values()) >= 0.98 * sizes.total() / 8
    shard_sets = [
        {assignments[1000 + i + j].shard for j in (0, 100, 200)} for i in range(100)
    ]
    assert sum(len(shards) == 1 for shards in shard_sets) >= 90


def test_rejects_invalid_shard_count(spark):
    with pytest.raises(ValueError, match="number of shards"):
        shard_documents(documents(spark, []), shards=0)


@pytest.mark.parametrize("sweep", [0, 1])
def test_proposed_moves_match_reference_neighbour_counts(spark, sweep):
    rng = random.Random(sweep)
    doc_shards = [rng.randrange(4) for _ in range(150)]
    links = [rng.sample(range(150), 2) for _ in range(300)]
    edges = {edge for a, b in links for edge in ((a, b), (b, a))}
    rows = [
        Row(doc_id=doc_id, size=9, shard=shard)
        for doc_id, shard in enumerate(doc_shards)
    ]
    graph = spark.createDataFrame([*edges], "doc_id long, neighbour long")
    moves = by_id(sharding._propose_moves(spark.createDataFrame(rows), graph, sweep))

    for doc_id, src in enumerate(doc_shards):
        votes, move = (
            Counter(doc_shards[b] for a, b in edges if a == doc_id),
            moves[doc_id],
        )
        best = {
            dst for dst in {src, *votes} if votes[dst] == max(votes.values(), default=0)
        }
        eligible = {
            dst for dst in best - {src} if (dst > src) == ((src + dst + sweep) % 2 == 0)
        }
        assert move.target in (eligible or best)
        assert move.gain == (votes[move.target] - votes[src] if eligible else None)
        assert (move.shard, move.cut) == (src, votes.total() - votes[src])


def test_move_quotas_match_exhaustive_search_optimum():
    for seed in range(200):
        rng = random.Random(seed)
        routes = rng.sample([*product(range(3), permutations(range(3), 2))], 8)
        batches = [
            Row(lot=n, shard=a, target=b, size=rng.randint(1, 9))
            for n, (a, b) in routes
        ]
        loads, capacity = [rng.randint(55, 63) for _ in range(3)], 61
        queues = [
            sorted(batch for batch in batches if batch.target == shard)
            for shard in range(3)
        ]
        feasible = []
        for lengths in product(*(range(len(queue) + 1) for queue in queues)):
            moved = [
                batch
                for queue, length in zip(queues, lengths)
                for batch in queue[:length]
            ]
            deltas = Counter()
            for batch in moved:
                deltas.update({batch.target: batch.size, batch.shard: -batch.size})
            if all(
                deltas[shard] <= max(capacity - load, 0)
                for shard, load in enumerate(loads)
            ):
                feasible.append(moved)
        expected = {
            (batch.shard, batch.target): batch.lot for batch in max(feasible, key=len)
        }
        assert sharding._compute_move_quotas(batches, loads, capacity) == expected
