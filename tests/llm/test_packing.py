"""Test best-fit bin packing with multiple capacities, and sequence assembly."""

import base64
import json
import os
import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from firmroll.llm import packing
from tests.llm.corpora import documents, prose

COSTS = {4: 6, 8: 9, 16: 20}


@given(st.lists(st.integers(1, 16)))
def test_items_are_contiguous_and_bins_use_cheapest_sufficient_capacity(sizes):
    sizes.sort(reverse=True)
    bins, offsets, capacities = packing.pack_best_fit(sizes, COSTS)
    loads = Counter()
    for size, bin_id, offset in zip(sizes, bins, offsets, strict=True):
        assert offset == loads[bin_id]
        loads[bin_id] += size
    assert capacities == [
        min(c for c in COSTS if c >= loads[i]) for i in range(len(loads))
    ]


@given(
    st.lists(st.integers(1, 16)),
    st.dictionaries(st.integers(1, 30), st.integers(1, 40)),
)
def test_bin_assignment_matches_linear_scan(sizes, costs):
    sizes, costs, free_space, bin_ids = (
        sorted(sizes, reverse=True),
        {16: 20, **costs},
        [],
        [],
    )
    for i, size in enumerate(sizes):
        if max(free_space, default=0) < size:
            candidates = sorted(capacity for capacity in costs if capacity >= size)
            free_space.append(
                min(candidates, key=lambda c: costs[c] / min(c, sum(sizes[i:])))
            )
        bin_ids.append(
            free_space.index(min(space for space in free_space if space >= size))
        )
        free_space[bin_ids[-1]] -= size
    assert packing.pack_best_fit(sizes, costs)[0] == bin_ids


def test_encoder_matches_reference_tokenizer_on_long_runs():
    reference = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    minified = json.dumps(
        [{"id": n, "name": "item"} for n in range(500)], separators=(",", ":")
    )
    base64_text = base64.b64encode(random.Random(0).randbytes(9000)).decode()
    whitespace_text = (
        "a" + "\n" * 1_100_000 + "'s" + " \n" * 30_000 + "\x1c" + "\n" * 60_001
    )
    encode = packing.Tokenizer.load().encoder()
    for text in (minified, base64_text, "ab" * 5001 + "7" * 3001, whitespace_text):
        assert encode(text)[:-1] == reference.encode(text).ids


def test_uses_best_fitting_bin_and_opens_cheapest_new_bin():
    # Size 10 needs the largest bin. Size 7 opens the cheapest bin per token, and size 1 fills it.
    assert packing.pack_best_fit([10, 7, 3, 1], COSTS) == (
        [0, 1, 0, 1],
        [0, 0, 10, 7],
        [16, 8],
    )
    # If large bins cost less per token, they are opened while enough tokens remain to fill them.
    assert packing.pack_best_fit([4] * 5, {4: 6, 16: 10})[2] == [16, 4]
    # Large bins that receive no further items are downsized.
    assert packing.pack_best_fit([9, 9], {10: 9, 16: 10})[2] == [10, 10]


def test_grouped_packing_has_high_utilization_and_costs_less_than_fixed_length(spark):
    rng = random.Random(0)
    lengths = [min(int(rng.lognormvariate(6, 1)) + 1, 8192) for _ in range(4000)] + [
        300
    ] * 2000
    lengths_df = spark.createDataFrame(
        list(enumerate(lengths)), "doc_id long, length long"
    )
    packed_df = packing.pack_lengths(lengths_df, pieces_per_group=1000)
    capacities = dict(packed_df.select("sequence_id", "capacity").collect()).values()
    assert sum(lengths) / sum(capacities) > 0.98
    ideal_fixed_length_cost = sum(lengths) / 8192 * packing.COSTS[8192]
    assert sum(map(packing.COSTS.get, capacities)) < ideal_fixed_length_cost
    repacked_df = packing.pack_lengths(lengths_df.repartition(7), pieces_per_group=1000)
    assert sorted(repacked_df.collect()) == sorted(packed_df.collect())


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [prose(seed, seed * 3, "ru") for seed in range(30)]
    texts += ["<|endoftext|>", " " * 5000, None]
    tokenizer = packing.Tokenizer.load()
    corpus_df = documents(spark, texts)
    pieces_df = packing.pack_documents(
        corpus_df, tokenizer, {32: 40, 64: 70, 128: 150}, 20
    ).cache()
    sequences = packing.assemble_sequences(corpus_df, pieces_df, tokenizer).collect()
    assert all(len(row.tokens) <= row.capacity for row in sequences)
    tokens = {row.sequence_id: row.tokens for row in sequences}
    restored = [[] for _ in texts]
    for piece in sorted(pieces_df.collect()):
        assert piece.token_start == len(restored[piece.doc_id]) == 128 * piece.piece
        restored[piece.doc_id] += tokens[piece.sequence_id][piece.offset :][
            : piece.n_tokens
        ]
    encode = tokenizer.encoder()
    assert restored == [encode(text or "") for text in texts]
    assert sum(map(len, restored)) == sum(map(len, tokens.values()))
    assert all(document.index(50_256) == len(document) - 1 for document in restored)
