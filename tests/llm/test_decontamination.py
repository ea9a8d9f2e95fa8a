"""Test greedy string tiling, both in isolation and after the candidate join on seed n-grams."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from firmroll.llm.decontamination import find_contamination
from firmroll.llm.tiling import greedy_tiles
from tests.llm import brute_force
from tests.llm.corpora import by_id, documents, prose

TOKENS = st.lists(st.integers(-1, 1), max_size=40)


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


@settings(max_examples=300, deadline=None)
@given(TOKENS, TOKENS, st.integers(1, 5))
def test_rolling_hash_tiling_matches_brute_force(item, document, min_match):
    actual = greedy_tiles(item, dict(enumerate(document)), min_match)
    assert sorted(actual) == brute_force.tiles(item, document, min_match)


def test_seed_join_finds_all_pairs_when_items_share_phrases(spark, like_a_cluster):
    rng = random.Random(0)
    template = "which of the following is true".split()
    items = [
        template * (n % 2) + rng.choices("abcd", k=rng.randint(0, 25))
        for n in range(30)
    ]
    texts = [
        rng.choices("abcd", k=rng.randint(0, 50)) + template * (n % 3)
        for n in range(60)
    ]
    expected = set()
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = brute_force.tiles(item, text, 4)
            min_matched_tokens = max(math.ceil(len(item) / 2), min(len(item), 8), 1)
            if sum(tile[2] for tile in tiles) >= min_matched_tokens:
                expected.add((doc_id, item_id, tuple(tiles)))
    corpus_df = documents(spark, [" ".join(text) for text in texts])
    actual = find_contamination(
        corpus_df, benchmark(spark, map(" ".join, items))
    ).collect()
    assert {
        (row.doc_id, row.item_id, tuple(map(tuple, row.tiles))) for row in actual
    } == expected
    assert 50 < len(expected) == len(actual) < 900


def test_detects_reordered_and_reformatted_passages_but_not_fragments(spark):
    words = [f"wört{n}" for n in range(40)]
    sentences = [" ".join(words[i : i + 5]) for i in range(0, 40, 5)]
    texts = [
        f" {prose(1, 9)}. ".join(reversed(sentences)),
        "“" + ", ".join(words).upper() + "”",
        " ".join(words[:20]),
        "答案：北京是中国的首都城市。",
        " ".join(words[:19]),
        " ".join(sentences[:2] * 10),
        " ".join(reversed(words)),
        prose(2, 500),
    ]
    items_df = benchmark(spark, [" ".join(words), "北京是中国的首都城市"])
    actual = by_id(find_contamination(documents(spark, texts), items_df))
    assert {
        doc_id: (row.coverage, len(row.tiles)) for doc_id, row in actual.items()
    } == {
        0: (1, 8),
        1: (1, 1),
        2: (0.5, 1),
        3: (1, 1),
    }
