"""Test vectorized word-level token alignment against a reference that encodes whole texts."""

import json
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmroll.llm import alignment, token_pairs
from tests.helpers import assert_same_rows
from tests.llm.brute_force import ReferenceAligner
from tests.llm.corpora import documents, prose

TEXT_FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\x00\x1c\x85\xa0\u1680\u2003\u3000\ufeff",
    "'s",
    "'",
    "the",
    "12",
    ".",
]
TEXT_FRAGMENTS += [
    "é",
    "日本",
    "😀",
    "«",
    "—",
    "<|endoftext|>",
    "<s>",
    "<unk>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def pair():
    return token_pairs.TokenizerPair.load()


@pytest.fixture(scope="module")
def plain(pair):
    return ReferenceAligner(pair)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(300)
    ]
    edge_cases = [
        None,
        "",
        " ",
        "a ▁ b",
        " " * 3000,
        "x7" * 3000,
        prose(1, 5000, "ru"),
        *[prose(2)] * 3,
    ]
    return random_texts + edge_cases


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_align_batch_matches_reference(pair, plain, batch):
    record_batch = pa.record_batch({"doc_id": range(len(batch)), "text": batch})
    aligned = alignment.align_batch(record_batch, pair)
    a, b, links = [], [], []
    for doc_a, doc_b, doc_links in map(plain.align, batch):
        links += [(len(a) + i, len(b) + j, is_cut) for i, j, is_cut in doc_links]
        a, b = a + doc_a, b + doc_b
    assert (aligned.a.ids.tolist(), aligned.b.ids.tolist()) == (a, b)
    assert list(zip(aligned.link_a, aligned.link_b, aligned.is_cut)) == links


def test_bpe_ranks_match_reference_on_full_vocabulary_and_common_characters(
    pair, plain
):
    entries = plain.a.decode_batch([[token] for token in range(50_256)])
    char_cases = [
        f"a{c}'s 1{c}1" for c in map(chr, [*range(0x21, 0x600), *range(0x2000, 0x2030)])
    ]
    text = " ".join(
        [*entries, *(f"1{entry}" for entry in entries), *char_cases]
    ).replace("▁", "")
    a, _, _ = pair.encoder.encode(pa.array([text]))
    assert a.ids.tolist() == plain.a.encode(f" {text}", add_special_tokens=False).ids


def test_word_cache_eviction_does_not_change_tokens(pair, plain, monkeypatch):
    monkeypatch.setattr(token_pairs, "_WORDS_REMEMBERED", 50)
    encoder = token_pairs.PairEncoder(pair)
    for text in (prose(seed % 4) for seed in range(9)):
        a, b, _ = encoder.encode(pa.array([text]))
        assert (a.ids.tolist(), b.ids.tolist()) == plain.align(text)[:2]


def test_merge_token_offsets_handles_lanes_of_unequal_length():
    # The first lane aligns tokens "ab" "c" with "a" "bc"; the second aligns "d" with "d".
    lanes = np.array([[0, 2], [0, 2], [2, 3]])
    links = alignment.merge_token_offsets(
        np.array([2, 3, 4]), np.array([1, 3, 4]), lanes
    )
    assert list(zip(*links)) == [
        (0, 0, False),
        (0, 1, False),
        (1, 1, True),
        (2, 2, True),
    ]


def test_align_tokens_returns_ids_and_links_per_document(spark, pair, plain, texts):
    expected = [(doc_id, *plain.align(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(alignment.align_tokens(documents(spark, texts), pair), expected)


@pytest.mark.parametrize(
    "held_pairs", [1 << 20, 40, 0], ids=["all held", "some held", "none held"]
)
def test_link_weights_use_corpus_wide_counts(
    spark, configure, pair, plain, texts, held_pairs
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    aligned = alignment.align_corpus(
        documents(spark, texts), pair, held_pairs=held_pairs
    )
    expected = plain.figures(dict(enumerate(texts)))
    assert_same_rows(
        aligned.documents, [(doc_id, *row) for doc_id, row in expected.items()]
    )


def test_corpus_without_tokens_returns_zero_counts(spark, pair):
    aligned = alignment.align_corpus(documents(spark, [None, "", "▁"]), pair)
    assert_same_rows(aligned.documents, [(doc_id, *[0] * 6, "") for doc_id in range(3)])


def test_rejects_tokenizer_with_normalizer(pair):
    lowercase_config = json.dumps(
        {**json.loads(pair.byte_level), "normalizer": {"type": "Lowercase"}}
    )
    with pytest.raises(ValueError, match="plain byte-level"):
        token_pairs.PairEncoder(replace(pair, byte_level=lowercase_config))
