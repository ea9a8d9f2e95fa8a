"""Property-based tests for word hashing and Arrow batch slicing."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from firmroll.llm.words import WordHashes, slice_batches
from tests.llm import brute_force

TEXT_FRAGMENTS = st.sampled_from([*"ab \n\t\x00\x1c\x85é😀", "abcdefgh", "a" * 7])
TEXTS = st.lists(st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), min_size=1)


@given(TEXTS)
def test_words_map_to_hashes_one_to_one(texts):
    hashes_per_text = WordHashes.between_spaces(pa.array(texts)).per_text()
    pairs = {
        pair
        for text, hashes in zip(texts, hashes_per_text, strict=True)
        for pair in zip(brute_force.split_words(text), hashes, strict=True)
    }
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


@given(TEXTS, st.integers(1, 500))
def test_slice_batches_preserves_rows_and_order(texts, size):
    batch = pa.record_batch({"text": texts})
    slices = slice_batches([batch.slice(0, 0), batch], size)
    assert [text for part in slices for text in part["text"].to_pylist()] == texts
