"""Turning a batch of texts into arrays of 64-bit word hashes, inside a task."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier without pattern: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_NOT_WHITE_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class WordHashes:
    """The words of some texts, end to end: their ``hashes``, and the ``counts`` per text."""

    hashes: np.ndarray
    counts: np.ndarray

    @staticmethod
    def between_spaces(texts: pa.Array) -> WordHashes:
        """Words as they stand between ASCII white space, with their case and punctuation."""
        return _hash_tokens(texts, _NOT_WHITE_SPACE)

    @staticmethod
    def folded(texts: pa.Array) -> WordHashes:
        """Runs of letters and digits in lower case. Each Chinese or Japanese sign is a word."""
        texts = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
        )
        texts = pc.replace_substring_regex(
            texts, r"([\p{Han}\p{Hiragana}\p{Katakana}])", r" \1 "
        )
        return _hash_tokens(texts, _ALPHANUMERIC)

    def per_text(self) -> list[np.ndarray]:
        """The hashes, cut into one array per text."""
        return np.split(self.hashes, np.cumsum(self.counts)[:-1])


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches to about ``size`` bytes of ``text``, which bounds the arrays made from them."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _BYTES_PER_ROW
        )
        starts = run_starts(np.cumsum(lengths) // size)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values: the finaliser of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    windows = hashes[:count]
    for offset in range(1, width):
        windows = windows * GOLDEN_GAMMA + hashes[offset : offset + count]
    return mix64(windows)


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(first)


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of some consecutive groups with these sizes."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _hash_tokens(texts: pa.Array, in_word: bytes) -> WordHashes:
    """Hash the runs of the bytes that ``in_word`` marks, eight bytes at a time."""
    pieces = texts.cast(pa.large_binary()).to_pylist()
    data = b" ".join([b"", *pieces, b" " * 8])
    edges = run_starts(np.frombuffer(data.translate(in_word), np.uint8))
    starts = edges[1::2]
    lengths = edges[2::2] - edges[1::2]
    text_ends = np.cumsum([len(piece) + 1 for piece in pieces])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    eight_bytes_at = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def piece_hashes(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        bytes_left = bytes_left.astype(np.uint64)
        own_bytes = eight_bytes_at[positions] << (64 - 8 * np.minimum(bytes_left, 8))
        return mix64(own_bytes + bytes_left * GOLDEN_GAMMA)

    hashes = piece_hashes(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    further_pieces = (lengths[long] - 1) // 8
    word = np.repeat(long, further_pieces)
    offset = 8 + 8 * positions_within_groups(further_pieces)
    np.add.at(hashes, word, piece_hashes(starts[word] + offset, lengths[word] - offset))
    return WordHashes(hashes, counts)
