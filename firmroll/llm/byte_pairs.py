"""Byte-level BPE encoding from merge ranks, for text of any length and content."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from itertools import pairwise

import tiktoken

# Pre-tokenization pattern used by GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LONG_WHITESPACE_RUN = 50_000
# Whitespace as the split pattern defines it. Python matches four additional control characters.
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"


def build_bpe_encoder(ranks: Mapping[bytes, int]) -> Callable[[str], list[int]]:
    """Build a function that encodes text into exactly the token ids the vocabulary defines.

    The pattern's lookahead overflows the regex engine's stack on very long whitespace runs. The
    pattern splits such a run before its last character, so the text is pre-split at that position,
    and trailing whitespace is matched without a lookahead.
    """
    encoding = tiktoken.Encoding(
        "corpus",
        pat_str=rf"\s++$|{SPLIT_PATTERN}",
        mergeable_ranks=dict(ranks),
        special_tokens={},
    )
    long_run_re = re.compile(
        rf"(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}{{{_LONG_WHITESPACE_RUN},}}+(?!\Z)"
    )

    def encode(text: str) -> list[int]:
        runs = long_run_re.finditer(text) if len(text) > _LONG_WHITESPACE_RUN else ()
        tokens = []
        for start, end in pairwise([0, *(run.end() - 1 for run in runs), len(text)]):
            tokens += encoding.encode_ordinary(text[start:end])
        return tokens

    return encode
