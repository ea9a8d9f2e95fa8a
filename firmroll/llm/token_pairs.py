"""Batch tokenization with two tokenizers at once, within a Spark task.

Neither tokenizer produces a token that spans a single space followed by a visible character.
Texts are split into words at those spaces, and only words missing from the cache are encoded.
This gives exactly the same tokens as encoding the full text, at a fraction of the cost.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from firmroll.llm.byte_pairs import build_bpe_encoder

_SPACE, _PIECE_SPACE = ord(" "), "▁"
# These bytes never start a whitespace character, whether ASCII or Unicode.
_IS_VISIBLE_START_BYTE = np.array(
    [b > _SPACE and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)]
)

# A simple word is safe to concatenate with any other. It uses only long-established alphabets and
# punctuation, so all libraries agree on which of its characters are letters.
_STABLE_CHARACTER_RANGES = r"!-~\x{A1}-\x{52F}\x{2010}-\x{2027}"
_SIMPLE_WORD_PATTERN = (
    rf"^ [{_STABLE_CHARACTER_RANGES}][\n{_STABLE_CHARACTER_RANGES}]*$"
)

_WORDS_REMEMBERED = 1 << 20
_WORDS_PER_CALL = 32
_ID_LIST_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class Tokens:
    """The flattened output of one tokenizer for a sequence of words.

    ``ids`` holds the token ids and ``ends`` their end byte offsets in the concatenated words.
    ``firsts`` holds the index of each word's first token, followed by the total token count.
    """

    ids: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


@dataclass(frozen=True, repr=False)
class TokenizerPair:
    """Two serialized tokenizers: A (byte-level BPE from ``tokenizers``) and B (SentencePiece)."""

    byte_level: str
    piece_model: bytes

    @staticmethod
    def load(
        byte_level: str | None = None, piece_model: str | None = None
    ) -> TokenizerPair:
        """Load both tokenizers from the given paths, defaulting to files in ``$TOKENIZER_DIR``."""
        byte_level = byte_level or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
        piece_model = (
            piece_model or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
        )
        return TokenizerPair(
            Path(byte_level).read_text("utf-8"), Path(piece_model).read_bytes()
        )

    @property
    def encoder(self) -> PairEncoder:
        """The lazily created encoder, reused by all tasks in this process."""
        if "_encoder" not in vars(self):
            vars(self)["_encoder"] = PairEncoder(self)
        return self._encoder

    def __reduce__(self) -> tuple:
        return type(self), (self.byte_level, self.piece_model)


class PairEncoder:
    """Encodes text with both tokenizers of a pair, using a bounded per-word token cache."""

    def __init__(self, pair: TokenizerPair) -> None:
        # Spark already runs one task per core, so disable the library's own threading.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = tokenizers.Tokenizer.from_str(pair.byte_level)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pair.piece_model)
        bpe_tokens = [
            self._a.id_to_token(token_id)
            for token_id in range(self._a.get_vocab_size())
        ]
        pieces = self._b.id_to_piece(list(range(self._b.get_piece_size())))
        config = json.loads(pair.byte_level)
        _require_word_boundaries(config, bpe_tokens, pieces)
        self._a_by_ranks = build_bpe_encoder(_build_merge_ranks(config["model"]))
        self.vocabulary = max(len(bpe_tokens), len(pieces))
        self._b_bytes = pa.array(map(_piece_bytes, pieces), pa.binary())
        # A byte-level token has one character per byte.
        self._lengths = {
            "a": np.array([*map(len, bpe_tokens)], np.int32),
            "b": pc.binary_length(self._b_bytes).to_numpy(),
        }
        self._known = pa.schema(
            {"word": pa.binary(), "a": _ID_LIST_TYPE, "b": _ID_LIST_TYPE}
        ).empty_table()

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens, np.ndarray]:
        """Encode each text with a leading space; return A's tokens, B's tokens and word counts.

        A text has no words if it is empty or does not round-trip through B. A always round-trips.
        """
        words, word_counts = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        word_tokens = self._look_up(dict_encoded.dictionary)
        word_indices, text_indices = dict_encoded.indices.to_numpy(), np.repeat(
            np.arange(len(texts)), word_counts
        )
        if word_tokens["b"].null_count:
            word_counts[
                text_indices[word_tokens["b"].is_null().to_numpy()[word_indices]]
            ] = 0
            word_indices = word_indices[word_counts[text_indices] > 0]

        def gather_tokens(tokenizer_key: str) -> Tokens:
            id_lists = word_tokens[tokenizer_key].combine_chunks().take(word_indices)
            ids = id_lists.flatten().to_numpy()
            ends = np.cumsum(self._lengths[tokenizer_key].take(ids), dtype=np.int32)
            return Tokens(ids, ends, id_lists.offsets.to_numpy())

        return gather_tokens("a"), gather_tokens("b"), word_counts

    def _look_up(self, words: pa.Array) -> pa.Table:
        """Return the token ids of distinct words, encoding and caching any cache misses.

        Frequent words are cached early, so a full cache evicts its newer half.
        """
        if len(self._known) > _WORDS_REMEMBERED:
            self._known = self._known.slice(0, _WORDS_REMEMBERED // 2)
        word_indices = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        cache_rows = np.full(len(words), -1)
        cache_rows[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)
        misses = np.flatnonzero(cache_rows < 0)
        is_simple = np.array(
            pc.match_substring_regex(
                words.take(misses).cast(pa.string()), _SIMPLE_WORD_PATTERN
            )
        )
        for indices, tokenize in (
            (misses[is_simple], self._in_runs),
            (misses[~is_simple], self._singly),
        ):
            if len(indices):
                cache_rows[indices] = len(self._known) + np.arange(len(indices))
                self._known = pa.concat_tables(
                    [self._known, tokenize(words.take(indices))]
                )
        return self._known.select(["a", "b"]).take(cache_rows)

    def _singly(self, words: pa.Array) -> pa.Table:
        """Encode each ``word`` separately into the token id columns ``a`` and ``b``.

        ``b`` is null if its tokens do not decode back to the word.
        """
        texts = words.cast(pa.string()).to_pylist()
        a_ids = [
            encoding.ids
            for encoding in self._a.encode_batch_fast(texts, add_special_tokens=False)
        ]
        b_ids = pa.array(
            self._b.encode([text[1:] for text in texts], num_threads=1), _ID_LIST_TYPE
        )
        decoded = pa.ListArray.from_arrays(
            b_ids.offsets, self._b_bytes.take(b_ids.values)
        )
        b_ids = pc.if_else(pc.equal(pc.binary_join(decoded, b""), words), b_ids, None)
        return pa.table(
            {"word": words, "a": pa.array(a_ids, _ID_LIST_TYPE), "b": b_ids}
        )

    def _in_runs(self, words: pa.Array) -> pa.Table:
        """Like ``_singly``, but encode simple words in chunks, using A's faster rank table."""
        offsets = np.r_[0, np.cumsum(pc.binary_length(words).to_numpy())]
        data = words.buffers()[2]
        chunk_offsets = np.r_[offsets[:-1:_WORDS_PER_CALL], offsets[-1]]
        chunks = _to_binary_array(data, chunk_offsets).cast(pa.string()).to_pylist()
        encodings = map(self._a_by_ranks, chunks), self._b.encode(
            [chunk[1:] for chunk in chunks], num_threads=1
        )
        a_ids, b_ids = (
            np.fromiter(chain.from_iterable(id_lists), np.int32)
            for id_lists in encodings
        )
        if self._b_bytes.take(b_ids).buffers()[2] != data:
            return self._singly(words)

        def group_by_word(tokenizer_key: str, ids: np.ndarray) -> pa.Array:
            ends = np.cumsum(self._lengths[tokenizer_key][ids])
            return pa.ListArray.from_arrays(
                np.searchsorted(ends, offsets, side="right"), ids
            )

        return pa.table(
            {
                "word": words,
                "a": group_by_word("a", a_ids),
                "b": group_by_word("b", b_ids),
            }
        )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prefix each non-empty text with a space and split it into words.

    Return the words, each with its leading space, and the word count of each text.
    """
    prefixed = [
        b" " + text if text else b""
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    data = b"".join(prefixed)
    byte_values = np.frombuffer(data, np.uint8)
    text_starts = np.cumsum([0, *map(len, prefixed)])
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-2] = (
        (byte_values[1:-1] == _SPACE)
        & (byte_values[:-2] != _SPACE)
        & _IS_VISIBLE_START_BYTE[byte_values[2:]]
    )
    is_start[text_starts] = True
    offsets = np.flatnonzero(is_start)
    return _to_binary_array(pa.py_buffer(data), offsets), np.diff(
        np.searchsorted(offsets, text_starts)
    )


def _to_binary_array(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), data]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _build_merge_ranks(model: dict) -> dict[bytes, int]:
    """Map each single byte and merged token to its id. Ids must increase in merge order."""
    # In a byte-level token, visible bytes map to themselves and the rest are numbered from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == _SPACE or not chr(byte).isprintable()
    ]
    to_latin_1 = dict(enumerate(remapped_bytes, 0x100))
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if any(
        model["vocab"][prev] >= model["vocab"][curr]
        for prev, curr in pairwise(merged_tokens)
    ):
        raise ValueError("the ids of A must be in the order of its merges")
    tokens = tokenizers.pre_tokenizers.ByteLevel.alphabet() + merged_tokens
    return {
        token.translate(to_latin_1).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


def _piece_bytes(piece: str) -> bytes:
    if byte_match := re.fullmatch("<0x([0-9A-F]{2})>", piece):
        return bytes.fromhex(byte_match[1])
    return piece.replace(_PIECE_SPACE, " ").encode()


def _require_word_boundaries(
    config: dict, bpe_tokens: list[str], pieces: list[str]
) -> None:
    """Reject tokenizers that could encode a word differently in isolation than in context."""
    expected_pre_tokenizer = {"type": "ByteLevel", "use_regex": True}.items()
    if (
        not expected_pre_tokenizer <= (config["pre_tokenizer"] or {}).items()
        or any(config[step] for step in ("normalizer", "truncation", "padding"))
        or not all(token["special"] for token in config["added_tokens"])
        or not set(tokenizers.pre_tokenizers.ByteLevel.alphabet()) <= set(bpe_tokens)
    ):
        raise ValueError(
            "A must be a plain byte-level tokenizer with an entry for every byte"
        )
    if any(re.search(f"[^{_PIECE_SPACE}]{_PIECE_SPACE}", piece) for piece in pieces):
        raise ValueError(
            "B must have no piece that reaches from one word into the next"
        )
