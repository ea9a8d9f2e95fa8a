"""Greedy string tiling by running Karp-Rabin matching (Wise, 1993), for one pair of sequences."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

_MODULUS = (1 << 61) - 1
_BASE = 0x1F3D5B79A2C4E681


class Tile(NamedTuple):
    """A match of ``length`` tokens at ``item_start`` in the item and ``doc_start`` in the text."""

    item_start: int
    doc_start: int
    length: int


def greedy_tiles(
    item: Sequence[int], document: Mapping[int, int], min_match: int
) -> list[Tile]:
    """Repeatedly select the longest match that overlaps no existing tile in either sequence.

    ``document`` maps positions to tokens and may omit ranges that cannot match. Ties on length are
    broken by the earliest position in the item, then in the document.
    """
    unmatched_item = dict(enumerate(item))
    unmatched_doc = dict(sorted(document.items()))
    tiles = []
    search_length = 2 * max(min(len(item), len(document)), min_match)
    while search_length > min_match:
        search_length = max(search_length // 2, min_match)
        queue = list(_maximal_matches(unmatched_item, unmatched_doc, search_length))
        heapq.heapify(queue)
        while queue:
            neg_length, item_pos, doc_pos = heapq.heappop(queue)
            available = [
                item_pos + i in unmatched_item and doc_pos + i in unmatched_doc
                for i in range(-neg_length)
            ]
            if all(available):
                tiles.append(Tile(item_pos, doc_pos, len(available)))
                for offset in range(len(available)):
                    del (
                        unmatched_item[item_pos + offset],
                        unmatched_doc[doc_pos + offset],
                    )
                continue
            # Requeue the parts of this match that longer tiles have not covered.
            for is_available, run in groupby(
                range(len(available)), available.__getitem__
            ):
                offsets = list(run)
                if is_available and len(offsets) >= search_length:
                    heapq.heappush(
                        queue,
                        (-len(offsets), item_pos + offsets[0], doc_pos + offsets[0]),
                    )
    return tiles


def _maximal_matches(
    item: Mapping[int, int], document: Mapping[int, int], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, item start, document start)`` for each match that cannot be extended."""
    starts_by_hash = defaultdict(list)
    for start, fingerprint in _rolling_hashes(document, min_length):
        starts_by_hash[fingerprint].append(start)

    def tokens_match(item_pos: int, doc_pos: int) -> bool:
        return item_pos in item and item[item_pos] == document.get(doc_pos)

    for item_pos, fingerprint in _rolling_hashes(item, min_length):
        for doc_pos in starts_by_hash.get(fingerprint, ()):
            if tokens_match(item_pos - 1, doc_pos - 1):
                continue
            length = 0
            while tokens_match(item_pos + length, doc_pos + length):
                length += 1
            if length >= min_length:
                yield -length, item_pos, doc_pos


def _rolling_hashes(tokens: Mapping[int, int], width: int) -> Iterator[tuple[int, int]]:
    """Yield the start and Karp-Rabin hash of each window of ``width`` consecutive tokens."""
    outgoing_weight = pow(_BASE, width, _MODULUS)
    fingerprint = run_length = 0
    for position, token in tokens.items():
        if position - 1 not in tokens:
            fingerprint = run_length = 0
        run_length += 1
        outgoing_token = tokens[position - width] if run_length > width else 0
        fingerprint = (
            fingerprint * _BASE + token - outgoing_token * outgoing_weight
        ) % _MODULUS
        if run_length >= width:
            yield position - width + 1, fingerprint
