"""Pack documents into training sequences of several allowed lengths using best-fit bin packing.

A document is split only if it exceeds the maximum sequence length. The pieces are hash-partitioned
into groups of a few thousand, which is enough for a tight packing, and each task packs its groups.
"""

from __future__ import annotations

import base64
import math
import os
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.llm.byte_pairs import build_bpe_encoder
from firmroll.llm.corpus import materialize_scan, select_texts
from firmroll.llm.words import slice_batches
from firmroll.operators.skew import force_repartition

# The cost of training on one sequence, in tokens: a fixed overhead, its length, and attention,
# which is quadratic in the length.
COSTS = {
    length: 64 + length + length**2 / 49_152 for length in (512, 1024, 2048, 4096, 8192)
}


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE vocabulary, held as the contents of a file of base64 tokens and their ranks."""

    rank_file: bytes

    @staticmethod
    def load(path: str | None = None) -> Tokenizer:
        """Read a rank file, by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``."""
        path = path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
        return Tokenizer(Path(path).read_bytes())

    def encoder(self) -> Callable[[str], list[int]]:
        """Return a function that tokenizes a text and appends the end-of-text id (max rank + 1)."""
        lines = map(bytes.split, self.rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encode = build_bpe_encoder(ranks)
        end_of_text = max(ranks.values()) + 1
        return lambda text: [*encode(text), end_of_text]


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] = COSTS,
    pieces_per_group: int = 4096,
) -> DataFrame:
    """Assign each document piece to a sequence. The keys of ``costs`` are the allowed lengths.

    Each row has ``doc_id``, ``piece``, its ``token_start`` in the document and its ``n_tokens``, the
    ``sequence_id``, the ``offset`` in that sequence and the sequence's ``capacity``. Every token is
    placed exactly once. Each document ends with an end-of-text token, the only token of a null or
    empty text. Ties in piece length are broken by id. Rows without an id, duplicate rows, extra
    columns and empty tables follow the conventions of :mod:`firmroll.llm`.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        for batch in slice_batches(batches):
            lengths = [len(encode(text)) for text in batch["text"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "length": lengths})

    lengths = select_texts(documents).mapInArrow(
        count_tokens, "doc_id long, length long"
    )
    return pack_lengths(lengths, costs, pieces_per_group)


def pack_lengths(
    lengths: DataFrame, costs: Mapping[int, float] = COSTS, pieces_per_group: int = 4096
) -> DataFrame:
    """Pack like :func:`pack_documents`, given a positive token ``length`` per unique ``doc_id``."""
    costs, max_length = dict(costs), max(costs)
    pieces = materialize_scan(
        lengths.selectExpr(
            "doc_id",
            f"posexplode_outer(sequence(0L, length - 1, {max_length})) AS (piece, token_start)",
            "length",
        ).selectExpr(
            "* EXCEPT (length)",
            f"least(length - token_start, {max_length}) AS n_tokens",
        )
    )
    num_groups = max(math.ceil(pieces.count() / pieces_per_group), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        group = group.sort_by(sort_keys)
        bin_ids, offsets, capacities = map(
            np.array, pack_best_fit(group["n_tokens"].to_pylist(), costs)
        )
        # Interleave sequence ids by group so that they are globally unique.
        sequence_ids = bin_ids * num_groups + group["group"].to_numpy()
        return (
            group.drop_columns("group")
            .append_column("sequence_id", pa.array(sequence_ids))
            .append_column("offset", pa.array(offsets))
            .append_column("capacity", pa.array(capacities[bin_ids]))
        )

    grouped_pieces = pieces.withColumn(
        "group", F.expr(f"pmod(xxhash64(doc_id, piece), {num_groups})")
    )
    schema = (
        "doc_id long, piece int, token_start long, n_tokens long,"
        " sequence_id long, offset long, capacity long"
    )
    return (
        force_repartition(grouped_pieces, "group")
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return each item's bin and offset, and each bin's capacity, for ``sizes`` sorted descending.

    Each item goes into the bin where it leaves the least free space. If it fits in none, a new bin
    is opened with the capacity that costs least per token, given the tokens left to place. Finally,
    every bin shrinks to the cheapest capacity that holds its contents.
    """
    bin_ids, offsets, bin_loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(sizes)
    for size in sizes:
        if (best_fit := bisect_left(open_bins, (size, 0))) < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit)
        else:
            _, free_space = min(
                (cost / min(c, remaining_tokens), c)
                for c, cost in costs.items()
                if c >= size
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        remaining_tokens -= size
        insort(open_bins, (free_space - size, bin_id))
    capacities = [
        min((cost, c) for c, cost in costs.items() if c >= load)[1]
        for load in bin_loads
    ]
    return bin_ids, offsets, capacities


def assemble_sequences(
    documents: DataFrame, packing: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build one row per ``sequence_id`` with its ``capacity``, unpadded ``tokens`` and ``segments``.

    ``segments`` has the ``offset`` and ``doc_id`` of each piece, for attention masks.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        for batch in slice_batches(batches):
            tokens = pa.array(
                map(encode, batch["text"].to_pylist()), pa.list_(pa.int32())
            )
            yield batch.drop_columns("text").append_column("tokens", tokens)

    piece = F.struct("sequence_id", "capacity", "offset", "token_start", "n_tokens")
    pieces_by_doc = packing.groupBy("doc_id").agg(F.collect_list(piece).alias("pieces"))
    tokenized = select_texts(documents).mapInArrow(
        tokenize, "doc_id long, tokens array<int>"
    )
    slice_expr = "slice(tokens, int(piece.token_start + 1), int(piece.n_tokens))"
    return (
        tokenized.join(pieces_by_doc, "doc_id")
        .selectExpr(
            "doc_id",
            f"inline(transform(pieces, piece -> struct(piece, {slice_expr} AS part)))",
        )
        .groupBy("piece.sequence_id", "piece.capacity")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(piece.offset, doc_id, part))) AS parts"
            )
        )
        .selectExpr(
            "sequence_id",
            "capacity",
            "flatten(parts.part) AS tokens",
            "transform(parts, p -> struct(p.offset, p.doc_id)) AS segments",
        )
    )
