"""Split JSON pages that are too large for a single task into parts at item boundaries.

Whether a comma separates two items depends on all preceding text: it must be outside any string
and at nesting depth two. Both conditions are computed with a prefix scan.

1. Tasks read the page in blocks, in parallel. A task cannot know whether its block starts inside a
   string, so it summarizes both cases: the net depth change and a candidate split point per depth.
2. A window over these summaries, one row per block, resolves each block's string state and depth.
3. Each block is split at most once, and the text between two split points is merged into a part.

This module does not validate the JSON. A page is valid if and only if each of its parts is valid in
context, which :mod:`firmroll.sources.json_pages` checks with Spark's parser.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmroll.runtime import spool
from firmroll.settings import PAGE_BLOCK_BYTES, WHOLE_FILE_BYTES
from firmroll.sources.folders import Delivery

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Items are nested inside the page object and its items array.
_ITEM_DEPTH = 2

_IS_STRUCTURAL_CHAR = np.array([chr(byte) in '"{}[],:' for byte in range(256)])
_DEPTH_STEP = np.array(
    [(chr(byte) in "{[") - (chr(byte) in "}]") for byte in range(256)]
)

_SCAN_RESULT_TYPE = pa.struct(
    {"rise": pa.int64(), "cuts": pa.map_(pa.int64(), pa.int32())}
)
_BLOCK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "file_bytes": pa.int64(),
        "split": pa.int64(),
        "number": pa.int64(),
        "bytes": pa.int64(),
        "odd_quotes": pa.bool_(),
        "if_outside": _SCAN_RESULT_TYPE,
        "if_inside": _SCAN_RESULT_TYPE,
        "text": pa.binary(),
    }
)
_BLOCK_KEY = ["file", "split", "number"]


def split_large_pages(delivery: Delivery) -> DataFrame:
    """Split large page files into rows of ``file_name``, zero-based ``part`` and ``text``.

    Every part after the first starts at an array comma, and ``is_last`` flags the final part. A
    part is about one block long unless a single item or member is longer. ``is_whole`` is false
    if the file has a byte order mark or a trailing comma, since the parts preserve neither.
    """
    blocks_df = spool(_read_blocks(delivery))
    assigned_df = blocks_df.select(*_BLOCK_KEY, "text").join(
        spool(_assign_split_points(blocks_df)), _BLOCK_KEY
    )
    split_expr = """stack(
        2,
        part - 1, substring(text, 1, cut),
        part, substring(text, coalesce(cut, 0) + 1)
    ) AS (part, text)"""
    fragments = F.expr(
        "sort_array(collect_list(struct(split, number, string(text) AS text))).text"
    )
    return (
        assigned_df.selectExpr(*_BLOCK_KEY, "last_part", "is_whole", split_expr)
        .where("text IS NOT NULL")
        .groupBy("file", "part", "is_whole", F.expr("part = last_part AS is_last"))
        .agg(F.make_valid_utf8(F.array_join(fragments, "")).alias("text"))
        .withColumn("file_name", delivery.name_of(F.col("file")))
        .drop("file")
    )


def _read_blocks(delivery: Delivery) -> DataFrame:
    """Return each block's text and summary. ``split`` and ``number`` order the blocks of a file.

    Spark's text source splits the files using a comma as the line separator, so no block starts in
    the middle of a multibyte character or an escape sequence.
    """
    spark = delivery.spark
    scan_df = spark.read.text(
        delivery.patterns, lineSep=",", pathGlobFilter="page_*.json"
    )
    segments_df = scan_df.where(
        F.col("_metadata.file_size") > WHOLE_FILE_BYTES.of(spark)
    ).selectExpr(
        "_metadata.file_name AS file",
        "_metadata.file_size AS file_bytes",
        "_metadata.file_block_start AS split",
        "binary(value) AS piece",
    )
    to_blocks = partial(_to_blocks, PAGE_BLOCK_BYTES.of(spark))
    return segments_df.mapInArrow(to_blocks, from_arrow_schema(_BLOCK_SCHEMA))


def _to_blocks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reassemble each split's segments into blocks of about ``size`` bytes, restoring commas."""
    current_split, buffer, block_index = None, bytearray(), 0

    def build_block() -> pa.RecordBatch:
        row = {
            **current_split,
            "number": block_index,
            "bytes": len(buffer),
            **_summarize_block(bytes(buffer)),
        }
        return pa.RecordBatch.from_pylist([row], _BLOCK_SCHEMA)

    for split, text in _iter_chunks(batches, size):
        if buffer and (split != current_split or len(buffer) >= size):
            yield build_block()
            buffer, block_index = bytearray(), block_index + 1
        is_file_start = split != current_split and split["split"] == 0
        buffer += text if is_file_start else b"," + text
        current_split = split
    if buffer:
        yield build_block()


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[dict, bytes]]:
    """Yield split metadata and comma-joined segments, in chunks of up to about ``size`` bytes."""
    for batch in batches:
        files = batch["file"]
        splits = batch["split"].to_numpy()
        segments = batch["piece"]
        chunk_ids = np.cumsum(pc.binary_length(segments).to_numpy() + 1) // size
        is_new_file = pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False)
        ends = (
            np.flatnonzero(
                is_new_file | (np.diff(splits) != 0) | (np.diff(chunk_ids) != 0)
            )
            + 1
        )
        for start, end in pairwise([0, *ends, len(batch)]):
            joined = pc.binary_join(
                pa.ListArray.from_arrays([start, end], segments), b","
            )
            yield batch.drop_columns("piece").slice(start, 1).to_pylist()[0], joined[
                0
            ].as_py()


def _summarize_block(text: bytes) -> dict:
    """Summarize a block for both possible starting states: outside and inside a string.

    ``rise`` is the net depth change. ``cuts`` maps each depth, relative to the block start, to the
    offset of its first array comma. In an object, the next structural character after a comma is a
    colon; in an array, it never is.
    """
    codes = np.frombuffer(text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)
    offsets = np.flatnonzero(_IS_STRUCTURAL_CHAR[codes])
    is_quote = codes[offsets] == ord('"')
    quote_parity = np.logical_xor.accumulate(is_quote)

    def scan_tokens(outside_strings: np.ndarray) -> dict:
        token_offsets = offsets[outside_strings & ~is_quote]
        tokens = codes[token_offsets]
        depth_deltas = _DEPTH_STEP[tokens]
        commas = np.flatnonzero((tokens[:-1] == ord(",")) & (tokens[1:] != ord(":")))
        depths, first_indices = np.unique(
            np.cumsum(depth_deltas)[commas], return_index=True
        )
        return {
            "rise": depth_deltas.sum(),
            "cuts": list(zip(depths, token_offsets[commas[first_indices]].tolist())),
        }

    summaries = {
        "if_outside": scan_tokens(~quote_parity),
        "if_inside": scan_tokens(quote_parity),
    }
    return {"odd_quotes": bool(is_quote.sum() % 2), **summaries, "text": text}


def _assign_split_points(blocks_df: DataFrame) -> DataFrame:
    """Compute each block's split offset (``cut``), if any, and the ``part`` in which it ends."""
    file_window = Window.partitionBy("file")
    running_window = file_window.orderBy("split", "number")
    starts_in_string = F.count_if("odd_quotes").over(running_window) % 2 != F.col(
        "odd_quotes"
    ).cast("int")
    return (
        blocks_df.withColumn("starts_inside", starts_in_string)
        .withColumn("reading", F.expr("if(starts_inside, if_inside, if_outside)"))
        .withColumn(
            "depth", F.sum("reading.rise").over(running_window) - F.col("reading.rise")
        )
        .withColumn("cut", F.expr(f"reading.cuts[{_ITEM_DEPTH} - depth]"))
        .select(
            *_BLOCK_KEY,
            "cut",
            F.count("cut").over(running_window).alias("part"),
            F.count("cut").over(file_window).alias("last_part"),
            (F.sum("bytes").over(file_window) == F.col("file_bytes")).alias("is_whole"),
        )
    )
