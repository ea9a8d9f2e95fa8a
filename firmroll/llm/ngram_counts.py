"""Compute unigram, bigram and trigram counts for Kneser-Ney smoothing with one shuffle of the text.

Each word ``w`` is emitted in a window with the two preceding words ``u v`` and the next word ``x``.
Grouping the windows by word gives every statistic needed for the n-grams that end in it: their
frequency, their continuation count (distinct preceding words), and the counts of what follows them.

To limit skew, the windows of a hot word are grouped by ``v w`` instead, and those of a hot bigram
by trigram. The partial statistics from these groups are then merged by aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.llm.corpus import broadcast_with_code, materialize_scan
from firmroll.llm.scratch_shards import ScratchShards
from firmroll.llm.words import WordHashes, slice_batches, run_starts, mix64
from firmroll.runtime import is_small_scan, scratch_space, spool
from firmroll.settings import HOT_KEY_ROWS
from firmroll.sources.filesystem import listed_bytes

# No trigram begins with END or ends with START, so in those positions they mark a missing word.
START, END = mix64(np.array([1, 2], np.uint64)).view(np.int64)
# Parquet writer options for hash columns, which gain nothing from dictionaries or statistics.
HASH_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}

Arrays = dict[str, np.ndarray]

_CONTEXT_STAT_COLUMNS = ("total", "once", "twice", "more")
_STAT_COLUMNS = ("count", *_CONTEXT_STAT_COLUMNS)
_SUMMED_COLUMNS = (*_STAT_COLUMNS, "hot", "after_hot")
# Every column costs about the same to store and shuffle, so small statistics are packed into two,
# with this many bits each. A word or bigram that overflows is stored separately, like a hot key.
_BITS = 20
_PACKED_COLUMNS = {
    "endings": ("pair_count", "word_count", "total", "depth"),
    "followers": ("once", "twice", "more", "leads"),
}
_COUNT_COLUMNS = (*"uvw", "count", *_PACKED_COLUMNS)
# Sentinel depths for unigram, partial-statistic and count-of-counts rows, which get their own shard.
_WORD, _SHARE, _SEEN = 4, 5, 6
_OTHERS = -1
# Words and bigrams ranked below this limit cover too little of the text to cause skew.
_MAX_HOT_KEYS = 1 << 18
_BLOCK_ROWS = 1 << 15
# Each task writes one file per shard, so less input per task would produce too many small files.
_MIN_BYTES_PER_TASK = 2 << 20


@dataclass(frozen=True)
class NgramCounts:
    """The n-gram statistics of a corpus.

    ``words`` has each word's continuation ``count`` (distinct preceding words) and its context
    statistics: the ``total`` count of the n-grams that extend it, and how many of those are counted
    ``once``, ``twice`` or ``more``. ``hot_words`` is the subset with the most frequent words, and
    ``hot_pairs`` has the same statistics for hot bigrams.

    ``trigrams`` has the occurrence ``count`` and, after :func:`unpack_stats`, the ``pair_count`` and
    ``word_count`` of the suffixes that are not hot. One row per bigram is flagged with ``leads`` and
    carries that bigram's context statistics; its own count may be 0. ``depth`` is 3 if ``u v`` is
    hot, 2 if only ``v`` is, and 1 otherwise. Trigrams are sharded by ``v`` modulo the shard count
    and can be iterated only once: advancing past a shard deletes its files.

    ``seen`` has the count-of-counts: per order, how many n-grams have a count of 1, 2, 3 and 4.
    """

    trigrams: Iterator[DataFrame]
    words: DataFrame
    hot_pairs: DataFrame
    hot_words: DataFrame
    seen: Sequence[Sequence[int]]


def count_ngrams(texts: DataFrame, shards: int) -> NgramCounts:
    """Count the n-grams of a non-null ``text`` column in ``shards`` sequential passes."""
    spark = texts.sparkSession
    shard_store = ScratchShards(
        spark, long_schema(_COUNT_COLUMNS), **HASH_PARQUET_OPTIONS
    )
    with scratch_space():
        texts = spool(texts.select("text"))
        hot = broadcast_with_code(spark, _find_hot_keys(texts))
        # Small inputs need little scratch space, and a single pass is faster.
        input_bytes = listed_bytes(texts)
        num_shards = 1 if is_small_scan(texts) else shards
        group_expr = "CASE width WHEN 1 THEN w WHEN 2 THEN xxhash64(v, w) ELSE xxhash64(u, v, w, x) END"
        shard_expr = f"if({figure('depth')} < {_WORD}, pmod(v, {num_shards}), {_OTHERS}) AS shard"
        num_tasks = max(
            spark.sparkContext.defaultParallelism, input_bytes // _MIN_BYTES_PER_TASK
        )
        for shard in range(num_shards):
            windows = _build_windows(texts, hot, shard, num_shards)
            counts = map_groups(
                windows,
                group_expr,
                partial(_count_windows, hot, num_shards),
                _COUNT_COLUMNS,
            )
            shard_store.add(counts.selectExpr("*", shard_expr).coalesce(num_tasks))
        hot.destroy()
    return _merge_partial_stats(shard_store, num_shards)


def padded_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, padded with two STARTs and one END per text, and the word counts."""
    words = WordHashes.between_spaces(texts)
    padded = np.full(len(words.hashes) + 3 * len(texts), START)
    padded[np.cumsum(words.counts + 3) - 1] = END
    offsets = np.repeat(2 + 3 * np.arange(len(texts)), words.counts)
    padded[np.arange(len(offsets)) + offsets] = words.hashes.view(np.int64)
    return padded, words.counts


def extended(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the keys of the n-grams extended by one word. A unigram's key is its word hash."""
    bits = keys.view(np.uint64)
    return (bits << 1 | bits >> 63).view(np.int64) ^ words


def figure(name: str) -> str:
    """Return the SQL expression that extracts a statistic from its bit-packed column."""
    column = next(column for column, names in _PACKED_COLUMNS.items() if name in names)
    return f"(shiftright({column}, {_BITS * _PACKED_COLUMNS[column].index(name)}) & {(1 << _BITS) - 1})"


def unpack_stats(rows: Arrays) -> Arrays:
    """Return the rows with an additional array for each bit-packed statistic."""
    return rows | {
        name: rows[column] >> _BITS * slot & (1 << _BITS) - 1
        for column, names in _PACKED_COLUMNS.items()
        for slot, name in enumerate(names)
    }


class Groups:
    """An array grouped by value: each row's group ``number``, and one ``row`` index per group."""

    def __init__(self, keys: np.ndarray) -> None:
        self.number, self.keys = pd.factorize(keys)
        self.row = np.empty(len(self.keys), np.int64)
        self.row[self.number] = np.arange(len(keys))

    def sum(
        self, values: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Sum integer ``values`` by group. ``rows`` gives the row that each value belongs to."""
        return np.bincount(self.number[rows], values, len(self.keys)).astype(np.int64)


def map_groups(
    rows: DataFrame,
    group: str,
    work: Callable[[Arrays], Iterator[Arrays]],
    names: Sequence[str],
) -> DataFrame:
    """Group rows of longs by the SQL expression ``group`` and apply ``work`` to blocks of whole groups.

    Spark sorts each partition and spills if needed, so a task holds only one block in memory.
    """

    def iter_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[pa.RecordBatch]]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffered_rows += len(batch)
            split_at = (
                run_starts(batch["group"].to_numpy())[-1]
                if buffered_rows >= _BLOCK_ROWS
                else 0
            )
            if split_at:
                yield [*buffer, batch.slice(0, split_at)]
                buffer, buffered_rows = [], len(batch) - split_at
            buffer.append(batch.slice(split_at))
        if buffer:
            yield buffer

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in map(pa.Table.from_batches, iter_blocks(batches)):
            for result in work(
                {name: block[name].to_numpy() for name in block.column_names}
            ):
                yield pa.record_batch([result[name] for name in names], list(names))

    partitioned = rows.repartition(F.expr(group)).withColumn("group", F.expr(group))
    return partitioned.sortWithinPartitions("group").mapInArrow(
        process_partition, long_schema(names)
    )


def long_schema(names: Sequence[str]) -> str:
    """Return a DDL schema with a ``long`` column for each name."""
    return ", ".join(f"`{name}` long" for name in names)


@dataclass(frozen=True)
class _HotKeys:
    """Keys that are too frequent for a single group. Both words of a hot bigram are also hot."""

    words: pd.Index
    pairs: pd.Index

    def words_to_group_by(self, words: np.ndarray, bigrams: np.ndarray) -> np.ndarray:
        """Return the group key width: 1 for a normal word, 2 if hot, 3 if its bigram is also hot."""
        hot_rows = np.flatnonzero(self.words.get_indexer(words) >= 0)
        widths = np.ones(len(words), np.int64)
        widths[hot_rows] = 2 + (self.pairs.get_indexer(bigrams[hot_rows]) >= 0)
        return widths


def _find_hot_keys(texts: DataFrame) -> _HotKeys:
    """Detect hot keys by sampling. They only affect grouping, so about 100 samples per key suffice."""
    threshold = HOT_KEY_ROWS.of(texts.sparkSession)
    stride = max(threshold // 100, 1)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            padded, _ = padded_word_hashes(batch["text"])
            draws = np.random.default_rng(len(padded)).integers(
                stride, size=len(padded)
            )
            sampled = np.flatnonzero(draws == 0)
            for previous_words in (padded[sampled - 1], np.full(len(sampled), END)):
                yield pa.record_batch({"v": previous_words, "w": padded[sampled]})

    key_counts = (
        texts.mapInArrow(sample_keys, long_schema("vw")).groupBy("v", "w").count()
    )
    hot_keys = key_counts.where(f"count * {stride} > {threshold}").orderBy(
        F.desc("count")
    )
    top_keys = materialize_scan(hot_keys.limit(_MAX_HOT_KEYS)).toArrow()
    v = top_keys["v"].to_numpy()
    w = top_keys["w"].to_numpy()
    return _HotKeys(
        pd.Index(np.union1d(v, w)), pd.Index(np.unique(extended(v, w)[v != END]))
    )


def _build_windows(
    texts: DataFrame, hot: Broadcast, shard: int, num_shards: int
) -> DataFrame:
    """Build the windows for one shard of words, each with the ``width`` of its group key.

    A hot bigram's window is split into its two trigrams, which are pre-aggregated before the shuffle.
    Each duplicate adds one to their width of 3, which avoids a count column on all other windows.
    """

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            padded, _ = padded_word_hashes(batch["text"])
            positions = np.flatnonzero(
                (padded % num_shards == shard) & (np.roll(padded, 1) != END)
            )
            u, v, w, x = (
                padded.take(positions + offset, mode="wrap")
                for offset in (-2, -1, 0, 1)
            )
            width = hot.value.words_to_group_by(w, extended(v, w))
            unsplit_rows, split_rows = np.flatnonzero(width < 3), np.flatnonzero(
                width == 3
            )
            yield pa.record_batch(
                [column[unsplit_rows] for column in (u, v, w, x, width)], names
            )
            u, v, w, x = u[split_rows], v[split_rows], w[split_rows], x[split_rows]
            for half_window in (
                (u, v, w, np.full_like(x, START)),
                (np.full_like(u, END), v, w, x),
            ):
                groups = Groups(reduce(extended, half_window))
                distinct = (column[groups.row] for column in half_window)
                yield pa.record_batch(
                    [*distinct, 2 + groups.sum(np.ones_like(w))], names
                )

    names = [*"uvwx", "width"]
    return texts.mapInArrow(generate_windows, long_schema(names))


def _count_windows(hot: Broadcast, shards: int, windows: Arrays) -> Iterator[Arrays]:
    """Aggregate groups of windows into trigram, unigram, partial-statistic and count-of-counts rows."""
    u, v, w, x = (windows[name] for name in "uvwx")
    width = np.minimum(windows["width"], 3)
    occurrences = np.maximum(windows["width"] - 2, 1)
    context, suffix = extended(u, v), extended(v, w)
    depth = hot.value.words_to_group_by(v, context)
    trigrams = Groups(extended(context, w))
    bigrams = Groups(suffix)
    words = Groups(w)
    next_trigrams = Groups(extended(suffix, x))
    next_bigrams = Groups(extended(w, x))
    count = trigrams.sum(occurrences * (u != END))
    next_count = next_trigrams.sum(occurrences * (x != START))
    bigram_stats = _compute_context_stats(bigrams, next_count, next_trigrams.row)
    bigram_stats["count"] = bigram_count = bigrams.sum(count > 0, trigrams.row)
    # A hot word's successors span several groups, so they are summed later from the stored bigrams.
    is_local = (next_count > 0) & (width[next_trigrams.row] == 1)
    word_stats = _compute_context_stats(
        words, next_bigrams.sum(is_local, next_trigrams.row), next_bigrams.row
    )
    # A hot bigram's count is partial, so it contributes to its words only after the merge.
    complete_count = bigram_count * (width[bigrams.row] < 3)
    word_stats["count"] = word_count = words.sum(complete_count > 0, bigrams.row)
    is_packed_bigram = _fits_packed_column(bigram_stats) & (width[bigrams.row] < 3)
    is_packed_word = _fits_packed_column(word_stats) & (width[words.row] == 1)
    is_packed_word[words.number[bigrams.row[~is_packed_bigram]]] = False

    is_lead = np.zeros(len(count), np.int64)
    is_lead[trigrams.number[bigrams.row[is_packed_bigram]]] = 1
    output_ids = np.flatnonzero(count + is_lead)
    # Sort by shard, since the writer is fastest when each shard's rows are contiguous.
    output_ids = output_ids[
        np.argsort(
            (v[trigrams.row[output_ids]] % shards).astype(np.int16), kind="stable"
        )
    ]
    rows, is_lead = trigrams.row[output_ids], is_lead[output_ids]
    bigram_ids = bigrams.number[rows]
    yield _rows(
        count[output_ids],
        **{name: windows[name][rows] for name in "uvw"},
        **{
            name: bigram_stats[name][bigram_ids] * is_lead
            for name in _CONTEXT_STAT_COLUMNS
        },
        pair_count=(bigram_count * is_packed_bigram)[bigram_ids],
        word_count=(word_count * is_packed_word)[words.number[rows]],
        depth=depth[rows],
        leads=is_lead,
    )
    packed_word_stats = {
        name: values[is_packed_word] for name, values in word_stats.items()
    }
    yield _rows(**packed_word_stats, w=words.keys[is_packed_word], depth=_WORD)

    bigram_stats.update(hot=width[bigrams.row] == 3, after_hot=depth[bigrams.row] > 1)
    yield _partial_stats(
        v[bigrams.row], w[bigrams.row], bigram_stats, ~is_packed_bigram
    )
    yield _partial_stats(
        np.full_like(words.keys, END), words.keys, word_stats, ~is_packed_word
    )
    for order, counts in ((2, complete_count), (3, count)):
        count_of_counts = np.bincount(np.minimum(counts, 5), minlength=5)[1:5]
        yield _rows(count_of_counts, v=order, w=np.arange(1, 5), depth=_SEEN)


def _compute_context_stats(
    contexts: Groups, counts: np.ndarray, rows: np.ndarray
) -> Arrays:
    """Compute each context's statistics from the ``counts`` of the higher-order n-grams at ``rows``."""
    terms = counts, counts == 1, counts == 2, counts > 2
    return {
        name: contexts.sum(term, rows)
        for name, term in zip(_CONTEXT_STAT_COLUMNS, terms)
    }


def _fits_packed_column(stats: Arrays) -> np.ndarray:
    """Return a mask of the words or bigrams whose statistics are all small enough to bit-pack."""
    return np.maximum(stats["count"], stats["total"]) < 1 << _BITS


def _rows(count: np.ndarray, **columns: np.ndarray | int) -> Arrays:
    """Build rows in the bit-packed storage format. Omitted fields default to 0."""
    rows = {name: np.zeros(len(count), np.int64) for name in _COUNT_COLUMNS}
    for column, names in {
        **{word: [word] for word in "uvw"},
        **_PACKED_COLUMNS,
    }.items():
        for slot, name in enumerate(names):
            rows[column] |= columns.get(name, 0) << _BITS * slot
    return rows | {"count": count}


def _partial_stats(
    v: np.ndarray, w: np.ndarray, stats: Arrays, chosen: np.ndarray
) -> Arrays:
    """Build one row per non-zero partial statistic of the ``chosen`` keys, with its id in ``u``."""
    values = np.array([column[chosen] for column in stats.values()], np.int64)
    stat_idx, key_idx = np.nonzero(values)
    stat_ids = np.array([_SUMMED_COLUMNS.index(name) for name in stats])[stat_idx]
    return _rows(
        values[stat_idx, key_idx],
        u=stat_ids,
        v=v[chosen][key_idx],
        w=w[chosen][key_idx],
        depth=_SHARE,
    )


def _merge_partial_stats(shard_store: ScratchShards, shards: int) -> NgramCounts:
    """Merge the partial statistics from all groups into the final counts."""
    depth = figure("depth")
    stat_rows = shard_store.read(_OTHERS)
    shard_dfs = [shard_store.read(shard) for shard in range(shards)]
    trigram_rows = reduce(DataFrame.union, shard_dfs)
    sum_exprs = (
        f"sum(if(u = {stat_id}, count, 0)) AS {name}"
        for stat_id, name in enumerate(_SUMMED_COLUMNS)
    )
    merged = spool(
        stat_rows.where(f"{depth} = {_SHARE}")
        .groupBy("v", "w")
        .agg(*map(F.expr, sum_exprs))
    )
    hot_bigrams = merged.where(f"v <> {END}L")
    merged_words = merged.where(f"v = {END}L")

    deferred_bigrams = hot_bigrams.where("hot > 0 AND count > 0")
    hot_context_rows = trigram_rows.where(
        f"{depth} IN (2, 3) AND {figure('leads')} = 1"
    )
    successors = deferred_bigrams.select("v", "count").union(
        hot_context_rows.selectExpr("v", figure("pair_count"))
    )
    context_exprs = (
        "count",
        "bigint(count = 1)",
        "bigint(count = 2)",
        "bigint(count > 2)",
    )
    hot_words = spool(
        merged_words.select("w", *_STAT_COLUMNS)
        .union(
            deferred_bigrams.selectExpr(
                "w", "1L", *(f"0L AS {name}" for name in _CONTEXT_STAT_COLUMNS)
            )
        )
        .union(successors.selectExpr("v", "0L", *context_exprs))
        .groupBy("w")
        .agg(*(F.sum(name).alias(name) for name in _STAT_COLUMNS))
    )
    word_stat_exprs = "count", *map(figure, _CONTEXT_STAT_COLUMNS)
    words = hot_words.union(
        stat_rows.where(f"{depth} = {_WORD}").selectExpr("w", *word_stat_exprs)
    )

    histogram_rows = (
        stat_rows.where(f"{depth} = {_SEEN}")
        .select("v", "w", "count")
        .union(words.selectExpr("1 AS order", "count", "1"))
        .union(deferred_bigrams.selectExpr("2", "count", "1"))
    )
    count_of_counts = np.zeros((3, 4), np.int64)
    histogram = histogram_rows.where("w BETWEEN 1 AND 4").groupBy("v", "w").sum("count")
    for order, count, num_ngrams in histogram.collect():
        count_of_counts[order - 1, count - 1] = num_ngrams

    # A hot bigram's lead row sets only the last field of each packed column.
    last_slot_multiplier = f"{1 << 3 * _BITS}L"
    lead_rows = hot_bigrams.selectExpr(
        f"{END}L",
        "v",
        "w",
        "0L",
        f"if(after_hot > 0, 2, 1) * {last_slot_multiplier}",
        last_slot_multiplier,
    )

    def iter_shards() -> Iterator[DataFrame]:
        for shard, shard_df in enumerate(shard_dfs):
            yield shard_df.union(lead_rows.where(f"pmod(v, {shards}) = {shard}"))
            shard_store.remove(shard)

    return NgramCounts(
        iter_shards(),
        words,
        hot_bigrams.select(*"vw", *_STAT_COLUMNS),
        hot_words,
        count_of_counts.tolist(),
    )
