"""A word trigram model with interpolated modified Kneser-Ney smoothing, stored in a Spark table.

Words and n-grams are keyed by 64-bit hashes, so the model, including its vocabulary, grows with the
training corpus. With g denoting a context's backoff weight, P(w | u v) is the product of

    P(unseen),  P(w) / P(unseen),  g(v),  P(w | v) / (g(v) P(w)),
    g(u v)  and  P(w | u v) / (g(u v) P(w | v))

Every factor except the first depends on a single n-gram and is 1 if that n-gram is unseen. A text's
log-probability is therefore that of the same number of unseen words, plus a gain for each of its
n-grams in the model. A bounded set of frequent n-grams is broadcast, and the rest are looked up by
a join. Bounded Bloom filters drop most unseen n-grams, which have zero gain, before that join.

Training needs no joins and shuffles the text twice: by last word to count the n-grams, and by
middle word to normalize them within their contexts.

The word v is the shard key of the n-grams v, v w and u v w. Both estimation and scoring process one
shard at a time, so little disk space is needed beyond the model itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.llm.bloom import BloomFilter
from firmroll.llm.corpus import broadcast_with_code
from firmroll.llm.kneser_ney import estimate_discounts
from firmroll.llm.ngram_counts import (
    HASH_PARQUET_OPTIONS,
    Arrays,
    Groups,
    count_ngrams,
    extended,
    figure,
    long_schema,
    map_groups,
    padded_word_hashes,
    unpack_stats,
)
from firmroll.llm.scratch_shards import ScratchShards
from firmroll.llm.words import slice_batches
from firmroll.runtime import (
    is_small_scan,
    materialize,
    run_concurrently,
    scratch_folder,
    scratch_space,
    spool,
    with_settings,
)
from firmroll.settings import SHUFFLE_PARTITIONS
from firmroll.sources.filesystem import listed_bytes

# Minimum vocabulary size assumed for unseen words. The observed size plus one is used if larger.
LEAST_ALPHABET = 1 << 21

# Log-probabilities are summed as integer multiples of this unit, so sums are order-independent.
_NATS_PER_UNIT = 2.0**-16
# For the same reason, discounts are summed as fixed-point integers with this scale.
_FIXED_POINT_SCALE = 10**7
# Delete shuffle files once a step is stored, hash join partitions that are small at runtime, and
# pack small files into one task. Spark has no per-query option for any of these.
_SHUFFLE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.files.openCostInBytes": "64k",
}
# Most entries are never looked up. As long as the lookup requests fit a runtime Bloom filter of
# this size, Spark drops those entries before the shuffle.
_RUNTIME_FILTER_CONF = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1m",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "256m",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "12000000",
}
# Use a hash join up to this many stored model bytes per partition, and a sort-merge join above it.
_MAX_HASH_JOIN_BYTES = 8 << 20
# Narrow numeric rows make small batches anyway. This limit makes Spark skip per-row size checks.
_NARROW_ROW_ARROW_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}
# Parquet v2 uses delta encoding, which stores sorted keys more compactly.
_SORTED_HASH_PARQUET_OPTIONS = HASH_PARQUET_OPTIONS | {"parquet.writer.version": "v2"}
# Maximum total number of Bloom filter slots across all shards.
_FILTER_SLOTS = 1 << 22
# Approximate number of unseen n-grams in a text per rare n-gram that is in the model.
_UNSEEN_PER_RARE = 4
# Sentinel shard for rows that need no lookup: ``key`` holds a gain and ``times`` the word count.
_RESOLVED = -1
_REQUEST_COLUMNS = ("doc_id", "key", "times")


@dataclass(frozen=True)
class TrigramModel:
    """A trained model over ``alphabet`` words, where each unseen word has probability ``unseen``.

    ``entries`` holds the ``order``, ``key`` and ``gain`` of every n-gram, and the ``probability``
    of unigrams. ``shards`` partitions the keys and gains, and ``known`` holds a Bloom filter of
    each shard's keys. ``frequent`` caches the gains of the most frequent n-grams per order, by key.
    """

    entries: DataFrame
    shards: Sequence[DataFrame]
    frequent: Sequence[pd.Series]
    known: Sequence[BloomFilter]
    alphabet: int
    unseen: float


def train(
    texts: DataFrame, frequent_grams: int = 1 << 18, shards: int = 4
) -> TrigramModel:
    """Train a model on a non-null ``text`` column, without pruning or merging words or trigrams.

    Up to ``frequent_grams`` n-grams of each order are broadcast and bypass the join. Estimation and
    later joins are split into ``shards`` to reduce the scratch space their shuffles need. Neither
    parameter affects the results. Empty input produces a uniform model.
    """
    spark = texts.sparkSession
    # The model must outlive the scratch tables it is built from.
    folder = scratch_folder(spark)
    with with_settings(spark, _SHUFFLE_CONF), scratch_space():
        counts = count_ngrams(texts, shards)
        discounts = np.rint(
            [
                estimate_discounts(histogram) * _FIXED_POINT_SCALE
                for histogram in counts.seen
            ]
        ).astype(int)
        discount_sql = (
            f"array({', '.join(f'{d}L' for d in discounts[0])})[int(least(count, 3))]"
        )
        unigrams = _with_backoff_mass(counts.words, discounts[1]).withColumn(
            "discount", F.expr(discount_sql)
        )
        totals = unigrams.selectExpr(
            "count_if(count > 0)", "sum(count)", f"sum(discount) / {_FIXED_POINT_SCALE}"
        )
        n_distinct, total, backoff_mass = totals.first()
        vocab_size, total, backoff_mass = (
            max(LEAST_ALPHABET, n_distinct + 1),
            total or 1,
            backoff_mass or 1.0,
        )
        hot_words = (
            _with_backoff_mass(counts.hot_words, discounts[1]).toArrow().to_pandas()
        )
        hot_pairs = (
            _with_backoff_mass(counts.hot_pairs, discounts[2]).toArrow().to_pandas()
        )
        hot_pairs.index = extended(hot_pairs["v"].to_numpy(), hot_pairs["w"].to_numpy())
        global_stats = _GlobalStats(
            discounts,
            total,
            backoff_mass * (1 / vocab_size),
            hot_words.set_index("w"),
            hot_pairs,
        )
        unigrams = spool(
            _build_unigram_entries(unigrams, global_stats),
            f"{folder}/words",
            **HASH_PARQUET_OPTIONS,
        )
        higher_order = _write_higher_order_entries(
            spark, counts.trigrams, global_stats, folder
        )
    entries = unigrams.unionByName(
        reduce(DataFrame.union, higher_order), allowMissingColumns=True
    )
    unigrams, slots = unigrams.select("key", "gain"), _FILTER_SLOTS // len(higher_order)
    shard_dfs = [
        df.select("key", "gain").union(
            unigrams.where(f"pmod(key, {len(higher_order)}) = {shard}")
        )
        for shard, df in enumerate(higher_order)
    ]
    with with_settings(spark, _SHUFFLE_CONF | _NARROW_ROW_ARROW_CONF):
        frequent = _frequent_gains(entries, frequent_grams)
        bloom_filters = run_concurrently(
            spark, *(partial(BloomFilter.of, df, slots) for df in shard_dfs)
        )
    return TrigramModel(
        entries,
        shard_dfs,
        frequent,
        bloom_filters,
        vocab_size,
        backoff_mass / total / vocab_size,
    )


def score(texts: DataFrame, model: TrigramModel, passes: int = 3) -> DataFrame:
    """Return ``n_words`` and ``log_probability`` per ``doc_id``, also scoring the end of text.

    Each of the ``passes`` scans the texts and stores the lookup requests for its model shards. More
    passes, up to one per shard, use less scratch space and do not affect the result. If the Bloom
    filters are saturated there are more lookups, so the texts are processed in several buckets.
    """
    spark = texts.sparkSession
    texts = texts.select("doc_id", "text")
    frequent_broadcast = broadcast_with_code(spark, model.frequent)
    shards = range(len(model.shards))
    false_positive_rate = np.mean(
        [bloom_filter.may_hold(np.arange(1000)) for bloom_filter in model.known]
    )
    gain_dfs = []
    n_buckets = (
        1
        if is_small_scan(model.entries)
        else 1 + int(_UNSEEN_PER_RARE * false_positive_rate)
    )
    with with_settings(spark, _SHUFFLE_CONF | _RUNTIME_FILTER_CONF), scratch_space():
        for bucket, first_shard in product(range(n_buckets), shards[:passes]):
            bucket_texts = texts.where(
                f"pmod(xxhash64(doc_id), {n_buckets}) = {bucket}"
            )
            gain_dfs += _compute_document_gains(
                bucket_texts, model, frequent_broadcast, shards[first_shard::passes]
            )
        by_doc = reduce(DataFrame.union, gain_dfs).groupBy("doc_id")
        unseen_baseline = (F.sum("n_words") + 1) * math.log(model.unseen)
        log_probability = (unseen_baseline + F.sum("gain") * _NATS_PER_UNIT).alias(
            "log_probability"
        )
        scores = materialize(
            by_doc.agg(F.sum("n_words").alias("n_words"), log_probability)
        )
    frequent_broadcast.destroy()
    return scores


@dataclass(frozen=True)
class _GlobalStats:
    """Corpus-wide statistics that cannot be computed from a single group of n-grams.

    Holds the ``discounts`` of each order, the ``total`` unigram count, each word's share of the
    unigram backoff mass (``inherited``), and the statistics of hot words and bigrams, by key.
    """

    discounts: np.ndarray
    total: int
    inherited: float
    hot_words: pd.DataFrame
    hot_pairs: pd.DataFrame


def _with_backoff_mass(contexts: DataFrame, discounts: np.ndarray) -> DataFrame:
    """Sum the ``discounts`` of each context's continuations into its backoff mass, ``spare``."""
    _, d1, d2, d3_plus = discounts
    backoff_mass_sql = f"once * {d1} + twice * {d2} + more * {d3_plus} AS spare"
    return contexts.selectExpr("* EXCEPT (once, twice, more)", backoff_mass_sql)


def _build_unigram_entries(words: DataFrame, overall: _GlobalStats) -> DataFrame:
    """Compute each word's fixed-point ``gain``, usage count (``uses``) and ``probability``."""
    discounted_count = f"(count - discount / {_FIXED_POINT_SCALE})"
    backoff_term = f"{overall.inherited}D"
    nats = f"log1p({discounted_count} / {backoff_term}) + if(total > 0, ln(spare / {_FIXED_POINT_SCALE} / total), 0)"
    return words.selectExpr(
        "1 AS order",
        "w AS key",
        f"int(rint(({nats}) / {_NATS_PER_UNIT}D)) AS gain",
        "greatest(count, total) AS uses",
        f"({discounted_count} + {backoff_term}) / {overall.total} AS probability",
    )


def _write_higher_order_entries(
    spark: SparkSession,
    trigrams: Iterator[DataFrame],
    overall: _GlobalStats,
    folder: str,
) -> list[DataFrame]:
    """Write each shard's bigram and trigram entries, whose contexts both end in ``v``."""
    stats_broadcast = broadcast_with_code(spark, overall)
    shard_dfs, depth = [], figure("depth")
    group_key = f"CASE {depth} WHEN 1 THEN v WHEN 2 THEN xxhash64(u, v) ELSE xxhash64(u, v, w) END"
    for shard, shard_trigrams in enumerate(trigrams):
        estimates = map_groups(
            shard_trigrams,
            group_key,
            partial(_estimate_entries, stats_broadcast),
            ["order", "key", "gain", "uses"],
        )
        entries = estimates.selectExpr(
            "int(order) AS order", "key", "int(gain) AS gain", "uses"
        )
        with with_settings(spark, _NARROW_ROW_ARROW_CONF):
            shard_dfs.append(
                spool(entries, f"{folder}/{shard}", **_SORTED_HASH_PARQUET_OPTIONS)
            )
    stats_broadcast.destroy()
    return shard_dfs


def _estimate_entries(held: Broadcast, trigrams: Arrays) -> Iterator[Arrays]:
    """Yield bigram and trigram entries for a batch of groups. Only hot contexts may be partial."""

    def override_hot_keys(
        sums: np.ndarray, keys: np.ndarray, hot_key_sums: pd.Series
    ) -> np.ndarray:
        positions = hot_key_sums.index.get_indexer(keys)
        sums = sums.copy()
        sums[positions >= 0] = hot_key_sums.to_numpy()[positions[positions >= 0]]
        return sums

    def sum_by_context(
        contexts: Groups, terms: np.ndarray, hot_key_sums: pd.Series
    ) -> np.ndarray:
        return override_hot_keys(contexts.sum(terms), contexts.keys, hot_key_sums)[
            contexts.number
        ]

    def build_entries(
        order: int, keys: np.ndarray, nats: np.ndarray, uses: np.ndarray
    ) -> Arrays:
        sort_indices = np.argsort(keys)
        keys = keys[sort_indices]
        uses = uses[sort_indices]
        gains = np.rint(nats[sort_indices] / _NATS_PER_UNIT).astype(np.int64)
        return {
            "order": np.full_like(keys, order),
            "key": keys,
            "gain": gains,
            "uses": uses,
        }

    global_stats, trigrams = held.value, unpack_stats(trigrams)
    hot_words = global_stats.hot_words
    hot_pairs = global_stats.hot_pairs
    u, v, w, count, is_bigram_row = (
        trigrams[name] for name in (*"uvw", "count", "leads")
    )
    context_keys = extended(u, v)
    bigram_keys = extended(v, w)
    unigram_count = override_hot_keys(trigrams["word_count"], w, hot_words["count"])
    bigram_count = override_hot_keys(
        trigrams["pair_count"], bigram_keys, hot_pairs["count"]
    )
    unigram_discount, bigram_discount, trigram_discount = (
        discounts[np.minimum(counts, 3)]
        for discounts, counts in zip(
            global_stats.discounts, (unigram_count, bigram_count, count)
        )
    )
    unigram_prob = (
        unigram_count - unigram_discount / _FIXED_POINT_SCALE + global_stats.inherited
    ) / global_stats.total

    bigram_contexts = Groups(v)
    discounted_count = bigram_count - bigram_discount / _FIXED_POINT_SCALE
    backoff_term = (
        sum_by_context(
            bigram_contexts, bigram_discount * is_bigram_row, hot_words["spare"]
        )
        / _FIXED_POINT_SCALE
        * unigram_prob
    )
    bigram_prob = (discounted_count + backoff_term) / sum_by_context(
        bigram_contexts, bigram_count * is_bigram_row, hot_words["total"]
    )
    rows = np.flatnonzero(is_bigram_row)
    follower_counts = (trigrams[name][rows] for name in ("once", "twice", "more"))
    backoff_mass = sum(
        n * discount
        for n, discount in zip(follower_counts, global_stats.discounts[2, 1:])
    )
    backoff_mass = (
        override_hot_keys(backoff_mass, bigram_keys[rows], hot_pairs["spare"])
        / _FIXED_POINT_SCALE
    )
    total = override_hot_keys(
        trigrams["total"][rows], bigram_keys[rows], hot_pairs["total"]
    )
    backoff_weight = np.divide(
        backoff_mass, total, out=np.ones(len(rows)), where=total > 0
    )
    nats = np.log1p(discounted_count[rows] / backoff_term[rows]) + np.log(
        backoff_weight
    )
    yield build_entries(
        2, bigram_keys[rows], nats, np.maximum(bigram_count[rows], total)
    )

    rows, discounted_count = (
        np.flatnonzero(count),
        count - trigram_discount / _FIXED_POINT_SCALE,
    )
    backoff_term = (
        sum_by_context(Groups(context_keys), trigram_discount, hot_pairs["spare"])
        / _FIXED_POINT_SCALE
        * bigram_prob
    )
    yield build_entries(
        3,
        extended(context_keys, w)[rows],
        np.log1p(discounted_count[rows] / backoff_term[rows]),
        count[rows],
    )


def _frequent_gains(entries: DataFrame, limit: int) -> list[pd.Series]:
    """Collect the gains of up to ``limit`` most frequent n-grams per order, never splitting ties."""
    histogram = sorted(entries.groupBy("order", "uses").count().collect(), reverse=True)
    orders, uses, sizes = np.array(histogram, np.int64).reshape(-1, 3).T
    excluded_uses = (
        uses[orders == n][sizes[orders == n].cumsum() > limit] for n in (1, 2, 3)
    )
    cutoffs = ", ".join(f"{excluded.max(initial=0)}L" for excluded in excluded_uses)
    frequent_entries = entries.where(f"uses > array({cutoffs})[order - 1]").select(
        "order", "key", "gain"
    )
    orders, keys, gains = (
        column.to_numpy() for column in frequent_entries.toArrow().columns
    )
    return [pd.Series(gains[orders == n], keys[orders == n]) for n in (1, 2, 3)]


def _compute_document_gains(
    texts: DataFrame, model: TrigramModel, frequent: Broadcast, shards: Sequence[int]
) -> list[DataFrame]:
    """Materialize partial sums of each document's ``gain`` and ``n_words`` for these ``shards``."""
    spark = texts.sparkSession
    filters_broadcast = broadcast_with_code(
        spark, {shard: model.known[shard] for shard in shards}
    )
    build_requests = partial(
        _build_lookup_requests, frequent, filters_broadcast, len(model.shards)
    )
    requests = ScratchShards(
        spark, long_schema(_REQUEST_COLUMNS), **HASH_PARQUET_OPTIONS
    )
    requests.add(
        texts.mapInArrow(build_requests, long_schema([*_REQUEST_COLUMNS, "shard"]))
    )
    filters_broadcast.destroy()
    gain_dfs = [requests.read(_RESOLVED).toDF("doc_id", "gain", "n_words")]
    for shard in shards:
        gain_dfs.append(spool(_join_gains(requests.read(shard), model.shards[shard])))
        requests.remove(shard)
    return gain_dfs


def _build_lookup_requests(
    frequent: Broadcast,
    known: Broadcast,
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield n-gram lookup requests for the shards whose Bloom filters are in ``known``.

    Each key that passes the Bloom filter and is not in ``frequent`` is requested once per document,
    with its count in ``times``. One extra row per document holds the gain summed within the task.
    """

    def build_batch(shard: int, *columns: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            [*columns, np.full(len(columns[0]), shard)], [*_REQUEST_COLUMNS, "shard"]
        )

    for batch in slice_batches(batches):
        doc_ids = batch["doc_id"].to_numpy()
        resolved_gains = np.zeros(len(batch), np.int64)
        padded_hashes, word_counts = padded_word_hashes(batch["text"])
        row_indices = np.repeat(np.arange(len(batch)), word_counts + 3)
        shard_ids = padded_hashes % shards
        for shard, bloom_filter in known.value.items():
            candidates = _find_candidate_ngrams(
                padded_hashes,
                word_counts,
                np.flatnonzero(shard_ids == shard),
                bloom_filter,
            )
            requests = []
            for gains, (positions, keys) in zip(frequent.value, candidates):
                rows = row_indices[positions]
                gain_indices = gains.index.get_indexer(keys)
                hits = np.flatnonzero(gain_indices >= 0)
                misses = np.flatnonzero(gain_indices < 0)
                np.add.at(
                    resolved_gains,
                    rows[hits],
                    gains.to_numpy()[gain_indices[hits]].astype(np.int64),
                )
                requests.append((rows[misses], keys[misses]))
            rows, keys, occurrences = _count_row_key_pairs(
                *map(np.concatenate, zip(*requests))
            )
            yield build_batch(shard, doc_ids[rows], keys, occurrences)
        yield build_batch(
            _RESOLVED, doc_ids, resolved_gains, word_counts * (0 in known.value)
        )


def _find_candidate_ngrams(
    padded_hashes: np.ndarray,
    word_counts: np.ndarray,
    positions: np.ndarray,
    known: BloomFilter,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and keys of the n-grams that pass the Bloom filter, by order.

    For each word v at ``positions``, the n-grams checked are v, v w and u v w.
    """

    def apply_bloom_filter(
        positions: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hits = np.flatnonzero(known.may_hold(keys))
        return positions[hits], keys[hits]

    # A text's second start token is not predicted, but it ends both contexts of the first word.
    has_previous = np.ones(len(padded_hashes) + 1, bool)
    has_previous[0] = has_previous[np.cumsum(word_counts + 3)] = False
    unigram_positions = positions[has_previous[positions]]
    bigram_positions = positions[has_previous[positions + 1]]
    yield apply_bloom_filter(unigram_positions, padded_hashes[unigram_positions])
    bigram_positions, keys = apply_bloom_filter(
        bigram_positions,
        extended(padded_hashes[bigram_positions], padded_hashes[bigram_positions + 1]),
    )
    yield bigram_positions, keys
    # A trigram can only be in the model if its trailing bigram is.
    trigram_positions = bigram_positions[has_previous[bigram_positions]]
    yield apply_bloom_filter(
        trigram_positions,
        reduce(
            extended, (padded_hashes[trigram_positions + shift] for shift in (-1, 0, 1))
        ),
    )


def _join_gains(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Join lookup requests to a shard's entries and sum the ``gain`` per document."""
    bytes_per_partition = listed_bytes(entries) / SHUFFLE_PARTITIONS.of(
        entries.sparkSession
    )
    strategy = (
        "shuffle_hash" if bytes_per_partition <= _MAX_HASH_JOIN_BYTES else "merge"
    )
    # Most hot keys are broadcast or unseen and never reach this join. AQE handles remaining skew.
    aggregates = "sum(times * gain) AS gain", "0L AS n_words"
    return (
        requests.join(entries.hint(strategy), "key")
        .groupBy("doc_id")
        .agg(*map(F.expr, aggregates))
    )


def _count_row_key_pairs(rows: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
    """Return the distinct (row, key) pairs and their counts."""
    pairs = pa.table({"row": rows, "key": keys}).group_by(
        ["row", "key"], use_threads=False
    )
    pair_counts = pairs.aggregate([([], "count_all")])
    return [pair_counts[name].to_numpy() for name in ("row", "key", "count_all")]
