"""Language identification using Kneser-Ney character models, with calibrated rejection.

Character n-grams of labelled texts are counted in Spark, and each language's model is stored in
arrays sorted by hash. A text is assigned to the language whose model gives the lowest per-character
cross-entropy. The allowed excess over that language's baseline is calibrated on held-out texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.llm.corpus import broadcast_with_code, materialize_scan, select_texts
from firmroll.llm.kneser_ney import estimate_discounts
from firmroll.llm.words import GOLDEN_GAMMA, slice_batches, mix64
from firmroll.operators.skew import splittable
from firmroll.runtime import materialize, scratch_space, spool

UNDETERMINED = "und"

# Approximate number of Unicode letters. Sets the uniform base probability for unseen letters.
_ALPHABET_SIZE = 140_000
_PADDING = "^"
_CHARACTERS_PER_STEP = 1 << 20
_MAX_NGRAMS_IN_MEMORY = 1 << 18
_HELD_OUT_EVERY = 10
_MIN_HELD_OUT = 10
# Cross-entropy variance shrinks with text length like that of a sample mean, but topic and style
# also vary. This sets a floor equal to the variance of a mean over this many characters.
_VARIANCE_FLOOR_LENGTH = 1000
_STANDARD_ERROR_SQL = f"sqrt(1 / n_symbols + 1 / {_VARIANCE_FLOOR_LENGTH})"


@dataclass(frozen=True)
class CharacterModel:
    """Sorted ``hashes`` with discounted n-gram probabilities (``shares``) and context backoffs."""

    hashes: np.ndarray
    shares: np.ndarray
    backoffs: np.ndarray

    @staticmethod
    def from_shares(
        ngrams_by_order: Sequence[tuple[np.ndarray, np.ndarray]],
    ) -> CharacterModel:
        """Build a model from each order's n-grams (code point rows) and discounted probabilities.

        The backoff weight of a context is its remaining probability mass.
        """
        entries = []
        for ngrams, probs in ngrams_by_order:
            contexts, index = np.unique(_hash_rows(ngrams[:, :-1]), return_inverse=True)
            entries.append(
                (_hash_rows(ngrams), contexts, probs, 1 - np.bincount(index, probs))
            )
        hashes = np.unique(
            np.concatenate([part for entry in entries for part in entry[:2]])
        )
        model = CharacterModel(
            hashes, np.zeros(len(hashes), "f4"), np.ones(len(hashes), "f4")
        )
        for ngram_hashes, context_hashes, probs, backoffs in entries:
            model.shares[np.searchsorted(hashes, ngram_hashes)] = probs
            model.backoffs[np.searchsorted(hashes, context_hashes)] = backoffs
        return model

    def weights(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's discounted probability and backoff weight, or 0 and 1 if unseen."""
        idx = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        found = self.hashes[idx] == hashes
        return np.where(found, self.shares[idx], 0), np.where(
            found, self.backoffs[idx], 1
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and baseline cross-entropies (``usual``), with a rejection tolerance."""

    order: int
    models: Mapping[str, CharacterModel]
    usual: Mapping[str, float] = field(default_factory=dict)
    tolerance: float = math.inf


def train_identifier(
    documents: DataFrame,
    order: int = 4,
    false_rejection: float = 0.002,
    most_texts: int = 20_000,
    max_languages: int = 1_000,
) -> LanguageIdentifier:
    """Train on the full ``text`` of up to ``most_texts`` documents with a non-null ``lang``.

    Every task loads the models and no n-grams are pruned, so this limit is what keeps them small.
    If there are more labelled documents, they are sampled by id hash, with roughly the same number
    per language.

    First, 10% of the texts are held out to calibrate the tolerance to a false rejection rate of
    ``false_rejection``. Rejection is disabled for any language with no held-out texts, and for all
    languages if fewer than ten texts were held out.
    """
    labelled = select_texts(documents, lang="lang").where("lang IS NOT NULL")
    texts = _sample_training_texts(labelled, most_texts, max_languages)
    texts = texts.withColumn(
        "held_out", F.expr(f"pmod(xxhash64(text), {_HELD_OUT_EVERY}) = 0")
    )
    with scratch_space():
        counts = materialize_scan(_count_ngrams(texts, order))
        initial = LanguageIdentifier(
            order, _estimate_models(counts.where("NOT held_out"), order)
        )
        scored = materialize_scan(
            _predict_best_languages(texts.where("held_out"), initial).dropna()
        )
        baselines, tolerance = _calibrate(scored, false_rejection)
        all_counts = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        return LanguageIdentifier(
            order, _estimate_models(all_counts, order), baselines, tolerance
        )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy`` and ``accepted`` per document.

    Texts are lowercased and only their letters are used. ``lang_pred`` is the best-fitting trained
    language, with ties broken by name, and ``score`` is its confidence relative to the others, from
    0 to 1. ``accepted`` is false if even that language fits too poorly. Null texts, texts without
    letters, and all texts if there are no models get ``und`` with score 0 and are not accepted.
    Null ids, duplicate rows, extra columns and empty tables follow the conventions of
    :mod:`firmroll.llm`.
    """
    baselines = F.map_from_arrays(
        F.lit(list(identifier.usual)).cast("array<string>"),
        F.lit(list(identifier.usual.values())).cast("array<double>"),
    )
    excess = (F.col("cross_entropy") - baselines[F.col("lang_pred")]) / F.expr(
        _STANDARD_ERROR_SQL
    )
    accepted = F.coalesce(
        excess <= identifier.tolerance, F.col("cross_entropy").isNotNull()
    )
    predictions = _predict_best_languages(select_texts(documents), identifier)
    return materialize_scan(
        predictions.withColumn("accepted", accepted).drop("n_symbols")
    )


def log_probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per model, the log-probability of each n-gram's last character given its context."""
    starts = range(ngrams.shape[1] - 1, -1, -1)
    hashes = np.array(
        [[_hash_rows(ngrams[:, i:]), _hash_rows(ngrams[:, i:-1])] for i in starts]
    )
    index, unique_hashes = pd.factorize(hashes.ravel(), sort=True)
    for model in models:
        discounted_probs, backoffs = model.weights(unique_hashes)
        probabilities = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for ngram_idx, context_idx in index.reshape(hashes.shape):
            probabilities = (
                discounted_probs[ngram_idx] + backoffs[context_idx] * probabilities
            )
        yield np.log(probabilities)


def _sample_training_texts(
    labelled: DataFrame, most_texts: int, max_languages: int
) -> DataFrame:
    """Sample up to ``most_texts`` rows, stratified by ranking on id hash times language size."""
    sizes = dict(labelled.groupBy("lang").count().take(max_languages + 1))
    if len(sizes) > max_languages:
        raise ValueError(f"lang has more values than {max_languages} languages")
    if sum(sizes.values()) <= most_texts:
        return labelled
    size = F.create_map(*(F.lit(part) for entry in sizes.items() for part in entry))[
        F.col("lang")
    ]
    sort_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53 * size
    # The key approximates a row's rank within its language, so skip rows far beyond the limit.
    candidates = labelled.where(sort_key <= 2 * most_texts + 100)
    sampled = materialize(
        candidates.orderBy(sort_key, "doc_id").select("doc_id").limit(most_texts)
    )
    return labelled.join(F.broadcast(sampled), "doc_id", "semi")


def _hash_rows(code_points: np.ndarray) -> np.ndarray:
    hashes = np.full(
        len(code_points), mix64(np.array([1 + code_points.shape[1]], np.uint64))[0]
    )
    for column in code_points.T:
        hashes ^= column
        hashes *= GOLDEN_GAMMA
    return hashes


def _encode_symbols(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to padded, single-spaced words; return all code points and text lengths."""
    words = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
    )
    has_letter = pc.match_substring_regex(words, r"\pL").to_pylist()
    padded = [
        f"{_PADDING * (order - 1)}{text.strip(' ')} " if is_valid else ""
        for text, is_valid in zip(words.to_pylist(), has_letter)
    ]
    return np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), np.array(
        [*map(len, padded)]
    )


def _iter_ngram_chunks(
    symbols: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each chunk's start offset, distinct n-grams and position-to-n-gram index."""
    for start in range(0, len(symbols) - order + 1, _CHARACTERS_PER_STEP):
        ngrams = sliding_window_view(symbols, order)[
            start : start + _CHARACTERS_PER_STEP
        ]
        index, unique_hashes = pd.factorize(_hash_rows(ngrams), size_hint=1 << 16)
        positions = np.empty(len(unique_hashes), np.intp)
        positions[index] = np.arange(len(index))
        yield start, ngrams[positions], index


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each ``gram``, grouped by ``lang`` and ``held_out``."""
    keys = ["lang", "held_out"]

    def count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in slice_batches(batches, 4 * _CHARACTERS_PER_STEP):
            for rows in batch.select(keys).to_pandas().groupby(keys).indices.values():
                for _, ngrams, index in _iter_ngram_chunks(
                    _encode_symbols(batch["text"].take(rows), order)[0], order
                ):
                    valid = ngrams[:, -1] != ord(_PADDING)
                    strings = ngrams[valid].view(f"<U{order}").ravel()
                    group = {
                        key: pa.repeat(batch[key][rows[0]], len(strings))
                        for key in keys
                    }
                    yield pa.table(
                        {**group, "gram": strings, "count": np.bincount(index)[valid]}
                    )

    def merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(partial_counts).group_by(
            [*keys, "gram"], use_threads=False
        )
        return grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for counts in count_slices(batches):
            buffer.append(counts)
            if sum(map(len, buffer)) > 2 * _MAX_NGRAMS_IN_MEMORY:
                buffer = [merge_counts(buffer)]
                if len(buffer[0]) > _MAX_NGRAMS_IN_MEMORY:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from merge_counts(buffer).to_batches()

    return (
        texts.select(*keys, "text")
        .mapInArrow(
            count_batches, "lang string, held_out boolean, gram string, count long"
        )
        .groupBy(*keys, "gram")
        .agg(F.sum("count").alias("count"))
    )


def _estimate_models(counts: DataFrame, order: int) -> dict[str, CharacterModel]:
    """Estimate one model per language from all of its n-gram ``counts``."""
    ngrams = spool(_expand_ngram_orders(counts, order))
    keys = ["lang", "width"]
    count_exprs = (
        F.expr(f"count_if(weight = {frequency})") for frequency in (1, 2, 3, 4)
    )
    count_of_counts = {
        row[:2]: row[2:] for row in ngrams.groupBy(*keys).agg(*count_exprs).collect()
    }
    totals = splittable(
        ngrams.groupBy("lang", "context").agg(F.sum("weight").alias("total"))
    )
    table = ngrams.join(totals, ["lang", "context"]).drop("context").toArrow()

    def compute_probs(lang: str, width: int) -> tuple[np.ndarray, np.ndarray]:
        subset = table.filter((pc.field("lang") == lang) & (pc.field("width") == width))
        subset = subset.sort_by("gram")
        code_points = np.frombuffer(
            "".join(subset["gram"].to_pylist()).encode("utf-32-le"), "<u4"
        )
        weights = subset["weight"].to_numpy()
        discounts = estimate_discounts(count_of_counts[lang, width])[
            np.minimum(weights, 3)
        ]
        return (
            code_points.reshape(-1, width),
            (weights - discounts) / subset["total"].to_numpy(),
        )

    return {
        lang: CharacterModel.from_shares(
            [compute_probs(lang, width) for width in range(1, order + 1)]
        )
        for lang in sorted({lang for lang, _ in count_of_counts})
    }


def _expand_ngram_orders(counts: DataFrame, order: int) -> DataFrame:
    """Return each ``gram`` of every ``width`` with its ``context`` and Kneser-Ney ``weight``."""
    ngrams_by_order = [counts.selectExpr("lang", "gram", "count AS weight")]
    for _ in range(order - 1):
        # Lower orders use continuation counts: the number of distinct preceding characters.
        suffixes = ngrams_by_order[-1].groupBy(
            "lang", F.expr("substring(gram, 2) AS gram")
        )
        ngrams_by_order.append(suffixes.agg(F.count("*").alias("weight")))
    return reduce(DataFrame.union, ngrams_by_order).selectExpr(
        "*", "length(gram) AS width", "left(gram, length(gram) - 1) AS context"
    )


def _predict_best_languages(
    texts: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Return ``lang_pred``, ``score``, ``cross_entropy`` (in nats) and ``n_symbols`` per text."""
    labels = np.array([*identifier.models, UNDETERMINED], object)
    identifier_bc = broadcast_with_code(texts.sparkSession, identifier)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 4 * _CHARACTERS_PER_STEP):
            nll, lengths = _negative_log_likelihoods(batch["text"], identifier_bc.value)
            unknown = (lengths == 0) | (not identifier_bc.value.models)
            entropies = nll / np.maximum(lengths, 1)
            min_entropy = entropies.min(axis=0)
            # Characters are strongly correlated, so scale by the square root of the length.
            confidence = 1 / np.exp((min_entropy - entropies) * np.sqrt(lengths)).sum(
                axis=0
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels[
                        np.where(unknown, -1, entropies.argmin(axis=0))
                    ],
                    "score": np.where(unknown, 0, confidence),
                    "cross_entropy": pa.array(min_entropy, mask=unknown),
                    "n_symbols": pa.array(lengths, mask=unknown),
                }
            )

    schema = "doc_id long, lang_pred string, score double, cross_entropy double, n_symbols long"
    return texts.select("doc_id", "text").mapInArrow(score_batches, schema)


def _negative_log_likelihoods(
    texts: pa.Array, identifier: LanguageIdentifier
) -> tuple[np.ndarray, np.ndarray]:
    """Return negative log-likelihoods per language and text, and scored symbol counts per text."""
    symbols, lengths = _encode_symbols(texts, identifier.order)
    non_empty = np.flatnonzero(lengths)
    text_starts = (np.cumsum(lengths) - lengths)[non_empty]
    nll = np.zeros((max(len(identifier.models), 1), len(texts)))
    for start, ngrams, index in _iter_ngram_chunks(symbols, identifier.order):
        first, end = np.searchsorted(text_starts, [start + 1, start + len(index)])
        offsets = np.maximum(text_starts[first - 1 : end] - start, 0)
        valid = ngrams[:, -1] != ord(_PADDING)
        for row, log_probs in zip(
            nll, log_probabilities([*identifier.models.values()], ngrams)
        ):
            row[non_empty[first - 1 : end]] -= np.add.reduceat(
                (log_probs * valid)[index], offsets
            )
    return nll, np.maximum(lengths - identifier.order + 1, 0)


def _calibrate(
    scored: DataFrame, false_rejection: float
) -> tuple[dict[str, float], float]:
    """Return each language's baseline cross-entropy and the tolerance for standardized excess.

    The tolerance is the conformal quantile of the held-out excesses. With too few samples, it falls
    back to Cantelli's inequality, which holds for any distribution with the same variance.
    """
    weighted_mean = f"sum(cross_entropy / pow({_STANDARD_ERROR_SQL}, 2)) / sum(1 / pow({_STANDARD_ERROR_SQL}, 2))"
    # One row per language.
    baselines = scored.groupBy("lang_pred").agg(
        F.expr(f"round({weighted_mean}, 6) AS usual")
    )
    # Cross-entropies are bounded, so binning yields at most a few tens of thousands of rows.
    excess_bin = F.expr(
        f"ceil((cross_entropy - usual) / {_STANDARD_ERROR_SQL} * 20) / 20 AS excess"
    )
    histogram = sorted(
        scored.join(F.broadcast(baselines), "lang_pred")
        .groupBy(excess_bin)
        .count()
        .collect()
    )
    excesses, counts = np.array(histogram, float).reshape(-1, 2).T
    total = counts.sum()
    if total < _MIN_HELD_OUT:
        return {}, math.inf
    if (rank := (1 - false_rejection) * (total + 1)) <= total:
        tolerance = excesses[np.searchsorted(np.cumsum(counts), rank)]
    else:
        tolerance = math.sqrt(
            (1 / false_rejection - 1) * (counts @ excesses**2) / total
        )
    return dict(baselines.collect()), float(tolerance)
