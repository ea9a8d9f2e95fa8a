"""Classify document quality by perplexity under a model of trusted text, with per-language thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.llm import trigram_model
from firmroll.llm.corpus import select_texts
from firmroll.operators.skew import KeyCounts
from firmroll.runtime import materialize, scratch_space

# Perplexities are rounded up by at most 0.1%, so that their quantiles come from a small histogram.
_STEPS_PER_NAT = 1000


def classify_by_perplexity(
    documents: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.99,
    min_trusted_docs: int = 20,
    passes: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``threshold`` and ``kept`` per document.

    ``trusted_ids`` lists the ``doc_id`` of known good documents. Texts are split into two folds by
    hash, and each fold is scored by a Kneser-Ney trigram model trained on the other's trusted texts.
    This prevents leakage, even through exact duplicates, so all scores are comparable.
    A language's ``threshold`` is the ``quantile`` of its trusted documents' perplexities, so that
    fraction of good text is ``kept`` however much of the corpus is low quality. A language with fewer
    than ``min_trusted_docs`` gets the highest quantile of any language, including its own. With no
    trusted documents, the threshold is null and rejects nothing. ``passes`` only bounds scratch space.

    A null ``lang`` is treated as a separate language. Scores equal to the threshold are kept. A text
    that is null or has no words has a null perplexity and is not kept. Rows without an id, duplicate
    rows, extra columns and empty tables follow the conventions of :mod:`firmroll.llm`.
    """
    texts = select_texts(documents, lang="lang")
    trusted_ids = materialize(
        trusted_ids.select(F.col("doc_id").cast("long")).dropna().distinct()
    )
    prefiltered_texts = KeyCounts(trusted_ids, ["doc_id"]).narrow(texts, ["doc_id"])

    def score_fold(in_fold: Column) -> DataFrame:
        with scratch_space():
            model = trigram_model.train(
                prefiltered_texts.filter(~in_fold).join(trusted_ids, "doc_id", "semi")
            )
            return trigram_model.score(texts.filter(in_fold), model, passes)

    in_first_fold = F.xxhash64("text") < 0
    scores = materialize(
        score_fold(in_first_fold)
        .union(score_fold(~in_first_fold))
        .join(texts.select("doc_id", "lang"), "doc_id")
        .selectExpr(
            "doc_id",
            "struct(lang) AS language",
            "n_words",
            "if(n_words > 0, -log_probability / (n_words + 1), NULL) AS nats",
        )
    )
    trusted_scores = scores.filter("n_words > 0").join(trusted_ids, "doc_id", "semi")
    thresholds = materialize(_quantiles_by_language(trusted_scores, quantile))
    max_threshold = F.lit(thresholds.agg(F.max("limit")).first()[0]).cast("double")
    return (
        scores.join(
            thresholds.filter(F.col("documents") >= min_trusted_docs),
            "language",
            "left",
        )
        .withColumn("limit", F.coalesce("limit", max_threshold))
        .selectExpr(
            "doc_id",
            "language.lang",
            "n_words",
            "exp(nats) AS perplexity",
            "exp(limit) AS threshold",
            "n_words > 0 AND coalesce(nats <= limit, true) AS kept",
        )
    )


def _quantiles_by_language(scores: DataFrame, quantile: float) -> DataFrame:
    """Return the number of ``documents`` and the quantile of ``nats`` (as ``limit``) per ``language``."""
    rounded_nats = f"ceil(nats * {_STEPS_PER_NAT}) / {_STEPS_PER_NAT}"
    quantile_expr = (
        f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY {rounded_nats})"
    )
    return scores.groupBy("language").agg(
        F.expr(quantile_expr).alias("limit"), F.count("*").alias("documents")
    )
