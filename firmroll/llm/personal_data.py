"""Detect personal data (PII) with weak supervision, using only built-in Spark expressions on the corpus.

1. Regular expressions extract candidate spans.
2. Pattern, gazetteer and context labelers vote on each candidate, or abstain.
3. Spark counts the combinations of votes. From those counts, expectation-maximisation estimates how
   reliable each labeler is and how likely each combination is to be personal data.
4. A logistic span classifier is trained on these soft labels, with surface features that no labeler
   uses, and scores every candidate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.functions.binding import let
from firmroll.llm.corpus import select_texts
from firmroll.llm.label_model import fit_classifier, fit_label_model
from firmroll.llm.personal_data_kinds import KINDS, PersonalDataKind
from firmroll.llm.spans import mask_spans
from firmroll.runtime import spool

MASK = "[PERSONAL]"

_CONTEXT_CHARACTERS = 40
# Bounds the rows collected to the driver: up to 3 ** labelers * 2 ** surface features per kind.
_MAX_LABELERS = 8
_SURFACE_FEATURES = (
    ("before", r"(\A|\n)\z"),
    ("before", r": ?\z"),
    ("before", r"[\p{L}\p{N}_/=]\z"),
    ("after", r"\A[\p{L}\p{N}_/=]"),
)


@dataclass(frozen=True)
class DetectionResult:
    """The detected ``spans``, and the estimated ``reliabilities`` by kind and labeler."""

    spans: DataFrame
    reliabilities: dict[str, dict[str, float]]


def find_personal_data(
    documents: DataFrame,
    threshold: float = 0.5,
    kinds: Sequence[PersonalDataKind] = KINDS,
) -> DetectionResult:
    """Detect spans, each with ``doc_id``, ``kind``, ``start``, ``end``, ``base`` and ``probability``.

    Email addresses, IP addresses, card numbers and international phone numbers that pass validation
    are ``base`` spans and are always reported. Any other candidate is reported if it has at least one
    positive vote, its classifier score exceeds ``threshold``, and it is not contained in another
    span. Candidates that failed validation get a kind such as ``card_like``. Offsets are zero-based
    code point positions, and the end is exclusive.

    A null or empty text has no spans. Rows without an id, duplicate rows, extra columns and empty
    tables follow the conventions of :mod:`firmroll.llm`.
    """
    if any(len(kind.labelers) > _MAX_LABELERS for kind in kinds):
        raise ValueError(f"a kind can have at most {_MAX_LABELERS} labelers")
    candidates = spool(
        _with_votes(_find_candidates(select_texts(documents), kinds), kinds)
    )
    vote_counts = sorted(
        candidates.groupBy("kind", "votes", "features").count().collect()
    )

    weights = {kind.name: [] for kind in kinds}
    reliabilities = {}
    for kind in kinds:
        if kind_rows := [row[1:] for row in vote_counts if row.kind == kind.name]:
            votes, features, counts = map(np.array, zip(*kind_rows))
            model = fit_label_model(
                votes, counts, np.array([labeler.trust for labeler in kind.labelers])
            )
            weights[kind.name] = fit_classifier(
                features, counts, model.posteriors
            ).tolist()
            labeler_names = [labeler.name for labeler in kind.labelers]
            reliabilities[kind.name] = dict(
                zip(labeler_names, model.reliabilities.tolist())
            )

    kind_weights = _by_kind(
        kinds, lambda kind: F.lit(weights[kind.name]).cast("array<double>")
    )
    terms = F.zip_with(
        "features", kind_weights, lambda feature, weight: feature * weight
    )
    logit = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    accepted = candidates.withColumn("probability", 1 / (1 + F.exp(-logit))).filter(
        f"base OR array_contains(votes, 1) AND probability > {threshold}"
    )
    outermost_first = ("start", F.desc("end"), F.desc("base"), "kind")
    doc_window = Window.partitionBy("doc_id").orderBy(*outermost_first)
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        accepted.withColumn("reach", max_previous_end)
        .filter("base OR reach IS NULL OR end > reach")
        .withColumn("kind", F.expr("if(validity = 'failed', kind || '_like', kind)"))
        .select("doc_id", "kind", "start", "end", "base", "probability")
    )
    return DetectionResult(spans, reliabilities)


def mask_personal_data(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the documents with the given spans masked."""
    return mask_spans(documents, spans, MASK)


def _find_candidates(texts: DataFrame, kinds: Sequence[PersonalDataKind]) -> DataFrame:
    """Return every match of every kind with its ``value``, ``start``, ``end`` and surrounding text.

    Spark does not return match offsets. Since a text alternates between gaps and matches, the
    offsets are derived from a running sum of their lengths.
    """
    prefilters = {
        "digit": F.col("text").rlike("[0-9]"),
        "at_sign": F.col("text").contains("@"),
    }
    matches = F.concat(*map(_extract_matches, kinds))
    match_window = Window.partitionBy("doc_id", "kind").orderBy("number")
    return (
        texts.withColumns(prefilters)
        .select("doc_id", F.inline(matches))
        .withColumn("end", F.sum("advance").over(match_window).cast("int"))
        .withColumn("start", F.expr("end - length(value)"))
    )


def _extract_matches(kind: PersonalDataKind) -> Column:
    def build_match_structs(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, index: F.struct(
                F.lit(kind.name).alias("kind"),
                index.alias("number"),
                value.alias("value"),
                (F.length(gaps[index]) + F.length(value)).alias("advance"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    def add_context(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split("text", kind.pattern))
        return let(gaps, lambda bound_gaps: build_match_structs(values, bound_gaps))

    text = (
        F.when(F.col(kind.clue), F.col("text")).otherwise("")
        if kind.clue
        else F.col("text")
    )
    return let(F.regexp_extract_all(text, F.lit(kind.pattern), 0), add_context)


def _with_votes(candidates: DataFrame, kinds: Sequence[PersonalDataKind]) -> DataFrame:
    """Add the labeler ``votes`` and classifier ``features`` to each candidate, and drop its text."""
    is_valid = _by_kind(kinds, lambda kind: F.expr(kind.valid or "boolean(NULL)"))
    votes = _by_kind(
        kinds, lambda kind: F.array(*(labeler.vote() for labeler in kind.labelers))
    )
    surface_features = [
        F.col(field).rlike(pattern) for field, pattern in _SURFACE_FEATURES
    ]
    features = F.concat(
        F.array(F.lit(True), *surface_features),
        F.transform("votes", lambda vote: vote > 0),
        F.transform("votes", lambda vote: vote < 0),
    )
    return (
        candidates.withColumn("valid", is_valid)
        .withColumn(
            "validity", F.expr("nvl2(valid, if(valid, 'passed', 'failed'), NULL)")
        )
        .withColumn("votes", votes)
        .withColumns(
            {"features": features.cast("array<int>"), "base": F.expr("valid <=> true")}
        )
        .select(
            "doc_id", "kind", "start", "end", "validity", "base", "votes", "features"
        )
    )


def _by_kind(
    kinds: Sequence[PersonalDataKind], build_expr: Callable[[PersonalDataKind], Column]
) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == kind.name, build_expr(kind)) for kind in kinds)
    )
