"""Tests for PII span detection. All names, numbers and addresses are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from firmroll.llm.label_model import fit_classifier, fit_label_model
from firmroll.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm import brute_force
from tests.llm.corpora import by_id, documents, prose


def test_base_spans_match_reference_on_random_texts(spark):
    rng = random.Random(0)
    fragments = (
        "a@b.c @ . . - + +1 ( ) 0 1 25 256 0255 1.2.3. 4111 5550143 x_ 😀 é".split()
        + [" "]
    )
    texts = ["".join(rng.choices(fragments, k=50)) for _ in range(800)]
    spans = find_personal_data(documents(spark, texts)).spans.filter("base")
    expected = [
        (n, *s)
        for n, text in enumerate(texts)
        for s in brute_force.find_pii_spans(text)
    ]
    assert sorted(tuple(row)[:4] for row in spans.collect()) == sorted(expected)
    assert {span[1] for span in expected} == {"email", "ip", "card", "phone"}


def test_handles_very_long_runs_and_many_matches(spark):
    runs = ["7" * 300_000, "1 " * 150_000, "a" * 300_000 + "@", "a@b" + ".c" * 150_000]
    spans = find_personal_data(documents(spark, [*runs, "a@b.c " * 20_000])).spans
    assert Counter(row.doc_id for row in spans.collect()) == {3: 1, 4: 20_000}


def test_labelling_function_votes_resolve_ambiguous_matches(spark):
    positives = {
        "Dear Maria Garcia, welcome": ("person", "Maria Garcia"),
        "ask Dr. Zuri Okoro about it": ("person", "Zuri Okoro"),
        "call (202) 555-0143 today": ("local_phone", "(202) 555-0143"),
        "SSN: 078-05-1120": ("national_id", "078-05-1120"),
        "born on 1984-03-07 in town": ("birth_date", "1984-03-07"),
        "she lives at 12 Maple Street now": ("address", "12 Maple Street"),
        "my visa card 4111 1111 1111 1112 ends": ("card_like", "4111 1111 1111 1112"),
        "phone +1 (202) 555-0143": ("phone", "+1 (202) 555-0143"),
    }
    negatives = [
        "under the Apache License, Version 2.0.",
        "the Green Valley is wide",
        "published 2019-03-07 and again 2020-01-01",
        "order 9807915762804491 has shipped",
        "part 202.555.0143 fits",
        prose(0, 300),
    ]
    texts = [*positives, *negatives] * 20
    corpus = documents(spark, texts)
    detection = find_personal_data(corpus)
    detected = [
        (texts[row.doc_id], (row.kind, texts[row.doc_id][row.start : row.end]))
        for row in detection.spans.collect()
    ]
    assert Counter(detected) == dict.fromkeys(positives.items(), 20)
    assert detection.reliabilities["person"]["institution"] > 0.9
    assert (
        by_id(mask_personal_data(corpus, detection.spans))[0].text
        == "Dear [PERSONAL], welcome"
    )


def test_label_model_recovers_reliabilities_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.9, 0.6, 0.6, 0.55])
    labels = np.where(rng.random(50_000) < 0.3, 1, -1)
    agreement = np.where(rng.random((50_000, 5)) < reliabilities, 1, -1)
    votes = labels[:, None] * agreement * (rng.random((50_000, 5)) < 0.9)
    patterns, index, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )

    model = fit_label_model(patterns, counts, np.full(5, 0.7))
    assert model.reliabilities == pytest.approx(reliabilities, abs=0.02)
    features = np.column_stack([np.ones(len(patterns)), patterns > 0, patterns < 0])
    predicted = np.sign(features @ fit_classifier(features, counts, model.posteriors))[
        index
    ]
    majority = np.where(votes.sum(axis=1) > 0, 1, -1)
    assert np.mean(predicted == labels) > 0.93 > 0.9 > np.mean(majority == labels)


def test_fitting_on_pattern_counts_matches_per_candidate_reference():
    rng, priors = random.Random(5), [0.9, 0.7, 0.6]
    labels = rng.choices([1, -1], k=300)
    votes = [[label * rng.choice([1, 1, 1, 0, -1]) for _ in priors] for label in labels]

    def likelihood(row, label):
        return math.prod(
            r if v == label else 1 - r for v, r in zip(row, reliabilities) if v
        )

    def posterior(row):
        p_pos = prevalence * likelihood(row, 1)
        p_neg = (1 - prevalence) * likelihood(row, -1)
        return p_pos / (p_pos + p_neg) if 1 in row else 0

    reliabilities, prevalence = list(priors), 0.5
    for _ in range(300):
        posteriors = [posterior(row) for row in votes]
        for i, prior in enumerate(priors):
            p_correct = [
                p if row[i] > 0 else 1 - p
                for row, p in zip(votes, posteriors)
                if row[i]
            ]
            reliabilities[i] = max(
                (sum(p_correct) + 20 * prior) / (len(p_correct) + 20), 0.5
            )
        prevalence = (sum(posteriors) + 10) / (sum(map(any, votes)) + 20)

    patterns, index, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    model = fit_label_model(patterns, counts, np.array(priors))
    assert model.reliabilities == pytest.approx(reliabilities, abs=1e-6)
    assert model.posteriors[index] == pytest.approx(posteriors, abs=1e-6)

    features = np.column_stack([np.ones(len(patterns)), patterns])
    weights = np.zeros(4)
    for _ in range(5000):
        errors = 1 / (1 + np.exp(-features[index] @ weights)) - posteriors
        weights -= (errors @ features[index] + 0.01 * weights) / len(votes)
    assert fit_classifier(features, counts, model.posteriors) == pytest.approx(
        weights, abs=1e-5
    )


def test_names_missing_from_gazetteers_are_detected_by_context(spark):
    rng, texts, expected = random.Random(6), [], set()
    syllables = "zu ko ra vi mel dor qua xen".split()
    for doc_id in range(300):
        name = " ".join("".join(rng.choices(syllables, k=3)).title() for _ in range(2))
        cue = rng.choice(
            ["Dr.", "Mrs.", "dear", "my name is"] if doc_id % 2 else ["the", "near"]
        )
        prefix = f"{prose(doc_id, 15)} {cue} "
        texts.append(f"{prefix}{name} {prose(-doc_id, 15)}")
        if doc_id % 2:
            expected.add((doc_id, "person", len(prefix), len(prefix) + len(name)))
    spans = find_personal_data(documents(spark, texts)).spans
    detected = set(map(tuple, spans.select("doc_id", "kind", "start", "end").collect()))
    assert len(detected & expected) >= 0.9 * len(expected)
    assert len(detected & expected) >= 0.9 * len(detected)
