"""Test that character models match the reference, identify languages and reject unknown ones."""

import numpy as np
import pytest

from firmroll.llm import language_id
from firmroll.llm.language_id import identify_languages, train_identifier
from tests.llm import brute_force
from tests.llm.corpora import by_id, documents, make_document_rows, prose

LANGUAGES = ("de", "en", "fr")


def make_language_samples(seeds):
    texts = [
        (lang, prose(seed, 5 + seed % 60, lang)) for lang in LANGUAGES for seed in seeds
    ]
    return [
        {"doc_id": n, "lang": lang, "text": text}
        for n, (lang, text) in enumerate(texts)
    ]


def grams(text):
    padded = f"^^^{text} "
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


@pytest.fixture(scope="module")
def identifier(spark):
    return train_identifier(
        documents(spark, make_language_samples(range(700))), false_rejection=0.02
    )


def test_cross_entropy_matches_reference_model(spark, identifier, monkeypatch):
    # Use a small chunk size so that texts span chunk boundaries within a task.
    monkeypatch.setattr(language_id, "_CHARACTERS_PER_STEP", 37)
    french = [
        row["text"] for row in make_language_samples(range(700)) if row["lang"] == "fr"
    ]
    reference = brute_force.KneserNey(
        [ngram for text in french for ngram in grams(text)], 140_000
    )
    texts = [
        prose(seed, seed - 895, "fr") + " ζ" * (seed % 2) for seed in range(900, 920)
    ]
    formatted = [f"12. {text.title().replace(' ', ', ')}!" for text in texts]
    results = by_id(identify_languages(documents(spark, formatted), identifier))
    for doc_id, text in enumerate(texts):
        expected = -reference.log_probability(grams(text)) / len(grams(text))
        assert results[doc_id].cross_entropy == pytest.approx(expected, rel=1e-5)


def test_held_out_accuracy_and_false_rejection_rate_are_within_bounds(
    spark, identifier
):
    rows = make_language_samples(range(1000, 1400))
    results = by_id(identify_languages(documents(spark, rows).drop("lang"), identifier))
    assert sum(
        results[row["doc_id"]].lang_pred == row["lang"] for row in rows
    ) >= 0.995 * len(rows)
    assert 0 < sum(not row.accepted for row in results.values()) <= 0.05 * len(rows)


def test_unknown_languages_and_noise_get_a_prediction_but_are_rejected(
    spark, identifier
):
    texts = [
        prose(1, lang="ru"),
        "qzx vjk wpq " * 20,
        "北京是中国的首都",
        "́ 123",
        None,
    ]
    results = by_id(identify_languages(documents(spark, texts), identifier))
    assert not any(row.accepted for row in results.values())
    assert [results[doc_id].lang_pred in LANGUAGES for doc_id in range(5)] == [
        1,
        1,
        1,
        0,
        0,
    ]


def test_model_trained_on_small_sample_rejects_unseen_script(spark):
    small_model = train_identifier(
        documents(spark, make_language_samples(range(400))), most_texts=300
    )
    texts = [
        prose(seed, lang=lang) for lang in (*LANGUAGES, "ru") for seed in (500, 501)
    ]
    results = by_id(identify_languages(documents(spark, texts), small_model))
    assert [results[doc_id].accepted for doc_id in range(8)] == [True] * 6 + [False] * 2


def test_training_sample_is_bounded_and_balanced_and_keeps_all_ngrams(spark):
    # Each text starts with a unique character, which shows whether it was sampled for training.
    texts = [f"{chr(0x4E00 + n)} {prose(n, 10, 'fr')}" for n in range(1060)]
    rows = make_document_rows(texts[:1000], lang="common") + make_document_rows(
        texts[1000:], 1000, lang="rare"
    )
    sample_sizes = []
    for model in train_identifier(
        documents(spark, rows), most_texts=60
    ).models.values():

        def log_probs(ngrams, model=model):
            code_points = np.array([[*map(ord, ngram)] for ngram in ngrams], np.uint32)
            return next(language_id.log_probabilities([model], code_points))

        sampled = [
            text for text in texts if log_probs([f"^^^{text[0]}"]) > log_probs(["^^^ζ"])
        ]
        reference = brute_force.KneserNey(
            [ngram for t in sampled for ngram in grams(t)], 140_000
        )
        for text in (*sampled, texts[0]):
            expected = reference.log_probability(grams(text))
            assert log_probs(grams(text)).sum() == pytest.approx(expected, rel=1e-5)
        sample_sizes.append(len(sampled))
    assert sum(sample_sizes) == 60 and min(sample_sizes) >= 20


def test_ties_break_alphabetically_and_unlabelled_corpus_is_undetermined(spark):
    duplicates_df = documents(
        spark,
        make_document_rows(["same"], lang="yy")
        + make_document_rows(["same"], 1, lang="xx"),
    )
    tied = identify_languages(duplicates_df, train_identifier(duplicates_df)).first()
    assert (tied.lang_pred, tied.score) == ("xx", 0.5)
    unlabelled_df = documents(spark, ["some text"])
    unknown = identify_languages(unlabelled_df, train_identifier(unlabelled_df)).first()
    assert (unknown.lang_pred, unknown.score, unknown.accepted) == ("und", 0, False)
