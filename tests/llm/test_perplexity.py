"""The sharded trigram model matches reference Kneser-Ney, and its thresholds filter bad text."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from firmroll import runtime
from firmroll.llm import ngram_counts, trigram_model
from firmroll.llm.perplexity import classify_by_perplexity
from firmroll.settings import HOT_KEY_ROWS, SINGLE_TASK_BYTES
from tests.llm import brute_force
from tests.llm.corpora import by_id, documents, make_document_rows, prose


def trigrams(text):
    words = [0, 0, *brute_force.split_words(text), 1]
    return list(zip(words, words[1:], words[2:]))


def total_word_probability(model):
    n_words, total = model.entries.selectExpr(
        "count(probability)", "sum(probability)"
    ).first()
    return total + (model.alphabet - n_words) * model.unseen


def test_scores_match_reference_for_any_number_of_passes(
    spark, like_a_cluster, configure
):
    training = [prose(seed % 150, 40 + seed % 7) for seed in range(180)] + [
        "",
        "a",
        *["b c d"] * 4,
    ]
    # Skew the data heavily towards a single bigram.
    texts = [prose(seed, 30) for seed in range(140, 160)] + ["", "a", "unseen words"]
    texts += ["hot " * 60] * 150
    grams = [gram for text in training for gram in trigrams(text)]
    reference = brute_force.KneserNey(grams, trigram_model.LEAST_ALPHABET)
    expected = {text: reference.log_probability(trigrams(text)) for text in set(texts)}

    model = trigram_model.train(documents(spark, training))
    scores = by_id(trigram_model.score(documents(spark, texts), model, passes=3))
    for doc_id, text in enumerate(texts):
        assert scores[doc_id].log_probability == pytest.approx(expected[text], abs=1e-3)
    assert (
        by_id(trigram_model.score(documents(spark, texts), model, passes=1)) == scores
    )
    assert total_word_probability(model) == pytest.approx(1)
    # This model also exercises per-shard estimation with salted keys.
    configure({SINGLE_TASK_BYTES: 0, HOT_KEY_ROWS: 20})
    sharded_model = trigram_model.train(
        documents(spark, training), frequent_grams=50, shards=2
    )
    assert (
        by_id(trigram_model.score(documents(spark, texts), sharded_model, passes=3))
        == scores
    )


def test_rare_and_unseen_word_scores_match_reference(spark):
    training = [" ".join(f"rare{n}x{i}" for i in range(100)) for n in range(300)]
    texts = [f"junk{n}" for n in range(1000)] + [
        f"rare{n}x7 rare{n}x8" for n in range(300)
    ]
    reference = brute_force.KneserNey(
        [gram for t in training for gram in trigrams(t)], 1 << 21
    )
    model = trigram_model.train(documents(spark, training), 2)
    scores = by_id(trigram_model.score(documents(spark, texts), model, 1))
    log_p = [scores[doc_id].log_probability for doc_id in range(len(texts))]
    assert log_p == pytest.approx(
        [reference.log_probability(trigrams(t)) for t in texts], abs=1e-3
    )


def test_alphabet_size_grows_with_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(trigram_model, "LEAST_ALPHABET", 2)
    model = trigram_model.train(documents(spark, ["a b c d a b"]))
    assert model.alphabet == 6 and total_word_probability(model) == pytest.approx(1)


def test_learns_words_outside_frequent_vocabulary(spark):
    model = trigram_model.train(
        documents(spark, ["a a a b b rare words"]), frequent_grams=2
    )
    scores = by_id(
        trigram_model.score(documents(spark, ["rare words", "other text"]), model, 1)
    )
    assert len(model.frequent[0]) == 2
    assert scores[0].log_probability > scores[1].log_probability + 10


def test_per_language_thresholds_filter_low_quality_text(spark):
    rows = make_document_rows([prose(seed) for seed in range(700)], lang="en")
    rows += make_document_rows(
        [prose(seed, lang="de") for seed in range(350)], 1000, lang=None
    )
    rows += make_document_rows(
        [prose(seed).upper() for seed in range(20)], 2000, lang="en"
    )
    rows += make_document_rows(
        [prose(seed, lang="ru") for seed in range(20)], 3000, lang="ru"
    )
    trusted = spark.range(2000).filter("id % 7 > 0").toDF("doc_id")
    results = by_id(
        classify_by_perplexity(documents(spark, rows), trusted, quantile=0.9)
    ).values()

    assert not any(row.kept for row in results if row.doc_id >= 2000)
    assert len({row.threshold for row in results if row.doc_id < 2000}) == 2
    for lang in ("en", None):
        subset = [row for row in results if row.lang == lang and row.doc_id < 2000]
        train, holdout = (
            [row for row in subset if bool(row.doc_id % 7) == seen] for seen in (1, 0)
        )
        assert 0.9 <= np.mean([row.kept for row in train]) <= 0.92
        assert np.mean([row.kept for row in holdout]) >= 0.8
        # Trusted (training) documents must not score better than held-out ones.
        medians = [
            np.median([row.perplexity for row in rows]) for rows in (train, holdout)
        ]
        assert medians[0] == pytest.approx(medians[1], rel=0.15)


def test_out_of_fold_scores_and_thresholds_match_reference(spark):
    rows = make_document_rows([prose(seed % 70, 20) for seed in range(80)], lang="en")
    rows += make_document_rows(
        [prose(seed, 20, "de") for seed in range(50)], 100, lang="de"
    )
    rows += make_document_rows(
        [prose(seed, 20, "fr") for seed in range(9)], 200, lang="fr"
    )
    corpus = documents(spark, rows)
    trusted = spark.range(300).filter("id % 4 > 0").toDF("doc_id")
    folds = dict(corpus.selectExpr("text", "xxhash64(text) < 0").collect())
    trusted_rows = [row for row in rows if row["doc_id"] % 4]

    def train_without_fold(fold):
        texts = [row["text"] for row in trusted_rows if folds[row["text"]] != fold]
        return brute_force.KneserNey(
            [gram for text in texts for gram in trigrams(text)], 1 << 21
        )

    models = {fold: train_without_fold(fold) for fold in (False, True)}
    nats = {
        text: -models[folds[text]].log_probability(trigrams(text)) / 21
        for text in folds
    }
    cutoffs = {}
    for lang in ("en", "de", "fr"):
        ordered = sorted(
            nats[row["text"]] for row in trusted_rows if row["lang"] == lang
        )
        cutoffs[lang] = (
            math.ceil(1000 * ordered[math.ceil(0.75 * len(ordered)) - 1]) / 1000
        )
    cutoffs["fr"] = max(cutoffs.values())

    results = by_id(classify_by_perplexity(corpus, trusted, quantile=0.75, passes=1))
    for row in rows:
        actual = results[row["doc_id"]]
        expected = nats[row["text"]]
        cutoff = cutoffs[row["lang"]]
        assert math.log(actual.perplexity) == pytest.approx(expected, abs=1e-4)
        assert math.log(actual.threshold) == pytest.approx(cutoff)
        assert actual.kept == (expected <= cutoff)


def test_arrow_tasks_emit_only_bigints_so_spark_can_spill_and_split(spark, monkeypatch):
    corpus = documents(spark, ["a b c", "a b d"])
    dtypes = set()
    map_in_arrow = type(corpus).mapInArrow

    def spy_map_in_arrow(*args):
        df = map_in_arrow(*args)
        dtypes.update(dtype for _, dtype in df.dtypes)
        return df

    monkeypatch.setattr(type(corpus), "mapInArrow", spy_map_in_arrow)
    assert trigram_model.score(corpus, trigram_model.train(corpus), 1).count() == 2
    assert dtypes == {"bigint"}


def test_training_does_not_join_ngrams(spark, monkeypatch):
    corpus = documents(spark, ["a b c", "a b d"])
    monkeypatch.setattr(
        type(corpus), "join", lambda *_, **__: pytest.fail("n-grams were joined")
    )
    counts = trigram_model.train(corpus).entries.groupBy("order").count()
    assert dict(counts.collect()) == {1: 6, 2: 7, 3: 6}


def test_entries_unchanged_by_hot_keys_large_counts_or_small_blocks(
    spark, configure, monkeypatch
):
    corpus = documents(
        spark, [prose(seed % 30, 40) for seed in range(40)] + ["p q r s", ""] * 12
    )

    def collect_entries():
        entries = trigram_model.train(corpus).entries
        return sorted(entries.select("order", "key", "gain", "uses").collect())

    expected = collect_entries()
    monkeypatch.setattr(ngram_counts, "_BITS", 3)
    monkeypatch.setattr(ngram_counts, "_BLOCK_ROWS", 20)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    assert collect_entries() == expected
    configure({HOT_KEY_ROWS: 3})
    assert collect_entries() == expected


def test_hot_bigrams_and_trigrams_are_split_across_groups(
    spark, configure, monkeypatch
):
    configure({HOT_KEY_ROWS: 20})
    map_groups = ngram_counts.map_groups
    max_group_sizes = []

    def spy_map_groups(df, group_key, *args):
        sizes = df.selectExpr(f"{group_key} AS key").groupBy("key").count()
        max_group_sizes.append(sizes.selectExpr("max(count)").first()[0])
        return map_groups(df, group_key, *args)

    for module in (ngram_counts, trigram_model):
        monkeypatch.setattr(module, "map_groups", spy_map_groups)
    trigram_model.train(
        documents(spark, [f"a{n} one of the b{n} the" for n in range(300)])
    )
    assert len(max_group_sizes) == 2 and max(max_group_sizes) <= 20


def test_count_files_are_deleted_after_each_shard(
    spark, configure, monkeypatch, tmp_path
):
    configure({SINGLE_TASK_BYTES: 0})
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(tmp_path))
    disk_rows, shard_rows = [], []

    def spy_map_groups(df, *args):
        files = map(pq.read_metadata, tmp_path.rglob("part-*.parquet"))
        disk_rows.append(
            sum(file.num_rows for file in files if "followers" in file.schema.names)
        )
        shard_rows.append(df.count())
        return ngram_counts.map_groups(df, *args)

    monkeypatch.setattr(trigram_model, "map_groups", spy_map_groups)
    trigram_model.train(
        documents(spark, [prose(seed, 40) for seed in range(40)]), shards=3
    )
    assert len(shard_rows) == 3 and min(shard_rows) > 0
    assert list(-np.diff(disk_rows)) == shard_rows[:-1]


@pytest.fixture
def joined_rows(spark, monkeypatch):
    """Record the left and right row counts of every DataFrame join."""
    df_class, sizes = type(spark.range(0)), []
    join = df_class.join

    def spy_join(left, right, *args):
        sizes.append((left.count(), right.count()))
        return join(left, right, *args)

    monkeypatch.setattr(df_class, "join", spy_join)
    return sizes


def test_single_pass_joins_model_one_shard_at_a_time(spark, configure, joined_rows):
    configure({SINGLE_TASK_BYTES: 0})
    corpus = documents(spark, [prose(seed, 40) for seed in range(40)])
    model = trigram_model.train(corpus, frequent_grams=10)
    assert trigram_model.score(corpus, model, passes=1).count() == 40
    lookups, entries = zip(*joined_rows)
    assert sum(entries) == model.entries.count()
    assert max(entries) < 0.4 * sum(entries) and max(lookups) < 0.4 * sum(lookups)


def test_scores_in_batches_when_model_exceeds_filter_capacity(
    spark, configure, monkeypatch, joined_rows
):
    training = documents(spark, [prose(seed, 40) for seed in range(30)])
    corpus = documents(spark, [prose(seed, 20) for seed in range(200)] + [""])
    expected = by_id(trigram_model.score(corpus, trigram_model.train(training)))
    joined_rows.clear()
    configure({SINGLE_TASK_BYTES: 0})
    monkeypatch.setattr(trigram_model, "_FILTER_SLOTS", 2)
    model = trigram_model.train(training, frequent_grams=10, shards=1)
    assert by_id(trigram_model.score(corpus, model)) == expected
    lookups = [left for left, _ in joined_rows]
    assert max(lookups) < 0.3 * sum(lookups)
