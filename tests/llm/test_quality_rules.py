"""Quality metrics are exact, and certified cutoffs meet the risk bound in every stratum."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from firmroll.llm import quality_rules
from tests.llm import brute_force
from tests.llm.corpora import by_id, documents, make_document_rows, prose


def exact_cdf(successes, trials, p):
    terms = range(successes + 1)
    return sum(math.comb(trials, n) * p**n * (1 - p) ** (trials - n) for n in terms)


def make_text_with_symbols(seed, symbol_rate):
    rng = random.Random(seed)
    return " ".join(
        word + "#" * (rng.random() < symbol_rate) for word in prose(seed, 100).split()
    )


def test_metrics_match_reference_on_random_texts(spark, capsys):
    rng, fragments = random.Random(0), [
        *"ab  \n\n\t\r\x0b\x0c#|É😀 \x1f",
        "a b ",
        "b a\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    # Enough distinct windows to cause 32-bit hash collisions without any actual repeats.
    texts.append(" ".join(map(str, range(200_000))))
    metrics_df = quality_rules.measure(documents(spark, texts).checkpoint())
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert sorted(map(tuple, metrics_df.select(*columns).collect())) == [
        (doc_id, *brute_force.compute_text_metrics(text))
        for doc_id, text in enumerate(texts)
    ]
    metrics_df.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def test_binomial_tails_and_bounds_are_exact(spark):
    cases = [(0, 0), (0, 59), (3, 100), (10, 10), (80, 2000), (50_000, 1_000_000)]
    successes, trials = F.col("lost"), F.col("good")
    df = spark.createDataFrame(cases, "lost long, good long").select(
        quality_rules.binomial_cdf(successes, trials, F.lit(0.05)),
        quality_rules.clopper_pearson_upper_bound(successes, trials, 0.01),
    )
    *small, large = df.collect()
    for case, (tail, bound) in zip(cases, small):
        assert tail == pytest.approx(float(exact_cdf(*case, Fraction(1, 20))), rel=1e-9)
        assert (
            bound == 1
            if case[0] == case[1]
            else 0.0099 < exact_cdf(*case, bound) <= 0.01
        )
    assert tuple(large) == pytest.approx((0.5012, 0.05051), abs=1e-4)


def test_cutoffs_are_calibrated_per_stratum(spark):
    # Good code has as many symbols as bad prose. The last stratum has too few labels to certify.
    strata = {"prose": (0.02, 0.4, 400), None: (0.4, 0.5, 400), "rare": (0.02, 0.4, 20)}
    rows, labels = [], []
    for stratum, (good_rate, bad_rate, count) in strata.items():
        for quality, symbol_rate in ((1, good_rate), (0, bad_rate)):
            ids = range(len(rows), len(rows) + 2 * count)
            texts = [make_text_with_symbols(doc_id, symbol_rate) for doc_id in ids]
            rows += make_document_rows(texts, ids[0], lang=stratum, ok=quality)
            labels += [(doc_id, quality) for doc_id in ids[::2]]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    screening = quality_rules.screen_by_rules(documents(spark, rows), labels_df)
    verdicts = by_id(screening.verdicts)
    cutoffs = by_id(screening.cutoffs, "stratum")

    def holdout_pass_rate(stratum, quality):
        holdout = [
            row for row in rows[1::2] if (row["lang"], row["ok"]) == (stratum, quality)
        ]
        return sum(verdicts[row["doc_id"]].kept for row in holdout) / len(holdout)

    assert set(cutoffs) == {"prose", None}
    assert cutoffs["prose"].cutoffs.symbols < 0.3 < 0.45 < cutoffs[None].cutoffs.symbols
    for row in cutoffs.values():
        assert (
            exact_cdf(row.lost, row.good, 0.05) <= 0.05 / 3 and row.risk_bound <= 0.05
        )
    assert all(holdout_pass_rate(stratum, 1) >= 0.95 for stratum in strata)
    assert (
        holdout_pass_rate("prose", 0)
        == 0
        < holdout_pass_rate(None, 0)
        < holdout_pass_rate("rare", 0)
    )
    assert verdicts[801].broken_rules == "symbols"


def test_duplicate_texts_do_not_count_as_independent_samples(spark):
    labels = spark.range(300).selectExpr("id AS doc_id", "1 AS quality")
    screening = quality_rules.screen_by_rules(
        documents(spark, [prose(0)] * 300), labels
    )
    assert (
        screening.cutoffs.isEmpty() and screening.verdicts.filter("kept").count() == 300
    )


def test_selected_level_matches_brute_force_over_certified_levels(spark):
    rng, rows = random.Random(3), []
    for stratum, count, min_symbols in (
        ("a", 400, 100),
        ("b", 300, 350),
        ("few", 30, 100),
    ):
        for good in rng.choices([1, 0], [3, 1], k=count):
            symbols = int(min_symbols + rng.expovariate(1 / (40 if good else 250)))
            rows.append((len(rows), stratum, symbols, good))
    df = spark.createDataFrame(
        rows, "doc_id long, stratum string, n_symbols long, quality int"
    )
    passing_metrics = dict(n_words=1009, word_chars=5000, n_lines=1, base_failed=False)
    passing_metrics |= dict.fromkeys(("n_dup_lines", "n_repeat_words", "n_capitals"), 0)
    metrics_df = df.withColumns(
        {name: F.lit(value) for name, value in passing_metrics.items()}
    )

    expected = {}
    for stratum in ("a", "b", "few"):
        docs, certified = [row[2:] for row in rows if row[1] == stratum], []
        for level in range(1, 41):
            failed = [
                good
                for symbols, good in docs
                if symbols / 1009 > 1 - 0.9 * (level - 1) / 39
            ]
            false_pos = failed.count(1)
            true_pos = failed.count(0)
            if (
                exact_cdf(false_pos, sum(good for _, good in docs), Fraction(1, 20))
                <= 0.05 / 3
            ):
                certified.append((true_pos - false_pos, level, false_pos, true_pos))
        if certified:
            expected[stratum] = max(certified)[1:]

    metrics_df = metrics_df.withColumn("text_hash", F.col("doc_id"))
    actual = quality_rules.certify_cutoffs(metrics_df, df, 0.05, 0.95).collect()
    assert {
        row.stratum: (row.level, row.lost, row.caught) for row in actual
    } == expected
    assert set(expected) == {"a", "b"}
