"""Heuristic quality filters with statistically certified cutoffs, using only Spark built-ins.

Cutoffs tuned on one language can reject most of another. Here all rules tighten together over a
sequence of strictness levels, and each stratum's level is calibrated with "Learn then Test"
(Angelopoulos et al., 2021): a level is certified if an exact binomial test on the stratum's
labelled good documents shows that its false rejection rate is low enough. The levels are nested, so
testing them in sequence needs no multiple-testing correction; a Bonferroni correction is applied
across strata.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.functions.binding import let
from firmroll.llm.corpus import select_texts
from firmroll.runtime import materialize, spool

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
LEVELS = 40

_BISECTIONS = 24


@dataclass(frozen=True)
class Rule:
    """A cutoff on ``measure``, interpolated linearly from ``lenient`` to ``strict`` by level."""

    name: str
    measure: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Return the inclusive cutoff at the given level."""
        return self.lenient + (level - 1) / (LEVELS - 1) * (self.strict - self.lenient)

    def levels_passed(self) -> Column:
        """Return the highest level that a document passes. Level 0 has no cutoffs."""
        normalized = (F.expr(self.measure) - self.lenient) / (
            self.strict - self.lenient
        )
        max_level = F.coalesce(F.floor(normalized * (LEVELS - 1)) + 1, F.lit(LEVELS))
        return F.greatest(F.least(max_level, F.lit(LEVELS)), F.lit(0))


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 1.0, 0.1),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.3),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.7, 0.25),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.8, 0.2),
    Rule("long_words", "try_divide(word_chars, n_words)", 20.0, 8.0),
    Rule("short_words", "try_divide(word_chars, n_words)", 1.5, 3.5),
)


@dataclass(frozen=True)
class ScreeningResult:
    """Per-document ``verdicts`` and the per-stratum ``cutoffs`` used to produce them."""

    verdicts: DataFrame
    cutoffs: DataFrame


def screen_by_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
) -> ScreeningResult:
    """Compute text metrics, certify cutoffs on ``labels`` (``doc_id``, ``quality``) and apply them.

    Each verdict has the metrics, ``base_failed`` (too short or mostly repeated, regardless of the
    labels), ``broken_rules`` and ``kept``. With the given ``confidence``, simultaneously for all
    strata, the rules reject at most a fraction ``risk`` of the good documents that pass the base
    filter.

    Null is treated as a separate stratum. A stratum with too few labels for a guarantee gets level
    0, where only the base filter applies. Null labels are ignored, a document with conflicting
    labels counts as good, and duplicate texts count as one trial. A null or empty text has no words
    and fails the base filter. Null ids, duplicate rows, extra columns and empty tables follow the
    conventions of :mod:`firmroll.llm`.
    """
    texts = select_texts(documents, stratum=stratum).withColumn(
        "text_hash", F.xxhash64("text")
    )
    metrics = spool(measure(texts))
    cutoffs = materialize(certify_cutoffs(metrics, labels, risk, confidence))
    return ScreeningResult(apply_cutoffs(metrics.drop("text_hash"), cutoffs), cutoffs)


def measure(texts: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with the counts used by the rules, without a shuffle."""
    normalized = F.regexp_replace("text", r"[\x09-\x0D]", " ")
    lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": _count_characters("[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_trigrams(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": _count_characters(r"\p{Lu}"),
    }
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return (
        texts.withColumns(
            {"words": F.array_remove(F.split(normalized, " "), ""), "lines": lines}
        )
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .withColumn("base_failed", F.expr(base_failed))
        .drop("text", "words", "lines")
    )


def certify_cutoffs(
    metrics: DataFrame, labels: DataFrame, risk: float, confidence: float
) -> DataFrame:
    """Select the certified ``level`` with the fewest misclassifications for each ``stratum``.

    Strata with no certified level are omitted. Any certified level satisfies the guarantee, and
    ties go to the strictest. Each row also has the rules' ``cutoffs``, the counts of ``good`` and
    ``bad`` documents tested, the false rejections (``lost``), the true rejections (``caught``), and
    the Clopper-Pearson ``risk_bound`` on the false rejection rate.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") > 0).alias("is_good")).dropna()
    )
    histogram = materialize(
        metrics.filter("NOT base_failed")
        .withColumn("passed", F.least(*(rule.levels_passed() for rule in RULES)))
        .join(doc_labels, "doc_id")
        .groupBy("stratum", "text_hash", "passed")
        .agg(F.max("is_good").alias("is_good"))
        .groupBy("stratum", "passed")
        .agg(
            F.expr("count_if(is_good) AS good"), F.expr("count_if(NOT is_good) AS bad")
        )
    )
    alpha = (1 - confidence) / max(histogram.select("stratum").distinct().count(), 1)
    level_counts = (
        histogram.withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(LEVELS))))
        .groupBy("stratum", "level")
        .agg(
            F.expr("sum(good) AS good"),
            F.expr("sum(if(passed < level, good, 0)) AS lost"),
            F.expr("sum(bad) AS bad"),
            F.expr("sum(if(passed < level, bad, 0)) AS caught"),
        )
    )
    false_rejects = F.col("lost")
    n_good = F.col("good")
    rank_window = Window.partitionBy("stratum").orderBy(
        false_rejects - F.col("caught"), F.desc("level")
    )
    cutoffs = F.struct(
        *(rule.cutoff(F.col("level")).alias(rule.name) for rule in RULES)
    )
    return (
        level_counts.filter(binomial_cdf(false_rejects, n_good, F.lit(risk)) <= alpha)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter("rank = 1")
        .drop("rank")
        .withColumns(
            {
                "risk_bound": clopper_pearson_upper_bound(false_rejects, n_good, alpha),
                "cutoffs": cutoffs,
            }
        )
    )


def apply_cutoffs(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Evaluate each document at its stratum's ``level``, adding ``broken_rules`` and ``kept``."""
    levels = cutoffs.selectExpr("stratum AS certified", "level", "risk_bound")
    violations = [
        F.when(rule.levels_passed() < F.col("level"), rule.name) for rule in RULES
    ]
    return (
        metrics.join(levels, F.expr("stratum <=> certified"), "left")
        .drop("certified")
        .fillna({"level": 0})
        .withColumn("broken_rules", F.concat_ws(",", *violations))
        .withColumn("kept", F.expr("NOT base_failed AND broken_rules = ''"))
    )


def binomial_cdf(successes: Column, trials: Column, probability: Column) -> Column:
    """Compute P(X <= successes) by summing the binomial terms directly.

    Terms more than twelve standard deviations out are negligible at double precision, so the cost
    grows only with the square root of the number of trials.
    """
    mean = F.floor(trials * probability)
    half_width = F.ceil(12 * F.sqrt(mean)) + 50
    min_k = F.greatest(F.least(successes, mean) - half_width, F.lit(0))

    def add_term(acc: Column, k: Column) -> Column:
        log_coeff = (
            _log_factorial(trials) - _log_factorial(k) - _log_factorial(trials - k)
        )
        return acc + F.exp(
            log_coeff + k * F.log(probability) + (trials - k) * F.log1p(-probability)
        )

    return F.aggregate(
        F.sequence(min_k, F.least(successes, mean + half_width)), F.lit(0.0), add_term
    )


def clopper_pearson_upper_bound(
    successes: Column, trials: Column, alpha: float
) -> Column:
    """Compute the Clopper-Pearson upper bound by bisecting for P(X <= successes) = ``alpha``."""

    def tighten_bound(bound: Column, step: Column) -> Column:
        midpoint = bound - F.pow(F.lit(0.5), step)
        return F.when(
            binomial_cdf(successes, trials, midpoint) <= alpha, midpoint
        ).otherwise(bound)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTIONS)), F.lit(1.0), tighten_bound
    )


def _log_factorial(count: Column) -> Column:
    """Compute log(count!), using Stirling's series where the factorial would overflow a long.

    The series is accurate to twelve decimal places in that range.
    """

    def stirling_series(n: Column) -> Column:
        correction = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
        return n * F.log(n) - n + F.log(math.tau * n) / 2 + correction

    exact = F.log(F.factorial(count.cast("int")))
    return F.when(count <= 20, exact).otherwise(
        let(count.cast("double"), stirling_series)
    )


def _count_characters(character_class: str) -> Column:
    return F.length(
        F.concat_ws("", F.regexp_extract_all("text", F.lit(f"{character_class}+"), 0))
    )


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Sorting integers is much cheaper than sorting strings, so each trigram is first encoded as a
    hash with its position in the low 32 bits. Only those with a duplicate hash are compared as
    strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(3)]

    def find_duplicates(values: Column, equals) -> Column:
        def has_duplicate_in(sorted_values: Column):
            return lambda value, i: (
                equals(value, F.get(sorted_values, i - 1))
                | equals(value, F.get(sorted_values, i + 1))
            )

        return let(
            F.sort_array(values), lambda arr: F.filter(arr, has_duplicate_in(arr))
        )

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    keys = F.transform(
        words, lambda _, i: F.shiftleft(F.xxhash64(*get_trigram(i)), 32) + i
    )
    candidates = find_duplicates(
        keys, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
    )
    # The two partial trigrams at the end are shorter than all others, so they are never duplicates.
    duplicates = find_duplicates(
        F.transform(candidates, decode_key), lambda a, b: a["words"] == b["words"]
    )
    positions = F.transform(
        duplicates, lambda trigram: F.sequence(trigram["start"], trigram["start"] + 2)
    )
    return F.size(F.array_distinct(F.flatten(positions)))
