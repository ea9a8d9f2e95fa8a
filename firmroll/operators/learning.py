"""Models learned from the directory itself: duplicate pairs and categories."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.functions.binding import let
from firmroll.functions.identity import compact, name_key, words
from firmroll.functions.text import fold_case, jaccard, ngrams
from firmroll.operators import skew
from firmroll.operators.directory import with_contact_keys
from firmroll.runtime import materialize
from firmroll.sieve import BloomFilter

# The words of an address that name its street: all but abbreviations and kinds of street or room.
_STREET_WORD = (
    "улица|проспект|переулок|набережная|бульвар|площадь|шоссе|проезд|корпус|строение|офис"
    "|([а-яa-z]{4,})"
)


def pair_features(
    pairs: DataFrame, companies: DataFrame, streets: bool = False
) -> DataFrame:
    """Add ``features`` to the distinct rows whose ``left_id`` and ``right_id`` are both published.

    Every feature is symmetric, so it does not matter which company stands on which side. The first
    is how alike the names are. With ``streets``, being in different streets is a signal too, and
    such addresses are not alike at all, whatever their house numbers.
    """
    unique = pairs.columns
    compared = "name, address, city_id, category_id, rating, reviews_count, phone_norm, site_key"
    ids = pairs.selectExpr("explode(array(left_id, right_id)) AS id")
    paired = BloomFilter.of(ids, 2 * pairs.count()).stored().passing(companies)
    for side in ("left", "right"):
        table = with_contact_keys(paired).selectExpr(
            f"id AS {side}_id", f"struct({compared}) AS {side}"
        )
        pairs = skew.lookup(pairs, table, [f"{side}_id"], unique, "inner")

    def overlap(field: str, tokens) -> Column:
        return jaccard(tokens(F.col(f"left.{field}")), tokens(F.col(f"right.{field}")))

    def numbers(address: Column) -> Column:
        return F.regexp_extract_all(address, F.lit("[0-9]+"), 0)

    signals = {
        "name_likeness": overlap("name", lambda name: ngrams(name_key(name), 2)),
        "address_likeness": overlap(
            "address", lambda address: ngrams(compact(address), 3)
        ),
        "same_door": numbers(F.col("left.address")) == numbers(F.col("right.address")),
        "no_address": F.expr("left.address IS NULL OR right.address IS NULL"),
        "other_city": F.expr("left.city_id <> right.city_id"),
        "other_category": F.expr("left.category_id <> right.category_id"),
        "same_phone": F.expr(
            "right(left.phone_norm, 10) = right(right.phone_norm, 10)"
        ),
        "other_phone": F.expr(
            "right(left.phone_norm, 10) <> right(right.phone_norm, 10)"
        ),
        "same_site": F.expr("left.site_key = right.site_key"),
        "other_site": F.expr("left.site_key <> right.site_key"),
        "rating_gap": F.expr("least(abs(left.rating - right.rating), 1)"),
        "same_reviews": F.expr("left.reviews_count = right.reviews_count"),
    }
    if streets:
        signals["other_street"] = _streets_differ(
            F.col("left.address"), F.col("right.address")
        )
        for name in ("address_likeness", "same_door"):
            signals[name] = F.when(~signals["other_street"], signals[name])
    # Branches share a name and tenants an address; it takes two signals together to tell.
    together = ("address_likeness", "same_door", "same_phone", "no_address")
    features = [*signals, *(f"name_likeness * {signal}" for signal in together)]
    return (
        pairs.withColumns(
            {name: signal.cast("double") for name, signal in signals.items()}
        )
        .fillna(0.0, list(signals))
        .withColumn("features", F.array(*map(F.expr, features)))
        .withMetadata("features", {"names": features})
        .drop("left", "right", *signals)
    )


@dataclass(frozen=True)
class PairClassifier:
    """A logistic regression on the ``features`` of pairs, with its ``weights`` by their names."""

    weights: Mapping[str, float]
    intercept: float

    @staticmethod
    def fit(training: DataFrame) -> PairClassifier:
        """Learn from ``same_company`` verdicts on rows made by :func:`pair_features`.

        Without verdicts of both kinds there is nothing to tell apart, and every pair gets the share
        of duplicates seen, drawn slightly towards "different".
        """
        same, seen = training.selectExpr("count_if(same_company)", "count(*)").first()
        if same in (0, seen):
            return PairClassifier({}, math.log((same + 1) / (seen - same + 2)))
        examples = training.select(
            array_to_vector(F.col("features")).alias("features"),
            F.expr("double(same_company) AS label"),
        )
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(examples)
        names = training.schema["features"].metadata["names"]
        return PairClassifier(
            dict(zip(names, model.coefficients, strict=True)), model.intercept
        )

    def score(self) -> Column:
        """The chance that a pair is one company, as an expression that stays in generated code.

        It is rounded, so that the order in which tasks added up their sums cannot show in it.
        """
        terms = [
            f"features[{at}] * {w:.8f}D" for at, w in enumerate(self.weights.values())
        ]
        log_odds = " + ".join([*terms, f"{self.intercept:.8f}D"])
        return F.expr(f"round(1 / (1 + exp(-({log_odds}))), 6)")

    def best_score(self, **signals: float) -> float:
        """A score that no pair with these signals exceeds, as all others lie between 0 and 1."""
        log_odds = self.intercept
        for name, weight in self.weights.items():
            most_helpful = float(weight > 0)
            log_odds += weight * math.prod(
                signals.get(s, most_helpful) for s in name.split(" * ")
            )
        return 1 / (1 + math.exp(-log_odds)) + 1e-6


def score_pairs(training: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``score`` and ``predicted_same`` by a :class:`Matcher` learned from ``training``."""
    scored = pairs.withColumn("score", PairClassifier.fit(training).score())
    return scored.withColumn("predicted_same", F.expr("score >= 0.5"))


def pair_quality(scored: DataFrame) -> DataFrame:
    """One row of precision, recall and F1 on the scored pairs that have a verdict."""
    return (
        scored.filter("same_company IS NOT NULL")
        .selectExpr(
            "count(*) AS verdicts",
            "count_if(predicted_same AND same_company) AS hits",
            "count_if(predicted_same) AS predicted",
            "count_if(same_company) AS actual",
        )
        .selectExpr(
            "verdicts",
            "try_divide(hits, predicted) AS precision",
            "try_divide(hits, actual) AS recall",
            "try_divide(2 * hits, predicted + actual) AS f1",
        )
    )


def predict_categories(
    training: DataFrame, companies: DataFrame, caution: float = 4.0
) -> DataFrame:
    """Per company ``id`` a ``predicted_category`` and its ``confidence``, by naive Bayes on names.

    The model is a table of counts per word, built and applied by joins, so neither the vocabulary
    nor the number of companies has to fit anywhere. A word seen n times, k of them in a category
    with share p of the ``training`` companies, multiplies that category's odds by
    ``1 + k / (caution * p)``: every word starts with ``caution`` sightings spread like the shares.
    Only categories in which a word is clearly over-represented count, so that a legal form, which
    tells nothing, does not pair every company with every category.
    """
    sizes = training.groupBy("category").count()
    shares = materialize(
        sizes.selectExpr("category", "count / sum(count) OVER () AS share")
    )

    # Whole numbers add up to the same sum in any order, which keeps predictions repeatable.
    unit = 1 << 30
    evidence = (
        _name_words(training, "category")
        .groupBy("word", "category")
        .count()
        .join(shares, "category")
        .withColumn("seen", F.expr("sum(count) OVER (PARTITION BY word)"))
        .filter(
            "count = seen OR count > seen * share + 2 * sqrt(seen * share * (1 - share))"
        )
        .selectExpr(
            "word",
            "category",
            f"bigint({unit} * log1p(count / {caution} / share)) AS weight",
        )
    )
    odds = (
        skew.lookup(_name_words(companies, "id"), evidence, ["word"], ["id"], "inner")
        .groupBy("id", "category")
        .agg(F.expr(f"sum(weight) / {unit} AS weight"))
        .join(shares, "category")
        .withColumn("cost", F.expr("-weight - ln(share)"))
        .groupBy("id")
        .agg(
            F.expr("sort_array(collect_list(struct(cost, category))) AS ranked"),
            F.expr(f"1 - sum(bigint({unit} * share)) / {unit} AS unsupported"),
        )
    )
    commonest = shares.selectExpr("min(struct(-ln(share) AS cost, category))").scalar()
    supported = (
        "aggregate(ranked, 0D, (total, other) -> total + exp(best.cost - other.cost))"
    )
    total = f"coalesce({supported}, 0) + coalesce(unsupported, 1) * exp(best.cost)"
    return (
        companies.join(odds, "id", "left")
        .withColumn("best", F.least(F.get("ranked", 0), commonest))
        .selectExpr(
            *companies.columns,
            "best.category AS predicted_category",
            f"round(1 / ({total}), 6) AS confidence",
        )
    )


def category_quality(predicted: DataFrame) -> DataFrame:
    """One row with the accuracy of the predictions for companies with a ``known_category``."""
    return predicted.selectExpr(
        "count(known_category) AS companies",
        "avg(int(predicted_category = known_category)) AS accuracy",
    )


def street_words(address: Column) -> Column:
    """The words of an address that name its street."""
    return F.array_remove(
        F.regexp_extract_all(fold_case(address), F.lit(_STREET_WORD), 1), ""
    )


def _streets_differ(left: Column, right: Column) -> Column:
    """Whether both addresses name a street, and no word of them agrees up to a typing error."""

    def agree(one: Column, other: Column) -> Column:
        swapped = F.exists(
            F.sequence(F.lit(1), F.length(one) - 1),
            lambda at: F.overlay(one, F.reverse(F.substring(one, at, 2)), at) == other,
        )
        return let(F.levenshtein(one, other), lambda n: (n <= 1) | ((n == 2) & swapped))

    def differ(both: Column) -> Column:
        shared = F.exists(
            both[0], lambda one: F.exists(both[1], lambda other: agree(one, other))
        )
        return F.forall(both, lambda side: F.array_size(side) > 0) & ~shared

    return let(F.array(street_words(left), street_words(right)), differ)


def _name_words(companies: DataFrame, keep: str) -> DataFrame:
    return companies.select(
        keep, F.explode_outer(F.array_distinct(words(F.col("name")))).alias("word")
    )
