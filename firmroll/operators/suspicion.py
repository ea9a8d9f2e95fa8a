"""Suspicion scoring for records that pass validation but may be test, placeholder or fake data.

Each signal is weak on its own. A record's score is the probability that at least one of its
signals is a true positive, treating the weights as independent probabilities (noisy-OR). Its
reasons list the triggered signals, so a reviewer knows what to check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.functions.contacts import phone_warning
from firmroll.functions.text import is_placeholder
from firmroll.operators import skew
from firmroll.operators.directory import with_entity_key
from firmroll.operators.ordering import number_rows
from firmroll.runtime import materialize
from firmroll.schemas import POSITION_COLUMNS

# Assumed probability that a record is not a genuine new listing, given each signal on its own.
SIGNAL_WEIGHTS = {
    "STAND_IN_ID": 0.8,
    "FILLER_NAME": 0.8,
    "COPY_OF_PUBLISHED": 0.6,
    "ID_OUT_OF_RANGE": 0.5,
    "PATTERN_PHONE": 0.4,
    "OVERLONG_VALUE": 0.4,
    "RATED_WITHOUT_REVIEWS": 0.3,
    "IMPLAUSIBLE_REVIEWS": 0.3,
    "INFLATED_FILE": 0.25,
    "CROWDED_PHONE": 0.2,
    "CROWDED_SITE": 0.2,
    "FAULTY_PHONE": 0.15,
    "BARE_RECORD": 0.15,
    "UNKNOWN_CITY": 0.1,
    "UNKNOWN_CATEGORY": 0.1,
}

# Placeholder words commonly entered in forms.
PLACEHOLDER_WORDS = "test demo dummy sample asdf qwerty тест демо пример фыва".split()

# A contact is high-frequency if it reaches both this share of all records and this minimum count.
HIGH_FREQUENCY_SHARE = 0.002
HIGH_FREQUENCY_MIN_COUNT = 20

# Maximum plausible length of a name, address or site.
MAX_VALUE_LENGTH = 300

_PLACEHOLDER_WORD_PATTERN = rf"(?<!\p{{L}})(?:{'|'.join(PLACEHOLDER_WORDS)})(?!\p{{L}})"
_PLACEHOLDER_NAME_PATTERN = (
    rf"(?iu){_PLACEHOLDER_WORD_PATTERN}|^\P{{L}}*\z|(\p{{L}})\1{{4}}"
)
_PLACEHOLDER_ID_PATTERN = r"^c_(?:([0-9])\1*+|1234567?8?9?)\z"
_PLACEHOLDER_PHONE_PATTERN = r"([0-9])\1{5}|1234567|7654321"


def score_records(valid_records: DataFrame, view: DataFrame) -> DataFrame:
    """Rank valid records by suspicion, adding a 0 to 1 ``score``, ``reasons`` and ``position``."""
    phone = F.col("phone_norm")
    row_signals = {
        "STAND_IN_ID": F.col("id").rlike(_PLACEHOLDER_ID_PATTERN),
        "FILLER_NAME": F.col("name").rlike(_PLACEHOLDER_NAME_PATTERN)
        | is_placeholder(F.col("name")),
        "PATTERN_PHONE": phone.rlike(_PLACEHOLDER_PHONE_PATTERN),
        "FAULTY_PHONE": phone_warning(F.col("phone"), phone).isNotNull(),
        "OVERLONG_VALUE": F.greatest(*map(F.length, ("name", "address", "site")))
        > MAX_VALUE_LENGTH,
        "RATED_WITHOUT_REVIEWS": F.expr("rating IS NOT NULL AND reviews_count = 0"),
        "BARE_RECORD": F.coalesce("address", "site", "phone").isNull(),
    }
    columns = (
        "id",
        "name",
        "city",
        "category",
        "rating",
        "reviews_count",
        "dedup_key",
        "phone_norm",
    )
    records = materialize(
        valid_records.withColumns(row_signals).selectExpr(
            *POSITION_COLUMNS, *columns, "site_key", *row_signals
        )
    )
    signals_df = _with_outlier_signals(_with_shared_key_signals(records, view), view)

    genuine_probability_sql = " * ".join(
        f"if({signal}, 1D - {weight}, 1D)" for signal, weight in SIGNAL_WEIGHTS.items()
    )
    reasons_sql = ", ".join(
        f"if({signal}, '{signal}', NULL)" for signal in SIGNAL_WEIGHTS
    )
    scored = signals_df.selectExpr(
        *POSITION_COLUMNS,
        "id",
        "name",
        f"round(1 - {genuine_probability_sql}, 6) AS score",
        f"array_compact(array({reasons_sql})) AS reasons",
    )
    ranked, _ = number_rows(materialize(scored), [F.desc("score"), *POSITION_COLUMNS])
    return ranked.select("position", *scored.columns)


def _with_shared_key_signals(records: DataFrame, view: DataFrame) -> DataFrame:
    """Add signals derived from other records with the same id, entity key, contact or file."""
    published_keys = (
        with_entity_key(view)
        .selectExpr("dedup_key", "true AS key_published")
        .distinct()
    )
    lookup_tables = {
        "id": view.selectExpr("id", "true AS published"),
        "dedup_key": published_keys,
    }
    frequency_threshold = max(
        HIGH_FREQUENCY_SHARE * records.count(), HIGH_FREQUENCY_MIN_COUNT
    )
    for key, signal in (("phone_norm", "CROWDED_PHONE"), ("site_key", "CROWDED_SITE")):
        lookup_tables[key] = (
            records.groupBy(key)
            .agg(F.expr(f"count(*) >= {frequency_threshold} AS {signal}"))
            .filter(signal)
        )
    lookup_tables["source_file"] = records.groupBy("source_file").agg(
        F.expr("double(avg(rating)) AS file_rating"),
        F.expr("count(rating) AS file_rated"),
    )
    key_counts = skew.KeyCounts(
        records, POSITION_COLUMNS, *([key] for key in lookup_tables)
    )
    signals_df = records
    for key, table in lookup_tables.items():
        signals_df = key_counts.join(signals_df, table, [key])
    return signals_df.withColumns(
        {
            "COPY_OF_PUBLISHED": F.expr("key_published AND published IS NULL"),
            "STAND_IN_ID": F.expr("STAND_IN_ID AND published IS NULL"),
        }
    )


def _with_outlier_signals(signals_df: DataFrame, view: DataFrame) -> DataFrame:
    """Add signals for values that are outliers relative to the published directory."""
    baseline_stats = view.selectExpr("""struct(
            percentile_approx(length(id), 0.9) AS id_length,
            percentile_approx(reviews_count, 0.999) AS most_reviews,
            double(avg(rating)) AS rating,
            stddev(rating) AS rating_spread
        )""").scalar()
    for field in ("city", "category"):
        known_values = view.selectExpr(field, f"true AS {field}_listed").distinct()
        signals_df = signals_df.join(known_values, field, "left")
    # A file's mean rating must exceed the directory's by a margin that is both large and
    # statistically significant.
    rating_diff_sql = "file_rating - usual.rating"
    is_inflated_sql = f"{rating_diff_sql} > 0.2 AND ({rating_diff_sql}) * sqrt(file_rated) > 4 * usual.rating_spread"
    return signals_df.withColumn("usual", baseline_stats).selectExpr(
        "*",
        "published IS NULL AND length(id) > usual.id_length + 1 AS ID_OUT_OF_RANGE",
        "reviews_count > 10L * greatest(usual.most_reviews, 100) AS IMPLAUSIBLE_REVIEWS",
        f"{is_inflated_sql} AND rating > usual.rating AS INFLATED_FILE",
        "city IS NOT NULL AND city_listed IS NULL AS UNKNOWN_CITY",
        "category IS NOT NULL AND category_listed IS NULL AS UNKNOWN_CATEGORY",
    )
