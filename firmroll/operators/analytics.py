"""Analytics over the published companies.

Companies are aggregated by dimension id before dimension names are joined in, so joins and rankings
process only a few rows per city or category. Means and medians are computed from a histogram:
ratings have only a few dozen possible values, which makes an exact median as cheap as a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.functions.contacts import phone_warning
from firmroll.functions.numbers import percent, rounded_ratio
from firmroll.operators.directory import (
    unpivot_contacts,
    company_contacts,
    denormalize_companies,
    with_contact_keys,
    with_entity_key,
    with_dimension_name,
)
from firmroll.operators.ordering import (
    concat_in_chunks,
    number_chunks,
    top_n_per_group,
    merge_chunks,
)
from firmroll.operators.skew import (
    filter_duplicate_keys,
    splittable,
    with_group_aggregates,
)
from firmroll.runtime import materialize
from firmroll.schemas import CSV_SOURCE, JSON_SOURCE

# Minimum sample sizes for a meaningful rating: reviews per company and companies per city.
MIN_REVIEWS = 10
MIN_COMPANIES = 3

_HOLDER_LIST_SEPARATORS = {"ids": ", ", "members": "; "}


def rank_summary(summary: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a summary with one row per name or code, and prepend its rank as ``position``."""
    return summary.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_categories(
    companies: DataFrame, categories: DataFrame, count: int = 5
) -> DataFrame:
    """Return the largest categories with their share of all categorized companies."""
    category_counts = _aggregate_by_category(companies, categories).withColumn(
        "total", F.expr("sum(companies) OVER ()")
    )
    share = percent(F.col("companies"), F.col("total"))
    return (
        rank_summary(category_counts, F.desc("companies"), "category")
        .select("position", "category", "companies", share.alias("share_pct"))
        .filter(f"position <= {count}")
    )


def site_coverage(companies: DataFrame, categories: DataFrame) -> DataFrame:
    """Rank categories by the percentage of companies with a website, highest first."""
    coverage = _aggregate_by_category(companies, categories).withColumn(
        "share_pct", percent(F.col("with_site"), F.col("companies"))
    )
    return rank_summary(coverage, F.desc("share_pct"), "category")


def filter_by_min_reviews(companies: DataFrame) -> DataFrame:
    """Keep rated companies with enough reviews to count toward their city's rating."""
    return companies.filter(f"reviews_count >= {MIN_REVIEWS} AND rating IS NOT NULL")


def rating_histogram(companies: DataFrame, key: str) -> DataFrame:
    """Count ``companies`` and ``reviews`` per ``key`` and ``rating``."""
    return companies.groupBy(key, "rating").agg(
        F.expr("count(*) AS companies"), F.expr("sum(reviews_count) AS reviews")
    )


def city_figures(histogram: DataFrame) -> DataFrame:
    """Compute company count, mean and median rating, and total reviews per ``city``.

    The input is a rating histogram. Cities with fewer than ``MIN_COMPANIES`` are excluded.
    """
    return (
        _aggregate_ratings(histogram, "city")
        .filter(f"companies >= {MIN_COMPANIES}")
        .select(
            "city",
            "companies",
            _mean_rating(3, 2),
            "median_rating",
            "total_reviews",
            F.expr("CAST(tenths AS DECIMAL(15, 0)) / rated AS unrounded"),
        )
    )


def city_ratings(companies: DataFrame, cities: DataFrame) -> DataFrame:
    """Rank cities by the unrounded mean rating of their companies with enough reviews."""
    histogram = rating_histogram(filter_by_min_reviews(companies), "city_id")
    city_stats = city_figures(with_dimension_name(histogram, cities, "city", "inner"))
    return rank_summary(city_stats, F.desc("unrounded"), "city").drop("unrounded")


def compare_sources(companies: DataFrame, baseline: str = JSON_SOURCE) -> DataFrame:
    """Compute rating and review statistics per source, and compare the means with ``baseline``."""
    source_stats = _aggregate_ratings(
        rating_histogram(companies, "source"), "source"
    ).select(
        "source",
        "companies",
        _mean_rating(4, 3),
        "median_rating",
        rounded_ratio(F.col("total_reviews"), F.col("companies"), 11, 1).alias(
            "mean_reviews"
        ),
    )

    def diff_from_baseline(column: str) -> Column:
        baseline_value = F.max(F.when(F.col("source") == baseline, F.col(column)))
        return F.col(column) - baseline_value.over(Window.partitionBy())

    return source_stats.withColumns(
        {
            "rating_gap": diff_from_baseline("mean_rating"),
            "reviews_gap": diff_from_baseline("mean_reviews"),
        }
    )


def directory_totals(
    companies: DataFrame, cities: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return one row with counts of companies (total and per source), cities and categories."""
    return companies.select(
        F.expr("count(*) AS companies"),
        F.expr(f"count_if(source = '{JSON_SOURCE}') AS from_json"),
        F.expr(f"count_if(source = '{CSV_SOURCE}') AS from_csv"),
        cities.selectExpr("count(*)").scalar().alias("cities"),
        categories.selectExpr("count(*)").scalar().alias("categories"),
    )


def rated_without_reviews(companies: DataFrame, source: str = CSV_SOURCE) -> DataFrame:
    """Return the companies from ``source`` that have a rating but no reviews."""
    unreviewed = companies.filter("rating IS NOT NULL AND reviews_count = 0")
    return unreviewed.filter(F.col("source") == source).select(
        "id", "name", "rating", "reviews_count"
    )


def shared_contact_parts(companies: DataFrame, key: str) -> DataFrame:
    """List the ``ids`` and labeled ``members`` of each shared contact, in size-bounded chunks."""
    chunks = concat_in_chunks(
        _holders(companies, key), [key], ["ids"], _HOLDER_LIST_SEPARATORS
    )
    numbered = number_chunks(chunks, [key])
    return numbered.selectExpr(
        key, "total AS companies", "part", *_HOLDER_LIST_SEPARATORS
    )


def shared_contacts(companies: DataFrame, key: str) -> DataFrame:
    """Return one row per shared contact with the full lists of its companies, ordered by id."""
    chunks = concat_in_chunks(
        _holders(companies, key), [key], ["ids"], _HOLDER_LIST_SEPARATORS
    )
    return merge_chunks(chunks, [key], _HOLDER_LIST_SEPARATORS).withColumnRenamed(
        "size", "companies"
    )


def classify_shared_contacts(view: DataFrame) -> DataFrame:
    """Return one row per shared contact and company, with distinct counts and a ``verdict``.

    The verdict is SAME_COMPANY if all companies sharing the contact have the same entity key,
    BRANCHES if they have the same name, and UNRELATED otherwise. Each null key counts as distinct.
    """
    contact_keys = ["kind", "contact"]
    attribute_cols = ("dedup_key", "name_key", "city", "category")
    contacts = materialize(
        unpivot_contacts(
            with_contact_keys(with_entity_key(view)), "id", "name", *attribute_cols
        )
    )
    shared = materialize(filter_duplicate_keys(contacts, contact_keys, ["id"]))
    distinct_counts = (
        "count(DISTINCT dedup_key) + count_if(dedup_key IS NULL) AS entities",
        "count(DISTINCT name_key) + count_if(name_key IS NULL) AS names",
        "count(DISTINCT city) AS cities",
        "count(DISTINCT category) AS categories",
    )
    return with_group_aggregates(
        shared, contact_keys, ["id"], *map(F.expr, distinct_counts)
    ).selectExpr(
        *contact_keys,
        "id",
        "name",
        "group_size AS holders",
        "entities",
        "names",
        "cities",
        "categories",
        "if(entities = 1, 'SAME_COMPANY', if(names = 1, 'BRANCHES', 'UNRELATED')) AS verdict",
    )


def outreach_contacts(
    companies: DataFrame, cities: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return companies with a valid unshared phone or an unshared site, nulling other contacts.

    An unshared contact identifies its company, so the join key is the unique id rather than the
    contact, where a call center's number would be a hot key.
    """
    unique_contacts = (
        company_contacts(companies)
        .groupBy("kind", "contact")
        .agg(F.expr("if(count(*) = 1, min(id), NULL) AS id"))
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.expr("max(if(kind = 'phone', contact, NULL)) AS own_digits"),
            F.expr("bool_or(kind = 'site') AS own_site"),
        )
    )
    is_valid_phone = phone_warning(F.col("phone"), F.col("own_digits")).isNull()
    return (
        denormalize_companies(companies, cities, categories)
        .join(unique_contacts, "id")
        .select(
            "id",
            "name",
            "category",
            "city",
            F.when(is_valid_phone, F.col("phone")).alias("phone"),
            F.when(F.col("own_site"), F.col("site")).alias("site"),
        )
        .filter("phone IS NOT NULL OR site IS NOT NULL")
    )


def best_rated(
    companies: DataFrame, cities: DataFrame, categories: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top-rated companies per city and category, with null ratings last."""
    denormalized = denormalize_companies(companies, cities, categories).dropna(
        subset=["city", "category"]
    )
    order_by = [F.desc_nulls_last("rating"), F.desc("reviews_count"), "id"]
    return top_n_per_group(
        denormalized, ["city", "category"], order_by, count
    ).selectExpr(
        "city", "category", "position", "id", "name", "rating", "reviews_count"
    )


def review_quantiles(
    companies: DataFrame, cities: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of review counts per source and city."""
    quantiles = F.percentile_approx(
        "reviews_count", [0.5, 0.9, 0.99], round(1 / relative_error)
    )
    return (
        with_dimension_name(companies, cities, "city", "inner")
        .groupBy("source", "city")
        .agg(F.expr("count(*) AS companies"), quantiles.alias("q"))
        .selectExpr(
            "source", "city", "companies", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def _aggregate_by_category(companies: DataFrame, categories: DataFrame) -> DataFrame:
    counts_by_id = companies.groupBy("category_id").agg(
        F.expr("count(*) AS companies"), F.expr("count(site) AS with_site")
    )
    return (
        with_dimension_name(counts_by_id, categories, "category", "inner")
        .groupBy("category")
        .agg(
            F.expr("sum(companies) AS companies"), F.expr("sum(with_site) AS with_site")
        )
    )


def _aggregate_ratings(histogram: DataFrame, key: str) -> DataFrame:
    """Compute the median and the sums needed for means per ``key``, summing ratings in tenths."""
    median_tenths = (
        "CAST(percentile(int(rating * 10), 0.5, companies) AS DECIMAL(4, 1))"
    )
    return histogram.groupBy(key).agg(
        F.expr("sum(companies) AS companies"),
        F.expr("sum(companies) FILTER (WHERE rating IS NOT NULL) AS rated"),
        F.expr("sum(int(rating * 10) * companies) AS tenths"),
        F.expr(f"CAST({median_tenths} / 10 AS DECIMAL(3, 2)) AS median_rating"),
        F.expr("sum(reviews) AS total_reviews"),
    )


def _mean_rating(precision: int, scale: int) -> Column:
    mean = rounded_ratio(F.col("tenths"), F.col("rated") * 10, precision, scale)
    return mean.alias("mean_rating")


def _holders(companies: DataFrame, key: str) -> DataFrame:
    """Return the companies that share a contact. Counting first avoids sorting the others."""
    keyed = with_contact_keys(companies).filter(f"{key} IS NOT NULL")
    shared_keys = splittable(keyed.groupBy(key).count().filter("count > 1"))
    matched = keyed.join(shared_keys, key, "semi")
    return matched.selectExpr(key, "id AS ids", "id || ' (' || name || ')' AS members")
