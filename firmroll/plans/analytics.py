"""Analytics on the published directory, and a job that publishes the standard analyses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firmroll.operators import analytics, audit
from firmroll.plans.inputs import company_view
from firmroll.runtime import run_concurrently
from firmroll.sources.store import Store, open_tables


def companies_full_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return all companies with their category and city names."""
    return company_view(open_tables(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five largest categories with their share of all categorised companies."""
    tables = open_tables(spark, folder)
    return analytics.top_categories(tables["companies"], tables["categories"])


def city_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank cities by the mean rating of their companies with at least ten reviews."""
    tables = open_tables(spark, folder)
    return analytics.city_ratings(tables["companies"], tables["cities"])


def site_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of companies with a website in each category."""
    tables = open_tables(spark, folder)
    return analytics.site_coverage(tables["companies"], tables["categories"])


def shared_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Return websites shared by multiple companies, listing the companies for each."""
    return analytics.shared_contacts(
        open_tables(spark, folder)["companies"], "site_key"
    )


def shared_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Return phone numbers shared by multiple companies, listing the companies for each."""
    return analytics.shared_contacts(
        open_tables(spark, folder)["companies"], "phone_norm"
    )


def shared_site_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``shared_sites`` lists in numbered chunks to support lists of any length."""
    return analytics.shared_contact_parts(
        open_tables(spark, folder)["companies"], "site_key"
    )


def shared_phone_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``shared_phones`` lists in numbered chunks to support lists of any length."""
    return analytics.shared_contact_parts(
        open_tables(spark, folder)["companies"], "phone_norm"
    )


def classify_shared_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each shared phone and site by owner: one company, a chain or unrelated companies."""
    return analytics.classify_shared_contacts(company_view(open_tables(spark, folder)))


def directory_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with counts of companies (total and per source), cities and categories."""
    tables = open_tables(spark, folder)
    return analytics.directory_totals(
        tables["companies"], tables["cities"], tables["categories"]
    )


def rated_without_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return companies from the CSV source that have a rating but no reviews."""
    return analytics.rated_without_reviews(open_tables(spark, folder)["companies"])


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each source's ratings and review counts with those of the JSON source."""
    return analytics.compare_sources(open_tables(spark, folder)["companies"])


def outreach_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Return companies with a unique, valid phone number or a unique website."""
    tables = open_tables(spark, folder)
    return analytics.outreach_contacts(
        tables["companies"], tables["cities"], tables["categories"]
    )


def best_rated_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-rated companies per city and category."""
    tables = open_tables(spark, folder)
    return analytics.best_rated(
        tables["companies"], tables["cities"], tables["categories"]
    )


def approx_review_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median and upper quantiles of review counts per source and city."""
    tables = open_tables(spark, folder)
    return analytics.review_quantiles(tables["companies"], tables["cities"])


def publish_standard_analytics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the eight standard analyses from a single snapshot and return their row counts."""
    tables = open_tables(spark, folder)
    companies = tables["companies"]
    categories = tables["categories"]
    analyses = {
        "top_categories": partial(analytics.top_categories, companies, categories),
        "city_ratings": partial(analytics.city_ratings, companies, tables["cities"]),
        "site_coverage": partial(analytics.site_coverage, companies, categories),
        "rejects_by_file": partial(audit.rejects_by_file, tables["staging_rejects"]),
        "fixes_by_code": partial(audit.fixes_by_code, tables["load_fixes"]),
        "shared_sites": partial(analytics.shared_contacts, companies, "site_key"),
        "shared_phones": partial(analytics.shared_contacts, companies, "phone_norm"),
        "run_history": partial(audit.run_history, tables["load_runs"]),
    }
    txn = Store.at(spark, output, "analytics").begin()
    run_concurrently(
        spark, *(lambda n=name: txn.replace(n, analyses[n]()) for name in analyses)
    )
    return txn.commit().row_counts(analyses).withColumnRenamed("table_name", "result")


# Equivalent DuckDB queries, which the tests use as reference implementations. DuckDB uses
# floating-point division, so half-up rounding is implemented with integer arithmetic.

COMPANIES_FULL_VIEW_SQL = """
SELECT c.id, c.name, k.name AS category, t.name AS city, address, rating, reviews_count, site,
       phone, source, source_file, created_at, updated_at
FROM companies c
LEFT JOIN cities t ON t.id = c.city_id
LEFT JOIN categories k ON k.id = c.category_id
"""

TOP_CATEGORIES_SQL = """
WITH named AS (
    SELECT k.name AS category FROM companies c JOIN categories k ON k.id = c.category_id
),
sizes AS (
    SELECT category, count(*) AS companies, (SELECT count(*) FROM named) AS total
    FROM named GROUP BY category
)
SELECT row_number() OVER (ORDER BY companies DESC, category)::INT AS position, category, companies,
       ((2000 * companies + total) // (2 * total) * 0.1)::DECIMAL(4, 1) AS share_pct
FROM sizes
QUALIFY position <= 5
"""

CITY_RATINGS_SQL = """
WITH sums AS (
    SELECT t.name AS city, count(*) AS n, sum(rating * 10)::BIGINT AS tenths,
           median((rating * 100)::INT)::INT AS middle, sum(reviews_count)::BIGINT AS total_reviews
    FROM companies c JOIN cities t ON t.id = c.city_id
    WHERE reviews_count >= 10 AND rating IS NOT NULL
    GROUP BY city
)
SELECT row_number() OVER (ORDER BY tenths / n DESC, city)::INT AS position, city, n AS companies,
       ((20 * tenths + n) // (2 * n) * 0.01)::DECIMAL(3, 2) AS mean_rating,
       (middle * 0.01)::DECIMAL(3, 2) AS median_rating, total_reviews
FROM sums
WHERE n >= 3
"""

SITE_COVERAGE_SQL = """
WITH shares AS (
    SELECT k.name AS category, count(*) AS companies, count(site) AS with_site,
           ((2000 * count(site) + count(*)) // (2 * count(*)) * 0.1)::DECIMAL(4, 1) AS share_pct
    FROM companies c JOIN categories k ON k.id = c.category_id
    GROUP BY category
)
SELECT row_number() OVER (ORDER BY share_pct DESC, category)::INT AS position, * FROM shares
"""

_SHARED_CONTACTS_SQL = """
SELECT {key}, count(*) AS companies, string_agg(id, ', ' ORDER BY id) AS ids,
       string_agg(printf('%s (%s)', id, name), '; ' ORDER BY id) AS members
FROM (SELECT id, name, {rule} AS {key} FROM companies)
GROUP BY {key}
HAVING count({key}) >= 2
"""
_DIGITS_SQL = "nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')"
SHARED_SITES_SQL = _SHARED_CONTACTS_SQL.format(key="site_key", rule="lower(site)")
SHARED_PHONES_SQL = _SHARED_CONTACTS_SQL.format(key="phone_norm", rule=_DIGITS_SQL)

DIRECTORY_TOTALS_SQL = """
SELECT count(*) AS companies, count(*) FILTER (source = 'json_pages') AS from_json,
       count(*) FILTER (source = 'review_csv') AS from_csv,
       (SELECT count(*) FROM cities) AS cities, (SELECT count(*) FROM categories) AS categories
FROM companies
"""

RATED_WITHOUT_REVIEWS_SQL = """
SELECT id, name, rating, reviews_count
FROM companies
WHERE source = 'review_csv' AND reviews_count = 0 AND rating IS NOT NULL
"""

COMPARE_SOURCES_SQL = """
WITH figures AS (
    SELECT source, count(*) AS companies,
           ((sum(rating * 2000)::BIGINT + count(rating)) // nullif(2 * count(rating), 0) * 0.001)
               ::DECIMAL(4, 3) AS mean_rating,
           (median((rating * 100)::INT)::INT * 0.01)::DECIMAL(3, 2) AS median_rating,
           ((20 * sum(reviews_count)::BIGINT + count(*)) // (2 * count(*)) * 0.1)
               ::DECIMAL(11, 1) AS mean_reviews
    FROM companies GROUP BY source
)
SELECT own.*, (own.mean_rating - main.mean_rating)::DECIMAL(5, 3) AS rating_gap,
       (own.mean_reviews - main.mean_reviews)::DECIMAL(12, 1) AS reviews_gap
FROM figures own LEFT JOIN figures main ON main.source = 'json_pages'
"""

OUTREACH_CONTACTS_SQL = f"""
WITH keyed AS (SELECT *, {_DIGITS_SQL} AS digits FROM ({COMPANIES_FULL_VIEW_SQL})),
safe AS (
    SELECT id, name, category, city,
           CASE WHEN length(digits) = 11 AND NOT regexp_matches(phone, '[a-zA-Zа-яА-Я]')
                     AND count(*) OVER (PARTITION BY digits) = 1 THEN phone END AS phone,
           CASE WHEN count(*) OVER (PARTITION BY lower(site)) = 1 THEN site END AS site
    FROM keyed
)
SELECT * FROM safe WHERE coalesce(phone, site) IS NOT NULL
"""

BEST_RATED_COMPANIES_SQL = f"""
SELECT city, category,
       row_number() OVER (
           PARTITION BY city, category ORDER BY rating DESC NULLS LAST, reviews_count DESC, id
       )::INT AS position,
       id, name, rating, reviews_count
FROM ({COMPANIES_FULL_VIEW_SQL})
WHERE city IS NOT NULL AND category IS NOT NULL
QUALIFY position <= 10
"""
