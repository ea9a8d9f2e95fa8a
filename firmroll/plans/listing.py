"""Jobs that build the data for the company listing and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.operators import batch_search, search, similarity
from firmroll.plans.analytics import COMPANIES_FULL_VIEW_SQL
from firmroll.plans.inputs import company_view
from firmroll.runtime import scratch_space
from firmroll.sources.store import Store, open_tables


@scratch_space()
def answer_search_requests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the total count, clamped pagination values and result ids for each logged request.

    Also publishes them to the ``answers`` table, with the full JSON response in ``answer``.
    """
    tables = open_tables(spark, folder)
    responses_df = (
        batch_search.execute_search_requests(
            tables["search_requests"], company_view(tables)
        )
        .withColumns(
            {
                "company_ids": F.col("items.id"),
                "answer": batch_search.response_as_json(),
            }
        )
        .drop("items")
    )
    snapshot = Store.at(spark, output, "answers").publish({"answers": responses_df})
    return snapshot["answers"].drop("answer")


def facet_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the city and category filter values that have at least one company."""
    tables = open_tables(spark, folder)
    return search.facet_values(
        tables["companies"], tables["cities"], tables["categories"]
    )


def listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate the full directory for the unfiltered listing."""
    return search.listing_pages(company_view(open_tables(spark, folder)))


def similar_name_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most similar names for each search query, so that typos still get results."""
    tables = open_tables(spark, folder)
    return similarity.similar_names(tables["search_requests"], tables["companies"])


# Reference queries in DuckDB SQL. The tests compare the job outputs against them.

FACET_VALUES_SQL = f"""
WITH named AS ({COMPANIES_FULL_VIEW_SQL})
SELECT facet, name, rank() OVER (PARTITION BY facet ORDER BY name)::INT AS position
FROM (SELECT 'city' AS facet, city AS name FROM named UNION SELECT 'category', category FROM named)
WHERE name IS NOT NULL
"""

LISTING_PAGES_SQL = f"""
SELECT position, (position + 24) // 25 AS page, (count(*) OVER () + 24) // 25 AS total_pages,
       id, name, category, city, address, rating, reviews_count, site, phone,
       regexp_replace(site, '^https?://', '') AS site_label
FROM (
    SELECT *, rank() OVER (ORDER BY reviews_count DESC, name, id) AS position
    FROM ({COMPANIES_FULL_VIEW_SQL})
)
"""
