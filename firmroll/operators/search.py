"""Sorting, filtering, pagination and single-request search for the company listing."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.functions.contacts import site_label
from firmroll.functions.numbers import parse_paging_parameter
from firmroll.functions.whitespace import trim
from firmroll.operators.ordering import number_rows
from firmroll.schemas import RECORD_FIELDS

DEFAULT_PER_PAGE = 25
MAX_PER_PAGE = 100

# Up to this offset a per-partition top-N is enough; deeper pages need a full sort of the matches.
_SHALLOW_OFFSET = 300

# An upper bound on the page count that is still exactly representable as a double.
_MAX_PAGE = 1 << 53

PAGINATION_COLUMNS = ("total", "page", "per_page", "total_pages")


@dataclass(frozen=True)
class Page:
    """One page of search results, with pagination metadata after clamping."""

    items: DataFrame
    total: int
    page: int
    per_page: int
    total_pages: int

    def as_json(self) -> str:
        """Serialize the page as the JSON response for a listing client."""
        items = [row.asDict() for row in self.items.take(self.per_page)]
        pagination = {
            "page": self.page,
            "perPage": self.per_page,
            "totalPages": self.total_pages,
        }
        response = {"items": items, "total": self.total, **pagination}
        return json.dumps(
            response, ensure_ascii=False, separators=(",", ":"), default=float
        )


def listing_order(collation: str | None = None) -> list[Column]:
    """Return the listing's sort columns: review count descending, then name, then id.

    Names sort by code point unless a ``collation`` such as "ru" is given. The id breaks ties, so
    pages never overlap.
    """
    name = F.collate("name", collation) if collation else F.col("name")
    return [F.desc("reviews_count"), name, F.col("id")]


def search(
    view: DataFrame,
    q: str | None = None,
    city: str | None = None,
    category: str | None = None,
    page: int | str | None = None,
    per_page: int | str | None = None,
    collation: str | None = None,
) -> Page:
    """Return one page of matches for a case-insensitive name substring and exact-match filters.

    Empty filters are ignored. The pagination parameters accept arbitrary client input; they are
    truncated and clamped, so a page past the end returns the last page.
    """
    matches = view.select(*RECORD_FIELDS)
    if q:
        matches = matches.filter(F.contains(F.lower("name"), F.lower(trim(F.lit(q)))))
    for column, value in (("city", city), ("category", category)):
        if value:
            matches = matches.filter(F.col(column) == value)
    raw_params = {
        "page": F.lit(page).cast("string"),
        "per_page": F.lit(per_page).cast("string"),
    }
    count_df = matches.selectExpr("count(*) AS total").withColumns(raw_params)
    pagination = with_pagination(with_requested_page(count_df)).select(
        *PAGINATION_COLUMNS
    )
    total, page, per_page, total_pages = pagination.first()

    order = listing_order(collation)
    offset = (page - 1) * per_page
    if offset <= _SHALLOW_OFFSET:
        items = matches.orderBy(*order).offset(offset).limit(per_page)
    else:
        ranked, _ = number_rows(matches, order)
        page_rows = ranked.filter(
            F.col("position").between(offset + 1, offset + per_page)
        )
        items = page_rows.orderBy("position").drop("position")
    return Page(items, total, page, per_page, total_pages)


def listing_pages(view: DataFrame, per_page: int = DEFAULT_PER_PAGE) -> DataFrame:
    """Return every company with its ``position`` and ``page`` in the unfiltered listing."""
    ranked, total = number_rows(view.select(*RECORD_FIELDS), listing_order())
    return ranked.selectExpr(
        "position",
        f"(position - 1) div {per_page} + 1 AS page",
        f"{-(-total // per_page)}L AS total_pages",
        *RECORD_FIELDS,
    ).withColumn("site_label", site_label(F.col("site")))


def facet_values(
    companies: DataFrame, cities: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the filter options: cities and categories that have at least one company."""

    def get_used_values(dimension: DataFrame, facet: str) -> DataFrame:
        ids = companies.selectExpr(f"{facet}_id AS id").distinct()
        return dimension.join(ids, "id", "left_semi").selectExpr(
            f"'{facet}' AS facet", "name"
        )

    names = get_used_values(cities, "city").union(
        get_used_values(categories, "category")
    )
    position = F.dense_rank().over(Window.partitionBy("facet").orderBy("name"))
    return names.withColumn("position", position).distinct()


def with_requested_page(requests: DataFrame) -> DataFrame:
    """Parse raw pagination parameters: clamp ``per_page`` and read ``page`` into ``wished_page``."""
    return requests.withColumns(_parse_pagination_params())


def with_pagination(requests: DataFrame) -> DataFrame:
    """Add ``total_pages`` and the clamped ``page``, based on the ``total`` match count."""
    total_pages = F.expr("greatest((total + per_page - 1) div per_page, 1)")
    return requests.withColumns(
        {"total_pages": total_pages, "page": F.least("wished_page", total_pages)}
    )


@cache
def _parse_pagination_params() -> dict[str, Column]:
    per_page = parse_paging_parameter(
        F.col("per_page"), DEFAULT_PER_PAGE, F.lit(MAX_PER_PAGE)
    )
    page = parse_paging_parameter(F.col("page"), 1, F.lit(_MAX_PAGE))
    return {"per_page": per_page.cast("int"), "wished_page": page}
