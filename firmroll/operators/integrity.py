"""Integrity checks for stored table constraints and page number sequences."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.operators.directory import with_dimension_name
from firmroll.operators.ordering import with_lag
from firmroll.operators.publishing import company_constraints
from firmroll.runtime import materialize


def directory_violations(
    companies: DataFrame, cities: DataFrame, categories: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the checked row count, violation count and smallest violating id per table and rule.

    Parquet does not enforce constraints. Loads validate the rows that they write, but tables that
    were copied in or edited by other tools have never been checked.
    """
    enriched_companies = companies
    for field, dimension in (("city", cities), ("category", categories)):
        enriched_companies = with_dimension_name(
            enriched_companies, dimension.dropDuplicates(["id"]), field
        )
    company_rules = {
        **company_constraints(),
        "AUDIT_ORDER": F.expr("updated_at < created_at"),
    }
    total_rows_sql = "bigint(rows_inserted) + rows_updated + rows_rejected"
    run_rules = {
        "FINISHED": F.expr("finished_at IS NULL OR finished_at < started_at"),
        "COUNTS_ADD_UP": F.expr(f"rows_read <> {total_rows_sql}"),
    }
    checks = [
        _count_violations("companies", enriched_companies, company_rules),
        _count_unique_violations("companies", companies, "id"),
        _count_violations("load_runs", runs, run_rules),
    ]
    for table, dimension in (("cities", cities), ("categories", categories)):
        checks += [
            _count_unique_violations(table, dimension, column)
            for column in ("id", "name")
        ]
    return reduce(DataFrame.union, checks)


def find_page_issues(pages: DataFrame) -> DataFrame:
    """Return pages to refetch or review: ``finding``, ``first_page``, ``last_page``, ``file_name``.

    MISSING is a gap in the file name page numbers, which start at 1. REPEATED is a later file name
    with a duplicate number. UNREADABLE is not a complete JSON object. MISLABELLED declares a
    different page number. SHORT has fewer items than its declared page size but is not the last
    page. NUMBER_TOO_LARGE has a number that overflows 64 bits and is excluded from the sequence.
    """
    page_number = F.expr(
        "try_cast(regexp_extract(file_name, '[0-9]+', 0) AS bigint) AS number"
    )
    numbered = materialize(
        pages.filter("is_page").select(
            "file_name",
            page_number,
            "readable",
            "declared_page",
            F.expr("item_count < declared_per_page AS unfilled"),
        )
    )
    overflow_pages = numbered.filter("number IS NULL")
    numbered = numbered.filter("number IS NOT NULL")
    findings_sql = """stack(
        5,
        'MISSING', number - 1 > coalesce(before, 0), coalesce(before, 0), number - 1, NULL,
        'REPEATED', number = before, number - 1, number, file_name,
        'UNREADABLE', NOT readable, number - 1, number, file_name,
        'MISLABELLED', declared_page <> number, number - 1, number, file_name,
        'SHORT', unfilled AND number < highest, number - 1, number, file_name
    ) AS (finding, found, after, last_page, file)"""
    return (
        with_lag(numbered, [], ["number", "file_name"], "number", "before")
        .withColumn("highest", numbered.selectExpr("max(number)").scalar())
        .selectExpr(findings_sql)
        .filter("found")
        .selectExpr(
            "finding", "after + 1 AS first_page", "last_page", "file AS file_name"
        )
        .union(
            overflow_pages.selectExpr(
                "'NUMBER_TOO_LARGE'", "number", "number", "file_name"
            )
        )
    )


def _count_violations(table: str, df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    rule_metrics = (
        F.struct(
            F.lit(rule).alias("rule"),
            F.expr("count(*) AS checked"),
            F.count_if(violated).alias("violations"),
            F.min(F.when(violated, F.col("id"))).cast("string").alias("sample_id"),
        )
        for rule, violated in rules.items()
    )
    aggregated = df.agg(F.array(*rule_metrics).alias("outcomes"))
    return aggregated.selectExpr(f"'{table}' AS table_name", "inline(outcomes)")


def _count_unique_violations(table: str, df: DataFrame, column: str) -> DataFrame:
    value_counts = df.groupBy(column).agg(
        F.expr("count(*) AS size"), F.expr("min(id) AS least_id")
    )
    violated = f"size > 1 OR {column} IS NULL"
    return value_counts.selectExpr(
        f"'{table}'",
        f"'{column.upper()}_UNIQUE'",
        "coalesce(sum(size), 0)",
        f"coalesce(sum(size) FILTER (WHERE {violated}), 0)",
        f"string(min(least_id) FILTER (WHERE {violated}))",
    )
