"""Version history of the directory, for point-in-time queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmroll.operators import history
from firmroll.plans.inputs import company_view, valid_feed
from firmroll.sources.store import Store, open_tables


def company_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build company versions from the directory and feeds; publish them as ``company_history``."""
    tables = open_tables(spark, folder)
    versions = history.versions(valid_feed(tables), company_view(tables))
    snapshot = Store.at(spark, output, "history").publish({"company_history": versions})
    return snapshot["company_history"]
