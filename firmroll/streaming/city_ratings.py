"""Incrementally maintain city statistics as company ratings and cities change.

The statistics are derived from a histogram of companies per city and rating. Each batch adds the
newly current record versions and retracts the ones they replace. The full directory is therefore
aggregated only once, at the start, and the exact median can still be computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from firmroll.operators import analytics, cleaning, publishing
from firmroll.operators.directory import with_dimension_name
from firmroll.schemas import POSITION_COLUMNS
from firmroll.sources.store import Store, Transaction, open_tables
from firmroll.streaming.runner import build_store_writer, replay_feed

# Each batch's latest version per id; the highest is current. Published companies get null (lowest).
VERSIONS_TABLE = "rating_versions"
HISTOGRAM_TABLE = "rating_histogram"
CITY_STATS_TABLE = "city_figures"

_RATING_COLUMNS = ("city", "rating", "reviews_count")


def follow(store: Store, records: DataFrame) -> DataStreamWriter:
    """Build a writer that maintains city statistics from the latest exported record per id."""
    return build_store_writer(records, store, CITY_STATS_TABLE, _process_batch)


def stream_city_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the feeds as a stream and return the resulting statistics per city."""
    return replay_feed(open_tables(spark, folder), follow)[CITY_STATS_TABLE]


def _process_batch(change: Transaction, records: DataFrame) -> None:
    valid_df = cleaning.get_valid_records(records, change["city_aliases"])
    latest_df = publishing.latest_per_id(
        valid_df, ["exported_at", *POSITION_COLUMNS], *_RATING_COLUMNS
    )

    if VERSIONS_TABLE in change:
        existing_df = change[VERSIONS_TABLE]
        base_histogram_df = change[HISTOGRAM_TABLE]
    else:
        null_version = (
            F.lit(None).cast(latest_df.schema["version"].dataType).alias("version")
        )
        published_df = with_dimension_name(
            change["companies"], change["cities"], "city"
        )
        existing_df = change.replace(
            VERSIONS_TABLE, published_df.select("id", null_version, *_RATING_COLUMNS)
        )
        base_histogram_df = _compute_histogram_deltas(
            existing_df.withColumn("sign", F.lit(1))
        )

    # Reading the new rows back from files gives Spark their size, so it can broadcast them if small.
    incoming_df = change.append(VERSIONS_TABLE, latest_df)
    matched_df = existing_df.join(incoming_df, "id", "left_semi").withColumn(
        "was_known", F.lit(True)
    )
    version_struct = f"struct(version, {', '.join(_RATING_COLUMNS)})"
    changelog_df = (
        matched_df.unionByName(incoming_df, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.expr(f"max({version_struct}) FILTER (WHERE was_known) AS before"),
            F.expr(f"max({version_struct}) AS after"),
        )
        .selectExpr("stack(2, -1, before, 1, after) AS (sign, counted)")
        .select("sign", "counted.*")
    )
    histogram_df = (
        base_histogram_df.union(_compute_histogram_deltas(changelog_df))
        .groupBy("city", "rating")
        .agg(F.expr("sum(companies) AS companies"), F.expr("sum(reviews) AS reviews"))
        .filter("companies > 0")
    )
    city_stats_df = analytics.city_figures(
        change.replace(HISTOGRAM_TABLE, histogram_df)
    )
    change.replace(CITY_STATS_TABLE, city_stats_df.drop("unrounded"))


def _compute_histogram_deltas(versions_df: DataFrame) -> DataFrame:
    """Return each record version's histogram delta; a negative ``sign`` marks a retraction."""
    eligible_df = analytics.filter_by_min_reviews(versions_df).filter(
        "city IS NOT NULL"
    )
    return eligible_df.selectExpr(
        "city",
        "rating",
        "bigint(sign) AS companies",
        "bigint(sign) * reviews_count AS reviews",
    )
