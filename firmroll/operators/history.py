"""Company change tracking: diffs between directory snapshots and full version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmroll.operators.ordering import with_group_row_number, with_lag
from firmroll.runtime import COMPRESSION_OPTIONS, materialize, spool
from firmroll.schemas import VALUE_FIELDS
from firmroll.settings import HOT_KEY_ROWS


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each ``id`` as ADDED, REMOVED, CHANGED or RELOADED (unchanged).

    Each row includes the new values, or the last known values of a removed company.
    """
    fields = (*VALUE_FIELDS, "source")
    values_sql = f"struct({', '.join(fields)})"
    changed_fields = ", ".join(
        f"if(old.{field} <=> new.{field}, NULL, '{field}')" for field in fields
    )
    change_type = """
        CASE
            WHEN old IS NULL THEN 'ADDED'
            WHEN new IS NULL THEN 'REMOVED'
            WHEN old = new THEN 'RELOADED'
            ELSE 'CHANGED'
        END
    """
    return (
        before.selectExpr("id", f"{values_sql} AS old")
        .join(after.selectExpr("id", f"{values_sql} AS new"), "id", "full")
        .selectExpr(
            "id",
            f"{change_type} AS change",
            f"if(old <> new, array_compact(array({changed_fields})), array()) AS changed_fields",
            "coalesce(new, old) AS shown",
        )
        .select("id", "change", "changed_fields", "shown.*")
    )


def versions(valid_records: DataFrame, companies: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each id, with ``valid_from`` and ``valid_to`` per version.

    Published companies and valid feed records are both observations. On equal timestamps, the
    last record takes precedence. Observations are shuffled once, for a window partitioned by id.
    A placeholder id can account for a third of them, so hot ids are processed in slices instead.
    """
    values_sql = f"struct({', '.join(VALUE_FIELDS)}) AS record"
    records = valid_records.selectExpr(
        "id",
        "coalesce(exported_at, received_at) AS valid_from",
        f"struct(true AS delivered, source_file, row_no, {values_sql}) AS seen",
    )
    published = companies.selectExpr(
        "id",
        "updated_at",
        f"struct(false AS delivered, source_file, 0 AS row_no, {values_sql})",
    )
    observations = spool(
        records.union(published.filter("id IS NOT NULL")), **COMPRESSION_OPTIONS
    )
    threshold = HOT_KEY_ROWS.of(valid_records.sparkSession)
    hot_ids = materialize(
        observations.groupBy("id").count().filter(f"count > {threshold}").select("id")
    )
    if hot_ids.isEmpty():
        return _versions_by_window(observations)
    regular_rows, skewed_rows = (
        observations.join(F.broadcast(hot_ids), "id", how) for how in ("anti", "semi")
    )
    return _versions_by_window(regular_rows).union(_versions_by_slices(skewed_rows))


def _versions_by_window(observations: DataFrame) -> DataFrame:
    """Compute :func:`versions` for ids whose observations fit in a single task."""
    time_window = Window.partitionBy("id").orderBy("valid_from")
    dedup_window = Window.partitionBy("id").orderBy("valid_from", F.desc("seen"))
    # Wrap in a struct to distinguish a null timestamp from having no previous row.
    time_key = F.struct("valid_from")
    return (
        observations.withColumn(
            "outdone", F.lag(time_key).over(dedup_window).eqNullSafe(time_key)
        )
        .filter("NOT outdone")
        .select("id", "valid_from", "seen.source_file", "seen.record")
        .withColumn("previous", F.lag("record").over(time_window))
        .filter("NOT (record <=> previous)")
        .select(
            "id",
            F.row_number().over(time_window).alias("version"),
            *("record.*", "source_file", "valid_from"),
            F.lead("valid_from").over(time_window).alias("valid_to"),
        )
    )


def _versions_by_slices(observations: DataFrame) -> DataFrame:
    """Compute :func:`versions` for hot ids, avoiding a window over all rows of an id."""
    observations = (
        observations.groupBy("id", "valid_from")
        .agg(F.max("seen").alias("seen"))
        .select("id", "valid_from", "seen.source_file", "seen.record")
    )
    lagged = with_lag(observations, ["id"], ["valid_from"], "record", "previous")
    version_starts = lagged.filter("NOT (record <=> previous)").drop("previous")
    numbered = with_group_row_number(version_starts, ["id"], ["valid_from"])
    version_ends = numbered.selectExpr(
        "id", "position - 1 AS position", "valid_from AS valid_to"
    )
    return numbered.join(version_ends, ["id", "position"], "left").selectExpr(
        "id",
        "int(position) AS version",
        "record.*",
        "source_file",
        "valid_from",
        "valid_to",
    )
