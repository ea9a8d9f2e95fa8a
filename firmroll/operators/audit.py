"""Summary and detail reports for the quarantine, the fix log and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmroll.functions.numbers import percent
from firmroll.operators import cleaning, skew
from firmroll.operators.analytics import rank_summary
from firmroll.operators.ordering import (
    concat_in_chunks,
    number_rows,
    with_group_row_number,
    number_chunks,
    merge_chunks,
)
from firmroll.schemas import DIMENSIONS

_ID_LIST_SEPARATORS = {"ids": ", "}


def filter_csv_entries(audit_log: DataFrame) -> DataFrame:
    """Keep the quarantine or fix log entries that came from CSV files."""
    return audit_log.filter(F.col("source_file").endswith(".csv"))


def rejects_by_file(rejects: DataFrame) -> DataFrame:
    """Count quarantined rows per file and reason code, ranked by frequency within each file."""
    file_window = Window.partitionBy("source_file").orderBy(
        F.desc("row_count"), "reason_code"
    )
    counts = rejects.groupBy("source_file", "reason_code").agg(
        F.expr("count(*) AS row_count")
    )
    return counts.withColumn("position", F.row_number().over(file_window))


def reject_reasons(rejects: DataFrame) -> DataFrame:
    """Count quarantined rows per reason code, with a sample reason, most frequent first."""
    counts = rejects.groupBy("reason_code").agg(
        F.expr("count(*) AS row_count"), F.expr("min(reason) AS sample_reason")
    )
    return rank_summary(counts, F.desc("row_count"), "reason_code")


def reject_details(rejects: DataFrame) -> DataFrame:
    """List all quarantined rows, numbered in row order within each source file."""
    detail_cols = ("row_no", "external_id", "reason_code", "reason")
    details = rejects.selectExpr("id AS reject_id", "source_file", *detail_cols)
    numbered = with_group_row_number(
        details, ["source_file"], [F.asc_nulls_last("row_no"), "reject_id"]
    )
    return numbered.selectExpr("reject_id", "source_file", "position", *detail_cols)


def fixes_by_code(fixes: DataFrame) -> DataFrame:
    """Count fixes per code and field, using the minimum old and new values as samples."""
    counts = fixes.groupBy("fix_code", "field").agg(
        F.expr("count(*) AS cases"),
        F.expr("min(old_value) AS sample_old"),
        F.expr("min(new_value) AS sample_new"),
    )
    return rank_summary(counts, F.desc("cases"), "fix_code", "field")


def fixed_id_parts(fixes: DataFrame) -> DataFrame:
    """List the distinct affected ``ids`` per fix code and field, in size-bounded chunks."""
    return number_chunks(_affected_ids(fixes), ["fix_code", "field"]).drop("total")


def fixed_ids_by_code(fixes: DataFrame) -> DataFrame:
    """Count fixes per code and field, with the full list of affected company ids."""
    group_keys = ["fix_code", "field"]
    counts = fixes.groupBy(*group_keys).agg(F.expr("count(*) AS cases"))
    id_lists = merge_chunks(_affected_ids(fixes), group_keys, _ID_LIST_SEPARATORS).hint(
        "merge"
    )
    return counts.join(id_lists, group_keys, "left").select(*group_keys, "cases", "ids")


def fix_details(fixes: DataFrame) -> DataFrame:
    """List all fixes with their old and new values, numbered in order of code and company."""
    detail_cols = ("fix_code", "external_id", "field", "old_value", "new_value")
    order_by = ["fix_code", F.asc_nulls_last("external_id"), "fix_id"]
    numbered, _ = number_rows(fixes.selectExpr("id AS fix_id", *detail_cols), order_by)
    return numbered.selectExpr("fix_id", "position", *detail_cols)


def run_history(runs: DataFrame) -> DataFrame:
    """List all load runs with their row counts, numbered in order of run id."""
    detail_cols = (
        "source",
        "rows_read",
        "rows_inserted",
        "rows_updated",
        "rows_rejected",
        "notes",
    )
    numbered, _ = number_rows(runs.selectExpr("id AS run_id", *detail_cols), ["run_id"])
    return numbered.selectExpr("run_id", "position", *detail_cols)


def recheck_fixes(
    fixes: DataFrame, city_aliases: DataFrame, view: DataFrame
) -> DataFrame:
    """Validate each logged fix against the current cleaning rules and the published company.

    The old value is cleaned as the only populated field of a record. This gives ``cleaned_value``
    and shows whether the same fix is ``reproduced``. The ``state`` is CURRENT if the published
    value equals the cleaned value, DIFFERENT if it does not, NO_COMPANY if the company is missing,
    or UNCHECKABLE if the old value is null or cleaning does not fix that field.
    """
    fields = cleaning.FIXED_FIELDS
    when_template = " ".join(
        f"WHEN '{name}' THEN string({{0}}{name})" for name in fields
    )
    logged_fix = F.struct("field", "fix_code", "old_value", "new_value")
    entries = fixes.withColumnRenamed("id", "fix_id")
    old_values = {
        name: F.when(F.col("field") == name, F.col("old_value")) for name in fields
    }
    non_dimension_fields = [name for name in fields if name not in DIMENSIONS]
    recleaned = cleaning.clean_cities(
        entries.withColumns(old_values), city_aliases, non_dimension_fields
    ).select(
        *entries.columns,
        F.expr(f"CASE field {when_template.format('')} END AS cleaned_value"),
        F.exists(cleaning.fixes(), lambda fix: fix == logged_fix).alias("reproduced"),
    )
    published = view.select(
        F.col("id").alias("external_id"), F.struct(*fields).alias("company")
    )
    key_counts = skew.KeyCounts(entries, ["fix_id"], ["external_id"])
    published_value = F.expr(f"CASE field {when_template.format('company.')} END")
    state = (
        F.when(F.isnull("old_value") | ~F.col("field").isin(*fields), "UNCHECKABLE")
        .when(F.isnull("company"), "NO_COMPANY")
        .when(published_value.eqNullSafe(F.col("cleaned_value")), "CURRENT")
        .otherwise("DIFFERENT")
    )
    output_cols = (
        "fix_id",
        "external_id",
        "field",
        "fix_code",
        "cleaned_value",
        "reproduced",
    )
    return key_counts.join(recleaned, published, ["external_id"]).select(
        *output_cols, state.alias("state")
    )


def run_totals(runs: DataFrame) -> DataFrame:
    """Sum the rows read, inserted, updated and rejected across all runs of each source."""
    count_cols = ("rows_read", "rows_inserted", "rows_updated", "rows_rejected")
    return runs.groupBy("source").agg(*(F.sum(name).alias(name) for name in count_cols))


def outcomes(validated: DataFrame) -> DataFrame:
    """Return ``source_file``, ``kind`` and ``code`` for each record's verdict and logged fixes."""
    codes = "concat(array(verdict), if(verdict = 'ACCEPTED', fixes.fix_code, array()))"
    exploded = validated.selectExpr(
        "source_file", f"posexplode_outer({codes}) AS (step, code)"
    )
    return exploded.selectExpr(
        "source_file", "if(step = 0, 'verdict', 'fix') AS kind", "code"
    )


def build_scorecard(validated: DataFrame, warnings: DataFrame) -> DataFrame:
    """Count occurrences of each verdict, fix and warning per file of a validated export."""
    counts = (
        outcomes(validated)
        .union(warnings.selectExpr("source_file", "'warning'", "code"))
        .groupBy("source_file", "kind", "code")
        .agg(F.expr("count(*) AS cases"))
    )
    record_count = F.expr("sum(if(kind = 'verdict', cases, 0))").over(
        Window.partitionBy("source_file")
    )
    kind_window = Window.partitionBy("source_file", "kind").orderBy(
        F.desc("cases"), "code"
    )
    return counts.withColumn("records", record_count).withColumns(
        {
            "per_hundred": percent(F.col("cases"), F.col("records"), precision=5),
            "position": F.row_number().over(kind_window),
        }
    )


def _affected_ids(fixes: DataFrame) -> DataFrame:
    affected = fixes.selectExpr("fix_code", "field", "external_id AS ids").filter(
        "ids IS NOT NULL"
    )
    return concat_in_chunks(
        affected.distinct(), ["fix_code", "field"], ["ids"], _ID_LIST_SEPARATORS
    )
