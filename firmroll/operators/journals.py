"""Build quarantine and correction journal rows, so that every reject and fix is auditable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.operators.screening import ACCEPTED, accepted, rejected
from firmroll.operators.skew import splittable
from firmroll.schemas import POSITION_COLUMNS
from firmroll.sieve import BloomFilter

# Columns of screened records that are not needed to compute or explain a verdict.
EXTRA_SCREENING_COLUMNS = ("fixes", "phone_norm", "site_key", "refused_site")

_IS_BAD_NUMBER = "verdict IN ('BAD_RATING', 'BAD_REVIEWS_COUNT')"
_CAUSE_SQL = f"if({_IS_BAD_NUMBER}, number_error, verdict)"
_INVALID_VALUE_SQL = f"""
    CASE
        WHEN {_IS_BAD_NUMBER} THEN bad_number
        WHEN verdict = 'COLUMN_SHIFT' THEN category
        WHEN verdict = 'DUPLICATE_COMPANY' THEN twin_id
        WHEN verdict <> 'MISSING_NAME' THEN id
    END
"""

# Message template per cause, with %s for the offending value. A duplicate's message must mention
# the matched company's id before any other id, since duplicate chains are parsed from it.
_REASON_TEMPLATES = {
    "EMPTY_ROW": "every cell is empty",
    "MISSING_ID": "the id is missing",
    "BAD_ID": 'id "%s" is not c_ and six or more digits',
    "MISSING_NAME": "the name is missing",
    "COLUMN_SHIFT": 'columns seem shifted: category "%s" is a city',
    "NOT_A_NUMBER": 'rating "%s" is not a number',
    "OUT_OF_RANGE": 'rating "%s" is out of the range from 0 to 5',
    "NOT_AN_INTEGER": 'review count "%s" is not an integer',
    "NEGATIVE": 'review count "%s" is negative',
    "TOO_LARGE": 'review count "%s" is too large; the limit is 2147483647',
    "ALREADY_IN_DB": "id %s is already published",
    "DUPLICATE_ID_IN_FILE": "id %s came earlier in this export",
    "DUPLICATE_ID_IN_SOURCE": "id %s came earlier in these pages",
    "DUPLICATE_COMPANY": "same name, city and address as %s",
}


def explain_rejects(screened: DataFrame) -> DataFrame:
    """Return rejected records with the specific ``cause``, offending ``value`` and a ``reason``."""
    cases = " ".join(
        f"WHEN '{cause}' THEN '{template}'"
        for cause, template in _REASON_TEMPLATES.items()
    )
    return (
        rejected(screened)
        .withColumns({"cause": F.expr(_CAUSE_SQL), "value": F.expr(_INVALID_VALUE_SQL)})
        .withColumn(
            "reason",
            F.expr(f"replace(CASE cause {cases} END, '%s', coalesce(value, ''))"),
        )
    )


def build_repair_list(screened: DataFrame) -> DataFrame:
    """Extend :func:`explain_rejects` with the position of each duplicate's first occurrence.

    The position is in ``first_file`` and ``first_row_no``. Only the duplicates are joined, and only
    against the first records of the ids they reference.
    """
    is_duplicate = F.col("verdict").isin("DUPLICATE_ID_IN_FILE", "DUPLICATE_COMPANY")
    duplicates = explain_rejects(screened).filter(is_duplicate)
    other_rejects = explain_rejects(screened).filter(~is_duplicate)
    id_filter = BloomFilter.of(duplicates.select("value"), duplicates.count())
    valid_id_records = screened.filter(
        "verdict NOT IN ('EMPTY_ROW', 'MISSING_ID', 'BAD_ID')"
    )
    first_occurrences = (
        id_filter.passing(
            valid_id_records.selectExpr("id AS value", *POSITION_COLUMNS, "verdict")
        )
        .groupBy("value")
        .agg(F.expr(f"min(struct({', '.join(POSITION_COLUMNS)}, verdict)) AS first"))
    )
    is_duplicate_of_first = (
        f"verdict = 'DUPLICATE_ID_IN_FILE' OR first.verdict = '{ACCEPTED}'"
    )
    joined = duplicates.join(splittable(first_occurrences), "value", "left")
    joined = joined.withColumn(
        "first", F.expr(f"if({is_duplicate_of_first}, first, NULL)")
    )
    return joined.unionByName(other_rejects, allowMissingColumns=True).selectExpr(
        *POSITION_COLUMNS,
        "id",
        "verdict AS reason_code",
        "cause",
        "value",
        "first.source_file AS first_file",
        "first.row_no AS first_row_no",
        "reason",
        "raw",
    )


def quarantine_rows(screened: DataFrame) -> DataFrame:
    """Build ``staging_rejects`` rows for rejected records, with their file position as ``place``."""
    reject_columns = "id AS external_id", "verdict AS reason_code", "reason", "raw"
    return explain_rejects(screened).selectExpr(
        *POSITION_COLUMNS, *reject_columns, "row_no AS place"
    )


def correction_rows(screened: DataFrame) -> DataFrame:
    """Build one ``load_fixes`` row per fix of an accepted record, with its position as ``place``."""
    return (
        accepted(screened)
        .selectExpr(
            *POSITION_COLUMNS, "id AS external_id", "posexplode(fixes) AS (step, fix)"
        )
        .selectExpr(
            "source_file", "external_id", "fix.*", "struct(row_no, step) AS place"
        )
    )
