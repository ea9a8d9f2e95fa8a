"""At scale, screening joins only suspect records with their verdicts and rematerializes them."""

from uuid import uuid4

import pyarrow.parquet as pq

from firmroll import runtime
from firmroll.operators import journals
from firmroll.plans import inputs
from firmroll.plans.screening import explain_rejections
from firmroll.settings import SINGLE_TASK_BYTES
from firmroll.sources.filesystem import Location
from firmroll.sources.store import open_tables
from tests.helpers import assert_same_rows, company, feed, record, write_tables

VALID_RECORDS = [record(number) for number in range(1, 201)]
INVALID_RECORDS = [
    record(1),
    record(300, name="Фирма 2"),
    record(400),
    record(500, rating="9"),
]


def prepare(configure, monkeypatch, tmp_path):
    """Disable the single-task path, redirect scratch tables to tmp_path, return a feed folder."""
    configure({SINGLE_TASK_BYTES: 0})
    monkeypatch.setattr(
        runtime, "new_folder", lambda *_: str(tmp_path / "scratch" / uuid4().hex)
    )
    return write_tables(
        tmp_path / "in",
        export_rows=feed(VALID_RECORDS + INVALID_RECORDS),
        companies=[company(400)],
    )


def count_stored_full_records(tmp_path):
    files = [pq.ParquetFile(file) for file in (tmp_path / "scratch").rglob("*.parquet")]
    return sum(
        file.metadata.num_rows for file in files if "address" in file.schema_arrow.names
    )


def test_accepted_records_are_materialized_once(
    spark, configure, monkeypatch, tmp_path
):
    tables = open_tables(spark, prepare(configure, monkeypatch, tmp_path))
    screened = inputs.screened(tables, tables["export_rows"])
    assert_same_rows(
        screened.select("id", "verdict", "twin_id"),
        [(row["id"], "ACCEPTED", None) for row in VALID_RECORDS]
        + [
            ("c_000001", "DUPLICATE_ID_IN_FILE", None),
            ("c_000400", "ALREADY_IN_DB", None),
        ]
        + [
            ("c_000300", "DUPLICATE_COMPANY", "c_000002"),
            ("c_000500", "BAD_RATING", None),
        ],
    )
    assert count_stored_full_records(tmp_path) == len(VALID_RECORDS) + 2 * len(
        INVALID_RECORDS
    )


def test_repair_list_materializes_accepted_records_once(
    spark, configure, monkeypatch, tmp_path
):
    # Disable cleanup so that the rows in the scratch tables can be counted.
    monkeypatch.setattr(Location, "remove", lambda _: None)
    repairs = explain_rejections(spark, prepare(configure, monkeypatch, tmp_path))
    assert_same_rows(
        repairs.select("row_no", "cause", "value", "first_row_no"),
        [
            (202, "DUPLICATE_ID_IN_FILE", "c_000001", 2),
            (203, "DUPLICATE_COMPANY", "c_000002", 3),
        ]
        + [(204, "ALREADY_IN_DB", "c_000400", None), (205, "OUT_OF_RANGE", "9", None)],
    )
    assert count_stored_full_records(tmp_path) == len(VALID_RECORDS) + 2 * len(
        INVALID_RECORDS
    )


def test_repair_list_prunes_unused_columns(spark, configure, monkeypatch, tmp_path):
    monkeypatch.setattr(Location, "remove", lambda _: None)
    assert (
        explain_rejections(spark, prepare(configure, monkeypatch, tmp_path)).count()
        == 4
    )
    files = (tmp_path / "scratch").rglob("*.parquet")
    columns = {column for file in files for column in pq.read_schema(file).names}
    assert "raw" in columns and not columns & {
        "fixes",
        "phone_norm",
        "site_key",
        "refused_site",
    }


def test_looks_up_only_ids_referenced_by_duplicates(
    spark, configure, monkeypatch, tmp_path
):
    tables = open_tables(spark, prepare(configure, monkeypatch, tmp_path))
    lookups = []
    monkeypatch.setattr(journals, "splittable", lambda df: lookups.append(df) or df)
    assert (
        journals.build_repair_list(
            inputs.screened(tables, tables["export_rows"])
        ).count()
        == 4
    )
    assert_same_rows(lookups[0].select("value"), [("c_000001",), ("c_000002",)])
