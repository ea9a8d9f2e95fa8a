"""Tests for the tables and files that jobs publish, and for reruns against the same store."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from firmroll.operators import profiling
from firmroll.operators.directory import with_dimension_names
from firmroll.plans import analytics, deliveries, export, history, matching, screening
from firmroll.plans.report import document_path, publish_report_document
from firmroll.sources import markdown
from firmroll.sources.store import open_tables
from tests.brute_force import records as r
from tests.brute_force.dataset import Dataset
from tests.helpers import (
    assert_same_rows,
    at,
    company,
    to_comparable_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def data(awkward_folder):
    return Dataset(awkward_folder)


@pytest.fixture
def run(spark, awkward_folder, tmp_path):
    """Run a job against the test store and return its rows and the published snapshot."""

    def run_job(job, folder=awkward_folder):
        store = str(tmp_path / "store")
        return to_comparable_rows(job(spark, folder, store)), open_tables(spark, store)

    return run_job


def test_unreadable_pages_are_reported(run, data):
    _, snapshot = run(deliveries.read_json_pages)
    pages = [file for file in data["page_files"] if r.is_page(file["file_name"])]
    unreadable = [
        [file["file_name"]]
        for file in pages
        if r.parse_json_object(file["body"]) is None
    ]
    assert len(unreadable) > 5
    assert_same_rows(snapshot["unreadable_pages"], unreadable)


def test_quarantine_release_is_idempotent_and_loses_no_records(run, data, tmp_path):
    first, _ = run(screening.release_from_quarantine)
    second, snapshot = run(screening.release_from_quarantine, str(tmp_path / "store"))
    assert first and sorted(second) == sorted(first)
    all_ids = (
        snapshot["released"]
        .select("reject_id")
        .union(snapshot["staging_rejects"].select("id"))
    )
    assert_same_rows(all_ids, [[row["id"]] for row in data["staging_rejects"]])


def test_extend_dimensions_assigns_foreign_keys_and_is_idempotent(run, data):
    first, _ = run(screening.extend_dimensions)
    second, snapshot = run(screening.extend_dimensions)
    assert any(is_new for *_, is_new, _ in first)
    assert_same_rows(second, [(*row[:3], False, row[4]) for row in first])
    records = snapshot["accepted_records"].drop("city", "category")
    joined = with_dimension_names(records, snapshot["cities"], snapshot["categories"])
    expected = [
        (row["id"], row["city"], row["category"]) for row in r.accepted(data.screened)
    ]
    assert_same_rows(joined.select("id", "city", "category"), expected)


def test_analytics_rerun_overwrites_previous_tables(run):
    counts, first = run(analytics.publish_standard_analytics)
    _, second = run(analytics.publish_standard_analytics)
    for name, _ in counts:
        assert second.files[name] != first.files[name]
        assert_same_rows(second[name], first[name])


def test_repair_lists_contain_raw_values_and_quarantine_reasons(run, data):
    rejections, snapshot = run(screening.explain_rejections)
    reasons = [(*row[:2], row[-1]) for row in rejections]
    assert_same_rows(
        snapshot["staging_rejects"].select("source_file", "row_no", "reason"), reasons
    )
    actual = []
    for path in Path(snapshot.notes["repair_lists"].removeprefix("file:")).glob(
        "feed=*/*.csv"
    ):
        with path.open(newline="") as csv_file:
            rows = list(csv.DictReader(csv_file))
        assert len({row["source_file"] for row in rows}) == 1
        actual += [
            (row["row_no"], *(row[f"raw_{field}"] for field in r.FIELDS))
            for row in rows
        ]
    rejected = [row["raw"] for row in data.screened if row["verdict"] != "ACCEPTED"]
    expected = [
        (str(raw["row_no"]), *(raw[field] or "" for field in r.FIELDS))
        for raw in rejected
    ]
    assert_same_rows(actual, expected)


def test_quarantine_preserves_raw_json_for_any_item_type(run, data):
    _, snapshot = run(screening.screen_page_items)
    pages = {file["file_name"]: file["body"] for file in data["page_files"]}
    for row in snapshot["staging_rejects"].collect():
        assert (
            json.loads(row.raw)
            == json.loads(pages[row.source_file])["items"][row.row_no - 1]
        )


def test_retiring_companies_preserves_full_records_and_is_idempotent(run, tmp_path):
    verdicts = [(1, 2, True), (3, 2, True), (1, 7, False)]
    verdicts += [(4, 5, True), (5, 6, True), (6, 4, False)]
    reviews = [
        {
            "review_id": n,
            "left_id": f"c_00000{a}",
            "right_id": f"c_00000{b}",
            "same_company": same,
        }
        for n, (a, b, same) in enumerate(verdicts)
    ]
    companies = [company(n, created_at=at(n != 2)) for n in range(1, 8)]
    folder = write_tables(tmp_path / "in", companies=companies, pair_reviews=reviews)
    run(matching.apply_review_verdicts, folder)
    second, snapshot = run(matching.apply_review_verdicts, folder)
    assert_same_rows(
        second, [(f"c_00000{n}", "c_000004", 3, "DISPUTED") for n in (4, 5, 6)]
    )
    assert_same_rows(snapshot["disputed_groups"], second)
    retired = snapshot["retired_companies"]
    redirects = [("c_000001", "c_000002"), ("c_000003", "c_000002")]
    assert_same_rows(retired.select("id", "redirects_to"), redirects)
    all_companies = snapshot["companies"].unionByName(retired.drop("redirects_to"))
    assert_same_rows(all_companies, open_tables(snapshot.spark, folder)["companies"])


def test_export_is_readable_by_standard_parsers_and_overwrites_previous_export(
    run, tmp_path
):
    edge_cases = ['a "b", c', "x\ny\r\nz\r", " \t\\n\\ ", '"', "\x00😀", "я" * 30_000]
    companies = [
        company(n, name=edge_cases[n % 6], phone=edge_cases[n % 5], rating="4.0")
        for n in range(120)
    ]
    run(export.export_directory, write_tables(tmp_path / "more", companies=companies))
    subset_dir = write_tables(tmp_path / "fewer", companies=companies[:60])
    result_rows, snapshot = run(export.export_directory, subset_dir)
    expected = [{field: row.get(field) for field in r.FIELDS} for row in companies[:60]]
    assert_same_rows([row[2:] for row in result_rows], expected * 2)

    def list_files(note_key):
        return sorted(Path(snapshot.notes[note_key].removeprefix("file:")).iterdir())

    assert {
        file.name: json.loads(file.read_bytes()) for file in list_files("json_export")
    } == {
        "page_001.json": {
            "page": 1,
            "per_page": 50,
            "total": 60,
            "items": expected[:50],
        },
        "page_002.json": {
            "page": 2,
            "per_page": 50,
            "total": 60,
            "items": expected[50:],
        },
    }
    [body] = (file.read_bytes().decode() for file in list_files("csv_export"))
    assert body.startswith(",".join(r.FIELDS) + "\r\n") and body.endswith("\r\n")
    cells = [
        ["" if value is None else str(value) for value in row.values()]
        for row in expected
    ]
    assert r.parse_csv_cells(body)[1:] == cells


def test_history_rerun_overwrites_previous_table(run, tmp_path):
    for numbers in ([1, 2], [3]):
        folder = write_tables(
            tmp_path / str(numbers[0]), companies=list(map(company, numbers))
        )
        result_rows, snapshot = run(history.company_history, folder)
        assert [row[0] for row in sorted(result_rows)] == [
            f"c_00000{n}" for n in numbers
        ]
        assert_same_rows(snapshot["company_history"], result_rows)


def test_each_report_has_its_own_summary_and_lists(run, tmp_path):
    reports = []
    for size in (7, 4):
        companies = [company(n, site="https://shared.example") for n in range(size)]
        folder = write_tables(tmp_path / str(size), companies=companies)
        [(section, _, line)], snapshot = run(publish_report_document, folder)
        reports.append(Path(document_path(snapshot).removeprefix("file:")))
        assert line.count("(ООО") == size
        assert f"1 row: [part 1]({section}/part-000001.md)" in reports[-1].read_text()
    assert (
        "| 7 | 7 | 0 |" in reports[0].read_text()
        and "| 4 | 4 | 0 |" in reports[1].read_text()
    )


def test_long_markdown_table_round_trips_in_parts_with_headers(
    spark, like_a_cluster, tmp_path
):
    df = spark.range(3000).selectExpr(
        "id", "if(id > 0, repeat('a|\\n', 100), NULL) AS text"
    )
    parts = markdown.write_table(df, [F.desc("id")], str(tmp_path), "long")
    assert parts.rows == 3000 and len(parts.files) == 4
    assert all(
        (tmp_path / file).read_text().startswith("| id | text |\n")
        for file in parts.files
    )
    cell = r"a\| " * 100
    lines = [f"| {n} | {cell if n else '—'} |" for n in reversed(range(3000))]
    expected = [("long", position, line) for position, line in enumerate(lines, 1)]
    assert_same_rows(markdown.read_tables(spark, str(tmp_path), ["long"]), expected)


def test_quality_report_makes_irregular_whitespace_visible(spark):
    cases = {
        "a b": "a b",
        "a  b": '"a  b"',
        " a": '" a"',
        "a\tb": r'"a\tb"',
        "<b>|": r"&lt;b>\|",
    }
    cells = spark.range(1).select(
        *(markdown.revealing_cell(F.lit(text)) for text in cases)
    )
    assert list(cells.first()) == list(cases.values())


def test_finds_frequent_contacts_when_cardinality_exceeds_sketch_capacity(spark):
    phone = "CASE WHEN id % 100 = 0 THEN 1 WHEN id % 400 = 1 THEN 2 WHEN id % 2000 = 2 THEN 3 END"
    records = spark.range(80_000).selectExpr(
        f"string(coalesce({phone}, 10 + id)) AS phone", "string(NULL) AS site"
    )
    counts = {
        row.contact: row.records
        for row in profiling.frequent_contacts(records).collect()
    }
    assert counts == pytest.approx({"1": 800, "2": 200}, abs=80)
