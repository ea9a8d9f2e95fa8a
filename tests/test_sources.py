"""Tests for reading folders on disk, especially CSV files too large for a single task."""

import csv
import io
import random
import re

import pytest
from pyspark.sql import functions as F

from firmroll.schemas import POSITION_COLUMNS, RECORD_FIELDS
from firmroll.settings import WHOLE_FILE_BYTES
from firmroll.sources import csv_files, json_pages
from firmroll.sources.folders import Delivery, unpack
from tests.awkward import BOM, CSV_BODIES, generate_corrupt_pages
from tests.brute_force import jobs
from tests.brute_force import records as brute_force
from tests.helpers import assert_same_rows, make_dataframe, write_files


def generate_csv(seed, num_records, **dialect):
    """Generate a synthetic CSV export with quotes, commas and line breaks in its cells."""
    rng = random.Random(seed)
    buffer = io.StringIO(newline="")
    writer = csv.writer(buffer, **dialect)
    writer.writerow(rng.sample(RECORD_FIELDS, 9))
    for _ in range(num_records):
        cells = range(rng.choice([0, 3, 9, 9, 9, 11]))
        tokens = ['"', '""', ",", "\n", "\r\n", "\n\n", " ", "\\", "я", "word"]
        writer.writerow(
            ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in cells]
        )
    return buffer.getvalue()


FILES = {
    "plain.csv": generate_csv(1, 300, lineterminator="\r\n"),
    "all quoted+%41.csv": BOM
    + generate_csv(2, 300, lineterminator="\n", quoting=csv.QUOTE_ALL),
    "one long cell.csv": 'id,name\nc_1,"'
    + "line, \n" * 900
    + '"\nc_2,Экран 15" и\nc_3,last',
    **{f"{number}.csv": body for number, body in enumerate(CSV_BODIES.values())},
}
BOTH_READ_PATHS = pytest.mark.parametrize(
    "whole_file_bytes", [1 << 20, 10], ids=["whole", "in blocks"]
)


@BOTH_READ_PATHS
def test_records_and_headers_are_independent_of_file_splits(
    spark, configure, tmp_path, whole_file_bytes
):
    configure(
        {WHOLE_FILE_BYTES: whole_file_bytes, "spark.sql.files.maxPartitionBytes": 2000}
    )
    delivery = Delivery(spark, write_files(tmp_path, FILES))
    expected = [
        [row[column] for column in (*POSITION_COLUMNS, *RECORD_FIELDS)]
        for name, body in FILES.items()
        for row in brute_force.csv_records({"file_name": name, "body": body})
    ]
    assert_same_rows(csv_files.read_records(delivery), expected)
    expected_headers = [
        (name, (brute_force.parse_csv_cells(body) or [[]])[0])
        for name, body in FILES.items()
    ]
    assert_same_rows(csv_files.read_headers(delivery), expected_headers)


@BOTH_READ_PATHS
def test_read_records_handles_large_cells_and_unclosed_quotes(
    spark, configure, tmp_path, whole_file_bytes
):
    configure(
        {
            WHOLE_FILE_BYTES: whole_file_bytes,
            "spark.sql.files.maxPartitionBytes": 50_000,
        }
    )
    large_cell = '"' + 'a"",\n' * 50_000 + '"'
    body = f'id,name\nc_1,{large_cell}{"," * 20_000}\nc_2,"unclosed\nc_3,"fine"\nc_4,"again\n'
    folder = write_files(tmp_path, {"a.csv": body + "c_5,rest\n" * 20_000})
    assert_same_rows(
        csv_files.read_records(Delivery(spark, folder)).selectExpr(
            "id", "length(name)"
        ),
        [("c_1", 200_000), ("c_2", 9), ("c_3", 4), ("c_4", 6), *[("c_5", 4)] * 20_000],
    )


@BOTH_READ_PATHS
def test_quotes_are_resolved_per_record_regardless_of_line_count(
    spark, configure, tmp_path, whole_file_bytes
):
    configure(
        {
            WHOLE_FILE_BYTES: whole_file_bytes,
            "spark.sql.files.maxPartitionBytes": 60_000,
        }
    )
    newlines = "\n" * 150_000
    # Synthetic files. The second has a stray quote that a later opening quote only appears to close.
    files = {
        "long.csv": f'id,name\nc_1,"a{newlines}b"\nc_2,x\n',
        "stray.csv": 'id,name,city\nc_3,"stray,A\nc_4,x,B\nc_5,",y",C\nc_6,"a\nb",15" TV\n',
        "unquoted ends.csv": "id,name,city\n" + 'c_7","a","b\n' * 30_000,
    }
    records = csv_files.read_records(Delivery(spark, write_files(tmp_path, files)))
    names = [f"a{newlines}b", "x", '"stray', "x", ",y", "a\nb"]
    expected = [(f"c_{n}", name) for n, name in enumerate(names, 1)] + [
        ('c_7"', "a")
    ] * 30_000
    assert_same_rows(records.select("id", "name"), expected)


@BOTH_READ_PATHS
def test_malformed_csv_records_and_quote_issues_match_brute_force(
    spark, configure, tmp_path, whole_file_bytes
):
    configure(
        {WHOLE_FILE_BYTES: whole_file_bytes, "spark.sql.files.maxPartitionBytes": 150}
    )
    # Synthetic files with randomly misplaced quotes.
    rng = random.Random(0)
    tokens = ['"', '""', ",", ',"', '",', "\n", "\n", "\r\n", "a", "a\n"]
    files = {
        f"{n}.csv": f"id{',' * n}\n{''.join(rng.choices(tokens, k=900))}"
        for n in range(4)
    }
    delivery = Delivery(spark, write_files(tmp_path, files))

    def parse_first_cell(record):
        cell = re.match(r'(?:"[^"]*")*+[^,]*', record)[0]
        return (
            cell[1:-1].replace('""', '"') if re.fullmatch('(?s)".*"', cell) else cell
        ) or None

    expected = [
        (name, row_no, parse_first_cell(record))
        for name, body in files.items()
        for row_no, record in list(
            enumerate(brute_force.split_records_leniently(body, False), 1)
        )[1:]
    ]
    strict_df = csv_files.read_records(delivery, ragged_spans=False)
    assert_same_rows(strict_df.select(*POSITION_COLUMNS, "id"), expected)
    archive = {
        "csv_files": [{"file_name": name, "body": body} for name, body in files.items()]
    }
    expected_issues = list(jobs.check_csv_quotes(archive))
    assert len({issue[2] for issue in expected_issues}) == 3
    assert_same_rows(csv_files.find_quote_issues(delivery), expected_issues)


def test_large_page_yields_all_items_without_changing_session_config(spark):
    item_expr = """'{"id": 1, "name": "' || repeat('x', 10000) || '"},'"""
    body_expr = f"""'{{"items": [' || repeat({item_expr}, int(14000 + id)) || '{{}}]}}' AS body"""
    original_conf = spark.conf.getAll
    files = spark.range(1).selectExpr("'page_1.json' AS file_name", body_expr)
    items = json_pages.explode_page_items(json_pages.parse_pages(files))
    assert_same_rows(
        items.selectExpr("count(*)", "sum(length(name))"), [(14_001, 140_000_000)]
    )
    assert spark.conf.getAll == original_conf


def test_corrupt_page_yields_all_items_or_none(spark):
    bodies = generate_corrupt_pages()
    files = [
        {"file_name": f"page_{n}.json", "body": body}
        for n, body in enumerate(sorted(bodies))
    ]
    pages = json_pages.parse_pages(
        make_dataframe(spark, "page_files", files).withColumn("text", F.col("body"))
    )
    expected_readable = [
        (body, brute_force.parse_json_object(body) is not None) for body in bodies
    ]
    assert_same_rows(pages.select("text", "readable"), expected_readable)
    expected_items = [item for file in files for item in brute_force.page_items(file)]
    assert_same_rows(json_pages.explode_page_items(pages).drop("item"), expected_items)


def test_archive_round_trips_with_special_file_names(spark, tmp_path):
    bodies = {
        **CSV_BODIES,
        "../up.csv": "x",
        "a/b*?{c}.csv": "y",
        "%2E+.gz": "z",
        "..": "dots",
    }
    archive = make_dataframe(
        spark, "csv_files", [{"file_name": n, "body": b} for n, b in bodies.items()]
    )
    delivery = unpack(archive, str(tmp_path / "a folder"))
    assert_same_rows(delivery.names(), [[name] for name in bodies])
    assert_same_rows(
        delivery.files().select("file_name", "body"),
        [file for file in bodies.items() if file[1]],
    )
