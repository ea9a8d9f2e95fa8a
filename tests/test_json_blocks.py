"""Reading a page in parallel blocks gives the same rows and totals as a standard JSON parser."""

import json
import random

import pytest
from pyspark.sql import functions as F

from firmroll.settings import PAGE_BLOCK_BYTES, WHOLE_FILE_BYTES
from firmroll.sources import json_blocks, json_pages
from firmroll.sources.folders import Delivery
from tests.awkward import BOM, generate_corrupt_pages
from tests.brute_force import jobs
from tests.brute_force import records as brute_force
from tests.helpers import assert_same_rows, record, to_comparable_rows, write_files

# Synthetic string content that could be mistaken for the surrounding JSON syntax.
JSON_FRAGMENTS = [
    '"',
    "\\",
    '\\"',
    ",",
    ":",
    "[",
    "]",
    "},{",
    '"items":[',
    "я",
    "😀",
    " ",
]


def generate_page(seed):
    """Generate a JSON page with random member order, duplicate keys and long sibling arrays."""
    rng = random.Random(seed)

    def generate_value(depth):
        kind = rng.randrange(5 if depth else 3)
        if kind == 3:
            return [generate_value(depth - 1) for _ in range(rng.randrange(4))]
        if kind == 4:
            return {
                key: generate_value(depth - 1)
                for key in rng.sample(["id", "name", "items", "a,b"], 2)
            }
        return ["".join(rng.choices(JSON_FRAGMENTS, k=6)), rng.randrange(99), None][
            kind
        ]

    def generate_member(name):
        content = (
            [generate_value(2) for _ in range(rng.choice([0, 1, 40]))]
            if "item" in name
            else generate_value(1)
        )
        return f'"{name}" : {json.dumps(content, ensure_ascii=seed % 2, indent=seed % 3 or None)}'

    names = rng.choices(["items", "items", "other items", "total", "page", "x"], k=5)
    return "{" + ",".join(map(generate_member, names)) + "}"


def assert_matches_reference_parser(spark, folder, bodies):
    files = [
        {"file_name": f"page_{n}.json", "body": body}
        for n, body in enumerate(bodies)
        if body
    ]
    input_dir = write_files(folder, {file["file_name"]: file["body"] for file in files})
    pages = json_pages.read_pages(Delivery(spark, input_dir))
    items = [item for file in files for item in brute_force.page_items(file)]
    # When serializing a nested value to JSON, Spark escapes emoji and Python does not.
    unescaped = {
        n: F.replace(n, F.lit(r"\uD83D\uDE00"), F.lit("😀")) for n in ("id", "name")
    }
    assert_same_rows(
        json_pages.explode_page_items(pages).drop("item").withColumns(unescaped), items
    )
    assert_same_rows(
        json_pages.summarize_pages(pages), jobs.count_page_items({"page_files": files})
    )


@pytest.fixture
def in_blocks(configure):
    def configure_block_sizes(block_bytes, split_bytes):
        split_conf = {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 1,
        }
        configure({WHOLE_FILE_BYTES: 0, PAGE_BLOCK_BYTES: block_bytes, **split_conf})

    return configure_block_sizes


def test_block_splitting_handles_strings_nesting_and_duplicate_keys(
    spark, in_blocks, tmp_path
):
    in_blocks(block_bytes=40, split_bytes=1500)
    bodies = [generate_page(seed) for seed in range(40)]
    bodies += [
        BOM + bodies[0],
        bodies[0] + ",",
        bodies[0] * 2,
        f"[{bodies[0]}]",
        ",",
        " , ",
    ]
    bodies += [
        '{"it\\u0065ms": [%s]}' % ", ".join(["{}"] * 99),
        '{"items": [1, 2], "items": 7}',
    ]
    assert_matches_reference_parser(spark, tmp_path, bodies)


def test_corrupt_page_yields_all_items_or_none(spark, in_blocks, tmp_path):
    in_blocks(block_bytes=1, split_bytes=40_000)
    assert_matches_reference_parser(spark, tmp_path, sorted(generate_corrupt_pages()))


def test_large_page_splits_into_parts_of_bounded_size(spark, in_blocks, tmp_path):
    in_blocks(block_bytes=5000, split_bytes=100_000)
    body = json.dumps({"items": [record(n) for n in range(10_000)], "total": 10_000})
    delivery = Delivery(
        spark, write_files(tmp_path, {"page_1.json": body, "notes.txt": "a, b"})
    )
    parts = sorted(
        to_comparable_rows(
            json_blocks.split_large_pages(delivery).select("part", "text")
        )
    )
    assert "".join(text for _, text in parts) == body
    assert max(len(text) for _, text in parts) < 11_000
    totals = json_pages.reconcile_totals(
        json_pages.read_pages(delivery, with_items=False)
    )
    assert_same_rows(totals, [(1, 1, 0, 10_000, 10_000, True)])


@pytest.mark.parametrize("whole_file_bytes", [1000, 0], ids=["whole", "in blocks"])
def test_large_exponents_are_expanded_and_overflowing_total_is_a_mismatch(
    spark, configure, tmp_path, whole_file_bytes
):
    configure({WHOLE_FILE_BYTES: whole_file_bytes})
    files = {
        "page_1.json": '{"total": 1e30, "items": [{"id": 1e10001, "name": -25e-1000001}]}',
        "page_2.json": '{"total": 1}',
    }
    pages = json_pages.read_pages(Delivery(spark, write_files(tmp_path, files)))
    assert_same_rows(json_pages.reconcile_totals(pages), [(2, 0, 0, 1, None, False)])
    expanded = "1" + "0" * 10_001, "-0." + "0" * 999_999 + "25"
    assert (
        tuple(json_pages.explode_page_items(pages).select("id", "name").first())
        == expanded
    )
