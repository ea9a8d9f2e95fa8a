"""Test that duplicate lines are kept only in the first document and other lines are unchanged."""

import random

import duckdb
import pytest

from firmroll.llm import jobs
from firmroll.llm.line_dedup import drop_repeated_lines
from firmroll.settings import HOT_KEY_ROWS
from tests.helpers import assert_same_rows, sample_folder
from tests.llm import brute_force
from tests.llm.corpora import documents, prose

FOOTER = "All rights reserved"
# Duplicates after normalization, near misses, and length boundary cases (9 and 10 code points).
LINES = [
    FOOTER,
    f" \t{FOOTER.upper()}\v\f\r",
    f"\u00a0{FOOTER}",
    "All  rights reserved",
    "",
    "\r",
]
LINES += [
    "Éclair TIME now",
    "Éclair time now",
    "éclair time now",
    "😀" * 9,
    "😀" * 10,
    " 123456789 ",
]


@pytest.mark.parametrize(("least_documents", "least_length"), [(2, 10), (4, 0)])
def test_drop_repeated_lines_matches_brute_force(
    spark, like_a_cluster, configure, least_documents, least_length
):
    configure({HOT_KEY_ROWS: 20})
    rng = random.Random(0)
    lines = LINES * 4 + [prose(seed, 4) for seed in range(300)]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(9))) for _ in range(300)]
    texts += [
        None,
        *[FOOTER] * 150,
        "only this text\n" * 5,
        f"{FOOTER}\nkept\n" * 100_000,
    ]
    thresholds = least_documents, least_length
    expected = brute_force.remove_repeated_lines(dict(enumerate(texts)), *thresholds)
    assert_same_rows(
        drop_repeated_lines(documents(spark, texts), *thresholds),
        [(doc_id, *values) for doc_id, values in expected.items()],
    )


def test_dedup_lines_job_matches_reference_sql(spark):
    folder = sample_folder("sf0.01")
    database = duckdb.connect()
    database.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    expected = database.sql(jobs.DEDUP_LINES_SQL).fetchall()
    assert any(dropped for _, _, dropped, _ in expected)
    assert_same_rows(jobs.dedup_lines(spark, folder), expected)
