"""Small incremental loads write only their own rows, regardless of the size of their buckets."""

import json
import shutil

import pyarrow.parquet as pq
import pytest

from firmroll.plans import daily, staging
from firmroll.settings import SINGLE_TASK_BYTES
from firmroll.sieve import BloomFilter
from firmroll.sources.folders import list_deliveries_by_date
from firmroll.sources.store import Store, open_tables
from tests.helpers import (
    assert_same_rows,
    at,
    company,
    record,
    write_files,
    write_tables,
)

SOURCES = ("json_pages", "review_csv", "unknown")


@pytest.fixture
def store(spark, configure, tmp_path):
    """Return a store with the single-task optimization for small tables disabled."""
    configure({SINGLE_TASK_BYTES: 0})
    return Store(spark, str(tmp_path / "store"))


def count_written_rows(tmp_path, table_name):
    files = (tmp_path / "store/tables" / table_name).rglob("*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def commit_records(store, numbers, name):
    values = [(f"c_{number:06d}", SOURCES[number % 3], name) for number in numbers]
    updates_df = store.spark.createDataFrame(
        values, "id string, source string, name string"
    )
    txn = store.begin()
    if "companies" in txn:
        existing = txn.displace("companies", updates_df.select("id"))
        txn.rewrite("companies", existing.files, existing.kept.union(updates_df))
    else:
        txn.replace("companies", updates_df)
    return txn.commit()


def names(tables):
    return tables["companies"].groupBy("name").count()


def test_daily_loads_do_not_rewrite_directory_or_journals(spark, store, tmp_path):
    entries = [
        {"id": n, "source_file": f"page_{n}.json", "created_at": at(-1)}
        for n in range(90)
    ]
    companies = [company(n, source=SOURCES[n % 3]) for n in range(90)]
    seed = write_tables(tmp_path / "seed", companies=companies, staging_rejects=entries)
    staging.prepare_store(store, open_tables(spark, seed), share_files=False)
    txn = store.begin()
    staging.stage_match_keys(txn)
    txn.commit()
    initial_counts = {
        name: count_written_rows(tmp_path, name)
        for name in ("companies", "staging_rejects")
    }
    for day, items in (
        ("2026-01-01", [record(1, name="Первое"), record(2), record(100), {}, {}]),
        ("2026-01-02", [record(1, name="Второе"), record(100)]),
    ):
        write_files(
            tmp_path / "inbox" / day, {"page_1.json": json.dumps({"items": items})}
        )

    snapshot = daily.load_deliveries(
        store, list_deliveries_by_date(spark, str(tmp_path / "inbox"))
    )
    assert all(
        count_written_rows(tmp_path, name) - count < 10
        for name, count in initial_counts.items()
    )
    assert_same_rows(
        daily.loaded_deliveries(snapshot),
        [(at(0).date(), 1, 5, 1, 2, 1, 2, 91), (at(24).date(), 1, 2, 0, 2, 1, 0, 91)],
    )
    companies[1]["name"] = "Второе"
    expected = [
        (row["id"], row["name"], row["source"]) for row in (*companies, company(100))
    ]
    assert_same_rows(
        store.snapshot()["companies"].select("id", "name", "source"), expected
    )
    assert_same_rows(
        snapshot["staging_rejects"].select("id"), [[n] for n in range(90) if n != 1]
    )

    txn = store.begin()
    assert staging.stage_source_delete(txn, "review_csv") == 30
    remaining_rows = [row for row in expected if row[2] != "review_csv"]
    assert_same_rows(
        txn.commit()["companies"].select("id", "name", "source"), remaining_rows
    )


def test_superseded_rows_stay_hidden_in_copies_and_are_compacted_past_threshold(
    spark, store, tmp_path
):
    first = commit_records(store, range(20), "first")
    commit_records(store, range(4), "second")
    third = commit_records(store, range(2), "third")
    expected = [("first", 16), ("second", 2), ("third", 2)]
    assert set(first.files["companies"].paths) < set(third.files["companies"].paths)
    assert not store.leftovers(keep=1)
    copied_tables = open_tables(
        spark, shutil.copytree(tmp_path / "store", tmp_path / "moved")
    )
    seed_txn = Store(spark, str(tmp_path / "seeded")).begin()
    seed_txn.adopt(third, "companies")
    for tables in (
        copied_tables,
        seed_txn.commit(),
        staging.rewrite_tables(seed_txn.store),
    ):
        assert_same_rows(names(tables), expected)
    assert_same_rows(names(store.snapshot(version=1)), [("first", 20)])

    last = commit_records(store, range(12, 20), "last")
    assert last.files["companies"].superseded is None
    assert_same_rows(
        names(last), [("first", 8), ("second", 2), ("third", 2), ("last", 8)]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    rows = spark.range(100_000)
    keys = spark.range(0, 100_000, 10)
    bloom_filter = BloomFilter.of(keys, 10_000).stored()
    match_count = bloom_filter.passing(rows).count()
    assert bloom_filter.failing(keys).isEmpty() and 10_000 <= match_count < 11_000
    assert bloom_filter.failing(rows).count() == 100_000 - match_count
