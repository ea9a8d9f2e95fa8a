"""Store commits are atomic: readers only see complete versions."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmroll.plans.staging import rewrite_tables
from firmroll.settings import BUCKET_BYTES, ROWS_PER_FILE
from firmroll.sources.store import ConcurrentCommitError, Store, open_tables
from tests.helpers import arrow_table

JOURNAL_TABLE = "load_fixes"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


def ids(df):
    return sorted(row.id for row in df.collect())


def entries(spark, start, end, files=12):
    return spark.range(start, end, numPartitions=4).selectExpr(
        "id", f"string(id % {files}) AS source_file"
    )


def commit_with_buckets(store, df, num_buckets):
    txn = store.begin(arriving_bytes=(num_buckets - 1) * BUCKET_BYTES.default)
    txn.replace(JOURNAL_TABLE, df)
    return txn.commit()


def file_sizes(folder):
    files = Path(folder.removeprefix("file:")).glob("*.parquet")
    return sorted(pq.read_metadata(file).num_rows for file in files)


def test_writes_become_visible_atomically_on_commit(spark, store):
    first = store.publish({"a": spark.range(2), "b": spark.range(1)})
    txn = store.begin()
    txn.replace("a", spark.range(5, 6))
    txn.append("b", spark.range(7, 8))
    assert (ids(txn["a"]), ids(txn["b"])) == ([5], [0, 7])
    assert store.snapshot().files == first.files

    txn.commit()
    latest = open_tables(spark, store.root)
    assert (ids(latest["a"]), ids(latest["b"])) == ([5], [0, 7])
    assert (ids(first["a"]), ids(first["b"])) == ([0, 1], [0])


def test_concurrent_commit_is_rejected(spark, store):
    stale_txn = store.begin()
    stale_txn.replace("a", spark.range(1))
    store.publish({"a": spark.range(2)})
    with pytest.raises(ConcurrentCommitError):
        stale_txn.commit()
    assert ids(store.snapshot()["a"]) == [0, 1]


def test_delete_rewrites_only_affected_bucket(spark, store):
    before = commit_with_buckets(store, entries(spark, 0, 120), 4).files[JOURNAL_TABLE]
    txn = store.begin()
    txn.delete_matching(JOURNAL_TABLE, entries(spark, 7, 8).select("source_file"))
    txn.delete_matching(JOURNAL_TABLE, entries(spark, 0, 0).select("source_file"))
    after = txn.commit().files[JOURNAL_TABLE]
    assert (
        len(before.paths) == after.buckets == 4
        and len(before.without(after).paths) == 1
    )
    assert ids(store.snapshot()[JOURNAL_TABLE]) == [
        n for n in range(120) if n % 12 != 7
    ]
    assert store.leftovers(keep=1) == list(before.without(after).paths)


def test_repeated_appends_preserve_all_rows_and_existing_files(spark, store):
    snapshot = commit_with_buckets(store, entries(spark, 0, 12), 3)
    for number in range(1, 25):
        txn = store.begin()
        txn.append(JOURNAL_TABLE, entries(spark, 12 * number, 12 * number + 12))
        txn.append("plain", spark.range(number, number + 1, numPartitions=1))
        assert not snapshot.files[JOURNAL_TABLE].without(txn.files[JOURNAL_TABLE]).paths
        snapshot = txn.commit()
    compacted = rewrite_tables(store)
    for tables in (snapshot, compacted):
        assert (ids(tables[JOURNAL_TABLE]), ids(tables["plain"])) == (
            [*range(300)],
            [*range(1, 25)],
        )
    assert [len(compacted[name].inputFiles()) for name in (JOURNAL_TABLE, "plain")] == [
        1,
        1,
    ]


def test_partition_has_one_file_unless_row_limit_is_exceeded(spark, store, configure):
    configure({ROWS_PER_FILE: 400})
    skewed_df = entries(spark, 0, 120).union(entries(spark, 120, 1020, files=1))
    folders = commit_with_buckets(store, skewed_df, 4).files[JOURNAL_TABLE].paths
    *small_buckets, hot_bucket = sorted(map(file_sizes, folders), key=sum)
    assert [len(sizes) for sizes in small_buckets] == [1, 1, 1] and hot_bucket[1:] == [
        400,
        400,
    ]


def test_leftovers_lists_folders_of_expired_versions_and_uncommitted_writes(
    spark, store
):
    oldest, _, _ = (store.publish({"a": spark.range(size)}) for size in (1, 2, 3))
    uncommitted = store.write("a", spark.range(9))
    assert store.leftovers(keep=2) == sorted(
        oldest.files["a"].paths + uncommitted.paths
    )
    assert ids(store.snapshot(version=1)["a"]) == [0]


def test_copied_store_is_self_contained(spark, store, tmp_path):
    store.publish({"a": spark.range(2)})
    copy = open_tables(spark, shutil.copytree(tmp_path / "a store", tmp_path / "copy"))
    assert ids(copy["a"]) == [0, 1] and "/copy/" in copy.files["a"].paths[0]


def test_first_write_partitions_shared_table_without_modifying_source(
    spark, store, tmp_path
):
    rows = [{"id": number, "source_file": str(number)} for number in range(3)]
    pq.write_table(
        arrow_table(JOURNAL_TABLE, rows), tmp_path / f"{JOURNAL_TABLE}.parquet"
    )
    txn = store.begin()
    txn.adopt(open_tables(spark, tmp_path), JOURNAL_TABLE)
    txn.delete_matching(JOURNAL_TABLE, entries(spark, 0, 1).select("source_file"))
    assert txn.files[JOURNAL_TABLE].buckets == 1 and ids(
        txn.commit()[JOURNAL_TABLE]
    ) == [1, 2]
    assert ids(open_tables(spark, tmp_path)[JOURNAL_TABLE]) == [0, 1, 2]
