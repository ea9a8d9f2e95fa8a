"""A load rewrites only the partitions affected by its delivery; other files are unchanged."""

import json
import random

import pyarrow.parquet as pq
import pytest

from firmroll.operators.directory import MATCH_KEYS, with_match_keys
from firmroll.plans import daily, staging
from firmroll.plans.completion import fill_directory_gaps
from firmroll.plans.drills import InjectedLoadFailure, FaultInjectingStore
from firmroll.plans.inputs import company_view
from firmroll.settings import BUCKET_BYTES
from firmroll.sources.folders import list_deliveries_by_date
from firmroll.sources.partitions import BUCKET, partition_value
from firmroll.sources.store import Store, open_tables
from tests.helpers import (
    assert_same_rows,
    at,
    company,
    feed,
    record,
    write_files,
    write_tables,
)

SOURCES = ("json_pages", "review_csv", "unknown", "", "Ещё/один=источник")
NUMBERS = [block * 10_000 + offset for block in range(30) for offset in range(10)]
JOURNALS = ("staging_rejects", "load_fixes")


@pytest.fixture(scope="module")
def session(spark):
    """Return a Spark session configured with kilobyte-sized buckets."""
    small_bucket_session = spark.newSession()
    small_bucket_session.conf.set(BUCKET_BYTES.key, 1200)
    return small_bucket_session


@pytest.fixture(scope="module")
def partitioned(session, tmp_path_factory):
    entries = [
        {"id": n, "source_file": f"page_{n % 40}.json", "created_at": at(-1)}
        for n in range(200)
    ]
    seed_dir = write_tables(
        tmp_path_factory.mktemp("seed"),
        companies=[company(n, source=SOURCES[n % 5]) for n in NUMBERS],
        **dict.fromkeys(JOURNALS, entries),
    )
    store = Store(session, str(tmp_path_factory.mktemp("partitioned")))
    staging.prepare_store(store, open_tables(session, seed_dir), share_files=False)
    transaction = store.begin()
    staging.stage_match_keys(transaction)
    assert all(transaction.files[name].buckets > 2 for name in ("companies", *JOURNALS))
    return transaction.commit()


@pytest.fixture
def store(session, partitioned, tmp_path):
    store_copy = Store(session, str(tmp_path / "store"))
    staging.prepare_store(store_copy, partitioned)
    return store_copy


def pages(folder, **items):
    return write_files(
        folder, {f"{n}.json": json.dumps({"items": i}) for n, i in items.items()}
    )


def get_rewritten_partitions(before, after, table_name, column=BUCKET):
    """Return the partition values of folders added or removed between two snapshots."""
    changed_paths = set(before.files[table_name].paths) ^ set(
        after.files[table_name].paths
    )
    return {partition_value(path, column) for path in changed_paths}


def test_daily_loads_resume_after_failure_and_are_idempotent(session, store, tmp_path):
    inbox = tmp_path / "inbox"
    pages(inbox / "2026-01-01", page_1=[record(1), record(50)], page_2=[record(50)])
    pages(inbox / "2026-01-02", page_1=[record(50, name="Другое имя")])
    pages(inbox / "drafts", page_1=[record(51)])
    deliveries = list_deliveries_by_date(session, str(inbox))
    with pytest.raises(InjectedLoadFailure):
        daily.load_deliveries(FaultInjectingStore(store, 10), deliveries)
    assert daily.loaded_deliveries(store.snapshot()).count() == 1

    snapshot = daily.load_deliveries(store, deliveries)
    assert_same_rows(
        daily.loaded_deliveries(snapshot),
        [(at(0).date(), 2, 3, 1, 1, 0, 1, 301), (at(24).date(), 1, 1, 0, 1, 1, 0, 301)],
    )
    assert_same_rows(snapshot["load_runs"].select("id", "rows_read"), [(1, 3), (2, 1)])
    assert snapshot.files["cities"] == store.snapshot(version=1).files["cities"]
    assert daily.load_deliveries(store, deliveries).version == snapshot.version


def test_gap_filling_updates_only_missing_values_and_their_buckets(
    session, store, tmp_path
):
    phone = "+7 900 000-00-01"
    records = [
        record(
            1,
            name="Не подставится",
            city="Тула",
            site="https://Own.example",
            phone=phone,
        ),
        record(999_999, name="Фирма 2", category="Кафе"),
        record(10_001, address="ул. Первая, 1", phone=phone),
        record(10_001, address="ул. Вторая, 2"),
    ]
    folder = write_tables(tmp_path / "in", export_rows=feed(records))
    before = store.snapshot()
    fill_directory_gaps(session, folder, store.root)
    after = store.snapshot()
    assert len(get_rewritten_partitions(before, after, "companies")) == 1
    assert_same_rows(
        after["filled_values"].select("id", "field", "row_no"),
        [("c_000001", "city", 2), ("c_000001", "site", 2), ("c_000002", "category", 3)],
    )
    assert_same_rows(
        after["gaps_to_review"].select("id", "status"),
        [("c_000001", "SHARED"), ("c_010001", "SHARED"), ("c_010001", "CONFLICT")],
    )
    changed = company_view(after).exceptAll(company_view(before))
    assert_same_rows(
        changed.filter("updated_at > created_at").drop(
            "id", "updated_at", "source_file"
        ),
        [
            ("ООО «Фирма 1»", None, "Тула", None, None, 0, "https://Own.example", None)
            + ("review_csv", at(-9000)),
            (
                "ООО «Фирма 2»",
                "Кафе",
                None,
                None,
                None,
                0,
                None,
                None,
                "unknown",
                at(-9000),
            ),
        ],
    )
    assert (changed.count(), after["companies"].count()) == (2, 300)
    recomputed = with_match_keys(after["companies"].drop(*MATCH_KEYS), after["cities"])
    assert_same_rows(after["companies"], recomputed)
