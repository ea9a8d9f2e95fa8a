"""Tests for loads from on-disk folders: stored data, journal entries and state after a failure."""

import json

import pytest

from firmroll.operators.directory import MATCH_KEYS, with_match_keys
from firmroll.plans.staging import prepare_store
from firmroll.sources.folders import Delivery
from firmroll.sources.store import Store, open_tables
from tests.helpers import at, company, record, write_files, write_tables

PAGES = {
    "page_1.json": json.dumps(
        {
            "total": 4,
            "items": [
                record(
                    1, name="Новое  имя", city="мск", rating=4.5, reviews_count=12.0
                ),
                record(3, category="Кафе"),
                record(4, rating=7, tags=["extra"]),
            ],
        }
    ),
    "page_2.json": "",
    "notes.txt": "not a page",
}
EXPORT = {
    "export.csv": 'id,name,rating,phone\nc_000003,Повтор\nc_000005,Пятая,"4,0",+7\n\n',
    "emptied.csv": "",
}


@pytest.fixture(scope="module")
def seed(spark, tmp_path_factory):
    def make_journal_entries(files, **columns):
        return [
            {"id": n, "source_file": f, "created_at": at(-1), **columns}
            for n, f in enumerate(files)
        ]

    folder = write_tables(
        tmp_path_factory.mktemp("seed"),
        companies=[
            company(1, source="unknown", site="https://old.example"),
            company(2, source="review_csv"),
        ],
        cities=[{"id": 7, "name": "Тула"}],
        city_aliases=[{"alias_key": "мск", "city_name": "Москва"}],
        staging_rejects=make_journal_entries(
            ["page_2.json", "emptied.csv", "notes.txt"], reason_code="OLD", reason=""
        ),
        load_fixes=make_journal_entries(
            ["page_1.json", "other.csv"], field="id", fix_code="OLD"
        ),
    )
    return open_tables(spark, folder)


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    return [
        Delivery(spark, write_files(tmp_path_factory.mktemp("in"), f))
        for f in (PAGES, EXPORT)
    ]


@pytest.fixture
def store(spark, seed, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    prepare_store(store, seed)
    return store


def test_prepare_store_is_idempotent(store):
    before = store.snapshot()
    after = prepare_store(store)
    assert (after.version, after.files) == (before.version, before.files)
