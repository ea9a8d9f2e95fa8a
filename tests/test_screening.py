"""Validation and deduplication precedence. Rules for pages and exports differ intentionally."""

import json

import pytest

from firmroll.operators import screening
from firmroll.plans.staging import stage_journal
from firmroll.sources import json_pages
from firmroll.sources.store import Store
from tests.helpers import at, company, feed, make_dataframe, page, record

PHONE = "+7 (000) 111-22-33"

RECORDS = [
    record(1, rating="7"),
    record(1),
    record(2, name="Альфа", reviews_count="много"),
    record(3, name="Альфа", phone=PHONE),
    record(4, name="ООО «Альфа»", phone=PHONE),
    record(4, name="Бета"),
    record(5, name="«»", phone=PHONE),
    record(6, name="«»", phone=PHONE),
    record(900, site="junk"),
    record(7, name="старожил"),
    {},
]
PUBLISHED = [
    company(900, name="Старожил", phone=PHONE),
    company(901, name="Старожил", phone=PHONE),
]


@pytest.fixture(scope="module")
def companies(spark):
    return make_dataframe(spark, "companies", PUBLISHED)


@pytest.fixture(scope="module")
def export(spark, companies):
    records = make_dataframe(spark, "export_rows", feed(RECORDS))
    aliases = make_dataframe(spark, "city_aliases", [])
    return screening.screen_export(
        records, aliases, companies, make_dataframe(spark, "cities", [])
    )


def verdicts(screened_df):
    rows = sorted(screened_df.select("row_no", "verdict", "twin_id").collect())
    return [
        f"{verdict} {duplicate_of}" if duplicate_of else verdict
        for _, verdict, duplicate_of in rows
    ]


def test_pages_deduplicate_ids_among_valid_items_only(spark):
    pages = json_pages.parse_pages(
        make_dataframe(spark, "page_files", [page("page_1.json", RECORDS)])
    )
    screened_df = screening.screen_page_items(
        json_pages.explode_page_items(pages), make_dataframe(spark, "city_aliases", [])
    )
    assert verdicts(screened_df) == [
        "BAD_RATING",
        "ACCEPTED",
        "BAD_REVIEWS_COUNT",
        "ACCEPTED",
        "DUPLICATE_COMPANY c_000003",
        "DUPLICATE_ID_IN_SOURCE",
        *["ACCEPTED"] * 4,
        "BAD_ID",
    ]


def test_rejected_export_records_count_for_id_but_not_entity_deduplication(export):
    assert verdicts(export) == [
        "BAD_RATING",
        "DUPLICATE_ID_IN_FILE",
        "BAD_REVIEWS_COUNT",
        "ACCEPTED",
        "DUPLICATE_COMPANY c_000003",
        "DUPLICATE_ID_IN_FILE",
        "ACCEPTED",
        "ACCEPTED",
        "ALREADY_IN_DB",
        "DUPLICATE_COMPANY c_000901",
        "EMPTY_ROW",
    ]


def test_shared_phone_warnings_chain_from_highest_published_id(export, companies):
    warnings = screening.contact_warnings(export, companies).select(
        "id", "code", "holder_id"
    )
    assert sorted(map(tuple, warnings.collect())) == [
        ("c_000003", "SHARED_PHONE", "c_000901"),
        ("c_000005", "SHARED_PHONE", "c_000003"),
        ("c_000006", "SHARED_PHONE", "c_000005"),
        ("c_000900", "BAD_SITE", None),
    ]


def test_quarantine_preserves_raw_record_reason_and_order(spark, export):
    txn = Store.at(spark, None, "quarantine").begin()
    txn.replace(
        "staging_rejects", make_dataframe(spark, "staging_rejects", [{"id": 41}])
    )
    rows = sorted(
        stage_journal(txn, "staging_rejects", export, at(0), None).rows.collect()
    )
    assert rows[0].id == 42
    assert [row.row_no for row in rows] == [2, 3, 4, 6, 7, 10, 11, 12]
    for row in rows:
        raw_record = {
            field: cell
            for field, cell in json.loads(row.raw).items()
            if cell is not None
        }
        assert raw_record == RECORDS[row.row_no - 2] and row.reason
    assert (
        '"7"' in rows[0].reason
        and "много" in rows[2].reason
        and "c_000003" in rows[3].reason
    )
