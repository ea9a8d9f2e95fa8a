"""Tests for streaming edge cases not covered by replaying data in arrival order."""

import os
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from firmroll import cli, runtime
from firmroll.plans.staging import prepare_store
from firmroll.settings import BATCH_BYTES, SHUFFLE_PARTITIONS
from firmroll.sources.folders import Delivery
from firmroll.sources.store import Store, Transaction, open_tables
from firmroll.streaming import (
    city_ratings,
    contact_alerts,
    export_load,
    hourly_quality,
    page_upserts,
    runner,
)
from tests.helpers import (
    arrow_table,
    assert_same_rows,
    at,
    company,
    feed,
    page,
    record,
    write_files,
    write_tables,
)


@pytest.fixture
def stream(spark, tmp_path):
    """Set up a stream on the given tables and return a function to deliver and process rows."""

    def start(build_stream, **tables):
        store = Store(spark, str(tmp_path / "store"))
        inbox = tmp_path / "inbox"
        prepare_store(
            store, open_tables(spark, write_tables(tmp_path / "seed", **tables))
        )
        Path(inbox).mkdir()

        def ingest(rows):
            if rows:
                pq.write_table(
                    arrow_table("export_rows", rows), inbox / f"{uuid4().hex}.parquet"
                )
            runner.process_available(
                build_stream(store, runner.read_feed_stream(spark, str(inbox)))
            )
            return store.snapshot()

        return ingest

    return start


@pytest.fixture
def crash(monkeypatch):
    """Ingest rows with a failure injected immediately before or after the commit."""

    def ingest_with_crash(ingest, rows, published):
        def failing_commit(txn, commit=Transaction.commit):
            if published:
                commit(txn)
            raise RuntimeError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(Transaction, "commit", failing_commit)
            ingest(rows)

    return ingest_with_crash


@pytest.mark.parametrize(
    "published", [False, True], ids=["before its commit", "after its commit"]
)
def test_crashed_batch_is_counted_exactly_once(stream, crash, published):
    ingest = stream(hourly_quality.follow)
    first, second, late = feed([record(n, exported_at=at(1)) for n in (1, 2, 3)])
    ingest([first])
    crash(ingest, [{**second, "received_at": at(25)}], published)
    ingest([])
    snapshot = ingest([{**late, "received_at": at(9000)}])
    assert_same_rows(snapshot[hourly_quality.COUNTS_TABLE], [(at(1), "VALID", 2, 1)])


def test_batch_replay_is_idempotent_and_preserves_deduplication_state(stream, crash):
    ingest = stream(export_load.follow)
    rows = feed(
        [
            record(1, name=" Альфа"),
            record(2, rating="9"),
            record(2),
            record(3, name="альфа"),
        ]
    )
    crash(ingest, rows[:2], published=True)
    ingest([])
    snapshot = ingest(rows[2:])
    assert_same_rows(
        snapshot["companies"].select("id", "source"), [("c_000001", "feed")]
    )
    assert_same_rows(snapshot["load_fixes"].select("new_value"), [["Альфа"]])
    assert_same_rows(
        snapshot["staging_rejects"].select("row_no", "reason_code"),
        [(3, "BAD_RATING"), (4, "DUPLICATE_ID_IN_FILE"), (5, "DUPLICATE_COMPANY")],
    )


def test_late_arriving_page_does_not_overwrite_newer_data(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    seed = [company(1, source="unknown")]
    prepare_store(
        store, open_tables(spark, write_tables(tmp_path / "seed", companies=seed))
    )
    newer = page("page_1.json", [record(1, name="Новое")], hours=900)
    older = page(
        "page_2.json", [record(1, name="Старое"), record(2, name="Ещё"), {}], hours=0
    )
    for file in (newer, older):
        inbox = write_files(tmp_path / "inbox", {file["file_name"]: file["body"]})
        os.utime(Path(inbox, file["file_name"]), (0, file["fetched_at"].timestamp()))
        runner.process_available(
            page_upserts.follow(store, Delivery(spark, inbox).arrivals())
        )
    snapshot = store.snapshot()
    assert_same_rows(
        snapshot["companies"].select("name", "source", "source_file"),
        [("Новое", "unknown", "page_1.json"), ("Ещё", "json_pages", "page_2.json")],
    )
    assert_same_rows(
        snapshot["staging_rejects"].select("source_file", "row_no"),
        [("page_2.json", 3)],
    )


def test_pending_page_upserts_are_deferred_to_a_single_merge(
    spark, configure, tmp_path
):
    configure({BATCH_BYTES: 1})
    store = Store(spark, str(tmp_path / "store"))
    seed = [company(1, source="unknown")]
    tables = open_tables(spark, write_tables(tmp_path / "seed", companies=seed))
    initial = prepare_store(store, tables)
    for file in (
        page("page_1.json", [record(1, name="Новое")], hours=900),
        page(
            "page_2.json",
            [record(1, name="Старое"), record(2, name="Ещё"), {}],
            hours=0,
        ),
    ):
        inbox = write_files(tmp_path / "inbox", {file["file_name"]: file["body"]})
        os.utime(Path(inbox, file["file_name"]), (0, file["fetched_at"].timestamp()))
    page_stream = Delivery(spark, inbox).arrivals()

    runner.process_available(page_upserts.follow(store, page_stream, merge_every=3))
    unmerged = store.snapshot()
    assert unmerged.notes["last batch of page_upserts"] == 1
    assert unmerged.files["companies"] == initial.files["companies"]
    assert (
        unmerged[page_upserts.PENDING_TABLE].count(),
        unmerged["staging_rejects"].count(),
    ) == (3, 1)

    page_upserts.process_backlog(store, page_stream)
    merged = store.snapshot()
    assert (
        merged.version == unmerged.version + 1
        and page_upserts.PENDING_TABLE not in merged
    )
    assert_same_rows(
        merged["companies"].select("name", "source"),
        [("Новое", "unknown"), ("Ещё", "json_pages")],
    )


def test_stream_command_merges_all_pending_pages(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    file = page("page_1.json", [record(1)], hours=0)
    inbox = write_files(tmp_path / "inbox", {file["file_name"]: file["body"]})
    cli.main(["stream", str(tmp_path / "store"), inbox, "page-upserts"])
    assert page_upserts.PENDING_TABLE not in store.snapshot()
    assert_same_rows(store.snapshot()["companies"].select("id"), [["c_000001"]])


def test_city_stats_drop_city_after_company_moves_and_ignore_stale_updates(stream):
    companies = [
        company(n, city_id=1, rating=f"4.{n}", reviews_count=10) for n in (1, 2, 3)
    ]
    ingest = stream(
        city_ratings.follow, companies=companies, cities=[{"id": 1, "name": "Тула"}]
    )
    rating_fields = {"rating": "5", "reviews_count": "20"}
    rating_update, city_update, stale_update = feed(
        record(1, city=city, exported_at=at(hour), **rating_fields)
        for city, hour in (("Тула", 1), ("Омск", 3), ("Тула", 2))
    )
    city_stats = ingest([rating_update])[city_ratings.CITY_STATS_TABLE]
    assert_same_rows(city_stats, [("Тула", 3, Decimal("4.50"), Decimal("4.30"), 40)])
    assert ingest([city_update])[city_ratings.CITY_STATS_TABLE].isEmpty()
    assert ingest([stale_update])[city_ratings.CITY_STATS_TABLE].isEmpty()


def test_alert_is_written_once_when_second_id_shares_contact(stream):
    site = {"site": "https://one.example"}
    ingest = stream(contact_alerts.follow, companies=[company(1, **site)])
    existing, second, third = feed(record(n, **site) for n in (1, 2, 3))
    assert ingest([existing])[contact_alerts.ALERTS_TABLE].isEmpty()
    assert ingest([second])[contact_alerts.ALERTS_TABLE].count() == 1
    alerts = contact_alerts.get_alerts_with_id_counts(ingest([third]))
    assert_same_rows(
        alerts, [("site", "https://one.example", 3, second["received_at"])]
    )


def test_backlog_is_processed_in_batches_and_scratch_tables_are_cleaned_up(
    stream, configure, monkeypatch, tmp_path
):
    configure({BATCH_BYTES: 1})
    ingest = stream(export_load.follow, companies=[company(9)])
    rows = feed(map(record, (1, 2)))
    pq.write_table(
        arrow_table("export_rows", rows[:1]), tmp_path / "inbox" / "earlier.parquet"
    )
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(
        runtime, "new_folder", lambda *_: str(scratch_dir / uuid4().hex)
    )
    snapshot = ingest(rows[1:])
    assert snapshot.notes["last batch of export_load"] == 1
    assert_same_rows(
        snapshot["companies"].select("dedup_key"), [[f"фирма{n}||"] for n in (1, 2, 9)]
    )
    assert not any(scratch_dir.iterdir())


def test_hourly_session_limits_state_partitions_and_inherits_other_settings(
    spark, configure
):
    configure({SHUFFLE_PARTITIONS: 200, BATCH_BYTES: 5})
    session = hourly_quality.build_streaming_session(spark)
    assert (SHUFFLE_PARTITIONS.of(session), BATCH_BYTES.of(session)) == (4, 5)
    assert SHUFFLE_PARTITIONS.of(spark) == 200
