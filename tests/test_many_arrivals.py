"""A batch of many small pages does not launch one task per file."""

from firmroll.plans.staging import prepare_store
from firmroll.sources.folders import Delivery
from firmroll.sources.store import Store
from firmroll.streaming import page_upserts
from tests.helpers import assert_same_rows, page, record, write_files
from tests.work import task_counts


def test_many_small_pages_are_listed_and_read_by_few_tasks(spark, tmp_path):
    items = [record(number) for number in range(640)]
    store = Store(spark, str(tmp_path / "store"))
    pages = (page(f"page_{number}.json", [item]) for number, item in enumerate(items))
    inbox = write_files(
        tmp_path / "inbox", {file["file_name"]: file["body"] for file in pages}
    )
    prepare_store(store)
    with task_counts(spark) as tasks:
        page_upserts.process_backlog(store, Delivery(spark, inbox).arrivals())
    assert_same_rows(store.snapshot()["companies"].select("id", "name"), items)
    assert max(tasks) < len(items) / 32
