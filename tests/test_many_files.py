"""The number of read tasks depends on a delivery's size in bytes, not its file count."""

from firmroll.sources.folders import Delivery
from tests.helpers import assert_same_rows, write_files
from tests.work import task_counts


def test_many_small_files_are_read_by_few_tasks(spark, tmp_path):
    files = {f"page_{number}.json": str(number) for number in range(640)}
    delivery = Delivery(spark, write_files(tmp_path, files))
    with task_counts(spark) as tasks:
        assert_same_rows(
            delivery.small_files().select("file_name", "body"), files.items()
        )
        assert delivery.large_names().count() == 0
    assert max(tasks) <= spark.sparkContext.defaultParallelism
