"""Operational drills that use real deliveries to verify that loads are idempotent and restartable.

Each drill writes to its own store and leaves the input tables unchanged.
"""

from __future__ import annotations

from contextlib import suppress
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.plans.inputs import restore_delivery
from firmroll.plans.loading import load_csv, load_pages, unpack_deliveries
from firmroll.plans.staging import prepare_store
from firmroll.schemas import LOADED_TABLES
from firmroll.sources.store import FinalTransform, Store, open_tables
from firmroll.sources.tables import TableFiles


class InjectedLoadFailure(RuntimeError):
    """Raised when a drill deliberately interrupts a load."""


class FaultInjectingStore(Store):
    """A store that simulates a crash after a given number of completed writes."""

    def __init__(self, store: Store, max_writes: int) -> None:
        super().__init__(store.spark, store.root)
        self._writes_left = count(max_writes - 1, -1)

    def write(
        self,
        name: str,
        df: DataFrame,
        buckets: int = 0,
        final_transform: FinalTransform | None = None,
    ) -> TableFiles:
        """Write normally, then raise :class:`InjectedLoadFailure` if the write limit is reached."""
        files = super().write(name, df, buckets, final_transform)
        if next(self._writes_left) <= 0:
            raise InjectedLoadFailure(f"stopped after writing {name}")
        return files


def rerun_all_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Build the directory from scratch, then rerun the loads to show that they are idempotent.

    Returns one row per load, with its run log entry and the table row counts after the load.
    """
    tables = open_tables(spark, folder)
    store = Store.at(spark, None, "rerun-drill")
    json_delivery, csv_delivery = unpack_deliveries(tables)
    log_cols = ("source", "rows_read", "rows_inserted", "rows_updated", "rows_rejected")
    tables_to_count = {
        "companies": "companies",
        "rejects": "staging_rejects",
        "fixes": "load_fixes",
    }

    runs = []
    loads = [
        (load_pages, json_delivery),
        (partial(load_csv, allow_empty=True), csv_delivery),
    ]
    for run_no, (load, delivery) in enumerate(loads * 2, 1):
        prepare_store(store, tables, copied=["city_aliases"])
        snapshot = load(store, delivery).state
        log_entry = snapshot["load_runs"].filter(F.col("id") == run_no)
        counts = {
            name: snapshot[table].selectExpr("count(*)").scalar()
            for name, table in tables_to_count.items()
        }
        runs.append(
            log_entry.select(F.lit(run_no).alias("run_no"), *log_cols).withColumns(
                counts
            )
        )
    return reduce(DataFrame.union, runs)


def restart_stopped_load(
    spark: SparkSession, folder: str, writes_before_stop: int = 3
) -> DataFrame:
    """Interrupt and restart a CSV load to show that readers never see a partial load.

    Returns each table's row count as seen by a reader at the AFTER_STOP and AFTER_RESTART stages.
    """
    tables = open_tables(spark, folder)
    store = Store.at(spark, None, "restart-drill")
    prepare_store(store, tables)
    csv_delivery = restore_delivery(tables, "csv_files")

    def get_row_counts(stage: str) -> DataFrame:
        counts = store.snapshot().row_counts(LOADED_TABLES)
        return counts.select(F.lit(stage).alias("stage"), "table_name", "row_count")

    with suppress(InjectedLoadFailure):
        load_csv(
            FaultInjectingStore(store, writes_before_stop),
            csv_delivery,
            allow_empty=True,
        )
        raise ValueError(f"the load ended in fewer than {writes_before_stop} writes")
    after_stop = get_row_counts("AFTER_STOP")
    load_csv(store, csv_delivery, allow_empty=True)
    return after_stop.union(get_row_counts("AFTER_RESTART"))
