"""Utilities for fault-tolerant intermediate results and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from firmroll.settings import SINGLE_TASK_BYTES
from firmroll.sources.filesystem import Location, listed_bytes

# Parquet writer options for text-heavy tables.
COMPRESSION_OPTIONS = {"compression": "zstd"}

_scratch_locations: ContextVar[list[Location] | None] = ContextVar(
    "spooled", default=None
)

# (session, config key) -> (reference count, value to restore when the count reaches zero).
_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_conf_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    A local session falls back to a temporary folder. On a cluster it must be configured,
    because a folder on one node is not visible to the others.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="firmroll-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, for jobs without an explicit output path."""
    return f"{shared_folder(spark)}/firmroll/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so they can be reused without recomputation."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique shared path, cleaned up only if requested inside :func:`scratch_space`."""
    folder = new_folder(spark, "spool")
    if (locations := _scratch_locations.get()) is not None:
        locations.append(Location(spark, folder))
    return folder


def spool(rows: DataFrame, folder: str | None = None, **options: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back.

    Compared with :func:`materialize`, the output is much smaller and supports column pruning.
    ``folder`` must be a new path and defaults to a :func:`scratch_folder`. ``options`` are passed
    to Spark's Parquet writer.
    """
    folder = folder or scratch_folder(rows.sparkSession)
    rows.write.save(folder, "parquet", **options)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def is_small_scan(scan: DataFrame) -> bool:
    """Return whether a scan's input is so small that shuffle overhead would outweigh the work."""
    return listed_bytes(scan) <= SINGLE_TASK_BYTES.of(scan.sparkSession)


def coalesce_if_small(scan: DataFrame) -> DataFrame:
    """Coalesce a scan to one partition if it is small, so Spark can group it without a shuffle."""
    return scan.coalesce(1) if is_small_scan(scan) else scan


@contextmanager
def scratch_space() -> Iterator[None]:
    """Track the scratch folders created in this context and delete them on exit."""
    locations: list[Location] = []
    token = _scratch_locations.set(locations)
    try:
        yield
    finally:
        _scratch_locations.reset(token)
        for location in locations:
            location.remove()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit.

    If contexts overlap, for example across threads, the last one to exit restores the value.
    Overrides are visible to other jobs in the session, so only use settings that do not affect
    results.
    """
    with _conf_lock:
        for key in settings:
            ref_count, original = _conf_overrides.get(
                (spark, key), (0, spark.conf.get(key, None))
            )
            _conf_overrides[spark, key] = ref_count + 1, original
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        with _conf_lock:
            for key in settings:
                ref_count, original = _conf_overrides.pop((spark, key))
                if ref_count > 1:
                    _conf_overrides[spark, key] = ref_count - 1, original
                elif original is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit parallel file listing to one task per core instead of one per path."""
    num_tasks = str(spark.sparkContext.defaultParallelism)
    return with_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


class ObservedMetrics:
    """SQL aggregates collected during a write, without triggering a separate job.

    Attach them after the last shuffle. In earlier stages Spark may double-count retried tasks.
    """

    def __init__(self, **aggregates: str) -> None:
        self._aggregates = [F.expr(sql).alias(name) for name, sql in aggregates.items()]
        self._observation = Observation()

    def of(self, rows: DataFrame) -> DataFrame:
        """Attach the observation to ``rows`` so the metrics are collected on write."""
        return rows.observe(self._observation, *self._aggregates)

    def figures(self) -> dict[str, Any]:
        """Return the metric values by name. Blocks until the write completes."""
        return self._observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets a small write use cores that a large one leaves idle. If an action fails, its error
    is raised only after the others finish, so no write is left running in the background.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
