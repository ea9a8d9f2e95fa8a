"""Shared fixtures: a Spark session and a folder of sample tables with edge-case rows added."""

import pytest

from firmroll.session import build_session
from firmroll.settings import IntSetting
from tests.awkward import write_sample_with_edge_cases


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        # Query planning dominates on tiny tables, so the C1 JIT compiler alone is fastest.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use an unusual time zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings, keyed by config key or ``IntSetting``, for one test."""
    original_values = {}

    def apply_overrides(settings):
        for setting, value in settings.items():
            key = setting.key if isinstance(setting, IntSetting) else setting
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable auto-broadcast joins and partition coalescing to get large-table query plans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_sample_with_edge_cases(tmp_path_factory.mktemp("awkward"))
