"""Scratch tables and temporary settings leave the caller's session unchanged."""

from firmroll.runtime import spool, with_settings

SETTING = "spark.firmroll.test.setting"


def test_overlapping_contexts_keep_setting_until_last_exit(spark):
    first, second = (with_settings(spark, {SETTING: "on"}) for _ in range(2))
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(SETTING) == "on"
    second.__exit__(None, None, None)
    assert spark.conf.get(SETTING, None) is None


def test_with_settings_restores_original_value(spark, configure):
    configure({SETTING: "own"})
    with with_settings(spark, {SETTING: "on"}):
        assert spark.conf.get(SETTING) == "on"
    assert spark.conf.get(SETTING) == "own"


def test_spool_accepts_writer_options(spark):
    spooled_df = spool(spark.range(5), compression="zstd")
    assert spooled_df.count() == 5
    assert all(name.endswith(".zstd.parquet") for name in spooled_df.inputFiles())
