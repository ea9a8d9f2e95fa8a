"""Physical plans keep the optimizations needed to run efficiently on large tables."""

import re

import pytest

from firmroll import catalog
from firmroll.operators import cleaning
from firmroll.plans.inputs import read_companies_for_matching
from firmroll.sources.store import open_tables
from tests.helpers import sample_folder


@pytest.fixture
def plan(spark, capsys):
    def explain(df_or_job):
        if isinstance(df_or_job, str):
            df_or_job = catalog.jobs()[df_or_job](spark, sample_folder("sf0.001"))
        df_or_job.explain("formatted")
        return capsys.readouterr().out

    return explain


def columns_read(plan_text):
    schemas = re.findall("ReadSchema: struct<(.*)>", plan_text)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_cleaning_has_no_shuffle_or_python_udf_and_is_not_duplicated_by_filter(
    spark, plan
):
    tables = open_tables(spark, sample_folder("sf0.001"))
    valid_records = cleaning.get_valid_records(
        tables["export_rows"], tables["city_aliases"]
    )
    plan_text = plan(valid_records.select("id", "dedup_key", cleaning.fixes()))
    assert not re.search(r"\bExchange|Python|Arrow", plan_text)
    assert plan_text.count("tryValidateUTF8String") == 1


def test_single_field_job_prunes_unused_columns(plan):
    assert columns_read(plan("parse_ratings")) == [{"source_file", "row_no", "rating"}]


def test_city_ratings_pushes_down_filter_and_prunes_columns(plan):
    plan_text = plan("city_ratings")
    assert "GreaterThanOrEqual(reviews_count,10)" in plan_text
    assert columns_read(plan_text)[0] == {"city_id", "rating", "reviews_count"}


def test_top_n_per_group_applies_partial_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan("best_rated_companies"))


@pytest.mark.parametrize(
    "job", ["listing_pages", "fix_details", "shared_phones", "dedup_by_id"]
)
def test_plan_has_no_single_partition_exchange(plan, job):
    assert "SinglePartition" not in plan(job)
