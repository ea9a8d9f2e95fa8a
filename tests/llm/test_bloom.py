"""Test that Bloom filters have no false negatives and let most unmatched rows skip the shuffle."""

import numpy as np
import pytest

from firmroll.llm import bloom
from firmroll.llm.bloom import BloomFilter, split_by_ids, exclude_ids
from firmroll.llm.corpus import salted_join
from firmroll.llm.spans import mask_spans
from firmroll.settings import SMALL_TABLE_ROWS, SHUFFLE_PARTITIONS


def test_merged_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "_KEYS_PER_TASK", 1000)
    bloom_filter = BloomFilter.of(
        spark.range(-4000, 4000, numPartitions=4).toDF("key"), most_slots=2048
    )
    assert len(bloom_filter.slots) == 2048
    assert bloom_filter.may_hold(np.arange(-4000, 4000)).all()
    assert bloom_filter.may_hold(np.arange(4000, 50_000)).mean() < 0.02


def test_saturated_filter_matches_all_keys(spark):
    assert (
        BloomFilter.of(spark.range(500).toDF("key"), 2).may_hold(np.arange(1000)).all()
    )
    ids_df = spark.range(500).toDF("doc_id")
    assert [
        part.count() for part in split_by_ids(ids_df, ids_df.limit(200), slots=2)
    ] == [500, 0]


def test_split_by_ids_preserves_rows_despite_column_name_collisions(spark):
    df = spark.range(5000).selectExpr(
        "int(id) AS doc_id", "0 AS slot", "0 AS bits", "0 AS bloom"
    )
    parts = split_by_ids(df, spark.range(0, 5000, 10).toDF("doc_id"), slots=128)
    candidate_ids, unmatched_ids = (
        [row.doc_id for row in part.collect()] for part in parts
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(5000))
    assert set(range(0, 5000, 10)) <= set(candidate_ids) and len(candidate_ids) < 600


@pytest.mark.parametrize("few_rows", [1000, 0], ids=["broadcast", "filtered"])
def test_exclude_and_mask_agree_across_join_strategies(
    spark, configure, like_a_cluster, few_rows
):
    configure({SMALL_TABLE_ROWS: few_rows})
    df = spark.range(60).selectExpr(
        "if(id = 1, NULL, 'abcd') AS text", "id AS doc_id", "7 rows"
    )
    spans_df = spark.range(0, 90, 3).selectExpr(
        "id AS doc_id", "1 AS start", "3 AS end"
    )
    unchanged = {(None if n == 1 else "abcd", n, 7) for n in range(60) if n % 3}
    remaining, masked = (
        exclude_ids(df, spans_df).collect(),
        mask_spans(df, spans_df, "#").collect(),
    )
    assert len(remaining) == 40 and set(remaining) == unchanged
    assert len(masked) == 60
    assert set(masked) == unchanged | {("a#d", n, 7) for n in range(0, 60, 3)}


def test_salted_join_distributes_skewed_key_across_partitions(
    spark, configure, like_a_cluster
):
    configure({SHUFFLE_PARTITIONS: 16})
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2990, 0, id) AS leader")
    lookup_df = spark.range(2995).selectExpr("id AS leader", "id + 1 AS value")
    joined_df = salted_join(skewed_df, lookup_df, "leader", "id", "left")
    rows = joined_df.selectExpr("id", "value", "spark_partition_id()").collect()
    ids, values, partition_ids = zip(*sorted(rows))
    assert ids == tuple(range(3000))
    assert values == (*[1] * 2990, *range(2991, 2996), *[None] * 5)
    assert np.bincount(partition_ids).max() < 1000
