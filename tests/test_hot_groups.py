"""Skew-aware operators match the window functions they replace and distribute hot keys."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from firmroll.operators import graphs, ordering, skew
from firmroll.settings import (
    SMALL_TABLE_ROWS,
    HOT_KEY_ROWS,
    LIST_PART_SIZE,
    SHUFFLE_PARTITIONS,
)
from tests.helpers import assert_same_rows

ROWS = 24_000


@pytest.fixture
def rows(spark, like_a_cluster, configure):
    """Skewed rows: a third share one key, a sixth have a null key, the rest form small groups."""
    configure({SHUFFLE_PARTITIONS: 12, HOT_KEY_ROWS: 200, LIST_PART_SIZE: 100})
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 > 1 THEN string(id % 997) END AS key"
    return spark.range(ROWS).selectExpr("id", key_expr, "hash(id) AS value")


def max_partition_size(df):
    rows_with_partition_id = df.select(F.spark_partition_id(), "*").collect()
    return max(Counter(row[0] for row in rows_with_partition_id).values())


def test_salted_lookup_distributes_hot_and_null_keys(rows):
    totals = rows.groupBy("key").agg(F.sum("value").alias("total"))
    unsalted = rows.join(totals, "key", "left")
    salted = skew.lookup(rows, totals, ["key"], ["id"])
    assert_same_rows(salted, unsalted.collect())
    assert max_partition_size(unsalted) > ROWS / 3
    assert max_partition_size(salted) < ROWS / 6


def test_rows_are_numbered_across_partitions(rows):
    numbered, count = ordering.number_rows(rows, [F.desc("value"), "id"])
    expected = F.row_number().over(Window.orderBy(F.desc("value"), "id"))
    assert_same_rows(numbered, rows.withColumn("position", expected).collect())
    assert count == ROWS and max_partition_size(numbered) < ROWS / 6


def test_row_number_and_lag_continue_across_group_slices(rows):
    keyed = rows.dropna()
    window = Window.partitionBy("key").orderBy("value", "id")
    numbered = ordering.with_group_row_number(keyed, ["key"], ["value", "id"])
    lagged = ordering.with_lag(keyed, ["key"], ["value", "id"], "id", "previous")
    assert_same_rows(
        numbered.select("id", "position"),
        keyed.select("id", F.row_number().over(window)),
    )
    assert_same_rows(
        lagged.select("id", "previous"), keyed.select("id", F.lag("id").over(window))
    )
    assert max_partition_size(lagged) < ROWS / 3


def test_chunked_concat_bounds_chunk_size_and_preserves_all_values(rows):
    texts = rows.dropna().selectExpr("key", "id", "string(id) AS text")
    chunks = ordering.concat_in_chunks(texts, ["key"], ["id"], {"text": " "})
    assert chunks.agg(F.max("size")).first()[0] <= 100
    merged = (
        ordering.merge_chunks(chunks, ["key"], {"text": " "})
        .filter("key = 'hot'")
        .first()
    )
    assert merged.text == " ".join(map(str, range(0, ROWS, 3)))


def test_connected_components_of_long_chain_star_and_pairs(spark):
    chain = random.Random(3).sample(range(2000), 2000)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(5001, 6000))]
    edges += [(node, node + 1) for node in range(7000, 7100, 2)] + [
        (7001, 7000),
        (7000, 7000),
    ]
    labels = graphs.connected_components(spark.createDataFrame(edges, "a long, b long"))
    components = labels.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    pairs = [(node, node + 1, 2) for node in range(7000, 7100, 2)]
    assert_same_rows(
        components.drop("component"), [(0, 1999, 2000), (5000, 5999, 1000), *pairs]
    )


def test_long_pointer_chains_resolve_and_cycles_return_null(spark):
    chain = [(node, node + 1) for node in range(130)]
    cyclic_chain = [(node, node + 1) for node in range(1000, 1300)] + [(1300, 1100)]
    actual = graphs.resolve_pointer_chains(
        spark.createDataFrame(chain + cyclic_chain, "node long, target long")
    )
    expected_resolved = [(node, 130, 130 - node) for node, _ in chain]
    assert_same_rows(
        actual, expected_resolved + [(node, None, None) for node, _ in cyclic_chain]
    )


def test_prefilters_table_only_for_small_key_sets(spark, rows, configure):
    configure({SMALL_TABLE_ROWS: 10})
    assert skew.KeyCounts(spark.range(10), ["id"]).narrow(rows, ["id"]).count() == 10
    assert skew.KeyCounts(spark.range(11), ["id"]).narrow(rows, ["id"]) is rows
