"""Corpus table readers and DataFrame helpers shared by several operators."""

from __future__ import annotations

import pickle
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from firmroll.operators.skew import splittable
from firmroll.runtime import spool, with_settings
from firmroll.settings import SMALL_TABLE_ROWS, SHUFFLE_PARTITIONS
from firmroll.sources.filesystem import Location

_MIN_BYTES_PER_CORE = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``documents``, repartitioning if it is too small for the scan to use all cores."""
    documents = read_table(spark, folder, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = Location(spark, f"{folder}/documents.parquet").size()
    if size_bytes < num_cores * _MIN_BYTES_PER_CORE:
        return documents.repartition(num_cores, "doc_id")
    return documents


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop null keys and deduplicate on ``key``, keeping the row with the greatest ``text_col``.

    Duplicates are detected from the key column alone. Only their rows are shuffled, and only once.
    """
    df = df.filter(F.col(key).isNotNull())
    dup_keys = (
        df.groupBy(key)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
        .select(key)
    )
    if dup_keys.isEmpty():
        return df
    dup_keys = spool(dup_keys)
    if dup_keys.count() <= SMALL_TABLE_ROWS.of(df.sparkSession):
        dup_keys = F.broadcast(dup_keys)
    columns = list(map(_quoted_column, df.columns))
    atomic_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    max_row = F.max_by(
        F.struct(*columns),
        F.struct(text_col, F.xxhash64(*map(_quoted_column, atomic_cols))),
    )
    deduplicated = (
        df.join(dup_keys, key, "semi").groupBy(key).agg(max_row.alias("chosen"))
    )
    unique_rows = df.join(dup_keys, key, "anti").select(*columns)
    return unique_rows.union(spool(deduplicated.select("chosen.*")))


def select_texts(documents: DataFrame, **columns: str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and the aliased ``columns``, one row per document."""
    return deduplicate_by_id(
        documents.select(
            F.col("doc_id").cast("long"),
            F.expr("make_valid_utf8(coalesce(string(text), '')) AS text"),
            *(
                _quoted_column(source).cast("string").alias(name)
                for name, source in columns.items()
            ),
        )
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batch size for scans sending all text to Python.

    Each batch is copied several times across the JVM and Python, so use batches much smaller than
    Spark's default unless the session sets a size explicitly.
    """
    max_bytes = spark.conf.get(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return with_settings(spark, {_BATCH_BYTES_SETTING: max_bytes})


def materialize_scan(
    df: DataFrame, folder: str | None = None, **options: str
) -> DataFrame:
    """Run a scan that sends all text to Python and write the result to a scratch table."""
    with limit_arrow_batch_size(df.sparkSession):
        return spool(df, folder, **options)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a size-bounded value, using cloudpickle to include its class definitions."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: str, having: str = "true"
) -> DataFrame:
    """Add SQL ``aggregates`` over ``keys`` to each row, keeping groups that satisfy ``having``.

    Unlike a window, this never forces a group into a single task: totals are partially aggregated
    before the shuffle, and adaptive query execution splits skewed keys when they are joined back.
    """
    totals = df.groupBy(*keys).agg(*map(F.expr, aggregates)).filter(having)
    return df.join(splittable(totals), list(keys))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, unique_col: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per ``key``, salting keys to avoid skew.

    Each row's salt is a hash of ``unique_col``, and lookup rows are replicated only for the salts
    that occur. Hot keys therefore need not be known in advance, and rare keys need few replicas.
    ``df`` is scanned twice.
    """
    num_salts = SHUFFLE_PARTITIONS.of(df.sparkSession)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(unique_col), F.lit(num_salts)))
    replicated = salted.select(key, "_salt").distinct().join(lookup_df, key)
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def most_frequent(counts: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``count`` in each group of ``keys``.

    Ties are kept or dropped together. The cutoff is computed over the distinct counts, of which
    there are at most sqrt(2n) for n occurrences.
    """
    if (
        counts.groupBy(*keys)
        .agg(F.count("*").alias("rows"))
        .filter(F.col("rows") > limit)
        .isEmpty()
    ):
        return counts
    counts = counts.withColumn("group", F.struct(F.lit(0).alias("all"), *keys))
    running_total = F.sum("rows").over(
        Window.partitionBy("group").orderBy(F.desc("count"))
    )
    top_counts = (
        counts.groupBy("group", "count")
        .agg(F.count("*").alias("rows"))
        .withColumn("so_far", running_total)
        .filter(F.col("so_far") <= limit)
    )
    return counts.join(top_counts, ["group", "count"], "semi").drop("group")


def _quoted_column(name: str) -> Column:
    return F.col("`{}`".format(name.replace("`", "``")))
