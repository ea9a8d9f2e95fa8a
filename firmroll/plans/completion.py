"""Backfill missing directory values from supplier feeds."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.operators import completion, directory
from firmroll.plans import staging
from firmroll.plans.inputs import valid_feed
from firmroll.runtime import run_concurrently, scratch_space, spool
from firmroll.sources.store import Store, Transaction, open_tables


@scratch_space()
def fill_directory_gaps(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill a copy of the directory from feeds; return one row per null field with a candidate.

    A null category, city, address, site or phone is filled only if all records for the company
    agree on the value. A contact is never used if it belongs to, or is a candidate for, another
    company. Filled values are appended to ``filled_values`` with their source records, and the
    rest are published as ``gaps_to_review``. Only the buckets of updated companies are rewritten.
    """
    tables = open_tables(spark, folder)
    store = Store.at(spark, output, "directory")
    staging.prepare_store(store, tables)
    txn, now = store.begin(), F.lit(datetime.now(UTC))
    staging.stage_match_keys(txn)
    companies = directory.with_dimension_names(
        txn["companies"], txn["cities"], txn["categories"]
    )
    candidates = spool(completion.find_fill_candidates(valid_feed(tables), companies))
    gaps = spool(completion.classify_fill_candidates(candidates, txn["companies"]))
    is_filled = F.col("status") == completion.FILLED
    filled, to_review, _ = run_concurrently(
        spark,
        lambda: txn.append(
            "filled_values", gaps.filter(is_filled).withColumn("filled_at", now)
        ),
        lambda: txn.replace("gaps_to_review", gaps.filter(~is_filled)),
        lambda: _stage_fills(txn, gaps.filter(is_filled), now),
    )
    txn.commit()
    return filled.drop("filled_at").union(to_review)


def _stage_fills(txn: Transaction, filled: DataFrame, now: Column) -> None:
    patches = spool(completion.build_patches(filled))
    resolved_patches = staging.stage_names(txn, patches)
    affected = txn.touching("companies", patches.select("id"))
    patched = completion.apply_patches(
        affected.matching(), resolved_patches, txn["cities"]
    )
    merged = affected.others().unionByName(patched.withColumn("updated_at", now))
    txn.rewrite("companies", affected.files, merged)
