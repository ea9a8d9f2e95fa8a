"""Transactional staging steps shared by batch and streaming loads."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.functions.cities import SEED_CITIES, city_key
from firmroll.operators import directory, journals, publishing
from firmroll.runtime import ObservedMetrics, run_concurrently
from firmroll.schemas import DIMENSIONS, FIX_CODES, LOADED_TABLES, REJECT_CODES, TABLES
from firmroll.sources.partitions import LAYOUTS, DEDICATED_PARTITION_SOURCES, SOURCE
from firmroll.sources.store import Snapshot, Store, Transaction
from firmroll.sources.tables import TableFiles, Tables

STORE_TABLES = (*LOADED_TABLES, "city_aliases")

# Journal table name -> (row builder, code column, possible codes).
_JOURNALS = {
    "staging_rejects": (journals.quarantine_rows, "reason_code", REJECT_CODES),
    "load_fixes": (journals.correction_rows, "fix_code", FIX_CODES),
}


@dataclass(frozen=True)
class UpsertResult:
    """Counts of companies ``inserted`` and ``updated``, and of updates that ``changed`` a value."""

    inserted: int
    updated: int = 0
    changed: int = 0


@dataclass(frozen=True)
class JournalResult:
    """The ``rows`` added to a journal and their ``counts`` by code, most frequent first."""

    rows: DataFrame
    counts: dict[str, int]


def prepare_store(
    store: Store,
    seed: Tables | None = None,
    copied: Sequence[str] = STORE_TABLES,
    share_files: bool = True,
) -> Snapshot:
    """Create any directory tables missing from the store, leaving existing tables unchanged.

    A missing table is copied from ``seed`` if it exists there and is listed in ``copied``.
    Otherwise it is created empty, except for ``city_aliases``, which defaults to the major cities.
    With ``share_files`` the copy is a shallow clone, so the seed's files must not change afterwards.
    """
    change = store.begin()
    missing = [name for name in STORE_TABLES if name not in change]
    for name in missing:
        copy_from_seed = seed is not None and name in copied and seed.exists(name)
        if copy_from_seed:
            change.adopt(seed, name)
            if not share_files:
                change.replace(name, change[name])
        elif name == "city_aliases":
            change.replace(name, default_city_aliases(store.spark))
        else:
            change.files[name] = TableFiles(TABLES[name])
    return change.commit() if missing else store.snapshot()


def rewrite_tables(store: Store, names: Sequence[str] = ()) -> Snapshot:
    """Compact the named tables (all by default) without changing their rows.

    Every append adds folders, and small loads keep the bucket count fixed as a table grows. Run
    this periodically to merge each partition into one folder and rebucket for the current size.
    """
    change = store.begin()

    def rewrite(name: str) -> None:
        change.replace(
            name, change[name] if name in LAYOUTS else change[name].hint("rebalance")
        )

    run_concurrently(
        store.spark, *(partial(rewrite, name) for name in names or change.files)
    )
    return change.commit()


def default_city_aliases(spark: SparkSession) -> DataFrame:
    """Build the default ``city_aliases`` table for a store that was not seeded with one."""
    spellings = [
        (spelling, city)
        for city, aliases in SEED_CITIES.items()
        for spelling in (city, *aliases)
    ]
    df = spark.createDataFrame(spellings, "spelling string, city_name string").coalesce(
        1
    )
    return df.select(city_key(F.col("spelling")).alias("alias_key"), "city_name")


def with_audit_columns(records: DataFrame, source: str, now: datetime) -> DataFrame:
    """Add the audit columns, with the values used for newly inserted records."""
    return records.withColumns(
        {"source": F.lit(source), "created_at": F.lit(now), "updated_at": F.lit(now)}
    )


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame for a log table. Integers are cast to ``bigint``."""
    columns = (
        (F.lit(value).cast("bigint") if isinstance(value, int) else F.lit(value)).alias(
            name
        )
        for name, value in values.items()
    )
    return spark.range(1, numPartitions=1).select(*columns)


def stage_match_keys(change: Transaction) -> None:
    """Backfill the match keys of ``companies`` if missing, leaving other columns unchanged."""
    if not directory.has_match_keys(change["companies"]):
        companies = change.spread("companies", "id")
        change.replace(
            "companies", directory.with_match_keys(companies, change["cities"])
        )


def stage_source_delete(change: Transaction, source: str) -> int:
    """Delete all companies loaded from ``source`` and return the number deleted.

    If the table is partitioned and has match keys, this only drops the source's folders from the
    next manifest. Otherwise a single full rewrite also partitions the table and adds the keys.
    """
    table = change.files["companies"]
    matches_source = F.col("source").eqNullSafe(source)
    if (
        table.buckets
        and source in DEDICATED_PARTITION_SOURCES
        and directory.has_match_keys(change["companies"])
    ):
        dropped_partitions = table.partitions(SOURCE, [source])
        change.files["companies"] = table.without(dropped_partitions)
        return change.read(dropped_partitions).count()
    retained_df = change.spread("companies", "id").filter(~matches_source)
    change.replace(
        "companies", directory.with_match_keys(retained_df, change["cities"])
    )
    return change.read(table).filter(matches_source).count()


def stage_names(change: Transaction, records: DataFrame) -> DataFrame:
    """Insert new cities and categories, and return the records with their dimension ids."""

    def append_new_names(field: str, table: str) -> None:
        previous_files = change.files[table]
        first_id = get_next_id(change, table)
        names = publishing.new_names(
            change[table], records, field
        ).sortWithinPartitions("name")
        new_df = names.select(
            (F.monotonically_increasing_id() + first_id).alias("id"), "name"
        )
        metrics = ObservedMetrics(last_id="max(id)")
        change.append(table, new_df, metrics.of)
        if not mark_ids_used(change, table, **metrics.figures()):
            # Most loads have no new names, so avoid adding an empty folder each time.
            change.files[table] = previous_files

    run_concurrently(
        change.spark,
        *(partial(append_new_names, *dimension) for dimension in DIMENSIONS.items()),
    )
    for field, table in DIMENSIONS.items():
        records = publishing.with_dimension_id(records, change[table], field)
    return records


def stage_dimensions(change: Transaction, records: DataFrame) -> DataFrame:
    """Run :func:`stage_names` on full records and enforce the directory's constraints."""
    return publishing.enforce_constraints(stage_names(change, records))


def stage_insert(change: Transaction, records: DataFrame) -> UpsertResult:
    """Append companies whose ids must be new. Existing companies are not read or rewritten."""
    incoming_df = stage_dimensions(change, records).select(change["companies"].columns)
    metrics = ObservedMetrics(inserted="count(*)")
    change.append("companies", incoming_df, metrics.of)
    return UpsertResult(**metrics.figures())


def stage_upsert(
    change: Transaction, records: DataFrame, take_over: bool = False
) -> UpsertResult:
    """Upsert companies by id. Expects one record per id.

    Only the buckets containing these ids are read. Large batches rewrite those buckets, while small
    batches are appended (see :meth:`firmroll.sources.store.Transaction.displace`). If the records
    have match keys, the keys are also backfilled for existing companies.
    """
    has_match_keys = directory.has_match_keys(records)
    # An unpartitioned table is fully rewritten anyway, and that write adds the match keys.
    if has_match_keys and change.files["companies"].buckets:
        stage_match_keys(change)
    incoming_df, existing = run_concurrently(
        change.spark,
        lambda: stage_dimensions(change, records),
        lambda: change.displace("companies", records.select("id")),
    )
    cities = change.base["cities"]
    categories = change.base["categories"]
    replaced_df = directory.with_dimension_names(existing.former, cities, categories)
    retained_df = (
        directory.with_match_keys(existing.kept, cities)
        if has_match_keys
        else existing.kept
    )
    retained_df = retained_df.withColumn("effect", F.lit("KEPT"))
    merged_df = retained_df.union(
        publishing.with_origin(incoming_df, replaced_df, take_over).select(
            retained_df.columns
        )
    )
    metrics = ObservedMetrics(
        inserted="count_if(effect = 'INSERTED')",
        updated="count_if(effect IN ('CHANGED', 'RELOADED'))",
        changed="count_if(effect = 'CHANGED')",
    )
    change.rewrite(
        "companies", existing.files, merged_df, lambda df: metrics.of(df).drop("effect")
    )
    return UpsertResult(**metrics.figures())


def stage_journal(
    change: Transaction,
    name: str,
    screened: DataFrame,
    now: datetime,
    files: DataFrame | None,
) -> JournalResult:
    """Write journal entries for the screened records, replacing existing entries for ``files``.

    Replacing them prevents duplicate entries when a file is reloaded. Only the buckets for these
    files are modified. If ``files`` is None, the entries are appended.
    """
    if name not in change:
        change.files[name] = TableFiles(TABLES[name])
    build_rows, code_column, codes = _JOURNALS[name]
    first_id = get_next_id(change, name)
    if files is None:
        replaced_files = TableFiles(change.files[name].schema)
        retained_df = change.read(replaced_files)
    else:
        existing = change.displace(name, files.selectExpr("file_name AS source_file"))
        replaced_files = existing.files
        retained_df = existing.kept
    new_df = build_rows(screened).withColumn("created_at", F.lit(now))

    count_exprs = {
        code: f"count_if(place IS NOT NULL AND {code_column} = '{code}')"
        for code in codes
    }
    metrics = ObservedMetrics(last_id="max(id)", **count_exprs)

    def assign_ids_and_observe(df: DataFrame) -> DataFrame:
        sorted_df = df.sortWithinPartitions("source_file", "place")
        row_id = F.coalesce("id", F.monotonically_increasing_id() + first_id)
        return metrics.of(sorted_df.withColumn("id", row_id)).drop("place")

    written_df = change.rewrite(
        name,
        replaced_files,
        retained_df.unionByName(new_df, allowMissingColumns=True),
        assign_ids_and_observe,
    )
    counts = metrics.figures()
    mark_ids_used(change, name, counts.pop("last_id"))
    nonzero_counts = {
        code: count for code, count in Counter(counts).most_common() if count
    }
    return JournalResult(written_df.filter(F.col("id") >= first_id), nonzero_counts)


def stage_journals(
    change: Transaction, screened: DataFrame, now: datetime, files: DataFrame | None
) -> list[JournalResult]:
    """Run :func:`stage_journal` concurrently for the quarantine and correction journals."""
    actions = (
        partial(stage_journal, change, name, screened, now, files) for name in _JOURNALS
    )
    return run_concurrently(change.spark, *actions)


def get_next_id(snapshot: Snapshot, name: str) -> int:
    """Return a table's next unused id. As in a sequence, ids may have gaps and are never reused.

    The value is persisted in the store's notes, so only the first load has to scan the table.
    """
    note_key = f"next id of {name}"
    if note_key not in snapshot.notes:
        max_id_row = snapshot[name].select("id").orderBy(F.desc("id")).first()
        snapshot.notes[note_key] = max_id_row.id + 1 if max_id_row else 1
    return snapshot.notes[note_key]


def prefetch_next_ids(change: Transaction) -> None:
    """Cache :func:`get_next_id` for all tables with generated ids while a load does other work."""
    for name in (*DIMENSIONS.values(), *_JOURNALS, "load_runs"):
        get_next_id(change, name)


def mark_ids_used(change: Transaction, name: str, last_id: int | None) -> bool:
    """Advance a table's id sequence past ``last_id``. Return whether the sequence changed."""
    if last_id is None or last_id < get_next_id(change, name):
        return False
    change.notes[f"next id of {name}"] = last_id + 1
    return True
