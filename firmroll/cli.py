"""Command-line interface to load data into a store, report on it, search it and run jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from firmroll import catalog
from firmroll.operators import search
from firmroll.plans import daily, loading, report, staging
from firmroll.plans.export import write_export
from firmroll.plans.inputs import company_view
from firmroll.plans.views import create_views
from firmroll.session import build_session
from firmroll.sources.folders import Delivery, list_deliveries_by_date
from firmroll.sources.store import Store, open_tables
from firmroll.streaming import (
    city_ratings,
    contact_alerts,
    export_load,
    hourly_quality,
    page_upserts,
    runner,
)

STREAMS = {
    "page-upserts": page_upserts.follow,
    "export-load": export_load.follow,
    "hourly-quality": hourly_quality.follow,
    "contact-alerts": contact_alerts.follow,
    "city-ratings": city_ratings.follow,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings come from spark-submit or spark-defaults.conf."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("firmroll").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except loading.EmptyDelivery as exc:
        raise SystemExit(f"load refused: {exc}") from exc


def _init(arguments: argparse.Namespace) -> None:
    """Create any missing tables in the store and show row counts for all tables."""
    store = Store(build_session(), arguments.store)
    seed = open_tables(store.spark, arguments.seed) if arguments.seed else None
    snapshot = staging.prepare_store(store, seed, share_files=False)
    snapshot.row_counts(snapshot.files).show(len(snapshot.files), truncate=False)


def _load_json(arguments: argparse.Namespace) -> None:
    """Upsert a folder of page_<number>.json files."""
    store = _open_initialized_store(arguments.store)
    pages = Delivery(store.spark, arguments.pages)
    _print_load_summary(
        loading.load_pages(store, pages, change_feed=arguments.change_feed)
    )


def _load_csv(arguments: argparse.Namespace) -> None:
    """Replace all companies from the CSV source with the contents of an export."""
    store = _open_initialized_store(arguments.store)
    export = Delivery(store.spark, arguments.export)
    options = arguments.allow_empty, arguments.change_feed, not arguments.strict_spans
    _print_load_summary(loading.load_csv(store, export, *options))


def _load_all(arguments: argparse.Namespace) -> None:
    """Load the JSON pages, then the CSV export, and write the quality report."""
    store = Store(build_session(), arguments.store)
    pages = Delivery(store.spark, arguments.pages)
    export = Delivery(store.spark, arguments.export)
    loading.load_all(store, pages, export, allow_empty=arguments.allow_empty)
    print(report.document_path(report.report_store(store).snapshot()))


def _load_daily(arguments: argparse.Namespace) -> None:
    """Upsert the daily page folders that have not been loaded yet, in date order."""
    store = _open_initialized_store(arguments.store)
    snapshot = daily.load_deliveries(
        store, list_deliveries_by_date(store.spark, arguments.days)
    )
    daily.loaded_deliveries(snapshot).orderBy("delivery_date", ascending=False).show()


def _report(arguments: argparse.Namespace) -> None:
    """Write the quality report and print its path."""
    store = Store(build_session(), arguments.store)
    tables = open_tables(store.spark, store.root)
    output_store = (
        Store(store.spark, arguments.output)
        if arguments.output
        else report.report_store(store)
    )
    print(report.document_path(report.write_report(tables, output_store)))


def _export(arguments: argparse.Namespace) -> None:
    """Export the company directory as JSON pages and CSV files, and print both output paths."""
    store = Store(build_session(), arguments.store)
    output_store = Store(store.spark, arguments.output or f"{store.root}/export")
    for delivery in write_export(open_tables(store.spark, store.root), output_store):
        print(delivery.folder)


def _search(arguments: argparse.Namespace) -> None:
    """Print one page of search results as JSON."""
    view = company_view(open_tables(build_session(), arguments.store))
    filters = arguments.q, arguments.city, arguments.category
    print(search.search(view, *filters, arguments.page, arguments.per_page).as_json())


def _stream(arguments: argparse.Namespace) -> None:
    """Process files added to the input folder since the stream last ran."""
    store = _open_initialized_store(arguments.store)
    if arguments.stream == "hourly-quality":
        store = Store(hourly_quality.build_streaming_session(store.spark), store.root)
    if arguments.stream == "page-upserts":
        stream_df = Delivery(store.spark, arguments.inbox).arrivals()
        if not arguments.every:
            page_upserts.process_backlog(store, stream_df)
            return
        writer = page_upserts.follow(
            store, stream_df, merge_every=arguments.merge_every
        )
    else:
        stream_df = runner.read_feed_stream(store.spark, arguments.inbox)
        writer = STREAMS[arguments.stream](store, stream_df)
    if arguments.every:
        writer.trigger(processingTime=arguments.every).start().awaitTermination()
    else:
        runner.process_available(writer)


def _rewrite(arguments: argparse.Namespace) -> None:
    """Compact tables into fewer folders and rebucket them to suit their size."""
    staging.rewrite_tables(Store(build_session(), arguments.store), arguments.tables)


def _list_orphan_folders(arguments: argparse.Namespace) -> None:
    """List table folders not referenced by the latest versions. Nothing is deleted."""
    for folder in Store(build_session(), arguments.store).leftovers(arguments.keep):
        print(folder)


def _list_jobs(arguments: argparse.Namespace) -> None:
    """List the jobs available to the run command."""
    for name, job in sorted(catalog.jobs().items()):
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run a job and show the first rows or save the full result."""
    job = catalog.jobs().get(arguments.job)
    if job is None:
        raise SystemExit(
            f"there is no job {arguments.job}; the jobs command lists them"
        )
    if arguments.output and "output" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{arguments.job} publishes no tables; use --save to keep its result"
        )
    options = {"output": arguments.output} if arguments.output else {}
    _show_or_save(job(build_session(), arguments.folder, **options), arguments)


def _sql(arguments: argparse.Namespace) -> None:
    """Run a Spark SQL query against the tables and the companies_full view."""
    tables = open_tables(build_session(), arguments.folder)
    create_views(tables)
    _show_or_save(tables.spark.sql(arguments.query), arguments)


def _show_or_save(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        df.write.format(arguments.format).option("header", True).save(arguments.save)
    else:
        df.show(arguments.rows, truncate=60)


def _open_initialized_store(root: str) -> Store:
    store = Store(build_session(), root)
    staging.prepare_store(store)
    return store


def _print_load_summary(result: loading.LoadResult) -> None:
    fields = "source read inserted updated deleted rejected rejects fixes notes".split()
    summary = {name: getattr(result, name) for name in fields}
    print(
        json.dumps(
            {**summary, "companies": result.state["companies"].count()}, indent=2
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="firmroll", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    positional_help = {
        "store": "the folder of the store",
        "pages": "a folder of page_<number>.json files",
        "days": "a folder with one folder of pages per day, named like 2026-01-31",
        "export": "a CSV file, or a folder that holds only the export's files",
        "inbox": "the folder in which JSON pages, or Parquet files of feed records, arrive",
        "job": "the name of a job",
        "folder": "a store, or a folder of <table>.parquet",
        "query": "the text of a SELECT statement",
    }

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(positional, help=positional_help[positional])
        return subparser

    add_command("init", _init, "store").add_argument(
        "--seed", help="a folder of tables to start from"
    )
    json_parser = add_command("load-json", _load_json, "store", "pages")
    csv_parser = add_command("load-csv", _load_csv, "store", "export")
    for load_parser in (json_parser, csv_parser):
        help_text = "from now on, publish what each load changes as company_changes"
        load_parser.add_argument("--change-feed", action="store_true", help=help_text)
    for load_parser in (
        csv_parser,
        add_command("load-all", _load_all, "store", "pages", "export"),
    ):
        help_text = "let an export without records delete all companies of its source"
        load_parser.add_argument("--allow-empty", action="store_true", help=help_text)
    help_text = "join quoted lines only into records with as many cells as the header"
    csv_parser.add_argument("--strict-spans", action="store_true", help=help_text)
    add_command("load-daily", _load_daily, "store", "days")
    add_command("report", _report, "store").add_argument(
        "--output", help="default: STORE/report"
    )
    add_command("export", _export, "store").add_argument(
        "--output", help="default: STORE/export"
    )

    search_parser = add_command("search", _search, "store")
    search_parser.add_argument("-q", help="text to find in names")
    search_parser.add_argument("--city")
    search_parser.add_argument("--category")
    search_parser.add_argument(
        "--page", help="truncated and clamped; anything but a number means 1"
    )
    search_parser.add_argument(
        "--per-page", help=f"likewise; default {search.DEFAULT_PER_PAGE}"
    )

    stream_parser = add_command("stream", _stream, "store", "inbox")
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help='keep running, with a batch every e.g. "5 minutes"'
    )
    help_text = (
        "for page-upserts with --every: update the companies once in so many batches"
    )
    stream_parser.add_argument("--merge-every", type=int, default=1, help=help_text)

    add_command("rewrite", _rewrite, "store").add_argument(
        "tables", nargs="*", help="default: all"
    )
    leftovers_parser = add_command("leftovers", _list_orphan_folders, "store")
    leftovers_parser.add_argument(
        "--keep", type=int, default=2, help="how many versions to spare"
    )

    add_command("jobs", _list_jobs)
    run_parser = add_command("run", _run, "job", "folder")
    run_parser.add_argument(
        "--output", help="the store for the tables that the job publishes"
    )
    for query_parser in (run_parser, add_command("sql", _sql, "folder", "query")):
        query_parser.add_argument("--save", help="a new folder for the whole result")
        query_parser.add_argument(
            "--format", choices=["parquet", "json", "csv"], default="parquet"
        )
        query_parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
    return parser
