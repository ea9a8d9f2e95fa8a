"""The data quality report: a set of tables and a Markdown document that renders them.

The report is computed from the stored directory and its journals rather than a load's in-memory
state, so that every finding can be traced to rows. The document is never truncated: its index page
contains the summaries and links to the parts of every longer table, with its row count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.operators import analytics, audit
from firmroll.plans.analytics import (
    COMPARE_SOURCES_SQL,
    DIRECTORY_TOTALS_SQL,
    RATED_WITHOUT_REVIEWS_SQL,
    SHARED_PHONES_SQL,
    SHARED_SITES_SQL,
)
from firmroll.plans.audit import (
    FIX_DETAILS_SQL,
    FIXED_IDS_BY_CODE_SQL,
    REJECT_DETAILS_SQL,
    REJECT_REASONS_SQL,
    RUN_HISTORY_SQL,
)
from firmroll.runtime import run_concurrently, scratch_space, spool
from firmroll.sources import markdown
from firmroll.sources.filesystem import Location
from firmroll.sources.store import Snapshot, Store, open_tables
from firmroll.sources.tables import Tables

DOCUMENT = "report.md"

_FOLDER_METADATA_KEY = "document"


@dataclass(frozen=True)
class Section:
    """The definition of one report table.

    ``order`` holds the SQL sort expressions used in the document, and ``shown`` the columns to
    render (all by default). Any ``metrics`` columns are also added to the findings, keyed by the
    ``item`` expression. A ``summary`` section has at most one row per source or code, and is
    rendered inline on the index page.
    """

    name: str
    title: str
    build: Callable[[], DataFrame]
    order: Sequence[str]
    item: str = "'all'"
    metrics: Sequence[str] = ()
    summary: bool = False
    shown: Sequence[str] = ()


def quality_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the quality report, and return its findings by section, item and metric."""
    return write_report(open_tables(spark, folder), Store.at(spark, output, "report"))[
        "findings"
    ]


def publish_report_document(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the full findings as a Markdown document, and return the lines of its detail tables.

    Unlike the quality report, it lists each shared contact on one line with all its companies.
    """
    sections = _build_document_sections(open_tables(spark, folder))
    txn = Store.at(spark, output, "document").begin()
    document_folder = txn.document_folder(_FOLDER_METADATA_KEY)

    @scratch_space()
    def write_section(section: Section) -> str:
        section_df = section.build() if section.summary else spool(section.build())
        return _render_section(
            section, section_df, document_folder, markdown.plain_cell
        )

    _write_document(spark, document_folder, write_section, sections)
    txn.commit()
    return markdown.read_tables(
        spark, document_folder, [s.name for s in sections if not s.summary]
    )


def document_path(snapshot: Snapshot) -> str:
    """Return the path of the index page published with this snapshot."""
    return f"{snapshot.notes[_FOLDER_METADATA_KEY]}/{DOCUMENT}"


def report_store(directory_store: Store) -> Store:
    """Return the separate store for a directory's report, in its ``report`` subfolder."""
    return Store(directory_store.spark, f"{directory_store.root}/report")


def write_report(tables: Tables, store: Store) -> Snapshot:
    """Overwrite the report in ``store`` with one on ``tables``; see also :func:`document_path`."""
    txn = store.begin()
    document_folder = txn.document_folder(_FOLDER_METADATA_KEY)

    def write_section(section: Section) -> str:
        section_df = txn.replace(section.name, section.build())
        return _render_section(
            section, section_df, document_folder, markdown.revealing_cell
        )

    sections = _build_sections(tables)
    _write_document(tables.spark, document_folder, write_section, sections)
    metric_dfs = (
        _unpivot_metrics(section, txn[section.name])
        for section in sections
        if section.metrics
    )
    txn.replace("findings", reduce(DataFrame.union, metric_dfs))
    return txn.commit()


def _build_sections(tables: Tables) -> list[Section]:
    companies_df = tables["companies"]
    runs_df = tables["load_runs"]
    rejects_df = audit.filter_csv_entries(tables["staging_rejects"])
    fixes_df = audit.filter_csv_entries(tables["load_fixes"])
    return [
        Section(
            "totals",
            "The directory in figures",
            partial(
                analytics.directory_totals,
                companies_df,
                tables["cities"],
                tables["categories"],
            ),
            order=["companies"],
            metrics=["companies", "from_json", "from_csv", "cities", "categories"],
            summary=True,
        ),
        Section(
            "sources",
            "How the sources compare",
            partial(analytics.compare_sources, companies_df),
            order=["-companies", "source"],
            item="source",
            metrics=["companies", "mean_rating", "median_rating", "mean_reviews"],
            summary=True,
        ),
        Section(
            "runs",
            "What the loads of each source add up to",
            partial(audit.run_totals, runs_df),
            order=["source"],
            item="source",
            metrics=["rows_read", "rows_inserted", "rows_rejected"],
            summary=True,
        ),
        Section(
            "run_list",
            "The latest loads",
            partial(audit.run_history, runs_df),
            ["-position"],
        ),
        Section(
            "shared_sites",
            "Sites that several companies give",
            partial(analytics.shared_contact_parts, companies_df, "site_key"),
            order=["-companies", "site_key", "part"],
            item="if(part = 1, site_key, NULL)",
            metrics=["companies"],
        ),
        Section(
            "shared_phones",
            "Phones that several companies give",
            partial(analytics.shared_contact_parts, companies_df, "phone_norm"),
            order=["-companies", "phone_norm", "part"],
            item="if(part = 1, phone_norm, NULL)",
            metrics=["companies"],
        ),
        Section(
            "rated_without_reviews",
            "CSV companies with a rating but no reviews",
            partial(analytics.rated_without_reviews, companies_df),
            order=["id"],
            item="id",
            metrics=["rating"],
        ),
        Section(
            "rejects",
            "Why CSV records were quarantined",
            partial(audit.reject_reasons, rejects_df),
            order=["position"],
            item="reason_code",
            metrics=["row_count"],
            summary=True,
        ),
        Section(
            "reject_list",
            "The quarantined CSV records",
            partial(audit.reject_details, rejects_df),
            order=["source_file", "position"],
        ),
        Section(
            "fixes",
            "What was corrected in CSV records",
            partial(audit.fixes_by_code, fixes_df),
            order=["position"],
            item="fix_code || '/' || field",
            metrics=["cases"],
            summary=True,
        ),
        Section(
            "fixed_ids",
            "The companies that were corrected",
            partial(audit.fixed_id_parts, fixes_df),
            order=["fix_code", "field", "part"],
        ),
        Section(
            "fix_list",
            "The corrections",
            partial(audit.fix_details, fixes_df),
            ["position"],
        ),
    ]


def _build_document_sections(tables: Tables) -> list[Section]:
    """Build the sections of the plain document, without splitting id lists into parts."""
    sections = {
        section.name: replace(section, summary=False)
        for section in _build_sections(tables)
    }
    build_contacts = partial(analytics.shared_contacts, tables["companies"])
    build_fixed_ids = partial(
        audit.fixed_ids_by_code, audit.filter_csv_entries(tables["load_fixes"])
    )

    def make_list_section(
        base_name: str, name: str, columns: str, *sort_keys: str
    ) -> Section:
        return replace(
            sections[base_name],
            name=name,
            shown=columns.split(),
            order=[*sort_keys, "position"],
        )

    def make_contact_section(base_name: str, key: str) -> Section:
        return replace(
            sections[base_name],
            build=partial(build_contacts, key),
            order=["-companies", key],
        )

    reject_columns = "source_file row_no external_id reason_code reason"
    fix_order = ["-cases", "fix_code", "field"]
    return [
        replace(sections["totals"], summary=True),
        replace(sections["sources"], summary=True),
        replace(
            make_list_section(
                "run_list",
                "run_history",
                "source rows_read rows_inserted rows_rejected",
            ),
            title="The loads",
        ),
        make_contact_section("shared_sites", "site_key"),
        make_contact_section("shared_phones", "phone_norm"),
        sections["rated_without_reviews"],
        make_list_section(
            "rejects", "reject_reasons", "reason_code row_count sample_reason"
        ),
        make_list_section(
            "reject_list", "reject_details", reject_columns, "source_file"
        ),
        replace(
            sections["fixed_ids"],
            name="fixed_ids_by_code",
            build=build_fixed_ids,
            order=fix_order,
        ),
        make_list_section(
            "fix_list", "fix_details", "external_id field old_value new_value"
        ),
    ]


def _unpivot_metrics(section: Section, rows: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', CAST({name} AS DECIMAL(22, 3))" for name in section.metrics
    )
    return rows.selectExpr(
        f"'{section.name}' AS section",
        f"{section.item} AS item",
        f"stack({len(section.metrics)}, {stack_args}) AS (metric, value)",
    ).filter("item IS NOT NULL")


def _write_document(
    spark: SparkSession,
    folder: str,
    write: Callable[[Section], str],
    sections: Sequence[Section],
) -> None:
    rendered_sections = run_concurrently(
        spark, *(partial(write, section) for section in sections)
    )
    text = "\n\n".join(["# Data quality of the directory", *rendered_sections])
    Location(spark, f"{folder}/{DOCUMENT}").create_text(f"{text}\n")


def _render_section(
    section: Section, rows: DataFrame, folder: str, format_cell: markdown.CellFormat
) -> str:
    """Render a section for the index page. Detail tables go to separate files and are linked."""
    order = list(map(F.expr, section.order))
    if section.summary:
        return f"## {section.title}\n\n{markdown.render_small_table(rows, order, format_cell)}"
    parts = markdown.write_table(
        rows, order, folder, section.name, section.shown, format_cell
    )
    return f"## {section.title}\n\n{parts.described()}"


# Reference query in DuckDB SQL. The tests compare the report's findings against it.
QUALITY_REPORT_SQL = f"""
WITH sections(section, item, metrics, figures) AS (
    SELECT 'totals', 'all', ['companies', 'from_json', 'from_csv', 'cities', 'categories'],
           [companies, from_json, from_csv, cities, categories]::DECIMAL(22, 3)[]
    FROM ({DIRECTORY_TOTALS_SQL})
    UNION ALL
    SELECT 'sources', source, ['companies', 'mean_rating', 'median_rating', 'mean_reviews'],
           [companies, mean_rating, median_rating, mean_reviews]
    FROM ({COMPARE_SOURCES_SQL})
    UNION ALL
    SELECT 'runs', source, ['rows_read', 'rows_inserted', 'rows_rejected'],
           [sum(rows_read), sum(rows_inserted), sum(rows_rejected)]::DECIMAL(22, 3)[]
    FROM load_runs GROUP BY source
    UNION ALL
    SELECT 'shared_sites', site_key, ['companies'], [companies] FROM ({SHARED_SITES_SQL})
    UNION ALL
    SELECT 'shared_phones', phone_norm, ['companies'], [companies] FROM ({SHARED_PHONES_SQL})
    UNION ALL
    SELECT 'rated_without_reviews', id, ['rating'], [rating] FROM ({RATED_WITHOUT_REVIEWS_SQL})
    UNION ALL
    SELECT 'rejects', reason_code, ['row_count'], [row_count] FROM ({REJECT_REASONS_SQL})
    UNION ALL
    SELECT 'fixes', fix_code || '/' || field, ['cases'], [cases] FROM ({FIXED_IDS_BY_CODE_SQL})
)
SELECT section, item, unnest(metrics) AS metric, unnest(figures)::DECIMAL(22, 3) AS value
FROM sections
"""


def _lines_sql(section: str, query: str, order: str, cells: str) -> str:
    cell_exprs = (
        rf"coalesce(replace(translate({cell}::VARCHAR, chr(13) || chr(10), '  '), '|', '\|'), '—')"
        for cell in cells.split()
    )
    return f"""
    SELECT '{section}' AS section, row_number() OVER (ORDER BY {order}) AS position,
           '| ' || concat_ws(' | ', {", ".join(cell_exprs)}) || ' |' AS line
    FROM ({query}) AS listed
    """


_DOCUMENT_TABLES = {
    "run_history": (
        RUN_HISTORY_SQL,
        "listed.position",
        "source rows_read rows_inserted rows_rejected",
    ),
    "reject_reasons": (
        REJECT_REASONS_SQL,
        "listed.position",
        "reason_code row_count sample_reason",
    ),
    "reject_details": (
        REJECT_DETAILS_SQL,
        "source_file, listed.position",
        "source_file row_no external_id reason_code reason",
    ),
    "fix_details": (
        FIX_DETAILS_SQL,
        "listed.position",
        "external_id field old_value new_value",
    ),
    "shared_sites": (
        SHARED_SITES_SQL,
        "-companies, site_key",
        "site_key companies ids members",
    ),
    "shared_phones": (
        SHARED_PHONES_SQL,
        "-companies, phone_norm",
        "phone_norm companies ids members",
    ),
    "fixed_ids_by_code": (
        FIXED_IDS_BY_CODE_SQL,
        "-cases, fix_code, field",
        "fix_code field cases ids",
    ),
    "rated_without_reviews": (
        RATED_WITHOUT_REVIEWS_SQL,
        "id",
        "id name rating reviews_count",
    ),
}
PUBLISH_REPORT_DOCUMENT_SQL = "UNION ALL".join(
    _lines_sql(section, *table) for section, table in _DOCUMENT_TABLES.items()
)
