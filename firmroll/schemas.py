"""Table names and schemas for the company directory."""

JSON_SOURCE = "json_pages"
CSV_SOURCE = "review_csv"
FEED_SOURCE = "feed"

# Fields of an input record, in the column order expected in a CSV export.
RECORD_FIELDS = (
    "id",
    "name",
    "category",
    "city",
    "address",
    "rating",
    "reviews_count",
    "site",
    "phone",
)
VALUE_FIELDS = RECORD_FIELDS[1:]

# Composite key that uniquely identifies and orders the records in a delivery.
POSITION_COLUMNS = ("source_file", "row_no")

# Company field -> dimension table.
DIMENSIONS = {"city": "cities", "category": "categories"}

# Tables modified by a load. They are committed together atomically.
LOADED_TABLES = (
    "companies",
    "cities",
    "categories",
    "staging_rejects",
    "load_fixes",
    "load_runs",
)

# Reason codes for quarantined records and fix codes for corrected values.
REJECT_CODES = (
    "EMPTY_ROW",
    "MISSING_ID",
    "BAD_ID",
    "MISSING_NAME",
    "COLUMN_SHIFT",
    "BAD_RATING",
    "BAD_REVIEWS_COUNT",
    "DUPLICATE_ID_IN_SOURCE",
    "DUPLICATE_ID_IN_FILE",
    "ALREADY_IN_DB",
    "DUPLICATE_COMPANY",
)
FIX_CODES = (
    "MOJIBAKE_FIXED",
    "WHITESPACE_TRIMMED",
    "CITY_CANONICALIZED",
    "DECIMAL_COMMA_FIXED",
    "SITE_SCHEME_FIXED",
    "PLACEHOLDER_TO_NULL",
)

TABLES = {
    "companies": (
        "id string, name string, category_id bigint, city_id bigint, address string, "
        "rating decimal(2,1), reviews_count int, site string, phone string, source string, "
        "source_file string, created_at timestamp, updated_at timestamp"
    ),
    "cities": "id bigint, name string",
    "categories": "id bigint, name string",
    "city_aliases": "alias_key string, city_name string",
    "staging_rejects": (
        "id bigint, source_file string, row_no int, external_id string, reason_code string, "
        "reason string, raw string, created_at timestamp"
    ),
    "load_fixes": (
        "id bigint, source_file string, external_id string, field string, fix_code string, "
        "old_value string, new_value string, created_at timestamp"
    ),
    "load_runs": (
        "id bigint, source string, started_at timestamp, finished_at timestamp, rows_read int, "
        "rows_inserted int, rows_updated int, rows_rejected int, notes string"
    ),
    "page_files": "file_name string, fetched_at timestamp, body string",
    "csv_files": "file_name string, received_at timestamp, body string",
    "export_rows": (
        "source_file string, row_no int, id string, name string, category string, city string, "
        "address string, rating string, reviews_count string, site string, phone string, "
        "exported_at timestamp, received_at timestamp"
    ),
    "search_requests": (
        "request_id bigint, requested_at timestamp, q string, city string, category string, "
        "page string, per_page string"
    ),
    "pair_reviews": (
        "review_id bigint, left_id string, right_id string, same_company boolean, "
        "queued_at timestamp"
    ),
}
