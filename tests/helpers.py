"""Helpers to build test tables and compare results. All companies and contacts are fictitious."""

import json
import os
from collections import Counter
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from firmroll.schemas import TABLES

EPOCH = datetime(2026, 1, 1, tzinfo=UTC)


def sample_folder(scale):
    """Return the sample data folder for a scale factor such as ``sf0.001``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(hours):
    return EPOCH + timedelta(hours=hours)


def misread(text):
    """Produce mojibake by decoding the text's UTF-8 bytes as Windows-1251."""
    return text.encode().decode("cp1251", errors="replace")


def company(number, **values):
    row = {
        "id": f"c_{number:06d}",
        "name": f"ООО «Фирма {number}»",
        "reviews_count": 0,
        "source": "json_pages",
        "created_at": at(-9000),
        "updated_at": at(-9000),
        **values,
    }
    return {
        **row,
        "rating": None if row.get("rating") is None else Decimal(row["rating"]),
    }


def record(number, **values):
    return {"id": f"c_{number:06d}", "name": f"ООО «Фирма {number}»", **values}


def feed(records, source_file="feed.csv"):
    """Return the records as consecutive rows of one feed file, received an hour apart."""
    return [
        {"source_file": source_file, "row_no": row_no, "received_at": at(row_no), **row}
        for row_no, row in enumerate(records, 2)
    ]


def page(name, items, hours=0, **extra_fields):
    body = json.dumps({**extra_fields, "items": items}, ensure_ascii=False)
    return {"file_name": name, "fetched_at": at(hours), "body": body}


def arrow_table(name, rows):
    schema = pq.read_schema(f"{sample_folder('sf0.001')}/{name}.parquet")
    return pa.Table.from_pylist(
        rows, pa.schema([field.with_nullable(True) for field in schema])
    )


def make_dataframe(spark, name, rows):
    """Create a DataFrame with the named table's schema, filling missing fields with null."""
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(folder, **tables):
    """Write all tables as Parquet and return the folder's path. Omitted tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def write_files(folder, files):
    """Write ``{name: text}`` as files and return the folder's path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        Path(folder, name).write_bytes(text.encode())
    return str(folder)


def to_comparable_rows(result):
    """Convert a DataFrame, Arrow table or Python rows to hashable tuples, rounding floats."""

    def normalize(value):
        if isinstance(value, dict):
            value = list(value.values())
        if isinstance(value, list | tuple):
            return tuple(map(normalize, value))
        return round(value, 9) if isinstance(value, float) else value

    if isinstance(result, DataFrame):
        result = result.toArrow()
    return [
        normalize(row)
        for row in (result.to_pylist() if isinstance(result, pa.Table) else result)
    ]


def assert_same_rows(actual, expected):
    actual = Counter(to_comparable_rows(actual))
    expected = Counter(to_comparable_rows(expected))
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, (
        f"{len(extra)} surplus rows such as {sorted(extra, key=repr)[:3]}\n"
        f"{len(missing)} missing rows such as {sorted(missing, key=repr)[:3]}"
    )
