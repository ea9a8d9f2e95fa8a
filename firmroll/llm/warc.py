"""Read and write WARC archives compressed with Zstandard and a shared dictionary.

Large archives are read in parallel. Each task streams one split and holds only one batch of records
in memory. Executors open files through Arrow, which supports local mounts, HDFS, S3 and GCS.
"""

from __future__ import annotations

import io
import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmroll.llm import warc_format
from firmroll.llm.corpus import deduplicate_by_id, with_group_aggregates
from firmroll.llm.words import slice_batches
from firmroll.operators.skew import splittable
from firmroll.runtime import materialize
from firmroll.sources.filesystem import Location

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "error": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
PAGE_URN = "urn:x-page:"

_SPLIT_SCHEMA = pa.schema({"path": pa.string(), "cut": pa.int64()})
_MANIFEST = "manifest.parquet"
_BATCH_BYTES = 4 << 20
_DICTIONARY_BYTES = 32 << 10
_DICTIONARY_SAMPLE_BYTES = 2 << 20
_COMPRESSION_LEVEL = 3


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive ``path`` in the folder's manifest, or every ``.warc.zst`` if it has none."""
    if Location(spark, f"{folder}/{_MANIFEST}").exists():
        return spark.read.parquet(f"{folder}/{_MANIFEST}").select("path")
    reader = spark.read.format("binaryFile")
    return reader.load(
        folder, pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    ).select("path")


def read_archives(
    archives: DataFrame,
    payloads: bool = True,
    most_record_bytes: int = 1 << 30,
    split_bytes: int = 128 << 20,
) -> DataFrame:
    """Read the files in ``path`` into one row per record, with its ``offset`` and ``length``.

    A valid record has ``record_id``, ``record_type``, ``target_uri``, ``refers_to``, all
    ``headers`` keyed by lowercase name, and its ``payload`` (without HTTP headers; null unless
    ``payloads`` is set) with ``payload_bytes`` and ``payload_digest``. Checksums, required headers,
    lengths and digests are validated. Nothing is skipped silently: a corrupt byte range, or a
    record larger than ``most_record_bytes``, produces a row with an ``error`` code, and reading
    resumes at the next frame. Each task reads about ``split_bytes`` of a file; the split size does
    not affect the result. Empty files and null paths produce no rows, and paths are deduplicated.
    """

    def plan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with _open(path) as file:
                offsets = range(0, file.seek(0, io.SEEK_END), split_bytes)
            yield pa.record_batch(
                {"path": [path] * len(offsets), "cut": offsets}, _SPLIT_SCHEMA
            )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            path, rows, buffered_bytes = split["path"], [], 0
            with _open(path) as file:
                reader = warc_format.ArchiveReader(file, most_record_bytes)
                for frame in reader.read_split(split["cut"], split_bytes):
                    rows.append({"path": path, **_parse_frame(frame, payloads)})
                    buffered_bytes += len(frame.content or path)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    paths = archives.select("path").dropna().distinct()
    splits = materialize(
        paths.mapInArrow(plan_splits, from_arrow_schema(_SPLIT_SCHEMA))
    )
    partitioned_splits = splits.repartitionByRange(
        max(splits.count(), 1), "path", "cut"
    )
    return partitioned_splits.mapInArrow(
        read_splits, from_arrow_schema(RECORD_SCHEMA)
    ).selectExpr(
        "*",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-type'] AS record_type",
        "headers['warc-target-uri'] AS target_uri",
        "headers['warc-refers-to'] AS refers_to",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload, size and digest from the record it refers to.

    A revisit whose original is missing or declares a different digest gets the error
    ``DANGLING_REVISIT``. ``records`` is scanned three times, so materialize it first.
    """
    payload_columns = ["payload", "payload_bytes", "payload_digest"]
    is_revisit = F.expr("record_type <=> 'revisit'")
    originals = records.where(~is_revisit).select(
        F.col("record_id").alias("refers_to"),
        F.expr("headers['warc-payload-digest'] AS stated"),
        *payload_columns,
    )
    revisits = (
        records.where(is_revisit)
        .drop(*payload_columns)
        .withColumn("stated", F.expr("headers['warc-payload-digest']"))
        .join(
            splittable(originals.dropDuplicates(["refers_to"])),
            ["refers_to", "stated"],
            "left",
        )
        .withColumn(
            "error", F.expr("if(payload_bytes IS NULL, 'DANGLING_REVISIT', NULL)")
        )
    )
    return records.where(~is_revisit).unionByName(revisits.drop("stated"))


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in a new folder; return ``path`` and ``records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is
    written as a response and the rest as revisits of it. A null ``html`` becomes an empty payload,
    and a page without a ``url`` is addressed by its id. Null ids, duplicate rows, extra columns and
    empty tables are handled as elsewhere in :mod:`firmroll.llm`. The manifest lists only files from
    successful tasks, so orphaned files from a lost executor are never read.
    """
    spark = pages.sparkSession
    target = Location(spark, folder)
    target.make_folder()
    uri = target.uri
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages = pages.selectExpr("page_id", "url", "binary(coalesce(html, '')) AS text")
    pages = deduplicate_by_id(pages, "page_id")
    digests = materialize(
        pages.where(F.octet_length("text") >= min_revisit_bytes).selectExpr(
            "page_id", "unhex(sha2(text, 256)) AS digest"
        )
    )
    duplicates = with_group_aggregates(
        digests, ["digest"], "min(page_id) AS original", "count(*) AS n", having="n > 1"
    )
    revisits = duplicates.where("page_id <> original").select("page_id", "original")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(page, date)
            for batch in slice_batches(batches)
            for page in batch.to_pylist()
        )
        while sample := _take_sample(
            records, min(_DICTIONARY_SAMPLE_BYTES, archive_bytes)
        ):
            path = f"{uri}/{uuid.uuid4().hex}.warc.zst"
            record_count = _write_archive(path, sample, records, archive_bytes)
            yield pa.record_batch({"path": [path], "records": [record_count]})

    annotated_pages = pages.join(revisits, "page_id", "left")
    manifest_path = f"{folder}/{_MANIFEST}"
    annotated_pages.mapInArrow(write_files, "path string, records long").write.parquet(
        manifest_path
    )
    return spark.read.parquet(manifest_path)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    uri = re.sub("^s3a:", "s3:", f"file:{uri}" if uri.startswith("/") else uri)
    return fs.FileSystem.from_uri(quote(uri, "/:@"))


def _open(uri: str) -> io.BufferedReader:
    filesystem, fs_path = _resolve_uri(uri)
    return io.BufferedReader(filesystem.open_input_file(fs_path), _BATCH_BYTES)


def _parse_frame(frame: warc_format.Frame, payloads: bool) -> dict:
    byte_range = {"offset": frame.offset, "length": frame.length}
    if frame.error:
        return {**byte_range, "error": frame.error}
    try:
        headers, payload = warc_format.parse_record(frame.content)
    except warc_format.CorruptArchiveError as exc:
        return {**byte_range, "error": exc.args[0]}
    return {
        **byte_range,
        "headers": headers,
        "payload": payload if payloads else None,
        "payload_bytes": len(payload),
        "payload_digest": warc_format.sha1_base32(payload),
    }


def _format_page_record(page: dict, date: str) -> bytes:
    payload = page["text"]
    urn = f"{PAGE_URN}{page['page_id']}"
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or urn, string.punctuation),
        "WARC-Payload-Digest": f"sha1:{warc_format.sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"] is None:
        return warc_format.format_record(headers, http_headers + payload)
    headers["WARC-Type"] = "revisit"
    headers["WARC-Profile"] = (
        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    )
    headers["WARC-Refers-To"] = f"<{PAGE_URN}{page['original']}>"
    return warc_format.format_record(headers, http_headers)


def _take_sample(records: Iterator[bytes], byte_budget: int) -> list[bytes]:
    sample = []
    while byte_budget > 0 and (record := next(records, None)):
        sample.append(record)
        byte_budget -= len(record)
    return sample


def _write_archive(
    path: str, sample: list[bytes], records: Iterator[bytes], target_bytes: int
) -> int:
    """Write one archive and return its record count.

    Write a dictionary trained on ``sample``, the sample itself, and then ``records`` until the file
    reaches about ``target_bytes``.
    """
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, sample, k=256, d=8)
    except zstandard.ZstdError:
        # Training fails with too few records, and the format does not require a dictionary.
        dictionary = None
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dictionary, write_checksum=True
    )
    filesystem, fs_path = _resolve_uri(path)
    with filesystem.open_output_stream(
        fs_path, compression=None, buffer_size=_BATCH_BYTES
    ) as archive:
        if dictionary:
            archive.write(warc_format.build_dictionary_frame(dictionary.as_bytes()))
        archive.write(b"".join(map(compressor.compress, sample)))
        record_count = len(sample)
        while archive.tell() < target_bytes and (record := next(records, None)):
            archive.write(compressor.compress(record))
            record_count += 1
    return record_count
