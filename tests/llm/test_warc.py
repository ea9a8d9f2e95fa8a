"""Tests for WARC round trips, format compliance and recovery from corrupt records."""

import io
import random
from pathlib import Path

import pytest
import zstandard

from firmroll.llm import warc, warc_format
from tests.llm.corpora import prose

DICTIONARY = zstandard.train_dictionary(
    2048, [prose(n).encode() for n in range(200)], k=64, d=8
)


def record(block=b"hello", version="WARC/1.0", **overrides):
    """Build a raw WARC record independently of the code under test."""
    headers = {
        "WARC-Type": "resource",
        "warc-record-id": "<urn:x:1>",
        "WARC-Date": "2024-01-02T03:04:05Z",
        "WARC-Target-URI": "https://example.org/",
        "Note": "folded\r\n\tline",
        "Content-Length": len(block),
        **{name.replace("_", "-"): value for name, value in overrides.items()},
    }
    head = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"{version}\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def make_zstd_frame(content, dictionary=DICTIONARY, **options):
    encoder = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True, **options
    )
    return encoder.compress(content)


def make_skippable_frame(magic, content):
    return magic.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content


def read(spark, folder, files, **options):
    for name, content in files.items():
        (folder / f"{name}.warc.zst").write_bytes(content)
    rows = warc.read_archives(
        warc.list_archives(spark, str(folder)), **options
    ).collect()
    rows.sort(key=lambda row: row.offset)
    return {
        name: [row for row in rows if row.path.endswith(f"/{name}.warc.zst")]
        for name in files
    }


def test_pages_round_trip_exactly_across_multiple_archives(spark, tmp_path):
    pages = {n: f"<p>{prose(n if n % 3 else 0, 200, 'fr')}</p>" for n in range(600)}
    pages_df = spark.createDataFrame(
        [(n, f"https://example.org/{n}", html) for n, html in pages.items()],
        "page_id long, url string, html string",
    )
    folder = tmp_path / "an archive"
    manifest = warc.write_archives(
        pages_df, str(folder), archive_bytes=60_000
    ).collect()
    # Simulate an orphan file from a failed task, which is not listed in the manifest.
    (folder / "abandoned.warc.zst").write_bytes(make_zstd_frame(record()))
    records = warc.read_archives(warc.list_archives(spark, str(folder))).cache()
    resolved = warc.resolve_revisits(records).collect()

    assert (
        len(manifest) > 2
        and sum(row.records for row in manifest) == len(resolved) == 600
    )
    assert {row.target_uri: row.payload.decode() for row in resolved} == {
        f"https://example.org/{n}": html for n, html in pages.items()
    }
    assert sum(row.refers_to == "<urn:x-page:0>" for row in resolved) == 199
    orphans = warc.resolve_revisits(records.filter("record_type = 'revisit'"))
    assert {row.error for row in orphans.collect()} == {"DANGLING_REVISIT"}

    last = max(resolved, key=lambda row: row.offset)
    data = Path(last.path.removeprefix("file:")).read_bytes()
    assert data[:4] == bytes.fromhex("5d2a4d18")
    dictionary = zstandard.decompress(data[8 : 8 + int.from_bytes(data[4:8], "little")])
    decoder = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    assert last.record_id.encode() in decoder.decompress(
        data[last.offset :][: last.length]
    )


def test_reads_all_archive_layouts(spark, tmp_path):
    blocks = [
        b"",
        b"\0" * 400_000,
        random.Random(0).randbytes(300_000) + make_zstd_frame(record()),
    ]
    body = b"".join(make_zstd_frame(record(block)) for block in blocks)
    raw_dict = make_skippable_frame(0x184D2A5D, DICTIONARY.as_bytes())
    files = {
        "raw dictionary": raw_dict + body,
        "packed dictionary": make_skippable_frame(
            0x184D2A5D, make_zstd_frame(DICTIONARY.as_bytes(), None)
        )
        + body,
        "extension": raw_dict
        + make_skippable_frame(0x184D2A50, b"index")
        + body
        + make_skippable_frame(0x184D2A5F, b""),
        "plain": b"".join(
            make_zstd_frame(record(block), None, write_content_size=False)
            for block in blocks
        ),
    }
    for rows in read(spark, tmp_path, files).values():
        assert [(row.error, row.payload) for row in rows] == [
            (None, block) for block in blocks
        ]
        assert rows[0].headers["note"] == "folded line"


def test_reports_corruption_without_losing_valid_records(spark, tmp_path):
    # Synthetic records, deliberately corrupted.
    valid = make_zstd_frame(record(prose(1).encode()))
    dict_frame = make_skippable_frame(0x184D2A5D, DICTIONARY.as_bytes())
    corrupt = {
        "BAD_VERSION": make_zstd_frame(record(version="HTTP/1.1")),
        "BAD_HEADER": make_zstd_frame(record(Note="one\r\nline without a name")),
        "MISSING_HEADER": make_zstd_frame(record(WARC_Target_URI=None)),
        "BAD_DATE": make_zstd_frame(record(WARC_Date="yesterday")),
        "BAD_LENGTH": make_zstd_frame(record(Content_Length=4)),
        "BAD_LENGTH two records": make_zstd_frame(record() + record()),
        "BAD_BLOCK_DIGEST": make_zstd_frame(record(WARC_Block_Digest="sha1:AAAA")),
        "BAD_PAYLOAD_DIGEST": make_zstd_frame(record(WARC_Payload_Digest="sha256:00")),
        "BAD_FRAME checksum": valid[:-1] + bytes([valid[-1] ^ 1]),
        "BAD_FRAME junk": b"junk" * 50_000,
        "TOO_LARGE": make_zstd_frame(record(b"a" * 200_000)),
    }
    files = {
        name: dict_frame + valid + frame + valid for name, frame in corrupt.items()
    }
    expected = {name: [None, name.split()[0], None] for name in corrupt}
    files.update(
        cut=dict_frame + valid + valid[:-9],
        lost=valid,
        broken=dict_frame[:-5],
        empty=b"",
    )
    expected.update(cut=[None, "TRUNCATED"], lost=["BAD_FRAME"])
    expected.update(broken=["BAD_DICTIONARY"], empty=[])
    actual = read(spark, tmp_path, files, most_record_bytes=100_000)
    assert {
        name: [row.error for row in rows] for name, rows in actual.items()
    } == expected


def make_edge_case_archives():
    """Build synthetic archives with edge cases for a reader whose split starts mid-file."""
    rng = random.Random(0)
    dict_frame = make_skippable_frame(
        0x184D2A5D, make_zstd_frame(DICTIONARY.as_bytes(), None)
    )
    other_dict = zstandard.train_dictionary(
        1024, [prose(n).encode() for n in range(99)], k=64, d=8
    )

    def frames(count, dictionary=DICTIONARY):
        blocks = (rng.randbytes(rng.randrange(9000)) for _ in range(count))
        return b"".join(make_zstd_frame(record(block), dictionary) for block in blocks)

    return {
        "sound": dict_frame + frames(150),
        "nested": dict_frame
        + frames(40)
        + make_zstd_frame(record(frames(90, None)))
        + frames(40),
        "damaged": dict_frame
        + frames(60)[:-7]
        + frames(60)
        + b"junk" * 40_000
        + frames(60)[:-7],
        "joined": dict_frame
        + frames(60)
        + make_skippable_frame(0x184D2A5D, other_dict.as_bytes())
        + frames(60, other_dict),
        "twice": (dict_frame + frames(50)) * 2,
    }


@pytest.mark.parametrize("split_bytes", [4_099, 70_000, 300_000])
def test_splits_cover_every_frame_exactly_once(split_bytes):
    for name, content in make_edge_case_archives().items():
        reader = warc_format.ArchiveReader(io.BytesIO(content), 1 << 30)
        offsets = range(0, len(content), split_bytes)
        splits = [list(reader.read_split(offset, split_bytes)) for offset in offsets]
        assert sum(splits, []) == list(reader.read_split(0, len(content))), name
        if name == "sound":
            assert (
                max(sum(frame.length for frame in split) for split in splits)
                < split_bytes + 10_000
            )


def test_split_read_matches_whole_file_read(spark, tmp_path):
    files = make_edge_case_archives()
    expected = read(spark, tmp_path, files)
    assert [len(expected[name]) for name in ("sound", "nested", "joined")] == [
        150,
        81,
        120,
    ]
    assert read(spark, tmp_path, files, split_bytes=200_000) == expected


@pytest.mark.parametrize(("least", "revisits"), [(0, 2), (3, 1), (4, 0)])
def test_payloads_below_minimum_size_are_not_deduplicated(
    spark, tmp_path, least, revisits
):
    rows = [(n, None, html) for n, html in enumerate(["", None, "abc", "abc"])]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = warc.read_archives(warc.write_archives(pages_df, str(tmp_path), least))
    assert records.filter("record_type = 'revisit'").count() == revisits
