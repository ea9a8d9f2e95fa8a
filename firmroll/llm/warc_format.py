"""Read and write WARC records (ISO 28500) and their enclosing Zstandard frames (RFC 8878).

A ``.warc.zst`` file may start with a skippable frame containing an optionally compressed
dictionary. Each remaining frame contains one record, compressed with that dictionary.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

# Magic numbers, in on-disk byte order.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_FRAME_MAGIC = b"\x5d\x2a\x4d\x18"
_SKIPPABLE_MAGIC = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_TYPES_WITH_TARGET_URI = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_HEADER_LINE = re.compile(r"([!-9;-~]+):(.*)")
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_BLANK_LINE = b"\r\n\r\n"
_MAX_FRAME_HEADER_BYTES = 18
_MAX_BLOCK_BYTES = 128 << 10
_MAX_DICTIONARY_BYTES = 32 << 20
_SEARCH_BYTES = 1 << 16


class CorruptArchiveError(Exception):
    """Raised when part of an archive is malformed. The argument is the error code."""


@dataclass(frozen=True)
class Frame:
    """A byte range of an archive, with either its decompressed ``content`` or an ``error`` code."""

    offset: int
    length: int
    content: bytes | None = None
    error: str | None = None


def sha1_base32(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, as used in web archives."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding the length and digest of ``block`` to its headers."""
    digest = f"sha1:{sha1_base32(block)}"
    headers = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [_VERSIONS[-1], *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the compressed dictionary at the start of an archive."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return DICTIONARY_FRAME_MAGIC + len(compressed).to_bytes(4, "little") + compressed


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its headers, keyed by lowercase name, and its payload.

    Raises :class:`CorruptArchiveError` if the record fails validation.
    """
    header_bytes, separator, rest = content.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if version not in _VERSIONS:
        raise CorruptArchiveError("BAD_VERSION")
    fields = [_HEADER_LINE.fullmatch(line) for line in lines]
    if not separator or not all(fields):
        raise CorruptArchiveError("BAD_HEADER")
    headers = {field[1].lower(): field[2].strip() for field in fields}
    needs_target = headers.get("warc-type") in _TYPES_WITH_TARGET_URI
    if not all(
        map(headers.get, _MANDATORY_HEADERS + ("warc-target-uri",) * needs_target)
    ):
        raise CorruptArchiveError("MISSING_HEADER")
    if not _DATE.fullmatch(headers["warc-date"]):
        raise CorruptArchiveError("BAD_DATE")
    block = rest[: -len(_BLANK_LINE)]
    declared_length = headers["content-length"].lstrip("0") or "0"
    if not rest.endswith(_BLANK_LINE) or declared_length != str(len(block)):
        raise CorruptArchiveError("BAD_LENGTH")
    if not _digest_matches(block, headers.get("warc-block-digest", "")):
        raise CorruptArchiveError("BAD_BLOCK_DIGEST")

    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    # Truncated, segmented and revisit records declare the digest of the full payload but contain
    # only part of it, or none, so the digest cannot be verified.
    is_fragment = "warc-truncated" in headers or "warc-segment-number" in headers
    is_incomplete = is_fragment or headers["warc-type"] == "revisit"
    if not is_incomplete and not _digest_matches(
        payload, headers.get("warc-payload-digest", "")
    ):
        raise CorruptArchiveError("BAD_PAYLOAD_DIGEST")
    return headers, payload


class ArchiveReader:
    """Reader for a seekable archive that lets multiple tasks each read one split."""

    def __init__(self, file: BinaryIO, most_record_bytes: int) -> None:
        self._file = file
        self._most_bytes = most_record_bytes
        self._size = file.seek(0, io.SEEK_END)
        self._decoder = zstandard.ZstdDecompressor()
        file.seek(0)
        # A corrupt dictionary is reported only once, by the first split.
        with suppress(CorruptArchiveError):
            if file.read(4) == DICTIONARY_FRAME_MAGIC:
                self._decoder = _load_dictionary(file)

    def read_split(self, split_offset: int, split_bytes: int) -> Iterator[Frame]:
        """Yield the frames of the split at ``split_offset``, a multiple of ``split_bytes``.

        A split runs from its first verified frame boundary to that of a later split, and is empty
        if it has none. Adjacent splits locate their shared boundary with the same search, so each
        frame is read exactly once.
        """
        start = self._sure_frame(split_offset, split_bytes) if split_offset else 0
        if start is None:
            return
        next_offsets = range(split_offset + split_bytes, self._size, split_bytes)
        boundaries = (self._sure_frame(offset, split_bytes) for offset in next_offsets)
        yield from self._frames(start, next(filter(None, boundaries), self._size))

    def _sure_frame(self, split_offset: int, split_bytes: int) -> int | None:
        """Return the offset of the first verified frame boundary in a split, or ``None``.

        A boundary is verified if consecutive records follow it for more than one block or up to
        EOF. This rules out frames of a nested archive stored verbatim in a payload: those are
        interrupted by the enclosing block headers and never reach EOF.
        """
        split_end = min(split_offset + split_bytes, self._size)
        start = _find_next_frame(self._file, split_offset, split_end)
        while start < split_end:
            for frame in self._frames(start, self._size):
                if frame.error or not frame.content.startswith(b"WARC/"):
                    start = _find_next_frame(
                        self._file, frame.offset + frame.length, split_end
                    )
                    break
                if frame.offset - start > _MAX_BLOCK_BYTES:
                    return start
            else:
                return start
        return None

    def _frames(self, offset: int, end: int) -> Iterator[Frame]:
        """Decode frames sequentially. On corruption, yield an error and resume at the next frame."""
        file, decompressor = self._file, self._decoder
        file.seek(offset)
        while offset < end:
            magic = file.read(4)
            try:
                if magic == FRAME_MAGIC:
                    frame = _read_frame(file, offset, self._most_bytes)
                    yield Frame(
                        offset,
                        len(frame),
                        _decompress_frame(decompressor, frame, self._most_bytes),
                    )
                elif magic == DICTIONARY_FRAME_MAGIC:
                    decompressor = _load_dictionary(file)
                elif _SKIPPABLE_MAGIC.fullmatch(magic):
                    _read_skippable_frame(file, self._most_bytes)
                else:
                    raise CorruptArchiveError("BAD_FRAME")
            except (CorruptArchiveError, zstandard.ZstdError) as exc:
                file.seek(_find_next_frame(file, offset + 1, end))
                error = (
                    exc.args[0] if isinstance(exc, CorruptArchiveError) else "BAD_FRAME"
                )
                yield Frame(offset, file.tell() - offset, error=error)
            offset = file.tell()
        if offset > end:
            raise ValueError(
                f"a frame hides records at byte {end}; read the archive as one split"
            )


def _digest_matches(data: bytes, declared_digest: str) -> bool:
    """Verify ``data`` against a base32 or hex digest. Missing or unsupported digests pass."""
    algorithm, _, value = declared_digest.upper().partition(":")
    if algorithm not in ("MD5", "SHA1", "SHA256", "SHA512"):
        return True
    digest = hashlib.new(algorithm.lower(), data).digest()
    encoded_digests = (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )
    return value.rstrip("=") in encoded_digests


def _read_exact(archive: BinaryIO, size: int) -> bytes:
    data = archive.read(size)
    if len(data) < size:
        raise CorruptArchiveError("TRUNCATED")
    return data


def _read_skippable_frame(archive: BinaryIO, max_bytes: int) -> bytes:
    size = int.from_bytes(_read_exact(archive, 4), "little")
    if size > max_bytes:
        raise CorruptArchiveError("TOO_LARGE")
    return _read_exact(archive, size)


def _load_dictionary(archive: BinaryIO) -> zstandard.ZstdDecompressor:
    try:
        data = _read_skippable_frame(archive, _MAX_DICTIONARY_BYTES)
        if data.startswith(FRAME_MAGIC):
            data = _decompress_frame(
                zstandard.ZstdDecompressor(), data, _MAX_DICTIONARY_BYTES
            )
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(data))
    except (CorruptArchiveError, zstandard.ZstdError) as exc:
        raise CorruptArchiveError("BAD_DICTIONARY") from exc


def _read_frame(archive: BinaryIO, offset: int, max_bytes: int) -> bytes:
    """Read the compressed frame at ``offset``, parsing its block headers to find the end."""
    prefix = FRAME_MAGIC + archive.read(_MAX_FRAME_HEADER_BYTES)
    has_checksum = zstandard.get_frame_parameters(prefix).has_checksum
    archive.seek(offset)
    frame = bytearray(_read_exact(archive, zstandard.frame_header_size(prefix)))
    is_last = False
    while not is_last:
        frame += _read_exact(archive, 3)
        header = int.from_bytes(frame[-3:], "little")
        is_last = header & 1
        is_rle_block = header >> 1 & 3 == 1
        frame += _read_exact(archive, 1 if is_rle_block else header >> 3)
        if len(frame) > 2 * max_bytes:
            raise CorruptArchiveError("TOO_LARGE")
    return bytes(frame + _read_exact(archive, 4 * has_checksum))


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise CorruptArchiveError("TOO_LARGE")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _find_next_frame(archive: BinaryIO, start: int, end: int) -> int:
    """Return the offset of the next frame magic number, or ``end`` if none starts before it."""
    for position in range(start, end, _SEARCH_BYTES - len(FRAME_MAGIC)):
        archive.seek(position)
        if (index := archive.read(_SEARCH_BYTES).find(FRAME_MAGIC)) >= 0:
            return min(position + index, end)
    return end
