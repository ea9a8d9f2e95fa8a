"""Repair mojibake caused by decoding UTF-8 bytes as Windows-1251.

Spark cannot encode to Windows-1251, but it can encode to Latin-1, where each code point equals
its byte value. Translating between the two code pages before encoding therefore recovers the
original bytes using only built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmroll.functions.whitespace import WHITESPACE

# Characters typical of Cyrillic mojibake. Text without any of them is left unchanged.
MOJIBAKE_MARKERS = "РСВЂ‚ѓ„…†‡‰‹Ќўµ»є°"

# Mojibake always starts with optional ASCII, a UTF-8 lead byte (decoded as В to ф) and a
# continuation byte (never ASCII or А to я). Valid Russian fails to match at its second letter.
MOJIBAKE_START_PATTERN = r"(?>\p{ASCII}*)[В-ф](?![А-я]|\p{ASCII}|\z)"

_RUSSIAN_LETTERS = "".join(map(chr, range(ord("А"), ord("я") + 1))) + "Ёё"

# Byte 0x98 is undefined in Windows-1251; decoders emit U+FFFD or U+0098 for it.
_HIGH_CHARACTERS = bytes(range(0x80, 0x100)).decode("cp1251", errors="replace") + "\x98"
_HIGH_BYTES = bytes(range(0x80, 0x100)).decode("latin-1") + "\x98"

_MOJIBAKE_CANDIDATE_PATTERN = (
    rf"(?s)^(?={MOJIBAKE_START_PATTERN}).*?[{MOJIBAKE_MARKERS}]"
)


def decode_misread(text: Column) -> Column:
    """Encode text as Windows-1251 and decode it as strict UTF-8, returning null on failure."""
    unmapped_chars = F.translate(text, _HIGH_CHARACTERS, "")
    encodable = text.rlike(_MOJIBAKE_CANDIDATE_PATTERN) & unmapped_chars.rlike(
        r"^\p{ASCII}*\z"
    )
    original_bytes = F.encode(
        F.translate(text, _HIGH_CHARACTERS, _HIGH_BYTES), "ISO-8859-1"
    )
    return F.when(encodable, F.try_validate_utf8(original_bytes.cast("string")))


def cyrillic_ratio(text: Column) -> Column:
    """Return the ratio of Russian letters to non-whitespace characters, or 0 if there are none."""
    letter_count = F.length(text) - F.length(F.translate(text, _RUSSIAN_LETTERS, ""))
    return letter_count / F.greatest(
        F.length(F.translate(text, WHITESPACE, "")), F.lit(1)
    )


def more_cyrillic(text: Column, decoded: Column) -> Column:
    """Return ``decoded`` if it has a strictly higher Cyrillic ratio, otherwise ``text``."""
    is_improved = decoded.isNotNull() & (cyrillic_ratio(decoded) > cyrillic_ratio(text))
    return F.when(is_improved, decoded).otherwise(text)


def repair_mojibake(text: Column) -> Column:
    """Reverse one incorrect decoding of the whole string, leaving valid text unchanged."""
    return more_cyrillic(text, decode_misread(text))
