"""Regex patterns and column expressions for splitting CSV text into records and cells.

A quote opens a quoted field only at the start of a cell, so a quote inside a name does not affect
later parsing. A quoted field may contain any number of line breaks. A line that ends inside one is
continued only if the resulting record meets both conditions below, regardless of its length:

- The closing quote must be followed by a comma or a line ending.
- The record must either be *well-formed*, with every quote in a valid position, or have the same
  number of cells as the file's first line.

Otherwise the quote is treated as a literal character and its line is parsed as a separate record.
A well-formed file is therefore always parsed as written, and an unclosed quote never consumes the
following records, even if it could pair with the opening quote of a later one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = chr(0xFEFF)

_QUOTED = '(?:"(?>[^"]*)")'
_CELL = rf"{_QUOTED}*+(?>[^,\n]*)"
_WELL_FORMED_CELL = rf'(?>{_QUOTED}++|[^",\n]*)'
_IN_QUOTES = r'(?>[^"\n]*)(?:""(?>[^"\n]*))*+'

WELL_FORMED_RECORD = rf"(?:{_WELL_FORMED_CELL},)*+{_WELL_FORMED_CELL}\r?+"

# Patterns for a full line that opens, continues or closes a multiline quoted field.
OPENS_QUOTE = rf'(?:(?:"{_IN_QUOTES}"|(?!"))(?>[^,\n]*),)*+"{_IN_QUOTES}'
CONTINUES_QUOTE = rf'{_IN_QUOTES}(?:",{OPENS_QUOTE})?+'
CLOSES_QUOTE = rf'{_IN_QUOTES}"(?:,(?>[^\n]*)|\r)?+'


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether an entire line or record matches ``pattern``."""
    return text.rlike(rf"\A{pattern}\z")


def record_pattern(text: Column, allow_ragged_multiline: bool = True) -> Column:
    """Build the regex matching a record (group 1) and its line ending in a file's ``text``.

    If ``allow_ragged_multiline`` is false, even a well-formed record needs the expected cell count
    to span lines. Both checks fail at the first extra cell or misplaced quote, which avoids
    quadratic matching time on any input.
    """
    delimiter_count = F.size(split_cells(F.substring_index(text, "\n", 1))) - 1
    well_formed_branch = rf"{WELL_FORMED_RECORD}\n|" if allow_ragged_multiline else ""
    multiline_record = rf"{OPENS_QUOTE}\n(?:{CONTINUES_QUOTE}\n)*+{CLOSES_QUOTE}"
    return F.concat(
        F.lit(rf"((?={OPENS_QUOTE}\n)(?={well_formed_branch}(?:{_CELL},){{"),
        delimiter_count.cast("string"),
        F.lit(rf"}}+{_CELL}\n){multiline_record}|[^\n]*+)\n"),
    )


def split_cells(record: Column) -> Column:
    """Split a record into cells, keeping their quotes and dropping a trailing carriage return."""
    line = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_CELL}),"), 1)


def unquote(cell: Column) -> Column:
    """Strip the enclosing quotes from a quoted cell and unescape its doubled quotes."""
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    unescaped = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(is_quoted, unescaped).otherwise(cell)


def quote(value: Column) -> Column:
    """Format a value as a CSV cell, quoting it if needed. Null becomes an empty cell."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[",\r\n]'), quoted).otherwise(text)
