"""Company id validation and entity keys for matching companies across ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmroll.functions.text import empty_to_null, fold_case
from firmroll.functions.whitespace import WHITESPACE

ID_PATTERN = "c_[0-9]{6,}"

# Abbreviated Russian legal forms, which suppliers may or may not prefix to a name.
LEGAL_FORMS = ("ооо", "оао", "зао", "пао", "ао", "ип", "чп")

_SPACE = rf"(?: |(?![а-я])[{WHITESPACE}])"
_LEGAL_FORM = f"^{_SPACE}*+(?:{'|'.join(LEGAL_FORMS)}){_SPACE}"
_WORD = "[а-я]+|[0-9]+|[a-z]+"


def is_company_id(text: Column) -> Column:
    """Check whether the entire string is a well-formed company id."""
    return text.rlike(rf"^{ID_PATTERN}\z")


def words(text: Column) -> Column:
    """Case-fold and tokenize text into runs of Russian letters, Latin letters or digits."""
    return F.regexp_extract_all(fold_case(text), F.lit(_WORD), 0)


def compact(text: Column) -> Column:
    """Case-fold text and keep only letters and digits. Null becomes an empty string."""
    return F.coalesce(F.array_join(words(text), ""), F.lit(""))


def name_key(name: Column) -> Column:
    """Return the compacted name without its legal form prefix, or null if the result is empty."""
    tokens = F.regexp_extract_all(fold_case(name), F.lit(f"{_LEGAL_FORM}|({_WORD})"), 1)
    return empty_to_null(F.array_join(tokens, ""))


def entity_key(company_name_key: Column, city: Column, address: Column) -> Column:
    """Build the compact ``name|city|address`` key used to match a company across ids."""
    separator = F.lit("|")
    return F.concat(
        company_name_key, separator, compact(city), separator, compact(address)
    )
