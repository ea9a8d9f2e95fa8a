"""Normalization and validation of URLs and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmroll.functions.text import empty_to_null

PHONE_DIGITS = 11

# Matches a scheme, a host and the start of an ASCII top-level domain.
URL_PATTERN = r"(?i)^https?://[^ /]+\.[a-z]{2}"


def repair_url_scheme(site: Column) -> Column:
    """Correct the misspelled schemes ``htp://`` and ``htps://``."""
    return (
        F.when(site.startswith("http"), site)
        .when(site.rlike("(?i)^htp://"), F.overlay(site, F.lit("http"), 1, len("htp")))
        .when(
            site.rlike("(?i)^htps://"), F.overlay(site, F.lit("https"), 1, len("htps"))
        )
        .otherwise(site)
    )


def is_url(site: Column) -> Column:
    """Check whether normalized text starts with an HTTP(S) URL."""
    return site.rlike(URL_PATTERN)


def site_key(site: Column) -> Column:
    """Return the match key for a site. Only case is normalized."""
    return F.lower(site)


def site_label(site: Column) -> Column:
    """Strip the URL scheme for display in listings."""
    return F.regexp_replace(site, "^https?://", "")


def phone_digits(phone: Column) -> Column:
    """Return the match key for a phone number: its ASCII digits, or null if there are none."""
    return empty_to_null(F.regexp_replace(phone, "[^0-9]+", ""))


def phone_warning(phone: Column, digits: Column) -> Column:
    """Return WRONG_LENGTH or HAS_LETTERS for an invalid phone, or null if valid or missing."""
    wrong_length = phone.isNotNull() & ~F.length(digits).eqNullSafe(PHONE_DIGITS)
    return F.when(wrong_length, "WRONG_LENGTH").when(
        phone.rlike("[a-zA-Zа-яА-Я]"), "HAS_LETTERS"
    )
