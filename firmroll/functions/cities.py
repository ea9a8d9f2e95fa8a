"""City name normalization and aliases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a leading street, avenue or lane abbreviation, or a house or office number anywhere.
ADDRESS_PATTERN = r"(?iu)^(?:ул|пр|пер)\.|(?:д\.|офис) ?[0-9]"

# Cities seeded into a new store, as canonical name -> additional aliases.
SEED_CITIES = {
    "Москва": ("moscow", "мск"),
    "Санкт-Петербург": ("санкатпетербург", "spb", "saintpetersburg", "питер"),
    "Новосибирск": (),
    "Екатеринбург": (),
    "Краснодар": (),
    "Нижний Новгород": (),
    "Казань": (),
    "Ростов-на-Дону": (),
    "Уфа": (),
    "Воронеж": (),
    "Челябинск": (),
    "Пермь": (),
    "Самара": (),
    "Волгоград": (),
    "Тюмень": (),
    "Сочи": (),
    "Омск": (),
    "Тула": (),
    "Калуга": (),
    "Ярославль": (),
    "Красноярск": (),
    "Саратов": (),
}


def city_key(text: Column) -> Column:
    """Map normalized text to its ``city_aliases`` key: lowercase, е for ё, no spaces or dashes."""
    return F.translate(F.lower(text), "ё -‑–—", "е")


def looks_like_address(text: Column) -> Column:
    """Check whether normalized text looks like a street address, e.g. due to shifted columns."""
    has_dot_or_digit = text.contains(".") | text.rlike("[0-9]")
    return has_dot_or_digit & text.rlike(ADDRESS_PATTERN)
