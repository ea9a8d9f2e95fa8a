"""Test the cleaning rules on fixed examples and against the reference on generated values.

All texts are synthetic, and any mojibake is intentional.
"""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from firmroll.functions.numbers import rounded_ratio
from firmroll.functions.text import is_normalized, ngrams, normalize
from firmroll.operators import cleaning
from firmroll.plans.staging import default_city_aliases
from firmroll.schemas import RECORD_FIELDS
from tests.brute_force import records as brute_force
from tests.helpers import assert_same_rows, feed, make_dataframe, misread, record

NBSP = chr(0xA0)
CLEAN_TEXTS = [
    "Ростов-на-Дону",
    "Рекламное агентство",
    "АО «Сфера»",
    "IT-интегратор",
    "Moscow",
    "В°",
]

# (field, raw value, cleaned value, fix codes, first error)
EXAMPLES = [
    *(("name", text, text, [], None) for text in CLEAN_TEXTS),
    ("name", misread("ООО «Игра»"), "ООО «Игра»", ["MOJIBAKE_FIXED"], None),
    (
        "name",
        misread(" Рынок"),
        "Рынок",
        ["MOJIBAKE_FIXED", "WHITESPACE_TRIMMED"],
        None,
    ),
    ("name", misread("Рис") + "я", "Р РёСЃя", ["WHITESPACE_TRIMMED"], None),
    ("name", f"  ООО {NBSP} Ромашка\n", "ООО Ромашка", ["WHITESPACE_TRIMMED"], None),
    ("name", NBSP, None, ["WHITESPACE_TRIMMED"], "MISSING_NAME"),
    ("name", "N/A", "N/A", [], None),
    ("id", " c_1234567", "c_1234567", ["WHITESPACE_TRIMMED"], None),
    ("id", "c_12345", "c_12345", [], "BAD_ID"),
    ("id", "", None, [], "MISSING_ID"),
    ("city", "Москва", "Москва", [], None),
    ("city", "Moscow", "Москва", ["CITY_CANONICALIZED"], None),
    ("city", " МОСКВА", "Москва", ["WHITESPACE_TRIMMED", "CITY_CANONICALIZED"], None),
    ("city", misread("Москва"), "Москва", ["MOJIBAKE_FIXED"], None),
    ("city", "Санкат-Петербург", "Санкт-Петербург", ["CITY_CANONICALIZED"], None),
    ("city", "ростов на дону", "Ростов-на-Дону", ["CITY_CANONICALIZED"], None),
    ("city", "Норильск", "Норильск", [], None),
    ("city", "УЛ. Лесная, д. 8, офис 4", None, [], None),
    ("rating", "4.5", Decimal("4.5"), [], None),
    ("rating", "0", Decimal("0.0"), [], None),
    ("rating", " 4,25 ", Decimal("4.3"), ["DECIMAL_COMMA_FIXED"], None),
    ("rating", "45e-1", Decimal("4.5"), [], None),
    ("rating", "1e-999999999", Decimal("0.0"), [], None),
    ("rating", "", None, [], None),
    ("rating", "Нет данных", None, ["PLACEHOLDER_TO_NULL"], None),
    ("rating", "5.04", None, [], "BAD_RATING"),
    ("rating", "-3", None, [], "BAD_RATING"),
    ("rating", "4.5d", None, [], "BAD_RATING"),
    ("rating", "4,5,1", None, ["DECIMAL_COMMA_FIXED"], "BAD_RATING"),
    ("reviews_count", "42", 42, [], None),
    ("reviews_count", None, 0, [], None),
    ("reviews_count", "-0", 0, [], None),
    *(
        ("reviews_count", t, None, [], "BAD_REVIEWS_COUNT")
        for t in ("45.5", "-10", "N/A", "2147483648")
    ),
    ("site", "http://a-b-1.example", "http://a-b-1.example", [], None),
    ("site", "HTP://a.example", "http://a.example", ["SITE_SCHEME_FIXED"], None),
    ("site", "htps://", None, ["SITE_SCHEME_FIXED", "PLACEHOLDER_TO_NULL"], None),
    ("site", "нет сайта", None, ["PLACEHOLDER_TO_NULL"], None),
    ("site", "a.example", None, ["PLACEHOLDER_TO_NULL"], None),
    ("phone", "8 (000) abc-12-34", "8 (000) abc-12-34", [], None),
    ("phone", "—", None, ["PLACEHOLDER_TO_NULL"], None),
]


@pytest.fixture(scope="module")
def aliases(spark):
    return default_city_aliases(spark).cache()


@pytest.fixture(scope="module")
def clean(spark, aliases):
    def run(records):
        cleaned = cleaning.clean_records(
            make_dataframe(spark, "export_rows", feed(records)), aliases
        )
        annotated = cleaned.withColumns(
            {"fixes": cleaning.fixes(), "errors": cleaning.errors()}
        )
        columns = (
            "row_no",
            *RECORD_FIELDS,
            "fixes",
            "errors",
            "dedup_key",
            "first_error",
        )
        return sorted(annotated.select(*columns).collect())

    return run


@pytest.fixture(scope="module")
def cleaned_examples(clean):
    return clean([record(1, **{field: raw_value}) for field, raw_value, *_ in EXAMPLES])


@pytest.mark.parametrize(
    "index", range(len(EXAMPLES)), ids=[example[0] for example in EXAMPLES]
)
def test_example_has_expected_value_fixes_and_error(cleaned_examples, index):
    field, _, value, codes, error = EXAMPLES[index]
    row = cleaned_examples[index]
    assert (row[field], [fix.fix_code for fix in row.fixes], row.first_error) == (
        value,
        codes,
        error,
    )


def test_dedup_key_ignores_formatting_but_not_location(clean):
    location = {"city": "Пермь", "address": "ул. Лесная, д. 1"}
    quoted, unquoted, other_city, other_address, no_space, empty_name = clean(
        [
            record(1, name="АО «Весёлый Лаб»", **location),
            record(2, name="ооо веселый ЛАБ", city="пермь", address="УЛ ЛЕСНАЯ Д 1"),
            record(3, name="АО «Весёлый Лаб»", **{**location, "city": "Омск"}),
            record(
                4,
                name="АО «Весёлый Лаб»",
                **{**location, "address": "ул. Лесная, д. 2"},
            ),
            record(5, name="АО«Лаб»"),
            record(6, name="ООО «»", **location),
        ]
    )
    assert quoted.dedup_key == unquoted.dedup_key == "веселыйлаб|пермь|уллеснаяд1"
    assert quoted.dedup_key not in (other_city.dedup_key, other_address.dedup_key)
    assert (no_space.dedup_key, empty_name.dedup_key) == ("аолаб||", None)


def test_column_shift_requires_city_name_in_category_but_not_in_city(clean):
    rows = clean(
        [
            record(1, category="Пермь", city="ул. Лесная, д. 1"),
            record(2, category="Пермь", city="Пермь"),
            record(3, category="Кафе", city="ул. Лесная, д. 1"),
        ]
    )
    assert [row.first_error for row in rows] == ["COLUMN_SHIFT", None, None]


def generate_cells(count):
    """Generate random cell values by concatenating fragments that trigger cleaning rules."""
    fragments = [
        *" \t\n-—.,+eE05917ёЁРСВ»°µИя/?😀",
        *(
            NBSP,
            chr(0xFEFF),
            chr(0xFFFD),
            chr(0x2009),
            chr(0x180E),
            "\x98",
            "\x85",
            "\x00",
        ),
        *(
            "c_",
            "000001",
            "ооо",
            "ИП ",
            "htp://",
            "HTPS://",
            "https://",
            "a.ru",
            "ул.",
            "д. 1",
        ),
        *("офис", "мск", "Уфа", "нет", "N/A"),
        *map(misread, ("Ёж", "Р", "«", "€")),
    ]
    rng = random.Random(7)
    return [
        "".join(rng.choices(fragments, k=rng.choice([1, 2, 2, 3, 5])))
        for _ in range(count)
    ]


def test_cleaning_matches_reference_on_generated_records(clean, aliases):
    cells = iter(generate_cells(9 * 6000))
    records = [{field: next(cells) for field in RECORD_FIELDS} for _ in range(6000)]
    alias_map = dict(aliases.collect())
    expected = [brute_force.clean(row, alias_map) for row in feed(records)]
    columns = ("row_no", *RECORD_FIELDS, "fixes", "errors", "key")
    assert_same_rows(
        [row[:-1] for row in clean(records)],
        [[row[name] for name in columns] for row in expected],
    )


def test_normalize_matches_reference_including_already_normalized_text(spark):
    cells = make_dataframe(
        spark, "cities", [{"name": cell} for cell in generate_cells(20000)]
    )
    rows = cells.select(
        "name", is_normalized(F.col("name")), normalize(F.col("name"))
    ).collect()
    assert all(
        normalized == brute_force.normalized(cell) for cell, _, normalized in rows
    )
    assert sum(already_normalized for _, already_normalized, _ in rows) > len(rows) / 3


def test_ngrams_count_code_points(spark):
    df = spark.range(1).select(ngrams(F.lit("a😀\na😀"), 2), ngrams(F.lit("ab"), 3))
    assert tuple(df.first()) == (["a😀", "😀\n", "\na"], [])


def test_ratios_round_half_up_exactly(spark):
    cases = [(1, 8), (10**15 // 8 - 1, 10**15), (-1, 8), (2, 3), (1, 0)]
    ratios = [rounded_ratio(F.lit(a), F.lit(b), 3, 2) for a, b in cases]
    expected = [
        Decimal("0.13"),
        Decimal("0.12"),
        Decimal("-0.13"),
        Decimal("0.67"),
        None,
    ]
    assert list(spark.range(1).select(ratios).first()) == expected
