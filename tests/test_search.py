"""Tests for single searches and the response documents published for a request log."""

import json
import random

import pytest

from firmroll.operators.batch_search import select_ranks, with_anchors
from firmroll.operators.directory import denormalize_companies
from firmroll.operators.search import search
from firmroll.plans.inputs import company_view
from firmroll.plans.listing import answer_search_requests
from firmroll.settings import SEARCH_BROADCAST_BYTES, SEARCH_FAN_OUT
from firmroll.sources.store import open_tables
from tests.brute_force import jobs
from tests.brute_force.dataset import Dataset
from tests.helpers import assert_same_rows, at, company, make_dataframe, write_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    same_name_rows = [
        company(n, name="Сфера", city_id=n % 2, reviews_count=n % 7) for n in range(450)
    ]
    special_char_rows = [
        company(900, name="100% _x", rating="4.0"),
        company(901, name="'; DROP TABLE companies"),
    ]
    requests = [
        {"q": "СФЕР", "page": str(page), "per_page": "97"} for page in range(1, 6)
    ]
    return write_tables(
        tmp_path_factory.mktemp("search"),
        companies=same_name_rows + special_char_rows,
        cities=[{"id": 1, "name": "Тула"}],
        search_requests=[
            {"request_id": request_id, "requested_at": at(0), **request}
            for request_id, request in enumerate([*requests, {"q": "%"}])
        ],
    )


@pytest.fixture(scope="module")
def view(spark, folder):
    return company_view(open_tables(spark, folder))


@pytest.mark.parametrize(
    ("conditions", "figures"),
    [
        ({}, (452, 1, 25, 19, 25)),
        ({"q": " сФеР ", "city": "Тула", "page": 999}, (225, 9, 25, 9, 25)),
        ({"q": "%"}, (1, 1, 25, 1, 1)),
        ({"q": "'; drop", "page": -1, "per_page": 0}, (1, 1, 1, 1, 1)),
        ({"city": "тула", "page": 3}, (0, 1, 25, 1, 0)),
        ({"page": "2.99999999999999999999", "per_page": " 1e1"}, (452, 2, 10, 46, 10)),
        ({"page": "abc", "per_page": ""}, (452, 1, 1, 452, 1)),
        ({"page": 5, "per_page": 10**9}, (452, 5, 100, 5, 52)),
    ],
)
def test_search_matches_text_literally_and_clamps_pagination(view, conditions, figures):
    result = search(view, **conditions)
    assert (
        result.total,
        result.page,
        result.per_page,
        result.total_pages,
        result.items.count(),
    ) == figures


def test_names_sort_by_code_point_unless_collation_is_specified(spark):
    rows = [
        company(number, name=name) for number, name in enumerate(["як", "ёж", "аист"])
    ]
    view = denormalize_companies(
        *(
            make_dataframe(spark, *t)
            for t in [("companies", rows), ("cities", []), ("cities", [])]
        )
    )
    for collation, names in (
        (None, ["аист", "як", "ёж"]),
        ("ru", ["аист", "ёж", "як"]),
    ):
        assert [
            row.name for row in search(view, collation=collation).items.collect()
        ] == names


def test_batch_search_matches_single_search(spark, folder, view, tmp_path):
    answer_search_requests(spark, folder, str(tmp_path))
    answers = sorted(open_tables(spark, str(tmp_path))["answers"].collect())
    company_ids = [
        company_id for answer in answers[:5] for company_id in answer.company_ids
    ]
    assert company_ids == [
        f"c_{n:06d}" for n in sorted(range(450), key=lambda n: -(n % 7))
    ]
    single_results = search(view, "сфер", page=5, per_page=97), search(view, "%")
    for answer, single_result in zip(answers[4:], single_results, strict=True):
        assert json.loads(answer.answer) == json.loads(single_result.as_json())


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "shuffled"])
def test_multilevel_pagination_matches_brute_force_without_codegen_fallback(
    spark, configure, tmp_path, broadcast_bytes
):
    configure({"spark.sql.codegen.fallback": False})
    configure({SEARCH_FAN_OUT: 9, SEARCH_BROADCAST_BYTES: broadcast_bytes})
    rng = random.Random(3)
    companies = [
        company(
            n, name="".join(rng.choices("абв", k=6)), city_id=n % 3, category_id=n % 40
        )
        for n in range(728)
    ]
    choices = {
        "q": [None, "а", "Аб", "вба", "абвб", "ааабв", "нет"],
        "city": [None, "Тула", "Орёл"],
        "category": ["", "", "Кафе"],
        "page": [None, "2", "7", "30", "1e99"],
        "per_page": ["1", "7", None, "100"],
    }
    requests = [
        {
            "request_id": n,
            **{name: rng.choice(values) for name, values in choices.items()},
        }
        for n in range(600)
    ]
    dimensions = {
        "cities": [{"id": 1, "name": "Тула"}],
        "categories": [{"id": 1, "name": "Кафе"}],
    }
    folder = write_tables(
        tmp_path, companies=companies, search_requests=requests, **dimensions
    )
    expected = jobs.answer_search_requests(Dataset(folder))
    assert_same_rows(answer_search_requests(spark, folder), expected)


def test_rows_stored_per_page_grow_logarithmically_with_directory_size(
    spark, configure
):
    configure({SEARCH_FAN_OUT: 64})
    request_exprs = (
        "'' AS city",
        "'' AS category",
        "7L AS wished_page",
        "10 AS per_page",
    )
    requests = spark.range(1).selectExpr(
        "explode(array('', 'a')) AS text", *request_exprs
    )
    requests = with_anchors(requests)

    def count_rows_per_level(size):
        listing_exprs = (
            "id + 1 AS position",
            "'a' AS name",
            "'x' AS city",
            "'y' AS category",
        )
        listing = spark.range(size).selectExpr(*listing_exprs)
        return [level.count() for level in select_ranks(requests, listing, size)]

    # Positions 61 to 70 span two 64-row nodes, and a single node at each higher level.
    assert (count_rows_per_level(2_000), count_rows_per_level(200_000)) == (
        [4, 20],
        [2, 4, 20],
    )
