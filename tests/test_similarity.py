"""Fuzzy joins find every matching pair in synthetic texts close to each filter's threshold."""

import random
from types import SimpleNamespace

import pytest

from firmroll.operators import similarity
from firmroll.settings import TILE_ROWS
from tests.brute_force import jobs as brute_force
from tests.brute_force.dataset import Dataset
from tests.helpers import assert_same_rows, company, make_dataframe, write_tables


def generate_near_duplicates(seed, count, base_length_limit):
    """Generate texts over a small alphabet by randomly editing previously generated ones."""
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices("абв1", k=length))
        for length in range(1, base_length_limit, 3)
    ]
    while len(texts) < count:
        text = rng.choice(texts)
        pos = rng.randrange(len(text) + 1)
        texts.append(
            text[:pos] + rng.choice(["", *"абвz"]) + text[pos + rng.randrange(2) :]
            or "а"
        )
    return texts


@pytest.mark.parametrize("tile_rows", [2000, 6], ids=["whole buckets", "split buckets"])
def test_trigram_joins_match_brute_force(spark, configure, tmp_path, tile_rows):
    configure({TILE_ROWS: tile_rows})
    rows = [
        company(
            number, name=text, address="1", city_id=number % 2, reviews_count=number % 3
        )
        for number, text in enumerate(generate_near_duplicates(1, 700, 40))
    ]
    requests = [{"q": text} for text in generate_near_duplicates(1, 1000, 40)[::7]]
    data = Dataset(write_tables(tmp_path, companies=rows, search_requests=requests))
    companies = make_dataframe(spark, "companies", rows)
    queries = make_dataframe(spark, "search_requests", requests)

    pairs = list(brute_force.near_duplicate_companies(data))
    assert sum(score == 0.8 for *_, score in pairs) > 20
    assert_same_rows(similarity.near_duplicates(companies), pairs)
    assert_same_rows(
        similarity.similar_names(queries, companies),
        brute_force.similar_name_search(data),
    )


def test_nearest_aliases_match_brute_force(spark):
    texts = sorted(set(generate_near_duplicates(2, 500, 14)))
    aliases = {text: text.upper() for text in texts[::6]}
    spellings = [text for text in texts if text not in aliases]
    actual_df = similarity.nearest_aliases(
        spark.createDataFrame(
            [(text, 1) for text in spellings], "city_key string, records long"
        ),
        spark.createDataFrame(
            list(aliases.items()), "alias_key string, city_name string"
        ),
    )
    unknown_cities = [{"city": text, "status": "UNKNOWN"} for text in spellings]
    data = SimpleNamespace(aliases=aliases, cleaned=unknown_cities)
    assert_same_rows(actual_df, brute_force.suggest_city_aliases(data))
