"""Candidate generation finds every pair of similar listings, even in chains with many branches."""

import random
from itertools import combinations, permutations

import pyarrow.parquet as pq

from firmroll.operators.directory import with_match_keys
from firmroll.operators.learning import PairClassifier, pair_features
from firmroll.operators.resolution import (
    MIN_NAME_SIMILARITY,
    MIN_MATCH_SCORE,
    candidate_pairs,
)
from firmroll.plans.learning import resolve_entities
from firmroll.settings import TILE_ROWS
from tests.helpers import (
    assert_same_rows,
    company,
    make_dataframe,
    sample_folder,
    write_tables,
)

# All names, addresses and phone numbers in these tests are synthetic.
SYLLABLES = "ба ве ги до жу за ки ло му не пи ро су та фе хо це чи шу".split()


def test_candidates_are_all_pairs_with_similar_names_and_shared_blocking_key(
    spark, configure
):
    configure({TILE_ROWS: 16})
    rng = random.Random(1)
    rows = [
        company(
            number,
            name="".join(rng.choices(SYLLABLES[:5], k=rng.randint(1, 4))),
            address=f"д. {number}",
            city_id=rng.choice([None, 1, 2]),
            phone=rng.choice([None, "+7 (000) 111-11-11", "+7 (000) 222-22-22"]),
            site=rng.choice([None, None, "https://chain.example"]),
        )
        for number in range(120)
    ]

    def is_candidate(a, b):
        bigrams_a, bigrams_b = (
            set(zip(row["name"], row["name"][1:])) for row in (a, b)
        )
        shares_key = any(
            a[key] and a[key] == b[key] for key in ("name", "city_id", "phone", "site")
        )
        return (
            shares_key
            and len(bigrams_a & bigrams_b) / len(bigrams_a | bigrams_b)
            >= MIN_NAME_SIMILARITY
        )

    duplicates = [{**rows[0], "id": f"c_9{number:05d}"} for number in range(20)]
    cities = make_dataframe(
        spark, "cities", [{"id": 1, "name": "Бавеги"}, {"id": 2, "name": "Дожуза"}]
    )
    actual = candidate_pairs(
        with_match_keys(make_dataframe(spark, "companies", rows + duplicates), cities)
    )
    expected = [
        (a["id"], b["id"]) for a, b in combinations(rows, 2) if is_candidate(a, b)
    ]
    assert_same_rows(actual, expected)


def test_pruning_name_only_matches_keeps_all_other_pairs(spark):
    rng = random.Random(4)
    streets = ["".join(rng.choices(SYLLABLES, k=3)) for _ in range(40)]

    def generate_address():
        street = rng.choice(streets)
        pos = rng.randrange(5)
        typos = (
            street[pos + 1],
            street[pos + 1] + street[pos],
            "я" + street[pos + 1],
            "я" + street[pos : pos + 2],
        )
        misspelt = street[:pos] + rng.choice(typos) + street[pos + 2 :]
        variants = [
            f"ул. {street}, д. 1",
            f"{misspelt}, 2",
            f"{street} / {streets[0]}",
            "д. 5",
            None,
        ]
        return rng.choices(variants, [20, 20, 2, 1, 1])[0]

    rows = [
        company(
            number,
            name=rng.choice(["Бавеги", "Бавегидо", "Дожуза"]),
            address=generate_address(),
            city_id=rng.choice([None, 1, 1]),
            phone=f"+7 (000) 111-11-{rng.randrange(100):02d}",
        )
        for number in range(130)
    ]
    cities = make_dataframe(spark, "cities", [{"id": 1, "name": "Бавеги"}])
    companies = with_match_keys(
        make_dataframe(spark, "companies", rows), cities
    ).checkpoint()
    features_df = pair_features(
        candidate_pairs(companies).checkpoint(), companies, streets=True
    )
    names = features_df.schema["features"].metadata["names"]
    required = set()
    all_pairs = set()
    for row in features_df.collect():
        features = dict(zip(names, row.features))
        pair = (row.left_id, row.right_id)
        all_pairs.add(pair)
        if not features["other_street"] or features["same_phone"]:
            required.add(pair)
    actual = set(map(tuple, candidate_pairs(companies, namesakes=False).collect()))
    assert required <= actual <= all_pairs and len(actual) < len(all_pairs) / 4


def test_best_score_is_tight_upper_bound_over_unspecified_features(spark):
    matcher = PairClassifier(
        {"a": 2.0, "b": -1.0, "c": 3.0, "d": -0.5, "a * c": 4.0}, -1.0
    )
    grid = [([a, b, 0.0, 1.0, 0.0],) for a in (0.0, 0.5, 1.0) for b in (0.0, 0.5, 1.0)]
    scores = spark.createDataFrame(grid, "features array<double>").select(
        matcher.score()
    )
    assert 0 <= matcher.best_score(c=0, d=1) - max(scores.collect())[0] < 1e-5


def test_each_branch_of_large_chain_resolves_to_its_own_entity(spark, tmp_path):
    tables = {
        name: pq.read_table(f"{sample_folder('sf0.01')}/{name}.parquet").to_pylist()
        for name in ("companies", "cities", "pair_reviews")
    }
    rng, branch_by_id = random.Random(2), {}
    # The last syllable is a checksum, so that no two streets differ by a single typo.
    streets = [
        "".join(SYLLABLES[i % len(SYLLABLES)] for i in (*indices, sum(indices))).title()
        + "вая"
        for indices in rng.sample([*permutations(range(len(SYLLABLES)), 3)], 300)
    ]

    def add_listing(branch, address):
        number = len(branch_by_id)
        row = company(
            8_000_000 + number,
            name="ООО «Сетевая Пекарня»",
            address=address,
            city_id=tables["cities"][0]["id"],
            phone=f"+7 (000) {number:03d}-00-00",
            reviews_count=branch,
        )
        tables["companies"].append(row)
        branch_by_id[row["id"]] = branch

    for branch, street in enumerate(streets):
        add_listing(branch, f"ул. {street}, д. {branch % 10 + 1}")
    for branch, street in enumerate(streets[:20]):
        address_template = (
            "улица {}, дом {}" if branch < 10 else "ул. {}, д. {}, офис 5"
        )
        add_listing(branch, address_template.format(street, branch % 10 + 1))

    entities = resolve_entities(spark, write_tables(tmp_path, **tables)).collect()
    actual = {row.id: row.entity_id for row in entities if row.id in branch_by_id}
    assert actual == {
        listing: f"c_{8_000_000 + branch}" for listing, branch in branch_by_id.items()
    }


def test_matcher_prunes_most_pairs_in_large_block_without_losing_matches(
    spark, configure
):
    configure({TILE_ROWS: 16})
    rng = random.Random(5)
    streets = [f"ул. {''.join(rng.choices(SYLLABLES, k=4))}, д. 1" for _ in range(20)]
    rows = [
        company(
            number,
            name="".join(rng.choices(SYLLABLES[:4], k=rng.randint(2, 5))),
            address=rng.choice([*streets, "д. 1", None, None, None]),
            city_id=1,
            phone=rng.choice([None, "+7 (000) 111-11-11"]),
            site=rng.choice([None, None, None, "https://chain.example"]),
        )
        for number in range(120)
    ]
    cities = make_dataframe(spark, "cities", [{"id": 1, "name": "Бавеги"}])
    companies = with_match_keys(
        make_dataframe(spark, "companies", rows), cities
    ).checkpoint()
    features_df = pair_features(
        candidate_pairs(companies).checkpoint(), companies, streets=True
    )
    weights = dict.fromkeys(features_df.schema["features"].metadata["names"], 0.0)
    weights.update(
        name_likeness=8, address_likeness=4, same_phone=1, same_site=2, other_street=-1
    )
    matcher = PairClassifier(weights, -6.0)
    scored = features_df.select("left_id", "right_id", matcher.score()).collect()
    scores = {(left, right): score for left, right, score in scored}
    matches = {pair for pair, score in scores.items() if score >= MIN_MATCH_SCORE}
    actual = set(map(tuple, candidate_pairs(companies, matcher=matcher).collect()))
    assert (
        matches and matches <= actual <= scores.keys() and len(actual) < len(scores) / 2
    )
